"""Vectorised hashing of words and of runs of words inside Arrow tasks.

A word is a run of bytes other than space and the controls 0x09 to 0x0D. Its
hash depends on its bytes alone, and the hash of a run of words on the words
alone, so equal passages hash alike wherever they stand and in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Text bytes hashed at once: the working arrays take about 40 bytes for each.
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


BYTE_VALUES = constants(256, 1)


class Powers:
    """Powers of an odd number modulo 2**64, and of its inverse."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = 1 << int(n).bit_length()
            self.up, self.down = (
                np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, b, np.uint64))])
                for b in (self.base, self.inverse)
            )
        return self.up[: n + 1], self.down[: n + 1]


_IN_WORD, _IN_RUN = Powers(0x9E3779B97F4A7C15), Powers(0xD6E8FEB86659FD93)


def _sums(values: np.ndarray, powers: Powers) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers.upto(len(values))[0][:-1], out=sums[1:])
    return sums


class Words:
    """The words of some texts, in order.

    ``first[d]`` to ``first[d + 1]`` are text ``d``'s words; ``start`` and ``end``
    are their byte positions in ``data``, where text ``d`` begins at ``at[d]``.
    """

    def __init__(self, texts: list[bytes], lower: bool = False) -> None:
        self.data = b"\n".join(texts)
        raw = np.frombuffer(self.data, np.uint8)
        if lower:
            raw = LOWER[raw]
        gap = np.ones(len(raw) + 2, np.int8)
        gap[1:-1] = SPACES[raw]
        edge = np.diff(gap)
        self.start, self.end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        self.at = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) + 1 for t in texts], out=self.at[1:])
        self.first = np.searchsorted(self.start, self.at)
        sums = _sums(BYTE_VALUES[raw], _IN_WORD)
        self.hashes = mix((sums[self.end] - sums[self.start]) * _IN_WORD.upto(len(raw))[1][self.start])
        self._sums = _sums(self.hashes, _IN_RUN)

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the words from ``start`` up to, not including, ``end``."""
        return mix((self._sums[end] - self._sums[start]) * _IN_RUN.upto(len(self.hashes))[1][start])

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all runs of ``size`` words; those that span two texts are for the caller to skip."""
        start = np.arange(max(0, len(self.hashes) - size + 1))
        return self.runs(start, start + size)


def chunks(batch: pa.RecordBatch, text: str) -> Iterator[tuple[slice, list[bytes]]]:
    """Consecutive rows of a batch with the UTF-8 bytes of their texts (null: none), by size."""
    texts = [t or b"" for t in batch.column(text).cast(pa.binary()).to_pylist()]
    begin = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > CHUNK_BYTES:
            yield slice(begin, i), texts[begin:i]
            begin, size = i, 0
        size += len(t) + 1
    if begin < len(texts):
        yield slice(begin, len(texts)), texts[begin:]
