"""Byte-level byte-pair encoding and decoding of whole texts."""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterflow.llm.sizes import in_small_batches
from quarterflow.sources.tables import read_table

#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries of a worker's caches, which start anew beyond it.
CACHED = 400_000


class PieceCache(dict):
    """Remembers what ``make`` returns for a key, for a bounded number of keys."""

    def __init__(self, make: Callable) -> None:
        super().__init__()
        self.make = make

    def __missing__(self, key):
        if len(self) >= CACHED:
            self.clear()
        self[key] = value = self.make(key)
        return value


class SpacedText:
    """Encodes texts word by word, where that gives what encoding them whole would.

    The split pattern always ends a piece before a space that stands alone
    between other characters. So the words around it can be encoded apart, and
    most of them have been before. Texts with other white space next to a space
    are encoded whole.
    """

    MIXED = re.compile(r" \s|\s ")

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self.whole = encode
        self.after_space = PieceCache(lambda word: encode(" " + word))

    def encode(self, text: str) -> bytes:
        if self.MIXED.search(text):
            return self.whole(text)
        first, *words = text.split(" ")
        return self.whole(first) + b"".join(map(self.after_space.__getitem__, words))


class BytePairs:
    """Encodes pieces of text into the ids that merging by rank gives, packed as 32-bit integers.

    Bytes are mapped to the characters with their numbers, so that an automaton
    over all tokens finds the longest one at a place. From the left, the longest
    token is taken that may follow the one before it; at a dead end the last
    choice is taken back and a shorter one tried. A place that has failed once
    is never entered again, so the time is linear in the piece's length. Which
    tokens may stand side by side is remembered.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = {token.decode("latin-1"): i for token, i in ranks.items()}
        self.tokens = {i: token for token, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.ranks:
            self.automaton.add_word(token)
        self.automaton.make_automaton()
        self.parts = PieceCache(self.last_merge)
        self.fits = PieceCache(lambda pair: self.compatible(*pair))
        self.pieces = PieceCache(self.encode_piece)
        self.split = regex.compile(SPLIT)

    def last_merge(self, token: str) -> tuple[str, str]:
        """The two parts that merging joins last to make a token."""
        parts = list(token)
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, 1 << 40) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def edges(self, token: str, side: int) -> list[tuple[str, int, int]]:
        """What stands at a token's left (0) or right (1) end while it is merged: part, rank made at, rank joined at."""
        out, until = [], 1 << 40
        while True:
            made = self.ranks[token] if len(token) > 1 else -1
            out.append((token, made, until))
            if len(token) == 1:
                return out
            token, until = self.parts[token][side], made

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the joint bytes of two tokens gives just these two.

        It doesn't if a part at the end of the left one and a part at the start
        of the right one make a token that is due while both are there. Of equal
        ranks, the leftmost pair is merged first.
        """
        starts = self.edges(right, 0)
        for a, made_a, until_a in self.edges(left, 1):
            for b, made_b, until_b in starts:
                rank = self.ranks.get(a + b)
                if rank is not None:
                    due = max(rank, made_a, made_b)
                    if due < until_a and due <= until_b and made_b < until_a and made_a < until_b:
                        return False
        return True

    def encode_piece(self, piece: str) -> bytes:
        text = piece.encode().decode("latin-1")
        ranks, fits = self.ranks, self.fits
        if text in ranks:
            return ranks[text].to_bytes(4, "little")
        taken: list[str] = []
        at, dead = 0, set()
        end = self.automaton.longest_prefix(text[: self.longest])
        while at < len(text):
            while end > at:
                token = text[at:end]
                if token in ranks and end not in dead and (not taken or fits[taken[-1], token]):
                    taken.append(token)
                    at = end
                    end += self.automaton.longest_prefix(text[at : at + self.longest])
                    break
                end -= 1
            else:
                dead.add(at)
                end = at - 1
                at -= len(taken.pop())
        return array("I", map(ranks.__getitem__, taken)).tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_coders: dict[int, tuple[BytePairs, SpacedText]] = {}


def encode_texts(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode whole texts without special tokens, and decode the ids again.

    Takes ``doc_id`` (bigint) and ``text``, ignores other columns, and returns a
    row per document: ``doc_id``, ``ids`` (little-endian unsigned 32-bit
    integers, one after another) and ``decoded`` (the bytes that they stand for,
    equal to the text's UTF-8 bytes). Null texts count as empty: no ids.

    The vocabulary, under 2 MB, is read on the driver and sent to the workers
    once.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if ranks.value is not None and id(ranks.value) not in _coders:
            coder = BytePairs(ranks.value)
            _coders.clear()
            _coders[id(ranks.value)] = coder, SpacedText(coder.encode)
        coder, spaced = _coders[id(ranks.value)]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [spaced.encode(t or "") for t in part.column("text").to_pylist()]
                decoded = [coder.decode(i) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                    ["doc_id", "ids", "decoded"],
                )

    return in_small_batches(documents).select("doc_id", "text").mapInArrow(
        run, "doc_id long, ids binary, decoded binary"
    )


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digests of each document's ids, and a digest of what they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_texts(read_table(spark, data_dir, "documents"), path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
