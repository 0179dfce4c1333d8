"""Exact token counts of texts and of every prefix of theirs."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarterflow.llm.bpe import BytePairs, PieceCache, SpacedText
from quarterflow.llm.packing import byte_tokens
from quarterflow.llm.sizes import in_small_batches
from quarterflow.sources.tables import read_table

#: Longer words are counted anew each time, so that a cache stays small.
REMEMBERED_CHARS = 64


class WordCache(PieceCache):
    """Remembers what ``make`` returns for short strings."""

    def __missing__(self, word: str):
        return super().__missing__(word) if len(word) <= REMEMBERED_CHARS else self.make(word)


class KnownEnds(BytePairs):
    """Remembers how tokens are merged at their ends, since most of them are asked for again and again."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ends = PieceCache(lambda key: BytePairs.edges(self, *key))
        super().__init__(ranks)

    def edges(self, token: str, side: int) -> list[tuple[str, int, int]]:
        return self.ends[token, side]


class PrefixCounts:
    """Counts the tokens of every prefix of a text at once.

    The last token of a prefix's encoding is the one that ends there and may
    follow the last token of what stands before it; there is exactly one. So
    each prefix takes its count from a shorter one, and a text of any length is
    counted in one pass.

    A prefix is split into pieces on its own: white space at its end is one
    piece there, though in the longer text its last character may belong to the
    next word, and a contraction that is cut short is none.
    """

    SPACES = regex.compile(r"\s{2,}")
    CONTRACTIONS = {"'re", "'ve", "'ll"}

    def __init__(self, ranks: dict[bytes, int], special: Sequence[str]) -> None:
        merges = KnownEnds(ranks)
        self.split = merges.split
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        tokens = list(merges.ranks)
        self.lengths = list(map(len, tokens))
        self.automaton = ahocorasick.Automaton()
        for i, token in enumerate(tokens):
            self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        self.fits = PieceCache(lambda pair: merges.compatible(*(tokens[i] for i in divmod(pair, len(tokens)))))
        self.pieces = WordCache(self.count_piece)
        self.words = WordCache(lambda word: self.count_plain(" " + word))

    def count_piece(self, piece: str) -> list[int]:
        """Tokens of each prefix of a piece."""
        raw = piece.encode()
        lengths, fits, size = self.lengths, self.fits, len(self.lengths)
        last, counts, done = [-1] * (len(raw) + 1), [0] * (len(raw) + 1), 0
        for end, token in self.automaton.iter(raw.decode("latin-1")):
            if end == done:  # no token that ends here has fitted yet
                start = end + 1 - lengths[token]
                if not start or fits[last[start] * size + token]:
                    done += 1
                    last[done], counts[done] = token, counts[start] + 1
        if piece in self.CONTRACTIONS:
            counts[2] = 2
        if len(raw) > len(piece):  # only whole characters count
            counts = [n for n, byte in zip(counts, [*raw, 0]) if byte & 0xC0 != 0x80]
        return counts[1:]

    @staticmethod
    def joined(parts: list[bytes]) -> np.ndarray:
        """Counts of a text from those of its parts, each of which holds at least a character."""
        counts = np.frombuffer(b"".join(parts), np.int32)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        totals = counts[np.cumsum(sizes) - 1]
        return counts + np.repeat(np.cumsum(totals, dtype=np.int32) - totals, sizes)

    def count_plain(self, text: str) -> bytes:
        """Tokens of each prefix, as 32-bit integers."""
        counts, total = [], 0
        for part in map(self.pieces.__getitem__, self.split.findall(text)):
            counts += [total + n for n in part] if total else part
            total = counts[-1]
        for run in self.SPACES.finditer(text):
            start, end = run.span()
            before = counts[start - 1] if start else 0
            counts[start:end] = [before + n for n in self.pieces[run[0]]]
        return array("i", counts).tobytes()

    def plain(self, text: str) -> np.ndarray:
        """Counts for a text that is not empty, whose special strings are ordinary text."""
        if SpacedText.MIXED.search(text):
            return np.frombuffer(self.count_plain(text), np.int32)
        first, *words = text.split(" ")
        parts = [self.count_plain(first)] if first else []
        return self.joined(parts + list(map(self.words.__getitem__, words)))

    def count(self, text: str) -> np.ndarray:
        """For each character, the tokens of the text up to and including it."""
        done, out = 0, [np.empty(0, np.int32)]
        for found in self.special.finditer(text):
            counts = self.plain(text[done : found.end()]).copy()
            before = found.start() - done
            counts[-1] = 1 + (counts[before - 1] if before else 0)
            out.append(counts + (out[-1][-1] if done else 0))
            done = found.end()
        if done < len(text):
            out.append(self.plain(text[done:]) + (out[-1][-1] if done else 0))
        return np.concatenate(out)


_loaded: dict[int, PrefixCounts] = {}


def _counter(model: str) -> PrefixCounts:
    if hash(model) not in _loaded:
        tokenizer = Tokenizer.from_str(model)
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        _loaded.clear()
        _loaded[hash(model)] = PrefixCounts(byte_tokens(tokenizer), special)
    return _loaded[hash(model)]


def count_tokens(
    documents: DataFrame, tokenizer_path: str, budgets: Sequence[int] = (), prefixes: bool = False
) -> DataFrame:
    """Count the tokens of whole texts, and answer how much of a text fits into a budget.

    Takes ``doc_id`` (bigint) and ``text``, ignores other columns, and returns a
    row per row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``fitting`` (for
    each of ``budgets``, the characters of the longest prefix that has at most
    that many tokens) and ``prefix_tokens``, which is null unless ``prefixes``
    is set: the tokens of each prefix by its number of characters, as
    little-endian 32-bit integers (see :func:`tokens_of_prefix`). Nothing is
    encoded again for a budget or a prefix.

    Null and empty texts have no tokens, repeated rows and null ids are counted
    like any other, and a very long text takes up to forty times its size in
    memory. A special string in a text is one token.

    The tokenizer must be a byte-level one that splits texts as in
    ``quarterflow.llm.bpe``. Its file, under 2 MB, is read on the driver and
    sent to the workers once. Each task counts its own rows; nothing is
    shuffled.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())
    budgets = list(budgets)

    def answers(text: str, counter: PrefixCounts) -> tuple[int, list[int], bytes | None]:
        counts = counter.count(text)
        total = int(counts[-1]) if text else 0
        fitting = [
            len(text) if total <= most else int(np.flatnonzero(np.append(0, counts) <= most)[-1]) for most in budgets
        ]
        return total, fitting, counts.tobytes() if prefixes else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [answers(text or "", counter) for text in part.column("text").to_pylist()]
                total, fitting, counts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("n_bytes"),
                        pa.array(total, pa.int64()),
                        pa.array(fitting, pa.list_(pa.int64())),
                        pa.array(counts, pa.binary()),
                    ],
                    ["doc_id", "n_bytes", "n_tokens", "fitting", "prefix_tokens"],
                )

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return in_small_batches(documents).select("doc_id", "text", n_bytes).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, fitting array<long>, prefix_tokens binary"
    )


def tokens_of_prefix(prefix_tokens: str, chars: str) -> F.Column:
    """Tokens of a text's first ``chars`` characters, from the two columns named."""
    at = f"hex(reverse(substring({prefix_tokens}, 4 * {chars} - 3, 4)))"
    return F.expr(f"CASE WHEN {chars} <= 0 THEN 0 ELSE CAST(conv({at}, 16, 10) AS BIGINT) END")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 512
) -> DataFrame:
    """Each document's bytes and tokens, whether it exceeds ``limit`` tokens, and how many characters fit."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), path, budgets=[limit]).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        F.col("fitting")[0].alias("fitting_chars"),
    )
