"""Packing tokenised documents into training sequences of one length."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarterflow.llm.bpe import SPLIT, SpacedText
from quarterflow.llm.sizes import in_small_batches
from quarterflow.sources.tables import read_table

#: Documents' last parts that are packed together.
GROUP = 4096
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    documents: DataFrame, tokenizer_path: str, sequence_tokens: int = 2048, end_id: int = 1
) -> DataFrame:
    """Tokenise documents and lay them into sequences of at most ``sequence_tokens`` ids.

    A document's ids are those of its whole text, then ``end_id``; a null or
    empty text has only that one. Returns a row per piece of a document:
    ``doc_id``, ``start`` (the document's ids before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Other columns are ignored;
    repeated rows and null ids are packed like any other.

    Whole sequences are cut from long documents first. What is left of each
    document, in groups of 4,096, goes in descending length to the sequence of
    the lowest cost so far that has room for it; the cost of a part is its
    length plus a quadratic term for attention. A group gets no more sequences
    than its ids fill, so the few parts that find no room are cut to fill what
    is left, and less than one sequence in a group is padding.

    Each task packs its own rows: nothing is shuffled, and a task that runs
    again makes its sequences anew. The tokenizer must be a byte-level one that
    splits texts as in ``quarterflow.llm.bpe``; its file, under 2 MB, is read on
    the driver and sent to the workers once.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(model.value)
        end = int(end_id).to_bytes(4, "little")
        sequence = None
        rest: list[tuple[int | None, int, bytes, int]] = []
        for batch in batches:
            if sequence is None and batch.num_rows:
                # Row numbers leave room for 2^33 sequences between partitions, however many a task works on.
                sequence = batch.column("row")[0].as_py()
            for at in range(0, batch.num_rows, 500):
                part, pieces = batch.slice(at, 500), []
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = encode(text or "") + end
                    n = len(ids) // 4
                    cut = n - n % sequence_tokens
                    for start in range(0, cut, sequence_tokens):
                        piece = ids[4 * start : 4 * (start + sequence_tokens)]
                        pieces.append((doc, start, sequence_tokens, piece, n, sequence, 0))
                        sequence += 1
                    if cut < n:
                        rest.append((doc, cut, ids[4 * cut :], n))
                if len(rest) >= GROUP:
                    placed, used = _packed(rest, sequence, sequence_tokens)
                    pieces, sequence, rest = pieces + placed, sequence + used, []
                yield _batch(pieces)
        if rest:
            yield _batch(_packed(rest, sequence, sequence_tokens)[0])

    rows = in_small_batches(documents).select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return rows.mapInArrow(run, PIECES)


_loaded: dict[int, tuple[Tokenizer, tiktoken.Encoding]] = {}


def byte_tokens(tokenizer: Tokenizer) -> dict[bytes, int]:
    """Ids of a byte-level tokenizer's tokens by their bytes.

    Such a vocabulary writes printable bytes as themselves and the others, in
    order, as the characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    return {bytes(map(byte.__getitem__, t)): i for t, i in tokenizer.get_vocab().items() if t not in special}


def _encoder(model: str) -> Callable[[str], bytes]:
    """Encodes texts as the tokenizer does, which is slow itself and gets only texts with a special string.

    A worker loads a tokenizer once. The words that are remembered belong to the
    task, so that they leave no less memory to whatever the worker runs next.
    """
    if hash(model) not in _loaded:
        tokenizer = Tokenizer.from_str(model)
        words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=byte_tokens(tokenizer), special_tokens={})
        _loaded.clear()
        _loaded[hash(model)] = tokenizer, words
    tokenizer, words = _loaded[hash(model)]
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    spaced = SpacedText(lambda text: array("I", words.encode_ordinary(text)).tobytes())

    def encode(text: str) -> bytes:
        if any(s in text for s in special):
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return spaced.encode(text)

    return encode


def place(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """(part, start in it, length, sequence, offset) for parts of at most ``capacity`` each."""
    count = -(-int(lengths.sum()) // capacity)
    cost, used, late, out = np.zeros(count), np.zeros(count, np.int64), [], []

    def put(i: int, start: int, length: int, k: int) -> None:
        out.append((i, start, length, k, int(used[k])))
        used[k] += length
        cost[k] += length + length * length / capacity

    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        k = int(np.argmin(np.where(used + n <= capacity, cost, np.inf)))
        if used[k] + n <= capacity:
            put(i, 0, n, k)
        else:
            late.append(i)
    for i in late:
        start, n = 0, int(lengths[i])
        while start < n:
            k = int(np.argmin(used))
            piece = min(n - start, capacity - int(used[k]))
            put(i, start, piece, k)
            start += piece
    return out


def _packed(rest: list[tuple], sequence: int, capacity: int) -> tuple[list[tuple], int]:
    placed = place(np.array([len(ids) // 4 for _, _, ids, _ in rest], np.int64), capacity)
    pieces = []
    for i, start, length, k, offset in placed:
        doc, cut, ids, n = rest[i]
        pieces.append((doc, cut + start, length, ids[4 * start : 4 * (start + length)], n, sequence + k, offset))
    return pieces, max((k for _, _, _, k, _ in placed), default=-1) + 1


def _batch(pieces: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    columns = zip(*pieces) if pieces else [[] for _ in kinds]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kind) for c, kind in zip(columns, kinds)],
        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents in sequences of at most 2,048 tokens, with a checksum of their ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
