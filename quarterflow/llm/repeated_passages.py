"""Removing long passages that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterflow.llm.sizes import in_small_batches, join_checked
from quarterflow.llm.word_hashes import Words, chunks
from quarterflow.session import checkpointed
from quarterflow.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
#: Stands for all windows of a text in a list of window starts.
WHOLE = -1


def remove_repeated_passages(documents: DataFrame, window_words: int = 50) -> DataFrame:
    """Cut every word covered by a window that also starts in a document with a smaller doc_id.

    A window is ``window_words`` consecutive words of one text, compared
    unchanged. All windows are judged on the input texts, so a passage stays in
    the first document that holds it and goes from all others.

    Takes ``doc_id`` (bigint) and ``text``, ignores other columns, and returns a
    row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, where
    what remains on both sides of a cut is joined by a space. Texts without a
    cut stay as they are; a null text has no words and stays null. A document
    with a null doc_id is before and after no other: it keeps its words and
    takes none from others. Rows that repeat a doc_id don't take words from each
    other.

    1. A text whose words equal those of an earlier document goes as a whole.
    2. Windows of half the length are looked up first, and only those with the
       least hash among all halves of some full window, about one in 13 words.
       Equal full windows choose equal halves, so none is missed.
    3. Where such a half is repeated, the windows around it, of twice its length,
       are looked up again. That is the length asked for, and
       longer repeats are covered by their windows, so the doubling ends there.
    """
    base = in_small_batches(documents).select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    size = max(2, window_words)
    sketches = checkpointed(
        base.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(
            lambda batches: _halves(batches, size), "doc_id long, row long, k1 long, k2 long, parts array<long>"
        )
    )
    first = sketches.groupBy("k1", "k2").agg(F.min("doc_id").alias("first_doc"))
    sketches = sketches.join(first, ["k1", "k2"])
    copies = sketches.where("doc_id > first_doc").select("row").distinct()

    parts = sketches.where("doc_id = first_doc").select("doc_id", "row", F.explode("parts").alias("part"))
    repeated = _in_several(parts, "part")
    hits = checkpointed(parts.join(repeated, "part").groupBy("row").agg(F.collect_set("part").alias("parts")))
    windows = (
        join_checked(base, hits.select("row"), "row")
        .join(hits, "row")
        .select("doc_id", "row", "text", "parts")
        .mapInArrow(lambda batches: _windows(batches, size), "doc_id long, row long, part long, start int")
    )
    cuts = (
        windows.join(_in_several(windows, "part"), "part")
        .where("doc_id > first_doc")
        .groupBy("row")
        .agg(F.collect_set("start").alias("starts"))
    )
    cuts = checkpointed(cuts.union(copies.select("row", F.array(F.lit(WHOLE)))))
    ids = cuts.select("row")
    cut = join_checked(base, ids, "row").join(cuts, "row")
    rest = join_checked(base, ids, "row", "left_anti").withColumn("starts", F.lit(None).cast("array<int>"))
    return cut.unionByName(rest).mapInArrow(
        lambda batches: _cut(batches, size), "doc_id long, n_words long, n_removed long, text string"
    )


def _in_several(rows: DataFrame, key: str) -> DataFrame:
    """Keys found in several documents, with the smallest doc_id of each."""
    ends = rows.groupBy(key).agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    return ends.where("first_doc < last_doc").select(key, "first_doc")


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` of every ``width`` consecutive values."""
    out, done = values, 1
    while done * 2 <= width:
        out, done = best(out[:-done], out[done:]), done * 2
    n = max(0, len(values) - width + 1)
    return best(out[:n], out[width - done : width - done + n])


def _chosen(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all half windows, which are chosen, the starts of all full windows, and the least half in each."""
    half = size // 2
    hashes = words.windows(half)
    n = max(0, len(words.hashes) - size + 1)
    inside = np.zeros(n + 1, np.int64)
    counts = np.maximum(0, np.diff(words.first) - size + 1)
    some = counts > 0
    np.add.at(inside, words.first[:-1][some], 1)
    np.add.at(inside, words.first[:-1][some] + counts[some], -1)
    inside = np.cumsum(inside)[:n] > 0
    if not inside.any():
        return hashes, np.zeros(len(hashes), bool), np.flatnonzero(inside), np.empty(0, np.uint64)
    span = size - half + 1
    least = np.where(inside, _sliding(np.minimum, hashes, span), np.uint64(0))
    edge = np.zeros(span - 1, np.uint64)
    chosen = _sliding(np.maximum, np.concatenate([edge, least, edge]), span) == hashes
    return hashes, chosen, np.flatnonzero(inside), least[inside]


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *values]), kind))


def _halves(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Of texts with a full window: a digest of all words, and the chosen half windows."""
    for batch in batches:
        for rows, texts in chunks(batch, "text"):
            words = Words(texts)
            hashes, chosen, _, _ = _chosen(words, size)
            long = np.flatnonzero(np.diff(words.first) >= size)
            a, b = words.first[long], words.first[long + 1]
            digest = words.runs(a, b).view(np.int64), words.runs(a + 1, b).view(np.int64)
            parts = [np.unique(hashes[i:j][chosen[i:j]]).view(np.int64) for i, j in zip(a, b - size // 2 + 1)]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c)[rows].take(pa.array(long)) for c in ("doc_id", "row")),
                    *map(pa.array, digest),
                    _lists(parts, pa.int64()),
                ],
                ["doc_id", "row", "k1", "k2", "parts"],
            )


def _windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Full windows whose least half is repeated, with their first word's place in the text."""
    for batch in batches:
        for rows, texts in chunks(batch, "text"):
            words = Words(texts)
            _, _, starts, least = _chosen(words, size)
            known = np.unique(batch.column("parts")[rows].flatten().to_numpy()).view(np.uint64)
            starts = starts[np.isin(least, known)]
            text = np.searchsorted(words.first, starts, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c)[rows].take(pa.array(text)) for c in ("doc_id", "row")),
                    pa.array(words.runs(starts, starts + size).view(np.int64)),
                    pa.array((starts - words.first[text]).astype(np.int32)),
                ],
                ["doc_id", "row", "part", "start"],
            )


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in chunks(batch, "text"):
            words = Words(texts)
            n_words, n_removed = np.diff(words.first), np.zeros(len(texts), np.int64)
            kept = batch.column("text")[rows].cast(pa.binary()).to_pylist()
            for d, starts in enumerate(batch.column("starts")[rows].to_pylist()):
                if starts is None:
                    continue
                a, b = words.first[d], words.first[d + 1]
                edge = np.zeros(b - a + 1, np.int64)
                if starts == [WHOLE]:
                    edge[0] = 1
                else:
                    edge[starts] += 1
                    np.add.at(edge, np.array(starts) + size, -1)
                stays = np.concatenate([[False], np.cumsum(edge)[:-1] == 0, [False]]).astype(np.int8)
                turn = np.diff(stays)
                runs = zip(a + np.flatnonzero(turn == 1), a + np.flatnonzero(turn == -1) - 1)
                n_removed[d] = n_words[d] - stays.sum()
                kept[d] = b" ".join(words.data[words.start[i] : words.end[j]] for i, j in runs)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[rows],
                    pa.array(n_words.astype(np.int64)),
                    pa.array(n_removed),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "text"],
            )


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document once passages of 50 words stand in one document only."""
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " "))
    return remove_repeated_passages(read_table(spark, data_dir, "documents"), window_words=50).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )
