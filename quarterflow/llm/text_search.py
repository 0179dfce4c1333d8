"""Exact BM25 search for texts of any length, by scoring blocks of documents with groups of queries."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterflow.llm.sizes import in_small_batches
from quarterflow.llm.word_hashes import Words, chunks
from quarterflow.session import checkpointed
from quarterflow.sources.tables import read_table

K1, B = 1.2, 0.75
#: Terms of queries that are sent to the executors at once, about 30 bytes each.
SENT_TERMS = 2_000_000
#: Queries and documents that are scored at once, and terms of those documents.
GROUP, DOCUMENTS, POSTINGS = 1024, 1024, 1 << 20
#: A term that this share of a block's pairs have in common is summed by matrix product, others pair by pair.
COMMON = 1 / 400
#: Pairs summed at once, so few that what is worked out for them stays in the processor's cache.
PAIRS = 1 << 16
#: Documents are searched in parts that end at these 64ths of them. A part only returns what may still be
#: among the best, so tasks return up to about 80 rows a query for each, however many tasks there are.
PARTS = (1, 8, 64)
#: Tasks for the first part, which has nothing to compare with.
FIRST_TASKS = 16
TERMS = "doc_id long, term long, times long, words long"
#: Less than any score of a document that has one of the terms.
NOTHING = np.finfo(np.float64).tiny


class Lists(NamedTuple):
    """For each of some terms (``codes``, sorted) the rows from ``first[i]`` to ``first[i + 1]`` that have it."""

    codes: np.ndarray
    first: np.ndarray
    rows: np.ndarray


class Queries(NamedTuple):
    """The terms asked for, sorted, with their rarity; the ids and terms of each group of queries.

    Scores are rounded to multiples of ``step``, a power of two so large that
    their sums are exact, and so the same in any order.
    """

    terms: np.ndarray
    idf: np.ndarray
    step: float
    groups: list[tuple[np.ndarray, Lists]]


def _lists(codes: np.ndarray, rows: np.ndarray) -> Lists:
    """Lists of rows by code; ``codes`` is sorted."""
    found, first = np.unique(codes, return_index=True)
    return Lists(found, np.append(first, len(codes)), rows)


def _queries(query_ids: np.ndarray, terms: np.ndarray, idf: np.ndarray) -> Queries:
    asked, at, code = np.unique(terms, return_index=True, return_inverse=True)
    ids, row = np.unique(query_ids, return_inverse=True)
    largest = np.bincount(row, idf).max(initial=1.0) * (K1 + 1)
    order = np.lexsort((code, row // GROUP))
    ends = np.searchsorted(row[order] // GROUP, np.arange(-(-len(ids) // GROUP) + 1))
    groups = [
        (ids[g * GROUP : (g + 1) * GROUP], _lists(code[own], (row[own] % GROUP).astype(np.int32)))
        for g, own in enumerate(order[a:b] for a, b in zip(ends[:-1], ends[1:]))
    ]
    return Queries(asked, idf[at], 2.0 ** (math.ceil(math.log2(largest)) - 52), groups)


def _ranges(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers from ``first[i]`` to ``first[i] + n[i] - 1`` for each i in turn."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def _scores(queries: Lists, n_queries: int, docs: Lists, scores: np.ndarray, n_docs: int) -> np.ndarray:
    """The score of every document of a block (columns) for every query of a group (rows)."""
    out = np.zeros((n_queries, n_docs))
    _, q, d = np.intersect1d(queries.codes, docs.codes, assume_unique=True, return_indices=True)
    q_first, q_n = queries.first[q], queries.first[q + 1] - queries.first[q]
    d_first, d_n = docs.first[d], docs.first[d + 1] - docs.first[d]
    common = q_n * d_n > COMMON * out.size
    dense = np.flatnonzero(common)
    for some in (dense[i : i + GROUP] for i in range(0, len(dense), GROUP)):
        has, worth = np.zeros((n_queries, len(some))), np.zeros((len(some), n_docs))
        has[queries.rows[_ranges(q_first[some], q_n[some])], np.repeat(np.arange(len(some)), q_n[some])] = 1
        at = _ranges(d_first[some], d_n[some])
        worth[np.repeat(np.arange(len(some)), d_n[some]), docs.rows[at]] = scores[at]
        out += has @ worth
    rare = ~common
    at = _ranges(d_first[rare], d_n[rare])
    first, n = np.repeat(q_first[rare], d_n[rare]), np.repeat(q_n[rare], d_n[rare])
    # arrays made from unpickled ones keep a data type object of their own, with which np.add.at is several times slower
    worth = scores[at].astype(np.float64)
    begin, column = queries.rows.astype(np.int64) * n_docs, docs.rows[at]
    ends = np.cumsum(n)
    cuts = np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, PAIRS), side="right")
    for a, b in zip(cuts, [*cuts[1:], len(n)]):
        pairs = begin[_ranges(first[a:b], n[a:b])] + np.repeat(column[a:b], n[a:b])
        np.add.at(out.reshape(-1), pairs, np.repeat(worth[a:b], n[a:b]))
    return out


class Best:
    """The ``k`` best documents so far for each query of a group, equal scores to the smaller id.

    Scores below a query's ``least`` are left out.
    """

    def __init__(self, ids: np.ndarray, k: int, least: np.ndarray) -> None:
        self.ids, self.k, self.least = ids, k, least.copy()
        self.rows, self.scores, self.docs = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """Take in the scores of more documents (columns); a query's own document is skipped."""
        own = np.minimum(np.searchsorted(self.ids, docs), len(self.ids) - 1)
        same = np.flatnonzero(self.ids[own] == docs)
        scores[own[same], same] = 0
        few = np.flatnonzero(self.least == NOTHING)
        if len(few) and len(docs) >= self.k:
            self.least[few] = np.maximum(np.partition(scores[few], -self.k, axis=1)[:, -self.k], NOTHING)
        row, at = np.nonzero(scores >= self.least[:, None])
        if not len(row):
            return
        rows = np.concatenate([self.rows, row])
        found = np.concatenate([self.scores, scores[row, at]])
        ids = np.concatenate([self.docs, docs[at]])
        order = np.lexsort((ids, -found, rows))
        rows = rows[order]
        nth = np.arange(len(rows)) - np.searchsorted(rows, rows)
        kept = order[nth < self.k]
        self.rows, self.scores, self.docs = rows[nth < self.k], found[kept], ids[kept]
        last = nth == self.k - 1
        self.least[rows[last]] = found[order[last]]


def term_counts(documents: DataFrame) -> DataFrame:
    """How often each word (by its hash, A-Z in lower case) occurs in each document, and the document's words."""
    return documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(_count, TERMS)


def _counted(batch: pa.RecordBatch) -> Iterator[tuple[slice, int, np.ndarray, np.ndarray, int]]:
    for rows, texts in chunks(batch, "text"):
        words = Words(texts, lower=True)
        for d, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
            terms, times = np.unique(words.hashes[a:b].view(np.int64), return_counts=True)
            yield rows.start + d, terms, times, b - a


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        rows = list(_counted(batch))
        for some in (rows[i : i + 500] for i in range(0, len(rows), 500)):
            sizes = [len(terms) for _, terms, _, _ in some]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(ids[[i for i, *_ in some]], sizes)),
                    pa.array(np.concatenate([terms for _, terms, _, _ in some])),
                    pa.array(np.concatenate([times for _, _, times, _ in some])),
                    pa.array(np.repeat(np.array([n for *_, n in some], np.int64), sizes)),
                ],
                ["doc_id", "term", "times", "words"],
            )


def document_frequencies(documents: DataFrame) -> DataFrame:
    """The number of documents that hold each term, counted in every task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [terms for _, terms, _, _ in _counted(batch)]
            found, times = np.unique(np.concatenate([np.empty(0, np.int64), *terms]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], ["term", "df"])

    counted = documents.where("doc_id IS NOT NULL").select("text").mapInArrow(run, "term long, df long")
    return counted.groupBy("term").agg(F.sum("df").alias("df"))


def search(documents: DataFrame, queries: DataFrame, k: int = 10, query_terms: int | None = None) -> DataFrame:
    """The ``k`` documents with the highest BM25 score for each query.

    ``documents`` and ``queries`` have ``doc_id`` (bigint) and ``text``; other
    columns are ignored. A query looks for documents like its text, by every
    distinct word of it; with ``query_terms``, by that many words with the
    largest product of occurrences and rarity. A document with the query's own
    id is left out. Returns ``query_id``, ``rank`` (from 1), ``doc_id`` and
    ``score``; equal scores go to the smaller doc_id, and documents without any
    of the terms have no row. Rows with a null id, and queries without words,
    find nothing and are not found.

    Every task scores its own documents with statistics of all documents, so the
    tasks' best can be merged as they are. Queries are sent in blocks of about
    two million terms; every block scores each document once.
    """
    in_small_batches(documents)
    words = F.size(F.split(F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")), " "))
    words = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), words).otherwise(0)
    count, mean = documents.where("doc_id IS NOT NULL").agg(F.count("*"), F.avg(F.coalesce(words, F.lit(0)))).first()
    rarity = F.log1p((F.lit(count) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    asked = term_counts(queries).join(document_frequencies(documents), "term").select(
        F.col("doc_id").alias("query_id"), "term", rarity.alias("idf"), (F.col("times") * rarity).alias("weight")
    )
    if query_terms is not None:
        first = Window.partitionBy("query_id").orderBy(F.desc("weight"), "term")
        asked = asked.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= query_terms)
    terms = checkpointed(asked.select("query_id", "term", "idf").distinct())
    blocks = max(1, -(-terms.count() // SENT_TERMS))
    found = None
    for block in range(blocks):
        rows = terms.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow()
        sent = _queries(*(rows.column(c).to_numpy() for c in ("query_id", "term", "idf")))
        part = _search_parts(documents.where("doc_id IS NOT NULL").select("doc_id", "text"), sent, mean or 1.0, k)
        found = part if found is None else found.union(part)
    return found.select("query_id", "rank", "doc_id", "score")


def _search_parts(documents: DataFrame, queries: Queries, mean: float, k: int) -> DataFrame:
    """The best documents for each query, part by part; each part starts from the scores that the earlier ones reached."""
    sent = documents.sparkSession.sparkContext.broadcast(queries)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS[-1]))
    least = [np.full(len(ids), NOTHING) for ids, _ in queries.groups]
    best = None
    for begin, end in zip((0, *PARTS), PARTS):
        part = documents.where((place >= begin) & (place < end))
        if best is None:
            part = part.repartition(FIRST_TASKS)
        else:
            last = best.where(F.col("rank") == k).select("query_id", "score").orderBy("query_id").toArrow()
            full, scores = last.column("query_id").to_numpy(), last.column("score").to_numpy()
            for (ids, _), reached in zip(queries.groups, least):
                own = np.isin(full, ids)
                reached[np.searchsorted(ids, full[own])] = scores[own]
        found = part.mapInArrow(
            lambda batches, least=least: _search_shard(batches, sent.value, least, mean, k),
            "query_id long, doc_id long, score double",
        )
        best = checkpointed(_ranked(found if best is None else found.union(best.drop("rank")), k))
    sent.destroy()
    return best


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query, with their rank."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _search_shard(
    batches: Iterator[pa.RecordBatch], queries: Queries, least: list[np.ndarray], mean: float, k: int
) -> Iterator[pa.RecordBatch]:
    best = [Best(ids, k, reached) for (ids, _), reached in zip(queries.groups, least)]
    for docs, codes, rows, weights in _blocks(batches, queries.terms, mean):
        order = np.argsort(codes, kind="stable")
        lists = _lists(codes[order], rows[order])
        scores = np.rint(queries.idf[codes[order]] * weights[order] / queries.step) * queries.step
        for (ids, asked), so_far in zip(queries.groups, best):
            so_far.add(_scores(asked, len(ids), lists, scores, len(docs)), docs)
    for b in best:
        yield pa.RecordBatch.from_arrays(
            [pa.array(b.ids[b.rows]), pa.array(b.docs), pa.array(b.scores)], ["query_id", "doc_id", "score"]
        )


def _blocks(batches: Iterator[pa.RecordBatch], asked: np.ndarray, mean: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids of some documents, and for each of their terms that is asked for its place, document and weight."""
    docs, codes, weights, size = [], [], [], 0

    def block() -> tuple[np.ndarray, ...]:
        rows = np.repeat(np.arange(len(docs)), [len(c) for c in codes])
        return np.array(docs, np.int64), np.concatenate(codes), rows, np.concatenate(weights)

    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for i, terms, times, n in _counted(batch) if len(asked) else ():
            code = np.minimum(np.searchsorted(asked, terms), len(asked) - 1)
            hit = asked[code] == terms
            times = times[hit]
            docs.append(ids[i])
            codes.append(code[hit])
            weights.append(times * (K1 + 1) / (times + K1 * (1 - B + B * n / mean)))
            size += len(times)
            if len(docs) == DOCUMENTS or size >= POSTINGS:
                yield block()
                docs, codes, weights, size = [], [], [], 0
    if docs:
        yield block()


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like every fiftieth one, by BM25 over all documents."""
    documents = read_table(spark, data_dir, "documents")
    return search(documents, documents.where("doc_id % 50 = 0"), k=10)
