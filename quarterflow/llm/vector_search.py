"""Nearest vectors by cosine, with quantised products first and exact ones where needed."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterflow.sources.tables import read_table

#: Rows of the two sides of a tile.
QUERY_ROWS, VECTOR_ROWS = 2048, 8192


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, other than the query's own.

    Both tables have ``vec_id`` (bigint) and ``embedding`` (array<float>); other
    columns are ignored. Vectors that are null, zero or hold null or non-finite
    components take no part, and only vectors of one length are compared.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal
    scores go to the smaller vec_id. A query with fewer than ``k`` candidates
    gets them all; with none, it has no row.

    Of equal vectors, only the k + 1 smallest ids can be among a query's
    nearest, so the others are left out first. Then tiles of a bounded number of
    queries and vectors are compared. Both sides are rounded to 8-bit integers,
    and each product comes with a bound on its error. Pairs that may be among
    the query's nearest by that bound get their cosine in double precision, and
    the best of each tile are merged by heaps.
    """
    sound = "embedding IS NOT NULL AND vec_id IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf')) AND exists(embedding, x -> x != 0)"
    rows = lambda df: df.select("vec_id", "embedding").where(sound).withColumn("width", F.size("embedding"))
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    vectors = rows(vectors).distinct().withColumn("copy", first).where(F.col("copy") <= k + 1).drop("copy")
    queries = rows(queries).distinct()
    n_vectors, n_queries = (max(1, -(-df.count() // most)) for df, most in ((vectors, VECTOR_ROWS), (queries, QUERY_ROWS)))
    tile = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    key = ["width", "x", "y"]
    left = queries.withColumn("x", tile(n_queries)).withColumn("y", every(n_vectors))
    right = vectors.withColumn("y", tile(n_vectors)).withColumn("x", every(n_queries))
    found = (
        left.groupBy(*key)
        .cogroup(right.groupBy(*key))
        .applyInArrow(lambda a, b: _tile(a, b, k), "query_id long, vec_id long, score double")
    )
    merged = (
        found.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(lambda batches: _merged(batches, k), "query_id long, rank int, vec_id long, score double")
    )
    return merged


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("vec_id").to_numpy()
    flat = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, flat.reshape(len(ids), -1).astype(np.float64)


def _rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit components, their scale, and the length of what rounding took away."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    whole = np.rint(unit / scale).astype(np.int8)
    return whole, scale[:, 0], np.sqrt(((unit - whole * scale) ** 2).sum(axis=1))


def _tile(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """The best ``k`` vectors of a tile for each of its queries."""
    out: list[np.ndarray] = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    if left.num_rows and right.num_rows:
        q_ids, q = _matrix(left)
        v_ids, v = _matrix(right)
        order = np.argsort(v_ids, kind="stable")
        v_ids, v = v_ids[order], v[order]
        q_norm, v_norm = (_norms(m) for m in (q, v))
        q8, q_scale, q_lost = _rounded(q / q_norm[:, None])
        v8, v_scale, v_lost = _rounded(v / v_norm[:, None])
        v8 = v8.astype(np.float32).T.copy()  # sums of 8-bit products are whole numbers that a float holds exactly
        found = []
        for begin in range(0, len(q), 128):
            part = slice(begin, begin + 128)
            near = (q8[part].astype(np.float32) @ v8) * (q_scale[part, None] * v_scale)
            # |uv - u'v'| <= |u - u'||v| + |u'||v - v'|, and |u'| <= 1 + |u - u'|
            off = q_lost[part, None] + (1 + q_lost[part, None]) * v_lost + 1e-6
            near[q_ids[part, None] == v_ids] = -np.inf
            least = near - off
            if least.shape[1] > k:
                least = np.partition(least, -k, axis=1)[:, -k:]
            row, col = np.nonzero((near + off >= least.min(axis=1, keepdims=True)) & (near > -np.inf))
            score = _dots(q[begin + row], v[col]) / (q_norm[begin + row] * v_norm[col])
            order = np.lexsort((v_ids[col], -score, row))
            row, col, score = row[order], col[order], score[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            best = rank < k
            found.append((q_ids[begin + row[best]], v_ids[col[best]], score[best]))
        out = [np.concatenate(c) for c in zip(*found)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), out)))


def _dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=1)


def _norms(m: np.ndarray) -> np.ndarray:
    return np.sqrt(_dots(m, m))


def _merged(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Keep each query's best rows in a heap of ``k``; rows come sorted by query."""
    names = ["query_id", "rank", "vec_id", "score"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.float64()]
    query, heap, out = None, [], []

    def close() -> None:
        out.extend((query, i + 1, -v, s) for i, (s, v) in enumerate(sorted(heap, reverse=True)))

    for batch in batches:
        for q, v, s in zip(*(batch.column(c).to_pylist() for c in ("query_id", "vec_id", "score"))):
            if q != query:
                close()
                query, heap = q, []
            (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (s, -v))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)
            out.clear()
    close()
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)
