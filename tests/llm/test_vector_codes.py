"""Vector codes against plain rounds that compare every part with every entry."""

import math

import numpy as np
import pytest

from quarterflow.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(vectors: list[tuple[int, list[float]]], n_parts: int, n_entries: int, rounds: int):
    cut = lambda v: [tuple(math.floor(4096 * float(np.float32(x))) for x in part) for part in np.array_split(v, n_parts)]
    whole = sorted((i, cut(v)) for i, v in vectors)
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[parts[p] for _, parts in whole[:n_entries]] for p in range(n_parts)]
    nearest = lambda: [[min((distance(v[p], e), j) for j, e in enumerate(books[p])) for p in range(n_parts)] for _, v in whole]
    for _ in range(rounds):
        found = nearest()
        for p in range(n_parts):
            for j in range(len(books[p])):
                own = [v[p] for (_, v), f in zip(whole, found) if f[p][1] == j]
                if own:
                    books[p][j] = tuple(sum(c) // len(own) for c in zip(*own))
    return [(i, bytes(j for _, j in f), sum(d for d, _ in f)) for (i, _), f in zip(whole, nearest())], books


@pytest.mark.parametrize("n_entries, spread", [(5, 1.0), (16, 0.01), (16, 8.0)])
def test_codes_match_plain_rounds(spark, n_entries, spread):
    rng = np.random.default_rng(n_entries)
    centres = rng.normal(size=(12, 8))
    vectors = [(i, (centres[i % 12] + spread * rng.normal(size=8)).astype(np.float32).tolist()) for i in range(400)]
    vectors += [(500 + i, vectors[3][1]) for i in range(150)] + [vectors[7]]
    odd = [(-1, None), (-2, [None] * 8), (-3, [float("nan")] * 8), (-4, [float("inf")] * 8), (-5, [])]
    table = spark.createDataFrame([(i, v, None, "x") for i, v in vectors + odd], SCHEMA).repartition(3)
    codes, books = compress_vectors(table, keep=["label"], n_parts=4, n_entries=n_entries)
    want, want_books = plain(vectors, 4, n_entries, 6)
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in codes.collect()) == sorted(want)
    assert [[tuple(e) for e in part] for part in books.tolist()] == want_books


def test_fewer_vectors_than_entries_have_no_error(spark):
    rows = [(i, [float(i), 0.5, -0.25, i / 3], i, "") for i in range(3)]
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), n_parts=2)
    assert {(r.vec_id, r.error) for r in codes.collect()} == {(0, 0), (1, 0), (2, 0)} and books.shape == (2, 3, 2)


def test_empty_table_and_uneven_vectors(spark):
    codes, books = compress_vectors(spark.createDataFrame([], SCHEMA), keep=["label"])
    assert codes.columns == ["vec_id", "label", "code", "error"] and codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 9, 1, "")], SCHEMA))
