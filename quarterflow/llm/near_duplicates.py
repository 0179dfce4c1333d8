"""Near-duplicate documents by an LSH forest over MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterflow.llm.components import connected_components
from quarterflow.llm.sizes import in_small_batches, join_checked
from quarterflow.llm.word_hashes import Words, chunks, constants, mix
from quarterflow.session import checkpointed
from quarterflow.sources.tables import read_table

#: Orders of the signature, and MinHash values that two texts share at least to be neighbours in one.
TREES, DEPTH = 20, 3
SIGNATURE = TREES * DEPTH
#: Following rows that a row is compared with in each order. Longer runs of one prefix are sorted again.
REACH = 64
#: Further orders of a long run, by the values that follow its prefix.
SPLITS = 3
#: Texts of one block, and their shingles, that are compared with each other in one task.
TILE, TILE_SHINGLES = 400, 2_000_000
SKETCH = "doc_id long, n_shingles long, k1 long, k2 long, prefixes array<long>, signature binary"


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are alike.

    Two documents are linked if their shingles' Jaccard similarity is at least
    ``percent``. Words are compared with A-Z in lower case. A text of fewer than
    ``shingle_words`` words is one shingle; null and empty texts have none and
    are linked with nothing.

    Takes ``doc_id`` (bigint) and ``text``, ignores other columns, and returns a
    row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id that links lead to) and ``kept`` (doc_id = component_id). Rows that
    repeat a doc_id get a row each. A null doc_id is in no group: its
    component_id is null and it is kept.

    1. Equal shingle sets are one class from here on, so copies cost nothing.
    2. Each class enters 20 sorted orders of its signature. Neighbours there
       share the longest prefixes. Neighbours whose signatures agree by half tie
       blocks of texts. Where more texts share a prefix than are compared, they join
       the block that has half of them. If none has, they enter three further orders
       by the values that follow, so crowded regions are compared at a greater depth.
    3. In each block, the full sets of all pairs are compared, in tiles of a
       bounded size, and only links that tie texts together are kept.

    A text may be of any length; one alone is held in memory at once with its set.
    """
    sketches = checkpointed(
        in_small_batches(documents)
        .select("doc_id", "text")
        .mapInArrow(lambda batches: _sketch(batches, shingle_words), SKETCH)
    )
    named = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = checkpointed(named.groupBy("k1", "k2", "n_shingles").agg(F.min("doc_id").alias("node")))
    nodes = classes.groupBy("node").agg(F.max("n_shingles").alias("n_shingles"))
    entered = checkpointed(
        named.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "signature", "prefixes")
    )
    forest = entered.select("doc_id", "signature", F.posexplode("prefixes").alias("tree", "prefix")).select(
        "doc_id", "prefix", _turned("signature", f"{DEPTH} * tree").alias("rest"), F.lit(DEPTH).alias("used")
    )
    blocks = _blocks(forest).join(nodes, "node")
    links = _confirmed(documents, blocks, shingle_words, percent)
    linked = connected_components(links)
    groups = classes.join(linked, "node", "left").select(
        "k1", "k2", "n_shingles", F.coalesce("component", "node").alias("component")
    )
    return (
        sketches.join(groups, ["k1", "k2", "n_shingles"], "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _turned(signature: str, by: str) -> Column:
    """The signature, beginning with the value at place ``by``."""
    return F.expr(f"concat(substring({signature}, {by} + 1), substring({signature}, 1, {by}))")


def _blocks(forest: DataFrame) -> DataFrame:
    """Components of texts that are alike by their signatures.

    ``forest`` has a row per text and order: ``doc_id``, the hashed ``prefix``, the
    signature from there on (``rest``), and how many of its values are ``used`` up.
    """
    known = None
    while True:
        sizes = forest.groupBy("prefix").agg(F.count("*").alias("n"))
        long = checkpointed(sizes.where(F.col("n") > REACH).select("prefix", F.lit(True).alias("long")))
        forest = join_checked(forest, long, "prefix", "left")
        # short runs stay in one task each, long ones may spread over several
        found = (
            forest.repartitionByRange("prefix", F.when(F.col("long"), F.col("rest")))
            .sortWithinPartitions("prefix", "rest")
            .select("doc_id", "prefix", "rest")
            .mapInArrow(_neighbours, "a long, b long")
        )
        blocks = checkpointed(connected_components(found if known is None else known.union(found)))
        if long.isEmpty():
            return blocks
        ties, forest = _deeper(forest.where("long").drop("long"), blocks)
        # blocks as stars need fewer rounds than the edges that they came from
        known = blocks.select(F.col("node").alias("a"), F.col("component").alias("b")).union(ties)
        if forest.isEmpty():
            return blocks if ties.isEmpty() else checkpointed(connected_components(known))


def _deeper(runs: DataFrame, blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is left to do in long runs that hold texts of several blocks.

    Where one block has half of a run, the others join it: the first result has
    these edges. All other runs are sorted by further values of the signature:
    the second result has their rows.
    """
    named = runs.join(blocks.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
    parts = checkpointed(
        named.groupBy("prefix", F.coalesce("component", "doc_id").alias("a")).agg(F.count("*").alias("n"))
    )
    apart = checkpointed(
        parts.groupBy("prefix")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"), (2 * F.max("n") >= F.sum("n")).alias("joined"))
        .where("b < last")
    )
    ties = join_checked(parts, apart.where("joined").select("prefix", "b"), "prefix").select("a", "b").where("a > b")
    rows = (
        join_checked(runs, apart.where("NOT joined").select("prefix"), "prefix", "left_semi")
        .withColumn("by", F.explode(F.sequence(F.lit(DEPTH), F.lit(DEPTH * SPLITS), F.lit(DEPTH))))
        .where(F.col("used") + F.col("by") <= SIGNATURE)
        .withColumn("rest", _turned("rest", "by"))
        .select(
            "doc_id",
            F.xxhash64("prefix", "by", F.substring("rest", 1, DEPTH)).alias("prefix"),
            "rest",
            (F.col("used") + F.col("by")).alias("used"),
        )
    )
    return checkpointed(ties.distinct()), checkpointed(rows)


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingle hashes of each text in turn, and where each text's begin (length + 1 entries)."""
    n = np.diff(words.first)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(count)])
    start = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], count)
    out = words.runs(start, start + np.repeat(np.minimum(n, size), count))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        out[a:b].sort()
    return out, first


def _distinct(sorted_hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    new = np.ones(len(sorted_hashes), bool)
    new[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    return sorted_hashes[new], np.concatenate([[0], np.cumsum(new)])[first]


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """For each text: set size, digest of the set, and its signature with the prefixes of all orders."""
    flips, factors = constants(SIGNATURE, 2), constants(SIGNATURE, 3)
    weights = constants(DEPTH, 4)
    for batch in batches:
        for rows, texts in chunks(batch, "text"):
            hashes, first = _distinct(*_shingles(Words(texts, lower=True), size))
            n = np.diff(first)
            some = n > 0
            least = np.zeros((len(texts), SIGNATURE), np.uint64)
            digest = np.zeros((len(texts), 2), np.uint64)
            if some.any():
                begin = first[:-1][some]
                for k in range(SIGNATURE):
                    least[some, k] = np.minimum.reduceat((hashes ^ flips[k]) * factors[k], begin)
                for k in range(2):
                    digest[some, k] = np.add.reduceat(mix(hashes ^ flips[k]), begin)
            prefixes = mix(
                (least.reshape(-1, TREES, DEPTH) * weights).sum(axis=2, dtype=np.uint64)
                + np.arange(TREES, dtype=np.uint64)
            )
            signature = np.ascontiguousarray((least >> np.uint64(16)).astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[rows],
                    pa.array(n.astype(np.int64)),
                    *(pa.array(np.ascontiguousarray(digest[:, k]).view(np.int64)) for k in range(2)),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(texts) + 1, dtype=np.int32) * TREES),
                        pa.array(prefixes.view(np.int64).ravel()),
                    ),
                    pa.array([bytes(s) for s in signature], pa.binary()),
                ],
                ["doc_id", "n_shingles", "k1", "k2", "prefixes", "signature"],
            )


def _spanning(n: int, steps: Iterator[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
    """Of the given edges between ``n`` nodes, those that tie two parts that earlier ones had not."""
    part, kept = np.arange(n), []
    for a, b in steps:
        apart = part[a] != part[b]
        for i, j in zip(a[apart].tolist(), b[apart].tolist()):
            if part[i] != part[j]:
                part[part == part[j]] = part[i]
                kept.append((i, j))
    return kept


def _edges(ids: np.ndarray, kept: list[tuple[int, int]]) -> pa.RecordBatch:
    at = np.array(kept, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[at[:, 0]]), pa.array(ids[at[:, 1]])], ["a", "b"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges between sorted rows at most REACH apart that share a prefix and half of their signatures."""
    ids, prefix, rest = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, SIGNATURE), np.uint8)
    for batch in batches:
        if not batch.num_rows:
            continue
        signature = b"".join(batch.column("rest").to_pylist())
        ids = np.concatenate([ids[-REACH:], batch.column("doc_id").to_numpy()])
        prefix = np.concatenate([prefix[-REACH:], batch.column("prefix").to_numpy()])
        rest = np.concatenate([rest[-REACH:], np.frombuffer(signature, np.uint8).reshape(-1, SIGNATURE)])

        def steps(prefix=prefix, rest=rest):
            for apart in range(1, REACH + 1):
                at = np.flatnonzero(prefix[apart:] == prefix[:-apart])
                if not len(at):
                    return
                alike = (rest[at] == rest[at + apart]).sum(axis=1) * 2 >= SIGNATURE
                yield at[alike], at[alike] + apart

        yield _edges(ids, _spanning(len(ids), steps()))


def _confirmed(documents: DataFrame, blocks: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between texts of one block, by their full shingle sets."""
    tiles = F.ceil(F.greatest(F.count("*") / TILE, F.sum("n_shingles") / TILE_SHINGLES))
    sizes = blocks.groupBy("component").agg(tiles.alias("tiles"))
    members = blocks.join(sizes, "component").select(
        F.col("node").alias("doc_id"), "component", "tiles", F.expr("pmod(xxhash64(node), tiles)").alias("tile")
    )
    texts = join_checked(documents.select("doc_id", "text"), members, "doc_id")
    sets = texts.mapInArrow(
        lambda batches: _sets(batches, shingle_words),
        "doc_id long, component long, tiles long, tile long, shingles binary",
    )
    tiled = sets.select(
        "doc_id", "component", "tile", "shingles", F.explode(F.expr("sequence(0L, tiles - 1)")).alias("other")
    ).select("doc_id", "component", F.least("tile", "other").alias("x"), F.greatest("tile", "other").alias("y"), "shingles")
    return (
        tiled.repartition("component", "x", "y")
        .sortWithinPartitions("component", "x", "y")
        .mapInArrow(lambda batches: _links(batches, percent), "a long, b long")
    )


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in chunks(batch, "text"):
            hashes, first = _distinct(*_shingles(Words(texts, lower=True), size))
            sets = [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            kept = [batch.column(c)[rows] for c in ("doc_id", "component", "tiles", "tile")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sets, pa.binary())], ["doc_id", "component", "tiles", "tile", "shingles"]
            )


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with the same component and tiles."""
    key, ids, sets = None, [], []
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("component", "x", "y", "doc_id", "shingles")]
        for c, x, y, doc, shingles in zip(*columns):
            if (c, x, y) != key:
                yield _linked(ids, sets, percent)
                key, ids, sets = (c, x, y), [], []
            ids.append(doc)
            sets.append(np.frombuffer(shingles, np.uint64))
    yield _linked(ids, sets, percent)


def _linked(ids: list[int], sets: list[np.ndarray], percent: int) -> pa.RecordBatch:
    n = np.array([len(s) for s in sets], np.int64)
    common = common_counts(sets)
    alike = np.triu(100 * common >= percent * (n[:, None] + n[None, :] - common), 1)
    return _edges(np.array(ids, np.int64), _spanning(len(ids), iter([np.nonzero(alike)])))


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets (sorted arrays without repeats)."""
    n = len(sets)
    common = np.zeros((n, n), np.int64)
    if n < 2:
        return common
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    code = np.cumsum(new) - 1
    shared = np.bincount(code)[code] > 1
    owner, code = owner[shared], np.cumsum(new[shared]) - 1
    width = max(1, (1 << 22) // n)
    for begin in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        a, b = np.searchsorted(code, [begin, begin + width])
        has = np.zeros((n, width), np.float32)
        has[owner[a:b], code[a:b] - begin] = 1
        common += (has @ has.T).astype(np.int64)
    return common


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of four words at 80 percent."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, percent=80)
