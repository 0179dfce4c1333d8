"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a learned codebook."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterflow.llm.groups import join_groups
from quarterflow.session import checkpointed, fresh_dir
from quarterflow.sources.tables import read_table

SCALE = 4096
#: Whole components below this give squared distances that 64-bit integers hold.
LARGEST = 1 << 28
STATE = "entry array<smallint>, stamp array<smallint>, bound array<int>"


class Codebooks:
    """The codebook of every round so far, by round, part, entry and position."""

    def __init__(self, first: np.ndarray) -> None:
        self.rounds = first[None]

    def add(self, sums: np.ndarray, counts: np.ndarray) -> bool:
        """Move each entry to the floored mean of its parts; says whether any entry moved."""
        last = self.rounds[-1]
        following = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], last)
        self.rounds = np.concatenate([self.rounds, following[None]])
        return bool((following != last).any())

    def others_moved(self) -> np.ndarray:
        """By round, part and entry: how far at most any other entry has come since that round.

        This is the distance between where an entry was and where it is, which is
        shorter than the way it took.
        """
        net = self.rounds[-1] - self.rounds
        moved = np.ceil(np.sqrt((net * net).sum(axis=3))).astype(np.int64) + 1
        return np.stack([np.delete(moved, j, axis=2).max(axis=2, initial=0) for j in range(moved.shape[2])], axis=2)


def assign(
    parts: np.ndarray, entry: np.ndarray, stamp: np.ndarray, bound: np.ndarray, books: Codebooks, moved: np.ndarray
) -> np.ndarray:
    """Bring the state of some vectors up to the newest codebook and return the squared distance of each part.

    ``bound`` is what every entry but the part's own was away at least in round
    ``stamp``. Less what those entries have moved since, it still holds. Only
    where the own entry isn't nearer than that are all distances computed again.
    """
    now, place = books.rounds[-1], np.arange(parts.shape[1])
    apart = parts - now[place, entry]
    distance = (apart * apart).sum(axis=2)
    left = np.maximum(bound - moved[stamp, place, entry], 0)
    for p in place:
        rows = np.flatnonzero(distance[:, p] >= left[:, p] ** 2)
        apart = parts[rows, p, None] - now[p]
        every = (apart * apart).sum(axis=2)
        nearest = every.argmin(axis=1)
        entry[rows, p], distance[rows, p] = nearest, every[np.arange(len(rows)), nearest]
        every[np.arange(len(rows)), nearest] = np.iinfo(np.int64).max
        others = np.sqrt(every.min(axis=1)).astype(np.int64) - 1
        bound[rows, p] = np.clip(others, 0, np.iinfo(np.int32).max)
        stamp[rows, p] = len(books.rounds) - 1
    return distance


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows, -1)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), kind))


def _assigned(rows: DataFrame, books: Codebooks, final: bool) -> DataFrame:
    """All rows with their state for the newest codebook.

    Until the last time, the first row of each batch carries the batch's sums
    and numbers of parts by entry, from which the next codebook comes.
    """
    shared = rows.sparkSession.sparkContext.broadcast((books, books.others_moved()))
    passed = ["vec_id", "kept"] if final else ["vec_id", "kept", "whole"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, moved = shared.value
        _, n_parts, n_entries, width = books.rounds.shape
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                some = batch.slice(at, 2000)
                n = some.num_rows
                sizes = some.column("whole").value_lengths().to_numpy()
                if (sizes != n_parts * width).any():
                    raise ValueError(f"vectors must all have {n_parts * width} components")
                parts = _matrix(some.column("whole"), n).reshape(n, n_parts, width)
                if np.abs(parts).max() >= LARGEST:
                    raise ValueError(f"components must be smaller than {LARGEST // SCALE}")
                entry, stamp, bound = (_matrix(some.column(c), n) for c in ("entry", "stamp", "bound"))
                distance = assign(parts, entry, stamp, bound, books, moved)
                columns = {c: some.column(c) for c in passed}
                if final:
                    columns["code"] = pa.array([row.tobytes() for row in entry.astype(np.uint8)], pa.binary())
                    columns["error"] = pa.array(distance.sum(axis=1))
                else:
                    chosen = entry[:, :, None] == np.arange(n_entries)
                    sums = np.einsum("npe,npw->pew", chosen.astype(np.int64), parts)
                    totals = np.concatenate([sums.ravel(), chosen.sum(axis=0).ravel()]).tolist()
                    columns["entry"] = _lists(entry, pa.int16())
                    columns["stamp"] = _lists(stamp, pa.int16())
                    columns["bound"] = _lists(bound, pa.int32())
                    columns["totals"] = pa.array([totals] + [None] * (n - 1), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*passed).schema)
    return rows.mapInArrow(run, f"{kept}, " + ("code binary, error long" if final else f"{STATE}, totals array<long>"))


def compress_vectors(
    vectors: DataFrame, keep: Sequence[str] = (), n_parts: int = 8, n_entries: int = 16, rounds: int = 6
) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks for the parts of vectors, and replace each part by its nearest entry.

    Takes ``vec_id`` (bigint), ``embedding`` and the columns named in ``keep``,
    and ignores others. Components are multiplied by 4,096 and rounded down, and
    vectors are cut into ``n_parts`` equal parts. Each part has a codebook of at
    most 256 entries. It starts from the vectors with the smallest ids; in each
    round every part goes to its nearest entry (the first of several), and each
    entry moves to the rounded-down mean of its parts.

    Returns a row per vector with ``vec_id``, ``keep``, ``code`` (a byte per
    part) and ``error`` (squared distances to the entries, summed over parts),
    and the codebooks as integers by part, entry and position. Vectors that are
    null, empty or hold null or non-finite components are left out; an empty
    table gives no rows and no entries. Repeated rows and ids count like any
    other. Vectors of several lengths, and components from 65,536 on, are an
    error.

    Distances are integers, so the result does not depend on how the rows are
    spread. The state that spares a part the comparison with all entries goes
    with its vector from round to round, in a table per round in the shared
    folder. Only sums by entry reach Spark's driver.
    """
    spark = vectors.sparkSession
    sound = "size(embedding) > 0 AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf'))"
    whole = f"transform(embedding, x -> CAST(floor(CAST(x AS DOUBLE) * {SCALE}) AS INT)) AS whole"
    none = [f"array_repeat(CAST(0 AS {kind}), {n_parts}) AS {c}" for c, kind in
            (("entry", "SMALLINT"), ("stamp", "SMALLINT"), ("bound", "INT"))]
    kept = F.struct(F.lit(0).alias("_"), *keep).alias("kept")
    rows = vectors.where(f"embedding IS NOT NULL AND {sound}").select("vec_id", kept, F.expr(whole), *map(F.expr, none))
    first = [r.whole for r in rows.select("vec_id", "whole").orderBy("vec_id", "whole").limit(n_entries).collect()]
    if not first:
        return rows.selectExpr("vec_id", "kept.*", "binary('') AS code", "0L AS error").drop("_"), np.empty((n_parts, 0, 0), int)
    if len({len(v) for v in first}) > 1 or len(first[0]) % n_parts:
        raise ValueError(f"vectors must have one length, a multiple of {n_parts}")
    books = Codebooks(np.array(first, np.int64).reshape(len(first), n_parts, -1).transpose(1, 0, 2))
    folder = fresh_dir(spark, "codes")
    for n in range(rounds):
        _assigned(rows, books, final=False).write.parquet(f"{folder}/{n}")
        rows = spark.read.parquet(f"{folder}/{n}")
        totals = rows.where("totals IS NOT NULL").select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("n"))
        flat = np.array([r.n for r in sorted(totals.collect(), key=lambda r: r.pos)], np.int64)
        shape = books.rounds.shape[1:]
        sums, counts = flat[: np.prod(shape)].reshape(shape), flat[np.prod(shape) :].reshape(shape[:2])
        if not books.add(sums, counts):
            break  # no entry moves any more, in this round or a later one
    return _assigned(rows, books, final=True).select("vec_id", "kept.*", "code", "error").drop("_"), books.rounds[-1]


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's code and error, the error of all vectors with its label, and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, data_dir, "embeddings"), keep=["label"])
    codes = checkpointed(codes)
    errors = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("vectors"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_groups(codes, checkpointed(errors), ["label"], "vectors").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
