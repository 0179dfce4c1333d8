"""Exactly-once table sinks for ``foreachBatch``.

Changelogs are folded into one table of current rows every few batches, so
that a read visits the newest such table and the batches after it, however
long the job has run.

Each micro-batch writes under its own directory named by batch id, in an
``attempt=<id>`` subdirectory.  If a batch is replayed after a failure, Spark
hands the same batch id and the same rows again: a batch that already has a
complete attempt is skipped, and an unfinished attempt is left alone while a
new one is written, so nothing is ever replaced and the table never holds a
batch twice.  Attempts are complete only with their ``_SUCCESS`` marker;
readers take one complete attempt per batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterflow.sources import fs


def _write_attempt(df: DataFrame, directory: str) -> None:
    """Write ``df`` as a new attempt under ``directory`` unless one already completed."""
    spark = df.sparkSession
    if fs.complete_attempt(spark, directory) is None:
        df.write.mode("errorifexists").parquet(f"{directory}/attempt={uuid.uuid4().hex}")


def _committed(spark: SparkSession, root: str, after: int = -1) -> list[str]:
    """A complete attempt of each committed batch numbered above ``after``."""
    numbers = [n for n in fs.numbered_subdirs(spark, root, "batch") if n > after]
    return [path for n in numbers if (path := fs.complete_attempt(spark, f"{root}/batch={n}"))]


def append_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Append-only sink: batch ``n`` goes to ``<root>/batch=<n>/attempt=<id>``."""
    _write_attempt(batch, f"{root}/batch={batch_id}")


def read_appended(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All committed batches of an append-only sink."""
    return _read(spark, _committed(spark, root), schema)


def _read(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def append_changes(changes: DataFrame, batch_id: int, root: str, keys: list[str], fold_every: int = 50) -> None:
    """Changelog sink for update-mode aggregations: append the batch's changed rows with their batch id.

    Each micro-batch costs only its own changes; the current table is derived on
    read (:func:`read_latest`).  Every ``fold_every`` batches the current rows so
    far are written to ``<root>/upto=<n>/attempt=<id>``, where later reads start.
    """
    append_batch(changes.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id, root)
    if (batch_id + 1) % fold_every == 0:
        current = read_latest(changes.sparkSession, root, changes.schema, keys)
        _write_attempt(current.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{root}/upto={batch_id}")


def changelog_paths(spark: SparkSession, root: str) -> list[str]:
    """The folders that hold a changelog's current rows: the newest folded table, then the batches after it."""
    for n in reversed(fs.numbered_subdirs(spark, root, "upto")):
        folded = fs.complete_attempt(spark, f"{root}/upto={n}")
        if folded:
            return [folded, *_committed(spark, root, after=n)]
    return _committed(spark, root)


def read_latest(spark: SparkSession, root: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Current rows of a changelog: per key, the row of the latest batch (a partial/final aggregation)."""
    log = _read(spark, changelog_paths(spark, root), T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])
