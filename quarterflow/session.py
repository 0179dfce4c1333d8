"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
#: Whether a query's shuffle files go when it ends, rather than when the driver next collects its garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Calendar parts (year, quarter, day, hour) of timestamps are taken in the
    session zone, and every period in this package is a UTC period.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job working state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local-mode session without one gets a fresh private folder, which is
    then registered as its checkpoint directory; a cluster session must name a
    shared folder itself.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="quarterflow-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that are made and run inside leave no shuffle files behind.

    An iterative job runs hundreds of them, and each one's files would stay on
    disk long after its result is known.
    """
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Iterative jobs read the result many times; after this, a lost executor
    re-reads the checkpoint files instead of recomputing the whole plan.
    """
    shared_dir(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # a new query, since the setting holds from its making


def of_known_size(df: DataFrame) -> DataFrame:
    """The same rows as a local table, for tables of a few rows (one per extract, quarter or file block).

    Spark then knows the table's size and broadcasts it to a join only below its
    threshold, instead of shuffling the large side on a handful of keys.
    """
    return df.sparkSession.createDataFrame(df.toArrow())


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")
