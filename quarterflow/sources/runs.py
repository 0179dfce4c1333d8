"""Writing and reading published runs of partitioned Parquet output.

Layout: ``<root>/run=<stamp>/year=<y>/quarter=<q>/part-*.parquet`` plus the
committer's ``_SUCCESS`` marker in the run directory, written last at job
commit.  A run without its marker is never read.  Earlier runs are never
touched; a new run goes to a new stamp and fails rather than overwrite.  The
current output is the newest complete run: publishing replaces the earlier
output for every reader without deleting anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarterflow.sources import fs
from quarterflow.sources.catalog import NoCompleteRunError

STAMP_FORMAT = "%Y-%m-%dT%H-%M-%SZ"


def utc_stamp(when: dt.datetime | None = None) -> str:
    """Run or snapshot stamp ``yyyy-MM-ddTHH-mm-ssZ`` in UTC."""
    when = when or dt.datetime.now(dt.timezone.utc)
    if when.tzinfo is not None:
        when = when.astimezone(dt.timezone.utc)
    return when.strftime(STAMP_FORMAT)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write Parquet partitioned by ``partition_by`` to a new location (fails if it exists).

    Output is never replaced in place: a newer write goes to a newer location
    (a run or a version) and supersedes the older one for readers.  No sort
    precedes the write.
    """
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read partitioned Parquet with a declared schema (partition columns from directory names).

    Columns are selected by name in schema order, keys first; an output with
    no data file reads as zero rows instead of failing schema inference.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def publish_run(df: DataFrame, root: str, stamp: str, partition_by: list[str]) -> str:
    """Write ``df`` as run ``stamp`` under ``root``; fails if that run exists. Returns the run path."""
    path = f"{root.rstrip('/')}/run={stamp}"
    write_partitioned(df, path, partition_by)
    return path


def newest_complete_run(spark: SparkSession, root: str) -> str:
    """Path of the newest run (greatest stamp) that carries its completion marker."""
    stamps = fs.complete_subdirs(spark, root, "run")
    if not stamps:
        raise NoCompleteRunError(f"no complete run under {root!r}")
    return f"{root.rstrip('/')}/run={stamps[-1]}"


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The current output under ``root``: the newest complete run, read with ``schema``."""
    return read_partitioned(spark, newest_complete_run(spark, root), schema)
