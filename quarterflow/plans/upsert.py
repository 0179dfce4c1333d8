"""Keeping a current trips table keyed by id, merging extracts in landing order.

The table lives as immutable versions ``<root>/version=<n>/`` plus an
append-only log ``<root>/applied/`` of the extracts merged so far.  Every row
keeps the landing time of its extract.  All extracts not merged yet are cleaned
as the newest snapshot would be cleaned (NULL ids dropped), unioned with the
current version, and per id the row that landed last stays, whatever the order
in which extracts turn up: one shuffle on id with map-side combining, no
in-place update.  An extract already in the log is skipped, so re-running
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterflow.operators.clean import clean_trips
from quarterflow.session import fresh_dir, of_known_size, utc
from quarterflow.sources import fs, tables
from quarterflow.sources.catalog import extract_order

CURRENT_COLUMNS = ["id", "vendor_id", "pickup_datetime", "pickup_ts", "trip_duration", "year", "quarter", "source_key"]
CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("pickup_datetime", T.StringType()),
        T.StructField("pickup_ts", T.TimestampType()),
        T.StructField("trip_duration", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("source_key", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
APPLIED_SCHEMA = T.StructType(
    [T.StructField("object_key", T.StringType()), T.StructField("version", T.LongType())]
)


def _versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(v) for v in fs.complete_subdirs(spark, root, "version"))


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the current trips table (empty before the first merge)."""
    versions = _versions(spark, root)
    if not versions:
        return spark.createDataFrame([], CURRENT_SCHEMA)
    return spark.read.schema(CURRENT_SCHEMA).parquet(f"{root}/version={versions[-1]}")


def applied_extracts(spark: SparkSession, root: str) -> set[str]:
    """Keys of the extracts already merged (the log holds one row per merge)."""
    path = f"{root}/applied"
    if not fs.exists(spark, path):
        return set()
    return {r["object_key"] for r in spark.read.schema(APPLIED_SCHEMA).parquet(path).select("object_key").collect()}


def merge_extracts(current: DataFrame, extracts: DataFrame, landed: DataFrame) -> DataFrame:
    """Upsert clean rows of extracts: per id, the row of the extract that landed last stays.

    ``landed`` has the ``last_modified`` of each ``object_key``.  Extracts
    without one count as the newest, and of equal times the larger key does.
    It is a row per extract, so it goes to the trips: shuffled by their few keys,
    all trips of an extract would meet in one task.
    """
    clean = clean_trips(extracts, keys=("object_key", "id")).where(F.col("id").isNotNull())
    clean = clean.join(of_known_size(landed), "object_key")
    clean = clean.withColumnsRenamed({"object_key": "source_key", "last_modified": "landed_at"})
    columns = CURRENT_SCHEMA.fieldNames()
    both = current.select(columns).union(clean.select(columns))
    order = [F.col("landed_at").isNull().alias("unlisted"), F.col("landed_at").alias("at"), F.col("source_key").alias("key")]
    best = both.groupBy("id").agg(F.max(F.struct(*order, *columns[1:])).alias("r"))
    return best.select("id", *[F.col(f"r.{c}").alias(c) for c in columns[1:]])


def apply_extracts(spark: SparkSession, trips: DataFrame, listing: DataFrame, root: str) -> DataFrame:
    """Merge all extracts of ``trips`` that are not applied yet into the table at ``root``, in one pass.

    The merge writes a new version, then appends to the applied log, so a stop
    between the two at worst merges the same extracts again, which yields the
    same rows; a version left unfinished by a stop is skipped, never rewritten.
    Returns the newest complete version.
    """
    utc(spark)
    done = applied_extracts(spark, root)
    found = extract_order(listing, trips).select("object_key", "last_modified").collect()  # a row per extract
    pending = [tuple(r) for r in found if r["object_key"] not in done]
    if pending:
        # Numbered past every existing version, finished or not: nothing is replaced.
        taken = fs.numbered_subdirs(spark, root, "version")
        nxt = (taken[-1] + 1) if taken else 1
        landed = spark.createDataFrame(pending, "object_key string, last_modified timestamp")
        rows = trips.where(F.col("object_key").isin([key for key, _ in pending]))
        merged = merge_extracts(current_table(spark, root), rows, landed)
        merged.write.mode("errorifexists").parquet(f"{root}/version={nxt}")
        applied = spark.createDataFrame([(key, nxt) for key, _ in pending], APPLIED_SCHEMA)
        applied.coalesce(1).write.mode("append").parquet(f"{root}/applied")
    return current_table(spark, root).select(CURRENT_COLUMNS)


def trips_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current trips table by merging every extract in landing order."""
    root = fresh_dir(spark, "trips_current")
    return apply_extracts(spark, tables.trip_records(spark, data_dir), tables.raw_objects(spark, data_dir), root)
