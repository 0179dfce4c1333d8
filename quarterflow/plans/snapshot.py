"""The newest trip snapshot and its cleaned trips, the input of most trip reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterflow.operators.clean import clean_trip_times, clean_trips
from quarterflow.schemas import TRIP_COLUMNS
from quarterflow.sources import tables
from quarterflow.sources.catalog import RAW_BUCKET, TRIP_PREFIX, latest_snapshot_key


def newest_snapshot(spark: SparkSession, data_dir: str, bucket: str = RAW_BUCKET, prefix: str = TRIP_PREFIX) -> DataFrame:
    """Rows of the most recently modified extract (raises when there is none).

    The chosen key becomes a literal filter, so the scan pushes it down and
    skips row groups (or partitions) of every other extract.
    """
    key = latest_snapshot_key(tables.raw_objects(spark, data_dir), bucket, prefix)
    return tables.trip_records(spark, data_dir).where(F.col("object_key") == F.lit(key)).select(*TRIP_COLUMNS)


def newest_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, deduplicated trips of the newest snapshot with ``pickup_ts``, ``year``, ``quarter``."""
    return clean_trips(newest_snapshot(spark, data_dir))


def newest_clean_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id``, ``pickup_ts``, ``trip_duration``, ``year``, ``quarter`` of the newest snapshot's clean trips."""
    return clean_trip_times(newest_snapshot(spark, data_dir))
