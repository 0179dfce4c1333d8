"""Reports over object listings and dropped CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterflow.sources import catalog, csv_lines, tables


def file_catalog(spark: SparkSession, data_dir: str, bucket: str = catalog.RAW_BUCKET, prefix: str = catalog.TRIP_PREFIX) -> DataFrame:
    """Every file under a bucket and key prefix with modification time and size."""
    return catalog.file_catalog(tables.raw_objects(spark, data_dir), bucket, prefix)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently modified trip extract under the raw prefix (fails when none)."""
    return catalog.latest_snapshot(tables.raw_objects(spark, data_dir))


def newest_complete_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter partitions (files, bytes) of the newest published run with a completion marker."""
    listing = tables.raw_objects(spark, data_dir)
    stamp = catalog.newest_complete_stamp(listing)
    return catalog.run_partitions(listing, stamp)


def orphan_run_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published runs that never completed or hold leftover temporary or checksum files."""
    runs = catalog.published_runs(tables.raw_objects(spark, data_dir))
    return runs.where(~F.col("complete") | (F.col("leftovers") > 0)).select(
        "run_stamp", "complete", F.col("data_files").cast("long"), F.col("leftovers").cast("long"), "bytes"
    )


def storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects, bytes and newest modification per bucket and top-level prefix."""
    return catalog.storage_usage(tables.raw_objects(spark, data_dir))


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped CSV files parsed by position into the eleven declared trip columns."""
    return csv_lines.parse_trip_lines(tables.trip_csv_lines(spark, data_dir))


def raw_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dropped file: physical lines and the estimate ``max(lines - 1, 0)``."""
    return csv_lines.line_counts(tables.trip_csv_lines(spark, data_dir))


def line_vs_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dropped file: line-based estimate, rows of the typed read and their difference.

    Both counts come from one shuffle: line tallies and parsed-row tallies are
    unioned and summed per file.
    """
    lines = tables.trip_csv_lines(spark, data_dir)
    physical = lines.select("object_key", F.lit(1).alias("_line"), F.lit(0).alias("_row"))
    parsed = csv_lines.parse_trip_lines(lines).select("object_key", F.lit(0).alias("_line"), F.lit(1).alias("_row"))
    per_file = physical.unionByName(parsed).groupBy("object_key").agg(
        F.sum("_line").alias("_lines"), F.sum("_row").cast("long").alias("parsed_rows")
    )
    est = F.greatest(F.col("_lines") - 1, F.lit(0)).cast("long")
    return per_file.select(
        "object_key", est.alias("estimated_rows"), "parsed_rows", (est - F.col("parsed_rows")).alias("difference")
    )


def malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines with the wrong number of fields or unparseable numeric fields."""
    return csv_lines.malformed_lines(tables.trip_csv_lines(spark, data_dir))


def header_mismatch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped files whose header has a byte-order mark or differs from the declared names."""
    return csv_lines.header_problems(tables.trip_csv_lines(spark, data_dir))
