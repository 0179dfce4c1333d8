"""Readers for the input tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterflow.session import table_path, utc

TRIP_RECORDS = "trip_records"
TRIP_CSV_LINES = "trip_csv_lines"
RAW_OBJECTS = "raw_objects"
LEDGER_EVENTS = "ledger_events"
LEDGER_SNAPSHOT = "ledger_snapshot"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (columnar, with pushdown and pruning)."""
    utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every landed trip extract, with the extract's ``object_key``."""
    return read_table(spark, data_dir, TRIP_RECORDS)


def trip_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of dropped CSV files: ``object_key``, ``line_no``, ``line``."""
    return read_table(spark, data_dir, TRIP_CSV_LINES)


def raw_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object-store listing: ``object_key``, ``bucket``, ``last_modified``, ``size_bytes``, ``etag``."""
    return read_table(spark, data_dir, RAW_OBJECTS)


def ledger_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-only run events emitted by jobs."""
    return read_table(spark, data_dir, LEDGER_EVENTS)


def ledger_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run ledger as exported, one row per run (not enforced)."""
    return read_table(spark, data_dir, LEDGER_SNAPSHOT)
