"""The append-only run event log that jobs write their runs into.

Events go to a Parquet table with ``append`` writes; the current state of
every run is a fold of its events (``operators.ledger.run_history``), so no
row is ever updated in place.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from quarterflow.schemas import LEDGER_EVENT_SCHEMA


def new_id() -> int:
    """A random positive 63-bit id for runs and events."""
    return uuid.uuid4().int >> 65


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def event_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Events as a DataFrame; each row follows ``LEDGER_EVENT_SCHEMA`` order."""
    return spark.createDataFrame(rows, LEDGER_EVENT_SCHEMA)


def append_events(spark: SparkSession, ledger_path: str, rows: list[tuple]) -> None:
    """Append a handful of run events (one small file per call)."""
    if rows:
        event_rows(spark, rows).coalesce(1).write.mode("append").parquet(ledger_path)


def read_events(spark: SparkSession, ledger_path: str) -> DataFrame:
    return spark.read.schema(LEDGER_EVENT_SCHEMA).parquet(ledger_path)


def event(
    run_id: int,
    job_name: str,
    status: str,
    input_path: str | None = None,
    output_path: str | None = None,
    records_in: int | None = None,
    records_out: int | None = None,
    message: str | None = None,
    when: dt.datetime | None = None,
) -> tuple:
    """One event row stamped now (or ``when``)."""
    return (
        new_id(),
        run_id,
        job_name,
        status,
        when or now_utc(),
        input_path,
        output_path,
        records_in,
        records_out,
        message,
    )
