"""Folding the append-only run event log into the run ledger, and checking it.

A run's events are reduced with ``min``/``max`` over structs whose leading
fields are the selection order, so redelivered copies of an event change
nothing, the fold needs no prior deduplication shuffle, and a run with very
many events is combined map-side like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterflow.schemas import END_STATUSES, LEDGER_SCHEMA, RUN_HISTORY_COLUMNS, RUN_STATUSES

NULL_ID = "null_id"
DUPLICATE_ID = "duplicate_id"
NULL_JOB_NAME = "null_job_name"
NULL_STATUS = "null_status"
UNKNOWN_STATUS = "unknown_status"
NULL_START_TIME = "null_start_time"


def fold_aggregates() -> list[Column]:
    """Aggregate expressions of the fold (usable in batch and streaming aggregations)."""
    is_end = F.col("status").isin(*END_STATUSES)
    is_start = F.col("status") == "STARTED"
    end = F.max(
        F.when(
            is_end,
            F.struct(
                "event_time", "event_id", "status", "job_name", "records_in", "records_out", "message"
            ),
        )
    ).alias("_end")
    start = F.min(
        F.when(
            is_start,
            F.struct("event_time", "event_id", "job_name", "input_path", "output_path", "message"),
        )
    ).alias("_start")
    return [end, start]


def fold_columns() -> list[Column]:
    """Ledger columns from the folded ``_end`` / ``_start`` structs."""
    has_end = F.col("_end").isNotNull()
    return [
        F.col("run_id"),
        F.when(F.col("_start").isNotNull(), F.col("_start.job_name")).otherwise(F.col("_end.job_name")).alias("job_name"),
        F.when(has_end, F.col("_end.status")).otherwise(F.lit("STARTED")).alias("status"),
        F.col("_start.event_time").alias("start_time"),
        F.col("_end.event_time").alias("end_time"),
        F.col("_start.input_path").alias("input_path"),
        F.col("_start.output_path").alias("output_path"),
        F.col("_end.records_in").alias("records_in"),
        F.col("_end.records_out").alias("records_out"),
        F.when(has_end, F.col("_end.message")).otherwise(F.col("_start.message")).alias("message"),
    ]


def counted_events(events: DataFrame) -> DataFrame:
    """Events whose status is exactly one the ledger accepts."""
    return events.where(F.col("status").isin(*RUN_STATUSES))


def run_history(events: DataFrame) -> DataFrame:
    """One current row per run from its events.

    The chosen end event (SUCCESS or FAILED) is the latest by time, ties the
    larger event id, and outranks STARTED whatever the times.  Start fields
    come from the earliest STARTED event (ties the smaller event id).
    """
    folded = counted_events(events).groupBy("run_id").agg(*fold_aggregates())
    return folded.select(*fold_columns())


def first_to_end(rows: DataFrame, at: str, runs: DataFrame, name: str, bucket: str = "hour") -> DataFrame:
    """Append to ``rows`` the run that ended first among those started at or after the time ``at``.

    The struct ``name`` holds its ``end_time`` and ``run_id`` (equal ends: the
    smaller id), or is NULL where ``at`` is NULL or no run qualifies.  Runs without a
    start or an end, or that end before they start, are passed over.

    No row meets every run: both are sorted together by time, and the earliest end
    so far is kept from the latest start backwards.  That is done per ``bucket`` of
    time; only each bucket's earliest end is carried to the buckets before it.
    """
    runs = runs.where("start_time <= end_time").select(
        F.col("start_time").alias("t"), F.lit(None).cast(rows.schema).alias("row"), F.struct("end_time", "run_id").alias("run")
    )
    asked = rows.select(F.col(at).alias("t"), F.struct(*rows.columns).alias("row"), F.lit(None).cast(runs.schema["run"].dataType).alias("run"))
    # Rows without a time match nothing, so they need not meet in one task.
    apart = F.when(F.col("t").isNull(), F.xxhash64("row")).otherwise(0)
    both = runs.union(asked).withColumns({"bucket": F.date_trunc(bucket, "t"), "apart": apart})
    later = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = both.where("bucket IS NOT NULL").groupBy("bucket").agg(F.min("run").alias("first"))
    carried = carried.select("bucket", F.min("first").over(later).alias("carried"))
    within = Window.partitionBy("bucket", "apart").orderBy(F.col("t").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    met = both.withColumn("within", F.min("run").over(within)).where("row IS NOT NULL").join(carried, "bucket", "left")
    return met.select("row.*", F.least("within", "carried").alias(name))


def merge_ledger(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Upsert folded runs into an exported ledger.

    Snapshot rows are all kept (repeats too).  A row whose run has finished
    (SUCCESS or FAILED) takes status, end time, counts and message from the
    fold; other rows stay as they are.  Runs absent from the snapshot are
    added once.  The snapshot side is a left join (adaptive execution can
    split a hot id on that side); new runs come from an anti-join against the
    snapshot's distinct ids.  Both joins shuffle the fold the same way, so the
    fold's exchange is reused.  Merging again is a no-op.
    """
    h = history.select(*[F.col(c).alias(f"h_{c}") for c in RUN_HISTORY_COLUMNS])
    cols = [f.name for f in LEDGER_SCHEMA.fields]
    joined = snapshot.select(*cols).join(h, F.col("id") == F.col("h_run_id"), "left")
    finished = F.col("h_status").isin(*END_STATUSES)
    from_fold = {"status", "end_time", "records_in", "records_out", "message"}
    updated = joined.select(
        *[
            (F.when(finished, F.col(f"h_{c}")).otherwise(F.col(c)) if c in from_fold else F.col(c)).alias(c)
            for c in cols
        ]
    )
    known = snapshot.where(F.col("id").isNotNull()).select("id").distinct()
    added = history.join(known, history["run_id"] == known["id"], "left_anti").select(
        F.col("run_id").alias("id"), *[F.col(c) for c in cols if c != "id"]
    )
    return updated.unionByName(added).select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])


def constraint_violations(ledger: DataFrame) -> DataFrame:
    """Rows of a ledger table that break its rules, one row per (rule, id).

    Rules: unique non-NULL id, non-NULL id, job name, status and start time,
    and a status that is exactly STARTED, SUCCESS or FAILED.  ``offending_rows``
    counts the rows with that id breaking that rule (for ``duplicate_id``, all
    rows with the id).  One aggregation by id, unpivoted.
    """
    per_id = ledger.groupBy("id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("job_name").isNull()).alias(NULL_JOB_NAME),
        F.count_if(F.col("status").isNull()).alias(NULL_STATUS),
        F.count_if(F.col("status").isNotNull() & ~F.col("status").isin(*RUN_STATUSES)).alias(UNKNOWN_STATUS),
        F.count_if(F.col("start_time").isNull()).alias(NULL_START_TIME),
    )
    checks = [
        (NULL_ID, F.when(F.col("id").isNull(), F.col("_rows")).otherwise(0)),
        (DUPLICATE_ID, F.when(F.col("id").isNotNull() & (F.col("_rows") > 1), F.col("_rows")).otherwise(0)),
        (NULL_JOB_NAME, F.col(NULL_JOB_NAME)),
        (NULL_STATUS, F.col(NULL_STATUS)),
        (UNKNOWN_STATUS, F.col(UNKNOWN_STATUS)),
        (NULL_START_TIME, F.col(NULL_START_TIME)),
    ]
    stacked = per_id.select(
        "id",
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), v.cast("long").alias("n")) for r, v in checks])).alias("c"),
    )
    return stacked.where(F.col("c.n") > 0).select(F.col("c.rule").alias("rule"), "id", F.col("c.n").alias("offending_rows"))

