"""Run-ledger jobs and reports over the event log and the exported ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterflow.functions.text import last_nonblank_line
from quarterflow.functions.timestamps import seconds_between
from quarterflow.operators.ledger import constraint_violations, first_to_end, merge_ledger, run_history as fold_runs
from quarterflow.operators.stats import exact_median_by_ranges
from quarterflow.schemas import LEDGER_SCHEMA
from quarterflow.session import fresh_dir
from quarterflow.sources import fs, tables


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per run, folded from the ledger's events."""
    return fold_runs(tables.ledger_events(spark, data_dir))


def run_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the exported ledger breaking its id, required-field and status rules."""
    return constraint_violations(tables.ledger_snapshot(spark, data_dir))


def merged_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported ledger with the folded events upserted (not written)."""
    return merge_ledger(tables.ledger_snapshot(spark, data_dir), run_history(spark, data_dir))


def write_ledger(merged: DataFrame, ledger_root: str, version: str) -> str:
    """Write a merged ledger as a new version of the current ledger table; returns its path.

    Versions are never overwritten; readers take the newest version, so a
    reader never sees a half-written table and a rerun with the same events
    writes identical rows.
    """
    path = f"{ledger_root}/version={version}"
    merged.write.mode("errorifexists").parquet(path)
    return path


def current_ledger(spark: SparkSession, ledger_root: str) -> DataFrame:
    """The current ledger table: its newest complete version."""
    versions = [v for v in fs.numbered_subdirs(spark, ledger_root, "version") if fs.is_complete(spark, f"{ledger_root}/version={v}")]
    if not versions:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{ledger_root}/version={versions[-1]}")


def merge_into_current(spark: SparkSession, ledger_root: str, events: DataFrame) -> DataFrame:
    """Merge folded ``events`` into the current ledger at ``ledger_root`` as its next version.

    Merging the same events again yields the same rows in a new version.
    """
    taken = fs.numbered_subdirs(spark, ledger_root, "version")
    merged = merge_ledger(current_ledger(spark, ledger_root), fold_runs(events))
    write_ledger(merged, ledger_root, str((taken[-1] + 1) if taken else 1))
    return current_ledger(spark, ledger_root)


def ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the folded events into the exported ledger and publish it as the current ledger."""
    root = fresh_dir(spark, "ledger")
    write_ledger(tables.ledger_snapshot(spark, data_dir).select(*LEDGER_SCHEMA.fieldNames()), root, "1")
    return merge_into_current(spark, root, tables.ledger_events(spark, data_dir))


def ledger_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose exported status differs from the status their events imply."""
    snap = tables.ledger_snapshot(spark, data_dir).select("id", F.col("status").alias("snapshot_status")).distinct()
    hist = run_history(spark, data_dir).select(F.col("run_id").alias("id"), F.col("status").alias("event_status"))
    j = snap.join(hist, "id").where(~F.col("snapshot_status").eqNullSafe(F.col("event_status")))
    kind = F.when(
        (F.col("snapshot_status") == "STARTED") & F.col("event_status").isin("SUCCESS", "FAILED"), "finished_since_export"
    ).otherwise("conflict")
    return j.select("id", "snapshot_status", "event_status", kind.alias("kind"))


def job_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: runs by outcome and mean / lower-median seconds of successful runs."""
    hist = run_history(spark, data_dir)
    ok = (F.col("status") == "SUCCESS") & F.col("start_time").isNotNull() & F.col("end_time").isNotNull() & (
        F.col("end_time") >= F.col("start_time")
    )
    hist = hist.withColumn("_secs", F.when(ok, seconds_between("start_time", "end_time")))
    hist = hist.withColumn("_micros", F.when(ok, F.unix_micros("end_time") - F.unix_micros("start_time")))
    counts = hist.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "SUCCESS").alias("succeeded"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "STARTED").alias("unfinished"),
    )
    med = exact_median_by_ranges(hist, ["job_name"], "_micros", count_name="_count", sum_name="_sum", median_name="_med")
    med = med.select(
        "job_name",
        (F.col("_sum") / F.col("_count") / F.lit(1e6)).alias("mean_seconds"),
        (F.col("_med") / F.lit(1e6)).alias("median_seconds"),
    )
    return counts.join(med, counts["job_name"].eqNullSafe(med["job_name"]), "left").select(
        counts["job_name"], "runs", "succeeded", "failed", "unfinished", "mean_seconds", "median_seconds"
    )


def _latest_per_job(hist: DataFrame, status: str, cols: list[str]) -> DataFrame:
    done = hist.where((F.col("status") == status) & F.col("end_time").isNotNull())
    best = done.groupBy("job_name").agg(F.max(F.struct("end_time", "run_id", *cols)).alias("b"))
    return best.select("job_name", F.col("b.run_id").alias("run_id"), F.col("b.end_time").alias("end_time"), *[F.col(f"b.{c}").alias(c) for c in cols])


def failed_runs_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: its most recent failed run and the last non-blank line of the error."""
    latest = _latest_per_job(run_history(spark, data_dir), "FAILED", ["message"])
    return latest.select("job_name", "run_id", "end_time", last_nonblank_line("message").alias("error_line"))


def last_success_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: its most recent successful run with output location and counts."""
    return _latest_per_job(run_history(spark, data_dir), "SUCCESS", ["output_path", "records_in", "records_out"])


def stuck_runs(spark: SparkSession, data_dir: str, hours: float = 24.0) -> DataFrame:
    """Runs still STARTED more than ``hours`` before the newest ledger activity."""
    events = tables.ledger_events(spark, data_dir)
    now = events.agg(F.max("event_time").alias("now")).first()["now"]
    hist = run_history(spark, data_dir)
    if now is None:
        return hist.where(F.lit(False)).select("run_id", "job_name", "start_time", F.lit(0.0).alias("hours_open"))
    now_col = F.lit(now).cast("timestamp")
    cutoff_micros = F.unix_micros(now_col) - F.lit(int(hours * 3_600_000_000))
    open_runs = hist.where(
        (F.col("status") == "STARTED") & F.col("start_time").isNotNull() & (F.unix_micros("start_time") < cutoff_micros)
    )
    return open_runs.select(
        "run_id", "job_name", "start_time",
        ((F.unix_micros(now_col) - F.unix_micros("start_time")) / F.lit(3.6e9)).alias("hours_open"),
    )


def daily_job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and UTC day of finishing: successful and failed runs."""
    hist = run_history(spark, data_dir).where(F.col("status").isin("SUCCESS", "FAILED") & F.col("end_time").isNotNull())
    return hist.groupBy("job_name", F.to_date("end_time").alias("day")).agg(
        F.count_if(F.col("status") == "SUCCESS").alias("succeeded"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
    )


def job_success_gaps(spark: SparkSession, data_dir: str, bucket: str = "day") -> DataFrame:
    """Per job: the longest time between consecutive successful runs.

    A job may hold most runs, so consecutive gaps are found per (job, time
    bucket) in parallel and the gaps across bucket edges from each bucket's
    first and last finish; only one row per non-empty bucket meets in a job's
    window.
    """
    done = run_history(spark, data_dir).where((F.col("status") == "SUCCESS") & F.col("end_time").isNotNull())
    done = done.select("job_name", "run_id", "end_time", F.date_trunc(bucket, "end_time").alias("_b"))
    w_in = Window.partitionBy("job_name", "_b").orderBy("end_time", "run_id")
    inner = done.withColumn("_prev", F.lag("end_time").over(w_in)).where(F.col("_prev").isNotNull())
    inner = inner.select("job_name", F.col("_prev").alias("gap_start"), F.col("end_time").alias("gap_end"))
    edges = done.groupBy("job_name", "_b").agg(
        F.min("end_time").alias("_first"), F.max("end_time").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    w_b = Window.partitionBy("job_name").orderBy("_b")
    across = edges.withColumn("_prev_last", F.lag("_last").over(w_b)).where(F.col("_prev_last").isNotNull())
    across = across.select("job_name", F.col("_prev_last").alias("gap_start"), F.col("_first").alias("gap_end"))
    gaps = inner.unionByName(across).withColumn(
        "_micros", F.unix_micros("gap_end") - F.unix_micros("gap_start")
    )
    best = gaps.groupBy("job_name").agg(F.min(F.struct((-F.col("_micros")).alias("neg"), "gap_start", "gap_end")).alias("g"))
    counts = edges.groupBy("job_name").agg(F.sum("_n").cast("long").alias("successes"))
    out = counts.join(best, counts["job_name"].eqNullSafe(best["job_name"])).select(
        counts["job_name"], "successes",
        (-F.col("g.neg") / F.lit(3.6e9)).alias("max_gap_hours"),
        F.col("g.gap_start").alias("gap_start"), F.col("g.gap_end").alias("gap_end"),
    )
    return out.where(F.col("successes") >= 2)


def ingest_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and UTC month of finishing: successful runs and the records they reported."""
    hist = run_history(spark, data_dir).where(
        (F.col("status") == "SUCCESS") & F.col("records_in").isNotNull() & F.col("end_time").isNotNull()
    )
    return hist.groupBy("job_name", F.trunc(F.to_date("end_time"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("records_in").cast("long").alias("total_records_in"),
        (F.sum("records_in") / F.count(F.lit(1))).cast("double").alias("avg_records_in"),
        F.min("records_in").alias("min_records_in"),
        F.max("records_in").alias("max_records_in"),
    )


def serving_freshness(
    spark: SparkSession,
    data_dir: str,
    ingest_job: str = "trip_raw_ingest",
    aggregation_job: str = "trip_quarterly_agg",
    load_job: str = "trip_serving_load",
) -> DataFrame:
    """Per landed extract: the aggregation and the load that first served it, and how long that took.

    The aggregation is the first to end among those started once the extract had
    landed, the load the first to end among those started once it had ended.
    """
    done = run_history(spark, data_dir).where("status = 'SUCCESS'").select("job_name", "run_id", "start_time", "end_time")
    landed = done.where(F.col("job_name") == ingest_job).select(
        F.col("run_id").alias("ingest_run_id"), F.col("end_time").alias("landed_at")
    )
    figures = first_to_end(landed, "landed_at", done.where(F.col("job_name") == aggregation_job), "agg")
    figures = figures.select("ingest_run_id", "landed_at", F.col("agg.run_id").alias("agg_run_id"), F.col("agg.end_time").alias("ready_at"))
    served = first_to_end(figures, "ready_at", done.where(F.col("job_name") == load_job), "load")
    return served.select(
        "ingest_run_id", "landed_at", "agg_run_id", F.col("load.run_id").alias("load_run_id"),
        F.col("load.end_time").alias("served_at"), seconds_between("landed_at", "load.end_time").alias("lag_seconds"),
    )
