"""The three jobs of the batch workload, each recording its runs in the event log.

* :func:`run_quarterly_job`  newest snapshot -> clean trips -> quarterly
  statistics, published as a new year/quarter-partitioned run that becomes
  the current output (the flagship job);
* :func:`load_serving` newest complete run -> serving table (JDBC, or a
  versioned Parquet table when no URL is given);
* :func:`ingest_files` dropped CSV files -> stamped raw snapshots with a
  line-based row estimate;
* :func:`resume_quarterly` a rerun after a stopped or failed run.

Jobs take every location as an argument.  The ``(spark, data_dir)`` functions
at the end run a job into a fresh folder under the session's shared folder
and return what it produced.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarterflow.operators.clean import clean_trip_times
from quarterflow.plans.snapshot import newest_clean_trip_times, newest_snapshot
from quarterflow.plans.trip_quality import rejected_rows, write_quarantine
from quarterflow.plans.trip_stats import quarterly_stats
from quarterflow.schemas import QUARTERLY_SCHEMA, TRIP_COLUMNS, TRIP_HEADER
from quarterflow.session import fresh_dir, utc
from quarterflow.sources import csv_lines, fs, jdbc, ledger_log, runs, tables
from quarterflow.sources.catalog import RAW_BUCKET, TRIP_PREFIX, NoSnapshotError, latest_snapshot_key

QUARTERLY_JOB = "trip_quarterly_aggregate"
SERVING_JOB = "trip_serving_load"
INGEST_JOB = "trip_raw_ingest"

# AQE may drop an observed subtree that turns out empty, losing its metrics.
_KEEP_EMPTY_RELATIONS = "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"


@dataclass
class QuarterlyRun:
    run_id: int
    stamp: str
    snapshot_key: str
    run_path: str
    records_in: int
    records_out: int


class _ExcludeRule:
    """Temporarily exclude an adaptive-optimizer rule for one action."""

    def __init__(self, spark: SparkSession, rule: str):
        self.spark, self.rule = spark, rule
        self.key = "spark.sql.adaptive.optimizer.excludedRules"

    def __enter__(self):
        self.old = self.spark.conf.get(self.key, None)
        rules = [r for r in (self.old or "").split(",") if r]
        self.spark.conf.set(self.key, ",".join(rules + [self.rule]))

    def __exit__(self, *exc):
        if self.old:
            self.spark.conf.set(self.key, self.old)
        else:
            self.spark.conf.unset(self.key)


def run_quarterly_job(
    spark: SparkSession,
    trips: DataFrame,
    listing: DataFrame,
    publish_root: str,
    ledger_path: str,
    stamp: str | None = None,
    run_id: int | None = None,
    accuracy: int = 10000,
    bucket: str = RAW_BUCKET,
    prefix: str = TRIP_PREFIX,
) -> QuarterlyRun:
    """Turn the newest snapshot into published quarterly statistics.

    ``trips`` holds the typed rows of every extract (with ``object_key``);
    ``listing`` is the raw object listing that decides which one is newest.
    Steps: record STARTED; pick the newest snapshot (clear error when none);
    compute the statistics in one plan and publish the run, partitioned by year
    and quarter, under ``run=<stamp>`` (completion marker written last by the
    committer).  The newest complete run is the current output, so the new
    run replaces the earlier output for every reader while earlier runs stay
    intact.  Record SUCCESS with ``records_in`` (snapshot rows, counted from
    the key column alone) and ``records_out`` (rows of the committed run), or
    FAILED with the error, which is re-raised.
    """
    utc(spark)
    run_id = run_id if run_id is not None else ledger_log.new_id()
    stamp = stamp or runs.utc_stamp()
    run_path = f"{publish_root.rstrip('/')}/run={stamp}"
    ledger_log.append_events(
        spark, ledger_path, [ledger_log.event(run_id, QUARTERLY_JOB, "STARTED", "trip_records", run_path)]
    )
    try:
        key = latest_snapshot_key(listing, bucket, prefix)
        snapshot = trips.where(F.col("object_key") == F.lit(key))
        # Only the columns the statistics depend on are read (see clean_trip_times).
        stats = quarterly_stats(
            clean_trip_times(snapshot.select("id", "pickup_datetime", "trip_duration")), accuracy=accuracy
        )
        runs.publish_run(stats, publish_root, stamp, ["year", "quarter"])
        # Counts come from data, not accumulators: a map stage re-run after a lost
        # executor could apply accumulator updates twice.  The input count reads
        # only the key column; the output count reads the committed run.
        records_in = snapshot.select("object_key").count()
        records_out = runs.read_partitioned(spark, run_path, QUARTERLY_SCHEMA).count()
    except Exception as exc:
        ledger_log.append_events(
            spark, ledger_path, [ledger_log.event(run_id, QUARTERLY_JOB, "FAILED", message=f"{type(exc).__name__}: {exc}")]
        )
        raise
    ledger_log.append_events(
        spark,
        ledger_path,
        [
            ledger_log.event(
                run_id, QUARTERLY_JOB, "SUCCESS", records_in=records_in, records_out=records_out,
                message=f"snapshot {key}; output {run_path}",
            )
        ],
    )
    return QuarterlyRun(run_id, stamp, key, run_path, records_in, records_out)


def load_serving(
    spark: SparkSession,
    publish_root: str,
    ledger_path: str,
    serving_root: str | None = None,
    jdbc_url: str | None = None,
    jdbc_table: str = "trip_quarterly_aggregates",
    jdbc_properties: dict[str, str] | None = None,
    run_id: int | None = None,
) -> int:
    """Replace the serving table with the newest complete run; returns the rows loaded.

    The run is read with the declared schema (an empty run loads an empty
    table), columns are taken by name with keys first, and the load replaces
    the table: over JDBC (overwrite) when ``jdbc_url`` is given, else as a new
    version of the Parquet table at ``serving_root`` which supersedes the
    earlier ones (:func:`read_serving`).  Records ``records_in`` and
    ``records_out``.
    """
    utc(spark)
    run_id = run_id if run_id is not None else ledger_log.new_id()
    target = f"{jdbc_url}#{jdbc_table}" if jdbc_url else serving_root
    try:
        run_path = runs.newest_complete_run(spark, publish_root)
        ledger_log.append_events(
            spark, ledger_path, [ledger_log.event(run_id, SERVING_JOB, "STARTED", run_path, target)]
        )
        rows = runs.read_partitioned(spark, run_path, QUARTERLY_SCHEMA)
        loaded = Observation("loaded")
        rows = rows.observe(loaded, F.count(F.lit(1)).alias("n"))
        with _ExcludeRule(spark, _KEEP_EMPTY_RELATIONS):
            if jdbc_url:
                jdbc.write_jdbc(rows, jdbc_url, jdbc_table, jdbc_properties, mode="overwrite")
            else:
                versions = fs.numbered_subdirs(spark, serving_root, "version")
                rows.write.mode("errorifexists").parquet(f"{serving_root}/version={(versions[-1] + 1) if versions else 1}")
        n = int(loaded.get["n"])
    except Exception as exc:
        ledger_log.append_events(
            spark, ledger_path, [ledger_log.event(run_id, SERVING_JOB, "FAILED", message=f"{type(exc).__name__}: {exc}")]
        )
        raise
    ledger_log.append_events(
        spark, ledger_path,
        [ledger_log.event(run_id, SERVING_JOB, "SUCCESS", records_in=n, records_out=n, message=f"loaded {n} rows into {target}")],
    )
    return n


def read_serving(spark: SparkSession, serving_root: str) -> DataFrame:
    """The serving table: its newest complete version."""
    versions = [v for v in fs.numbered_subdirs(spark, serving_root, "version") if fs.is_complete(spark, f"{serving_root}/version={v}")]
    if not versions:
        return spark.createDataFrame([], QUARTERLY_SCHEMA)
    return spark.read.schema(QUARTERLY_SCHEMA).parquet(f"{serving_root}/version={versions[-1]}").select(
        *QUARTERLY_SCHEMA.fieldNames()
    )


class IngestError(RuntimeError):
    """One or more dropped files could not be landed."""


def ingest_files(
    spark: SparkSession,
    sources: dict[str, str],
    landing_root: str,
    ledger_path: str,
    stamp: str | None = None,
) -> DataFrame:
    """Land dropped CSV files unchanged as stamped snapshots and record each as a run.

    ``sources`` maps each file's key to its path.  All files are landed by one
    distributed job: read as headered all-string CSV, as wide as the widest
    record, and written, with a header in every part file and no trimming, under
    ``<landing_root>/snapshot=<stamp>/file=<digest of key>/`` (an existing
    location fails the write).  Row estimates (lines - 1) come from one
    line-count job over the same files.  Every file gets a STARTED event
    before landing and SUCCESS (with ``records_in``) or FAILED after; a
    missing file is recorded and then raised.  Returns one row per file.
    """
    utc(spark)
    stamp = stamp or runs.utc_stamp()
    snapshot_root = f"{landing_root.rstrip('/')}/snapshot={stamp}"
    run_ids = {k: ledger_log.new_id() for k in sources}
    ledger_log.append_events(
        spark, ledger_path,
        [ledger_log.event(run_ids[k], INGEST_JOB, "STARTED", p, snapshot_root) for k, p in sources.items()],
    )
    lengths = fs.lengths(spark, list(sources.values()))
    present = {k: p for k, p in sources.items() if p in lengths}
    missing = {k: p for k, p in sources.items() if k not in present}
    done = [
        ledger_log.event(run_ids[k], INGEST_JOB, "FAILED", message=f"FileNotFoundError: input file not found: {p}")
        for k, p in missing.items()
    ]
    rows = []
    try:
        if present:
            rows = _land(spark, present, lengths, snapshot_root)
    except Exception as exc:
        done += [
            ledger_log.event(run_ids[k], INGEST_JOB, "FAILED", message=f"{type(exc).__name__}: {exc}") for k in present
        ]
        ledger_log.append_events(spark, ledger_path, done)
        raise
    done += [
        ledger_log.event(
            run_ids[r["object_key"]], INGEST_JOB, "SUCCESS", records_in=r["estimated_rows"],
            message=f"landed {present[r['object_key']]} at {r['snapshot_path']}",
        )
        for r in rows
    ]
    ledger_log.append_events(spark, ledger_path, done)
    if missing:
        raise IngestError(f"input files not found: {sorted(missing.values())}")
    return spark.createDataFrame(rows, INGEST_RESULT_SCHEMA)


INGEST_RESULT_SCHEMA = "object_key string, snapshot_path string, estimated_rows bigint, status string"


def _land(spark: SparkSession, present: dict[str, str], lengths: dict[str, int], snapshot_root: str) -> list:
    """Land the files in one write and count their lines in one job; one result row per file."""
    if fs.exists(spark, snapshot_root):
        raise IngestError(f"snapshot location {snapshot_root} exists; refusing to overwrite")
    paths = list(present.values())
    key_of = {_canonical(_qualify(spark, p)): k for k, p in present.items()}
    key_map = spark.createDataFrame(list(key_of.items()), "source string, object_key string")
    if len(key_of) <= 100_000:  # a few MB; rows then stay in their files' order
        key_map = F.broadcast(key_map)
    counts = csv_lines.file_line_counts(spark, paths).withColumn("source", _canonical_path(F.col("file_path")))
    counted = {r["object_key"]: r for r in counts.join(key_map, "source").collect()}
    unread = [p for k, p in present.items() if k not in counted and lengths[p]]
    if unread:
        raise IngestError(f"no line was read from files that are not empty: {sorted(unread)}")
    digest = F.substring(F.sha2(F.col("object_key"), 256), 1, 16)
    width = max([len(TRIP_COLUMNS), *(r["fields"] for r in counted.values())])
    data = csv_lines.read_trip_csv_text(spark, paths, width)
    fields = data.columns
    data = data.withColumn("source", _canonical_path(F.col("_metadata.file_path")))
    (
        data.join(key_map, "source")
        .select(*fields, digest.alias("file"))
        .write.mode("errorifexists")
        .partitionBy("file")
        .options(**csv_lines.CSV_OPTIONS)
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(snapshot_root)
    )
    rows = []
    landed = set(fs.list_names(spark, snapshot_root))
    for key in present:
        folder = f"file={hashlib.sha256(key.encode()).hexdigest()[:16]}"
        path = f"{snapshot_root}/{folder}"
        estimate = counted[key]["estimated_rows"] if key in counted else 0
        # A file without data rows has no part file: give it a header-only one.
        if folder not in landed:
            fs.write_text(spark, path + "/part-00000-empty.csv", TRIP_HEADER + "\n")
        rows.append({"object_key": key, "snapshot_path": path, "estimated_rows": estimate, "status": "SUCCESS"})
    return rows


def run_quarterly_job_on_landed(
    spark: SparkSession, landing_root: str, publish_root: str, ledger_path: str, stamp: str | None = None
) -> QuarterlyRun:
    """Run the quarterly job on the newest complete snapshot that :func:`ingest_files` has landed."""
    landed = fs.complete_subdirs(spark, landing_root, "snapshot")
    if not landed:
        raise NoSnapshotError(f"no complete snapshot under {landing_root}")
    key = f"{TRIP_PREFIX}snapshot={landed[-1]}"
    trips = csv_lines.read_trip_csv(spark, f"{landing_root.rstrip('/')}/snapshot={landed[-1]}")
    listing = spark.sql("SELECT :key AS object_key, :bucket AS bucket, current_timestamp() AS last_modified, 0L AS size_bytes",
                        args={"key": key, "bucket": RAW_BUCKET})
    return run_quarterly_job(
        spark, trips.withColumn("object_key", F.lit(key)), listing, publish_root, ledger_path, stamp=stamp
    )


def _qualify(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fsys = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fsys.makeQualified(p).toUri().toString())


def _canonical(uri: str) -> str:
    """A file URI decoded, with local ``file:`` paths reduced to plain absolute paths."""
    return re.sub(r"^file:/+", "/", unquote(uri))


def _canonical_path(col):
    """The same canonical form for a path column reported by the file source."""
    return F.regexp_replace(F.url_decode(F.replace(col, F.lit("+"), F.lit("%2B"))), r"^file:/+", "/")


# -- jobs run over a data folder ------------------------------------------------


def quarterly_trip_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quarterly job into a fresh folder and return the published run's rows."""
    work = fresh_dir(spark, "quarterly")
    result = run_quarterly_job(
        spark,
        tables.trip_records(spark, data_dir),
        tables.raw_objects(spark, data_dir),
        publish_root=f"{work}/published",
        ledger_path=f"{work}/ledger_events",
    )
    return runs.read_partitioned(spark, result.run_path, QUARTERLY_SCHEMA)


def load_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a quarterly run, load the newest complete run into the serving table, return the table."""
    work = fresh_dir(spark, "serving")
    ledger = f"{work}/ledger_events"
    run_quarterly_job(
        spark, tables.trip_records(spark, data_dir), tables.raw_objects(spark, data_dir),
        publish_root=f"{work}/published", ledger_path=ledger,
    )
    serving = f"{work}/serving/trip_quarterly_aggregates"
    load_serving(spark, f"{work}/published", ledger, serving_root=serving)
    return read_serving(spark, serving)


def trip_reject_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the newest snapshot's rejected rows to a quarantine table and return it."""
    path = fresh_dir(spark, "quarantine")
    write_quarantine(rejected_rows(newest_snapshot(spark, data_dir)), path)
    q = spark.read.parquet(path)
    return q.select(*TRIP_COLUMNS, "reason")


def resume_quarterly(
    spark: SparkSession,
    trips: DataFrame,
    listing: DataFrame,
    publish_root: str,
    ledger_path: str,
    stamp: str | None = None,
) -> DataFrame:
    """Rerun the quarterly job after a stopped or failed run, as a new ledger run.

    Run directories without a completion marker are never read or repaired;
    the rerun writes under a fresh stamp (marker last) and leaves every
    earlier run untouched.  Returns the rows of the newest complete run,
    which is the new one.
    """
    stamps = [n[len("run="):] for n in fs.list_names(spark, publish_root) if n.startswith("run=")]
    stamp = stamp or runs.utc_stamp()
    if stamps and stamp <= max(stamps):
        # The rerun must sort after every earlier run, stopped ones included.
        stamp = runs.utc_stamp(_next_second(max(stamps)))
    run_quarterly_job(spark, trips, listing, publish_root, ledger_path, stamp=stamp)
    return runs.read_current(spark, publish_root, QUARTERLY_SCHEMA)


def _next_second(stamp: str) -> dt.datetime:
    return dt.datetime.strptime(stamp, runs.STAMP_FORMAT).replace(tzinfo=dt.timezone.utc) + dt.timedelta(seconds=1)


def partitioned_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly statistics written as year/quarter-partitioned Parquet and read back by schema."""
    path = fresh_dir(spark, "partitioned")
    runs.write_partitioned(quarterly_stats(newest_clean_trip_times(spark, data_dir)), path, ["year", "quarter"])
    return runs.read_partitioned(spark, path, QUARTERLY_SCHEMA)
