"""Structured Streaming jobs: typed ingestion of dropped files, live run status and
continuously maintained trip statistics.

Every job reads a watched folder, keeps its progress in a checkpoint folder
and writes through an exactly-once ``foreachBatch`` sink, so it can be
stopped and restarted at any point.  ``trigger`` defaults to ``availableNow``
(process what has arrived, then stop); pass ``{"processingTime": "1 minute"}``
to run continuously.  Functions return the started query; call
``awaitTermination()`` on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarterflow.operators.clean import (
    has_duration,
    has_pickup_time,
    is_valid_trip,
    positive_duration,
    with_calendar_parts,
    with_pickup_ts,
)
from quarterflow.operators.ledger import counted_events, fold_aggregates, fold_columns
from quarterflow.operators.stats import count_mean_lower_median
from quarterflow.schemas import LEDGER_EVENT_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from quarterflow.session import of_known_size, utc
from quarterflow.sources.csv_lines import parse_trip_lines
from quarterflow.streaming import sinks

AVAILABLE_NOW = {"availableNow": True}

TYPED_ROW_SCHEMA = T.StructType(
    [T.StructField("object_key", T.StringType()), T.StructField("line_no", T.LongType())] + TRIP_SCHEMA.fields
)


def _start(stream: DataFrame, checkpoint: str, handler, trigger: dict | None, output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


# -- dropped CSV files -> typed append-only table ------------------------------


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Number the physical lines of files from 1: ``object_key``, ``line_no``, ``line``.

    ``lines`` has the ``object_key`` and ``value`` of each line, with the ``path``
    and ``block`` (first byte) of the part of the file that it was read in.  A
    task reads the lines of a block in order, so a line's number is its place
    there plus the lines of the blocks before, which are counted first.
    """
    lines = lines.withColumn("_at", F.monotonically_increasing_id())
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("path", "block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    line_no = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return lines.join(of_known_size(blocks), ["path", "block"]).select(
        "object_key", line_no.alias("line_no"), F.col("value").alias("line")
    )


def drop_ingest(
    spark: SparkSession,
    watch_dir: str,
    table_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int = 100,
) -> StreamingQuery:
    """Parse newly dropped CSV files into the typed trip table, each file exactly once.

    Files are read by line, a large one by several tasks; the file source's
    checkpoint records which files were taken, and batch-id directories make
    the sink idempotent.  The file's key is its ``object_key=<key>`` directory
    value when present, else its path.
    """
    utc(spark)
    files = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(watch_dir)
    )
    key = F.col("object_key") if "object_key" in files.columns else F.col("_metadata.file_path")
    files = files.select(
        key.alias("object_key"), "value",
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(parse_trip_lines(numbered_lines(batch)), batch_id, table_dir)

    return _start(files, checkpoint, handle, trigger)


def read_typed_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return sinks.read_appended(spark, table_dir, TYPED_ROW_SCHEMA)


# -- ledger events -> live run status ----------------------------------------------


RUN_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("input_path", T.StringType()),
        T.StructField("output_path", T.StringType()),
        T.StructField("records_in", T.LongType()),
        T.StructField("records_out", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)


def run_status(
    spark: SparkSession, events_dir: str, table_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep one current row per run from the event stream.

    A stateful streaming aggregation folds each run's events (``max``/``min``
    of ordered structs, so arrival order and redelivered copies do not
    matter); in update mode every batch appends only the runs it changed to a
    changelog, and readers take each run's latest row.
    """
    utc(spark)
    events = spark.readStream.schema(LEDGER_EVENT_SCHEMA).parquet(events_dir)
    folded = counted_events(events).groupBy("run_id").agg(*fold_aggregates())

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.append_changes(batch.select(*fold_columns()), batch_id, table_dir, ["run_id"])

    return _start(folded, checkpoint, handle, trigger, output_mode="update")


def read_run_status(spark: SparkSession, table_dir: str) -> DataFrame:
    return sinks.read_latest(spark, table_dir, RUN_STATUS_SCHEMA, ["run_id"])


def job_failure_counts(
    spark: SparkSession, events_dir: str, table_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Failed run events per job and UTC hour; a redelivered event counts once, none is dropped as late.

    Deduplication by event id keeps every seen id in state (no watermark, as
    late events must still count); changed hourly counts go to a changelog.
    """
    utc(spark)
    events = spark.readStream.schema(LEDGER_EVENT_SCHEMA).parquet(events_dir)
    failed = events.where(F.col("status") == "FAILED").dropDuplicates(["event_id"])
    counts = failed.groupBy("job_name", F.date_trunc("hour", "event_time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("failures")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.append_changes(batch, batch_id, table_dir, ["job_name", "window_start"])

    return _start(counts, checkpoint, handle, trigger, output_mode="update")


def read_failure_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return sinks.read_latest(spark, table_dir, FAILURE_COUNT_SCHEMA, ["job_name", "window_start"])


FAILURE_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("job_name", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("failures", T.LongType()),
    ]
)


# -- trip rows -> hourly pickups and quarterly statistics ---------------------------


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("trips", T.LongType()),
        T.StructField("duration_seconds", T.LongType()),
    ]
)


def _trip_stream(spark: SparkSession, rows_dir: str) -> DataFrame:
    return spark.readStream.schema(TRIP_SCHEMA).parquet(rows_dir).select(*TRIP_COLUMNS)


def hourly_pickups(
    spark: SparkSession, rows_dir: str, table_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Valid trip rows counted per UTC pickup hour, repeats included, late rows never dropped."""
    utc(spark)
    valid = with_pickup_ts(_trip_stream(spark, rows_dir)).where(is_valid_trip())
    counts = valid.groupBy(F.date_trunc("hour", "pickup_ts").alias("window_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.col("trip_duration").cast("long")).alias("duration_seconds")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.append_changes(batch, batch_id, table_dir, ["window_start"])

    return _start(counts, checkpoint, handle, trigger, output_mode="update")


def read_hourly_pickups(spark: SparkSession, table_dir: str) -> DataFrame:
    return sinks.read_latest(spark, table_dir, HOURLY_SCHEMA, ["window_start"])


def late_drop_windows(
    spark: SparkSession,
    rows_dir: str,
    table_dir: str,
    checkpoint: str,
    delay: str = "6 hours",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Hourly pickup counts with a watermark: rows more than ``delay`` behind the newest
    pickup seen are discarded, and each hour is emitted once, when it closes.

    The Parquet sink keeps its own log of finished files in ``table_dir``, which
    :func:`read_late_drop_windows` follows."""
    utc(spark)
    valid = with_pickup_ts(_trip_stream(spark, rows_dir)).where(is_valid_trip())
    counts = (
        valid.withWatermark("pickup_ts", delay)
        .groupBy(F.window("pickup_ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(F.col("trip_duration").cast("long")).alias("duration_seconds"))
        .select(F.col("w.start").alias("window_start"), "trips", "duration_seconds")
    )

    writer = counts.writeStream.format("parquet").option("path", table_dir).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def read_late_drop_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(HOURLY_SCHEMA).parquet(table_dir)


KEPT_TIMES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("pickup_ts", T.TimestampType()),
        T.StructField("trip_duration", T.IntegerType()),
    ]
)


def quarterly_stats(
    spark: SparkSession, rows_dir: str, state_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain quarterly statistics of the arriving snapshot rows.

    Spark's state store keeps, per id, the smallest (pickup time, duration)
    of its valid rows so far, which is the pair the cleaning rules keep; a
    later row displaces an earlier one exactly when it sorts first.  The
    aggregation combines rows map-side within each micro-batch, and in update
    mode each batch appends only the ids whose kept pair changed.  Readers
    take the latest pair per id from the changelog and aggregate.
    """
    utc(spark)
    rows = _trip_stream(spark, rows_dir).where(has_duration() & positive_duration())
    best = with_pickup_ts(rows).groupBy("id").agg(
        F.min(F.when(has_pickup_time(), F.struct("pickup_ts", "trip_duration"))).alias("best")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(F.col("best").isNotNull()).select("id", "best.pickup_ts", "best.trip_duration")
        sinks.append_changes(kept, batch_id, state_dir, ["id"])

    return _start(best, checkpoint, handle, trigger, output_mode="update")


def read_quarterly_stats(spark: SparkSession, state_dir: str) -> DataFrame:
    kept = sinks.read_latest(spark, state_dir, KEPT_TIMES_SCHEMA, ["id"])
    return count_mean_lower_median(with_calendar_parts(kept), ["year", "quarter"])
