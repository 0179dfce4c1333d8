"""Reports across trip extracts: duplicates, differences, lineage and restatements.

Extracts are ordered by landing: ascending ``last_modified`` of the raw
listing, ties smaller key first.  Every report keys its work by ``object_key``
and ``id`` and aggregates map-side first, so repeated rows and hot ids are
collapsed before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterflow.operators.clean import (
    TIE_BREAK_COLUMNS,
    clean_trip_times,
    clean_trips,
    first_per_key,
    has_duration,
    has_pickup_time,
    is_valid_trip,
    positive_duration,
    with_calendar_parts,
    with_pickup_ts,
)
from quarterflow.operators.stats import count_mean_lower_median
from quarterflow.schemas import TRIP_COLUMNS
from quarterflow.session import of_known_size
from quarterflow.sources import tables
from quarterflow.sources.catalog import RAW_BUCKET, TRIP_PREFIX, extract_order, file_catalog, newest_first

CONTENT = [c for c in TRIP_COLUMNS if c != "id"]


def _ranked_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extracts in landing order, a row each, so that trips need no shuffle on their few keys."""
    trips = tables.trip_records(spark, data_dir)
    return of_known_size(extract_order(tables.raw_objects(spark, data_dir), trips))


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids repeated within one extract with at least two different row contents."""
    trips = tables.trip_records(spark, data_dir).where(F.col("id").isNotNull())
    versions = trips.groupBy("object_key", "id", *CONTENT).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("object_key", "id").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.array_sort(F.collect_set("trip_duration")).alias("durations"),
    )
    return per_id.where(F.col("versions") >= 2)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips added, removed or changed between the two most recently modified extracts.

    Each id's set of distinct contents is compared between the extracts by
    grouping (id, content) with membership flags, then grouping by id.
    """
    catalog = newest_first(file_catalog(tables.raw_objects(spark, data_dir), RAW_BUCKET, TRIP_PREFIX))
    keys = [r["object_key"] for r in catalog.select("object_key").take(2)]
    if len(keys) < 2:
        raise RuntimeError("snapshot_diff needs two extracts under the raw trip prefix")
    newest, previous = keys
    trips = tables.trip_records(spark, data_dir).where(
        F.col("object_key").isin(newest, previous) & F.col("id").isNotNull()
    )
    member = trips.groupBy("id", *CONTENT).agg(
        F.max(F.col("object_key") == newest).alias("_in_new"),
        F.max(F.col("object_key") == previous).alias("_in_prev"),
    )
    per_id = member.groupBy("id").agg(
        F.max("_in_new").alias("n"), F.max("_in_prev").alias("p"), F.max(F.col("_in_new") != F.col("_in_prev")).alias("d")
    )
    change = F.when(~F.col("p"), "added").when(~F.col("n"), "removed").otherwise("changed")
    return per_id.where(F.col("d")).select("id", change.alias("change"))


def snapshot_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: rows, NULL-id rows, distinct ids and valid deduplicated trips."""
    trips = with_pickup_ts(tables.trip_records(spark, data_dir).select("object_key", "id", "pickup_datetime", "trip_duration"))
    per_id = trips.groupBy("object_key", "id").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(is_valid_trip()).alias("_valid")
    )
    per_key = per_id.groupBy("object_key").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum(F.when(F.col("id").isNull(), F.col("_rows")).otherwise(0)).cast("long").alias("null_id_rows"),
        F.count_if(F.col("id").isNotNull()).cast("long").alias("distinct_ids"),
        F.count_if(F.col("_valid")).cast("long").alias("valid_trips"),
    )
    listed = tables.raw_objects(spark, data_dir).where(F.col("bucket") == RAW_BUCKET).select("object_key", "last_modified")
    return per_key.join(listed, "object_key", "left").select(
        "object_key", "last_modified", "rows", "null_id_rows", "distinct_ids", "valid_trips"
    )


def trip_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id: the extracts that held it (in landing order), its rows and distinct versions.

    Rows are counted per (id, content), then per id.  The extracts of an id are
    gathered apart from its contents, as a set that combines before the shuffle
    and is never longer than the list of extracts.
    """
    trips = tables.trip_records(spark, data_dir).where(F.col("id").isNotNull())
    ranks = _ranked_extracts(spark, data_dir).select("object_key", "extract_rank")
    held = trips.select("id", "object_key").join(ranks, "object_key").groupBy("id").agg(
        F.array_sort(F.collect_set(F.struct("extract_rank", "object_key"))).alias("_ex")
    )
    per_id = trips.groupBy("id", *CONTENT).agg(F.count(F.lit(1)).alias("_n")).groupBy("id").agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("versions")
    )
    extracts = F.transform("_ex", lambda x: x["object_key"])
    return per_id.join(held, "id").select(
        "id",
        extracts.alias("extracts"),
        F.element_at(extracts, 1).alias("first_key"),
        F.element_at(extracts, -1).alias("last_key"),
        "rows",
        "versions",
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips first seen in an extract although an earlier extract was landed after their pickup.

    For each id: its first extract E (landing order), the pickup kept by the
    cleaning rules within E (the earliest valid pickup), and whether any
    extract landed before E was modified after that pickup.
    """
    ranks = _ranked_extracts(spark, data_dir)
    trips = with_pickup_ts(
        tables.trip_records(spark, data_dir).where(F.col("id").isNotNull()).select("object_key", "id", "pickup_datetime", "trip_duration")
    )
    per_key = trips.groupBy("object_key", "id").agg(F.min(F.when(is_valid_trip(), F.col("pickup_ts"))).alias("_ts"))
    per_key = per_key.join(ranks.select("object_key", "extract_rank"), "object_key")
    first = per_key.groupBy("id").agg(F.min(F.struct("extract_rank", "_ts", "object_key")).alias("f")).select(
        F.col("f._ts").alias("pickup_ts"), F.col("f.object_key").alias("first_key")
    )
    own = ranks.select(F.col("object_key").alias("first_key"), "last_modified", "prev_modified")
    late = first.join(own, "first_key").where(F.col("prev_modified") > F.col("pickup_ts"))
    lag_days = F.floor((F.unix_micros("last_modified") - F.unix_micros("pickup_ts")) / F.lit(86_400_000_000)).cast("int")
    return late.groupBy(
        "first_key", F.year("pickup_ts").cast("int").alias("year"), F.quarter("pickup_ts").cast("int").alias("quarter")
    ).agg(F.count(F.lit(1)).alias("late_trips"), F.max(lag_days).alias("max_lag_days"))


def quarter_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each quarter's count and mean change from one extract to the next.

    All extracts are cleaned in one pass (keyed by extract and id); each
    extract's quarterly rows are then sent to themselves and to the next
    extract and regrouped, so the comparison needs no join.
    """
    ranks = _ranked_extracts(spark, data_dir).select("object_key", "extract_rank")
    clean = clean_trip_times(tables.trip_records(spark, data_dir), keys=("object_key", "id"))
    stats = clean.groupBy("object_key", "year", "quarter").agg(
        F.count(F.lit(1)).alias("trip_count"),
        (F.sum(F.col("trip_duration").cast("long")) / F.count(F.lit(1))).alias("avg_trip_duration_seconds"),
    ).join(ranks, "object_key")
    spread = stats.select(
        "year", "quarter", "trip_count", "avg_trip_duration_seconds", "object_key",
        F.explode(F.array(F.struct(F.col("extract_rank").alias("r"), F.lit(0).alias("off")),
                          F.struct((F.col("extract_rank") + 1).alias("r"), F.lit(1).alias("off")))).alias("t"),
    ).select("year", "quarter", "trip_count", "avg_trip_duration_seconds", "object_key", "t.r", "t.off")
    g = spread.groupBy("r", "year", "quarter").agg(
        F.max(F.when(F.col("off") == 0, F.col("object_key"))).alias("object_key"),
        F.max(F.when(F.col("off") == 0, F.col("trip_count"))).alias("trip_count"),
        F.max(F.when(F.col("off") == 0, F.col("avg_trip_duration_seconds"))).alias("avg_trip_duration_seconds"),
        F.max(F.when(F.col("off") == 1, F.col("trip_count"))).alias("_prev"),
    ).where(F.col("object_key").isNotNull())
    prev = F.when(F.col("r") == 1, F.lit(None).cast("long")).otherwise(F.coalesce(F.col("_prev"), F.lit(0)).cast("long"))
    return g.select(
        "object_key", "year", "quarter", F.col("trip_count").cast("long"), "avg_trip_duration_seconds",
        prev.alias("prev_trip_count"), (F.col("trip_count") - prev).alias("delta_count"),
    )


def current_trips(trips: DataFrame, ranks: DataFrame) -> DataFrame:
    """The merged current trips table: per non-NULL id, the row that the cleaning rules
    keep in the latest-landed extract with a valid one."""
    rows = trips.where(F.col("id").isNotNull() & has_duration() & positive_duration())
    rows = with_pickup_ts(rows.join(ranks.select("object_key", (-F.col("extract_rank")).alias("_age")), "object_key"))
    order = ["_age", "pickup_ts", "trip_duration", *TIE_BREAK_COLUMNS]
    latest = with_calendar_parts(first_per_key(rows, ["id"], order, carry=["object_key"], where=has_pickup_time()))
    cols = ["vendor_id", "pickup_datetime", "pickup_ts", "trip_duration", "year", "quarter"]
    return latest.select("id", *cols, F.col("object_key").alias("source_key"))


def trips_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips after applying every extract in landing order (newest version wins)."""
    return current_trips(tables.trip_records(spark, data_dir), _ranked_extracts(spark, data_dir))


def current_quarterly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly count, mean and exact lower median over the merged current trips table.

    Only each id's current pickup time and duration matter: those of the
    latest-landed extract with a valid row, and there the earliest pickup, then
    the shortest duration.  That is one minimum per id over all valid rows.
    """
    ranks = _ranked_extracts(spark, data_dir).select("object_key", (-F.col("extract_rank")).alias("_age"))
    trips = tables.trip_records(spark, data_dir).where(F.col("id").isNotNull() & has_duration() & positive_duration())
    trips = with_pickup_ts(trips.select("object_key", "id", "pickup_datetime", "trip_duration").join(ranks, "object_key"))
    current = first_per_key(trips, ["id"], ["_age", "pickup_ts", "trip_duration"], where=has_pickup_time())
    return count_mean_lower_median(with_calendar_parts(current), ["year", "quarter"])


def _first_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-NULL id: its first extract (landing order), the latest time among the
    extracts before it, and the row the cleaning rules keep within it (ids without a
    valid row there are skipped)."""
    ranks = _ranked_extracts(spark, data_dir)
    trips = tables.trip_records(spark, data_dir).where(F.col("id").isNotNull())
    first = trips.select("object_key", "id").join(ranks.select("object_key", "extract_rank"), "object_key")
    first = first.groupBy("id").agg(F.min("extract_rank").alias("extract_rank"))
    kept = clean_trips(trips, keys=("object_key", "id")).join(ranks, "object_key")
    return first.join(kept, ["id", "extract_rank"])


def vendor_late_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor and pickup quarter: trips by first appearance, how many arrived late, and the share.

    A trip is late when an extract landed before its first extract was
    modified after its pickup (as in ``late_arrival_report``); the vendor and
    pickup are those of the row kept within the first extract.  Vendors whose
    feeds lag show a high share.
    """
    firsts = _first_appearances(spark, data_dir)
    late = F.coalesce(F.col("prev_modified") > F.col("pickup_ts"), F.lit(False))
    out = firsts.groupBy("vendor_id", "year", "quarter").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(late).alias("late_trips")
    )
    return out.withColumn("late_share", F.col("late_trips") / F.col("trips"))


def extract_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract and trip column: ids kept in both this and the previous extract, and how
    many of them changed that column (NULLs comparing equal).

    Each extract is cleaned on its own; consecutive extracts are paired by a
    join on (id, rank), which holds at most one row per id and extract.
    """
    ranks = _ranked_extracts(spark, data_dir)
    clean = clean_trips(tables.trip_records(spark, data_dir), keys=("object_key", "id")).where(F.col("id").isNotNull())
    clean = clean.join(ranks.select("object_key", "extract_rank"), "object_key")
    prev = clean.select(
        "id", (F.col("extract_rank") + 1).alias("extract_rank"), F.col("object_key").alias("previous_key"),
        *[F.col(c).alias(f"p_{c}") for c in CONTENT],
    )
    pairs = clean.join(prev, ["id", "extract_rank"])
    per_key = pairs.groupBy("object_key", "previous_key").agg(
        F.count(F.lit(1)).alias("common_ids"),
        *[F.count_if(~F.col(c).eqNullSafe(F.col(f"p_{c}"))).alias(c) for c in CONTENT],
    )
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("changed_ids")) for c in CONTENT])
    return per_key.select("object_key", "previous_key", F.col("common_ids").cast("long"), F.explode(rows).alias("c")).select(
        "object_key", "previous_key", "c.column_name", "common_ids", "c.changed_ids"
    )


def extract_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract and pickup quarter: ids kept in the previous extract that this one no longer holds.

    An id counts as removed when the previous extract (landing order) has a
    clean row for it and this extract has no row with that id at all; the
    quarter is that of the previous extract's kept row.  Corrections show up
    in ``extract_column_changes``; deletions here.
    """
    ranks = _ranked_extracts(spark, data_dir).select("object_key", "extract_rank")
    trips = tables.trip_records(spark, data_dir).where(F.col("id").isNotNull())
    kept = clean_trip_times(trips, keys=("object_key", "id")).join(ranks, "object_key")
    held = trips.select("object_key", "id").distinct().join(ranks, "object_key")
    nxt = ranks.select(F.col("extract_rank").alias("_r"), F.col("object_key").alias("next_key"))
    prev = kept.withColumn("_r", F.col("extract_rank") + 1).join(nxt, "_r")
    gone = prev.join(
        held.select(F.col("object_key").alias("next_key"), "id"), ["next_key", "id"], "left_anti"
    )
    return gone.groupBy(F.col("next_key").alias("object_key"), F.col("object_key").alias("previous_key"), "year", "quarter").agg(
        F.count(F.lit(1)).alias("removed_ids")
    )
