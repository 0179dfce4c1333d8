"""Calendar-period statistics of the newest snapshot's clean trips.

Every report reads the newest extract only, cleans it (strict UTC pickup time,
positive duration, one row per id) and aggregates.  Means are exact 64-bit sums
divided by counts; "lower median" and percentiles are input values at position
``ceil(p * n)``, found from per-group value histograms (see ``operators.stats``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterflow.operators.clean import (
    derive_columns,
    has_duration,
    has_pickup_time,
    is_valid_trip,
    positive_duration,
    with_pickup_ts,
)
from quarterflow.operators.stats import (
    approx_percentiles,
    count_mean_approx_median,
    count_mean_lower_median,
    exact_percentiles,
)
from quarterflow.plans.snapshot import newest_clean_trip_times, newest_clean_trips, newest_snapshot
from quarterflow.schemas import TRIP_COLUMNS
from quarterflow.session import of_known_size

PERIOD = ["year", "quarter"]


def in_period_order(df: DataFrame) -> DataFrame:
    """Sort by year, then quarter, ascending (for display; writers skip it)."""
    return df.orderBy("year", "quarter")


def quarterly_stats(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Count, unrounded mean and approximate lower median per calendar quarter.

    The median is an input duration whose position is within
    ``ceil(n / accuracy)`` of ``ceil(n / 2)``; all three measures come from one
    aggregation whose partial states combine map-side.
    """
    return count_mean_approx_median(clean, PERIOD, accuracy=accuracy)


def quarterly_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published quarterly statistics of the newest snapshot (count, mean, median)."""
    return quarterly_stats(newest_clean_trip_times(spark, data_dir))


def quarterly_stats_exact_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter: count, mean and exact lower median of the newest snapshot's clean trips."""
    return count_mean_lower_median(newest_clean_trip_times(spark, data_dir), PERIOD)


def quarterly_median_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per quarter: exact count and the approximate median at the stated accuracy."""
    stats = count_mean_approx_median(newest_clean_trip_times(spark, data_dir), PERIOD, accuracy=accuracy)
    return stats.select("year", "quarter", "trip_count", "median_trip_duration_seconds")


def quarterly_stats_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter and vendor (NULL vendor its own group): count, mean, exact lower median."""
    return count_mean_lower_median(newest_clean_trips(spark, data_dir), [*PERIOD, "vendor_id"])


def monthly_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month: count, mean, exact lower median."""
    clean = newest_clean_trip_times(spark, data_dir).withColumn("month", F.month("pickup_ts").cast("int"))
    return count_mean_lower_median(clean, ["year", "month"])


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC pickup day: trips, total (64-bit) and mean duration."""
    clean = newest_clean_trip_times(spark, data_dir)
    return clean.groupBy(F.to_date("pickup_ts").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(F.col("trip_duration").cast("long")).alias("total_duration_seconds"),
        (F.sum(F.col("trip_duration").cast("long")) / F.count(F.lit(1))).alias("avg_trip_duration_seconds"),
    )


def hourly_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean duration by ISO weekday (1 = Monday) and UTC hour of pickup."""
    clean = newest_clean_trip_times(spark, data_dir)
    iso_weekday = ((F.dayofweek("pickup_ts") + 5) % 7 + 1).cast("int")
    return clean.groupBy(iso_weekday.alias("weekday"), F.hour("pickup_ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        (F.sum(F.col("trip_duration").cast("long")) / F.count(F.lit(1))).alias("avg_trip_duration_seconds"),
    )


DURATION_PERCENTILES = {"p10": "0.10", "p25": "0.25", "p50": "0.50", "p75": "0.75", "p90": "0.90", "p99": "0.99"}


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duration percentiles (10, 25, 50, 75, 90, 99) per quarter."""
    out = exact_percentiles(newest_clean_trip_times(spark, data_dir), PERIOD, "trip_duration", DURATION_PERCENTILES, count_name="trip_count")
    return out.select(*PERIOD, F.col("trip_count").cast("long"), *[F.col(c).cast("int") for c in DURATION_PERCENTILES])


def approx_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile durations per quarter from one sketch each."""
    out = approx_percentiles(
        newest_clean_trip_times(spark, data_dir), PERIOD, "trip_duration", {"p50": 0.5, "p90": 0.9, "p99": 0.99},
        accuracy=accuracy, count_name="trip_count",
    )
    return out.select(*PERIOD, "trip_count", *[F.col(c).cast("int") for c in ("p50", "p90", "p99")])


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter, trips in power-of-two duration bins [1,2), [2,4), [4,8), ...

    The bin's lower bound is the leading set bit of the (positive) duration,
    taken from its binary text, so it is exact on integers.
    """
    clean = newest_clean_trip_times(spark, data_dir)
    d = F.col("trip_duration").cast("long")
    # Highest power of two not above d: one bit at the position of d's leading bit.
    top = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(d)) - 1)
    return clean.groupBy(*PERIOD, top.cast("int").alias("bin_low")).agg(F.count(F.lit(1)).alias("trip_count"))


def duration_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips outside their quarter's fences ``q1 - 1.5 IQR`` and ``q3 + 1.5 IQR``.

    Quartiles are exact (positions ``ceil(n/4)`` and ``ceil(3n/4)``).  They are
    computed first, a row per quarter, so that the trips join them in place.
    """
    clean = newest_clean_trip_times(spark, data_dir)
    quart = exact_percentiles(clean, PERIOD, "trip_duration", {"q1": "0.25", "q3": "0.75"}, count_name="_n")
    joined = clean.join(of_known_size(quart), PERIOD)
    iqr = F.col("q3") - F.col("q1")
    out = joined.where(
        (F.col("trip_duration") < F.col("q1") - 1.5 * iqr) | (F.col("trip_duration") > F.col("q3") + 1.5 * iqr)
    )
    return out.select("id", *PERIOD, "trip_duration", F.col("q1").cast("int"), F.col("q3").cast("int"))


def passenger_count_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter and passenger count (NULL its own group): trips and share of the quarter."""
    counts = newest_clean_trips(spark, data_dir).groupBy(*PERIOD, "passenger_count").agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    total = F.sum("trip_count").over(Window.partitionBy(*PERIOD))
    return counts.withColumn("share", F.col("trip_count") / total)


def store_fwd_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter and vendor: trips, stored-and-forwarded trips and their share.

    A trip is flagged when its flag, trimmed of white space and case-folded, is 'Y'.
    """
    clean = newest_clean_trips(spark, data_dir)
    flagged = F.upper(F.regexp_replace(F.col("store_and_fwd_flag"), r"^\s+|\s+$", "")) == "Y"
    out = clean.groupBy(*PERIOD, "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.coalesce(flagged, F.lit(False))).alias("flagged")
    )
    return out.withColumn("share", F.col("flagged") / F.col("trips"))


def vendor_quarter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor and year, trip counts of quarters 1-4 side by side (0 when none)."""
    clean = newest_clean_trips(spark, data_dir)
    piv = clean.groupBy("vendor_id", "year").pivot("quarter", [1, 2, 3, 4]).agg(F.count(F.lit(1)))
    return piv.select(
        "vendor_id", "year", *[F.coalesce(F.col(str(q)), F.lit(0)).cast("long").alias(f"q{q}") for q in (1, 2, 3, 4)]
    )


def vendor_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and total duration rolled up vendor -> quarter -> year -> all.

    One ROLLUP aggregation; ``grouping_id`` names the level, so a rolled-up NULL
    is told apart from a NULL vendor.
    """
    clean = newest_clean_trips(spark, data_dir)
    agg = clean.rollup("year", "quarter", "vendor_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(F.col("trip_duration").cast("long")).alias("total_duration_seconds"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "vendor").when(F.col("_gid") == 1, "quarter").when(F.col("_gid") == 3, "year").otherwise("all")
    )
    return agg.select(level.alias("level"), "year", "quarter", "vendor_id", "trip_count", "total_duration_seconds")


def quarter_over_quarter_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and mean change against the calendar quarter just before.

    Each quarter's row is emitted for itself and for its successor quarter, then
    regrouped: a self-lookup without a join or a global window.
    """
    stats = count_mean_lower_median(newest_clean_trip_times(spark, data_dir), PERIOD)
    idx = F.col("year") * 4 + (F.col("quarter") - 1)
    both = stats.select(
        F.explode(F.array(F.struct(idx.alias("k"), F.lit(0).alias("off")), F.struct((idx + 1).alias("k"), F.lit(1).alias("off")))).alias("t"),
        "trip_count",
        "avg_trip_duration_seconds",
    ).select("t.k", "t.off", "trip_count", "avg_trip_duration_seconds")
    g = both.groupBy("k").agg(
        F.max(F.when(F.col("off") == 0, F.col("trip_count"))).alias("trip_count"),
        F.max(F.when(F.col("off") == 0, F.col("avg_trip_duration_seconds"))).alias("avg"),
        F.max(F.when(F.col("off") == 1, F.col("trip_count"))).alias("prev_trip_count"),
        F.max(F.when(F.col("off") == 1, F.col("avg_trip_duration_seconds"))).alias("prev_avg"),
    ).where(F.col("trip_count").isNotNull())
    return g.select(
        F.floor(F.col("k") / 4).cast("int").alias("year"),
        (F.pmod(F.col("k"), F.lit(4)) + 1).cast("int").alias("quarter"),
        "trip_count",
        "prev_trip_count",
        (F.lit(100.0) * (F.col("trip_count") - F.col("prev_trip_count")) / F.col("prev_trip_count")).alias("count_change_pct"),
        (F.col("avg") - F.col("prev_avg")).alias("avg_change_seconds"),
    )


def rolling_7day_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day trips and mean duration for each pickup day with trips.

    Each day's totals are sent to the seven days they count for and summed there
    (explode + aggregate), so no window ever holds the whole calendar.
    """
    daily = newest_clean_trip_times(spark, data_dir).groupBy(F.to_date("pickup_ts").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("trip_duration").cast("long")).alias("s")
    )
    spread = daily.select(F.explode(F.sequence(F.lit(0), F.lit(6))).alias("off"), "d", "n", "s").withColumn(
        "pickup_date", F.date_add("d", F.col("off"))
    )
    out = spread.groupBy("pickup_date").agg(
        F.max((F.col("off") == 0).cast("int")).alias("_has"),
        F.sum("n").alias("trips_7d"),
        F.sum("s").alias("_s"),
    )
    return out.where(F.col("_has") == 1).select(
        "pickup_date", F.col("trips_7d").cast("long"), (F.col("_s") / F.col("trips_7d")).alias("avg_duration_7d")
    )


def stratified_trip_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of clean trips, drawn within each quarter.

    Every trip is kept independently with probability ``fraction`` using a
    hash of (seed, id) — stable across runs, partitionings and executor loss.
    """
    clean = newest_clean_trip_times(spark, data_dir)
    # A uniform draw in [0, 1) from 53 bits of a hash of (seed, id, quarter).
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.col("year"), F.col("quarter")), F.lit(2**53)) / F.lit(float(2**53))
    return clean.where(u < F.lit(fraction)).select("id", "pickup_ts", "trip_duration", "year", "quarter")


def approx_distinct_ids(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Per quarter: valid rows (before deduplication) and a sketch estimate of distinct non-NULL ids.

    HLL sketches merge map-side; at small cardinalities they count exactly.
    Sketches leave out empty strings, so every id gets a character before it.
    """
    snap = with_pickup_ts(newest_snapshot(spark, data_dir)).where(is_valid_trip())
    snap = snap.withColumns({"year": F.year("pickup_ts").cast("int"), "quarter": F.quarter("pickup_ts").cast("int")})
    out = snap.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.hll_sketch_agg(F.concat(F.lit("#"), "id"), lg_config_k).alias("_sk"),
    )
    return out.select(*PERIOD, "valid_rows", F.hll_sketch_estimate("_sk").cast("long").alias("distinct_ids"))


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each stage of the quarterly job: read, valid, deduplicated, output quarters.

    One pass: rows are grouped per id (map-side combined), then a single global
    aggregate counts every stage.  The kept row of an id is its earliest valid
    pickup, so its quarter is the quarter of that pickup.
    """
    snap = with_pickup_ts(newest_snapshot(spark, data_dir))
    per_id = snap.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_valid_trip()).alias("valid"),
        F.min(F.when(is_valid_trip(), F.col("pickup_ts"))).alias("first_ts"),
    )
    q = F.when(F.col("first_ts").isNotNull(), F.struct(F.year("first_ts").alias("y"), F.quarter("first_ts").alias("q")))
    return per_id.agg(
        F.sum("rows").cast("long").alias("records_in"),
        F.sum("valid").cast("long").alias("valid_rows"),
        F.count_if(F.col("valid") > 0).cast("long").alias("distinct_trips"),
        F.count_distinct(q).cast("long").alias("records_out"),
    )


def filter_valid_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-snapshot rows whose pickup time parses (with ``pickup_ts``)."""
    return with_pickup_ts(newest_snapshot(spark, data_dir)).where(has_pickup_time())


def filter_duration_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-snapshot rows with a duration."""
    return newest_snapshot(spark, data_dir).where(has_duration())


def filter_duration_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-snapshot rows with a positive duration (no upper bound)."""
    return newest_snapshot(spark, data_dir).where(positive_duration())


def derive_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-snapshot rows with ``pickup_ts``, ``year`` and ``quarter`` appended."""
    return derive_columns(newest_snapshot(spark, data_dir))


def parse_pickup_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct pickup text of the newest snapshot with its strict UTC parse."""
    snap = newest_snapshot(spark, data_dir).select("pickup_datetime").distinct()
    return with_pickup_ts(snap)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips' ids with the calendar year and quarter of their pickup."""
    return newest_clean_trip_times(spark, data_dir).select("id", "pickup_ts", "year", "quarter")


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid newest-snapshot rows reduced to one per id under the keep-order."""
    return newest_clean_trips(spark, data_dir).select(*TRIP_COLUMNS, "pickup_ts")


def quarterly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per calendar quarter."""
    return newest_clean_trip_times(spark, data_dir).groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("trip_count"))


def quarterly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean duration per calendar quarter."""
    return newest_clean_trip_times(spark, data_dir).groupBy(*PERIOD).agg(
        (F.sum(F.col("trip_duration").cast("long")) / F.count(F.lit(1))).alias("avg_trip_duration_seconds")
    )


def quarterly_median(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate lower median duration per calendar quarter."""
    return newest_clean_trip_times(spark, data_dir).groupBy(*PERIOD).agg(
        F.percentile_approx("trip_duration", 0.5, accuracy).cast("int").alias("median_trip_duration_seconds")
    )


def order_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly statistics sorted by year, then quarter."""
    return in_period_order(quarterly_trip_stats(spark, data_dir))



def vendor_duration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor and quarter: trips, lower median duration and its change against the
    vendor's previous calendar quarter (NULL when that quarter has no trips).

    A vendor whose meter or clock changes shows a jump its peers do not.  The
    previous quarter is found by sending each row to itself and to the next
    quarter and regrouping, so no window spans a vendor's history.
    """
    stats = count_mean_lower_median(newest_clean_trips(spark, data_dir), [*PERIOD, "vendor_id"])
    idx = F.col("year") * 4 + (F.col("quarter") - 1)
    spread = stats.select(
        "vendor_id",
        "trip_count",
        "median_trip_duration_seconds",
        F.explode(F.array(F.struct(idx.alias("k"), F.lit(0).alias("off")), F.struct((idx + 1).alias("k"), F.lit(1).alias("off")))).alias("t"),
    ).select("vendor_id", "trip_count", "median_trip_duration_seconds", "t.k", "t.off")
    g = spread.groupBy("vendor_id", "k").agg(
        F.max(F.when(F.col("off") == 0, F.col("trip_count"))).alias("trip_count"),
        F.max(F.when(F.col("off") == 0, F.col("median_trip_duration_seconds"))).alias("median"),
        F.max(F.when(F.col("off") == 1, F.col("median_trip_duration_seconds"))).alias("prev_median"),
    ).where(F.col("trip_count").isNotNull())
    return g.select(
        "vendor_id",
        F.floor(F.col("k") / 4).cast("int").alias("year"),
        (F.pmod(F.col("k"), F.lit(4)) + 1).cast("int").alias("quarter"),
        "trip_count",
        F.col("median").alias("median_trip_duration_seconds"),
        F.col("prev_median").alias("prev_median_seconds"),
        (F.col("median") - F.col("prev_median")).alias("median_change_seconds"),
    )
