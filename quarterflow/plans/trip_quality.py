"""Data-quality reports over trip extracts: rejects, outcomes, suspicious trips.

Reports that look at one extract use the newest snapshot; reports "per extract"
treat every extract as if it were the newest and do the work for all extracts
in the same pass, keyed by ``object_key``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterflow.functions.geo import grid_cell, haversine_km, usable_position
from quarterflow.functions.timestamps import parse_utc_timestamp
from quarterflow.operators.clean import (
    DUPLICATE_ID,
    KEPT,
    REJECT_REASONS,
    dedup_trips,
    reject_reason,
    with_pickup_ts,
)
from quarterflow.plans.snapshot import newest_clean_trips, newest_snapshot
from quarterflow.schemas import TRIP_COLUMNS
from quarterflow.sources import tables

# Service-area box used to flag positions, in degrees (inclusive bounds).
SERVICE_LONGITUDE = (-74.3, -73.6)
SERVICE_LATITUDE = (40.4, 41.0)


def position_problem(
    longitude: tuple[float, float] = SERVICE_LONGITUDE, latitude: tuple[float, float] = SERVICE_LATITUDE
) -> Column:
    """'missing' for a trip that lacks a coordinate, 'outside' for one outside the service box, else NULL."""
    missing, outside = F.lit(False), F.lit(False)
    for column in [c for c in TRIP_COLUMNS if c.endswith(("longitude", "latitude"))]:
        low, high = longitude if column.endswith("longitude") else latitude
        missing = missing | F.col(column).isNull()
        outside = outside | ~F.col(column).between(low, high)
    return F.when(missing, "missing").when(outside, "outside")


def coordinate_out_of_range(
    spark: SparkSession,
    data_dir: str,
    longitude: tuple[float, float] = SERVICE_LONGITUDE,
    latitude: tuple[float, float] = SERVICE_LATITUDE,
) -> DataFrame:
    """Clean trips with a missing coordinate, or one outside the service box (0.0 is outside)."""
    flagged = newest_clean_trips(spark, data_dir).withColumn("problem", position_problem(longitude, latitude))
    return flagged.where("problem IS NOT NULL").select(
        "id", "pickup_ts", *[c for c in TRIP_COLUMNS if c.endswith(("longitude", "latitude"))],
        "problem",
    )


def duration_dropoff_mismatch(spark: SparkSession, data_dir: str, tolerance_seconds: int = 60) -> DataFrame:
    """Clean trips whose duration differs by more than the tolerance from dropoff - pickup."""
    clean = newest_clean_trips(spark, data_dir).withColumn("dropoff_ts", parse_utc_timestamp("dropoff_datetime"))
    # Whole seconds, truncated toward zero on the exact microsecond difference.
    gap = F.call_function("div", F.unix_micros("dropoff_ts") - F.unix_micros("pickup_ts"), F.lit(1_000_000)).cast("long")
    out = clean.withColumn("gap_seconds", gap)
    out = out.where(F.col("gap_seconds").isNull() | (F.abs(F.col("gap_seconds") - F.col("trip_duration")) > tolerance_seconds))
    return out.select("id", "pickup_ts", "dropoff_ts", "trip_duration", "gap_seconds")


def implied_speed_outliers(spark: SparkSession, data_dir: str, max_kmh: float = 120.0) -> DataFrame:
    """Clean trips whose straight-line pickup-to-dropoff speed exceeds ``max_kmh``."""
    clean = newest_clean_trips(spark, data_dir)
    usable = usable_position("pickup_longitude", "pickup_latitude") & usable_position("dropoff_longitude", "dropoff_latitude")
    dist = haversine_km("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
    out = clean.where(usable).withColumn("distance_km", dist).withColumn(
        "speed_kmh", F.col("distance_km") * 3600.0 / F.col("trip_duration")
    )
    return out.where(F.col("speed_kmh") > max_kmh).select("id", "distance_km", "trip_duration", "speed_kmh")


def pickup_cells(clean: DataFrame) -> DataFrame:
    """Clean trips with a usable pickup position and its grid cell."""
    return clean.where(usable_position("pickup_longitude", "pickup_latitude")).withColumns(
        {"cell_lon": grid_cell("pickup_longitude"), "cell_lat": grid_cell("pickup_latitude")}
    )


def pickup_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter and 0.01-degree pickup cell: trips and mean duration."""
    cells = pickup_cells(newest_clean_trips(spark, data_dir))
    return cells.groupBy("year", "quarter", "cell_lon", "cell_lat").agg(
        F.count(F.lit(1)).alias("trip_count"),
        (F.sum(F.col("trip_duration").cast("long")) / F.count(F.lit(1))).alias("avg_trip_duration_seconds"),
    )


def top_pickup_cells(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup cells per quarter (count desc, then lon, lat ascending).

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each quarter sends at most ``k`` cells per map task.
    """
    counts = pickup_grid_counts(spark, data_dir)
    w = Window.partitionBy("year", "quarter").orderBy(F.col("trip_count").desc(), "cell_lon", "cell_lat")
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", "quarter", F.col("rank").cast("int"), "cell_lon", "cell_lat", "trip_count")


def approx_top_pickup_cells(
    spark: SparkSession, data_dir: str, support: float = 0.0075, tracked: int = 10_000
) -> DataFrame:
    """Heavy-hitter pickup cells per quarter: cells holding at least ``support`` of its trips.

    One frequent-items sketch per quarter, of ``tracked`` cells at most, however
    many cells there are; sketches combine before the shuffle.  Counts are off by
    less than 0.05 % of a quarter's trips, so with the default support of 0.75 %
    every cell with at least 1 % of them is reported and none below 0.5 %.
    """
    cells = pickup_cells(newest_clean_trips(spark, data_dir))
    # Both cell indexes in one number, as the sketch takes no structs.
    cells = cells.withColumn("_cell", F.shiftleft(F.col("cell_lon").cast("long"), 32) + F.col("cell_lat") + F.lit(2**31))
    top = cells.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("_total"), F.expr(f"approx_top_k(_cell, {math.ceil(1 / support)}, {tracked})").alias("_top")
    )
    found = top.select("year", "quarter", "_total", F.inline("_top"))
    return found.where(F.col("count") >= F.lit(support) * F.col("_total")).select(
        "year", "quarter",
        F.shiftright("item", 32).cast("int").alias("cell_lon"),
        (F.col("item").bitwiseAND(F.lit(2**32 - 1)) - F.lit(2**31)).cast("int").alias("cell_lat"),
        F.col("count").alias("trip_count"),
    )


def od_cell_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean duration between pickup and dropoff grid cells, all quarters together."""
    clean = newest_clean_trips(spark, data_dir)
    usable = usable_position("pickup_longitude", "pickup_latitude") & usable_position("dropoff_longitude", "dropoff_latitude")
    return clean.where(usable).groupBy(
        grid_cell("pickup_longitude").alias("pu_cell_lon"),
        grid_cell("pickup_latitude").alias("pu_cell_lat"),
        grid_cell("dropoff_longitude").alias("do_cell_lon"),
        grid_cell("dropoff_latitude").alias("do_cell_lat"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        (F.sum(F.col("trip_duration").cast("long")) / F.count(F.lit(1))).alias("avg_trip_duration_seconds"),
    )


def repeated(df: DataFrame, copies: str, block: int = 1000) -> DataFrame:
    """Each row as often as its column ``copies`` says (not at all for 0), made in blocks so that no array is long."""
    blocks = df.where(F.col(copies) > 0).withColumn(
        "_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col(copies) - 1, F.lit(block).cast("long")))
    )
    left = F.least(F.col(copies) - F.col("_from"), F.lit(block)).cast("int")
    return blocks.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), left))).drop("_from", "_copy", copies)


def rejected_rows(snapshot: DataFrame) -> DataFrame:
    """Every row of one extract that cleaning drops, once per physical row, with its reason.

    Invalid rows pass straight through.  Exact repeats of valid ones are collapsed
    to a count first (map-side), then compared with the kept row of their id (a
    join on id, which adaptive execution splits if one id is hot).  Copies of the
    kept row beyond the first, and every other valid content, are ``duplicate_id``.
    """
    rows = with_pickup_ts(snapshot.select(*TRIP_COLUMNS)).withColumn("reason", reject_reason())
    invalid = rows.where(F.col("reason").isNotNull()).select(*TRIP_COLUMNS, "reason")
    valid = rows.where(F.col("reason").isNull()).groupBy(*TRIP_COLUMNS, "pickup_ts").agg(F.count(F.lit(1)).alias("_copies"))
    kept = dedup_trips(valid).select(
        F.col("id").alias("_kid"), F.struct(*[F.col(c) for c in TRIP_COLUMNS if c != "id"]).alias("_kept")
    )
    matched = valid.join(kept, valid["id"].eqNullSafe(kept["_kid"]), "left")
    is_kept = F.struct(*[F.col(c) for c in TRIP_COLUMNS if c != "id"]).eqNullSafe(F.col("_kept"))
    dup = matched.select(
        *TRIP_COLUMNS,
        (F.col("_copies") - F.when(is_kept, 1).otherwise(0)).alias("_copies"),
        F.lit(DUPLICATE_ID).alias("reason"),
    )
    return invalid.unionByName(repeated(dup, "_copies"))


def trip_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newest snapshot that cleaning drops, each with its first reject reason."""
    return rejected_rows(newest_snapshot(spark, data_dir))


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Write rejected rows as a quarantine table, partitioned by reason."""
    rejects.write.mode("errorifexists").partitionBy("reason").parquet(path)


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract and outcome ('kept' or a reject reason): row counts.

    Kept rows are the distinct valid ids of the extract (NULL ids counting as
    one); every other valid row is a duplicate.  Two aggregations, no join.
    """
    trips = with_pickup_ts(tables.trip_records(spark, data_dir).select("object_key", "id", "pickup_datetime", "trip_duration"))
    per_id = trips.withColumn("_reason", reject_reason()).groupBy("object_key", "id").agg(
        *[F.count_if(F.col("_reason") == r).alias(r) for r in REJECT_REASONS[:3]],
        F.count_if(F.col("_reason").isNull()).alias("_valid"),
    )
    per_key = per_id.groupBy("object_key").agg(
        *[F.sum(r).alias(r) for r in REJECT_REASONS[:3]],
        F.count_if(F.col("_valid") > 0).alias(KEPT),
        (F.sum("_valid") - F.count_if(F.col("_valid") > 0)).alias(DUPLICATE_ID),
    )
    outcomes = [KEPT, *REJECT_REASONS]
    stacked = per_key.select(
        "object_key",
        F.explode(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).cast("long").alias("rows")) for o in outcomes])).alias("o"),
    ).select("object_key", "o.outcome", "o.rows")
    return stacked.where(F.col("rows") > 0)


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract and trip column: rows, NULLs, empty strings and unusable values.

    Unusable: unparseable times, 0.0 coordinates, durations <= 0.  One
    aggregation per extract, unpivoted to one row per column.
    """
    trips = tables.trip_records(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    string_cols = {"id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag"}
    for c in TRIP_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        aggs.append((F.count_if(F.col(c) == "") if c in string_cols else F.lit(0).cast("long")).alias(f"{c}__empties"))
        if c in ("pickup_datetime", "dropoff_datetime"):
            unusable = F.count_if(F.col(c).isNotNull() & parse_utc_timestamp(c).isNull())
        elif c.endswith(("longitude", "latitude")):
            unusable = F.count_if(F.col(c) == 0.0)
        elif c == "trip_duration":
            unusable = F.count_if(F.col(c) <= 0)
        else:
            unusable = F.lit(0).cast("long")
        aggs.append(unusable.alias(f"{c}__unusable"))
    per_key = trips.groupBy("object_key").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__nulls").cast("long").alias("nulls"),
                F.col(f"{c}__empties").cast("long").alias("empties"),
                F.col(f"{c}__unusable").cast("long").alias("unusable"),
            )
            for c in TRIP_COLUMNS
        ]
    )
    return per_key.select("object_key", F.col("_rows").cast("long").alias("rows"), F.explode(rows).alias("c")).select(
        "object_key", "c.column_name", "rows", "c.nulls", "c.empties", "c.unusable"
    )

