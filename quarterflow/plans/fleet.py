"""Planning the fleet: vehicles needed at once, rides that could be shared, demand to come."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterflow.functions.geo import EARTH_RADIUS_KM, haversine_km
from quarterflow.plans.snapshot import newest_clean_trip_times, newest_clean_trips
from quarterflow.plans.trip_quality import SERVICE_LATITUDE, SERVICE_LONGITUDE, pickup_cells, position_problem

DAY_SECONDS = 86_400
KM_PER_DEGREE = math.radians(1) * EARTH_RADIUS_KM


# -- trips under way ----------------------------------------------------------


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the newest snapshot: the most trips under way at one moment, and the first such moment."""
    return daily_peaks(newest_clean_trip_times(spark, data_dir))


def daily_peaks(trips: DataFrame) -> DataFrame:
    """Per UTC day on which trips begin: the most under way at one moment (``peak_trips``) and when first (``peak_at``).

    ``trips`` has ``pickup_ts`` and ``trip_duration`` in seconds; trips of a day or
    longer are left out as meters left running.  A trip counts from its pickup
    until just before its end.  It adds one at its pickup and takes one away at its
    end, and a trip that lasts over midnight is counted in anew there, so each
    day is summed up by itself.  Changes are first added up per moment: a day
    has at most 86,400 moments if times are whole seconds, however many its trips.
    """
    trips = trips.where(F.col("trip_duration") < DAY_SECONDS)
    end = F.timestamp_micros(F.unix_micros("pickup_ts") + F.col("trip_duration").cast("long") * 1_000_000)
    midnight = F.date_trunc("day", end)

    def change(at: Column, by: int, begun: int) -> Column:
        return F.struct(at.alias("at"), F.lit(by).alias("by"), F.lit(begun).alias("begun"))

    within_a_day = [change(F.col("pickup_ts"), 1, 1), change(end, -1, 0)]
    over_midnight = F.array(*within_a_day, change(midnight, 1, 0))
    changes = trips.select(F.inline(F.when(midnight > F.col("pickup_ts"), over_midnight).otherwise(F.array(*within_a_day))))
    moments = changes.groupBy("at").agg(F.sum("by").alias("by"), F.sum("begun").alias("begun"))
    moments = moments.withColumn("day", F.to_date("at"))
    under_way = moments.withColumn("under_way", F.sum("by").over(Window.partitionBy("day").orderBy("at")))
    peak = F.max(F.struct("under_way", (-F.unix_micros("at")).alias("earliest"))).alias("peak")
    return under_way.groupBy("day").agg(peak, F.sum("begun").alias("begun")).where("begun > 0").select(
        "day", F.col("peak.under_way").alias("peak_trips"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at")
    )


# -- trips that could share a vehicle -----------------------------------------


POSITIONS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter: the newest snapshot's trips in the service area and how many could have shared a vehicle."""
    trips = newest_clean_trips(spark, data_dir).where(position_problem().isNull())
    return shareable_by_quarter(trips)


def shareable_by_quarter(
    trips: DataFrame, seconds: int = 600, km: float = 1.0, latitude: tuple[float, float] = SERVICE_LATITUDE
) -> DataFrame:
    """Per year and quarter: trips, those with a partner, and their share.

    Partners are two trips picked up at most ``seconds`` apart, whose pickup
    positions and whose dropoff positions are each at most ``km`` apart on the
    sphere.  ``km`` is small against the earth, and all positions lie within
    ``latitude``, clear of the poles and the date line.

    Trips are not compared pair by pair.  Small cells of time, pickup and dropoff
    are cut so that any two trips in one are partners; counting settles every
    cell with two trips or more.  Only trips alone in their small cell are looked up
    among the others, through larger cells.  A large cell holds a bounded number
    of small ones and so of lone trips, which keeps the comparisons in
    proportion to the trips however crowded the cell.
    """
    nearest = 0.0 if latitude[0] < 0 < latitude[1] else min(map(abs, latitude))
    farthest = max(map(abs, latitude))
    # A small cell's diagonal is just under km; rows beyond a reach are farther than km apart.
    small_side = 0.7 * km / KM_PER_DEGREE
    small = {"longitude": small_side / math.cos(math.radians(nearest)), "latitude": small_side}
    half_chord = math.sin(km / (2 * EARTH_RADIUS_KM))
    reach = {
        "longitude": 1.001 * math.degrees(2 * math.asin(half_chord / math.cos(math.radians(farthest)))),
        "latitude": 1.001 * km / KM_PER_DEGREE,
    }
    axes = {"at": (1_000_000 * seconds, 1_000_000 * seconds)}
    axes |= {name: (small[name.split("_")[1]], reach[name.split("_")[1]]) for name in POSITIONS}
    cell = [f"cell_{name}" for name in axes]

    def large_cell(name: str, value: Column) -> Column:
        return F.floor(value / F.lit(2.0 * axes[name][1]))

    trips = trips.select("year", "quarter", F.unix_micros("pickup_ts").alias("at"), *POSITIONS)
    trips = trips.withColumns({f"cell_{name}": F.floor(F.col(name) / F.lit(float(axes[name][0]))) for name in axes})
    cells = trips.groupBy("year", "quarter", *cell).agg(F.count(F.lit(1)).alias("n"), F.first(F.struct(*axes)).alias("one"))
    totals = cells.groupBy("year", "quarter").agg(
        F.sum("n").alias("trips"), F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("together")
    )

    def in_large_cells(rows: DataFrame, spread: list[str]) -> DataFrame:
        """A row for each large cell within reach along the axes of ``spread``, and of the own place along the others."""
        for name, (_, far) in axes.items():
            value, reached = F.col(name), far if name in spread else 0
            around = F.sequence(large_cell(name, value - reached), large_cell(name, value + reached))
            rows = rows.withColumn(f"large_{name}", F.explode(around) if reached else large_cell(name, value))
        large = [f"large_{name}" for name in axes]
        return rows.withColumn("large_cell", F.xxhash64(*large)).drop(*large)

    # Either side is spread along some axes, which takes 8 and 4 rows a trip; one side along all would take 32.
    lone = in_large_cells(cells.where("n = 1").select("year", "quarter", "one.*"), ["at", *POSITIONS[:2]])
    others = in_large_cells(trips.select(*axes), POSITIONS[2:])
    others = others.withColumnsRenamed({name: f"other_{name}" for name in axes})

    def apart(end: str) -> Column:
        return haversine_km(*[f"{row}{end}_{axis}" for row in ("", "other_") for axis in ("longitude", "latitude")])

    # A trip equal in time and place would lie in the same small cell, so an equal one is the lone trip itself.
    near = (
        (F.abs(F.col("at") - F.col("other_at")) <= 1_000_000 * seconds)
        & (apart("pickup") <= km) & (apart("dropoff") <= km)
        & (F.struct(*axes) != F.struct(*[F.col(f"other_{name}").alias(name) for name in axes]))
    )
    found = lone.join(others, "large_cell").where(near).select("year", "quarter", *axes).distinct()
    matched = found.groupBy("year", "quarter").agg(F.count(F.lit(1)).alias("matched"))
    shareable = F.col("together") + F.coalesce("matched", F.lit(0))
    return totals.join(matched, ["year", "quarter"], "left").select(
        "year", "quarter", "trips", shareable.alias("shareable_trips"), (shareable / F.col("trips")).alias("share")
    )


# -- demand to come -----------------------------------------------------------


def pickup_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected pickups per cell and hour of December 2021, from the trips since 2019."""
    cells = pickup_cells(newest_clean_trips(spark, data_dir))
    return forecast_pickups(cells, dt.date(2019, 1, 1), dt.date(2021, 12, 1), dt.date(2022, 1, 1))


def forecast_pickups(
    trips: DataFrame, since: dt.date, start: dt.date, end: dt.date, period_days: int = 91, steadiness: float = 5000.0
) -> DataFrame:
    """Expected pickups (``predicted_trips``) per cell with past trips and hour from ``start`` until before ``end``.

    ``trips`` has ``pickup_ts``, ``cell_lon`` and ``cell_lat``; only pickups from
    ``since`` until before ``start`` are used.  The forecast is the expected number
    of all trips in an hour, times the cell's share of them.

    * All trips: those per hour of the latest ``period_days``, shaped by the hour
      of the week.
    * Share: the cell's share at that hour of day, drawn towards its share at all
      hours as if ``steadiness`` more trips had been seen, so that cells with few
      trips keep a steady forecast.

    Shape and shares are learned from all past periods; each counts three quarters
    of the next.  Trips are first counted by cell, hour of the week and period;
    all else works on these counts.
    """
    spark = trips.sparkSession
    midnight = lambda day: F.lit(day.isoformat()).cast("timestamp")
    past = trips.where((F.col("pickup_ts") >= midnight(since)) & (F.col("pickup_ts") < midnight(start)))
    week_hour = lambda at: F.weekday(at) * 24 + F.hour(at)
    age = F.floor(F.datediff(F.lit(start - dt.timedelta(days=1)), F.to_date("pickup_ts")) / period_days)
    counts = past.groupBy("cell_lon", "cell_lat", week_hour("pickup_ts").alias("week_hour"), age.alias("age")).agg(
        F.count(F.lit(1)).alias("n")
    )
    weighted = F.sum(F.col("n") * F.pow(F.lit(0.75), F.col("age")))

    # At most 168 rows: the trips of each hour of the week.
    week = counts.groupBy("week_hour").agg(
        weighted.alias("weight"), F.sum(F.when(F.col("age") == 0, F.col("n")).otherwise(0)).alias("recent")
    ).collect()
    total = sum(row.weight for row in week)
    per_hour = sum(row.recent for row in week) / (24 * min(period_days, (start - since).days))
    by_hour = [sum((row.weight for row in week if row.week_hour % 24 == hour), 0.0) for hour in range(24)]
    shape = {row.week_hour: per_hour * 168 * row.weight / total for row in week}
    hours = [(n, shape.get(n, 0.0), n % 24, by_hour[n % 24]) for n in range(168)]
    hours = spark.createDataFrame(hours, "week_hour int, all_trips double, hour int, hour_weight double")

    cells = counts.groupBy("cell_lon", "cell_lat", (F.col("week_hour") % 24).alias("hour")).agg(weighted.alias("weight"))
    cells = cells.groupBy("cell_lon", "cell_lat").agg(
        F.sum("weight").alias("weight"), F.map_from_entries(F.collect_list(F.struct("hour", "weight"))).alias("by_hour")
    )
    last = midnight(end) - F.expr("INTERVAL 1 HOUR")
    ahead = cells.withColumn("hour_start", F.explode(F.sequence(midnight(start), last, F.expr("INTERVAL 1 HOUR"))))
    ahead = ahead.withColumn("week_hour", week_hour("hour_start")).join(hours, "week_hour")
    at_hour = F.coalesce(F.try_element_at("by_hour", F.col("hour")), F.lit(0.0))
    steady = F.lit(steadiness) * F.col("weight") / F.lit(total or 1.0)
    share = (at_hour + steady) / (F.col("hour_weight") + F.lit(steadiness))
    return ahead.select("cell_lon", "cell_lat", "hour_start", (F.col("all_trips") * share).alias("predicted_trips"))
