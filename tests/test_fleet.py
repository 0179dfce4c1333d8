"""Fleet planning and serving delays against reference SQL, brute force and measured errors."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from quarterflow.operators.ledger import first_to_end
from quarterflow.plans import fleet, fleet_sql, ledger_reports, ledger_sql
from quarterflow.plans.snapshot import newest_clean_trips
from quarterflow.plans.trip_quality import pickup_cells
from tests.compare import assert_same

UTC = dt.timezone.utc
NOON = dt.datetime(2021, 3, 31, 12, tzinfo=UTC)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (fleet.peak_trips_under_way, fleet_sql.PEAK_TRIPS_UNDER_WAY_SQL),
        (fleet.shareable_trips, fleet_sql.SHAREABLE_TRIPS_SQL),
        (ledger_reports.serving_freshness, ledger_sql.SERVING_FRESHNESS_SQL),
    ],
    ids=["peaks", "shareable", "freshness"],
)
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)


def test_peaks_over_midnight_and_at_touching_ends(spark):
    day = dt.datetime(2021, 3, 1, tzinfo=UTC)
    at = lambda hours: day + dt.timedelta(hours=hours)
    trips = [
        (at(23), 7200), (at(23.5), 7200),  # both last into the next day
        (at(26), 60), (at(26) + dt.timedelta(seconds=60), 60),  # one ends as the other begins
        (at(71), 3600),  # ends at midnight
        (at(73), 86_400),  # a meter left running
        (at(96), 86_399), (at(97), 60),
    ]
    peaks = fleet.daily_peaks(spark.createDataFrame(trips, "pickup_ts timestamp, trip_duration int"))
    got = {r.day.day: (r.peak_trips, r.at) for r in peaks.withColumn("at", F.date_format("peak_at", "HH:mm:ss")).collect()}
    assert got == {1: (2, "23:30:00"), 2: (2, "00:00:00"), 3: (1, "23:00:00"), 5: (2, "01:00:00")}


def _km(a, b):
    lon1, lat1, lon2, lat2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("spread,trips", [(0.03, 500), (0.004, 500), (0.3, 300)])
def test_shareable_trips_equal_all_pairs(spark, spread, trips):
    rng = random.Random(trips + spread)
    place = lambda: (-73.9 + rng.uniform(0, spread), 40.7 + rng.uniform(0, spread))
    rows = [(NOON + dt.timedelta(seconds=rng.choice([0, 600, 1200, rng.uniform(0, 80_000)])), place(), place()) for _ in range(trips)]
    rows += rows[:3]
    partner = [
        any(
            i != j and abs((a[0] - b[0]).total_seconds()) <= 600 and _km(a[1], b[1]) <= 1 and _km(a[2], b[2]) <= 1
            for j, b in enumerate(rows)
        )
        for i, a in enumerate(rows)
    ]
    table = spark.createDataFrame([(t, *p, *d) for t, p, d in rows], ["pickup_ts", *fleet.POSITIONS])
    table = table.withColumns({"year": F.year("pickup_ts"), "quarter": F.quarter("pickup_ts")})
    result = {r.quarter: (r.trips, r.shareable_trips) for r in fleet.shareable_by_quarter(table).collect()}
    want = {}
    for (t, *_), found in zip(rows, partner):
        n, m = want.get(1 if t.month < 4 else 2, (0, 0))
        want[1 if t.month < 4 else 2] = (n + 1, m + found)
    assert result == want and 0 < sum(partner)


def _shuffled_rows(node) -> int:
    children, metric = node.children(), node.metrics().get("shuffleRecordsWritten")
    own = metric.get().value() if metric.isDefined() else 0
    return own + sum(_shuffled_rows(children.apply(i)) for i in range(children.size()))


def test_trips_without_a_partner_are_compared_through_few_rows(spark):
    place = lambda i: (-74.2 + 0.002 * (i % 300), 40.5 + 0.001 * (i * 7 % 400))
    rows = [(NOON + dt.timedelta(seconds=1300 * i), *place(i), *place(i + 50)) for i in range(400)]
    table = spark.createDataFrame(rows, ["pickup_ts", *fleet.POSITIONS])
    key = "spark.sql.adaptive.enabled"
    spark.conf.set(key, "false")
    try:
        result = fleet.shareable_by_quarter(table.withColumns({"year": F.year("pickup_ts"), "quarter": F.quarter("pickup_ts")}))
        assert sum(r.shareable_trips for r in result.collect()) == 0
        assert _shuffled_rows(result._jdf.queryExecution().executedPlan()) <= 16 * len(rows)
    finally:
        spark.conf.set(key, "true")


def test_first_to_end_equals_all_pairs(spark):
    rng = random.Random(4)
    at = lambda: rng.choice([None, *[NOON + dt.timedelta(minutes=10 * rng.randrange(60))] * 9])
    runs = [(n, at(), at()) for n in range(200)]
    asked = [(n, at()) for n in range(200)]
    got = first_to_end(
        spark.createDataFrame(asked, "n int, t timestamp"), "t",
        spark.createDataFrame(runs, "run_id long, start_time timestamp, end_time timestamp"), "run",
    )
    valid = [(e, n, s) for n, s, e in runs if s and e and s <= e]
    want = {n: min(((e, i) for e, i, s in valid if t and s >= t), default=(None, None))[1] for n, t in asked}
    assert {r.n: r.run and r.run.run_id for r in got.collect()} == want


def _rmse(rows, prediction):
    return math.sqrt(sum((r.actual - r[prediction]) ** 2 for r in rows) / len(rows))


def test_forecast_beats_past_means(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    cells = pickup_cells(newest_clean_trips(spark, data_dir)).select("pickup_ts", "cell_lon", "cell_lat").cache()
    past = cells.where("pickup_ts >= '2019-01-01' AND pickup_ts < '2021-12-01'").cache()
    assert past.count() >= 50_000
    forecast = fleet.pickup_demand_forecast(spark, data_dir).cache()
    places = past.select("cell_lon", "cell_lat").distinct()
    assert forecast.count() == 744 * places.count() == forecast.select("cell_lon", "cell_lat", "hour_start").distinct().count()
    assert forecast.where("NOT predicted_trips >= 0 OR predicted_trips = double('inf') OR isnan(predicted_trips)").count() == 0
    actual = cells.where("pickup_ts >= '2021-12-01' AND pickup_ts < '2022-01-01'").join(places, ["cell_lon", "cell_lat"])
    days = (dt.date(2021, 12, 1) - dt.date(2019, 1, 1)).days

    by_hour = forecast.groupBy("hour_start").agg(F.sum("predicted_trips").alias("forecast"))
    mean = past.groupBy(F.hour("pickup_ts").alias("h")).agg((F.count("*") / days).alias("mean"))
    seen = actual.groupBy(F.date_trunc("hour", "pickup_ts").alias("hour_start")).agg(F.count("*").alias("actual"))
    hours = by_hour.join(seen, "hour_start", "left").join(mean, F.hour("hour_start") == F.col("h"), "left").fillna(0).collect()
    assert _rmse(hours, "forecast") <= 0.95 * _rmse(hours, "mean")

    by_cell = forecast.groupBy("cell_lon", "cell_lat").agg(F.sum("predicted_trips").alias("forecast"))
    mean = past.groupBy("cell_lon", "cell_lat").agg((F.count("*") / days * 31).alias("mean"))
    seen = actual.groupBy("cell_lon", "cell_lat").agg(F.count("*").alias("actual"))
    rows = by_cell.join(seen, ["cell_lon", "cell_lat"], "left").join(mean, ["cell_lon", "cell_lat"]).fillna(0).collect()
    assert _rmse(rows, "forecast") <= 0.7 * _rmse(rows, "mean")


def test_forecast_without_past_trips_is_empty(spark):
    none = spark.createDataFrame([(NOON, 1, 1)], "pickup_ts timestamp, cell_lon int, cell_lat int")
    assert fleet.forecast_pickups(none, dt.date(2019, 1, 1), dt.date(2020, 1, 1), dt.date(2020, 1, 2)).count() == 0
