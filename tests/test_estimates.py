"""Approximate and learned queries against the bounds they promise."""


import pyspark.sql.functions as F

from quarterflow.plans import models, trip_quality, trip_stats
from quarterflow.plans.snapshot import newest_clean_trips, newest_snapshot
from quarterflow.operators.clean import is_valid_trip, with_pickup_ts


def _sorted_durations(spark, data_dir):
    out = {}
    for r in newest_clean_trips(spark, data_dir).select("year", "quarter", "trip_duration").collect():
        out.setdefault((r.year, r.quarter), []).append(r.trip_duration)
    return {k: sorted(v) for k, v in out.items()}


def _within(values, got, p_num, p_den, slack):
    n = len(values)
    pos = -(-n * p_num // p_den)
    lo, hi = max(1, pos - slack), min(n, pos + slack)
    return got in values[lo - 1 : hi]


def test_approx_quantiles_rank_bound(spark, sf001):
    truth = _sorted_durations(spark, sf001)
    for r in trip_stats.approx_duration_quantiles(spark, sf001).collect():
        vals = truth[(r.year, r.quarter)]
        slack = -(-len(vals) // 1000)
        assert r.trip_count == len(vals)
        assert _within(vals, r.p50, 50, 100, slack) and _within(vals, r.p90, 90, 100, slack)
        assert _within(vals, r.p99, 99, 100, slack) and r.p50 <= r.p90 <= r.p99


def test_median_approx_bound(spark, sf001):
    truth = _sorted_durations(spark, sf001)
    for acc in (100, 10000):
        for r in trip_stats.quarterly_median_approx(spark, sf001, accuracy=acc).collect():
            vals = truth[(r.year, r.quarter)]
            assert _within(vals, r.median_trip_duration_seconds, 1, 2, -(-len(vals) // acc))


def test_approx_distinct_ids_bound(spark, sf001):
    valid = with_pickup_ts(newest_snapshot(spark, sf001)).where(is_valid_trip())
    exact = {
        (r.y, r.q): r.n
        for r in valid.groupBy(F.year("pickup_ts").alias("y"), F.quarter("pickup_ts").alias("q"))
        .agg(F.count_distinct("id").alias("n")).collect()
    }
    for r in trip_stats.approx_distinct_ids(spark, sf001).collect():
        want = exact[(r.year, r.quarter)]
        assert abs(r.distinct_ids - want) <= 0.1 * want
        if want < 100:
            assert r.distinct_ids == want


def test_heavy_hitter_cells_bound(spark, sf001):
    counts = trip_quality.pickup_grid_counts(spark, sf001).collect()
    totals, truth = {}, {}
    for r in counts:
        totals[(r.year, r.quarter)] = totals.get((r.year, r.quarter), 0) + r.trip_count
        truth[(r.year, r.quarter, r.cell_lon, r.cell_lat)] = r.trip_count
    got = {(r.year, r.quarter, r.cell_lon, r.cell_lat): r.trip_count for r in trip_quality.approx_top_pickup_cells(spark, sf001).collect()}
    for key, true_n in truth.items():
        n = totals[key[:2]]
        if true_n >= 0.01 * n:
            assert key in got
        if key in got:
            assert true_n >= 0.005 * n and abs(got[key] - true_n) <= 0.001 * n and got[key] <= n


def test_kmeans_assigns_usable_positions(spark, sf001):
    out = models.pickup_kmeans(spark, sf001, k=4)
    rows = out.collect()
    assert {r.cluster for r in rows} <= set(range(4))
    assert all(r.pickup_longitude != 0.0 and r.pickup_latitude != 0.0 for r in rows)


def test_duration_model_beats_median(spark, sf001):
    clean = newest_clean_trips(spark, sf001)
    cutoff = F.lit(models.MODEL_CUTOFF).cast("timestamp")
    train, test = clean.where(F.col("pickup_ts") < cutoff), clean.where(F.col("pickup_ts") >= cutoff)
    vals = sorted(r.trip_duration for r in train.select("trip_duration").collect())
    median = float(vals[(len(vals) + 1) // 2 - 1])
    pred = models.trip_duration_model(spark, sf001)
    assert pred.count() == test.count()
    assert pred.where(F.col("predicted_duration") <= 0).count() == 0
    baseline = models.rmsle(test.select("id", F.lit(median).alias("predicted_duration")), test)
    assert models.rmsle(pred, test) <= 0.8 * baseline
