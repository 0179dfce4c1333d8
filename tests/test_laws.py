"""Laws that tie the reports together."""

import pyspark.sql.functions as F
import pytest

from quarterflow.plans import extracts, pipelines, trip_quality, trip_stats
from quarterflow.plans.snapshot import newest_clean_trips, newest_snapshot
from quarterflow.schemas import QUARTERLY_SCHEMA
from quarterflow.sources import runs, tables


def _one(df):
    return df.first()[0]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_counts_add_up(spark, request, which):
    d = request.getfixturevalue(which)
    clean = newest_clean_trips(spark, d)
    n_clean = clean.count()
    stats = trip_stats.quarterly_trip_stats(spark, d)
    assert _one(stats.agg(F.sum("trip_count"))) == n_clean
    # One row per id, all NULL ids counting as one.
    assert n_clean == clean.groupBy("id").count().count()
    rc = trip_stats.record_counts(spark, d).first()
    assert rc.records_in >= rc.valid_rows >= rc.distinct_trips >= rc.records_out
    assert rc.distinct_trips == n_clean and rc.records_out == stats.count()
    assert trip_quality.trip_reject_quarantine(spark, d).count() + n_clean == newest_snapshot(spark, d).count()
    hist = trip_stats.duration_histogram(spark, d).groupBy("year", "quarter").agg(F.sum("trip_count").alias("n"))
    assert sorted((r.year, r.quarter, r.n) for r in hist.collect()) == sorted(
        (r.year, r.quarter, r.trip_count) for r in stats.collect()
    )
    shares = trip_stats.passenger_count_mix(spark, d).groupBy("year", "quarter").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares.collect())
    roll = trip_stats.vendor_period_rollup(spark, d).groupBy("level").agg(F.sum("trip_count").alias("n"))
    assert {r.level: r.n for r in roll.collect()} == {lvl: n_clean for lvl in ("vendor", "quarter", "year", "all")}


def test_outcomes_cover_every_row(spark, sf001):
    summary = trip_quality.validation_summary(spark, sf001).groupBy("object_key").agg(F.sum("rows").alias("n"))
    rows = tables.trip_records(spark, sf001).groupBy("object_key").count()
    assert sorted(map(tuple, summary.collect())) == sorted(map(tuple, rows.collect()))


def test_current_table_holds_every_id_once(spark, sf001):
    cur = extracts.trips_current(spark, sf001)
    assert cur.count() == cur.select("id").distinct().count()
    assert cur.where("id IS NULL").count() == 0


def test_failed_run_leaves_earlier_runs_readable(spark, sf001, scratch_dir):
    ok = pipelines.run_quarterly_job(
        spark, tables.trip_records(spark, sf001), tables.raw_objects(spark, sf001),
        f"{scratch_dir}/published", f"{scratch_dir}/ledger", stamp="2030-01-01T00-00-00Z",
    )
    before = runs.read_partitioned(spark, ok.run_path, QUARTERLY_SCHEMA).collect()
    # A second run at the same stamp must fail without touching the first.
    with pytest.raises(Exception):
        pipelines.run_quarterly_job(
            spark, tables.trip_records(spark, sf001), tables.raw_objects(spark, sf001),
            f"{scratch_dir}/published", f"{scratch_dir}/ledger", stamp="2030-01-01T00-00-00Z",
        )
    assert runs.newest_complete_run(spark, f"{scratch_dir}/published") == ok.run_path
    assert sorted(runs.read_partitioned(spark, ok.run_path, QUARTERLY_SCHEMA).collect()) == sorted(before)
