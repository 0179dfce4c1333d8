"""Plan shape of the flagship statistics: what reaches the scan and how many shuffles run."""

import re

import pytest

from quarterflow.plans import extracts, history, trip_stats, upsert
from quarterflow.sources import tables
from quarterflow.sources.catalog import extract_times
from quarterflow.sources.register import waiting


def _plan(spark, df) -> str:
    key = "spark.sql.maxMetadataStringLength"
    old = spark.conf.get(key)
    spark.conf.set(key, "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, old)


def test_flagship_plan_prunes_pushes_and_shuffles_twice(spark, sf001):
    plan = _plan(spark, trip_stats.quarterly_trip_stats(spark, sf001))
    assert "PushedFilters: [IsNotNull(object_key), EqualTo(object_key," in plan
    assert "GreaterThan(trip_duration,0)" in plan
    assert "ReadSchema: struct<id:string,pickup_datetime:string,trip_duration:int,object_key:string>" in plan
    assert "Window" not in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_exact_median_shuffles_histograms_not_rows(spark, sf001):
    plan = _plan(spark, trip_stats.quarterly_stats_exact_median(spark, sf001))
    # id dedup, then (quarter, duration) counts, then the per-quarter running count.
    assert plan.count("Exchange hashpartitioning") == 3
    assert "Exchange hashpartitioning(year#" in plan and "Expand" not in plan


def test_ledger_fold_is_one_aggregation(spark, sf001):
    from quarterflow.plans import ledger_reports

    plan = _plan(spark, ledger_reports.run_history(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Window" not in plan
    assert "partial_max" in plan and "partial_min" in plan


def _trip_shuffles(spark, df) -> list[str]:
    """The keys that rows are shuffled by, without the column numbers."""
    return [re.sub(r"#\d+", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", _plan(spark, df))]


@pytest.fixture()
def large_tables(spark):
    """Tables above 10 kB count as too large to broadcast, as real ones are."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "10000")
    yield
    spark.conf.set(key, old)


@pytest.mark.parametrize(
    "report", [extracts.trip_lineage, extracts.late_arrival_report, extracts.vendor_late_share, extracts.current_quarterly_stats]
)
def test_extract_reports_do_not_shuffle_trips_by_extract(spark, sf001, large_tables, report):
    assert "object_key" not in _trip_shuffles(spark, report(spark, sf001))


def test_outliers_do_not_shuffle_trips_by_quarter(spark, sf001, large_tables):
    assert _trip_shuffles(spark, trip_stats.duration_outliers_iqr(spark, sf001)) == ["id"]


def test_upsert_does_not_shuffle_trips_by_extract(spark, sf001, scratch_dir, large_tables):
    trips = tables.trip_records(spark, sf001)
    landed = [tuple(row) for row in extract_times(tables.raw_objects(spark, sf001), trips).collect()]
    landed = spark.createDataFrame(landed, "object_key string, last_modified timestamp")
    merged = upsert.merge_extracts(upsert.current_table(spark, scratch_dir), trips, landed)
    assert _trip_shuffles(spark, merged) == ["id", "object_key, id"]


def test_version_history_does_not_shuffle_trips_by_extract(spark, sf001, scratch_dir, large_tables):
    trips = tables.trip_records(spark, sf001)
    found = waiting(spark, scratch_dir, trips, tables.raw_objects(spark, sf001), [])
    stored = history._versions(spark, None, trips, found[:-1], found[:-1]).select(history.VERSION_SCHEMA.fieldNames())
    versions = history._versions(spark, stored, trips, found, found[-1:])
    assert set(_trip_shuffles(spark, versions)) == {"object_key, id", "id"}
