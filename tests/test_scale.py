"""Rows that are split over tasks, ranges or batches give the results of rows kept together."""

from statistics import median_low

import pytest

from quarterflow.operators.stats import exact_median_by_ranges
from quarterflow.plans import trip_quality, trip_stats
from quarterflow.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from quarterflow.streaming import jobs, sinks


def test_median_by_ranges_equals_the_sorted_middle(spark):
    groups = {
        "a": [n * n * 7919 for n in range(900)],
        "b": [-5, -5, 0, 3, 2**40, 2**40 + 1],
        None: [4],
        "same": [2**33] * 6,
    }
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None]], "g string, v long")
    got = {r.g: (r.n, r.total, r.median) for r in exact_median_by_ranges(df, ["g"], "v").collect()}
    assert got == {g: (len(vs), sum(vs), median_low(vs)) for g, vs in groups.items()}
    assert exact_median_by_ranges(df.limit(0), ["g"], "v").count() == 0


def test_lines_of_a_file_read_by_several_tasks_keep_their_numbers(spark, scratch_dir):
    lines = [f"line {n}" + "x" * (n % 90) + "\r" * (n % 2) for n in range(1, 3001)]
    path = f"{scratch_dir}/drop.csv"
    with open(path, "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "20000")
    try:
        text = spark.read.option("lineSep", "\n").text(path)
        rows = text.selectExpr("'k' AS object_key", "value", "_metadata.file_path AS path", "_metadata.file_block_start AS block")
        assert rows.select("block").distinct().count() > 5
        got = {r.line_no: r.line for r in jobs.numbered_lines(rows).collect()}
    finally:
        spark.conf.set(key, old)
    assert got == dict(enumerate(lines, 1))


def test_a_long_changelog_is_read_from_few_folders(spark, scratch_dir):
    schema = "k string, v int"
    for batch in range(8):
        changes = spark.createDataFrame([(str(batch % 3), batch), (None, -batch)], schema)
        for _ in range(2):  # a replayed batch changes nothing
            sinks.append_changes(changes, batch, scratch_dir, ["k"], fold_every=3)
    assert len(sinks.changelog_paths(spark, scratch_dir)) == 3
    rows = sinks.read_latest(spark, scratch_dir, changes.schema, ["k"]).collect()
    assert {r.k: r.v for r in rows} == {"0": 6, "1": 7, "2": 5, None: -7}


def test_repeated_rows_come_back_one_by_one(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2500), ("d", 1000)], "k string, n long")
    got = {r.k: r["count"] for r in trip_quality.repeated(df, "n").groupBy("k").count().collect()}
    assert got == {"b": 1, "c": 2500, "d": 1000}


def test_every_dropped_row_is_quarantined_once(spark):
    def row(i, duration, time="2021-01-01 00:00:00"):
        return tuple({"id": i, "trip_duration": duration, "pickup_datetime": time}.get(c) for c in TRIP_COLUMNS)

    rows = [row("a", 5)] * 4 + [row("a", 9)] * 2 + [row(None, 3)] * 2 + [row("b", 0)] * 3 + [row("b", 1, "soon"), row("c", None)]
    out = trip_quality.rejected_rows(spark.createDataFrame(rows, TRIP_SCHEMA)).groupBy("id", "reason").count().collect()
    assert {(r.id, r.reason): r["count"] for r in out} == {
        ("a", "duplicate_id"): 5, (None, "duplicate_id"): 1, ("b", "nonpositive_duration"): 3,
        ("b", "bad_pickup_time"): 1, ("c", "missing_duration"): 1,
    }


@pytest.mark.parametrize(
    "report, column", [(trip_stats.quarterly_count, 0), (trip_stats.quarterly_mean, 1), (trip_stats.quarterly_median, 2)]
)
def test_single_quarterly_measures(spark, sf0001, report, column):
    durations = {}
    for r in trip_stats.newest_clean_trips(spark, sf0001).collect():
        durations.setdefault((r.year, r.quarter), []).append(r.trip_duration)
    want = {q: (len(d), sum(d) / len(d), median_low(d))[column] for q, d in durations.items()}
    assert {(r[0], r[1]): r[2] for r in report(spark, sf0001).collect()} == want


def test_periods_come_in_order(spark, sf0001):
    periods = [(r.year, r.quarter) for r in trip_stats.order_by_period(spark, sf0001).collect()]
    assert len(periods) > 4 and periods == sorted(periods)
