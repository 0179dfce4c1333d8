"""Operator rules on small rows built here, odd ones included."""

import datetime as dt

import pyspark.sql.functions as F
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterflow.functions.text import last_nonblank_line
from quarterflow.functions.timestamps import parse_utc_timestamp
from quarterflow.operators.clean import clean_trips
from quarterflow.operators.ledger import constraint_violations, run_history
from quarterflow.operators.stats import count_mean_lower_median, exact_percentiles
from quarterflow.schemas import LEDGER_EVENT_SCHEMA, LEDGER_SCHEMA, TRIP_SCHEMA
from quarterflow.sources.csv_lines import header_problems, malformed_lines, parse_trip_lines

UTC = dt.timezone.utc

TIME_CASES = [
    ("2016-03-14 17:24:55", dt.datetime(2016, 3, 14, 17, 24, 55)),
    ("2016-03-14T17:24:55Z", dt.datetime(2016, 3, 14, 17, 24, 55)),
    ("  2016-3-4 1:2:3 ", dt.datetime(2016, 3, 4, 1, 2, 3)),
    ("2016-03-14", dt.datetime(2016, 3, 14)),
    ("2016-03-14 17:24:55.250", dt.datetime(2016, 3, 14, 17, 24, 55, 250000)),
    ("2016-03-31 23:30:00-05:00", dt.datetime(2016, 4, 1, 4, 30)),
    ("2019-01-09 08:19:42+01:00", dt.datetime(2019, 1, 9, 7, 19, 42)),
    ("1970-01-01 00:00:00", dt.datetime(1970, 1, 1)),
    ("2020-02-29 12:00:00", dt.datetime(2020, 2, 29, 12)),
    ("2020-02-30 08:00:00", None),
    ("0000-00-00 00:00:00", None),
    ("2016-03-14 24:00:00", None),
    ("2016-03-14 23:60:00", None),
    ("03/14/2016 17:24", None),
    ("2016-03", None),
    ("2016", None),
    ("17:24:55", None),
    ("junk", None),
    ("#ERR " + "x" * 1990, None),
    ("", None),
    (None, None),
]


def test_timestamp_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "s string")
    got = {r.s: r.ts for r in df.select("s", parse_utc_timestamp("s").alias("ts")).collect()}
    for text, want in TIME_CASES:
        assert got[text] == want, text


def _trip(id_, ts, dur, vendor=1, flag="N"):
    return (id_, vendor, ts, None, 1, -73.98, 40.76, -73.96, 40.77, flag, dur)


def test_clean_and_quarterly_rules(spark):
    # Made-up trips for the test, with bad times, missing and non-positive durations.
    rows = [
        _trip("a1", "2016-01-01 00:00:00", 100),
        _trip("a2", "2016-02-29 12:00:00", 200),
        _trip("a3", "2016-03-31 23:59:59", 300),
        _trip("a4", "2016-03-15 08:00:00", 1000, vendor=None),
        _trip("a1", "2016-01-01 00:00:00", 100),
        _trip("b1", "2016-04-01 00:00:00", 60),
        _trip("b2", "2016-03-31 23:30:00-05:00", 120),
        _trip("b3", "2016-05-05 10:00:00", 0),
        _trip("b3", "2016-05-05 10:00:00", 600),
        _trip(None, "2016-12-31 23:59:59", 50),
        _trip(None, "2016-12-31 23:59:59", 50),
        _trip("c1", "2017-01-01", 7),
        _trip("r1", "junk", 10),
        _trip("r2", None, 10),
        _trip("r3", "2016-06-01 00:00:00", None),
        _trip("r4", "2016-06-01 00:00:00", -5),
    ]
    clean = clean_trips(spark.createDataFrame(rows, TRIP_SCHEMA))
    assert clean.count() == 9
    stats = {(r.year, r.quarter): tuple(r)[2:] for r in count_mean_lower_median(clean, ["year", "quarter"]).collect()}
    assert stats == {
        (2016, 1): (4, 400.0, 200),
        (2016, 2): (3, 260.0, 120),
        (2016, 4): (1, 50.0, 50),
        (2017, 1): (1, 7.0, 7),
    }


def test_dedup_tie_break_prefers_nulls_then_column_order(spark):
    rows = [
        _trip("x", "2016-01-01 00:00:00", 100, vendor=2),
        _trip("x", "2016-01-01 00:00:00", 100, vendor=None),
        _trip("x", "2016-01-01 00:00:00", 100, vendor=1),
        _trip("y", "2016-01-01 00:00:01", 50),
        _trip("y", "2016-01-01 00:00:00", 900),
    ]
    kept = {r.id: (r.vendor_id, r.trip_duration) for r in clean_trips(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()}
    assert kept == {"x": (None, 100), "y": (1, 900)}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=50), min_size=1, max_size=40), st.sampled_from(["0.10", "0.25", "0.5", "0.9", "0.99"]))
def test_exact_percentile_position(spark, values, p):
    from decimal import Decimal
    import math

    df = spark.createDataFrame([("g", v) for v in values], "g string, v int")
    got = exact_percentiles(df, ["g"], "v", {"q": p}).first()
    n = len(values)
    pos = math.ceil(Decimal(p) * n)
    assert got.n == n and got.q == sorted(values)[pos - 1]


def test_repeating_or_reordering_input_changes_nothing(spark, sf001):
    from quarterflow.plans.snapshot import newest_snapshot

    snap = newest_snapshot(spark, sf001)
    base = sorted(count_mean_lower_median(clean_trips(snap), ["year", "quarter"]).collect())
    doubled = snap.unionByName(snap).repartition(7)
    assert sorted(count_mean_lower_median(clean_trips(doubled), ["year", "quarter"]).collect()) == base


def _event(eid, run, status, t, job="j", inp=None, n=None, msg=None):
    return (eid, run, job, status, dt.datetime(2021, 1, 1, 0, 0, t, tzinfo=UTC), inp, None, n, None, msg)


def test_run_history_fold(spark):
    # Made-up run events for the test.
    events = [
        _event(1, 10, "STARTED", 0, inp="in"),
        _event(2, 10, "SUCCESS", 5, n=7),
        _event(2, 10, "SUCCESS", 5, n=7),  # redelivered copy
        _event(3, 11, "FAILED", 0, msg="boom"),  # ends at its start time: the end still wins
        _event(4, 11, "STARTED", 0, job="k"),
        _event(5, 12, "STARTED", 3, job="late"),
        _event(6, 12, "STARTED", 1, job="early"),
        _event(7, 13, "RUNNING", 1),
        _event(8, 14, "SUCCESS", 1, n=1),
        _event(9, 14, "FAILED", 1, n=2),  # same time: the larger event id wins
    ]
    got = {r.run_id: r for r in run_history(spark.createDataFrame(events, LEDGER_EVENT_SCHEMA)).collect()}
    assert set(got) == {10, 11, 12, 14}
    assert (got[10].status, got[10].records_in, got[10].input_path) == ("SUCCESS", 7, "in")
    assert (got[11].status, got[11].job_name, got[11].message) == ("FAILED", "k", "boom")
    assert (got[12].status, got[12].job_name, got[12].end_time) == ("STARTED", "early", None)
    assert (got[14].status, got[14].records_in, got[14].start_time) == ("FAILED", 2, None)


def test_constraint_violations(spark):
    t = dt.datetime(2021, 1, 1, tzinfo=UTC)
    rows = [
        (1, "j", "SUCCESS", t, t, None, None, None, None, None),
        (1, "j", "SUCCESS", t, t, None, None, None, None, None),
        (2, None, "DONE", None, None, None, None, None, None, None),
        (3, "j", None, t, None, None, None, None, None, None),
        (4, "j", "success", t, None, None, None, None, None, None),
        (5, "j", "STARTED", t, None, None, None, None, None, None),
    ]
    got = sorted(tuple(r) for r in constraint_violations(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect())
    assert got == sorted(
        [("duplicate_id", 1, 2), ("null_job_name", 2, 1), ("unknown_status", 2, 1), ("null_start_time", 2, 1),
         ("null_status", 3, 1), ("unknown_status", 4, 1)]
    )


def test_last_nonblank_line(spark):
    msgs = ["Traceback:\n  line 1\nValueError: bad  \n\n   \n", "one", "", "\n \n", None]
    got = [r.e for r in spark.createDataFrame([(m,) for m in msgs], "m string").select(last_nonblank_line("m").alias("e")).collect()]
    assert got == ["ValueError: bad", "one", None, None, None]


HEADER = "id,vendor_id,pickup_datetime,dropoff_datetime,passenger_count,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,store_and_fwd_flag,trip_duration"


def test_csv_lines_parse_by_position(spark):
    # Made-up lines for the test: a header with a byte-order mark, short, long and mistyped rows.
    lines = [
        ("f", 1, "﻿" + HEADER + "\r"),
        ("f", 2, "a,1,2016-01-01 00:00:00,,1,-73.9,40.7,-73.9,40.7,N,100\r"),
        ("f", 3, "   "),
        ("f", 4, "b,x,t"),
        ("f", 5, 'c,2,t,u,1,1,2,3,4,"N,Y",5,extra'),
        ("f", 6, "d,2147483648,t,u,1,1,2,3,4,Ｙ,12.5"),
        ("f", 7, HEADER),
        ("g", 1, "a,b,c"),
    ]
    df = spark.createDataFrame(lines, "object_key string, line_no long, line string")
    got = {r.line_no: r for r in parse_trip_lines(df).collect()}
    assert set(got) == {2, 4, 5, 6, 7}
    assert (got[2].vendor_id, got[2].trip_duration, got[2].dropoff_datetime) == (1, 100, None)
    assert (got[4].vendor_id, got[4].pickup_datetime, got[4].trip_duration) == (None, "t", None)
    assert (got[5].store_and_fwd_flag, got[5].trip_duration) == ("N,Y", 5)
    assert (got[6].vendor_id, got[6].store_and_fwd_flag, got[6].trip_duration) == (None, "Ｙ", None)
    assert got[7].id == "id"
    bad = {(r.line_no, r.fields, r.problem) for r in malformed_lines(df).collect()}
    assert bad == {(4, 3, "field_count"), (5, 12, "field_count"), (6, 11, "bad_number"), (7, 11, "bad_number")}
    problems = {(r.object_key, r.problem) for r in header_problems(df).collect()}
    assert problems == {("f", "bom"), ("g", "names")}


def test_timestamp_rule_ignores_session_zone(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "s string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select("s", F.unix_micros(parse_utc_timestamp("s")).alias("us")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    epoch = dt.datetime(1970, 1, 1)
    want = {t: (None if w is None else (w - epoch) // dt.timedelta(microseconds=1)) for t, w in TIME_CASES}
    assert {r.s: r.us for r in got} == want


def test_stratified_sample_size_and_reproducibility(spark, sf001):
    import math

    from quarterflow.plans import trip_stats

    a = trip_stats.stratified_trip_sample(spark, sf001, seed=5)
    b = trip_stats.stratified_trip_sample(spark, sf001, seed=5)
    rows = a.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b.collect()))
    assert len({r.id for r in rows}) == len(rows)
    sizes = {(r.year, r.quarter): r.n for r in a.groupBy("year", "quarter").agg(F.count("*").alias("n")).collect()}
    totals = trip_stats.quarterly_stats_exact_median(spark, sf001).collect()
    for t in totals:
        n, f = t.trip_count, 0.01
        assert abs(sizes.get((t.year, t.quarter), 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_unordered_dedup_and_validity_filter(spark):
    from quarterflow.operators.clean import any_per_key, keep_valid, with_pickup_ts

    rows = [_trip("a", "2016-01-01", 5), _trip("a", "2016-01-02", 6), _trip(None, "junk", 7), _trip("b", "2016-01-01", 0)]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    assert sorted((r.id or "") for r in any_per_key(df, ["id"]).collect()) == ["", "a", "b"]
    assert [r.id for r in keep_valid(with_pickup_ts(df)).collect()] == ["a", "a"]


def test_latest_snapshot_rules(spark):
    from quarterflow.sources.catalog import NoSnapshotError, latest_snapshot_key

    t = dt.datetime(2021, 1, 1, tzinfo=UTC)
    later = dt.datetime(2022, 1, 1, tzinfo=UTC)
    schema = "object_key string, bucket string, last_modified timestamp, size_bytes long, etag string"
    rows = [
        ("trip_duration/b.csv", "raw", t, 1, "x"),
        ("trip_duration/a.csv", "raw", t, 1, "x"),
        ("trip_duration/", "raw", later, 0, "x"),  # a newer folder marker never counts
        ("trip_duration_archive/z.csv", "raw", later, 1, "x"),  # a sibling prefix does not match
        ("trip_duration/c.csv", "processed", later, 1, "x"),  # another bucket
    ]
    listing = spark.createDataFrame(rows, schema)
    assert latest_snapshot_key(listing) == "trip_duration/a.csv"
    with pytest.raises(NoSnapshotError, match="raw"):
        latest_snapshot_key(listing.where("object_key NOT LIKE 'trip_duration/%.csv' OR bucket <> 'raw'"))


def test_success_gaps_across_buckets_and_ties(spark, scratch_dir):
    from quarterflow.plans import ledger_reports

    # Made-up runs for the test: successes at day 1 00:00, day 1 12:00, day 3 12:00, day 5 12:00.
    def t(day, hour):
        return dt.datetime(2021, 1, day, hour, tzinfo=UTC)

    events = []
    for i, (day, hour) in enumerate([(1, 0), (1, 12), (3, 12), (5, 12)]):
        events.append((2 * i, 100 + i, "j", "STARTED", t(day, hour) - dt.timedelta(minutes=5), None, None, None, None, None))
        events.append((2 * i + 1, 100 + i, "j", "SUCCESS", t(day, hour), None, None, 1, None, None))
    path = f"{scratch_dir}/data"
    spark.createDataFrame(events, LEDGER_EVENT_SCHEMA).write.parquet(f"{path}/ledger_events.parquet")
    row = ledger_reports.job_success_gaps(spark, path).collect()
    assert len(row) == 1
    r = row[0]
    # Two 48-hour gaps tie; the earlier one wins.
    assert (r.successes, r.max_gap_hours) == (4, 48.0)
    assert (r.gap_start, r.gap_end) == (dt.datetime(2021, 1, 1, 12), dt.datetime(2021, 1, 3, 12))
