"""The publishing, serving, upsert and ledger-merge jobs: outputs, ledger events, reruns and failures."""

import csv
import os

import pyspark.sql.functions as F
import pytest

from quarterflow.functions.text import csv_fields, strip_trailing_cr
from quarterflow.operators.ledger import run_history
from quarterflow.plans import ledger_reports, pipelines, trip_stats, trips_sql, upsert
from quarterflow.schemas import QUARTERLY_SCHEMA, TRIP_HEADER
from quarterflow.sources import csv_lines, fs, ledger_log, runs, tables
from quarterflow.sources.catalog import NoCompleteRunError, NoSnapshotError
from tests.compare import assert_same, spark_rows


def _delete(spark, path):
    """Remove a file this test wrote (to stage a run that stopped before its marker)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, False)


def _job(spark, data_dir, work, stamp):
    return pipelines.run_quarterly_job(
        spark, tables.trip_records(spark, data_dir), tables.raw_objects(spark, data_dir),
        f"{work}/published", f"{work}/ledger", stamp=stamp,
    )


def test_quarterly_job_publishes_and_records(spark, sf001, scratch_dir):
    result = _job(spark, sf001, scratch_dir, "2030-01-01T00-00-00Z")
    published = runs.read_partitioned(spark, result.run_path, QUARTERLY_SCHEMA)
    assert_same(published, sf001, trips_sql.QUARTERLY_TRIP_STATS_SQL)
    assert fs.is_complete(spark, result.run_path)
    current = runs.read_current(spark, f"{scratch_dir}/published", QUARTERLY_SCHEMA)
    assert spark_rows(current) == spark_rows(published)
    snap = tables.trip_records(spark, sf001).where(F.col("object_key") == result.snapshot_key)
    assert result.records_in == snap.count()
    assert result.records_out == published.count()
    hist = run_history(ledger_log.read_events(spark, f"{scratch_dir}/ledger")).collect()
    assert [(r.status, r.records_in, r.records_out) for r in hist] == [("SUCCESS", result.records_in, result.records_out)]


def test_newer_run_supersedes_without_touching_the_first(spark, sf001, scratch_dir):
    first = _job(spark, sf001, scratch_dir, "2030-01-01T00-00-00Z")
    before = sorted(fs.list_names(spark, first.run_path))
    # A newer run with fewer quarters replaces the current output: the old quarters are gone from it.
    fewer = runs.read_partitioned(spark, first.run_path, QUARTERLY_SCHEMA).where("quarter = 1")
    newer = runs.publish_run(fewer, f"{scratch_dir}/published", "2030-01-02T00-00-00Z", ["year", "quarter"])
    current = runs.read_current(spark, f"{scratch_dir}/published", QUARTERLY_SCHEMA)
    assert current.where("quarter <> 1").count() == 0 and current.count() == fewer.count()
    second = _job(spark, sf001, scratch_dir, "2030-01-03T00-00-00Z")
    assert sorted(fs.list_names(spark, first.run_path)) == before
    assert fs.is_complete(spark, newer)
    assert runs.newest_complete_run(spark, f"{scratch_dir}/published") == second.run_path
    with pytest.raises(Exception):
        _job(spark, sf001, scratch_dir, "2030-01-03T00-00-00Z")


def test_no_snapshot_fails_and_is_recorded(spark, sf001, scratch_dir):
    listing = tables.raw_objects(spark, sf001).where(F.col("bucket") == "processed")
    with pytest.raises(NoSnapshotError, match="trip_duration/"):
        pipelines.run_quarterly_job(
            spark, tables.trip_records(spark, sf001), listing,
            f"{scratch_dir}/published", f"{scratch_dir}/ledger",
        )
    hist = run_history(ledger_log.read_events(spark, f"{scratch_dir}/ledger")).collect()
    assert [r.status for r in hist] == ["FAILED"]
    assert "NoSnapshotError" in hist[0].message


def test_all_rows_rejected_gives_empty_run(spark, sf001, scratch_dir):
    trips = tables.trip_records(spark, sf001).withColumn("trip_duration", F.lit(0))
    result = pipelines.run_quarterly_job(
        spark, trips, tables.raw_objects(spark, sf001),
        f"{scratch_dir}/published", f"{scratch_dir}/ledger", stamp="2030-01-01T00-00-00Z",
    )
    assert result.records_out == 0 and result.records_in > 0
    assert runs.read_partitioned(spark, result.run_path, QUARTERLY_SCHEMA).count() == 0
    n = pipelines.load_serving(spark, f"{scratch_dir}/published", f"{scratch_dir}/ledger", serving_root=f"{scratch_dir}/serving")
    assert n == 0 and pipelines.read_serving(spark, f"{scratch_dir}/serving").count() == 0


def test_serving_load_replaces_and_ignores_incomplete_runs(spark, sf001, scratch_dir):
    first = _job(spark, sf001, scratch_dir, "2030-01-01T00-00-00Z")
    # A newer run directory without its marker must not be loaded.
    partial = runs.read_partitioned(spark, first.run_path, QUARTERLY_SCHEMA).where("quarter = 1")
    stopped = f"{scratch_dir}/published/run=2031-01-01T00-00-00Z"
    partial.write.partitionBy("year", "quarter").parquet(stopped)
    _delete(spark, f"{stopped}/_SUCCESS")
    assert not fs.is_complete(spark, stopped)
    serving = f"{scratch_dir}/serving"
    for _ in range(2):
        n = pipelines.load_serving(spark, f"{scratch_dir}/published", f"{scratch_dir}/ledger", serving_root=serving)
    table = pipelines.read_serving(spark, serving)
    assert n == table.count()
    assert_same(table, sf001, trips_sql.QUARTERLY_TRIP_STATS_SQL)
    events = run_history(ledger_log.read_events(spark, f"{scratch_dir}/ledger"))
    loads = events.where("job_name = 'trip_serving_load'").collect()
    assert len(loads) == 2 and all(r.status == "SUCCESS" and r.records_in == n == r.records_out for r in loads)


def test_serving_load_without_complete_run_fails(spark, scratch_dir):
    with pytest.raises(NoCompleteRunError):
        pipelines.load_serving(spark, f"{scratch_dir}/nothing", f"{scratch_dir}/ledger", serving_root=f"{scratch_dir}/s")


def test_upsert_resumes_and_is_idempotent(spark, sf001, scratch_dir):
    trips = tables.trip_records(spark, sf001)
    listing = tables.raw_objects(spark, sf001)
    root = f"{scratch_dir}/current_trips"
    keys = [r.object_key for r in trips.select("object_key").distinct().collect()]
    # Apply only the first extract, as if the job stopped, then resume.
    first_only = trips.where(F.col("object_key") == sorted(keys)[0])
    upsert.apply_extracts(spark, first_only, listing, root)
    final = upsert.apply_extracts(spark, trips, listing, root)
    again = upsert.apply_extracts(spark, trips, listing, root)
    assert spark_rows(final) == spark_rows(again)
    from quarterflow.plans import extracts_sql

    assert_same(final, sf001, extracts_sql.TRIPS_CURRENT_UPSERT_SQL)


def test_ledger_merge_is_idempotent(spark, sf001):
    from quarterflow.operators.ledger import merge_ledger

    snap = tables.ledger_snapshot(spark, sf001)
    hist = ledger_reports.run_history(spark, sf001)
    once = merge_ledger(snap, hist)
    twice = merge_ledger(once, hist)
    assert spark_rows(once) == spark_rows(twice)
    new_runs = hist.join(snap, hist.run_id == snap.id, "left_anti").count()
    assert once.count() == snap.count() + new_runs


def test_listing_from_a_directory_tree(spark, sf001, scratch_dir):
    from quarterflow.sources import catalog

    result = _job(spark, sf001, scratch_dir, "2030-01-01T00-00-00Z")
    listing = catalog.listing_from_path(spark, f"{scratch_dir}/published", "processed")
    keys = [r.object_key for r in listing.collect()]
    assert "run=2030-01-01T00-00-00Z/_SUCCESS" in keys
    assert all(k.startswith("run=2030-01-01T00-00-00Z/") for k in keys)
    assert catalog.newest_complete_stamp(listing, prefix="") == "2030-01-01T00-00-00Z"
    parts = catalog.run_partitions(listing, "2030-01-01T00-00-00Z", prefix="")
    assert parts.count() == runs.read_partitioned(spark, result.run_path, QUARTERLY_SCHEMA).count()


def test_typed_csv_file_read_matches_line_parse(spark, scratch_dir):
    from quarterflow.sources import csv_lines

    header = "id,vendor_id,pickup_datetime,dropoff_datetime,passenger_count,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,store_and_fwd_flag,trip_duration"
    # Made-up rows for the test, odd ones included.
    body = [
        "a,1,2016-01-01 00:00:00,,1,-73.9,40.7,-73.9,40.7,N,100",
        "b,x,t",
        'c,2,t,u,1,1,2,3,4,"N,Y",5,extra',
        "d,2147483648,t,u,1,1,2,3,4,Y,12.5",
        "",
        header,
    ]
    path = f"{scratch_dir}/drop.csv"
    fs.write_text(spark, path, "\n".join(["other,names,here"] + body) + "\n")
    from_file = csv_lines.read_trip_csv(spark, path)
    lines = spark.createDataFrame(
        [("k", i + 1, line) for i, line in enumerate(["other,names,here"] + body)], "object_key string, line_no long, line string"
    )
    from_lines = csv_lines.parse_trip_lines(lines).drop("object_key", "line_no")
    assert spark_rows(from_file) == spark_rows(from_lines)


def test_ledger_merge_into_current_is_idempotent(spark, sf001, scratch_dir):
    from quarterflow.plans import ledger_reports

    root = f"{scratch_dir}/ledger_table"
    ledger_reports.write_ledger(tables.ledger_snapshot(spark, sf001), root, "1")
    events = tables.ledger_events(spark, sf001)
    first = ledger_reports.merge_into_current(spark, root, events)
    second = ledger_reports.merge_into_current(spark, root, events)
    assert spark_rows(first) == spark_rows(second)
    assert sorted(fs.list_names(spark, root)) == ["version=1", "version=2", "version=3"]


def test_landing_keeps_every_field_of_oddly_named_files(spark, scratch_dir):
    # made-up files: names with '+' and a space, a twelfth field, quotes and a backslash
    bodies = {
        "a+b c.csv": f'{TRIP_HEADER}\nid1,1,x,,1,1,1,1,1,"N ""q""",5\nid2,1,x,,1,1,1,1,1,"N\\",5,twelfth\n',
        "plain.csv": f"{TRIP_HEADER}\nid3,2,y,,1,1,1,1,1,N,6\n",
    }
    for name, body in bodies.items():
        with open(f"{scratch_dir}/{name}", "w", newline="") as f:
            f.write(body)
    landed = pipelines.ingest_files(
        spark, {n: f"{scratch_dir}/{n}" for n in bodies}, f"{scratch_dir}/raw", f"{scratch_dir}/ledger"
    ).collect()
    for row in landed:
        got = []
        for name in os.listdir(row.snapshot_path):
            if name.endswith(".csv"):
                with open(f"{row.snapshot_path}/{name}", newline="") as f:
                    got += list(csv.reader(f))[1:]
        want = list(csv.reader(bodies[row.object_key].splitlines()))[1:]
        assert [r + [""] * (12 - len(r)) for r in want] == got
        assert row.estimated_rows == len(want)
    run = pipelines.run_quarterly_job_on_landed(spark, f"{scratch_dir}/raw", f"{scratch_dir}/out", f"{scratch_dir}/ledger")
    assert run.records_in == 3


def test_upsert_does_not_depend_on_the_order_of_extracts(spark, sf0001, scratch_dir):
    trips, listing = tables.trip_records(spark, sf0001), tables.raw_objects(spark, sf0001)
    at_once = upsert.apply_extracts(spark, trips, listing, f"{scratch_dir}/a")
    keys = [r.object_key for r in trips.select("object_key").distinct().orderBy("object_key").collect()]
    for key in reversed(keys):  # the oldest comes last
        one_by_one = upsert.apply_extracts(spark, trips.where(F.col("object_key") == key), listing, f"{scratch_dir}/b")
    assert at_once.exceptAll(one_by_one).count() == one_by_one.exceptAll(at_once).count() == 0


def test_csv_text_rules(spark):
    lines = {
        'a,2d,p,d,1, 1.5 ,2d,1e1,-1.5,"N ""x""",7': ("a", None, None, None, 10.0, -1.5, 'N "x"', 7),
        'b,1,p,d,1,1,1,1,1,"N\\",455': ("b", 1, 1.0, 1.0, 1.0, 1.0, "N\\", 455),
    }
    rows = [("f", 1, "header")] + [("f", i + 2, t) for i, t in enumerate(lines)]
    parsed = csv_lines.parse_trip_lines(spark.createDataFrame(rows, "object_key string, line_no long, line string"))
    picked = ["id", "vendor_id", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "store_and_fwd_flag", "trip_duration"]
    assert [tuple(r) for r in parsed.orderBy("line_no").select(picked).collect()] == list(lines.values())
    quoted = spark.createDataFrame([(",".join(['"a,b"'] * 6000),), ('1,2,"x,y',), ("a\r\r",)], "line string")
    sizes = quoted.select(F.size(csv_fields("line")), F.length(strip_trailing_cr("line"))).collect()
    assert [r[0] for r in sizes] == [6000, 3, 1] and sizes[2][1] == 2


def test_single_measures_and_their_order(spark, sf0001):
    period = ["year", "quarter"]
    whole = {tuple(r)[:2]: tuple(r)[2:] for r in trip_stats.quarterly_trip_stats(spark, sf0001).collect()}
    for i, query in enumerate((trip_stats.quarterly_count, trip_stats.quarterly_mean, trip_stats.quarterly_median)):
        assert {tuple(r)[:2]: r[2] for r in query(spark, sf0001).collect()} == {k: v[i] for k, v in whole.items()}
    ordered = [tuple(r) for r in trip_stats.order_by_period(spark, sf0001).select(period).collect()]
    assert ordered == sorted(whole)


def test_lines_of_any_number_of_fields_are_read(spark):
    junk = ",".join(["x"] * 25_000)
    lines = ["header", f'a,1,p,"d, e",1,1,1,1,1,"N ""q""",7,{junk}', junk, "b,2,p,d,1,1,1,1,1,N,8"]
    rows = [("f", n, line) for n, line in enumerate(lines, 1)]
    parsed = csv_lines.parse_trip_lines(spark.createDataFrame(rows, "object_key string, line_no long, line string"))
    got = [(r.id, r.vendor_id, r.dropoff_datetime, r.store_and_fwd_flag, r.trip_duration) for r in parsed.orderBy("line_no").collect()]
    assert got == [("a", 1, "d, e", 'N "q"', 7), ("x", None, "x", "x", None), ("b", 2, "d", "N", 8)]


def test_finished_runs_are_found_at_any_depth(spark, scratch_dir):
    for folder in ("a", "a/b/c/d/e/f/run=1"):
        fs.write_text(spark, f"{scratch_dir}/{folder}/_SUCCESS", "")
    assert sorted(path for path, _ in fs.markers(spark, scratch_dir)) == ["a/_SUCCESS", "a/b/c/d/e/f/run=1/_SUCCESS"]


def test_lengths_of_files_in_several_folders(spark, scratch_dir):
    paths = [f"{scratch_dir}/{name}" for name in ("a.csv", "b/a.csv", "b/c d+e.csv", "b/gone.csv", "gone/a.csv")]
    for n, path in enumerate(paths[:3]):
        fs.write_text(spark, path, "x" * n)
    assert fs.lengths(spark, paths) == {path: n for n, path in enumerate(paths[:3])}
