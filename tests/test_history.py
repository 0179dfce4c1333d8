"""The version history of trips and the serving history: any order, repeats and stops give the same rows."""

import datetime as dt
import itertools

import pytest

from quarterflow.plans import history, history_sql
from quarterflow.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from tests.compare import assert_same, spark_rows

UTC = dt.timezone.utc
TRIPS = "object_key string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIP_SCHEMA.fields)
# Extracts in landing order; the first is missing from the listing.
KEYS = ["k0", "k1", "k2", "k3"]


def _row(key, id_, duration, flag="N", lon=None):
    return (key, id_, 1, "2021-05-04 10:00:00", None, 1, lon, 40.7, None, None, flag, duration)


@pytest.fixture(scope="module")
def extracts(spark):
    """Made up for the test: a trip that stays, one that changes and changes back, one that vanishes and returns."""
    rows = [_row(k, "stays", 5) for k in KEYS]
    rows += [_row(k, "changes", 7, flag) for k, flag in zip(KEYS, "NYYN")]
    rows += [_row("k0", "returns", 9), _row("k3", "returns", 9)]
    rows += [_row("k1", "late", 3), _row("k1", "late", 3), _row("k2", "late", -3), _row("k2", None, 4)]
    rows += [_row("k2", "null to value", 4), _row("k3", "null to value", 4, lon=-73.9)]
    listing = [(k, "raw", dt.datetime(2021, 6, n, tzinfo=UTC), 1, None) for n, k in enumerate(KEYS) if n]
    listing = spark.createDataFrame(listing, "object_key string, bucket string, last_modified timestamp, size_bytes long, etag string")
    return spark.createDataFrame(rows, TRIPS), listing


def _spans(versions):
    return sorted((r.id, r.from_key, r.until_key) for r in versions.collect())


SPANS = [
    ("changes", "k0", "k1"), ("changes", "k1", "k3"), ("changes", "k3", None),
    ("late", "k1", "k2"),
    ("null to value", "k2", "k3"), ("null to value", "k3", None),
    ("returns", "k0", "k1"), ("returns", "k3", None),
    ("stays", "k0", None),
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (history.trip_version_history, history_sql.TRIP_VERSION_HISTORY_SQL),
        (history.serving_history_append, history_sql.SERVING_HISTORY_APPEND_SQL),
    ],
    ids=["versions", "runs"],
)
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 0, 2), (2, 3, 0, 1)])
def test_versions_do_not_depend_on_the_order_of_extracts(spark, extracts, scratch_dir, order):
    trips, listing = extracts
    for n in (*order, order[0]):
        history.extend_versions(spark, trips.where(trips.object_key == KEYS[n]), listing, scratch_dir)
    assert _spans(history.read_versions(spark, scratch_dir)) == SPANS


def test_versions_taken_in_by_twos(spark, extracts, scratch_dir):
    trips, listing = extracts
    for pair in (["k1", "k3"], ["k0", "k2"]):
        versions = history.extend_versions(spark, trips.where(trips.object_key.isin(pair)), listing, scratch_dir)
    assert _spans(versions) == SPANS


def test_an_earlier_state_of_the_trips(spark, extracts, scratch_dir):
    trips, listing = extracts
    versions = history.extend_versions(spark, trips, listing, scratch_dir)
    at = lambda day: history.trips_at(versions, dt.datetime(2021, 6, day, tzinfo=UTC))
    assert sorted((r.id, r.store_and_fwd_flag) for r in at(1).collect()) == [("changes", "Y"), ("late", "N"), ("stays", "N")]
    assert at(1).columns == TRIP_COLUMNS
    assert sorted(r.id for r in at(9).collect()) == ["changes", "null to value", "returns", "stays"]


@pytest.mark.parametrize(
    "extend,read",
    [
        (history.extend_versions, history.read_versions),
        (history.append_serving_history, history.read_serving_history),
    ],
)
def test_a_stop_midway_loses_and_repeats_nothing(spark, extracts, scratch_dir, monkeypatch, extend, read):
    trips, listing = extracts
    whole = spark_rows(extend(spark, trips, listing, f"{scratch_dir}/at_once"))
    root = f"{scratch_dir}/stopped"
    extend(spark, trips.where("object_key < 'k2'"), listing, root)
    before = spark_rows(read(spark, root))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(history, "finish_step", stop)
        with pytest.raises(KeyboardInterrupt):
            extend(spark, trips, listing, root)
    assert spark_rows(read(spark, root)) == before
    assert spark_rows(extend(spark, trips, listing, root)) == whole
    assert spark_rows(extend(spark, trips, listing, root)) == whole


def test_later_runs_get_greater_numbers_and_change_no_earlier_rows(spark, extracts, scratch_dir):
    trips, listing = extracts
    seen = set()
    for keys in itertools.accumulate([k] for k in KEYS):
        rows = {tuple(r) for r in history.append_serving_history(spark, trips.where(trips.object_key.isin(keys)), listing, scratch_dir).collect()}
        assert seen <= rows
        assert all(run > max((r[0] for r in seen), default=0) for run, *_ in rows - seen)
        seen = rows
    assert {key for _, key, *_ in seen} == set(KEYS)


def test_nothing_to_take_in(spark, extracts, scratch_dir):
    trips, listing = extracts
    assert history.extend_versions(spark, trips.limit(0), listing, scratch_dir).count() == 0
    no_valid = trips.withColumn("trip_duration", -trips.trip_duration.cast("int")).where("id <> 'late'")
    assert history.append_serving_history(spark, no_valid, listing, scratch_dir).count() == 0
    assert history.append_serving_history(spark, no_valid, listing, scratch_dir).count() == 0
