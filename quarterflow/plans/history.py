"""Tables that remember: every version of every trip, and every run's published figures.

Both grow by the extracts they have not taken in yet (see
:mod:`quarterflow.sources.register`), so a job may be repeated after a stop, or
be given the same extract twice, without repeating or losing a row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterflow.operators.clean import clean_trip_times, clean_trips
from quarterflow.operators.stats import count_mean_lower_median
from quarterflow.schemas import QUARTERLY_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from quarterflow.session import fresh_dir, of_known_size, utc
from quarterflow.sources import tables
from quarterflow.sources.register import Extract, finish_step, newest_step, read_rows, rows_path, taken_in, waiting

VERSION_SCHEMA = T.StructType(
    TRIP_SCHEMA.fields
    + [
        T.StructField("from_key", T.StringType()),
        T.StructField("until_key", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
)
STORED_VERSION_SCHEMA = T.StructType(VERSION_SCHEMA.fields + [T.StructField("current", T.BooleanType())])
HISTORY_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("object_key", T.StringType())] + QUARTERLY_SCHEMA.fields
)
CONTENT = [c for c in TRIP_COLUMNS if c != "id"]


def _rows_of(trips: DataFrame, extracts: list[Extract]) -> DataFrame:
    return trips.where(F.col("object_key").isin([extract.object_key for extract in extracts]))


# -- versions of trips --------------------------------------------------------


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every trip: its columns, the extract that brought it and the one that ended it."""
    known = taken_in(spark, root)
    if not known:
        return spark.createDataFrame([], VERSION_SCHEMA)
    return _stored(spark, root, known, ended=True).union(_stored(spark, root, known, ended=False))


def _stored(spark: SparkSession, root: str, known: list[Extract], ended: bool) -> DataFrame:
    """Ended versions lie in the step that ended them, current ones all in the newest step."""
    steps = sorted({extract.step for extract in known}) if ended else [newest_step(spark, root)]
    rows = read_rows(spark, root, steps, STORED_VERSION_SCHEMA)
    return rows.where(F.col("current") != F.lit(ended)).select(VERSION_SCHEMA.fieldNames())


def extend_versions(spark: SparkSession, trips: DataFrame, listing: DataFrame, root: str) -> DataFrame:
    """Take the extracts of ``trips`` that the history at ``root`` lacks into it, and return the history.

    Each extract is cleaned on its own, and rows without an id are left out.  A
    version lasts over successive extracts that hold the id with equal values.
    Extracts that landed after all known ones can only end or prolong current
    versions, so just these are read and the ended ones stay where they are; the
    work grows with the trips of an extract, not with the history.  An extract
    that belongs between known ones may split or join any version, so then the
    whole history is written anew.  The order of extracts is that of their landing
    times when they were taken in; either way the result is the same.
    """
    utc(spark)
    known = taken_in(spark, root)
    fresh = waiting(spark, root, trips, listing, known)
    if fresh:
        step = fresh[0].step
        appended = not known or max(e.place for e in known) < fresh[0].place
        stored = read_versions(spark, root) if not appended else _stored(spark, root, known, ended=False) if known else None
        order = sorted(known + fresh, key=lambda extract: extract.place)
        versions = _versions(spark, stored, _rows_of(trips, fresh), order, fresh)
        versions.write.mode("errorifexists").partitionBy("current").parquet(rows_path(root, step))
        if not appended:
            known = [Extract(e.object_key, e.landed, e.run_id, step) for e in known]
        finish_step(spark, root, step, known + fresh)
    return read_versions(spark, root)


def _versions(
    spark: SparkSession, stored: DataFrame | None, trips: DataFrame, order: list[Extract], fresh: list[Extract]
) -> DataFrame:
    """Versions over all extracts of ``order``, from ``stored`` ones that do not know those of ``fresh``.

    Places are positions in ``order``.  A stored version is cut where fresh
    extracts fall into it; each row of a fresh extract is a piece one place long.
    Pieces of an id that touch and are equal then become one version again.
    The places go to the trips, which are shuffled by id alone: by place, all trips
    of an extract would meet in one task.
    """
    place_of = {extract.object_key: place for place, extract in enumerate(order)}
    places = spark.createDataFrame(
        [(place, extract.object_key, extract.landed) for place, extract in enumerate(order)],
        "place int, object_key string, landed bigint",
    )
    places = of_known_size(places).select("place", "object_key", F.timestamp_micros("landed").alias("landed"))
    content = F.struct(*CONTENT).alias("content")
    pieces = clean_trips(trips, keys=("object_key", "id")).where(F.col("id").isNotNull())
    pieces = pieces.join(places, "object_key").select("id", content, F.col("place").alias("start"), (F.col("place") + 1).alias("end"))
    if stored is not None:
        new_places = sorted(place_of[extract.object_key] for extract in fresh)
        known_end = 1 + max(place for place in range(len(order)) if place not in set(new_places))
        start = places.select(F.col("object_key").alias("from_key"), F.col("place").alias("start"))
        end = places.select(F.col("object_key").alias("until_key"), F.col("place").alias("end"))
        spans = stored.join(start, "from_key").join(end, "until_key", "left")
        spans = spans.withColumn("end", F.coalesce("end", F.lit(known_end)))
        pieces = pieces.union(spans.select("id", content, F.inline(_between(new_places))).where("start < end"))
    by_start = Window.partitionBy("id").orderBy("start")
    joined = (F.lag("end").over(by_start) == F.col("start")) & F.lag("content").over(by_start).eqNullSafe(F.col("content"))
    marked = pieces.withColumn("first", F.when(joined, 0).otherwise(1)).withColumn("version", F.sum("first").over(by_start))
    versions = marked.groupBy("id", "version").agg(
        F.first("content").alias("content"), F.min("start").alias("start"), F.max("end").alias("end")
    )
    begun = places.select(F.col("place").alias("start"), F.col("object_key").alias("from_key"), F.col("landed").alias("valid_from"))
    ended = places.select(F.col("place").alias("end"), F.col("object_key").alias("until_key"), F.col("landed").alias("valid_to"))
    return versions.join(begun, "start").join(ended, "end", "left").select(
        "id", "content.*", "from_key", "until_key", "valid_from", "valid_to", F.col("until_key").isNull().alias("current")
    )


def _between(cuts: list[int]) -> Column:
    """The stretches of ``start`` to ``end`` that lie between the places ``cuts``, some of them empty."""
    inside = F.filter(F.array(*[F.lit(cut) for cut in cuts]), lambda cut: (cut > F.col("start")) & (cut < F.col("end")))
    starts = F.concat(F.array("start"), F.transform(inside, lambda cut: cut + 1))
    return F.arrays_zip(starts.alias("start"), F.concat(inside, F.array("end")).alias("end"))


def trips_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The trips as the extracts landed by ``moment`` had them, one row per id."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    return versions.where(begun & (F.col("until_key").isNull() | (F.col("valid_to") > F.lit(moment)))).select(TRIP_COLUMNS)


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every trip over all landed extracts, with the period in which it was current.

    The history is first built from all extracts but the newest, which then extends it.
    """
    root = fresh_dir(spark, "trip_versions")
    trips, listing = tables.trip_records(spark, data_dir), tables.raw_objects(spark, data_dir)
    found = waiting(spark, root, trips, listing, [])
    extend_versions(spark, _rows_of(trips, found[:-1]), listing, root)
    return extend_versions(spark, trips, listing, root)


# -- figures of runs ----------------------------------------------------------


def read_serving_history(spark: SparkSession, root: str) -> DataFrame:
    """The quarterly statistics of every run that was appended."""
    steps = sorted({extract.step for extract in taken_in(spark, root)})
    if not steps:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return read_rows(spark, root, steps, HISTORY_SCHEMA)


def append_serving_history(spark: SparkSession, trips: DataFrame, listing: DataFrame, root: str) -> DataFrame:
    """Append a run for each extract of ``trips`` that has none yet, and return the whole history.

    A run holds the quarterly statistics of its extract alone.  Runs are numbered
    in landing order, after all earlier ones, whose rows are never touched.  All
    missing runs are computed in one pass; an extract without valid trips has a
    run without rows.
    """
    utc(spark)
    known = taken_in(spark, root)
    fresh = waiting(spark, root, trips, listing, known)
    if fresh:
        run_ids = spark.createDataFrame([(e.object_key, e.run_id) for e in fresh], "object_key string, run_id bigint")
        clean = clean_trip_times(_rows_of(trips, fresh), keys=("object_key", "id"))
        figures = count_mean_lower_median(clean, ["object_key", "year", "quarter"]).join(run_ids, "object_key")
        figures.select(HISTORY_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(rows_path(root, fresh[0].step))
        finish_step(spark, root, fresh[0].step, known + fresh)
    return read_serving_history(spark, root)


def serving_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarterly statistics of every landed extract as a run of its own, the newest appended last."""
    root = fresh_dir(spark, "serving_history")
    trips, listing = tables.trip_records(spark, data_dir), tables.raw_objects(spark, data_dir)
    found = waiting(spark, root, trips, listing, [])
    append_serving_history(spark, _rows_of(trips, found[:-1]), listing, root)
    return append_serving_history(spark, trips, listing, root)
