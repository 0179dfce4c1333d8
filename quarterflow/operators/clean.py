"""Validation and deduplication of trip rows.

Rules (applied in this order, so an invalid copy never displaces a valid one):

1. ``pickup_ts`` is the strict UTC parse of ``pickup_datetime``;
2. rows with NULL ``pickup_ts``, NULL ``trip_duration`` or ``trip_duration <= 0``
   are dropped (no upper or year bound);
3. one row is kept per id, ids compared exactly, all NULL ids forming one group:
   earliest ``pickup_ts``, then smallest ``trip_duration``, then the remaining
   columns in column order, ascending with NULLs first.

Deduplication is an aggregation (``min`` of a struct whose leading fields are
the ordering), not a per-id window: every map task combines its rows per id
before the shuffle, so a hot id (the NULL group, say) reaches the reducer as a
handful of partial minimums instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterflow.functions.timestamps import calendar_quarter, calendar_year, parse_utc_timestamp
from quarterflow.schemas import TRIP_COLUMNS

# Reject reasons, in the order they are tested.
BAD_PICKUP_TIME = "bad_pickup_time"
MISSING_DURATION = "missing_duration"
NONPOSITIVE_DURATION = "nonpositive_duration"
DUPLICATE_ID = "duplicate_id"
KEPT = "kept"
REJECT_REASONS = [BAD_PICKUP_TIME, MISSING_DURATION, NONPOSITIVE_DURATION, DUPLICATE_ID]

# Tie-break order after pickup_ts and trip_duration: the other trip columns in column order.
TIE_BREAK_COLUMNS = [c for c in TRIP_COLUMNS if c not in ("id", "trip_duration")]


def with_pickup_ts(df: DataFrame, source: str = "pickup_datetime", target: str = "pickup_ts") -> DataFrame:
    """Append the parsed UTC pickup time."""
    return df.withColumn(target, parse_utc_timestamp(source))


def with_calendar_parts(df: DataFrame, ts: str = "pickup_ts") -> DataFrame:
    """Append calendar ``year`` and ``quarter`` (1-4) of ``ts``."""
    return df.withColumns({"year": calendar_year(ts), "quarter": calendar_quarter(ts)})


def derive_columns(df: DataFrame) -> DataFrame:
    """Append ``pickup_ts``, ``year`` and ``quarter``, keeping the input columns."""
    return with_calendar_parts(with_pickup_ts(df))


def has_pickup_time(ts: str = "pickup_ts") -> Column:
    return F.col(ts).isNotNull()


def has_duration(value: str = "trip_duration") -> Column:
    return F.col(value).isNotNull()


def positive_duration(value: str = "trip_duration") -> Column:
    return F.col(value) > 0


def is_valid_trip(ts: str = "pickup_ts", value: str = "trip_duration") -> Column:
    """Valid rows: a parsed pickup time and a positive duration."""
    return has_pickup_time(ts) & has_duration(value) & positive_duration(value)


def keep_valid(df: DataFrame, ts: str = "pickup_ts", value: str = "trip_duration") -> DataFrame:
    return df.where(is_valid_trip(ts, value))


def reject_reason(ts: str = "pickup_ts", value: str = "trip_duration") -> Column:
    """First validation rule a row breaks, or NULL for a valid row."""
    return (
        F.when(F.col(ts).isNull(), F.lit(BAD_PICKUP_TIME))
        .when(F.col(value).isNull(), F.lit(MISSING_DURATION))
        .when(F.col(value) <= 0, F.lit(NONPOSITIVE_DURATION))
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Keep the first row per key under ``order`` (ascending, NULLs first).

    ``carry`` columns ride along in the struct after the ordering fields, so the
    kept row's values are returned whole.  Rows failing ``where`` take no part;
    keys left without a row are dropped.  Evaluating the condition inside the
    aggregate (rather than in a filter Spark would push below the projection)
    computes derived columns such as the parsed time once per row.  Runs as a
    partial/final aggregation.
    """
    fields = list(order) + [c for c in carry if c not in order]
    row = F.struct(*[F.col(c) for c in fields])
    best = F.min(F.when(where, row) if where is not None else row).alias("_best")
    out = df.groupBy(*keys).agg(best)
    if where is not None:
        out = out.where(F.col("_best").isNotNull())
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def any_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep an arbitrary row per key (the unordered form)."""
    return df.dropDuplicates(list(keys))


def dedup_trips(valid: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """One valid row per id (per ``keys``) under the deduplication rule.

    The input must carry the eleven trip columns and ``pickup_ts``; extra key
    columns (``object_key`` for per-extract work) go in ``keys``.
    """
    order = ["pickup_ts", "trip_duration", *TIE_BREAK_COLUMNS]
    kept = first_per_key(valid, list(keys), order)
    return kept.select(*keys, *[c for c in TRIP_COLUMNS if c not in keys], "pickup_ts")


def clean_trips(snapshot: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Valid, deduplicated trips with ``pickup_ts``, ``year`` and ``quarter``.

    ``snapshot`` holds the eleven trip columns of one extract; pass
    ``keys=("object_key", "id")`` to clean several extracts at once, each on its own.
    """
    trips = snapshot.select(*(k for k in keys if k not in TRIP_COLUMNS), *TRIP_COLUMNS)
    candidates = with_pickup_ts(trips.where(has_duration() & positive_duration()))
    order = ["pickup_ts", "trip_duration", *TIE_BREAK_COLUMNS]
    kept = first_per_key(candidates, list(keys), order, where=has_pickup_time())
    kept = kept.select(*keys, *[c for c in TRIP_COLUMNS if c not in keys], "pickup_ts")
    return with_calendar_parts(kept)


def clean_trip_times(snapshot: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """``id``, ``pickup_ts``, ``trip_duration``, ``year``, ``quarter`` of the rows :func:`clean_trips` keeps.

    The kept row's pickup time and duration are the smallest (pickup_ts,
    trip_duration) pair among the id's valid rows, whatever the later
    tie-break picks, so reports that need only these columns read three
    columns instead of eleven and shuffle a narrow pair per id.
    """
    extra = [k for k in keys if k not in TRIP_COLUMNS]
    trips = snapshot.select(*extra, "id", "pickup_datetime", "trip_duration")
    candidates = with_pickup_ts(trips.where(has_duration() & positive_duration()))
    kept = first_per_key(candidates, list(keys), ["pickup_ts", "trip_duration"], where=has_pickup_time())
    return with_calendar_parts(kept)
