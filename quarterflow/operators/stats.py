"""Exact and approximate order statistics per group.

Exact percentiles are computed from a value histogram: rows are first reduced
to ``(group, value, count)`` with map-side combining, then a running count over
each group's distinct values (one window, one exchange) locates the value at a
given position.  Shuffle volume and per-task memory grow with the number of
distinct values per group, not with its rows, so a group holding a third of
all trips costs no more than any other.

The position of percentile ``p`` among ``n`` ascending values is
``ceil(p * n)`` counted from 1, evaluated exactly in integer arithmetic
(``p`` is given as decimal text such as ``"0.99"``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _fraction(p: str | float | Fraction) -> Fraction:
    if isinstance(p, Fraction):
        return p
    return Fraction(Decimal(str(p)))


def position_of(n: Column, p: str | float | Fraction) -> Column:
    """``ceil(p * n)`` for a bigint count column, exactly."""
    f = _fraction(p)
    num, den = f.numerator, f.denominator
    if den == 1:
        return n * F.lit(num)
    return F.call_function("div", n * F.lit(num) + F.lit(den - 1), F.lit(den)).cast("long")


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, str | float],
    count_name: str = "n",
    sum_name: str | None = None,
) -> DataFrame:
    """One row per group: its row count and, per name, the value at position ``ceil(p * n)``.

    NULL values are ignored.  ``sum_name`` adds the exact 64-bit sum of the values
    (for integral values), so a mean can be derived without floating-point
    accumulation order effects.
    """
    keys = list(keys)
    hist = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    by_group = Window.partitionBy(*keys)
    running = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = hist.withColumns({"_cum": F.sum("_n").over(running), "_total": F.sum("_n").over(by_group)})
    aggs = [F.max("_total").alias(count_name)]
    if sum_name:
        aggs.append(F.sum(F.col(value).cast("long") * F.col("_n")).alias(sum_name))
    for name, p in percentiles.items():
        pos = position_of(F.col("_total"), p)
        aggs.append(F.min(F.when(F.col("_cum") >= pos, F.col(value))).alias(name))
    return h.groupBy(*keys).agg(*aggs)


def exact_median_by_ranges(
    df: DataFrame, keys: Sequence[str], value: str, count_name: str = "n", sum_name: str = "total", median_name: str = "median"
) -> DataFrame:
    """Count, sum and lower median per group of whole numbers that hardly repeat, such as microseconds.

    Values are counted in ranges that share their ten leading bits, which a
    group has a few thousand of.  Only the values inside the range that holds
    the median are ranked, so no task sees all values of a group.
    """
    keys = list(keys)
    v = F.col(value).cast("long")
    low_bits = F.greatest(F.length(F.bin(v)) - 10, F.lit(0))
    start = F.call_function("shiftleft", F.call_function("shiftright", v, low_bits), low_bits)
    hist = df.where(v.isNotNull()).groupBy(*keys, v.alias("_v"), start.alias("_range")).agg(F.count(F.lit(1)).alias("_n"))

    by_group = Window.partitionBy(*keys)
    up_to = by_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = hist.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in"), F.sum(F.col("_v") * F.col("_n")).alias("_s"))
    ranges = ranges.withColumns({
        "_cum": F.sum("_in").over(up_to), count_name: F.sum("_in").over(by_group), sum_name: F.sum("_s").over(by_group),
    })
    ranges = ranges.withColumn("_place", position_of(F.col(count_name), "0.5") - F.col("_cum") + F.col("_in"))
    holding = ranges.where(F.col("_place").between(F.lit(1), F.col("_in")))

    holding = holding.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_range").alias("_held"), "_place", count_name, sum_name)
    same = F.col("_range") == F.col("_held")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    inside = by_group.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.join(holding, same).withColumn("_cum", F.sum("_n").over(inside))
    return ranked.where(F.col("_cum") >= F.col("_place")).groupBy(*keys, count_name, sum_name).agg(F.min("_v").alias(median_name))


def count_mean_lower_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "trip_duration",
    count_name: str = "trip_count",
    mean_name: str = "avg_trip_duration_seconds",
    median_name: str = "median_trip_duration_seconds",
) -> DataFrame:
    """Count, unrounded mean and exact lower median (position ``ceil(n/2)``) per group."""
    out = exact_percentiles(df, keys, value, {median_name: "0.5"}, count_name=count_name, sum_name="_sum")
    return out.select(
        *keys,
        F.col(count_name).cast("long").alias(count_name),
        (F.col("_sum") / F.col(count_name)).cast("double").alias(mean_name),
        F.col(median_name).cast("int").alias(median_name),
    )


def count_mean_approx_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "trip_duration",
    accuracy: int = 10000,
    count_name: str = "trip_count",
    mean_name: str = "avg_trip_duration_seconds",
    median_name: str = "median_trip_duration_seconds",
) -> DataFrame:
    """Count, unrounded mean and the approximate-percentile median in one aggregation.

    The median sketch's rank error is at most ``ceil(n / accuracy)`` positions;
    the sketches combine map-side, so no group's rows are gathered in one place.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        (F.sum(F.col(value).cast("long")) / F.count(F.lit(1))).cast("double").alias(mean_name),
        F.percentile_approx(value, 0.5, accuracy).cast("int").alias(median_name),
    )


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, float],
    accuracy: int = 10000,
    count_name: str = "n",
) -> DataFrame:
    """Approximate percentiles from one mergeable sketch per group (monotone in ``p``)."""
    names = list(percentiles)
    arr = F.percentile_approx(value, [float(percentiles[n]) for n in names], accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name), arr.alias("_p")
    )
    return out.select(*keys, count_name, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])
