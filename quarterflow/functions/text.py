"""Text helpers for messages and CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_trailing_cr(col: Column | str) -> Column:
    """Drop one carriage return at the end of a line."""
    return F.regexp_replace(_c(col), r"\r\z", "")


def is_blank(col: Column | str) -> Column:
    """Empty or white space only."""
    return _c(col).rlike(r"^\s*$")


def last_nonblank_line(col: Column | str) -> Column:
    """Last line (split on newline) that is not empty after trailing white space is
    removed, itself without trailing white space; NULL when there is none."""
    lines = F.transform(F.split(_c(col), "\n"), lambda x: F.regexp_replace(x, r"\s+$", ""))
    kept = F.filter(lines, lambda x: x != F.lit(""))
    return F.when(F.size(kept) > 0, F.try_element_at(kept, F.lit(-1)))


def _fields_by_line(col: Column | str) -> Column:
    """A CSV line's pieces between double quotes, with the commas that part fields turned into line ends.

    Every second piece lies outside quotes, also where the last quote is never
    closed, so one pass over the line is enough.
    """
    outside = lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit("\n"))).otherwise(piece)
    return F.transform(F.split(_c(col), '"', -1), outside)


def csv_fields(col: Column | str) -> Column:
    """Fields of a CSV line, split on commas outside double quotes, quotes removed."""
    return F.split(F.array_join(_fields_by_line(col), ""), "\n", -1)


def first_csv_fields(col: Column | str, n: int) -> Column:
    """A CSV line cut after its first ``n`` fields, otherwise unchanged."""
    return F.replace(F.substring_index(F.array_join(_fields_by_line(col), '"'), "\n", n), F.lit("\n"), F.lit(","))
