"""Parsing CSV text by position into the declared trip columns.

Dropped files arrive either as files (read with Spark's CSV source) or as
their physical lines (``object_key``, ``line_no``, ``line``).  Both paths use
Spark's CSV parser in PERMISSIVE mode, which binds columns by position, pads
short records with NULLs and drops extra fields.  A quote inside a quoted field
is doubled and a backslash is a character like any other.  A field that is not
wholly a value of its type becomes NULL while the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterflow.functions.text import csv_fields, first_csv_fields, is_blank, strip_trailing_cr
from quarterflow.schemas import TRIP_COLUMNS, TRIP_HEADER, TRIP_SCHEMA, TRIP_STRING_SCHEMA

CSV_OPTIONS = {"mode": "PERMISSIVE", "escape": '"'}
# The parser stops with an error at a record of more fields.  It keeps room for
# this many, so lines of a table are cut to the declared fields before parsing.
PARSER_FIELDS = 20_480
FILE_FIELDS = 1_000_000

BOM = "﻿"


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after each file's header, carriage return dropped, blank lines skipped."""
    body = lines.where(F.col("line_no") > 1).withColumn("line", strip_trailing_cr("line"))
    return body.where(~is_blank("line"))


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Typed trip rows from CSV lines: ``object_key``, ``line_no`` and the eleven columns."""
    # Only a line with more characters than that can have more fields.
    line = F.when(F.length("line") < PARSER_FIELDS, F.col("line")).otherwise(first_csv_fields("line", len(TRIP_COLUMNS)))
    parsed = data_lines(lines).select(
        "object_key", "line_no", F.from_csv(line, TRIP_STRING_SCHEMA.simpleString(), CSV_OPTIONS).alias("r")
    )
    return parsed.select("object_key", "line_no", *typed_columns("r."))


INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def typed_columns(prefix: str = "") -> list[Column]:
    """The declared columns from their texts; a text that is not wholly a number of its type is NULL."""
    patterns = {T.IntegerType(): INT_PATTERN, T.DoubleType(): DOUBLE_PATTERN}

    def typed(field: T.StructField) -> Column:
        text = F.col(prefix + field.name)
        if field.dataType not in patterns:
            return text.alias(field.name)
        return F.when(text.rlike(patterns[field.dataType]), text.try_cast(field.dataType)).alias(field.name)

    return [typed(field) for field in TRIP_SCHEMA.fields]


def read_trip_csv(spark: SparkSession, path: str, strict_header: bool = False) -> DataFrame:
    """Read headered trip CSV files by position into the declared schema; lines have up to a million fields.

    ``strict_header=True`` rejects files whose header names differ.
    """
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", str(not strict_header).lower())
        .option("maxColumns", FILE_FIELDS)
        .schema(TRIP_STRING_SCHEMA)
        .csv(path)
        .select(typed_columns())
    )


def read_trip_csv_text(spark: SparkSession, path: str | list[str], fields: int = len(TRIP_COLUMNS)) -> DataFrame:
    """Read headered trip CSV files with every field as text (for landing unchanged).

    Fields beyond the declared ones, up to ``fields``, are named ``field_12`` and so on.
    """
    names = TRIP_COLUMNS + [f"field_{n}" for n in range(len(TRIP_COLUMNS) + 1, fields + 1)]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    reader = spark.read.options(**CSV_OPTIONS).option("header", "true").option("maxColumns", max(PARSER_FIELDS, fields + 1))
    return reader.schema(schema).csv(path)


def line_counts(lines: DataFrame) -> DataFrame:
    """Physical lines per file and the row estimate ``max(lines - 1, 0)``."""
    counts = lines.groupBy("object_key").agg(F.count(F.lit(1)).alias("lines"))
    return counts.withColumn("estimated_rows", F.greatest(F.col("lines") - 1, F.lit(0)).cast("long"))


def file_line_counts(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines (split on newline only) per file under ``path``, the row estimate and the most fields in a line.

    Empty files have no lines and therefore no row; callers report them as 0.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    counts = text.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(
        F.count(F.lit(1)).alias("lines"), F.max(F.size(csv_fields("value"))).alias("fields")
    )
    return counts.withColumn("estimated_rows", F.greatest(F.col("lines") - 1, F.lit(0)).cast("long"))


def header_problems(lines: DataFrame) -> DataFrame:
    """Files whose header carries a byte-order mark ('bom') or other names ('names')."""
    header = lines.where(F.col("line_no") == 1).select("object_key", F.col("line").alias("header"))
    text = strip_trailing_cr("header")
    bom = text.startswith(BOM)
    names = F.regexp_replace(text, "^" + BOM, "") != F.lit(TRIP_HEADER)
    found = header.select(
        "object_key", "header",
        F.explode(F.array(F.when(bom, F.lit("bom")), F.when(names, F.lit("names")))).alias("problem"),
    )
    return found.where(F.col("problem").isNotNull()).select("object_key", "problem", "header")


# Field positions (1-based) that must hold numbers.
INT_FIELDS = [2, 5, 11]
DECIMAL_FIELDS = [6, 7, 8, 9]


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines with a field count other than 11, or a non-empty numeric field that
    is not a whole 32-bit integer (vendor, passengers, duration) or not a decimal
    number (coordinates)."""
    fields = data_lines(lines).withColumn("_f", csv_fields("line")).withColumn("fields", F.size("_f"))

    def bad_int(i: int):
        v = F.get(F.col("_f"), i - 1)
        ok = v.rlike(INT_PATTERN) & v.try_cast("long").between(-(2**31), 2**31 - 1)
        return (v != "") & ~F.coalesce(ok, F.lit(False))

    def bad_dec(i: int):
        v = F.get(F.col("_f"), i - 1)
        return (v != "") & ~v.rlike(DECIMAL_PATTERN)

    bad_number = F.lit(False)
    for i in INT_FIELDS:
        bad_number = bad_number | bad_int(i)
    for i in DECIMAL_FIELDS:
        bad_number = bad_number | bad_dec(i)
    problem = F.when(F.col("fields") != len(TRIP_COLUMNS), "field_count").when(bad_number, "bad_number")
    out = fields.withColumn("problem", problem).where(F.col("problem").isNotNull())
    return out.select("object_key", "line_no", F.col("fields").cast("int"), "problem")
