"""The register of extracts that a growing table has taken in.

Such a table grows in steps.  A step writes its rows to ``<root>/rows/step=<n>``
and then the register to ``<root>/register/step=<n>``: one row per extract taken
in so far, with the step that holds its rows.  The newest step with a finished
register is the state of the table.  A step that stopped midway has none, so
its rows are never read, and the next step takes a new number: nothing is
replaced or deleted.  One writer at a time may extend a table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterflow.sources import fs
from quarterflow.sources.catalog import extract_times

REGISTER_SCHEMA = "object_key string, landed bigint, run_id bigint, step bigint"


@dataclass(frozen=True)
class Extract:
    """An extract, when it landed (microseconds since 1970, None if unlisted), its run and its step."""

    object_key: str
    landed: int | None
    run_id: int
    step: int

    @property
    def place(self) -> tuple:
        """Sorts extracts by landing: unlisted ones first, ties the smaller key first."""
        return self.landed is not None, self.landed or 0, self.object_key.encode("utf-8")


def rows_path(root: str, step: int) -> str:
    return f"{root}/rows/step={step}"


def newest_step(spark: SparkSession, root: str) -> int | None:
    """Number of the newest step that was finished."""
    for step in reversed(fs.numbered_subdirs(spark, f"{root}/register", "step")):
        if fs.is_complete(spark, f"{root}/register/step={step}"):
            return step
    return None


def taken_in(spark: SparkSession, root: str) -> list[Extract]:
    """Every extract that the table holds, a row each."""
    step = newest_step(spark, root)
    if step is None:
        return []
    rows = spark.read.schema(REGISTER_SCHEMA).parquet(f"{root}/register/step={step}").collect()
    return [Extract(*row) for row in rows]


def read_rows(spark: SparkSession, root: str, steps: list[int], schema: T.StructType) -> DataFrame:
    """The rows that some steps wrote."""
    paths = [rows_path(root, step) for step in steps]
    return spark.read.schema(schema).option("basePath", f"{root}/rows").parquet(*paths).select(schema.fieldNames())


def waiting(spark: SparkSession, root: str, trips: DataFrame, listing: DataFrame, known: list[Extract]) -> list[Extract]:
    """The extracts of ``trips`` that the table lacks, in landing order, with their runs and the step to take them in."""
    taken = fs.numbered_subdirs(spark, f"{root}/rows", "step")
    step = taken[-1] + 1 if taken else 1
    seen = {extract.object_key for extract in known}
    found = extract_times(listing, trips).select("object_key", F.unix_micros("last_modified")).collect()
    fresh = sorted((Extract(key, at, 0, step) for key, at in found if key not in seen), key=lambda extract: extract.place)
    last_run = max((extract.run_id for extract in known), default=0)
    return [Extract(e.object_key, e.landed, last_run + n, step) for n, e in enumerate(fresh, 1)]


def finish_step(spark: SparkSession, root: str, step: int, extracts: list[Extract]) -> None:
    """Write the register, which makes the step the state of the table."""
    rows = [(e.object_key, e.landed, e.run_id, e.step) for e in extracts]
    spark.createDataFrame(rows, REGISTER_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{root}/register/step={step}")
