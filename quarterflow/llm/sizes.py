"""Keeping what a task holds at once within bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterflow.session import shuffles_removed

#: Rows of a few numbers each: at most about 50 MB on every executor.
BROADCAST_ROWS = 1_000_000
#: Bytes of rows that Python gets at once, unless a single row is longer.
BATCH_BYTES = 8 << 20


def in_small_batches(documents: DataFrame) -> DataFrame:
    """The same rows, in a session that hands texts to Python by their size.

    Batches are limited by their number of rows alone otherwise, and ten thousand
    long texts take more memory than a worker has.
    """
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return documents


def join_checked(large: DataFrame, small: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join wide rows with narrow ones without moving the wide ones, where that is safe.

    ``small`` should be stored already, since its rows are counted first. Beyond
    ``BROADCAST_ROWS`` both sides are shuffled.
    """
    with shuffles_removed(small.sparkSession):
        few = small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    if few:
        small = F.broadcast(small)
    return large.join(small, on, how)
