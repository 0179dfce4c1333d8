"""Loading a DataFrame into a database table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "overwrite",
    truncate: bool = False,
    num_partitions: int | None = None,
    batch_size: int = 10000,
) -> None:
    """Replace (or append to) ``table`` with ``df``.

    ``overwrite`` drops and recreates the table unless ``truncate`` is set,
    which keeps its definition.  Each partition writes in its own transaction
    with batched inserts; ``num_partitions`` caps concurrent connections.
    """
    writer = df.write.mode(mode).option("truncate", str(truncate).lower()).option("batchsize", str(batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, properties=properties or {})


def read_jdbc(spark, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})
