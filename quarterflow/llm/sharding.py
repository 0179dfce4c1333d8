"""Splitting documents into contiguous shards of equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterflow.session import checkpointed
from quarterflow.sources.tables import read_table


def assign_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Place documents, in the order of their ids, into shards of nearly equal sizes.

    A document's size is its text's UTF-8 length plus 1, so null and empty texts
    count as 1. Takes ``doc_id`` and ``text``, ignores other columns, and returns
    a row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0)
    and ``slot``, its place in the shard (from 0, without gaps). Null ids come
    first; rows with equal ids keep the order in which they were read.

    The rows are sorted into ranges once. The ranges' total sizes, one row for
    each, are summed up first, so that every range then finds its own rows'
    global positions by itself. A document goes where its middle byte lies
    between the equal cuts, so a shard is off by one document's size at most.
    """
    sized = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.monotonically_increasing_id().alias("read"),
    )
    ranges = checkpointed(sized.repartitionByRange("doc_id", "read").withColumn("part", F.spark_partition_id()))
    totals = ranges.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    inside = Window.partitionBy("part").orderBy("doc_id", "read")
    placed = (
        ranges.withColumn("upto", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("nth", F.row_number().over(inside) - 1)
        .join(F.broadcast(starts), "part")  # a row per partition
        .withColumn("nth", F.col("rows_before") + F.col("nth"))
        .withColumn("shard", F.expr(f"((2 * (bytes_before + upto) - size) * {shards}) div (2 * total)").cast("int"))
    )
    firsts = placed.groupBy("shard").agg(F.min("nth").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(  # a row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("nth") - F.col("first")).alias("slot")
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), 16)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
