"""Preparing a document corpus for training, from raw documents to packed sequences.

Every stage takes the documents that the stage before it kept and returns those
that it keeps, with the same columns; the last one returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterflow.llm.near_duplicates import near_duplicates
from quarterflow.llm.packing import pack_documents
from quarterflow.llm.repeated_passages import remove_repeated_passages
from quarterflow.llm.sizes import join_checked
from quarterflow.llm.toxicity import fit_model, toxicity
from quarterflow.session import checkpointed, fresh_dir
from quarterflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = fit_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model)["score"] < 0.5)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def with_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key each, and its column: the doc_id or, where several rows share it, a hash of id and text."""
    key, sharing = free_name(docs, "key"), free_name(docs, "sharing")
    shared = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias(sharing)).where(F.col(sharing) > 1)
    value = F.when(F.col(sharing).isNotNull(), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))
    return join_checked(docs, checkpointed(shared), "doc_id", "left").withColumn(key, value).drop(sharing), key


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of the rows that repeat both id and text."""
    keyed, key = with_keys(docs)
    groups = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"))
    kept = groups.where("kept").select(F.col("doc_id").alias(key)).distinct()
    named = join_checked(keyed, checkpointed(kept), key, "left_semi").dropDuplicates([key])
    return named.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document holds, and leave out documents that have nothing else."""
    keyed, key = with_keys(docs)
    keyed = keyed.where(F.col(key).isNotNull())
    cut = remove_repeated_passages(keyed.select(F.col(key).alias("doc_id"), "text"))
    cut = cut.where("n_removed = 0 OR n_removed < n_words").select(F.col("doc_id").alias(key), "text")
    named = join_checked(cut, keyed.drop("text", "n_chars"), key).withColumn("n_chars", F.char_length("text").cast("long"))
    return named.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each one's result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{n}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
