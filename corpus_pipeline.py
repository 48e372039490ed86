"""Turns raw documents into packed training sequences, stage by stage.

Every stage takes the documents that the one before kept and is stored as Parquet, so a failed run can be
looked into and lost executors cost one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormgauge.llm import line_repeats, near_copies, packing, quality, toxicity
from stormgauge.llm.tables import read, small_batches, stored


def good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    small_batches(spark)
    return quality.good_documents(docs)


def civil(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that aren't toxic, by a classifier trained on those that ``labels`` covers."""
    small_batches(spark)
    return toxicity.civil_documents(docs, read(spark, base_dir, "labels"))


def fresh(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages that stand in an earlier one. What is left of a document must be as
    long as the quality rules ask; else scraps of near copies would live on."""
    small_batches(spark)
    return line_repeats.fresh_documents(docs, quality.MIN_WORDS)


def distinct(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    small_batches(spark)
    return near_copies.one_of_each(docs)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids in sequences of fixed length."""
    small_batches(spark)
    return packing.packed_sequences(docs)


STAGES = [
    ("quality rules", good),
    ("toxicity", civil),
    ("line dedup", fresh),
    ("near copies", distinct),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents in ``base_dir``; returns the packed sequences."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
