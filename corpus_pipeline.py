"""Prepare the documents table for training: filter, de-duplicate, decontaminate and mix it.

Each stage is a function of (spark, docs, sf_dir) and works on what the stage
before it kept.  sf_dir holds the tables labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinstore.llm import decontamination, line_dedup, mixing, near_dedup, quality_rules
from twinstore.llm.tables import saved


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.drop_low_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated lines out of the texts."""
    return line_dedup.drop_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every copy of a document its place in training, sources mixed to their target weights."""
    return mixing.training_order(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
