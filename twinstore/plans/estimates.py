"""Sizing and review jobs: estimated key counts, a review sample, gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinstore.operators.estimate import approx_distinct, approx_missing, bernoulli_sample, impute_single_missing
from twinstore.plans.inputs import decode_documents, documents, table_rows
from twinstore.records import KEY, READINGS


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct (station, date) keys in each store."""
    t = table_rows(spark, tables_dir).agg(approx_distinct(KEY).alias("e")).select(
        F.lit("table").alias("store"), F.round("e").cast("long").alias("n_keys_estimate")
    )
    d = decode_documents(documents(spark, tables_dir)).agg(approx_distinct(KEY).alias("e")).select(
        F.lit("documents").alias("store"), F.round("e").cast("long").alias("n_keys_estimate")
    )
    return t.unionByName(d)


def approx_missing_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated table keys the collection lacks, to size a sync before running it."""
    return approx_missing(table_rows(spark, tables_dir), decode_documents(documents(spark, tables_dir)), KEY)


def sample_rows_for_review(spark: SparkSession, tables_dir: str, fraction: float = 0.001, seed: int = 7) -> DataFrame:
    """A Bernoulli sample of table rows for a manual spot check."""
    return bernoulli_sample(table_rows(spark, tables_dir), fraction, seed)


def impute_missing_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row's single missing reading, fitted from its other three by the station's linear fit."""
    return impute_single_missing(table_rows(spark, tables_dir), "station", READINGS, "id")
