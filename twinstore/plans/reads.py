"""Typed reads of the stores, as distributed DataFrames rather than driver-side lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinstore.operators.schema import bind_by_name
from twinstore.operators.slices import slice_predicates
from twinstore.plans.inputs import decode_documents, documents, ratings, snapshot
from twinstore.records import DAILY_PAYLOAD, DAILY_TEMPERATURE, RATING_TYPED


def read_in_slices(df: DataFrame, column: str, slices: int) -> DataFrame:
    """Read a source as parallel slices on a numeric column, bounds from its own min and max.

    The bounds come from one aggregate over the column; each slice is a
    filtered scan whose predicate reaches the source (row groups outside the
    slice are skipped by their statistics).
    """
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    parts: list[DataFrame] = [df.where(F.expr(p)) for p in slice_predicates(column, lo, hi, slices)]
    return reduce(DataFrame.unionAll, parts)


def typed_documents(docs: DataFrame) -> DataFrame:
    """Documents without _id bound to the record schema, dates as UTC calendar days."""
    return bind_by_name(decode_documents(docs), DAILY_PAYLOAD)


def typed_ratings(df: DataFrame) -> DataFrame:
    """Ratings with rated_at as the instant that many seconds after the epoch."""
    return bind_by_name(df.withColumn("rated_at", F.timestamp_seconds("rated_at")), RATING_TYPED)


def read_table_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily-temperature table bound by name to its declared record schema."""
    return bind_by_name(snapshot(spark, tables_dir, "daytemperature"), DAILY_TEMPERATURE)


def read_documents_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection without _id, bound to the record schema, dates decoded."""
    return typed_documents(documents(spark, tables_dir))


def read_ratings_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings table bound to its typed record."""
    return typed_ratings(ratings(spark, tables_dir))


def partitioned_table_scan(spark: SparkSession, tables_dir: str, slices: int = 8) -> DataFrame:
    """The whole table read as id-range slices in parallel; every row exactly once."""
    return read_in_slices(read_table_typed(spark, tables_dir), "id", slices)



# ---------------------------------------------------------------- reference SQL

TABLE_ROWS_SQL = """
SELECT id, station, date, morningTemperature, afternoonTemperature, eveningTemperature, nightTemperature
FROM daytemperature
"""

DOCUMENTS_AS_RECORDS_SQL = """
SELECT station, CAST(date AT TIME ZONE 'UTC' AS DATE) AS date,
       morningTemperature, afternoonTemperature, eveningTemperature, nightTemperature
FROM weather_archive
"""

RATINGS_WITH_INSTANTS_SQL = """
SELECT user_id, movie_id, rating, make_timestamp(rated_at * 1000000) AS rated_at FROM movie_ratings
"""
