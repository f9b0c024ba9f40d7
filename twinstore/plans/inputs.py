"""The archive's tables read from a folder of Parquet snapshots, bound to their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinstore.functions.dates import utc_date
from twinstore.operators.schema import bind_by_name
from twinstore.records import DAILY_TEMPERATURE, DOCUMENT, RATING


def snapshot(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, as stored."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relational daily-temperature table: id, station, date, four readings."""
    return bind_by_name(snapshot(spark, tables_dir, "daytemperature"), DAILY_TEMPERATURE)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document collection: _id, station, four readings, date as the stored instant."""
    return bind_by_name(snapshot(spark, tables_dir, "weather_archive"), DOCUMENT)


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings table: user_id, movie_id, rating, rated_at (epoch seconds)."""
    return bind_by_name(snapshot(spark, tables_dir, "movie_ratings"), RATING)


def text_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of text lines: line_no, file, value."""
    return snapshot(spark, tables_dir, name).select("line_no", "file", "value")


def decode_documents(docs: DataFrame, keep_id: bool = False) -> DataFrame:
    """Documents with the stored instant decoded to its UTC calendar date."""
    out = docs.withColumn("date", utc_date("date"))
    return out if keep_id else out.drop("_id")
