"""Row conversions on the archive: JSON and delimited text, days and instants, key differences.

These are the building blocks the copy, sync and export jobs are made of,
exposed as queries so each can be checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinstore.functions.codecs import json_to_rows, rows_to_delimited, rows_to_json
from twinstore.functions.dates import date_to_utc_instant, utc_date
from twinstore.operators.diff import missing_by_key
from twinstore.plans.copy import from_documents
from twinstore.plans.inputs import documents, table_rows
from twinstore.records import DAILY_TEMPERATURE, KEY, PAYLOAD


def table_as_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table row as one JSON object: ISO dates, null fields left out."""
    t = table_rows(spark, tables_dir)
    return t.select("id", rows_to_json(t).alias("json"))


def table_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table rendered as JSON objects and parsed back into typed rows (an exact round trip)."""
    return json_to_rows(table_as_json(spark, tables_dir), "json", DAILY_TEMPERATURE)


def table_as_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table row as one comma-separated line, every value under its own column."""
    t = table_rows(spark, tables_dir)
    return t.select("id", rows_to_delimited(t).alias("line"))


def day_instant_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table day, the instant a document store keeps for it, and the day read back."""
    t = table_rows(spark, tables_dir)
    instant = date_to_utc_instant("date")
    return t.select("id", "date", instant.alias("instant"), utc_date(instant).alias("back"))


def table_rows_missing_from_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table rows (all copies) whose (station, date) no document holds: what a sync would write."""
    docs = from_documents(documents(spark, tables_dir))
    return missing_by_key(table_rows(spark, tables_dir), docs, KEY)


def distinct_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct document payloads without _id, dates decoded: what a copy to the table appends."""
    return from_documents(documents(spark, tables_dir)).select(*PAYLOAD).distinct()


# ---------------------------------------------------------------- reference SQL

TABLE_ROWS_SQL = """
SELECT id, station, date, morningTemperature, afternoonTemperature, eveningTemperature, nightTemperature
FROM daytemperature
"""

DAYS_AND_THEIR_INSTANTS_SQL = """
SELECT id, date, CAST(date AS TIMESTAMP) AS instant, date AS back FROM daytemperature
"""

TABLE_ROWS_WITHOUT_DOCUMENT_KEY_SQL = """
SELECT * FROM daytemperature a
WHERE NOT EXISTS (SELECT 1 FROM weather_archive b
                  WHERE a.station IS NOT DISTINCT FROM b.station
                    AND a.date IS NOT DISTINCT FROM CAST(b.date AT TIME ZONE 'UTC' AS DATE))
"""

DISTINCT_DOCUMENT_PAYLOADS_SQL = """
SELECT station, date, morningTemperature + 0.0 AS morningTemperature,
       afternoonTemperature + 0.0 AS afternoonTemperature, eveningTemperature + 0.0 AS eveningTemperature,
       nightTemperature + 0.0 AS nightTemperature
FROM (SELECT DISTINCT station, CAST(date AT TIME ZONE 'UTC' AS DATE) AS date, morningTemperature,
             afternoonTemperature, eveningTemperature, nightTemperature FROM weather_archive)
"""

