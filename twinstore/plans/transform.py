"""Declared types and column replacement on the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from twinstore.functions.dates import shift_date
from twinstore.operators.schema import FieldSpec, apply_schema
from twinstore.plans.inputs import table_rows
from twinstore.records import READINGS
from twinstore.session import work_dir

# The record as first declared for the copy: the day as required text.
TEXT_DATE_RECORD = [
    FieldSpec("station", T.StringType()),
    FieldSpec("date", T.StringType(), required=True),
    *[FieldSpec(r, T.DoubleType()) for r in READINGS],
]


def replace_columns(df: DataFrame, replacements: dict) -> DataFrame:
    """Replace columns by expressions in place, keeping every other column and the order."""
    unknown = [c for c in replacements if c not in df.columns]
    if unknown:
        raise ValueError(f"cannot replace missing column(s): {', '.join(unknown)}")
    return df.withColumns(replacements)


def replace_columns_query(spark: SparkSession, tables_dir: str, shift_days: int = 1) -> DataFrame:
    """The table with each date moved shift_days calendar days later."""
    t = table_rows(spark, tables_dir)
    return replace_columns(t, {"date": shift_date("date", shift_days)})


def apply_schema_query(
    spark: SparkSession, tables_dir: str, mode: str = "reject", rejects_path: str | None = None
) -> DataFrame:
    """The table under the text-date record; rows without a date go to a rejects folder."""
    t = table_rows(spark, tables_dir)
    accepted, rejected = apply_schema(t, TEXT_DATE_RECORD, mode=mode, keep=["id"])
    if mode == "reject":
        target = rejects_path or work_dir(spark, "apply-schema-rejects")
        rejected.write.mode("overwrite").parquet(target)
    return accepted



# ---------------------------------------------------------------- reference SQL

TABLE_WITH_TEXT_DATES_SQL = """
SELECT station, strftime(date, '%Y-%m-%d') AS date,
       morningTemperature, afternoonTemperature, eveningTemperature, nightTemperature
FROM daytemperature WHERE date IS NOT NULL
"""

TABLE_WITH_NEXT_DAY_SQL = """
SELECT id, station, date + 1 AS date,
       morningTemperature, afternoonTemperature, eveningTemperature, nightTemperature
FROM daytemperature
"""
