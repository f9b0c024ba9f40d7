"""Readings prepared for analysis: one merged daily series, documents per month, monthly anomalies."""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinstore.functions.codecs import WHITE_SPACE
from twinstore.plans.inputs import decode_documents, documents, table_rows
from twinstore.records import DAILY_PAYLOAD, KEY, PAYLOAD, READINGS
from twinstore.session import work_dir
from twinstore.sources.stores import scratch_collection

MISSING = -999.9
"""Reading that stands for a missing value."""

# One document per station and month, holding its days as a list.
MONTH_DOCUMENT = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("days", T.ArrayType(T.StructType([f for f in DAILY_PAYLOAD.fields if f.name != "station"]))),
    ]
)


def current_rows(rows: DataFrame) -> DataFrame:
    """Of each station and day the row with the largest id; rows without a station or date are left out."""
    known = rows.where("station is not null and date is not null")
    return known.groupBy(*KEY).agg(*[F.max_by(r, "id").alias(r) for r in READINGS])


def merge_stores(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per station and day found in either store.

    Station codes are trimmed and upper-cased.  Each reading comes from the
    table row with the largest id that has it, else from the document with the
    largest `_id` that has it; from_documents counts the latter.
    """
    table = rows.select(F.lit(True).alias("in_table"), "id", F.lit(None).cast("string").alias("_id"), *PAYLOAD)
    others = decode_documents(docs, keep_id=True)
    others = others.select(F.lit(False).alias("in_table"), F.lit(None).cast("long").alias("id"), "_id", *PAYLOAD)
    both = table.unionByName(others).withColumn("station", F.upper(F.btrim("station", F.lit(WHITE_SPACE))))
    best = [
        F.max(F.when(F.col(r) != MISSING, F.struct("in_table", "id", "_id", F.col(r).alias("value")))).alias(r)
        for r in READINGS
    ]
    merged = both.where("station <> '' and date is not null").groupBy(*KEY).agg(*best)
    borrowed = [F.coalesce((~F.col(f"{r}.in_table")).cast("int"), F.lit(0)) for r in READINGS]
    return merged.select(*KEY, *[F.col(f"{r}.value").alias(r) for r in READINGS], reduce(add, borrowed).alias("from_documents"))


def month_documents(rows: DataFrame) -> DataFrame:
    """One document per station and month; days lists its days in ascending order."""
    days = F.sort_array(F.collect_list(F.struct("date", *READINGS)))
    return current_rows(rows).groupBy("station", F.trunc("date", "month").alias("month")).agg(days.alias("days"))


def store_month_documents(rows: DataFrame, collection, quarantine_path: str) -> None:
    """Replace a collection with month documents; rows without a station or date go to quarantine_path, a new folder."""
    rows.where("station is null or date is null").write.parquet(quarantine_path)
    collection.overwrite(month_documents(rows))


def monthly_anomalies(rows: DataFrame, first_year: int = 1991, last_year: int = 2020) -> DataFrame:
    """Mean temperature per station and month, and how far it lies from the station's normal.

    Only days with all four readings count.  The normal is the mean of the same
    calendar month over the years first_year to last_year.
    """
    whole = reduce(and_, [F.col(r) != MISSING for r in READINGS])
    day_mean = reduce(add, [F.col(r) for r in READINGS]) / len(READINGS)
    months = (
        current_rows(rows)
        .where(whole)
        .groupBy("station", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.count("*").alias("n_days"), F.avg(day_mean).alias("mean_temperature"))
    )
    in_years = F.when(F.col("year").between(first_year, last_year), F.col("mean_temperature"))
    normal = F.avg(in_years).over(Window.partitionBy("station", "month"))
    return months.withColumn("normal", normal).withColumn("anomaly", F.col("mean_temperature") - F.col("normal"))


# ---------------------------------------------------------------- runners


def merge_stores_into_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stores merged into one row per station and day."""
    return merge_stores(table_rows(spark, tables_dir), documents(spark, tables_dir))


def bucket_readings_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table written as a collection of monthly documents; the collection read back."""
    target = scratch_collection(spark, "monthly-readings", MONTH_DOCUMENT)
    store_month_documents(table_rows(spark, tables_dir), target, work_dir(spark, "rows-without-key"))
    return target.read(spark).drop("_id")


def monthly_temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means of the table against the normals of 1991 to 2020."""
    return monthly_anomalies(table_rows(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

CURRENT_TABLE_ROWS_SQL = """
SELECT station, date, r.* FROM (
  SELECT station, date, arg_max(struct_pack(m := morningTemperature, a := afternoonTemperature,
                                            e := eveningTemperature, n := nightTemperature), id) AS r
  FROM daytemperature WHERE station IS NOT NULL AND date IS NOT NULL GROUP BY station, date)
"""

_CHOICES = ", ".join(
    f"arg_max({r}, id) FILTER (in_table AND {r} <> -999.9) AS t{i}, "
    f"arg_max({r}, _id) FILTER (NOT in_table AND {r} <> -999.9) AS d{i}"
    for i, r in enumerate(READINGS)
)
_READINGS = ", ".join(READINGS)

ONE_ROW_PER_STATION_AND_DAY_SQL = f"""
WITH both_stores AS (
  SELECT true AS in_table, id, NULL AS _id, station, date, {_READINGS} FROM daytemperature
  UNION ALL
  SELECT false, NULL, _id, station, CAST(date AT TIME ZONE 'UTC' AS DATE), {_READINGS} FROM weather_archive),
cleaned AS (SELECT * REPLACE (upper(trim(station, E' \\t\\n\\x0b\\f\\r')) AS station) FROM both_stores),
chosen AS (SELECT station, date, {_CHOICES} FROM cleaned WHERE station <> '' AND date IS NOT NULL GROUP BY station, date)
SELECT station, date, {", ".join(f"coalesce(t{i}, d{i})" for i in range(4))},
       {" + ".join(f"CAST(t{i} IS NULL AND d{i} IS NOT NULL AS INTEGER)" for i in range(4))} AS from_documents
FROM chosen
"""

MONTHS_AGAINST_NORMALS_SQL = f"""
WITH days AS (SELECT station, date, (m + a + e + n) / 4 AS t FROM ({CURRENT_TABLE_ROWS_SQL})
              WHERE m <> -999.9 AND a <> -999.9 AND e <> -999.9 AND n <> -999.9),
months AS (SELECT station, year(date) AS year, month(date) AS month, count(*) AS n_days, avg(t) AS mean_temperature
           FROM days GROUP BY ALL),
normals AS (SELECT station, month, avg(mean_temperature) AS normal FROM months
            WHERE year BETWEEN 1991 AND 2020 GROUP BY ALL)
SELECT m.station, m.year, m.month, n_days, mean_temperature, normal, mean_temperature - normal AS anomaly
FROM months m LEFT JOIN normals n ON m.station = n.station AND m.month = n.month
"""
