"""Copy jobs between the relational table and the document collection.

Table to collection: de-duplicate, drop the table's id, optionally shift
each date, store the day as its UTC midnight instant and replace the
collection.  Collection to table: drop `_id`, decode the instant to its UTC
calendar date, de-duplicate and append; the table generates new ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from twinstore.functions.dates import date_to_utc_instant, local_date, shift_date
from twinstore.operators.diff import require_comparable
from twinstore.plans.inputs import ratings, table_rows
from twinstore.records import DAILY_TEMPERATURE, DOCUMENT, PAYLOAD, RATING
from twinstore.sources.stores import WriteReport, scratch_collection, scratch_table


def to_documents(rows: DataFrame, shift_days: int = 0, date_column: str = "date") -> DataFrame:
    """Rows as documents: the day shifted, then stored as its UTC midnight instant."""
    if date_column not in rows.columns:
        return rows
    return rows.withColumn(date_column, date_to_utc_instant(shift_date(date_column, shift_days)))


def from_documents(
    docs: DataFrame, id_column: str = "_id", date_column: str = "date", writer_zone: str = "UTC", shift_days: int = 0
) -> DataFrame:
    """Documents as rows: without `_id`, the instant decoded to its calendar date.

    writer_zone is the zone whose midnight the documents' writer stored, and
    shift_days corrects a day it added or took off.
    """
    out = docs.drop(id_column)
    if date_column not in out.columns:
        return out
    return out.withColumn(date_column, shift_date(local_date(date_column, writer_zone), shift_days))


def copy_table_to_collection(
    rows: DataFrame,
    collection,
    shift_days: int = 1,
    dedup: str = "rows",
    id_column: str = "id",
    primary_key: bool = True,
) -> WriteReport:
    """Replace a collection with the table's rows.

    dedup="rows" removes rows equal in every column, id included; when the
    id is the table's primary key the rows are distinct already and no
    shuffle is spent on it.  dedup="payload" drops the id first, so rows
    differing only in id become one document.
    """
    if dedup == "rows":
        if not (primary_key and id_column in rows.columns):
            require_comparable(rows, rows.columns)
        out = rows if (primary_key and id_column in rows.columns) else rows.distinct()
        out = out.drop(id_column)
    elif dedup == "payload":
        out = rows.drop(id_column)
        require_comparable(out, out.columns)
        out = out.distinct()
    else:
        raise ValueError("dedup must be 'rows' or 'payload'")
    return collection.overwrite(to_documents(out, shift_days))


def copy_collection_to_table(docs: DataFrame, table, writer_zone: str = "UTC", shift_days: int = 0) -> WriteReport:
    """Append the collection's distinct documents, without `_id`, to the table."""
    rows = from_documents(docs, writer_zone=writer_zone, shift_days=shift_days)
    require_comparable(rows, rows.columns)
    return table.append(rows.distinct())


def copy_distinct(rows: DataFrame, collection) -> WriteReport:
    """Replace a collection with the distinct rows of any table."""
    require_comparable(rows, rows.columns)
    return collection.overwrite(rows.distinct())


# ---------------------------------------------------------------- runners

RATING_DOCUMENT = T.StructType([T.StructField("_id", T.StringType()), *RATING.fields])


def copy_table_to_documents(spark: SparkSession, tables_dir: str, shift_days: int = 1) -> DataFrame:
    """The table copied into a fresh collection, dates one day later; the collection read back."""
    target = scratch_collection(spark, "weather-archive")
    copy_table_to_collection(table_rows(spark, tables_dir), target, shift_days=shift_days)
    return from_documents(target.read(spark)).select(*PAYLOAD)


def copy_table_to_documents_dedup_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table's distinct payloads copied into a fresh collection; the collection read back."""
    target = scratch_collection(spark, "weather-archive")
    copy_table_to_collection(table_rows(spark, tables_dir), target, shift_days=0, dedup="payload")
    return from_documents(target.read(spark)).select(*PAYLOAD)


def copy_ratings_to_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings' distinct rows copied into a fresh collection; the collection read back."""
    target = scratch_collection(spark, "ratings", RATING_DOCUMENT)
    copy_distinct(ratings(spark, tables_dir), target)
    return target.read(spark).select(*RATING.fieldNames())


def roundtrip_table_through_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table to an empty collection and back to an empty table; every distinct payload once."""
    collection = scratch_collection(spark, "roundtrip-documents", DOCUMENT)
    table = scratch_table(spark, "roundtrip-table", DAILY_TEMPERATURE)
    copy_table_to_collection(table_rows(spark, tables_dir), collection, shift_days=0)
    copy_collection_to_table(collection.read(spark), table)
    return table.read(spark).select(*PAYLOAD)



# ---------------------------------------------------------------- reference SQL

TABLE_ROWS_ONE_DAY_LATER_SQL = """
SELECT station, date + 1 AS date, morningTemperature, afternoonTemperature, eveningTemperature, nightTemperature
FROM (SELECT DISTINCT * FROM daytemperature)
"""

DISTINCT_TABLE_PAYLOADS_SQL = """
SELECT station, date, morningTemperature + 0.0 AS morningTemperature,
       afternoonTemperature + 0.0 AS afternoonTemperature, eveningTemperature + 0.0 AS eveningTemperature,
       nightTemperature + 0.0 AS nightTemperature
FROM (SELECT DISTINCT station, date, morningTemperature, afternoonTemperature, eveningTemperature, nightTemperature
      FROM daytemperature)
"""

DISTINCT_RATING_ROWS_SQL = "SELECT DISTINCT user_id, movie_id, rating, rated_at FROM movie_ratings"
