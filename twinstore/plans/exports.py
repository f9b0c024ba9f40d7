"""Exports to folders of CSV or JSON Lines files, written by the executors.

Every export replaces its folder, so rows of an earlier, longer export never
remain.  Each query returns the folder read back with the source's schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from twinstore.functions.codecs import delimited_lines, with_header_per_partition
from twinstore.plans.inputs import documents, ratings, table_rows
from twinstore.records import DAILY_TEMPERATURE, DOCUMENT, RATING
from twinstore.session import work_dir

# Instants in exports: UTC text with microseconds, so no stored precision is lost.
EXPORT_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Options that read delimited text back intact: no trimming of padding,
# quotes doubled inside quoted fields, ISO dates.  The parser puts nullValue in
# place of an empty field; a character that no text holds keeps it apart from "".
CSV_READ = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "\u0000",
    "emptyValue": "",
}


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Replace a folder with delimited text files, each starting with a header.

    Lines are rendered by column expressions so that text is quoted exactly
    when it holds the separator, a quote, a line break or edge white space;
    null is an empty field and an empty string is "".
    """
    header = sep.join(df.columns)
    with_header_per_partition(delimited_lines(df, sep), header).write.mode("overwrite").text(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", multi_line: bool = True) -> DataFrame:
    """Read a delimited export back with a declared schema.

    An empty field is null and a quoted empty field ("") an empty string.
    multi_line allows quoted line breaks inside values; it reads each file
    whole, so parallelism comes from the number of files.
    """
    options = {**CSV_READ, "sep": sep, "multiLine": str(multi_line).lower(), "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**options).csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Replace a folder with JSON Lines files; dates as yyyy-MM-dd, instants as UTC text."""
    (
        df.write.mode("overwrite")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", EXPORT_INSTANT_FORMAT)
        .option("timeZone", "UTC")
        .option("ignoreNullFields", "true")
        .json(path)
    )


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines back with a declared schema; an absent field is null."""
    return (
        spark.read.schema(schema)
        .option("timeZone", "UTC")
        .option("timestampFormat", EXPORT_INSTANT_FORMAT)
        .option("mode", "FAILFAST")
        .json(path)
    )


def export_table_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The table, id kept, exported as CSV with headers and read back."""
    target = path or work_dir(spark, "daytemperature-csv")
    write_csv(table_rows(spark, tables_dir), target)
    return read_csv(spark, target, DAILY_TEMPERATURE)


def export_table_json(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The table exported as JSON Lines and read back."""
    target = path or work_dir(spark, "daytemperature-json")
    write_json_lines(table_rows(spark, tables_dir), target)
    return read_json_lines(spark, target, DAILY_TEMPERATURE)


def export_documents_json(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The collection, _id included, exported as JSON Lines and read back."""
    target = path or work_dir(spark, "weather-archive-json")
    write_json_lines(documents(spark, tables_dir), target)
    return read_json_lines(spark, target, DOCUMENT)


# Column names of the tutorial's rating files.
RATING_FILE = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("timestamp", T.LongType()),
    ]
)


def export_ratings_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Ratings exported as ';'-separated files with the tutorial's header, and read back."""
    target = path or work_dir(spark, "ratings-csv")
    write_csv(ratings(spark, tables_dir).withColumnRenamed("rated_at", "timestamp"), target, sep=";")
    back = read_csv(spark, target, RATING_FILE, sep=";", multi_line=False)
    return back.withColumnRenamed("timestamp", "rated_at").select(*RATING.fieldNames())



# ---------------------------------------------------------------- reference SQL

TABLE_ROWS_SQL = """
SELECT id, station, date, morningTemperature, afternoonTemperature, eveningTemperature, nightTemperature
FROM daytemperature
"""

DOCUMENTS_AS_STORED_SQL = """
SELECT _id, station, morningTemperature, afternoonTemperature, eveningTemperature, nightTemperature,
       date AT TIME ZONE 'UTC' AS date
FROM weather_archive
"""

RATING_ROWS_SQL = "SELECT user_id, movie_id, rating, rated_at FROM movie_ratings"
