"""Imports of exported text files into typed rows, with a quarantine for bad lines.

Parsing is one pass of column expressions.  The parsed lines are written
once, partitioned by status, so the valid rows and the quarantine come
from the same pass and every line ends up in exactly one of valid,
invalid (quarantined with line_no, file and text) or skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinstore.functions.lines import (
    parse_document_lines,
    parse_rating_lines,
    parse_table_csv_lines,
    unknown_fields,
)
from twinstore.plans.inputs import text_lines
from twinstore.plans.tutorial import parse_user_records
from twinstore.records import READINGS
from twinstore.session import work_dir
from twinstore.sources.text import read_numbered_lines

DOCUMENT_LINE_COLUMNS = ["line_no", "_id", "station", *READINGS, "date"]
TABLE_LINE_COLUMNS = ["line_no", "file", "id", "station", "date", *READINGS]
RATING_LINE_COLUMNS = ["line_no", "user_id", "movie_id", "rating", "rated_at"]


def land_parsed(parsed: DataFrame, out_path: str) -> None:
    """Write parsed lines partitioned by status; the quarantine keeps line_no, file and text."""
    (
        parsed.withColumn("value", F.when(F.col("status") == "invalid", F.col("value")))
        .write.mode("overwrite")
        .partitionBy("status")
        .parquet(out_path)
    )


def landed(spark: SparkSession, out_path: str, status: str, columns: list[str]) -> DataFrame:
    """Rows of one status from a landed import (partition pruning reads only that folder)."""
    df = spark.read.parquet(out_path).where(F.col("status") == status)
    return df.select(*columns)


def quarantine(spark: SparkSession, out_path: str) -> DataFrame:
    """Lines an import set aside: line_no, file and the line's text."""
    return landed(spark, out_path, "invalid", ["line_no", "file", "value"])


def _import(spark: SparkSession, parsed: DataFrame, name: str, columns: list[str], out_path: str | None) -> DataFrame:
    target = out_path or work_dir(spark, name)
    land_parsed(parsed, target)
    return landed(spark, target, "valid", columns)


def import_archive_json_lines(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Exported document lines parsed into typed documents; bad lines quarantined."""
    parsed = parse_document_lines(text_lines(spark, tables_dir, "archive_lines"))
    return _import(spark, parsed, "archive-import", DOCUMENT_LINE_COLUMNS, out_path)


def import_document_files(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """A folder of exported document files parsed into typed documents; bad lines quarantined.

    Lines are numbered within their file.
    """
    parsed = parse_document_lines(read_numbered_lines(spark, folder))
    return _import(spark, parsed, "folder-import", ["file", *DOCUMENT_LINE_COLUMNS], out_path)


def import_table_csv_export(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """CSV export lines of the table parsed into typed rows; bad lines quarantined."""
    parsed = parse_table_csv_lines(text_lines(spark, tables_dir, "temperature_csv_lines"))
    return _import(spark, parsed, "table-csv-import", TABLE_LINE_COLUMNS, out_path)


def import_rating_csv(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Semicolon-separated rating lines parsed into typed rows; bad lines quarantined."""
    parsed = parse_rating_lines(text_lines(spark, tables_dir, "rating_csv_lines"))
    return _import(spark, parsed, "rating-import", RATING_LINE_COLUMNS, out_path)


def archive_lines_unknown_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported document lines carrying top-level fields the document schema does not declare."""
    lines = text_lines(spark, tables_dir, "archive_lines")
    return (
        lines.select("line_no", "file", unknown_fields(F.col("value")).alias("unknown"))
        .where(F.size("unknown") > 0)
    )


def status_counts(parsed: DataFrame, source: str) -> DataFrame:
    """Per file of one import, how many lines were valid, set aside as invalid, or skipped."""
    return parsed.groupBy("file").agg(
        F.lit(source).alias("source"),
        F.count_if(F.col("status") == "valid").cast("long").alias("n_valid"),
        F.count_if(F.col("status") == "invalid").cast("long").alias("n_invalid"),
        F.count_if(F.col("status") == "skipped").cast("long").alias("n_skipped"),
    ).select("source", "file", "n_valid", "n_invalid", "n_skipped")


def import_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file, the lines each import would take, quarantine or skip."""
    parts = [
        status_counts(parse_document_lines(text_lines(spark, tables_dir, "archive_lines")), "archive_lines"),
        status_counts(parse_table_csv_lines(text_lines(spark, tables_dir, "temperature_csv_lines")), "temperature_csv_lines"),
        status_counts(parse_rating_lines(text_lines(spark, tables_dir, "rating_csv_lines")), "rating_csv_lines"),
        status_counts(parse_user_records(text_lines(spark, tables_dir, "user_lines")), "user_lines"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reference SQL

DECIMAL_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"

VALID_TABLE_CSV_ROWS_SQL = rf"""
WITH l AS (SELECT line_no, file, regexp_replace(value, '\r\z', '') AS line FROM temperature_csv_lines),
f AS (SELECT line_no, file, string_split(line, ',') AS p FROM l
      WHERE line <> '' AND line <> 'id,station,date,morningTemperature,afternoonTemperature,eveningTemperature,nightTemperature')
SELECT line_no, file, CAST(p[1] AS BIGINT) AS id, nullif(p[2], '') AS station,
       TRY_CAST(nullif(p[3], '') AS DATE) AS date,
       TRY_CAST(nullif(p[4], '') AS DOUBLE) AS morningTemperature,
       TRY_CAST(nullif(p[5], '') AS DOUBLE) AS afternoonTemperature,
       TRY_CAST(nullif(p[6], '') AS DOUBLE) AS eveningTemperature,
       TRY_CAST(nullif(p[7], '') AS DOUBLE) AS nightTemperature
FROM f
WHERE len(p) = 7
  AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
  AND (p[3] = '' OR (regexp_full_match(p[3], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(p[3] AS DATE) IS NOT NULL))
  AND (p[4] = '' OR regexp_full_match(p[4], '{DECIMAL_TEXT}'))
  AND (p[5] = '' OR regexp_full_match(p[5], '{DECIMAL_TEXT}'))
  AND (p[6] = '' OR regexp_full_match(p[6], '{DECIMAL_TEXT}'))
  AND (p[7] = '' OR regexp_full_match(p[7], '{DECIMAL_TEXT}'))
"""

# Valid rating lines: one CR removed, header and empty lines skipped, quotes around a field dropped.
VALID_RATING_LINES_SQL = r"""
WITH l AS (SELECT line_no, file, regexp_replace(value, '\r\z', '') AS line FROM rating_csv_lines),
f AS (SELECT line_no, string_split(line, ';') AS raw FROM l
      WHERE line <> '' AND line <> 'user_id;movie_id;rating;timestamp'),
u AS (SELECT line_no, list_transform(raw, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                                  THEN substr(x, 2, length(x) - 2) ELSE x END) AS p
      FROM f WHERE len(raw) = 4),
t AS (SELECT line_no,
             CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS user_id,
             CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS movie_id,
             CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS rating,
             CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS rated_at
      FROM u)
SELECT line_no, user_id, movie_id, rating, rated_at FROM t
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
"""

ARCHIVE_LINES_WITH_UNDECLARED_FIELDS_SQL = """
WITH o AS (SELECT line_no, file, trim(value) AS t FROM archive_lines),
k AS (SELECT line_no, file, json_keys(t) AS keys FROM o
      WHERE json_valid(t) AND starts_with(t, '{') AND ends_with(t, '}') AND json_type(t) = 'OBJECT'),
u AS (SELECT line_no, file,
             list_sort(list_distinct(list_filter(keys, lambda x: x NOT IN
               ('_id', 'station', 'morningTemperature', 'afternoonTemperature', 'eveningTemperature',
                'nightTemperature', 'date')))) AS unknown
      FROM k)
SELECT line_no, file, unknown FROM u WHERE len(unknown) > 0
"""

_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')"
_INSTANT_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})"


def _reading_ok(name: str) -> str:
    t = f"json_type(j, '$.{name}')"
    s = f"trim(json_extract_string(j, '$.{name}'))"
    return (
        f"({t} IS NULL OR {t} = 'NULL' OR {t} IN {_NUMBER_TYPES} "
        f"OR ({t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')))"
    )


def _reading_value(name: str) -> str:
    return f"TRY_CAST(trim(json_extract_string(j, '$.{name}')) AS DOUBLE) AS {name}"


# Typed documents of the valid archive lines (the body of a WITH clause named `valid_documents`).
ARCHIVE_DOCUMENTS_CTE = rf"""
o AS (SELECT line_no, trim(value) AS t FROM archive_lines),
obj AS (SELECT line_no, t::JSON AS j FROM o
        WHERE t <> '' AND json_valid(t) AND starts_with(t, '{{') AND ends_with(t, '}}') AND json_type(t) = 'OBJECT'),
f AS (SELECT line_no, j,
             json_type(j, '$._id') AS id_t,
             json_type(j, '$.station') AS st_t,
             json_type(j, '$.date') AS d_t,
             CASE WHEN json_type(j, '$.date') = 'VARCHAR' THEN json_extract_string(j, '$.date')
                  WHEN json_type(j, '$.date') = 'OBJECT' AND json_keys(json_extract(j, '$.date')) = ['$date']
                       AND json_type(j, '$.date."$date"') = 'VARCHAR' THEN json_extract_string(j, '$.date."$date"')
             END AS d_text
      FROM obj
      WHERE len(list_filter(json_keys(j), lambda k: k NOT IN ('_id', 'station', 'morningTemperature',
                 'afternoonTemperature', 'eveningTemperature', 'nightTemperature', 'date'))) = 0),
p AS (SELECT *,
             CASE WHEN regexp_full_match(d_text, '{_INSTANT_TEXT}') THEN TRY_CAST(d_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                  WHEN regexp_full_match(d_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(TRY_CAST(d_text AS DATE) AS TIMESTAMP)
             END AS d_val
      FROM f),
valid_documents AS (
  SELECT line_no,
         CASE WHEN id_t = 'VARCHAR' THEN json_extract_string(j, '$._id')
              WHEN id_t = 'OBJECT' THEN json_extract_string(j, '$._id."$oid"') END AS _id,
         json_extract_string(j, '$.station') AS station,
         {_reading_value("morningTemperature")}, {_reading_value("afternoonTemperature")},
         {_reading_value("eveningTemperature")}, {_reading_value("nightTemperature")},
         d_val AS date
  FROM p
  WHERE (id_t IS NULL OR id_t IN ('VARCHAR', 'NULL')
         OR (id_t = 'OBJECT' AND json_keys(json_extract(j, '$._id')) = ['$oid'] AND json_type(j, '$._id."$oid"') = 'VARCHAR'))
    AND (st_t IS NULL OR st_t IN ('VARCHAR', 'NULL'))
    AND {_reading_ok("morningTemperature")} AND {_reading_ok("afternoonTemperature")}
    AND {_reading_ok("eveningTemperature")} AND {_reading_ok("nightTemperature")}
    AND (d_t IS NULL OR d_t = 'NULL' OR d_val IS NOT NULL))
"""

VALID_ARCHIVE_DOCUMENTS_SQL = f"WITH {ARCHIVE_DOCUMENTS_CTE} SELECT * FROM valid_documents"
