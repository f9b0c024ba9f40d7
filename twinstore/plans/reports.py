"""How far the table and the collection agree: keys, payloads, duplicates.

All comparisons are null-safe (null equals null) and text is compared
exactly.  Documents are compared by the UTC calendar date of their stored
instant.  Counting reports tag rows from both stores and aggregate them in
one shuffle with partial aggregation, so a hot key or station is combined
on the map side instead of landing whole on one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinstore.functions.dates import local_date, shift_date, utc_date
from twinstore.operators.diff import distinct_missing, left_join_null_safe, missing_by_key, multiset_excess, subtract_rows
from twinstore.plans.inputs import decode_documents, documents, table_rows
from twinstore.plans.reference_sql import (
    DECODED_DOCUMENTS,
    GROUPED_READINGS,
    READING_COLUMNS,
    SAME_KEY,
    SAME_PAYLOAD,
)
from twinstore.records import KEY, PAYLOAD, READINGS


ROWS_AT_ONCE = 1_000_000
"""So many different rows are held in the memory of one task."""


def _tagged_keys(table: DataFrame, docs: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, how many rows each store holds (one shuffle, partial aggregation)."""
    both = table.select(*keys, F.lit(1).alias("_t"), F.lit(0).alias("_d")).unionByName(
        docs.select(*keys, F.lit(0).alias("_t"), F.lit(1).alias("_d"))
    )
    return both.groupBy(*keys).agg(F.sum("_t").alias("n_table"), F.sum("_d").alias("n_documents"))


# ---------------------------------------------------------------- key level


def key_diff(table: DataFrame, docs: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Keys held by only one store, with the number of rows carrying each."""
    k = _tagged_keys(table, docs, keys)
    return k.where((F.col("n_table") == 0) | (F.col("n_documents") == 0)).select(
        F.when(F.col("n_documents") == 0, F.lit("table_only")).otherwise(F.lit("documents_only")).alias("side"),
        *keys,
        F.greatest("n_table", "n_documents").cast("long").alias("n_rows"),
    )


def station_summary(table: DataFrame, docs: DataFrame) -> DataFrame:
    """Per station: rows in each store and dates held by both, only the table, only the collection."""
    k = _tagged_keys(table, docs, KEY)
    t, d = F.col("n_table") > 0, F.col("n_documents") > 0
    return k.groupBy("station").agg(
        F.sum("n_table").cast("long").alias("table_rows"),
        F.sum("n_documents").cast("long").alias("document_rows"),
        F.count_if(t & d).cast("long").alias("keys_both"),
        F.count_if(t & ~d).cast("long").alias("keys_table_only"),
        F.count_if(~t & d).cast("long").alias("keys_documents_only"),
    )


def duplicate_keys(table: DataFrame, keys: list[str] = KEY, id_column: str = "id") -> DataFrame:
    """Keys held by two or more rows, with their number of distinct reading combinations."""
    versions = table.groupBy(*keys, *READINGS).agg(
        F.count(F.lit(1)).alias("n"), F.min(id_column).alias("lo"), F.max(id_column).alias("hi")
    )
    return (
        versions.groupBy(*keys)
        .agg(
            F.sum("n").cast("long").alias("n_rows"),
            F.count(F.lit(1)).cast("long").alias("n_versions"),
            F.min("lo").alias("min_id"),
            F.max("hi").alias("max_id"),
        )
        .where(F.col("n_rows") >= 2)
    )


def duplicate_documents(docs: DataFrame, id_column: str = "_id") -> DataFrame:
    """Groups of two or more documents equal in every field but the id, with their ids sorted."""
    fields = [c for c in docs.columns if c != id_column]
    return (
        docs.groupBy(*fields)
        .agg(F.count(F.lit(1)).alias("n_documents"), F.sort_array(F.collect_list(id_column)).alias("ids"))
        .where(F.col("n_documents") >= 2)
    )


def compare_readings(table: DataFrame, docs: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Per (table row, document) pair sharing a key, whether each reading is equal (null equals null)."""
    t, d = table.alias("t"), docs.alias("d")
    cond = reduce(lambda a, b: a & b, [F.col(f"t.{k}").eqNullSafe(F.col(f"d.{k}")) for k in keys])
    names = ["morning_equal", "afternoon_equal", "evening_equal", "night_equal"]
    flags = [F.col(f"t.{r}").eqNullSafe(F.col(f"d.{r}")) for r in READINGS]
    return t.join(d, cond, "inner").select(
        F.col("t.id").alias("id"),
        F.col("d._id").alias("_id"),
        *[f.alias(n) for f, n in zip(flags, names)],
        reduce(lambda a, b: a & b, flags).alias("all_equal"),
    )


def changed_rows(table: DataFrame, docs: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Table rows whose key the collection holds but whose readings match no document of that key."""
    counts = docs.groupBy(*[F.col(k).alias(f"_held{i}") for i, k in enumerate(keys)]).agg(F.count(F.lit(1)).alias("n_documents"))
    same = reduce(lambda a, b: a & b, [table[k].eqNullSafe(counts[f"_held{i}"]) for i, k in enumerate(keys)])
    with_key = table.join(counts, same).drop(*[f"_held{i}" for i in range(len(keys))])
    return missing_by_key(with_key, docs.select(*keys, *READINGS), [*keys, *READINGS])


def row_counts(df: DataFrame, store: str, keys: list[str] = KEY, payload: list[str] = PAYLOAD) -> DataFrame:
    """Rows, distinct payloads, distinct keys and null-date rows of one store, as one row.

    Most rows are groups of their own, so they are dealt over as many tasks as
    their number asks for before they are grouped.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_AT_ONCE + 1)
    spread = df.select(*payload, F.hash(*payload).alias("_spread")).repartition(tasks, "_spread")
    per_payload = spread.groupBy("_spread", *payload).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_payload.select(*keys, "n").repartition(tasks, *keys).groupBy(*keys).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v"))
    return per_key.agg(
        F.lit(store).alias("store"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("n_distinct_rows"),
        F.count(F.lit(1)).cast("long").alias("n_keys"),
        F.coalesce(F.sum(F.when(F.col("date").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_null_date"),
    )


def null_dates(table: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of either store whose date key is null."""
    t = table.where(F.col("date").isNull()).select(
        F.lit("table").alias("store"), F.col("id").cast("string").alias("row_id"), "station"
    )
    d = docs.where(F.col("date").isNull()).select(
        F.lit("documents").alias("store"), F.col("_id").alias("row_id"), "station"
    )
    return t.unionByName(d)


def repaired_dates(docs: DataFrame, writer_zone: str, shift_days: int) -> DataFrame:
    """Calendar dates of documents whose writer stored local midnight of a shifted day."""
    return docs.select(
        "_id",
        F.col("date").alias("stored"),
        shift_date(local_date("date", writer_zone), shift_days).alias("repaired_date"),
        utc_date("date").alias("utc_date"),
    )


# ---------------------------------------------------------------- runners


def key_diff_both_ways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys (station, date) only one store holds, with how many rows carry each."""
    return key_diff(table_rows(spark, tables_dir), decode_documents(documents(spark, tables_dir)))


def reconcile_station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, how far the two stores agree on (station, date) keys."""
    return station_summary(table_rows(spark, tables_dir), decode_documents(documents(spark, tables_dir)))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table keys held by several rows, and how many different readings they carry."""
    return duplicate_keys(table_rows(spark, tables_dir))


def duplicate_documents_ignoring_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents equal in every field except _id, grouped."""
    return duplicate_documents(documents(spark, tables_dir))


def null_safe_compare_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading, whether a table row and a document with the same key agree."""
    return compare_readings(table_rows(spark, tables_dir), decode_documents(documents(spark, tables_dir), keep_id=True))


def changed_rows_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table rows whose key the collection has, but with readings no document carries."""
    return changed_rows(table_rows(spark, tables_dir), decode_documents(documents(spark, tables_dir)))


def multiset_row_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payload, how many more times the table holds it than the collection."""
    t = table_rows(spark, tables_dir).select(*PAYLOAD)
    d = decode_documents(documents(spark, tables_dir)).select(*PAYLOAD)
    return multiset_excess(t, d, PAYLOAD)


def distinct_row_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct table payloads that no document carries."""
    t = table_rows(spark, tables_dir)
    d = decode_documents(documents(spark, tables_dir))
    return distinct_missing(t, d, PAYLOAD)


def subtract_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table rows (without id) equal to no document; unmatched duplicates all stay."""
    t = table_rows(spark, tables_dir).drop("id")
    d = decode_documents(documents(spark, tables_dir))
    return subtract_rows(t, d)


def store_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct payloads, distinct keys and null-date rows in each store."""
    t = row_counts(table_rows(spark, tables_dir).drop("id"), "table")
    d = row_counts(decode_documents(documents(spark, tables_dir)), "documents")
    return t.unionByName(d)


def null_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of either store with a null date."""
    return null_dates(table_rows(spark, tables_dir), documents(spark, tables_dir))


def left_join_null_safe_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table row with every document of the same station and date; unmatched rows kept."""
    t = table_rows(spark, tables_dir)
    d = decode_documents(documents(spark, tables_dir), keep_id=True).select("_id", *KEY)
    return left_join_null_safe(t, d, KEY).select(F.col("l.id").alias("id"), F.col("r._id").alias("_id"))


def repair_shifted_document_dates(
    spark: SparkSession, tables_dir: str, writer_zone: str = "Europe/Kyiv", shift_days: int = -1
) -> DataFrame:
    """Calendar dates of documents a client stored as local midnight of the next day."""
    return repaired_dates(documents(spark, tables_dir), writer_zone, shift_days)


def station_gaps(table: DataFrame, docs: DataFrame) -> DataFrame:
    """Runs of consecutive days, between a station's first and last reading, that neither store holds.

    Days are reduced to distinct (station, date) pairs first, so the ordered
    pass per station covers at most its calendar span, however many rows
    repeat a day.  Rows with a null station or date do not count.
    """
    days = (
        table.select("station", "date")
        .unionByName(docs.select("station", "date"))
        .where(F.col("station").isNotNull() & F.col("date").isNotNull())
        .distinct()
    )
    previous = F.lag("date").over(Window.partitionBy("station").orderBy("date"))
    stepped = days.withColumn("_prev", previous)
    return stepped.where(F.datediff("date", "_prev") > 1).select(
        "station",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "_prev") - 1).cast("long").alias("n_missing_days"),
    )


def station_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes in each station's daily series that neither store can fill, to find before a sync."""
    return station_gaps(table_rows(spark, tables_dir), decode_documents(documents(spark, tables_dir)))


# ---------------------------------------------------------------- reference SQL

KEYS_HELD_BY_ONE_STORE_SQL = f"""
WITH {DECODED_DOCUMENTS},
tagged AS (SELECT station, date, 1 AS t, 0 AS d FROM daytemperature
           UNION ALL SELECT station, date, 0, 1 FROM decoded),
per_key AS (SELECT station, date, sum(t) AS nt, sum(d) AS nd FROM tagged GROUP BY station, date)
SELECT CASE WHEN nd = 0 THEN 'table_only' ELSE 'documents_only' END AS side, station, date,
       CAST(greatest(nt, nd) AS BIGINT) AS n_rows
FROM per_key WHERE nt = 0 OR nd = 0
"""

STATION_KEY_AGREEMENT_SQL = f"""
WITH {DECODED_DOCUMENTS},
tagged AS (SELECT station, date, 1 AS t, 0 AS d FROM daytemperature
           UNION ALL SELECT station, date, 0, 1 FROM decoded),
per_key AS (SELECT station, date, sum(t) AS nt, sum(d) AS nd FROM tagged GROUP BY station, date)
SELECT station, CAST(sum(nt) AS BIGINT) AS table_rows, CAST(sum(nd) AS BIGINT) AS document_rows,
       CAST(count(*) FILTER (WHERE nt > 0 AND nd > 0) AS BIGINT) AS keys_both,
       CAST(count(*) FILTER (WHERE nt > 0 AND nd = 0) AS BIGINT) AS keys_table_only,
       CAST(count(*) FILTER (WHERE nt = 0 AND nd > 0) AS BIGINT) AS keys_documents_only
FROM per_key GROUP BY station
"""

REPEATED_TABLE_KEYS_SQL = f"""
WITH versions AS (
  SELECT station, date, {READING_COLUMNS}, count(*) AS n, min(id) AS lo, max(id) AS hi
  FROM daytemperature GROUP BY ALL)
SELECT station, date, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions,
       min(lo) AS min_id, max(hi) AS max_id
FROM versions GROUP BY station, date HAVING sum(n) >= 2
"""

DOCUMENTS_EQUAL_BUT_ID_SQL = f"""
SELECT station, {GROUPED_READINGS}, date AT TIME ZONE 'UTC' AS date,
       CAST(count(*) AS BIGINT) AS n_documents, list_sort(list(_id)) AS ids
FROM weather_archive
GROUP BY station, morningTemperature, afternoonTemperature, eveningTemperature, nightTemperature, date
HAVING count(*) >= 2
"""

READING_AGREEMENT_SQL = f"""
WITH {DECODED_DOCUMENTS}
SELECT a.id, b._id,
       a.morningTemperature IS NOT DISTINCT FROM b.morningTemperature AS morning_equal,
       a.afternoonTemperature IS NOT DISTINCT FROM b.afternoonTemperature AS afternoon_equal,
       a.eveningTemperature IS NOT DISTINCT FROM b.eveningTemperature AS evening_equal,
       a.nightTemperature IS NOT DISTINCT FROM b.nightTemperature AS night_equal,
       (a.morningTemperature IS NOT DISTINCT FROM b.morningTemperature
        AND a.afternoonTemperature IS NOT DISTINCT FROM b.afternoonTemperature
        AND a.eveningTemperature IS NOT DISTINCT FROM b.eveningTemperature
        AND a.nightTemperature IS NOT DISTINCT FROM b.nightTemperature) AS all_equal
FROM daytemperature a JOIN decoded b ON {SAME_KEY}
"""

ROWS_CHANGED_UNDER_KEY_SQL = f"""
WITH {DECODED_DOCUMENTS},
doc_keys AS (SELECT station, date, count(*) AS n_documents FROM decoded GROUP BY station, date)
SELECT a.id, a.station, a.date, a.morningTemperature, a.afternoonTemperature, a.eveningTemperature,
       a.nightTemperature, CAST(k.n_documents AS BIGINT) AS n_documents
FROM daytemperature a JOIN doc_keys k
  ON a.station IS NOT DISTINCT FROM k.station AND a.date IS NOT DISTINCT FROM k.date
WHERE NOT EXISTS (SELECT 1 FROM decoded b WHERE {SAME_PAYLOAD})
"""

PAYLOAD_EXCESS_IN_TABLE_SQL = f"""
WITH {DECODED_DOCUMENTS},
l AS (SELECT station, date, {READING_COLUMNS}, count(*) AS nl FROM daytemperature GROUP BY ALL),
r AS (SELECT station, date, {READING_COLUMNS}, count(*) AS nr FROM decoded GROUP BY ALL)
SELECT a.station, a.date, a.morningTemperature + 0.0 AS morningTemperature,
       a.afternoonTemperature + 0.0 AS afternoonTemperature, a.eveningTemperature + 0.0 AS eveningTemperature,
       a.nightTemperature + 0.0 AS nightTemperature, CAST(a.nl - coalesce(b.nr, 0) AS BIGINT) AS n_extra
FROM l a LEFT JOIN r b ON {SAME_PAYLOAD}
WHERE a.nl - coalesce(b.nr, 0) > 0
"""

TABLE_PAYLOADS_NO_DOCUMENT_CARRIES_SQL = f"""
WITH {DECODED_DOCUMENTS},
t AS (SELECT DISTINCT station, date, {READING_COLUMNS} FROM daytemperature)
SELECT station, date, {GROUPED_READINGS} FROM t a
WHERE NOT EXISTS (SELECT 1 FROM decoded b WHERE {SAME_PAYLOAD})
"""

TABLE_ROWS_EQUAL_TO_NO_DOCUMENT_SQL = f"""
WITH {DECODED_DOCUMENTS}
SELECT a.station, a.date, a.morningTemperature, a.afternoonTemperature, a.eveningTemperature, a.nightTemperature
FROM daytemperature a
WHERE NOT EXISTS (SELECT 1 FROM decoded b WHERE {SAME_PAYLOAD})
"""

ROWS_PAYLOADS_AND_KEYS_PER_STORE_SQL = f"""
WITH {DECODED_DOCUMENTS}
SELECT 'table' AS store, CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT station, date, {READING_COLUMNS} FROM daytemperature)) AS BIGINT)
         AS n_distinct_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT station, date FROM daytemperature)) AS BIGINT) AS n_keys,
       CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS n_null_date
FROM daytemperature
UNION ALL
SELECT 'documents', CAST(count(*) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT station, date, {READING_COLUMNS} FROM decoded)) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT station, date FROM decoded)) AS BIGINT),
       CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT)
FROM decoded
"""

ROWS_WITH_NULL_DATE_SQL = """
SELECT 'table' AS store, CAST(id AS VARCHAR) AS row_id, station FROM daytemperature WHERE date IS NULL
UNION ALL
SELECT 'documents', _id, station FROM weather_archive WHERE date IS NULL
"""

TABLE_ROWS_WITH_MATCHING_DOCUMENTS_SQL = f"""
WITH {DECODED_DOCUMENTS}
SELECT a.id, b._id FROM daytemperature a LEFT JOIN decoded b ON {SAME_KEY}
"""

KYIV_WRITER_DATES_SQL = """
SELECT _id, date AT TIME ZONE 'UTC' AS stored,
       CAST(date AT TIME ZONE 'Europe/Kyiv' AS DATE) - 1 AS repaired_date,
       CAST(date AT TIME ZONE 'UTC' AS DATE) AS utc_date
FROM weather_archive
"""

DAYS_NEITHER_STORE_HOLDS_SQL = """
WITH days AS (
  SELECT DISTINCT station, date FROM (
    SELECT station, date FROM daytemperature
    UNION ALL SELECT station, CAST(date AT TIME ZONE 'UTC' AS DATE) FROM weather_archive)
  WHERE station IS NOT NULL AND date IS NOT NULL),
stepped AS (SELECT station, date, lag(date) OVER (PARTITION BY station ORDER BY date) AS prev FROM days)
SELECT station, CAST(prev + 1 AS DATE) AS gap_start, CAST(date - 1 AS DATE) AS gap_end,
       CAST(date - prev - 1 AS BIGINT) AS n_missing_days
FROM stepped WHERE date - prev > 1
"""
