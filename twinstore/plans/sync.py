"""Insert-only sync: write the source rows whose key the target lacks.

Keys compare null-safely (null equals null) with exact text; values are
never compared.  The difference is staged with a reliable checkpoint before
the write starts, so the target is read completely before it changes and a
recomputed stage cannot see rows the sync itself wrote.  A rerun finds
every written key present and writes nothing; a rerun after an interrupted
append writes exactly the keys that are still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinstore.functions.dates import shift_date
from twinstore.operators.diff import missing_by_key
from twinstore.plans.copy import from_documents, to_documents
from twinstore.plans.inputs import documents, table_rows
from twinstore.records import KEY
from twinstore.sources import pending
from twinstore.sources.stores import WriteReport


def missing_rows_for_collection(
    rows: DataFrame, collection_docs: DataFrame, keys: list[str] = KEY, shift_days: int = 0, id_column: str = "id"
) -> DataFrame:
    """Table rows (every copy) whose key, after the date shift, no document holds."""
    source = rows.withColumn("date", shift_date("date", shift_days)) if shift_days else rows
    target = from_documents(collection_docs).select(*keys)
    return missing_by_key(source, target, keys).drop(id_column)


def missing_documents_for_table(
    docs: DataFrame, table_rows: DataFrame, keys: list[str] = KEY, writer_zone: str = "UTC", shift_days: int = 0
) -> DataFrame:
    """Distinct document payloads whose key no table row holds."""
    rows = from_documents(docs, writer_zone=writer_zone, shift_days=shift_days)
    return missing_by_key(rows, table_rows, keys).distinct()


def sync_table_to_collection(
    rows: DataFrame, collection, keys: list[str] = KEY, shift_days: int = 0
) -> WriteReport:
    """Append to a collection the table rows whose key it lacks, keeping every document.

    What an interrupted sync left out is inserted first: a key of which only
    some rows were written counts as present afterwards.
    """
    spark = rows.sparkSession
    resumed = pending.finish(spark, collection)
    missing = missing_rows_for_collection(rows, collection.read(spark), keys, shift_days)
    report = pending.insert(collection, to_documents(missing))
    return WriteReport(resumed + report.rows, report.target)


def sync_collection_to_table(
    docs: DataFrame, table, keys: list[str] = KEY, writer_zone: str = "UTC", shift_days: int = 0
) -> WriteReport:
    """Append to a table the distinct documents whose key it lacks.

    writer_zone and shift_days tell how the documents' writer stored a day.
    """
    spark = docs.sparkSession
    staged = missing_documents_for_table(docs, table.read(spark), keys, writer_zone, shift_days).checkpoint(eager=True)
    return table.append(staged, keys=keys)


def sync_rows(source: DataFrame, target, keys: list[str]) -> WriteReport:
    """Append to a store the source rows (all copies) whose composite key it lacks.

    An interrupted insert into a collection is finished first, as in sync_table_to_collection.
    """
    spark = source.sparkSession
    if hasattr(target, "pending_folder"):
        resumed = pending.finish(spark, target)
        missing = missing_by_key(source, target.read(spark).select(*keys), keys)
        report = pending.insert(target, missing)
        return WriteReport(resumed + report.rows, report.target)
    staged = missing_by_key(source, target.read(spark).select(*keys), keys).checkpoint(eager=True)
    return target.append(staged, keys=keys)


def insert_missing_ids(source: DataFrame, collection, id_column: str = "_id", order_column: str = "line_no") -> WriteReport:
    """Insert documents whose `_id` the collection lacks; of several with one `_id`, the latest.

    Existing documents are never changed and `_id` stays unique, so a
    rerun inserts nothing.  Documents without an `_id` are left out.
    """
    spark = source.sparkSession
    fields = [c for c in source.columns if c not in (id_column, order_column)]
    latest = (
        source.where(F.col(id_column).isNotNull())
        .groupBy(id_column)
        .agg(F.max_by(F.struct(*fields), F.col(order_column)).alias("d"))
        .select(id_column, "d.*")
    )
    present = collection.read(spark).select(id_column)
    staged = latest.join(present, id_column, "left_anti").checkpoint(eager=True)
    return collection.insert_with_ids(staged)


def restore_from_export(parsed: DataFrame, collection, quarantine_path: str) -> WriteReport:
    """Insert the documents of parsed export lines that a collection has lost.

    Invalid lines, and valid ones without an `_id`, which cannot be matched, are written to
    quarantine_path, a new folder, with line_no, file, text and reason.
    """
    valid, unnamed = F.col("status") == "valid", F.col(collection.id_column).isNull()
    reason = F.when(F.col("status") == "invalid", "invalid").when(valid & unnamed, "no id").alias("reason")
    parsed.select("line_no", "file", "value", reason).where("reason is not null").write.parquet(quarantine_path)
    return insert_missing_ids(parsed.where(valid & ~unnamed).select("line_no", *collection.columns), collection)


def sync_preview(table: DataFrame, docs: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Rows and distinct keys each sync direction would write, computed without writing.

    One row per direction: 'table_to_documents' counts every table row whose
    key the collection lacks; 'documents_to_table' counts the distinct
    document payloads whose key the table lacks.
    """
    to_docs = missing_rows_for_collection(table, docs, keys)
    to_table = missing_documents_for_table(docs, table, keys)

    def summary(rows: DataFrame, direction: str) -> DataFrame:
        per_key = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        return per_key.agg(
            F.lit(direction).alias("direction"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_to_write"),
            F.count(F.lit(1)).cast("long").alias("keys_to_write"),
        )

    return summary(to_docs, "table_to_documents").unionByName(summary(to_table, "documents_to_table"))


def sync_plan_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a sync in each direction would write between the table and the collection."""
    return sync_preview(table_rows(spark, tables_dir), documents(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

ROWS_EACH_SYNC_WOULD_WRITE_SQL = """
WITH decoded AS (SELECT station, CAST(date AT TIME ZONE 'UTC' AS DATE) AS date, morningTemperature,
                        afternoonTemperature, eveningTemperature, nightTemperature FROM weather_archive),
to_docs AS (SELECT * FROM daytemperature a WHERE NOT EXISTS (
              SELECT 1 FROM decoded b WHERE a.station IS NOT DISTINCT FROM b.station AND a.date IS NOT DISTINCT FROM b.date)),
to_table AS (SELECT DISTINCT * FROM decoded a WHERE NOT EXISTS (
              SELECT 1 FROM daytemperature b WHERE a.station IS NOT DISTINCT FROM b.station AND a.date IS NOT DISTINCT FROM b.date))
SELECT 'table_to_documents' AS direction, CAST(count(*) AS BIGINT) AS rows_to_write,
       CAST((SELECT count(*) FROM (SELECT DISTINCT station, date FROM to_docs)) AS BIGINT) AS keys_to_write
FROM to_docs
UNION ALL
SELECT 'documents_to_table', CAST(count(*) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT station, date FROM to_table)) AS BIGINT)
FROM to_table
"""
