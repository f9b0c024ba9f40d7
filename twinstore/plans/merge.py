"""Merge two stores that were edited separately since both held the same readings.

The readings both once held are the base.  Against it, a reading that only one
store changed is an edit, a key that only one store still holds was deleted in
the other or added in this one, and a reading that both changed differently is a
conflict, which each store keeps as it is.

Running the merge again with the same base finishes one that stopped part way:
what was written already is equal in both stores by then.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinstore.functions.dates import date_to_utc_instant, utc_date
from twinstore.plans.imports import ARCHIVE_DOCUMENTS_CTE, import_archive_json_lines
from twinstore.records import KEY, READINGS


@dataclass(frozen=True)
class MergeResult:
    """Folders a merge wrote: the merged rows, which are the next base, the conflicts, and the records without a key."""

    merged: str
    conflicts: str
    set_aside: str


def exported_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the valid export lines with their line_no: what both stores held at that time."""
    return import_archive_json_lines(spark, tables_dir).select("line_no", "station", utc_date("date").alias("date"), *READINGS)


def _all(conditions) -> Column:
    return reduce(and_, conditions)


def compare_with_base(rows: DataFrame, docs: DataFrame, base: DataFrame) -> DataFrame:
    """One row per station and day of either store, with what the merge makes of it.

    rows are table rows, docs documents as stored; base has station, date and the
    readings, and line_no if a key may repeat.  Of several records under a key the one with the largest id
    (line_no) counts; null keys take no part.

    Returns station, date, the records row, doc and old (null where there is none), the merged
    readings, gone (the key is to be deleted) and conflicts, the names of conflicting readings.
    """
    sides = {
        "row": rows.select(*KEY, F.struct("id", *READINGS).alias("row")),
        "doc": docs.select("station", utc_date("date").alias("date"), F.struct("_id", *READINGS, F.col("date").alias("instant")).alias("doc")),
        "old": base.select(*KEY, F.struct(F.col("line_no") if "line_no" in base.columns else F.lit(0).alias("line_no"), *READINGS).alias("old")),
    }
    held = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides.values()).where("station is not null and date is not null")
    keys = held.groupBy(*KEY).agg(*[F.max(side).alias(side) for side in sides]).where("row is not null or doc is not null")
    in_both = F.col("row").isNotNull() & F.col("doc").isNotNull()
    values, clashes, unchanged = [], [], []
    for r in READINGS:
        row, doc, old = (F.col(f"{side}.{r}") for side in sides)
        clash = in_both & ~row.eqNullSafe(doc) & ~row.eqNullSafe(old) & ~doc.eqNullSafe(old)
        value = F.when(F.col("doc").isNull(), row).when(F.col("row").isNull(), doc).when(clash, old).when(row.eqNullSafe(old), doc).otherwise(row)
        values.append(value.alias(r))
        clashes.append(F.when(clash, F.lit(r)))
        unchanged.append(F.when(F.col("row").isNull(), doc).otherwise(row).eqNullSafe(old))
    gone = ~in_both & F.col("old").isNotNull() & _all(unchanged)
    return keys.select(*KEY, *sides, *values, gone.alias("gone"), F.array_compact(F.array(*clashes)).alias("conflicts"))


def _edited(compared: DataFrame, side: str) -> DataFrame:
    """Records of one store whose readings change; conflicting readings stay as they are."""
    kept = {r: F.when(F.array_contains("conflicts", r), F.col(f"{side}.{r}")).otherwise(F.col(r)) for r in READINGS}
    changes = reduce(or_, [~value.eqNullSafe(F.col(f"{side}.{r}")) for r, value in kept.items()])
    return compared.where(f"not gone and {side} is not null").where(changes).select("station", "date", side, *[v.alias(r) for r, v in kept.items()])


def _removed(compared: DataFrame, records: DataFrame, side: str) -> DataFrame:
    """All records of one store under the keys to delete."""
    return records.join(compared.where(f"gone and {side} is not null").select(*KEY), KEY, "left_semi")


def merge_stores(table, collection, base: DataFrame, out_path: str) -> MergeResult:
    """Carry additions, edits and deletions over between a table and a collection, and save the merged rows.

    Edits go into the record that counts, whose id stays.  out_path is a new folder: its merged rows
    (station, date, readings, conflicts) are the base for the next merge; a conflicting reading
    shows the base's value there, and all three values among the conflicts.  Records without a station or
    date are listed as set aside and stay where they are.
    """
    spark = base.sparkSession
    rows, docs = table.read(spark), collection.read(spark)
    result = MergeResult(*(f"{out_path.rstrip('/')}/{part}" for part in ("merged", "conflicts", "set_aside")))
    compared = compare_with_base(rows, docs, base).checkpoint(eager=True)

    clash = F.explode("conflicts").alias("reading")
    value = {side: F.coalesce(*[F.when(F.col("reading") == r, F.col(f"{side}.{r}")) for r in READINGS]) for side in ("old", "row", "doc")}
    clashing = compared.select(*KEY, "old", "row", "doc", clash)
    clashing.select(*KEY, "reading", value["old"].alias("base"), value["row"].alias("in_table"), value["doc"].alias("in_documents")).write.parquet(result.conflicts, compression="zstd")
    unkeyed = rows.select(F.lit("table").alias("store"), F.col("id").cast("string").alias("id"), *KEY, *READINGS)
    unkeyed = unkeyed.unionByName(docs.select(F.lit("documents").alias("store"), F.col("_id").alias("id"), "station", utc_date("date").alias("date"), *READINGS))
    unkeyed.where("station is null or date is null").write.parquet(result.set_aside, compression="zstd")

    new_rows = table.with_ids(compared.where("not gone and row is null").select(*KEY, *READINGS))
    changed_rows = _edited(compared, "row").select(F.col("row.id").alias("id"), *KEY, *READINGS)
    _change(table, changed_rows.unionByName(new_rows), _removed(compared, rows, "row").select("id"))

    new_docs = collection.with_ids(compared.where("not gone and doc is null").select("station", date_to_utc_instant("date").alias("date"), *READINGS))
    changed_docs = _edited(compared, "doc").select(F.col("doc._id").alias("_id"), "station", F.col("doc.instant").alias("date"), *READINGS)
    _change(collection, changed_docs.unionByName(new_docs), _removed(compared, docs.withColumn("date", utc_date("date")), "doc").select("_id"))

    compared.where("not gone").select(*KEY, *READINGS, "conflicts").write.parquet(result.merged, compression="zstd")
    return result


def _change(store, rows: DataFrame, removed: DataFrame) -> None:
    """Apply changes to a store unless there are none."""
    rows, removed = rows.checkpoint(eager=True), removed.checkpoint(eager=True)
    if not (rows.isEmpty() and removed.isEmpty()):
        store.change(rows, removed)


# ---------------------------------------------------------------- reference SQL

_SIDES = {"t": ("daytemperature", "id", "date"), "d": ("weather_archive", "_id", "CAST(date AT TIME ZONE 'UTC' AS DATE)"), "b": ("valid_documents", "line_no", "CAST(date AS DATE)")}
_LATEST = ",\n".join(
    f"{side} AS (SELECT * FROM (SELECT station, {day} AS date, {', '.join(READINGS)}, {order} AS k FROM {source}) WHERE station IS NOT NULL AND date IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY station, date ORDER BY k DESC) = 1)"
    for side, (source, order, day) in _SIDES.items()
)
_CLASH = {r: f"(t.{r} IS DISTINCT FROM d.{r} AND t.{r} IS DISTINCT FROM b.{r} AND d.{r} IS DISTINCT FROM b.{r})" for r in READINGS}
_VALUES = ", ".join(f"CASE WHEN {_CLASH[r]} THEN b.{r} WHEN t.{r} IS NOT DISTINCT FROM b.{r} THEN d.{r} ELSE t.{r} END AS {r}" for r in READINGS)
_NAMES = ", ".join(f"CASE WHEN {_CLASH[r]} THEN '{r}' END" for r in READINGS)


def _one_sided(side: str, other: str) -> str:
    same = " AND ".join(f"{side}.{r} IS NOT DISTINCT FROM b.{r}" for r in READINGS)
    return f"""SELECT {side}.station, {side}.date, {", ".join(f"{side}.{r}" for r in READINGS)}, CAST([] AS VARCHAR[]) AS conflicts
FROM {side} LEFT JOIN b USING (station, date) ANTI JOIN {other} USING (station, date) WHERE b.k IS NULL OR NOT ({same})"""


MERGED_READINGS_SQL = f"""
WITH {ARCHIVE_DOCUMENTS_CTE},
{_LATEST}
SELECT t.station, t.date, {_VALUES}, list_filter([{_NAMES}], lambda x: x IS NOT NULL) AS conflicts
FROM t JOIN d USING (station, date) LEFT JOIN b USING (station, date)
UNION ALL
{_one_sided("t", "d")}
UNION ALL
{_one_sided("d", "t")}
"""
