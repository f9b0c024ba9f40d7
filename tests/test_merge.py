"""The three-way merge against reference SQL, and what it leaves in both stores."""

import datetime as dt
import glob

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import rows
from twinstore.plans import merge
from twinstore.plans.inputs import documents, table_rows
from twinstore.records import DAILY_TEMPERATURE, DOCUMENT, KEY, READINGS
from twinstore.sources.stores import ParquetTable, scratch_collection, scratch_table

DAY = dt.date(2020, 1, 1)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_merged_rows_match_sql(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    compared = merge.compare_with_base(table_rows(spark, folder), documents(spark, folder), merge.exported_readings(spark, folder))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("daytemperature", "weather_archive", "archive_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    got = compared.where("not gone").select(*KEY, *READINGS, "conflicts").collect()
    assert rows(got) == rows(con.execute(merge.MERGED_READINGS_SQL).fetchall())


def _stores(spark, table_rows_, docs):
    table, collection = scratch_table(spark, "merge-table"), scratch_collection(spark, "merge-documents")
    spark.createDataFrame(table_rows_, DAILY_TEMPERATURE).write.parquet(table.path)
    instant = lambda day: day and dt.datetime(day.year, day.month, day.day, 5, tzinfo=dt.timezone.utc)
    collection.insert_with_ids(spark.createDataFrame([(i, s, *v, instant(day)) for i, s, day, *v in docs], DOCUMENT))
    return table, collection


def _readings(spark, store):
    return {r["station"]: tuple(r[x] for x in READINGS) for r in store.read(spark).where("station is not null").collect()}


def test_edits_deletions_and_conflicts_reach_both_stores(spark, scratch):
    same = (1.0, 2.0, None, 4.0)
    base = spark.createDataFrame([(s, DAY, *same) for s in ("same", "edited", "clash", "lost", "kept")], "station string, date date, " + ", ".join(f"{r} double" for r in READINGS))
    table, collection = _stores(
        spark,
        [(1, "same", DAY, *same), (2, "edited", DAY, 9.0, 2.0, None, 4.0), (3, "clash", DAY, 5.0, 2.0, 3.0, 4.0), (4, "lost", DAY, *same), (5, "lost", DAY, *same), (6, "new", DAY, *same), (7, "gap", None, *same)],
        [("a", "same", DAY, *same), ("b", "edited", DAY, 1.0, 2.0, None, 8.0), ("c", "clash", DAY, 6.0, 2.0, None, 4.0), ("d", "kept", DAY, 1.0, 2.0, 3.0, 4.0)],
    )
    done = merge.merge_stores(table, collection, base, f"{scratch}/first")
    merged = {"same": same, "edited": (9.0, 2.0, None, 8.0), "new": same, "kept": (1.0, 2.0, 3.0, 4.0)}
    assert _readings(spark, table) == merged | {"clash": (5.0, 2.0, 3.0, 4.0), "gap": same}
    assert _readings(spark, collection) == merged | {"clash": (6.0, 2.0, 3.0, 4.0)}
    assert [tuple(r)[2:] for r in spark.read.parquet(done.conflicts).collect()] == [(READINGS[0], 1.0, 5.0, 6.0)]
    assert [r.id for r in spark.read.parquet(done.set_aside).collect()] == ["7"]
    assert collection.read(spark).where("_id = 'b'").first()["date"].hour == 5

    before = rows(table.read(spark).collect()), rows(collection.read(spark).collect())
    again = merge.merge_stores(table, collection, spark.read.parquet(done.merged), f"{scratch}/second")
    assert (rows(table.read(spark).collect()), rows(collection.read(spark).collect())) == before
    assert rows(spark.read.parquet(again.merged).collect()) == rows(spark.read.parquet(done.merged).collect())


def test_empty_stores_merge_to_nothing(spark, scratch):
    table, collection = _stores(spark, [], [])
    base = table.read(spark).drop("id")
    assert spark.read.parquet(merge.merge_stores(table, collection, base, scratch).merged).count() == 0


def test_changed_tables_are_compressed_well(spark, scratch):
    table = ParquetTable(f"{scratch}/table")
    table.append(spark.sql("select 'S' as station, date'2024-01-01' as date, 1D as morningTemperature, 2D as afternoonTemperature, 3D as eveningTemperature, 4D as nightTemperature"))
    table.change(table.read(spark).withColumn("nightTemperature", F.lit(5.0)).checkpoint())
    files = [f for folder in ("table", "table-replacement/*/documents") for f in glob.glob(f"{scratch}/{folder}/*.parquet")]
    codecs = {m.row_group(0).column(0).compression for m in map(pq.read_metadata, files) if m.num_rows}
    assert codecs == {"ZSTD"} and [r.nightTemperature for r in table.read(spark).collect()] == [5.0]
