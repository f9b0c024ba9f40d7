"""Copy and sync jobs against file-backed stores built in a scratch folder."""

import datetime as dt
import glob
import json
import os
import zlib

import pytest
from pyspark.sql import functions as F

from helpers import d, rows
from twinstore.plans.copy import copy_collection_to_table, copy_table_to_collection, from_documents
from twinstore.plans.sync import (
    insert_missing_ids,
    missing_rows_for_collection,
    sync_collection_to_table,
    sync_rows,
    sync_table_to_collection,
)
from twinstore.plans.copy import to_documents
from twinstore.records import DAILY_TEMPERATURE, DOCUMENT, KEY, PAYLOAD
from twinstore.sources import pending
from twinstore.sources.stores import JsonLinesCollection, ParquetTable, scratch_collection


def table_frame(spark, data):
    """Rows (id, station, date, morning) with the other readings null."""
    return spark.createDataFrame(
        [(i, s, d(day), m, None, None, None) for i, s, day, m in data], DAILY_TEMPERATURE
    )


def doc_frame(spark, data):
    """Documents (_id, station, date as UTC midnight of the day, morning)."""
    rows_ = [
        (i, s, m, None, None, None, None if day is None else dt.datetime.fromisoformat(day + "T00:00:00"))
        for i, s, day, m in data
    ]
    return spark.createDataFrame(rows_, DOCUMENT)


def payload(spark, store):
    df = store.read(spark)
    if "_id" in df.columns:
        df = from_documents(df)
    return rows(df.select("station", "date", "morningTemperature").collect())


def test_sync_table_to_collection_appends_missing_keys_only(spark, scratch):
    coll = JsonLinesCollection(os.path.join(scratch, "docs"))
    coll.insert_with_ids(doc_frame(spark, [("a1", "S1", "2024-01-01", 1.0), ("a2", None, None, 5.0)]))
    src = table_frame(
        spark,
        [
            (1, "S1", "2024-01-01", 9.0),  # key present, value changed: not written
            (2, "S1", "2024-01-02", 2.0),  # missing: written
            (3, "S1", "2024-01-02", 2.0),  # same key again: written too
            (4, None, None, 7.0),  # null key present on both sides: not written
            (5, "s1 ", "2024-01-01", 3.0),  # station text differs: written
        ],
    )
    report = sync_table_to_collection(src, coll, KEY)
    assert report.rows == 3
    assert payload(spark, coll) == rows(
        [("S1", d("2024-01-01"), 1.0), (None, None, 5.0), ("S1", d("2024-01-02"), 2.0), ("S1", d("2024-01-02"), 2.0),
         ("s1 ", d("2024-01-01"), 3.0)]
    )
    assert sync_table_to_collection(src, coll, KEY).rows == 0
    ids = [r["_id"] for r in coll.read(spark).collect()]
    assert len(ids) == len(set(ids)) and all(len(i) == 24 or i in ("a1", "a2") for i in ids)


def test_sync_stores_utc_midnight_instants(spark, scratch, zone):
    zone("America/Los_Angeles")
    coll = JsonLinesCollection(os.path.join(scratch, "docs"))
    sync_table_to_collection(table_frame(spark, [(1, "S1", "2024-03-10", 1.0)]), coll, KEY)
    lines = [json.loads(x) for f in glob.glob(os.path.join(coll.path, "*.json")) for x in open(f) if x.strip()]
    assert [x["date"] for x in lines] == ["2024-03-10T00:00:00.000000Z"]
    assert payload(spark, coll) == rows([("S1", d("2024-03-10"), 1.0)])


def test_target_that_does_not_exist_is_created(spark, scratch):
    coll = JsonLinesCollection(os.path.join(scratch, "absent"))
    assert sync_table_to_collection(table_frame(spark, [(1, "S1", "2024-01-01", 1.0)]), coll, KEY).rows == 1
    assert payload(spark, coll) == rows([("S1", d("2024-01-01"), 1.0)])


def test_sync_collection_to_table_appends_distinct_payloads_with_new_ids(spark, scratch):
    table = ParquetTable(os.path.join(scratch, "table"))
    table_frame(spark, [(10, "S1", "2024-01-01", 1.0)]).write.parquet(table.path)
    docs = doc_frame(
        spark,
        [("a", "S1", "2024-01-01", 4.0), ("b", "S1", "2024-01-02", 2.0), ("c", "S1", "2024-01-02", 2.0), ("e", None, None, None)],
    )
    assert sync_collection_to_table(docs, table, KEY).rows == 2
    got = table.read(spark).collect()
    assert sorted(r["id"] for r in got) == [10, 11, 12]
    assert sync_collection_to_table(docs, table, KEY).rows == 0


def test_copy_documents_to_table_twice_appends_twice_with_unique_ids(spark, scratch):
    table = ParquetTable(os.path.join(scratch, "table"))
    docs = doc_frame(spark, [("a", "S1", "2024-01-01", 1.0), ("b", "S1", "2024-01-01", 1.0), ("c", None, None, None)])
    assert copy_collection_to_table(docs, table).rows == 2
    assert copy_collection_to_table(docs, table).rows == 2
    ids = [r["id"] for r in table.read(spark).collect()]
    assert len(ids) == 4 and len(set(ids)) == 4


def test_copy_table_to_collection_overwrites_and_shifts(spark, scratch):
    coll = JsonLinesCollection(os.path.join(scratch, "docs"))
    coll.insert_with_ids(doc_frame(spark, [("old", "S9", "2020-01-01", 0.0)]))
    src = table_frame(spark, [(1, "S1", "2024-02-28", 1.0), (2, "S1", "2024-02-28", 1.0), (3, None, None, None)])
    assert copy_table_to_collection(src, coll, shift_days=1).rows == 3
    assert payload(spark, coll) == rows(
        [("S1", d("2024-02-29"), 1.0), ("S1", d("2024-02-29"), 1.0), (None, None, None)]
    )
    assert copy_table_to_collection(src, coll, shift_days=0, dedup="payload").rows == 2


def test_resume_after_interrupted_append_matches_one_run(spark, scratch):
    src = table_frame(spark, [(i, f"S{i % 3}", f"2024-01-{1 + i % 5:02d}", float(i)) for i in range(30)])
    base = doc_frame(spark, [("a", "S0", "2024-01-01", 0.0)])
    once = JsonLinesCollection(os.path.join(scratch, "once"))
    once.insert_with_ids(base)
    sync_table_to_collection(src, once, KEY)
    resumed = JsonLinesCollection(os.path.join(scratch, "resumed"))
    resumed.insert_with_ids(base)
    missing = missing_rows_for_collection(src, resumed.read(spark), KEY)
    staged = pending.staged(spark, pending.stage(resumed, to_documents(missing)))
    resumed.insert_with_ids(staged.where(F.xxhash64("_id") % 2 == 0))  # some rows of most keys
    sync_table_to_collection(src, resumed, KEY)
    assert payload(spark, resumed) == payload(spark, once)


def test_sync_rows_on_composite_key(spark, scratch):
    from twinstore.plans.copy import RATING_DOCUMENT

    coll = JsonLinesCollection(os.path.join(scratch, "ratings"), RATING_DOCUMENT)
    coll.append(spark.createDataFrame([(1, 10, 4, 100)], "user_id long, movie_id long, rating int, rated_at long"))
    src = spark.createDataFrame(
        [(1, 10, 5, 100), (1, 10, 4, 101), (1, 10, 4, 101), (2, None, 1, 5)],
        "user_id long, movie_id long, rating int, rated_at long",
    )
    assert sync_rows(src, coll, ["user_id", "movie_id", "rated_at"]).rows == 3
    assert sync_rows(src, coll, ["user_id", "movie_id", "rated_at"]).rows == 0


def test_insert_missing_ids_keeps_latest_line_and_existing_documents(spark, scratch):
    coll = JsonLinesCollection(os.path.join(scratch, "docs"))
    coll.insert_with_ids(doc_frame(spark, [("a", "S1", "2024-01-01", 1.0)]))
    src = doc_frame(
        spark, [("a", "S1", "2024-01-01", 9.0), ("b", "S2", "2024-01-02", 2.0), ("b", "S2", "2024-01-02", 3.0)]
    ).withColumn("line_no", F.monotonically_increasing_id())
    assert insert_missing_ids(src, coll).rows == 1
    got = {r["_id"]: r["morningTemperature"] for r in coll.read(spark).collect()}
    assert got == {"a": 1.0, "b": 3.0}
    assert insert_missing_ids(src, coll).rows == 0


def test_payload_columns_match_records():
    assert PAYLOAD == ["station", "date", "morningTemperature", "afternoonTemperature", "eveningTemperature", "nightTemperature"]


@pytest.mark.parametrize("tz", ["UTC", "Europe/Kyiv", "America/Los_Angeles"])
def test_roundtrip_does_not_depend_on_session_zone(spark, scratch, zone, tz):
    zone(tz)
    src = table_frame(spark, [(1, "S1", "2024-03-10", 1.5), (2, "S1", "2024-03-10", 1.5), (3, None, None, None)])
    coll = JsonLinesCollection(os.path.join(scratch, f"docs-{tz.replace('/', '-')}"))
    table = ParquetTable(os.path.join(scratch, f"table-{tz.replace('/', '-')}"))
    copy_table_to_collection(src, coll, shift_days=0)
    copy_collection_to_table(coll.read(spark), table)
    assert payload(spark, table) == rows([("S1", d("2024-03-10"), 1.5), (None, None, None)])


def test_overwriting_a_collection_from_itself_keeps_the_data(spark, scratch):
    coll = JsonLinesCollection(os.path.join(scratch, "docs"))
    coll.insert_with_ids(doc_frame(spark, [("a", "S1", "2024-01-01", 1.0), ("b", "S1", "2024-01-01", 1.0)]))
    docs = coll.read(spark)
    assert coll.overwrite(docs.drop("_id").distinct().drop("_id")).rows == 1
    assert payload(spark, coll) == rows([("S1", d("2024-01-01"), 1.0)])
    other = JsonLinesCollection(os.path.join(scratch, "other"))
    assert other.overwrite(coll.read(spark).drop("_id")).rows == 1


def test_two_way_sync_converges_and_second_round_writes_nothing(spark, scratch):
    table = ParquetTable(os.path.join(scratch, "table"))
    table_frame(spark, [(1, "S1", "2024-01-01", 1.0), (2, None, None, 2.0), (3, "S1", "2024-01-03", 3.0)]).write.parquet(
        table.path
    )
    coll = JsonLinesCollection(os.path.join(scratch, "docs"))
    coll.insert_with_ids(doc_frame(spark, [("a", "S1", "2024-01-01", 9.0), ("b", "S2", "2024-01-02", 2.0), ("c", "S2", "2024-01-02", 2.0)]))
    first = (sync_table_to_collection(table.read(spark), coll, KEY).rows, sync_collection_to_table(coll.read(spark), table, KEY).rows)
    assert first == (2, 1)
    second = (sync_table_to_collection(table.read(spark), coll, KEY).rows, sync_collection_to_table(coll.read(spark), table, KEY).rows)
    assert second == (0, 0)
    t_keys = {(r["station"], r["date"]) for r in table.read(spark).collect()}
    d_keys = {(r["station"], r["date"]) for r in from_documents(coll.read(spark)).collect()}
    assert t_keys == d_keys


def test_appended_ids_are_dense_across_many_partitions(spark, scratch):
    table = ParquetTable(os.path.join(scratch, "table"))
    table_frame(spark, [(41, "S1", "2024-01-01", 1.0)]).write.parquet(table.path)
    rows_ = spark.range(500).repartition(37).select(
        F.lit("S2").alias("station"), F.lit(None).cast("date").alias("date"), F.col("id").cast("double").alias("morningTemperature"),
        *[F.lit(None).cast("double").alias(c) for c in ["afternoonTemperature", "eveningTemperature", "nightTemperature"]],
    )
    assert table.append(rows_).rows == 500
    ids = sorted(r["id"] for r in table.read(spark).collect())
    assert ids == [41] + list(range(42, 542))
    plan = table._with_ids(rows_)[0]._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_copy_without_a_primary_key_removes_repeated_rows(spark, scratch):
    coll = JsonLinesCollection(os.path.join(scratch, "docs"))
    src = table_frame(spark, [(1, "S1", "2024-01-01", 1.0), (1, "S1", "2024-01-01", 1.0), (2, "S1", "2024-01-01", 1.0)])
    assert copy_table_to_collection(src, coll, shift_days=0, primary_key=False).rows == 2
    assert copy_table_to_collection(src, coll, shift_days=0, primary_key=True).rows == 3


def test_empty_writes_leave_readable_empty_stores(spark, scratch):
    empty = spark.createDataFrame([], DAILY_TEMPERATURE).drop("id")
    table = ParquetTable(os.path.join(scratch, "table"))
    coll = JsonLinesCollection(os.path.join(scratch, "docs"))
    assert table.append(empty).rows == 0 and coll.append(empty).rows == 0
    assert coll.overwrite(empty).rows == 0
    assert table.read(spark).count() == 0 and coll.read(spark).count() == 0
    assert sync_table_to_collection(table.read(spark), coll, KEY).rows == 0


def test_collection_keeps_microseconds_and_assigns_whole_ids(spark, scratch):
    coll = JsonLinesCollection(os.path.join(scratch, "micro"))
    coll.insert_with_ids(spark.sql("select 'a' as _id, 'S' as station, timestamp'2024-01-02 03:04:05.123456' as date"))
    assert coll.read(spark).first()["date"].microsecond == 123456
    coll.append(spark.range(50).select(F.col("id").cast("string").alias("station")))
    ids = [r["_id"] for r in coll.read(spark).where("_id <> 'a'").collect()]
    assert len(set(ids)) == 50 and all(len(i) == 24 for i in ids)
    assert all(len({i[k] for i in ids}) > 1 for k in range(24))


def test_compressed_collections_are_read_back(spark):
    coll = scratch_collection(spark, "compressed")
    source = table_frame(spark, [(1, "S1", "2024-03-10", 1.0), (2, None, "2024-03-11", None)])
    assert sync_table_to_collection(source, coll, KEY).rows == 2 and sync_table_to_collection(source, coll, KEY).rows == 0
    assert payload(spark, coll) == rows([("S1", d("2024-03-10"), 1.0), (None, d("2024-03-11"), None)])
    assert all(f.endswith(".json.gz") for f in coll.read(spark).inputFiles())


def test_new_document_ids_differ_and_take_little_room(spark, scratch):
    coll = JsonLinesCollection(f"{scratch}/docs")
    ids = [r[0] for _ in range(2) for r in coll.with_ids(doc_frame(spark, [(None, "S", "2024-01-01", 1.0)] * 2000)).select("_id").collect()]
    assert len({*ids}) == 4000 and all(len(i) == 24 and set(i) <= set("0123456789abcdef") for i in ids)
    assert len(zlib.compress("".join(ids).encode())) < 6 * len(ids)
