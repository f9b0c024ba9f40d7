"""Merged series, monthly documents, anomalies, corrections, numbered lines and recommendations."""

import datetime as dt
import math

import duckdb
import pytest

from helpers import d, rows
from twinstore.functions.codecs import delimited_lines, with_header_per_partition
from twinstore.plans import corrections, recommend, series
from twinstore.plans.exports import read_csv, write_csv
from twinstore.plans.imports import import_document_files
from twinstore.records import DAILY_TEMPERATURE, DOCUMENT
from twinstore.sources.stores import scratch_collection
from twinstore.sources.text import read_numbered_lines


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("daytemperature", "weather_archive"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def test_merged_series_matches_reference_sql(spark, sf_dir, duck):
    got = series.merge_stores_into_daily_series(spark, sf_dir).collect()
    assert rows(got) == rows(duck.execute(series.ONE_ROW_PER_STATION_AND_DAY_SQL).fetchall())


def test_monthly_documents_unfold_to_the_current_rows(spark, sf_dir, duck):
    months = series.bucket_readings_by_month(spark, sf_dir)
    assert months.selectExpr("max(size(days))").first()[0] <= 31
    got = months.selectExpr("station", "inline(days)").collect()
    assert rows(got) == rows(duck.execute(series.CURRENT_TABLE_ROWS_SQL).fetchall())


def test_anomalies_match_reference_sql(spark, sf_dir, duck):
    got = {tuple(r[:3]): r[3:] for r in series.monthly_temperature_anomalies(spark, sf_dir).collect()}
    want = {r[:3]: r[3:] for r in duck.execute(series.MONTHS_AGAINST_NORMALS_SQL).fetchall()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        for a, b in zip(got[key], values):
            assert a == b or math.isclose(a, b, abs_tol=1e-6)


def _instant(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


@pytest.fixture
def stores(spark):
    """A small table and collection with a corrected reading, a date a day late and null keys."""
    table = spark.createDataFrame(
        [
            (1, "A", d("2020-01-01"), 1.0, 2.0, 3.0, None),
            (2, "A", d("2020-01-01"), 9.0, 2.0, 3.0, None),
            (3, "A", d("2020-01-05"), 5.0, 5.0, 5.0, 5.0),
            (4, None, d("2020-01-01"), 1.0, 1.0, 1.0, 1.0),
            (5, "A", None, 1.0, 1.0, 1.0, 1.0),
        ],
        DAILY_TEMPERATURE,
    )
    coll = scratch_collection(spark, "corrections")
    coll.insert_with_ids(
        spark.createDataFrame(
            [
                ("a", "A", 1.0, 2.0, 3.0, None, _instant("2020-01-01T05:00")),
                ("b", "A", 5.0, 5.0, 5.0, 5.0, _instant("2020-01-06T00:00")),
                ("c", None, 1.0, 1.0, 1.0, 1.0, _instant("2020-01-01T00:00")),
                ("d", "A", 1.0, 1.0, 1.0, 1.0, None),
            ],
            DOCUMENT,
        )
    )
    return table, coll


def _days(spark, coll):
    text = "date_format(date, 'yyyy-MM-dd HH:mm') as date"
    return {r["_id"]: r["date"] for r in coll.read(spark).selectExpr("_id", text).collect()}


def test_upsert_updates_inserts_and_then_rests(spark, stores):
    table, coll = stores
    first = corrections.upsert_into_collection(table, coll)
    assert (first.updated, first.inserted, first.set_aside) == (1, 1, 2)
    after = {r["_id"]: r for r in coll.read(spark).collect()}
    assert after["a"]["morningTemperature"] == 9.0 and after["b"]["morningTemperature"] == 5.0
    assert len(after) == 5 and _days(spark, coll)["a"] == "2020-01-01 05:00"
    second = corrections.upsert_into_collection(table, coll)
    assert (second.updated, second.inserted) == (0, 0)


def test_dates_move_to_the_day_of_the_same_readings(spark, stores):
    table, coll = stores
    shifts = {r["_id"]: r["shift_days"] for r in corrections.realign_dates(coll, table).collect()}
    assert shifts == {"a": 0, "b": -1, "c": None, "d": None}
    days = _days(spark, coll)
    assert days == {"a": "2020-01-01 00:00", "b": "2020-01-05 00:00", "c": "2020-01-01 00:00", "d": None}
    corrections.realign_dates(coll, table)
    assert _days(spark, coll) == days


def test_line_numbers_do_not_depend_on_splits(spark, tmp_path):
    for name, n in (("one.json", 300), ("two.json", 7)):
        (tmp_path / name).write_text("".join(f'{{"_id":"{name}{i}"}}\n' if i % 5 else "\r\n" for i in range(n)), newline="")
    want = sorted((i + 1, name) for name, n in (("one.json", 300), ("two.json", 7)) for i in range(n))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for limit in (size, "200b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
            assert sorted((r["line_no"], r["file"]) for r in read_numbered_lines(spark, str(tmp_path)).collect()) == want
            valid = import_document_files(spark, str(tmp_path)).collect()
            assert all(r["_id"] == f"{r['file']}{r['line_no'] - 1}" for r in valid)
            assert len(valid) == 300 - 60 + 7 - 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_csv_keeps_null_empty_and_quote_texts_apart(spark, scratch):
    texts = [None, "", '""', '"', " a ", "a,b", "line\nbreak", "plain"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, station string").coalesce(2)
    write_csv(df, scratch + "/csv")
    written = with_header_per_partition(delimited_lines(df), "id,station")
    assert "InArrow" not in written._jdf.queryExecution().executedPlan().toString()
    assert sorted(read_csv(spark, scratch + "/csv", df.schema).collect()) == sorted(df.collect())


def test_recommendations_are_unseen_and_ordered(spark, sf_dir):
    table = spark.read.parquet(f"{sf_dir}/movie_ratings.parquet")
    seen = {(r[0], r[1]) for r in table.select("user_id", "movie_id").collect()}
    raters = {r[0] for r in table.where("rating between 1 and 5").select("user_id").distinct().collect()}
    by_user = {}
    for r in recommend.recommend_movies(spark, sf_dir).orderBy("user_id", "rank").collect():
        by_user.setdefault(r["user_id"], []).append(r)
    assert by_user.keys() == raters
    for user, found in by_user.items():
        assert [r["rank"] for r in found] == list(range(1, 11))
        assert len({r["movie_id"] for r in found}) == 10
        assert not any((user, r["movie_id"]) in seen for r in found)
        assert all(a["prediction"] >= b["prediction"] for a, b in zip(found, found[1:]))
    error = recommend.rating_prediction_error(spark, sf_dir).first()
    assert error["error"] <= 1.1 * error["error_of_mean"]


def test_days_held_are_looked_up_in_spans(spark):
    days = [dt.date(1969, 11, 1) + dt.timedelta(days=k) for k in range(200)]
    table = spark.createDataFrame([(k, "S", day, 1.0, None, 3.0, 4.0) for k, day in enumerate(days) if k % 5 == 0], DAILY_TEMPERATURE)
    coll = spark.createDataFrame([(str(k), "S", 1.0, None, 3.0, 4.0, dt.datetime.combine(day, dt.time())) for k, day in enumerate(days)], DOCUMENT)
    got = {int(r["_id"]): r["shift_days"] for r in corrections.day_shifts(coll, table).collect()}
    assert got == {k: {0: 0, 1: -1, 4: 1}.get(k % 5) for k in range(195)} | {195: 0, 196: -1, 197: None, 198: None, 199: None}
    assert corrections.held_days(table).count() < 10
