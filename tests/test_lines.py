"""Parsers of exported text lines.  All lines below are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinstore.functions.codecs import json_to_rows
from twinstore.functions.lines import (
    parse_document_lines,
    parse_rating_lines,
    parse_table_csv_lines,
    unknown_fields,
)
from twinstore.plans.tutorial import current_users, parse_user_records

UTC = dt.timezone.utc


def lines(spark, values):
    return spark.createDataFrame([(i + 1, "f", v) for i, v in enumerate(values)], "line_no long, file string, value string")


def by_line(df):
    return {r["line_no"]: r for r in df.collect()}


def test_document_lines(spark):
    good = '{"_id":"aa","station":"S1","morningTemperature":-0.0,"afternoonTemperature":"12.5","date":"1987-03-08T00:00:00.000+02:00"}'
    values = [
        good,
        '{"_id":{"$oid":"bb"},"station":"S2","nightTemperature":1,"date":{"$date":"2019-06-13T00:00:00.000Z"}}',
        '{"_id":"cc","station":"S3","date":"2002-09-10"}',
        "   ",
        '{"_id":"dd","station":"S4","humidity":40}',
        '{"_id":"ee","station":"S5","morningTemperature":13.3,"afternoonTemperat',
        '{"_id":"ff","station":5}',
        '{"_id":"gg","morningTemperature":"n/a"}',
        '{"_id":"hh","date":"2024-02-30"}',
        '{"_id":"ii","date":"2024-03-10T00:00:00"}',
        good + " junk",
        "[1, 2]",
        '{"_id":"jj","station":"Київ 东京"}',
        '{"_id":"kk","date":"2019-06-13T00:00:00.123456+03:00"}',
        '{"_id":"ll","date":"2019-06-13T00:00:00.1234567Z"}',
    ]
    got = by_line(parse_document_lines(lines(spark, values)))
    status = {k: r["status"] for k, r in got.items()}
    assert status == {
        1: "valid", 2: "valid", 3: "valid", 4: "skipped", 5: "invalid", 6: "invalid", 7: "invalid",
        8: "invalid", 9: "invalid", 10: "invalid", 11: "invalid", 12: "invalid", 13: "valid", 14: "valid",
        15: "valid",
    }
    r1 = got[1]
    assert r1["_id"] == "aa" and str(r1["morningTemperature"]) == "-0.0" and r1["afternoonTemperature"] == 12.5
    assert r1["date"].replace(tzinfo=UTC) == dt.datetime(1987, 3, 7, 22, 0, tzinfo=UTC)
    assert got[2]["_id"] == "bb" and got[2]["nightTemperature"] == 1.0
    assert got[2]["date"].replace(tzinfo=UTC) == dt.datetime(2019, 6, 13, tzinfo=UTC)
    assert got[3]["date"].replace(tzinfo=UTC) == dt.datetime(2002, 9, 10, tzinfo=UTC)
    assert got[13]["station"] == "Київ 东京"
    assert got[14]["date"].replace(tzinfo=UTC) == dt.datetime(2019, 6, 12, 21, 0, 0, 123456, tzinfo=UTC)


def test_unknown_fields(spark):
    df = lines(spark, ['{"_id":"a","note":"x","humidity":1,"Date":"y"}', '{"_id":"a"}', "not json", '{"a":1'])
    got = [r[0] for r in df.select(unknown_fields(F.col("value"))).collect()]
    assert got[0] == ["Date", "humidity", "note"] and got[1] == [] and got[2] is None and got[3] is None


def test_table_csv_lines(spark):
    header = "id,station,date,morningTemperature,afternoonTemperature,eveningTemperature,nightTemperature"
    values = [
        header,
        "1,ST1,2024-01-01,1.5,,2,-0.0",
        "2,ST1,2024-01-02,1,2,3,4\r",
        "",
        "3,ST1,20/02/1988,1,2,3,4",
        "4,ST1,2024-01-01,n/a,2,3,4",
        "5,ST1,2024-01-01,1,2,3,4,1",
        "6,ST1,2024-01-",
        "7,,,,,,",
        "x,ST1,2024-01-01,1,2,3,4",
        "8,ST1,2023-02-29,1,2,3,4",
    ]
    got = by_line(parse_table_csv_lines(lines(spark, values)))
    assert {k: r["status"] for k, r in got.items()} == {
        1: "skipped", 2: "valid", 3: "valid", 4: "skipped", 5: "invalid", 6: "invalid", 7: "invalid",
        8: "invalid", 9: "valid", 10: "invalid", 11: "invalid",
    }
    assert got[2]["afternoonTemperature"] is None and got[2]["eveningTemperature"] == 2.0
    assert got[3]["nightTemperature"] == 4.0
    assert got[9]["station"] is None and got[9]["date"] is None


def test_rating_lines(spark):
    values = ["user_id;movie_id;rating;timestamp", '1;2;"4";100\r', "1;2;n/a;100", "1;2;3", "", "1;2;99999999999;5", "3;4;0;7"]
    got = by_line(parse_rating_lines(lines(spark, values)))
    assert {k: r["status"] for k, r in got.items()} == {
        1: "skipped", 2: "valid", 3: "invalid", 4: "invalid", 5: "skipped", 6: "invalid", 7: "valid",
    }
    assert (got[2]["user_id"], got[2]["movie_id"], got[2]["rating"], got[2]["rated_at"]) == (1, 2, 4, 100)


def test_user_lines_latest_wins(spark):
    values = ["1|47|F|engineer|19502", "2|unknown||Künstlerin|6120A  ", "1|0|m|writer|11111", "bad|1|F|x|y", "  ", "3|5|F|x"]
    parsed = parse_user_records(lines(spark, values))
    assert sorted(r["status"] for r in parsed.collect()) == ["invalid", "invalid", "skipped", "valid", "valid", "valid"]
    users = {r["user_id"]: r for r in current_users(parsed).collect()}
    assert users[1]["age"] is None and users[1]["gender"] == "m" and users[1]["occupation"] == "writer"
    assert users[2]["gender"] is None and users[2]["occupation"] == "Künstlerin" and users[2]["zip"] == "6120A"


def test_json_to_rows_takes_objects_and_arrays(spark):
    from pyspark.sql import types as T

    from twinstore.functions.codecs import json_to_rows

    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    # Made-up JSON texts.
    df = spark.createDataFrame([('{"a": 1, "b": "x"}',), ('[{"a": 2}, {"b": "y", "c": 0}]',)], "j string")
    got = {tuple(r) for r in json_to_rows(df, "j", schema).collect()}
    assert got == {(1, "x"), (2, None), (None, "y")}
    bad = spark.createDataFrame([('{"a": 1',)], "j string")
    import pytest

    with pytest.raises(Exception):
        json_to_rows(bad, "j", schema).collect()
    assert json_to_rows(bad, "j", schema, strict=False).count() == 0


def test_json_codec_round_trips_instants_in_any_session_zone(spark, zone):
    from pyspark.sql import types as T

    from twinstore.functions.codecs import json_to_rows, rows_to_json

    zone("America/Los_Angeles")
    schema = T.StructType([T.StructField("t", T.TimestampType()), T.StructField("d", T.DateType())])
    df = spark.createDataFrame([("2024-03-10T01:02:03.123456Z", "2024-03-10")], "s string, ds string").select(
        F.to_timestamp("s").alias("t"), F.to_date("ds").alias("d")
    )
    text = df.select(rows_to_json(df).alias("j"))
    assert text.first()["j"] == '{"t":"2024-03-10T01:02:03.123456Z","d":"2024-03-10"}'
    assert json_to_rows(text, "j", schema).collect() == df.collect()


def test_only_whole_json_values_count(spark):
    good = ['{"_id":"a"}', ' {"_id":"b", "date":"2020-01-01T10:00+0200"} ', '{"_id":"c","date":"2020-01-01T10:00:00.5+02"}', '{"_id":"],["}']
    bad = ['{"_id":"a"},{"_id":"b"}', '{"_id":"a"} {"_id":"b"}', '{"_id":"a"}}', '{"_id":"a"},1] {}', '[{"_id":"a"}]', '{"_id":"a"', "{}]"]
    lines = spark.createDataFrame([(i, "f", t) for i, t in enumerate(good + bad)], "line_no long, file string, value string")
    got = [r.status for r in parse_document_lines(lines).orderBy("line_no").collect()]
    assert got == ["valid"] * len(good) + ["invalid"] * len(bad)
    dates = parse_document_lines(lines).where("date is not null").selectExpr("unix_millis(date) as t").collect()
    assert sorted(r.t - 1577865600000 for r in dates) == [0, 500]
    odd = spark.createDataFrame([('{"x":1},{"y":2}',), ('{"x":1,"x":2}',)], "value string")
    assert [r[0] for r in odd.select(unknown_fields(F.col("value"))).collect()] == [None, ["x"]]


@pytest.mark.parametrize("text", ['[{"a":1}],[{"a":2}]', '[{"a":1}] junk', '{"a":1},{"a":2}'])
def test_strict_json_fails_on_anything_behind_the_first_value(spark, text):
    rows = spark.createDataFrame([(text,)], "j string")
    with pytest.raises(Exception, match="not one JSON value"):
        json_to_rows(rows, "j", T.StructType([T.StructField("a", T.LongType())])).collect()
