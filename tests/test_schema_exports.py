import datetime as dt
import glob
import os

import pytest
from pyspark.sql import types as T

from twinstore.operators.schema import FieldSpec, apply_schema, bind_by_name
from twinstore.plans.exports import read_csv, read_json_lines, write_csv, write_json_lines
from twinstore.plans.transform import TEXT_DATE_RECORD, replace_columns
from twinstore.records import DAILY_TEMPERATURE
from pyspark.sql import functions as F


def test_bind_by_name_ignores_extra_and_names_missing(spark):
    df = spark.createDataFrame([(1, "x", 2)], "b long, a string, extra int")
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType())])
    assert bind_by_name(df, schema).columns == ["a", "b"]
    with pytest.raises(ValueError, match="c"):
        bind_by_name(df, T.StructType([*schema.fields, T.StructField("c", T.DoubleType())]))


def test_apply_schema_reject_and_strict(spark):
    df = spark.createDataFrame(
        [(1, "S", dt.date(2024, 1, 1), 1.0, None, None, None), (2, "S", None, 2.0, None, None, None)], DAILY_TEMPERATURE
    )
    ok, rejected = apply_schema(df, TEXT_DATE_RECORD, mode="reject", keep=["id"])
    assert [tuple(r) for r in ok.collect()] == [("S", "2024-01-01", 1.0, None, None, None)]
    assert [(r["id"], r["rejected_field"]) for r in rejected.collect()] == [(2, "date")]
    strict, _ = apply_schema(df, TEXT_DATE_RECORD, mode="strict")
    with pytest.raises(Exception, match="date"):
        strict.collect()
    with pytest.raises(Exception, match="date"):
        strict.count()
    with pytest.raises(ValueError):
        apply_schema(df, [FieldSpec("nope", T.StringType())])


def test_replace_columns_keeps_order(spark):
    df = spark.createDataFrame([(1, dt.date(2023, 12, 31), "x")], "id long, date date, s string")
    out = replace_columns(df, {"date": F.date_add("date", 1)})
    assert out.columns == ["id", "date", "s"] and out.first()["date"] == dt.date(2024, 1, 1)


def test_csv_export_keeps_every_value_and_replaces_folder(spark, scratch):
    # Station texts are made up to exercise quoting.
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("station", T.StringType()),
                           T.StructField("v", T.DoubleType()), T.StructField("w", T.DoubleType())])
    data = [(1, "a,b", 1.0, None), (2, 'say "hi"', None, 2.0), (3, "two\nlines", 3.0, 4.0), (4, " padded ", 5.0, 6.0),
            (5, None, None, None), (6, "", 7.0, 8.0)]
    path = os.path.join(scratch, "csv")
    write_csv(spark.createDataFrame(data, schema), path)
    back = sorted((tuple(r) for r in read_csv(spark, path, schema).collect()), key=lambda r: r[0])
    expected = sorted(data, key=lambda r: r[0])
    assert back == expected
    text = "".join(open(f).read() for f in glob.glob(os.path.join(path, "part-*")))
    assert text.startswith("id,station,v,w") and '"a,b"' in text and '" padded "' in text and '6,"",7.0,8.0' in text and "5,,," in text
    write_csv(spark.createDataFrame(data[:1], schema), path)
    assert read_csv(spark, path, schema).count() == 1


def test_json_export_omits_nulls_and_roundtrips(spark, scratch):
    df = spark.createDataFrame([(1, "S", dt.date(2024, 3, 10), None, 1.5, None, None)], DAILY_TEMPERATURE)
    path = os.path.join(scratch, "json")
    write_json_lines(df, path)
    text = "".join(open(f).read() for f in glob.glob(os.path.join(path, "*.json")))
    assert '"date":"2024-03-10"' in text and "morningTemperature" not in text
    assert [tuple(r) for r in read_json_lines(spark, path, DAILY_TEMPERATURE).collect()] == [tuple(df.first())]


@pytest.mark.parametrize("tz", ["UTC", "Europe/Kyiv", "America/Los_Angeles"])
def test_bind_by_name_decodes_instants_as_utc_days(spark, zone, tz):
    zone(tz)
    df = spark.createDataFrame([("2024-03-09T22:00:00Z",)], "s string").select(F.to_timestamp("s").alias("date"))
    out = bind_by_name(df, T.StructType([T.StructField("date", T.DateType())]))
    assert out.first()["date"] == dt.date(2024, 3, 9)


def test_json_export_keeps_instants_to_the_microsecond(spark, scratch, zone):
    zone("Europe/Kyiv")
    schema = T.StructType([T.StructField("_id", T.StringType()), T.StructField("date", T.TimestampType())])
    df = spark.createDataFrame([("a", "2024-03-09T22:00:00.123456Z"), ("b", None)], "_id string, s string").select(
        "_id", F.to_timestamp("s").alias("date")
    )
    path = os.path.join(scratch, "docs")
    write_json_lines(df, path)
    text = "".join(open(f).read() for f in glob.glob(os.path.join(path, "*.json")))
    assert '"date":"2024-03-09T22:00:00.123456Z"' in text
    assert sorted(read_json_lines(spark, path, schema).collect()) == sorted(df.collect())
