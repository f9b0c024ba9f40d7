import datetime as dt

import pytest
from pyspark.sql import functions as F

from twinstore.functions.dates import date_to_utc_instant, local_date, parse_date, shift_date, utc_date

ZONES = ["UTC", "Europe/Kyiv", "America/Los_Angeles"]


@pytest.mark.parametrize("tz", ZONES)
def test_utc_date_ignores_session_zone(spark, zone, tz):
    zone(tz)
    df = spark.createDataFrame(
        [("2024-03-09T22:00:00Z",), ("2024-03-10T00:00:00Z",), ("1969-12-31T23:59:59.5Z",), ("1950-01-01T00:00:00Z",), (None,)],
        "s string",
    ).select(F.to_timestamp("s").alias("t"))
    got = [r[0] for r in df.select(utc_date("t")).collect()]
    assert got == [dt.date(2024, 3, 9), dt.date(2024, 3, 10), dt.date(1969, 12, 31), dt.date(1950, 1, 1), None]


@pytest.mark.parametrize("tz", ZONES)
def test_date_to_instant_is_utc_midnight_and_back(spark, zone, tz):
    zone(tz)
    df = spark.createDataFrame([(dt.date(2024, 3, 10),), (dt.date(1950, 1, 1),), (None,)], "d date")
    out = df.select(
        F.unix_seconds(date_to_utc_instant("d")).alias("s"), utc_date(date_to_utc_instant("d")).alias("back"), "d"
    ).collect()
    assert out[0]["s"] == int(dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc).timestamp())
    assert [r["back"] for r in out] == [r["d"] for r in out]


@pytest.mark.parametrize("tz", ZONES)
def test_local_date_uses_writer_zone(spark, zone, tz):
    zone(tz)
    df = spark.createDataFrame([("2024-03-09T22:00:00Z",), ("2024-07-09T20:59:00Z",)], "s string")
    got = [r[0] for r in df.select(local_date(F.to_timestamp("s"), "Europe/Kyiv")).collect()]
    assert got == [dt.date(2024, 3, 10), dt.date(2024, 7, 9)]


def test_shift_date_calendar(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 28),), (dt.date(2023, 12, 31),), (None,)], "d date")
    assert [r[0] for r in df.select(shift_date("d", 1)).collect()] == [dt.date(2024, 2, 29), dt.date(2024, 1, 1), None]
    assert [r[0] for r in df.select(shift_date("d", -1)).collect()] == [dt.date(2024, 2, 27), dt.date(2023, 12, 30), None]


def test_parse_date_lenient_and_strict(spark):
    df = spark.createDataFrame([("2023-02-30",), ("junk",), ("",), ("2024-02-29",)], "s string")
    assert [r[0] for r in df.select(parse_date("s")).collect()] == [None, None, None, dt.date(2024, 2, 29)]
    with pytest.raises(Exception):
        df.select(parse_date("s", strict=True)).collect()
