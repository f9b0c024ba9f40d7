"""Seasonal outliers against reference SQL, which compares every reading with all its peers."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.helpers import rows
from twinstore.plans import outliers
from twinstore.plans.inputs import table_rows
from twinstore.records import DAILY_TEMPERATURE, READINGS


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_outliers_match_sql(spark, data_dir, name):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW daytemperature AS SELECT * FROM read_parquet('{data_dir}/{name}/daytemperature.parquet')")
    expected = rows(con.execute(outliers.SEASONAL_OUTLIERS_SQL).fetchall())
    assert rows(outliers.seasonal_outliers(spark, f"{data_dir}/{name}").collect()) == expected and expected


def test_seasons_wrap_at_new_year(spark):
    days = [dt.date(2020, 12, 25) + dt.timedelta(k) for k in range(12)]
    data = [(i, "a", day, 1.0 + i % 2, None, None, None) for i, day in enumerate(days)]
    data += [(90, "a", dt.date(2023, 1, 2), 30.0, None, None, None), (91, "a", dt.date(2023, 7, 2), 30.0, None, None, None), (92, None, None, 99.0, None, None, None)]
    table = spark.createDataFrame(data, DAILY_TEMPERATURE)
    assert [tuple(r) for r in outliers.find_seasonal_outliers(table).collect()] == [(90, "morningTemperature", 30.0)]
    assert outliers.find_seasonal_outliers(table.limit(0)).count() == 0


def test_leap_day_counts_as_the_day_before(spark):
    days = [dt.date(2020, 2, 28), dt.date(2020, 2, 29), dt.date(2020, 3, 1), dt.date(2021, 3, 1), dt.date(2020, 12, 31), dt.date(2021, 12, 31)]
    data = spark.createDataFrame([(d,) for d in days], "d date").select(outliers.day_of_common_year(F.col("d")))
    assert [r[0] for r in data.collect()] == [59, 59, 60, 60, 365, 365]


def test_values_are_not_repeated_for_the_days_they_count_for(spark, data_dir):
    table = table_rows(spark, f"{data_dir}/sf0.001").where("station is not null and date is not null").withColumn("day", outliers.day_of_common_year(F.col("date")))
    given = table.select(F.explode(F.array(*READINGS)).alias("v")).where("v is not null").count()
    assert outliers.counted_values(table).where("value is not null").agg(F.sum("n")).first()[0] == given
    assert outliers.counted_values(table).count() <= 2 * given


def test_a_station_may_span_several_batches(spark, data_dir):
    whole = rows(outliers.seasonal_outliers(spark, f"{data_dir}/sf0.001").collect())
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        assert rows(outliers.seasonal_outliers(spark, f"{data_dir}/sf0.001").collect()) == whole
    finally:
        spark.conf.set(size, before)
