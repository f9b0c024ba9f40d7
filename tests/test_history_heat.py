"""Reading history and heat waves against reference SQL, and the laws they keep."""

import datetime as dt

import duckdb
import pytest

from tests.helpers import rows
from twinstore.plans import heat, history
from twinstore.plans.inputs import table_rows
from twinstore.records import KEY, READINGS


@pytest.fixture(params=["sf0.001", "odd"])
def folder(data_dir, request):
    return f"{data_dir}/{request.param}"


def _sql(folder, query):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW daytemperature AS SELECT * FROM read_parquet('{folder}/daytemperature.parquet')")
    return rows(con.execute(query).fetchall())


def test_history_matches_sql_and_rebuilds_past_tables(spark, folder):
    versions = history.reading_history(spark, folder)
    assert rows(versions.collect()) == _sql(folder, history.VERSIONS_OF_EACH_DAY_SQL)
    table = table_rows(spark, folder)
    for share in (0.2, 0.7):
        n = int(table.approxQuantile("id", [share], 0.0)[0])
        latest = table.where(f"id <= {n} and station is not null and date is not null")
        latest = latest.groupBy(*KEY).agg({"id": "max"}).withColumnRenamed("max(id)", "id").join(table.select("id", *READINGS), "id").drop("id")
        assert rows(history.as_of(versions, n).collect()) == rows(latest.collect())


def test_heat_waves_match_sql(spark, folder):
    assert rows(heat.heat_waves(spark, folder).collect()) == _sql(folder, heat.RUNS_OF_HOT_DAYS_SQL)


def test_a_heat_wave_ends_at_a_missing_day(spark):
    day = dt.date(2020, 1, 1)
    hot = {100: 30.0, 101: 31.0, 102: 32.0, 104: 33.0, 105: 34.0}
    data = [(i, "a", day + dt.timedelta(i), hot.get(i, 1.0), None, -999.9, None) for i in range(200) if i != 103]
    data += [(900, "a", None, 99.0, None, None, None), (901, "b", day, None, -999.9, None, None)]
    table = spark.createDataFrame(data, "id long, station string, date date, " + ", ".join(f"{r} double" for r in READINGS))
    assert [tuple(r) for r in heat.find_heat_waves(table).collect()] == [("a", day + dt.timedelta(100), day + dt.timedelta(102), 3, 32.0, 1.0)]
    assert heat.find_heat_waves(table.limit(0)).count() == 0
