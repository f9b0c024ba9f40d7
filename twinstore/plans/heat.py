"""Heat waves: runs of days that are hot by a station's own standard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinstore.plans.inputs import table_rows
from twinstore.plans.series import CURRENT_TABLE_ROWS_SQL, MISSING, current_rows
from twinstore.records import READINGS


def daily_highs(rows: DataFrame) -> DataFrame:
    """The largest reading of each station's day; days without any reading are left out."""
    high = F.greatest(*[F.when(F.col(r) != MISSING, F.col(r)) for r in READINGS])
    return current_rows(rows).select("station", "date", high.alias("high")).where("high is not null")


def high_thresholds(highs: DataFrame, percent: int = 95) -> DataFrame:
    """Per station the smallest of its highs with at least percent % of its highs at or below it.

    Equal highs are counted first, so a station's long series comes down to its different values.
    """
    counts = highs.groupBy("station", "high").agg(F.count("*").alias("n"))
    upwards = Window.partitionBy("station").orderBy("high")
    total = F.sum("n").over(Window.partitionBy("station"))
    enough = counts.withColumn("below", F.sum("n").over(upwards)).withColumn("total", total).where(F.col("below") * 100 >= F.col("total") * percent)
    return enough.groupBy("station").agg(F.min("high").alias("threshold"))


def find_heat_waves(rows: DataFrame, percent: int = 95, min_days: int = 3) -> DataFrame:
    """Unbroken runs of at least min_days days whose high lies above the station's threshold.

    A date without a reading ends a run.  Returns station, first_day, last_day, n_days,
    highest and threshold.
    """
    highs = daily_highs(rows)
    hot = highs.join(high_thresholds(highs, percent), "station").where("high > threshold")
    number = F.row_number().over(Window.partitionBy("station").orderBy("date"))
    runs = hot.withColumn("run", F.date_sub("date", number)).groupBy("station", "threshold", "run")
    waves = runs.agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count("*").alias("n_days"), F.max("high").alias("highest"))
    return waves.where(F.col("n_days") >= min_days).select("station", "first_day", "last_day", "n_days", "highest", "threshold")


def heat_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat waves of every station of the table."""
    return find_heat_waves(table_rows(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

RUNS_OF_HOT_DAYS_SQL = f"""
WITH current AS ({CURRENT_TABLE_ROWS_SQL}),
highs AS (SELECT station, date, greatest({", ".join(f"nullif({c}, {MISSING})" for c in "maen")}) AS high FROM current),
known AS (SELECT * FROM highs WHERE high IS NOT NULL),
thresholds AS (SELECT station, min(high) AS threshold
               FROM (SELECT a.station, a.high FROM (SELECT DISTINCT station, high FROM known) a JOIN known b USING (station)
                     GROUP BY a.station, a.high HAVING 100 * count(*) FILTER (b.high <= a.high) >= 95 * count(*))
               GROUP BY station),
hot AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY station ORDER BY date) AS INTEGER) AS run
        FROM known JOIN thresholds USING (station) WHERE high > threshold)
SELECT station, min(date) AS first_day, max(date) AS last_day, count(*) AS n_days, max(high) AS highest, threshold
FROM hot GROUP BY station, threshold, run HAVING count(*) >= 3
"""
