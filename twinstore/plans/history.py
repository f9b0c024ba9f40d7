"""How the readings of a day changed from load to load, and the table as of any past load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinstore.plans.inputs import table_rows
from twinstore.records import KEY, READINGS
from twinstore.session import work_dir


def reading_versions(rows: DataFrame) -> DataFrame:
    """Every version of a station's day, with the ids between which it held.

    Ids give the order of loading.  A row starts a version if it is the first of its
    station and date, or if any reading differs from the row before it (null equals null).
    valid_from is its id, valid_to that of the next version's first row, null for the
    latest.  Rows without a station or date are left out.
    """
    readings = F.struct(*READINGS)
    known = rows.where("station is not null and date is not null").select(*KEY, *READINGS, F.col("id").alias("valid_from"))
    by_load = Window.partitionBy(*KEY).orderBy("valid_from")
    changed = ~F.lag(readings).over(by_load).eqNullSafe(readings)
    return known.withColumn("changed", changed).where("changed").drop("changed").withColumn("valid_to", F.lead("valid_from").over(by_load))


def as_of(versions: DataFrame, load_id: int) -> DataFrame:
    """The readings that each station's day had after the row load_id was loaded."""
    held = (F.col("valid_from") <= load_id) & (F.col("valid_to").isNull() | (F.col("valid_to") > load_id))
    return versions.where(held).select(*KEY, *READINGS)


def reading_history(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The table's versions, written to a new folder and read back."""
    target = out_path or work_dir(spark, "reading-history")
    reading_versions(table_rows(spark, tables_dir)).write.parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- reference SQL

_READINGS = ", ".join(READINGS)

VERSIONS_OF_EACH_DAY_SQL = f"""
WITH known AS (SELECT *, row_number() OVER w AS k, {", ".join(f"lag({r}) OVER w AS old_{r}" for r in READINGS)}
               FROM daytemperature WHERE station IS NOT NULL AND date IS NOT NULL
               WINDOW w AS (PARTITION BY station, date ORDER BY id)),
started AS (SELECT * FROM known WHERE k = 1 OR {" OR ".join(f"{r} IS DISTINCT FROM old_{r}" for r in READINGS)})
SELECT station, date, {_READINGS}, id AS valid_from, lead(id) OVER (PARTITION BY station, date ORDER BY id) AS valid_to
FROM started
"""
