"""Readings that are unusual for their station and time of year."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinstore.plans.inputs import table_rows
from twinstore.records import READINGS

YEAR = 365
QUARTILES = [f"{name}_{r}" for r in READINGS for name in ("low", "high")]
VALUES_AT_ONCE = 32
"""Different values whose counts are summed up at a time: about 0.4 MB for each array."""


def day_of_common_year(date: Column) -> Column:
    """1 to 365; 29 February counts as 28 February."""
    day = F.dayofyear(date)
    leap = F.dayofyear(F.last_day(F.make_date(F.year(date), F.lit(12), F.lit(1)))) == 366
    return day - F.when(leap & (day >= 60), 1).otherwise(0)


def _quartiles_by_day(reach: int):
    """Reads (station, value, day, reading, n) sorted by station and value; gives the quartiles of each station's days.

    A station's rows with a null value come first and hold the number of all its readings per day.
    From then on only running counts are kept, however many rows a station has.
    """
    around = np.arange(-reach, YEAR + reach) % YEAR
    wide = 2 * reach + 1

    def in_season(per_day: np.ndarray) -> np.ndarray:
        summed = np.cumsum(per_day[..., around], axis=-1)
        return summed[..., wide - 1 :] - np.concatenate([np.zeros_like(summed[..., :1]), summed[..., :-wide]], axis=-1)

    def finished(station: str, total: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        days = np.flatnonzero(total.any(axis=0))
        quartiles = [pa.array(found[q, r, days], mask=total[r, days] == 0) for r in range(len(READINGS)) for q in (0, 1)]
        return pa.record_batch([pa.array([station] * len(days)), pa.array(days + 1, pa.int32()), *quartiles], ["station", "day", *QUARTILES])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        station = None
        for batch in (b for b in batches if b.num_rows):
            stations = batch.column(0).dictionary_encode()
            codes = stations.indices.to_numpy()
            is_total = batch.column(1).is_null().to_numpy(zero_copy_only=False)
            values, day, reading, n = (batch.column(k).to_numpy(zero_copy_only=False) for k in (1, 2, 3, 4))
            other = (np.diff(codes) != 0) | (np.diff(is_total) != 0)
            new_value = np.concatenate([[True], other | (np.diff(values) != 0)])
            parts = np.flatnonzero(np.concatenate([[True], other, [True]]))
            for first, last in zip(parts[:-1], parts[1:]):
                name = stations.dictionary[codes[first]].as_py()
                if name != station:
                    if station is not None:
                        yield finished(station, total, found)
                    station, total, below = name, *np.zeros((2, len(READINGS), YEAR), np.int64)
                    found = np.full((2, len(READINGS), YEAR), np.nan)
                    open_days = np.ones(found.shape, bool)
                if is_total[first]:
                    counts = np.zeros(total.shape, np.int64)
                    counts[reading[first:last], day[first:last] - 1] = n[first:last]
                    total += in_season(counts)
                    continue
                starts = first + np.flatnonzero(new_value[first:last] | (np.arange(first, last) == first))
                for k in range(0, len(starts), VALUES_AT_ONCE):
                    some = np.append(starts[k : k + VALUES_AT_ONCE + 1], last)[: VALUES_AT_ONCE + 1]
                    rows = slice(some[0], some[-1])
                    counts = np.zeros((len(some) - 1, *total.shape), np.int64)
                    counts[np.repeat(np.arange(len(some) - 1), np.diff(some)), reading[rows], day[rows] - 1] = n[rows]
                    reached = below + np.cumsum(in_season(counts), axis=0)
                    for q, quarters in enumerate((1, 3)):
                        position = np.sum(4 * reached < quarters * total, axis=0)
                        here = open_days[q] & (position < len(reached))
                        found[q][here] = values[some[position[here]]]
                        open_days[q] &= ~here
                    below = reached[-1]
        if station is not None:
            yield finished(station, total, found)

    return run


def counted_values(readings: DataFrame) -> DataFrame:
    """How often each station has a value on a day of the year, and, where value is null, how many readings.

    Returns station, value, day, reading (its position) and n.
    """
    values = readings.select("station", "day", F.posexplode(F.array(*READINGS)).alias("reading", "value")).where("value is not null")
    of_day = ["station", "day", "reading"]
    counts = values.groupingSets([[*of_day, "value"], of_day], *of_day, "value").agg(F.count("*").alias("n"))
    return counts.select("station", "value", "day", "reading", "n")


def seasonal_quartiles(readings: DataFrame, reach: int = 15) -> DataFrame:
    """Lower and upper quartile of each reading for every station and day of the year, over peers of all years.

    Peers lie at most reach days away, across New Year too.  Equal values of a day are counted
    first; each station's values are then passed once in ascending order, so no value is
    repeated for the days it counts for.
    Returns station, day, and low_ and high_ followed by the reading's name.
    """
    ordered = counted_values(readings).repartition("station").sortWithinPartitions("station", "value")
    return ordered.mapInArrow(_quartiles_by_day(reach), f"station string, day int, {', '.join(f'{q} double' for q in QUARTILES)}")


def find_seasonal_outliers(rows: DataFrame, width: float = 1.5) -> DataFrame:
    """Readings outside the quartiles of their season by more than width times the distance between these.

    Rows without a station or date are left out.  Returns id, reading and value.
    """
    known = rows.where("station is not null and date is not null").withColumn("day", day_of_common_year(F.col("date")))
    outside = []
    for r in READINGS:
        low, high = F.col(f"low_{r}"), F.col(f"high_{r}")
        far = (F.col(r) < low - width * (high - low)) | (F.col(r) > high + width * (high - low))
        outside.append(F.when(far, F.struct(F.lit(r).alias("reading"), F.col(r).alias("value"))))
    judged = known.join(seasonal_quartiles(known), ["station", "day"])
    return judged.select("id", F.explode(F.array_compact(F.array(*outside))).alias("o")).select("id", "o.*")


def seasonal_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outliers among the readings of the table."""
    return find_seasonal_outliers(table_rows(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

SEASONAL_OUTLIERS_SQL = f"""
WITH known AS (SELECT *, dayofyear(date) - CASE WHEN dayofyear(make_date(year(date), 12, 31)) = 366 AND dayofyear(date) >= 60 THEN 1 ELSE 0 END AS day
               FROM daytemperature WHERE station IS NOT NULL AND date IS NOT NULL),
readings AS ({" UNION ALL ".join(f"SELECT id, station, day, '{r}' AS reading, {r} AS value FROM known WHERE {r} IS NOT NULL" for r in READINGS)}),
seasons AS (SELECT DISTINCT station, day, reading FROM readings),
peers AS (SELECT s.station, s.day, s.reading, list_sort(list(r.value)) AS v
          FROM seasons s JOIN readings r ON s.station = r.station AND s.reading = r.reading
           AND least(abs(s.day - r.day), 365 - abs(s.day - r.day)) <= 15
          GROUP BY ALL),
quartiles AS (SELECT station, day, reading, v[(len(v) + 3) // 4] AS low, v[(3 * len(v) + 3) // 4] AS high FROM peers)
SELECT id, reading, value FROM readings JOIN quartiles USING (station, day, reading)
WHERE value < low - 1.5 * (high - low) OR value > high + 1.5 * (high - low)
"""
