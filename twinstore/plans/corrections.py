"""Corrections of a document collection from the table: newer readings, and dates stored a day off.

Only documents that change are written, so a second run writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinstore.functions.dates import date_to_utc_instant, utc_date
from twinstore.operators.diff import missing_by_key
from twinstore.plans.copy import from_documents, to_documents
from twinstore.plans.series import current_rows
from twinstore.records import KEY, READINGS

DAY_SHIFTS = (0, -1, 1)
"""Days a stored date may be off, in the order tried."""
SPAN_DAYS = 62
"""Days looked up together: with the day before and after them they fill a 64-bit word."""


@dataclass(frozen=True)
class UpsertReport:
    """Documents updated and inserted, and table rows set aside for want of a station or date."""

    updated: int
    inserted: int
    set_aside: int
    target: str


def _prefixed(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).alias(f"_new_{c}") for c in df.columns])


def _equal(columns: list[str]) -> Column:
    return reduce(and_, [F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in columns])


def upsert_into_collection(rows: DataFrame, collection) -> UpsertReport:
    """Give every document the readings of its key's latest table row, and insert the keys without a document.

    `_id`, station and instant of a document stay.  Documents and rows without a
    station or date take no part.
    """
    spark = rows.sparkSession
    current = current_rows(rows)
    held = collection.read(spark)
    dated = held.withColumnRenamed("date", "instant").withColumn("date", utc_date("instant"))
    newer = dated.join(_prefixed(current), _equal(KEY)).where(~_equal(READINGS))
    changed = newer.select("_id", "station", *[F.col(f"_new_{r}").alias(r) for r in READINGS], F.col("instant").alias("date"))
    absent = missing_by_key(current, from_documents(held).select(*KEY), KEY)
    new = collection.with_ids(to_documents(absent))
    marked = changed.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    staged = marked.checkpoint(eager=True)
    written = dict(staged.groupBy("is_new").count().collect())
    if written:
        collection.put(staged.drop("is_new"))
    set_aside = rows.where(reduce(or_, [F.col(k).isNull() for k in KEY])).count()
    return UpsertReport(written.get(False, 0), written.get(True, 0), set_aside, str(collection))


def _span(day: Column) -> Column:
    return F.floor(day / SPAN_DAYS).cast("int")


def held_days(rows: DataFrame) -> DataFrame:
    """Per station, readings and span of SPAN_DAYS days, the days on which the table holds them.

    days has a bit for each day of the span and for the day before and after it, so
    that a day's neighbours are always in its own span.
    """
    dated = rows.where("station is not null and date is not null").select("station", *READINGS, F.unix_date("date").alias("day"))
    spans = F.explode(F.sequence(_span(F.col("day") - 1), _span(F.col("day") + 1))).alias("span")
    bit = F.expr(f"shiftleft(1L, day - {SPAN_DAYS} * span + 1)")
    return dated.select("*", spans).groupBy("station", *READINGS, "span").agg(F.bit_or(bit).alias("days"))


def day_shifts(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """docs with shift_days: the first of DAY_SHIFTS after which the table holds the same station, day and readings.

    It is null if none fits, or if the document has no station or date.
    """
    dated = docs.withColumn("day", F.unix_date(utc_date("date"))).withColumn("span", _span(F.col("day")))
    found = dated.join(_prefixed(held_days(rows)), _equal(["station", *READINGS, "span"]), "left")
    fits = [F.expr(f"shiftrightunsigned(_new_days, day - {SPAN_DAYS} * span + 1 + {shift}) & 1L = 1L") for shift in DAY_SHIFTS]
    shift_days = F.coalesce(*[F.when(fit, shift) for fit, shift in zip(fits, DAY_SHIFTS)])
    return found.select("_id", "station", *READINGS, "date", shift_days.alias("shift_days"))


def realign_dates(collection, rows: DataFrame) -> DataFrame:
    """Store each document's date as UTC midnight of the day on which the table holds its readings.

    Returns (_id, shift_days) of every document; where shift_days is null the date stays.
    """
    found = day_shifts(collection.read(rows.sparkSession), rows)
    right = date_to_utc_instant(F.date_add(utc_date("date"), F.col("shift_days")))
    staged = found.withColumn("right", F.coalesce(right, "date")).checkpoint(eager=True)
    wrong = staged.where(~F.col("date").eqNullSafe(F.col("right")))
    if not wrong.isEmpty():
        collection.put(wrong.withColumn("date", F.col("right")).drop("right", "shift_days"))
    return staged.select("_id", "shift_days")
