"""Streaming jobs over small files that arrive in two waves, restarting from the checkpoint."""

import datetime as dt
import os

from helpers import d, rows
from twinstore.plans.copy import from_documents
from twinstore.records import DAILY_TEMPERATURE
from twinstore.sources.stores import JsonLinesCollection, ParquetTable


def table_rows(spark, data):
    return spark.createDataFrame([(i, s, d(day), m, None, None, None) for i, s, day, m in data], DAILY_TEMPERATURE)


def arrive(spark, folder, data):
    table_rows(spark, data).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder):
    return spark.readStream.schema(DAILY_TEMPERATURE).option("maxFilesPerTrigger", 1).parquet(folder)


def payload(spark, coll):
    return rows(from_documents(coll.read(spark)).select("station", "date", "morningTemperature").collect())


FIRST = [(1, "S1", "2024-01-01", 1.0), (2, "S1", "2024-01-02", 2.0), (3, "S1", "2024-01-01", 1.0)]
SECOND = [(4, "S1", "2024-01-01", 1.0), (5, None, None, -0.0), (6, "S2", "2024-01-03", 3.0)]


def test_a_replayed_batch_writes_nothing(spark, scratch):
    coll = JsonLinesCollection(os.path.join(scratch, "docs"))
    batch = table_rows(spark, FIRST).drop("id")
    assert coll.append_batch(batch, 7, "copy").rows == 3
    assert coll.append_batch(batch, 7, "copy").rows == 0
    assert coll.append_batch(batch, 8, "copy").rows == 3
    table = ParquetTable(os.path.join(scratch, "table"))
    assert table.append_batch(batch, 7, "sync").rows == 3
    assert table.append_batch(batch, 7, "sync").rows == 0
    assert coll.read(spark).count() == 6 and table.read(spark).count() == 3
