"""Writes that stop part way, and the repeats that complete them."""

import pytest
from pyspark.sql import functions as F

from twinstore.plans.series import MONTH_DOCUMENT, store_month_documents
from twinstore.plans.sync import restore_from_export, sync_rows
from twinstore.records import DAILY_TEMPERATURE, DOCUMENT
from twinstore.sources import pending
from twinstore.sources.stores import JdbcTable, JsonLinesCollection, MongoCollection, ParquetTable, WriteReport, scratch_collection

ROW = "station string, date date, morningTemperature double, afternoonTemperature double, eveningTemperature double, nightTemperature double"


def _rows(spark, n):
    days = spark.range(n).select(F.concat(F.lit("s"), F.col("id") % 3).alias("station"), F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 5).cast("int")).alias("date"))
    return days.select("*", *(F.lit(float(k)).alias(c.split()[0]) for k, c in enumerate(ROW.split(", ")[2:])))


class _FailsOnce:
    """Writes every second row of the first insert, then fails, like a cluster lost between two tasks."""

    failed = False

    def half(self, df):
        part = df.withColumn("_n", F.monotonically_increasing_id()).where("_n % 2 = 0").drop("_n").checkpoint()
        self.failed = True
        return part


def test_a_repeated_batch_reaches_a_database_table_once(spark, scratch):
    backing, once = ParquetTable(f"{scratch}/table", DAILY_TEMPERATURE), _FailsOnce()
    backing.append(_rows(spark, 4))

    class Table(JdbcTable):
        """A table whose rows are kept in Parquet."""

        def read(self, spark):
            return backing.read(spark)

        def id_bounds(self, spark, column):
            return backing.read(spark).agg(F.min(column), F.max(column)).first()

        def append(self, df, keys=None):
            if not once.failed:
                backing.append(once.half(df))
                raise OSError("lost")
            return backing.append(df)

    table = Table("jdbc:none", f"t{hash(scratch)}")
    batch = _rows(spark, 30)
    with pytest.raises(OSError):
        table.append_batch(batch, 0, "w")
    assert 4 < backing.read(spark).count() < 34
    table.append_batch(batch, 0, "w")
    assert table.append_batch(batch, 0, "w").rows == 0
    assert backing.read(spark).drop("id").exceptAll(_rows(spark, 30).union(_rows(spark, 4))).isEmpty() and backing.read(spark).count() == 34


@pytest.mark.parametrize("way", ["stream", "sync"])
def test_a_repeated_insert_reaches_a_document_store_once(spark, scratch, way):
    backing, once = JsonLinesCollection(f"{scratch}/docs", DOCUMENT), _FailsOnce()

    class Collection(MongoCollection):
        """A collection whose documents are kept in JSON Lines files."""

        def read(self, spark):
            return backing.read(spark)

        def insert_with_ids(self, df):
            if not once.failed:
                backing.insert_with_ids(once.half(df))
                raise OSError("lost")
            return backing.insert_with_ids(df)

    collection = Collection("mongodb://none", "db", f"c{hash(scratch)}")
    rows = _rows(spark, 30).withColumn("date", F.col("date").cast("timestamp"))
    write = (lambda: collection.append_batch(rows, 3, "w")) if way == "stream" else (lambda: sync_rows(rows, collection, ["station", "date"]))
    with pytest.raises(OSError):
        write()
    assert 0 < backing.read(spark).count() < 30
    assert isinstance(write(), WriteReport)
    assert write().rows == 0
    assert backing.read(spark).count() == 30 == backing.read(spark).select("_id").distinct().count()


def test_a_replacement_that_stops_leaves_the_new_collection(spark, scratch, monkeypatch):
    docs = _rows(spark, 6).withColumn("date", F.col("date").cast("timestamp"))
    collection = JsonLinesCollection(f"{scratch}/docs", DOCUMENT)
    collection.append(docs)
    changed = collection.read(spark).limit(2).withColumn("station", F.lit("new")).checkpoint()
    close = pending.close

    def lost(*_):
        raise OSError("lost")

    monkeypatch.setattr(pending, "close", lost)
    with pytest.raises(OSError):
        collection.put(changed)
    assert collection.read(spark).count() == 6 and collection.read(spark).where("station = 'new'").count() == 2
    monkeypatch.setattr(pending, "close", close)
    collection.append(docs.limit(1))
    assert collection.read(spark).count() == 7 and collection.read(spark).where("station = 'new'").count() == 2


def test_rows_that_cannot_be_stored_are_set_aside(spark, scratch):
    lines = [(1, "f", "x", "valid", "a"), (2, "f", "y", "valid", None), (3, "f", "bad", "invalid", None), (4, "f", " ", "skipped", None)]
    parsed = spark.createDataFrame(lines, "line_no long, file string, value string, status string, _id string")
    parsed = parsed.select("*", F.lit("s").alias("station"), *(F.lit(1.0).alias(c.split()[0]) for c in ROW.split(", ")[2:]), F.lit(None).cast("timestamp").alias("date"))
    collection = scratch_collection(spark, "restored", DOCUMENT)
    assert restore_from_export(parsed, collection, f"{scratch}/lines").rows == 1
    aside = spark.read.parquet(f"{scratch}/lines").orderBy("line_no").collect()
    assert [(r.line_no, r.value, r.reason) for r in aside] == [(2, "y", "no id"), (3, "bad", "invalid")]

    table = _rows(spark, 3).union(spark.createDataFrame([(None, None, 1.0, 1.0, 1.0, 1.0)], ROW)).withColumn("id", F.monotonically_increasing_id())
    months = scratch_collection(spark, "months", MONTH_DOCUMENT)
    store_month_documents(table, months, f"{scratch}/rows")
    assert months.read(spark).count() == 3 and spark.read.parquet(f"{scratch}/rows").count() == 1
