"""Null-safe joins and differences on hand-built rows (date, value), key = date."""

import pytest
from pyspark.sql import functions as F

from helpers import d, rows
from twinstore.operators.diff import left_join_null_safe, missing_by_key, multiset_excess, subtract_rows

SCHEMA = "date date, value int"


def frame(spark, data, schema=SCHEMA):
    return spark.createDataFrame([(d(a), b) for a, b in data], schema)


CASES = [
    ("one missing key", [("2024-01-01", 1), ("2024-01-02", 2)], [("2024-01-01", 1)], [("2024-01-02", 2)]),
    ("already in sync", [("2024-01-01", 1)], [("2024-01-01", 1)], []),
    ("changed value", [("2024-01-01", 9)], [("2024-01-01", 1)], []),
    ("target-only key", [], [("2024-01-01", 1)], []),
    ("null key on both sides", [(None, 1)], [(None, 2), (None, 3)], []),
    ("null key in source only", [(None, 1)], [("2024-01-01", 1)], [(None, 1)]),
    ("exact duplicates", [("2024-01-01", 1), ("2024-01-01", 1)], [], [("2024-01-01", 1), ("2024-01-01", 1)]),
    ("one key, two values", [("2024-01-01", 1), ("2024-01-01", 2)], [], [("2024-01-01", 1), ("2024-01-01", 2)]),
]


@pytest.mark.parametrize("name,source,target,expected", CASES, ids=[c[0] for c in CASES])
def test_missing_by_key(spark, name, source, target, expected):
    got = missing_by_key(frame(spark, source), frame(spark, target), ["date"]).collect()
    assert rows(got) == rows([(d(a), b) for a, b in expected])


def test_subtract_keeps_unmatched_duplicates_and_aligns_by_name(spark):
    left = frame(spark, [("2024-01-01", 1), ("2024-01-01", 1), ("2024-01-02", 2), (None, None)])
    right = spark.createDataFrame([(1, d("2024-01-01")), (None, None)], "value int, date date")
    got = subtract_rows(left, right).collect()
    assert rows(got) == rows([(d("2024-01-02"), 2)])
    dup = frame(spark, [("2024-01-03", 3), ("2024-01-03", 3)])
    assert len(subtract_rows(dup, right).collect()) == 2
    assert dup.subtract(right.select("date", "value")).count() == 1


def test_subtract_is_neither_except_nor_except_all(spark):
    left = frame(spark, [("2024-01-01", 1), ("2024-01-01", 1), ("2024-01-02", 2), ("2024-01-02", 2)])
    right = frame(spark, [("2024-01-01", 1)])
    assert subtract_rows(left, right).count() == 2
    assert left.subtract(right).count() == 1
    assert left.exceptAll(right).count() == 3


def test_subtract_rejects_different_columns(spark):
    with pytest.raises(ValueError):
        subtract_rows(frame(spark, [("2024-01-01", 1)]), frame(spark, [("2024-01-01", 1)]).withColumn("x", F.lit(1)))


def test_left_join_null_safe_fans_out_and_keeps_unmatched(spark):
    left = spark.createDataFrame([(1, d("2024-01-01")), (2, None), (3, d("2024-01-09"))], "id int, date date")
    right = spark.createDataFrame([("a", d("2024-01-01")), ("b", d("2024-01-01")), ("c", None)], "_id string, date date")
    got = left_join_null_safe(left, right, ["date"]).select("l.id", "r._id").collect()
    assert rows(got) == rows([(1, "a"), (1, "b"), (2, "c"), (3, None)])


def test_multiset_excess(spark):
    left = frame(spark, [("2024-01-01", 1)] * 3 + [("2024-01-02", 2), (None, None)])
    right = frame(spark, [("2024-01-01", 1), ("2024-01-02", 2), ("2024-01-02", 2), (None, None)])
    got = multiset_excess(left, right, ["date", "value"]).collect()
    assert rows(got) == rows([(d("2024-01-01"), 1, 2)])


def test_anti_join_plan_is_a_hash_or_merge_join(spark):
    plan = missing_by_key(frame(spark, [("2024-01-01", 1)]), frame(spark, [("2024-01-01", 1)]), ["date"])
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in text and "Cartesian" not in text


def test_map_columns_are_refused_by_name(spark):
    from twinstore.operators.diff import require_comparable

    df = spark.createDataFrame([({"k": 1}, 1)], "props map<string,int>, v int")
    with pytest.raises(ValueError, match="props"):
        require_comparable(df, ["v", "props"])
    with pytest.raises(ValueError, match="props"):
        missing_by_key(df, df, ["props"])


ROW_CASES = [
    ("changed value", [("2024-01-01", 9)], [("2024-01-01", 1)], [("2024-01-01", 9)]),
    ("exact duplicates", [("2024-01-01", 1), ("2024-01-01", 1)], [], [("2024-01-01", 1), ("2024-01-01", 1)]),
    ("duplicates, one copy in target", [("2024-01-01", 1), ("2024-01-01", 1)], [("2024-01-01", 1)], []),
    ("null key and value on both sides", [(None, None)], [(None, None)], []),
]


@pytest.mark.parametrize("name,source,target,expected", ROW_CASES, ids=[c[0] for c in ROW_CASES])
def test_row_difference(spark, name, source, target, expected):
    got = subtract_rows(frame(spark, source), frame(spark, target)).collect()
    assert rows(got) == rows([(d(a), b) for a, b in expected])


def test_copy_of_exact_duplicates_writes_one(spark):
    src = frame(spark, [("2024-01-01", 1), ("2024-01-01", 1)])
    assert src.distinct().count() == 1


def test_hot_key_of_an_anti_join_is_split(spark):
    small = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        rows_ = spark.range(0, 200000, 1, 8).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
        missing = missing_by_key(rows_, spark.range(1, 50).select(F.col("id").alias("k")), ["k"])
        missing.collect()
        assert "skew=true" in missing._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
