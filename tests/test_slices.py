import pytest
from twinstore.plans.reads import read_in_slices


def test_read_in_slices_keeps_rows_and_splits(spark, scratch):
    spark.range(0, 1000).repartition(1).write.parquet(scratch + "/t")
    sliced = read_in_slices(spark.read.parquet(scratch + "/t"), "id", 5)
    assert sliced.rdd.getNumPartitions() >= 5
    assert sorted(r[0] for r in sliced.collect()) == list(range(1000))
