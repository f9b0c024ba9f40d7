import numpy as np
import pytest
from pyspark.sql import functions as F

from twinstore.operators.estimate import approx_distinct, approx_missing, bernoulli_sample, impute_single_missing


def test_sketch_exact_below_nominal_size_with_null_parts(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 1), ("a", None), (None, None), ("1", None)], "s string, k int")
    assert df.agg(approx_distinct(["s", "k"])).first()[0] == 5


def test_sketch_close_on_many_keys(spark):
    df = spark.range(300_000).select((F.col("id") % 200_000).alias("k"), F.lit("x").alias("s"))
    est = df.agg(approx_distinct(["s", "k"])).first()[0]
    assert abs(est - 200_000) / 200_000 < 0.02


def test_missing_estimate(spark):
    src = spark.range(1000).select(F.col("id").alias("k"))
    tgt = spark.range(600, 1500).select(F.col("id").alias("k"))
    got = approx_missing(src, tgt, ["k"]).first()
    assert (got["missing_estimate"], got["table_keys_estimate"]) == (600, 1000)


def test_sample_is_repeatable_and_within_bounds(spark):
    df = spark.range(200_000)
    a = bernoulli_sample(df, 0.001, 7).collect()
    b = bernoulli_sample(df, 0.001, 7).collect()
    assert a == b
    assert abs(len(a) - 200) <= 4 * np.sqrt(200) + 2


def test_impute_matches_least_squares(spark):
    rng = np.random.default_rng(3)
    full = rng.normal(size=(40, 4)).round(1)
    rows = [("S1", i, *map(float, r)) for i, r in enumerate(full)]
    rows += [("S1", 100, None, 1.0, 2.0, 3.0), ("S1", 101, 1.0, None, None, 3.0), ("S2", 102, None, 1.0, 1.0, 1.0)]
    rows += [(None, 103, None, 1.0, 1.0, 1.0)]
    cols = ["a", "b", "c", "e"]
    df = spark.createDataFrame(rows, "station string, id long, a double, b double, c double, e double")
    got = {(r["id"], r["reading"]): r["imputed"] for r in impute_single_missing(df, "station", cols, "id").collect()}
    x = np.column_stack([np.ones(40), full[:, 1:]])
    coef = np.linalg.lstsq(x, full[:, 0], rcond=None)[0]
    assert set(got) == {(100, "a")}
    assert got[(100, "a")] == pytest.approx(coef @ [1, 1.0, 2.0, 3.0], rel=1e-9)


def test_sample_does_not_depend_on_partitions(spark):
    df = spark.range(20000)
    one = {r["id"] for r in bernoulli_sample(df.coalesce(1), 0.05, 7).collect()}
    assert one == {r["id"] for r in bernoulli_sample(df.repartition(7), 0.05, 7).collect()}
    assert 800 < len(one) < 1200
