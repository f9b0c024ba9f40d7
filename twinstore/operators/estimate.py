"""Approximate counts, samples and per-group linear fits.

Distinct counts use Theta sketches: each partition keeps the smallest
hashes of its keys, sketches merge associatively, and the count is exact
while fewer distinct keys than the sketch's nominal size were seen.  The
relative standard error beyond that is about 1/sqrt(2**lg_nominal).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_LG_NOMINAL = 16


def key_token(*cols: str | Column) -> Column:
    """An injective text encoding of a composite key, nulls distinct from any value.

    Each part is prefixed by its null marker and length, so no two different
    keys share a token.
    """
    parts = []
    for c in cols:
        v = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.when(v.isNull(), F.lit("n")).otherwise(F.concat(F.lit("v"), F.length(v).cast("string"), F.lit(":"), v)))
    return F.concat(*parts)


def approx_distinct(keys: list[str], lg_nominal: int = DEFAULT_LG_NOMINAL) -> Column:
    """Aggregate: estimated number of distinct keys (exact below 2**lg_nominal)."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(key_token(*keys), lg_nominal))


def approx_missing(
    source: DataFrame, target: DataFrame, keys: list[str], lg_nominal: int = DEFAULT_LG_NOMINAL
) -> DataFrame:
    """Estimated distinct source keys absent from the target, and distinct source keys.

    Both sides are scanned once into sketches, merged across partitions; the
    set difference is taken on the two sketches.
    """
    both = source.select(key_token(*keys).alias("_s"), F.lit(None).cast("string").alias("_t")).unionByName(
        target.select(F.lit(None).cast("string").alias("_s"), key_token(*keys).alias("_t"))
    )
    sketches = both.agg(
        F.theta_sketch_agg("_s", lg_nominal).alias("s"), F.theta_sketch_agg("_t", lg_nominal).alias("t")
    )
    return sketches.select(
        F.greatest(F.round(F.theta_sketch_estimate(F.theta_difference("s", "t"))), F.lit(0)).cast("long").alias(
            "missing_estimate"
        ),
        F.round(F.theta_sketch_estimate("s")).cast("long").alias("table_keys_estimate"),
    )


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, id_column: str = "id") -> DataFrame:
    """Each row kept with the given probability, by a hash of its id and the seed.

    The same rows are drawn however the table is split into files and tasks.
    """
    steps = 1 << 52
    return df.where(F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(steps)) < int(fraction * steps))


# ------------------------------------------------------------------ linear fits


def fit_moments(df: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """Per group: row count, means and population covariances of complete rows.

    Covariances are aggregated with Spark's streaming-stable formulas and
    combined map-side, so a hot group costs no more than any other.
    """
    complete = df.where(F.col(group).isNotNull())
    for c in columns:
        complete = complete.where(F.col(c).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"mean_{i}") for i, c in enumerate(columns)]
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j >= i:
                aggs.append(F.covar_pop(a, b).alias(f"cov_{i}_{j}"))
    return complete.groupBy(group).agg(*aggs)


def fit_solver(group: str, columns: list[str], min_rows: int):
    """A mapInPandas function: OLS with intercept for each column on the others, per group.

    Works from each group's moments.  A fit is kept when it has at least
    min_rows rows and a unique solution (the others' covariance matrix has
    full rank).  The function is self-contained so it ships to Python
    workers by value.
    """
    k = len(columns)

    def solve(batches):
        for moments in batches:
            out = []
            for _, row in moments.iterrows():
                if row["n"] < min_rows:
                    continue
                cov = np.empty((k, k))
                for i in range(k):
                    for j in range(k):
                        cov[i, j] = row[f"cov_{min(i, j)}_{max(i, j)}"]
                mean = np.array([row[f"mean_{i}"] for i in range(k)])
                for t in range(k):
                    xs = [i for i in range(k) if i != t]
                    sxx = cov[np.ix_(xs, xs)]
                    if np.linalg.matrix_rank(sxx) < len(xs):
                        continue
                    beta = np.linalg.solve(sxx, cov[xs, t])
                    intercept = mean[t] - beta @ mean[xs]
                    out.append((row[group], columns[t], float(intercept), *[float(b) for b in beta]))
            names = [group, "target", "intercept", *[f"b{i + 1}" for i in range(k - 1)]]
            yield pd.DataFrame(out, columns=names)

    return solve


def impute_single_missing(df: DataFrame, group: str, columns: list[str], id_column: str, min_rows: int = 10) -> DataFrame:
    """Fill a row's one missing value among `columns` from the others by its group's linear fit.

    The moments are one aggregation per group; the fits are solved per
    group in Python over those few numbers, and joined back to the rows
    that miss exactly one value.
    """
    k = len(columns)
    moments = fit_moments(df, group, columns)
    fit_schema = T.StructType(
        [
            T.StructField(group, df.schema[group].dataType),
            T.StructField("target", T.StringType()),
            T.StructField("intercept", T.DoubleType()),
            *[T.StructField(f"b{i + 1}", T.DoubleType()) for i in range(k - 1)],
        ]
    )
    fits = moments.mapInPandas(fit_solver(group, columns, min_rows), schema=fit_schema)
    n_null = sum(F.col(c).isNull().cast("int") for c in columns)
    missing_name = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    gaps = df.where(F.col(group).isNotNull() & (n_null == 1)).withColumn("target", missing_name)
    joined = gaps.join(fits, [group, "target"], "inner")
    branches = []
    for t, c in enumerate(columns):
        others = [x for i, x in enumerate(columns) if i != t]
        value = F.col("intercept")
        for i, x in enumerate(others):
            value = value + F.col(f"b{i + 1}") * F.col(x)
        branches.append((c, value))
    imputed = F.when(F.col("target") == branches[0][0], branches[0][1])
    for c, v in branches[1:]:
        imputed = imputed.when(F.col("target") == c, v)
    return joined.select(id_column, F.col("target").alias("reading"), imputed.alias("imputed"))
