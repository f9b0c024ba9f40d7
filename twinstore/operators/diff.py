"""Null-safe joins and differences between two DataFrames.

Keys and payloads compare null-safely, so null matches null and a row with
a null key is matched like any other.  Each key becomes two plain columns,
its value with nulls replaced and a null flag, so comparisons are ordinary
equi-joins (shuffled hash or sort-merge, never a nested loop).  The side
used only for membership is reduced to its distinct keys first, which
collapses hot keys before the shuffle, and because the distinct and the
join share the same key columns the reduced side is shuffled only once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _filler(dtype: T.DataType) -> Column | None:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast(dtype)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(0).cast("timestamp").cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.BinaryType):
        return F.lit(b"").cast(dtype)
    return None


def require_comparable(df: DataFrame, columns: list[str]) -> None:
    """Fail, naming the column, when a column cannot be compared or de-duplicated (a map)."""
    for c in columns:
        if "map<" in df.schema[c].dataType.simpleString():
            raise ValueError(f"column {c} holds a map, which cannot be compared; render it with to_json first")


def null_safe_keys(df: DataFrame, keys: list[str], tag: str = "_ns") -> tuple[DataFrame, list[str]]:
    """Add plain join columns encoding each key null-safely: (value or filler, is-null flag).

    Two rows have equal join columns exactly when every key is equal or both
    null.  Keys of types without a filler are kept as they are.
    """
    require_comparable(df, keys)
    cols, names = [], []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        fill = _filler(dtype)
        if fill is None:
            cols.append(F.col(k).alias(f"{tag}{i}"))
            names.append(f"{tag}{i}")
            continue
        value = F.col(k)
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            # Floating keys as shortest exact text, -0.0 folded into 0.0 as equality
            # does; plain columns keep the shuffle for a distinct reusable by the join.
            value, fill = (value + F.lit(0.0)).cast("string"), F.lit("")
        cols.append(F.coalesce(value, fill).alias(f"{tag}{i}v"))
        cols.append(F.col(k).isNull().alias(f"{tag}{i}n"))
        names += [f"{tag}{i}v", f"{tag}{i}n"]
    return df.select("*", *cols), names


def decoded_keys(df: DataFrame, keys: list[str], types: dict, tag: str = "_ns") -> list[Column]:
    """The original key values rebuilt from the columns null_safe_keys added."""
    out = []
    for i, k in enumerate(keys):
        if f"{tag}{i}v" not in df.columns:
            out.append(F.col(f"{tag}{i}").alias(k))
            continue
        value = F.col(f"{tag}{i}v").cast(types[k])
        out.append(F.when(F.col(f"{tag}{i}n"), F.lit(None).cast(types[k])).otherwise(value).alias(k))
    return out


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition: every key equal or both null."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _check_columns(df: DataFrame, columns: list[str], side: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{side} side lacks column(s): {', '.join(missing)}")


def left_join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left outer join on null-safe key equality; repeated keys fan out.

    Both sides keep their own columns; reference them through the aliases
    `l` and `r` (for example `F.col("r._id")`).
    """
    _check_columns(left, keys, "left")
    _check_columns(right, keys, "right")
    l, r = left.alias("l"), right.alias("r")
    cond = reduce(lambda a, b: a & b, [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys])
    return l.join(r, cond, "left")


def missing_by_key(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key matches no target row; all copies are kept."""
    _check_columns(source, keys, "source")
    _check_columns(target, keys, "target")
    require_comparable(source, keys)
    return source.join(*held_keys(target, source, keys), "left_anti")


def held_keys(target: DataFrame, source: DataFrame, keys: list[str]) -> tuple[DataFrame, Column]:
    """The target's distinct keys and the null-safe condition to join source with them.

    The distinct runs on the raw columns and the join on null-safe ones, so
    each has its own shuffle and Spark can split a hot key of the source.
    """
    held = target.select(*[F.col(k).alias(f"_held{i}") for i, k in enumerate(keys)]).distinct()
    return held, reduce(lambda a, b: a & b, [source[k].eqNullSafe(held[f"_held{i}"]) for i, k in enumerate(keys)])


def subtract_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows equal to no right row in every column; unmatched duplicates all stay.

    Columns are aligned by name and the two sides must have the same set.
    This is neither a distinct difference (EXCEPT) nor a subtraction of
    counts (EXCEPT ALL).
    """
    if set(left.columns) != set(right.columns):
        raise ValueError(
            "subtract needs the same columns on both sides; "
            f"left only: {sorted(set(left.columns) - set(right.columns))}, "
            f"right only: {sorted(set(right.columns) - set(left.columns))}"
        )
    return missing_by_key(left, right.select(*left.columns), left.columns)


def distinct_missing(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct left rows (over `columns`) equal to no right row, null-safely.

    Both sides are reduced to distinct encoded rows, which hash-partitions
    them the way the anti join needs, so each side is shuffled once.
    """
    types = {c: left.schema[c].dataType for c in columns}
    lk, on = null_safe_keys(left.select(*columns), columns)
    rk, _ = null_safe_keys(right.select(*columns), columns)
    kept = lk.select(*on).distinct().join(rk.select(*on).distinct(), on, "left_anti")
    return kept.select(*decoded_keys(kept, columns, types))


def multiset_excess(left: DataFrame, right: DataFrame, columns: list[str], name: str = "n_extra") -> DataFrame:
    """Per distinct left row, how many more times it occurs on the left than on the right.

    Both sides are counted per row first (partial aggregation before the
    shuffle) on the same null-safe key columns, so the join needs no second
    shuffle; only positive differences are returned.
    """
    types = {c: left.schema[c].dataType for c in columns}
    lk, on = null_safe_keys(left.select(*columns), columns)
    rk, _ = null_safe_keys(right.select(*columns), columns)
    lc = lk.groupBy(*on).agg(F.count(F.lit(1)).alias("_nl"))
    rc = rk.groupBy(*on).agg(F.count(F.lit(1)).alias("_nr"))
    joined = lc.join(rc, on, "left")
    extra = F.col("_nl") - F.coalesce(F.col("_nr"), F.lit(0))
    return joined.where(extra > 0).select(*decoded_keys(joined, columns, types), extra.cast("long").alias(name))
