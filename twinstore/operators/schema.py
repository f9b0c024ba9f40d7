"""Binding data to declared record schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinstore.functions.dates import utc_date


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of the declared schema, bound by name and cast to the declared types.

    Extra source columns are ignored.  A declared column missing from the
    source is an error naming it (unlike DataFrame.to, which would silently
    fill a nullable column with null).
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"declared column(s) missing from the source: {', '.join(missing)}")
    return df.select(*[_convert(F.col(f.name), df.schema[f.name].dataType, f.dataType).alias(f.name) for f in schema.fields])


def _convert(c, source: T.DataType, target: T.DataType):
    """A column in the declared type; an instant bound to a date becomes its UTC calendar day."""
    if source == target:
        return c
    if isinstance(source, T.TimestampType) and isinstance(target, T.DateType):
        return utc_date(c)
    return c.cast(target)


@dataclass(frozen=True)
class FieldSpec:
    """A declared field: its name, type, and whether a value is required."""

    name: str
    dtype: T.DataType
    required: bool = False
    date_format: str = "yyyy-MM-dd"


def _to_declared(df: DataFrame, spec: FieldSpec):
    c = F.col(spec.name)
    src = df.schema[spec.name].dataType
    if isinstance(spec.dtype, T.StringType) and isinstance(src, T.DateType):
        return F.date_format(c, spec.date_format)
    return c if src == spec.dtype else c.cast(spec.dtype)


def apply_schema(
    df: DataFrame, fields: list[FieldSpec], mode: str = "reject", keep: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Impose declared types; rows breaking a requirement are rejected or fail the job.

    Returns (accepted rows in the declared columns, rejected rows).  Rejected
    rows keep the `keep` columns (such as the row id) plus the declared ones
    and name the first broken field in `rejected_field`.  In mode "strict"
    the first such row fails the job with the column's name instead.
    """
    if mode not in ("reject", "strict"):
        raise ValueError("mode must be 'reject' or 'strict'")
    missing = [f.name for f in fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"declared column(s) missing from the source: {', '.join(missing)}")
    keep = [k for k in (keep or []) if k not in [f.name for f in fields]]
    typed = df.select(*keep, *[_to_declared(df, f).alias(f.name) for f in fields])
    required = [f.name for f in fields if f.required]
    if not required:
        return typed.select(*[f.name for f in fields]), typed.limit(0)
    broken = F.coalesce(*[F.when(F.col(n).isNull(), F.lit(n)) for n in required])
    if mode == "strict":
        # A filter, unlike a column, stays in the plan when its columns are not read.
        error = F.raise_error(F.concat(F.lit("required column is null: "), broken)).cast("boolean")
        checked = typed.where(F.when(broken.isNotNull(), error).otherwise(F.lit(True)))
        return checked.select(*[f.name for f in fields]), typed.limit(0)
    accepted = typed.where(broken.isNull()).select(*[f.name for f in fields])
    rejected = typed.where(broken.isNotNull()).withColumn("rejected_field", broken)
    return accepted, rejected
