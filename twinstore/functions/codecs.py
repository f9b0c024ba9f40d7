"""Rows to JSON and delimited text as column expressions, never per-row Python."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE_SPACE = " \t\n\x0b\f\r"

# Instant text with microsecond precision, Spark's own, for lossless renderings.
FULL_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def rows_to_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One JSON object per row; dates as yyyy-MM-dd, instants as UTC text, null fields left out."""
    cols = columns or df.columns
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"timestampFormat": FULL_INSTANT_FORMAT, "timeZone": "UTC"})


def rows_to_delimited(df: DataFrame, columns: list[str] | None = None, sep: str = ",") -> Column:
    """One delimited line per row, each value under its own column; null is an empty field."""
    cols = columns or df.columns
    return F.to_csv(
        F.struct(*[F.col(c) for c in cols]),
        {
            "sep": sep,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "escape": '"',
            "dateFormat": "yyyy-MM-dd",
        },
    )


# A text field is quoted when it holds the separator, a quote, a line break or edge white space.
NEEDS_QUOTES = r'["\r\n]|^\s|\s\z'


def csv_field(c: Column, dtype: T.DataType, sep: str = ",") -> Column:
    """One value as delimited text: null is empty, an empty string is "", quotes doubled."""
    if isinstance(dtype, T.StringType):
        trigger = F.instr(c, sep) > 0
        quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(trigger | c.rlike(NEEDS_QUOTES) | (c == ""), quoted).otherwise(c)
    elif isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, T.TimestampType):
        text = F.date_format(F.to_utc_timestamp(c, "UTC"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def delimited_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """Each row rendered as one delimited line (column `value`), every value under its own column."""
    return df.select(F.concat_ws(sep, *[csv_field(F.col(f.name), f.dataType, sep) for f in df.schema.fields]).alias("value"))


def with_header_per_partition(lines: DataFrame, header: str) -> DataFrame:
    """Put a header line before the first line of every non-empty partition, and so of every part file."""
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return lines.select(F.when(row == 0, F.concat(F.lit(header + "\n"), "value")).otherwise(F.col("value")).alias("value"))


def one_json_value(text: Column) -> Column:
    """True for text that is exactly one JSON value, with nothing before or behind it.

    JSON functions read the first value and ignore what follows.  As one item of
    two in an array, on either side, the text is counted whole.
    """
    before = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    behind = F.json_array_length(F.concat(F.lit("[0,"), text, F.lit("]")))
    return F.coalesce((before == 2) & (behind == 2), F.lit(False))


def json_to_rows(df: DataFrame, column: str, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Records from a JSON text column holding one object or an array of objects per row.

    An absent field is null.  With strict, malformed text fails the job;
    otherwise it yields no record.  Unknown fields are ignored here; find them
    with functions.lines.unknown_fields.
    """
    text = F.btrim(F.col(column), F.lit(WHITE_SPACE))
    as_array = F.when(text.startswith("["), text).otherwise(F.concat(F.lit("["), text, F.lit("]")))
    if strict:
        several = (text != "") & ~one_json_value(text)
        text_error = F.raise_error(F.concat(F.lit("not one JSON value: "), F.substring(text, 1, 200))).cast("string")
        as_array = F.when(several, text_error).otherwise(as_array)
    options = {"timestampFormat": FULL_INSTANT_FORMAT, "timeZone": "UTC"}
    if strict:
        options["mode"] = "FAILFAST"
    records = F.from_json(as_array, T.ArrayType(schema), options)
    return df.select(F.inline(F.coalesce(records, F.array().cast(T.ArrayType(schema)))))
