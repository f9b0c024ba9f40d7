"""Parsing of exported text lines into typed rows, as column expressions.

Each parser returns the input lines with a `status` column ('valid',
'invalid' or 'skipped') and the typed fields, so that one pass over the
text yields both the rows and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinstore.functions.codecs import WHITE_SPACE, one_json_value
from twinstore.functions.dates import date_to_utc_instant
from twinstore.records import DOCUMENT, READINGS, TABLE_CSV_HEADER, RATING_FILE_HEADER

# Whole-text patterns; \z is the absolute end, so a trailing line break never matches.
INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Instant text with an offset or Z, optionally with seconds and a fraction (longer ones are cut to 6 digits first).
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSS]]XXX"
NUMERIC_JSON_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

DOCUMENT_FIELDS = DOCUMENT.fieldNames()


def _status(skip: Column, valid: Column) -> Column:
    return F.when(skip, F.lit("skipped")).when(valid, F.lit("valid")).otherwise(F.lit("invalid"))


def strip_one_cr(value: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(value, "\r\\z", "")


def day_or_null(text: Column) -> Column:
    """yyyy-MM-dd text naming a real day, else null."""
    return F.when(text.rlike(ISO_DAY), F.try_to_date(text, "yyyy-MM-dd"))


def instant_text(text: Column) -> Column:
    """ISO-8601 instant with offset (+hh:mm, +hhmm or +hh) or Z, or yyyy-MM-dd meaning UTC midnight; else null.

    Seconds may be left out.  Digits of a second beyond the sixth are cut off.
    """
    to_the_microsecond = F.regexp_replace(text, r"(\.[0-9]{6})[0-9]+", "$1")
    whole_hours = F.regexp_replace(to_the_microsecond, r"(T.*[+-][0-9]{2})\z", "$1:00")
    to_the_microsecond = F.regexp_replace(whole_hours, r"(T.*[+-][0-9]{2})([0-9]{2})\z", "$1:$2")
    return F.coalesce(
        F.try_to_timestamp(to_the_microsecond, F.lit(ISO_INSTANT)),
        F.when(text.rlike(ISO_DAY), date_to_utc_instant(F.try_to_date(text, "yyyy-MM-dd"))),
    )


# ------------------------------------------------------------------ JSON Lines


def _absent(json_type: Column) -> Column:
    return json_type.isNull() | (json_type == "VOID")


def _json_type(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def object_keys(value: Column) -> Column:
    """Top-level field names of a line holding exactly one JSON object, else null."""
    t = F.btrim(value, F.lit(WHITE_SPACE))
    return F.when(t.startswith("{") & one_json_value(t), F.json_object_keys(t))


def unknown_fields(value: Column, declared: list[str] = DOCUMENT_FIELDS) -> Column:
    """Field names outside the declared ones, each once, ascending; null when not an object."""
    keys = object_keys(value)
    return F.array_sort(F.array_distinct(F.array_except(keys, F.array(*[F.lit(d) for d in declared]))))


def parse_document_lines(lines: DataFrame) -> DataFrame:
    """Validate and type exported document lines (one JSON object per line).

    A line is valid when it is one object with no fields beyond the
    document's; `_id` is text or {"$oid": text}; station is text; readings
    are numbers, numeric text or null; date is an instant with offset or Z,
    {"$date": such text}, or yyyy-MM-dd meaning UTC midnight.  Absent fields
    are null.  Blank lines are skipped.

    The work is staged in successive projections so that each line is
    parsed once: the text as a variant (for JSON types), as a struct of
    strings (for exact numeric text) and as a list of top-level keys.
    """
    as_text = T.StructType([T.StructField(f, T.StringType()) for f in DOCUMENT_FIELDS])
    parsed = lines.select("line_no", "file", "value", F.btrim(F.col("value"), F.lit(WHITE_SPACE)).alias("_t")).select(
        "line_no",
        "file",
        "value",
        "_t",
        F.try_parse_json("_t").alias("_v"),
        F.from_json("_t", as_text).alias("_s"),
        F.json_object_keys("_t").alias("_keys"),
    )
    v = F.col("_v")
    typed = parsed.select(
        "line_no",
        "file",
        "value",
        "_t",
        "_s",
        F.schema_of_variant(v).alias("_top"),
        F.size(F.array_except("_keys", F.array(*[F.lit(d) for d in DOCUMENT_FIELDS]))).alias("_n_unknown"),
        *[_json_type(v, f).alias(f"_type_{f}") for f in DOCUMENT_FIELDS],
        F.try_variant_get(v, "$._id['$oid']", "string").alias("_oid"),
        F.try_variant_get(v, "$.date['$date']", "string").alias("_date_text"),
    )
    ty = {f: F.col(f"_type_{f}") for f in DOCUMENT_FIELDS}
    text = F.col("_s")
    t = F.col("_t")
    structural = t.startswith("{") & F.col("_top").startswith("OBJECT") & (F.col("_n_unknown") == 0) & one_json_value(t)
    oid_type, date_type = "OBJECT<`$oid`: STRING>", "OBJECT<`$date`: STRING>"
    id_ok = _absent(ty["_id"]) | (ty["_id"] == "STRING") | (ty["_id"] == oid_type)
    st_ok = _absent(ty["station"]) | (ty["station"] == "STRING")
    d_text = F.when(ty["date"] == "STRING", text["date"]).when(ty["date"] == date_type, F.col("_date_text"))
    values = typed.select(
        "line_no",
        "file",
        "value",
        (t == "").alias("_blank"),
        (structural & id_ok & st_ok).alias("_shape_ok"),
        F.when(ty["_id"] == "STRING", text["_id"]).when(ty["_id"] == oid_type, F.col("_oid")).alias("_id"),
        text["station"].alias("station"),
        *[
            (
                _absent(ty[r])
                | ty[r].rlike(NUMERIC_JSON_TYPES)
                | ((ty[r] == "STRING") & F.trim(text[r]).rlike(NUMBER_TEXT))
            ).alias(f"_ok_{r}")
            for r in READINGS
        ],
        *[F.when(~_absent(ty[r]), F.trim(text[r]).try_cast("double")).alias(r) for r in READINGS],
        (_absent(ty["date"])).alias("_no_date"),
        instant_text(d_text).alias("date"),
    )
    valid = F.coalesce(
        F.col("_shape_ok")
        & F.col(f"_ok_{READINGS[0]}")
        & F.col(f"_ok_{READINGS[1]}")
        & F.col(f"_ok_{READINGS[2]}")
        & F.col(f"_ok_{READINGS[3]}")
        & (F.col("_no_date") | F.col("date").isNotNull()),
        F.lit(False),
    )
    labelled = values.withColumn("status", _status(F.col("_blank"), valid))
    ok = F.col("status") == "valid"
    return labelled.select(
        "line_no",
        "file",
        "value",
        "status",
        *[F.when(ok, F.col(c)).alias(c) for c in ["_id", "station", *READINGS, "date"]],
    )


# ------------------------------------------------------------------ delimited


def parse_table_csv_lines(lines: DataFrame, header: str = TABLE_CSV_HEADER) -> DataFrame:
    """Validate and type lines of the table's CSV export.

    One trailing carriage return is removed; empty lines and header lines
    are skipped.  A data line has exactly seven comma-separated fields: an
    integer id, station text (empty is null), a yyyy-MM-dd real day or empty,
    and four decimal readings or empty.
    """
    line = strip_one_cr(F.col("value"))
    f = F.split(line, ",", -1)
    n_fields = len(header.split(","))

    def field(i: int) -> Column:
        return F.element_at(f, i + 1)

    id_val = integer_or_null(field(0), "long")
    id_ok = id_val.isNotNull()
    date_raw = field(2)
    date_val = day_or_null(date_raw)
    date_ok = (date_raw == "") | date_val.isNotNull()
    readings_ok = [(field(3 + i) == "") | field(3 + i).rlike(DECIMAL) for i in range(4)]
    valid = F.coalesce(
        (F.size(f) == n_fields) & id_ok & date_ok & readings_ok[0] & readings_ok[1] & readings_ok[2] & readings_ok[3],
        F.lit(False),
    )
    status = _status((line == "") | (line == header), valid)
    ok = status == "valid"
    return lines.select(
        "line_no",
        "file",
        "value",
        status.alias("status"),
        F.when(ok, id_val).alias("id"),
        F.when(ok & (field(1) != ""), field(1)).alias("station"),
        F.when(ok, date_val).alias("date"),
        *[F.when(ok & (field(3 + i) != ""), field(3 + i).try_cast("double")).alias(r) for i, r in enumerate(READINGS)],
    )


def unquote(x: Column) -> Column:
    """A field without its enclosing double quotes, if it has them."""
    return F.when(
        x.startswith('"') & x.endswith('"') & (F.length(x) >= 2), F.regexp_extract(x, '^"(.*)"$', 1)
    ).otherwise(x)


def integer_or_null(x: Column, dtype: str) -> Column:
    """Integer text of the given type, else null (out of range included)."""
    return F.when(x.rlike(INTEGER), x.try_cast(dtype))


def parse_rating_lines(lines: DataFrame, header: str = RATING_FILE_HEADER) -> DataFrame:
    """Validate and type semicolon-separated rating lines.

    One trailing carriage return is removed; empty and header lines are
    skipped.  A field enclosed in double quotes is read without them.  A
    valid line has four integer fields: user_id, movie_id, rating, timestamp.
    """
    line = strip_one_cr(F.col("value"))
    f = F.split(line, ";", -1)
    names = ["user_id", "movie_id", "rating", "rated_at"]
    types = ["long", "long", "int", "long"]
    typed = [integer_or_null(unquote(F.element_at(f, i + 1)), t) for i, t in enumerate(types)]
    valid = F.coalesce(
        (F.size(f) == 4) & typed[0].isNotNull() & typed[1].isNotNull() & typed[2].isNotNull() & typed[3].isNotNull(),
        F.lit(False),
    )
    status = _status((line == "") | (line == header), valid)
    ok = status == "valid"
    return lines.select(
        "line_no", "file", "value", status.alias("status"), *[F.when(ok, c).alias(n) for c, n in zip(typed, names)]
    )
