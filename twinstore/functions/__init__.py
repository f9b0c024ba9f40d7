"""Column expressions: calendar dates against instants, JSON and delimited text, line parsers."""

from twinstore.functions.codecs import (
    delimited_lines,
    json_to_rows,
    rows_to_delimited,
    rows_to_json,
    with_header_per_partition,
)
from twinstore.functions.dates import (
    date_to_utc_instant,
    local_date,
    parse_date,
    shift_date,
    utc_date,
)
from twinstore.functions.lines import (
    parse_document_lines,
    parse_rating_lines,
    parse_table_csv_lines,
    unknown_fields,
)

__all__ = [
    "date_to_utc_instant",
    "delimited_lines",
    "json_to_rows",
    "local_date",
    "parse_date",
    "parse_document_lines",
    "parse_rating_lines",
    "parse_table_csv_lines",
    "rows_to_delimited",
    "rows_to_json",
    "shift_date",
    "unknown_fields",
    "utc_date",
    "with_header_per_partition",
]
