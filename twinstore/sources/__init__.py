"""Stores and file sources.

A store is a small descriptor with read and write methods.  The relational
table is read over JDBC in production or kept as a Parquet folder; the
document collection is MongoDB in production or a JSON Lines folder.
"""

from twinstore.sources.stores import (
    JdbcTable,
    JsonLinesCollection,
    MongoCollection,
    ParquetTable,
    WriteReport,
)
from twinstore.sources.text import read_text_lines

__all__ = [
    "JdbcTable",
    "JsonLinesCollection",
    "MongoCollection",
    "ParquetTable",
    "WriteReport",
    "read_text_lines",
]
