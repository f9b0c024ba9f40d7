"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_training(doc_id: Column) -> Column:
    """False for the fifth of the documents that is held out: crc32(doc_id as text) mod 5 = 0."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0


def bounded(rows: DataFrame, size: int) -> DataFrame:
    """All rows, or about size of them picked by a hash of doc_id if there are more; never over 1.2 * size."""
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))).limit(size + size // 5)
