"""Text files as DataFrames of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of each file: file name and the line's text (`value`)."""
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("file"), "value")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """line_no (from 1 within its file), file and value of every line; only a line feed ends a line.

    Files are read in blocks.  A first pass counts the lines of each block; a
    line's number is its position in the block plus the lines of the blocks
    before it.
    """
    block = ["_path", "_start"]
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("_metadata.file_name").alias("file"),
        "value",
        F.monotonically_increasing_id().alias("_at"),
    )
    blocks = lines.groupBy(*block).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select(*block, (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return lines.join(offsets, block).select((F.col("_at") + F.col("_offset")).alias("line_no"), "file", "value")
