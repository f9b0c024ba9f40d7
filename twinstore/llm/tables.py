"""Written intermediate tables: they cut lineage and survive lost executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinstore.session import work_dir

_blocks: ContextVar[tuple[list[str], ...]] = ContextVar("_blocks", default=())
"""For each open temporary() block, the folders written in it."""


@contextmanager
def temporary(spark: SparkSession) -> Iterator[None]:
    """Delete the tables saved within the block when it ends, except those saved to be kept.

    What the block returns may only read tables that are kept.
    """
    folders: list[str] = []
    token = _blocks.set((*_blocks.get(), folders))
    try:
        yield
    finally:
        _blocks.reset(token)
        for folder in folders:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def saved(df: DataFrame, name: str, large: bool = False, keep: bool = False) -> DataFrame:
    """Write df under the session's shared checkpoint folder and read it back.

    Executors keep the shuffle files of a finished write until the driver's
    garbage collector finds it unused; after a large one that is done at once.
    A table to keep outlives the temporary() block it is saved in, and belongs to the one around it.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    blocks = _blocks.get()[: -1 if keep else None]
    if blocks:
        blocks[-1].append(path)
    df.write.parquet(path)
    if large:
        spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame) -> Column:
    """All columns of docs as one struct, row, so that no name clashes with those an operator adds."""
    return F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row")


def unpacked(rows: DataFrame, columns: list[str], replaced: dict[str, Column], added: dict[str, Column]) -> DataFrame:
    """The packed columns, some replaced, and added ones; an added name that is taken gets underscores behind it."""
    out = [replaced.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns]
    taken = {c.lower() for c in columns}
    for name, value in added.items():
        while name.lower() in taken:
            name += "_"
        out.append(value.alias(name))
    return rows.select(*out)
