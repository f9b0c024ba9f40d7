"""Pending inserts: a sync's documents, written down with their ids before the collection changes.

An insert that is interrupted leaves some documents behind in the collection
and the whole set in the pending folder.  The next sync first inserts those
whose `_id` the collection still lacks, so no document is lost or doubled,
whichever tasks had finished.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from twinstore.session import path_exists


def stage(collection, docs: DataFrame) -> str:
    """Write documents, with the ids they will have, as pending work; returns its folder."""
    folder = f"{collection.pending_folder(docs.sparkSession)}/{uuid.uuid4().hex}"
    collection.with_ids(docs).write.parquet(f"{folder}/documents", compression="zstd")
    return folder


def staged(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents")


def close(spark: SparkSession, folder: str) -> None:
    """Mark pending work as done."""
    spark.range(0).write.parquet(f"{folder}/done")


def is_closed(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/done/_SUCCESS")


def insert(collection, docs: DataFrame):
    """Insert documents so that an interrupted insert can be finished later; returns the collection's report."""
    spark = docs.sparkSession
    folder = stage(collection, docs)
    report = collection.insert_with_ids(staged(spark, folder))
    close(spark, folder)
    return report


def insert_batch(collection, docs: DataFrame, batch_id: int, writer: str) -> int:
    """Insert a stream's micro-batch once, however often it is repeated; returns the number inserted."""
    spark = docs.sparkSession
    folder = f"{collection.pending_folder(spark)}/batch-{writer}-{batch_id:010d}"
    if is_closed(spark, folder):
        return 0
    if not path_exists(spark, f"{folder}/documents/_SUCCESS"):
        collection.with_ids(docs).write.mode("overwrite").parquet(f"{folder}/documents")
    return _insert_rest(spark, collection, folder)


def _insert_rest(spark: SparkSession, collection, folder: str) -> int:
    held = collection.read(spark).select(collection.id_column)
    rest = staged(spark, folder).join(held, collection.id_column, "left_anti").checkpoint(eager=True)
    rows = collection.insert_with_ids(rest).rows
    close(spark, folder)
    return rows


def unfinished(spark: SparkSession, root: str) -> list[str]:
    """Folders of complete pending work below root that nothing has finished."""
    if not path_exists(spark, root):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    folders = [f.getPath().toString() for f in found]
    ready = [f for f in folders if path_exists(spark, f"{f}/documents/_SUCCESS")]
    return sorted(f for f in ready if not is_closed(spark, f))


def finish(spark: SparkSession, collection) -> int:
    """Insert what interrupted syncs left out; returns the number of documents inserted."""
    return sum(_insert_rest(spark, collection, folder) for folder in unfinished(spark, collection.pending_folder(spark)))
