"""Relational tables and document collections as readable, writable stores.

Each store owns its surrogate key: a table generates `id` on insert and a
collection assigns `_id`.  Writers therefore take rows without the key and
return how many rows they wrote.  Appends and overwrites go through Spark's
file commit protocol (or one transaction per partition over JDBC), so a
failed job leaves no half-written files behind.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinstore.functions.codecs import FULL_INSTANT_FORMAT
from twinstore.operators.diff import multiset_excess
from twinstore.operators.slices import slice_predicates
from twinstore.records import DAILY_TEMPERATURE, DOCUMENT
from twinstore.session import checkpoint_root, path_exists, pending_root
from twinstore.sources import pending


@dataclass(frozen=True)
class WriteReport:
    """Outcome of one write: rows written and where."""

    rows: int
    target: str


def _count_while_writing(df: DataFrame, write) -> int:
    """Run a write and count its rows in the same pass."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def reads_path(df: DataFrame, path: str) -> bool:
    """True when any input file of the DataFrame lies under the given folder."""
    spark = df.sparkSession
    if not path_exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    qualified = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder)
    root = urlparse(qualified.toString()).path.rstrip("/") + "/"
    return any(urlparse(f).path.startswith(root) for f in df.inputFiles())


def _new_document_ids() -> Column:
    """24 hex digits per row: the row's position, counted in turn from one of 16 places drawn for the write.

    Many ids of one write are alike, so that they take little room in compressed files.
    """
    drawn, position = F.lit(uuid.uuid4().hex), F.monotonically_increasing_id()
    digits = lambda number: F.lpad(F.lower(F.hex(number)), 16, "0")
    place = F.xxhash64(drawn, position % 16), F.shiftrightunsigned(F.xxhash64(position % 16, drawn), 2)
    return F.concat(F.substring(digits(place[0]), 1, 8), digits(place[1] + position))


def with_dense_ids(staged: DataFrame, first_id: int, id_column: str, columns: list[str]) -> tuple[DataFrame, int]:
    """Number a checkpointed DataFrame's rows consecutively from first_id, without a global sort.

    Each partition's row count gives its offset; a row's id is the offset of
    its partition plus its position inside it.  The offsets table has one
    row per partition, so broadcasting it is bounded by the partition count,
    and the numbered rows keep the staged partitioning (no shuffle).
    """
    spark = staged.sparkSession
    counts = dict(
        (r["p"], r["n"])
        for r in staged.groupBy(F.spark_partition_id().alias("p"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    offsets, running = [], first_id
    for p in range(staged.rdd.getNumPartitions()):
        offsets.append((p, running))
        running += counts.get(p, 0)
    table = spark.createDataFrame(offsets, "_p int, _offset long")
    pid = F.spark_partition_id()
    placed = staged.select(
        "*", pid.alias("_p"), (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_pos")
    )
    numbered = placed.join(F.broadcast(table), "_p").withColumn(id_column, F.col("_offset") + F.col("_pos"))
    return numbered.select(*columns), running - first_id


class FolderStore:
    """A store kept as the files of one folder.

    Files cannot change in place, so a change writes the whole new content beside
    the old one first; readers take it from there until the files are replaced.
    """

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def _replacement_root(self) -> str:
        return self.path.rstrip("/") + "-replacement"

    def _finish_replacement(self, spark: SparkSession) -> None:
        """Replace the files by what a change wrote down beside them, if it has not been done yet."""
        for folder in pending.unfinished(spark, self._replacement_root()):
            self._replace_files(pending.staged(spark, folder))
            pending.close(spark, folder)

    def change(self, rows: DataFrame, removed: DataFrame | None = None) -> WriteReport:
        """Write rows that carry their id, in place of those with the same one, and delete the ids in removed.

        Both must be staged already.
        """
        spark = rows.sparkSession
        new = rows.select(*[F.col(c).cast(self.schema[c].dataType).alias(c) for c in self.columns])
        self._finish_replacement(spark)
        gone = new.select(self.id_column)
        if removed is not None:
            gone = gone.unionByName(removed.select(self.id_column))
        others = self.read(spark).join(gone, self.id_column, "left_anti")
        folder = f"{self._replacement_root()}/{uuid.uuid4().hex}"
        others.select(*self.columns).unionByName(new).write.parquet(f"{folder}/documents", compression="zstd")
        self._finish_replacement(spark)
        return WriteReport(rows.count(), self.path)


@dataclass(frozen=True)
class ParquetTable(FolderStore):
    """A relational table kept as a folder of Parquet files.

    Appended rows get consecutive ids above the largest id already held,
    the way an identity column would number them.
    """

    path: str
    schema: T.StructType = DAILY_TEMPERATURE
    id_column: str | None = "id"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows; after a change that stopped part way, the new ones as they were written down."""
        if unfinished := pending.unfinished(spark, self._replacement_root()):
            return pending.staged(spark, unfinished[-1])
        if not self.exists(spark):
            return spark.createDataFrame([], self.schema)
        return (
            spark.read.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )

    def _replace_files(self, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(self.path, compression="zstd")

    def with_ids(self, df: DataFrame) -> DataFrame:
        """The rows, staged and numbered above the largest id."""
        return self._with_ids(df)[0]

    def _with_ids(self, df: DataFrame) -> tuple[DataFrame, int]:
        spark = df.sparkSession
        payload = [c for c in self.columns if c != self.id_column]
        staged = df.select(*payload).checkpoint(eager=True)
        if self.id_column is None:
            return staged, staged.count()
        top = self.read(spark).agg(F.max(self.id_column)).first()[0]
        return with_dense_ids(staged, (top or 0) + 1, self.id_column, self.columns)

    def append(self, df: DataFrame, keys: list[str] | None = None) -> WriteReport:
        """Insert rows given without id; each gets a fresh id.

        The whole append commits as one job, so rows of a key are written
        together or not at all and `keys` needs no special placement.
        """
        self._finish_replacement(df.sparkSession)
        out, n = self._with_ids(df)
        out.write.mode("append").parquet(self.path)
        return WriteReport(n, self.path)

    def overwrite(self, df: DataFrame) -> WriteReport:
        """Replace the table's rows, numbering the new rows from 1."""
        self._finish_replacement(df.sparkSession)
        payload = [c for c in self.columns if c != self.id_column]
        staged = df.select(*payload).checkpoint(eager=True)
        if self.id_column is None:
            staged.write.mode("overwrite").parquet(self.path)
            return WriteReport(staged.count(), self.path)
        out, n = with_dense_ids(staged, 1, self.id_column, self.columns)
        out.write.mode("overwrite").parquet(self.path)
        return WriteReport(n, self.path)

    def append_batch(self, df: DataFrame, batch_id: int, writer: str) -> WriteReport:
        """Append one streaming micro-batch at most once, keyed by writer and batch id."""
        spark = df.sparkSession
        folder = f"{self.path}/batch-{writer}-{batch_id:010d}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return WriteReport(0, folder)
        self._finish_replacement(spark)
        if self.id_column is None or self.id_column in df.columns:
            out = df.select(*self.columns)
            out.write.mode("overwrite").parquet(folder)
            return WriteReport(-1, folder)
        out, n = self._with_ids(df)
        out.write.mode("overwrite").parquet(folder)
        return WriteReport(n, folder)


@dataclass(frozen=True)
class JdbcTable:
    """A relational table read and written over JDBC.

    The database generates `id` on insert, so rows are written without it.
    Each partition is written in one transaction; `partition_keys` makes the
    writer keep all rows of one key in the same partition, so an interrupted
    append leaves whole keys behind and a rerun of a sync completes it.
    """

    url: str
    table: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    schema: T.StructType = DAILY_TEMPERATURE
    id_column: str | None = "id"
    batch_size: int = 10_000
    write_partitions: int | None = None
    options: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def _opts(self) -> dict:
        o = {"url": self.url, "dbtable": self.table, **self.options}
        if self.user is not None:
            o["user"] = self.user
        if self.password is not None:
            o["password"] = self.password
        if self.driver is not None:
            o["driver"] = self.driver
        return o

    def exists(self, spark: SparkSession) -> bool:
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format("jdbc").options(**self._opts()).load()

    def id_bounds(self, spark: SparkSession, column: str) -> tuple:
        """Smallest and largest value of a column, computed by the database."""
        q = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {self.table}"
        opts = {k: v for k, v in self._opts().items() if k != "dbtable"}
        row = spark.read.format("jdbc").options(query=q, **opts).load().first()
        return row[0], row[1]

    def read_slices(self, spark: SparkSession, predicates: list[str]) -> DataFrame:
        """One partition per WHERE predicate, all read in parallel."""
        props = {k: v for k, v in self._opts().items() if k not in ("url", "dbtable")}
        return spark.read.jdbc(self.url, self.table, predicates=predicates, properties=props)

    def read_partitioned(self, spark: SparkSession, column: str = "id", slices: int = 8) -> DataFrame:
        """The whole table in parallel slices of a numeric column, bounded by its own min and max."""
        lo, hi = self.id_bounds(spark, column)
        return self.read_slices(spark, slice_predicates(column, lo, hi, slices))

    def _write(self, df: DataFrame, mode: str, keys: list[str] | None = None) -> WriteReport:
        payload = [c for c in df.columns if c != self.id_column]
        out = df.select(*payload)
        if keys:
            out = out.repartition(self.write_partitions or out.rdd.getNumPartitions(), *keys)
        opts = {**self._opts(), "batchsize": str(self.batch_size)}
        if self.write_partitions:
            opts["numPartitions"] = str(self.write_partitions)
        if mode == "overwrite":
            opts["truncate"] = "true"
        n = _count_while_writing(out, lambda d: d.write.format("jdbc").options(**opts).mode(mode).save())
        return WriteReport(n, self.table)

    def append(self, df: DataFrame, keys: list[str] | None = None) -> WriteReport:
        return self._write(df, "append", keys)

    def append_batch(self, df: DataFrame, batch_id: int, writer: str) -> WriteReport:
        """Append one streaming micro-batch at most once, keyed by writer and batch id.

        The batch and the table's largest id are written down first.  A repeated
        batch adds only the rows that are not among those with larger ids, so
        nothing else may append to the table meanwhile.
        """
        spark = df.sparkSession
        folder = f"{pending_root(spark)}/pending-{self.table}/batch-{writer}-{batch_id:010d}"
        if pending.is_closed(spark, folder):
            return WriteReport(0, self.table)
        payload = [c for c in self.columns if c != self.id_column]
        if not path_exists(spark, f"{folder}/documents/_SUCCESS"):
            top = self.id_bounds(spark, self.id_column)[1] or 0
            df.select(*payload, F.lit(top).cast("long").alias("_top")).write.mode("overwrite").parquet(f"{folder}/documents")
        staged = pending.staged(spark, folder)
        top = staged.agg(F.max("_top")).first()[0] or 0
        written = self.read(spark).where(F.col(self.id_column) > top)
        rest = multiset_excess(staged, written, payload, "_copies").withColumn("_copy", F.explode(F.expr("sequence(1, _copies)")))
        report = self.append(rest.select(*payload).checkpoint(eager=True))
        pending.close(spark, folder)
        return report

    def overwrite(self, df: DataFrame) -> WriteReport:
        """Replace the table's rows; the table itself, with its id column and keys, stays."""
        return self._write(df, "overwrite")


@dataclass(frozen=True)
class JsonLinesCollection(FolderStore):
    """A document collection kept as a folder of JSON Lines files.

    Instants are written as UTC text to the microsecond and read back as
    instants.  Each write assigns every new document a unique `_id`: 24 hex
    digits made of random ones of the write and the row's position in it.
    compression is one of Spark's for JSON, such as gzip; files are read back either way.
    """

    path: str
    schema: T.StructType = DOCUMENT
    id_column: str = "_id"
    compression: str = "none"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def read(self, spark: SparkSession) -> DataFrame:
        """All documents; after a replacement that stopped part way, the new ones as they were written down."""
        if unfinished := pending.unfinished(spark, self._replacement_root()):
            return pending.staged(spark, unfinished[-1])
        if not self.exists(spark):
            return spark.createDataFrame([], self.schema)
        return (
            spark.read.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .option("timeZone", "UTC")
            .option("mode", "FAILFAST")
            .json(self.path)
        )

    def _replace_files(self, docs: DataFrame) -> None:
        self._writer(docs, "overwrite").json(self.path)

    def pending_folder(self, spark: SparkSession) -> str:
        """Where inserts into this collection are written down first."""
        return self.path.rstrip("/") + "-pending"

    def with_ids(self, df: DataFrame) -> DataFrame:
        """The documents in the collection's columns, each with a new `_id`."""
        new_id = _new_document_ids()
        cols = []
        for c in self.columns:
            if c == self.id_column:
                cols.append(new_id.alias(c))
            elif c in df.columns:
                cols.append(F.col(c).cast(self.schema[c].dataType).alias(c))
        return df.select(*cols)

    def _writer(self, df: DataFrame, mode: str):
        return (
            df.write.mode(mode)
            .option("compression", self.compression)
            .option("timeZone", "UTC")
            .option("timestampFormat", FULL_INSTANT_FORMAT)
            .option("ignoreNullFields", "true")
        )

    def append(self, df: DataFrame, keys: list[str] | None = None) -> WriteReport:
        """Insert documents given without `_id`; the store assigns one to each.

        The whole append commits as one job, so `keys` needs no placement.
        """
        self._finish_replacement(df.sparkSession)
        out = self.with_ids(df)
        n = _count_while_writing(out, lambda d: self._writer(d, "append").json(self.path))
        return WriteReport(n, self.path)

    def overwrite(self, df: DataFrame) -> WriteReport:
        """Replace the whole collection with the given documents.

        When the documents are computed from the collection itself they are
        staged with a reliable checkpoint first, because the overwrite removes
        the files they would be read from.  Otherwise they stream straight in.
        """
        self._finish_replacement(df.sparkSession)
        out = self.with_ids(df)
        if reads_path(df, self.path):
            out = out.checkpoint(eager=True)
        n = _count_while_writing(out, lambda d: self._writer(d, "overwrite").json(self.path))
        return WriteReport(n, self.path)

    def insert_with_ids(self, df: DataFrame) -> WriteReport:
        """Insert documents that already carry their `_id`."""
        self._finish_replacement(df.sparkSession)
        out = df.select(*[F.col(c).cast(self.schema[c].dataType).alias(c) for c in self.columns if c in df.columns])
        n = _count_while_writing(out, lambda d: self._writer(d, "append").json(self.path))
        return WriteReport(n, self.path)

    def put(self, df: DataFrame) -> WriteReport:
        """Insert staged documents that carry their `_id`, in place of those with the same one."""
        return self.change(df)

    def append_batch(self, df: DataFrame, batch_id: int, writer: str) -> WriteReport:
        """Append one streaming micro-batch at most once, keyed by writer and batch id."""
        spark = df.sparkSession
        folder = f"{self.path}/batch-{writer}-{batch_id:010d}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return WriteReport(0, folder)
        self._finish_replacement(spark)
        out = self.with_ids(df)
        n = _count_while_writing(out, lambda d: self._writer(d, "overwrite").json(folder))
        return WriteReport(n, folder)


@dataclass(frozen=True)
class MongoCollection:
    """A MongoDB collection through the MongoDB Spark connector.

    The connector must be on the classpath.  MongoDB assigns `_id` to
    documents written without one and stores instants as BSON dates.
    """

    uri: str
    database: str
    collection: str
    schema: T.StructType = DOCUMENT
    id_column: str = "_id"
    options: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def _opts(self) -> dict:
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.collection,
            **self.options,
        }

    def exists(self, spark: SparkSession) -> bool:
        return True

    def pending_folder(self, spark: SparkSession) -> str:
        """Where inserts into this collection are written down first."""
        return f"{pending_root(spark)}/pending-{self.database}-{self.collection}"

    def with_ids(self, df: DataFrame) -> DataFrame:
        """The documents, each with a new `_id`, so that a repeated insert replaces instead of adding."""
        return df.drop(self.id_column).withColumn(self.id_column, _new_document_ids())

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format("mongodb").options(**self._opts()).schema(self.schema).load()

    def _write(self, df: DataFrame, mode: str) -> WriteReport:
        out = df.select(*[c for c in df.columns if c != self.id_column])
        n = _count_while_writing(out, lambda d: d.write.format("mongodb").options(**self._opts()).mode(mode).save())
        return WriteReport(n, f"{self.database}.{self.collection}")

    def append(self, df: DataFrame, keys: list[str] | None = None) -> WriteReport:
        """Insert documents as they are partitioned.

        MongoDB bulk writes are not transactional, so grouping a key into one
        task would buy no atomicity and would put a hot key on one task;
        `keys` is accepted for a uniform store interface and not used.
        """
        return self._write(df, "append")

    def overwrite(self, df: DataFrame) -> WriteReport:
        """Replace the collection; the documents are staged first, as they may be read from it."""
        return self._write(df.checkpoint(eager=True), "overwrite")

    def put(self, df: DataFrame) -> WriteReport:
        """Insert documents that carry their `_id`; the connector replaces those with the same one."""
        return self.insert_with_ids(df)

    def append_batch(self, df: DataFrame, batch_id: int, writer: str) -> WriteReport:
        """Insert one streaming micro-batch at most once, keyed by writer and batch id."""
        return WriteReport(pending.insert_batch(self, df, batch_id, writer), f"{self.database}.{self.collection}")

    def insert_with_ids(self, df: DataFrame) -> WriteReport:
        n = _count_while_writing(df, lambda d: d.write.format("mongodb").options(**self._opts()).mode("append").save())
        return WriteReport(n, f"{self.database}.{self.collection}")


def scratch_table(spark: SparkSession, name: str, schema: T.StructType = DAILY_TEMPERATURE) -> ParquetTable:
    """A new, empty Parquet table under the session's checkpoint folder."""
    return ParquetTable(f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}", schema)


def scratch_collection(spark: SparkSession, name: str, schema: T.StructType = DOCUMENT) -> JsonLinesCollection:
    """A new, empty JSON Lines collection, compressed, under the session's checkpoint folder."""
    return JsonLinesCollection(f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}", schema, compression="gzip")
