"""Write texts as token ids to binary files that give back single documents fast.

A file holds documents in ascending doc_id order.  Each one's ids are
compressed by themselves, so that reading a document never unpacks another;
a dictionary trained on a sample of documents, and kept beside the files,
makes up for the small size of each.

Layout of a file, numbers in little-endian order:

    header   MAGIC, bytes per id (uint32), SHA-256 of the dictionary (32 bytes)
    frames   one zstandard frame per document
    index    per document: doc_id (int64), offset of its frame, offset of its end, number of ids (uint64)
    footer   offset of the index, number of documents (uint64), MAGIC

Only files that the folder's manifest lists belong to it: each attempt of a
task writes files of its own, and those of lost attempts are never read.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinstore.llm import tokens
from twinstore.llm.tables import saved
from twinstore.session import work_dir

MAGIC = b"TOKENS01"
HEADER, FOOTER = "<8sI32s", "<QQ8s"
HEADER_BYTES, FOOTER_BYTES = struct.calcsize(HEADER), struct.calcsize(FOOTER)
INDEX = np.dtype([("doc_id", "<i8"), ("start", "<u8"), ("end", "<u8"), ("n_tokens", "<u8")])
NO_ID = -(1 << 63)
"""Stands for a null doc_id in the files; such documents come first."""

SAMPLE_DOCS = 2000
SAMPLE_CHARS = 4000
"""The dictionary is trained on the first so many characters of so many documents, chosen by a hash of their doc_id."""
DICTIONARY_BYTES = 1 << 16
READ_DOCS = 1000


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The folder's file system and its path there; Hadoop writes local folders as file:/path."""
    return fs.FileSystem.from_uri(folder.removeprefix("file:") if folder.startswith("file:/") and "://" not in folder else folder)


def trained_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary; of samples too few or too small to train one, their beginning serves as it is."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(content)


@lru_cache(1)
def _encoder(vocabulary: str) -> tokens.Encoder:
    return tokens.Encoder(tokens.word_encoder(vocabulary))


def _serialized(vocabulary: str, end_id: int, width: int):
    """Each document's ids, the end id included, as one binary value."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary)
        for batch in batches:
            for first, texts in tokens.text_blocks(batch.column(1)):
                [(ids, at)] = encode(texts)
                ids = np.insert(ids, at[1:], end_id).astype(f"<u{width}")
                at = at + np.arange(len(at))
                rows = pa.array([ids[at[k] : at[k + 1]].tobytes() for k in range(len(texts))], pa.binary())
                yield pa.record_batch([batch.column(0)[first : first + len(texts)], pa.array(np.diff(at)), rows], ["doc_id", "n_tokens", "ids"])

    return run


def _compressed(serialize, dictionary: bytes):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(dict_data=_dictionary(dictionary)).compress
        for batch in serialize(batches):
            frames = pa.array([pack(ids.as_py()) for ids in batch.column(2)], pa.binary())
            yield pa.record_batch([batch.column(0), batch.column(1), frames], ["doc_id", "n_tokens", "frame"])

    return run


def _write(folder: str, width: int, dictionary_hash: bytes):
    """Write a task's documents to one file and report it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        name, file, index, end = f"part-{uuid.uuid4().hex}.tokens", None, [], HEADER_BYTES
        for batch in batches:
            if not batch.num_rows:
                continue
            if file is None:
                file = store.open_output_stream(f"{root}/{name}")
                file.write(struct.pack(HEADER, MAGIC, width, dictionary_hash))
            entries = np.empty(batch.num_rows, INDEX)
            entries["doc_id"] = batch.column(0).to_numpy()
            entries["n_tokens"] = batch.column(1).to_numpy()
            frames = batch.column(2)
            ends = end + np.cumsum(pa.compute.binary_length(frames).to_numpy())
            entries["start"], entries["end"] = np.concatenate([[end], ends[:-1]]), ends
            file.write(b"".join(frames.to_pylist()))
            index.append(entries)
            end = int(ends[-1])
        if file is None:
            return
        every = np.concatenate(index)
        file.write(every.tobytes())
        file.write(struct.pack(FOOTER, end, len(every), MAGIC))
        file.close()
        columns = [[name], [int(every["doc_id"][0])], [int(every["doc_id"][-1])], [len(every)], [int(every["n_tokens"].sum())]]
        yield pa.record_batch([pa.array(c) for c in columns], ["file", "first_doc_id", "last_doc_id", "n_docs", "n_tokens"])

    return run


class TokenFile:
    """Random access to one file's documents."""

    def __init__(self, folder: str, name: str, dictionary: bytes):
        store, root = _store(folder)
        self._file = store.open_input_file(f"{root}/{name}")
        magic, self._width, trained = struct.unpack(HEADER, self._file.read_at(HEADER_BYTES, 0))
        size = self._file.size()
        index, n, end_magic = struct.unpack(FOOTER, self._file.read_at(FOOTER_BYTES, size - FOOTER_BYTES))
        if magic != MAGIC or end_magic != MAGIC:
            raise ValueError(f"{name} is no complete token file")
        if trained != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} was written with another dictionary")
        self.index = np.frombuffer(self._file.read_at(n * INDEX.itemsize, index), INDEX)
        self._unpack = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary)).decompress

    def documents(self, first: int, last: int) -> list[np.ndarray]:
        """Ids of the documents at index first to last - 1."""
        part = self.index[first:last]
        start = int(part["start"][0])
        data = self._file.read_at(int(part["end"][-1]) - start, start)
        return [np.frombuffer(self._unpack(data[int(a) - start : int(b) - start]), f"<u{self._width}") for a, b in zip(part["start"], part["end"])]

    def document(self, doc_id: int) -> np.ndarray:
        """Ids of one document; only its own bytes are read."""
        at = int(np.searchsorted(self.index["doc_id"], doc_id))
        if at == len(self.index) or self.index["doc_id"][at] != doc_id:
            raise KeyError(doc_id)
        return self.documents(at, at + 1)[0]


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int) -> None:
    """Encode docs (doc_id, text) with a word vocabulary (see tokens.word_encoder) and write them to a new folder.

    Every document's ids are followed by end_id; a null or empty text holds that alone.
    A null doc_id comes first.  doc_id should be unique; repeated ones stand side by side.
    The folder needs a file system that both Spark and pyarrow can write, shared by all executors.
    Its subfolder manifest lists the files, and dictionary holds the dictionary.
    """
    spark = docs.sparkSession
    width = 2 if max(tokens.largest_id(vocabulary), end_id) < 1 << 16 else 4
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    serialize = _serialized(vocabulary, end_id, width)
    sample = texts.select("doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(SAMPLE_DOCS)
    found = sample.mapInArrow(serialize, "doc_id long, n_tokens long, ids binary").toArrow()
    dictionary = trained_dictionary(found["ids"].to_pylist())
    spark.createDataFrame([(bytearray(dictionary),)], "content binary").coalesce(1).write.parquet(f"{folder}/dictionary")

    frames = saved(texts.mapInArrow(_compressed(serialize, dictionary), "doc_id long, n_tokens long, frame binary"), "token_frames")
    ordered = frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "frame")
    written = ordered.mapInArrow(
        _write(folder, width, hashlib.sha256(dictionary).digest()),
        "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long",
    )
    written.write.parquet(f"{folder}/manifest")


def token_dictionary(spark: SparkSession, folder: str) -> bytes:
    """The dictionary of a folder of token files."""
    return bytes(spark.read.parquet(f"{folder}/dictionary").first()["content"])


def _read(folder: str, dictionary: bytes):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(folder, name, dictionary)
                for k in range(0, len(file.index), READ_DOCS):
                    part = file.index[k : k + READ_DOCS]
                    ids = [x.astype("<u4") for x in file.documents(k, k + READ_DOCS)]
                    sizes = np.array([len(x) for x in ids])
                    starts = start + np.cumsum(sizes) - sizes
                    start += int(sizes.sum())
                    doc_id = pa.array(part["doc_id"], mask=part["doc_id"] == NO_ID)
                    columns = [doc_id, pa.array(starts), pa.array(sizes), pa.array([zlib.crc32(x.tobytes()) for x in ids]), pa.array([x.tobytes() for x in ids], pa.binary())]
                    yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token files.

    Returns doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and ids, the
    last two over little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("first_doc_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    files = files.repartition(max(1, files.count()))
    return files.mapInArrow(_read(folder, token_dictionary(spark, folder)), "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def token_file_report(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents table as word_bpe_49k.json ids, end id 1, and sum up what the files hold."""
    folder = work_dir(spark, "token_files")
    vocabulary = tokens.vocabulary("word_bpe_49k.json", tokenizer_dir).decode()
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, vocabulary, end_id=1)
    return read_token_files(spark, folder).drop("ids")
