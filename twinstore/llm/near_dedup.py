"""Near-duplicate documents: a multi-index Hamming join over MinHash signatures.

A document's signature holds one 16-bit symbol per hash function; two documents
of Jaccard similarity s differ in about (1 - s) of their symbols.  Signatures
are cut into chunks.  By the pigeonhole principle, two signatures that differ
in fewer than 2 * CHUNKS symbols have a chunk with at most one difference, so
every chunk is indexed once for each symbol left out.  All pairs under that
distance share an index key; they are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinstore.llm import words
from twinstore.llm.clusters import link
from twinstore.llm.tables import saved, temporary

CHUNKS = 7
CHUNK_SYMBOLS = 5
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
MAX_DISTANCE = 18
"""Candidates whose signatures differ in more symbols are not compared in full: at
similarity 0.8 that is a chance of about one in a hundred thousand."""

_FACTORS = words.mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(block: words.Block, shingle_words: int) -> words.Words:
    """Distinct shingles of each text; a text of fewer words is one shingle, an empty one has none."""
    w = words.words(block)
    runs = words.shingles(w, shingle_words)
    n = np.diff(w.first)
    short = np.flatnonzero((n > 0) & (n < shingle_words))
    if len(short):
        whole = np.array([hash_of_all(w.hashes[w.first[i] : w.first[i + 1]]) for i in short], np.uint64)
        at = runs.first[short]
        hashes = np.insert(runs.hashes, at, whole)
        grown = np.zeros(len(n) + 1, np.int64)
        grown[short + 1] = 1
        runs = words.Words(hashes, runs.first + np.cumsum(grown))
    return words.distinct(runs)


def hash_of_all(hashes: np.ndarray) -> int:
    """One hash of a whole word sequence, its length included."""
    total = len(hashes)
    for h in hashes.tolist():
        total = (total * 0x9E3779B97F4A7C15 + h) % (1 << 64)
    return total


def signatures(sets: words.Words) -> np.ndarray:
    """16-bit MinHash symbols of texts with at least one shingle, one row per text."""
    filled = sets.first[:-1][np.diff(sets.first) > 0]
    out = np.empty((len(filled), SYMBOLS), np.uint64)
    for k, factor in enumerate(_FACTORS):
        out[:, k] = np.minimum.reduceat(sets.hashes * factor, filled)
    return words.mix(out) >> np.uint64(48)


def index_keys(symbols: np.ndarray) -> np.ndarray:
    """For each chunk and each symbol left out, a hash of the chunk's other symbols."""
    keys = []
    for c in range(CHUNKS):
        chunk = symbols[:, c * CHUNK_SYMBOLS : (c + 1) * CHUNK_SYMBOLS]
        for out in range(CHUNK_SYMBOLS):
            key = np.full(len(chunk), len(keys) + 1, np.uint64)
            for s in range(CHUNK_SYMBOLS):
                if s != out:
                    key = words.mix(key * np.uint64(1 << 16) + chunk[:, s])
            keys.append(key)
    return np.stack(keys, axis=1)


def _lists(rows: np.ndarray, kind: pa.DataType, filled: np.ndarray) -> pa.Array:
    """A list column holding one row of a matrix for each filled text, null for the others."""
    ends = np.concatenate([[0], np.cumsum(filled)]) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(rows.reshape(-1)).cast(kind), mask=pa.array(~filled))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each text's values, modulo 2**64."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[first]).view(np.int64)


def _sign(shingle_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column(1)):
                sets = _sets(block, shingle_words)
                sizes = np.diff(sets.first)
                filled = sizes > 0
                symbols = signatures(sets)
                yield pa.record_batch(
                    [
                        batch.column(0)[block.first : block.last],
                        pa.array(sizes.astype(np.int64)),
                        pa.array(_sums(sets.hashes, sets.first)),
                        pa.array(_sums(words.mix(sets.hashes), sets.first)),
                        _lists(symbols.astype(np.int32), pa.int32(), filled),
                        _lists(index_keys(symbols).view(np.int64), pa.int64(), filled),
                    ],
                    ["doc_id", "n_shingles", "set_sum", "set_mix", "symbols", "keys"],
                )

    return run


def _shingle_sets(shingle_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column(1)):
                sets = _sets(block, shingle_words)
                lists = pa.ListArray.from_arrays(pa.array(sets.first.astype(np.int32)), pa.array(sets.hashes.view(np.int64)))
                yield pa.record_batch([batch.column(0)[block.first : block.last], lists], ["id", "item"])

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by 100 * intersection >= percent * union of their shingle sets.

    docs has doc_id (unique, not null) and text; other columns are ignored.  A
    shingle is a run of shingle_words words, A-Z read as a-z; a text with fewer
    words is one shingle.  Null and wordless texts have no shingle and no link.

    Returns per document doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links, itself included) and kept (doc_id = component_id).
    Equal sets are recognised by two 64-bit sums over the set and its size, and
    enter the join once.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with temporary(docs.sparkSession):
        signed = saved(
            texts.mapInArrow(
                _sign(shingle_words),
                "doc_id long, n_shingles long, set_sum long, set_mix long, symbols array<int>, keys array<long>",
            ),
            "signatures",
            keep=True,
        )
        same = ["n_shingles", "set_sum", "set_mix"]
        classes = saved(
            signed.where("n_shingles > 0")
            .groupBy(*same)
            .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")),
            "classes",
        )
        heads = signed.join(classes.select("id"), signed["doc_id"] == classes["id"], "left_semi")
        keyed = heads.select(F.explode("keys").alias("key"), F.col("doc_id").alias("id"))
        common = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
        shared = saved(keyed.join(common.select("key"), "key"), "shared_keys", large=True)
        members = saved(shared.select("id").distinct(), "members")
        sets = saved(
            texts.join(members, texts["doc_id"] == members["id"], "left_semi").mapInArrow(
                _shingle_sets(shingle_words), "id long, item array<long>"
            ),
            "shingle_sets",
            large=True,
        )
        short = signed.join(members, signed["doc_id"] == members["id"], "left_semi").select("doc_id", "symbols")
        short = saved(short, "member_signatures")

        def plausible(pairs: DataFrame) -> DataFrame:
            a = short.select(F.col("doc_id").alias("a"), F.col("symbols").alias("s_a"))
            b = short.select(F.col("doc_id").alias("b"), F.col("symbols").alias("s_b"))
            differ = F.size(F.filter(F.zip_with("s_a", "s_b", lambda x, y: x != y), lambda x: x))
            return pairs.join(a, "a").join(b, "b").where(differ <= MAX_DISTANCE).select("a", "b", "total")

        found = link(shared, sets, percent, plausible=plausible)
        roots = saved(
            classes.join(found, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id")), "roots", keep=True
        )
    component = F.coalesce("component_id", "doc_id")
    return signed.join(roots, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def near_duplicate_report(spark, sf_dir: str) -> DataFrame:
    """Group the documents table by two-word shingles at similarity 0.8."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=2)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates (five-word shingles)."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
