"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed byte trigrams, weighted by TF-IDF and normalised.
Every language's training vectors are clustered into a few centroids, so that
unlike kinds of text in one language are told apart; a text gets the language
of the centroid with the highest cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinstore.llm import words
from twinstore.llm.training import bounded, in_training

SAMPLE = 2_000
"""At most about this many documents of each language are clustered."""
SIZE = 4096
CLUSTERS = 4
UNKNOWN = "und"

_CLASS = np.arange(256, dtype=np.uint64)
_CLASS[65:91] += np.uint64(32)
_CLASS[:65] = _CLASS[91:97] = _CLASS[123:128] = 32


def counts(block: words.Block) -> np.ndarray:
    """Trigram counts of each text; everything but letters reads as a space, A-Z as a-z."""
    n = len(block.offsets) - 1
    b = _CLASS[block.data]
    if len(b) < 3:
        return np.zeros((n, SIZE), np.float32)
    grams = words.mix(b[:-2] * np.uint64(65536) + b[1:-1] * np.uint64(256) + b[2:]) % np.uint64(SIZE)
    text = np.repeat(np.arange(n), np.diff(block.offsets))
    inside = (text[:-2] == text[2:]) & ((b[:-2] != 32) | (b[1:-1] != 32))
    cells = text[:-2][inside] * SIZE + grams[inside].astype(np.int64)
    return np.bincount(cells, minlength=n * SIZE).reshape(n, SIZE).astype(np.float32)


def vectors(tf: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(tf) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def cluster(x: np.ndarray, seed: int = 1) -> np.ndarray:
    """Up to CLUSTERS unit centroids of unit vectors, by k-means on the cosine."""
    centres = x[np.random.default_rng(seed).choice(len(x), min(CLUSTERS, len(x)), replace=False)]
    for _ in range(12):
        nearest = (x @ centres.T).argmax(1)
        sums = np.stack([x[nearest == k].sum(0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def _document_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SIZE + 1)
    for batch in batches:
        for block in words.blocks(batch.column(0)):
            tf = counts(block)
            total[:SIZE] += (tf > 0).sum(0)
            total[SIZE] += len(tf)
    yield pa.record_batch([pa.array(np.arange(SIZE + 1)), pa.array(total)], ["gram", "n"])


def _count_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in words.blocks(batch.column(1)):
            tf = counts(block)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(tf.reshape(-1)), SIZE).cast(pa.list_(pa.float32()))
            yield pa.record_batch([batch.column(0)[block.first : block.last], lists], ["lang", "tf"])


def identify(docs: DataFrame) -> DataFrame:
    """Predict the language of every whole text.

    docs has doc_id, text and lang.  Only texts and non-null languages of
    documents that are not held out are learned from; document frequencies
    cover all of them.  Returns doc_id, held_out, lang_pred, score (cosine, 0 to
    1) and rejected: the text is farther from its centroid than nearly all
    training texts, so its language may be none of those learned.  Texts that
    are null or have no letter get "und", as does every text if no language is
    known.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")
    )
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    known = rows.where(in_training(F.col("doc_id"))).where("lang is not null").where(letters)
    sums = known.select("text").mapInArrow(_document_frequencies, "gram long, n double").groupBy("gram").agg(F.sum("n")).toPandas().sort_values("gram").to_numpy()
    df = sums[:, 1] if len(sums) else np.zeros(SIZE + 1)
    idf = np.log((1 + df[SIZE]) / (1 + df[:SIZE])).astype(np.float32) + 0.1
    languages, centres, limits = [], [], []
    for (lang,) in sorted(known.select("lang").distinct().collect()):
        own = bounded(known.where(F.col("lang") == lang), SAMPLE).select("lang", "text")
        tf = own.mapInArrow(_count_lists, "lang string, tf array<float>").toArrow().column("tf").combine_chunks()
        x = vectors(tf.flatten().to_numpy().reshape(-1, SIZE), idf)
        found = cluster(x)
        similar = x @ found.T
        for k in range(len(found)):
            near = similar[similar.argmax(1) == k, k]
            languages.append(lang)
            centres.append(found[k])
            limits.append(np.quantile(near, 0.001) if len(near) else 0.0)
    table, limit = np.array(centres, np.float32).reshape(-1, SIZE), np.array(limits)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column(1)):
                n = block.last - block.first
                has_letter = batch.column(2)[block.first : block.last].to_numpy(zero_copy_only=False)
                similar = vectors(counts(block), idf) @ table.T if len(table) else np.zeros((n, 1))
                best = similar.argmax(1)
                score = np.clip(similar[np.arange(n), best], 0, 1)
                sure = has_letter & bool(len(table))
                names = [languages[k] if s else UNKNOWN for k, s in zip(best, sure)]
                far = ~sure | (score < limit[best] if len(table) else True)
                columns = [pa.array(names, pa.string()), pa.array(np.where(sure, score, 0.0).astype(float)), pa.array(far)]
                yield pa.record_batch([batch.column(0)[block.first : block.last], *columns], ["doc_id", "lang_pred", "score", "rejected"])

    found = rows.select("doc_id", "text", letters.alias("has_letter")).mapInArrow(predict, "doc_id long, lang_pred string, score double, rejected boolean")
    return found.select("doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "lang_pred", "score", "rejected")


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Identify the language of the documents table."""
    return identify(spark.read.parquet(f"{sf_dir}/documents.parquet"))
