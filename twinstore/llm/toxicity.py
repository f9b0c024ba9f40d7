"""Toxicity as a severity grade, by cumulative-link ordinal regression.

The chance that a document's grade exceeds j is the logistic function of its
score minus threshold j.  All thresholds share the word weights; the expected
severity is the sum of these chances.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinstore.llm import words
from twinstore.llm.training import bounded, in_training

SAMPLE = 12_000
"""At most about this many labelled documents are used for training."""
BUCKETS = 1 << 18
GRADES = 3
"""Highest grade; 0 is harmless."""
TOXIC_FROM = 0.5
PREFIX_BYTES = 5
ROUNDS = 400
PENALTY = 2e-5

_BREAKS = np.ones(256, bool)
_BREAKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def terms(block: words.Block) -> words.Words:
    """Distinct hashed words and word beginnings of each text, as bucket numbers."""
    start, end = words.spans(block, _BREAKS[block.data])
    hasher = words.Hasher(block, True)
    first = np.searchsorted(start, block.offsets)
    both = np.empty(2 * len(start), np.uint64)
    both[::2] = hasher.of(start, end)
    both[1::2] = words.mix(hasher.of(start, np.minimum(end, start + PREFIX_BYTES)))
    return words.distinct(words.Words(both % np.uint64(BUCKETS), 2 * first))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return np.diff(total[first])


def grade(rows: words.Words, toxic: np.ndarray) -> np.ndarray:
    """Severity grades for documents of which only a toxic mark is known.

    Telling terms are those far more frequent in toxic documents.  Toxic
    documents are split into GRADES equal groups by how many of them they hold.
    """
    n = np.diff(rows.first)
    weight = np.repeat(toxic, n)
    hits = np.bincount(rows.hashes[weight], minlength=BUCKETS) + 0.5
    rest = np.bincount(rows.hashes[~weight], minlength=BUCKETS) + 0.5
    telling = (hits / rest * (~toxic).sum() / max(1, toxic.sum()) > 10) & (hits > 5)
    amount = _sums(telling[rows.hashes], rows.first)
    cuts = np.quantile(amount[toxic], np.arange(1, GRADES) / GRADES) if toxic.any() else np.zeros(GRADES - 1)
    return np.where(toxic, 1 + np.searchsorted(cuts, amount), 0)


def train(rows: words.Words, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sparse word weights and ascending thresholds, by proximal gradient steps with an L1 penalty.

    Only terms at least twice as frequent in toxic documents, and in three of
    them or more, can get a weight.
    """
    w, limits = np.zeros(BUCKETS), np.arange(GRADES) + 1.0
    if not len(grades):
        return w, limits
    toxic = np.repeat(grades > 0, np.diff(rows.first))
    hits, rest = (np.bincount(rows.hashes[t], minlength=BUCKETS) for t in (toxic, ~toxic))
    odds = (hits + 0.5) / (rest + 0.5) * (grades == 0).sum() / max(1, (grades > 0).sum())
    used = ((odds > 2) & (hits >= 3))[rows.hashes]
    rows = words.Words(rows.hashes[used], np.concatenate([[0], np.cumsum(used)])[rows.first])
    n = np.diff(rows.first)
    above = grades[:, None] > np.arange(GRADES)
    squares, limit_squares = np.full(BUCKETS, 1e-10), np.full(GRADES, 1e-10)
    for _ in range(ROUNDS):
        chance = 1 / (1 + np.exp(-np.clip(_sums(w[rows.hashes], rows.first)[:, None] - limits, -50, 50)))
        error = (chance - above) / len(grades)
        gradient = np.bincount(rows.hashes, weights=np.repeat(error.sum(1), n), minlength=BUCKETS)
        squares += gradient**2
        rate = 1 / np.sqrt(squares)
        w -= rate * gradient
        w = np.sign(w) * np.maximum(np.abs(w) - rate * PENALTY, 0)
        slope = -error.sum(0)
        limit_squares += slope**2
        limits = np.sort(limits - 0.3 * slope / np.sqrt(limit_squares))
    return w, limits


def _term_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in words.blocks(batch.column(1)):
            t = terms(block)
            lists = pa.ListArray.from_arrays(pa.array(t.first.astype(np.int32)), pa.array(t.hashes.astype(np.int32)))
            yield pa.record_batch([batch.column(0)[block.first : block.last], lists], ["toxic", "terms"])


def score_severity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Expected severity of every whole text.

    docs has doc_id and text; labels has doc_id and toxic (0 or 1); labels of
    held-out documents are not used.  Null and empty texts hold no terms.
    Returns doc_id, held_out, expected_severity (0 to GRADES), grade (the most
    likely reading: how many thresholds are passed) and toxic (expected_severity
    of TOXIC_FROM or more).
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = labels.where("toxic in (0, 1)").where(in_training(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = rows.join(F.broadcast(bounded(known, SAMPLE)), "doc_id").select("toxic", "text")
    known = sample.mapInArrow(_term_lists, "toxic int, terms array<int>").toArrow()
    lists = known.column("terms").combine_chunks()
    first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64)
    held = words.Words(lists.flatten().to_numpy(), first)
    w, limits = train(held, grade(held, known.column("toxic").to_numpy() == 1))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column(1)):
                t = terms(block)
                chance = 1 / (1 + np.exp(-np.clip(_sums(w[t.hashes], t.first)[:, None] - limits, -50, 50)))
                columns = [pa.array(chance.sum(1)), pa.array((chance >= 0.5).sum(1).astype(np.int32))]
                yield pa.record_batch([batch.column(0)[block.first : block.last], *columns], ["doc_id", "expected_severity", "grade"])

    return rows.mapInArrow(score, "doc_id long, expected_severity double, grade int").select(
        "doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "expected_severity", "grade", (F.col("expected_severity") >= TOXIC_FROM).alias("toxic")
    )


def severity_scores(spark, sf_dir: str) -> DataFrame:
    """Score the documents table, learning from the labels table."""
    return score_severity(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
