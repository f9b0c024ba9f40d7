"""Document quality learned from preference pairs (a Bradley-Terry model).

The chance that document a is preferred to b is the logistic function of the
difference of their scores; scores are linear in the features, so training is
logistic regression on feature differences of a good and a bad document.  Every
labelled document is in at least one pair.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinstore.llm import words
from twinstore.llm.quality_rules import count_block
from twinstore.llm.tables import saved
from twinstore.llm.training import in_training
from twinstore.sources.stores import with_dense_ids

ENDINGS = 256
N_FEATURES = 7 + ENDINGS
CUT = 0.3
"""A document is predicted to be good from this score on."""


def features(block: words.Block) -> np.ndarray:
    """Style measures of each text and how its words end (hashed last three bytes)."""
    n_words, chars, symbols, dup_lines, repeats, lines, capitals = count_block(block).T.astype(float)
    n, c = np.maximum(n_words, 1), np.maximum(chars, 1)
    style = np.stack(
        [np.log1p(n_words) / 5, n_words < 20, chars / n / 10, np.minimum(symbols / n, 3), dup_lines / np.maximum(lines, 1), repeats / n, capitals / c],
        axis=1,
    )
    start, end = words.spans(block, words.IS_SPACE[block.data])
    text = np.searchsorted(block.offsets, start, "right") - 1
    ending = (words.Hasher(block, False).of(np.maximum(start, end - 3), end) % np.uint64(ENDINGS)).astype(np.int64)
    shares = np.bincount(text * ENDINGS + ending, minlength=len(n) * ENDINGS).reshape(len(n), ENDINGS)
    return np.hstack([style, np.sqrt(shares / n[:, None])]).astype(np.float32)


def packed(x: np.ndarray) -> pa.Array:
    """Feature vectors as small binary values, as joins move every vector over the disk.

    Each holds the style measures, the different shares of endings, and for every ending which share it has.
    """
    rows = []
    for row in x:
        shares, which = np.unique(row[-ENDINGS:], return_inverse=True)
        rows.append(zlib.compress(row[:-ENDINGS].tobytes() + shares.tobytes() + which.astype(np.uint8).tobytes()))
    return pa.array(rows, pa.binary())


def unpacked(column: pa.Array) -> np.ndarray:
    x = np.empty((len(column), N_FEATURES), np.float32)
    for row, value in zip(x, column.to_pylist()):
        data = zlib.decompress(value)
        known = np.frombuffer(data[:-ENDINGS], np.float32)
        row[:-ENDINGS] = known[: N_FEATURES - ENDINGS]
        row[-ENDINGS:] = known[N_FEATURES - ENDINGS :][np.frombuffer(data[-ENDINGS:], np.uint8)]
    return x


def _vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in words.blocks(batch.column(1)):
            yield pa.record_batch([batch.column(0)[block.first : block.last], packed(features(block))], ["doc_id", "x"])


def _differences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each pair the good document's features less the bad one's, with label 1; turned round, with label 0, for odd pairs."""
    for batch in (b for b in batches if b.num_rows):
        label = 1 - batch.column(0).to_numpy() % 2
        x = (unpacked(batch.column(1)) - unpacked(batch.column(2))) * (2 * label[:, None] - 1).astype(np.float32)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1)), x.shape[1]).cast(pa.list_(pa.float32()))
        yield pa.record_batch([pa.array(label.astype(float)), lists], ["label", "x"])


def _scorer(w: np.ndarray, shift: float):
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            yield pa.record_batch([batch.column(0), pa.array(unpacked(batch.column(1)) @ w + shift)], ["doc_id", "raw"])

    return score


def training_pairs(labelled: DataFrame) -> DataFrame:
    """Pairs of a good and a bad document; each document of the larger kind is in one, the others take turns.

    labelled has doc_id, label (1 good, 0 bad) and x, and must be staged.  Returns
    good and bad (structs of doc_id and x) and pair, a number.
    """
    sides = {}
    for name, label in (("good", 1), ("bad", 0)):
        one = labelled.where(F.col("label") == label).select(F.struct("doc_id", "x").alias(name))
        sides[name] = with_dense_ids(one, 0, "pair", ["pair", name])
    (many, n_many), (few, n_few) = sorted(sides.values(), key=lambda side: -side[1])
    turn = F.col("pair") % F.lit(max(n_few, 1))
    return many.withColumn("turn", turn).join(few.withColumnRenamed("pair", "turn"), "turn").select("pair", "good", "bad")


def train(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Weights from pairs of a good and a bad document, and the raw score to cut at.

    The cut is the score quantile, to a hundred thousandth, under which the bad
    documents' share lies.  There must be documents of both kinds.
    """
    pairs = training_pairs(labelled).select("pair", F.col("good.x").alias("good"), F.col("bad.x").alias("bad"))
    pairs = pairs.mapInArrow(_differences, "label double, x array<float>").select("label", array_to_vector("x").alias("features"))
    model = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-4, maxIter=50).fit(pairs)
    w = model.coefficients.toArray()
    share = labelled.agg(F.avg(1 - F.col("label"))).first()[0]
    raw = labelled.select("doc_id", "x").mapInArrow(_scorer(w, 0.0), "doc_id long, raw double")
    return w, raw.agg(F.percentile_approx("raw", F.lit(share), 100_000)).first()[0]


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text for quality.

    docs has doc_id and text; labels has doc_id and quality (1 good, 0 bad).
    Labels of held-out documents are not used, nor is anything but the text.
    Null texts count as empty.  Without labels of both kinds all scores are
    equal.  Returns doc_id, held_out, score (0 to 1, CUT at the trained score
    quantile) and predicted (1 if score >= CUT, else 0).
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    measured = saved(rows.mapInArrow(_vectors, "doc_id long, x binary"), "quality-features")
    known = labels.where("quality in (0, 1)").where(in_training(F.col("doc_id"))).groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    labelled = saved(measured.join(known, "doc_id"), "quality-labelled", large=True)
    kinds = {r[0] for r in labelled.select("label").distinct().collect()}
    if kinds == {0, 1}:
        w, cut = train(labelled)
    else:
        w, cut = np.zeros(N_FEATURES), 0.0 if kinds == {1} else 1.0
    raw = measured.mapInArrow(_scorer(w, np.log(CUT / (1 - CUT)) - cut), "doc_id long, raw double")
    score = 1 / (1 + F.exp(-F.greatest(F.lit(-50.0), F.least(F.lit(50.0), "raw"))))
    return raw.select("doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def quality_scores(spark, sf_dir: str) -> DataFrame:
    """Score the documents table, learning from the labels table."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
