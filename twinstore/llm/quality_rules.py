"""Rule-based quality filter whose cutoffs are chosen with a proven error limit.

Each rule rejects documents whose measure exceeds a cutoff.  Cutoffs are chosen
per stratum (language) on labelled documents: from the loosest on, a cutoff is
tightened as long as an exact binomial test shows that it rejects at most the
allowed share of good documents.  The test level is divided by the number of
rules and strata, so all chosen cutoffs hold together with the stated confidence.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinstore.llm import words
from twinstore.llm.tables import saved

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
STEPS = 100
"""Cutoffs tried per rule."""
RULES = {
    "symbols_per_word": ("n_symbols / greatest(n_words, 1)", 2.0),
    "dup_line_share": ("n_dup_lines / greatest(n_lines, 1)", 1.0),
    "repeat_share": ("n_repeat_words / greatest(n_words, 1)", 1.0),
    "capital_share": ("n_capitals / greatest(word_chars, 1)", 1.0),
    "long_words": ("word_chars / greatest(n_words, 1)", 50.0),
}
"""Rule name: (measure, largest cutoff tried); a document is rejected above the cutoff."""

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flagged positions lie in each range between offsets."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[offsets])


def _repeats(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: whether its text has it twice or more, and whether an earlier position has it."""
    order = np.lexsort((hashes, text))
    same = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice, later = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    twice[order[1:]] |= same
    later[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def count_block(block: words.Block) -> np.ndarray:
    """The COUNTS of each text, one column each."""
    gap = words.IS_SPACE[block.data]
    w = words.words(block, fold_case=False)
    n_words = np.diff(w.first)

    start, end = words.spans(block, block.data == 10)
    solid = np.zeros(len(gap) + 1, np.int64)
    np.cumsum(~gap, out=solid[1:])
    with_word = solid[end] > solid[start]
    start, end = start[with_word], end[with_word]
    first_line = np.searchsorted(start, block.offsets)
    n_lines = np.diff(first_line)
    line_text = np.repeat(np.arange(len(n_lines)), n_lines)
    _, dup_line = _repeats(words.Hasher(block, False).of(start, end), line_text)

    runs = words.shingles(w, WINDOW_WORDS)
    twice, _ = _repeats(runs.hashes, runs.text)
    at = np.arange(len(runs.hashes)) - runs.first[runs.text] + w.first[runs.text]
    cover = np.zeros(len(w.hashes) + 1, np.int64)
    np.add.at(cover, at[twice], 1)
    np.add.at(cover, at[twice] + WINDOW_WORDS, -1)
    repeated = np.cumsum(cover)[:-1] > 0

    return np.stack(
        [
            n_words,
            _per_text(_STARTS_CHAR[block.data] & ~gap, block.offsets),
            _per_text(_IS_SYMBOL[block.data], block.offsets),
            _per_text(dup_line, first_line),
            _per_text(repeated, w.first),
            n_lines,
            _per_text((block.data >= 65) & (block.data <= 90), block.offsets),
        ],
        axis=1,
    )


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in words.blocks(batch.column(2)):
            counts = count_block(block)
            keys = [batch.column(k)[block.first : block.last] for k in (0, 1)]
            yield pa.record_batch([*keys, *(pa.array(c) for c in counts.T)], ["doc_id", "stratum", *COUNTS])


def text_counts(docs: DataFrame) -> DataFrame:
    """Per document doc_id, stratum (its lang, "" for null) and the COUNTS of its whole text."""
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("stratum"),
        F.col("text").cast("string").alias("text"),
    )
    return rows.mapInArrow(_count, ", ".join(["doc_id long", "stratum string", *(f"{c} long" for c in COUNTS)]))


def binomial_cdf(k: int, n: int, p: float) -> float:
    """P(X <= k) for n trials of chance p, by the continued fraction of the incomplete beta function."""
    if k >= n:
        return 1.0
    a, b, x = n - k, k + 1, 1 - p
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta(b, a, 1 - x)
    return _beta(a, b, x)


def _beta(a: float, b: float, x: float) -> float:
    scale = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    c, d = 1.0, 1 / (1 - (a + b) * x / (a + 1))
    value = d
    for m in range(1, 5000):
        for term in (
            m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
            -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)),
        ):
            d = 1 / ((1 + term * d) or 1e-300)
            c = (1 + term / c) or 1e-300
            value *= c * d
        if abs(c * d - 1) < 1e-12:
            break
    return scale * value


def choose_cutoffs(good: DataFrame, max_rejected: float, error: float) -> list[tuple]:
    """Cutoffs per stratum: (stratum, cutoff of each rule).

    good: stratum and one column per rule, the measures of labelled good
    documents.  Each rule may reject max_rejected / len(RULES) of them.
    """
    bins = [F.least(F.greatest(F.ceil(F.col(r) * STEPS / top), F.lit(0)), F.lit(STEPS + 1)) for r, (_, top) in RULES.items()]
    named = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), b.cast("int").alias("bin")) for r, b in zip(RULES, bins))))
    counts = good.select("stratum", named.alias("x")).groupBy("stratum", "x.rule", "x.bin").count().collect()
    table: dict[str, dict[str, np.ndarray]] = {}
    for stratum, rule, at, n in counts:
        table.setdefault(stratum, {r: np.zeros(STEPS + 2, np.int64) for r in RULES})[rule][at] += n
    level = error / max(1, len(RULES) * len(table))
    chosen = []
    for stratum, rules in sorted(table.items()):
        cutoffs = []
        for rule, (_, top) in RULES.items():
            n, above, cutoff = int(rules[rule].sum()), 0, None
            for step in range(STEPS, -1, -1):
                above += int(rules[rule][step + 1])
                if binomial_cdf(above, n, max_rejected / len(RULES)) > level:
                    break
                cutoff = step * top / STEPS
            cutoffs.append(cutoff)
        chosen.append((stratum, *cutoffs))
    return chosen


def judge_quality(docs: DataFrame, labels: DataFrame, max_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """Judge every document by fixed base rules and by cutoffs with a limited false rejection.

    docs has doc_id, text and lang; labels has doc_id and quality (1 good, 0
    bad).  With confidence 1 - error, in every language at most max_rejected of
    the good documents exceed a cutoff.  A language without enough labelled
    documents gets no cutoff.  Null and empty texts have no words and fail the
    base rules.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and failed_rules (names of the cutoffs exceeded).
    """
    measured = saved(text_counts(docs), "text_counts").withColumns({r: F.expr(f"double({m})") for r, (m, _) in RULES.items()})
    base_failed = F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")
    good_ids = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    good = measured.where(~base_failed).join(good_ids, "doc_id", "left_semi")
    schema = ", ".join(["stratum string", *(f"cutoff_{r} double" for r in RULES)])
    cutoffs = docs.sparkSession.createDataFrame(choose_cutoffs(good, max_rejected, error), schema)
    failed = F.filter(F.array(*(F.when(F.col(r) > F.col(f"cutoff_{r}"), F.lit(r)) for r in RULES)), lambda r: r.isNotNull())
    return (
        measured.join(cutoffs, "stratum", "left")
        .withColumn("base_failed", base_failed)
        .withColumn("failed_rules", failed)
        .select("doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")
    )


def quality_rules_report(spark, sf_dir: str) -> DataFrame:
    """Judge the documents table with cutoffs learned from the labels table."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return docs.join(judge_quality(docs, labels).where("kept").select("doc_id"), "doc_id", "left_semi")
