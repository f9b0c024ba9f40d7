"""Find benchmark passages in documents, with some words replaced, by spaced seeds.

A spaced seed is a fixed mask over consecutive words: two passages that agree
on the words it selects have the same hash, whatever the other words are.
Hashes of all document positions are joined with those of the benchmark items;
around each hit the words are aligned and compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinstore.llm import words
from twinstore.llm.tables import saved

MASKS = ("111111", "1101111", "11110011", "110101011", "110011011")
"""1: the word counts; 0: it may differ.  Wherever one word in five is replaced in SPAN words or more, one of them fits."""
SPAN = 10
"""Shorter items are looked for word by word."""
MIN_WORDS = 5
"""Items with fewer words are not looked for: they occur by chance."""
MATCH_WORDS = 13
"""Equal words that an overlap needs, or 80 % of a shorter item's words."""
REACH = 64
"""Words compared on either side of a hit."""
FILTER_BITS = 1 << 27
"""Size limit of the filter of item hashes sent to every task (16 MB)."""


def seed_hashes(w: words.Words, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the selected words at every position where the mask fits, and the positions."""
    n = len(w.hashes) - len(mask) + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.full(n, int(mask, 2) + len(mask), np.uint64)
    for k, bit in enumerate(mask):
        if bit == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + w.hashes[k : k + n]
    fits = np.repeat(w.first[1:], np.diff(w.first))[:n] - np.arange(n) >= len(mask)
    return words.mix(total[fits]), np.flatnonzero(fits)


def _around(w: words.Words, at: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Word hashes within REACH of each position, inside its text, and how many stand before it."""
    text = np.searchsorted(w.first, at, "right") - 1
    start, end = np.maximum(w.first[text], at - REACH), np.minimum(w.first[text + 1], at + REACH)
    sizes = end - start
    first = np.concatenate([[0], np.cumsum(sizes)])
    index = np.arange(first[-1]) - np.repeat(first[:-1] - start, sizes)
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(w.hashes[index].view(np.int64))), at - start


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit that each hash falls on is set."""
    bit = hashes % np.uint64(len(bits) * 8)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _seeds(masks: list[str], wanted: np.ndarray | None):
    """Rows (id, seed, at, before, context) of all positions, or of those whose hash may be wanted."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column(1)):
                w = words.words(block)
                for mask in masks:
                    hashes, at = seed_hashes(w, mask)
                    if wanted is not None:
                        hit = _has(wanted, hashes)
                        hit[hit] = _has(wanted, hashes[hit] >> np.uint64(32))
                        hashes, at = hashes[hit], at[hit]
                    for k in range(0, len(at), 20_000):
                        part = at[k : k + 20_000]
                        text = np.searchsorted(w.first, part, "right") - 1
                        context, before = _around(w, part)
                        ids = batch.column(0)[block.first : block.last].take(pa.array(text))
                        columns = [ids, pa.array(hashes[k : k + 20_000].view(np.int64)), pa.array(part - w.first[text]), pa.array(before), context]
                        yield pa.record_batch(columns, ["id", "seed", "at", "before", "context"])

    return run


def _filter(seeds: DataFrame) -> np.ndarray:
    """Bloom filter of the item hashes, two bits each; its size is bounded, a full one lets every position through."""
    n = seeds.count()
    bits = min(FILTER_BITS, max(1 << 16, 1 << (256 * n).bit_length()))
    out = np.zeros(bits // 8, np.uint8)
    bit = F.explode(F.expr(f"array(pmod(seed, {bits}L), pmod(shiftrightunsigned(seed, 32), {bits}L))"))
    used = seeds.select(bit.alias("bit")).groupBy(F.expr("bit div 8").alias("byte")).agg(F.expr("bit_or(cast(shiftleft(1, cast(bit % 8 as int)) as int))").alias("mask"))
    for batch in used.toArrow().to_batches():
        out[batch.column(0).to_numpy()] = batch.column(1).to_numpy().astype(np.uint8)
    return out


def _overlap(same: np.ndarray, at: int) -> tuple[int, int, int]:
    """Of the runs around position at with 80 % equal words, the one with most equal words: (words before at, words from at on, equal words)."""
    before, after = (np.concatenate([[0], np.cumsum(part)]) for part in (same[:at][::-1], same[at:]))
    equal = before[:, None] + after
    n = np.arange(len(before))[:, None] + np.arange(len(after))
    best = np.where(5 * equal >= 4 * n, equal * (2 * REACH + 1) - n, -1)
    left, right = np.unravel_index(best.argmax(), best.shape)
    return int(left), int(right), int(equal[left, right])


def _verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "item_id", "first_word", "n_words", "n_equal"]
    for batch in batches:
        found = []
        numbers = (batch.column(k).to_pylist() for k in range(6))
        contexts = []
        for k in (6, 7):
            column = batch.column(k)
            contexts.append((column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])))
        (a, a_first), (b, b_first) = contexts
        for i, (doc, item, at, doc_before, item_before, size) in enumerate(zip(*numbers)):
            left = min(doc_before, item_before)
            n = left + min(a_first[i + 1] - a_first[i] - doc_before, b_first[i + 1] - b_first[i] - item_before)
            doc_start, item_start = a_first[i] + doc_before - left, b_first[i] + item_before - left
            same = a[doc_start : doc_start + n] == b[item_start : item_start + n]
            needed = min(MATCH_WORDS, -(-4 * size // 5))
            if np.count_nonzero(same) < needed:
                continue
            before, after, equal = _overlap(same, left)
            if equal >= needed:
                found.append((doc, item, at - before, before + after, equal))
        yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 5)], names)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Overlaps of documents with benchmark items, tolerant to replaced words.

    docs has doc_id and text, items has item_id and text; A-Z read as a-z.  An
    overlap is the aligned run with most equal words, at least 80 %, around a seed hit;
    it needs MATCH_WORDS equal words, or 80 % of a shorter item.  Items shorter
    than SPAN are looked for word by word.  Null and empty texts match
    nothing; equal items are found as the one with the smallest item_id.

    Returns one row per document and item, the longest overlap: doc_id, item_id,
    first_word, n_words and n_equal.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    n_words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    known = items.where("text is not null and item_id is not null").groupBy("text").agg(F.min("item_id").cast("long").alias("id"))
    known = saved(known.withColumn("size", n_words).where(f"size >= {MIN_WORDS}"), "items")
    short = [r[0] for r in known.where(f"size < {SPAN}").select("size").distinct().collect()]
    seed = "id long, seed long, at long, before long, context array<long>"
    long_items = known.where(f"size >= {SPAN}").select("id", "text").mapInArrow(_seeds(list(MASKS), None), seed)
    masks = {"1" * n: known.where(f"size = {n}").select("id", "text").mapInArrow(_seeds(["1" * n], None), seed) for n in sorted(short)}
    theirs = long_items
    for rows in masks.values():
        theirs = theirs.unionByName(rows)
    theirs = theirs.join(known.select("id", "size"), "id").groupBy("seed", "before", "context").agg(F.min_by(F.struct("id", "size"), "id").alias("item"))
    theirs = saved(theirs, "item_seeds")
    ours = texts.mapInArrow(_seeds(list({*MASKS, *masks}), _filter(theirs)), seed)
    hits = ours.alias("d").join(theirs.alias("i"), "seed").select(
        F.col("d.id").alias("doc_id"), F.col("item.id").alias("item_id"), "d.at", F.col("d.before").alias("doc_before"),
        F.col("i.before").alias("item_before"), F.col("item.size").alias("size"), F.col("d.context").alias("a"), F.col("i.context").alias("b"),
    )
    found = hits.mapInArrow(_verify, "doc_id long, item_id long, first_word long, n_words long, n_equal long")
    best = F.max_by(F.struct("first_word", "n_words", "n_equal"), F.struct("n_equal", "n_words", "first_word")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def leak_report(spark, sf_dir: str) -> DataFrame:
    """Passages of the benchmark table in the documents table."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the documents that hold no benchmark passage."""
    leaked = saved(find_leaks(docs, items).select("doc_id").distinct(), "leaked")
    return docs.join(leaked, "doc_id", "left_anti")
