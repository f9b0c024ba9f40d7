"""Passages that repeat across documents, by a sparse suffix array.

Suffixes are kept only at positions chosen by content: the smallest hash of
SHINGLE words in every window of WINDOW positions.  A repeated passage of
MIN_WORDS words has such a position among its first ones in every copy, so its
copies' suffixes start alike there and become neighbours when sorted.
Neighbours are compared, and matches extended to the right and to the left.

Suffixes with the same surroundings are copies of the first of them, so only
that one is compared with others.  Between two whole copies others can be sorted that
share only a part.  Where suffixes that start alike have more than two different
surroundings, these are therefore also compared at every depth.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinstore.llm import words
from twinstore.llm.tables import packed, saved, unpacked

MIN_WORDS = 50
SHINGLE = 5
WINDOW = 20
START = MIN_WORDS - WINDOW
"""Words that the copies of a passage share from its first kept position on."""

_SUFFIX = "doc_id long, start_hash long, at long, n_left int, n_right int, left binary, right binary"
_MATCH = "doc_id long, first_word long, n_words long, other_doc_id long, is_copy boolean"
_NEIGHBOURS = f"{_MATCH}, is_edge boolean, suffix_{_SUFFIX}"


def kept_positions(w: words.Words) -> np.ndarray:
    """Word positions with the smallest shingle hash of some window of WINDOW shingles of one text."""
    runs = words.shingles(w, SHINGLE)
    n = len(runs.hashes) - WINDOW + 1
    if n <= 0:
        return np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(runs.hashes, WINDOW)
    text = runs.text
    starts = np.flatnonzero(text[:n] == text[WINDOW - 1 :])
    chosen = np.unique(starts + windows[starts].argmin(1))
    return chosen - runs.first[text[chosen]] + w.first[text[chosen]]


def _starts(w: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kept positions with START words after them, their texts and the hashes of those words."""
    at = kept_positions(w)
    text = np.searchsorted(w.first, at, "right") - 1
    enough = at + START <= w.first[text + 1]
    at, text = at[enough], text[enough]
    runs = words.shingles(w, START)
    return at, text, runs.hashes[at - w.first[text] + runs.first[text]]


def _release() -> None:
    """Give memory of finished batches back: idle Python workers live on beside those of later stages."""
    pa.default_memory_pool().release_unused()


def _start_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in words.blocks(batch.column(1)):
            _, text, hashes = _starts(words.words(block))
            ids = batch.column(0)[block.first : block.last].take(pa.array(text))
            yield pa.record_batch([ids, pa.array(hashes.view(np.int64))], ["doc_id", "start_hash"])
    _release()


def _context(w: words.Words, index: np.ndarray, n: np.ndarray) -> pa.Array:
    """Word hashes (4 bytes each) at the first n of WINDOW positions per row, then zeros, as sortable binary."""
    words_at = (w.hashes[np.clip(index, 0, len(w.hashes) - 1)] >> np.uint64(32)).astype(">u4")
    words_at[np.arange(WINDOW) >= n[:, None]] = 0
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * WINDOW), len(index), [None, pa.py_buffer(words_at.tobytes())]).cast(pa.binary())


def _suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes whose start is in the row's list of common starts."""
    steps = np.arange(WINDOW)
    for batch in batches:
        common = batch.column(2)
        for block in words.blocks(batch.column(1)):
            w = words.words(block)
            at, text, hashes = _starts(w)
            lists = common[block.first : block.last]
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            wanted = words.mix(lists.flatten().to_numpy().view(np.uint64) + owner.astype(np.uint64))
            used = np.isin(words.mix(hashes + text.astype(np.uint64)), wanted)
            at, text, hashes = at[used], text[used], hashes[used]
            if not len(at):
                continue
            n_left = np.minimum(at - w.first[text], WINDOW)
            n_right = np.minimum(w.first[text + 1] - at - START, WINDOW)
            ids = batch.column(0)[block.first : block.last].take(pa.array(text))
            columns = [ids, pa.array(hashes.view(np.int64)), pa.array(at - w.first[text]), pa.array(n_left.astype(np.int32)), pa.array(n_right.astype(np.int32))]
            columns += [_context(w, at[:, None] - 1 - steps, n_left), _context(w, at[:, None] + START + steps, n_right)]
            yield pa.record_batch(columns, [c.split()[0] for c in _SUFFIX.split(", ")])
    _release()


def _matched(a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each pair of rows, most at the longest."""
    differ = np.hstack([a != b, np.ones((len(a), 1), bool)])
    return np.minimum(differ.argmax(1), most)


def _output(matches: list[pa.Array] | None, suffixes: pa.RecordBatch | None = None, is_edge: bool = False) -> pa.RecordBatch:
    """One table for two kinds of rows: matched ranges, and suffixes to compare further."""
    n = len(matches[0]) if matches else len(suffixes)
    matches = matches or [*[pa.nulls(n, pa.int64())] * 4, pa.nulls(n, pa.bool_())]
    columns = suffixes.columns if suffixes else [pa.nulls(n, t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary())]
    kind = pa.array(np.full(n, is_edge)) if suffixes else pa.nulls(n, pa.bool_())
    return pa.record_batch([*matches, kind, *columns], [c.split()[0] for c in _NEIGHBOURS.split(", ")])


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each sorted suffix with the first one of the surroundings before it or its own; both get the matched range.

    The first suffix of each surroundings is returned too if the same start may have others,
    and so are the outermost ones of the partition: their other neighbours lie elsewhere.
    """
    known = None
    for batch in batches:
        carried = known is not None
        if carried:
            batch = pa.Table.from_batches([known, batch]).combine_chunks().to_batches()[0]
        elif len(batch):
            yield _output(None, batch.slice(0, 1), is_edge=True)
        n = len(batch)
        if not n:
            continue
        doc, start, at, n_left, n_right = (batch.column(k).to_numpy() for k in range(5))
        left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32).reshape(n, WINDOW) for k in (5, 6))
        other_start = np.append(True, start[1:] != start[:-1])
        new = other_start.copy()
        new[1:] |= (n_left[1:] != n_left[:-1]) | (n_right[1:] != n_right[:-1]) | (left[1:] != left[:-1]).any(1) | (right[1:] != right[:-1]).any(1)
        firsts = np.flatnonzero(new)
        group = np.cumsum(other_start)[firsts]
        open_end = (np.bincount(group)[group] > 1) | (group == group[0]) | (group == group[-1])
        yield _output(None, batch.take(pa.array(firsts[open_end][carried:])), is_edge=False)
        known = batch.slice(firsts[-1], 1)

        one = np.arange(1, n)
        other = firsts[np.cumsum(new)[:-1] - 1]
        before = _matched(left[one], left[other], np.minimum(n_left[one], n_left[other]))
        size = before + START + _matched(right[one], right[other], np.minimum(n_right[one], n_right[other]))
        hit = (start[one] == start[other]) & (size >= MIN_WORDS)
        one, other, before, size = one[hit], other[hit], before[hit], size[hit]
        later = (doc[one] > doc[other]) | ((doc[one] == doc[other]) & (at[one] > at[other]))
        matches = [(doc[one], doc[other]), (at[one] - before, at[other] - before), (size, size), (doc[other], doc[one]), (later, ~later)]
        yield _output([pa.array(np.concatenate(m)) for m in matches])
    if known is not None:
        yield _output(None, known, is_edge=True)
    _release()


_FOUND = [c.split()[0] for c in _MATCH.split(", ")]


def _sorted_neighbours(suffixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Matched ranges of neighbours in sorted order, and one suffix of each surroundings that may match others too."""
    keys = ["start_hash", "right", "left", "doc_id", "at"]
    ordered = suffixes.repartitionByRange(*keys).sortWithinPartitions(*keys).select(*suffixes.columns)
    compared = saved(ordered.mapInArrow(_neighbours, _NEIGHBOURS), "neighbours", large=True)
    further = compared.select("is_edge", F.col("suffix_doc_id").alias("doc_id"), *suffixes.columns[1:])
    edges = further.where("is_edge").drop("is_edge").dropDuplicates(["doc_id", "at"])
    edges = edges.repartition(1).sortWithinPartitions(*keys).mapInArrow(_neighbours, _NEIGHBOURS)
    matches = compared.select(*_FOUND).unionByName(edges.select(*_FOUND)).where("n_words is not null")
    return matches, further.where("not is_edge").drop("is_edge")


def _hidden_matches(suffixes: DataFrame) -> DataFrame:
    """Equal runs of MIN_WORDS words around suffixes whose start has more than two surroundings; two are neighbours."""
    mixed = saved(suffixes.groupBy("start_hash").agg(F.count("*").alias("n")).where("n > 2").select("start_hash"), "mixed_starts")
    depth = F.explode(F.sequence(F.greatest(F.lit(0), WINDOW - F.col("n_right")), F.col("n_left"))).alias("depth")
    runs = suffixes.where(F.col("n_left") + F.col("n_right") >= WINDOW).join(mixed, "start_hash").select("*", depth)
    run = F.xxhash64("start_hash", "depth", F.expr("substring(left, 1, 4 * depth)"), F.expr(f"substring(right, 1, 4 * ({WINDOW} - depth))"))
    runs = saved(runs.select("doc_id", (F.col("at") - F.col("depth")).alias("first_word"), run.alias("run")), "runs", large=True)
    place = F.col("doc_id").cast("decimal(20, 0)") * F.lit(1 << 32) + F.col("first_word")
    counted = runs.groupBy("run").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.min(place).alias("first_place"))
    repeated = saved(counted.where("n > 1").drop("n"), "repeated_runs", large=True)
    other = F.when(F.col("doc_id") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    return runs.join(repeated, "run").select("doc_id", "first_word", F.lit(MIN_WORDS).cast("long").alias("n_words"), other.alias("other_doc_id"), (place > F.col("first_place")).alias("is_copy"))


def _matches(docs: DataFrame) -> DataFrame:
    """Ranges of MIN_WORDS words or more with another place that has them; is_copy: that place comes earlier."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    starts = saved(texts.mapInArrow(_start_hashes, "doc_id long, start_hash long"), "suffix_starts")
    common = saved(starts.groupBy("start_hash").agg(F.count("*").alias("n")).where("n > 1").select("start_hash"), "common_starts", large=True)
    of_docs = starts.join(common, "start_hash").groupBy("doc_id").agg(F.collect_set("start_hash").alias("starts"))
    suffixes = saved(texts.join(of_docs, "doc_id").select("doc_id", "text", "starts").mapInArrow(_suffixes, _SUFFIX), "suffixes", large=True)
    matches, further = _sorted_neighbours(suffixes)
    return matches.unionByName(_hidden_matches(further))


def _merged(matches: DataFrame, *more: Column) -> DataFrame:
    """Overlapping and touching ranges of a document as one: doc_id, first_word, n_words and aggregates of the parts."""
    by_doc = Window.partitionBy("doc_id").orderBy("first_word", "n_words", "other_doc_id")
    reach = F.max(F.col("first_word") + F.col("n_words")).over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    island = F.sum((F.coalesce(reach, F.lit(-1)) < F.col("first_word")).cast("int")).over(by_doc.rowsBetween(Window.unboundedPreceding, 0))
    end = F.max(F.col("first_word") + F.col("n_words"))
    merged = matches.withColumn("reach", reach).withColumn("island", island).groupBy("doc_id", "island")
    return merged.agg(F.min("first_word").alias("first_word"), (end - F.min("first_word")).alias("n_words"), *more).drop("island")


def find_repeats(docs: DataFrame) -> DataFrame:
    """Word ranges of documents that also occur elsewhere, MIN_WORDS words or longer.

    docs has doc_id (unique, not null) and text; A-Z read as a-z.  Null, empty
    and short texts hold no passage.  A repeat inside one document counts too.
    Returns doc_id, first_word, n_words, other_doc_id, a document that shares
    (part of) the range, and kept: no part of it occurs in an earlier place.
    Overlapping matches are joined into one range.
    """
    return _merged(_matches(docs), F.min("other_doc_id").alias("other_doc_id"), (~F.bool_or("is_copy")).alias("kept"))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of the row's ranges; each goes with the white space behind it."""
    for batch in batches:
        for block in words.blocks(batch.column(1)):
            start, _ = words.spans(block, words.IS_SPACE[block.data])
            first = np.searchsorted(start, block.offsets)
            firsts, lasts = (batch.column(k)[block.first : block.last] for k in (2, 3))
            text = np.repeat(np.arange(len(firsts)), firsts.value_lengths().to_numpy())
            begin, end = (first[text] + part.flatten().to_numpy() for part in (firsts, lasts))
            behind = np.where(end < first[text + 1], np.append(start, 0)[end], block.offsets[text + 1])
            change = np.zeros(len(block.data) + 1, np.int64)
            np.add.at(change, start[begin], 1)
            np.add.at(change, behind, -1)
            stays = np.cumsum(change)[:-1] == 0
            offsets = np.concatenate([[0], np.cumsum(stays)])[block.offsets]
            texts = pa.LargeStringArray.from_buffers(len(firsts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(block.data[stays]))
            yield pa.record_batch([batch.column(0)[block.first : block.last], texts.cast(pa.string())], ["doc_id", "text"])


def drop_repeats(docs: DataFrame) -> DataFrame:
    """docs with every repeated passage left only where it occurs first, by doc_id and position.

    All columns and rows stay; texts without a later copy are unchanged.
    """
    copies = _merged(_matches(docs).where("is_copy"))
    ranges = copies.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first_word", (F.col("first_word") + F.col("n_words")).alias("end")))).alias("r"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shorter = texts.join(ranges, "doc_id").select("doc_id", "text", F.col("r.first_word").alias("first"), F.col("r.end").alias("last"))
    shorter = saved(shorter.mapInArrow(_cut, "doc_id long, text string"), "shorter_texts").select(F.col("doc_id").alias("id"), F.col("text").alias("shorter"))
    rows = docs.select(packed(docs)).join(shorter, F.col("row.doc_id") == F.col("id"), "left")
    return unpacked(rows, docs.columns, {"text": F.coalesce("shorter", "row.text")}, {})


def repeated_passage_report(spark, sf_dir: str) -> DataFrame:
    """Repeated passages of the documents table."""
    return find_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
