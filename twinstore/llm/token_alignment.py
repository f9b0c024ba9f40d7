"""Align the tokens of two tokenizers by the bytes they cover.

Both token sequences of a text end at the same bytes wherever one token, or a
group of tokens, of one sequence stands for a group of the other.  Most texts
have long stretches in which tokens match one to one: there the token at
index i of one sequence ends with that at i + shift of the other.  Such
stretches are jumped in doubling steps; where they end, the shorter sequence
catches up token by token until both end together again, at a new shift.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinstore.llm import tokens
from twinstore.llm.tables import saved

FREQUENT_PAIRS = 1 << 16
"""So many of the most frequent token pairs are counted without a shuffle."""


def common_ends(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """Stretches (i, j, n) in which a[i + k] = b[j + k] for all k below n; a and b ascend strictly and end alike."""
    i = j = 0
    end = len(a)
    stretches = []
    while i < end:
        if a[i] == b[j]:
            n = step = 1
            growing = True
            while step:
                if i + n + step <= end and a[i + n : i + n + step] == b[j + n : j + n + step]:
                    n += step
                    step = step * 2 if growing else step // 2
                else:
                    growing = False
                    step //= 2
            stretches.append((i, j, n))
            i += n
            j += n
        elif a[i] < b[j]:
            i += 1
        else:
            j += 1
    return stretches


def matched(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the tokens of both sequences that end together."""
    i, j, n = np.array(common_ends(a.tolist(), b.tolist()), np.int64).reshape(-1, 3).T
    return tokens.ranges(i, n), tokens.ranges(j, n)


def written_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
    """Groups as text, a1,a2|b1;a3|b2,b3, from the tokens' names and the indices of each group's last ones."""
    n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    words = np.empty(2 * (len(a) + len(b)), object)
    at_a = 2 * (np.arange(len(a)) + np.repeat(last_b + 1 - n_b, n_a))
    at_b = 2 * (np.arange(len(b)) + np.repeat(last_a + 1, n_b))
    words[at_a], words[at_b] = a, b
    words[at_a + 1] = words[at_b + 1] = ","
    words[at_a[last_a] + 1], words[at_b[last_b] + 1] = "|", ";"
    return "".join(words[:-1].tolist())


class _Tokens:
    """Bytes of a vocabulary's tokens, their lengths, and the ids in decimal."""

    def __init__(self, entries: list[bytes]):
        self.entries = np.array(entries, object)
        self.size = np.array([len(e) for e in entries], np.int64)
        self.decimal = np.array([str(i) for i in range(len(entries))], object)

    def spell(self, ids: np.ndarray, text: bytes, n_bytes: int) -> bool:
        return n_bytes == len(text) and b"".join(self.entries[ids].tolist()) == text


@lru_cache(1)
def _vocabularies(byte_level: str, pieces: bytes) -> tuple[tokens.Encoder, _Tokens, _Tokens]:
    """Loaded once in each worker."""
    encoder = tokens.Encoder(tokens.byte_level_encoder(byte_level), tokens.piece_encoder(pieces))
    return encoder, _Tokens(tokens.byte_level_tokens(byte_level)), _Tokens(tokens.piece_tokens(pieces))


def _align(byte_level: str, pieces: bytes):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, vocabulary_a, vocabulary_b = _vocabularies(byte_level, pieces)
        for batch in batches:
            for first, texts in tokens.text_blocks(batch.column(1)):
                a, b = encode(texts)
                rows, links, times = [], [], []
                for k, text in enumerate(texts):
                    ids_a, ids_b = a.ids[a.first[k] : a.first[k + 1]], b.ids[b.first[k] : b.first[k + 1]]
                    ends_a, ends_b = np.cumsum(vocabulary_a.size[ids_a]), np.cumsum(vocabulary_b.size[ids_b])
                    spelled = b" " + text.encode()
                    if not text or not (vocabulary_a.spell(ids_a, spelled, ends_a[-1]) and vocabulary_b.spell(ids_b, spelled, ends_b[-1])):
                        rows.append((0, 0, 0, ""))
                        links.append(np.empty(0, np.int64))
                        times.append(np.empty(0, np.int64))
                        continue
                    last_a, last_b = matched(ends_a, ends_b)
                    groups = written_groups(vocabulary_a.decimal[ids_a], vocabulary_b.decimal[ids_b], last_a, last_b)
                    rows.append((len(ids_a), len(ids_b), len(last_a), hashlib.sha256(groups.encode()).hexdigest()))
                    pair, n = np.unique(ids_b[last_b].astype(np.int64) << 32 | ids_a[last_a], return_counts=True)
                    links.append(pair)
                    times.append(n)
                columns = [pa.array(c) for c in zip(*rows)]
                ends = pa.array(np.cumsum([0, *map(len, links)]).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (links, times)]
                ids = batch.column(0)[first : first + len(texts)]
                yield pa.record_batch([ids, *columns, *lists], ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])

    return run


def aligned_tokens(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Token groups and linked token pairs of every document.

    docs has doc_id and text; other columns are ignored.  byte_level is the content of a
    tokenizers JSON file of a byte-level vocabulary (a), pieces that of a
    sentencepiece model (b).  Both encode the text after one added blank, and
    strings of special tokens as ordinary text.  Texts that are null or empty, or that
    either vocabulary cannot spell byte by byte, have no tokens.

    Returns doc_id, n_a, n_b (tokens), n_groups, groups_sha256 (of the groups'
    ids as written by written_groups; '' without tokens), and the distinct
    pairs of tokens that end together (b's id * 2**32 + a's) with their times.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(
        _align(byte_level, pieces),
        "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<long>",
    )


def alignment_statistics(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """How well each document's linked tokens agree with the whole corpus; doc_id is unique.

    A pair's count is how many links of all documents hold it.  Adds to
    aligned_tokens, in place of its pairs, n_links, n_best (links whose pair has
    the highest count of all pairs with its b token, ties included) and
    count_sum (counts added up over links).
    """
    aligned = saved(aligned_tokens(docs, byte_level, pieces), "aligned_tokens")
    links = aligned.select("doc_id", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("doc_id", "link.pairs", "link.times")
    counts = links.groupBy("pairs").agg(F.sum("times").alias("n"))
    counts = saved(counts, "pair_counts", large=True)
    highest = counts.groupBy(F.shiftright("pairs", 32).alias("b")).agg(F.max("n").alias("most"))
    counts = counts.join(highest, F.shiftright("pairs", 32) == F.col("b")).select("pairs", "n", (F.col("n") == F.col("most")).alias("best"))
    counts = saved(counts, "ranked_pairs")

    frequent = saved(counts.orderBy(F.desc("n"), "pairs").limit(FREQUENT_PAIRS), "frequent_pairs")
    known = links.join(F.broadcast(frequent), "pairs", "left")
    rare = links.join(F.broadcast(frequent.select("pairs")), "pairs", "left_anti").join(counts, "pairs")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    both = known.where("n is not null").groupBy("doc_id").agg(*sums).unionByName(rare.groupBy("doc_id").agg(*sums))
    total = both.groupBy("doc_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = F.lit(0).cast("long")
    return aligned.drop("pairs", "times").join(total, "doc_id", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )


def token_alignment_report(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the documents table's tokens in byte_bpe_50k.json and piece_bpe_32k.model of a folder, by default $TOKENIZER_DIR."""
    byte_level, pieces = tokens.vocabulary("byte_bpe_50k.json", tokenizer_dir), tokens.vocabulary("piece_bpe_32k.model", tokenizer_dir)
    return alignment_statistics(spark.read.parquet(f"{sf_dir}/documents.parquet"), byte_level.decode(), pieces)
