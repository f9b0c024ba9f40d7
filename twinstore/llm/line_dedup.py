"""Remove lines that repeat, exactly or nearly, anywhere in the corpus.

Equal lines are one line.  A MinHash signature over all character shingles
proposes similar lines: many bands of a few of its values each are drawn, and
lines that agree on any band are compared on the same shingles.  Of every
group of linked lines the first one stays.
"""

from __future__ import annotations

import random
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinstore.llm.clusters import link
from twinstore.llm.tables import packed, saved, temporary, unpacked

WORD = r"[^\x20\x09-\x0D]"
SHINGLE = 5
AT_ONCE = 8
"""So many shingles of a line are hashed in one row."""
VALUES = 48
"""MinHash values of a line, four to a 64-bit word; 16 bits of each are kept."""
BANDS = 34
BAND_ROWS = 6
"""Lines that share 80 % of their shingles share a band with a chance of 99.7 %, at 90 % of more than 99.99 %.

Any two lines of a language share a few per cent.  With fewer values to a band, such
lines would meet by chance, and ever more often the more lines there are.
"""
BANDS_AT_ONCE = 6
"""So many bands are searched for equal values at a time, which bounds the disk that this takes."""
_LOW = (1 << 32) - 1
_draw = random.Random(0)
_FACTORS = [_draw.randrange(1 << 30, 1 << 31) | 1 for _ in range(VALUES)]
"""Each odd factor permutes the 32-bit hashes in another way."""


def _drawn_bands() -> list[list[int]]:
    """The values in each band; all values are used once before one is used again."""
    order: list[int] = []
    while len(order) < BANDS * BAND_ROWS:
        order += _draw.sample(range(VALUES), VALUES)
    return [order[i : i + BAND_ROWS] for i in range(0, BANDS * BAND_ROWS, BAND_ROWS)]


_BANDS = _drawn_bands()


def lines_of(docs: DataFrame) -> DataFrame:
    """(doc_id, line, hash) of every line that is not blank."""
    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(F.split(text, "\n")).alias("line"))
    return rows.where(F.col("line").rlike(WORD)).withColumn("hash", F.xxhash64("line"))


def shingles(line: Column) -> Column:
    """Distinct character shingles as 32-bit hashes; a shorter line is one shingle."""
    parts = F.regexp_extract_all(line, F.lit(f"(?s)(?=(.{{{SHINGLE}}}))"), F.lit(1))
    return F.when(F.length(line) < SHINGLE, F.array(F.hash(line))).otherwise(F.array_distinct(F.transform(parts, lambda part: F.hash(part))))


def shingle_rows(lines: DataFrame) -> DataFrame:
    """Rows with the hashes of AT_ONCE neighbouring shingles each, h0, h1, ..., in place of the column line.

    In UTF-32 every character has four bytes, so a shingle is found without reading what stands before it.
    """
    rows = lines.withColumn("last", F.greatest(F.length("line") - SHINGLE, F.lit(0))).withColumn("line", F.encode("line", "UTF-32"))
    rows = rows.withColumn("start", F.explode(F.sequence(F.lit(0), F.col("last"), F.lit(AT_ONCE))))
    part = lambda k: F.substring("line", 4 * F.least(F.col("start") + k, F.col("last")) + 1, F.lit(4 * SHINGLE))
    hashes = [F.hash(part(k)).cast("long").bitwiseAND(F.lit(_LOW)).alias(f"h{k}") for k in range(AT_ONCE)]
    return rows.select(*(c for c in lines.columns if c != "line"), *hashes)


def signed_lines(lines: DataFrame) -> DataFrame:
    """(doc_id, hash, values) of every distinct line, with its smallest doc_id.

    Lines are spread by their hashes once; their shingles and signatures are made where they lie.
    """
    texts = lines.groupBy("hash", F.xxhash64(F.lit(1), "line").alias("check")).agg(F.min("doc_id").alias("doc_id"), F.min("line").alias("line"))
    lowest = lambda factor: F.min(F.least(*((F.col(f"h{k}") * F.lit(factor)).bitwiseAND(F.lit(_LOW)) for k in range(AT_ONCE))))
    values = [lowest(factor).alias(f"m{k}") for k, factor in enumerate(_FACTORS)]
    signed = shingle_rows(texts).groupBy("hash", "check").agg(F.min("doc_id").alias("doc_id"), *values)
    short = lambda k: F.shiftleft(F.hash(f"m{k}").cast("long").bitwiseAND(F.lit(0xFFFF)), 16 * (k % 4))
    words = [reduce(Column.bitwiseOR, map(short, range(k, k + 4))) for k in range(0, VALUES, 4)]
    return signed.select("doc_id", "hash", F.array(*words).alias("values"))


def band_key(band: int) -> Column:
    """Equal for lines that agree on the values of a band."""
    value = lambda k: F.shiftrightunsigned(F.col("values")[k // 4], 16 * (k % 4)).bitwiseAND(F.lit(0xFFFF))
    return F.xxhash64(F.lit(band), *map(value, _BANDS[band]))


def kept_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Lines to keep, one of each group of linked lines: (doc_id, hash of the line).

    Lines are linked when 100 * intersection >= percent * union of their
    character shingles.  A group's line in the smallest doc_id stays; if that
    document has several, the one with the smallest hash.
    """
    lines = lines_of(docs)
    numbered = signed_lines(lines).select(F.monotonically_increasing_id().alias("id"), "doc_id", "hash", "values")
    distinct = saved(numbered, "distinct_lines", large=True)

    parts = []
    for first in range(0, BANDS, BANDS_AT_ONCE):
        keys = F.array(*map(band_key, range(first, min(first + BANDS_AT_ONCE, BANDS))))
        keyed = distinct.select("id", F.explode(keys).alias("key"))
        common = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
        parts.append(saved(keyed.join(common, "key"), "shared_bands", large=True))
    shared = reduce(DataFrame.unionByName, parts)
    candidates = distinct.join(shared.select("id").distinct(), "id", "left_semi").select("id", "doc_id", "hash")
    candidates = saved(candidates, "candidate_lines")
    texts = lines.join(candidates, ["doc_id", "hash"]).groupBy("doc_id", "hash").agg(F.min("id").alias("id"), F.min("line").alias("item"))
    found = link(shared, saved(texts.select("id", "item"), "line_texts", large=True), percent, shingles)
    first = distinct.join(found, "id", "left").groupBy(F.coalesce("component", "id")).agg(F.min(F.struct("doc_id", "hash")).alias("first"))
    return first.select("first.*")


def _cleaned(docs: DataFrame, percent: int) -> DataFrame:
    """(row, text, n_lines, n_removed): all columns of docs, the text without repeated lines, and counts of lines with a word."""
    with temporary(docs.sparkSession):
        kept = kept_lines(docs, percent).groupBy(F.col("doc_id").alias("id")).agg(F.collect_list("hash").alias("kept"))
        kept = saved(kept, "kept_lines", large=True, keep=True)
    rows = docs.select(packed(docs), F.col("doc_id").cast("long").alias("id"), F.split(F.col("text").cast("string"), "\n").alias("lines"))
    rows = rows.join(kept, "id", "left")
    n_lines = F.when(F.col("lines").isNull(), 0).otherwise(F.size(F.filter("lines", lambda line: line.rlike(WORD))))
    rows = rows.withColumn("n_lines", n_lines).withColumn("n_removed", F.col("n_lines") - F.coalesce(F.size("kept"), F.lit(0)))
    hashes = F.transform("lines", lambda line: F.xxhash64(line))
    first = lambda line, i: F.array_contains("kept", F.xxhash64(line)) & (F.array_position(hashes, F.xxhash64(line)) == i + 1)
    rest = F.array_join(F.filter("lines", lambda line, i: ~line.rlike(WORD) | first(line, i)), "\n")
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).when(F.col("kept").isNull(), F.lit("")).otherwise(rest)
    return rows.select("row", text.alias("text"), "n_lines", "n_removed")


def dedup_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """docs with every repeated line taken out of its text.

    docs has doc_id (unique, not null) and text; other columns pass unchanged.
    Blank lines stay where they are, except that a text left without any word
    becomes empty.  Null texts stay null.  Adds n_lines (lines with a word) and
    n_removed; if docs has such columns, the new ones are called n_lines_ and n_removed_.
    """
    counts = {c: F.col(c) for c in ("n_lines", "n_removed")}
    return unpacked(_cleaned(docs, percent), docs.columns, {"text": F.col("text")}, counts)


def line_dedup_report(spark, sf_dir: str) -> DataFrame:
    """The documents table's texts without repeated lines."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return dedup_lines(docs.select("doc_id", "text")).select("doc_id", "n_lines", "n_removed", "text")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """docs without repeated lines; documents that lose all their lines go."""
    rest = _cleaned(docs, 80).where("n_removed = 0 or n_removed < n_lines")
    text = F.col("text")
    return unpacked(rest, docs.columns, {"text": text, "n_chars": F.length(text).cast("long")}, {})
