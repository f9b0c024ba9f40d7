"""Audit how the sources of each language differ in the words they use.

Every (language, source) group is described by smoothed term shares.  Two
sources are as far apart as their shares differ over all terms; a source's
own terms are those whose share in it exceeds the language's share most.

The top terms are found without sorting all of them.  A term's excess grows
with its count in the group and falls with its count in the language, and ties
go to the smaller term, so a term that TOP others beat in all three
respects cannot be among the top.  Each partition keeps the terms beaten by
fewer (a skyband), the bands are merged, and only what is left is ranked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinstore.llm.tables import saved

MIN_DOCS = 30
"""A language keeps the terms that at least so many of its documents hold."""
TOP = 50
SCALE = 1_000_000_000
SMOOTHING = 5
FLUSH_TERMS = 300_000
"""A task sends its counts on when it holds so many terms."""
SOURCE_BLOCK = 256
CELLS = 1 << 20
CHUNK = 256

GROUP = ["lang", "source"]
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
"""A-Z to a-z; what is no letter becomes a blank, except for characters beyond ASCII."""


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents that hold it, per group, added up over a task's documents."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flushed() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, n_docs) in held.items():
            if n:
                terms = pa.array(n.keys(), pa.binary()).cast(pa.string())
                columns = [pa.array([lang] * len(n)), pa.array([source] * len(n)), terms, pa.array(n.values(), pa.int64()), pa.array(map(n_docs.get, n), pa.int64())]
                yield pa.record_batch(columns, ["lang", "source", "term", "n", "n_docs"])
        held.clear()

    for batch in batches:
        texts = batch.column(2).cast(pa.large_binary())
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
            n, n_docs = held.setdefault((lang, source), (Counter(), Counter()))
            terms = text.as_py().translate(_FOLD).split()
            n.update(terms)
            n_docs.update(set(terms))
        if sum(len(n) for n, _ in held.values()) > FLUSH_TERMS:
            yield from flushed()
    yield from flushed()


def share(n: Column, total: Column, n_terms: Column) -> Column:
    """A term's smoothed share in billionths, rounded down, plus one; exact for any counts."""
    scaled = F.lit(SCALE).cast("decimal(12,0)") * (n + SMOOTHING).cast("decimal(20,0)")
    return F.expr("1L") + F.call_function("div", scaled, (total + SMOOTHING * n_terms).cast("decimal(20,0)"))


def skyband(count: np.ndarray, rest: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Indices of the points beaten by fewer than k others: count not lower, rest not higher, order lower."""
    by_count = np.lexsort((order, rest, -count))
    band = by_count[:0]
    for start in range(0, len(by_count), CHUNK):
        part = by_count[start : start + CHUNK]
        beaten = lambda by: (rest[by] <= rest[part, None]) & (order[by] < order[part, None])
        n = beaten(band).sum(1) + np.tril(beaten(part), -1).sum(1)
        band = np.concatenate([band, part[n < k]])
    return band


def _keep_band(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The skyband of each group; a group's rows come one after another."""
    group, band = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        edges = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for start, end in zip(edges, edges[1:]):
            if keys[start] != group:
                if band is not None:
                    yield from band.to_batches()
                group, band = keys[start], None
            rows = pa.Table.from_batches([batch.slice(start, end - start)])
            rows = rows if band is None else pa.concat_tables([band, rows])
            order = pc.rank(rows["term"].combine_chunks().cast(pa.binary()), tiebreaker="first").to_numpy().astype(np.int64)
            band = rows.take(pa.array(skyband(rows["n"].to_numpy(), rows["n_lang"].to_numpy(), order, TOP)))
    if band is not None:
        yield from band.to_batches()


def _distances(absent: dict[str, np.ndarray]):
    """Differences between the sources of each language, added up over a task's terms.

    absent: per language the share that each source gives to terms it lacks.
    Rows (lang, block, numbers, shares) hold the sources that have a term; they
    come by language and block of sources.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, total = None, None

        def added() -> pa.RecordBatch:
            lang, block = key
            a, b = np.indices(total.shape)
            columns = [pa.array([lang] * total.size), pa.array((a + block * SOURCE_BLOCK).ravel()), pa.array(b.ravel()), pa.array(total.ravel())]
            return pa.record_batch(columns, ["lang", "a", "b", "value"])

        for batch in batches:
            keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            start = 0
            while start < len(keys):
                base = absent[keys[start][0]]
                most = max(1, CELLS // len(base))
                end = start + 1
                while end < min(len(keys), start + most) and keys[end] == keys[start]:
                    end += 1
                numbers, shares = (batch.column(c).slice(start, end - start) for c in (2, 3))
                table = np.tile(base, (end - start, 1))
                table[np.repeat(np.arange(end - start), numbers.value_lengths().to_numpy()), numbers.flatten().to_numpy()] = shares.flatten().to_numpy()
                if keys[start] != key:
                    if key is not None:
                        yield added()
                    key = keys[start]
                    total = np.zeros((min(SOURCE_BLOCK, len(base) - key[1] * SOURCE_BLOCK), len(base)), np.int64)
                for a in range(len(total)):
                    total[a] += np.abs(table - table[:, a + key[1] * SOURCE_BLOCK, None]).sum(0)
                start = end
        if key is not None:
            yield added()

    return run


def source_divergence(docs: DataFrame) -> DataFrame:
    """Distances between the sources of a language, and each source's own terms.

    docs has text, lang and source; null reads as ''.  Terms are runs of letters and
    of characters beyond ASCII, A-Z read as a-z.  A group's shares are taken over the terms that
    its language keeps (MIN_DOCS); a group without terms has the smoothing alone.

    Returns lang, source, part, item, value and rank.  Part 'pair': every other
    source of the language and the sum of all differences in share, 0 if the language keeps no term.
    Part 'term': the TOP terms by share above the language's.  Equal values
    rank by item.  The sources of all languages are listed on the driver: the result
    holds a row for every pair of them.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = texts.mapInArrow(_count, "lang string, source string, term string, n long, n_docs long")
    # A term's rows are few, as tasks add up before: one shuffle serves the groups' counts and the languages'.
    counts = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    of_term = Window.partitionBy("lang", "term")
    kept = counts.withColumn("n_docs", F.sum("n_docs").over(of_term)).withColumn("n_lang", F.sum("n").over(of_term))
    kept = saved(kept.where(f"n_docs >= {MIN_DOCS}").drop("n_docs"), "kept_terms", large=True)

    sizes = kept.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    terms = kept.groupBy("lang", "term").agg(F.first("n_lang").alias("n_lang"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n_lang").alias("lang_total"))
    groups = texts.select(*GROUP).distinct().join(sizes, GROUP, "left").join(langs, "lang", "left")
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = saved(groups.fillna(0).withColumn("number", number), "source_groups")
    shared = kept.join(groups, GROUP).withColumn("p", share(F.col("n"), F.col("total"), F.col("n_terms")))

    above = F.col("p") - share(F.col("n_lang"), F.col("lang_total"), F.col("n_terms"))
    own = shared.withColumn("value", above).where("value > 0").select(*GROUP, "term", "n", "n_lang", "value")
    band = "lang string, source string, term string, n long, n_lang long, value long"
    bands = own.sortWithinPartitions(*GROUP).mapInArrow(_keep_band, band)
    merged = bands.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(_keep_band, band)
    own = merged.select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    absent: dict[str, list[int]] = {}
    p = F.when(F.col("n_terms") > 0, share(F.lit(0), F.col("total"), F.col("n_terms"))).otherwise(0)
    for lang, value in groups.orderBy("lang", "number").select("lang", p).toLocalIterator():
        absent.setdefault(lang, []).append(value)
    by_term = shared.groupBy("lang", "term", "n_lang").agg(F.collect_list("number").alias("numbers"), F.collect_list("p").alias("shares"), F.count("*"))
    n_sources = groups.groupBy("lang").agg(F.count("*").alias("n_sources"))
    block = F.explode(F.sequence(F.lit(0), F.expr(f"cast((n_sources - 1) div {SOURCE_BLOCK} as int)"))).alias("block")
    blocks = by_term.join(n_sources, "lang").select("lang", block, "numbers", "shares").sortWithinPartitions("lang", "block")
    parts = blocks.mapInArrow(_distances({k: np.array(v, np.int64) for k, v in absent.items()}), "lang string, a long, b long, value long")
    distances = parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    names = groups.select("lang", "source", "number")
    pairs = names.join(names.select("lang", F.col("source").alias("item"), F.col("number").alias("other")), "lang").where("number <> other")
    pairs = pairs.join(distances.select("lang", F.col("a").alias("number"), F.col("b").alias("other"), "value"), ["lang", "number", "other"], "left")
    pairs = pairs.select(*GROUP, F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    rank = F.row_number().over(Window.partitionBy(*GROUP, "part").orderBy(F.desc("value"), "item"))
    return own.withColumn("rank", rank).where(f"rank <= {TOP}").unionByName(pairs.withColumn("rank", rank))


def source_divergence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the sources of the documents table."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))


SOURCE_DIVERGENCE_SQL = r"""
with texts as (
    select doc_id, coalesce(lang, '') as lang, coalesce(source, '') as source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
    from documents),
words as (select doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) as term from texts),
terms as (select lang, term, count(*)::hugeint as n from words group by all having count(distinct doc_id) >= 30),
langs as (select lang, count(*)::hugeint as v, sum(n) as total from terms group by lang),
counts as (select lang, source, term, count(*)::hugeint as n from words join terms using (lang, term) group by all),
sizes as (
    select g.lang, g.source, coalesce(sum(n), 0) as total
    from (select distinct lang, source from texts) g left join counts c on g.lang = c.lang and g.source = c.source group by all),
shares as (
    select s.lang, s.source, t.term, coalesce(c.n, 0) as n,
           1 + 1000000000 * (coalesce(c.n, 0) + 5) // (s.total + 5 * l.v) as p,
           1 + 1000000000 * (t.n + 5) // (l.total + 5 * l.v) as q
    from sizes s join terms t using (lang) join langs l using (lang)
    left join counts c on c.lang = s.lang and c.source = s.source and c.term = t.term),
found as (
    select a.lang, a.source, 'pair' as part, b.source as item,
           coalesce((select sum(abs(x.p - y.p)) from shares x join shares y using (lang, term)
                     where x.lang = a.lang and x.source = a.source and y.source = b.source), 0)::bigint as value
    from sizes a join sizes b on a.lang = b.lang and a.source <> b.source
    union all
    select lang, source, 'term', term, (p - q)::bigint from shares where n > 0 and p > q)
select *, row_number() over (partition by lang, source, part order by value desc, item)::int as rank
from found qualify part = 'pair' or rank <= 50
"""
