"""Group rows that share candidate keys into components of verified links.

A key shared by n rows stands for n * (n - 1) / 2 candidate pairs.  Pairs whose
rows are already connected add nothing, so rows are first compared with one hub
per key, in rounds; only pairs between different components are compared at the
end.  No candidate pair is left out: each is either compared or its rows lie in
one component.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinstore.llm.tables import saved, temporary

MAX_HUB_ROUNDS = 6
SKETCH_WORDS = 16
"""64-bit words of a set's bitmap, a power of two."""


def components(edges: DataFrame) -> DataFrame:
    """Connected components: (id, component) for every id in edges (a, b).

    component is the smallest id reachable.  Edges are rewired to the smallest
    neighbour, alternately from both ends, until every id points at its
    component's smallest one.  Null ids and loops are ignored.
    """
    pairs = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    while True:
        ends = pairs.unionByName(pairs.select(F.col("v").alias("u"), "v"))
        if ends.groupBy("u").agg(F.min("v").alias("low"), F.max("v").alias("high")).where("low < high").isEmpty():
            break
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = saved(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "lowest")
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = saved(large.distinct(), "links")
        lowest = saved(pairs.groupBy("u").agg(F.min("v").alias("m")), "lowest")
        small = pairs.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = saved(small.unionByName(lowest.withColumnRenamed("m", "v")).distinct(), "links")
    return ends.select(F.col("u").alias("id"), F.col("v").alias("component")).distinct()


def _merge(found: DataFrame, edges: DataFrame) -> DataFrame:
    """Components after adding edges between known components (ids that have none stand for themselves)."""
    of = found.withColumnRenamed("component", "root")
    for end in ("a", "b"):
        edges = edges.join(of, edges[end] == of["id"], "left").withColumn(end, F.coalesce("root", end)).select("a", "b")
    joined = saved(components(edges), "merged")
    known = found.join(joined.select(F.col("id").alias("root"), F.col("component").alias("new")), F.col("component") == F.col("root"), "left")
    known = known.select("id", F.coalesce("new", "component").alias("component"))
    return saved(known.unionByName(joined.join(found, "id", "left_anti")), "components", keep=True)


def overlap_at_least(pairs: DataFrame, items: DataFrame, percent: int, shingles: Callable[[Column], Column]) -> DataFrame:
    """Pairs (a, b, total) whose shingle sets, of total size together, meet 100 * intersection >= percent * union.

    Both items join one after the other, so that only one shuffle of all items lies on disk at a time.
    """
    both = F.size(F.array_intersect(shingles(F.col("item_a")), shingles(F.col("item_b"))))
    half = pairs.join(items.select(F.col("id").alias("a"), F.col("item").alias("item_a")), "a")
    return (
        saved(half, "half_pairs", large=True)
        .join(items.select(F.col("id").alias("b"), F.col("item").alias("item_b")), "b")
        .where((100 + percent) * both >= percent * F.col("total"))
        .select("a", "b")
    )


def sketches(sets: DataFrame) -> DataFrame:
    """For each id its set's size and a parity bitmap of its shingles: (id, size, bits0, bits1, ...).

    Every shingle flips the bit it falls on, so two bitmaps differ in at most
    as many bits as there are shingles in only one of the two sets.
    """
    word = F.shiftright("shingle", 6).bitwiseAND(F.lit(SKETCH_WORDS - 1))
    flip = F.expr("shiftleft(1L, cast(shingle & 63 as int))")
    bits = [F.bit_xor(F.when(word == k, flip).otherwise(0)).alias(f"bits{k}") for k in range(SKETCH_WORDS)]
    # explode() would add a filter for empty sets that makes every set a second time.
    rows = sets.select("id", F.explode_outer("shingles").alias("shingle")).where("shingle is not null")
    return rows.groupBy("id").agg(F.count("*").alias("size"), *bits)


def may_link(percent: int) -> Column:
    """False for pairs of sketches (the second one's columns end in _b) whose sets are certainly not linked."""
    differ = sum((F.bit_count(F.col(f"bits{k}").bitwiseXOR(F.col(f"bits{k}_b"))) for k in range(SKETCH_WORDS)), F.lit(0))
    apart = F.greatest(differ.cast("long"), F.abs(F.col("size") - F.col("size_b")))
    return (100 + percent) * apart <= (100 - percent) * (F.col("size") + F.col("size_b"))


def _renamed(df: DataFrame) -> DataFrame:
    return df.select(*(F.col(c).alias(f"{c}_b") for c in df.columns))


def _different_groups(shared: DataFrame) -> DataFrame:
    """shared with one key of those that the very same rows share; the others only repeat its pairs."""
    marks = [F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"mark{k}") for k in range(2)]
    groups = shared.groupBy("key").agg(F.count("*").alias("n"), *marks)
    kept = groups.groupBy("n", "mark0", "mark1").agg(F.min("key").alias("key")).select("key")
    return saved(shared.join(kept, "key", "left_semi"), "groups", large=True)


def _open_pairs(shared: DataFrame, drawn: DataFrame, found: DataFrame, percent: int, turn: int, before: int | None) -> tuple[DataFrame | None, int, bool]:
    """One round's pairs (a, b, total) to compare, the number of candidates before it, and whether it is the last round.

    There are no pairs if the rows of every key are in one component.
    """
    joined = shared.join(found, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    rows = saved(joined, "grouped", large=True)
    parts = rows.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = F.max_by("component", F.struct("n", "component"))
    keys = saved(
        parts.groupBy("key")
        .agg(F.sum("n").alias("n"), F.count("*").alias("parts"), F.max("n").alias("most"), largest.alias("main"))
        .where("parts > 1"),
        "open_keys",
    )
    left, n_rows = keys.agg(F.sum(F.expr("n * (n - most)")), F.sum("n")).first()
    if not left:
        return None, 0, True
    last = turn == MAX_HUB_ROUNDS or left <= 4 * n_rows or (before is not None and left > before / 2)
    total = (F.col("size") + F.col("size_b")).alias("total")
    ends = (F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b"), total)
    open_rows = rows.join(keys.select("key", "main"), "key")
    if last:
        open_rows = saved(open_rows, "open_rows")
        drawn = drawn.join(open_rows.groupBy("id").agg(F.collect_list("key").alias("keys")), "id")
        open_rows = open_rows.join(drawn, "id")
        once = F.array_min(F.array_intersect("keys", "keys_b")) == F.col("key")
        pairs = (
            open_rows.where("component <> main")
            .join(_renamed(open_rows.drop("main")), F.col("key") == F.col("key_b"))
            .where("component <> component_b and (component_b = main or id < id_b)")
        )
    else:
        order = F.xxhash64("id", F.lit(turn))
        hubs = saved(rows.groupBy("key").agg(F.min_by(F.struct("id", "component"), order).alias("hub")), "hubs")
        to_hub = open_rows.join(hubs, "key").where("component <> hub.component").select("id", F.col("hub.id").alias("id_b")).distinct()
        pairs = to_hub.join(drawn, "id").join(_renamed(drawn), "id_b")
        once = F.lit(True)
    return pairs.where(may_link(percent) & once).select(*ends), left, last


def link(
    shared: DataFrame,
    items: DataFrame,
    percent: int,
    shingles: Callable[[Column], Column] = lambda item: item,
    plausible: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> DataFrame:
    """Components of the links among rows that share a key.

    shared: (key, id), each pair once.  items: (id, item) for every id in
    shared; shingles turns an item into its distinct shingle hashes, by default
    the item holds them.  Two rows are linked when
    100 * intersection >= percent * union.  plausible may drop candidate pairs
    (a, b, total) that a cheaper test rules out.  Returns (id, component) for every
    linked id.

    Bitmaps of the sets rule out most pairs that are not linked, and none that
    is, before whole sets are compared.
    """
    with temporary(shared.sparkSession):
        shared = _different_groups(shared)
        drawn = saved(sketches(items.select("id", shingles(F.col("item")).alias("shingles"))), "sketches", large=True)
        found = shared.sparkSession.createDataFrame([], "id long, component long")
        before = None
        for turn in range(MAX_HUB_ROUNDS + 1):
            with temporary(shared.sparkSession):
                pairs, before, last = _open_pairs(shared, drawn, found, percent, turn, before)
                if pairs is not None:
                    pairs = saved(plausible(pairs.distinct()), "pairs")
                    edges = saved(overlap_at_least(pairs, items, percent, shingles), "edges", large=True)
                    found = _merge(found, edges)
            if last:
                break
        return saved(found, "linked", keep=True)
