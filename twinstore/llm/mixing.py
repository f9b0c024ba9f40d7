"""Mix sources to target weights over a training run whose mixture changes with time.

Every source has a weight and a drift: its share of the stream at time t (0 to
1) is its weight times 1 - drift + 2 * drift * t.  Integrated over time this is
the source's cumulative token demand; each document is placed at the time at
which the demand reaches the tokens its source has supplied before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinstore.llm.tables import packed, saved, unpacked

MAX_REPEATS = 3
SLICES = 4096
"""Documents of a source are numbered in this many slices, so that no task sorts a whole source."""
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source from (source, source_size): weight 1, 2, 3, repeating in code point order.

    Null comes last.  Targets share the total of all sizes by weight and stop at
    MAX_REPEATS times the source's size; what is cut off is shared among the
    others by weight until none is above.  Adds weight and target.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weighted = sizes.withColumn("weight", ((F.row_number().over(order) - 1) % 3 + 1).cast("double"))
    # With the sources ordered by size / weight, the full ones are a prefix: the level
    # that fills the rest is found from running sums.
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.col("total") - MAX_REPEATS * F.col("size_before")) / (F.col("weights") - F.col("weight_before"))
    return (
        weighted.withColumn("total", F.sum("source_size").over(rest))
        .withColumn("weights", F.sum("weight").over(rest))
        .withColumn("size_before", F.coalesce(F.sum("source_size").over(before), F.lit(0)))
        .withColumn("weight_before", F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", level)
        .withColumn("open", F.col("level") * F.col("weight") <= MAX_REPEATS * F.col("source_size"))
        .withColumn("final", F.min(F.when(F.col("open"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(rest)["level"])
        .withColumn("target", F.least(F.coalesce(F.col("final"), F.lit(float("inf"))) * F.col("weight"), MAX_REPEATS * F.col("source_size").cast("double")))
        .select("source", "source_size", "weight", "target")
    )


def time_of(share: Column, drift: Column) -> Column:
    """Time at which a source's cumulative demand, (1 - drift) * t + drift * t * t, reaches a share of it."""
    root = F.sqrt((1 - drift) * (1 - drift) + 4 * drift * share)
    return F.when(F.abs(drift) < 1e-9, share).otherwise(2 * share / (1 - drift + root))


def _place(copy: Column) -> Column:
    """When in training a copy of a document comes: its source has supplied all earlier passes and documents by then."""
    return time_of(F.least(F.col("share") + (copy - 1) * F.col("pass_share"), F.lit(1.0)), F.col("drift"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """Decide how many words the mix takes of each document, and when.

    docs has doc_id, text and source; a size is a text's number of words (null:
    0).  A source whose target is r times its size gives every document floor(r)
    times, and once more the documents that come first in a fixed random order
    until the target is met; the document on the border gives its first words.
    Sources of larger weight come more towards the end of training.

    Returns doc_id, size, source_size, target, taken (words, repeats counted),
    position (0 to 1, where in training its first copy comes) and source.
    Documents that are not taken have no position.  No words at all: targets 0.
    """
    position = F.when(F.col("taken") > 0, _place(F.lit(1))).alias("position")
    return _shares(docs).select("doc_id", "size", "source_size", "target", "taken", position, "source")


def _shares(docs: DataFrame) -> DataFrame:
    """Words taken of each document, and the share of its source's demand that is met before it and by each pass."""
    sized = saved(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit("order"), "doc_id").alias("rank"),
        ).withColumn("slice", F.pmod(F.shiftrightunsigned("rank", 40), F.lit(SLICES))),
        "sizes",
    )
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = saved(slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))), "slices")
    targets = saved(source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))), "targets")
    plan = slices.alias("s").join(F.broadcast(targets.alias("t")), F.expr("s.source <=> t.source")).select("s.*", "source_size", "weight", "target")

    inside = Window.partitionBy("source", "slice").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source and d.slice = p.slice"))
    placed = placed.select("d.doc_id", "d.source", "size", "source_size", "weight", "target", (F.col("before") + F.col("slice_start")).alias("start"))

    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    border = F.round(F.col("target")) - F.col("full") * F.col("source_size")
    extra = F.greatest(F.lit(0), F.least(F.col("size"), F.col("border") - F.col("start")))
    demand = F.when(F.col("full") > 0, F.col("target")).otherwise(F.greatest(F.col("border"), F.lit(1)))
    return (
        placed.withColumn("full", full)
        .withColumn("border", border)
        .withColumn("taken", (F.col("full") * F.col("size") + extra).cast("long"))
        .withColumn("share", F.col("start") / demand)
        .withColumn("pass_share", F.col("source_size") / demand)
        .withColumn("drift", (F.col("weight") - 2) / 2)
    )


def training_order(docs: DataFrame) -> DataFrame:
    """The mixed documents in training order, one row per copy, all texts whole.

    Keeps the columns of docs and adds copy (1 to MAX_REPEATS) and copy_position; if docs
    has such columns, the new ones are called copy_ and copy_position_.  Further copies of a
    document come after one more full pass over its source each, at the time
    at which the source's demand reaches them.  The document at which a source meets its target
    is given once more if at least half of it is wanted.
    """
    plan = saved(_shares(docs).select("doc_id", "size", "taken", "share", "pass_share", "drift"), "mixing_plan").where("taken > 0")
    number = F.explode(F.sequence(F.lit(1), F.round(F.col("taken") / F.col("size")).cast("int"))).alias("copy")
    copies = plan.where("2 * taken >= size").select(F.col("doc_id").alias("id"), "share", "pass_share", "drift", number)
    copies = copies.select("id", "copy", _place(F.col("copy")).alias("position"))
    rows = docs.select(packed(docs), F.col("doc_id").cast("long").alias("id")).join(copies, "id").orderBy("position", "id", "copy")
    return unpacked(rows, docs.columns, {}, {"copy": F.col("copy"), "copy_position": F.col("position")})


def mixing_report(spark, sf_dir: str) -> DataFrame:
    """Mix the documents table, in training order."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet")).orderBy("position", "doc_id")
