"""Allow or block pages by URL rules and by how their hosts are linked.

Hosts of pages that a rule allows are trusted seeds; hosts of pages that a rule
blocks are distrusted ones.  Personalised PageRank carries trust forwards along
links and distrust backwards, against them: whoever links to a bad host is
suspect.  A page that no rule fits follows its host's balance of the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinstore.llm.tables import saved

ALLOW = ("org/", "com/fr/")
BLOCK = ("example.org/es/", "example.org/en/1", "com/de/")
ROUNDS = 12
DAMPING = 0.85
MAX_DISTRUST = 0.6
"""A host is blocked if distrust is more than this share of its trust and distrust."""

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first "://", up to "/", "?", "#" or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to "?", "#" or the end; empty without "://"."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: tuple[str, ...]) -> Column:
    """The longest rule that fits, else null.  A rule is a host, with its subdomains, and the start of a path."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        own = (host == name) | host.endswith("." + name)
        fits.append(F.when(own & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def links(pages: DataFrame) -> DataFrame:
    """Weighted links (source, target, weight) between hosts of (host, html).

    An absolute link leads to its host.  Hosts whose pages show the same relative
    link are joined through that link as a node of its own, both ways.
    """
    hrefs = F.explode(F.regexp_extract_all(F.col("html").cast("string"), F.lit(r"""(?i)\bhref\s*=\s*["']([^"'#]+)"""), F.lit(1)))
    found = pages.where("host <> ''").select("host", hrefs.alias("href")).groupBy("host", "href").agg(F.count("*").alias("n"))
    target = F.when(F.col("href").contains("://"), host_of(F.col("href"))).otherwise(F.concat(F.lit("link "), F.col("href")))
    out = found.select(F.col("host").alias("source"), target.alias("target"), "n").where("source <> target and target <> ''")
    back = out.where("target like 'link %'").select(F.col("target").alias("source"), F.col("source").alias("target"), "n")
    return out.unionByName(back).groupBy("source", "target").agg(F.sum("n").cast("double").alias("weight"))


def spread(edges: DataFrame, seeds: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Personalised PageRank of trust along edges and of distrust against them.

    edges: (source, target, weight); seeds: (node, trust, distrust), each summing
    to 1.  Returns (node, trust, distrust) for the nodes reached.
    """
    ahead = edges.join(edges.groupBy("source").agg(F.sum("weight").alias("all")), "source")
    ahead = ahead.select("source", "target", (F.col("weight") / F.col("all")).alias("trust_share"), F.lit(0.0).alias("distrust_share"))
    back = edges.join(edges.groupBy("target").agg(F.sum("weight").alias("all")), "target")
    back = back.select(F.col("target").alias("source"), F.col("source").alias("target"), F.lit(0.0).alias("trust_share"), (F.col("weight") / F.col("all")).alias("distrust_share"))
    flows = saved(ahead.unionByName(back).groupBy("source", "target").agg(F.sum("trust_share").alias("trust_share"), F.sum("distrust_share").alias("distrust_share")), "flows")
    start = seeds.select("node", *((F.col(c) * (1 - DAMPING)).alias(c) for c in ("trust", "distrust")))
    ranks = seeds
    for _ in range(rounds):
        moved = flows.join(ranks, flows["source"] == ranks["node"]).select(
            F.col("target").alias("node"), *((F.col(c) * F.col(f"{c}_share") * DAMPING).alias(c) for c in ("trust", "distrust"))
        )
        ranks = saved(moved.unionByName(start).groupBy("node").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")), "ranks")
    return ranks


def judge_pages(pages: DataFrame, allow: tuple[str, ...] = ALLOW, block: tuple[str, ...] = BLOCK) -> DataFrame:
    """Judge every page by its URL.

    pages has page_id, url and html.  Returns page_id, host, path, rule (the
    longest rule that fits, else null), verdict (allow or block), trust and
    distrust of the host.  Pages without a host, and hosts that neither trust nor
    distrust reaches, are allowed unless a rule says otherwise.
    """
    url = F.col("url").cast("string")
    hosts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), "html")
    rule = rule_of(F.col("host"), F.col("path"), allow + block)
    ruled = hosts.withColumn("rule", rule)
    good, bad = (F.count(F.when(F.col("rule").isin(*rules), 1)) for rules in (allow, block))
    marks = saved(ruled.where("host <> '' and rule is not null").groupBy(F.col("host").alias("node")).agg(good.alias("good"), bad.alias("bad")), "seed_hosts")
    n_good, n_bad = marks.agg(F.sum("good"), F.sum("bad")).first()
    seeds = marks.select("node", (F.col("good") / F.lit(float(n_good or 1))).alias("trust"), (F.col("bad") / F.lit(float(n_bad or 1))).alias("distrust"))
    ranks = spread(saved(links(hosts.select("host", "html")), "host_links"), seeds).withColumnRenamed("node", "host")
    of_hosts = saved(ranks.join(hosts.select("host").distinct(), "host", "left_semi"), "host_ranks")
    suspect = F.coalesce(F.col("distrust") > MAX_DISTRUST * (F.col("trust") + F.col("distrust")), F.lit(False))
    by_rule = F.when(F.col("rule").isin(*block), F.lit("block")).when(F.col("rule").isNotNull(), F.lit("allow"))
    return ruled.drop("html").join(of_hosts, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, F.when(suspect, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"), "trust", "distrust"
    )


def page_verdicts(spark, sf_dir: str) -> DataFrame:
    """Judge the pages table."""
    return judge_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))
