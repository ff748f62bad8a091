"""URL filters: rules for hosts and paths, and trust spread over the link graph.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.lineage import cut

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i:href|src)\s*=\s*["']?(?:https?:)?//([^/"'?#\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in small letters."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or null.

    A rule such as ``("example.com/en/", "block")`` fits its host and all subdomains if
    the path starts with the rule's.
    """
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def host_edges(pages: DataFrame) -> DataFrame:
    """``(source, target, weight)`` between hosts.

    Links in the markup count one each; relative links stay on their host.  A host and
    the domain above it are joined in both directions, since they share an owner.
    """
    links = (pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("t"))
             .select("source", F.translate("t", _UPPER, _LOWER).alias("target")))
    counted = links.where("source != '' and source != target").groupBy("source", "target").agg(F.count("*").alias("weight"))
    hosts = pages.select("host").distinct().union(counted.select("target")).distinct()
    above = hosts.select("host", F.regexp_extract("host", r"^[^.]+\.([^.]+\.[^.]+\..+)$", 1).alias("parent")).where("parent != ''")
    family = above.select(F.col("host").alias("source"), F.col("parent").alias("target"), F.lit(1).cast("long").alias("weight"))
    return (counted.union(family).union(family.select("target", "source", "weight"))
            .groupBy("source", "target").agg(F.sum("weight").alias("weight")))


def spread_trust(seeds: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """``(host, trust, distrust)`` by two personalised PageRanks from ``seeds``.

    Trust follows links from hosts with a positive ``trusted``; distrust runs against
    them from hosts with a positive ``blocked``, for whoever links to a bad host is
    suspect.  Both spread until a step adds no more than the share ``tolerance`` to what
    any host has, so the last hosts of a long chain are reached too.
    """
    total = seeds.agg(F.greatest(F.sum("trusted"), F.lit(1e-9)).alias("all_trusted"),
                      F.greatest(F.sum("blocked"), F.lit(1e-9)).alias("all_blocked")).first()
    start = seeds.select("host", ((1 - damping) * F.col("trusted") / total["all_trusted"]).alias("trust"),
                         ((1 - damping) * F.col("blocked") / total["all_blocked"]).alias("distrust"))

    def shares(source: str, target: str) -> DataFrame:
        out = edges.groupBy(F.col(source).alias("host")).agg(F.sum("weight").alias("out"))
        return edges.withColumnRenamed(source, "host").join(out, "host").select(
            "host", F.col(target).alias("to"), (F.col("weight") / F.col("out")).alias("share"))

    along, against = shares("source", "target"), shares("target", "source")
    flows = cut(along.select("host", "to", "share", F.lit(0.0).alias("back"))
                .union(against.select("host", "to", F.lit(0.0), "share"))
                .groupBy("host", "to").agg(F.sum("share").alias("share"), F.sum("back").alias("back")))
    ranks = cut(start.withColumn("new_trust", F.col("trust")).withColumn("new_distrust", F.col("distrust")))
    growth = 1.0
    while growth > tolerance:
        moved = ranks.join(flows, "host").select(
            F.col("to").alias("host"), F.lit(0.0), F.lit(0.0), damping * F.col("new_trust") * F.col("share"),
            damping * F.col("new_distrust") * F.col("back"))
        merged = (ranks.withColumn("new_trust", F.lit(0.0)).withColumn("new_distrust", F.lit(0.0)).union(moved)
                  .groupBy("host").agg(*[F.sum(c).alias(c) for c in ranks.columns[1:]]))
        ranks = cut(merged.withColumn("trust", F.col("trust") + F.col("new_trust"))
                    .withColumn("distrust", F.col("distrust") + F.col("new_distrust")))
        growth = ranks.agg(F.max(F.greatest(F.try_divide("new_trust", "trust"), F.try_divide("new_distrust", "distrust")))).first()[0] or 0.0
    return ranks.select("host", "trust", "distrust")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", ratio: float = 1.0) -> DataFrame:
    """``(id, host, path, rule, verdict)`` of every page.

    The longest fitting rule decides.  Without one, a page is blocked if its host's
    distrust exceeds ``ratio`` times its trust; seeds are hosts by the number of pages
    that rules allow or block.  Hosts that neither reaches are allowed.  A url that is
    null or has no ``://`` has an empty host and path and is allowed.  Repeated rows and
    null ids each get a row of their own.
    """
    split = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
                         F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    judged = split.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    seeds = judged.where("host != ''").groupBy("host").agg(
        F.count_if(F.col("fit.verdict") == "allow").cast("double").alias("trusted"),
        F.count_if(F.col("fit.verdict") == "block").cast("double").alias("blocked"))
    ranks = spread_trust(seeds, host_edges(split))
    suspect = ranks.where(F.col("distrust") > ratio * F.col("trust")).select("host", F.lit("block").alias("spread"))
    return judged.drop("html").join(suspect, "host", "left").select(
        id_col, "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "spread", F.lit("allow")).alias("verdict"))
