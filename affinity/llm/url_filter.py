"""Decide for every page of a crawl whether its address is wanted.

Rules decide where they apply. Elsewhere the links between hosts do: trust spreads from hosts
with allowed pages along links, as a good site links to good ones, and distrust from hosts with
blocked pages against them, as a site that links to bad ones is suspect. Both are personalised
PageRanks over the graph of hosts.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased;
    empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _domains(host: Column) -> Column:
    """The host and the domains above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``share``, the part of the source's links that go to the target.

    Links are the absolute addresses in the attributes ``href`` of ``html``; relative ones stay on
    their host and are left out. A host and the domain right above it count as linked both ways,
    once per page, as they usually have one owner; top-level domains don't.
    """
    found = F.regexp_extract_all("html", F.lit(r"(?i)\bhref\s*=\s*[\"']?((?:https?:)?//[^\"'\s>]+)"), F.lit(1))
    target = host_of(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link")))
    own = host_of(F.col("url")).alias("source")
    links = pages.select(own, F.explode(found).alias("link")).select("source", target.alias("target"))
    above = F.get(_domains(F.col("source")), F.lit(1))
    up = pages.select(own).where(F.size(F.split("source", r"\.")) > 2).select("source", above.alias("target"))
    counts = links.unionByName(up).where("source != '' and target != '' and source != target").groupBy(
        "source", "target").agg(F.count("*").alias("n"))
    both = counts.unionByName(counts.join(up.distinct(), ["source", "target"], "left_semi").select(
        F.col("target").alias("source"), F.col("source").alias("target"), "n"))
    both = stored(both.groupBy("source", "target").agg(F.sum("n").alias("n")), "host-links")
    return both.join(both.groupBy("source").agg(F.sum("n").alias("all")), "source").select(
        "source", "target", (F.col("n") / F.col("all")).alias("share"))


def spread(seeds: DataFrame, links: DataFrame, rounds: int | None = None, damping: float = 0.85,
           tolerance: float = 1e-3) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` of two personalised PageRanks.

    Without ``rounds`` they spread until no score of any host changes by more than the part
    ``tolerance`` of itself. A host that is reached for the first time changes by all of its score,
    so every host that links lead to is reached, however far it is from the seeds.

    ``seeds`` has a host's first ``trust`` and ``distrust``. In each round a host passes on the part
    ``damping`` of its scores, trust along ``links`` and distrust against them; the rest comes from
    the seeds. What a host without links would pass on is lost, which favours no host.
    """
    along = links.select("source", "target", F.col("share").alias("trust_share"), F.lit(0.0).alias("distrust_share"))
    against = links.withColumn("all", F.lit(1.0)).groupBy("target").agg(F.sum("share").alias("all")).join(
        links, "target").select(F.col("target").alias("source"), F.col("source").alias("target"),
                                F.lit(0.0).alias("trust_share"), (F.col("share") / F.col("all")).alias("distrust_share"))
    edges = stored(along.unionByName(against), "score-links")
    base = seeds.select("host", *[(F.col(c) * (1 - damping)).alias(c) for c in ("trust", "distrust")])
    scores, kinds = seeds, ("trust", "distrust")
    for _ in count() if rounds is None else range(rounds):
        moved = edges.join(scores, edges["source"] == scores["host"]).select(
            F.col("target").alias("host"), *[(damping * F.col(c) * F.col(f"{c}_share")).alias(c)
                                             for c in ("trust", "distrust")])
        last = scores.select("host", *[F.col(c).alias(f"last_{c}") for c in kinds])
        found = stored(moved.unionByName(base).unionByName(last, allowMissingColumns=True).groupBy("host").agg(
            *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in (*kinds, "last_trust", "last_distrust")]), "host-scores")
        scores = found.select("host", *kinds)
        moves = [F.abs(F.col(c) - F.col(f"last_{c}")) > tolerance * F.col(c) + 1e-300 for c in kinds]
        if rounds is None and found.where(moves[0] | moves[1]).isEmpty():
            break
    return scores


def judged_pages(pages: DataFrame, rules: DataFrame, most_distrust: float = 2.0, rounds: int | None = None) -> DataFrame:
    """The verdict on every page.

    Reads ``page_id``, ``url`` and ``html`` of ``pages``; ``rules`` has ``host``, ``path`` and ``verdict``
    (``allow`` or ``block``). A rule fits its host and all subdomains if the page's path starts with
    the rule's. The longest fitting rule wins, of equally long ones the first by code point.
    Returns one row per page: ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    Without a rule a page is blocked if its host's distrust is more than ``most_distrust`` times its
    trust. A host's seeds are the parts of its pages that rules allow and block. Pages without
    a host, and hosts that neither trust nor distrust reaches, are allowed. Null addresses have
    neither host nor path; null ``html`` has no links.
    """
    seen = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    named = rules.select(F.col("host").alias("domain"), F.struct(
        F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"),
        F.col("path").alias("start"), "verdict").alias("rule"))
    hosts = seen.select("host").where("host != ''").distinct()
    fitting = stored(hosts.select("host", F.explode(_domains(F.col("host"))).alias("domain")).join(named, "domain").groupBy(
        "host").agg(F.collect_set("rule").alias("rules")), "host-rules")
    longest = lambda a, b: (F.when(a["length"] != b["length"], b["length"] - a["length"])
                            .when(a["rule"] < b["rule"], -1).when(a["rule"] > b["rule"], 1).otherwise(0)).cast("int")
    fits = F.filter(F.array_sort("rules", longest), lambda r: F.startswith(F.col("path"), r["start"]))
    ruled = seen.join(fitting, "host", "left").select("page_id", "host", "path", F.get(fits, F.lit(0)).alias("r"))
    part = lambda verdict: F.avg(F.when(F.col("r.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = stored(ruled.where("host != ''").groupBy("host").agg(
        part("allow").alias("trust"), part("block").alias("distrust")), "host-seeds")
    scores = spread(seeds, host_links(pages), rounds)
    bad = stored(scores.where(F.col("distrust") > most_distrust * F.col("trust")).select(
        "host", F.lit("block").alias("found")), "distrusted-hosts")
    return ruled.join(bad, "host", "left").select(
        "page_id", "host", "path", F.col("r.rule").alias("rule"), F.coalesce("r.verdict", "found", F.lit("allow")).alias("verdict"))
