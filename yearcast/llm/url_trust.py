"""Allow or block web pages by hand-kept rules and by trust spread over host links.

Rules decide first.  For the other pages, trust spreads from hosts with
allowed pages along their links (personalised PageRank), and distrust from
hosts with blocked pages against the links: who links to a bad host is
suspect.  A host with over three times as much distrust as trust is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearcast.llm.contamination import LOWER, UPPER
from yearcast.llm.store import saved

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'>\s]+)"""
DAMPING = 0.85
ROUNDS = 12
ROUNDS_PER_PLAN = 4
MAX_DISTRUST_SHARE = 0.75


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``host``, its subdomains and paths beginning with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """The host after the first ``://``, A-Z in lower case; empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty for a url without host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def _first_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as ``(rule, verdict)``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        here = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(here & F.col("path").startswith(rule.path), value).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, weight``: pages of one host that link to another.

    A host also counts as linked with its parent domain, both ways and once,
    as who runs a domain answers for its subdomains.
    """
    linked = F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), 1), F.lower))
    pages = pages.select(host_of(F.col("url")).alias("source"), linked.alias("targets"))
    outside = pages.where(F.size("targets") > 0).select("source", F.explode("targets").alias("target"))
    counted = outside.groupBy("source", "target").agg(F.count("*").cast("double").alias("weight"))
    hosts = pages.select("source").distinct()
    labels = F.split("source", r"\.")
    above = F.sequence(F.lit(1), F.size(labels) - 1)
    chain = F.when(F.size(labels) > 1, F.transform(above, lambda i: F.struct(
        F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("source"),
        F.array_join(F.slice(labels, i + 1, F.size(labels)), ".").alias("target"))))
    up = hosts.select(F.explode(chain).alias("x")).select("x.source", "x.target").distinct().withColumn("weight", F.lit(1.0))
    down = up.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    links = counted.unionByName(up).unionByName(down).where("source != '' and target != '' and source != target")
    return links.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, rounds: int = ROUNDS) -> DataFrame:
    """``walk, host, score``: personalised PageRank of each ``walk`` from its own seeds.

    ``links`` has ``walk, source, target, weight``, ``seeds`` has ``walk, host,
    score``.  What reaches a host without outgoing links is not passed on.
    """
    out = links.groupBy("walk", "source").agg(F.sum("weight").alias("total"))
    shares = links.join(out, ["walk", "source"]).select("walk", F.col("source").alias("host"), "target", (F.col("weight") / F.col("total")).alias("share"))
    shares = saved(shares, "host-shares")
    total = seeds.groupBy("walk").agg(F.sum("score").alias("total"))
    start = saved(seeds.join(total, "walk").select("walk", "host", (F.col("score") / F.col("total")).alias("score")), "host-seeds")
    scores = start
    base = start.withColumn("score", (1 - damping) * F.col("score"))
    for step in range(rounds):
        moved = scores.join(shares, ["walk", "host"]).select("walk", F.col("target").alias("host"), (damping * F.col("score") * F.col("share")).alias("score"))
        scores = moved.unionByName(base).groupBy("walk", "host").agg(F.sum("score").alias("score"))
        if step % ROUNDS_PER_PLAN == ROUNDS_PER_PLAN - 1:
            scores = saved(scores, "host-scores")
    return scores


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every page.

    ``rule`` names the longest rule that fits and decides, else it is null and
    the host's scores decide; a host that neither walk reaches is allowed.
    Null urls and urls without ``://`` have an empty host and path.  Repeated
    pages are judged each; columns other than ``page_id, url, html`` are
    ignored.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("first", _first_rule(rules)).select("page_id", "host", "path", "first.rule", "first.verdict")
    shares = judged.where("host != ''").groupBy("host").agg(
        F.avg((F.col("verdict") == "allow").cast("double")).alias("trust"),
        F.avg((F.col("verdict") == "block").cast("double")).alias("distrust"),
        F.count("verdict").alias("ruled"), F.count("*").alias("pages"),
    )
    ruled = F.col("ruled") / F.col("pages")
    walks = F.array(*[F.struct(F.lit(w).alias("walk"), (F.col(w) * ruled).alias("score")) for w in ("trust", "distrust")])
    seeds = shares.where("ruled > 0").select("host", F.explode(walks).alias("x")).select("x.walk", "host", "x.score").where("score > 0")
    links = saved(host_links(pages), "host-links")
    forward = links.withColumn("walk", F.lit("trust"))
    backward = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight", F.lit("distrust").alias("walk"))
    scores = spread(forward.unionByName(backward), seeds)
    of = lambda walk: F.coalesce(F.sum(F.when(F.col("walk") == walk, F.col("score"))), F.lit(0.0)).alias(walk)
    hosts = scores.groupBy("host").agg(of("trust"), of("distrust"))
    suspect = F.col("distrust") > MAX_DISTRUST_SHARE * (F.col("trust") + F.col("distrust"))
    by_host = F.when(suspect, F.lit("block")).otherwise(F.lit("allow"))
    return judged.join(hosts, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", by_host).alias("verdict"), "trust", "distrust"
    )
