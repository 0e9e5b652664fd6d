"""URL filtering by rules, and by what the link graph says about hosts without one.

Trust starts at hosts whose pages the rules allow and follows links. Distrust starts
at hosts whose pages they block and follows links backwards: who links to blocked
hosts is doubtful. Both are personalised PageRanks over links between hosts. A host
is blocked once its distrust exceeds its trust by a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
MOST_BROADCAST = 100_000  # hosts


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
         Rule("allow", "org", "/fr/"))


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to the path, in lower case; empty without it or for NULL."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What stands after the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _by_rule(rules: Sequence[Rule], host: Column, path: Column, value: str) -> Column:
    """``value`` of the longest rule that fits, else NULL."""
    return F.coalesce(*[F.when(r.fits(host, path), getattr(r, value)) for r in sorted(rules, key=lambda r: -len(r.name))],
                      F.lit(None).cast("string"))


def links(pages: DataFrame) -> DataFrame:
    """Links between hosts (``src``, ``dst``, ``n``) from pages with ``host`` and ``html``."""
    found = F.array_distinct(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1)))
    return (pages.select(F.col("host").alias("src"), F.explode(found).alias("dst"))
            .select("src", F.translate("dst", UPPER, LOWER).alias("dst")).where("src != dst and src != ''")
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))


def spread(seeds: DataFrame, edges: DataFrame, follow: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Trust and distrust of hosts (``host``, ``trust``, ``distrust``).

    ``seeds`` has the shares of each host's pages that are allowed and blocked.
    Rounds end when no score moves by more than ``tolerance``; as every round passes
    on no more than ``follow`` of the last one's changes, they do end.
    """
    start = seeds.select("host", ((1 - follow) * F.col("allowed")).alias("trust"),
                         ((1 - follow) * F.col("blocked")).alias("distrust"))
    out = edges.groupBy("src").agg(F.sum("n").alias("_out"))
    into = edges.groupBy("dst").agg(F.sum("n").alias("_in"))
    shared = edges.join(out, "src").join(into, "dst")
    moves = cut_lineage(
        shared.select(F.col("src").alias("host"), F.col("dst").alias("to"), (F.col("n") / F.col("_out")).alias("t"),
                      F.lit(0.0).alias("d"))
        .unionByName(shared.select(F.col("dst").alias("host"), F.col("src").alias("to"), F.lit(0.0).alias("t"),
                                   (F.col("n") / F.col("_in")).alias("d"))))
    start = cut_lineage(start)
    if moves.isEmpty():
        return start
    scores = start
    while True:
        passed = (scores.join(moves, "host").groupBy(F.col("to").alias("host"))
                  .agg((follow * F.sum(F.col("trust") * F.col("t"))).alias("trust"),
                       (follow * F.sum(F.col("distrust") * F.col("d"))).alias("distrust")))
        new = start.unionByName(passed).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        old = scores.select("host", F.col("trust").alias("_t"), F.col("distrust").alias("_d"))
        both = cut_lineage(new.join(old, "host", "left"))
        change = both.agg(F.max(F.greatest(F.abs(F.col("trust") - F.coalesce("_t", F.lit(0.0))),
                                           F.abs(F.col("distrust") - F.coalesce("_d", F.lit(0.0)))))).first()[0]
        scores = both.select("host", "trust", "distrust")
        if (change or 0.0) <= tolerance:
            return scores


def judged(pages: DataFrame, rules: Sequence[Rule] = RULES, follow: float = 0.85, threshold: float = 0.5) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) as ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    Pages that no rule fits are blocked if their host's distrust exceeds its trust by
    what ``threshold`` of its own pages being blocked would give. Pages without a
    host are allowed.
    """
    read = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    verdict = _by_rule(rules, F.col("host"), F.col("path"), "verdict")
    seeds = read.where("host != ''").groupBy("host").agg(
        F.avg(F.when(verdict == "allow", 1.0).otherwise(0.0)).alias("allowed"),
        F.avg(F.when(verdict == "block", 1.0).otherwise(0.0)).alias("blocked"))
    scores = spread(seeds, cut_lineage(links(read)), follow)
    doubtful = cut_lineage(scores.where(F.col("distrust") - F.col("trust") >= (1 - follow) * threshold)
                           .select("host", F.lit("block").alias("_doubt")))
    side = F.broadcast(doubtful) if doubtful.count() <= MOST_BROADCAST else doubtful
    return read.drop("html").join(side, "host", "left").select(
        "page_id", "host", "path", _by_rule(rules, F.col("host"), F.col("path"), "name").alias("rule"),
        F.coalesce(verdict, "_doubt", F.lit("allow")).alias("verdict"))
