"""Judge URLs by rules and, where none fits, by trust that spreads over links between hosts.

Hosts are joined by the absolute links in their pages and by their domain
tree (a site and its parent domain vouch for each other). A host seeds trust
or distrust when the rules allow or block over half of its pages. Trust flows
along edges, distrust against them (who links to a blocked host is suspect),
both as personalised PageRank. A host that more distrust than trust reaches is
blocked; others, also those that nothing reaches, are allowed.

Defined cases: a null URL or one without ``://`` has an empty host and path and
is judged as the host ''; null pages have no links; an empty table gives an
empty result; repeated rows are judged alike and all counted.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewake.llm.tables import written

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """``host/path`` prefix for a host and all its subdomains; ``verdict`` is allow or block."""

    prefix: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.prefix.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: str = "url") -> tuple[Column, Column]:
    host = lower_ascii(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")))
    return host, F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add host, path and the longest fitting rule with its verdict (null where none fits)."""
    host, path = url_parts()
    pages = pages.withColumns({"host": host, "path": path})
    longest = sorted(rules, key=lambda r: len(r.prefix), reverse=True)
    found = reduce(lambda done, r: done.when(r.fits(F.col("host"), F.col("path")),
                                             F.struct(F.lit(r.prefix).alias("rule"), F.lit(r.verdict).alias("verdict"))),
                   longest[1:], F.when(longest[0].fits(F.col("host"), F.col("path")),
                                       F.struct(F.lit(longest[0].prefix).alias("rule"),
                                                F.lit(longest[0].verdict).alias("verdict"))))
    return pages.withColumn("_found", found).withColumns(
        {"rule": F.col("_found.rule"), "rule_verdict": F.col("_found.verdict")}).drop("_found")


def host_edges(pages: DataFrame) -> DataFrame:
    """Weighted edges src -> dst between different hosts: links, and the domain tree both ways."""
    links = (pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), 1))).alias("to"))
             .groupBy(F.col("host").alias("src"), lower_ascii(F.col("to")).alias("dst")).agg(F.count("*").alias("n")))
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    tree = (pages.select("host").distinct().withColumn("parent", parent).filter("parent <> ''")
            .select(F.explode(F.array(F.struct(F.col("host").alias("src"), F.col("parent").alias("dst")),
                                      F.struct(F.col("parent").alias("src"), F.col("host").alias("dst")))).alias("e"))
            .select("e.src", "e.dst", F.lit(1).cast("long").alias("n")))
    return (links.union(tree).filter("src <> '' and dst <> '' and src <> dst")
            .groupBy("src", "dst").agg(F.sum("n").alias("n")))


def spread(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 20,
           tolerance: float = 1e-4, stride: int = 5) -> DataFrame:
    """Personalised PageRank of trust and distrust: rows (mark, host, score).

    ``seeds`` has (mark, host), mark being 'trust' or 'distrust'; each mark's
    seeds share a mass of 1. ``stride`` rounds form one job, which shuffles the
    edges once and keeps scores where they are; its result is written. Rounds
    end early once a job moves scores by less than ``tolerance``.
    """
    both = edges.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("mark"), F.col("src").alias("host"), F.col("dst").alias("to"), "n"),
        F.struct(F.lit("distrust").alias("mark"), F.col("dst").alias("host"), F.col("src").alias("to"), "n"))).alias("e")
    ).select("e.*")
    out = both.groupBy("mark", "host").agg(F.sum("n").alias("out"))
    flows = written(both.join(out, ["mark", "host"]).select("mark", "host", "to", (F.col("n") / F.col("out")).alias("part")),
                    "flows")
    masses = seeds.join(seeds.groupBy("mark").agg(F.count("*").alias("n")), "mark").select(
        "mark", "host", (1 / F.col("n")).alias("score"))
    scores = start = written(masses, "seeds")
    kept = start.withColumn("score", F.col("score") * (1 - damping))
    for done in range(0, rounds, stride):
        new = scores
        for _ in range(min(stride, rounds - done)):
            moved = flows.join(new, ["mark", "host"]).select(
                "mark", F.col("to").alias("host"), (F.col("part") * F.col("score") * damping).alias("score"))
            new = moved.union(kept).groupBy("mark", "host").agg(F.sum("score").alias("score"))
        new = written(new, "scores")
        change = (new.union(scores.withColumn("score", -F.col("score"))).groupBy("mark", "host")
                  .agg(F.sum("score").alias("d")).agg(F.sum(F.abs("d"))).first()[0])
        scores = new
        if not change or change < tolerance:
            break
    return scores


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """page_id, host, path, rule, verdict, and the trust and distrust of the host, for each page."""
    ruled = apply_rules(pages, rules)
    share = lambda verdict: F.count(F.when(F.col("rule_verdict") == verdict, 1)) > F.count("*") / 2
    seeds = (ruled.groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
             .select("host", F.when(F.col("trust"), "trust").when(F.col("distrust"), "distrust").alias("mark"))
             .filter("mark is not null").select("mark", "host"))
    sum_of = lambda mark: F.sum(F.when(F.col("mark") == mark, F.col("score")).otherwise(0.0)).alias(mark)
    hosts = (spread(host_edges(ruled), seeds).groupBy(F.col("host").alias("_host"))
             .agg(sum_of("trust"), sum_of("distrust")))
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    by_host = F.when(distrust > trust, "block").otherwise("allow")
    return ruled.join(hosts, F.col("host") == F.col("_host"), "left").select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", by_host).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"))
