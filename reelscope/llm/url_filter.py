"""URL filtering: explicit rules first, link-graph trust for every other host.

A rule names a host and a path prefix, such as ``example.net/en/``; it fits
that host and all its subdomains, and the longest fitting rule decides.

Hosts that no rule decides are judged by propagation over the host graph.
Edges are the links between hosts found in the pages, plus an edge each way
between a host and its parent domain.  Trust starts at hosts whose pages rules
allow and follows links forward; distrust starts at hosts whose pages rules
block and follows links backward, since linking to bad hosts is what marks a
bad host.  Both are personalised PageRank: each step, a host passes on
``damping`` of what has just reached it, in equal parts over its links (for
distrust, over the links that lead to it).

Such sums grow with a host's popularity.  So the same walk also starts at every
host alike, and a host's trust is the part of all that reached it that came
from allowed pages; its distrust is the part from blocked ones.  Its own start
counts only if rules judge some of its pages.  A host is blocked when distrust
exceeds both its trust and a threshold.

Defined results for odd input: a null url, or one without ``://``, has an
empty host and path, fits no rule and is allowed; null html has no links;
repeated rows each get their verdict; without pages the result is empty.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.columns import stored
from reelscope.session import fresh_dir

ALLOW, BLOCK = "allow", "block"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Score columns with the way each follows links.
WALKS = {"trust": "forward", "distrust": "backward", "visits": "forward", "back_visits": "backward"}
LINKS = r"""(?i)href\s*=\s*["']?https?://([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is a host followed by a path that starts with ``/``."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.pattern.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


def _lower_host(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of ``url``."""
    url = F.coalesce("url", F.lit(""))
    return pages.withColumns({"host": _lower_host(F.regexp_extract(url, URL_PARTS, 1)),
                              "path": F.regexp_extract(url, URL_PARTS, 2)})


def with_rule(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """Add the longest fitting ``rule`` and its ``rule_verdict`` (both null without one)."""
    host, path = F.col("host"), F.col("path")
    by_length = sorted(rules, key=lambda r: len(r.pattern), reverse=True)
    none = F.lit(None).cast("string")
    found = F.coalesce(none, *[F.when(r.fits(host, path), F.lit(r.pattern)) for r in by_length])
    verdict = F.coalesce(none, *[F.when(F.col("rule") == r.pattern, F.lit(r.verdict)) for r in by_length])
    return pages.withColumn("rule", found).withColumn("rule_verdict", verdict)


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct edges ``(src, dst)`` between hosts: page links, and each host with its parent domain."""
    links = pages.select(F.col("host").alias("src"), F.explode(F.array_distinct(
        F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINKS), F.lit(1)))).alias("dst"))
    links = links.select("src", _lower_host(F.col("dst")).alias("dst")).distinct()
    hosts = links.select(F.col("dst").alias("host")).union(pages.select("host")).distinct()
    labels = F.split("host", r"\.")
    chain = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    up = hosts.select(chain.alias("c")).select(F.explode(F.arrays_zip(
        F.slice("c", 1, F.size("c") - 1).alias("src"), F.slice("c", 2, F.size("c")).alias("dst"))).alias("e")).select("e.*")
    down = up.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return links.union(up).union(down).where("src <> dst and src <> '' and dst <> ''").distinct()


def host_moves(hosts: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Where scores go in a step: ``(at, to, stays, forward_share, backward_share)``.

    A host's score is divided among its links, or, going backward, among the
    links that lead to it.  A row that ``stays`` carries what a host has
    gathered so far into the next step.
    """
    share = (damping / F.count(F.lit(1))).alias("share")
    no, nothing = F.lit(False).alias("stays"), F.lit(0.0)
    forward = edges.join(edges.groupBy("src").agg(share), "src").select(
        F.col("src").alias("at"), F.col("dst").alias("to"), no, "share", nothing)
    backward = edges.join(edges.groupBy("dst").agg(share), "dst").select(
        F.col("dst").alias("at"), F.col("src").alias("to"), no, nothing, "share")
    stay = hosts.select("host", "host", F.lit(True), nothing, nothing)
    return forward.union(backward).union(stay).toDF("at", "to", "stays", "forward_share", "backward_share")


def propagate(moves: DataFrame, seeds: DataFrame, damping: float, tolerance: float = 1e-3) -> DataFrame:
    """Personalised PageRank of every score column of ``WALKS`` in ``seeds``, which has one row per host.

    What is still on its way shrinks by ``damping`` each step, so the number of
    steps that leaves less than ``tolerance`` of it is known beforehand.
    """
    now = seeds.select("host", *WALKS, *[F.col(k).alias(f"{k}_moving") for k in WALKS])
    for _ in range(math.ceil(math.log(tolerance) / math.log(damping))):
        arriving = {k: F.col(f"{k}_moving") * F.col(f"{way}_share") for k, way in WALKS.items()}
        now = now.join(moves, F.col("host") == F.col("at")).groupBy(F.col("to").alias("host")).agg(
            *[F.sum(F.when(F.col("stays"), F.col(k)).otherwise(arriving[k])).alias(k) for k in WALKS],
            *[F.sum(F.when(F.col("stays"), 0.0).otherwise(arriving[k])).alias(f"{k}_moving") for k in WALKS])
    return now.select("host", *WALKS)


def judge_hosts(pages: DataFrame, damping: float = 0.5, threshold: float = 0.4) -> DataFrame:
    """``(host, trust, distrust, host_verdict)`` from pages that carry ``host`` and ``rule_verdict``.

    A host seeds trust (distrust) with the share of its pages that rules allow
    (block).  The graph is stored as tables, so Spark knows its size and
    broadcasts it only while it is small.
    """
    folder = fresh_dir(pages.sparkSession, "host-trust")
    edges = stored(host_edges(pages), f"{folder}/edges")
    share = lambda verdict: F.coalesce(F.avg((F.coalesce("rule_verdict", F.lit("")) == verdict).cast("double")), F.lit(0.0))
    linked = edges.select("src").union(edges.select("dst")).distinct().toDF("host")
    own = pages.groupBy("host").agg(share(ALLOW).alias("trust"), share(BLOCK).alias("distrust"))
    seeds = stored(linked.join(own, "host", "full").na.fill(0.0).withColumns(
        {"visits": F.lit(1.0), "back_visits": F.lit(1.0)}), f"{folder}/seeds")
    scores = stored(propagate(stored(host_moves(seeds, edges, damping), f"{folder}/moves"), seeds, damping), f"{folder}/scores")
    unjudged = seeds.select("host", F.when(F.col("trust") + F.col("distrust") == 0, 1.0).otherwise(0.0).alias("unjudged"))
    # Sums differ in their last digits with the order of rows; rounding keeps verdicts alike in every run.
    part = lambda kind, visits: F.coalesce(F.round(F.try_divide(
        F.col(kind), F.round(F.col(visits) - F.col("unjudged"), 12)), 9), F.lit(0.0)).alias(kind)
    judged = scores.join(unjudged, "host").select("host", part("trust", "visits"), part("distrust", "back_visits"))
    bad = (F.col("distrust") > F.col("trust")) & (F.col("distrust") > threshold) & (F.col("host") != "")
    return judged.withColumn("host_verdict", F.when(bad, BLOCK).otherwise(ALLOW))


def filter_urls(pages: DataFrame, rules: list[UrlRule], damping: float = 0.5, threshold: float = 0.4) -> DataFrame:
    """``(page_id, host, path, rule, verdict, trust, distrust)`` for every page."""
    ruled = with_rule(with_url_parts(pages.select("page_id", "url", "html")), rules)
    hosts = judge_hosts(ruled, damping, threshold)
    return ruled.drop("html", "url").join(hosts, "host").select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", "host_verdict").alias("verdict"), "trust", "distrust")
