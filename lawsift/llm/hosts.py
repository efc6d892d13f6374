"""Judge urls by rules, and the hosts that no rule covers by the links between hosts.

Trust starts at hosts whose pages a rule allows and flows along links. Distrust starts at
hosts whose pages a rule blocks and flows against links, to those who link there. Both are
personalised PageRank over weighted host edges. A host is blocked when it is distrusted
clearly more than it is trusted.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

DAMPING = 0.85
# Change of a host's share of distrust that still counts as movement.
TOLERANCE = 1e-3
# Share of distrust in a host's score above which its pages are blocked.
BLOCK_ABOVE = 0.5


class Rule(NamedTuple):
    """``allow`` or ``block`` for a host with its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @classmethod
    def parse(cls, pattern: str, verdict: str) -> Rule:
        """A rule such as ``example.com/en/``: the host ends at the first slash."""
        host, slash, path = pattern.partition("/")
        return cls(host, slash + path, verdict)


def _lower_ascii(value: Column) -> Column:
    return F.translate(value, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(_lower_ascii(host), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule (``pattern``, ``verdict``) that fits a host and path, or null.

    Rules are looked up by the host's suffixes, so the cost does not follow their number.
    """
    by_host: dict[str, list[Rule]] = {}
    for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), r)):
        by_host.setdefault(rule.host, []).append(rule)
    if not by_host:
        return F.lit(None).cast("struct<length:int,pattern:string,path:string,verdict:string>")
    table = F.create_map(
        *(
            entry
            for name, own in by_host.items()
            for entry in (
                F.lit(name),
                F.array(
                    *(
                        F.struct(
                            F.lit(len(r.host + r.path)).alias("length"),
                            F.lit(r.host + r.path).alias("pattern"),
                            F.lit(r.path).alias("path"),
                            F.lit(r.verdict).alias("verdict"),
                        )
                        for r in own
                    )
                ),
            )
        )
    )
    labels = F.split(host, r"\.")
    suffixes = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    fitting = F.filter(
        F.flatten(F.filter(F.transform(suffixes, lambda s: F.try_element_at(table, s)), lambda own: own.isNotNull())),
        lambda rule: F.startswith(path, rule["path"]),
    )
    return F.array_max(fitting)


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts in ``pages`` (host, html): ``source, target, weight``.

    Links without a host stay on the site and are no edges. A host and its parent domain
    (if that has pages too) vouch for each other with one link each way.
    """
    links = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), 1)
    absolute = F.transform(links, lambda link: F.when(link.startswith("//"), F.concat(F.lit("http:"), link)).otherwise(link))
    out = pages.select(F.col("host").alias("source"), F.explode(absolute).alias("link")).select(
        "source", host_of(F.col("link")).alias("target")
    )
    hosts = pages.select("host").where("host != ''").distinct()
    parent = F.regexp_extract("host", r"^[^.]*\.(.+)$", 1)
    family = hosts.select(F.col("host").alias("source"), parent.alias("target")).join(
        hosts.select(F.col("host").alias("target")), "target", "left_semi"
    )
    both = family.select("source", "target").unionByName(family.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return (
        out.where("source != '' and target != '' and source != target")
        .unionByName(both)
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def propagate(seeds: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """Personalised PageRank of ``trust`` along and ``distrust`` against the links.

    ``seeds`` has ``host, trust, distrust`` (start values, zero for most). Hosts without
    links keep what they start with. Every round is two joins and one aggregation on host
    names, written to ``work_dir``, a new folder on shared storage; it ends when neither
    score reaches a new host and no host's share of distrust changes by a thousandth.
    """
    spark = seeds.sparkSession
    totals = seeds.agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")).first()
    start = seeds.select("host", *((F.col(c) / (totals[c] or 1.0)).alias(c) for c in ("trust", "distrust")))
    start.write.parquet(f"{work_dir}/scores-0")
    flows = [
        edges.select(F.col("source").alias("host"), F.col("target").alias("to"), "weight", F.lit("trust").alias("kind")),
        edges.select(F.col("target").alias("host"), F.col("source").alias("to"), "weight", F.lit("distrust").alias("kind")),
    ]
    steps = flows[0].unionByName(flows[1])
    shares = steps.groupBy("host", "kind").agg(F.sum("weight").alias("all"))
    steps.join(shares, ["host", "kind"]).select("host", "to", "kind", (F.col("weight") / F.col("all")).alias("share")).write.parquet(
        f"{work_dir}/steps"
    )
    steps = spark.read.parquet(f"{work_dir}/steps")
    first = spark.read.parquet(f"{work_dir}/scores-0")
    scores = first
    if steps.isEmpty():
        return scores
    for turn in count(1):
        given = steps.join(scores, "host").select(
            F.col("to").alias("host"),
            *(F.when(F.col("kind") == c, F.col(c) * F.col("share")).otherwise(0.0).alias(c) for c in ("trust", "distrust")),
        )
        parts = given.select("host", *((DAMPING * F.col(c)).alias(c) for c in ("trust", "distrust"))).unionByName(
            first.select("host", *(((1 - DAMPING) * F.col(c)).alias(c) for c in ("trust", "distrust")))
        )
        parts.groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")).write.parquet(
            f"{work_dir}/scores-{turn}"
        )
        after = spark.read.parquet(f"{work_dir}/scores-{turn}")
        old = scores.select("host", F.col("trust").alias("t"), F.col("distrust").alias("d"))
        both = after.join(old, "host", "left").fillna(0.0, ["t", "d"])
        reached = ((F.col("trust") > 0) & (F.col("t") == 0)) | ((F.col("distrust") > 0) & (F.col("d") == 0))
        share = F.try_divide("distrust", F.col("trust") + F.col("distrust"))
        changed = F.abs(share - F.try_divide("d", F.col("t") + F.col("d"))) >= TOLERANCE
        scores = after
        if both.where(reached | changed).isEmpty():
            return scores


def judge_urls(pages: DataFrame, rules: list[Rule], work_dir: str) -> DataFrame:
    """A verdict for every page (page_id, url, html): ``page_id, host, path, rule, verdict``.

    The longest fitting rule decides. Pages without one get their host's verdict: block if
    distrust makes up more than half of the host's score, else allow. Urls without ``://``,
    and null ones, have an empty host and are allowed unless a rule says otherwise. Every
    input row gives one row; other columns are ignored.
    """
    urls = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")
    ).select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    urls.select("page_id", "host", "path", rule_for(F.col("host"), F.col("path"), rules).alias("fit")).select(
        "page_id", "host", "path", F.col("fit.pattern").alias("rule"), F.col("fit.verdict").alias("ruled")
    ).write.parquet(f"{work_dir}/ruled")
    ruled = pages.sparkSession.read.parquet(f"{work_dir}/ruled")
    seeds = (
        ruled.where("host != ''")
        .groupBy("host")
        .agg(
            F.avg((F.coalesce("ruled", F.lit("")) == "allow").cast("double")).alias("trust"),
            F.avg((F.coalesce("ruled", F.lit("")) == "block").cast("double")).alias("distrust"),
        )
    )
    scores = propagate(seeds, host_edges(urls), f"{work_dir}/rank")
    # Only blocked hosts are joined back; a host with very many pages is split by adaptive execution.
    blocked = scores.where(F.col("distrust") > BLOCK_ABOVE * (F.col("trust") + F.col("distrust"))).select("host", F.lit("block").alias("ranked"))
    return ruled.join(blocked, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "ranked", F.lit("allow")).alias("verdict")
    )
