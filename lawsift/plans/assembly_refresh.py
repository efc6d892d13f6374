"""Keep one table of assembled articles current, rebuilding only what changes reach.

A run notes a digest of every article's and part's text and the links between them. The next
run compares: texts and links that changed are followed backwards, over two links at most, to
the articles that they can reach. Only those are resolved again, and of these only articles
whose own sources differ are spliced. Each run adds one slice to a log, holding what it
built, deleted and rejected; a repeated run writes the same slice again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lawsift.functions import xml as XML
from lawsift.operators import assembly as A
from lawsift.session import run_dir
from lawsift.sources import sinks
from lawsift.sources.tables import ArticleTables, read_written

LINK = ["module_from", "id_from", "link_id", "num", "module_to", "id_to"]
TEXTS = "module_id int, id bigint, digest string, run int"
LINKS = "module_from int, id_from bigint, link_id bigint, num int, module_to int, id_to bigint, run int"
LOG = "module_id int, id bigint, outcome string, reason string, sources string, content string, run int"
HISTORY = "outcome string, articles bigint, run int"


def digest(*columns: str) -> Column:
    """A digest of several columns that tells nulls from empty texts."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def changed_rows(now: DataFrame, before: DataFrame) -> DataFrame:
    """Rows that one of two tables has more often than the other."""
    counted = now.withColumn("_n", F.lit(1)).unionByName(before.select(*now.columns, F.lit(-1).alias("_n")))
    return counted.groupBy(*now.columns).agg(F.sum("_n").alias("_n")).where("_n != 0").drop("_n")


def targets(keys: DataFrame) -> DataFrame:
    return keys.select(F.col("module_id").alias("module_to"), F.col("id").alias("id_to"))


def origins(links: DataFrame) -> DataFrame:
    return links.select(F.col("module_from").alias("module_id"), F.col("id_from").alias("id"))


def latest(log: DataFrame) -> DataFrame:
    """The last run that mentions each article, with its outcome."""
    fields = ("outcome", "reason", "sources")
    last = log.groupBy(*A.ROOT_KEY).agg(F.max_by(F.struct(*fields, "run"), "run").alias("last"))
    return last.select(*A.ROOT_KEY, "last.*")


def refresh_articles(spark: SparkSession, tables: ArticleTables, out_dir: str, run: int) -> None:
    """Bring the articles in ``out_dir`` in line with ``tables``.

    Runs are numbered in order. Articles that are gone or cannot be assembled are deleted;
    the latter are logged with the reason.
    """
    work = run_dir(spark, "assembly-refresh")
    links = A.eligible_links(tables.links, tables.link_types)
    now = {
        "articles": tables.roots.select(*A.ROOT_KEY, F.coalesce("xml_content", "content").alias("start")).select(*A.ROOT_KEY, digest("start").alias("digest")),
        "parts": A.resolved_parts(tables.parts).select(*A.ROOT_KEY, digest("body", "title").alias("digest")),
        "links": links.select(*LINK),
    }
    changes = {}
    for name, table in now.items():
        sinks.write_table(table, f"{out_dir}/seen/{name}/run={run}")
        seen = read_written(spark, f"{out_dir}/seen/{name}", LINKS if name == "links" else TEXTS)
        # Runs are consecutive, so the run before left what the table last agreed with.
        changes[name] = changed_rows(seen.where(F.col("run") == run).drop("run"), seen.where(F.col("run") == run - 1))
    known_links = read_written(spark, f"{out_dir}/seen/links", LINKS).where(F.col("run") == run).drop("run")

    to = ["module_to", "id_to"]
    nodes = origins(changes["links"]).unionByName(origins(known_links.join(targets(changes["parts"]), to, "left_semi"))).distinct()
    sinks.write_table(nodes, f"{work}/nodes")
    nodes = spark.read.parquet(f"{work}/nodes")
    reached = origins(known_links.join(targets(nodes), to, "left_semi"))
    sinks.write_table(changes["articles"].select(*A.ROOT_KEY).unionByName(nodes).unionByName(reached).distinct(), f"{work}/reached")
    reached = spark.read.parquet(f"{work}/reached")

    roots = tables.roots.join(reached, A.ROOT_KEY, "left_semi")
    sinks.write_table(A.fragment_paths(known_links, roots), f"{work}/paths")
    paths = spark.read.parquet(f"{work}/paths")
    parts = tables.parts.join(paths.select(F.col("module_to").alias("module_id"), F.col("id_to").alias("id")), A.ROOT_KEY, "left_semi")
    fragments = A.fragments_of_paths(paths, parts, with_validity=True).withColumn("digest", digest(*A.FRAGMENT_COLUMNS, "fragment"))
    lists = A.fragment_lists(fragments, F.sort_array(F.collect_list("digest")).alias("fragment_digests"))
    status = A.assembly_status(roots, lists).withColumn("sources", digest("start", "fragment_digests"))

    log = read_written(spark, f"{out_dir}/log", LOG).where(F.col("run") < run)
    held = latest(log).where("outcome != 'deleted'").join(reached, A.ROOT_KEY, "left_semi")
    held = held.select(*A.ROOT_KEY, F.col("sources").alias("held_sources"))
    found = status.withColumn("found", F.lit(True)).join(held, A.ROOT_KEY, "full").where("found is null or not sources <=> held_sources")
    outcome = F.when(F.col("found").isNull(), "deleted").when(F.col("reason").isNotNull(), "rejected").otherwise("built")
    start = F.when(F.col("outcome") == "built", F.col("start"))
    changed = found.withColumn("outcome", outcome)
    content = XML.splice_fragments(start, A.ordered_fragment_list(changed))["content"]
    sinks.write_table(changed.select(*A.ROOT_KEY, "outcome", "reason", "sources", content.alias("content")), f"{out_dir}/log/run={run}")
    written = read_written(spark, f"{out_dir}/log", LOG).where(F.col("run") == run)
    sinks.write_table(written.groupBy("outcome").agg(F.count(F.lit(1)).alias("articles")), f"{out_dir}/history/run={run}")


def current_articles(spark: SparkSession, out_dir: str) -> DataFrame:
    """``module_id, id, content, built_run`` of every article that the last run left standing."""
    log = read_written(spark, f"{out_dir}/log", LOG)
    standing = latest(log).where("outcome = 'built'").select(*A.ROOT_KEY, "run")
    return log.join(standing, [*A.ROOT_KEY, "run"]).select(*A.ROOT_KEY, "content", F.col("run").alias("built_run"))


def rejected_articles(spark: SparkSession, out_dir: str) -> DataFrame:
    """``module_id, id, reason`` of the articles that cannot be assembled as of the last run."""
    return latest(read_written(spark, f"{out_dir}/log", LOG)).where("outcome = 'rejected'").select(*A.ROOT_KEY, "reason")


def run_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """``outcome, articles, run``: how many articles each run built, deleted and newly rejected."""
    return read_written(spark, f"{out_dir}/history", HISTORY)


def next_run(spark: SparkSession, out_dir: str) -> int:
    """The number for the next run: one more than the last run that changed anything."""
    last = run_history(spark, out_dir).agg(F.max("run")).first()[0]
    return (last or 0) + 1
