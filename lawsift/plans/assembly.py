"""Assembly jobs and reports over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F

from lawsift.functions import xml as XML
from lawsift.operators import assembly as A
from lawsift.operators.common import bounded_broadcast
from lawsift.operators.loops import loops
from lawsift.session import run_dir
from lawsift.sources import sinks
from lawsift.sources.tables import ArticleTables, load_article_tables, read_written


def tables(spark: SparkSession, tables_dir: str) -> ArticleTables:
    """Article tables with the link-type lookup broadcast after a size check."""
    t = load_article_tables(spark, tables_dir)
    return t._replace(link_types=bounded_broadcast(link_types=t.link_types)["link_types"])


def _eligible(t: ArticleTables) -> DataFrame:
    return A.eligible_links(t.links, t.link_types)


def _fragments(t: ArticleTables, with_validity: bool = False) -> DataFrame:
    return A.fragments_of_paths(A.fragment_paths(_eligible(t), t.roots), t.parts, with_validity)


def _status(t: ArticleTables) -> DataFrame:
    return A.assembly_status(t.roots, A.fragment_lists(_fragments(t, with_validity=True)))


def eligible_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that count as document parts."""
    return _eligible(tables(spark, tables_dir))


def resolved_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each part's body and title after fallbacks."""
    return A.resolved_parts(tables(spark, tables_dir).parts)


def child_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-hop fragments of every article."""
    t = tables(spark, tables_dir)
    return A.child_fragments(_eligible(t), t.roots, t.parts)


def grandchild_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-hop fragments of every article."""
    t = tables(spark, tables_dir)
    return A.grandchild_fragments(_eligible(t), t.roots, t.parts)


def ordered_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application order of each article's slotted fragments."""
    return A.ordered_fragments(_fragments(tables(spark, tables_dir)))


def two_hop_path_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Children and grandchildren per article."""
    t = tables(spark, tables_dir)
    return A.two_hop_path_counts(_eligible(t), t.roots, t.parts)


def link_hub_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 link targets by eligible incoming links."""
    return A.link_hub_fanout(_eligible(tables(spark, tables_dir)))


def dangling_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible links whose target part does not exist."""
    t = tables(spark, tables_dir)
    return A.dangling_links(_eligible(t), t.roots, t.parts)


def malformed_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fragments whose text is not well-formed XML."""
    return A.malformed_fragments(_fragments(tables(spark, tables_dir), with_validity=True))


def unindexed_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts that assembly never places, with how many links deep they lie."""
    t = tables(spark, tables_dir)
    return A.unindexed_parts(A.part_depths(_eligible(t), t.roots, run_dir(spark, "part-depths")), t.parts)


def circular_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts whose links lead back to themselves, with the smallest part and the size of their loop."""
    end = "struct({0} as module, {1} as id)"
    edges = _eligible(tables(spark, tables_dir)).selectExpr(
        f"{end.format('module_from', 'id_from')} as a", f"{end.format('module_to', 'id_to')} as b"
    )
    found = loops(edges, run_dir(spark, "loops"))
    sizes = found.groupBy("loop").agg(F.count(F.lit(1)).alias("keys"))
    return found.join(sizes, "loop").select(
        F.col("node.module").alias("module_id"),
        F.col("node.id").alias("id"),
        F.col("loop.module").alias("loop_module"),
        F.col("loop.id").alias("loop_id"),
        "keys",
    )


def root_anchor_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered anchors per article and slot value."""
    return A.root_anchor_inventory(tables(spark, tables_dir).roots)


def unplaced_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fragments the assembly could not place."""
    return A.unplaced_fragments(_status(tables(spark, tables_dir)))


def article_text_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which part every stretch of an assembled article's text came from."""
    return A.text_sources(_status(tables(spark, tables_dir)))


def assembled_document_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final length, fragments applied and unplaced per assembled article."""
    return A.assembled_document_sizes(_status(tables(spark, tables_dir)))


OUTCOME_SCHEMA = "module_id int, id bigint, reason string, content string, status string"


class AssemblyRun(NamedTuple):
    """Where one assembly run wrote its outcome (assembled and rejected articles)."""

    outcome_path: str

    def assembled(self, spark: SparkSession) -> DataFrame:
        """``(module_id, id, content)`` of the articles this run assembled."""
        rows = read_written(spark, self.outcome_path, OUTCOME_SCHEMA)
        return rows.where(F.col("status") == "assembled").select("module_id", "id", "content")

    def rejects(self, spark: SparkSession) -> DataFrame:
        """``(module_id, id, reason)`` of the articles this run quarantined."""
        rows = read_written(spark, self.outcome_path, OUTCOME_SCHEMA)
        return rows.where(F.col("status") == "rejected").select("module_id", "id", "reason")


def run_assembly_job(
    spark: SparkSession, tables_dir: str, out_dir: str, keys: DataFrame | None = None
) -> AssemblyRun:
    """Assemble every article (or those in ``keys``) and write the outcome in one pass.

    Accepted articles land in ``<out_dir>/outcome/status=assembled`` with their
    content; rejected ones in ``status=rejected`` with their reason, so each is its own
    folder (table) while the documents are computed once. A bad article never stops
    the job.
    """
    t = tables(spark, tables_dir)
    if keys is not None:
        t = t._replace(roots=t.roots.join(keys.select(*A.ROOT_KEY), A.ROOT_KEY, "left_semi"))
    status = _status(t)
    frags = A.ordered_fragment_list(status)
    accepted = F.col("reason").isNull()
    outcome = status.select(
        *A.ROOT_KEY,
        "reason",
        # A condition around a Python function does not keep rows from it, so rejected
        # articles are handed over as null.
        XML.splice_fragments(F.when(accepted, F.col("start")), frags)["content"].alias("content"),
        F.when(accepted, F.lit("assembled")).otherwise(F.lit("rejected")).alias("status"),
    )
    path = f"{out_dir}/outcome"
    outcome.write.mode("overwrite").partitionBy("status").parquet(path)
    return AssemblyRun(path)


def assemble_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the assembly job over all articles; return the assembled documents it wrote."""
    run = run_assembly_job(spark, tables_dir, run_dir(spark, "assembly"))
    return run.assembled(spark)


def assembly_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles that cannot be assembled, with the reason; written to a rejects table."""
    rejects = A.assembly_rejects(_status(tables(spark, tables_dir)))
    path = f"{run_dir(spark, 'assembly-rejects')}/rejects"
    sinks.write_table(rejects, path)
    return spark.read.parquet(path)


def assemble_requested_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve the article keys that links start from; null content where none can be given."""
    t = tables(spark, tables_dir)
    keys = t.links.select(F.col("module_from").alias("module_id"), F.col("id_from").alias("id")).distinct()
    run = run_assembly_job(spark, tables_dir, run_dir(spark, "assembly-requested"), keys)
    return A.requested_documents(keys, run.assembled(spark))
