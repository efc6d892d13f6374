"""Enrichment jobs and statistics reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lawsift.operators import enrichment as E
from lawsift.operators.common import bounded_broadcast
from lawsift.operators.law_index import indexed_law_documents
from lawsift.plans import updates
from lawsift.session import run_dir
from lawsift.sources import sinks
from lawsift.sources.tables import read_table

DEFAULT_LANGUAGE = "ru"


def _pubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    pubs = read_table(spark, tables_dir, "pubs")
    return bounded_broadcast(pubs=pubs.select("pub_id"))["pubs"]


def _stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pub_stats")


def _doc_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "law_documents").select(*E.DOCUMENT_KEY).distinct()


def language_pub_stats(spark: SparkSession, tables_dir: str, language: str = DEFAULT_LANGUAGE) -> DataFrame:
    """Statistics of one language for listed publications."""
    return E.language_pub_stats(_stats(spark, tables_dir), _pubs(spark, tables_dir), language)


def first_stat_per_pub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First listed statistic per document, language and listed publication."""
    return E.first_stat_per_pub(_stats(spark, tables_dir), _pubs(spark, tables_dir))


def stats_coverage_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan statistics and covered documents per language."""
    # Document keys grow with the index: no broadcast hint; adaptive execution turns the
    # join into a broadcast at run time only if the shuffled keys prove small.
    keys = _doc_keys(spark, tables_dir)
    return E.stats_coverage_by_language(_stats(spark, tables_dir), _pubs(spark, tables_dir), keys)


def publication_popularity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, valued documents and popularity totals per publication and language."""
    return E.publication_popularity_summary(first_stat_per_pub(spark, tables_dir))


def popularity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of popularity per publication and language (within 1%)."""
    return E.popularity_quantiles(first_stat_per_pub(spark, tables_dir))


def top_documents_per_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most popular documents per publication and language."""
    return E.top_documents_per_publication(first_stat_per_pub(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str, language: str = DEFAULT_LANGUAGE) -> DataFrame:
    """Indexed law documents with their popularity vector, as a lazy plan."""
    docs = E.require_columns(_doc_keys(spark, tables_dir))
    pubs = read_table(spark, tables_dir, "pubs")
    step = E.pub_popularity_enricher(_stats(spark, tables_dir), pubs)
    return E.enrich(docs, [step], language)


def run_enrichment_job(spark: SparkSession, tables_dir: str, out_dir: str, language: str = DEFAULT_LANGUAGE) -> str:
    """Write every indexed law document with its ``pub_popular`` attribute."""
    return sinks.write_table(enriched(spark, tables_dir, language), f"{out_dir}/enriched_documents")


def enrich_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the enrichment job for 'ru' and return the documents it wrote."""
    path = run_enrichment_job(spark, tables_dir, run_dir(spark, "enrichment"))
    return spark.read.parquet(path).select("module_id", "doc_id", E.POPULARITY_ATTRIBUTE)


SEARCH_DOCUMENT_COLUMNS = [
    *E.DOCUMENT_KEY, "group_id", "doc_name", "valid_from", "header_anchors", E.POPULARITY_ATTRIBUTE, E.FACTOIDS_ATTRIBUTE,
]


def run_search_document_job(spark: SparkSession, tables_dir: str, out_dir: str, language: str = DEFAULT_LANGUAGE) -> str:
    """Bring the factoid table in ``out_dir`` up to date and write the search document of every indexed document.

    A search document is the latest version of a law document that was not removed since,
    with its popularity in ``language`` and its current factoids.
    """
    docs = indexed_law_documents(read_table(spark, tables_dir, "law_documents"), read_table(spark, tables_dir, "law_removals"))
    out = updates.run_update_job(spark, tables_dir, out_dir)
    messages = read_table(spark, tables_dir, "factoid_messages")
    factoids = updates.with_message_keys(updates.current_factoids(spark, out.factoids), messages, E.DOCUMENT_MESSAGES)
    steps = [
        E.pub_popularity_enricher(_stats(spark, tables_dir), read_table(spark, tables_dir, "pubs")),
        E.factoid_enricher(factoids),
    ]
    found = E.enrich(docs, steps, language).select(*SEARCH_DOCUMENT_COLUMNS)
    return sinks.write_table(found, f"{out_dir}/search_documents")


def build_search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the search-document job for 'ru' and return the documents it wrote."""
    return spark.read.parquet(run_search_document_job(spark, tables_dir, run_dir(spark, "search-documents")))
