"""The job that indexes assembled articles for full-text search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lawsift.operators import article_search as S
from lawsift.operators.assembly import ROOT_KEY
from lawsift.plans.assembly import run_assembly_job
from lawsift.session import run_dir
from lawsift.sources import sinks


def run_index_job(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Assemble all articles, pass over those that are rejected, and write the index of the rest.

    The index is laid out by word, so that a search reads only the files and row groups of
    its words; a word that very many articles have is spread over several files.
    """
    articles = run_assembly_job(spark, tables_dir, out_dir).assembled(spark)
    entries = sinks.write_table(S.index_entries(articles), f"{out_dir}/index_entries")
    index = S.with_article_counts(spark.read.parquet(entries))
    order = ["term", *ROOT_KEY]
    return sinks.write_table(index.repartitionByRange(*order).sortWithinPartitions(*order), f"{out_dir}/search_index")


def build_article_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the index job over all articles; return the index it wrote."""
    return spark.read.parquet(run_index_job(spark, tables_dir, run_dir(spark, "article-index")))
