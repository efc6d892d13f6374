"""Batch readers. Every table is read with its declared schema; nothing is inferred."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lawsift import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet dataset per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one table with its declared schema (column pruning and filters reach the scan)."""
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).format(fmt).load(table_path(tables_dir, name))


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table this library wrote, with its declared schema.

    A table that no run has created yet (for example a stream that has not processed a
    batch) reads as empty rather than failing.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class SuggestionLookups(NamedTuple):
    """The four lookup tables of the suggestion job, as stored."""

    romans: DataFrame
    weights: DataFrame
    templates: DataFrame
    dictionary: DataFrame


class ArticleTables(NamedTuple):
    """The four tables document assembly reads."""

    roots: DataFrame
    links: DataFrame
    link_types: DataFrame
    parts: DataFrame


def load_suggestion_lookups(spark: SparkSession, tables_dir: str) -> SuggestionLookups:
    """The four lookup tables of the suggestion job, loaded whole."""
    return SuggestionLookups(
        romans=read_table(spark, tables_dir, "roman_numerals"),
        weights=read_table(spark, tables_dir, "law_weights"),
        templates=read_table(spark, tables_dir, "doc_name_templates"),
        dictionary=read_table(spark, tables_dir, "phrase_dictionary"),
    )


def load_article_tables(spark: SparkSession, tables_dir: str) -> ArticleTables:
    """Articles, links, link types and parts for document assembly."""
    return ArticleTables(
        roots=read_table(spark, tables_dir, "root_docs"),
        links=read_table(spark, tables_dir, "links"),
        link_types=read_table(spark, tables_dir, "link_types"),
        parts=read_table(spark, tables_dir, "part_docs"),
    )


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    **properties: str,
) -> DataFrame:
    """Read a relational table in ``num_partitions`` parallel range queries.

    The declared ``schema`` fixes column types (``customSchema``) and selects the columns,
    so nothing is inferred from the database.
    """
    custom = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    df = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", lower_bound)
        .option("upperBound", upper_bound)
        .option("numPartitions", num_partitions)
        .option("customSchema", custom)
        .options(**properties)
        .load()
    )
    return df.select(*schema.fieldNames())
