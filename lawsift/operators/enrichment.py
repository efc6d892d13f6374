"""Popularity enrichment: per-publication popularity vectors for law documents.

The enricher is one step of a chain: each step sets its own attribute column and the
next (inner) step runs on the result, so an inner step wins any conflict.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from lawsift.operators.common import top_k_per_group

DOCUMENT_KEY = ["module_id", "doc_id"]
STAT_KEY = ["module_id", "doc_id", "language", "pub_id"]
POPULARITY_ATTRIBUTE = "pub_popular"
FACTOIDS_ATTRIBUTE = "factoids"
FACTOID_FIELDS = ["factoid_id", "kind", "text", "value"]
# Messages about a document have this before its module and id in their key: doc:15:4711.
DOCUMENT_MESSAGES = "doc:"

Enricher = Callable[[DataFrame, str], DataFrame]


def require_columns(docs: DataFrame, columns=DOCUMENT_KEY) -> DataFrame:
    """Reject, at plan time, a document input that cannot carry statistics."""
    missing = [c for c in columns if c not in docs.columns]
    if missing:
        raise ValueError(f"documents lack the columns {missing} needed to attach statistics")
    return docs


def language_pub_stats(stats: DataFrame, pubs: DataFrame, language: str) -> DataFrame:
    """Statistics of one language (exact, case-sensitive) for listed publications."""
    return (
        stats.where(F.col("language") == F.lit(language))
        .join(pubs.select("pub_id"), "pub_id", "left_semi")
        .select(*stats.columns)
    )


def first_stat_per_pub(stats: DataFrame, pubs: DataFrame) -> DataFrame:
    """The lowest-``ord`` statistic per document, language and listed publication.

    Later statistics of the same group are ignored, never summed. ``min_by`` is a
    partial aggregate, so a heavy publication is reduced inside each task first.
    """
    return (
        stats.join(pubs.select("pub_id"), "pub_id", "left_semi")
        .groupBy(*STAT_KEY)
        .agg(F.min("ord").alias("first_ord"), F.min_by("popular", "ord").alias("popular"))
    )


def max_pub_id(pubs: DataFrame) -> int:
    """Largest publication id over all publications (one tiny aggregate)."""
    row = pubs.agg(F.max("pub_id").alias("w")).collect()[0]
    if row["w"] is None:
        raise ValueError("the publication list is empty")
    if row["w"] < 0:
        raise ValueError("publication ids must not be negative")
    return int(row["w"])


def popularity_vectors(first_stats: DataFrame, width: int) -> DataFrame:
    """Dense ``array<double>`` per document: element i is the popularity of publication i.

    A document's statistics are sorted by publication and the gaps between them filled
    with nulls, so the plan is the same for any number of publications and any ids.
    """
    by_doc = first_stats.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("pub_id", "popular"))).alias("_stats")
    )
    listed = F.col("_stats")
    none = F.lit(None).cast("double")

    def with_gap(stat: Column, i: Column) -> Column:
        before = F.coalesce(F.get(listed, i - 1)["pub_id"], F.lit(-1))
        return F.concat(F.array_repeat(none, stat["pub_id"] - before - 1), F.array(stat["popular"]))

    tail = F.array_repeat(none, F.lit(width - 1) - F.element_at(listed, -1)["pub_id"])
    return by_doc.select(
        *DOCUMENT_KEY, F.concat(F.flatten(F.transform(listed, with_gap)), tail).alias(POPULARITY_ATTRIBUTE)
    )


def pub_popularity_enricher(stats: DataFrame, pubs: DataFrame, fill: float | None = None) -> Enricher:
    """Enricher that sets ``pub_popular`` for the language it is given.

    Gaps (unlisted ids, publications without a statistic, documents without any) are
    null, or ``fill`` when one is given.
    """

    def enrich_step(docs: DataFrame, language: str) -> DataFrame:
        require_columns(docs)
        in_language = stats.where(F.col("language") == F.lit(language))
        width = max_pub_id(pubs) + 1
        vectors = popularity_vectors(first_stat_per_pub(in_language, pubs), width)
        empty = F.array_repeat(F.lit(None).cast("double"), width)
        base = docs.drop(POPULARITY_ATTRIBUTE) if POPULARITY_ATTRIBUTE in docs.columns else docs
        vector = F.coalesce(F.col(POPULARITY_ATTRIBUTE), empty)
        if fill is not None:
            vector = F.transform(vector, lambda v: F.coalesce(v, F.lit(float(fill))))
        return base.join(vectors, DOCUMENT_KEY, "left").withColumn(POPULARITY_ATTRIBUTE, vector)

    return enrich_step


def factoid_enricher(factoids: DataFrame) -> Enricher:
    """Enricher that sets ``factoids``: what is currently known about a document, by ``factoid_id``.

    ``factoids`` has one row per factoid with the ``msg_key`` of the message it came from.
    Keys that name no document are dropped before grouping, however many factoids they have.
    Factoids are the same in every language.
    """

    def enrich_step(docs: DataFrame, language: str) -> DataFrame:
        require_columns(docs)
        about = F.concat(F.lit(DOCUMENT_MESSAGES), F.col("module_id").cast("string"), F.lit(":"), F.col("doc_id").cast("string"))
        listed = (
            factoids.where(F.col("msg_key").startswith(DOCUMENT_MESSAGES))
            .groupBy(F.col("msg_key").alias("_about"))
            .agg(F.sort_array(F.collect_list(F.struct(*FACTOID_FIELDS))).alias(FACTOIDS_ATTRIBUTE))
        )
        none = F.array().cast(listed.schema[FACTOIDS_ATTRIBUTE].dataType)
        keyed = docs.drop(FACTOIDS_ATTRIBUTE).withColumn("_about", about)
        found = keyed.join(listed, "_about", "left").drop("_about")
        return found.withColumn(FACTOIDS_ATTRIBUTE, F.coalesce(FACTOIDS_ATTRIBUTE, none))

    return enrich_step


def enrich(docs: DataFrame, enrichers: list[Enricher], language: str) -> DataFrame:
    """Run enrichers outermost first; each inner step overwrites what it sets."""
    return reduce(lambda df, step: step(df, language), enrichers, docs)


def stats_coverage_by_language(stats: DataFrame, pubs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Per language: rows, orphans by publication and by document, covered documents."""
    flagged = stats.join(
        pubs.select("pub_id").withColumn("_pub_known", F.lit(True)), "pub_id", "left"
    ).join(doc_keys.select(*DOCUMENT_KEY).withColumn("_doc_known", F.lit(True)), DOCUMENT_KEY, "left")
    pub_known = F.coalesce("_pub_known", F.lit(False))
    doc_known = F.coalesce("_doc_known", F.lit(False))
    return flagged.groupBy("language").agg(
        F.count(F.lit(1)).alias("stat_rows"),
        F.count_if(~pub_known).alias("unknown_pub_rows"),
        F.count_if(~doc_known).alias("unknown_doc_rows"),
        F.count_distinct(F.when(pub_known & doc_known, F.col("module_id")), F.col("doc_id")).alias(
            "covered_documents"
        ),
    )


def publication_popularity_summary(first_stats: DataFrame) -> DataFrame:
    """Per publication and language: documents, valued documents, total, mean and max."""
    return first_stats.groupBy("pub_id", "language").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count("popular").alias("valued"),
        F.sum("popular").alias("total_popular"),
        F.avg("popular").alias("avg_popular"),
        F.max("popular").alias("max_popular"),
    )


def popularity_quantiles(first_stats: DataFrame, quantiles=(0.5, 0.9), relative_error: float = 0.01) -> DataFrame:
    """Quantiles of popularity per publication and language with bounded relative error.

    A log-bucketed sketch: values are counted per (group, bucket), where bucket k of
    positive values spans (g^(k-1), g^k] with g = (1 + a) / (1 - a); the bucket's
    midpoint 2 g^k / (g + 1) is within ``a`` of every value in it. Counting buckets is a
    partial aggregate, so a publication holding a large share of the rows is
    pre-aggregated in every task; only the (small) bucket lists meet per group.
    Zero is its own bucket and negative values mirror positive ones.
    """
    a = relative_error
    gamma = (1 + a) / (1 - a)
    log_gamma = math.log(gamma)
    v = F.col("popular")
    sign = F.signum(v).cast("int")
    k = F.when(v == 0, F.lit(0)).otherwise(F.ceil(F.log(F.abs(v)) / F.lit(log_gamma)).cast("long"))
    buckets = (
        first_stats.where(v.isNotNull() & ~F.isnan(v))
        .select("pub_id", "language", sign.alias("s"), k.alias("k"))
        .groupBy("pub_id", "language", "s", "k")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    group = Window.partitionBy("pub_id", "language")
    ordered = group.orderBy("s", F.col("s") * F.col("k")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mid = F.col("s") * F.lit(2.0) * F.pow(F.lit(gamma), F.col("k")) / F.lit(gamma + 1)
    cumulative = (
        buckets.withColumn("cum", F.sum("c").over(ordered))
        .withColumn("n", F.sum("c").over(group))
        .withColumn("mid", F.when(F.col("s") == 0, F.lit(0.0)).otherwise(mid))
        .withColumn("_order", F.struct("s", F.col("s") * F.col("k")))
    )
    outputs = [
        F.min_by("mid", F.when(F.col("cum") >= F.lit(q) * F.col("n"), F.col("_order"))).alias(f"p{round(q * 100)}")
        for q in quantiles
    ]
    return cumulative.groupBy("pub_id", "language").agg(*outputs)


def top_documents_per_publication(first_stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest first-listed popularity per publication and
    language (ties by module and document id), to check weights against real traffic.

    Ranked in two phases (``top_k_per_group``) so a publication holding a large share
    of the statistics is never sorted in one task.
    """
    valued = first_stats.where(F.col("popular").isNotNull() & ~F.isnan("popular"))
    top = top_k_per_group(
        valued, ["pub_id", "language"], [F.col("popular").desc()], k, ["module_id", "doc_id"]
    )
    return top.select(
        "pub_id", "language", F.col("rank").cast("int").alias("rank"), "module_id", "doc_id", "popular"
    )
