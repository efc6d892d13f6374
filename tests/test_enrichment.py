"""Enrichment: reference SQL, the popularity vector layout, the chain rule and quantile bounds."""

import math

import pytest
from pyspark.sql import functions as F

from lawsift.operators import enrichment as E
from lawsift.plans import enrichment as P
from lawsift.plans import enrichment_sql as Q
from oracle import assert_same_rows, duck

CASES = [
    ("language_pub_stats", P.language_pub_stats, Q.LANGUAGE_PUB_STATS_SQL),
    ("first_stat_per_pub", P.first_stat_per_pub, Q.FIRST_STAT_PER_PUB_SQL),
    ("stats_coverage_by_language", P.stats_coverage_by_language, Q.STATS_COVERAGE_BY_LANGUAGE_SQL),
    ("publication_popularity_summary", P.publication_popularity_summary, Q.PUBLICATION_POPULARITY_SUMMARY_SQL),
    ("enrich_documents", P.enrich_documents, Q.ENRICH_DOCUMENTS_SQL),
    ("build_search_documents", P.build_search_documents, Q.BUILD_SEARCH_DOCUMENTS_SQL),
    ("top_documents_per_publication", P.top_documents_per_publication, Q.TOP_DOCUMENTS_PER_PUBLICATION_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


def _stats(spark, rows):
    return spark.createDataFrame(rows, "ord long, module_id int, doc_id long, language string, pub_id int, popular double")


def test_vector_layout(spark):
    pubs = spark.createDataFrame([(1,), (2,), (4,)], "pub_id int")
    docs = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (2, 10)], "module_id int, doc_id long")
    stats = _stats(
        spark,
        [
            (1, 1, 10, "ru", 1, 0.5),
            (2, 1, 10, "ru", 4, 2.0),
            (3, 1, 11, "ru", 2, 1.0),
            (4, 1, 11, "ru", 2, 9.0),
            (5, 1, 12, "en", 1, 3.0),
            (6, 2, 10, "ru", 7, 3.0),
        ],
    )
    out = E.enrich(docs, [E.pub_popularity_enricher(stats, pubs)], "ru")
    got = {(r.module_id, r.doc_id): r.pub_popular for r in out.collect()}
    assert got[(1, 10)] == [None, 0.5, None, None, 2.0]
    assert got[(1, 11)] == [None, None, 1.0, None, None]
    assert got[(1, 12)] == [None] * 5
    assert got[(2, 10)] == [None] * 5


def test_missing_key_rejected_before_work(spark):
    pubs = spark.createDataFrame([(1,)], "pub_id int")
    stats = _stats(spark, [])
    docs = spark.createDataFrame([(1,)], "doc_id long")
    with pytest.raises(ValueError):
        E.enrich(docs, [E.pub_popularity_enricher(stats, pubs)], "ru")


def test_inner_enricher_wins(spark):
    docs = spark.createDataFrame([(1, 1)], "module_id int, doc_id long")

    def outer(df, language):
        return df.withColumn("tag", F.lit("outer"))

    def inner(df, language):
        return df.withColumn("tag", F.lit(f"inner-{language}"))

    assert E.enrich(docs, [outer, inner], "en").collect()[0].tag == "inner-en"


def exact_quantile(values, q):
    values = sorted(values)
    n = len(values)
    for v in values:
        if sum(1 for x in values if x <= v) >= q * n:
            return v


def test_quantiles_within_bound(spark, sf001):
    got = {(r.pub_id, r.language): (r.p50, r.p90) for r in P.popularity_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.sql(
        "WITH " + Q.FIRSTS + " SELECT pub_id, language, list(popular) FROM firsts WHERE popular IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(rows)
    for pub, lang, vals in rows:
        vals = [v for v in vals if not math.isnan(v)]
        for q, est in zip((0.5, 0.9), got[(pub, lang)]):
            exact = exact_quantile(vals, q)
            assert abs(est - exact) <= 0.05 * abs(exact) + 1e-12, (pub, lang, q, est, exact)


def test_quantiles_on_small_groups(spark):
    firsts = spark.createDataFrame(
        [(1, "ru", 0.0), (1, "ru", 0.0), (1, "ru", 5.0), (2, "en", -3.0), (2, "en", 7.0), (2, "en", 1e6)],
        "pub_id int, language string, popular double",
    )
    got = {(r.pub_id, r.language): (r.p50, r.p90) for r in E.popularity_quantiles(firsts).collect()}
    assert got[(1, "ru")][0] == 0.0
    assert got[(1, "ru")][1] == pytest.approx(5.0, rel=0.01)
    assert got[(2, "en")][0] == pytest.approx(7.0, rel=0.01)
    assert got[(2, "en")][1] == pytest.approx(1e6, rel=0.01)


def test_vectors_do_not_depend_on_how_far_apart_publications_are(spark):
    stats = spark.createDataFrame(
        [(1, 1, 1, 5.0), (1, 1, 20000, None), (1, 2, 0, 2.0)], "module_id int, doc_id long, pub_id int, popular double"
    )
    got = {r["doc_id"]: r["pub_popular"] for r in E.popularity_vectors(stats, 20001).collect()}
    assert got[1] == [None, 5.0] + [None] * 19999
    assert got[2] == [2.0] + [None] * 20000


def test_fill_replaces_gaps(spark):
    pubs = spark.createDataFrame([(1,), (2,)], "pub_id int")
    docs = spark.createDataFrame([(1, 10)], "module_id int, doc_id long")
    stats = _stats(spark, [(1, 1, 10, "ru", 2, None)])
    out = E.enrich(docs, [E.pub_popularity_enricher(stats, pubs, fill=0.0)], "ru").collect()
    assert out[0].pub_popular == [0.0, 0.0, 0.0]


def test_two_phase_top_k_matches_a_single_sort(spark):
    from lawsift.operators.common import top_k_per_group

    # One hot group holding most rows, ties included.
    rows = [(1, i % 50, i) for i in range(3000)] + [(2, 7, i) for i in range(5)]
    df = spark.createDataFrame(rows, "g int, v int, id int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc()], 7, ["id"], salts=8).collect()
    want = []
    for g in (1, 2):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:7]
        want += [(g, v, i, rank + 1) for rank, (_, v, i) in enumerate(members)]
    assert sorted((r.g, r.v, r.id, r.rank) for r in got) == sorted(want)


def test_order_of_enrichers_does_not_matter(spark):
    """Made-up factoids under the keys of a document, of a missing one, of none and of something else."""
    docs = spark.createDataFrame([(1, 10, "old"), (1, 11, "old")], "module_id int, doc_id long, factoids string")
    keys = ["doc:1:10", "doc:1:10", "doc:9:9", "doc:1:010", "rates", None]
    rows = [(9 - i, "k", None, float(i), key) for i, key in enumerate(keys)]
    factoids = spark.createDataFrame(rows, "factoid_id long, kind string, text string, value double, msg_key string")
    pubs = spark.createDataFrame([(1,)], "pub_id int")
    steps = [E.factoid_enricher(factoids), E.pub_popularity_enricher(_stats(spark, [(1, 1, 11, "ru", 1, 2.0)]), pubs)]
    for chain in (steps, steps[::-1]):
        got = {r.doc_id: ([tuple(f) for f in r.factoids], r.pub_popular) for r in E.enrich(docs, chain, "ru").collect()}
        assert got == {10: ([(8, "k", None, 1.0), (9, "k", None, 0.0)], [None, None]), 11: ([], [None, 2.0])}
