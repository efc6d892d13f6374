"""Suggestion queries against their reference SQL, at two scales and on the odd-row tables."""

import pytest

from lawsift.plans import suggestions as P
from lawsift.plans import suggestions_sql as Q
from oracle import assert_same_rows

CASES = [
    ("heading_rows", P.heading_rows, Q.HEADING_ROWS_SQL),
    ("mixed_numbering_rewrites", P.mixed_numbering_rewrites, Q.MIXED_NUMBERING_REWRITES_SQL),
    ("numbering_variants", P.numbering_variants, Q.NUMBERING_VARIANTS_SQL),
    ("weighted_headings", P.weighted_headings, Q.WEIGHTED_HEADINGS_SQL),
    ("rendered_doc_names", P.rendered_doc_names, Q.RENDERED_DOC_NAMES_SQL),
    ("phrase_expansions", P.phrase_expansions, Q.PHRASE_EXPANSIONS_SQL),
    ("build_suggestions", P.build_suggestions, Q.BUILD_SUGGESTIONS_SQL),
    ("suggestion_duplicate_counts", P.suggestion_duplicate_counts, Q.SUGGESTION_DUPLICATE_COUNTS_SQL),
    ("unmatched_headings", P.unmatched_headings, Q.UNMATCHED_HEADINGS_SQL),
    ("unconverted_numerals", P.unconverted_numerals, Q.UNCONVERTED_NUMERALS_SQL),
    ("suggestions_per_publication", P.suggestions_per_publication, Q.SUGGESTIONS_PER_PUBLICATION_SQL),
    ("document_suggestion_counts", P.document_suggestion_counts, Q.DOCUMENT_SUGGESTION_COUNTS_SQL),
    ("suggestion_run_count", P.suggestion_run_count, Q.SUGGESTION_RUN_COUNT_SQL),
    ("new_suggestions", P.new_suggestions, Q.NEW_SUGGESTIONS_SQL),
    ("law_document_scan", P.law_document_scan, Q.LAW_DOCUMENT_SCAN_SQL),
    ("current_law_documents", P.current_law_documents, Q.CURRENT_LAW_DOCUMENTS_SQL),
    ("retired_suggestions", P.retired_suggestions, Q.RETIRED_SUGGESTIONS_SQL),
    ("reindexed_heading_changes", P.reindexed_heading_changes, Q.REINDEXED_HEADING_CHANGES_SQL),
    ("law_group_profile", P.law_group_profile, Q.LAW_GROUP_PROFILE_SQL),
    ("autocomplete_completions", P.autocomplete_completions, Q.AUTOCOMPLETE_COMPLETIONS_SQL),
    ("ambiguous_search_requests", P.ambiguous_search_requests, Q.AMBIGUOUS_SEARCH_REQUESTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


def test_payloads_round_trip(spark, sf001):
    import json

    from oracle import rows_of_sql

    payloads = P.publish_suggestions(spark, sf001).collect()
    want, cols = rows_of_sql(sf001, Q.BUILD_SUGGESTIONS_SQL)
    by_id = {row[0]: dict(zip(cols, row)) for row in want}
    assert len(payloads) == len(by_id)
    for p in payloads:
        assert (p.procedure_type, p.consumer_type) == ("law_article", "send_to_analyze")
        assert json.loads(p.value) == by_id[p.id]


def test_distinct_requests_estimate_within_bound(spark, sf001):
    from oracle import rows_of_sql

    exact, _ = rows_of_sql(
        sf001,
        Q._BUILD_SELECT.replace("SELECT * FROM suggestions", "")
        + "SELECT pub_id, count(DISTINCT search_request) FROM suggestions GROUP BY pub_id",
    )
    got = {r.pub_id: r.approx_requests for r in P.distinct_search_requests_per_pub(spark, sf001).collect()}
    assert set(got) == {pub for pub, _ in exact}
    for pub, n in exact:
        assert abs(got[pub] - n) <= 0.05 * n
