"""Suggestion rules on small tables built here: exact rows for each numbering case."""

import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st

from lawsift.operators import suggestions as S

DOC_SCHEMA = (
    "doc_id long, module_id int, group_id int, doc_name string, valid_from date, indexed_at timestamp, "
    "header_anchors array<struct<type:string,special_numbering:string,anchor:string>>"
)
T0 = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def lookups(spark):
    romans = spark.createDataFrame(
        [(1, "I", 1), (2, "II", 2), (4, "IV", 4), (5, "V", 5), (10, "X", 10), (100, "C", 100)],
        "ord int, roman string, arabic int",
    )
    weights = spark.createDataFrame([(1, 1, 10, "test", "t")], "group_id int, pub_id int, request_count long, long_name string, short_name string")
    templates = spark.createDataFrame(
        [(4, "section", "Раздел %NUMBER% %LONGNAME%", 1)], "suggestion_type int, alias string, value string, doc_type_id int"
    )
    dictionary = spark.createDataFrame([(1, "раздел %NUMBER% %LONGNAME%")], "type_id int, name string")
    return romans, weights, templates, dictionary


def docs(spark, *numberings, headers=True):
    anchors = [("section", n, f"a{i}") for i, n in enumerate(numberings)] if headers else None
    return spark.createDataFrame([(1, 1, 1, "Обзор изменений за квартал", None, T0, anchors)], DOC_SCHEMA)


def suggest(spark, lookups, documents):
    rows = S.build_suggestions(documents, *lookups).collect()
    return sorted((r.search_request, r.doc_name, r.request_count) for r in rows)


def test_empty_input(spark, lookups):
    assert suggest(spark, lookups, spark.createDataFrame([], DOC_SCHEMA)) == []


def test_no_headers(spark, lookups):
    assert suggest(spark, lookups, docs(spark, headers=False)) == []


def test_one_item(spark, lookups):
    assert suggest(spark, lookups, docs(spark, "I", "I.5")) == [
        ("раздел 1 test", "Раздел 1 Test", 10),
        ("раздел 1.5 test", "Раздел 1.5 Test", 9),
        ("раздел I test", "Раздел I Test", 10),
    ]


def test_pure_roman_keeps_both_spellings(spark, lookups):
    assert suggest(spark, lookups, docs(spark, "V")) == [
        ("раздел 5 test", "Раздел 5 Test", 10),
        ("раздел V test", "Раздел V Test", 10),
    ]


def test_mixed_loses_roman_spelling(spark, lookups):
    assert suggest(spark, lookups, docs(spark, "V.5")) == [("раздел 5.5 test", "Раздел 5.5 Test", 9)]


def test_mixed_two_letters(spark, lookups):
    assert suggest(spark, lookups, docs(spark, "II.5")) == [("раздел 2.5 test", "Раздел 2.5 Test", 9)]


NUMBERING_CASES = [
    ("V", ["V", "5"]),
    ("iv", ["4", "iv"]),
    ("XL", ["XL"]),
    ("12", ["12"]),
    ("V.5", ["5.5", "5.5"]),
    ("XL.1", ["XL.1", "XL.1"]),
    ("I.5.V", ["i.5.v", "i.5.v"]),
    ("1c", ["1100", "1100"]),
    ("CD.1", ["100d.1", "100d.1"]),
    ("Х.1", ["Х.1"]),
    (None, [None]),
]


@pytest.mark.parametrize("numbering,expected", NUMBERING_CASES)
def test_numbering_variants(spark, lookups, numbering, expected):
    romans = lookups[0]
    headers = S.heading_rows(docs(spark, numbering))
    got = [r.special_numbering for r in S.numbering_variants(headers, S.numeral_index(romans)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_null_number_renders_two_spaces(spark, lookups):
    assert suggest(spark, lookups, docs(spark, None)) == [("раздел  test", "Раздел  Test", 10)]


def test_dot_penalty_may_go_negative(spark):
    phrased = spark.createDataFrame([("ст. 5.5 t", 1)], "search_request string, request_count long")
    from lawsift.functions import text as X

    assert phrased.select(X.dot_penalty("request_count", "search_request")).collect()[0][0] == -1


numberings = st.lists(
    st.one_of(st.none(), st.sampled_from(["I", "V", "iv", "XL", "V.5", "II.5", "1c", "12", "I.5.V", "Х.1"])),
    min_size=1,
    max_size=6,
)


@settings(max_examples=15, deadline=None)
@given(numberings, st.integers(min_value=1, max_value=5))
def test_result_does_not_depend_on_partitioning(spark, lookups, values, parts):
    base = docs(spark, *values)
    doubled = base.unionByName(base)
    once = S.build_suggestions(base, *lookups).collect()
    spread = S.build_suggestions(doubled.repartition(parts), *lookups).collect()
    assert sorted(once) == sorted(spread)
    assert len({r.id for r in once}) == len(once)


def test_narrower_dedupe_key_keeps_smallest_row(spark, lookups):
    shaped = S.shape_suggestions(
        S.suggestion_phrases(docs(spark, "V", "V.5"), *lookups)
    )
    narrowed = S.dedupe_suggestions(shaped, keys=["module_id", "doc_id"]).collect()
    assert len(narrowed) == 1
    assert narrowed[0].search_request == min(r.search_request for r in shaped.collect())


def test_retired_after_reindexing(spark, lookups, scratch):
    from lawsift.plans import suggestions as P

    before, after = dt.datetime(2026, 3, 1), dt.datetime(2026, 9, 1)
    rows = [
        (1, 1, 1, "d", None, before, [("section", "V", "a1"), ("section", "II.5", "a2")]),
        (1, 1, 1, "d", None, after, [("section", "V", "a1")]),
        (2, 1, 1, "d", None, before, [("section", "X", "a1")]),
    ]
    spark.createDataFrame(rows, DOC_SCHEMA).write.parquet(f"{scratch}/law_documents.parquet")
    for name, df in zip(["roman_numerals", "law_weights", "doc_name_templates", "phrase_dictionary"], lookups):
        df.write.parquet(f"{scratch}/{name}.parquet")
    retired = P.retired_suggestions(spark, scratch).collect()
    assert [(r.doc_id, r.anchor, r.search_request) for r in retired] == [(1, "a2", "раздел 2.5 test")]
    fresh = P.new_suggestions(spark, scratch).collect()
    assert fresh == []


def test_unreadable_index_fails_the_run(spark, lookups, scratch):
    from pyspark.errors import AnalysisException

    from lawsift.plans import suggestions as P

    for name, df in zip(["roman_numerals", "law_weights", "doc_name_templates", "phrase_dictionary"], lookups):
        df.write.parquet(f"{scratch}/{name}.parquet")
    with pytest.raises(AnalysisException):
        P.run_suggestion_job(spark, scratch, scratch + "/out")
