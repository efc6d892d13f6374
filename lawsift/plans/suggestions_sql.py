"""Reference SQL (DuckDB dialect) stating what each suggestion query returns.

Tests run these over the same Parquet tables, registered as views under their own
names, and compare the rows with the Spark jobs. They restate the rules one stage at a
time; the jobs themselves never run them.
"""

from __future__ import annotations

HEADINGS = """
headings AS (
  SELECT module_id, doc_id, group_id, indexed_at, pos,
         e.type AS type, e.special_numbering AS special_numbering, e.anchor AS anchor
  FROM (SELECT module_id, doc_id, group_id, indexed_at,
               CAST(generate_subscripts(header_anchors, 1) - 1 AS INTEGER) AS pos,
               unnest(header_anchors) AS e
        FROM law_documents) t
)"""

NUMERALS = """
numerals AS (
  SELECT lower(roman) AS roman_key, arabic, ord FROM roman_numerals WHERE roman IS NOT NULL
),
first_numerals AS (
  SELECT roman_key, arg_min(arabic, ord) AS first_arabic FROM numerals GROUP BY roman_key
)"""

FLAGGED = """
flagged AS (
  SELECT *,
         coalesce(regexp_matches(special_numbering, '[0-9]')
                  AND regexp_matches(lower(special_numbering), '[ivxlc]'), false) AS mixed,
         regexp_replace(lower(special_numbering), '[^ivxlc]', '', 'g') AS symbol
  FROM headings
),
rewrites AS (
  SELECT f.*, fn.first_arabic AS arabic,
         CASE WHEN fn.first_arabic IS NOT NULL
              THEN replace(lower(f.special_numbering), f.symbol, CAST(fn.first_arabic AS VARCHAR))
              ELSE f.special_numbering END AS rewritten
  FROM flagged f LEFT JOIN first_numerals fn ON f.symbol = fn.roman_key
  WHERE f.mixed
)"""

VARIANTS = """
variants AS (
  SELECT module_id, doc_id, group_id, indexed_at, pos, type, special_numbering, anchor
  FROM flagged WHERE NOT mixed
  UNION ALL
  SELECT f.module_id, f.doc_id, f.group_id, f.indexed_at, f.pos, f.type,
         CAST(n.arabic AS VARCHAR), f.anchor
  FROM flagged f JOIN numerals n ON lower(f.special_numbering) = n.roman_key
  WHERE NOT f.mixed
  UNION ALL
  SELECT module_id, doc_id, group_id, indexed_at, pos, type, rewritten, anchor FROM rewrites
  UNION ALL
  SELECT module_id, doc_id, group_id, indexed_at, pos, type, rewritten, anchor FROM rewrites
)"""

WEIGHTED = """
weighted AS (
  SELECT v.module_id, v.doc_id, v.group_id, v.indexed_at, v.pos, v.type, v.special_numbering,
         v.anchor, w.pub_id, w.request_count, w.long_name, w.short_name
  FROM variants v JOIN law_weights w ON v.group_id = w.group_id
)"""

RENDERED = """
rendered AS (
  SELECT w.*, t.doc_type_id,
         replace(replace(t.value, '%NUMBER%', coalesce(w.special_numbering, '')),
                 '%LONGNAME%',
                 coalesce(upper(substring(w.long_name, 1, 1)) || substring(w.long_name, 2), '')) AS doc_name
  FROM weighted w JOIN doc_name_templates t
    ON t.suggestion_type = 4 AND t.value IS NOT NULL AND upper(w.type) = upper(t.alias)
)"""

PHRASED = """
phrased_raw AS (
  SELECT r.module_id, r.doc_id, r.group_id, r.pos, r.anchor, r.pub_id, r.doc_name,
         replace(replace(replace(p.name, '%NUMBER%', coalesce(r.special_numbering, '')),
                         '%LONGNAME%', coalesce(r.long_name, '')),
                 '%SHORTNAME%', coalesce(r.short_name, '')) AS search_request,
         r.request_count AS weight
  FROM rendered r JOIN phrase_dictionary p ON p.type_id = r.doc_type_id AND p.name IS NOT NULL
),
phrased AS (
  SELECT module_id, doc_id, group_id, pos, anchor, pub_id, doc_name, search_request,
         CAST(weight - (length(search_request) - length(replace(search_request, '.', ''))) AS BIGINT)
           AS request_count
  FROM phrased_raw
)"""


def _piece(col: str) -> str:
    text = f"CAST({col} AS VARCHAR)"
    return f"coalesce(CAST(length({text}) AS VARCHAR) || ':' || {text}, '~')"


_CONTENT = [
    "pub_id",
    "pub_div_id",
    "search_request",
    "request_count",
    "suggestion_type_id",
    "module_id",
    "doc_id",
    "anchor",
    "doc_name",
    "group_id",
    "navigate_type_id",
]

SUGGESTIONS = (
    """
shaped AS (
  SELECT DISTINCT pub_id, CAST(0 AS INTEGER) AS pub_div_id, search_request, request_count,
         CAST(4 AS INTEGER) AS suggestion_type_id, module_id, doc_id, anchor, doc_name, group_id,
         CAST(2 AS INTEGER) AS navigate_type_id
  FROM phrased
),
suggestions AS (
  SELECT sha256(concat_ws('|', """
    + ", ".join(_piece(c) for c in _CONTENT)
    + """)) AS id, *
  FROM shaped
)"""
)


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_CHAIN = [HEADINGS, NUMERALS, FLAGGED, VARIANTS, WEIGHTED, RENDERED, PHRASED]

HEADING_ROWS_SQL = _with(HEADINGS) + "\nSELECT * FROM headings"

MIXED_NUMBERING_REWRITES_SQL = (
    _with(HEADINGS, NUMERALS, FLAGGED)
    + "\nSELECT DISTINCT special_numbering, symbol, arabic, rewritten FROM rewrites"
)

NUMBERING_VARIANTS_SQL = _with(HEADINGS, NUMERALS, FLAGGED, VARIANTS) + "\nSELECT * FROM variants"

WEIGHTED_HEADINGS_SQL = _with(HEADINGS, NUMERALS, FLAGGED, VARIANTS, WEIGHTED) + "\nSELECT * FROM weighted"

RENDERED_DOC_NAMES_SQL = (
    _with(HEADINGS, NUMERALS, FLAGGED, VARIANTS, WEIGHTED, RENDERED) + "\nSELECT * FROM rendered"
)

PHRASE_EXPANSIONS_SQL = _with(*_CHAIN) + "\nSELECT * FROM phrased"

BUILD_SUGGESTIONS_SQL = (
    _with(*_CHAIN, SUGGESTIONS)
    + """
SELECT id, pub_id, pub_div_id, search_request, request_count, suggestion_type_id, module_id,
       doc_id, anchor, doc_name, group_id, navigate_type_id
FROM suggestions"""
)

SUGGESTION_DUPLICATE_COUNTS_SQL = (
    _with(*_CHAIN)
    + """
SELECT pub_id, search_request, request_count, module_id, doc_id, anchor, doc_name, group_id,
       count(*) AS copies
FROM phrased
GROUP BY ALL
HAVING count(*) > 1"""
)

SUGGESTIONS_PER_PUBLICATION_SQL = (
    _with(*_CHAIN, SUGGESTIONS)
    + """
SELECT pub_id, count(*) AS suggestions, count(DISTINCT (module_id, doc_id)) AS documents,
       CAST(sum(request_count) AS BIGINT) AS total_weight, min(request_count) AS min_weight,
       max(request_count) AS max_weight
FROM suggestions GROUP BY pub_id"""
)

DOCUMENT_SUGGESTION_COUNTS_SQL = (
    _with(*_CHAIN, SUGGESTIONS)
    + """
SELECT module_id, doc_id, count(*) AS suggestions, count(DISTINCT search_request) AS distinct_requests,
       count(DISTINCT anchor) AS anchors, max(request_count) AS max_weight
FROM suggestions GROUP BY module_id, doc_id"""
)

SUGGESTION_RUN_COUNT_SQL = (
    _with(*_CHAIN, SUGGESTIONS)
    + """
SELECT 'law_article' AS procedure_type, 'sent_to_analyze' AS modified_field,
       count(*) AS suggestion_count
FROM suggestions"""
)

UNMATCHED_HEADINGS_SQL = (
    _with(HEADINGS)
    + """,
usable AS (
  SELECT upper(alias) AS alias_key, doc_type_id FROM doc_name_templates
  WHERE suggestion_type = 4 AND value IS NOT NULL
),
type_outcome AS (
  SELECT u.alias_key,
         bool_or(EXISTS (SELECT 1 FROM phrase_dictionary p
                         WHERE p.type_id = u.doc_type_id AND p.name IS NOT NULL)) AS phrased
  FROM usable u GROUP BY u.alias_key
)
SELECT h.module_id, h.doc_id, h.indexed_at, h.pos, h.type, h.special_numbering,
       CASE WHEN h.group_id IS NULL
                 OR NOT EXISTS (SELECT 1 FROM law_weights w WHERE w.group_id = h.group_id)
              THEN 'no_weight'
            WHEN o.alias_key IS NULL THEN 'no_template'
            ELSE 'no_phrase' END AS reason
FROM headings h LEFT JOIN type_outcome o ON upper(h.type) = o.alias_key
WHERE h.group_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM law_weights w WHERE w.group_id = h.group_id)
   OR o.alias_key IS NULL
   OR NOT o.phrased"""
)

UNCONVERTED_NUMERALS_SQL = (
    _with(HEADINGS, NUMERALS)
    + """
SELECT h.special_numbering, count(*) AS headings
FROM headings h
WHERE h.special_numbering IS NOT NULL
  AND regexp_matches(lower(h.special_numbering), '[ivxlc]')
  AND NOT EXISTS (SELECT 1 FROM numerals n WHERE n.roman_key = lower(h.special_numbering))
  AND NOT (regexp_matches(h.special_numbering, '[0-9]')
           AND EXISTS (SELECT 1 FROM first_numerals f
                       WHERE f.roman_key = regexp_replace(lower(h.special_numbering), '[^ivxlc]', '', 'g')
                         AND f.first_arabic IS NOT NULL))
GROUP BY h.special_numbering"""
)

LAW_DOCUMENT_SCAN_SQL = """
SELECT d.* FROM law_documents d
WHERE d.group_id IN (SELECT group_id FROM law_weights WHERE group_id IS NOT NULL)
  AND (d.valid_from IS NULL OR d.valid_from <= DATE '2026-12-01')"""

CURRENT_LAW_DOCUMENTS_SQL = """
SELECT DISTINCT ON (module_id, doc_id) *
FROM law_documents
ORDER BY module_id, doc_id, indexed_at DESC"""

_BUILD_SELECT = _with(*_CHAIN, SUGGESTIONS) + "\nSELECT * FROM suggestions"

NEW_SUGGESTIONS_SQL = f"""
WITH current_run AS ({_BUILD_SELECT}),
earlier_run AS ({_BUILD_SELECT.replace(
    "FROM law_documents",
    "FROM (SELECT * FROM law_documents WHERE indexed_at < TIMESTAMPTZ '2026-07-01 00:00:00+00') ld",
)})
SELECT c.* FROM current_run c
WHERE NOT EXISTS (SELECT 1 FROM earlier_run e WHERE e.id = c.id)"""

RETIRED_SUGGESTIONS_SQL = f"""
WITH current_run AS ({_BUILD_SELECT.replace(
    "FROM law_documents",
    "FROM (SELECT DISTINCT ON (module_id, doc_id) * FROM law_documents "
    "ORDER BY module_id, doc_id, indexed_at DESC) ld",
)}),
earlier_run AS ({_BUILD_SELECT.replace(
    "FROM law_documents",
    "FROM (SELECT DISTINCT ON (module_id, doc_id) * FROM law_documents "
    "WHERE indexed_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' "
    "ORDER BY module_id, doc_id, indexed_at DESC) ld",
)})
SELECT e.* FROM earlier_run e
WHERE NOT EXISTS (SELECT 1 FROM current_run c WHERE c.id = e.id)"""

REINDEXED_HEADING_CHANGES_SQL = """
WITH versions AS (
  SELECT DISTINCT module_id, doc_id, indexed_at, coalesce(len(header_anchors), 0) AS headings
  FROM law_documents
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY module_id, doc_id ORDER BY indexed_at DESC) AS rk,
         count(*) OVER (PARTITION BY module_id, doc_id) AS versions
  FROM versions
)
SELECT l.module_id, l.doc_id, l.versions, p.indexed_at AS previous_indexed_at,
       l.indexed_at AS latest_indexed_at, CAST(p.headings AS INTEGER) AS previous_headings,
       CAST(l.headings AS INTEGER) AS latest_headings, CAST(p.headings - l.headings AS INTEGER) AS lost_headings
FROM ranked l JOIN ranked p ON p.module_id = l.module_id AND p.doc_id = l.doc_id AND p.rk = 2
WHERE l.rk = 1 AND p.headings <> l.headings"""

LAW_GROUP_PROFILE_SQL = """
WITH per_group AS (
  SELECT group_id, count(DISTINCT (module_id, doc_id)) AS documents,
         CAST(sum(coalesce(len(header_anchors), 0)) AS BIGINT) AS headings
  FROM law_documents GROUP BY group_id
),
weights AS (
  SELECT group_id, count(*) AS weight_rows, count(DISTINCT pub_id) AS publications
  FROM law_weights GROUP BY group_id
)
SELECT g.group_id, g.documents, g.headings, coalesce(w.weight_rows, 0) AS weight_rows,
       coalesce(w.publications, 0) AS publications,
       CAST(g.headings * coalesce(w.weight_rows, 0) AS BIGINT) AS weighted_headings
FROM per_group g LEFT JOIN weights w ON w.group_id = g.group_id"""

AMBIGUOUS_SEARCH_REQUESTS_SQL = (
    _with(*_CHAIN, SUGGESTIONS)
    + """
SELECT pub_id, search_request, count(DISTINCT (module_id, doc_id)) AS documents, count(*) AS suggestions,
       max(request_count) AS max_weight
FROM suggestions GROUP BY pub_id, search_request
HAVING count(DISTINCT (module_id, doc_id)) > 1"""
)

AUTOCOMPLETE_COMPLETIONS_SQL = (
    _with(*_CHAIN, SUGGESTIONS)
    + """,
phrases AS (
  SELECT pub_id, search_request, max(request_count) AS request_count
  FROM suggestions GROUP BY pub_id, search_request
),
prefixes AS (
  SELECT pub_id, search_request, request_count, lower(search_request) AS folded,
         unnest(range(1, length(lower(search_request)) + 1)) AS chars
  FROM phrases
)
SELECT pub_id, substr(folded, 1, chars) AS prefix,
       CAST(row_number() OVER (PARTITION BY pub_id, substr(folded, 1, chars)
                               ORDER BY request_count DESC, search_request) AS INTEGER) AS rank,
       search_request, request_count
FROM prefixes QUALIFY rank <= 10"""
)
