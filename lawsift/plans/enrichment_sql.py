"""Reference SQL (DuckDB dialect) for the enrichment queries."""

from __future__ import annotations

from lawsift.plans.updates_sql import FACTOID_STATE_SQL

FIRSTS = """
firsts AS (
  SELECT module_id, doc_id, language, pub_id, min(ord) AS first_ord,
         arg_min_null(popular, ord) AS popular
  FROM pub_stats WHERE pub_id IN (SELECT pub_id FROM pubs)
  GROUP BY module_id, doc_id, language, pub_id
)"""

LANGUAGE_PUB_STATS_SQL = """
SELECT * FROM pub_stats WHERE language = 'ru' AND pub_id IN (SELECT pub_id FROM pubs)"""

FIRST_STAT_PER_PUB_SQL = "WITH " + FIRSTS + "\nSELECT * FROM firsts"

STATS_COVERAGE_BY_LANGUAGE_SQL = """
WITH docs AS (SELECT DISTINCT module_id, doc_id FROM law_documents),
flagged AS (
  SELECT s.*, s.pub_id IN (SELECT pub_id FROM pubs) AS pub_known,
         EXISTS (SELECT 1 FROM docs d WHERE d.module_id = s.module_id AND d.doc_id = s.doc_id) AS doc_known
  FROM pub_stats s
)
SELECT language, count(*) AS stat_rows, count(*) FILTER (WHERE NOT pub_known) AS unknown_pub_rows,
       count(*) FILTER (WHERE NOT doc_known) AS unknown_doc_rows,
       count(DISTINCT (module_id, doc_id)) FILTER (WHERE pub_known AND doc_known) AS covered_documents
FROM flagged GROUP BY language"""

PUBLICATION_POPULARITY_SUMMARY_SQL = (
    "WITH "
    + FIRSTS
    + """
SELECT pub_id, language, count(*) AS documents, count(popular) AS valued,
       sum(popular) AS total_popular, avg(popular) AS avg_popular, max(popular) AS max_popular
FROM firsts GROUP BY pub_id, language"""
)

ENRICH_DOCUMENTS_SQL = (
    "WITH "
    + FIRSTS
    + """,
docs AS (SELECT DISTINCT module_id, doc_id FROM law_documents),
w AS (SELECT max(pub_id) AS w FROM pubs),
ru AS (SELECT module_id, doc_id, map(list(pub_id), list(popular)) AS m FROM firsts WHERE language = 'ru'
       GROUP BY module_id, doc_id)
SELECT d.module_id, d.doc_id,
       list_transform(range(0, (SELECT w FROM w) + 1), lambda i: CAST(ru.m[CAST(i AS INTEGER)] AS DOUBLE))
         AS pub_popular
FROM docs d LEFT JOIN ru ON ru.module_id = d.module_id AND ru.doc_id = d.doc_id"""
)

TOP_DOCUMENTS_PER_PUBLICATION_SQL = (
    "WITH "
    + FIRSTS
    + """
SELECT pub_id, language, CAST(rank AS INTEGER) AS rank, module_id, doc_id, popular
FROM (SELECT *, row_number() OVER (PARTITION BY pub_id, language
                                   ORDER BY popular DESC, module_id, doc_id) AS rank
      FROM firsts WHERE popular IS NOT NULL AND NOT isnan(popular)) t
WHERE rank <= 10"""
)

BUILD_SEARCH_DOCUMENTS_SQL = f"""
WITH latest AS (
  SELECT DISTINCT ON (module_id, doc_id) * FROM law_documents ORDER BY module_id, doc_id, indexed_at DESC
),
indexed AS (
  SELECT * FROM latest l
  WHERE NOT EXISTS (SELECT 1 FROM law_removals r
                    WHERE r.module_id = l.module_id AND r.doc_id = l.doc_id AND r.removed_at >= l.indexed_at)
),
popular AS ({ENRICH_DOCUMENTS_SQL}),
state AS ({FACTOID_STATE_SQL}),
keys AS (SELECT DISTINCT msg_partition, msg_offset, msg_key FROM factoid_messages),
known AS (
  SELECT msg_key, list(struct_pack(factoid_id, kind, text, value) ORDER BY factoid_id) AS factoids
  FROM state JOIN keys USING (msg_partition, msg_offset) GROUP BY msg_key
)
SELECT i.module_id, i.doc_id, i.group_id, i.doc_name, i.valid_from, i.header_anchors, p.pub_popular,
       coalesce(k.factoids, []) AS factoids
FROM indexed i
JOIN popular p ON p.module_id = i.module_id AND p.doc_id = i.doc_id
LEFT JOIN known k ON k.msg_key = 'doc:' || i.module_id || ':' || i.doc_id"""
