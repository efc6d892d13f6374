"""Reference SQL (DuckDB dialect) for the assembly queries that plain SQL can state.

The XML checks and the splice fold are not restated here; tests check them against an
independent DOM model instead.
"""

from __future__ import annotations

ELIGIBLE = """
eligible AS (
  SELECT l.* FROM links l
  WHERE l.link_type_id IN (SELECT link_type_id FROM link_types WHERE is_part)
    AND l.link_type_id <> 148
    AND NOT (l.link_type_id = 150 AND l.module_to = 18)
)"""

PARTS = """
parts AS (
  SELECT module_id, id, coalesce(xml_content, content) AS body, coalesce(top_text, doc_name) AS title
  FROM part_docs
)"""

CHILDREN = """
children AS (
  SELECT e.module_from AS module_id, e.id_from AS id, e.link_id, e.num, e.module_to, e.id_to,
         concat_ws('', replace(p.title, '<toptext',
                               '<toptext><childtoptextremove num="' || CAST(e.num AS VARCHAR) || '"/>'),
                   p.body) AS fragment
  FROM eligible e
  JOIN parts p ON p.module_id = e.module_to AND p.id = e.id_to
  WHERE EXISTS (SELECT 1 FROM root_docs r WHERE r.module_id = e.module_from AND r.id = e.id_from)
)"""

GRANDCHILDREN = """
grandchildren AS (
  SELECT e1.module_from AS module_id, e1.id_from AS id, e1.link_id AS first_link_id,
         e2.link_id, e2.num, e2.module_to, e2.id_to,
         concat_ws('', replace(p.title, '<toptext',
                               '<toptext><childtoptextremove num="' || CAST(e2.num AS VARCHAR) || '"/>'),
                   p.body) AS fragment
  FROM eligible e1
  JOIN eligible e2 ON e2.module_from = e1.module_to AND e2.id_from = e1.id_to
  JOIN parts p ON p.module_id = e2.module_to AND p.id = e2.id_to
  WHERE EXISTS (SELECT 1 FROM root_docs r WHERE r.module_id = e1.module_from AND r.id = e1.id_from)
)"""

FRAGMENTS = """
fragments AS (
  SELECT module_id, id, 1 AS level, num, module_to, id_to FROM children
  UNION ALL
  SELECT module_id, id, 2 AS level, num, module_to, id_to FROM grandchildren
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


ELIGIBLE_LINKS_SQL = _with(ELIGIBLE) + "\nSELECT * FROM eligible"

RESOLVED_PARTS_SQL = _with(PARTS) + "\nSELECT * FROM parts"

CHILD_FRAGMENTS_SQL = _with(ELIGIBLE, PARTS, CHILDREN) + "\nSELECT * FROM children"

GRANDCHILD_FRAGMENTS_SQL = _with(ELIGIBLE, PARTS, GRANDCHILDREN) + "\nSELECT * FROM grandchildren"

ORDERED_FRAGMENTS_SQL = (
    _with(ELIGIBLE, PARTS, CHILDREN, GRANDCHILDREN, FRAGMENTS)
    + """
SELECT module_id, id,
       CAST(row_number() OVER (PARTITION BY module_id, id ORDER BY level, num, module_to, id_to) AS INTEGER)
         AS rank,
       level, num, module_to, id_to
FROM fragments WHERE num IS NOT NULL"""
)

TWO_HOP_PATH_COUNTS_SQL = (
    _with(ELIGIBLE, PARTS, CHILDREN, GRANDCHILDREN, FRAGMENTS)
    + """
SELECT r.module_id, r.id,
       (SELECT count(*) FROM fragments f WHERE f.module_id = r.module_id AND f.id = r.id AND f.level = 1)
         AS children,
       (SELECT count(*) FROM fragments f WHERE f.module_id = r.module_id AND f.id = r.id AND f.level = 2)
         AS grandchildren
FROM root_docs r"""
)

LINK_HUB_FANOUT_SQL = (
    _with(ELIGIBLE)
    + """
SELECT CAST(row_number() OVER (ORDER BY incoming DESC, module_to, id_to) AS INTEGER) AS rank,
       module_to, id_to, incoming
FROM (SELECT module_to, id_to, count(*) AS incoming FROM eligible GROUP BY module_to, id_to) t
ORDER BY incoming DESC, module_to, id_to
LIMIT 20"""
)

DANGLING_LINKS_SQL = (
    _with(ELIGIBLE)
    + """
SELECT e.*, EXISTS (SELECT 1 FROM root_docs r WHERE r.module_id = e.module_from AND r.id = e.id_from)
         AS from_root
FROM eligible e
WHERE NOT EXISTS (SELECT 1 FROM part_docs p WHERE p.module_id = e.module_to AND p.id = e.id_to)"""
)
