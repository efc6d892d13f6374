"""Reference SQL (DuckDB dialect) for the factoid update queries, using DuckDB's JSON functions."""

from __future__ import annotations

CLASSIFIED = """
msgs AS (
  SELECT DISTINCT ON (msg_partition, msg_offset) * FROM factoid_messages
  ORDER BY msg_partition, msg_offset
),
parsed AS (
  SELECT *, CASE WHEN msg_value IS NOT NULL AND json_valid(msg_value) THEN json_type(msg_value) END AS jt
  FROM msgs
),
elements AS (
  SELECT msg_partition, msg_offset,
         CAST(generate_subscripts(json_extract(msg_value, '$[*]'), 1) - 1 AS INTEGER) AS pos,
         unnest(json_extract(msg_value, '$[*]')) AS e
  FROM parsed WHERE jt = 'ARRAY'
),
bad_ids AS (
  SELECT DISTINCT msg_partition, msg_offset FROM elements
  WHERE NOT coalesce(json_type(e, '$.factoid_id') = 'BIGINT'
                     OR (json_type(e, '$.factoid_id') = 'UBIGINT'
                         AND TRY_CAST(json_extract_string(e, '$.factoid_id') AS UBIGINT) <= 9223372036854775807),
                     false)
),
classified AS (
  SELECT p.*,
         CASE WHEN p.msg_value IS NULL OR p.jt = 'NULL' THEN 'empty'
              WHEN p.jt IS NULL OR p.jt <> 'ARRAY' THEN 'malformed'
              WHEN json_array_length(p.msg_value) = 0 THEN 'empty'
              WHEN EXISTS (SELECT 1 FROM bad_ids b
                           WHERE b.msg_partition = p.msg_partition AND b.msg_offset = p.msg_offset)
                THEN 'missing_key'
         END AS reason
  FROM parsed p
),
records AS (
  SELECT c.msg_partition, c.msg_offset, e.pos, c.msg_key, c.msg_ts,
         CAST(json_extract(e.e, '$.factoid_id') AS BIGINT) AS factoid_id,
         CASE WHEN json_type(e.e, '$.kind') = 'VARCHAR' THEN e.e ->> '$.kind' END AS kind,
         CASE WHEN json_type(e.e, '$.text') = 'VARCHAR' THEN e.e ->> '$.text' END AS text,
         CASE WHEN json_type(e.e, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(e.e, '$.value') AS DOUBLE) END AS value
  FROM classified c JOIN elements e ON e.msg_partition = c.msg_partition AND e.msg_offset = c.msg_offset
  WHERE c.reason IS NULL
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


FACTOID_REJECTS_SQL = (
    _with(CLASSIFIED)
    + "\nSELECT msg_partition, msg_offset, msg_key, reason FROM classified WHERE reason IS NOT NULL"
)

FACTOID_RECORDS_SQL = _with(CLASSIFIED) + "\nSELECT * FROM records"

FACTOID_MESSAGE_COUNTS_SQL = (
    _with(CLASSIFIED)
    + """
SELECT msg_partition, msg_offset, CAST(json_array_length(msg_value) AS INTEGER) AS records
FROM classified WHERE jt = 'ARRAY' AND json_array_length(msg_value) > 0"""
)

FACTOID_STATE_SQL = (
    _with(CLASSIFIED)
    + """
SELECT DISTINCT ON (factoid_id) factoid_id, kind, text, value, msg_partition, msg_offset, msg_ts
FROM records
ORDER BY factoid_id, msg_offset DESC, msg_partition DESC, pos DESC"""
)

FACTOID_KEY_ACTIVITY_SQL = (
    _with(CLASSIFIED)
    + """,
per_key AS (
  SELECT msg_key, count(*) AS messages, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
         min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
  FROM classified GROUP BY msg_key
),
per_key_records AS (
  SELECT msg_key, count(*) AS records, count(DISTINCT factoid_id) AS factoids FROM records GROUP BY msg_key
)
SELECT k.msg_key, k.messages, k.rejected, coalesce(r.records, 0) AS records,
       coalesce(r.factoids, 0) AS factoids, k.first_ts, k.last_ts
FROM per_key k LEFT JOIN per_key_records r ON r.msg_key IS NOT DISTINCT FROM k.msg_key"""
)

FACTOID_VERSION_COUNTS_SQL = (
    _with(CLASSIFIED)
    + """
SELECT factoid_id, count(*) AS updates, count(DISTINCT (msg_partition, msg_offset)) AS messages,
       count(DISTINCT value) AS distinct_values, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM records GROUP BY factoid_id"""
)

DUPLICATE_DELIVERIES_SQL = """
SELECT msg_partition, msg_offset, count(*) AS deliveries,
       count(DISTINCT (msg_key, msg_value, msg_ts)) = 1 AS identical
FROM factoid_messages GROUP BY msg_partition, msg_offset HAVING count(*) > 1"""

FACTOID_HISTORY_SQL = (
    _with(CLASSIFIED)
    + """,
placed AS (
  SELECT *, row_number() OVER w AS n,
         kind IS DISTINCT FROM lag(kind) OVER w OR text IS DISTINCT FROM lag(text) OVER w
           OR value IS DISTINCT FROM lag(value) OVER w AS differs
  FROM records WINDOW w AS (PARTITION BY factoid_id ORDER BY msg_offset, msg_partition, pos)
),
numbered AS (
  SELECT *, CAST(sum(CASE WHEN n = 1 OR differs THEN 1 ELSE 0 END) OVER (PARTITION BY factoid_id ORDER BY n) AS INTEGER) AS version
  FROM placed
),
versions AS (
  SELECT factoid_id, version, arg_min(struct_pack(kind, text, value, msg_partition, msg_offset, msg_ts), n) AS f,
         count(*) AS records
  FROM numbered GROUP BY factoid_id, version
)
SELECT factoid_id, version, f.kind AS kind, f.text AS text, f.value AS value, records, f.msg_partition AS msg_partition,
       f.msg_offset AS msg_offset, f.msg_ts AS changed_at,
       lead(f.msg_ts) OVER (PARTITION BY factoid_id ORDER BY version) AS replaced_at
FROM versions"""
)
