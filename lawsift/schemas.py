"""Declared schemas for every table the jobs read. Nothing is inferred at run time."""

from __future__ import annotations

from pyspark.sql import types as T

HEADING = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("special_numbering", T.StringType()),
        T.StructField("anchor", T.StringType()),
    ]
)

LAW_DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("module_id", T.IntegerType()),
        T.StructField("group_id", T.IntegerType()),
        T.StructField("doc_name", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("indexed_at", T.TimestampType()),
        T.StructField("header_anchors", T.ArrayType(HEADING)),
    ]
)

LAW_REMOVALS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("module_id", T.IntegerType()),
        T.StructField("removed_at", T.TimestampType()),
    ]
)

ROMAN_NUMERALS = T.StructType(
    [
        T.StructField("ord", T.IntegerType()),
        T.StructField("roman", T.StringType()),
        T.StructField("arabic", T.IntegerType()),
    ]
)

LAW_WEIGHTS = T.StructType(
    [
        T.StructField("group_id", T.IntegerType()),
        T.StructField("pub_id", T.IntegerType()),
        T.StructField("request_count", T.LongType()),
        T.StructField("long_name", T.StringType()),
        T.StructField("short_name", T.StringType()),
    ]
)

DOC_NAME_TEMPLATES = T.StructType(
    [
        T.StructField("suggestion_type", T.IntegerType()),
        T.StructField("alias", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("doc_type_id", T.IntegerType()),
    ]
)

PHRASE_DICTIONARY = T.StructType(
    [
        T.StructField("type_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ]
)

ROOT_DOCS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("module_id", T.IntegerType()),
        T.StructField("xml_content", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

PART_DOCS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("module_id", T.IntegerType()),
        T.StructField("xml_content", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("top_text", T.StringType()),
        T.StructField("doc_name", T.StringType()),
    ]
)

LINKS = T.StructType(
    [
        T.StructField("link_id", T.LongType()),
        T.StructField("module_from", T.IntegerType()),
        T.StructField("id_from", T.LongType()),
        T.StructField("module_to", T.IntegerType()),
        T.StructField("id_to", T.LongType()),
        T.StructField("link_type_id", T.IntegerType()),
        T.StructField("num", T.IntegerType()),
    ]
)

LINK_TYPES = T.StructType(
    [
        T.StructField("link_type_id", T.IntegerType()),
        T.StructField("is_part", T.BooleanType()),
        T.StructField("name", T.StringType()),
    ]
)

PUBS = T.StructType(
    [
        T.StructField("pub_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ]
)

PUB_STATS = T.StructType(
    [
        T.StructField("ord", T.LongType()),
        T.StructField("module_id", T.IntegerType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("language", T.StringType()),
        T.StructField("pub_id", T.IntegerType()),
        T.StructField("popular", T.DoubleType()),
    ]
)

FACTOID_MESSAGES = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("msg_ts", T.TimestampType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "law_documents": LAW_DOCUMENTS,
    "law_removals": LAW_REMOVALS,
    "roman_numerals": ROMAN_NUMERALS,
    "law_weights": LAW_WEIGHTS,
    "doc_name_templates": DOC_NAME_TEMPLATES,
    "phrase_dictionary": PHRASE_DICTIONARY,
    "root_docs": ROOT_DOCS,
    "part_docs": PART_DOCS,
    "links": LINKS,
    "link_types": LINK_TYPES,
    "pubs": PUBS,
    "pub_stats": PUB_STATS,
    "factoid_messages": FACTOID_MESSAGES,
}

# Output of the suggestion job, in column order.
SUGGESTIONS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("pub_id", T.IntegerType()),
        T.StructField("pub_div_id", T.IntegerType()),
        T.StructField("search_request", T.StringType()),
        T.StructField("request_count", T.LongType()),
        T.StructField("suggestion_type_id", T.IntegerType()),
        T.StructField("module_id", T.IntegerType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("anchor", T.StringType()),
        T.StructField("doc_name", T.StringType()),
        T.StructField("group_id", T.IntegerType()),
        T.StructField("navigate_type_id", T.IntegerType()),
    ]
)
