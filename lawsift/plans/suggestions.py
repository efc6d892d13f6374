"""Suggestion jobs and reports over a folder of tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame. The jobs
(``build_suggestions``, ``publish_suggestions``, ``suggestion_run_count``,
``new_suggestions``) also write their tables under the session's shared folder and
return what they wrote, read back, so the result is cut from the lineage of the run.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from lawsift import schemas
from lawsift.operators import law_index as L
from lawsift.operators import suggestions as S
from lawsift.operators.common import bounded_broadcast, spread
from lawsift.session import run_dir
from lawsift.sources import sinks
from lawsift.sources.tables import load_suggestion_lookups, read_table, read_written

PROCEDURE_TYPE = "law_article"
CONSUMER_TYPE = "send_to_analyze"
MODIFIED_FIELD = "sent_to_analyze"

# Incremental runs compare against an earlier run over documents indexed before this instant.
DEFAULT_CUTOFF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
# Law documents in force on this date are read for a dated run.
DEFAULT_RUN_DATE = dt.date(2026, 12, 1)


class Lookups(NamedTuple):
    """The suggestion lookups as the operators use them (numerals keyed by spelling)."""

    numerals: DataFrame
    weights: DataFrame
    templates: DataFrame
    dictionary: DataFrame


def lookups(spark: SparkSession, tables_dir: str) -> Lookups:
    """The four lookups, loaded whole; each is broadcast only after its size is checked."""
    raw = load_suggestion_lookups(spark, tables_dir)
    marked = bounded_broadcast(
        numerals=S.numeral_index(raw.romans),
        weights=raw.weights,
        templates=raw.templates,
        dictionary=raw.dictionary,
    )
    return Lookups(**marked)


def law_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The law-document index, read with its declared schema."""
    return read_table(spark, tables_dir, "law_documents")


def _fanout_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Law documents spread over the cluster before headings multiply them."""
    return spread(law_documents(spark, tables_dir))


def _headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.heading_rows(_fanout_documents(spark, tables_dir))


def heading_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per heading of every law document."""
    return _headers(spark, tables_dir)


def numbering_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headings once per numbering spelling used by suggestions."""
    lk = lookups(spark, tables_dir)
    return S.numbering_variants(_headers(spark, tables_dir), lk.numerals)


def mixed_numbering_rewrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct mixed numberings with their Roman symbol, value and rewrite."""
    lk = lookups(spark, tables_dir)
    return S.mixed_numbering_rewrites(_headers(spark, tables_dir), lk.numerals)


def weighted_headings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbering variants with every publication weight of their law group."""
    lk = lookups(spark, tables_dir)
    variants = S.numbering_variants(_headers(spark, tables_dir), lk.numerals)
    return S.weighted_headings(variants, lk.weights)


def rendered_doc_names(
    spark: SparkSession, tables_dir: str, suggestion_type: int = S.DEFAULT_SUGGESTION_TYPE
) -> DataFrame:
    """Weighted headings with the display name from their document-name template."""
    lk = lookups(spark, tables_dir)
    variants = S.numbering_variants(_headers(spark, tables_dir), lk.numerals)
    return S.rendered_doc_names(S.weighted_headings(variants, lk.weights), lk.templates, suggestion_type)


def _phrases(
    spark: SparkSession, tables_dir: str, suggestion_type: int = S.DEFAULT_SUGGESTION_TYPE, docs: DataFrame | None = None
) -> DataFrame:
    lk = lookups(spark, tables_dir)
    docs = _fanout_documents(spark, tables_dir) if docs is None else docs
    variants = S.numbering_variants(S.heading_rows(docs), lk.numerals)
    named = S.rendered_doc_names(S.weighted_headings(variants, lk.weights), lk.templates, suggestion_type)
    return S.phrase_expansions(named, lk.dictionary)


def phrase_expansions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search phrase of every named heading, with the dot-penalised weight."""
    return _phrases(spark, tables_dir)


def suggestions(
    spark: SparkSession,
    tables_dir: str,
    suggestion_type_id: int = S.DEFAULT_SUGGESTION_TYPE,
    docs: DataFrame | None = None,
) -> DataFrame:
    """Deduplicated suggestions with content ids, as a lazy plan (nothing written)."""
    phrased = _phrases(spark, tables_dir, suggestion_type_id, docs)
    return S.with_suggestion_id(S.dedupe_suggestions(S.shape_suggestions(phrased, suggestion_type_id)))


def suggestion_duplicate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggestions produced more than once before de-duplication."""
    return S.suggestion_duplicate_counts(_phrases(spark, tables_dir))


def unmatched_headings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headings that yield no suggestion, with the stage that drops them."""
    lk = lookups(spark, tables_dir)
    return S.unmatched_headings(_headers(spark, tables_dir), lk.weights, lk.templates, lk.dictionary)


def unconverted_numerals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roman-looking numberings without an Arabic spelling, with heading counts."""
    lk = lookups(spark, tables_dir)
    return S.unconverted_numerals(_headers(spark, tables_dir), lk.numerals)


def suggestions_per_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggestion count, documents and weights per publication."""
    return S.suggestions_per_publication(suggestions(spark, tables_dir))


def document_suggestion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggestions, distinct phrases, anchors and top weight per law document."""
    return S.document_suggestion_counts(suggestions(spark, tables_dir))


def distinct_search_requests_per_pub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct search phrases per publication."""
    return S.distinct_search_requests_per_pub(_phrases(spark, tables_dir))


def ambiguous_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search phrases leading to several documents within one publication."""
    return S.ambiguous_search_requests(suggestions(spark, tables_dir))


def autocomplete_completions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Write the table that autocomplete looks prefixes up in, and return it."""
    path = f"{run_dir(spark, 'completions')}/completions"
    sinks.write_table(S.autocomplete_completions(suggestions(spark, tables_dir), k), path)
    return spark.read.parquet(path)


def law_document_scan(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Law documents of weighted groups that are in force on ``run_date``."""
    raw = load_suggestion_lookups(spark, tables_dir)
    weights = bounded_broadcast(weights=raw.weights.select("group_id"))["weights"]
    return L.scan_law_documents(law_documents(spark, tables_dir), weights, run_date)


def current_law_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest indexed version of every law document."""
    return L.current_law_documents(law_documents(spark, tables_dir))


def reindexed_heading_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose latest re-indexing changed how many headings they have."""
    return L.reindexed_heading_changes(law_documents(spark, tables_dir))


def law_group_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, headings and weight fan-out per law group."""
    raw = load_suggestion_lookups(spark, tables_dir)
    return L.law_group_profile(law_documents(spark, tables_dir), raw.weights)


# ---------------------------------------------------------------------------------------
# The suggestion job: compute, write, publish, record.


def payloads(suggestion_rows: DataFrame) -> DataFrame:
    """Outgoing messages: the suggestion as a JSON object, tagged with procedure and consumer."""
    body = F.to_json(F.struct(*S.SUGGESTION_COLUMNS), {"ignoreNullFields": "false"})
    return suggestion_rows.select(
        "id",
        F.lit(PROCEDURE_TYPE).alias("procedure_type"),
        F.lit(CONSUMER_TYPE).alias("consumer_type"),
        body.alias("value"),
    )


class SuggestionRun(NamedTuple):
    """Outputs of one suggestion run and how many suggestions it produced.

    ``produced_path`` holds this run's own suggestions: the whole table after a full run,
    the added rows after an incremental one.
    """

    suggestions_path: str
    produced_path: str
    payloads_path: str
    run_history_path: str
    count: int


def run_suggestion_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    suggestion_type_id: int = S.DEFAULT_SUGGESTION_TYPE,
    run_date: dt.date | None = None,
    payload_format: str = "parquet",
    payload_options: dict[str, str] | None = None,
    incremental: bool = False,
) -> SuggestionRun:
    """Run the whole suggestion job.

    Reads law documents (optionally only those in force on ``run_date``), writes the
    suggestions table, publishes one payload per suggestion and appends the run's
    suggestion count to the run history. The count is observed while the table is
    written, so it costs no extra pass.

    A full run replaces the suggestions table. An ``incremental`` run publishes and counts
    only suggestions that the table lacks, and appends them to it. They join the table
    last, so a run that fails before is repeated as a whole.
    """
    docs = law_documents(spark, tables_dir)
    if run_date is not None:
        docs = law_document_scan(spark, tables_dir, run_date)
    rows = suggestions(spark, tables_dir, suggestion_type_id, docs)
    observed = Observation("suggestions")
    table = f"{out_dir}/suggestions"
    produced = table
    if incremental:
        known = read_written(spark, table, schemas.SUGGESTIONS).select("id")
        rows = rows.join(known, "id", "left_anti")
        produced = run_dir(spark, "added-suggestions")
    sinks.write_table(rows.observe(observed, F.count(F.lit(1)).alias("rows")), produced)
    count = int(observed.get["rows"])
    written = spark.read.parquet(produced)
    sink = f"{out_dir}/payloads"
    sinks.write_messages(payloads(written), sink, payload_format, **(payload_options or {}))
    history = f"{out_dir}/run_history"
    sinks.append_run_count(spark, history, PROCEDURE_TYPE, MODIFIED_FIELD, count)
    if incremental:
        sinks.write_table(written, table, mode="append")
    return SuggestionRun(table, produced, sink, history, count)


def build_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the suggestion job and return the suggestions table it wrote."""
    run = run_suggestion_job(spark, tables_dir, run_dir(spark, "suggestions"))
    return spark.read.parquet(run.suggestions_path).select(*S.SUGGESTION_COLUMNS)


def publish_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the suggestion job and return the payloads it published."""
    run = run_suggestion_job(spark, tables_dir, run_dir(spark, "suggestions"))
    return spark.read.parquet(run.payloads_path)


def suggestion_run_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the suggestion job and return the run-history row it appended."""
    run = run_suggestion_job(spark, tables_dir, run_dir(spark, "suggestions"))
    return spark.read.parquet(run.run_history_path).select("procedure_type", "modified_field", "suggestion_count")


def retired_suggestions(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Suggestions to withdraw from the search index after re-indexing.

    Compares two snapshots of the index, each holding the latest version of every
    document: as of ``cutoff`` (versions indexed before it) and now. Suggestions the
    earlier snapshot produced that the current one no longer produces are returned --
    typically headings lost when a document was re-indexed.
    """
    docs = law_documents(spark, tables_dir)
    earlier_docs = L.current_law_documents(docs.where(F.col("indexed_at") < F.lit(cutoff)))
    earlier = suggestions(spark, tables_dir, docs=earlier_docs)
    current = suggestions(spark, tables_dir, docs=L.current_law_documents(docs)).select("id")
    return earlier.join(current, "id", "left_anti").select(*S.SUGGESTION_COLUMNS)


def new_suggestions(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Incremental run: suggestions that an earlier run (documents indexed before ``cutoff``) lacks.

    The earlier run is written to the suggestions table first; an incremental run then
    reads its ids and appends only the new suggestions, which are returned.
    """
    out_dir = run_dir(spark, "incremental")
    docs = law_documents(spark, tables_dir)
    earlier = suggestions(spark, tables_dir, docs=docs.where(F.col("indexed_at") < F.lit(cutoff)))
    sinks.write_table(earlier, f"{out_dir}/suggestions")
    run = run_suggestion_job(spark, tables_dir, out_dir, incremental=True)
    return spark.read.parquet(run.produced_path).select(*S.SUGGESTION_COLUMNS)
