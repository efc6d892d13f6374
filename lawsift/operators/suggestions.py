"""Suggestion operators: law headings -> numbering variants -> weighted, named, phrased suggestions.

Every lookup (numerals, weights, templates, phrases) is small and fixed-size, so each
stage is a broadcast hash join that keeps the headings where they are; the only
shuffle of the whole chain is the final de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lawsift.functions import text as X
from lawsift.operators.common import top_k_per_group

HEADING_COLUMNS = [
    "module_id",
    "doc_id",
    "group_id",
    "indexed_at",
    "pos",
    "type",
    "special_numbering",
    "anchor",
]

WEIGHT_COLUMNS = ["pub_id", "request_count", "long_name", "short_name"]

# The eleven content columns of a suggestion; its id is derived from them alone.
SUGGESTION_CONTENT = [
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

SUGGESTION_COLUMNS = ["id"] + SUGGESTION_CONTENT

# Fixed values of every suggestion record.
PUB_DIV_ID = 0
NAVIGATE_TYPE_ID = 2
DEFAULT_SUGGESTION_TYPE = 4


def heading_rows(docs: DataFrame) -> DataFrame:
    """One row per heading, with its 0-based position; null or empty lists give none."""
    return docs.select(
        "module_id",
        "doc_id",
        "group_id",
        "indexed_at",
        F.posexplode("header_anchors").alias("pos", "h"),
    ).select(
        "module_id",
        "doc_id",
        "group_id",
        "indexed_at",
        "pos",
        F.col("h.type").alias("type"),
        F.col("h.special_numbering").alias("special_numbering"),
        F.col("h.anchor").alias("anchor"),
    )


def numeral_index(romans: DataFrame) -> DataFrame:
    """Numerals keyed by lower-cased spelling.

    ``listed`` holds the Arabic text of every listing of the spelling (in list order),
    ``first_arabic`` the value of the earliest listing. Null spellings are dropped.
    """
    return (
        romans.where(F.col("roman").isNotNull())
        .groupBy(X.fold_case("roman").alias("roman_key"))
        .agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct("ord", "arabic"))),
                lambda x: x["arabic"].cast("string"),
            ).alias("listed"),
            F.min_by("arabic", "ord").alias("first_arabic"),
        )
    )


def mixed_numbering_rewrites(headers: DataFrame, numerals: DataFrame) -> DataFrame:
    """Distinct mixed numberings with their Roman symbol, its value and the rewrite."""
    mixed = (
        headers.select("special_numbering")
        .where(X.is_mixed_numbering("special_numbering"))
        .distinct()
        .withColumn("symbol", X.roman_symbol("special_numbering"))
    )
    return mixed.join(
        numerals.select(F.col("roman_key").alias("symbol"), F.col("first_arabic").alias("arabic")),
        "symbol",
        "left",
    ).select(
        "special_numbering",
        "symbol",
        "arabic",
        X.rewrite_mixed("special_numbering", "symbol", "arabic").alias("rewritten"),
    )


def numbering_variants(headers: DataFrame, numerals: DataFrame) -> DataFrame:
    """Each heading once per spelling that suggestions use.

    A pure numeral keeps its own spelling and gains one Arabic copy per listing; a
    mixed numbering (``V.5``) is replaced by its rewrite (``5.5``), emitted twice;
    anything else passes through once. One broadcast lookup serves both cases.
    """
    n = F.col("special_numbering")
    mixed = F.coalesce(X.is_mixed_numbering(n), F.lit(False))
    keyed = headers.withColumn("_mixed", mixed).withColumn(
        "_key", F.when(F.col("_mixed"), X.roman_symbol(n)).otherwise(X.fold_case(n))
    )
    joined = keyed.join(numerals, F.col("_key") == F.col("roman_key"), "left")
    rewritten = X.rewrite_mixed(n, F.col("_key"), F.col("first_arabic"))
    spellings = F.when(F.col("_mixed"), F.array(rewritten, rewritten)).otherwise(
        F.concat(F.array(n), F.coalesce(F.col("listed"), F.array().cast("array<string>")))
    )
    return joined.select(
        "module_id",
        "doc_id",
        "group_id",
        "indexed_at",
        "pos",
        "type",
        F.explode(spellings).alias("special_numbering"),
        "anchor",
    )


def weighted_headings(variants: DataFrame, weights: DataFrame) -> DataFrame:
    """Every publication weight of the heading's law group; unweighted groups drop out."""
    return variants.join(weights.select("group_id", *WEIGHT_COLUMNS), "group_id").select(
        *HEADING_COLUMNS, *WEIGHT_COLUMNS
    )


def name_templates(templates: DataFrame, suggestion_type: int = DEFAULT_SUGGESTION_TYPE) -> DataFrame:
    """Usable document-name templates of one suggestion type, keyed by upper-cased alias."""
    return templates.where(
        (F.col("suggestion_type") == F.lit(suggestion_type)) & F.col("value").isNotNull()
    ).select(X.fold_case("alias", upper=True).alias("_alias_key"), "value", "doc_type_id")


def rendered_doc_names(
    weighted: DataFrame, templates: DataFrame, suggestion_type: int = DEFAULT_SUGGESTION_TYPE
) -> DataFrame:
    """Match heading type to template alias (ignoring case) and fill in the display name."""
    usable = name_templates(templates, suggestion_type)
    return weighted.join(usable, X.fold_case("type", upper=True) == F.col("_alias_key")).select(
        *HEADING_COLUMNS,
        *WEIGHT_COLUMNS,
        "doc_type_id",
        X.render_doc_name("value", "special_numbering", "long_name").alias("doc_name"),
    )


def phrase_expansions(named: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per search phrase of the document type, weight lowered per dot."""
    phrases = dictionary.where(F.col("name").isNotNull()).select(
        F.col("type_id").alias("doc_type_id"), F.col("name").alias("_phrase")
    )
    search = X.render_search_request("_phrase", "special_numbering", "long_name", "short_name")
    return (
        named.join(phrases, "doc_type_id")
        .withColumn("search_request", search)
        .select(
            "module_id",
            "doc_id",
            "group_id",
            "pos",
            "anchor",
            "pub_id",
            "doc_name",
            "search_request",
            X.dot_penalty("request_count", "search_request").alias("request_count"),
        )
    )


def shape_suggestions(phrased: DataFrame, suggestion_type_id: int = DEFAULT_SUGGESTION_TYPE) -> DataFrame:
    """The eleven content columns of a suggestion record."""
    return phrased.select(
        "pub_id",
        F.lit(PUB_DIV_ID).cast("int").alias("pub_div_id"),
        "search_request",
        "request_count",
        F.lit(suggestion_type_id).cast("int").alias("suggestion_type_id"),
        "module_id",
        "doc_id",
        "anchor",
        "doc_name",
        "group_id",
        F.lit(NAVIGATE_TYPE_ID).cast("int").alias("navigate_type_id"),
    )


def with_suggestion_id(shaped: DataFrame) -> DataFrame:
    """Prefix the content-derived id: equal content gives equal ids across runs."""
    return shaped.select(X.content_id(*SUGGESTION_CONTENT).alias("id"), *SUGGESTION_CONTENT)


def dedupe_suggestions(shaped: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per distinct content (nulls equal); map-side combine before the shuffle.

    ``keys`` narrows the comparison to some columns; the row kept for each key is then
    the smallest by the remaining content columns, so reruns keep the same row.
    """
    if keys is None or set(keys) >= set(SUGGESTION_CONTENT):
        return shaped.dropDuplicates(SUGGESTION_CONTENT)
    rest = [c for c in SUGGESTION_CONTENT if c not in keys]
    kept = shaped.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_kept"))
    return kept.select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in rest]).select(*SUGGESTION_CONTENT)


def build_suggestions(
    docs: DataFrame,
    romans: DataFrame,
    weights: DataFrame,
    templates: DataFrame,
    dictionary: DataFrame,
    suggestion_type_id: int = DEFAULT_SUGGESTION_TYPE,
) -> DataFrame:
    """Law documents -> deduplicated suggestions with content-derived ids."""
    phrased = suggestion_phrases(docs, romans, weights, templates, dictionary, suggestion_type_id)
    return with_suggestion_id(dedupe_suggestions(shape_suggestions(phrased, suggestion_type_id)))


def suggestion_phrases(
    docs: DataFrame,
    romans: DataFrame,
    weights: DataFrame,
    templates: DataFrame,
    dictionary: DataFrame,
    suggestion_type_id: int = DEFAULT_SUGGESTION_TYPE,
) -> DataFrame:
    """The chain up to the search phrases, before any de-duplication."""
    variants = numbering_variants(heading_rows(docs), numeral_index(romans))
    named = rendered_doc_names(weighted_headings(variants, weights), templates, suggestion_type_id)
    return phrase_expansions(named, dictionary)


def suggestion_duplicate_counts(phrased: DataFrame) -> DataFrame:
    """Suggestions that the expansion produces more than once, with their copy count."""
    keys = ["pub_id", "search_request", "request_count", "module_id", "doc_id", "anchor", "doc_name", "group_id"]
    return phrased.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def unmatched_headings(
    headers: DataFrame,
    weights: DataFrame,
    templates: DataFrame,
    dictionary: DataFrame,
    suggestion_type: int = DEFAULT_SUGGESTION_TYPE,
) -> DataFrame:
    """Headings that yield no suggestion, with the first stage that drops them.

    Whether a heading yields anything depends only on its group and type, never on its
    numbering, so this is a filter over the headings with two tiny broadcast lookups
    rather than a replay of the fan-out.
    """
    weighted_groups = weights.select("group_id").distinct().withColumn("_weighted", F.lit(True))
    phrased_types = (
        dictionary.where(F.col("name").isNotNull())
        .select(F.col("type_id").alias("doc_type_id"))
        .distinct()
        .withColumn("_phrased", F.lit(True))
    )
    type_outcome = (
        name_templates(templates, suggestion_type)
        .join(phrased_types, "doc_type_id", "left")
        .groupBy("_alias_key")
        .agg(F.max(F.coalesce("_phrased", F.lit(False))).alias("_phrased"))
    )
    joined = headers.join(weighted_groups, "group_id", "left").join(
        type_outcome, X.fold_case("type", upper=True) == F.col("_alias_key"), "left"
    )
    reason = (
        F.when(F.col("_weighted").isNull(), "no_weight")
        .when(F.col("_alias_key").isNull(), "no_template")
        .when(~F.col("_phrased"), "no_phrase")
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("module_id", "doc_id", "indexed_at", "pos", "type", "special_numbering", "reason")
    )


def unconverted_numerals(headers: DataFrame, numerals: DataFrame) -> DataFrame:
    """Roman-looking numberings that get no Arabic spelling, with their heading count."""
    counted = (
        headers.where(F.col("special_numbering").isNotNull() & X.has_roman_letter("special_numbering"))
        .groupBy("special_numbering")
        .agg(F.count(F.lit(1)).alias("headings"))
    )
    exact = numerals.select(F.col("roman_key").alias("_exact_key"))
    by_symbol = numerals.where(F.col("first_arabic").isNotNull()).select(F.col("roman_key").alias("_symbol_key"))
    n = F.col("special_numbering")
    mixed = F.coalesce(X.is_mixed_numbering(n), F.lit(False))
    return (
        counted.join(exact, X.fold_case(n) == F.col("_exact_key"), "left")
        .join(by_symbol, mixed & (X.roman_symbol(n) == F.col("_symbol_key")), "left")
        .where(F.col("_exact_key").isNull() & F.col("_symbol_key").isNull())
        .select("special_numbering", "headings")
    )


def suggestions_per_publication(suggestions: DataFrame) -> DataFrame:
    """Per publication: suggestion count, distinct documents and weight summary."""
    return suggestions.groupBy("pub_id").agg(
        F.count(F.lit(1)).alias("suggestions"),
        F.count_distinct("module_id", "doc_id").alias("documents"),
        F.sum("request_count").alias("total_weight"),
        F.min("request_count").alias("min_weight"),
        F.max("request_count").alias("max_weight"),
    )


def document_suggestion_counts(suggestions: DataFrame) -> DataFrame:
    """Per law document: how many suggestions lead to it and the strongest weight."""
    return suggestions.groupBy("module_id", "doc_id").agg(
        F.count(F.lit(1)).alias("suggestions"),
        F.count_distinct("search_request").alias("distinct_requests"),
        F.count_distinct("anchor").alias("anchors"),
        F.max("request_count").alias("max_weight"),
    )


def distinct_search_requests_per_pub(suggestions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct search phrases per publication (one pass, no shuffle of text)."""
    return suggestions.groupBy("pub_id").agg(
        F.approx_count_distinct("search_request", rsd).cast("double").alias("approx_requests")
    )


def ambiguous_search_requests(suggestions: DataFrame) -> DataFrame:
    """Search phrases that lead to more than one document within one publication.

    Users cannot tell such autocomplete entries apart. ``documents`` counts distinct
    (module_id, doc_id); the distinct count runs as two aggregation stages, so a very
    common phrase is pre-aggregated in every task.
    """
    return (
        suggestions.groupBy("pub_id", "search_request")
        .agg(
            F.count_distinct("module_id", "doc_id").alias("documents"),
            F.count(F.lit(1)).alias("suggestions"),
            F.max("request_count").alias("max_weight"),
        )
        .where(F.col("documents") > 1)
    )


def autocomplete_completions(suggestions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best search phrases of a publication for everything a user may have typed so far.

    Prefixes are those of the lower-cased phrase, the whole phrase included; phrases come
    back as written. A phrase ranks by its greatest weight, ties by its text.
    """
    phrases = suggestions.groupBy("pub_id", "search_request").agg(F.max("request_count").alias("request_count"))
    folded = phrases.withColumn("_folded", X.fold_case("search_request")).where(F.length("_folded") > 0)
    typed = folded.withColumn("_chars", F.explode(F.sequence(F.lit(1), F.length("_folded"))))
    prefixes = typed.select("pub_id", F.expr("substring(_folded, 1, _chars)").alias("prefix"), "search_request", "request_count")
    best = top_k_per_group(prefixes, ["pub_id", "prefix"], [F.col("request_count").desc()], k, ["search_request"])
    return best.select("pub_id", "prefix", "rank", "search_request", "request_count")


def _in_halves(texts: DataFrame, cut: str) -> DataFrame:
    """Split each ``text`` after ``cut`` characters into the half that is ``kept`` and the ``rest``."""
    start, end = F.expr(f"substring(text, 1, {cut})"), F.expr(f"substring(text, {cut} + 1)")
    halves = texts.withColumn("kept", F.when(F.col("start_kept"), start).otherwise(end))
    halves = halves.withColumn("rest", F.when(F.col("start_kept"), end).otherwise(start))
    return halves.withColumn("near", F.xxhash64("pub_id", "length", "start_kept", "kept"))


def _edit_keys(halves: DataFrame, name: str, whole: int) -> DataFrame:
    """Hashes of each text that it shares with those one edit away, if the edit is in its ``rest``.

    Texts that are one character shorter than their counterpart (``longer`` is ``whole``) give
    their rest as it is, all others give it in turn without each of its characters.
    """
    without_one = F.expr("""transform(if(length(rest) > 0, sequence(1, length(rest)), cast(array() as array<int>)), at ->
        xxhash64(near, longer, if(longer = 0, at, 0), concat(substring(rest, 1, at - 1), substring(rest, at + 1))))""")
    keys = F.when(F.col("longer") == whole, F.array(F.xxhash64("near", "longer", F.lit(0), "rest"))).otherwise(without_one)
    return halves.select("pub_id", F.col("text").alias(name), F.explode(keys).alias("key"))


def similar_halves(completions: DataFrame, typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed texts cut in halves, and the prefixes that have one of these halves in the same place."""
    typed = typed.select("pub_id", "typed", F.length("typed").alias("length")).where("length > 0").distinct()
    # By how much the prefix is longer than the typed text, and which half has no edit.
    ways = F.inline(F.array(*[F.struct(F.lit(n).alias("longer"), F.lit(start).alias("start_kept")) for n in (-1, 0, 1) for start in (True, False)]))
    left = _in_halves(typed.select("pub_id", F.col("typed").alias("text"), "length", ways), "length div 2")
    prefixes = completions.where("rank = 1").select("pub_id", F.col("prefix").alias("text"), ways)
    prefixes = prefixes.withColumn("length", F.length("text") - F.col("longer"))
    # A publication has few lengths, so these are small enough for every task.
    prefixes = prefixes.join(F.broadcast(typed.select("pub_id", "length").distinct()), ["pub_id", "length"], "left_semi")
    right = _in_halves(prefixes, "(length div 2 + if(start_kept, 0, longer))")
    return left, right.join(left.select("near").distinct(), "near", "left_semi")


def misspelt_completions(completions: DataFrame, typed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best search phrases for each ``typed`` text (pub_id, typed), one typing error allowed.

    ``completions`` is the table that ``autocomplete_completions`` makes, for at least ``k``
    phrases. A phrase fits if one of its prefixes (not the empty one) becomes the typed text by adding, leaving out
    or replacing one character at most; fewer ``edits`` rank first, then greater weight.

    One edit leaves the first or the second half of the typed text as it is. So only prefixes
    that have such a half in the same place are looked at, and what is left of both texts without
    one character of either or both must be equal. This is joined by hashes, and no typed text is
    compared with all prefixes. A phrase among the best for a typed text is also among the best
    for the prefix by which it fits.
    """
    left, right = similar_halves(completions, typed)
    pairs = _edit_keys(left, "typed", whole=1).join(_edit_keys(right, "prefix", whole=-1), ["pub_id", "key"])
    edits = F.levenshtein("typed", "prefix", 1)  # -1 for more, where hashes are equal by chance
    fitting = pairs.select("pub_id", "typed", "prefix").distinct().withColumn("edits", edits).where("edits >= 0")
    phrases = (
        fitting.join(completions.where(F.col("rank") <= k).drop("rank"), ["pub_id", "prefix"])
        .groupBy("pub_id", "typed", "search_request")
        .agg(F.min("edits").alias("edits"), F.max("request_count").alias("request_count"))
    )
    order = [F.col("edits").asc(), F.col("request_count").desc()]
    best = top_k_per_group(phrases, ["pub_id", "typed"], order, k, ["search_request"])
    return best.select("pub_id", "typed", "rank", "search_request", "request_count", "edits")
