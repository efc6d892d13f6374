"""Document assembly: follow typed links one and two hops from each article and splice
the linked parts into its XML at numbered anchors.

Plan shape: the link graph is filtered once (``eligible_links``); hops are key-only
joins of narrow link rows; part bodies are joined last, once per fragment; fragments
are grouped per article next to their root and folded in order. The joins shuffle on
(module, id) keys -- hub parts that many links point to are split by adaptive
skew-join handling -- and the fold itself is row-local.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, functions as F

from lawsift.functions import xml as XML

ROOT_KEY = ["module_id", "id"]

# Link types that never take part in assembly: industry blocks.
EXCLUDED_LINK_TYPES = (148,)
# (link type, target module) pairs that never take part: promotional text into module 18.
EXCLUDED_TYPE_TARGETS = ((150, 18),)

TITLE_TAG = "<toptext"
TITLE_MARKER_OPEN = '<toptext><childtoptextremove num="'
TITLE_MARKER_CLOSE = '"/>'

FRAGMENT_COLUMNS = ["module_id", "id", "level", "first_link_id", "link_id", "num", "module_to", "id_to"]
FRAGMENT_ORDER = ["level", "num", "module_to", "id_to"]
# Type of an article's ordered fragment list, used for articles without fragments.
FRAGMENT_LIST_TYPE = "array<struct<level:int,num:int,module_to:int,id_to:bigint,fragment:string>>"


def eligible_links(
    links: DataFrame,
    link_types: DataFrame,
    excluded_types: Iterable[int] = EXCLUDED_LINK_TYPES,
    excluded_type_targets: Iterable[tuple[int, int]] = EXCLUDED_TYPE_TARGETS,
) -> DataFrame:
    """Links whose type is flagged as a document part, minus the excluded kinds.

    The exclusions are plain column predicates, so they reach the Parquet scan; the
    part-type lookup is a semi join against the (small) link-type table.
    """
    t = F.col("link_type_id")
    keep = F.lit(True)
    for excluded in excluded_types:
        keep = keep & (t != F.lit(excluded))
    for link_type, module in excluded_type_targets:
        keep = keep & ~((t == F.lit(link_type)) & (F.col("module_to") == F.lit(module)))
    part_types = link_types.where(F.col("is_part")).select("link_type_id")
    return links.where(keep).join(part_types, "link_type_id", "left_semi").select(*links.columns)


def resolved_parts(parts: DataFrame) -> DataFrame:
    """Part body (XML content, else plain content) and title (top text, else name).

    Only null falls back; an empty string is kept.
    """
    return parts.select(
        "module_id",
        "id",
        F.coalesce("xml_content", "content").alias("body"),
        F.coalesce("top_text", "doc_name").alias("title"),
    )


def mark_title(title, num) -> F.Column:
    """Inject ``<childtoptextremove num="N"/>`` after every ``<toptext`` (case-sensitive).

    The search text has no closing bracket, so the tag's own ``>`` stays behind as
    text. A null slot number makes the whole marked title null.
    """
    replacement = F.concat(F.lit(TITLE_MARKER_OPEN), num.cast("string"), F.lit(TITLE_MARKER_CLOSE))
    return F.replace(title, F.lit(TITLE_TAG), replacement)


def build_fragment(title, body, num) -> F.Column:
    """Marked title followed by body; null pieces count as empty."""
    return F.concat_ws("", mark_title(title, num), body)


def _root_keys(roots: DataFrame) -> DataFrame:
    return roots.select(F.col("module_id").alias("module_from"), F.col("id").alias("id_from"))


def _part_texts(parts: DataFrame, with_validity: bool = False) -> DataFrame:
    """Part texts keyed as link targets, optionally with their two validity flags.

    A fragment is the part's marked title plus its body, or the body alone when the
    slot is null. The marker is well-formed whatever the slot number, so each part is
    checked twice (titled, plain) instead of once per link path that reaches it: hub
    parts reached by many links are parsed once.
    """
    texts = resolved_parts(parts).select(
        F.col("module_id").alias("module_to"), F.col("id").alias("id_to"), "body", "title"
    )
    if with_validity:
        texts = texts.withColumn(
            "_ok_titled", XML.well_formed(build_fragment(F.col("title"), F.col("body"), F.lit(0)))
        ).withColumn("_ok_plain", XML.well_formed(F.coalesce(F.col("body"), F.lit(""))))
    return texts


def _validity(with_validity: bool) -> list:
    if not with_validity:
        return []
    ok = F.when(F.col("num").isNull(), F.col("_ok_plain")).otherwise(F.col("_ok_titled"))
    return [ok.alias("well_formed")]


def child_paths(eligible: DataFrame, roots: DataFrame) -> DataFrame:
    """First hop, keys only: every eligible link that starts at an article."""
    return eligible.join(_root_keys(roots), ["module_from", "id_from"], "left_semi").select(
        F.col("module_from").alias("module_id"),
        F.col("id_from").alias("id"),
        F.lit(1).alias("level"),
        F.lit(None).cast("long").alias("first_link_id"),
        "link_id",
        "num",
        "module_to",
        "id_to",
    )


def grandchild_paths(eligible: DataFrame, roots: DataFrame) -> DataFrame:
    """Second hop, keys only: article -> any node -> target, placed at the second link's slot.

    No cycle check and no de-duplication: two paths give two fragments. The middle node
    need not exist as a part.
    """
    first = child_paths(eligible, roots).select(
        "module_id",
        "id",
        F.lit(2).alias("level"),
        F.col("link_id").alias("first_link_id"),
        F.col("module_to").alias("module_from"),
        F.col("id_to").alias("id_from"),
    )
    second = eligible.select("module_from", "id_from", "link_id", "num", "module_to", "id_to")
    return first.join(second, ["module_from", "id_from"]).select(*FRAGMENT_COLUMNS)


def fragment_paths(eligible: DataFrame, roots: DataFrame) -> DataFrame:
    """The paths of both hops, tagged with their level (1 or 2)."""
    return child_paths(eligible, roots).unionByName(grandchild_paths(eligible, roots))


def fragments_of_paths(paths: DataFrame, parts: DataFrame, with_validity: bool = False) -> DataFrame:
    """Attach each path's part text (one join for both hops); dangling targets drop out."""
    joined = paths.join(_part_texts(parts, with_validity), ["module_to", "id_to"])
    return joined.select(
        *FRAGMENT_COLUMNS,
        build_fragment(F.col("title"), F.col("body"), F.col("num")).alias("fragment"),
        *_validity(with_validity),
    )


def child_fragments(eligible: DataFrame, roots: DataFrame, parts: DataFrame) -> DataFrame:
    """First hop: every eligible link from an article to an existing part, with its text."""
    return fragments_of_paths(child_paths(eligible, roots), parts).drop("level", "first_link_id")


def grandchild_fragments(eligible: DataFrame, roots: DataFrame, parts: DataFrame) -> DataFrame:
    """Second hop: every path over two eligible links to an existing part, with its text."""
    return fragments_of_paths(grandchild_paths(eligible, roots), parts).drop("level")


def ordered_fragments(fragments: DataFrame) -> DataFrame:
    """Application order per article: children before grandchildren, each by slot."""
    order = Window.partitionBy(*ROOT_KEY).orderBy(*FRAGMENT_ORDER)
    return (
        fragments.where(F.col("num").isNotNull())
        .select(*ROOT_KEY, *FRAGMENT_ORDER)
        .withColumn("rank", F.row_number().over(order))
        .select(*ROOT_KEY, "rank", *FRAGMENT_ORDER)
    )


def two_hop_path_counts(eligible: DataFrame, roots: DataFrame, parts: DataFrame) -> DataFrame:
    """Children and grandchildren per article (null slots included), zero when none.

    Paths are counted without being listed: every node's existing targets are added up
    once, and an article's grandchildren are the sum of that over the nodes it links to.
    """
    copies = parts.groupBy(F.col("module_id").alias("module_to"), F.col("id").alias("id_to")).agg(F.count(F.lit(1)).alias("copies"))
    outgoing = (
        eligible.join(copies, ["module_to", "id_to"])
        .groupBy(F.col("module_from").alias("module_id"), F.col("id_from").alias("id"))
        .agg(F.sum("copies").alias("children"))
    )
    next_hop = outgoing.select(F.col("module_id").alias("module_to"), F.col("id").alias("id_to"), "children")
    second = (
        eligible.join(_root_keys(roots), ["module_from", "id_from"], "left_semi")
        .join(next_hop, ["module_to", "id_to"])
        .groupBy(F.col("module_from").alias("module_id"), F.col("id_from").alias("id"))
        .agg(F.sum("children").alias("grandchildren"))
    )
    return roots.select(*ROOT_KEY).join(outgoing, ROOT_KEY, "left").join(second, ROOT_KEY, "left").select(
        *ROOT_KEY,
        F.coalesce("children", F.lit(0)).cast("long").alias("children"),
        F.coalesce("grandchildren", F.lit(0)).cast("long").alias("grandchildren"),
    )


def link_hub_fanout(eligible: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` targets with the most eligible incoming links (a top-k report)."""
    incoming = eligible.groupBy("module_to", "id_to").agg(F.count(F.lit(1)).alias("incoming"))
    order = [F.col("incoming").desc(), F.col("module_to").asc(), F.col("id_to").asc()]
    leaders = incoming.orderBy(*order).limit(top)
    return leaders.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "module_to", "id_to", "incoming"
    )


def dangling_links(eligible: DataFrame, roots: DataFrame, parts: DataFrame) -> DataFrame:
    """Eligible links whose target part is missing, flagged by whether they start at an article."""
    targets = parts.select(F.col("module_id").alias("module_to"), F.col("id").alias("id_to"))
    missing = eligible.join(targets, ["module_to", "id_to"], "left_anti")
    starts = _root_keys(roots).withColumn("from_root", F.lit(True))
    return missing.join(starts, ["module_from", "id_from"], "left").select(
        *eligible.columns, F.coalesce("from_root", F.lit(False)).alias("from_root")
    )


def part_depths(eligible: DataFrame, roots: DataFrame, work_dir: str) -> DataFrame:
    """Links in the shortest chain from any article to every node that one reaches.

    Returns ``module_id, id, hops``. Each round follows the links of the nodes found last
    and writes the new ones to ``work_dir``, a new folder on shared storage, so a node is
    expanded once, cycles end, and plans stay short however long the chains are.
    """
    spark = eligible.sparkSession
    eligible.select("module_from", "id_from", "module_to", "id_to").distinct().write.parquet(f"{work_dir}/edges")
    edges = spark.read.parquet(f"{work_dir}/edges")
    schema = "module_id int, id bigint, hops int"
    last, found, hops = roots.select(*ROOT_KEY), None, 0
    while hops == 0 or not last.isEmpty():
        hops += 1
        reached = (
            edges.join(_root_keys(last), ["module_from", "id_from"], "left_semi")
            .select(F.col("module_to").alias("module_id"), F.col("id_to").alias("id"))
            .distinct()
        )
        new = reached if found is None else reached.join(found, ROOT_KEY, "left_anti")
        new.write.parquet(f"{work_dir}/reached/hops={hops}")
        found = spark.read.schema(schema).parquet(f"{work_dir}/reached")
        last = found.where(F.col("hops") == hops)
    return found


def unindexed_parts(depths: DataFrame, parts: DataFrame) -> DataFrame:
    """Parts whose text reaches no article: more than two links deep, or (null ``hops``) not linked at all."""
    rows = parts.select(*ROOT_KEY).join(depths, ROOT_KEY, "left")
    return rows.where(F.col("hops").isNull() | (F.col("hops") > 2)).select(*ROOT_KEY, "hops")


def with_fragment_validity(fragments: DataFrame) -> DataFrame:
    """Fragments with a ``well_formed`` flag (kept if the fragments already carry one)."""
    if "well_formed" in fragments.columns:
        return fragments
    return fragments.withColumn("well_formed", XML.well_formed(F.col("fragment")))


def malformed_fragments(fragments: DataFrame) -> DataFrame:
    """Fragments whose text is not well-formed XML, with the link path that made them."""
    return with_fragment_validity(fragments).where(~F.col("well_formed")).select(*FRAGMENT_COLUMNS)


def fragment_lists(fragments: DataFrame, *more: Column) -> DataFrame:
    """Per article: whether every fragment is well-formed, and the slotted ones in order.

    ``more`` are further aggregates to compute over an article's fragments.
    """
    checked = with_fragment_validity(fragments)
    entry = F.struct(*FRAGMENT_ORDER, "fragment")
    return checked.groupBy(*ROOT_KEY).agg(
        F.bool_and("well_formed").alias("fragments_ok"),
        F.array_sort(F.collect_list(F.when(F.col("num").isNotNull(), entry))).alias("fragments"),
        *more,
    )


def assembly_status(roots: DataFrame, lists: DataFrame) -> DataFrame:
    """Each article with its start text, ordered fragments and the reason it is rejected (or null)."""
    start = F.coalesce("xml_content", "content")
    # Checked before the join, so each article is parsed once however the reason is used.
    checked = roots.select(*ROOT_KEY, start.alias("start")).withColumn("root_ok", XML.well_formed(F.col("start")))
    reason = (
        F.when(F.col("start").isNull(), "missing_content")
        .when(~F.col("root_ok"), "malformed_root")
        .when(~F.coalesce("fragments_ok", F.lit(True)), "malformed_fragment")
    )
    return checked.join(lists, ROOT_KEY, "left").withColumn("reason", reason).drop("root_ok")


def ordered_fragment_list(status: DataFrame) -> F.Column:
    """The article's slotted fragments in application order (empty when it has none)."""
    return F.coalesce(status["fragments"], F.array().cast(FRAGMENT_LIST_TYPE))


def assembly_rejects(status: DataFrame) -> DataFrame:
    """``(module_id, id, reason)`` of the articles that cannot be assembled."""
    return status.where(F.col("reason").isNotNull()).select(*ROOT_KEY, "reason")


def spliced(status: DataFrame) -> DataFrame:
    """Accepted articles with the fold applied: ``content`` and ``unplaced`` positions."""
    accepted = status.where(F.col("reason").isNull())
    frags = ordered_fragment_list(accepted)
    return accepted.select(
        *ROOT_KEY,
        frags.alias("fragments"),
        XML.splice_fragments(F.col("start"), frags).alias("result"),
    )


def assembled_documents(status: DataFrame) -> DataFrame:
    """``(module_id, id, content)`` of every article that could be assembled."""
    return spliced(status).select(*ROOT_KEY, F.col("result.content").alias("content"))


def text_sources(status: DataFrame) -> DataFrame:
    """The text of every assembled article in stretches, each with the part that it came from.

    The part is null for the article's own text. The stretches of an article, in the order of
    ``start``, make up its whole text.
    """
    accepted = status.where(F.col("reason").isNull())
    stretches = XML.text_sources(F.col("start"), ordered_fragment_list(accepted))
    return accepted.select(*ROOT_KEY, F.inline(stretches))


def unplaced_fragments(status: DataFrame) -> DataFrame:
    """Fragments that found no anchor when their turn came, counted per path target."""
    missed = spliced(status).select(
        *ROOT_KEY, "fragments", F.explode("result.unplaced").alias("i")
    )
    picked = missed.select(*ROOT_KEY, F.element_at("fragments", F.col("i") + 1).alias("f"))
    return picked.groupBy(
        *ROOT_KEY,
        F.col("f.level").alias("level"),
        F.col("f.num").alias("num"),
        F.col("f.module_to").alias("module_to"),
        F.col("f.id_to").alias("id_to"),
    ).agg(F.count(F.lit(1)).alias("copies"))


def assembled_document_sizes(status: DataFrame) -> DataFrame:
    """Per assembled article: final length, slotted fragments and how many found no anchor.

    Sizes the fold (its cost grows with fragments x document length) and shows which
    articles grow the most.
    """
    done = spliced(status)
    return done.select(
        *ROOT_KEY,
        F.length("result.content").cast("long").alias("content_chars"),
        F.size("fragments").cast("long").alias("fragments"),
        F.size("result.unplaced").cast("long").alias("unplaced"),
    )


def requested_documents(keys: DataFrame, assembled: DataFrame) -> DataFrame:
    """Serve requested ``(module_id, id)`` keys; missing or rejected articles give null."""
    return keys.join(assembled, ROOT_KEY, "left").select(*ROOT_KEY, "content")


def root_anchor_inventory(roots: DataFrame) -> DataFrame:
    """Per article and parsed slot value: how many ``artblock`` anchors carry it."""
    start = F.coalesce("xml_content", "content")
    slots = roots.select(*ROOT_KEY, XML.anchor_slots(start).alias("slots"))
    return (
        slots.select(*ROOT_KEY, F.explode("slots").alias("num"))
        .groupBy(*ROOT_KEY, "num")
        .agg(F.count(F.lit(1)).alias("anchors"))
    )
