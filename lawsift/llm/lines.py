"""Remove boilerplate: lines that appear on many different sites.

How far a line has spread is the number of distinct sites it occurs on. HyperLogLog
sketches estimate it in one aggregation that combines before the shuffle, so a line on a
third of all pages costs one small sketch per task. Only lines whose estimate is near the
threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lawsift.llm.text import let
from lawsift.operators.common import bounded_broadcast

MIN_SITES = 10
# Estimates are within 5% in more than 99.8% of cases at this sketch size (4096 buckets).
SKETCH_LOG2 = 12
LINE_KEY = ["line_a", "line_b"]


def _line_key(line: Column) -> list[Column]:
    """Two hashes (96 bits) of a line without the white space around it."""
    bare = F.trim(F.regexp_replace(line, r"[\t\r]+", " "))
    return [F.xxhash64(bare).alias("line_a"), F.hash(bare).alias("line_b")]


def _lines(text: Column) -> Column:
    return F.split(text.cast("string"), "\n")


def site_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """One row per non-blank line: its key, its site, and its document and place in it.

    Null sites are one site. ``row`` tells texts apart that share a ``doc_id``.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(F.col("text").cast("string")).alias("row"),
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.posexplode(_lines(F.col("text"))).alias("at", "line"),
    )
    return rows.where(F.col("line").rlike(r"\S")).select(*_line_key(F.col("line")), "site", "doc_id", "row", "at")


def widespread_lines(lines: DataFrame, work_dir: str, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of the lines on ``min_sites`` or more distinct sites, with their first document.

    A line is decided by its estimate when that is further than a tenth (one site at
    least) from the threshold, and by an exact distinct count otherwise. Estimates are
    written to ``work_dir``, a new folder on shared storage. The keys near the threshold
    are broadcast after a size check, so that every task reduces its lines to one row for
    each site before the shuffle, however common a line is.
    """
    margin = max(1.0, 0.1 * min_sites)
    spread = (
        lines.groupBy(*LINE_KEY)
        .agg(F.hll_sketch_agg("site", F.lit(SKETCH_LOG2)).alias("sketch"), F.min("doc_id").alias("home"))
        .select(*LINE_KEY, "home", F.hll_sketch_estimate("sketch").alias("sites"))
        .where(F.col("sites") >= min_sites - margin)
    )
    spread.write.parquet(f"{work_dir}/spread")
    spread = lines.sparkSession.read.parquet(f"{work_dir}/spread")
    near = bounded_broadcast(near=spread.where(F.col("sites") <= min_sites + margin).select(*LINE_KEY))["near"]
    exact = (
        lines.join(near, LINE_KEY, "left_semi")
        .groupBy(*LINE_KEY, "site")
        .agg(F.min("doc_id").alias("home"))
        .groupBy(*LINE_KEY)
        .agg(F.min("home").alias("home"), F.count(F.lit(1)).alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return spread.where(F.col("sites") > min_sites + margin).unionByName(exact)


def remove_boilerplate(
    docs: DataFrame, work_dir: str, min_sites: int = MIN_SITES, site: str = "source", removed: str | None = None
) -> DataFrame:
    """``docs`` with its widespread lines taken out of ``text``.

    Every row and column stays; only ``text`` changes, and ``n_chars`` is set anew where
    it exists. A widespread line stays in the document with the smallest ``doc_id`` that
    has it, so nothing is lost from the collection. Blank lines are never boilerplate. A
    text may become empty; a null text stays null. ``removed`` names an extra column with
    the number of lines taken out. The list of lines is written to ``work_dir``, a new
    folder on shared storage.
    """
    lines = site_lines(docs, site)
    widespread_lines(lines, work_dir, min_sites).write.parquet(f"{work_dir}/widespread")
    widespread = docs.sparkSession.read.parquet(f"{work_dir}/widespread")
    drops = (
        lines.join(widespread.select(*LINE_KEY, "home"), LINE_KEY)
        .where(~F.col("doc_id").eqNullSafe(F.col("home")))
        .groupBy(F.col("doc_id").alias("_drop_id"), F.col("row").alias("_drop_row"))
        .agg(F.collect_set("at").alias("_drops"))
    )
    same_text = F.xxhash64(docs["text"].cast("string")) == F.col("_drop_row")
    marked = docs.join(drops, docs["doc_id"].cast("long").eqNullSafe(F.col("_drop_id")) & same_text, "left")
    all_lines = _lines(docs["text"])
    # Places are set apart by hashing, so the work grows with the lines and not with their square.
    kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("_drops"))
    kept_lines = let(all_lines, lambda each: F.transform(kept, lambda at: F.get(each, at)))
    text = F.when(F.col("_drops").isNull(), docs["text"]).otherwise(F.array_join(kept_lines, "\n"))
    columns = {"text": text.alias("text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType).alias("n_chars")
        columns["n_chars"] = F.when(F.col("_drops").isNull(), docs["n_chars"]).otherwise(columns["n_chars"]).alias("n_chars")
    out = [columns.get(c, docs[c]) for c in docs.columns if c != removed]
    if removed:
        out.append(F.when(F.col("_drops").isNull(), 0).otherwise(F.size("_drops")).alias(removed))
    return marked.select(*out)
