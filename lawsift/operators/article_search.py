"""A full-text index of assembled articles: where each word stands, and lookups of words and phrases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lawsift.functions import xml as XML
from lawsift.operators.assembly import ROOT_KEY

# Letters, combining marks and decimal digits make up words.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
INDEX_COLUMNS = ["term", *ROOT_KEY, "positions", "articles"]


def words(text: Column) -> Column:
    """The words of a text in order, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def index_entries(articles: DataFrame) -> DataFrame:
    """One row per distinct word and article of ``articles`` (module_id, id, content).

    ``positions`` are the numbers of the word in the article's text, from 1. All words of an article come from one row, so its
    positions are gathered before the shuffle, which moves no more than the index itself.
    """
    placed = articles.select(*ROOT_KEY, F.posexplode(words(XML.character_data(F.col("content")))).alias("at", "term"))
    return placed.groupBy(*ROOT_KEY, "term").agg(F.sort_array(F.collect_list(F.col("at") + 1)).alias("positions"))


def with_article_counts(entries: DataFrame) -> DataFrame:
    """Index entries with the number of articles that have their word.

    Counts combine before the shuffle. Frequent words skew the join that brings them back,
    which adaptive execution splits.
    """
    counts = entries.groupBy("term").agg(F.count(F.lit(1)).alias("articles"))
    return entries.join(counts, "term").select(*INDEX_COLUMNS)


def articles_with_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """Articles (module_id, id) in which the words of ``phrase`` follow each other, and ``places`` where.

    Only the index rows of these words are read. A phrase without words is in no article.
    """
    terms = index.sparkSession.range(1).select(words(F.lit(phrase))).first()[0]
    wanted = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(t).alias("t")) for i, t in enumerate(terms)])
    if not terms:
        return index.select(*ROOT_KEY, F.col("positions").alias("places")).limit(0)
    # A word may stand in the phrase more than once: each of its places there gives one list of starts.
    starts = F.transform(
        F.filter(wanted, lambda w: w["t"] == F.col("term")), lambda w: F.transform("positions", lambda p: p - w["i"])
    )
    lists = (
        index.where(F.col("term").isin(terms))
        .groupBy(*ROOT_KEY)
        .agg(F.flatten(F.collect_list(starts)).alias("lists"))
        .where(F.size("lists") == len(terms))
    )
    common = F.aggregate("lists", F.get("lists", F.lit(0)), F.array_intersect)
    return lists.select(*ROOT_KEY, F.sort_array(common).alias("places")).where(F.size("places") > 0)
