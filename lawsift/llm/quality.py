"""Keep or drop documents by weak supervision instead of all-must-pass rules.

Each quality rule votes good (1), bad (0) or abstains (null). Nobody labels documents:
expectation-maximisation finds how far each rule can be trusted from how the rules agree,
and a document is kept when its posterior probability of being good is high enough. Votes
are summed up as vote patterns (at most three to the power of the number of rules), so an
iteration costs the same for any number of documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from lawsift.llm.text import WINDOW, let, window_hashes, words_of

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Frequent short words of English, German, French and Spanish prose.
FUNCTION_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "was", "with", "as", "by", "this",
    "der", "die", "das", "und", "ist", "von", "den", "mit", "zu", "nicht", "ein", "eine",
    "le", "la", "les", "de", "des", "et", "du", "que", "qui", "un", "une", "est", "pour",
    "el", "los", "las", "y", "en", "por", "con", "no", "se", "una", "para",
]


def repeated_words(words: Column) -> Column:
    """Words that lie in an 8-word window found twice or more in the text, its first place included.

    Windows are compared by a 64-bit hash. Sorting (hash, place) pairs puts equal windows
    side by side; the places of those are sorted again and the words they cover counted.
    """

    def covered(places: Column) -> Column:
        gap = F.transform(
            places, lambda p, i: F.when(i == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), p - F.get(places, i - 1)))
        )
        return F.aggregate(gap, F.lit(0), lambda total, n: total + n)

    def repeats(found: Column) -> Column:
        def twin(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(found, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
                F.get(found, i + 1)["h"] == x["h"], F.lit(False)
            )

        return F.sort_array(F.transform(F.filter(found, twin), lambda x: x["at"]))

    hashed = F.transform(window_hashes(words), lambda h, at: F.struct(h.alias("h"), at.alias("at")))
    counted = let(F.sort_array(hashed), lambda found: let(repeats(found), covered))
    return F.when(F.size(words) > WINDOW, counted).otherwise(F.lit(0)).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts that the rules read, one row per input row; a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = (
        docs.select(F.col("doc_id").cast("long"), text.alias("text"))
        .withColumn("words", words_of(F.col("text")))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    )
    words, lines, text = F.col("words"), F.col("lines"), F.col("text")
    return rows.select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(F.filter(lines, lambda line: line.rlike(r"[.!?…\"”»)][\x20\x09-\x0D]*$"))).cast("long").alias("n_ended"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).cast("long").alias("n_upper"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(FUNCTION_WORDS))).cast("long").alias("n_function"),
    )


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, 0).when(good, 1)


def rule_votes() -> dict[str, Column]:
    """The quality rules over ``text_statistics``: 1 good, 0 bad, null no opinion."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    per_word = {c: F.col(c) / n for c in ("word_chars", "n_symbols", "n_upper", "n_repeat_words", "n_function")}
    lines = F.greatest(F.col("n_lines"), F.lit(1))
    return {
        "long_enough": _vote(F.col("n_words") >= 50, F.col("n_words") < MIN_WORDS),
        "few_symbols": _vote(per_word["n_symbols"] < 0.02, per_word["n_symbols"] > 0.1),
        "usual_word_length": _vote(per_word["word_chars"].between(3, 9), ~per_word["word_chars"].between(2, 14)),
        "few_capitals": _vote(per_word["n_upper"] < 0.7, per_word["n_upper"] > 1.5),
        "little_repetition": _vote(per_word["n_repeat_words"] < 0.05, per_word["n_repeat_words"] > 0.25),
        "distinct_lines": _vote(F.col("n_dup_lines") <= 0.1 * lines, F.col("n_dup_lines") > 0.5 * lines),
        "function_words": _vote(per_word["n_function"] >= 0.12, per_word["n_function"] < 0.06),
        "finished_sentences": _vote(F.col("n_ended") >= 0.6 * lines, F.col("n_ended") < 0.2 * lines),
    }


class RuleModel:
    """How often good documents occur, and how each rule votes on good and on bad ones."""

    def __init__(self, rules: list[str]):
        self.good_share = 0.8
        self.says_good = {r: (0.95, 0.6) for r in rules}  # share of good votes on (good, bad) documents

    def probability(self) -> Column:
        """Posterior probability that a document with these votes is good."""
        odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, (on_good, on_bad) in self.says_good.items():
            vote = F.col(rule)
            odds = odds + F.when(vote == 1, math.log(on_good / on_bad)).when(
                vote == 0, math.log((1 - on_good) / (1 - on_bad))
            ).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_rules(patterns: DataFrame, rules: list[str], iterations: int = 25, tolerance: float = 1e-3) -> RuleModel:
    """Expectation-maximisation over vote patterns (one column per rule, and ``n`` documents).

    Every iteration is one aggregation to a single row. A rule is assumed
    to vote good at least as often on good documents as on bad ones, which settles which
    of the two classes is the good one. Bad documents may pass most rules: each kind of
    bad text fails only the rules made for it.
    """
    model = RuleModel(rules)
    for _ in range(iterations):
        good = patterns.withColumn("p", F.col("n") * model.probability()).withColumn("q", F.col("n") - F.col("p"))
        sums = [F.sum("p").alias("p"), F.sum("n").alias("n")]
        for rule in rules:
            for weight in ("p", "q"):
                sums += [F.sum(F.when(F.col(rule) == v, F.col(weight))).alias(f"{rule}:{weight}{v}") for v in (0, 1)]
        total = good.agg(*sums).first()
        if not total["n"]:
            return model
        before = [model.good_share, *(x for pair in model.says_good.values() for x in pair)]

        def share(rule: str, weight: str) -> float:
            yes, no = total[f"{rule}:{weight}1"] or 0.0, total[f"{rule}:{weight}0"] or 0.0
            return (yes + 1.0) / (yes + no + 2.0)

        model.good_share = min(max(total["p"] / total["n"], 0.01), 0.99)
        for rule in rules:
            on_good = min(max(share(rule, "p"), 0.5), 0.999)
            model.says_good[rule] = (on_good, min(max(share(rule, "q"), 0.001), on_good))
        after = [model.good_share, *(x for pair in model.says_good.values() for x in pair)]
        if max(abs(a - b) for a, b in zip(before, after, strict=True)) < tolerance:
            break
    return model


def judge_quality(docs: DataFrame, work_dir: str, min_probability: float = 0.5) -> DataFrame:
    """Statistics, votes, posterior ``quality`` and the verdict ``kept`` for every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and every input row
    gives one row. ``base_failed`` marks documents that are too short or mostly repeat
    themselves; they are never kept. Statistics are written once to ``work_dir``, a new
    folder on shared storage, and read back for the fit and for the verdicts.
    """
    votes = rule_votes()
    rules = list(votes)
    text_statistics(docs).withColumns(votes).write.parquet(f"{work_dir}/votes")
    judged = docs.sparkSession.read.parquet(f"{work_dir}/votes")
    judged.groupBy(*rules).agg(F.count(F.lit(1)).alias("n")).coalesce(1).write.parquet(f"{work_dir}/patterns")
    model = fit_rules(docs.sparkSession.read.parquet(f"{work_dir}/patterns"), rules)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        judged.withColumn("base_failed", failed)
        .withColumn("quality", model.probability())
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_probability))
    )
