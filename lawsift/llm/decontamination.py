"""Find benchmark questions in documents, also when numbers, names or units were changed.

Texts are reduced to templates: numbers, capitalised names and units become typed
placeholders. Windows of template words are joined by hash with those of the benchmark.
Where a window matches, its placeholders must map one to one between the two texts: a
re-parameterised question replaces a value by the same new value everywhere, while a
chance match of frequent words and placeholders does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lawsift.llm.text import WINDOW, WORD_GAP, short_window_hashes, window_hashes
from lawsift.operators.common import bounded_broadcast

# Words that aligned windows must share before other values may differ.
MIN_SHARED = 5
# Matching windows that prove a leak: these many, or half of a shorter question.
MIN_MATCHES = 6
MIN_COVERAGE = 0.5

# Units of measure that become one placeholder when they follow a number.
UNITS = [
    "mm", "cm", "m", "km", "in", "ft", "mi", "mg", "g", "kg", "t", "lb", "oz", "ml", "l", "s", "sec", "min", "h",
    "hours", "days", "weeks", "years", "meters", "metres", "kilometers", "kilometres", "miles", "feet", "inches",
    "grams", "kilograms", "pounds", "liters", "litres", "dollars", "euros", "cents", "percent", "degrees",
]


# Numbers, with their separators, and capitalised words inside a sentence.
NUMBER = r"[0-9]+(?:[.,:/][0-9]+)*"
NAME = r"\p{Lu}(?<=[\p{L}\p{N},;] .)\p{Ll}+"
PUNCTUATION = r"""[.,;:!?"'()\[\]{}«»“”„]+"""


def _plain_words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(text, PUNCTUATION, "")), WORD_GAP)


def _template_words(text: Column) -> Column:
    """Lower-case words with ``#n`` for numbers, ``#u`` for units after them and ``#c`` for names.

    They are in step with ``_plain_words`` of the same text.
    """
    marked = F.regexp_replace(F.regexp_replace(text, NUMBER, "#n"), NAME, "#c")
    units = F.regexp_replace(marked, rf"#n (?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", "#n #u")
    return _plain_words(F.lower(units))


def _texts(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(F.col(key).cast("long").alias(key), F.col("text").cast("string").alias("text")).where(
        F.col("text").rlike(r"[\p{L}\p{N}]")
    )


def _windows(texts: DataFrame, key: str, short: list[int]) -> DataFrame:
    """``key, at, h``: the hash of every template window and its place, also of windows of ``short`` lengths."""
    words = texts.select(key, _template_words(F.col("text")).alias("template"))
    hashes = [window_hashes(F.col("template")), *(short_window_hashes(F.col("template"), n) for n in short)]
    placed = [F.transform(h, lambda h, at: F.struct(at.alias("at"), h.alias("h"))) for h in hashes]
    return words.select(key, F.inline(F.concat(*placed)))


def _window(words: Column, at: Column, length: Column | int = WINDOW) -> Column:
    return F.slice(words, at + 1, length)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Template windows of every question (item_id, text): ``item_id, item_at, h, template, asked, windows``.

    ``asked`` are the lower-case words behind the template. A text shorter than a window is
    one window. A capital at the start of a question looks like a name where the question
    follows other words, so its first window comes in both forms.
    """
    inside = _template_words(F.concat(F.lit("a "), F.col("text")))
    forms = F.array(_template_words(F.col("text")), F.slice(inside, 2, F.size(inside)))
    words = _texts(benchmark, "item_id").select(
        "item_id", F.explode(F.array_distinct(forms)).alias("all_template"), _plain_words(F.lower("text")).alias("all_words")
    )
    return words.select("*", F.posexplode(window_hashes(F.col("all_template"))).alias("item_at", "h")).select(
        "item_id",
        "item_at",
        "h",
        _window(F.col("all_template"), F.col("item_at")).alias("template"),
        _window(F.col("all_words"), F.col("item_at")).alias("asked"),
        F.greatest(F.size("all_template") - (WINDOW - 1), F.lit(1)).alias("windows"),
    ).distinct()


def _consistent(template: Column, asked: Column, said: Column) -> Column:
    """Whether the values of the placeholders map one to one between question and document."""
    pairs = F.filter(F.arrays_zip(template.alias("t"), asked.alias("a"), said.alias("s")), lambda x: x["t"].startswith("#"))
    distinct = [F.size(F.array_distinct(F.transform(pairs, f))) for f in (lambda x: x, lambda x: x["a"], lambda x: x["s"])]
    return (distinct[0] == distinct[1]) & (distinct[0] == distinct[2])


def _aligned(windows: DataFrame) -> DataFrame:
    """The matching windows (doc_id, item_id, item_at, windows) that are no chance matches.

    Windows that lie alike in both texts are judged together. They count if they share
    enough words and every value of the question has become the same one throughout, so
    questions full of numbers and units are found by all their windows. Otherwise only
    those count whose values are the same in both texts.
    """
    cells = F.transform(
        F.arrays_zip(F.col("template").alias("t"), F.col("asked").alias("a"), F.col("said").alias("s")),
        lambda x, i: F.struct((F.col("item_at") + i).alias("place"), x["t"].alias("t"), x["a"].alias("a"), x["s"].alias("s")),
    )
    together = windows.groupBy("doc_id", "row", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.array_distinct(F.flatten(F.collect_set(cells))).alias("cells"),
        F.collect_set(F.struct("item_at", (F.col("asked") == F.col("said")).alias("same"))).alias("hits"),
        F.first("windows").alias("windows"),
    )
    shared = F.size(F.filter("cells", lambda x: ~x["t"].startswith("#") | (x["a"] == x["s"])))
    slots = F.filter("cells", lambda x: x["t"].startswith("#"))
    asked = F.array_distinct(F.transform(slots, lambda x: F.struct(x["t"], x["a"])))
    mapped = F.array_distinct(F.transform(slots, lambda x: F.struct(x["t"], x["a"], x["s"])))
    fits = (shared >= MIN_SHARED) & (F.size(asked) == F.size(mapped))
    judged = together.select("doc_id", "item_id", "windows", fits.alias("fits"), F.explode("hits").alias("hit"))
    return judged.where(F.col("fits") | F.col("hit.same")).select("doc_id", "item_id", "hit.item_at", "windows")


def find_leaks(docs: DataFrame, benchmark: DataFrame, work_dir: str) -> DataFrame:
    """Documents (doc_id, text) that hold a question of ``benchmark`` (item_id, text).

    Returns ``doc_id, item_id, matched, windows``: how many of the question's windows the
    document has. Questions shorter than a window are looked for at their own length, and
    those of fewer than five words need the same values. Null and empty texts match
    nothing; rows that share a ``doc_id`` count as one document, null ids too; other columns
    are ignored.

    Two passes keep the rows narrow. The first joins window hashes alone and writes the
    matches to ``work_dir``, a new folder on shared storage. The second goes back to the
    matching documents only and compares the words in the windows. Benchmark windows are
    broadcast if their size allows it, otherwise both sides are shuffled by hash.
    """
    spark = docs.sparkSession
    texts = _texts(docs, "doc_id")
    benchmark_windows(benchmark).write.parquet(f"{work_dir}/questions")
    questions = spark.read.parquet(f"{work_dir}/questions")
    hashes = bounded_broadcast(hashes=questions.select("h").distinct())["hashes"]
    short = sorted(r[0] for r in questions.select(F.size("template")).distinct().collect() if r[0] < WINDOW)
    _windows(texts, "doc_id", short).join(hashes, "h").write.parquet(f"{work_dir}/matches")
    matches = spark.read.parquet(f"{work_dir}/matches")

    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    places = matches.groupBy(key.alias("key")).agg(F.collect_set("at").alias("places"))
    said = (
        texts.withColumn("key", key)
        .join(places, "key")
        .select(
            "doc_id",
            F.xxhash64("text").alias("row"),
            "places",
            _template_words(F.col("text")).alias("template"),
            _plain_words(F.lower("text")).alias("words"),
        )
        .select("doc_id", "row", "words", "template", F.explode("places").alias("at"))
        .select("*", F.explode(F.array(*map(F.lit, [*short, WINDOW]))).alias("length"))
        .select(
            "doc_id",
            "row",
            "at",
            _window(F.col("template"), F.col("at"), F.col("length")).alias("template"),
            _window(F.col("words"), F.col("at"), F.col("length")).alias("said"),
        )
    )
    fitting = said.join(questions, "template").where(_consistent(F.col("template"), F.col("asked"), F.col("said")))
    return (
        _aligned(fitting)
        .groupBy("doc_id", "item_id", "item_at")
        .agg(F.first("windows").alias("windows"))
        .groupBy("doc_id", "item_id")
        .agg(F.count(F.lit(1)).alias("matched"), F.max("windows").cast("long").alias("windows"))
        .where((F.col("matched") >= MIN_MATCHES) | (F.col("matched") >= MIN_COVERAGE * F.col("windows")))
    )


def _asked_on_a_line(docs: DataFrame, leaks: DataFrame, brief: DataFrame) -> DataFrame:
    """Ids of the documents in which a ``brief`` question (item_id, line) of their ``leaks`` fills a line."""
    asked = leaks.join(brief, "item_id").groupBy(F.col("doc_id").alias("_leak_id")).agg(F.collect_set("line").alias("asked"))
    lines = F.split(F.lower(docs["text"].cast("string")), "\n")
    on_a_line = F.exists(lines, lambda line: F.array_contains(F.col("asked"), F.array_join(_plain_words(line), " ")))
    return docs.join(asked, docs["doc_id"].cast("long").eqNullSafe(asked["_leak_id"])).where(on_a_line).select("_leak_id")


def remove_leaks(docs: DataFrame, benchmark: DataFrame, work_dir: str) -> DataFrame:
    """The rows of ``docs`` whose document holds no benchmark question; all columns are kept.

    Questions of fewer than five words, such as "Yes.", occur by chance. They remove a
    document only where they fill a line of it. The ids of leaking documents are written to
    ``work_dir`` as well, so Spark knows their number when it plans the join that drops them.
    """
    spark = docs.sparkSession
    find_leaks(docs, benchmark, work_dir).select("doc_id", "item_id").write.parquet(f"{work_dir}/found")
    found = spark.read.parquet(f"{work_dir}/found")
    words = _plain_words(F.lower("text"))
    brief = _texts(benchmark, "item_id").where(F.size(words) < MIN_SHARED).select("item_id", F.array_join(words, " ").alias("line"))
    leaks = found.select(F.col("doc_id").alias("_leak_id"))
    if not brief.isEmpty():
        whole = found.join(brief, found["item_id"].eqNullSafe(brief["item_id"]), "left_anti")
        leaks = whole.select(F.col("doc_id").alias("_leak_id")).unionByName(_asked_on_a_line(docs, found, brief))
    leaks.distinct().write.parquet(f"{work_dir}/leaks")
    leaks = spark.read.parquet(f"{work_dir}/leaks")
    return docs.join(leaks, docs["doc_id"].cast("long").eqNullSafe(leaks["_leak_id"]), "left_anti")
