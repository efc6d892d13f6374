"""Ranked search against scoring every made-up document for every item."""

import math
import random
import re
from collections import Counter

from lawsift.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, best=10):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    bags = [(i, b) for i, b in bags if b]
    n_docs, total = len(bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    rows = []
    for item, text in items:
        scores = []
        for i, b in bags:
            m = 25 + 75 * sum(b.values()) * n_docs // total
            one = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * b[t] // (1000 * b[t] + 8 * m)) for t in terms(text))
            scores.append((-one, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:best], 1) if s < 0]
    return sorted(rows)


def test_equals_scoring_everything(spark, scratch, monkeypatch):
    monkeypatch.setattr(search, "CELLS", 64)
    monkeypatch.setattr(search, "SLICE_BYTES", 50)
    words = ["Law", "law", "ÉTÉ", "été", "a1", "x_y", "the", "tax", "Steuer", "9", "право", "<b>"]
    made = random.Random(4)
    texts = [" ".join(made.choices(words, k=made.randrange(1, 40))) for _ in range(300)]
    docs = [(i, t) for i, t in enumerate([*texts, None, "", "?!", *[texts[0]] * 50, texts[1].upper()])]
    made.shuffle(docs)
    items = [(1, "law, tax TAX!"), (2, texts[0]), (3, "unseen"), (4, None), (5, ""), (6, "été"), (7, "the " * 30), (8, "x-y")]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, item_id string").repartition(7)
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    expected = brute_force(docs, items)
    assert sorted(map(tuple, search.search(table, asked, scratch + "/one").collect())) == expected
    monkeypatch.setattr(search, "BLOCK_BYTES", 60)
    assert sorted(map(tuple, search.search(table, asked, scratch + "/blocks").collect())) == expected
    assert search.search(table.limit(0), asked, scratch + "/no-docs").count() == 0
    assert search.search(table, asked.limit(0), scratch + "/no-items").count() == 0
