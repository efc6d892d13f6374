"""Completions of misspelt text against trying every phrase of a publication."""

import random

from lawsift.operators import suggestions as S
from lawsift.plans import suggestions as P


def within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[same + 1 :] == b[same + 1 :] or a[same + 1 :] == b[same:] or a[same:] == b[same + 1 :]


def edits(typed, phrase):
    if phrase.startswith(typed):
        return 0
    return 1 if any(within_one_edit(typed, phrase[:n]) for n in range(max(1, len(typed) - 1), min(len(phrase), len(typed) + 1) + 1)) else None


def brute_force(phrases, typed, k=10):
    want = set()
    for pub, text in set(typed):
        fits = [(e, -count, phrase) for (p, phrase), count in phrases.items() if p == pub and (e := edits(text, phrase.lower())) is not None]
        want |= {(pub, text, rank, phrase, -count, e) for rank, (e, count, phrase) in enumerate(sorted(fits)[:k], start=1)}
    return want


def test_equals_trying_every_phrase(spark, sf0001):
    phrases = {}
    for r in P.build_suggestions(spark, sf0001).select("pub_id", "search_request", "request_count").collect():
        key = r.pub_id, r.search_request
        phrases[key] = max(r.request_count, phrases.get(key, r.request_count))
    made, typed = random.Random(8), []
    for pub, phrase in made.sample(sorted(phrases), 150):  # made-up typing errors of every kind
        text, at = phrase.lower()[: made.randrange(1, 20)], made.randrange(20)
        typed += [(pub, text), (pub, text[:at] + text[at + 1 :]), (pub, text[:at] + "ъ" + text[at:]), (pub, text[:at] + "😀" + text[at + 1 :])]
    typed = [(pub, text) for pub, text in typed if text]
    table = spark.createDataFrame([*typed, (typed[0][0], "")], "pub_id int, typed string")
    got = [tuple(r) for r in S.misspelt_completions(P.autocomplete_completions(spark, sf0001), table).collect()]
    want = brute_force(phrases, typed)
    assert len(got) == len(want) and set(got) == want


def test_only_prefixes_that_share_a_half_are_compared(spark):
    rows = [(1, text, 1, text, 5) for text in ("abcdef", "abcxyz", "uvwdef", "qrstuv", "ghijkl")]
    completions = spark.createDataFrame(rows, "pub_id int, prefix string, rank int, search_request string, request_count long")
    typed = spark.createDataFrame([(1, "abcdef")], "pub_id int, typed string")
    _, near = S.similar_halves(completions, typed)
    assert {r["text"] for r in near.collect()} == {"abcdef", "abcxyz", "uvwdef"}
