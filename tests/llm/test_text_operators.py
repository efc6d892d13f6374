"""Corpus operators on small made-up texts, compared with plain Python models."""

import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from lawsift.llm import chunks, decontamination, lines, quality, simhash, toxicity

DOCS = "doc_id long, text string, source string, words int, h string"


def documents(spark, texts, sources=None):
    """Documents with two extra columns whose names the operators use inside."""
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, s, 7, "x") for i, (t, s) in enumerate(zip(texts, sources, strict=True))], DOCS)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))


ODD = [None, "", " \n\t ", "one", "same words here", "same words here", "ÄÖ ß " * 3000]


def model_of_repeats(text):
    words = text.encode().split()
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    return len({j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)})


def test_quality_statistics_and_verdicts(spark, scratch):
    part = prose(1, 12)
    texts = [*ODD, f"{part} middle {part}", "a # b $\na # b $\n\nc", *(f"the {prose(i, 60)}." for i in range(10, 40))]
    got = {r["doc_id"]: r for r in quality.judge_quality(documents(spark, texts), scratch + "/q").collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        assert (got[i]["n_words"], got[i]["word_chars"]) == (len(words), sum(map(len, words)))
        assert got[i]["n_repeat_words"] == model_of_repeats(text or "")
        assert got[i]["base_failed"] == (len(words) < 20 or 100 * model_of_repeats(text) > 30 * len(words))
        assert not (got[i]["kept"] and got[i]["base_failed"])
    assert (got[8]["n_symbols"], got[8]["n_dup_lines"]) == (4, 1)
    assert got[20]["kept"]
    assert quality.judge_quality(documents(spark, []), scratch + "/none").count() == 0


def test_fingerprint_is_majority_of_shingle_hashes(spark):
    import xxhash

    words = "A b c d e f".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint("A b\nc  d e f") == expected
    assert simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("x y") == xxhash.xxh64_intdigest("x y", 42)


@pytest.mark.parametrize("shard_size", [200_000, 100])
def test_links_equal_all_pairs(spark, scratch, monkeypatch, shard_size):
    monkeypatch.setattr(simhash, "SHARD_SIZE", shard_size)
    rng = np.random.default_rng(5)
    bits = list(rng.integers(0, 1 << 63, 500, dtype=np.uint64))
    for _ in range(700):  # chains and dense groups of close fingerprints
        near = bits[rng.integers(0, min(len(bits), 60))]
        for b in rng.integers(0, 64, rng.integers(1, 6)):
            near ^= np.uint64(1) << np.uint64(b)
        bits.append(near)
    bits = np.unique(np.array(bits, np.uint64))
    label = np.arange(len(bits))
    close = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 4
    while True:
        least = np.where(close, label[None, :], len(bits)).min(axis=1)
        if (least == label).all():
            break
        label = least
    table = spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "bits long")
    edges = simhash.fingerprint_links(table, len(bits))
    found = {r["node"]: r["component"] for r in simhash.connected_components(edges, scratch + "/c").collect()}
    groups = {}
    for b, group in zip(bits.view(np.int64).tolist(), label.tolist(), strict=True):
        groups.setdefault(group, set()).add(found.get(b, b))
    assert all(len(names) == 1 for names in groups.values())
    assert len({next(iter(names)) for names in groups.values()}) == len(groups)


def test_one_of_each_near_duplicate_group_stays(spark, scratch):
    long = prose(3, 400)
    docs = documents(spark, [*ODD, long, long + " end", prose(4, 400)])
    kept = simhash.keep_one_of_each(docs, scratch + "/s")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {0, 3, 4, 6, 7, 9}
    assert simhash.keep_one_of_each(documents(spark, []), scratch + "/none").count() == 0


def test_rows_that_repeat_an_id_stay_once(spark, scratch):
    a, b, c = (prose(i, 300) for i in (60, 61, 62))
    rows = [(1, a), (1, a), (2, a), (2, b), (2, b + " end"), (None, b), (None, c), (None, c), (None, prose(63, 300))]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"), scratch + "/s").collect()
    assert sorted((r["doc_id"] or 0, r["text"][:20]) for r in kept) == sorted([(1, a[:20]), (2, b[:20]), (0, c[:20]), (0, rows[-1][1][:20])])


def test_gear_hash_equals_rolling(spark):
    data = np.frombuffer(prose(8, 50).encode(), np.uint8)
    rolled = [
        sum(int(chunks.GEAR[data[i - k]]) << k for k in range(chunks.GEAR_BYTES) if i >= k) % 2**32 for i in range(len(data))
    ]
    assert chunks.gear_hash(data).tolist() == rolled


def test_repeated_passage_is_found_despite_insertions(spark, scratch):
    passage = prose(20, 60)
    texts = [f"{prose(21, 90)} {passage} {prose(22, 30)}", f"{prose(23, 41)} {passage}", prose(24, 200), *ODD]
    got = chunks.repeated_passages(documents(spark, texts), scratch + "/c").collect()
    assert {r["doc_id"] for r in got} == {0, 1}
    for r in got:
        found = texts[r["doc_id"]].split()[r["first_word"] : r["first_word"] + r["words"]]
        assert " ".join(found) in passage
        assert r["duplicate"] == (r["doc_id"] == 1)
    assert chunks.repeated_passages(documents(spark, []), scratch + "/none").count() == 0


@pytest.mark.parametrize("known", [18, 60])
def test_removing_copies_loses_no_text(spark, scratch, known):
    """The first document has only some words of a passage that two later ones share."""
    passage = prose(30, 150).split()
    texts = [" ".join([prose(31, 40), *passage[50 : 50 + known], prose(32, 40)]), *(f"{prose(i, 40)} {' '.join(passage)}" for i in (33, 34))]
    got = chunks.repeated_passages(documents(spark, texts), scratch + "/c").collect()
    copies = {i: [(r["first_word"], r["words"]) for r in got if r["doc_id"] == i and r["duplicate"]] for i in range(3)}
    assert not copies[0] and copies[2]
    assert bool(copies[1]) == (known == 60)
    left = {w for i, text in enumerate(texts) for w in chunks.remove_repeats(text, copies[i]).split()}
    assert left == set(" ".join(texts).split())


def test_boilerplate_stays_only_in_its_first_document(spark, scratch):
    texts = [f"own {i}\nfooter\n\nrare" if i < 4 else f"own {i}\nfooter " for i in range(12)] + [None, ""]
    docs = documents(spark, texts, [f"site{i}" for i in range(12)] + [None, None])
    got = {r["doc_id"]: r["text"] for r in lines.remove_boilerplate(docs, scratch + "/l", min_sites=5).collect()}
    assert got == {0: texts[0], **{i: texts[i].replace("\nfooter", "", 1).rstrip(" ") for i in range(1, 12)}, 12: None, 13: ""}
    exact = lines.widespread_lines(lines.site_lines(docs), scratch + "/12", 12)
    assert exact.count() == 1 and lines.widespread_lines(lines.site_lines(docs), scratch + "/13", 13).count() == 0


def test_texts_with_very_many_shared_lines(spark, scratch):
    """Made-up texts of 50,000 lines that all sites share, and rows that repeat an id with another text."""
    shared = [f"line {i}" for i in range(50_000)]
    texts = ["\n".join([f"own {i}", *shared]) for i in range(6)] + ["line 7\nmine", "line 7\nmine\nline 8"]
    docs = documents(spark, texts, [f"site{i}" for i in range(8)]).withColumn("doc_id", F.least("doc_id", F.lit(6)))
    got = sorted((r["doc_id"], r["text"], r["gone"]) for r in lines.remove_boilerplate(docs, scratch + "/l", min_sites=5, removed="gone").collect())
    assert got == [(0, texts[0], 0), *((i, f"own {i}", 50_000) for i in range(1, 6)), (6, "mine", 1), (6, "mine", 2)]


def test_changed_benchmark_question_is_found(spark, scratch):
    question = "a farmer buys 12 km of fence and sells 12 km of fence to his friend near the old river"
    texts = [
        f"before {question} after",
        question.replace("12", "7,500"),
        question.replace("12", "7", 1),  # not the same value twice: windows with both numbers do not fit
        "a farmer buys nothing near the old river and walks home alone in the evening rain",
        *ODD,
    ]
    benchmark = spark.createDataFrame([(1, question), (2, None), (3, "")], "item_id long, text string")
    docs = documents(spark, texts)
    got = {r["doc_id"]: r["matched"] for r in decontamination.find_leaks(docs, benchmark, scratch + "/d").collect()}
    assert {0, 1} <= set(got) and 3 not in got
    assert got.get(2, 0) < got[1] == got[0]
    kept = decontamination.remove_leaks(docs, benchmark, scratch + "/r")
    assert kept.columns == docs.columns and kept.count() == len(texts) - len(got)


def leaks(spark, texts, questions, folder):
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents(spark, texts), benchmark, folder).collect()}


def test_questions_full_of_numbers_are_found(spark, scratch):
    questions = ["Compute 12 + 7 * 3 - 4 / 2 + 9", "Convert 12 km 300 m to 5 ft 7 in", "1 2 3 4 5 6 7 8 9"]
    texts = [f"{prose(40, 20)} {q} {prose(41, 20)}" for q in questions]
    texts += ["now compute 13 + 8 * 5 - 6 / 1 + 2 quickly", "a table 31 32 33 34 35 36 37 38 39 40 41"]
    assert leaks(spark, texts, questions, scratch + "/d") == {(0, 0), (1, 1), (2, 2), (3, 0)}


def test_short_questions_are_found_inside_documents(spark, scratch):
    questions = ["What is the capital of France?", "Who was Ada?", "Name the largest city in all South America."]
    texts = [f"{prose(50, 20)} {q} {prose(51, 20)}" for q in questions]
    texts += [f"{prose(52, 20)}. {questions[0]}", questions[1], f"{prose(53, 9)} Who was Bob? {prose(54, 9)}"]
    assert leaks(spark, texts, questions, scratch + "/d") == {(0, 0), (1, 1), (2, 2), (3, 0), (4, 1)}


def test_very_short_questions_remove_only_documents_that_ask_them(spark, scratch):
    benchmark = spark.createDataFrame([(1, "Yes."), (2, "What is the capital of France?")], "item_id long, text string")
    texts = ["He said yes and left.", "Is it so?\n- yes!\n", "yes", "I asked: what is the capital of France?", "no", None]
    kept = decontamination.remove_leaks(documents(spark, texts), benchmark, scratch + "/d")
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == [0, 1, 4, 5]


def test_a_value_changes_alike_in_the_whole_question(spark, scratch):
    question = "a trader sold {} boxes to {} shops and {} boxes to {} inns before {} guests came"
    texts = [question.format(31, 32, 33, 34, last) for last in (31, 35)]
    assert leaks(spark, texts, [question.format(12, 5, 8, 3, 12)], scratch + "/d") == {(0, 0)}


def test_classifier_on_held_out_inflections(spark):
    """Invented insults with endings that training has not seen."""
    rng = random.Random(2)

    def text(i, bad):
        words = prose(1000 + i, 60).split()
        if bad:
            words.insert(rng.randrange(60), "zzquark" + "".join(rng.choices("aeiou", k=4)))
        return " ".join(words)

    train = [(text(i, i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    model = toxicity.train_model([t for t, _ in train], [y for _, y in train])
    held = [(text(i, i % 4 == 0), i % 4 == 0) for i in range(5000, 5200)]
    docs = documents(spark, [t for t, _ in held] + ODD)
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", toxicity.toxicity_score(docs, model).alias("s")).collect()}
    right = sum((scores[i] >= toxicity.CUTOFF) == bad for i, (_, bad) in enumerate(held))
    assert right >= 0.95 * len(held)
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(held) + len(ODD)


def test_classifier_learns_from_every_labelled_text(spark):
    """Of thousands of toxic texts, only the last by the hash of their id have a certain invented insult."""
    ids = spark.range(7200).select("id", F.xxhash64("id").alias("h"), (F.col("id") % 2).alias("toxic")).orderBy("h").collect()
    bad = [r["id"] for r in ids if r["toxic"]]
    rare = set(bad[2600:])
    texts = [" ".join([*prose(i, 6).split(), *(["zzrarequark" if i in rare else "vvusualquark"] if i % 2 else [])]) for i in range(7200)]
    model = toxicity.train_model(texts, [i % 2 for i in range(7200)])
    docs = documents(spark, [prose(9000 + i, 6) + (" zzrarequark" if i % 2 else "") for i in range(40)])
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", toxicity.toxicity_score(docs, model).alias("s")).collect()}
    assert sum((score >= toxicity.CUTOFF) == (i % 2 == 1) for i, score in scores.items()) >= 38
