"""Exact round trips: archives, chat text and packed sequences."""

import gzip
import os

import numpy as np
from hypothesis import given, strategies as st

from lawsift.llm import chat, packing, warc


def test_archives_round_trip(spark, scratch):
    pages = spark.createDataFrame(
        [(1, "http://a/ b\r\n", "WARC/1.1\r\nnot a record"), (2, None, "same"), (3, "u", "same"), (4, "u", None), (5, "u", ""), (6, "u", "ß" * 9)],
        "page_id long, url string, html string",
    )
    path = warc.write_archives(warc.plan_records(pages, scratch + "/plan"), scratch + "/warc")
    rows = warc.read_archives(spark, path).select("*", warc.page_of("record_id").alias("id"), warc.page_of("refers_to").alias("to")).collect()
    assert {r["kind"] for r in rows} == {"record"}
    assert {r["id"]: r["to"] for r in rows} == {1: None, 2: 3, 3: None, 4: 5, 5: None, 6: None}
    assert {r["id"]: r["payload"].decode() for r in rows if r["to"] is None}[1] == "WARC/1.1\r\nnot a record"
    assert {r["id"]: r["payload_bytes"] for r in rows} == {1: 22, 2: 4, 3: 4, 4: 0, 5: 0, 6: 18}


def test_long_urls_stay_in_archives(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a/" + "x" * 2_000_000, "one"), (2, "u", "two")], "page_id long, url string, html string")
    path = warc.write_archives(warc.plan_records(pages, scratch + "/plan"), scratch + "/warc")
    assert sorted((r["kind"], r["payload"]) for r in warc.read_archives(spark, path).collect()) == [("record", b"one"), ("record", b"two")]


def test_archives_are_bounded_by_bytes(spark, scratch):
    """Made-up pages of very different sizes, one of them larger than an archive should be."""
    sizes = [10] * 300 + [3_000] * 40 + [40_000] * 9 + [500_000]
    pages = spark.createDataFrame([(i, "u", f"{i}".ljust(n, "x")) for i, n in enumerate(sizes)], "page_id long, url string, html string")
    records = warc.plan_records(pages.coalesce(1), scratch + "/plan")
    path = warc.write_archives(records, scratch + "/warc", max_records=100, max_bytes=120_000)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("length").collect()
    assert sorted(f["length"] for f in files)[-2] <= 120_000 and len(files) < 40
    read = warc.read_archives(spark, path).select("kind", warc.page_of("record_id").alias("id"), "payload_bytes").collect()
    assert sorted((r["id"], r["payload_bytes"]) for r in read if r["kind"] == "record") == list(enumerate(sizes))
    path = warc.write_archives(records.limit(0), scratch + "/none")
    assert warc.read_archives(spark, path).count() == 0


def test_records_inside_damaged_payloads_are_none():
    """An archive corrupted on purpose: the damaged record's payload quotes a whole record."""
    digest = "WARC-Payload-Digest: sha1:" + "A" * 32
    quoted = record("quoted")
    outer = f"WARC/1.1\r\nWARC-Type: resource\r\n{digest}\r\nContent-Length: {len(quoted)}\r\n\r\n".encode() + quoted + b"\r\n\r\n"
    for rest in ([], [record("next")]):
        parts = list(warc.read_archive(b"".join([record("first"), outer, *rest])))
        assert [p.payload for p in parts if p.kind == "record"] == [b"first", b"next"][: 1 + len(rest)]
        assert [p.length for p in parts if p.kind == "gap"] == [len(outer)]


def record(text):
    return f"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: {len(text)}\r\n\r\n{text}\r\n\r\n".encode()


def test_salvage_skips_damage_and_reports_it():
    """Archives corrupted on purpose: later records are recovered, all bytes accounted for."""
    good = [record("first"), record("second"), record("third")]
    cut = good[0] + good[1][:-9] + good[2]
    parts = list(warc.read_archive(cut))
    assert [p.kind for p in parts] == ["record", "gap", "record"]
    assert [p.payload for p in parts] == [b"first", b"", b"third"]
    assert sum(p.length for p in parts) == len(cut)
    members = [bytearray(gzip.compress(r)) for r in good]
    members[1][-6] ^= 255  # checksum
    parts = list(warc.read_archive(b"".join(members)))
    assert [p.kind for p in parts] == ["record", "gap", "record"]
    assert sum(p.length for p in parts) == sum(map(len, members))
    assert [p.kind for p in warc.read_archive(b"noise")] == ["gap"]
    assert list(warc.read_archive(b"")) == []


def test_gaps_of_damaged_archives_are_logged(spark, scratch):
    """An archive corrupted on purpose, and an intact one, through Spark's reader."""
    os.mkdir(f"{scratch}/warc")
    for name, parts in (("a", [record("first"), record("second")[:-9], record("third")]), ("b", [record("fourth")])):
        with open(f"{scratch}/warc/{name}.warc", "wb") as f:
            f.write(b"".join(parts))
    log = warc.log_archives(spark, f"{scratch}/warc", f"{scratch}/log")
    assert log.where("kind = 'record'").count() == 3
    (gap,) = log.where("kind = 'gap'").collect()
    assert gap["archive"].endswith("a.warc") and (gap["start"], gap["length"]) == (len(record("first")), len(record("second")) - 9) and gap["reason"]
    os.mkdir(f"{scratch}/empty")
    assert warc.log_archives(spark, f"{scratch}/empty", f"{scratch}/none").count() == 0


# Made-up turns full of pieces of the template's own control strings.
PIECES = st.lists(st.sampled_from(["\\", "</turn>", "\n", "### ", "### User: ", "Assistant", ": ", "x", "é"])).map("".join)


@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "User"]), PIECES), PIECES)))
def test_any_turns_parse_back(turns):
    turns = [chat.Turn(*t) for t in turns]
    assert [t for t, _, _ in chat.parse_turns("".join(map(chat.render_turn, turns)))] == turns


def test_plain_text_is_not_escaped():
    assert chat.render_turn(chat.Turn("user", "a \\ b")) == "### User: a \\ b\n</turn>\n"


@given(st.lists(st.integers(1, 64), max_size=300), st.integers(1, 20))
def test_sequences_are_filled_without_gaps(lengths, limit):
    space = packing.OpenSequences(64, limit)
    filled = {}
    for n in lengths:
        sequence, offset = space.place(n)
        assert offset == filled.get(sequence, 0)
        filled[sequence] = offset + n
        assert filled[sequence] <= 64 and space.open <= limit


def test_very_long_white_space_is_packed():
    """Made-up texts that the ``tokenizers`` library encodes by the same rules, but longer."""
    file = packing.default_tokenizer_file()
    encoder = packing.WordEncoder(packing.byte_ranks(file), packing.added_tokens(file))
    by_limit = [encoder.encode([t])[0].tolist() for t in ("a" + " " * 40_000 + "b", "\n" * 49_999 + " c")]
    packing_limit, packing.MAX_SPACE = packing.MAX_SPACE, 100
    try:
        assert by_limit == [encoder.encode([t])[0].tolist() for t in ("a" + " " * 40_000 + "b", "\n" * 49_999 + " c")]
    finally:
        packing.MAX_SPACE = packing_limit
    for text in (" " * 2_000_000, "x" + "\n" * 2_000_000 + "y"):
        ids = encoder.encode(["short one", text])[1]
        assert encoder.token_bytes[ids].sum() == len(text)


def test_tokens_equal_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    file = packing.default_tokenizer_file()
    library = Tokenizer.from_file(file)
    texts = [None, "", " ", "a  b", "don't  stop \n now ", " lead", "<|endoftext|> x", "a <|endoftext|> b", "<|endoftext|><|endoftext|>", "Größe 3,5 \u00a0km\t!", "word " * 5000, "z " + "y" * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = packing.pack(packing.tokenize(docs, file)).persist()
    for i, text in enumerate(texts):
        rows = sorted(r for r in packed.where(f"doc_id = {i}").select("piece", "start", "length", "ids").collect())
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in rows]).tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r["length"] == 2048 for r in rows[1:]) and [r["start"] for r in rows] == np.cumsum([0, *(r["length"] for r in rows[:-1])]).tolist()
    whole = packing.sequences(packed).collect()
    assert sum(len(r["ids"]) for r in whole) == 4 * packed.groupBy().sum("length").first()[0]
    assert os.path.basename(file) == "byte_bpe_50k.json"
