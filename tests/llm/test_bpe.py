"""Byte-level BPE against the ``tiktoken`` library, and exact round trips."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from lawsift.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(bpe.default_vocabulary_file())


@pytest.fixture(scope="module")
def library(vocabulary):
    import tiktoken

    ranks = {token: i for i, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


# Made-up texts of pieces that pre-tokenisation treats differently, unassigned characters included.
PIECES = ["a", "the", " ", "  ", "\n", "\t", "\r\n", "'s", "'LL", "é", "é", "՘", "ß", "9", "²", "\x1c", " ", " ", "漢", "😀", "!", "<|endoftext|>", "\x00", "\U0003fc3b"]


@settings(deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PIECES), st.text(max_size=5)), max_size=40).map("".join))
def test_ids_equal_the_library(vocabulary, library, text):
    ids, starts = vocabulary.encode([text, "", text])
    expected = library.encode_ordinary(text)
    assert ids.tolist() == expected * 2 and starts.tolist() == [0, len(expected), len(expected), 2 * len(expected)]
    assert vocabulary.decode(pa.array(ids), np.diff(starts)).to_pylist() == [text.encode(), b"", text.encode()]


def test_every_token_has_its_own_slot(vocabulary):
    keys = bpe.hashed(vocabulary.tokens, vocabulary.seed)
    slots = bpe.slots_of(keys, vocabulary.shift, len(keys))
    assert np.array_equal(np.sort(slots), np.arange(len(keys)))


def test_long_and_odd_rows(spark, library):
    texts = [None, "", "x y", "x y", " " * 2_000_000, "\n" * 2_000_000 + "z", "qz" * 200_000, "word, " * 100_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "x y", None)], "doc_id long, text string, ids string")
    file = bpe.default_vocabulary_file()
    rows = bpe.decode_ids(bpe.encode_texts(docs, file), file).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = "x y" if r["doc_id"] is None else texts[r["doc_id"]] or ""
        assert r["decoded"].decode() == text
        if len(text) < 1_000_000:
            assert r["ids"] == library.encode_ordinary(text)
    assert bpe.encode_texts(docs.limit(0), file).count() == 0
