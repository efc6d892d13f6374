"""Byte-level BPE: token ids of whole texts, and texts from ids.

A text is cut into words by a fixed pattern and every word is encoded by itself, in two
tiers. A word that is a token is found by a minimal perfect hash over the vocabulary. Any
other word is merged from its bytes: a heap holds the possible merges by rank, and linked
neighbours keep each merge cheap, so a word of n bytes takes n log n steps.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from array import array
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters of text encoded at once, and distinct stretches of text that a worker remembers.
PART_CHARS = 2_000_000
MEMO_ENTRIES = 750_000


def character_classes() -> dict[str, str]:
    """Letters, numbers and white space as ``tiktoken`` knows them, as ranges for ``re``.

    Unicode versions differ between libraries; asking this one for the matches of each class
    in a text of all characters keeps every character on the side where it puts it.
    """
    import tiktoken

    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single_bytes = {bytes([b]): b for b in range(256)}
    classes = {}
    for name, pattern in (("L", r"\p{L}"), ("N", r"\p{N}"), ("S", r"\s")):
        matcher = tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = matcher.decode_bytes(matcher.encode_ordinary(everything)).decode("utf-8")
        points = np.frombuffer(found.encode("utf-32-le"), "<u4").astype(np.int64)
        breaks = np.flatnonzero(np.diff(points) != 1)
        first, last = points[np.r_[0, breaks + 1]], points[np.r_[breaks, len(points) - 1]]
        classes[name] = "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(first, last, strict=True))
    return classes


def spread_keys(keys: np.ndarray, shift: np.ndarray, size: int) -> np.ndarray:
    mixed = (keys ^ (shift.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xFF51AFD7ED558CCD)
    return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> np.ndarray:
    """Displacements that give each 64-bit key a slot of its own among as many slots as keys.

    Keys fall into groups, and the largest groups choose first: a group tries displacements
    until all its keys land on free slots. A lone key simply takes a free slot, which is
    noted as a negative displacement.
    """
    groups = len(keys) // 2 + 1
    shift = np.zeros(groups, np.int64)
    free = np.ones(len(keys), bool)
    group = (keys % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[order], np.arange(groups + 1))
    lone = []
    for g in np.argsort(-np.diff(starts), kind="stable"):
        members = keys[order[starts[g] : starts[g + 1]]]
        if len(members) < 2:
            lone += [g] * len(members)
            continue
        tried, fits = 0, np.zeros(1, bool)
        while not fits.any():
            shifts = np.arange(tried, tried + 64)
            slots = spread_keys(members[None, :], shifts[:, None], len(keys))
            fits = free[slots].all(1) & (np.diff(np.sort(slots, 1), axis=1) != 0).all(1)
            tried += 64
        shift[g] = shifts[fits.argmax()]
        free[slots[fits.argmax()]] = False
    shift[lone] = -1 - np.flatnonzero(free)
    return shift


def slots_of(keys: np.ndarray, shift: np.ndarray, size: int) -> np.ndarray:
    """The slot of every key; a key that was not among those given gets any slot."""
    own = shift[(keys % np.uint64(len(shift))).astype(np.int64)]
    return np.where(own < 0, -1 - own, spread_keys(keys, np.maximum(own, 0), size))


def hashed(words: Iterable[bytes], seed: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64)


class Vocabulary:
    """Encodes and decodes texts by a table of token bytes to ids, which are also merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        missing = 256 - sum(bytes([b]) in ranks for b in range(256))
        if missing:
            raise ValueError(f"{missing} single bytes have no token, so some texts could not be encoded")
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        for self.seed in range(100):
            keys = hashed(ranks, self.seed)
            if len(np.unique(keys)) == len(keys):
                break
        self.shift = perfect_hash(keys)
        self.in_slot = np.zeros(len(keys), np.int64)
        self.in_slot[slots_of(keys, self.shift, len(keys))] = list(ranks.values())
        self.column = pa.array(self.tokens, pa.large_binary())
        classes = character_classes()
        letter, number, space = classes["L"], classes["N"], classes["S"]
        self.word_pattern = (
            f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
        )
        # A space before a visible character always begins a word.
        self.stretch_pattern = f"(?= [^{space}])"
        self.ready = False

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read lines of a base64 token and its rank."""
        with open(path, "rb") as f:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f) if token})

    @classmethod
    def shared(cls, state: dict) -> Vocabulary:
        """A vocabulary with the state of another, which goes on to share what either learns.

        Workers receive the plain state, since they may lack this package, and keep it from
        one task to the next.
        """
        vocabulary = cls.__new__(cls)
        vocabulary.__dict__ = state
        return vocabulary

    def _prepare(self) -> None:
        """Build what is quicker to build in each worker than to send."""
        self.words, self.stretches = re.compile(self.word_pattern), re.compile(self.stretch_pattern)
        ids = {token: i for i, token in enumerate(self.tokens) if token}
        self.of_byte = [ids[bytes([b])] for b in range(256)]
        self.base = len(self.tokens)
        self.merged: dict[int, int] = {}
        for token, i in ids.items():
            for at in range(1, len(token)):
                left, right = ids.get(token[:at]), ids.get(token[at:])
                if left is not None and right is not None:
                    self.merged[left * self.base + right] = i
        self.known: dict[str, bytes] = {}
        self.ready = True

    def merge(self, word: bytes) -> list[int]:
        """Merge neighbours, the lowest rank first and the leftmost of equals, until none can be."""
        ids = [self.of_byte[b] for b in word]
        n, base, merged = len(ids), self.base, self.merged.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # What the part at each place and the one after it merge to, if anything.
        pair = [merged(a * base + b) for a, b in pairwise(ids)]
        pair.append(None)
        bits = n.bit_length()
        place = (1 << bits) - 1
        heap = [i << bits | at for at, i in enumerate(pair) if i is not None]
        heapify(heap)
        while heap:
            least = heappop(heap)
            new, at = least >> bits, least & place
            if pair[at] != new:
                continue  # one of the two has been merged since
            right = after[at]
            ids[at], ids[right], pair[right] = new, -1, None
            end = after[at] = after[right]
            if end < n:
                before[end] = at
                i = pair[at] = merged(new * base + ids[end])
                if i is not None:
                    heappush(heap, i << bits | at)
            else:
                pair[at] = None
            left = before[at]
            if left >= 0:
                i = pair[left] = merged(ids[left] * base + new)
                if i is not None:
                    heappush(heap, i << bits | left)
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """The ids of every word: one hash lookup for tokens, merging for the rest."""
        found = self.in_slot[slots_of(hashed(words, self.seed), self.shift, len(self.in_slot))].tolist()
        tokens = self.tokens
        return [[i] if tokens[i] == word else self.merge(word) for i, word in zip(found, words, strict=True)]

    def _learn(self, stretches: list[str]) -> None:
        """Remember the ids of new stretches of text, and of the words in them."""
        split, known = [self.words.findall(s) for s in stretches], self.known
        new = list(dict.fromkeys(w for words in split for w in words if w not in known))
        if new:
            encoded = self.encode_words([w.encode("utf-8") for w in new])
            known.update(zip(new, (array("i", ids).tobytes() for ids in encoded), strict=True))
        for stretch, words in zip(stretches, split, strict=True):
            if len(words) != 1:
                known[stretch] = b"".join([known[w] for w in words])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (with a last entry for the end)."""
        if not self.ready:
            self._prepare()
        if len(self.known) > MEMO_ENTRIES:
            self.known.clear()
        known = self.known
        split = [self.stretches.split(t) for t in texts]
        new = dict.fromkeys(s for parts in split for s in parts if s not in known)
        if new:
            self._learn(list(new))
        ids = [b"".join(map(known.__getitem__, parts)) for parts in split]
        ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
        return np.frombuffer(b"".join(ids), np.int32), ends

    def decode(self, ids: pa.Array, counts: np.ndarray) -> pa.Array:
        """The bytes of every text, given all ids in a row and how many belong to each text."""
        tokens = self.column.take(ids)
        _, starts, data = tokens.buffers()
        ends = np.frombuffer(starts, np.int64)[np.concatenate([[0], np.cumsum(counts)])]
        return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), data])


def parts_of(texts: list[str], limit: int = PART_CHARS) -> Iterator[tuple[int, int]]:
    """Stretches of rows that hold about ``limit`` characters; a longer text is a part of its own."""
    start = size = 0
    for at, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, at
            start, size = at, 0
        size += len(text)
    yield start, len(texts)


def encode_texts(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Token ids of every whole text of ``docs`` (doc_id, text): ``doc_id, ids array<int>``.

    One row for every input row, repeated rows and null ids included. A null or empty text
    has no ids. Strings of special tokens are ordinary text. Texts of any length are encoded
    whole; a single text must fit in a worker. Other columns are ignored.
    """
    state = docs.sparkSession.sparkContext.broadcast(vars(Vocabulary.from_file(vocabulary_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.shared(state.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for start, end in parts_of(texts):
                ids, offsets = vocabulary.encode(texts[start:end])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """The UTF-8 bytes that the ids of every row stand for: ``doc_id, ids, decoded binary``.

    ``encoded`` has ``doc_id`` and ``ids``. Null or empty ids decode to no bytes; an id that
    the vocabulary lacks is an error. Other columns are ignored.
    """
    state = encoded.sparkSession.sparkContext.broadcast(vars(Vocabulary.from_file(vocabulary_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.shared(state.value)
        for batch in batches:
            lists = batch.column(1)
            counts = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            decoded = vocabulary.decode(lists.flatten(), counts)
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded.cast(pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def default_vocabulary_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
