"""Tokenise documents and pack them into sequences of a fixed length.

Packing is bounded-space online best fit. Every task streams its pieces once and keeps a
fixed number of open sequences in a bitset keyed by free space, so the tightest sequence
that still has room is one bit scan away. When too many are open, the fullest is closed.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, functions as F, types as T

from lawsift.llm.bpe import Vocabulary

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
CAPACITY = 2048
OPEN_SEQUENCES = 2048
# Words remembered by one Python worker before it starts afresh (about 300 MB).
MEMO_WORDS = 1_500_000
# How byte-level BPE cuts a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space that is part of a longer run of white space; such texts are encoded whole.
_LONG_SPACE = re.compile(r" (?:\s|\Z)")
# The library's matcher gives up on very long runs of white space. Texts with longer runs than this
# are encoded without it.
MAX_SPACE = 50_000
_SPACE = re.compile(r"\s{64,}")


def _has_huge_space(text: str) -> bool:
    return len(text) > MAX_SPACE and any(m.end() - m.start() > MAX_SPACE for m in _SPACE.finditer(text))


def byte_ranks(tokenizer_file: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE file of the ``tokenizers`` library.

    Such files spell every byte as one printable character: printable Latin-1 bytes
    as themselves, all others as the characters from U+0100 on, in byte order.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocab = json.load(f)["model"]["vocab"]
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): i for token, i in vocab.items()}


def added_tokens(tokenizer_file: str) -> dict[str, int]:
    """Strings that the tokenizer file gives an id of their own wherever they stand in a text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        added = json.load(f).get("added_tokens") or []
    for token in added:
        if token["lstrip"] or token["rstrip"] or token["single_word"]:
            raise ValueError(f"added token {token['content']!r} depends on the text around it, which is not supported")
    return {token["content"]: token["id"] for token in added}


class WordEncoder:
    """Token ids of whole texts, with every distinct word encoded once.

    Byte-level BPE never merges across a space that precedes a visible character, so a
    text's ids are the ids of its space-separated words in a row. Words live in one flat
    id array; a text is a gather from it. Texts are split at the strings of ``added`` first.
    """

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int]):
        import tiktoken

        self.added = added
        longest_first = sorted(added, key=len, reverse=True)
        self.marks = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if added else None
        self.ranks, self.merger = ranks, None
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, i in ranks.items():
            self.token_bytes[i] = len(token)
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.starts = np.zeros(1, dtype=np.int64)  # one more than there are words

    def _learn(self, words: list[str]) -> None:
        ids = np.asarray(self.encoding.encode_ordinary(" " + " ".join(words)), dtype=np.uint32)
        ends = np.cumsum(self.token_bytes[ids])
        sizes = np.fromiter((len(w.encode("utf-8")) + 1 for w in words), np.int64, len(words))
        last = np.searchsorted(ends, np.cumsum(sizes), side="left") + 1
        self.starts = np.concatenate([self.starts, len(self.ids) + last])
        self.ids = np.concatenate([self.ids, ids])
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words)), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        if not self.marks:
            return self._encode_plain(texts)
        # Plain parts and added tokens take turns.
        split = [self.marks.split(t) for t in texts]
        plain = iter(self._encode_plain([part for parts in split for part in parts[::2]]))
        out = []
        for parts in split:
            ids = [next(plain)]
            for token in parts[1::2]:
                ids += [np.array([self.added[token]], np.uint32), next(plain)]
            out.append(np.concatenate(ids) if len(ids) > 1 else ids[0])
        return out

    def _encode_spacious(self, text: str) -> np.ndarray:
        self.merger = self.merger or Vocabulary(self.ranks)
        return self.merger.encode([text])[0].astype(np.uint32)

    def _encode_plain(self, texts: list[str]) -> list[np.ndarray]:
        if any(map(_has_huge_space, texts)):
            return [self._encode_spacious(t) if _has_huge_space(t) else self._encode_plain([t])[0] for t in texts]
        if len(self.index) > MEMO_WORDS:
            self.forget()
        split = [t.split(" ") for t in texts]
        plain = [not _LONG_SPACE.search(t) for t in texts]
        rest = [words[1:] if ok else [] for words, ok in zip(split, plain, strict=True)]
        new = set().union(*rest).difference(self.index)
        if new:
            self._learn(sorted(new))
        out = []
        for text, words, tail, ok in zip(texts, split, rest, plain, strict=True):
            head = np.asarray(self.encoding.encode_ordinary(words[0] if ok else text), dtype=np.uint32)
            if not tail:
                out.append(head)
                continue
            at = np.fromiter(map(self.index.__getitem__, tail), np.int64, len(tail))
            begin, size = self.starts[at], self.starts[at + 1] - self.starts[at]
            shift = np.repeat(begin - (np.cumsum(size) - size), size)
            out.append(np.concatenate([head, self.ids[shift + np.arange(len(shift))]]))
        return out


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a shorter first one if needed."""
    first = total % capacity or min(total, capacity)
    return [(0, first)] + [(s, capacity) for s in range(first, total, capacity)]


def tokenize(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document in ``docs`` (doc_id, text).

    A document is its text's ids followed by ``end_id``; a null or empty text is
    ``end_id`` alone. Texts of any length are encoded whole; one must fit in a worker. Added tokens of the file, such as special ones, keep their own id
    inside a text. Returns
    ``doc_id, piece, start, length, ids`` (little-endian unsigned 32-bit ids), one set of
    pieces for every input row, repeated rows included. Other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast((byte_ranks(tokenizer_file), added_tokens(tokenizer_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(*vocabulary.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                columns: list[list] = [[], [], [], [], []]
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                        row = (doc_id, piece, start, length, ids[start : start + length].tobytes())
                        for column, value in zip(columns, row, strict=True):
                            column.append(value)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECE_SCHEMA)


class OpenSequences:
    """Best fit over at most ``limit`` open sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.with_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.bits = 0  # bit f is set if an open sequence has f tokens free
        self.open = self.started = 0

    def _take(self, free: int) -> int:
        sequence = self.with_free[free].pop()
        if not self.with_free[free]:
            self.bits ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of ``length`` tokens."""
        if not 0 < length <= self.capacity:
            raise ValueError(f"a piece of {length} tokens does not fit a sequence of {self.capacity}")
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.started
            self.started += 1
        left = free - length
        if left:
            if self.open == self.limit:
                self._take((self.bits & -self.bits).bit_length() - 1)
            self.with_free[left].append(sequence)
            self.bits |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def pack(pieces: DataFrame, capacity: int = CAPACITY, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Give every piece a place: adds ``sequence_id`` and ``offset`` (gapless from 0).

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``; all its columns are kept, but
    existing ``sequence_id`` and ``offset`` columns are replaced. Pieces are dealt evenly
    by hash and packed in hash order, so a repeated task packs alike; adaptive execution
    sizes the tasks, and each wastes at most its own last open sequences.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    schema = T.StructType(
        [*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 40
        space = OpenSequences(capacity, open_sequences)
        for batch in batches:
            places = [space.place(n) for n in batch.column(names.index("length")).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array([first_id + s for s, _ in places], pa.int64()),
                    pa.array([o for _, o in places], pa.int64()),
                ],
                [*names, "sequence_id", "offset"],
            )

    mixed = F.xxhash64("doc_id", "piece")
    return pieces.repartition(mixed).sortWithinPartitions(mixed, "doc_id", "piece").mapInArrow(run, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces that still carry ``ids``.

    A sequence holds at most one capacity of tokens, so its group is small.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def default_tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
