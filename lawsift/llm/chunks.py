"""Passages that repeat across documents, found by content-defined chunks.

A gear hash rolls over the bytes of a text; where its low bits are zero, a chunk ends at
the next word. The same passage is therefore cut alike wherever it stands, and text
inserted before it shifts no boundary inside it. Chunks are compared by digest, and runs
of chunks that other documents have too are merged into passages.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A boundary every 32 bytes on average, decided by the 16 bytes before it.
BOUNDARY_BITS = 5
GEAR_BYTES = 16
MAX_CHUNK = 160
# A repeated passage of 50 words keeps at least this many after losing its outer chunks.
MIN_WORDS = 20

GEAR = np.random.default_rng(20240607).integers(0, 1 << 32, 256, dtype=np.uint32)
# Bits that depend on all of the last GEAR_BYTES bytes.
_BOUNDARY = np.uint32(((1 << BOUNDARY_BITS) - 1) << (GEAR_BYTES - 1))
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def gear_hash(data: np.ndarray) -> np.ndarray:
    """At every byte the sum of ``GEAR`` of the last ``GEAR_BYTES`` bytes, each shifted by its age.

    Windows of 1, 2, 4 ... bytes are added up pairwise, which equals rolling byte by byte.
    """
    total = GEAR[data]
    reach = 1
    while reach < GEAR_BYTES:
        shifted = np.zeros_like(total)
        shifted[reach:] = total[:-reach] << np.uint32(reach)
        total = total + shifted
        reach *= 2
    return total


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of a text whose words are separated by single spaces.

    Every end lies after a space or at the end of the text. A word longer than
    ``MAX_CHUNK`` is a chunk by itself; other chunks are cut at the first space past it.
    """
    spaces = np.flatnonzero(data == 32)
    if not len(spaces):
        return np.array([len(data)])
    marks = np.flatnonzero((gear_hash(data) & _BOUNDARY) == 0)
    chosen = np.unique(np.searchsorted(spaces, marks))
    ends = spaces[chosen[chosen < len(spaces)]] + 1
    gaps = np.flatnonzero(np.diff(np.concatenate([[0], ends, [len(data)]])) > MAX_CHUNK)
    if len(gaps):
        extra = []
        bounds = np.concatenate([[0], ends, [len(data)]])
        for g in gaps:
            at, stop = bounds[g], bounds[g + 1]
            while stop - at > MAX_CHUNK:
                nearest = np.searchsorted(spaces, at + MAX_CHUNK)
                if nearest >= len(spaces) or spaces[nearest] + 1 >= stop:
                    break
                at = spaces[nearest] + 1
                extra.append(at)
        ends = np.union1d(ends, np.array(extra, ends.dtype))
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def chunks(docs: DataFrame) -> DataFrame:
    """Chunks of every document (doc_id, text): ``doc_id, at, words, digest``.

    ``at`` is the chunk's first word in the text (from 0), ``words`` its number of words
    and ``digest`` 64 bits of its words joined by single spaces. Chunks that differ may
    share a digest once in a very large collection, but a passage takes several in a row. Texts without words,
    and null texts, have none. Rows without an id are one document; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts, counts, digests = [], [], [], []

            def filled() -> pa.RecordBatch:
                columns = [pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(counts, pa.int32())]
                return pa.RecordBatch.from_arrays(
                    [*columns, pa.array(np.array(digests, np.uint64).view(np.int64))], ["doc_id", "at", "words", "digest"]
                )

            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                joined = b" ".join((text.as_py() or "").encode("utf-8").split())
                if not joined:
                    continue
                data = np.frombuffer(joined, np.uint8)
                ends = chunk_ends(data)
                before = np.searchsorted(np.flatnonzero(data == 32), ends)
                before[-1] += 1
                begin = [0, *ends[:-1].tolist()]
                digests += [xxhash.xxh3_64_intdigest(joined[a:b].rstrip()) for a, b in zip(begin, ends.tolist(), strict=True)]
                starts += [0, *before[:-1].tolist()]
                counts += np.diff(before, prepend=0).tolist()
                ids += [doc_id] * len(ends)
                if len(ids) > 200_000:
                    yield filled()
                    ids, starts, counts, digests = [], [], [], []
            if ids:
                yield filled()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, at int, words int, digest long")


def repeated_passages(docs: DataFrame, work_dir: str, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``min_words`` or more words whose chunks also occur in other documents.

    Returns ``doc_id, first_word, words, first_doc_id, duplicate``: where a passage stands
    in its text, the smallest id among the documents that share one of its chunks, and
    whether this copy can go because earlier documents have every chunk of it. A passage of
    which they have only a part of ``min_words`` or more gives one row for that part and
    others for the rest, which may be shorter; smaller parts are never cut out. As
    boundaries depend on content, a repeated passage is reported without the parts of
    chunks at its ends.
    Chunks are written to ``work_dir``, a new folder on shared storage.
    """
    spark = docs.sparkSession
    chunks(docs).write.parquet(f"{work_dir}/chunks")
    found = spark.read.parquet(f"{work_dir}/chunks")
    shared = (
        found.groupBy("digest")
        .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
        .where("first_doc_id < last_doc_id")
        .select("digest", "first_doc_id")
    )
    repeated = found.join(shared, "digest").select("doc_id", "at", "words", "first_doc_id").distinct()
    in_order = Window.partitionBy("doc_id").orderBy("at")
    follows = F.col("at") == F.lag(F.col("at") + F.col("words")).over(in_order)
    marked = repeated.withColumn("earlier", F.col("first_doc_id") < F.col("doc_id")).select(
        "*",
        F.when(follows, 0).otherwise(1).alias("new_run"),
        F.when(follows & F.col("earlier").eqNullSafe(F.lag("earlier").over(in_order)), 0).otherwise(1).alias("new_part"),
    )
    parts = (
        marked.select("*", F.sum("new_run").over(in_order).alias("run"), F.sum("new_part").over(in_order).alias("part"))
        .groupBy("doc_id", "run", "part")
        .agg(
            F.min("at").alias("at"),
            F.sum("words").alias("words"),
            F.min("first_doc_id").alias("first_doc_id"),
            F.first("earlier").alias("earlier"),
        )
        .withColumn("duplicate", F.col("earlier") & (F.col("words") >= min_words))
    )
    # Parts too short to be removed join their neighbours that stay.
    in_run = Window.partitionBy("doc_id", "run")
    changes = F.when(F.col("duplicate").eqNullSafe(F.lag("duplicate").over(in_run.orderBy("at"))), 0).otherwise(1)
    return (
        parts.select("*", changes.alias("new_passage"), F.sum("words").over(in_run).alias("run_words"))
        .where(F.col("run_words") >= min_words)
        .withColumn("passage", F.sum("new_passage").over(in_run.orderBy("at")))
        .groupBy("doc_id", "run", "passage")
        .agg(
            F.min("at").alias("first_word"),
            F.sum("words").alias("words"),
            F.min("first_doc_id").alias("first_doc_id"),
            F.first("duplicate").alias("duplicate"),
        )
        .select("doc_id", "first_word", "words", "first_doc_id", "duplicate")
    )


def remove_repeats(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` (first word, number of words)."""
    words = text.split()
    drop = {i for first, n in spans for i in range(first, first + n)}
    return " ".join(w for i, w in enumerate(words) if i not in drop)
