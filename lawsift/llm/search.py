"""Ranked lexical search: the best documents of a collection for each of a set of texts.

Documents are reduced to what ranking can see: how often each searched term occurs, and a
length factor. Documents that agree in both, such as copies, form one class. A class is
scored once, and its members take their places by ascending id.
"""

from __future__ import annotations

import math
import string
import sys
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, Window, functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BEST = 10
# Texts to search for are taken in blocks of about this many bytes, one pass each.
BLOCK_BYTES = 16 << 20
SLICE_BYTES = 4 << 20
CELLS = 1 << 20

_TERM_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
_GAPS = bytes(b if b in _TERM_BYTES else 0x20 for b in range(256))


def terms_in(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, a few megabytes at a time.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are
    lower-cased.
    """
    data = (text or "").encode("utf-8").lower().translate(_GAPS)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + SLICE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


class Queries:
    """Searched texts by term: which of them hold it, and how often."""

    def __init__(self, rows: list[Row]):
        counts = [Counter(t for part in terms_in(r["text"]) for t in part) for r in rows]
        self.ids = [r["item_id"] for r in rows]
        self.vocabulary = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
        held = sorted((self.vocabulary[t], item, n) for item, one in enumerate(counts) for t, n in one.items())
        table = np.array(held, np.int64).reshape(-1, 3)
        self.starts = np.searchsorted(table[:, 0], np.arange(len(self.vocabulary) + 1))
        self.items, self.times = table[:, 1], table[:, 2]


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms, terms, counts`` of every document with a term; only searched terms are listed."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = shared.value.get
        for batch in batches:
            sizes, terms, counts, ends = [], [], [], [0]
            for text in batch.column(1):
                size, found = 0, Counter()
                for part in terms_in(text.as_py()):
                    size += len(part)
                    found.update(map(find, part))
                found.pop(None, None)
                one = sorted(found)
                terms += one
                counts += map(found.__getitem__, one)
                sizes.append(size)
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(c, pa.int32())) for c in (terms, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n_terms", "terms", "counts"]
            )

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(run, "doc_id long, n_terms long, terms array<int>, counts array<int>").where("n_terms > 0")


def classes_of(counted: DataFrame, n_docs: int, n_terms: int, best: int) -> DataFrame:
    """Documents with equal counts and length factor as one row: ``m, terms, counts, members``.

    ``members`` are the smallest ids, ``best`` at most, since no more can be listed. Classes
    are grouped by a hash and then by the counts themselves. Every task passes on only the
    smallest ids of a class, so any number of copies stays small.
    """
    product = f"cast(75 * n_terms as decimal(20, 0)) * cast({n_docs} as decimal(18, 0))"
    reduced = counted.where("doc_id is not null and size(terms) > 0").select(
        "doc_id", "terms", "counts", F.expr(f"25 + ({product}) div {n_terms}").alias("m")
    )
    key = ["hash", "m", "terms", "counts"]
    place = F.row_number().over(Window.partitionBy(*key).orderBy("doc_id"))
    kept = reduced.withColumn("hash", F.xxhash64("m", "terms", "counts")).withColumn("place", place).where(F.col("place") <= best)
    return kept.groupBy(*key).agg(F.sort_array(F.collect_list("doc_id")).alias("members")).drop("hash")


def score_classes(classes: DataFrame, queries: Queries, weights: np.ndarray, best: int) -> DataFrame:
    """The best classes of every task for each item: ``item int, item_id, score, members``.

    A class's first member stands before the members of every class that ranks behind it, so
    the ``best`` leading classes hold the ``best`` leading documents.
    """
    shared = classes.sparkSession.sparkContext.broadcast((queries.starts, queries.items, queries.times, queries.ids, weights))

    def scores(m: np.ndarray, lengths: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        starts, items, times, ids, weight = shared.value
        of_class = np.repeat(np.arange(len(m)), lengths)
        part = weight[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * m[of_class]))
        held = starts[terms + 1] - starts[terms]
        at = np.arange(held.sum()) + np.repeat(starts[terms] - (np.cumsum(held) - held), held)
        out = np.zeros(len(m) * len(ids), np.int64)
        np.add.at(out, np.repeat(of_class, held) * len(ids) + items[at], np.repeat(part, held) * times[at])
        return out.reshape(len(m), len(ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = shared.value[3]
        floor = np.ones(len(ids), np.int64)  # what a class must reach to be among an item's best
        top = np.zeros((0, 3), np.int64)  # item, score, first member
        members = np.zeros(0, object)
        step = max(1, CELLS // len(ids))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                m, terms, counts, listed = (c.slice(start, step) for c in batch.columns)
                numbers = [c.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in (terms, counts)]
                found = scores(m.to_numpy(), terms.value_lengths().to_numpy(), *numbers)
                at, item = np.nonzero(found >= floor)
                if not len(at):
                    continue
                first = pa.compute.list_element(listed, 0).to_numpy()
                new = np.column_stack([item, found[at, item], first[at]])
                order = np.lexsort([new[:, 2], -new[:, 1], new[:, 0]])
                order = order[rank_in_runs(new[order, 0]) < best]
                kept = np.empty(len(order), object)
                kept[:] = listed.take(pa.array(at[order])).to_pylist()
                top, members = np.concatenate([top, new[order]]), np.concatenate([members, kept])
                order = np.lexsort([top[:, 2], -top[:, 1], top[:, 0]])
                rank = rank_in_runs(top[order, 0])
                top, members, rank = top[order[rank < best]], members[order[rank < best]], rank[rank < best]
                last = top[rank == best - 1]
                floor[last[:, 0]] = last[:, 1]
        columns = [pa.array(top[:, 0], pa.int32()), pa.array([ids[i] for i in top[:, 0]], pa.int64())]
        columns += [pa.array(top[:, 1]), pa.array(members.tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["item", "item_id", "score", "members"])

    return classes.select("m", "terms", "counts", "members").mapInArrow(
        run, "item int, item_id long, score long, members array<long>"
    )


def rank_in_runs(values: np.ndarray) -> np.ndarray:
    """The place of every value within its run of equal values, from 0."""
    at = np.arange(len(values))
    begins = np.r_[True, values[1:] != values[:-1]][: len(values)]
    return at - np.maximum.accumulate(np.where(begins, at, 0))


def search(docs: DataFrame, items: DataFrame, work_dir: str, best: int = BEST) -> DataFrame:
    """The ``best`` documents of ``docs`` (doc_id, text) for each text of ``items`` (item_id, text).

    Returns ``item_id, rank, doc_id, score`` for scores above 0, equal scores by ascending
    doc_id. Null and empty texts have no terms: such documents are neither ranked nor counted,
    and such items get no rows. Documents without an id are counted but not listed. Repeated
    document rows are documents of their own; equal rows of ``items`` count once, and different
    texts under one item_id are ranked apart. Other columns are ignored. Tables of term counts
    are written to ``work_dir``, a new folder on shared storage.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    results = []
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        queries = Queries(chosen.orderBy("item_id", "text").collect())
        if not queries.vocabulary:
            continue
        count_terms(docs, queries.vocabulary).write.parquet(f"{work_dir}/counts-{block}")
        counted = spark.read.parquet(f"{work_dir}/counts-{block}")
        n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
        if not n_docs:
            break
        holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        frequencies = [holding.get(i, 0) for i in range(len(queries.vocabulary))]
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in frequencies], np.int64)
        scored = score_classes(classes_of(counted, n_docs, n_terms, best), queries, weights, best)
        members = scored.select("item", "item_id", "score", F.explode("members").alias("doc_id"))
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        results.append(members.withColumn("rank", rank).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score"))
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, results)
