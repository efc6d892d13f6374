"""Near-duplicate documents by SimHash and vantage-point trees.

A fingerprint has 64 bits; two documents are linked when few bits differ. To find links
without comparing all pairs, the 64 bits are cut into blocks. Of two fingerprints within
``radius`` bits, at least one block differs in ``radius // blocks`` bits or fewer, so each
block gets its own vantage-point tree under the Hamming distance of that block alone,
where the search radius is small and the triangle inequality prunes well.

The top of each tree deals fingerprints into shards: each belongs to one shard and also
visits the shards its search radius overlaps. Inside a shard the tree goes on until few
fingerprints are left, which are compared on all 64 bits.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F

from lawsift.llm.components import connected_components

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
# Fingerprints per shard that the top of the trees aims at, and per leaf inside a shard.
# Each level of the top makes about a third more visits, and a shard takes a few megabytes.
SHARD_SIZE = 200_000
LEAF_SIZE = 256
# Fingerprints that are brought to the driver to choose the splits, at most.
SPLIT_SAMPLE = 20_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit is the majority vote of its shingles' XXH64 hashes."""
    words = text.encode("utf-8").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(words_per_shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(sum(1 << i for i in np.flatnonzero(2 * votes > len(hashes)).tolist()))


def row_hash(docs: DataFrame) -> Column:
    return F.xxhash64(*(docs[f"`{name}`"] for name in docs.columns))


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, the 64-bit ``bits`` (as a signed long) and ``row_hash`` of every row.

    Null texts count as empty. ``row_hash`` is a hash of all columns of the row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py() or "", words_per_shingle) for t in batch.column(1)]
            signed = np.array(bits, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed), batch.column(2)], ["doc_id", "bits", "row_hash"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"), row_hash(docs)).mapInArrow(
        run, "doc_id long, bits long, row_hash long"
    )


def _distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def block_mask(block: int) -> np.uint64:
    return np.uint64(((1 << BLOCK_BITS) - 1) << (block * BLOCK_BITS))


def _split(points: np.ndarray, mask: np.uint64, seed: int) -> tuple[np.uint64, int] | None:
    """A vantage point and the distance that halves ``points`` best; ``None`` if all are alike."""
    rng = np.random.default_rng(seed)
    best = None
    for vantage in points[rng.integers(0, len(points), 4)]:
        near = np.bincount(_distance(points & mask, vantage & mask), minlength=65).cumsum()
        limit = int(np.abs(near[:-1] - len(points) / 2).argmin())
        smaller = min(near[limit], len(points) - near[limit])
        if smaller and (best is None or smaller > best[0]):
            best = (smaller, vantage, limit)
    return None if best is None else best[1:]


def top_tree(sample: np.ndarray, mask: np.uint64, levels: int, seed: int = 1) -> tuple | None:
    """Nested ``(vantage, limit, inner, outer)`` down to ``levels``; ``None`` stands for a shard."""
    if levels == 0 or len(sample) < 2:
        return None
    found = _split(sample, mask, seed)
    if found is None:
        return None
    vantage, limit = found
    inside = _distance(sample & mask, vantage & mask) <= limit
    return (
        vantage,
        limit,
        top_tree(sample[inside], mask, levels - 1, 2 * seed),
        top_tree(sample[~inside], mask, levels - 1, 2 * seed + 1),
    )


def shards_of(points: np.ndarray, tree: tuple | None, mask: np.uint64, radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, places in ``points``, whether the shard is the point's own) for every shard reached."""
    stack = [(tree, 1, np.arange(len(points)), np.ones(len(points), bool))]
    while stack:
        node, name, at, own = stack.pop()
        if not len(at):
            continue
        if node is None:
            yield name, at, own
            continue
        vantage, limit, inner, outer = node
        distance = _distance(points[at] & mask, vantage & mask).astype(np.int64)
        for child, side, reached, belongs in (
            (inner, 0, distance - radius <= limit, distance <= limit),
            (outer, 1, distance + radius > limit, distance > limit),
        ):
            stack.append((child, 2 * name + side, at[reached], (own & belongs)[reached]))


class Links:
    """Union-find over the fingerprints of a shard."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return int(i)

    def join(self, group: np.ndarray) -> None:
        roots = {self.root(i) for i in group.tolist()}
        self.parent[list(roots)] = min(roots)


def _compare(points: np.ndarray, own: np.ndarray, visiting: np.ndarray, radius: int, links: Links) -> None:
    """Link all of ``visiting`` with those of ``own`` within ``radius`` bits, without listing pairs.

    Groups of near copies have very many pairs. Each row of the comparison is joined as one
    group instead, and rows that hit the same fingerprints are joined once.
    """
    for start in range(0, len(visiting), 4096):
        some = visiting[start : start + 4096]
        close = _distance(points[some][:, None], points[own][None, :]) <= radius
        hits = np.flatnonzero(close.sum(axis=1) > np.isin(some, own))  # more than itself
        if not len(hits):
            continue
        packed = np.packbits(close[hits], axis=1)
        order = np.lexsort(packed.T)
        new = np.ones(len(order), bool)
        new[1:] = (packed[order][1:] != packed[order][:-1]).any(axis=1)
        for rows in np.split(order, np.flatnonzero(new)[1:]):
            links.join(np.concatenate([some[hits[rows]], own[close[hits[rows[0]]]]]))


def link_shard(points: np.ndarray, own: np.ndarray, mask: np.uint64, radius: int, block_radius: int) -> np.ndarray:
    """Component root (a place in ``points``) of every fingerprint, linked through this shard.

    ``own`` marks the fingerprints that belong to the shard; the others only visit it.
    """
    links = Links(len(points))
    stack = [(np.flatnonzero(own), np.arange(len(points)), 1)]
    while stack:
        members, visiting, name = stack.pop()
        if not len(members) or not len(visiting):
            continue
        found = _split(points[members], mask, name % (1 << 31)) if len(members) > LEAF_SIZE else None
        if found is None:
            for start in range(0, len(members), LEAF_SIZE):
                _compare(points, members[start : start + LEAF_SIZE], visiting, radius, links)
            continue
        vantage, limit = found
        of_members = _distance(points[members] & mask, vantage & mask)
        of_visiting = _distance(points[visiting] & mask, vantage & mask).astype(np.int64)
        stack.append((members[of_members <= limit], visiting[of_visiting - block_radius <= limit], 2 * name))
        stack.append((members[of_members > limit], visiting[of_visiting + block_radius > limit], 2 * name + 1))
    return np.array([links.root(i) for i in range(len(points))], np.int64)


def fingerprint_links(distinct: DataFrame, count: int, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges (a, b) between distinct ``bits`` that connect all fingerprints within ``max_distance``.

    The edges span the same components as all close pairs, but each shard gives at most
    one per fingerprint. Splits come from a bounded sample; they only steer how evenly
    the work is dealt, never which links are found.
    """
    spark = distinct.sparkSession
    block_radius = max_distance // BLOCKS
    levels = max(0, math.ceil(math.log2(max(count, 1) / SHARD_SIZE)))
    sample = np.array(
        [r[0] for r in distinct.orderBy(F.xxhash64("bits")).limit(SPLIT_SAMPLE).collect()] if levels else [], np.int64
    ).view(np.uint64)
    trees = spark.sparkContext.broadcast([top_tree(sample, block_mask(b), levels) for b in range(BLOCKS)])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False)
            for block, tree in enumerate(trees.value):
                for shard, at, own in shards_of(bits.view(np.uint64), tree, block_mask(block), block_radius):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), shard * BLOCKS + block)), pa.array(bits[at]), pa.array(own)],
                        ["shard", "bits", "own"],
                    )

    def link(key: tuple, table: pa.Table) -> pa.Table:
        bits = table["bits"].to_numpy()
        own = table["own"].to_numpy()
        order = np.argsort(bits, kind="stable")
        bits, own = bits[order], own[order]
        roots = link_shard(bits.view(np.uint64), own, block_mask(key[0].as_py() % BLOCKS), max_distance, block_radius)
        linked = np.flatnonzero(roots != np.arange(len(bits)))
        return pa.table({"a": bits[linked], "b": bits[roots[linked]]})

    dealt = distinct.select("bits").mapInArrow(deal, "shard long, bits long, own boolean")
    return dealt.groupBy("shard").applyInArrow(link, "a long, b long")


def hex_bits(bits: Column) -> Column:
    """16 lowercase hexadecimal digits of a fingerprint."""
    return F.lpad(F.lower(F.hex(bits)), 16, "0")


def near_duplicates(
    docs: DataFrame, work_dir: str, words_per_shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Fingerprint and duplicate group of every document: ``doc_id, bits, component_id``.

    ``component_id`` is the smallest ``doc_id`` that links of at most ``max_distance`` bits
    lead to, the document itself included. ``docs`` has ``doc_id`` and ``text``; other
    columns are ignored and every row gives one row. Texts without words have fingerprint
    zero and are linked like any other. Null ids never name a group that has other ids.
    Exact copies share a fingerprint and are compared once. Steps are written to
    ``work_dir``, a new folder on shared storage.
    """
    spark = docs.sparkSession
    fingerprints(docs, words_per_shingle).write.parquet(f"{work_dir}/fingerprints")
    marked = spark.read.parquet(f"{work_dir}/fingerprints")
    marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{work_dir}/distinct")
    distinct = spark.read.parquet(f"{work_dir}/distinct")
    edges = fingerprint_links(distinct, distinct.count(), max_distance)
    groups = connected_components(edges, f"{work_dir}/components")
    named = distinct.join(groups, distinct["bits"] == groups["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named.join(smallest, "component").select("bits", "component", "component_id").write.parquet(f"{work_dir}/groups")
    return marked.join(spark.read.parquet(f"{work_dir}/groups"), "bits").select("doc_id", "bits", "component_id")


def keep_one_of_each(docs: DataFrame, work_dir: str, **options: int) -> DataFrame:
    """``docs`` with one row of every duplicate group: one with the smallest id.

    All columns are kept. Of several rows with that id, also equal ones, one stays (a fixed
    choice by content); a row without an id stays only if its whole group has none. Texts
    that share an id without being near duplicates are in different groups, so none is lost.
    """
    spark = docs.sparkSession
    near_duplicates(docs, work_dir, **options)
    marked, groups = (spark.read.parquet(f"{work_dir}/{name}") for name in ("fingerprints", "groups"))
    first = marked.join(groups, "bits").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    first.groupBy("component").agg(F.min("row_hash").alias("_kept")).select("_kept").write.parquet(f"{work_dir}/kept")
    kept = spark.read.parquet(f"{work_dir}/kept")
    # Equal rows share their hash; they are combined before the shuffle.
    return docs.withColumn("_row", row_hash(docs)).join(kept, F.col("_row") == F.col("_kept"), "left_semi").dropDuplicates(["_row"]).drop("_row")
