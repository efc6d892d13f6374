"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, functions as F


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """The smallest node reachable from every node of ``edges`` (a, b): ``node, component``.

    Each round links a node's larger neighbours to its smallest one, then a node's smaller
    neighbours to the smallest one, until every component is a star around its smallest
    node. Edges never grow in number, and a hub's smallest neighbour is found by an
    aggregation that combines before the shuffle. Every round is written to ``work_dir``, a
    new folder on shared storage, so lost executors cost a task retry and plans stay short.
    """
    spark = edges.sparkSession

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))

    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    current.write.parquet(f"{work_dir}/edges-0")
    before = None
    for turn in count(1):
        current = spark.read.parquet(f"{work_dir}/edges-{turn - 1}")
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        least = smallest(large)
        small = (
            large.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .where("a != b")
            .distinct()
        )
        small.write.parquet(f"{work_dir}/edges-{turn}")
        done = spark.read.parquet(f"{work_dir}/edges-{turn}")
        # Edges always point to a smaller node; a star forest is the one state that repeats.
        after = done.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    nodes = done.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(done.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
