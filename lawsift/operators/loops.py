"""Loops of a directed graph: its strongly connected components, found by joins alone.

Every node takes the smallest node that leads to it as its colour. A loop never crosses
colours, and the nodes of a colour that lead back to its smallest node form that node's loop.
Loops that were found leave the graph, and the rest is coloured anew until nothing is left.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, functions as F


def loops(edges: DataFrame, work_dir: str) -> DataFrame:
    """``node, loop`` for every node of ``edges`` (a, b) that leads back to itself.

    ``loop`` is the smallest node of the loop; nodes may be of any type that Spark can order.
    Repeated edges count once and rows with a null end are ignored. Each step is written to
    ``work_dir``, a new folder on shared storage, so plans stay short and a lost executor
    costs a task. A hub's smallest colour is found by an aggregate that combines before the
    shuffle.
    """
    spark = edges.sparkSession
    number = count()

    def saved(rows: DataFrame) -> DataFrame:
        path = f"{work_dir}/step-{next(number)}"
        rows.write.parquet(path)
        return spark.read.parquet(path)

    links = saved(edges.select("a", "b").where("a is not null and b is not null").distinct())
    rest, found = links.where("a != b"), []
    while not (rest := _without_dead_ends(rest, saved)).isEmpty():
        colours = _colours(rest, saved)
        ends = [colours.select(F.col("node").alias(end), F.col("colour").alias(f"{end}_colour")) for end in ("a", "b")]
        inside = saved(rest.join(ends[0], "a").join(ends[1], "b").where("a_colour = b_colour").select("a", "b", F.col("a_colour").alias("colour")))
        reached = last = inside.where("b = colour").select(F.col("b").alias("node"), F.col("colour").alias("loop")).distinct()
        while not last.isEmpty():
            before = inside.join(last.select(F.col("node").alias("b")), "b", "left_semi").select(F.col("a").alias("node"), F.col("colour").alias("loop"))
            last = saved(before.distinct().join(reached, "node", "left_anti"))
            reached = saved(reached.unionByName(last))
        found.append(reached)
        nodes = reached.select("node")
        rest = saved(inside.join(nodes, F.col("a") == F.col("node"), "left_anti").join(nodes, F.col("b") == F.col("node"), "left_anti").select("a", "b"))
    alone = links.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("loop"))
    if not found:
        return alone
    longer = reduce(DataFrame.unionByName, found)
    return longer.unionByName(alone.join(longer, "node", "left_anti"))


def _without_dead_ends(edges: DataFrame, saved) -> DataFrame:
    """The edges that are left when nodes that nothing leads to, or that lead nowhere, are taken away in turn."""
    size = None
    while size != (size := edges.count()):
        sources, targets = edges.select(F.col("a").alias("b")).distinct(), edges.select(F.col("b").alias("a")).distinct()
        edges = saved(edges.join(targets, "a", "left_semi").join(sources, "b", "left_semi").select("a", "b"))
    return edges


def _colours(edges: DataFrame, saved) -> DataFrame:
    """``node, colour``: the smallest node from which each node can be reached, itself included."""
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    colours = saved(nodes.select("node", F.col("node").alias("colour"), F.lit(True).alias("changed")))
    while not colours.where("changed").isEmpty():
        news = edges.join(colours.where("changed").select(F.col("node").alias("a"), "colour"), "a")
        least = news.groupBy(F.col("b").alias("node")).agg(F.min("colour").alias("offered"))
        better = F.coalesce(F.col("offered") < F.col("colour"), F.lit(False))
        colours = saved(
            colours.join(least, "node", "left").select("node", F.when(better, F.col("offered")).otherwise(F.col("colour")).alias("colour"), better.alias("changed"))
        )
    return colours
