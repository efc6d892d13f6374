"""Helpers shared by the operators: size-checked broadcast of lookup tables."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, Window, functions as F

# Lookups up to this many rows and about this many bytes are shipped whole to every task.
# Above either bound the join falls back to a shuffled join that Spark sizes (and splits,
# if skewed) at run time.
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def lookup_sizes(max_rows: int = BROADCAST_MAX_ROWS, **lookups: DataFrame) -> dict[str, tuple[int, int]]:
    """Rows and approximate bytes (JSON text length) of several lookups, in one Spark job.

    Each lookup is read only up to ``max_rows + 1`` rows, so the check stays cheap
    however large a table turns out to be.
    """
    if not lookups:
        return {}
    parts = [
        df.limit(max_rows + 1)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))), F.lit(0)).cast("long").alias("bytes"),
        )
        .select(F.lit(name).alias("name"), "n", "bytes")
        for name, df in lookups.items()
    ]
    rows = reduce(DataFrame.unionByName, parts).collect()
    return {r["name"]: (r["n"], r["bytes"]) for r in rows}


def bounded_broadcast(
    max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES, **lookups: DataFrame
) -> dict[str, DataFrame]:
    """Mark each lookup for broadcast only if its rows and bytes are within the bounds.

    The sizes are checked together in one small job; a lookup that is too large is
    returned unchanged so the planner uses a shuffled join for it.
    """
    sizes = lookup_sizes(max_rows, **lookups)
    return {
        name: (F.broadcast(df) if sizes[name][0] <= max_rows and sizes[name][1] <= max_bytes else df)
        for name, df in lookups.items()
    }


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks before a fan-out.

    A table stored as a few large row groups scans as a few tasks, and every row the
    fan-out derives from it would stay in those tasks. Only such inputs are
    redistributed (round-robin); a scan that already has enough splits, as any large
    table does, is returned unchanged and costs no shuffle.
    """
    try:
        wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except (AttributeError, PySparkNotImplementedError):
        # Remote (Spark Connect) sessions expose no partition counts; leave the plan as is.
        return df
    return df if splits >= wanted else df.repartition(wanted)


def top_k_per_group(
    df: DataFrame, groups: list[str], order: list, k: int, ties: list[str], salts: int = 64
) -> DataFrame:
    """The first ``k`` rows of every group by ``order`` (then ``ties``), with a ``rank`` column.

    Two phases keep a hot group from landing in one task: rows are first ranked within
    (group, salt) sub-groups, the salt being a hash of the tie-breaking columns, and
    only each sub-group's first ``k`` rows -- at most ``salts * k`` per group -- are
    ranked again per group. The result is exact: a row in a group's first ``k`` is
    also in its sub-group's first ``k``.
    """
    full_order = [*order, *[F.col(c).asc() for c in ties]]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*ties), F.lit(salts)))
    first = (
        salted.withColumn("_r", F.row_number().over(Window.partitionBy(*groups, "_salt").orderBy(*full_order)))
        .where(F.col("_r") <= k)
        .drop("_r", "_salt")
    )
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*full_order)))
    return ranked.where(F.col("rank") <= k)
