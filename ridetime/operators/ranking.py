"""Exact positions within groups without sorting any group in a single task.

``row_number()`` over ``Window.partitionBy(g)`` sorts each group in one task,
which breaks when one group holds a large share of the rows. Here rows are
range-partitioned on the full sort key (group, order columns, tie-break), so
even a hot group or a run of equal values is spread over many partitions.
Each partition is sorted locally, the rows are numbered in that order, and a
small table of per-partition counts gives every partition its offset inside
each group. The numbered frame is checkpointed so that the counts and the
rows come from the same materialised partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetime.session import broadcast_small_result, shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


TARGET_PARTITION_BYTES = 128 * 1024 * 1024
UNKNOWN_SIZE = 2**63 - 1  # what the planner assumes for an input it cannot size


def range_partitions(df: DataFrame, at_least: int | None = None, max_partitions: int = 100_000) -> int:
    """Partitions for ``df``: the bytes its plan reads over 128 MB, but ``at_least`` (the shuffle setting).

    The planner's estimate for the whole plan would not do, as it multiplies
    the sizes of joined tables. Inputs of unknown size count as nothing. The
    estimate comes from planning only, so nothing runs to size the ranges.
    """
    spark = df.sparkSession
    base = at_least or int(spark.conf.get("spark.sql.shuffle.partitions"))
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    size = sum(n for n in sizes if n < UNKNOWN_SIZE)
    return int(min(max(base, -(-size // TARGET_PARTITION_BYTES)), max_partitions))


def ordered_rank(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                 rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row within its group.

    ``order`` must make the order total within a group (end it with a unique
    key); otherwise equal rows get distinct but arbitrary positions.
    Also adds ``group_rows``: the number of rows in the row's group.
    """
    spark = df.sparkSession
    shared_dir(spark)  # makes sure a reliable checkpoint folder is set
    n_parts = partitions or range_partitions(df)
    keys = [F.col(g) for g in group] + [F.col(o) if isinstance(o, str) else o for o in order]
    staged = (df.repartitionByRange(n_parts, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_mid", F.monotonically_increasing_id())
                .withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
                .persist(StorageLevel.MEMORY_AND_DISK))
    # persisting first lets the checkpoint write the computed partitions instead of recomputing them
    numbered = staged.checkpoint(eager=True)
    staged.unpersist()
    counts = (numbered.groupBy("_pid", *group)
              .agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first")))
    w = Window.partitionBy(*group).orderBy("_pid")
    offsets = counts.select(
        "_pid", *group, "_first",
        (F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_cnt")).alias("_before"),
        F.sum("_cnt").over(Window.partitionBy(*group)).alias("group_rows"))
    # one row per (partition, group) with rows
    offsets = broadcast_small_result(offsets.select(
        F.col("_pid").alias("_opid"), *[F.col(g).alias(f"_o_{g}") for g in group],
        "_first", "_before", "group_rows"))
    cond = [numbered["_pid"] == offsets["_opid"]] + [numbered[g].eqNullSafe(offsets[f"_o_{g}"]) for g in group]
    ranked = numbered.join(offsets, cond, "inner")
    return ranked.withColumn(rank_col, F.col("_before") + (F.col("_mid") - F.col("_first")) + 1).drop(
        "_pid", "_mid", "_first", "_before", "_opid", *[f"_o_{g}" for g in group])
