"""Vocabularies of any size, as tables: built by a distributed sort, looked up by a join.

Features with few values are better served by ``operators.stats.feature_stats``
and ``operators.encoders.index_lookup``, which keep the vocabulary in one row
and in the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.operators.ranking import ordered_rank
from ridetime.session import broadcast_if_small


def ordered_vocabulary(df: DataFrame, col: str, by: str = "value", max_tokens: int | None = None) -> DataFrame:
    """Distinct values of ``col`` with ``position`` from 1 and ``count``: ``value``, ``position``, ``count``.

    ``by`` is ``value`` for ascending values, or ``frequency`` for the most
    frequent first and ties to the larger value. With ``max_tokens``, only
    positions up to ``max_tokens - 1`` are kept, one slot being that of unknown
    values. Nulls are no value. Rows are counted before they are shuffled, and
    the values are sorted in ranges, so neither a frequent value nor a large
    vocabulary meets in one task.
    """
    orders = {"value": [F.asc("value")], "frequency": [F.desc("count"), F.desc("value")]}
    if by not in orders:
        raise ValueError(f"unknown order {by!r}")
    counts = df.select(F.col(col).alias("value")).where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("count"))
    ranked = ordered_rank(counts, [], orders[by], rank_col="position")
    if max_tokens is not None:
        ranked = ranked.where(F.col("position") < max_tokens)
    return ranked.select("value", "position", "count")


def look_up(df: DataFrame, col: str, vocabulary: DataFrame, out: str) -> DataFrame:
    """Add ``out``, the bigint position of ``col`` in a vocabulary table; 0 for nulls and values that it lacks.

    The vocabulary is broadcast while it is small. Beyond that the rows are
    joined by a shuffle, in which adaptive execution splits a frequent value.
    """
    table = broadcast_if_small(vocabulary.select(F.col("value").alias("_value"), F.col("position").alias("_position")))
    joined = df.join(table, F.col(col) == F.col("_value"), "left")
    return joined.withColumn(out, F.coalesce("_position", F.lit(0).cast("bigint"))).drop("_value", "_position")
