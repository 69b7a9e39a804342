"""Equal-width histograms per group, with empty bins included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetime.session import broadcast_small_result


def is_finite(c: Column) -> Column:
    """True for finite numbers; null, NaN and infinities give false (NaN sorts above infinity)."""
    return F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False))


def equal_width_histogram(df: DataFrame, value: str, group: Sequence[str], bins: int = 100) -> DataFrame:
    """Per group, ``bins`` equal-width bins from the smallest to the largest finite value.

    Bins are [lower, upper) except the last, which includes the maximum. A
    group whose values are all equal is widened to value - 0.5 .. value + 0.5.
    Non-finite values are left out. Columns: group..., bin (1-based), lower,
    upper, count (0 for empty bins).
    """
    v = F.col(value)
    finite = df.where(is_finite(v)).select(*group, v.alias("_v"))
    bounds = finite.groupBy(*group).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    bounds = bounds.select(*group, F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
                           F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"))
    bounds = broadcast_small_result(bounds)  # one row per group
    raw_bin = F.floor((F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * bins) + 1
    binned = finite.join(bounds, list(group), "inner").select(
        *group, F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy(*group, "bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = bounds.select(*group, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    out = all_bins.join(counts, [*group, "bin"], "left")
    return out.select(*group, "bin",
                      (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
                      F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * width)
                      .alias("upper"),
                      F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def fixed_bin_histogram(df: DataFrame, value: str, group: Sequence[str], bins: int, lo: float = 0.0,
                        hi: float = 1.0) -> DataFrame:
    """Histogram over fixed bounds [lo, hi] with the last bin closed; empty bins included.

    Columns: group..., bin (1-based), count, share (count / group rows).
    """
    v = F.col(value)
    raw_bin = F.floor((v - F.lit(lo)) / F.lit(hi - lo) * bins) + 1
    b = df.select(*group, F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)).cast("int").alias("bin"))
    counts = b.groupBy(*group, "bin").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy(*group).agg(F.sum("count").alias("_n"))
    all_bins = totals.select(*group, "_n", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = all_bins.join(counts, [*group, "bin"], "left")
    c = F.coalesce("count", F.lit(0)).cast("bigint")
    return out.select(*group, "bin", c.alias("count"), (c / F.col("_n")).alias("share"))
