"""Exact discrete percentiles per group without sorting or collecting a group.

The value at position ceil(q * n) of a group's ascending values is found in
three aggregate passes, all combined map-side:

1. a mergeable approximate-quantile sketch gives, per group and level, a value
   window [lo, hi] that must contain the exact answer (its rank error is at
   most n / accuracy, and the window is taken three error widths wide);
2. one aggregate counts the rows below each window and the rows of every
   distinct value inside it, a table of a few rows per group and level;
3. a running sum over those distinct values picks the exact one.

The work per group is proportional to the rows in its window, about
6 n / accuracy plus ties, so a hot group costs no single task its full size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetime.session import broadcast_small_result


def exact_percentiles(df: DataFrame, group: Sequence[str], value: str, levels: Sequence[float],
                      accuracy: int = 10_000) -> DataFrame:
    """Rows (group..., level, n, value): the value at position ceil(level * n) of each group (null values left out)."""
    eps = 3.0 / accuracy  # three rank-error widths of margin on each side
    v = F.col(value).cast("double")
    base = df.where(v.isNotNull()).select(*group, v.alias("_v"))
    lows = [max(q - eps, 0.0) for q in levels]
    highs = [min(q + eps, 1.0) for q in levels]
    sketch = base.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", lows, accuracy).alias("_lo"),
        F.percentile_approx("_v", highs, accuracy).alias("_hi"))
    windows = sketch.select(*group, "n", F.posexplode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in levels]),
                                                                   "_lo", "_hi")).alias("_i", "_w"))
    windows = windows.select(*group, "n", F.col("_w.0").alias("level"),
                             F.col("_w._lo").alias("_lo"), F.col("_w._hi").alias("_hi"))
    windows = windows.withColumn("_k", F.ceil(F.col("level") * F.col("n")).cast("bigint"))
    windows = windows.withColumn("_k", F.greatest(F.col("_k"), F.lit(1)))
    windows = broadcast_small_result(windows)  # levels rows per group

    j = base.join(windows, list(group), "inner")
    below = j.groupBy(*group, "level").agg(F.sum((F.col("_v") < F.col("_lo")).cast("bigint")).alias("_below"))
    inside = (j.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
              .groupBy(*group, "level", "_v").agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*group, "level").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (inside.join(below, [*group, "level"]).join(windows.select(*group, "level", "n", "_k"), [*group, "level"])
              .withColumn("_pos", F.col("_below") + F.sum("_c").over(w)))
    picked = ranked.where(F.col("_pos") >= F.col("_k")).groupBy(*group, "level").agg(
        F.first("n").alias("n"), F.min("_v").alias("value"))
    return picked.select(*group, "level", "n", "value")
