"""Exact, seeded train/validation/test split per source file, without sorting the rows.

Within each file of n rows a seeded random order is drawn by hashing each row's
identity; the first floor(tr * n) rows in that order are train, the next
floor(va / (va + te) * (n - train)) validation, and the rest test.

Only two keys per file are needed: the last train key and the last validation
key. They are found by selection instead of a sort:

1. rows are counted per (file, bucket), where the bucket is the top bits of
   the 64-bit hash, so buckets are ordered like the hash; the aggregate is
   combined map-side and its result is small;
2. cumulative bucket counts name the bucket that holds each boundary position;
3. only the rows of those boundary buckets are ranked, which gives the exact
   boundary keys;
4. every row is compared with its file's two keys in a map-only pass.

No row is shuffled and no file is sorted in one task, however large it is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetime.session import broadcast_small_result

TRAIN, VALIDATION, TEST = "train", "validation", "test"
SPLITS = (TRAIN, VALIDATION, TEST)
BUCKET_BITS = 12  # few buckets keep the counts small; a boundary bucket still holds only 1 row in 4,096


def check_fractions(fractions: tuple[float, float, float]) -> tuple[float, float, float]:
    """Validate split fractions: three non-negative numbers summing to 1 (with tolerance)."""
    if len(fractions) != 3 or any(f < 0 for f in fractions):
        raise ValueError(f"expected three non-negative fractions, got {fractions}")
    if not math.isclose(sum(fractions), 1.0, rel_tol=0, abs_tol=1e-9):
        raise ValueError(f"split fractions must sum to 1, got {fractions} (sum {sum(fractions)})")
    return tuple(float(f) for f in fractions)


def split_sizes(n, fractions):
    """Column expressions (train, validation) sizes for a file of ``n`` rows; test is the rest."""
    tr, va, te = fractions
    train = F.floor(n * F.lit(tr))
    rest = n - train
    val_share = va / (va + te) if (va + te) > 0 else 0.0
    val = F.floor(rest * F.lit(val_share))
    return train, val


def assign_splits(rows: DataFrame, identity: list[str], fractions=(0.8, 0.1, 0.1), seed: int = 0,
                  group: str = "source_file") -> DataFrame:
    """Add ``split`` to every row: an exact seeded split per ``group``.

    ``identity`` lists columns that together identify each row uniquely within
    its group; their hash with ``seed`` is the random order, and they break
    the (unlikely) hash ties.
    """
    fractions = check_fractions(fractions)
    key_cols = ["_h", *identity]
    keyed = rows.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])) \
        .withColumn("_b", F.shiftright("_h", 64 - BUCKET_BITS))

    # 1-2. bucket counts, cumulative per group, and the boundary positions
    counts = keyed.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy("_b")
    counts = counts.select(group, "_b", "_c",
                           (F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
                           F.sum("_c").over(Window.partitionBy(group)).alias("_n"))
    counts = counts.withColumn("_before", F.coalesce("_before", F.lit(0)))
    train, val = split_sizes(F.col("_n"), fractions)
    targets = counts.withColumns({"_k1": train.cast("bigint"), "_k2": (train + val).cast("bigint")})
    inside = lambda k: (F.col("_before") < F.col(k)) & (F.col(k) <= F.col("_before") + F.col("_c"))
    boundary = targets.where(inside("_k1") | inside("_k2")).select(group, "_b", "_before", "_k1", "_k2")
    boundary = broadcast_small_result(boundary)  # at most two buckets per group

    # 3. rank only the rows of the boundary buckets to find the exact boundary keys
    brows = keyed.join(boundary, [group, "_b"], "inner")
    rw = Window.partitionBy(group, "_b").orderBy(*key_cols)
    brows = brows.withColumn("_pos", F.col("_before") + F.row_number().over(rw))
    key = F.struct(*[F.col(c) for c in key_cols])
    thresholds = brows.groupBy(group).agg(
        F.max(F.when(F.col("_pos") == F.col("_k1"), key)).alias("_t1"),
        F.max(F.when(F.col("_pos") == F.col("_k2"), key)).alias("_t2"))
    thresholds = broadcast_small_result(thresholds)  # one row per group

    # 4. map-only comparison of every row with its group's boundary keys
    out = keyed.join(thresholds, group, "left")
    row_key = F.struct(*[F.col(c) for c in key_cols])
    split = (F.when(F.col("_t1").isNotNull() & (row_key <= F.col("_t1")), F.lit(TRAIN))
             .when(F.col("_t2").isNotNull() & (row_key <= F.col("_t2")), F.lit(VALIDATION))
             .otherwise(F.lit(TEST)))
    return out.withColumn("split", split).drop("_h", "_b", "_t1", "_t2")


def split_balance(rows: DataFrame, fractions=(0.8, 0.1, 0.1), group: str = "source_file") -> DataFrame:
    """Per file: row counts per split against the exact sizes the split rule demands."""
    fractions = check_fractions(fractions)
    c = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("split") == TRAIN).cast("bigint")).alias("train"),
        F.sum((F.col("split") == VALIDATION).cast("bigint")).alias("validation"),
        F.sum((F.col("split") == TEST).cast("bigint")).alias("test"))
    train, val = split_sizes(F.col("rows"), fractions)
    ok = ((F.col("train") == train) & (F.col("validation") == val)
          & (F.col("test") == F.col("rows") - train - val))
    return c.select(group, "rows", "train", "validation", "test", ok.alias("ok"))
