"""Stored splits: writing, scanning a prefix of files, taking rows, cutting batches.

Splits are stored as Parquet partitioned by ``split`` and ``source_file``, so
reading one split or a few files prunes partitions instead of filtering rows.
Besides the feature columns every stored row keeps its record order in the
landed input (``record_file``, ``record_pos``), which defines "file order".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridetime.operators.features import FEATURE_TYPES
from ridetime.operators.ranking import ordered_rank

ORDER_COLUMNS = ("record_file", "record_pos")
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 48  # three splits of a year's monthly files, and some more

SPLIT_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("trip_id", T.LongType()),
     T.StructField("pickup_zone_row", T.IntegerType()), T.StructField("dropoff_zone_row", T.IntegerType())]
    + [T.StructField(c, t) for c, t in FEATURE_TYPES.items()]
    + [T.StructField("record_file", T.StringType()), T.StructField("record_pos", T.LongType()),
       T.StructField("split", T.StringType())])

# Stored row order within a file: the landed record order, then the zone records of a fanned-out trip.
FILE_ORDER = ("source_file", "record_file", "record_pos", "pickup_zone_row", "dropoff_zone_row")


def write_splits(rows: DataFrame, path: str) -> None:
    """Write split rows partitioned by split and source file; fails if ``path`` exists.

    Every task keeps the files of up to ``OPEN_FILES`` folders open. Otherwise it
    would hold and sort all of its rows by folder first.
    """
    spark = rows.sparkSession
    previous = spark.conf.get(OPEN_FILES_CONF)
    spark.conf.set(OPEN_FILES_CONF, str(OPEN_FILES))
    try:
        (rows.select(SPLIT_SCHEMA.fieldNames())
             .write.mode("errorifexists").partitionBy("split", "source_file").parquet(path))
    finally:
        spark.conf.set(OPEN_FILES_CONF, previous)


def read_splits(spark: SparkSession, path: str) -> DataFrame:
    """All stored split rows, with columns in :data:`SPLIT_SCHEMA` order."""
    return spark.read.schema(SPLIT_SCHEMA).parquet(path).select(SPLIT_SCHEMA.fieldNames())


def read_split(spark: SparkSession, path: str, split: str) -> DataFrame:
    return read_splits(spark, path).where(F.col("split") == split)


def first_files(spark: SparkSession, path: str, split: str, max_files: int | None) -> list[str] | None:
    """The first ``max_files`` source files of a split in code-point order; None means all."""
    if max_files is None:
        return None
    if max_files < 0:
        raise ValueError("max_files must be non-negative or None")
    files = (read_split(spark, path, split).select("source_file").distinct()
             .orderBy("source_file").limit(max_files).collect())
    return [r.source_file for r in files]


def scan_split(spark: SparkSession, path: str, split: str = "train", columns=None,
               max_files: int | None = None) -> DataFrame:
    """Rows of one split from its first ``max_files`` source files, with the chosen columns.

    The file list is a bounded driver-side list (one name per file); the
    filter on it prunes partitions at the scan.
    """
    df = read_split(spark, path, split)
    files = first_files(spark, path, split, max_files)
    if files is not None:
        df = df.where(F.col("source_file").isin(files))
    return df.select(*columns) if columns else df


def take_rows(df: DataFrame, take_size: int = -1) -> DataFrame:
    """The first ``take_size`` rows in file order with ``pos`` from 1; -1 keeps all rows.

    With a limit, only the leading files that can hold the first ``take_size``
    rows are ranked: rows are counted per source file (one small aggregate),
    and the later files are pruned before the ranking shuffle.
    """
    if take_size is not None and take_size >= 0:
        counts = df.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).orderBy("source_file").collect()
        needed, total = [], 0
        for r in counts:  # one row per source file
            if total >= take_size:
                break
            needed.append(r.source_file)
            total += r.n
        df = df.where(F.col("source_file").isin(needed))
    ranked = ordered_rank(df, [], list(FILE_ORDER), rank_col="pos").drop("group_rows")
    if take_size is not None and take_size >= 0:
        ranked = ranked.where(F.col("pos") <= take_size)
    return ranked


def assign_batches(df: DataFrame, batch_size: int, pos: str = "pos") -> DataFrame:
    """``batch_id`` = floor((pos - 1) / batch_size): consecutive batches, the last one short."""
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    return df.withColumn("batch_id", F.floor((F.col(pos) - 1) / F.lit(batch_size)).cast("bigint"))


def epoch_batch_order(batches: DataFrame, epochs: int, seed: int) -> DataFrame:
    """A seeded permutation of batch ids per epoch: (epoch, batch_id, position from 0).

    Batch membership never changes; each epoch orders the batches by a hash of
    (seed, epoch, batch_id). The batch table has one row per batch, so it is
    small next to the rows.
    """
    ids = batches.select("batch_id").distinct()
    pairs = ids.select(F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"), "batch_id")
    h = F.xxhash64(F.lit(seed), F.col("epoch"), F.col("batch_id"))
    ranked = ordered_rank(pairs.withColumn("_h", h), ["epoch"], ["_h", "batch_id"], rank_col="_r")
    return ranked.select("epoch", "batch_id", (F.col("_r") - 1).alias("position"))
