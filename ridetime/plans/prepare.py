"""Preparation jobs: zone summary, feature rows, written splits and feature statistics.

Later jobs (statistics, fitting, scoring, evaluation) need the written splits.
They are built once per input folder and settings into a keyed folder under
the shared work folder and reused while complete.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.operators.features import (FEATURE_COLUMNS, INT_FEATURES, NUMERIC_FEATURES,
                                         trip_features)
from ridetime.operators.geometry import zone_summary
from ridetime.operators.splitting import assign_splits, check_fractions
from ridetime.operators.stats import feature_stats, read_stats, write_stats
from ridetime.session import (broadcast_if_small, is_complete, keyed_dir, path_exists, read_table,
                              table_path, table_version)
from ridetime.sources.splits import read_splits, write_splits
from ridetime.sources.trips import scan_raw_trips

DEFAULT_FRACTIONS = (0.8, 0.1, 0.1)
DEFAULT_SEED = 20240101
# what tells the feature rows of a file apart, copies of a trip included
ROW_IDENTITY = ["record_file", "record_pos", "pickup_zone_row", "dropoff_zone_row"]
# bump when the stored layout or the preparation rules change
LAYOUT_VERSION = 2


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone summary, computed once per zone table and stored, then broadcast after a size check.

    The summary is small (one row per zone record) but its projection
    arithmetic is heavy, so every later job reads the stored table instead
    of recomputing it.
    """
    path, done = _artifact_dir(spark, "zones", table_version(spark, data_dir, "zone_shapes"))
    if not done:
        # not coalesced to one file: its task would hold the aggregation memory of every shuffle partition at once
        zone_summary(read_table(spark, data_dir, "zone_shapes")).write.mode("errorifexists").parquet(path)
    return broadcast_if_small(spark.read.parquet(path))


def feature_rows(spark: SparkSession, data_dir: str, table: str = "taxi_trips") -> DataFrame:
    """Clean, zone-enriched feature rows of all trips, with their record order columns."""
    trips = scan_raw_trips(spark, table_path(data_dir, table))
    return trip_features(trips, zone_dimension(spark, data_dir), extra=("record_file", "record_pos"))


def split_rows(spark: SparkSession, data_dir: str, fractions=DEFAULT_FRACTIONS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Feature rows with an exact seeded split per source file (not yet written)."""
    return assign_splits(feature_rows(spark, data_dir), ROW_IDENTITY, fractions=fractions, seed=seed)


def _artifact_dir(spark: SparkSession, prefix: str, *parts) -> tuple[str, bool]:
    """First complete attempt folder for an artifact, or the first unused one to build in."""
    return _attempt_dir(spark, keyed_dir(spark, prefix, LAYOUT_VERSION, *parts))


def _attempt_dir(spark: SparkSession, base: str) -> tuple[str, bool]:
    """As ``_artifact_dir``, for a base path; a folder that a killed write left behind is passed over."""
    for attempt in range(100):
        d = f"{base}-{attempt}"
        if is_complete(spark, d):
            return d, True
        if not path_exists(spark, d):
            return d, False
    raise RuntimeError(f"too many incomplete attempts under {base}")


def stored_table(spark: SparkSession, base: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``build`` computes, written under ``base`` on first use and read back."""
    path, done = _attempt_dir(spark, base)
    if not done:
        build().write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def prepared_splits(spark: SparkSession, data_dir: str, fractions=DEFAULT_FRACTIONS,
                    seed: int = DEFAULT_SEED) -> str:
    """Folder of the written splits for ``data_dir``; builds them on first use."""
    fractions = check_fractions(fractions)
    path, done = _artifact_dir(spark, "splits", table_version(spark, data_dir, "taxi_trips", "zone_shapes"), fractions, seed)
    if not done:
        write_splits(split_rows(spark, data_dir, fractions, seed), path)
    return path


def stats_path(splits_path: str) -> str:
    """Statistics are stored next to the splits they describe."""
    return splits_path.rstrip("/") + "_stats"


def stored_stats(spark: SparkSession, base: str, rows: DataFrame, texts: Sequence[str] = ()) -> DataFrame:
    """Statistics of the train rows among ``rows``, written as JSON under ``base`` on first use.

    ``texts`` names string features that get a vocabulary beside the standard features.
    """
    path, done = _attempt_dir(spark, base)
    if not done:
        write_stats(feature_stats(rows.where(F.col("split") == "train"), NUMERIC_FEATURES, INT_FEATURES, texts), path)
    return read_stats(spark, path)


def training_stats(spark: SparkSession, splits_path: str) -> DataFrame:
    """Statistics of the train split, stored next to the splits."""
    return stored_stats(spark, stats_path(splits_path), read_splits(spark, splits_path))


def prepared_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature rows of every split, as the later jobs read them."""
    return read_splits(spark, prepared_splits(spark, data_dir))


def refreshed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature rows and splits after reissued files replaced theirs.

    Only the reissued files are prepared and written. The splits of all other
    files are read where they lie, so the cost follows the reissue and every
    kept row keeps its split. The statistics of the new train split are stored
    beside the reissued splits.
    """
    base = prepared_splits(spark, data_dir)
    path, done = _artifact_dir(spark, "reissued-splits", table_version(spark, data_dir, "trips_reissued", "zone_shapes"))
    if not done:
        rows = feature_rows(spark, data_dir, "trips_reissued")
        write_splits(assign_splits(rows, ROW_IDENTITY, DEFAULT_FRACTIONS, DEFAULT_SEED), path)
    names = read_table(spark, data_dir, "trips_reissued").select("source_file").distinct().collect()  # one a month
    kept = read_splits(spark, base).where(~F.col("source_file").isin([r[0] for r in names]))
    out = kept.unionByName(read_splits(spark, path))
    stored_stats(spark, keyed_dir(spark, "refreshed-stats", base, path), out)
    return out
