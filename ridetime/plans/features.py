"""Jobs over the clean feature rows and the stored splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.functions.dates import trip_duration
from ridetime.functions.distributions import DEFAULT_LEVELS, HALF_LOG_2PI
from ridetime.operators.encoders import MIN_STD, encoded_vector
from ridetime.operators.features import (FEATURE_COLUMNS, INT_FEATURES, NUMERIC_FEATURES, distance_ok,
                                         duration_ok)
from ridetime.operators.quantiles import exact_percentiles
from ridetime.operators.splitting import split_balance
from ridetime.operators.stats import frequency_vocabulary as _frequency_vocabulary
from ridetime.operators.stats import stats_dict
from ridetime.operators.vocabularies import look_up, ordered_vocabulary
from ridetime.plans.prepare import prepared_features, prepared_splits, refreshed_features, stored_table, training_stats
from ridetime.session import broadcast_if_small, broadcast_small_result, read_table
from ridetime.sources.splits import assign_batches, epoch_batch_order as _epoch_batch_order
from ridetime.sources.splits import scan_split, take_rows as _take_rows
from ridetime.sources.trips import read_trips

PREPROCESS_COLUMNS = list(FEATURE_COLUMNS) + ["split"]


def preprocess_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, zone-enriched feature rows split 0.8/0.1/0.1 per source file.

    The splits are written once (partitioned by split and source file) and
    read back; see :func:`ridetime.plans.prepare.prepared_splits`.
    """
    return prepared_features(spark, data_dir).select(PREPROCESS_COLUMNS)


def refresh_splits_after_reissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of :func:`preprocess_trips` after reissued months replaced their rows and splits."""
    return refreshed_features(spark, data_dir).select(PREPROCESS_COLUMNS)


def weekday_travel_time_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekday: feature rows, mean and population variance of travel time in seconds."""
    rows = prepared_features(spark, data_dir)
    t = F.col("target").cast("double")
    return rows.groupBy("weekday").agg(F.count(F.lit(1)).alias("trips"), F.avg(t).alias("mean_target"),
                                       F.var_pop(t).alias("var_target"))


def hour_weekday_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekday and pickup hour: rows, mean, median and 90th percentile of travel time.

    The percentiles are exact discrete ones (the values at positions
    ceil(0.5 n) and ceil(0.9 n)), selected from sketch windows by
    :func:`ridetime.operators.quantiles.exact_percentiles`, so no group is
    sorted or held in memory whole.
    """
    rows = prepared_features(spark, data_dir).select(
        "weekday", F.floor(F.col("time") / 60).cast("int").alias("hour"), F.col("target").cast("double").alias("t"))
    key = ["weekday", "hour"]
    moments = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("trips"), F.avg("t").alias("mean_target"))
    pct = exact_percentiles(rows, key, "t", [0.5, 0.9])
    wide = pct.groupBy(*key).agg(F.max(F.when(F.col("level") == 0.5, F.col("value"))).alias("median_target"),
                                 F.max(F.when(F.col("level") == 0.9, F.col("value"))).alias("p90_target"))
    return moments.join(wide, key).select(*key, "trips", "mean_target", "median_target", "p90_target")


def clean_trip_durations(spark: SparkSession, data_dir: str, with_hour: bool = False) -> DataFrame:
    """Raw trips passing the cleaning filters, once per record row, with their duration.

    Zone ids must exist in the zone table, but repeated ids do not multiply
    trips: the check is a semi-join on the distinct ids. ``with_hour`` adds
    the hour of pickup (0-23).
    """
    trips = read_trips(spark, data_dir)
    ids = broadcast_if_small(read_table(spark, data_dir, "zone_shapes").select("location_id").distinct())
    d = trip_duration("tpep_pickup_datetime", "tpep_dropoff_datetime")
    df = (trips.withColumn("seconds", d)
          .where(duration_ok(F.col("seconds")) & distance_ok(F.col("trip_distance")) & F.col("VendorID").isNotNull()))
    df = df.join(ids.withColumnRenamed("location_id", "PULocationID"), "PULocationID", "left_semi")
    df = df.join(ids.withColumnRenamed("location_id", "DOLocationID"), "DOLocationID", "left_semi")
    hour = [F.hour("tpep_pickup_datetime").alias("hour")] if with_hour else []
    return df.select(F.col("PULocationID").alias("pickup_location_id"),
                     F.col("DOLocationID").alias("dropoff_location_id"), *hour, "seconds")


def zone_pair_travel_time_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone pair: trips, mean and population variance of duration and of its log."""
    df = clean_trip_durations(spark, data_dir).withColumn("ls", F.log("seconds"))
    return df.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("seconds").alias("mean_seconds"),
        F.var_pop("seconds").alias("var_seconds"), F.avg("ls").alias("mean_log"), F.var_pop("ls").alias("var_log"))


def zone_pair_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per zone pair: exact trip count and approximate duration quantiles at the default levels.

    ``percentile_approx`` keeps a mergeable sketch per pair, so a hot pair is
    combined map-side; each value is a duration of the pair with rank error
    at most n / accuracy.
    """
    df = clean_trip_durations(spark, data_dir)
    return df.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("seconds", list(DEFAULT_LEVELS), accuracy).alias("quantiles"))


# Levels reported by the zone and hour congestion profile, with their column names.
ZONE_HOUR_LEVELS = {0.1: "p10_seconds", 0.5: "median_seconds", 0.9: "p90_seconds"}


def trip_duration_by_zone_hour_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone and hour of pickup: trips, mean and exact 10th, 50th and 90th percentile of duration.

    A congestion profile over all clean trips. The percentiles are the values
    at positions ceil(q n) of each group's ascending durations, selected from
    sketch windows (:func:`ridetime.operators.quantiles.exact_percentiles`),
    so a hot pickup zone is never sorted or held whole by one task.
    """
    rows = clean_trip_durations(spark, data_dir, with_hour=True).select(
        "pickup_location_id", "hour", "seconds")
    key = ["pickup_location_id", "hour"]
    moments = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("trips"), F.avg("seconds").alias("mean_seconds"))
    pct = exact_percentiles(rows, key, "seconds", list(ZONE_HOUR_LEVELS))
    wide = pct.groupBy(*key).agg(*[F.max(F.when(F.col("level") == q, F.col("value"))).alias(name)
                                   for q, name in ZONE_HOUR_LEVELS.items()])
    return moments.join(wide, key).select(*key, "trips", "mean_seconds", *ZONE_HOUR_LEVELS.values())


def split_balance_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows per split against the exact sizes of the split rule."""
    return split_balance(prepared_features(spark, data_dir))


def generate_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the train split, stored as JSON next to the splits and read back."""
    return training_stats(spark, prepared_splits(spark, data_dir))


def frequency_vocabulary(spark: SparkSession, data_dir: str, max_tokens: int | None = None) -> DataFrame:
    """Vocabulary by descending frequency of each integer feature of the train split."""
    train = prepared_features(spark, data_dir).where(F.col("split") == "train")
    return _frequency_vocabulary(train, INT_FEATURES, max_tokens)


def monthly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file and numeric feature: rows, mean, variance and shift from the train statistics."""
    rows = prepared_features(spark, data_dir)
    feats = list(NUMERIC_FEATURES) + ["target"]

    def moments(df: DataFrame, key: list[str], mean: str, variance: str) -> DataFrame:
        # one pass over the rows as they are; only the aggregates are turned into a row per feature
        found = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"), *[
            F.struct(F.lit(c).alias("feature"), F.avg(F.col(c).cast("double")).alias(mean),
                     F.var_pop(F.col(c).cast("double")).alias(variance)).alias(c) for c in feats])
        return found.select(*key, "rows", F.inline(F.array(*feats)))

    per_file = moments(rows, ["source_file"], "mean", "variance")
    train = moments(rows.where(F.col("split") == "train"), [], "train_mean", "train_var").drop("rows")
    out = per_file.join(F.broadcast(train), "feature", "left")  # one row per feature
    shift = (F.col("mean") - F.col("train_mean")) / F.greatest(F.sqrt("train_var"), F.lit(MIN_STD))
    return out.select("source_file", "feature", "rows", "mean", "variance", shift.alias("shift"))


def scan_first_files(spark: SparkSession, data_dir: str, split: str = "train",
                     max_files: int | None = 3) -> DataFrame:
    """Chosen columns of one stored split, limited to its first ``max_files`` source files."""
    return scan_split(spark, prepared_splits(spark, data_dir), split,
                      ["source_file", "trip_id", "trip_distance", "time", "target"], max_files)


def take_rows(spark: SparkSession, data_dir: str, split: str = "train", take_size: int = 100_000,
              max_files: int | None = None) -> DataFrame:
    """The first ``take_size`` rows of a stored split in file order, numbered by ``pos``."""
    df = scan_split(spark, prepared_splits(spark, data_dir), split, max_files=max_files)
    return _take_rows(df, take_size).select("pos", "source_file", "trip_id", "target")


def training_batches(spark: SparkSession, data_dir: str, batch_size: int = 65_536,
                     take_size: int = 100_000) -> DataFrame:
    """Consecutive fixed-size batches over the taken rows, the last one short."""
    rows = take_rows(spark, data_dir, take_size=take_size)
    return assign_batches(rows, batch_size).select("pos", "batch_id", "source_file", "trip_id")


def epoch_batch_order(spark: SparkSession, data_dir: str, epochs: int = 100, seed: int = 7,
                      batch_size: int = 65_536, take_size: int = 100_000) -> DataFrame:
    """A seeded order of the training batches for every epoch."""
    return _epoch_batch_order(training_batches(spark, data_dir, batch_size, take_size), epochs, seed)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input vector per feature row: standardized numerics, then one-hot blocks."""
    splits = prepared_splits(spark, data_dir)
    stats = stats_dict(training_stats(spark, splits))
    rows = prepared_features(spark, data_dir)
    return rows.select("source_file", "trip_id", "pickup_zone_row", "dropoff_zone_row", "split",
                       encoded_vector(NUMERIC_FEATURES, INT_FEATURES, stats).alias("vector"),
                       F.col("target").cast("double").alias("target"))


ZONE_PAIR = ["pickup_zone_row", "dropoff_zone_row"]


def zone_pair_baseline(spark: SparkSession, data_dir: str, min_scale: float = 0.001) -> DataFrame:
    """Closed-form LogNormal (loc, scale) of the train rows of each zone-record pair."""
    train = prepared_features(spark, data_dir).where(F.col("split") == "train")
    log_y = F.log(F.col("target").cast("double"))
    return train.groupBy(*ZONE_PAIR).agg(
        F.count(F.lit(1)).alias("train_rows"), F.avg(log_y).alias("loc"),
        F.greatest(F.sqrt(F.var_pop(log_y)), F.lit(min_scale)).alias("scale"))


def zone_pair_lognormal_fit(spark: SparkSession, data_dir: str, min_scale: float = 0.001) -> DataFrame:
    """Closed-form LogNormal per zone-record pair fitted on train and scored on test."""
    # one row per zone-record pair (bounded by the square of the zone count): broadcast after a count,
    # so the test rows of a hot pair are not shuffled into one task
    fit = broadcast_small_result(zone_pair_baseline(spark, data_dir, min_scale))
    test = prepared_features(spark, data_dir).where(F.col("split") == "test").select(
        *ZONE_PAIR, F.log(F.col("target").cast("double")).alias("ly")).join(fit, ZONE_PAIR, "inner")
    z = (F.col("ly") - F.col("loc")) / F.col("scale")
    nll = F.log("scale") + F.lit(HALF_LOG_2PI) + z * z / 2.0 + F.col("ly")
    scored = test.groupBy(*ZONE_PAIR).agg(F.count(F.lit(1)).alias("test_rows"), F.avg(nll).alias("test_mean_nll"))
    out = fit.join(scored, ZONE_PAIR, "left")
    return out.select(*ZONE_PAIR, "train_rows", "loc", "scale",
                      F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"), "test_mean_nll")


def _zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, data_dir).select("trip_id", F.concat_ws("-", "PULocationID", "DOLocationID").alias("zone_pair"),
                                              (F.col("PULocationID") + F.col("DOLocationID")).isNotNull().alias("known")).select(
        "trip_id", F.when(F.col("known"), F.col("zone_pair")).alias("zone_pair"))


def zone_pair_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pickup and dropoff zone pair as a string, with its trips and its position in string order."""
    return ordered_vocabulary(_zone_pairs(spark, data_dir), "zone_pair")


def encode_zone_pairs(spark: SparkSession, data_dir: str, max_tokens: int = 5000) -> DataFrame:
    """Every landed trip with the index of its zone pair, the busiest pair being 1 and rare and unknown ones 0."""
    pairs = _zone_pairs(spark, data_dir)
    return look_up(pairs, "zone_pair", ordered_vocabulary(pairs, "zone_pair", "frequency", max_tokens), "zone_pair_index")


def index_route_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row with the index of its route and hour of the week, a category with up to millions of values.

    The vocabulary holds all categories of the train rows in ascending order, from
    1 on. It is stored beside the splits, so that later rows get the same
    indices; categories that it lacks get 0.
    """
    splits = prepared_splits(spark, data_dir)
    hour = F.floor(F.col("time") / 60).cast("int")
    category = F.concat("pickup_zone_row", F.lit(">"), "dropoff_zone_row", F.lit("@"), "weekday", F.lit("-"), hour)
    rows = prepared_features(spark, data_dir).select("source_file", "trip_id", *ZONE_PAIR, "split", category.alias("category"))
    vocabulary = stored_table(spark, f"{splits}_route_hours", lambda: ordered_vocabulary(rows.where(F.col("split") == "train"), "category"))
    return look_up(rows, "category", vocabulary, "index")


_ZONE_PAIR_CTE = """
WITH pairs AS (SELECT trip_id, CAST(CAST(PULocationID AS BIGINT) AS VARCHAR) || '-' || CAST(CAST(DOLocationID AS BIGINT) AS VARCHAR) AS zone_pair
               FROM taxi_trips),
counted AS (SELECT zone_pair AS value, count(*) AS count FROM pairs WHERE zone_pair IS NOT NULL GROUP BY ALL)
"""

ZONE_PAIR_VOCABULARY_SQL = _ZONE_PAIR_CTE + "SELECT value, row_number() OVER (ORDER BY value) AS position, count FROM counted"

ENCODE_ZONE_PAIRS_SQL = _ZONE_PAIR_CTE + """,
ranked AS (SELECT value, row_number() OVER (ORDER BY count DESC, value DESC) AS position FROM counted)
SELECT trip_id, zone_pair, coalesce(position, 0) AS zone_pair_index
FROM pairs LEFT JOIN ranked ON zone_pair = value AND position < 5000
"""


# Reference SQL (DuckDB) over the raw tables, used by the tests to check the jobs above.
# The clean feature rows of the transform, without geometry (lon, lat, area do not
# change which rows survive): a trip joins every zone record of both of its ids.

_SQL_DURATION = "date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6"
FEATURE_ROWS_SQL = f"""
WITH t AS (SELECT *, {_SQL_DURATION} AS d FROM taxi_trips),
f AS (
  SELECT t.source_file, CAST(CAST(t.d AS FLOAT) AS DOUBLE) AS target, isodow(t.tpep_pickup_datetime) - 1 AS weekday,
         hour(t.tpep_pickup_datetime) AS hour
  FROM t JOIN zone_shapes zp ON zp.location_id = t.PULocationID
         JOIN zone_shapes zd ON zd.location_id = t.DOLocationID
  WHERE t.d BETWEEN 1 AND 6000 AND t.trip_distance > 0 AND t.trip_distance < 50 AND NOT isnan(t.trip_distance)
    AND t.VendorID IS NOT NULL)
"""

WEEKDAY_TRAVEL_TIME_MOMENTS_SQL = FEATURE_ROWS_SQL + """
SELECT weekday, count(*) AS trips, avg(target) AS mean_target, var_pop(target) AS var_target
FROM f GROUP BY weekday
"""

HOUR_WEEKDAY_DURATION_PROFILE_SQL = FEATURE_ROWS_SQL + """,
r AS (SELECT weekday, hour, target, row_number() OVER (PARTITION BY weekday, hour ORDER BY target) AS rn,
             count(*) OVER (PARTITION BY weekday, hour) AS n FROM f)
SELECT weekday, hour, max(n) AS trips, avg(target) AS mean_target,
       max(CASE WHEN rn = ceil(0.5 * n) THEN target END) AS median_target,
       max(CASE WHEN rn = ceil(0.9 * n) THEN target END) AS p90_target
FROM r GROUP BY weekday, hour
"""

TRIP_DURATION_BY_ZONE_HOUR_QUANTILES_SQL = f"""
WITH t AS (SELECT PULocationID AS pickup_location_id, hour(tpep_pickup_datetime) AS hour, {_SQL_DURATION} AS d
           FROM taxi_trips
           WHERE VendorID IS NOT NULL AND trip_distance > 0 AND trip_distance < 50 AND NOT isnan(trip_distance)
             AND PULocationID IN (SELECT location_id FROM zone_shapes)
             AND DOLocationID IN (SELECT location_id FROM zone_shapes)),
r AS (SELECT pickup_location_id, hour, d,
             row_number() OVER (PARTITION BY pickup_location_id, hour ORDER BY d) AS rn,
             count(*) OVER (PARTITION BY pickup_location_id, hour) AS n
      FROM t WHERE d BETWEEN 1 AND 6000)
SELECT pickup_location_id, hour, max(n) AS trips, avg(d) AS mean_seconds,
       max(CASE WHEN rn = ceil(0.1 * n) THEN d END) AS p10_seconds,
       max(CASE WHEN rn = ceil(0.5 * n) THEN d END) AS median_seconds,
       max(CASE WHEN rn = ceil(0.9 * n) THEN d END) AS p90_seconds
FROM r GROUP BY pickup_location_id, hour
"""

SPLIT_BALANCE_BY_FILE_SQL = FEATURE_ROWS_SQL + """,
n AS (SELECT source_file, count(*) AS rows FROM f GROUP BY source_file),
s AS (SELECT source_file, rows, CAST(floor(rows * 0.8) AS BIGINT) AS train FROM n)
SELECT source_file, rows, train, CAST(floor((rows - train) * 0.5) AS BIGINT) AS validation,
       rows - train - CAST(floor((rows - train) * 0.5) AS BIGINT) AS test, true AS ok
FROM s
"""

ZONE_PAIR_TRAVEL_TIME_MOMENTS_SQL = f"""
WITH t AS (SELECT PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, {_SQL_DURATION} AS d
           FROM taxi_trips
           WHERE VendorID IS NOT NULL AND trip_distance > 0 AND trip_distance < 50 AND NOT isnan(trip_distance)
             AND PULocationID IN (SELECT location_id FROM zone_shapes)
             AND DOLocationID IN (SELECT location_id FROM zone_shapes))
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, avg(d) AS mean_seconds,
       var_pop(d) AS var_seconds, avg(ln(d)) AS mean_log, var_pop(ln(d)) AS var_log
FROM t WHERE d BETWEEN 1 AND 6000 GROUP BY ALL
"""
