"""Jobs over raw trip records: landing, reissues, duplicates, data quality and demand."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.functions.dates import trip_duration
from ridetime.operators.features import distance_ok, duration_ok
from ridetime.session import broadcast_if_small, fresh_dir, read_table, table_path
from ridetime.sources.trips import (RAW_TRIP_SCHEMA, current_trip_rows, land_trip_files,
                                    read_trips, reingest_reissued, to_trip_schema)

FILE_NAME_PATTERN = r"^trips_(\d{4})-(\d{2})\.parquet$"
TRIP_COMPARE_COLUMNS = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
                        "DOLocationID", "trip_distance", "passenger_count")


def trip_input_files(data_dir: str) -> list[str]:
    """The delivered trip files of a data folder: one Parquet file or a folder of them."""
    return [table_path(data_dir, "taxi_trips")]


def collect_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the monthly trip files into one trip table with one schema.

    Each file is read with its own column types and cast to the common schema; the table is
    partitioned by source file. Every call lands into a folder of its own, so
    frames returned earlier stay readable and withdrawn months do not linger.
    """
    table = fresh_dir(spark, "landed")
    return land_trip_files(spark, trip_input_files(data_dir), table)


def reingest_reissued_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed trip table after the reissued March file replaced its month.

    Only the reissued file's partition is overwritten; rerunning gives the
    same table.
    """
    table = fresh_dir(spark, "reingested")
    land_trip_files(spark, trip_input_files(data_dir), table)
    return reingest_reissued(spark, read_table(spark, data_dir, "trips_reissued"), table)


def current_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per trip after reissues, written as a table bucketed by ``trip_id``.

    Bucketing by the key lets later joins on ``trip_id`` skip their shuffle.
    """
    landed = reingest_reissued_month(spark, data_dir)
    rows = current_trip_rows(landed)
    path = fresh_dir(spark, "current-trips")
    name = "current_trips_" + os.path.basename(path).replace("-", "_")
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.write.mode("errorifexists").option("path", path)
         .bucketBy(n_buckets, "trip_id").sortBy("trip_id").saveAsTable(name))
    return spark.table(name).select(RAW_TRIP_SCHEMA.fieldNames())


def duplicate_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip records landed more than once, with their number of copies."""
    trips = read_trips(spark, data_dir)
    return (trips.groupBy("trip_id")
            .agg(F.min("source_file").alias("source_file"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("trip_id", "source_file", "copies"))


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: rows whose pickup lies before or after the month the file stands for."""
    trips = read_trips(spark, data_dir)
    year = F.regexp_extract("source_file", FILE_NAME_PATTERN, 1).cast("int")
    month = F.regexp_extract("source_file", FILE_NAME_PATTERN, 2).cast("int")
    start = F.make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    df = trips.select("source_file", F.col("tpep_pickup_datetime").alias("p"),
                      start.alias("start"), year.alias("file_year"))
    df = df.withColumn("next", F.col("start") + F.expr("INTERVAL 1 MONTH"))
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("p") < F.col("start")).cast("bigint")).alias("earlier"),
        F.sum((F.col("p") >= F.col("next")).cast("bigint")).alias("later"),
        F.sum((F.year("p") != F.col("file_year")).cast("bigint")).alias("other_year"))


def hourly_trip_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup hour: record rows, distinct trips and mean clean duration."""
    trips = read_trips(spark, data_dir)
    dur = trip_duration("tpep_pickup_datetime", "tpep_dropoff_datetime")
    df = trips.select(F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz").alias("hour"),
                      "trip_id", dur.alias("d"))
    return df.groupBy("hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("trip_id").alias("trips"),
        F.avg(F.when(duration_ok(F.col("d")), F.col("d"))).alias("mean_seconds"))


def zone_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pickup and dropoff counts per location id, its share of pickups and whether it has a shape."""
    trips = read_trips(spark, data_dir)
    ids = trips.select(F.explode(F.array(
        F.struct(F.col("PULocationID").alias("location_id"), F.lit(1).alias("pu"), F.lit(0).alias("do")),
        F.struct(F.col("DOLocationID").alias("location_id"), F.lit(0).alias("pu"), F.lit(1).alias("do")))).alias("r"))
    counts = (ids.select("r.*").where(F.col("location_id").isNotNull())
              .groupBy("location_id").agg(F.sum("pu").cast("bigint").alias("pickups"),
                                          F.sum("do").cast("bigint").alias("dropoffs")))
    shapes = read_table(spark, data_dir, "zone_shapes").select("location_id").distinct() \
        .withColumn("has_shape", F.lit(True))
    out = counts.join(broadcast_if_small(shapes), "location_id", "left")
    total_rows = trips.count()
    share = F.col("pickups") / F.lit(float(total_rows)) if total_rows else F.lit(None).cast("double")
    return out.select("location_id", "pickups", "dropoffs", share.alias("share_of_pickups"),
                      F.coalesce("has_shape", F.lit(False)).alias("has_shape"))


QUALITY_REASONS = ("bad_duration", "bad_distance", "unknown_zone", "missing_value", "passed")


def trip_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip row with the first cleaning rule it fails, or ``passed``."""
    trips = read_trips(spark, data_dir)
    ids = broadcast_if_small(read_table(spark, data_dir, "zone_shapes").select("location_id").distinct())
    d = trip_duration("tpep_pickup_datetime", "tpep_dropoff_datetime")
    pu = ids.select(F.col("location_id").alias("PULocationID"), F.lit(True).alias("pu_known"))
    do = ids.select(F.col("location_id").alias("DOLocationID"), F.lit(True).alias("do_known"))
    df = trips.join(pu, "PULocationID", "left").join(do, "DOLocationID", "left")
    reason = (F.when(~F.coalesce(duration_ok(d), F.lit(False)), "bad_duration")
              .when(~distance_ok(F.col("trip_distance")), "bad_distance")
              .when(F.col("pu_known").isNull() | F.col("do_known").isNull(), "unknown_zone")
              .when(F.col("VendorID").isNull(), "missing_value")
              .otherwise("passed"))
    return df.withColumn("reason", reason).select(*RAW_TRIP_SCHEMA.fieldNames(), "reason")


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and reason: how many raw rows fail cleaning, each under its first failing rule.

    Failing rows are written with their reason to a quarantine table.
    """
    path = fresh_dir(spark, "trip-quarantine")
    trip_quality(spark, data_dir).where(F.col("reason") != "passed").write.mode("errorifexists").parquet(path)
    failed = spark.read.parquet(path).groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("rows"))
    # what is not in quarantine has passed, so no row is judged twice
    passed = (read_trips(spark, data_dir).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
              .unionByName(failed.select("source_file", (-F.col("rows")).alias("rows")))
              .groupBy("source_file").agg(F.sum("rows").alias("rows")).where(F.col("rows") > 0))
    return failed.unionByName(passed.select("source_file", F.lit("passed").alias("reason"), "rows"))


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip id of the reissued file: added, removed, changed (with columns) or unchanged.

    Reissued values are cast to the first delivery's types; distances are
    compared at two decimals; null equals null and NaN equals NaN.
    """
    new_raw = read_table(spark, data_dir, "trips_reissued")
    trips = read_trips(spark, data_dir)
    files = broadcast_if_small(new_raw.select("source_file").distinct())
    old = current_trip_rows(to_trip_schema(trips.join(files, "source_file", "left_semi")))
    old_types = dict((f.name, f.dataType) for f in trips.schema.fields)
    new = new_raw.select("trip_id", *[F.col(c).cast(old_types[c]).alias(c) for c in TRIP_COMPARE_COLUMNS])
    o = old.select("trip_id", *[F.col(c).alias(f"o_{c}") for c in TRIP_COMPARE_COLUMNS], F.lit(True).alias("in_old"))
    n = new.select("trip_id", *[F.col(c).alias(f"n_{c}") for c in TRIP_COMPARE_COLUMNS], F.lit(True).alias("in_new"))
    j = o.join(n, "trip_id", "full_outer")

    def same(c):
        a, b = F.col(f"o_{c}"), F.col(f"n_{c}")
        if c == "trip_distance":
            a, b = F.round(a, 2), F.round(b, 2)
        return a.eqNullSafe(b)

    diffs = F.array_compact(F.array(*[F.when(~same(c), F.lit(c)) for c in TRIP_COMPARE_COLUMNS]))
    status = (F.when(F.col("in_old").isNull(), "added")
              .when(F.col("in_new").isNull(), "removed")
              .when(F.size(diffs) > 0, "changed")
              .otherwise("unchanged"))
    return j.select("trip_id", status.alias("status"),
                    F.when(status == "changed", diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def approx_distinct_trips_by_zone_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct trips per pickup zone and pickup month (yyyy-MM), from mergeable sketches.

    Each group keeps an HLL sketch instead of its trip ids, so the shuffle
    carries one small sketch per group and task.
    """
    trips = read_trips(spark, data_dir).where(F.col("PULocationID").isNotNull())
    df = trips.select(F.col("PULocationID").alias("pickup_location_id"),
                      F.date_format("tpep_pickup_datetime", "yyyy-MM").alias("month"), "trip_id")
    return df.groupBy("pickup_location_id", "month").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("trip_id", 14))).cast("bigint").alias("distinct_trips"))


# Reference SQL (DuckDB) over the raw tables, used by the tests to check the jobs above.

DURATION_SQL = "date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6"

COLLECT_TRIP_FILES_SQL = """
SELECT CAST(trip_id AS BIGINT) AS trip_id, source_file, CAST(VendorID AS BIGINT) AS VendorID,
       CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
       CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
       CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
       CAST(trip_distance AS DOUBLE) AS trip_distance, CAST(passenger_count AS DOUBLE) AS passenger_count
FROM taxi_trips
"""

REINGEST_REISSUED_MONTH_SQL = """
SELECT trip_id, source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID,
       DOLocationID, trip_distance, passenger_count
FROM taxi_trips WHERE source_file NOT IN (SELECT source_file FROM trips_reissued)
UNION ALL
SELECT CAST(trip_id AS BIGINT), source_file, CAST(VendorID AS BIGINT), tpep_pickup_datetime,
       tpep_dropoff_datetime, CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT),
       CAST(trip_distance AS DOUBLE), CAST(passenger_count AS DOUBLE)
FROM trips_reissued
"""

DUPLICATE_TRIP_RECORDS_SQL = """
SELECT trip_id, min(source_file) AS source_file, count(*) AS copies
FROM taxi_trips GROUP BY trip_id HAVING count(*) >= 2
"""

LATE_ROWS_BY_FILE_SQL = """
WITH f AS (
  SELECT source_file, tpep_pickup_datetime AS p,
         CAST(regexp_extract(source_file, '^trips_(\\d{4})-(\\d{2})\\.parquet$', 1) AS INTEGER) AS fy,
         CAST(regexp_extract(source_file, '^trips_(\\d{4})-(\\d{2})\\.parquet$', 2) AS INTEGER) AS fm
  FROM taxi_trips)
SELECT source_file, count(*) AS rows,
       sum(CASE WHEN p < make_timestamp(fy, fm, 1, 0, 0, 0) THEN 1 ELSE 0 END) AS earlier,
       sum(CASE WHEN p >= make_timestamp(fy, fm, 1, 0, 0, 0) + INTERVAL 1 MONTH THEN 1 ELSE 0 END) AS later,
       sum(CASE WHEN year(p) <> fy THEN 1 ELSE 0 END) AS other_year
FROM f GROUP BY source_file
"""

HOURLY_TRIP_SERIES_SQL = f"""
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, count(*) AS rows, count(DISTINCT trip_id) AS trips,
       avg(CASE WHEN {DURATION_SQL} BETWEEN 1 AND 6000 THEN {DURATION_SQL} END) AS mean_seconds
FROM taxi_trips GROUP BY 1
"""

ZONE_TRIP_COUNTS_SQL = """
WITH ids AS (
  SELECT PULocationID AS location_id, 1 AS pu, 0 AS do_ FROM taxi_trips WHERE PULocationID IS NOT NULL
  UNION ALL
  SELECT DOLocationID, 0, 1 FROM taxi_trips WHERE DOLocationID IS NOT NULL),
c AS (SELECT location_id, sum(pu) AS pickups, sum(do_) AS dropoffs FROM ids GROUP BY location_id)
SELECT location_id, CAST(pickups AS BIGINT) AS pickups, CAST(dropoffs AS BIGINT) AS dropoffs,
       pickups / (SELECT count(*) FROM taxi_trips) AS share_of_pickups,
       location_id IN (SELECT location_id FROM zone_shapes) AS has_shape
FROM c
"""

TRIP_QUALITY_REPORT_SQL = f"""
SELECT source_file, reason, count(*) AS rows FROM (
  SELECT source_file,
         CASE WHEN NOT coalesce({DURATION_SQL} BETWEEN 1 AND 6000, false) THEN 'bad_duration'
              WHEN NOT (trip_distance > 0 AND trip_distance < 50 AND NOT isnan(trip_distance)) THEN 'bad_distance'
              WHEN PULocationID IS NULL OR DOLocationID IS NULL
                   OR PULocationID NOT IN (SELECT location_id FROM zone_shapes)
                   OR DOLocationID NOT IN (SELECT location_id FROM zone_shapes) THEN 'unknown_zone'
              WHEN VendorID IS NULL THEN 'missing_value'
              ELSE 'passed' END AS reason
  FROM taxi_trips) GROUP BY source_file, reason
"""

REISSUE_DIFF_SQL = """
WITH old AS (
  SELECT DISTINCT trip_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
         trip_distance, passenger_count
  FROM taxi_trips WHERE source_file IN (SELECT source_file FROM trips_reissued)),
new AS (
  SELECT trip_id, CAST(VendorID AS BIGINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
         CAST(trip_distance AS DOUBLE) AS trip_distance, CAST(passenger_count AS DOUBLE) AS passenger_count
  FROM trips_reissued),
j AS (
  SELECT coalesce(o.trip_id, n.trip_id) AS trip_id, o.trip_id IS NOT NULL AS in_old, n.trip_id IS NOT NULL AS in_new,
         list_filter([
           CASE WHEN o.VendorID IS DISTINCT FROM n.VendorID THEN 'VendorID' END,
           CASE WHEN o.tpep_pickup_datetime IS DISTINCT FROM n.tpep_pickup_datetime THEN 'tpep_pickup_datetime' END,
           CASE WHEN o.tpep_dropoff_datetime IS DISTINCT FROM n.tpep_dropoff_datetime THEN 'tpep_dropoff_datetime' END,
           CASE WHEN o.PULocationID IS DISTINCT FROM n.PULocationID THEN 'PULocationID' END,
           CASE WHEN o.DOLocationID IS DISTINCT FROM n.DOLocationID THEN 'DOLocationID' END,
           CASE WHEN round(o.trip_distance, 2) IS DISTINCT FROM round(n.trip_distance, 2) THEN 'trip_distance' END,
           CASE WHEN o.passenger_count IS DISTINCT FROM n.passenger_count THEN 'passenger_count' END],
           lambda x: x IS NOT NULL) AS diffs
  FROM old o FULL OUTER JOIN new n ON o.trip_id = n.trip_id)
SELECT trip_id,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed'
            WHEN len(diffs) > 0 THEN 'changed' ELSE 'unchanged' END AS status,
       CASE WHEN in_old AND in_new AND len(diffs) > 0 THEN diffs ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM j
"""
