"""Writes that must be idempotent, refuse to overwrite, or read back equal; seeded draws."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ridetime.functions.distributions import normal_quantile
from ridetime.operators.features import INT_FEATURES, NUMERIC_FEATURES, trip_features
from ridetime.operators.stats import feature_stats, read_stats, stats_dict, write_stats
from ridetime.plans import forecasts
from ridetime.plans.prepare import prepared_features, prepared_splits, split_rows, zone_dimension
from ridetime.session import fresh_dir, table_path
from ridetime.sources.splits import write_splits
from ridetime.sources.trips import land_trip_files, read_trip_table, reingest_reissued


def _rows(df):
    nan_free = lambda v: "nan" if isinstance(v, float) and v != v else v
    return sorted((tuple(nan_free(v) for v in r) for r in df.collect()), key=repr)


def test_landing_twice_and_reissuing_twice_change_nothing(spark, small_dir):
    table = fresh_dir(spark, "test-landing")
    once = _rows(land_trip_files(spark, [table_path(small_dir, "taxi_trips")], table))
    again = _rows(land_trip_files(spark, [table_path(small_dir, "taxi_trips")], table))
    assert once == again
    reissued = spark.read.parquet(table_path(small_dir, "trips_reissued"))
    first = _rows(reingest_reissued(spark, reissued, table))
    second = _rows(reingest_reissued(spark, reissued, table))
    assert first == second
    march = read_trip_table(spark, table).where(F.col("source_file") == "trips_2024-03.parquet").count()
    assert march == reissued.count()


def test_writing_splits_refuses_an_existing_output(spark, small_dir):
    existing = prepared_splits(spark, small_dir)
    with pytest.raises(Exception):
        write_splits(split_rows(spark, small_dir), existing)


def test_statistics_reload_with_the_same_values(spark, small_dir):
    train = prepared_features(spark, small_dir).where(F.col("split") == "train")
    computed = stats_dict(feature_stats(train, NUMERIC_FEATURES, INT_FEATURES))
    path = fresh_dir(spark, "test-stats")
    write_stats(feature_stats(train, NUMERIC_FEATURES, INT_FEATURES), path)
    assert stats_dict(read_stats(spark, path)) == computed


def test_seeded_draws_follow_each_forecast(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    draws = forecasts.forecast_sample_draws(spark, data)
    inputs = forecasts.mean_std_input(spark, data).select("trip_id", "model_name", "family", "loc", "scale")
    j = draws.join(inputs, ["trip_id", "model_name"])
    checks = []
    for p in (0.1, 0.5, 0.9):
        z = normal_quantile(p)
        q = F.when(F.col("family") == "lognormal", F.exp(F.col("loc") + z * F.col("scale"))).otherwise(
            F.col("loc") + z * F.col("scale"))
        checks.append(F.avg((F.col("draw") < q).cast("double")).alias(f"p{p}"))
    rows = j.groupBy("model_name").agg(F.count(F.lit(1)).alias("n"), *checks).collect()
    big = [r for r in rows if r.n >= 10_000]
    for r in big:
        for p in (0.1, 0.5, 0.9):
            assert abs(r[f"p{p}"] - p) <= 0.02, (r.model_name, p)
    other = forecasts.forecast_sample_draws(spark, data, seed=99).withColumnRenamed("draw", "other")
    both = draws.join(other, ["trip_id", "model_name"])
    assert both.count() == draws.count()
    assert both.where(F.col("draw") == F.col("other")).count() == 0


def test_splits_follow_changes_of_the_trip_table(spark, small_dir, tmp_path):
    from ridetime.plans.prepare import prepared_features

    shutil.copy(f"{small_dir}/zone_shapes.parquet", tmp_path / "zone_shapes.parquet")
    trips = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    trips.write.parquet(str(tmp_path / "taxi_trips.parquet"))
    before = prepared_features(spark, str(tmp_path))
    rows = before.count()
    trips.where("source_file < 'trips_2024-03'").write.mode("overwrite").parquet(str(tmp_path / "taxi_trips.parquet"))
    after = prepared_features(spark, str(tmp_path))
    assert {r[0] for r in after.select("source_file").distinct().collect()} == {"trips_2024-01.parquet", "trips_2024-02.parquet"}
    assert before.count() == rows


def test_white_space_of_every_kind_is_trimmed(spark):
    from ridetime.functions.text import trimmed

    assert spark.createDataFrame([("\t a b\r\n",)], "t string").select(trimmed("t")).first()[0] == "a b"


def test_months_with_other_column_types_are_read_alike(spark, small_dir, tmp_path):
    """A table of monthly files, one with bigint passenger counts and float distances, equals the uniform table."""
    from ridetime.plans.features import preprocess_trips
    from ridetime.plans.trips import collect_trip_files

    shutil.copy(f"{small_dir}/zone_shapes.parquet", tmp_path / "zone_shapes.parquet")
    trips = spark.read.parquet(f"{small_dir}/taxi_trips.parquet").where("passenger_count = passenger_count")
    trips = trips.withColumns({"passenger_count": F.floor("passenger_count").cast("double"),
                               "trip_distance": F.col("trip_distance").cast("float").cast("double")})
    other = {"trips_2024-02.parquet": {"passenger_count": "bigint"},
             "trips_2024-05.parquet": {"trip_distance": "float", "VendorID": "int"}}
    for month in (r[0] for r in trips.select("source_file").distinct().collect()):
        one = trips.where(F.col("source_file") == month)
        for name, kind in other.get(month, {}).items():
            one = one.withColumn(name, F.col(name).cast(kind))
        one.coalesce(1).write.mode("append").parquet(str(tmp_path / "taxi_trips.parquet"))
    assert _rows(collect_trip_files(spark, str(tmp_path))) == _rows(trips)
    features = preprocess_trips(spark, str(tmp_path))
    uniform = trip_features(trips, zone_dimension(spark, small_dir))
    assert _rows(features.drop("split")) == _rows(uniform)


def test_splits_are_written_without_sorting_by_folder(spark, small_dir, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from ridetime.plans.prepare import prepared_features
    from ridetime.session import fresh_dir
    from ridetime.sources.splits import OPEN_FILES_CONF, read_splits, write_splits
    rows, path, before, during = prepared_features(spark, small_dir), fresh_dir(spark, "test-splits"), spark.conf.get(OPEN_FILES_CONF), []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args: during.append(int(spark.conf.get(OPEN_FILES_CONF))) or write(self, *args))
    write_splits(rows, path)
    folders = rows.select("split", "source_file").distinct().count()
    assert during[-1] >= folders and spark.conf.get(OPEN_FILES_CONF) == before
    assert sorted(map(str, read_splits(spark, path).collect())) == sorted(map(str, rows.collect()))


def test_no_single_task_gathers_the_zone_summary(spark, small_dir):
    from ridetime.plans.prepare import zone_dimension
    from ridetime.session import NAMESPACE_CONF
    settings = {NAMESPACE_CONF: "zones-in-parts", "spark.sql.adaptive.enabled": "false"}  # so that partitions stay as they are
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        zones = zone_dimension(spark, small_dir)
        assert len(zones.inputFiles()) > 1  # one per task with rows
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
