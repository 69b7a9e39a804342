"""Trips under way, the travel time table, unusual days and indices of route hours."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F
from ridetime.plans import features, forecasts
from ridetime.plans.prepare import prepared_features
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trips_under_way_match_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    # sums are rounded to four decimals, so the last one may differ
    assert assert_same_rows(forecasts.trips_under_way(spark, data_dir), data_dir, forecasts.TRIPS_UNDER_WAY_SQL, abs_=1.01e-4)


def test_a_single_trip_is_under_way_until_its_dropoff(spark):
    trip = [("m", "lognormal", 660.0, 6.5, 0.5, dt.datetime(2024, 5, 1, 10, 5))]
    rows = spark.createDataFrame(trip, "model_name string, family string, y double, loc double, scale double, picked_up timestamp_ntz")
    out = {r.t: (r.trips, r.observed, r.expected) for r in forecasts.under_way(rows).collect()}
    assert len(out) == 6 and out[dt.datetime(2024, 5, 1, 10, 15)] == (1, 1, 0.5817)
    assert out[dt.datetime(2024, 5, 1, 10, 30)][1] == 0


def test_route_hours_are_indexed_by_the_train_rows(spark, small_dir):
    rows = features.index_route_hours(spark, small_dir).collect()
    vocabulary = {c: k for k, c in enumerate(sorted({r.category for r in rows if r.split == "train"}), 1)}
    assert len(rows) == prepared_features(spark, small_dir).count()
    assert all(r["index"] == vocabulary.get(r.category, 0) for r in rows)
    hours = {(r.trip_id, r.pickup_zone_row, r.dropoff_zone_row): f"{r.pickup_zone_row}>{r.dropoff_zone_row}@{r.weekday}-{int(r.time) // 60}"
             for r in prepared_features(spark, small_dir).collect()}
    assert {(r.trip_id, r.pickup_zone_row, r.dropoff_zone_row): r.category for r in rows} == hours
