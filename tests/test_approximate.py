"""Approximate jobs checked against brute-force answers within their stated error."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

from pyspark.sql import functions as F

from ridetime.plans import features, forecasts, trips


def _rank_ok(values_sorted, value, level, tol_share):
    """``value`` occurs in the list and one of its positions is within tol of level * n."""
    n = len(values_sorted)
    lo = bisect.bisect_left(values_sorted, value)
    hi = bisect.bisect_right(values_sorted, value)
    if lo == hi:
        return False
    tol = max(tol_share * n, 1.0)
    target = level * n
    return lo + 1 - tol <= target <= hi + tol


def test_zone_pair_quantiles_are_observed_values_of_near_rank(spark, small_dir):
    got = features.zone_pair_duration_quantiles(spark, small_dir).collect()
    rows = features.clean_trip_durations(spark, small_dir).collect()
    per_pair = defaultdict(list)
    for r in rows:
        per_pair[(r.pickup_location_id, r.dropoff_location_id)].append(r.seconds)
    assert len(got) == len(per_pair)
    for r in got:
        vals = sorted(per_pair[(r.pickup_location_id, r.dropoff_location_id)])
        assert r.trips == len(vals)
        assert r.quantiles == sorted(r.quantiles)
        for level, v in zip((0.05, 0.15, 0.3, 0.5, 0.7, 0.85, 0.95), r.quantiles):
            assert _rank_ok(vals, v, level, 0.01)


def test_approximate_calibration_curve_is_monotone_and_near_rank(spark, small_dir):
    got = forecasts.approx_calibration_curve(spark, small_dir).collect()
    pct = defaultdict(list)
    for r in forecasts.forecast_percentile(spark, small_dir).collect():
        pct[r.model_name].append(r.pct)
    by_model = defaultdict(list)
    for r in got:
        by_model[r.model_name].append((r.frac, r.pct))
    assert set(by_model) == set(pct)
    for model, pairs in by_model.items():
        pairs.sort()
        assert [round(f, 2) for f, _ in pairs] == [round(i / 100, 2) for i in range(1, 100)]
        assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))
        vals = sorted(pct[model])
        for frac, value in pairs:
            assert _rank_ok(vals, value, frac, 0.001)


def test_distinct_trip_counts_meet_their_bounds(spark, small_dir):
    got = {(r.pickup_location_id, r.month): r.distinct_trips
           for r in trips.approx_distinct_trips_by_zone_month(spark, small_dir).collect()}
    t = spark.read.parquet(f"{small_dir}/taxi_trips.parquet").where(F.col("PULocationID").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in t.groupBy(
        "PULocationID", F.date_format("tpep_pickup_datetime", "yyyy-MM")).agg(F.count_distinct("trip_id")).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= math.ceil(0.95 * len(errors))
    assert all(got[k] == exact[k] for k in exact if exact[k] <= 100)
