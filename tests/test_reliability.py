"""Skill against the zone-pair table, feature importance and the choice of network settings."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ridetime.functions.distributions import crps
from ridetime.plans import features, forecasts, models, reliability
from ridetime.plans.prepare import prepared_features


def _cdf(z):
    return math.erfc(-z / math.sqrt(2)) / 2


def _crps(family, y, loc, scale):
    """By trapezoids over the squared distance of the predicted CDF from the observation's step."""
    at = math.log if family == "lognormal" else float
    low, high = (math.exp(loc + s * 9 * scale) if family == "lognormal" else loc + s * 9 * scale for s in (-1, 1))
    total = 0.0
    for a, b, step in ((min(low, y), y, 0.0), (y, max(high, y), 1.0)):
        n = 20_000
        # finer towards the lower end, where a LogNormal has its mass
        ts = [a + (b - a) * (k / n) ** 2 for k in range(n + 1)]
        fs = [(_cdf((at(t) - loc) / scale) - step) ** 2 for t in ts]
        total += sum((fs[k] + fs[k + 1]) / 2 * (ts[k + 1] - ts[k]) for k in range(n))
    return total


def test_crps_in_closed_form_equals_its_integral(spark):
    cases = [("normal", 0.0, 0.0, 1.0), ("lognormal", 600.0, 6.5, 0.5), ("lognormal", 30.0, 6.0, 1.0), ("normal", 900.0, 600.0, 200.0)]
    rows = spark.createDataFrame(cases, "family string, y double, loc double, scale double")
    got = [r[0] for r in rows.select(crps(F.col("family"), "y", "loc", "scale")).collect()]
    assert got == pytest.approx([_crps(*c) for c in cases], rel=1e-4)
    assert got[:2] == pytest.approx([0.233695, 85.5906], rel=1e-5)


def test_skill_compares_held_out_trips_only(spark, small_dir):
    pairs, trained = defaultdict(set), set()
    for r in prepared_features(spark, small_dir).select("trip_id", "pickup_zone_row", "dropoff_zone_row", "split").collect():
        pairs[r.trip_id].add((r.pickup_zone_row, r.dropoff_zone_row))
        if r.split == "train":
            trained.add(r.trip_id)
    table = {(r.pickup_zone_row, r.dropoff_zone_row): r for r in features.zone_pair_lognormal_fit(spark, small_dir).collect()}
    counts, held = defaultdict(int), defaultdict(list)
    for r in forecasts.distribution_rows(spark, small_dir).collect():
        for pair in pairs.get(r.trip_id, ()):
            counts[r.model_name, *pair] += 1
            if r.trip_id not in trained and pair in table:
                held[r.model_name, *pair].append((r, table[pair]))
    out = {tuple(r[:3]): r for r in reliability.forecast_crps_skill_by_zone_pair(spark, small_dir).select(
        "model_name", "pickup_zone_row", "dropoff_zone_row", "forecasts", "heldout", "model_crps", "baseline_crps", "skill").collect()}
    assert {k: (r.forecasts, r.heldout) for k, r in out.items()} == {k: (n, len(held[k])) for k, n in counts.items()}
    assert all((r.skill is None) == (r.heldout == 0) for r in out.values())
    compared = [k for k, r in out.items() if r.heldout]
    assert compared and all((out[k].skill > 0) == (out[k].model_crps < out[k].baseline_crps) for k in compared)
    for k in compared[:20]:
        assert out[k].model_crps == pytest.approx(sum(_crps(r.family, r.y, r.loc, r.scale) for r, _ in held[k]) / len(held[k]), rel=1e-3)


def test_shuffling_a_feature_is_repeatable_and_measured_against_the_stored_rows(spark, small_dir):
    out = {r.feature: r for r in models.permutation_feature_importance(spark, small_dir).collect()}
    assert set(out) == {*features.NUMERIC_FEATURES, *features.INT_FEATURES}
    stored = {r.split: r.mean_nll for r in models.train_distribution_model(spark, small_dir).collect()}
    (base,) = {r.base_nll for r in out.values()}
    assert base == pytest.approx(stored["test"], rel=1e-9)
    assert out["trip_distance"].rise == max(r.rise for r in out.values()) > 0
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert {r.feature: r for r in models.permutation_feature_importance(spark, small_dir).collect()} == out
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
