"""Laws of the fitted-model jobs: evaluation tables, scoring, losses and the servable model."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from ridetime.ml.model import TravelTimeModel
from ridetime.plans import models
from ridetime.plans.prepare import prepared_features

QUANTS = ["q_005", "q_015", "q_030", "q_050", "q_070", "q_085", "q_095"]


def test_distribution_evaluation_laws(spark, small_dir):
    ev = models.evaluate_distribution_model(spark, small_dir).collect()
    n = len(ev)
    assert n == prepared_features(spark, small_dir).where("split = 'test'").count()
    assert sorted(round(r.frac * n) for r in ev) == list(range(1, n + 1))
    ordered = sorted(ev, key=lambda r: r.frac)
    assert all(a.pct <= b.pct for a, b in zip(ordered, ordered[1:]))
    assert all(0.0 <= r.pct <= 1.0 and r.std > 0 and r.mean > 0 and r.p2 > 0.001 for r in ev)


def test_quantile_outputs_never_decrease(spark, small_dir):
    for df in (models.evaluate_quantile_model(spark, small_dir), models.score_trips_quantiles(spark, small_dir)):
        rows = df.select(*QUANTS).collect()
        assert rows and all(list(r) == sorted(r) for r in rows)


def test_loss_by_split_laws(spark, small_dir):
    rows = models.loss_by_split(spark, small_dir).collect()
    assert {r.split for r in rows} == {"train", "validation", "test"}
    assert len({r.penalty for r in rows}) == 1 and rows[0].penalty > 0
    assert sum(r.rows for r in rows) == prepared_features(spark, small_dir).count()
    for r in rows:
        assert r.total_loss == pytest.approx(r.data_loss + r.penalty)


def test_mean_std_scores_follow_the_distribution(spark, small_dir):
    s = models.score_trips_mean_std(spark, small_dir)
    assert s.count() == prepared_features(spark, small_dir).count()
    assert s.where((F.col("std") <= 0) | (F.col("mean_value") <= 0)).count() == 0


def test_servable_model_scores_raw_features_like_the_table_job(spark, small_dir):
    servable = TravelTimeModel.load(spark, models.servable_model_path(spark, small_dir))
    assert servable.output == "mean_std"
    feats = prepared_features(spark, small_dir).where("split = 'test'").limit(20).collect()
    cols = ["time", "trip_distance", "pickup_lon", "pickup_lat", "pickup_area", "dropoff_lon", "dropoff_lat",
            "dropoff_area", "passenger_count", "vendor_id", "weekday", "month"]
    raw = spark.createDataFrame([tuple(getattr(r, c) for c in cols) + (r.trip_id, r.pickup_zone_row,
                                                                       r.dropoff_zone_row) for r in feats],
                                ", ".join(f"{c} {'float' if i < 8 else 'int'}" for i, c in enumerate(cols))
                                + ", trip_id bigint, pickup_zone_row int, dropoff_zone_row int")
    a = {(r.trip_id, r.pickup_zone_row, r.dropoff_zone_row): (r.mean_value, r.std)
         for r in servable.transform(raw).collect()}
    b = {(r.trip_id, r.pickup_zone_row, r.dropoff_zone_row): (r.mean_value, r.std)
         for r in models.score_trips_mean_std(spark, small_dir).collect()}
    for k, v in a.items():
        assert v == b[k]


def test_encoded_vectors_and_fixed_network_match_direct_computation(spark, small_dir):
    import numpy as np
    from ridetime.ml.model import FitSettings, TravelTimeEstimator
    from ridetime.ml.network import forward, head_values, init_params
    from ridetime.operators.stats import stats_dict
    from ridetime.plans.features import encode_features
    from ridetime.plans.prepare import prepared_splits, training_stats
    stats = stats_dict(training_stats(spark, prepared_splits(spark, small_dir)))
    num_cols = ["trip_distance", "time", "pickup_lon", "pickup_lat", "pickup_area", "dropoff_lon", "dropoff_lat",
                "dropoff_area"]
    cats = ["passenger_count", "vendor_id", "weekday", "month"]
    rows = {(r.trip_id, r.pickup_zone_row, r.dropoff_zone_row): r for r in prepared_features(spark, small_dir).collect()}
    enc = {(r.trip_id, r.pickup_zone_row, r.dropoff_zone_row): r.vector for r in encode_features(spark, small_dir).collect()}
    fixed = {(r.trip_id, r.pickup_zone_row, r.dropoff_zone_row): (r.loc, r.scale)
             for r in models.score_fixed_weight_network(spark, small_dir, seed=11).collect()}
    est = TravelTimeEstimator(FitSettings(), stats)
    spec = est.build_spec(stats, [1.0, 1.0], [float(np.log(600.0)), 0.5])
    params = init_params(spec, 11)
    params["head/kernel"] = np.random.default_rng(12).uniform(-0.1, 0.1, size=params["head/kernel"].shape)
    for key in list(rows)[:40]:
        r = rows[key]
        vec = []
        for c in num_cols:
            sd = max(math.sqrt(stats[c]["variance"]), 1e-7)
            vec.append((float(getattr(r, c)) - stats[c]["mean"]) / sd)
        idx = []
        for c in cats:
            vocab = stats[c]["int_vocabulary"]
            i = vocab.index(getattr(r, c)) + 1 if getattr(r, c) in vocab else 0
            idx.append(i)
            vec += [1.0 if j == i else 0.0 for j in range(len(vocab) + 1)]
        assert enc[key] == pytest.approx(vec, rel=1e-12, abs=1e-12)
        out, _ = forward(spec, params, np.array([vec[:8]]), np.array([idx]))
        loc, scale = head_values(spec, out)
        assert fixed[key] == pytest.approx((loc[0], scale[0]), rel=1e-12)


def test_current_trips_keep_one_row_per_trip(spark, small_dir):
    from ridetime.plans.trips import current_trips, reingest_reissued_month
    cur = current_trips(spark, small_dir)
    assert cur.count() == cur.select("trip_id").distinct().count()
    landed = reingest_reissued_month(spark, small_dir)
    assert cur.count() == landed.select("trip_id").distinct().count()
    assert cur.exceptAll(landed.dropDuplicates()).count() == 0


def test_averaged_fit_comparison_laws(spark, small_dir):
    rows = models.averaged_fit_comparison(spark, small_dir).collect()
    by = {(r.schedule, r.split): r for r in rows}
    assert set(by) == {(s, p) for s in ("synchronous", "averaged", "constant")
                       for p in ("train", "validation", "test")}
    for p in ("train", "validation", "test"):
        assert by[("synchronous", p)].rows == by[("averaged", p)].rows == by[("constant", p)].rows
    for s in ("synchronous", "averaged"):
        r = by[(s, "test")]
        assert math.isfinite(r.mean_nll) and r.mean_nll < by[("constant", "test")].mean_nll
        assert 1 <= r.best_epoch <= r.epochs_run
    # the training job fits by the averaged schedule
    saved = {r.split: r.mean_nll for r in models.train_distribution_model(spark, small_dir).collect()}
    assert all(by[("averaged", p)].mean_nll == pytest.approx(v, rel=1e-12) for p, v in saved.items())


def test_a_saved_model_scores_as_the_one_in_memory(spark, small_dir):
    from ridetime.plans.models import model_save_reload
    rows = model_save_reload(spark, small_dir).collect()
    assert rows and all(r.loc == r.loc_reloaded and r.scale == r.scale_reloaded > 0.001 for r in rows)
