"""Fits on a slice, with string features and month by month; refreshed splits and missing forecasts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ridetime.functions.distributions import neg_log_likelihood
from ridetime.ml.model import fixed_batches, shuffled
from ridetime.plans.prepare import prepared_features


def _constant_nll(rows):
    y = F.col("target").cast("double")
    m, s = rows.where("split = 'train'").agg(F.avg(F.log(y)), F.stddev_pop(F.log(y))).first()
    nll = neg_log_likelihood(F.lit("lognormal"), y, F.lit(m), F.lit(s))
    return rows.where("split = 'test'").agg(F.avg(nll)).first()[0]


def test_batches_regroup_every_row_once():
    parts = [(np.arange(a, b), np.arange(a, b) * 2.0) for a, b in ((0, 3), (3, 3), (3, 14), (14, 15))]
    batches = list(fixed_batches(iter(parts), 4))
    assert [len(b[0]) for b in batches] == [4, 4, 4, 3]
    assert np.concatenate([b[0] for b in batches]).tolist() == list(range(15))
    assert all((b[1] == b[0] * 2).all() for b in batches)
    assert sorted(shuffled(iter(range(30)), np.random.default_rng(1))) == list(range(30))


def test_a_reissue_replaces_the_splits_of_its_month_only(spark, small_dir):
    from ridetime.operators.splitting import split_balance
    from ridetime.plans.features import preprocess_trips, refresh_splits_after_reissue
    new, old = refresh_splits_after_reissue(spark, small_dir), preprocess_trips(spark, small_dir)
    reissue = spark.read.parquet(f"{small_dir}/trips_reissued.parquet")
    march = reissue.first().source_file
    other = F.col("source_file") != march
    assert sorted(map(tuple, new.where(other).collect())) == sorted(map(tuple, old.where(other).collect()))
    rows = new.where(~other)
    assert rows.count() and rows.join(reissue, "trip_id", "left_anti").count() == 0
    assert all(r.ok for r in split_balance(new).collect())
    again = refresh_splits_after_reissue(spark, small_dir)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, new.collect()))


def test_backfill_covers_exactly_the_trips_without_a_usable_forecast(spark, small_dir):
    from ridetime.plans.forecasts import valid_latest
    from ridetime.plans.models import backfill_missing_forecasts
    out = backfill_missing_forecasts(spark, small_dir).collect()
    covered = {r[0] for r in valid_latest(spark, small_dir).where("family = 'lognormal'").select("trip_id").collect()}
    trips = {r[0] for r in prepared_features(spark, small_dir).select("trip_id").collect()}
    assert len(out) == len({r.trip_id for r in out})
    assert {r.trip_id for r in out} == trips - covered
    assert all(r.scale >= 0.001 for r in out)
