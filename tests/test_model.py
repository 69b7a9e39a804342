"""The network: exact gradients, non-crossing quantiles, partition-independent steps, fitting and reloading."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridetime.functions.distributions import LOGNORMAL, neg_log_likelihood
from ridetime.ml.model import TravelTimeModel
from ridetime.ml.network import (NetworkSpec, backward, forward, head_values, init_params, row_loss_and_grad)


def _spec(family):
    k = 7 if family == "quantile" else 2
    return NetworkSpec(n_numeric=3, one_hot_sizes=[3, 4], embed_sizes=[5], embedding_dim=2,
                       layer_sizes=[6, [4, 6], 3], family=family, head_scale=[1.3] * k, head_offset=[0.2] * k)


@pytest.mark.parametrize("family", ["lognormal", "normal", "quantile"])
def test_gradients_match_finite_differences(family):
    rng = np.random.default_rng(0)
    spec = _spec(family)
    p = init_params(spec, 1)
    for k in p:
        p[k] = p[k] + rng.normal(0, 0.3, p[k].shape)
    n = 9
    num = rng.normal(size=(n, 3))
    idx = np.stack([rng.integers(0, 3, n), rng.integers(0, 4, n), rng.integers(0, 5, n)], 1)
    y = rng.uniform(0.5, 3, n)

    def total(q):
        out, _ = forward(spec, q, num, idx)
        return row_loss_and_grad(spec, out, y)[0].sum()

    out, cache = forward(spec, p, num, idx)
    _, g = row_loss_and_grad(spec, out, y)
    grads = backward(spec, p, cache, g, idx)
    for name, value in p.items():
        for i in range(min(value.size, 5)):
            q = {a: b.copy() for a, b in p.items()}
            q[name].flat[i] += 1e-6
            up = total(q)
            q[name].flat[i] -= 2e-6
            fd = (up - total(q)) / 2e-6
            assert grads[name].flat[i] == pytest.approx(fd, rel=1e-5, abs=1e-6), name


def test_quantile_head_never_crosses_and_matches_worked_value():
    spec = NetworkSpec(n_numeric=1, one_hot_sizes=[], embed_sizes=[], layer_sizes=[2], family="quantile",
                       levels=[0.1, 0.5, 0.9], head_scale=[1.0] * 3, head_offset=[0.0] * 3)
    q = head_values(spec, np.array([[1.0, 0.0, 0.0]]))
    assert q[0] == pytest.approx([1.0, 1.0 + math.log(2), 1.0 + 2 * math.log(2)])
    rnd = head_values(spec, np.random.default_rng(3).normal(0, 30, size=(500, 3)))
    assert np.all(np.diff(rnd, axis=1) >= 0)


def test_one_step_is_the_same_on_any_partitioning(spark, small_dir):
    from ridetime.plans.models import distributed_fit_equivalence
    rows = distributed_fit_equivalence(spark, small_dir, partition_counts=(1, 4)).collect()
    assert rows[0].batch_rows == rows[1].batch_rows > 0
    assert rows[1].max_weight_diff < 1e-10


def test_fitted_model_beats_constant_and_reloads_exactly(spark, small_dir):
    from ridetime.plans.models import model_path
    from ridetime.plans.prepare import prepared_features
    from ridetime.session import fresh_dir
    path = model_path(spark, small_dir, LOGNORMAL)
    model = TravelTimeModel.load(spark, path)
    rows = prepared_features(spark, small_dir)
    train = rows.where("split = 'train'").select(F.log(F.col("target").cast("double")).alias("l"))
    m, s = train.agg(F.avg("l"), F.stddev_pop("l")).first()
    test = rows.where("split = 'test'")
    y = F.col("target").cast("double")
    base = test.select(neg_log_likelihood(F.lit(LOGNORMAL), y, F.lit(m), F.lit(s)).alias("n")).agg(F.avg("n")).first()[0]
    scored = model.predict_raw(test)
    fitted = scored.select(neg_log_likelihood(F.lit(LOGNORMAL), y, "loc", "scale").alias("n")).agg(F.avg("n")).first()[0]
    assert fitted < base
    assert scored.agg(F.min("scale")).first()[0] > 0.001
    # history: rate starts at 0.001, checkpoints every 10th epoch and on the last
    hist = model.history
    assert hist[0]["learning_rate"] == pytest.approx(0.001)
    assert [h["epoch"] for h in hist if h["checkpointed"]][-1] == hist[-1]["epoch"]
    assert all(h["checkpointed"] for h in hist if h["epoch"] % 10 == 0)
    copy = fresh_dir(spark, "test-model")
    model.save(spark, copy)
    again = TravelTimeModel.load(spark, copy)
    a = sorted((r.trip_id, r.pickup_zone_row, r.dropoff_zone_row, r.record_pos, r.loc, r.scale)
               for r in model.predict_raw(test).collect())
    b = sorted((r.trip_id, r.pickup_zone_row, r.dropoff_zone_row, r.record_pos, r.loc, r.scale)
               for r in again.predict_raw(test.repartition(5)).collect())
    assert a == b


def test_averaged_schedule_learns_and_keeps_the_rules(spark, small_dir):
    from ridetime.ml.model import FitSettings, TravelTimeEstimator
    from ridetime.plans.prepare import prepared_features, prepared_splits, training_stats
    rows = prepared_features(spark, small_dir)
    stats = training_stats(spark, prepared_splits(spark, small_dir))
    settings = FitSettings(schedule="averaged", epochs=12, period=5, reduce_lr_patience=2,
                           early_stopping_patience=None)
    model = TravelTimeEstimator(settings, stats).fit(rows)
    hist = model.history
    assert len(hist) == 12
    assert hist[-1]["val_loss"] < hist[0]["val_loss"]
    assert [h["epoch"] for h in hist if h["checkpointed"]] == [5, 10, 12]
    rates = [h["learning_rate"] for h in hist]
    assert all(b in (a, a * 0.2) for a, b in zip(rates, rates[1:]))


def test_adapted_statistics_order_vocabularies_by_frequency(spark):
    from ridetime.ml.model import FitSettings, adapted_stats
    df = spark.createDataFrame([(1.0, 3), (2.0, 3), (3.0, 1), (4.0, 2), (5.0, 2), (6.0, 2)], "x double, k int")
    st = adapted_stats(df, FitSettings(numeric_features=["x"], one_hot_features=["k"]))
    assert st["k"]["int_vocabulary"] == [2, 3, 1]
    assert st["x"]["mean"] == pytest.approx(3.5)


def test_synchronous_rules_stop_early_and_reduce_the_rate(spark, small_dir):
    from ridetime.ml.model import FitSettings, TravelTimeEstimator
    from ridetime.plans.history import replay_schedule
    from ridetime.plans.prepare import prepared_features, prepared_splits, training_stats
    rows = prepared_features(spark, small_dir)
    stats = training_stats(spark, prepared_splits(spark, small_dir))
    # a rate far too large makes validation loss stop improving at once
    settings = FitSettings(epochs=40, learning_rate=0.5, reduce_lr_patience=2, early_stopping_patience=4, period=3)
    model = TravelTimeEstimator(settings, stats).fit(rows)
    hist = model.history
    epochs = [h["epoch"] for h in hist]
    assert epochs == list(range(1, len(hist) + 1)) and len(hist) < 40
    reductions, first, stop = replay_schedule(epochs, [h["val_loss"] for h in hist], 2, 4)
    assert stop == hist[-1]["epoch"]
    rates = [h["learning_rate"] for h in hist]
    assert rates[0] == 0.5 and all(b in (a, a * 0.2) for a, b in zip(rates, rates[1:]))
    # a reduction at epoch e shows from epoch e + 1 on, so count those fired before the last epoch
    before_last, _, _ = replay_schedule(epochs[:-1], [h["val_loss"] for h in hist[:-1]], 2, None)
    assert sum(1 for a, b in zip(rates, rates[1:]) if b != a) == before_last
    assert reductions >= before_last
    assert hist[-1]["checkpointed"] and all(h["checkpointed"] for h in hist if h["epoch"] % 3 == 0)


def test_a_fit_resumes_from_its_checkpoints_as_if_never_stopped(spark, small_dir):
    from ridetime.ml.model import FitSettings, TravelTimeEstimator
    from ridetime.plans.prepare import prepared_features, prepared_splits, training_stats
    from ridetime.session import fresh_dir
    rows = prepared_features(spark, small_dir)
    stats = training_stats(spark, prepared_splits(spark, small_dir))
    settings = FitSettings(epochs=7, period=2, batch_size=1024, dropout=0.1, reduce_lr_patience=2,
                           reduce_lr_min_delta=10.0, early_stopping_patience=None)
    whole = TravelTimeEstimator(settings, stats).fit(rows)
    batches = -(-rows.where("split = 'train'").count() // settings.batch_size)
    folder = fresh_dir(spark, "test-resume")

    class LostDriver(TravelTimeEstimator):
        """Fails a few steps into epoch 5, after the checkpoint of epoch 4 is written."""
        calls = 0

        def _step_sums(self, *args):
            LostDriver.calls += 1
            if LostDriver.calls > 4 * batches + 1:
                raise RuntimeError("made-up failure for the test")
            return TravelTimeEstimator._step_sums(*args)

    def saved_epochs():
        local = folder.removeprefix("file:")
        return sorted(int(n.split("-")[1]) for n in os.listdir(local) if n.startswith("epoch-"))

    with pytest.raises(RuntimeError):
        LostDriver(settings, stats, checkpoint_dir=folder).fit(rows)
    assert saved_epochs() == [2, 4]
    resumed = TravelTimeEstimator(settings, stats, checkpoint_dir=folder).fit(rows)
    assert saved_epochs() == [2, 4, 6]
    assert resumed.history == whole.history
    assert [h["learning_rate"] for h in whole.history][-1] < settings.learning_rate  # the plateau rule fired
    for k in whole.params:
        np.testing.assert_allclose(resumed.params[k], whole.params[k], rtol=0, atol=1e-12)


def test_an_averaged_fit_resumes_from_its_checkpoints(spark, small_dir):
    from dataclasses import replace

    from ridetime.ml.model import FitSettings, TravelTimeEstimator
    from ridetime.plans.prepare import prepared_features, prepared_splits, training_stats
    from ridetime.session import fresh_dir
    rows = prepared_features(spark, small_dir)
    stats = training_stats(spark, prepared_splits(spark, small_dir))
    settings = FitSettings(schedule="averaged", epochs=6, period=2, batch_size=100, partitions=2)
    whole = TravelTimeEstimator(settings, stats).fit(rows)
    folder = fresh_dir(spark, "test-averaged")
    TravelTimeEstimator(replace(settings, epochs=3), stats, folder).fit(rows)
    resumed = TravelTimeEstimator(settings, stats, folder).fit(rows)
    assert [h["val_loss"] for h in resumed.history] == pytest.approx([h["val_loss"] for h in whole.history])
    for name, values in whole.params.items():
        assert np.allclose(resumed.params[name], values, atol=1e-9)


def test_packed_rows_keep_every_row_and_give_the_gradients_of_double_precision(spark):
    from ridetime.ml.model import pack_rows, packed_rows
    from ridetime.ml.network import summed_loss, summed_loss_and_grads
    spec = _spec("lognormal")
    params = init_params(spec, 1)
    params["head/kernel"] = np.random.default_rng(2).normal(0, 0.3, params["head/kernel"].shape)
    rows = spark.range(3000, numPartitions=2).selectExpr(
        "array(sin(id), cos(id), id / 3000) _num", "array(int(id % 3), int(id % 4), int(id % 5)) _idx",
        "1 + id / 1000 y", "if(id % 10 = 0, -1L, 0L) batch_id")
    packed = pack_rows(rows, 3, 3)
    assert [r.train_rows for r in packed.collect()] == [1350, 1350]  # one block per partition
    num, idx, y, held_out = (np.concatenate(c) for c in zip(*(b for part in packed.toArrow().to_batches() for b in packed_rows([part], 3, 3))))
    i = np.arange(3000)
    assert np.allclose(num, np.stack([np.sin(i), np.cos(i), i / 3000], 1), atol=1e-6) and (idx == np.stack([i % 3, i % 4, i % 5], 1)).all()
    assert np.allclose(y, 1 + i / 1000) and (held_out == (i % 10 == 0)).all()
    single = {k: v.astype(np.float32) for k, v in params.items()}
    loss, grads = summed_loss_and_grads(spec, single, num, idx, y)
    out, cache = forward(spec, params, num.astype(float), idx)
    exact_loss, g = row_loss_and_grad(spec, out, y.astype(float))
    assert loss == pytest.approx(exact_loss.sum(), rel=1e-5) and summed_loss(spec, single, num, idx, y) == pytest.approx(loss)
    for name, exact in backward(spec, params, cache, g, idx).items():
        np.testing.assert_allclose(grads[name], exact, rtol=1e-3, atol=1e-4 * np.abs(exact).max())


@pytest.mark.parametrize("family", ["lognormal", "quantile"])
def test_slices_of_rows_share_their_memory_and_keep_their_gradients(family):
    from ridetime.ml.network import Workspace
    spec, rng, room = _spec(family), np.random.default_rng(4), Workspace()
    params = {k: v + rng.normal(0, 0.3, v.shape) for k, v in init_params(spec, 1).items()}
    layers = []
    for n in (256, 100):  # whole blocks of rows, then a short rest
        num, y = rng.normal(size=(n, 3)), rng.uniform(0.5, 3, n)
        idx = np.stack([rng.integers(0, size, n) for size in (3, 4, 5)], 1)
        found = []
        for exact in (True, False):
            out, cache = forward(spec, params, num, idx, exact_rows=exact, room=None if exact else room)
            loss, g = row_loss_and_grad(spec, out, y)
            found.append({"loss": loss, **backward(spec, params, cache, g, idx)})
        layers.append(cache["h"])
        for name, values in found[0].items():
            np.testing.assert_allclose(found[1][name], values, rtol=1e-9, atol=1e-9)
    assert np.shares_memory(*layers)


def test_networks_fitted_together_equal_their_own_fits(spark, small_dir, monkeypatch):
    from ridetime.ml.model import FitSettings, TravelTimeEstimator, fit_together
    from ridetime.plans.prepare import prepared_features, prepared_splits, training_stats
    rows, stats = prepared_features(spark, small_dir), training_stats(spark, prepared_splits(spark, small_dir))
    estimators = [TravelTimeEstimator(FitSettings(layer_sizes=layers, l2=l2, epochs=2, schedule="averaged"), stats)
                  for layers, l2 in (([8], 0.001), ([16, [16], 4], 0.0001))]
    alone = [e.fit(rows) for e in estimators]
    encode, encoded = TravelTimeEstimator.prepare, []
    monkeypatch.setattr(TravelTimeEstimator, "prepare", lambda self, rows: encoded.append(self) or encode(self, rows))
    together = fit_together(estimators, rows)
    assert len(encoded) == 1
    for one, other in zip(alone, together):
        assert [h["val_loss"] for h in other.history] == pytest.approx([h["val_loss"] for h in one.history])
        for name, values in one.params.items():
            np.testing.assert_allclose(other.params[name], values, atol=1e-9)
    with pytest.raises(ValueError, match="same features"):
        fit_together([estimators[0], TravelTimeEstimator(FitSettings(family="normal", schedule="averaged"), stats)], rows)


def test_a_compared_step_moves_the_rows_of_its_batch_only(spark, small_dir, monkeypatch):
    from functools import partial

    from ridetime.ml.model import FitSettings, TravelTimeEstimator
    from ridetime.plans import models
    step, seen = TravelTimeEstimator._step_sums, []
    monkeypatch.setattr(models, "FitSettings", partial(FitSettings, batch_size=500))
    monkeypatch.setattr(TravelTimeEstimator, "_step_sums", staticmethod(lambda table, *args: seen.append(table.count()) or step(table, *args)))
    rows = models.distributed_fit_equivalence(spark, small_dir, partition_counts=(1, 3)).collect()
    assert seen == [r.batch_rows for r in rows] == [500, 500]
    assert rows[1].max_weight_diff < 1e-10


def test_the_partitions_of_a_fit_keep_all_cores_busy(spark, monkeypatch):
    from ridetime.ml import model
    from ridetime.sources.splits import SPLIT_SCHEMA
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(model, "range_partitions", lambda df, at_least: cores + 1)  # as for a table of that many ranges
    settings = model.FitSettings(schedule="averaged")
    stats = {c: {"mean": 0.0, "variance": 1.0} for c in settings.numeric_features}
    stats |= {c: {"int_vocabulary": [1], "str_vocabulary": None} for c in settings.one_hot_features}
    table = model.TravelTimeEstimator(settings)._training_table(spark.createDataFrame([], SPLIT_SCHEMA), stats)
    assert table._ridetime_parts == 2 * cores


def test_a_fit_sorts_its_rows_by_one_number_with_validation_rows_first(spark):
    from ridetime.ml import model
    from ridetime.sources.splits import SPLIT_SCHEMA
    settings = model.FitSettings(schedule="averaged", partitions=1)
    stats = {c: {"mean": 0.0, "variance": 1.0} for c in settings.numeric_features}
    stats |= {c: {"int_vocabulary": [1], "str_vocabulary": None} for c in settings.one_hot_features}
    fixed = {"split": "if(id % 4 = 0, 'validation', 'train')", "target": "id", "record_pos": "id"}
    rows = spark.range(1, 401).selectExpr(*[f"cast({fixed.get(f.name, 1)} as {f.dataType.simpleString()}) {f.name}" for f in SPLIT_SCHEMA])
    table = model.TravelTimeEstimator(settings)._training_table(rows, stats)
    sorts = [line for line in table._jdf.queryExecution().executedPlan().toString().split("\n") if "Sort [" in line]
    assert len(sorts) == 1 and sorts[0].count(" ASC ") == 1
    (_, _, y, held_out), = [b for part in table.toArrow().to_batches() for b in model.packed_rows([part], 8, 4)]
    keys = {r.id: r.h for r in spark.range(1, 401).selectExpr("id", "xxhash64('1', '1', id, 1, 1) h").collect()}
    assert y.tolist() == sorted(keys, key=lambda i: (i % 4 != 0, keys[i])) and held_out.tolist() == [True] * 100 + [False] * 300


def test_only_the_quantile_head_asks_for_quantiles_of_the_target(spark, monkeypatch):
    from ridetime.ml import model
    asked, sketch = [], model.F.percentile_approx
    monkeypatch.setattr(model.F, "percentile_approx", lambda *args: asked.append(args) or sketch(*args))
    rows = spark.range(1, 100).selectExpr("id target", "'train' split")
    found = {f: model.TravelTimeEstimator(model.FitSettings(family=f))._head_constants(rows) for f in ("lognormal", "normal", "quantile")}
    assert len(asked) == 1 and found["normal"][1][0] == pytest.approx(50) and len(found["quantile"][1]) == 7


def test_a_task_gets_packed_blocks_one_at_a_time(spark):
    from ridetime.ml.model import ARROW_BATCH_CONF, block_by_block
    before = spark.conf.get(ARROW_BATCH_CONF)
    sizes = lambda batches: (b.slice(0, 1).set_column(0, "id", pa.array([b.num_rows])) for b in batches)
    with block_by_block(spark):
        assert {r.id for r in spark.range(20).mapInArrow(sizes, "id bigint").collect()} == {1}
    assert spark.conf.get(ARROW_BATCH_CONF) == before


def test_blocks_of_batches_give_the_sums_of_their_rows(spark):
    from ridetime.ml.model import TravelTimeEstimator, pack_batches
    from ridetime.ml.network import summed_loss
    spec = _spec("lognormal")
    params = init_params(spec, 1)
    params["head/kernel"] = np.random.default_rng(2).normal(0, 0.3, params["head/kernel"].shape)
    rows = spark.range(3000, numPartitions=2).selectExpr(
        "array(sin(id), cos(id), id / 3000) _num", "array(int(id % 3), int(id % 4), int(id % 5)) _idx",
        "1 + id / 1000 y", "id div 500 - 1 batch_id")  # batch -1 holds the validation rows
    packed = pack_batches(rows, 3, 3)
    assert [r.batch_id for r in packed.collect()] == [-1, 0, 1, 2, 3, 4]
    i = np.arange(3000)
    num, idx = np.stack([np.sin(i), np.cos(i), i / 3000], 1), np.stack([i % 3, i % 4, i % 5], 1)
    out, cache = forward(spec, params, num[1500:2000], idx[1500:2000])
    loss, g = row_loss_and_grad(spec, out, 1 + i[1500:2000] / 1000)
    exact = backward(spec, params, cache, g, idx[1500:2000])
    for table in (rows, packed):
        sums, n, total, n_held, held = TravelTimeEstimator._step_sums(table, spec, params, 2, True, 7, 0)
        assert (n, n_held) == (500, 500) and total == pytest.approx(loss.sum())
        assert held == pytest.approx(summed_loss(spec, params, num[:500], idx[:500], 1 + i[:500] / 1000))
        for name, values in exact.items():
            np.testing.assert_allclose(sums[name], values, rtol=1e-9, atol=1e-9)
