"""Training-history rules and JSON request validation on rows built here."""

from __future__ import annotations

import datetime as dt
import json
import math

from ridetime.plans.history import best_checkpoints, replay_schedule
from tests.compare import request_instance


def test_best_checkpoint_skips_nan_and_takes_the_earliest_tie(spark):
    rows = [("r", 10, 1.0, 0.5, True), ("r", 20, 1.0, -0.2, True), ("r", 30, 1.0, -0.2, True),
            ("r", 40, 1.0, float("nan"), True), ("r", 41, 1.0, -9.0, False), ("s", 10, 1.0, None, True)]
    df = spark.createDataFrame(rows, "run_id string, epoch int, loss double, val_loss double, checkpointed boolean")
    got = {r.run_id: r.epoch for r in best_checkpoints(df).collect()}
    assert got == {"r": 20}


def test_schedule_replay_counts_reductions_and_stops_once():
    losses = [5.0, 4.0] + [4.0] * 6 + [float("nan")] * 3
    r, first, stop = replay_schedule(list(range(1, len(losses) + 1)), losses, reduce_patience=3, stop_patience=5)
    assert (r, first, stop) == (1, 5, 7)
    assert replay_schedule([1, 2], [1.0, 0.5], 3, 5) == (0, None, None)
    assert replay_schedule([1, 2, 3], [math.nan, None, math.nan], 2, None) == (1, 2, None)


FEATURES = request_instance()


def _body(sig="mean_value", instances=None, **change):
    inst = dict(FEATURES, **change)
    return json.dumps({"signature_name": sig, "instances": [inst] if instances is None else instances})
