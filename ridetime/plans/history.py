"""Jobs over logged training histories: resumed runs, best checkpoints, schedule replay."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.session import read_table, ship_package

HISTORY_COLUMNS = ["run_id", "epoch", "loss", "val_loss", "learning_rate", "checkpointed", "logged_at"]


def dedup_history(log: DataFrame) -> DataFrame:
    """One row per (run_id, epoch): the row logged last (a resumed run logs some epochs twice)."""
    others = ["loss", "val_loss", "learning_rate", "checkpointed", "logged_at"]
    picked = log.groupBy("run_id", "epoch").agg(F.max_by(F.struct(*others), F.col("logged_at")).alias("r"))
    return picked.select("run_id", "epoch", *[F.col(f"r.{c}").alias(c) for c in others])


def epoch_history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved training histories: the last logged row per run and epoch."""
    return dedup_history(read_table(spark, data_dir, "epoch_log")).select(HISTORY_COLUMNS)


def best_checkpoints(history: DataFrame) -> DataFrame:
    """Per run, the checkpointed epoch with the lowest finite validation loss, ties to the earliest epoch."""
    cands = history.where(F.col("checkpointed") & F.col("val_loss").isNotNull() & ~F.isnan("val_loss"))
    picked = cands.groupBy("run_id").agg(
        F.min_by(F.struct("epoch", "val_loss", "loss"), F.struct("val_loss", "epoch")).alias("r"))
    return picked.select("run_id", "r.epoch", "r.val_loss", "r.loss")


def best_checkpoint_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checkpoint to restore for each logged run."""
    return best_checkpoints(dedup_history(read_table(spark, data_dir, "epoch_log")))


def replay_schedule(epochs, val_losses, reduce_patience: int | None = 100, stop_patience: int | None = 250,
                    min_delta: float = 1e-4):
    """Replay the plateau and early-stopping rules over one run's validation losses.

    Plateau: an epoch improves when val_loss < best - min_delta; otherwise the
    wait grows and at ``reduce_patience`` the rate is reduced and the wait
    restarts. Stopping: improvement when val_loss < best; fires once at
    ``stop_patience`` and no later epoch counts. Null and NaN never improve.
    Returns (reductions, first_reduction_epoch, stop_epoch).
    """
    p_best, p_wait, s_best, s_wait = math.inf, 0, math.inf, 0
    reductions, first, stop = 0, None, None
    for epoch, v in zip(epochs, val_losses):
        ok = v is not None and not (isinstance(v, float) and math.isnan(v))
        if reduce_patience is not None:
            if ok and v < p_best - min_delta:
                p_best, p_wait = v, 0
            else:
                p_wait += 1
                if p_wait >= reduce_patience:
                    reductions += 1
                    first = epoch if first is None else first
                    p_wait = 0
        if stop_patience is not None:
            if ok and v < s_best:
                s_best, s_wait = v, 0
            else:
                s_wait += 1
                if s_wait >= stop_patience:
                    stop = epoch
                    break
    return reductions, first, stop


REPLAY_SCHEMA = "run_id string, reductions int, first_reduction_epoch int, stop_epoch int"


def plateau_schedule_replay(spark: SparkSession, data_dir: str, reduce_patience: int | None = 100,
                            stop_patience: int | None = 250) -> DataFrame:
    """Per run: how often the plateau rule reduced the rate, when it first did, and when training stopped.

    The rules are sequential state machines over a run's epochs, so each run's
    history (one row per epoch, bounded by the epoch count) is replayed in one
    grouped pandas call; runs are spread over all tasks.
    """
    ship_package(spark)
    hist = dedup_history(read_table(spark, data_dir, "epoch_log")).select("run_id", "epoch", "val_loss")

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("epoch")
        vals = pdf["val_loss"].astype("float64").tolist()  # null arrives as NaN; neither improves
        r, first, stop = replay_schedule(pdf["epoch"].tolist(), vals, reduce_patience, stop_patience)
        return pd.DataFrame({"run_id": [pdf["run_id"].iloc[0]], "reductions": [r],
                             "first_reduction_epoch": pd.array([first], dtype="Int32"),
                             "stop_epoch": pd.array([stop], dtype="Int32")})

    return hist.groupBy("run_id").applyInPandas(replay, REPLAY_SCHEMA)


# Reference SQL (DuckDB) over the raw log, used by the tests to check the jobs above.

EPOCH_HISTORY_DEDUP_SQL = """
SELECT run_id, epoch, loss, val_loss, learning_rate, checkpointed, logged_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) AS rn FROM epoch_log)
WHERE rn = 1
"""

BEST_CHECKPOINT_PER_RUN_SQL = """
WITH h AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) AS rn
                 FROM epoch_log) WHERE rn = 1)
SELECT run_id, epoch, val_loss, loss FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY val_loss, epoch) AS k
  FROM h WHERE checkpointed AND val_loss IS NOT NULL AND NOT isnan(val_loss))
WHERE k = 1
"""
