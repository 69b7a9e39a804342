"""Jobs that fit, save, reload, score and evaluate the travel-time networks.

A fitted model is saved once per input folder and settings under the shared
work folder and reloaded by the scoring and evaluation jobs, the way a
training job hands its artifact to serving.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetime.functions.distributions import (LOGNORMAL, dist_cdf, dist_mean, dist_std,
                                              neg_log_likelihood, pinball_loss, quantile_columns,
                                              quantile_name)
from ridetime.ml.model import FitSettings, TravelTimeEstimator, TravelTimeModel, fit_together, objective_grads
from ridetime.ml.network import Adam, init_params, penalty
from ridetime.operators.features import INT_FEATURES, NUMERIC_FEATURES
from ridetime.operators.histograms import equal_width_histogram
from ridetime.operators.ranking import ordered_rank
from ridetime.plans.forecasts import valid_latest
from ridetime.plans.prepare import prepared_features, prepared_splits, stored_table, training_stats
from ridetime.session import fresh_dir, is_complete, keyed_dir, path_exists, table_version
from ridetime.sources.splits import read_splits
from ridetime.operators.stats import stats_dict

ROW_KEY = ["source_file", "trip_id", "pickup_zone_row", "dropoff_zone_row"]
MODEL_VERSION = 3


def _settings(family: str, embedded: bool = False, schedule: str = "averaged") -> FitSettings:
    if embedded:
        return FitSettings(family=family, one_hot_features=["passenger_count", "vendor_id"],
                           embedded_features=["weekday", "month"], schedule=schedule)
    return FitSettings(family=family, schedule=schedule)


def _model_dir(spark: SparkSession, base: str) -> tuple[str, bool]:
    """First completely saved model under ``base``, or the first unused folder to save one in."""
    for attempt in range(100):
        path = f"{base}-{attempt}"
        if is_complete(spark, f"{path}/history"):  # written last
            return path, True
        if not path_exists(spark, path):
            return path, False
    raise RuntimeError(f"too many incomplete attempts under {base}")


def _model_base(spark: SparkSession, settings: FitSettings, *inputs) -> str:
    return keyed_dir(spark, "model", MODEL_VERSION, *inputs, sorted(settings.__dict__.items()))


def saved_model(spark: SparkSession, settings: FitSettings, rows: DataFrame, stats: DataFrame, *inputs) -> str:
    """Folder of the model fitted to ``rows``, which ``inputs`` identify; fits and saves it on first use."""
    base = _model_base(spark, settings, *inputs)
    path, done = _model_dir(spark, base)
    if not done:
        # checkpoints outlive a failed attempt, so the next attempt resumes instead of starting over
        TravelTimeEstimator(settings, stats, checkpoint_dir=f"{base}-checkpoints").fit(rows).save(spark, path)
    return path


def saved_models(spark: SparkSession, settings: list[FitSettings], rows: DataFrame, stats: DataFrame, *inputs) -> list[str]:
    """As :func:`saved_model` for each of ``settings``; the models still missing are fitted side by side."""
    bases = [_model_base(spark, s, *inputs) for s in settings]
    paths = [_model_dir(spark, base) for base in bases]
    missing = [(TravelTimeEstimator(s, stats, checkpoint_dir=f"{base}-checkpoints"), path)
               for s, base, (path, done) in zip(settings, bases, paths) if not done]
    if missing:
        estimators, targets = zip(*missing)
        for model, path in zip(fit_together(list(estimators), rows), targets):
            model.save(spark, path)
    return [path for path, _ in paths]


def copied_model(spark: SparkSession, path: str, name: str) -> str:
    """Folder of a copy of the model saved at ``path``, made on first use and named ``name``."""
    copy, done = _model_dir(spark, keyed_dir(spark, name, path))
    if not done:
        TravelTimeModel.load(spark, path).save(spark, copy)
    return copy


def updated_model(spark: SparkSession, path: str, rows: DataFrame, epochs: int) -> str:
    """Folder, beside ``path``, of the model saved there after up to ``epochs`` more on the train rows of ``rows``.

    If no checkpoint predicts their validation rows better, the weights stay as
    they were. The history is that of the update. It is fitted without weight
    penalty, so that its checkpoints are compared by their predictions alone.
    """
    base_dir = f"{path}-updated-{epochs}"
    updated, done = _model_dir(spark, base_dir)
    if not done:
        base = best = TravelTimeModel.load(spark, path)
        history = []
        if not rows.where(F.col("split") == "train").isEmpty():
            settings = replace(base.settings, l2=0.0, epochs=epochs)
            new = TravelTimeEstimator(settings, checkpoint_dir=f"{base_dir}-checkpoints", initial=base).fit(rows)
            validation, history = rows.where(F.col("split") == "validation"), new.history
            losses = [split_losses(m, validation, "loss").first() for m in (base, new)]
            best = new if all(losses) and losses[1].loss < losses[0].loss else base
        TravelTimeModel(best.spec, best.params, best.stats, best.settings, history).save(spark, updated)
    return updated


def model_path(spark: SparkSession, data_dir: str, family: str = LOGNORMAL, embedded: bool = False,
               schedule: str = "averaged") -> str:
    """Folder of the saved model for ``data_dir``; fits and saves it on first use."""
    # keyed by the splits it was fitted on, so a model never outlives its train/test assignment
    splits = prepared_splits(spark, data_dir)
    return saved_model(spark, _settings(family, embedded, schedule), read_splits(spark, splits),
                       training_stats(spark, splits), splits)


def load_model(spark: SparkSession, data_dir: str, family: str = LOGNORMAL, embedded: bool = False,
               schedule: str = "averaged") -> TravelTimeModel:
    return TravelTimeModel.load(spark, model_path(spark, data_dir, family, embedded, schedule))


def split_losses(model: TravelTimeModel, rows: DataFrame, name: str) -> DataFrame:
    """Rows and mean loss (column ``name``, without weight penalty) per split."""
    scored = model.predict_raw(rows).withColumn("y", F.col("target").cast("double"))
    if model.spec.family == "quantile":
        loss = pinball_loss("y", "quantiles", model.spec.levels)
    else:
        loss = neg_log_likelihood(F.lit(model.spec.family), "y", "loc", "scale")
    return scored.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.avg(loss).alias(name))


def _split_losses(spark: SparkSession, data_dir: str, model: TravelTimeModel, name: str) -> DataFrame:
    return split_losses(model, prepared_features(spark, data_dir), name)


def train_distribution_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the LogNormal network, keep the best checkpoint, save it, report mean NLL per split."""
    return _split_losses(spark, data_dir, load_model(spark, data_dir, LOGNORMAL), "mean_nll")


def train_normal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the network with a Normal head; report mean NLL per split."""
    return _split_losses(spark, data_dir, load_model(spark, data_dir, "normal"), "mean_nll")


def train_quantile_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the non-crossing quantile network; report mean pinball loss per split."""
    return _split_losses(spark, data_dir, load_model(spark, data_dir, "quantile"), "mean_pinball")


def train_with_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the LogNormal network with weekday and month as learned embeddings; NLL per split."""
    return _split_losses(spark, data_dir, load_model(spark, data_dir, LOGNORMAL, embedded=True), "mean_nll")


def averaged_fit_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NLL per split of the LogNormal network fitted by both schedules, beside a constant baseline.

    The synchronous schedule runs one Spark job per batch and follows the
    single-machine update rule; the averaged schedule runs one job per epoch
    (local Adam per partition, weights and moments averaged by rows), which
    needs far fewer jobs on a large cluster but depends on the partitioning.
    The ``constant`` rows score every trip with one LogNormal whose parameters
    are the mean and population deviation of log travel time on the train
    split, the loss a fitted network has to beat.
    """
    parts = []
    for schedule in ("synchronous", "averaged"):
        model = load_model(spark, data_dir, LOGNORMAL, schedule=schedule)
        best = TravelTimeEstimator._best_epoch(model.history)
        parts.append(_split_losses(spark, data_dir, model, "mean_nll").select(
            F.lit(schedule).alias("schedule"), "split", "rows", "mean_nll",
            F.lit(len(model.history)).alias("epochs_run"), F.lit(best).alias("best_epoch")))
    rows = prepared_features(spark, data_dir).withColumn("y", F.col("target").cast("double"))
    m, sd = rows.where(F.col("split") == "train").agg(F.avg(F.log("y")), F.stddev_pop(F.log("y"))).first()
    nll = neg_log_likelihood(F.lit(LOGNORMAL), "y", F.lit(m), F.lit(max(sd or 0.0, 1e-3)))
    parts.append(rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.avg(nll).alias("mean_nll")).select(
        F.lit("constant").alias("schedule"), "split", "rows", "mean_nll",
        F.lit(None).cast("int").alias("epochs_run"), F.lit(None).cast("int").alias("best_epoch")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def fit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch history of the LogNormal fit."""
    return load_model(spark, data_dir, LOGNORMAL).history_frame(spark)


def loss_by_split(spark: SparkSession, data_dir: str, family: str = LOGNORMAL) -> DataFrame:
    """Mean data loss, weight penalty and their sum per split for a saved model."""
    model = load_model(spark, data_dir, family)
    name = "data_loss"
    out = _split_losses(spark, data_dir, model, name)
    pen = float(model.penalty())
    return out.select("split", "rows", "data_loss", F.lit(pen).alias("penalty"),
                      (F.col("data_loss") + F.lit(pen)).alias("total_loss"))


def score_trips_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted mean and standard deviation in seconds for every feature row."""
    model = load_model(spark, data_dir, LOGNORMAL).as_servable()
    rows = prepared_features(spark, data_dir)
    return model.transform(rows).select(*ROW_KEY, "mean_value", "std")


def backfill_missing_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """LogNormal parameters for every trip without a usable LogNormal forecast in force.

    One row per trip with feature rows; a trip with several zone records is
    scored with the smallest ones. The forecasts are stored once per model and
    forecast table, so a second run adds nothing.
    """
    path = model_path(spark, data_dir, LOGNORMAL)

    def build() -> DataFrame:
        covered = valid_latest(spark, data_dir).where(F.col("family") == LOGNORMAL).select("trip_id")
        missing = prepared_features(spark, data_dir).join(covered, "trip_id", "left_anti")
        features = [*NUMERIC_FEATURES, *INT_FEATURES]
        picked = missing.groupBy("trip_id").agg(
            F.min(F.struct("pickup_zone_row", "dropoff_zone_row", *features)).alias("row"))
        scored = TravelTimeModel.load(spark, path).predict_raw(picked.select("trip_id", "row.*"))
        return scored.select("trip_id", "loc", "scale")

    return stored_table(spark, keyed_dir(spark, "backfill", path, table_version(spark, data_dir, "trip_forecasts")), build)


def score_trips_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven non-crossing predicted quantiles per feature row."""
    model = load_model(spark, data_dir, "quantile")
    rows = prepared_features(spark, data_dir)
    return model.predict_raw(rows).select(*ROW_KEY, *quantile_columns("quantiles", model.spec.levels))


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_features(spark, data_dir).where(F.col("split") == "test")


def distribution_evaluation(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Held-out table of ``rows`` under the model saved at ``path``, stored beside it on first use.

    Columns: y, p1 (loc), p2 (scale), mean, std, pct (predicted percentile of
    y) and its calibration frac, with the keys and record order of each row.
    """
    def build() -> DataFrame:
        model = TravelTimeModel.load(spark, path)
        fam = F.lit(model.spec.family)
        scored = model.predict_raw(rows).select(
            *ROW_KEY, F.col("record_file"), F.col("record_pos"),
            F.col("target").cast("double").alias("y"), F.col("loc").alias("p1"), F.col("scale").alias("p2"))
        scored = scored.withColumns({"mean": dist_mean(fam, "p1", "p2"), "std": dist_std(fam, "p1", "p2"),
                                     "pct": dist_cdf(fam, "y", "p1", "p2")})
        ranked = ordered_rank(scored, [], ["pct", *ROW_KEY], rank_col="_pos")
        return ranked.withColumn("frac", F.col("_pos") / F.col("group_rows")).drop("_pos", "group_rows")

    return stored_table(spark, f"{path}-evaluation", build)


def evaluate_distribution_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out evaluation table of the LogNormal model.

    The table, its calibration sample (first 1,000 rows in input order) and the
    100-bin histogram of mean / std are stored beside the model, in folders
    named after it with ``-evaluation``, ``-calibration`` and ``-sharpness``.
    """
    path = model_path(spark, data_dir, LOGNORMAL)
    ev = distribution_evaluation(spark, path, _test_rows(spark, data_dir))
    order = ["source_file", "record_file", "record_pos", "pickup_zone_row", "dropoff_zone_row"]
    stored_table(spark, f"{path}-calibration", lambda: ev.orderBy(*order).limit(1000).select("pct", "frac"))
    ratio = ev.select(F.lit("model").alias("model_name"), F.try_divide(F.col("mean"), F.col("std")).alias("ratio"))
    stored_table(spark, f"{path}-sharpness", lambda: equal_width_histogram(ratio, "ratio", ["model_name"]))
    return ev.select(*ROW_KEY, "y", "p1", "p2", "mean", "std", "pct", "frac")


def evaluate_quantile_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out table of observation and seven quantiles.

    The table, the coverage per level and the histogram of median over central
    range are stored beside the model, in folders named after it with
    ``-evaluation``, ``-coverage`` and ``-sharpness``.
    """
    path = model_path(spark, data_dir, "quantile")
    model = TravelTimeModel.load(spark, path)
    levels = model.spec.levels
    scored = stored_table(spark, f"{path}-evaluation", lambda: model.predict_raw(_test_rows(spark, data_dir)).select(
        *ROW_KEY, F.col("target").cast("double").alias("y"), *quantile_columns("quantiles", levels)))
    hits = [F.avg((F.col("y") < F.col(quantile_name(t))).cast("double")).alias(quantile_name(t)) for t in levels]
    stored_table(spark, f"{path}-coverage", lambda: scored.agg(*hits))
    ratio = scored.select(F.lit("model").alias("model_name"),
                          F.try_divide(F.col("q_050"), F.col("q_085") - F.col("q_015")).alias("ratio"))
    stored_table(spark, f"{path}-sharpness", lambda: equal_width_histogram(ratio, "ratio", ["model_name"]))
    return scored


def permutation_feature_importance(spark: SparkSession, data_dir: str, seed: int = 2024) -> DataFrame:
    """How much the test NLL of the LogNormal model rises when one feature's values are shuffled, per feature.

    The test rows are put in a random order that depends on ``seed`` and their
    contents only, and every row takes the feature's value from the next one
    (the last from the first). All features are judged in one scoring pass.
    """
    features = [*NUMERIC_FEATURES, *INT_FEATURES]
    rows = _test_rows(spark, data_dir).select(*ROW_KEY, *features, "target")
    ranked = ordered_rank(rows, [], [F.xxhash64(F.lit(seed), *rows.columns), *rows.columns], rank_col="pos")
    before = F.when(F.col("pos") == 1, F.col("group_rows")).otherwise(F.col("pos") - 1)
    lent = ranked.select(before.alias("pos"), F.struct(*features).alias("next"))
    pairs = ranked.select("pos", "target", F.struct(*features).alias("own")).join(lent, "pos")
    # an empty name stands for the rows as they are
    variants = F.array(*[F.struct(F.lit(name).alias("feature"), *[F.col("next" if c == name else "own")[c].alias(c) for c in features])
                         for name in ("", *features)])
    scored = load_model(spark, data_dir, LOGNORMAL).predict_raw(pairs.select("target", F.inline(variants)))
    nll = neg_log_likelihood(F.lit(LOGNORMAL), F.col("target").cast("double"), "loc", "scale")
    # decimal sums do not depend on the order of the rows
    means = scored.groupBy("feature").agg((F.sum(nll.cast("decimal(28,12)")).cast("double") / F.count(F.lit(1))).alias("shuffled_nll"))
    base = F.max(F.when(F.col("feature") == "", F.col("shuffled_nll"))).over(Window.partitionBy(F.lit(0)))  # 13 rows
    return means.withColumn("base_nll", base).where("feature != ''").select(
        "feature", "base_nll", "shuffled_nll", (F.col("shuffled_nll") - F.col("base_nll")).alias("rise"))


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the test rows from the model in memory after its fit and from a copy saved and loaded again.

    The fit resumes from the checkpoints of an earlier one with the same input and settings.
    """
    splits, settings = prepared_splits(spark, data_dir), _settings(LOGNORMAL)
    checkpoints = f"{_model_base(spark, settings, splits)}-checkpoints"
    fitted = TravelTimeEstimator(settings, training_stats(spark, splits), checkpoints).fit(read_splits(spark, splits))
    copy_dir = fresh_dir(spark, "model-copy")
    fitted.save(spark, copy_dir)
    # a separate session (its own SQL state, temporary views and settings) loads the copy from the folder alone
    reloaded = TravelTimeModel.load(spark.newSession(), copy_dir)
    before = fitted.predict_raw(_test_rows(spark, data_dir)).withColumnsRenamed({"loc": "_loc", "scale": "_scale"})
    return reloaded.predict_raw(before).select(
        *ROW_KEY, F.col("_loc").alias("loc"), F.col("_scale").alias("scale"),
        F.col("loc").alias("loc_reloaded"), F.col("scale").alias("scale_reloaded"))


def servable_model_path(spark: SparkSession, data_dir: str) -> str:
    """Write (once) the scoring model answering mean_value and std beside the saved model."""
    path = model_path(spark, data_dir, LOGNORMAL)
    servable, done = _model_dir(spark, f"{path}-servable")
    if not done:
        TravelTimeModel.load(spark, path).as_servable().save(spark, servable)
    return servable


def score_fixed_weight_network(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """Apply the residual softplus network with a seeded fixed weight set to every feature row.

    The weights are the seeded initial kernels plus seeded small head weights;
    the head constants are fixed (LogNormal around ln 600 s). Returns loc and
    scale per row.
    """
    stats = stats_dict(training_stats(spark, prepared_splits(spark, data_dir)))
    est = TravelTimeEstimator(FitSettings(family=LOGNORMAL), stats)
    spec = est.build_spec(stats, [1.0, 1.0], [float(np.log(600.0)), 0.5])
    params = init_params(spec, seed)
    rng = np.random.default_rng(seed + 1)
    params["head/kernel"] = rng.uniform(-0.1, 0.1, size=params["head/kernel"].shape)
    model = TravelTimeModel(spec, params, stats, est.settings)
    return model.predict_raw(prepared_features(spark, data_dir)).select(*ROW_KEY, "loc", "scale")


def distributed_fit_equivalence(spark: SparkSession, data_dir: str, partition_counts=(1, 3, 8)) -> DataFrame:
    """One synchronous fitting step on differently partitioned copies of its batch.

    Returns, per partition count, the batch rows, the summed batch loss and the
    largest absolute difference of the updated weights from those of the first
    partitioning; the differences are float rounding of the summation order.
    """
    rows = prepared_features(spark, data_dir)
    stats = stats_dict(training_stats(spark, prepared_splits(spark, data_dir)))
    est = TravelTimeEstimator(FitSettings(family=LOGNORMAL), stats)
    _, spec, start, table, counts = est.prepare(rows)
    results, reference = [], None
    try:
        first = min(b for b in counts if b >= 0)
        for parts in partition_counts:
            # only the batch moves, so that even a single partition stays small
            batch, params = table.where(F.col("batch_id") == first).repartition(parts), dict(start)
            gsum, n, lsum, _, _ = est._step_sums(batch, spec, params, first, False, 7, 0)
            Adam().step(params, objective_grads(spec, params, gsum, n), est.settings.learning_rate)
            flat = np.concatenate([params[k].ravel() for k in sorted(params)])
            if reference is None:
                reference = flat
            results.append((int(parts), int(n), float(lsum), float(np.max(np.abs(flat - reference)))))
    finally:
        table.unpersist()
    return spark.createDataFrame(results, "partitions int, batch_rows bigint, batch_loss_sum double, "
                                          "max_weight_diff double")


def heldout_quantile_coverage(spark: SparkSession, data_dir: str, epochs: int = 20) -> DataFrame:
    """Held-out coverage of a briefly fitted quantile network: per level, test rows and share below the quantile.

    A quick health check of the whole pipeline (preparation, statistics,
    distributed fitting, scoring): coverage near each level means the
    quantiles are calibrated on rows the fit never saw.
    """
    splits = prepared_splits(spark, data_dir)
    stats = training_stats(spark, splits)
    settings = FitSettings(family="quantile", epochs=epochs, schedule="averaged")
    model = TravelTimeEstimator(settings, stats).fit(prepared_features(spark, data_dir))
    test = model.predict_raw(_test_rows(spark, data_dir)).withColumn("y", F.col("target").cast("double"))
    levels = model.spec.levels
    agg = test.agg(F.count(F.lit(1)).alias("rows"),
                   *[F.avg((F.col("y") < F.get(F.col("quantiles"), F.lit(i))).cast("double")).alias(f"c{i}")
                     for i in range(len(levels))])
    pairs = F.array(*[F.struct(F.lit(float(t)).alias("level"), F.col(f"c{i}").alias("coverage"))
                      for i, t in enumerate(levels)])
    return agg.select("rows", F.inline(pairs)).select("level", "rows", "coverage")
