"""Evaluation of stored forecasts against observed travel times.

Stored forecasts come from several model runs. A forecast is "in force" when
it is the latest one for its (trip, model); it can be evaluated when it passes
the validity rules and its trip exists. The observation y is the trip's
duration in seconds; forecasts with y outside [1, 6000] are left out of the
loss and calibration tables, as in training.
"""

from __future__ import annotations

from pyspark.sql import Window, Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.functions.text import trimmed
from ridetime.functions.dates import trip_duration
from ridetime.functions.distributions import (DEFAULT_LEVELS, DISTRIBUTION_FAMILIES, LOGNORMAL, QUANTILE,
                                              central_interval, crps, dist_cdf, dist_mean,
                                              dist_sample, dist_std, lognormal_density,
                                              neg_log_likelihood, normal_quantile, pinball_loss,
                                              quantile_columns, quantile_name, standard_score)
from ridetime.operators.histograms import equal_width_histogram, fixed_bin_histogram, is_finite
from ridetime.operators.features import MAX_SECONDS
from ridetime.operators.ranking import ordered_rank
from ridetime.session import fresh_dir, read_table
from ridetime.sources.trips import read_trips

FAMILIES = (LOGNORMAL, "normal", QUANTILE)
N_LEVELS = len(DEFAULT_LEVELS)
FORECAST_COLUMNS = ["trip_id", "model_name", "forecast_id", "family", "loc", "scale", "quantiles", "created_at"]


def normalise_family(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(trimmed(c))


def latest(forecasts: DataFrame) -> DataFrame:
    """One row per (trip_id, model_name): the latest ``created_at``, ties to the larger forecast id.

    ``max_by`` aggregates partially on the map side, so a heavily rescored
    trip never gathers its rows in one task.
    """
    others = ["forecast_id", "family", "loc", "scale", "quantiles", "created_at"]
    picked = forecasts.groupBy("trip_id", "model_name").agg(
        F.max_by(F.struct(*others), F.struct("created_at", "forecast_id")).alias("r"))
    return picked.select("trip_id", "model_name", "r.forecast_id", normalise_family("r.family").alias("family"),
                         "r.loc", "r.scale", "r.quantiles", "r.created_at")


def trip_observations(spark: SparkSession, data_dir: str, with_hour: bool = False) -> DataFrame:
    """One row per trip id: its duration y in seconds, pickup time and pickup zone (copies are identical).

    ``with_hour`` adds ``pickup_hour`` (0-23).
    """
    trips = read_trips(spark, data_dir)
    y = trip_duration("tpep_pickup_datetime", "tpep_dropoff_datetime")
    hour = [F.min(F.hour("tpep_pickup_datetime")).alias("pickup_hour")] if with_hour else []
    return trips.groupBy("trip_id").agg(F.min(y).alias("y"), F.min("PULocationID").alias("pickup_location_id"),
                                        F.min(F.date_format("tpep_pickup_datetime", "yyyy-MM")).alias("pickup_month"),
                                        F.min("tpep_pickup_datetime").alias("picked_up"),
                                        *hour)


def invalid_reason(family: Column, loc: Column, scale: Column, quantiles: Column, has_trip: Column) -> Column:
    """The first rule a forecast fails, or null when it can be evaluated."""
    dist = family.isin(*DISTRIBUTION_FAMILIES)
    bad_q = (quantiles.isNull() | (F.size(quantiles) != N_LEVELS)
             | F.exists(quantiles, lambda x: x.isNull() | F.isnan(x))
             | F.exists(F.sequence(F.lit(1), F.greatest(F.size(quantiles) - 1, F.lit(1))),
                        lambda i: F.coalesce(F.get(quantiles, i) < F.get(quantiles, i - 1), F.lit(False))))
    return (F.when(~family.isin(*FAMILIES) | family.isNull(), "unknown_family")
            .when(dist & ~is_finite(loc), "bad_loc")
            .when(dist & (~is_finite(scale) | (scale <= 0)), "bad_scale")
            .when((family == QUANTILE) & bad_q, "bad_quantiles")
            .when(~has_trip, "orphan"))


def _with_reason(df: DataFrame, obs: DataFrame) -> DataFrame:
    j = df.join(obs, "trip_id", "left")
    reason = invalid_reason(F.col("family"), F.col("loc"), F.col("scale"), F.col("quantiles"),
                            F.col("y").isNotNull())
    return j.withColumn("reason", reason)


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast in force for each trip and model, family normalised."""
    return latest(read_table(spark, data_dir, "trip_forecasts")).select(FORECAST_COLUMNS)


def forecast_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts that cannot be evaluated, each with its first reason; also written to quarantine."""
    f = read_table(spark, data_dir, "trip_forecasts").withColumn("family", normalise_family("family"))
    obs = trip_observations(spark, data_dir).select("trip_id", "y")
    bad = _with_reason(f, obs).where(F.col("reason").isNotNull()).select(
        "forecast_id", "trip_id", "model_name", "reason")
    path = fresh_dir(spark, "forecast-quarantine")
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def valid_latest(spark: SparkSession, data_dir: str, with_hour: bool = False) -> DataFrame:
    """Latest forecasts passing every rule, with y and pickup zone (and hour, if asked) of their trip."""
    lt = latest(read_table(spark, data_dir, "trip_forecasts"))
    obs = trip_observations(spark, data_dir, with_hour)
    return _with_reason(lt, obs).where(F.col("reason").isNull()).drop("reason")


def _in_range(df: DataFrame) -> DataFrame:
    return df.where(F.col("y").between(1.0, 6000.0))


def distribution_rows(spark: SparkSession, data_dir: str, with_hour: bool = False) -> DataFrame:
    """Evaluable LogNormal and Normal forecasts with y in [1, 6000]."""
    return _in_range(valid_latest(spark, data_dir, with_hour).where(F.col("family").isin(*DISTRIBUTION_FAMILIES)))


def quantile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluable quantile forecasts with y in [1, 6000]."""
    return _in_range(valid_latest(spark, data_dir).where(F.col("family") == QUANTILE))


def forecast_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted CDF of each observation under its own forecast (z and pct)."""
    d = distribution_rows(spark, data_dir)
    return d.select("trip_id", "model_name", "y",
                    standard_score(F.col("family"), "y", "loc", "scale").alias("z"),
                    dist_cdf(F.col("family"), "y", "loc", "scale").alias("pct"))


QUARTER = 900  # seconds


def under_way(forecasts: DataFrame) -> DataFrame:
    """Per model and quarter-hour: trips that were under way, and how many their ``forecasts`` expected.

    A trip counts at every quarter-hour from its pickup until the longest travel
    time that forecasts are judged by. ``observed`` counts those not yet dropped
    off, ``expected`` adds up the predicted chances of that. Each trip is
    turned into its few moments and summed before anything is shuffled by moment.
    """
    at = F.col("picked_up")
    minute, second = F.minute(at) % 15, F.expr("extract(SECOND FROM picked_up)")
    rows = forecasts.select(
        "model_name", "family", "y", "loc", "scale", (at - F.make_dt_interval(mins=minute, secs=second)).alias("before"),
        (minute * 60 + second).alias("into"), F.explode(F.sequence(F.lit(0), F.lit(int(MAX_SECONDS) // QUARTER + 1))).alias("quarter"))
    rows = rows.withColumn("elapsed", (F.col("quarter") * QUARTER - F.col("into")).cast("double")).where(
        (F.col("elapsed") >= 0) & (F.col("elapsed") < MAX_SECONDS))
    waiting = 1.0 - dist_cdf(F.col("family"), "elapsed", "loc", "scale")
    return rows.groupBy("model_name", (F.col("before") + F.make_dt_interval(mins=F.col("quarter") * 15)).alias("t")).agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.col("elapsed") < F.col("y")).alias("observed"),
        # decimal sums do not depend on the order of the rows
        F.round(F.sum(waiting.cast("decimal(28,12)")), 4).cast("double").alias("expected"))


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips under way at each full quarter-hour against the number that each distribution model expected."""
    return under_way(distribution_rows(spark, data_dir))


def forecast_nll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative log-likelihood of each observation under its distribution forecast."""
    d = distribution_rows(spark, data_dir)
    return d.select("trip_id", "model_name", "family", "y",
                    neg_log_likelihood(F.col("family"), "y", "loc", "scale").alias("nll"))


def forecast_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """LogNormal density at the observation, per second."""
    d = distribution_rows(spark, data_dir).where(F.col("family") == LOGNORMAL)
    return d.select("trip_id", "model_name", "y", lognormal_density("y", "loc", "scale").alias("density"))


def forecast_pinball(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pinball loss over the seven levels for each quantile forecast."""
    q = quantile_rows(spark, data_dir)
    return q.select("trip_id", "model_name", "y", pinball_loss("y", "quantiles", DEFAULT_LEVELS).alias("pinball"))


def forecast_quantile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile forecasts widened to one column per level beside y."""
    q = quantile_rows(spark, data_dir)
    return q.select("trip_id", "model_name", "y", *quantile_columns("quantiles", DEFAULT_LEVELS))


def mean_std_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluable LogNormal and Normal forecasts in force (no range filter on y)."""
    return valid_latest(spark, data_dir).where(F.col("family").isin(*DISTRIBUTION_FAMILIES))


def forecast_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted mean and standard deviation in seconds of every distribution forecast in force."""
    d = mean_std_input(spark, data_dir)
    return d.select("trip_id", "model_name", "family", dist_mean(F.col("family"), "loc", "scale").alias("mean"),
                    dist_std(F.col("family"), "loc", "scale").alias("std"))


def forecast_sample_draws(spark: SparkSession, data_dir: str, seed: int = 2024) -> DataFrame:
    """One seeded draw per forecast; the same seed gives the same draws however rows are partitioned."""
    d = mean_std_input(spark, data_dir)
    return d.select("trip_id", "model_name",
                    dist_sample(F.col("family"), "loc", "scale", seed, "trip_id", "model_name").alias("draw"))


def forecast_mean_std_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distribution model: 100-bin histogram of mean / std."""
    ms = forecast_mean_std(spark, data_dir).withColumn("ratio", F.try_divide(F.col("mean"), F.col("std")))
    return equal_width_histogram(ms, "ratio", ["model_name"])


def forecast_median_range_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quantile model: 100-bin histogram of the median over the 0.15-0.85 range."""
    q = forecast_quantile_columns(spark, data_dir)
    r = q.withColumn("ratio", F.try_divide(F.col("q_050"), F.col("q_085") - F.col("q_015")))
    return equal_width_histogram(r, "ratio", ["model_name"])


def forecast_calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, every row's pct with its rank fraction (ties ordered by trip id)."""
    p = forecast_percentile(spark, data_dir).select("model_name", "trip_id", "pct")
    ranked = ordered_rank(p, ["model_name"], ["pct", "trip_id"], rank_col="_pos")
    return ranked.select("model_name", "trip_id", "pct", (F.col("_pos") / F.col("group_rows")).alias("frac"))


def forecast_calibration_sample(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """The calibration rows of the ``size`` smallest trip ids per model, fractions ranked over all rows."""
    curve = forecast_calibration_curve(spark, data_dir)
    # a rank with an upper bound keeps only the leading rows of each task before the shuffle
    ranked = curve.withColumn("_k", F.row_number().over(Window.partitionBy("model_name").orderBy("trip_id")))
    return ranked.where(F.col("_k") <= size).select("model_name", "trip_id", "pct", "frac")


def approx_calibration_curve(spark: SparkSession, data_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Per model, pct at the fractions 0.01 ... 0.99 from a mergeable quantile sketch."""
    fracs = [round(i / 100, 2) for i in range(1, 100)]
    p = forecast_percentile(spark, data_dir)
    q = p.groupBy("model_name").agg(F.percentile_approx("pct", fracs, accuracy).alias("q"))
    return q.select("model_name", F.posexplode("q").alias("i", "pct")).select(
        "model_name", F.round((F.col("i") + 1) / 100.0, 2).alias("frac"), "pct")


def forecast_quantile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quantile model and level: rows and the share of y strictly below the quantile."""
    q = forecast_quantile_columns(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.avg((F.col("y") < F.col(quantile_name(t))).cast("double")).alias(quantile_name(t)) for t in DEFAULT_LEVELS]
    a = q.groupBy("model_name").agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(float(t)).alias("level"), F.col(quantile_name(t)).alias("coverage"))
                      for t in DEFAULT_LEVELS])
    return a.select("model_name", "rows", F.inline(pairs)).select("model_name", "level", "rows", "coverage")


def forecast_pit_by_month(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Per distribution model and pickup month (yyyy-MM): the 20-bin PIT histogram, to see calibration drift.

    A calibrated model has shares near 1/bins in every month; a month whose
    shares pile up at the ends is one the model under- or over-disperses.
    """
    d = distribution_rows(spark, data_dir)
    pit = d.select("model_name", F.col("pickup_month").alias("month"),
                   dist_cdf(F.col("family"), "y", "loc", "scale").alias("pct"))
    return fixed_bin_histogram(pit, "pct", ["model_name", "month"], bins)


def forecast_pit_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Per distribution model: counts and shares of pct over 20 equal bins (pct = 1 in the last)."""
    return fixed_bin_histogram(forecast_percentile(spark, data_dir), "pct", ["model_name"], bins)


CENTRAL_COVERAGE = 0.7
CENTRAL_LEVELS = (0.15, 0.85)


def central_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The central 70% interval (lo, hi) of every evaluable forecast, whatever its family, beside y."""
    rows = _in_range(valid_latest(spark, data_dir))
    ends = central_interval(F.col("family"), "loc", "scale", CENTRAL_COVERAGE)
    stated = [F.get("quantiles", F.lit(DEFAULT_LEVELS.index(level))) for level in CENTRAL_LEVELS]
    lo, hi = (F.when(F.col("family") == QUANTILE, q).otherwise(end) for q, end in zip(stated, ends))
    return rows.select("trip_id", "model_name", "pickup_month", "y", lo.alias("lo"), hi.alias("hi"))


def forecast_interval_sharpness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: mean width and hit rate of the central 70% interval, all families on one scale."""
    return central_intervals(spark, data_dir).groupBy("model_name").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("hi") - F.col("lo")).alias("mean_width"),
        F.avg(((F.col("y") >= F.col("lo")) & (F.col("y") < F.col("hi"))).cast("double")).alias("hit_rate"))


def forecast_coverage_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quantile model and pickup zone: rows, share below the median, share inside 0.15-0.85."""
    q = quantile_rows(spark, data_dir).select("model_name", "pickup_location_id", "y",
                                              *quantile_columns("quantiles", DEFAULT_LEVELS))
    return q.groupBy("model_name", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("y") < F.col("q_050")).cast("double")).alias("below_median"),
        F.avg(((F.col("q_015") <= F.col("y")) & (F.col("y") < F.col("q_085"))).cast("double")).alias("in_range"))


def forecast_loss_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: family, forecasts evaluated and mean loss (NLL or pinball)."""
    rows = _in_range(valid_latest(spark, data_dir))
    loss = F.when(F.col("family") == QUANTILE, pinball_loss("y", "quantiles", DEFAULT_LEVELS)).otherwise(
        neg_log_likelihood(F.col("family"), "y", "loc", "scale"))
    return rows.groupBy("model_name").agg(
        F.min("family").alias("family"), F.count(F.lit(1)).alias("forecasts"), F.avg(loss).alias("mean_loss"))


def forecast_crps_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distribution model: forecasts evaluated and mean CRPS in seconds.

    CRPS measures the whole predicted distribution against the observation
    on the time scale itself, so Normal and LogNormal models compare in
    seconds, and a confident but misplaced forecast costs its distance in
    seconds rather than an unbounded log-likelihood.
    """
    d = distribution_rows(spark, data_dir)
    return d.groupBy("model_name").agg(
        F.min("family").alias("family"), F.count(F.lit(1)).alias("forecasts"),
        F.avg(crps(F.col("family"), "y", "loc", "scale")).alias("mean_crps"))


def forecast_crps_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distribution model, pickup zone and hour of pickup: forecasts evaluated and mean CRPS in seconds.

    Shows where and when each model loses accuracy. The mean is a partial
    aggregate, so a zone holding a large share of trips is combined map-side.
    """
    d = distribution_rows(spark, data_dir, with_hour=True)
    return d.groupBy("model_name", "pickup_location_id", "pickup_hour").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(crps(F.col("family"), "y", "loc", "scale")).alias("mean_crps"))


def forecast_model_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head NLL comparison of every pair of distribution models on their shared trips.

    The pairs are formed within each trip, which has one forecast per model,
    and averaged map-side before the shuffle.
    """
    by_trip = forecast_nll(spark, data_dir).groupBy("trip_id").agg(
        F.sort_array(F.collect_list(F.struct("model_name", "nll"))).alias("m"))

    def with_later(a: Column, i: Column) -> Column:
        return F.transform(F.slice("m", i + 2, F.size("m")), lambda b: F.struct(
            a["model_name"].alias("model_a"), b["model_name"].alias("model_b"),
            (a["nll"] - b["nll"]).alias("diff"), (a["nll"] < b["nll"]).cast("double").alias("better")))

    pairs = by_trip.select(F.inline(F.flatten(F.transform("m", with_later))))
    return pairs.groupBy("model_a", "model_b").agg(
        F.count(F.lit(1)).alias("common"), F.avg("diff").alias("mean_diff"), F.avg("better").alias("a_better"))


# Reference SQL (DuckDB) over the raw tables, used by the tests to check the jobs above.

def _sql_horner(coeffs, x: str) -> str:
    acc = repr(coeffs[0]) + "e0" if "e" not in repr(coeffs[0]) else repr(coeffs[0])
    for c in coeffs[1:]:
        lit = repr(c) if "e" in repr(c) else repr(c) + "e0"
        acc = f"({acc} * {x} + {lit})"
    return acc


def _sql_normal_cdf(z: str) -> str:
    from ridetime.functions.distributions import _HART_P, _HART_Q
    a = f"least(abs({z}), 40e0)"
    tail = f"(exp(-{a} * {a} / 2e0) * {_sql_horner(_HART_P, a)} / {_sql_horner(_HART_Q, a)})"
    return f"(CASE WHEN {z} > 0 THEN 1e0 - {tail} ELSE {tail} END)"


_SQL_DURATION = "date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6"
_SQL_REASON = """CASE
  WHEN family IS NULL OR family NOT IN ('lognormal', 'normal', 'quantile') THEN 'unknown_family'
  WHEN family IN ('lognormal', 'normal') AND (loc IS NULL OR isnan(loc) OR isinf(loc)) THEN 'bad_loc'
  WHEN family IN ('lognormal', 'normal') AND (scale IS NULL OR isnan(scale) OR isinf(scale) OR scale <= 0)
    THEN 'bad_scale'
  WHEN family = 'quantile' AND (quantiles IS NULL OR len(quantiles) <> 7
       OR coalesce(list_bool_or(list_transform(quantiles, lambda x: x IS NULL OR isnan(x))), false)
       OR coalesce(list_bool_or(list_transform(range(2, len(quantiles) + 1),
                                               lambda i: quantiles[i] < quantiles[i - 1])), false))
    THEN 'bad_quantiles'
  WHEN y IS NULL THEN 'orphan' END"""
_SQL_Z = "(CASE WHEN family = 'lognormal' THEN (ln(y) - loc) / scale ELSE (y - loc) / scale END)"
_SQL_LEVELS = (0.05, 0.15, 0.3, 0.5, 0.7, 0.85, 0.95)
_SQL_QNAMES = ("q_005", "q_015", "q_030", "q_050", "q_070", "q_085", "q_095")

FORECAST_BASE_SQL = f"""
WITH obs AS (
  SELECT trip_id, min({_SQL_DURATION}) AS y, min(PULocationID) AS pickup_location_id,
         min(strftime(tpep_pickup_datetime, '%Y-%m')) AS pickup_month
  FROM taxi_trips GROUP BY trip_id),
lt AS (
  SELECT trip_id, model_name, forecast_id, lower(trim(family)) AS family, loc, scale, quantiles, created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, model_name
                                     ORDER BY created_at DESC, forecast_id DESC) AS rn FROM trip_forecasts)
  WHERE rn = 1),
chk AS (SELECT lt.*, obs.y, obs.pickup_location_id, obs.pickup_month FROM lt LEFT JOIN obs USING (trip_id)),
ok AS (SELECT * FROM chk WHERE ({_SQL_REASON}) IS NULL),
dist AS (SELECT * FROM ok WHERE family IN ('lognormal', 'normal') AND y BETWEEN 1 AND 6000),
qnt AS (SELECT *, {", ".join(f"quantiles[{i + 1}] AS {n}" for i, n in enumerate(_SQL_QNAMES))}
        FROM ok WHERE family = 'quantile' AND y BETWEEN 1 AND 6000),
pct AS (SELECT trip_id, model_name, pickup_month, y, {_SQL_Z} AS z, {_sql_normal_cdf(_SQL_Z)} AS pct FROM dist),
nll AS (SELECT trip_id, model_name, family, y,
               ln(scale) + 0.5e0 * ln(2e0 * pi()) + {_SQL_Z} * {_SQL_Z} / 2e0
               + CASE WHEN family = 'lognormal' THEN ln(y) ELSE 0e0 END AS nll FROM dist),
pin AS (SELECT trip_id, model_name, y,
               ({" + ".join(f"greatest({t}e0 * (y - {n}), ({t}e0 - 1e0) * (y - {n}))"
                            for t, n in zip(_SQL_LEVELS, _SQL_QNAMES))}) / 7e0 AS pinball FROM qnt),
ms AS (SELECT trip_id, model_name, family,
              CASE WHEN family = 'lognormal' THEN exp(loc + scale * scale / 2e0) ELSE loc END AS mean,
              CASE WHEN family = 'lognormal' THEN exp(loc + scale * scale / 2e0) * sqrt(exp(scale * scale) - 1e0)
                   ELSE scale END AS std
       FROM ok WHERE family IN ('lognormal', 'normal')),
curve AS (SELECT model_name, trip_id, pct,
                 row_number() OVER (PARTITION BY model_name ORDER BY pct, trip_id)
                 / count(*) OVER (PARTITION BY model_name) AS frac FROM pct)
"""

LATEST_FORECASTS_SQL = FORECAST_BASE_SQL + """
SELECT trip_id, model_name, forecast_id, family, loc, scale, quantiles, created_at FROM lt
"""

FORECAST_INVALID_ROWS_SQL = f"""
WITH obs AS (SELECT trip_id, min({_SQL_DURATION}) AS y FROM taxi_trips GROUP BY trip_id),
f AS (SELECT forecast_id, trip_id, model_name, lower(trim(family)) AS family, loc, scale, quantiles
      FROM trip_forecasts),
chk AS (SELECT f.*, obs.y FROM f LEFT JOIN obs USING (trip_id))
SELECT forecast_id, trip_id, model_name, reason FROM (SELECT *, {_SQL_REASON} AS reason FROM chk)
WHERE reason IS NOT NULL
"""

FORECAST_PERCENTILE_SQL = FORECAST_BASE_SQL + "SELECT trip_id, model_name, y, z, pct FROM pct"

TRIPS_UNDER_WAY_SQL = FORECAST_BASE_SQL + f""",
started AS (SELECT trip_id, min(tpep_pickup_datetime) AS picked_up FROM taxi_trips GROUP BY trip_id),
moments AS (
  SELECT model_name, family, loc, scale, dist.y AS seconds, time_bucket(INTERVAL 15 MINUTE, picked_up) + k * INTERVAL 15 MINUTE AS t,
         date_diff('microsecond', picked_up, time_bucket(INTERVAL 15 MINUTE, picked_up) + k * INTERVAL 15 MINUTE) / 1e6 AS elapsed
  FROM dist JOIN started USING (trip_id) CROSS JOIN (SELECT CAST(range AS INTEGER) AS k FROM range(0, 8))),
counted AS (SELECT *, greatest(elapsed, 1e-300) AS y FROM moments WHERE elapsed >= 0 AND elapsed < 6000)
SELECT model_name, t, count(*) AS trips, count(*) FILTER (WHERE elapsed < seconds) AS observed,
       round(sum(1 - CASE WHEN family = 'lognormal' AND elapsed = 0 THEN 0 ELSE {_sql_normal_cdf(_SQL_Z)} END), 4) AS expected
FROM counted GROUP BY model_name, t
"""

FORECAST_NLL_SQL = FORECAST_BASE_SQL + "SELECT trip_id, model_name, family, y, nll FROM nll"

FORECAST_DENSITY_SQL = FORECAST_BASE_SQL + f"""
SELECT trip_id, model_name, y, exp(-{_SQL_Z} * {_SQL_Z} / 2e0) / (y * scale * sqrt(2e0 * pi())) AS density
FROM dist WHERE family = 'lognormal'
"""

FORECAST_PINBALL_SQL = FORECAST_BASE_SQL + "SELECT trip_id, model_name, y, pinball FROM pin"

FORECAST_QUANTILE_COLUMNS_SQL = FORECAST_BASE_SQL + f"""
SELECT trip_id, model_name, y, {", ".join(_SQL_QNAMES)} FROM qnt
"""

FORECAST_MEAN_STD_SQL = FORECAST_BASE_SQL + "SELECT trip_id, model_name, family, mean, std FROM ms"

FORECAST_QUANTILE_COVERAGE_SQL = FORECAST_BASE_SQL + " UNION ALL ".join(
    f"SELECT model_name, {t}e0 AS level, count(*) AS rows, avg(CASE WHEN y < {n} THEN 1e0 ELSE 0e0 END) AS coverage "
    f"FROM qnt GROUP BY model_name" for t, n in zip(_SQL_LEVELS, _SQL_QNAMES))

FORECAST_PIT_HISTOGRAM_SQL = FORECAST_BASE_SQL + """,
b AS (SELECT model_name, CAST(least(greatest(floor(pct * 20) + 1, 1), 20) AS INTEGER) AS bin FROM pct),
c AS (SELECT model_name, bin, count(*) AS count FROM b GROUP BY ALL),
n AS (SELECT model_name, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT model_name, n, CAST(r.range AS INTEGER) AS bin FROM n CROSS JOIN range(1, 21) r)
SELECT g.model_name, g.bin, coalesce(c.count, 0) AS count, coalesce(c.count, 0) / g.n AS share
FROM g LEFT JOIN c ON g.model_name = c.model_name AND g.bin = c.bin
"""

FORECAST_CALIBRATION_CURVE_SQL = FORECAST_BASE_SQL + "SELECT model_name, trip_id, pct, frac FROM curve"

FORECAST_CALIBRATION_SAMPLE_SQL = FORECAST_BASE_SQL + """
SELECT model_name, trip_id, pct, frac FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY trip_id) AS k FROM curve) WHERE k <= 1000
"""

CENTRAL_INTERVALS_SQL = FORECAST_BASE_SQL + f""",
k AS (SELECT {normal_quantile(0.85)!r} AS k),
iv AS (
  SELECT trip_id, model_name, pickup_month, y,
         CASE WHEN family = 'lognormal' THEN exp(loc - scale * k) ELSE loc - scale * k END AS lo,
         CASE WHEN family = 'lognormal' THEN exp(loc + scale * k) ELSE loc + scale * k END AS hi
  FROM dist, k
  UNION ALL
  SELECT trip_id, model_name, pickup_month, y, q_015, q_085 FROM qnt)
"""

FORECAST_INTERVAL_SHARPNESS_SQL = CENTRAL_INTERVALS_SQL + """
SELECT model_name, count(*) AS rows, avg(hi - lo) AS mean_width,
       avg(CASE WHEN y >= lo AND y < hi THEN 1e0 ELSE 0e0 END) AS hit_rate
FROM iv GROUP BY model_name
"""

FORECAST_COVERAGE_BY_ZONE_SQL = FORECAST_BASE_SQL + """
SELECT model_name, pickup_location_id, count(*) AS rows,
       avg(CASE WHEN y < q_050 THEN 1e0 ELSE 0e0 END) AS below_median,
       avg(CASE WHEN q_015 <= y AND y < q_085 THEN 1e0 ELSE 0e0 END) AS in_range
FROM qnt GROUP BY model_name, pickup_location_id
"""

FORECAST_LOSS_BY_MODEL_SQL = FORECAST_BASE_SQL + """
SELECT model_name, min(family) AS family, count(*) AS forecasts, avg(loss) AS mean_loss FROM (
  SELECT model_name, family, nll AS loss FROM nll
  UNION ALL SELECT model_name, 'quantile', pinball FROM pin) GROUP BY model_name
"""

_SQL_CRPS = f"""CASE WHEN family = 'lognormal' THEN
    y * (2e0 * {_sql_normal_cdf(_SQL_Z)} - 1e0)
    - 2e0 * exp(loc + scale * scale / 2e0)
      * ({_sql_normal_cdf(f"({_SQL_Z} - scale)")} - {_sql_normal_cdf("(-scale / sqrt(2e0))")})
  ELSE scale * ({_SQL_Z} * (2e0 * {_sql_normal_cdf(_SQL_Z)} - 1e0)
                + 2e0 * exp(-{_SQL_Z} * {_SQL_Z} / 2e0) / sqrt(2e0 * pi()) - 1e0 / sqrt(pi())) END"""

FORECAST_CRPS_BY_MODEL_SQL = FORECAST_BASE_SQL + f"""
SELECT model_name, min(family) AS family, count(*) AS forecasts, avg({_SQL_CRPS}) AS mean_crps
FROM dist GROUP BY model_name
"""

FORECAST_CRPS_BY_ZONE_HOUR_SQL = FORECAST_BASE_SQL + f""",
hr AS (SELECT trip_id, min(hour(tpep_pickup_datetime)) AS pickup_hour FROM taxi_trips GROUP BY trip_id)
SELECT model_name, pickup_location_id, pickup_hour, count(*) AS forecasts, avg({_SQL_CRPS}) AS mean_crps
FROM dist JOIN hr USING (trip_id) GROUP BY model_name, pickup_location_id, pickup_hour
"""

FORECAST_MODEL_PAIRWISE_SQL = FORECAST_BASE_SQL + """
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS common, avg(a.nll - b.nll) AS mean_diff,
       avg(CASE WHEN a.nll < b.nll THEN 1e0 ELSE 0e0 END) AS a_better
FROM nll a JOIN nll b ON a.trip_id = b.trip_id AND a.model_name < b.model_name
GROUP BY a.model_name, b.model_name
"""


def _sql_histogram(source: str, ratio: str) -> str:
    return f""",
r AS (SELECT model_name, {ratio} AS ratio FROM {source}),
fr AS (SELECT * FROM r WHERE ratio IS NOT NULL AND isfinite(ratio)),
bd AS (SELECT model_name, min(ratio) AS lo0, max(ratio) AS hi0 FROM fr GROUP BY model_name),
bw AS (SELECT model_name, CASE WHEN lo0 = hi0 THEN lo0 - 0.5e0 ELSE lo0 END AS lo,
              CASE WHEN lo0 = hi0 THEN hi0 + 0.5e0 ELSE hi0 END AS hi FROM bd),
bb AS (SELECT fr.model_name,
              CAST(least(greatest(floor((ratio - lo) / (hi - lo) * 100) + 1, 1), 100) AS INTEGER) AS bin
       FROM fr JOIN bw USING (model_name)),
c AS (SELECT model_name, bin, count(*) AS count FROM bb GROUP BY ALL),
g AS (SELECT model_name, lo, hi, CAST(r.range AS INTEGER) AS bin FROM bw CROSS JOIN range(1, 101) r)
SELECT g.model_name, g.bin, lo + (g.bin - 1) * ((hi - lo) / 100) AS lower,
       CASE WHEN g.bin = 100 THEN hi ELSE lo + g.bin * ((hi - lo) / 100) END AS upper,
       coalesce(c.count, 0) AS count
FROM g LEFT JOIN c ON g.model_name = c.model_name AND g.bin = c.bin
"""


FORECAST_MEAN_STD_HISTOGRAM_SQL = FORECAST_BASE_SQL + _sql_histogram("ms", "mean / std")
FORECAST_MEDIAN_RANGE_HISTOGRAM_SQL = FORECAST_BASE_SQL + _sql_histogram("qnt", "q_050 / (q_085 - q_015)")

FORECAST_PIT_BY_MONTH_SQL = FORECAST_BASE_SQL + """,
b AS (SELECT model_name, pickup_month AS month, CAST(least(greatest(floor(pct * 20) + 1, 1), 20) AS INTEGER) AS bin
      FROM pct),
c AS (SELECT model_name, month, bin, count(*) AS count FROM b GROUP BY ALL),
n AS (SELECT model_name, month, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT model_name, month, n, CAST(r.range AS INTEGER) AS bin FROM n CROSS JOIN range(1, 21) r)
SELECT g.model_name, g.month, g.bin, coalesce(c.count, 0) AS count, coalesce(c.count, 0) / g.n AS share
FROM g LEFT JOIN c ON g.model_name = c.model_name AND g.month = c.month AND g.bin = c.bin
"""
