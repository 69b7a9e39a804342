"""Where stored forecasts can be trusted: skill against a lookup table, and intervals corrected by recent misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.functions.distributions import LOGNORMAL, crps
from ridetime.operators.histograms import is_finite
from ridetime.operators.quantiles import exact_percentiles
from ridetime.plans.features import ZONE_PAIR, zone_pair_baseline
from ridetime.plans.forecasts import CENTRAL_COVERAGE, CENTRAL_INTERVALS_SQL, central_intervals, distribution_rows
from ridetime.plans.prepare import prepared_features, stored_table
from ridetime.session import broadcast_small_result, keyed_dir, table_version


def forecast_crps_skill_by_zone_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distribution model and zone-record pair: mean CRPS beside that of the pair's closed-form LogNormal.

    Only trips without a train row are compared, since the LogNormal was fitted
    on the train split. Positive skill means that the model beats the lookup
    table. A trip counts once for each of its pairs, however many copies it has.
    """
    trips = prepared_features(spark, data_dir).groupBy("trip_id").agg(
        F.collect_set(F.struct(*ZONE_PAIR)).alias("pairs"), F.bool_or(F.col("split") == "train").alias("trained"))
    rows = distribution_rows(spark, data_dir).join(trips, "trip_id").select(
        "model_name", "family", "y", "loc", "scale", "trained", F.inline("pairs"))
    # one row per pair of zone records
    baseline = broadcast_small_result(zone_pair_baseline(spark, data_dir).select(
        *ZONE_PAIR, F.col("loc").alias("pair_loc"), F.col("scale").alias("pair_scale")))
    compared = ~F.col("trained") & F.col("pair_loc").isNotNull()
    scored = rows.join(baseline, ZONE_PAIR, "left").groupBy("model_name", *ZONE_PAIR).agg(
        F.count(F.lit(1)).alias("forecasts"), F.count_if(compared).alias("heldout"),
        F.avg(F.when(compared, crps(F.col("family"), "y", "loc", "scale"))).alias("model_crps"),
        F.avg(F.when(compared, crps(LOGNORMAL, "y", "pair_loc", "pair_scale"))).alias("baseline_crps"))
    # this form is above zero exactly when the model's score is the lower one
    skill = F.try_divide(F.col("baseline_crps") - F.col("model_crps"), F.col("baseline_crps"))
    return scored.withColumn("skill", skill)


def _recalibration(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Corrected intervals, and hit rates per model and month; both are stored once per input."""
    base = keyed_dir(spark, "interval-recalibration", table_version(spark, data_dir, "trip_forecasts", "taxi_trips"))
    group = ["model_name", "month"]
    width = F.col("hi") - F.col("lo")

    def misses() -> DataFrame:
        found = central_intervals(spark, data_dir).withColumnRenamed("pickup_month", "month")
        found = found.where(is_finite(F.col("lo")) & is_finite(F.col("hi")) & (F.col("hi") > F.col("lo")))
        return found.withColumn("score", F.greatest(F.col("lo") - F.col("y"), F.col("y") - F.col("hi")) / width)

    def corrected() -> DataFrame:
        rows = stored_table(spark, f"{base}-scores", misses)
        # the trip to come counts as one more score, worse than all others
        coming = rows.select(*group).distinct().withColumn("score", F.lit(float("inf")))
        shifts = exact_percentiles(rows.select(*group, "score").unionByName(coming), group, "score", [CENTRAL_COVERAGE])
        following = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
        shifts = shifts.where(is_finite(F.col("value"))).select("model_name", following.alias("month"), F.col("value").alias("shift"))
        shifted = rows.join(broadcast_small_result(shifts), group, "left")  # one row per model and month
        return shifted.withColumns({"lower": F.col("lo") - F.col("shift") * width, "upper": F.col("hi") + F.col("shift") * width})

    def hit_rates() -> DataFrame:
        def rate(low: str, high: str):
            return F.avg(F.when(F.col("shift").isNotNull(), F.col("y").between(F.col(low), F.col(high)).cast("double")))
        return intervals.groupBy(*group).agg(F.count("shift").alias("corrected"), rate("lo", "hi").alias("hit_rate_before"),
                                             rate("lower", "upper").alias("hit_rate_after"))

    intervals = stored_table(spark, f"{base}-intervals", corrected)
    return intervals, stored_table(spark, f"{base}-hit-rates", hit_rates)


def recalibrate_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast's central 70 % interval, widened or narrowed by how far the model missed in the month before.

    A miss is the distance from the nearer end, as a share of the interval's
    width and negative inside. ``shift`` is the smallest miss that covers 70 %
    of last month's trips and one more; it is null when there were too few.
    """
    intervals, _ = _recalibration(spark, data_dir)
    return intervals.select("trip_id", "model_name", "y", "shift", "lower", "upper")


def interval_hit_rates_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and month: corrected intervals, and the share of trips inside them before and after the correction."""
    _, rates = _recalibration(spark, data_dir)
    return rates


_RECALIBRATED_SQL = CENTRAL_INTERVALS_SQL + """,
s AS (SELECT *, greatest(lo - y, y - hi) / (hi - lo) AS score FROM iv WHERE isfinite(lo) AND isfinite(hi) AND hi > lo),
r AS (SELECT model_name, pickup_month, score, count(*) OVER (PARTITION BY model_name, pickup_month) AS n,
             row_number() OVER (PARTITION BY model_name, pickup_month ORDER BY score) AS k FROM s),
m AS (SELECT model_name, strftime(CAST(pickup_month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS pickup_month,
             score AS shift FROM r WHERE k = (7 * (n + 1) + 9) // 10),
c AS (SELECT s.*, shift, lo - shift * (hi - lo) AS lower, hi + shift * (hi - lo) AS upper
      FROM s LEFT JOIN m USING (model_name, pickup_month))
"""

RECALIBRATE_FORECAST_INTERVALS_SQL = _RECALIBRATED_SQL + "SELECT trip_id, model_name, y, shift, lower, upper FROM c"

INTERVAL_HIT_RATES_BY_MONTH_SQL = _RECALIBRATED_SQL + """
SELECT model_name, pickup_month AS month, count(shift) AS corrected,
       avg(CASE WHEN shift IS NULL THEN NULL WHEN y BETWEEN lo AND hi THEN 1e0 ELSE 0e0 END) AS hit_rate_before,
       avg(CASE WHEN shift IS NULL THEN NULL WHEN y BETWEEN lower AND upper THEN 1e0 ELSE 0e0 END) AS hit_rate_after
FROM c GROUP BY ALL
"""
