"""Each job against its reference SQL, on the small tables and on the odd ones (nulls, copies, repeats)."""

from __future__ import annotations

import os

import pytest

from ridetime.plans import features, forecasts, history, reliability, trips, zones
from tests.compare import assert_same_rows

CASES = [
    (trips.collect_trip_files, trips.COLLECT_TRIP_FILES_SQL),
    (trips.reingest_reissued_month, trips.REINGEST_REISSUED_MONTH_SQL),
    (trips.duplicate_trip_records, trips.DUPLICATE_TRIP_RECORDS_SQL),
    (trips.late_rows_by_file, trips.LATE_ROWS_BY_FILE_SQL),
    (trips.hourly_trip_series, trips.HOURLY_TRIP_SERIES_SQL),
    (trips.zone_trip_counts, trips.ZONE_TRIP_COUNTS_SQL),
    (trips.trip_quality_report, trips.TRIP_QUALITY_REPORT_SQL),
    (trips.reissue_diff, trips.REISSUE_DIFF_SQL),
    (zones.zone_shape_audit, zones.ZONE_SHAPE_AUDIT_SQL),
    (features.weekday_travel_time_moments, features.WEEKDAY_TRAVEL_TIME_MOMENTS_SQL),
    (features.hour_weekday_duration_profile, features.HOUR_WEEKDAY_DURATION_PROFILE_SQL),
    (features.split_balance_by_file, features.SPLIT_BALANCE_BY_FILE_SQL),
    (features.zone_pair_travel_time_moments, features.ZONE_PAIR_TRAVEL_TIME_MOMENTS_SQL),
    (features.zone_pair_vocabulary, features.ZONE_PAIR_VOCABULARY_SQL),
    (features.encode_zone_pairs, features.ENCODE_ZONE_PAIRS_SQL),
    (features.trip_duration_by_zone_hour_quantiles, features.TRIP_DURATION_BY_ZONE_HOUR_QUANTILES_SQL),
    (forecasts.latest_forecasts, forecasts.LATEST_FORECASTS_SQL),
    (forecasts.forecast_invalid_rows, forecasts.FORECAST_INVALID_ROWS_SQL),
    (forecasts.forecast_percentile, forecasts.FORECAST_PERCENTILE_SQL),
    (forecasts.forecast_nll, forecasts.FORECAST_NLL_SQL),
    (forecasts.forecast_density, forecasts.FORECAST_DENSITY_SQL),
    (forecasts.forecast_pinball, forecasts.FORECAST_PINBALL_SQL),
    (forecasts.forecast_quantile_columns, forecasts.FORECAST_QUANTILE_COLUMNS_SQL),
    (forecasts.forecast_mean_std, forecasts.FORECAST_MEAN_STD_SQL),
    (forecasts.forecast_quantile_coverage, forecasts.FORECAST_QUANTILE_COVERAGE_SQL),
    (forecasts.forecast_pit_histogram, forecasts.FORECAST_PIT_HISTOGRAM_SQL),
    (forecasts.forecast_pit_by_month, forecasts.FORECAST_PIT_BY_MONTH_SQL),
    (forecasts.forecast_calibration_curve, forecasts.FORECAST_CALIBRATION_CURVE_SQL),
    (forecasts.forecast_calibration_sample, forecasts.FORECAST_CALIBRATION_SAMPLE_SQL),
    (forecasts.forecast_interval_sharpness, forecasts.FORECAST_INTERVAL_SHARPNESS_SQL),
    (forecasts.forecast_coverage_by_zone, forecasts.FORECAST_COVERAGE_BY_ZONE_SQL),
    (forecasts.forecast_loss_by_model, forecasts.FORECAST_LOSS_BY_MODEL_SQL),
    (forecasts.forecast_model_pairwise, forecasts.FORECAST_MODEL_PAIRWISE_SQL),
    (forecasts.forecast_crps_by_model, forecasts.FORECAST_CRPS_BY_MODEL_SQL),
    (forecasts.forecast_crps_by_zone_hour, forecasts.FORECAST_CRPS_BY_ZONE_HOUR_SQL),
    (forecasts.forecast_mean_std_histogram, forecasts.FORECAST_MEAN_STD_HISTOGRAM_SQL),
    (forecasts.forecast_median_range_histogram, forecasts.FORECAST_MEDIAN_RANGE_HISTOGRAM_SQL),
    (reliability.recalibrate_forecast_intervals, reliability.RECALIBRATE_FORECAST_INTERVALS_SQL),
    (reliability.interval_hit_rates_by_month, reliability.INTERVAL_HIT_RATES_BY_MONTH_SQL),
    (history.epoch_history_dedup, history.EPOCH_HISTORY_DEDUP_SQL),
    (history.best_checkpoint_per_run, history.BEST_CHECKPOINT_PER_RUN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql, rel=1e-7, abs_=1e-9)


@pytest.mark.parametrize("job,sql", [(zones.zone_vertices, zones.ZONE_VERTICES_SQL),
                                     (zones.zone_summary, zones.ZONE_SUMMARY_SQL),
                                     (zones.zone_summary_by_geojson, zones.ZONE_SUMMARY_SQL)], ids=["vertices", "summary", "geojson"])
def test_zone_geometry_matches_reference_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql, rel=1e-9, abs_=1e-12)
