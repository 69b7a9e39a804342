"""Physical plans: zone joins broadcast, no Python stage in the Column-level jobs, no single-task window."""

from __future__ import annotations

import pytest

from ridetime.plans import features, forecasts, trips
from ridetime.plans.prepare import feature_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_transform_broadcasts_zones_and_stays_in_the_jvm(spark, small_dir):
    plan = _plan(feature_rows(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert not any(n in plan for n in PYTHON_NODES)
    assert "PushedFilters" in plan


@pytest.mark.parametrize("job", [features.weekday_travel_time_moments, features.zone_pair_travel_time_moments,
                                 forecasts.forecast_percentile, forecasts.forecast_nll, forecasts.forecast_pinball,
                                 forecasts.forecast_mean_std, trips.trip_quality_report, trips.late_rows_by_file],
                         ids=lambda f: f.__name__)
def test_column_jobs_have_no_python_stage_or_single_partition_window(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(n in plan for n in PYTHON_NODES)
    assert "SinglePartition" not in plan
