"""Plan checks: filters and column selections reach the scan, and no row-at-a-time Python runs."""

from __future__ import annotations

import pytest

from tablesync.plans import compare, conform, monitor, requests


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_range_reaches_the_scan(spark, tiny):
    plan = _plan(compare.key_range_filter(spark, tiny))
    assert "GreaterThan(order_id,100)" in plan
    assert "LessThanOrEqual(order_id,200)" in plan


def test_projection_reads_only_needed_columns(spark, tiny):
    plan = _plan(conform.time_of_day_shift(spark, tiny))
    assert "ReadSchema: struct<order_id:bigint,t_create:bigint>" in plan


def test_activity_window_reaches_the_scan(spark, tiny):
    plan = _plan(requests.target_activity(spark, tiny))
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan


@pytest.mark.parametrize(
    "job",
    [
        conform.conform_orders,
        conform.normalize_time_zone,
        monitor.late_change_report,
        monitor.daily_state_checkpoints,
        compare.table_diff,
        requests.request_sessions,
        requests.stage_lifecycle_check,
    ],
)
def test_no_python_in_the_plan(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert op not in plan
