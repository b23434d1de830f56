"""Physical plans: built-in expressions only, no pairs, pruned scans, few shuffles."""

import os

import pytest

from pricebars import jobs
from pricebars.operators.daily import with_daily_range
from pricebars.operators.rollups import monthly_summary


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["daily_prices_window_30", "incomplete_weeks_report", "currency_normalized_monthly", "volume_retention_report",
     "crash_recovery_report", "clean_quote_rows", "duplicate_bar_audit", "token_scorecard"],
)
def test_no_python_and_no_cartesian(spark, tables, name):
    plan = _plan(getattr(jobs, name)(spark, tables))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, (name, forbidden)


def test_one_shuffle_from_raw_to_monthly(spark, tables):
    plan = _plan(monthly_summary(with_daily_range(jobs.raw_table(spark, tables))))
    assert plan.count("Exchange hashpartitioning") == 1


def test_scan_reads_only_needed_columns(spark, tables):
    plan = _plan(jobs.duplicate_bar_audit(spark, tables))
    assert "ReadSchema: struct<token_name:string,date:date>" in plan
