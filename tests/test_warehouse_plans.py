"""Warehouse refresh, write modes, merges and restartable batch loading."""

import datetime as dt
import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from pricebars import jobs
from pricebars.operators.daily import daily_prices
from pricebars.plans import warehouse
from pricebars.plans.warehouse import warehouse_refresh, write_mode_rerun
from pricebars.schema import BAR_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from pricebars.sources.tables import read_table, write_table


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _seed(spark, tables, warehouse):
    write_table(jobs.raw_table(spark, tables).select(*RAW_COLUMNS), warehouse, "raw_token_prices", "errorifexists")


def test_refresh_replaces_and_repeats(spark, tables, scratch):
    _seed(spark, tables, scratch)
    first = {r.layer: r.row_count for r in warehouse_refresh(spark, scratch).collect()}
    second = {r.layer: r.row_count for r in warehouse_refresh(spark, scratch).collect()}
    assert first == second
    assert first["daily_token_prices"] == jobs.raw_table(spark, tables).count()
    assert first["monthly_token_summary"] == jobs.build_monthly_summary(spark, tables).count()
    assert first["crash_recovery"] == jobs.crash_recovery_report(spark, tables).count()


def test_write_modes_on_rerun(spark, tables, scratch):
    _seed(spark, tables, scratch)
    bars = jobs.clean_quote_rows(spark, tables)
    n_raw, n_new = jobs.raw_table(spark, tables).count(), bars.count()
    got = {r.table_name: (r.rows_after_first, r.rows_after_second, r.outcome) for r in write_mode_rerun(spark, bars, scratch).collect()}
    assert got["raw_token_prices"] == (n_raw + n_new, n_raw + 2 * n_new, "appended")
    assert got["daily_token_prices"] == (n_raw + n_new, n_raw + n_new, "failed_exists")
    assert got["weekly_token_summary"][2] == "failed_exists"
    assert got["monthly_token_summary"][2] == "replaced"
    assert got["monthly_token_summary"][0] == got["monthly_token_summary"][1]


def test_built_tables_are_stored(spark, tables, scratch):
    for build, name in ((jobs.build_daily_prices, "daily_token_prices"), (jobs.build_weekly_summary, "weekly_token_summary")):
        built = build(spark, tables, scratch)
        assert built.count() == read_table(spark, scratch, name).count() > 0
        with pytest.raises(AnalysisException, match="(?i)already.exists"):
            build(spark, tables, scratch)
    for build, name in ((jobs.build_monthly_summary, "monthly_token_summary"), (jobs.quarantine_rejected_rows, "rejected_price_rows")):
        first = build(spark, tables, scratch).count()
        assert build(spark, tables, scratch).count() == read_table(spark, scratch, name).count() == first > 0


def test_reports_are_sorted(spark, tables):
    retention = [(r.token_name, r.month_start) for r in jobs.volume_retention_report(spark, tables).collect()]
    assert retention == sorted(retention)
    risk = [(-r.avg_monthly_volatility, r.token_name) for r in jobs.volatility_index_report(spark, tables).collect()]
    assert risk == sorted(risk)
    recovery = [(r.token_name, r.months_after_crash) for r in jobs.crash_recovery_report(spark, tables).collect()]
    assert recovery == sorted(recovery)


def test_a_refused_table_is_not_built(spark, scratch, monkeypatch):
    built = []
    monkeypatch.setattr(warehouse, "daily_prices", lambda raw: built.append(1) or daily_prices(raw))
    bar = ("A", dt.date(2021, 1, 1), *[Decimal(1)] * 4, 1, "USD")
    bars = spark.createDataFrame([bar], StructType([RAW_SCHEMA[name] for name in BAR_COLUMNS]))
    done = {row.table_name: tuple(row)[1:] for row in warehouse.write_mode_rerun(spark, bars, scratch).collect()}
    assert done["daily_token_prices"] == (1, 1, "failed_exists") and done["raw_token_prices"] == (1, 2, "appended")
    assert len(built) == 1
