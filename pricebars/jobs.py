"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet file or folder per table:

* ``loaded_prices`` - the stored raw table (``id, token_name, date, open,
  high, low, close, volume, currency, loaded_at``);
* ``quote_rows`` - landed CSV data lines as text, one row per line, with the
  file they came from (``path``);
* ``quote_files`` - the landed files: ``path``, first line (``header``) and
  arrival time (``landed_at``).

Landed paths are relative to the landing area; price files live directly in
its ``prices`` folder.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.functions import readable_path
from pricebars.operators import audits, cleaning, drawdown, findings, reports
from pricebars.operators.approx import approx_distinct_by_month, approx_quantiles_by_key, approx_risk_quartiles
from pricebars.operators.backtest import risk_rating_backtest as backtest_ratings
from pricebars.operators.consolidation import consolidated_bars, resent_files
from pricebars.operators.daily import daily_prices, with_daily_range
from pricebars.operators.forecast import crash_forecast as forecast_crashes
from pricebars.operators.history import monthly_summary_history as monthly_versions
from pricebars.operators.landing import header_variants, landing_batches, name_collisions, skipped_files
from pricebars.operators.lifecycle import volume_lifecycle_groups as lifecycle_groups
from pricebars.operators.market import market_sensitivity, volume_survival_curve as survival_curve
from pricebars.operators.rollups import incomplete_weeks, monthly_summary, single_currency_monthly, weekly_summary
from pricebars.operators.same_history import same_history_tokens as tokens_of_one_history
from pricebars.operators.sequence import checkpoint_dir, reuse_once
from pricebars.operators.surges import pump_and_dump_episodes as collapsed_surges
from pricebars.plans.publishing import publish_report, read_report
from pricebars.plans.warehouse import reports_from_monthly
from pricebars.schema import DAILY_TABLE, MONTHLY_TABLE, QUARANTINE_TABLE, WEEKLY_TABLE
from pricebars.sources.tables import read_table, write_table

LANDING_FOLDER = "prices"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "loaded_prices")


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan Spark could not split over the session's cores.

    A Parquet row group is read by one task, so a small table stored as one
    row group arrives in one partition and the text parsing that follows
    would run on one core.  Inputs large enough to matter arrive in many
    splits and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def readable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows of the files a folder load reads."""
    rows = table(spark, tables_dir, "quote_rows")
    return spread_scan(rows.where(readable_path(F.col("path"), LANDING_FOLDER)))


def readable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = table(spark, tables_dir, "quote_files")
    return files.where(readable_path(F.col("path"), LANDING_FOLDER))


# --- layers -------------------------------------------------------------------


def _stored(df: DataFrame, name: str, mode: str, warehouse: str | None) -> DataFrame:
    """Write a table of a warehouse folder, by default a new one under the checkpoint folder, and read it back."""
    spark = df.sparkSession
    warehouse = warehouse or f"{checkpoint_dir(spark).rstrip('/')}/warehouse-{uuid.uuid4().hex}"
    write_table(df, warehouse, name, mode)
    return read_table(spark, warehouse, name)


def build_daily_prices(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Create the daily table; fails if the warehouse has one."""
    return _stored(daily_prices(raw_table(spark, tables_dir)), DAILY_TABLE, "errorifexists", warehouse)


def daily_prices_window_30(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_prices(raw_table(spark, tables_dir), window=30)


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows as the roll-ups read them: the range column needs no window."""
    return with_daily_range(raw_table(spark, tables_dir))


def build_weekly_summary(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Create the weekly table; fails if the warehouse has one."""
    return _stored(weekly_summary(_daily(spark, tables_dir)), WEEKLY_TABLE, "errorifexists", warehouse)


def build_monthly_summary(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Create the monthly table, in place of the one the warehouse has."""
    return _stored(_monthly(spark, tables_dir), MONTHLY_TABLE, "overwrite", warehouse)


def monthly_summary_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_versions(_daily(spark, tables_dir))


def currency_normalized_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return single_currency_monthly(_daily(spark, tables_dir))


def _monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_summary(_daily(spark, tables_dir))


# --- reports ------------------------------------------------------------------


def volume_retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ordered_output(reports.volume_retention(_monthly(spark, tables_dir)), "volume_retention")


def volatility_index_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ordered_output(reports.volatility_index(_monthly(spark, tables_dir)), "volatility_index")


def crash_recovery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ordered_output(reports.crash_recovery(_monthly(spark, tables_dir)), "crash_recovery")


def crash_recovery_deep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.crash_recovery(_monthly(spark, tables_dir), crash_pct=-50, horizon=6, volume_pct=100)


def peak_volume_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peak_volume_months(_monthly(spark, tables_dir))


def all_crash_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.crash_months(_monthly(spark, tables_dir))


def worst_crash_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.worst_crashes(_monthly(spark, tables_dir))


def weekly_volume_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_volume_retention(weekly_summary(_daily(spark, tables_dir)))


def max_drawdown_by_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drawdown.max_drawdown(raw_table(spark, tables_dir))


def drawdown_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drawdown.drawdown_distribution(drawdown.max_drawdown(raw_table(spark, tables_dir)))


def risk_category_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.risk_category_stability(reports.rolling_risk_categories(_monthly(spark, tables_dir)))


def token_volatility_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.token_volatility_stats(_monthly(spark, tables_dir))


def incomplete_weeks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incomplete_weeks(weekly_summary(_daily(spark, tables_dir)))


def publish_reports(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the three reports as CSV files, by default in a new folder under the checkpoint folder, and read their main figures back."""
    folder = folder or f"{checkpoint_dir(spark).rstrip('/')}/reports-{uuid.uuid4().hex}"
    built = reports_from_monthly(reuse_once(_monthly(spark, tables_dir)))
    figures = {
        "volume_retention": (built.volume_retention, "month_start", "volume_retention_pct"),
        "volatility_index": (built.volatility_index, None, "avg_monthly_volatility"),
        "crash_recovery": (built.crash_recovery, "crash_month", "price_recovery_pct"),
    }
    parts = []
    for name, (report, month, value) in figures.items():
        publish_report(report, folder, name)
        parts.append(read_report(spark, folder, name, report.schema).select(
            F.lit(name).alias("report"), "position", "token_name", (F.col(month) if month else F.lit(None)).cast("date").alias("month"),
            F.col(value).cast("decimal(27,4)").alias("value")))
    return functools.reduce(DataFrame.unionByName, parts)


# --- findings -----------------------------------------------------------------


def retention_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.retention_curve(reports.volume_retention(_monthly(spark, tables_dir)))


def retention_by_peak_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.retention_by_peak_cohort(reports.volume_retention(_monthly(spark, tables_dir)))


def retention_at_three_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.retention_after_peak(_monthly(spark, tables_dir), 3)


def retention_headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.retention_headline(reports.retention_after_peak(_monthly(spark, tables_dir), 3))


def risk_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.risk_distribution(reports.volatility_index(_monthly(spark, tables_dir)))


def recovery_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.recovery_distribution(reports.crash_recovery(_monthly(spark, tables_dir)))


def market_month_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.market_month_overview(_monthly(spark, tables_dir))


def market_volume_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.market_volume_concentration(_monthly(spark, tables_dir))


def peak_timing_by_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.peak_timing(_monthly(spark, tables_dir))


def volume_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survival_curve(_monthly(spark, tables_dir))


def market_sensitivity_by_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_sensitivity(_monthly(spark, tables_dir))


def crash_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_crashes(_monthly(spark, tables_dir))


def risk_rating_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest_ratings(_monthly(spark, tables_dir))


def pump_and_dump_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collapsed_surges(raw_table(spark, tables_dir))


def volume_lifecycle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle_groups(raw_table(spark, tables_dir))


def same_history_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens with one history among the stored and the landed bars."""
    columns = ["token_name", "date", "high", "low"]
    return tokens_of_one_history(raw_table(spark, tables_dir).select(*columns).unionByName(clean_quote_rows(spark, tables_dir).select(*columns)))


def token_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    monthly = _monthly(spark, tables_dir)
    return findings.token_scorecard(monthly, reports.volatility_index(monthly), reports.crash_recovery(monthly))


def stable_token_shortlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    monthly = _monthly(spark, tables_dir)
    return findings.stable_token_shortlist(monthly, reports.crash_recovery(monthly))


# --- audits of the raw table --------------------------------------------------


def duplicate_bar_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_bars(raw_table(spark, tables_dir))


def repeated_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.repeated_loads(raw_table(spark, tables_dir))


def price_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.price_gaps(raw_table(spark, tables_dir))


def zero_price_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.zero_prices(raw_table(spark, tables_dir))


def ohlc_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.ohlc_inconsistencies(raw_table(spark, tables_dir))


def currency_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.currency_mix(raw_table(spark, tables_dir))


def token_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.token_coverage(raw_table(spark, tables_dir))


def load_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.load_runs(raw_table(spark, tables_dir))


# --- landed files and rows ----------------------------------------------------


def clean_quote_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_landed_rows(readable_rows(spark, tables_dir))


def consolidate_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consolidated_bars(cleaning.timed_bars(readable_rows(spark, tables_dir)), table(spark, tables_dir, "quote_files"))


def resent_file_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resent_files(cleaning.timed_bars(readable_rows(spark, tables_dir)), readable_files(spark, tables_dir))


def quarantine_rejected_rows(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the landed rows that cleaning drops, with the reason, to the quarantine table."""
    rejected = cleaning.rejected_rows(cleaning.tag_landed_rows(readable_rows(spark, tables_dir)))
    return _stored(rejected, QUARANTINE_TABLE, "overwrite", warehouse)


def cleaning_audit_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(cleaning.tag_landed_rows(readable_rows(spark, tables_dir)))


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = readable_rows(spark, tables_dir)
    return cleaning.ingest_counts(rows, cleaning.clean_landed_rows(rows))


def header_variants_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return header_variants(readable_files(spark, tables_dir))


def skipped_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skipped_files(table(spark, tables_dir, "quote_files"), table(spark, tables_dir, "quote_rows"), LANDING_FOLDER)


def token_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_collisions(readable_files(spark, tables_dir))


def landing_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_batches(table(spark, tables_dir, "quote_files"), table(spark, tables_dir, "quote_rows"), LANDING_FOLDER)


def late_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    new_bars = cleaning.clean_landed_rows(readable_rows(spark, tables_dir))
    return audits.late_rows(new_bars, raw_table(spark, tables_dir))


# --- approximate summaries ----------------------------------------------------


def approx_risk_quartiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_risk_quartiles(_monthly(spark, tables_dir))


def approx_retention_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    retention = reports.volume_retention(_monthly(spark, tables_dir)).where(
        F.col("volume_retention_pct").isNotNull()
    )
    return approx_quantiles_by_key(
        retention, "months_since_peak", "volume_retention_pct", {"median_retention_pct": 0.5, "p90_retention_pct": 0.9}
    )


def approx_distinct_tokens_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_by_month(raw_table(spark, tables_dir))
