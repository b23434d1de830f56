"""Whole-pipeline jobs over a warehouse folder.

A warehouse folder holds one Parquet table per layer:

    raw_token_prices -> daily_token_prices -> weekly_token_summary
                                           -> monthly_token_summary -> reports

``warehouse_refresh`` rebuilds the three derived tables from the raw table and
computes the three reports from the stored monthly table; it replaces, never
appends, so running it twice leaves the same tables.  ``files_to_reports``
first loads a landing folder into the raw table.  Reading each layer back from
storage cuts the lineage between steps, so a lost executor only recomputes
the step it was running.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.operators.cleaning import clean_landed_rows, ingest_counts
from pricebars.operators.daily import daily_prices
from pricebars.operators.reports import crash_recovery, volatility_index, volume_retention
from pricebars.operators.rollups import monthly_summary, weekly_summary
from pricebars.schema import DAILY_TABLE, MONTHLY_TABLE, RAW_TABLE, WEEKLY_TABLE
from pricebars.sources.landing import read_landing_folder
from pricebars.sources.tables import append_raw, read_table, table_exists, table_path, write_table

log = logging.getLogger(__name__)

REPORT_LAYERS = ("volume_retention", "volatility_index", "crash_recovery")
LAYER_COUNTS_SCHEMA = "layer string, row_count bigint"


@dataclass
class Reports:
    """The three reports, computed from the stored monthly table."""

    volume_retention: DataFrame
    volatility_index: DataFrame
    crash_recovery: DataFrame


def reports_from_monthly(monthly: DataFrame) -> Reports:
    return Reports(volume_retention(monthly), volatility_index(monthly), crash_recovery(monthly))


def _count_rows(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, LAYER_COUNTS_SCHEMA)


def warehouse_refresh(spark: SparkSession, warehouse: str, raw: DataFrame | None = None) -> DataFrame:
    """Rebuild the daily, weekly and monthly tables and compute the reports.

    ``raw`` defaults to the warehouse's raw table.  Returns one row per layer
    and report with its row count.
    """
    raw = raw if raw is not None else read_table(spark, warehouse, RAW_TABLE)
    write_table(daily_prices(raw), warehouse, DAILY_TABLE, "overwrite")
    daily = read_table(spark, warehouse, DAILY_TABLE)
    write_table(weekly_summary(daily), warehouse, WEEKLY_TABLE, "overwrite")
    write_table(monthly_summary(daily), warehouse, MONTHLY_TABLE, "overwrite")
    monthly = read_table(spark, warehouse, MONTHLY_TABLE)
    built = reports_from_monthly(monthly)
    counts = [
        (DAILY_TABLE, daily.count()),
        (WEEKLY_TABLE, read_table(spark, warehouse, WEEKLY_TABLE).count()),
        (MONTHLY_TABLE, monthly.count()),
        ("volume_retention", built.volume_retention.count()),
        ("volatility_index", built.volatility_index.count()),
        ("crash_recovery", built.crash_recovery.count()),
    ]
    return _count_rows(spark, counts)


@dataclass
class FolderLoad:
    """What a folder load did: the rows it appended and its counts."""

    appended: DataFrame
    counts: DataFrame


def load_folder(spark: SparkSession, folder: str, warehouse: str) -> FolderLoad:
    """Read, clean and append a landing folder to the warehouse's raw table.

    The raw table is created if absent; the load is one append commit, and its
    counts are logged.
    """
    rows = read_landing_folder(spark, folder)
    appended = append_raw(spark, warehouse, clean_landed_rows(rows))
    counts = ingest_counts(rows, appended)  # what was written is what cleaning kept
    done = counts.first()
    log.info("loaded %s: %s", folder, done.asDict())
    return FolderLoad(appended, spark.createDataFrame([done], counts.schema))


def files_to_reports(spark: SparkSession, folder: str, warehouse: str) -> tuple[DataFrame, DataFrame]:
    """Load ``folder`` into the raw table, rebuild the layers and report.

    Returns the row count of every layer (raw table included) and the load's
    ingest counts.
    """
    load = load_folder(spark, folder, warehouse)
    layers = warehouse_refresh(spark, warehouse)
    raw_rows = read_table(spark, warehouse, RAW_TABLE).count()
    return _count_rows(spark, [(RAW_TABLE, raw_rows)]).unionByName(layers), load.counts


def _create_or_keep(build: Callable[[], DataFrame], spark: SparkSession, warehouse: str, name: str) -> bool:
    """Create table ``name``; False when it already exists and was left as it was, and then nothing is built."""
    if table_exists(spark, table_path(warehouse, name)):
        return False
    try:
        write_table(build(), warehouse, name, "errorifexists")
    except AnalysisException as error:
        if "PATH_ALREADY_EXISTS" in str(error) or "already exists" in str(error):
            return False
        raise
    return True


def load_and_build(spark: SparkSession, bars: DataFrame, warehouse: str) -> dict[str, str]:
    """One run of the classic sequence: append bars to the raw table, create
    the daily and weekly tables (refused if they exist) and replace the
    monthly table.  Returns what happened to each table."""
    append_raw(spark, warehouse, bars)
    outcome = {RAW_TABLE: "appended"}
    raw = read_table(spark, warehouse, RAW_TABLE)
    created = _create_or_keep(lambda: daily_prices(raw), spark, warehouse, DAILY_TABLE)
    outcome[DAILY_TABLE] = "created" if created else "failed_exists"
    daily = read_table(spark, warehouse, DAILY_TABLE)
    created = _create_or_keep(lambda: weekly_summary(daily), spark, warehouse, WEEKLY_TABLE)
    outcome[WEEKLY_TABLE] = "created" if created else "failed_exists"
    write_table(monthly_summary(daily), warehouse, MONTHLY_TABLE, "overwrite")
    outcome[MONTHLY_TABLE] = "replaced"
    return outcome


def write_mode_rerun(spark: SparkSession, bars: DataFrame, warehouse: str) -> DataFrame:
    """Run :func:`load_and_build` twice and report each table's rows after
    each run and what the second run did to it."""
    tables = (RAW_TABLE, DAILY_TABLE, WEEKLY_TABLE, MONTHLY_TABLE)
    load_and_build(spark, bars, warehouse)
    first = {name: read_table(spark, warehouse, name).count() for name in tables}
    second_outcome = load_and_build(spark, bars, warehouse)
    second = {name: read_table(spark, warehouse, name).count() for name in tables}
    rows = [(name, first[name], second[name], second_outcome[name]) for name in tables]
    return spark.createDataFrame(
        rows, "table_name string, rows_after_first bigint, rows_after_second bigint, outcome string"
    )


__all__ = [
    "REPORT_LAYERS",
    "FolderLoad",
    "Reports",
    "files_to_reports",
    "load_and_build",
    "load_folder",
    "reports_from_monthly",
    "warehouse_refresh",
    "write_mode_rerun",
]
