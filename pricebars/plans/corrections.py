"""Changing stored raw bars: loads that replace days, and the removal of repeated loads.

Both rewrite only the calendar months they touch and change the raw table in one commit, so a job that
stops at any point leaves the old table or the new one, and running it again completes it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from pricebars.operators.audits import first_loads_of_copies
from pricebars.operators.sequence import reuse_once, stored_once
from pricebars.plans.incremental import merge_daily, merge_monthly, merge_weekly
from pricebars.schema import BAR_COLUMNS, RAW_COLUMNS, RAW_SCHEMA, RAW_TABLE
from pricebars.sources.tables import create_raw_table, numbered_rows, read_table, table_path
from pricebars.sources.versions import Version, commit, current_version, read_version, staged_folders, stored_month


def _with_changed_months(
    spark: SparkSession, warehouse: str, touched: DataFrame, change: Callable[[DataFrame], DataFrame],
    settle: Callable[[DataFrame, WindowSpec], DataFrame] | None = None,
) -> tuple[Version | None, tuple[tuple[str, str], ...]]:
    """The raw table's version and the folders of its next one, where ``change``, then ``settle`` within each token day, has rewritten the months of the ``touched`` rows.

    A table that is still one plain folder is rewritten whole the first time.  Only month names reach the driver.
    """
    path = table_path(warehouse, RAW_TABLE)
    version = current_version(spark, path)
    if version is None:
        return None, staged_folders(change(read_table(spark, warehouse, RAW_TABLE)), path, settle)
    months = {r[0] for r in touched.select(stored_month(F.col("date"))).distinct().collect()}
    kept = tuple(part for part in version.folders if part[0] not in months)
    return version, kept + staged_folders(change(read_version(spark, version, RAW_SCHEMA, months)), path, settle)


def upsert_raw(spark: SparkSession, warehouse: str, bars: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Load ``bars`` so that they replace what the raw table holds for their token days; returns the raw table.

    Every stored row of a token day among the bars goes, however many there are, and every bar is added,
    same-day ones too, with an id above the largest stored one and one load time.  Other rows stay as
    they are.  Loading the same bars again replaces them by themselves.  Without bars nothing changes.
    """
    create_raw_table(spark, warehouse)
    rows, _, _ = numbered_rows(read_table(spark, warehouse, RAW_TABLE), bars, loaded_at)

    def replace(both: DataFrame, day: WindowSpec) -> DataFrame:
        replaced = F.max("is_new").over(day) & F.col("token_name").isNotNull() & F.col("date").isNotNull()
        return both.withColumn("replaced", replaced).where("is_new or not replaced").drop("is_new", "replaced")

    with stored_once(rows) as new:  # ids must not change while the rows are written
        if new.take(1):
            version, folders = _with_changed_months(
                spark, warehouse, new,
                lambda stored: stored.select(*RAW_COLUMNS, F.lit(False).alias("is_new")).unionByName(new.withColumn("is_new", F.lit(True))), replace)
            commit(spark, table_path(warehouse, RAW_TABLE), version, folders)
    return read_table(spark, warehouse, RAW_TABLE)


def remove_repeated_loads(
    spark: SparkSession, warehouse: str, daily_path: str | None = None, weekly_path: str | None = None, monthly_path: str | None = None
) -> DataFrame:
    """Delete bars that a later load appended again, and correct the given tables built from them; returns the raw table.

    Of bars equal in all data columns, those of the earliest load stay, equal ones within it too.  The
    built tables are corrected from the new contents before these are committed: a job that stops in
    between finds the same repeats when it runs again.  A second run deletes nothing.
    """
    raw = read_table(spark, warehouse, RAW_TABLE)
    repeated = reuse_once(first_loads_of_copies(raw))
    if not repeated.take(1):
        return raw

    copies = repeated.select(*(F.col(name).alias(f"copy_{name}") for name in BAR_COLUMNS), "first_load")

    def split(stored: DataFrame) -> DataFrame:
        same = [F.col(name).eqNullSafe(F.col(f"copy_{name}")) for name in BAR_COLUMNS]
        return stored.join(copies, same, "left").where(F.col("first_load").isNull() | (F.col("loaded_at") <= F.col("first_load"))).select(*RAW_COLUMNS)

    version, folders = _with_changed_months(spark, warehouse, repeated, split)
    after = read_version(spark, Version(0, folders), RAW_SCHEMA)
    for merge, path in ((merge_daily, daily_path), (merge_weekly, weekly_path), (merge_monthly, monthly_path)):
        if path:
            merge(spark, after, repeated, path)
    commit(spark, table_path(warehouse, RAW_TABLE), version, folders)
    return read_table(spark, warehouse, RAW_TABLE)
