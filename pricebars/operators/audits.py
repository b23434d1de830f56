"""Data-quality audits of the raw table.

Nothing in the load checks one-bar-per-day, reruns, gaps, zero or
contradictory prices or mixed currencies; these jobs report them.  Each is a
grouped aggregation whose map-side partial aggregation collapses a hot key
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.functions import month_start
from pricebars.schema import BAR_COLUMNS


def _count_if(condition) -> F.Column:
    return F.count(F.when(condition, 1))


def duplicate_bars(raw: DataFrame) -> DataFrame:
    """Token days with two or more raw rows, equal or not."""
    return (
        raw.groupBy("token_name", "date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= 2)
    )


def repeated_loads(raw: DataFrame) -> DataFrame:
    """Per token, bars stored more than once (equal in all eight data columns,
    NULL equal to NULL) whatever their id and load time."""
    copies = (
        raw.groupBy(*BAR_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("_copies"),
            F.min("loaded_at").alias("_first"),
            F.max("loaded_at").alias("_last"),
        )
        .where(F.col("_copies") >= 2)
    )
    return copies.groupBy("token_name").agg(
        F.count(F.lit(1)).alias("copy_groups"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("extra_rows"),
        F.min("_first").alias("first_loaded"),
        F.max("_last").alias("last_loaded"),
    )


def first_loads_of_copies(raw: DataFrame) -> DataFrame:
    """Bars that several loads wrote alike: the eight data columns and ``first_load``, the time of the earliest."""
    return (
        raw.groupBy(*BAR_COLUMNS)
        .agg(F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("_last"))
        .where(F.col("first_load") < F.col("_last"))
        .drop("_last")
    )


def price_gaps(raw: DataFrame) -> DataFrame:
    """Runs of missing calendar days between a token's consecutive bar dates.

    The window runs over distinct dates, so it holds at most one row per
    calendar day of a token's history however many rows a day has.
    """
    days = raw.select("token_name", "date").distinct()
    following = F.lead("date").over(Window.partitionBy("token_name").orderBy("date"))
    return (
        days.select("token_name", F.col("date").alias("gap_start"), following.alias("gap_end"))
        .where(F.datediff("gap_end", "gap_start") > 1)
        .select("token_name", "gap_start", "gap_end", (F.datediff("gap_end", "gap_start") - 1).alias("missing_days"))
    )


def zero_prices(raw: DataFrame) -> DataFrame:
    """Per token, rows whose zero open or close makes a daily ratio undefined."""
    zero = F.lit(0)
    return (
        raw.groupBy("token_name")
        .agg(
            _count_if(F.col("open") == zero).alias("zero_open_rows"),
            _count_if(F.col("close") == zero).alias("zero_close_rows"),
            _count_if(
                (F.col("open") == zero) & (F.col("high") == zero) & (F.col("low") == zero) & (F.col("close") == zero)
            ).alias("all_zero_rows"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where((F.col("zero_open_rows") > 0) | (F.col("zero_close_rows") > 0))
    )


def ohlc_inconsistencies(raw: DataFrame) -> DataFrame:
    """Per token, bars whose four prices contradict each other."""
    low, high = F.col("low"), F.col("high")
    counts = raw.groupBy("token_name").agg(
        _count_if(high < low).alias("high_below_low"),
        _count_if((F.col("open") < low) | (F.col("open") > high)).alias("open_outside"),
        _count_if((F.col("close") < low) | (F.col("close") > high)).alias("close_outside"),
        _count_if(F.least("open", "high", "low", "close") < F.lit(0)).alias("negative"),
    )
    flagged = sum(F.col(c) for c in ("high_below_low", "open_outside", "close_outside", "negative"))
    return counts.where(flagged > 0)


def currency_mix(raw: DataFrame) -> DataFrame:
    """Tokens quoted in more than one currency, or with rows lacking one.

    Currencies are compared as stored; the distinct set per token is small.
    """
    return (
        raw.groupBy("token_name")
        .agg(
            F.array_sort(F.collect_set("currency")).alias("currencies"),
            _count_if(F.col("currency").isNull()).alias("null_rows"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where((F.size("currencies") > 1) | (F.col("null_rows") > 0))
    )


def token_coverage(raw: DataFrame) -> DataFrame:
    """History per token: span, rows, distinct days and months, and missing days."""
    return raw.groupBy("token_name").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bar_rows"),
        F.countDistinct("date").alias("distinct_days"),
        F.countDistinct(month_start(F.col("date"))).alias("months"),
    ).select(
        "token_name",
        "first_date",
        "last_date",
        "bar_rows",
        "distinct_days",
        "months",
        (F.datediff("last_date", "first_date") + 1 - F.col("distinct_days")).cast("bigint").alias("missing_days"),
    )


def load_runs(raw: DataFrame) -> DataFrame:
    """The raw table by load run: rows, tokens, date span and id range."""
    return raw.groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("token_name").alias("tokens"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def late_rows(new_bars: DataFrame, stored: DataFrame) -> DataFrame:
    """New bars dated on or before their token's last stored date.

    Merges must fold such bars into history rather than append them at the end.
    """
    last = stored.groupBy("token_name").agg(F.max("date").alias("last_stored"))
    return (
        new_bars.select("token_name", "date")
        .join(last, "token_name")
        .where(F.col("date") <= F.col("last_stored"))
        .groupBy("token_name", "last_stored")
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.countDistinct("date").alias("late_days"),
            F.min("date").alias("earliest_late"),
        )
        .select("token_name", "last_stored", "late_rows", "late_days", "earliest_late")
    )
