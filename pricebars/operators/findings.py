"""Summaries behind the published findings: retention, risk and recovery.

Each one aggregates a report by a small key (months since peak, category,
month), so map-side partial aggregation keeps the shuffles small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.functions import PCT2, months_between_starts, pct
from pricebars.operators.reports import (
    RISK_CATEGORIES,
    STRONG,
    earliest_peaks,
    retention_after_peak,
    token_volatility_stats,
    volatility_index,
)

_MEAN2 = "decimal(29,2)"


def _mean_pct2(column: str) -> F.Column:
    return F.round(F.try_divide(F.sum(column).cast(_MEAN2), F.count(column)), 2).cast(PCT2)


def retention_curve(retention: DataFrame) -> DataFrame:
    """Mean retention by months since peak over all report rows (ties each count)."""
    return retention.groupBy("months_since_peak").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.countDistinct("token_name").alias("tokens"),
        _mean_pct2("volume_retention_pct").alias("mean_retention_pct"),
    )


def retention_by_peak_cohort(retention: DataFrame) -> DataFrame:
    """Mean retention by peak month (cohort) and months since peak, using each
    token's earliest peak only so every token counts once."""
    first_peak = retention.groupBy("token_name").agg(F.min("peak_month").alias("peak_month"))
    return (
        retention.join(first_peak, ["token_name", "peak_month"])
        .groupBy("peak_month", "months_since_peak")
        .agg(
            F.countDistinct("token_name").alias("tokens"),
            _mean_pct2("volume_retention_pct").alias("mean_retention_pct"),
        )
    )


def retention_headline(at_three_months: DataFrame, below_pct: float = 5) -> DataFrame:
    """One row: tokens measured after their peak and the share below ``below_pct``."""
    measured = F.col("volume_retention_pct").isNotNull()
    return at_three_months.agg(
        F.count(F.when(measured, 1)).alias("tokens_measured"),
        F.count(F.when(F.col("volume_retention_pct") < F.lit(below_pct), 1)).alias("tokens_below_5"),
    ).select(
        "tokens_measured",
        "tokens_below_5",
        pct(F.col("tokens_below_5"), F.col("tokens_measured"), 2, PCT2).alias("share_below_5_pct"),
    )


def risk_distribution(index: DataFrame) -> DataFrame:
    """Tokens per risk category with the range of their average volatility."""
    return index.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.min("avg_monthly_volatility").alias("min_volatility"),
        F.max("avg_monthly_volatility").alias("max_volatility"),
    )


def recovery_distribution(recovery: DataFrame) -> DataFrame:
    """Rows per (months after crash, status) and their share of that month's rows."""
    counts = recovery.groupBy("months_after_crash", "recovery_status").agg(F.count(F.lit(1)).alias("rows"))
    month_rows = F.sum("rows").over(Window.partitionBy("months_after_crash"))
    return counts.select(
        "months_after_crash", "recovery_status", "rows", pct(F.col("rows"), month_rows, 2, PCT2).alias("share_pct")
    )


def market_month_overview(monthly: DataFrame, crash_pct: float = -30) -> DataFrame:
    """Per calendar month: tokens trading, their volume and how many crashed."""
    return (
        monthly.groupBy("month_start")
        .agg(
            F.count(F.lit(1)).alias("tokens"),
            F.sum("total_volume").cast("decimal(38,0)").alias("total_volume"),
            F.count(F.when(F.col("month_price_change_pct") < F.lit(crash_pct), 1)).alias("crash_tokens"),
        )
        .withColumn("crash_share_pct", pct(F.col("crash_tokens"), F.col("tokens"), 2, PCT2))
    )


def market_volume_concentration(monthly: DataFrame, top: int = 10, salt_buckets: int = 64) -> DataFrame:
    """Per calendar month: the share of all volume traded in its ``top`` largest tokens.

    The largest tokens are taken by (total volume descending, token
    ascending), so ties never change how many count.  The top ``top`` of a
    month are found in two steps, so no task holds a whole month: first within
    each of ``salt_buckets`` token hash buckets of the month, then among those
    at most ``top * salt_buckets`` candidates.  Month totals are a plain
    aggregation.
    """
    order = [F.col("total_volume").desc(), F.col("token_name").asc()]
    tokens = monthly.select("month_start", "token_name", "total_volume").withColumn(
        "_bucket", F.pmod(F.xxhash64("token_name"), F.lit(salt_buckets))
    )
    in_bucket = Window.partitionBy("month_start", "_bucket").orderBy(*order)
    candidates = tokens.withColumn("_rank", F.row_number().over(in_bucket)).where(F.col("_rank") <= top)
    in_month = Window.partitionBy("month_start").orderBy(*order)
    leaders = (
        candidates.withColumn("_rank", F.row_number().over(in_month))
        .where(F.col("_rank") <= top)
        .groupBy("month_start")
        .agg(F.sum("total_volume").cast("decimal(38,0)").alias("top_volume"))
    )
    totals = monthly.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("tokens"), F.sum("total_volume").cast("decimal(38,0)").alias("total_volume")
    )
    return totals.join(leaders, "month_start").select(
        "month_start",
        "tokens",
        "total_volume",
        "top_volume",
        pct(F.col("top_volume"), F.col("total_volume"), 2, PCT2).alias("top_share_pct"),
    )


def peak_timing(monthly: DataFrame) -> DataFrame:
    """When in each token's history its volume peaked."""
    span = monthly.groupBy("token_name").agg(
        F.min("month_start").alias("first_month"), F.max("month_start").alias("last_month")
    )
    return span.join(earliest_peaks(monthly), "token_name").select(
        "token_name",
        "first_month",
        "peak_month",
        "last_month",
        months_between_starts(F.col("peak_month"), F.col("first_month")).alias("months_to_peak"),
        months_between_starts(F.col("last_month"), F.col("peak_month")).alias("months_after_peak"),
        "peak_months",
    )


def token_scorecard(monthly: DataFrame, index: DataFrame, recovery: DataFrame, crash_pct: float = -30) -> DataFrame:
    """One row per token: history, risk category, retention after peak and crash outcome."""
    history = monthly.groupBy("token_name").agg(
        F.count(F.lit(1)).alias("months_of_data"),
        F.min(F.when(F.col("month_price_change_pct") < F.lit(crash_pct), F.col("month_price_change_pct"))).alias(
            "_worst"
        ),
    )
    strong = recovery.groupBy("token_name").agg(
        F.count(F.when(F.col("recovery_status") == STRONG, 1)).alias("strong_recoveries")
    )
    at_three = retention_after_peak(monthly, 3).select("token_name", F.col("volume_retention_pct").alias("retention_3m"))
    peaks = earliest_peaks(monthly).select("token_name", "peak_month")
    return (
        history.join(index.select("token_name", "risk_category"), "token_name", "left")
        .join(peaks, "token_name", "left")
        .join(at_three, "token_name", "left")
        .join(strong, "token_name", "left")
        .select(
            "token_name",
            "months_of_data",
            "risk_category",
            "peak_month",
            "retention_3m",
            F.round("_worst", 2).cast(PCT2).alias("worst_crash_pct"),
            F.coalesce(F.col("strong_recoveries"), F.lit(0)).cast("bigint").alias("strong_recoveries"),
        )
    )


def stable_token_shortlist(
    monthly: DataFrame,
    recovery: DataFrame,
    min_months: int = 12,
    max_category: str = "Medium-Low Risk",
    worst_crash_floor: float = -50,
) -> DataFrame:
    """Tokens stable enough to anchor an in-game economy.

    A token qualifies when it has at least ``min_months`` months of history, a
    risk category no worse than ``max_category`` in the volatility index and
    no monthly crash below ``worst_crash_floor`` percent.
    """
    index = volatility_index(monthly)
    allowed = list(RISK_CATEGORIES[RISK_CATEGORIES.index(max_category) :])
    card = token_scorecard(monthly, index, recovery)
    stats = token_volatility_stats(monthly).select("token_name", "avg_monthly_volatility", "price_std_dev")
    kept = (
        card.where(F.col("months_of_data") >= min_months)
        .where(F.col("risk_category").isin(allowed))
        .where(F.col("worst_crash_pct").isNull() | (F.col("worst_crash_pct") >= F.lit(worst_crash_floor)))
        .join(stats, "token_name")
    )
    return kept.select(
        "token_name",
        "risk_category",
        "months_of_data",
        "avg_monthly_volatility",
        "price_std_dev",
        "worst_crash_pct",
        "retention_3m",
        "strong_recoveries",
    )



def risk_category_stability(rolling: DataFrame) -> DataFrame:
    """Per token: how often its rolling risk category changes.

    ``rolling`` is ``rolling_risk_categories``.  Changes are counted between
    consecutive rated months of the token; ``change_rate_pct`` is the changes
    as a percentage of those steps (NULL for a token rated once).  A token
    whose category rarely moves is a steadier anchor than its all-time
    category alone shows.
    """
    by_end = Window.partitionBy("token_name").orderBy("window_end")
    previous = F.col("_previous")
    # Categories as their numbers 1 to 4: every aggregate below then has a
    # fixed-width buffer and the aggregation stays hash-based (the distinct
    # count is the number of bits set in an OR of 2 ** category).
    categories = F.array(*[F.lit(name) for name in RISK_CATEGORIES])
    steps = rolling.withColumn("_previous", F.lag("risk_category").over(by_end)).select(
        "token_name",
        "window_end",
        F.array_position(categories, F.col("risk_category")).cast("int").alias("_category"),
        F.when(previous.isNotNull() & (previous != F.col("risk_category")), 1).otherwise(0).alias("_changed"),
    )
    return steps.groupBy("token_name").agg(
        F.count(F.lit(1)).alias("windows_rated"),
        F.sum("_changed").cast("long").alias("category_changes"),
        F.bit_count(F.bit_or(F.pow(F.lit(2), F.col("_category")).cast("int"))).cast("long").alias("distinct_categories"),
        F.min_by("_category", "window_end").alias("_first"),
        F.max_by("_category", "window_end").alias("_last"),
    ).select(
        "token_name",
        "windows_rated",
        "category_changes",
        "distinct_categories",
        F.element_at(categories, F.col("_first")).alias("first_category"),
        F.element_at(categories, F.col("_last")).alias("last_category"),
        pct(F.col("category_changes").cast("decimal(20,0)"), (F.col("windows_rated") - 1).cast("decimal(20,0)"), 2, PCT2)
        .alias("change_rate_pct"),
    )
