"""The three analytical reports over the monthly table, and their building blocks.

The monthly table has one row per token and month, so every per-token window
here holds at most one row per calendar month of the token's history: skew in
the raw rows does not reach these operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.functions import (
    PCT2,
    PCT4,
    STD_DEV,
    exact_mean,
    months_between_starts,
    pct,
    rounded_stddev,
)
from pricebars.operators.sequence import ntile_within, quantile_group, reuse_once, with_global_position

# Risk category of each volatility quartile, most volatile first.
RISK_CATEGORIES = ("High Risk", "Medium-High Risk", "Medium-Low Risk", "Low Risk")

# Recovery classes after a crash.
STRONG = "Strong Recovery"
PRICE_ONLY = "Price Recovery Only"
VOLUME_ONLY = "Volume Recovery Only"
NO_RECOVERY = "No Recovery"

# Above this many eligible tokens the quartile ranking is spread over many
# tasks instead of one single-partition window.
SINGLE_TASK_RANK_ROWS = 1_000_000


# --- volume retention ---------------------------------------------------------


def _peak_periods(summary: DataFrame, period: str, peak: str) -> DataFrame:
    """Each token's period or periods with its largest total volume, ties kept."""
    by_volume = Window.partitionBy("token_name").orderBy(F.col("total_volume").desc_nulls_first())
    return (
        summary.select("token_name", period, "total_volume", F.rank().over(by_volume).alias("_rank"))
        .where(F.col("_rank") == 1)
        .select("token_name", F.col(period).alias(peak), F.col("total_volume").alias("peak_volume"))
    )


def peak_volume_months(monthly: DataFrame) -> DataFrame:
    """Each token's month or months with its largest total volume, ties kept."""
    return _peak_periods(monthly, "month_start", "peak_month")


def volume_retention(monthly: DataFrame) -> DataFrame:
    """Every token month against every peak month of the same token.

    ``volume_retention_pct`` is the month's volume as a percentage of the
    peak's (NULL when the peak volume is 0) and ``months_since_peak`` is
    negative before the peak.  ``k`` tied peaks give ``k`` rows per month.
    """
    peaks = peak_volume_months(monthly)
    return monthly.select("token_name", "month_start", "total_volume").join(peaks, "token_name").select(
        "token_name",
        "month_start",
        "total_volume",
        "peak_month",
        "peak_volume",
        pct(F.col("total_volume"), F.col("peak_volume"), 2, PCT2).alias("volume_retention_pct"),
        months_between_starts(F.col("month_start"), F.col("peak_month")).alias("months_since_peak"),
    )


def weekly_volume_retention(weekly: DataFrame) -> DataFrame:
    """Every token week against every peak week of the same token.

    The weekly counterpart of ``volume_retention``: it shows whether volume
    fades within the first weeks after the peak, which whole months hide.
    ``weeks_since_peak`` is negative before the peak; ``k`` tied peak weeks
    give ``k`` rows per week.  The weekly table holds at most one row per
    token and week, so the per-token window stays small.
    """
    peaks = _peak_periods(weekly, "week_start", "peak_week")
    return weekly.select("token_name", "week_start", "total_volume").join(peaks, "token_name").select(
        "token_name",
        "week_start",
        "total_volume",
        "peak_week",
        "peak_volume",
        pct(F.col("total_volume"), F.col("peak_volume"), 2, PCT2).alias("volume_retention_pct"),
        F.floor(F.datediff("week_start", "peak_week") / 7).cast("int").alias("weeks_since_peak"),
    )


def earliest_peaks(monthly: DataFrame) -> DataFrame:
    """Per token: its earliest peak month, the peak volume and how many months tie."""
    return peak_volume_months(monthly).groupBy("token_name").agg(
        F.min("peak_month").alias("peak_month"),
        F.first("peak_volume").alias("peak_volume"),
        F.count(F.lit(1)).alias("peak_months"),
    )


def retention_after_peak(monthly: DataFrame, months: int = 3) -> DataFrame:
    """Each token's retention ``months`` months after its earliest peak month.

    Tokens without a month exactly that far after the peak have no row.
    """
    peaks = earliest_peaks(monthly).select(
        "token_name", "peak_month", "peak_volume", F.add_months("peak_month", months).alias("month_start")
    )
    return peaks.join(monthly.select("token_name", "month_start", "total_volume"), ["token_name", "month_start"]).select(
        "token_name",
        "peak_month",
        "month_start",
        pct(F.col("total_volume"), F.col("peak_volume"), 2, PCT2).alias("volume_retention_pct"),
    )


# --- volatility index ---------------------------------------------------------


def token_volatility_stats(monthly: DataFrame) -> DataFrame:
    """Per-token volatility and price dispersion over all months, unfiltered."""
    return monthly.groupBy("token_name").agg(
        exact_mean(F.col("avg_volatility_pct"), 4, 4, PCT4).alias("avg_monthly_volatility"),
        F.max("max_volatility_pct").cast(PCT4).alias("worst_day_volatility"),
        rounded_stddev(F.col("avg_close"), 8, STD_DEV).alias("price_std_dev"),
        F.count(F.lit(1)).alias("months_of_data"),
    )


def eligible_tokens(stats: DataFrame, min_months: int = 3, max_volatility: float = 100000) -> DataFrame:
    """Tokens with enough months and a usable average volatility."""
    return stats.where(
        (F.col("months_of_data") >= min_months)
        & F.col("avg_monthly_volatility").isNotNull()
        & (F.col("avg_monthly_volatility") < F.lit(max_volatility))
    )


def _risk_label(quartile) -> F.Column:
    label = F.lit(None).cast("string")
    for number, name in reversed(list(enumerate(RISK_CATEGORIES, start=1))):
        label = F.when(quartile == number, F.lit(name)).otherwise(label)
    return label


def volatility_quartiles(eligible: DataFrame, single_task_rows: int = SINGLE_TASK_RANK_ROWS) -> DataFrame:
    """Add ``volatility_quartile`` (1 = most volatile) by position in the order
    (avg_monthly_volatility descending, token_name ascending); quartile sizes
    differ by at most one, larger quartiles first."""
    order = [F.col("avg_monthly_volatility").desc(), F.col("token_name").asc()]
    # Counted first, then ranked: checkpointing keeps the monthly roll-up
    # behind it from running twice.
    eligible = reuse_once(eligible)
    tokens = eligible.count()
    if tokens <= single_task_rows:
        return eligible.withColumn("volatility_quartile", F.ntile(4).over(Window.orderBy(*order)))
    positioned, total = with_global_position(eligible, order)
    return positioned.withColumn("volatility_quartile", quantile_group(F.col("_pos"), total, 4)).drop("_pos")


def volatility_index(
    monthly: DataFrame,
    min_months: int = 3,
    max_volatility: float = 100000,
    single_task_rows: int = SINGLE_TASK_RANK_ROWS,
) -> DataFrame:
    """Eligible tokens with their volatility statistics and risk category."""
    eligible = eligible_tokens(token_volatility_stats(monthly), min_months, max_volatility)
    return volatility_quartiles(eligible, single_task_rows).select(
        "token_name",
        "avg_monthly_volatility",
        "worst_day_volatility",
        "price_std_dev",
        "months_of_data",
        _risk_label(F.col("volatility_quartile")).alias("risk_category"),
    )


def rolling_risk_categories(
    monthly: DataFrame,
    window_months: int | None = 12,
    min_months: int = 3,
    max_volatility: float = 100000,
    single_task_rows: int = SINGLE_TASK_RANK_ROWS,
) -> DataFrame:
    """The volatility index recomputed on rolling windows of ``window_months`` months (None: all months so far).

    A token is rated at the end of every month it has data for, over its
    months in the ``window_months`` calendar months ending there (eligible
    with at least ``min_months`` of them and a mean below
    ``max_volatility``, as in ``volatility_index``).  Quartiles are cut among
    the tokens rated at the same month, by (mean volatility descending,
    token ascending).

    The rolling mean is a range window over a month number per token (at most
    one row per token and month).  The quartiles of a month are one window
    while no month rates more than ``single_task_rows`` tokens, and
    distributed positions beyond (see ``ntile_within``).
    """
    month_number = F.year("month_start") * 12 + F.month("month_start")
    first = Window.unboundedPreceding if window_months is None else -(window_months - 1)
    frame = Window.partitionBy("token_name").orderBy("_month").rangeBetween(first, 0)
    volatility = F.col("avg_volatility_pct")
    rated = monthly.select("token_name", "month_start", "avg_volatility_pct", month_number.alias("_month")).select(
        "token_name",
        F.col("month_start").alias("window_end"),
        F.round(
            F.try_divide(F.sum(volatility).over(frame).cast("decimal(28,4)"), F.count(volatility).over(frame)), 4
        ).cast(PCT4).alias("avg_monthly_volatility"),
        F.count(F.lit(1)).over(frame).alias("months_of_data"),
    )
    order = [F.col("avg_monthly_volatility").desc(), F.col("token_name").asc()]
    ranked = ntile_within(
        eligible_tokens(rated, min_months, max_volatility), "window_end", order, 4, "_quartile", single_task_rows
    )
    return ranked.select(
        "token_name",
        "window_end",
        "avg_monthly_volatility",
        "months_of_data",
        _risk_label(F.col("_quartile")).alias("risk_category"),
    )


# --- crash recovery -----------------------------------------------------------


def crash_months(monthly: DataFrame, crash_pct: float = -30) -> DataFrame:
    """Token months whose first-to-last close return is below ``crash_pct``.

    The threshold is strict and a NULL return is no crash.
    """
    return monthly.where(F.col("month_price_change_pct") < F.lit(crash_pct)).select(
        "token_name", "month_start", "month_price_change_pct", "avg_close", "total_volume"
    )


def worst_crashes(monthly: DataFrame, crash_pct: float = -30) -> DataFrame:
    """Each token's crash month or months with the lowest return, ties kept."""
    by_return = Window.partitionBy("token_name").orderBy(F.col("month_price_change_pct").asc())
    return (
        crash_months(monthly, crash_pct)
        .select("*", F.rank().over(by_return).alias("_rank"))
        .where(F.col("_rank") == 1)
        .select(
            "token_name",
            F.col("month_start").alias("crash_month"),
            F.col("month_price_change_pct").alias("crash_pct"),
            F.col("avg_close").alias("price_at_crash"),
            F.col("total_volume").alias("volume_at_crash"),
        )
    )


def recovery_status(price_pct, volume_pct, volume_threshold: float = 80) -> F.Column:
    """Classify a month after a crash; a NULL in either ratio is no recovery."""
    threshold = F.lit(volume_threshold)
    return (
        F.when((price_pct > 0) & (volume_pct > threshold), F.lit(STRONG))
        .when((price_pct > 0) & (volume_pct <= threshold), F.lit(PRICE_ONLY))
        .when((price_pct <= 0) & (volume_pct > threshold), F.lit(VOLUME_ONLY))
        .otherwise(F.lit(NO_RECOVERY))
    )


def crash_recovery(monthly: DataFrame, crash_pct: float = -30, horizon: int = 3, volume_pct: float = 80) -> DataFrame:
    """The ``horizon`` calendar months after each token's worst crash.

    A month ``m`` follows crash ``c`` when ``c < m <= c + horizon months``;
    because months are first days, that is ``m = add_months(c, k)`` for
    ``k = 1..horizon``, which turns the range condition into an equi-join.
    Price recovery is measured from the crash month's mean close, volume
    recovery from its total volume.
    """
    crashes = worst_crashes(monthly, crash_pct).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(max(horizon, 1)))).alias("months_after_crash")
    ).where(F.col("months_after_crash") <= horizon)
    crashes = crashes.withColumn("month_start", F.add_months("crash_month", F.col("months_after_crash")))
    later = monthly.select("token_name", "month_start", "avg_close", "total_volume")
    joined = crashes.join(later, ["token_name", "month_start"])
    price = pct(F.col("avg_close") - F.col("price_at_crash"), F.col("price_at_crash"), 2, PCT2)
    volume = pct(F.col("total_volume"), F.col("volume_at_crash"), 2, PCT2)
    return joined.select(
        "token_name",
        "crash_month",
        F.round("crash_pct", 2).cast(PCT2).alias("crash_pct"),
        F.col("months_after_crash").cast("int").alias("months_after_crash"),
        price.alias("price_recovery_pct"),
        volume.alias("volume_recovery_pct"),
    ).withColumn(
        "recovery_status", recovery_status(F.col("price_recovery_pct"), F.col("volume_recovery_pct"), volume_pct)
    )


# --- output order -------------------------------------------------------------

# Presentation order of each layer and report: (column, descending).
REPORT_ORDER = {
    "daily_token_prices": (("token_name", False), ("date", False)),
    "weekly_token_summary": (("token_name", False), ("week_start", False)),
    "monthly_token_summary": (("token_name", False), ("month_start", False)),
    "volume_retention": (("token_name", False), ("month_start", False)),
    "volatility_index": (("avg_monthly_volatility", True), ("token_name", False)),
    "crash_recovery": (("token_name", False), ("months_after_crash", False)),
}


def ordered_output(df: DataFrame, layer: str) -> DataFrame:
    """Sort a report for presentation (a range-partitioned global sort)."""
    return df.orderBy(*[F.col(c).desc() if down else F.col(c).asc() for c, down in REPORT_ORDER[layer]])
