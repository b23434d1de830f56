"""Weekly and monthly roll-ups of the daily table.

Both are one hash-partitioned aggregation by (token, period) with map-side
partial aggregation, so a hot token is pre-aggregated before the shuffle and
each reducer group holds one token-period.  The month's first and last close
come from ``min``/``max`` of one decimal key per bar that orders like
(day, close), in the same aggregation: the first bar of a month is its
earliest date, and on a repeated first day the smallest close, which is the
first bar in the daily table's bar order.  A fixed-width key keeps the
aggregation hash-based; a struct key would make Spark sort every input
partition before aggregating it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars.functions import (
    PCT4,
    PRICE,
    VOLUME_SUM,
    exact_mean,
    month_start,
    pct,
    volume_decimal,
    week_start,
)
from pricebars.schema import MONTHLY_COLUMNS, WEEKLY_COLUMNS


# The (day, close) key is day * 10^21 + close * 10^8 + 10^20.  A decimal(20,8)
# close times 10^8 lies strictly between -10^20 and 10^20, so the shifted close
# fills [0, 2 * 10^20) and never reaches the day's digits.
_DAY_SHIFT = 10**21
_CLOSE_OFFSET = 10**20
_CLOSE_SCALE = 10**8


def _whole(value: int, precision: int) -> Column:
    """An integer constant as a ``decimal(precision, 0)``."""
    return F.lit(str(value)).cast(f"decimal({precision},0)")


def day_close_key() -> Column:
    """One decimal that orders bars by day, then close."""
    unscaled = (F.col("close") * _whole(_CLOSE_SCALE, 9)).cast("decimal(21,0)") + _whole(_CLOSE_OFFSET, 21)
    return F.unix_date("date").cast("decimal(8,0)") * _whole(_DAY_SHIFT, 22) + unscaled


def close_of_key(key: Column) -> Column:
    """The close a ``day_close_key`` was built from."""
    unscaled = F.pmod(key, _whole(_DAY_SHIFT, 22)) - _whole(_CLOSE_OFFSET, 21)
    return (unscaled / _whole(_CLOSE_SCALE, 9)).cast(PRICE)


def _period_measures() -> list[Column]:
    volume = volume_decimal(F.col("volume"))
    return [
        exact_mean(F.col("close"), 8, 8, PRICE).alias("avg_close"),
        F.min("low").cast(PRICE).alias("_low"),
        F.max("high").cast(PRICE).alias("_high"),
        F.sum(volume).cast(VOLUME_SUM).alias("total_volume"),
        exact_mean(volume, 0, 0, VOLUME_SUM).alias("avg_daily_volume"),
        exact_mean(F.col("daily_volatility_pct"), 4, 4, PCT4).alias("avg_volatility_pct"),
        F.count(F.lit(1)).alias("trading_days"),
    ]


def weekly_summary(daily: DataFrame) -> DataFrame:
    """One row per token and Monday-start week.

    ``week_price_change_pct`` compares the week's highest close with its lowest
    open (it is not a week-over-week change); ``trading_days`` counts rows,
    repeated days included.
    """
    return (
        daily.groupBy("token_name", week_start(F.col("date")).alias("week_start"))
        .agg(
            *_period_measures(),
            F.max("close").alias("_max_close"),
            F.min("open").alias("_min_open"),
        )
        .select(
            "*",
            F.col("_low").alias("week_low"),
            F.col("_high").alias("week_high"),
            pct(F.col("_max_close") - F.col("_min_open"), F.col("_min_open"), 4, PCT4).alias("week_price_change_pct"),
        )
        .select(*WEEKLY_COLUMNS)
    )


def monthly_summary(daily: DataFrame, token_attributes: tuple[str, ...] = ()) -> DataFrame:
    """One row per token and calendar month.

    Adds the month's worst day, the close of its first and last bar and the
    return between them; a one-bar month returns 0.  ``token_attributes`` are
    columns that depend on the token alone; they are carried through the
    grouping and follow ``token_name`` in the output.
    """
    return (
        daily.groupBy("token_name", *token_attributes, month_start(F.col("date")).alias("month_start"))
        .agg(
            *_period_measures(),
            F.max("daily_volatility_pct").cast(PCT4).alias("max_volatility_pct"),
            close_of_key(F.min(day_close_key())).alias("_first_close"),
            close_of_key(F.max(day_close_key())).alias("_last_close"),
        )
        .select(
            "*",
            F.col("_low").alias("month_low"),
            F.col("_high").alias("month_high"),
            F.col("_first_close").cast(PRICE).alias("month_open_close"),
            F.col("_last_close").cast(PRICE).alias("month_close_close"),
            pct(F.col("_last_close") - F.col("_first_close"), F.col("_first_close"), 4, PCT4).alias(
                "month_price_change_pct"
            ),
        )
        .select("token_name", *token_attributes, *MONTHLY_COLUMNS[1:])
    )


# Stored spelling of a missing currency besides NULL: the text an earlier
# loader wrote for a missing value.
MISSING_CURRENCY_TEXT = "NaN"


def _known_currency() -> Column:
    return F.col("currency").isNotNull() & (F.col("currency") != F.lit(MISSING_CURRENCY_TEXT))


def dominant_currencies(bars: DataFrame) -> DataFrame:
    """Per token: ``quote_currency``, the known currency of most of its rows.

    Ties go to the alphabetically first currency; a token without any known
    currency has no row.  Both steps are aggregations, the second over at most
    one row per token and currency.
    """
    counts = bars.where(_known_currency()).groupBy("token_name", "currency").agg(F.count(F.lit(1)).alias("_rows"))
    best = F.min(F.struct(F.negative("_rows").alias("_fewer"), F.col("currency").alias("currency")))
    return counts.groupBy("token_name").agg(best.getField("currency").alias("quote_currency"))


def single_currency_monthly(daily: DataFrame) -> DataFrame:
    """The monthly table built from each token's rows in its dominant currency.

    Prices in different currencies are never converted, so a monthly mean or
    volume over mixed rows mixes units.  Rows in another known currency are
    left out; rows with a missing currency stay, as they cannot be told
    apart.  ``quote_currency`` follows ``token_name`` (NULL when the token
    has no known currency, in which case all its rows stay).

    The dominant-currency table has one row per token, so Spark may broadcast
    it into the join after checking its size; the currency then rides along
    as a grouping column of the monthly aggregation.
    """
    kept = daily.join(dominant_currencies(daily), "token_name", "left").where(
        F.col("quote_currency").isNull() | ~_known_currency() | (F.col("currency") == F.col("quote_currency"))
    )
    return monthly_summary(kept, token_attributes=("quote_currency",))


def incomplete_weeks(weekly: DataFrame) -> DataFrame:
    """Weekly rows with ``is_incomplete`` set when fewer than seven rows built them."""
    return weekly.select(
        "token_name",
        "week_start",
        "trading_days",
        (F.col("trading_days") < 7).alias("is_incomplete"),
    )
