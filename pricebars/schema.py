"""Schemas of the stored tables and the column order of every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw table, one row per loaded bar.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("token_name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DecimalType(20, 8)),
        T.StructField("high", T.DecimalType(20, 8)),
        T.StructField("low", T.DecimalType(20, 8)),
        T.StructField("close", T.DecimalType(20, 8)),
        T.StructField("volume", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)
# The eight data columns a load writes; id and loaded_at are added at append.
BAR_COLUMNS = ("token_name", "date", "open", "high", "low", "close", "volume", "currency")

DAILY_COLUMNS = BAR_COLUMNS + (
    "daily_volatility_pct",
    "price_change",
    "price_change_pct",
    "rolling_7d_avg_close",
    "rolling_7d_volume",
)

WEEKLY_COLUMNS = (
    "token_name",
    "week_start",
    "avg_close",
    "week_low",
    "week_high",
    "total_volume",
    "avg_daily_volume",
    "avg_volatility_pct",
    "week_price_change_pct",
    "trading_days",
)

MONTHLY_COLUMNS = (
    "token_name",
    "month_start",
    "avg_close",
    "month_low",
    "month_high",
    "total_volume",
    "avg_daily_volume",
    "avg_volatility_pct",
    "max_volatility_pct",
    "trading_days",
    "month_open_close",
    "month_close_close",
    "month_price_change_pct",
)

# Order of bars within a token.  Bars on the same day are ordered by their
# values, so results never depend on how rows arrive; rows equal in all of
# these are interchangeable.
BAR_ORDER = ("date", "close", "open", "high", "low", "volume", "currency")

# Table names used in a warehouse folder.
RAW_TABLE = "raw_token_prices"
DAILY_TABLE = "daily_token_prices"
WEEKLY_TABLE = "weekly_token_summary"
MONTHLY_TABLE = "monthly_token_summary"
QUARANTINE_TABLE = "rejected_price_rows"
HELD_TABLE = "held_price_rows"
