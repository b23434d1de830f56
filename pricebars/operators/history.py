"""Versions of the monthly table, as later loads revised it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.functions import PCT4, PRICE, VOLUME_SUM, mean_of_sum, month_start, pct, volume_decimal
from pricebars.operators.rollups import close_of_key, day_close_key
from pricebars.schema import MONTHLY_COLUMNS


def monthly_summary_history(daily: DataFrame) -> DataFrame:
    """Every version of every row of the monthly table, with ``valid_from`` and ``valid_to``.

    Each load that wrote bars of a token month starts a version of it, valid until the next such load
    (NULL for the latest), also when its values equal those before.  The rows with
    ``valid_from <= t`` and ``valid_to`` NULL or above ``t`` are the monthly table as it stood at ``t``.

    Each load's bars are summed up once.  A version adds the sums up to its own load, so bars are never
    counted again for a later version; the window holds one small row for each load of a token month.
    """
    volume, volatility = volume_decimal(F.col("volume")), F.col("daily_volatility_pct")
    loads = daily.groupBy("token_name", month_start(F.col("date")).alias("month_start"), "loaded_at").agg(
        F.sum("close").alias("close_sum"), F.count("close").alias("closes"),
        F.sum(volume).alias("volume_sum"), F.count(volume).alias("volumes"),
        F.sum(volatility).alias("volatility_sum"), F.count(volatility).alias("volatilities"),
        F.count(F.lit(1)).alias("days"), F.min("low").alias("low"), F.max("high").alias("high"), F.max(volatility).alias("volatility"),
        F.min(day_close_key()).alias("first_bar"), F.max(day_close_key()).alias("last_bar"),
    )
    versions = Window.partitionBy("token_name", "month_start").orderBy("loaded_at")
    so_far = versions.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = {name: F.sum(name).over(so_far) for name in ("close_sum", "closes", "volume_sum", "volumes", "volatility_sum", "volatilities", "days")}
    return loads.select(
        "token_name", "month_start", F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(versions).alias("valid_to"),
        mean_of_sum(total["close_sum"], total["closes"], 8, 8, PRICE).alias("avg_close"),
        F.min("low").over(so_far).cast(PRICE).alias("month_low"),
        F.max("high").over(so_far).cast(PRICE).alias("month_high"),
        total["volume_sum"].cast(VOLUME_SUM).alias("total_volume"),
        mean_of_sum(total["volume_sum"], total["volumes"], 0, 0, VOLUME_SUM).alias("avg_daily_volume"),
        mean_of_sum(total["volatility_sum"], total["volatilities"], 4, 4, PCT4).alias("avg_volatility_pct"),
        F.max("volatility").over(so_far).cast(PCT4).alias("max_volatility_pct"),
        total["days"].alias("trading_days"),
        close_of_key(F.min("first_bar").over(so_far)).cast(PRICE).alias("month_open_close"),
        close_of_key(F.max("last_bar").over(so_far)).cast(PRICE).alias("month_close_close"),
    ).withColumn(
        "month_price_change_pct", pct(F.col("month_close_close") - F.col("month_open_close"), F.col("month_open_close"), 4, PCT4)
    ).select("token_name", "month_start", "valid_from", "valid_to", *MONTHLY_COLUMNS[2:])
