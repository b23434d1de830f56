"""How tokens did after they were rated: the risk categories put to the test."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.functions import PCT4, exact_mean
from pricebars.operators.reports import rolling_risk_categories
from pricebars.operators.sequence import reuse_once


def risk_rating_backtest(monthly: DataFrame, crash_pct: float = -30) -> DataFrame:
    """Results in each month of the tokens that each risk category held when the month began.

    Tokens with a row in the month before are rated by all their months up to it, so nothing later than
    a rating enters it.  ``vanished`` tokens have no row in the month itself and no return; ``crashed``
    ones returned less than ``crash_pct``.  ``basket_value`` follows 100 that is spread evenly over the
    category's tokens anew each month; a month in which no token has a return leaves it as it is.
    """
    monthly = reuse_once(monthly.select("token_name", "month_start", "avg_volatility_pct", "month_price_change_pct"))
    rated = rolling_risk_categories(monthly, window_months=None).select(
        "token_name", F.add_months("window_end", 1).alias("month_start"), "risk_category")
    outcomes = monthly.select("token_name", "month_start", F.lit(True).alias("traded"), F.col("month_price_change_pct").alias("return_pct"))
    by_category = (
        rated.join(monthly.select("month_start").distinct(), "month_start", "left_semi")
        .join(outcomes, ["token_name", "month_start"], "left")
        .groupBy("month_start", "risk_category").agg(
            F.count(F.lit(1)).alias("tokens"),
            F.count_if(F.col("traded").isNull()).alias("vanished"),
            F.count_if(F.col("return_pct") < crash_pct).alias("crashed"),
            exact_mean(F.col("return_pct"), 4, 4, PCT4).alias("mean_return_pct"))
    )
    # one row for each month of a category
    so_far = Window.partitionBy("risk_category").orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.collect_list(1 + F.col("mean_return_pct").cast("double") / 100).over(so_far)
    return by_category.withColumn("growth", growth).withColumn(
        "basket_value", F.aggregate("growth", F.lit(100.0), lambda value, step: value * step)).drop("growth")
