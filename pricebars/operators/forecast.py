"""Chance that a token crashes next month, learnt from earlier months only."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ("volatility", "worst_day", "last_return", "earlier_crashes", "volume_change", "age", "bars", "flat")


def _logarithm(value: Column) -> Column:
    return F.log1p(F.greatest(F.coalesce(value.cast("double"), F.lit(0.0)), F.lit(0.0)))


def crash_features(monthly: DataFrame, crash_pct: float = -30) -> DataFrame:
    """What is known of a token month when it ends, and ``crashed``: whether the next calendar month was a crash.

    ``crashed`` is NULL where that month is missing or has no return.  Features use the month itself
    and earlier ones.  The window holds one row for each month of a token.
    """
    months = Window.partitionBy("token_name").orderBy("month_start")
    earlier = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.col("month_price_change_pct").cast("double")
    crash = F.col("month_price_change_pct") < crash_pct
    follows = F.lead("month_start").over(months) == F.add_months("month_start", 1)
    return monthly.select(
        "token_name", "month_start",
        _logarithm(F.col("avg_volatility_pct")).alias("volatility"),
        _logarithm(F.col("max_volatility_pct")).alias("worst_day"),
        (F.signum(change) * _logarithm(F.abs(change))).alias("last_return"),
        F.avg(F.coalesce(crash, F.lit(False)).cast("double")).over(earlier).alias("earlier_crashes"),
        (_logarithm(F.col("total_volume")) - _logarithm(F.lag("total_volume").over(months))).alias("volume_change"),
        _logarithm(F.row_number().over(months)).alias("age"),
        _logarithm(F.col("trading_days")).alias("bars"),
        (F.coalesce(change, F.lit(0.0)) == 0).cast("double").alias("flat"),
        F.when(follows, F.lead(crash).over(months)).alias("crashed"),
    ).fillna(0.0, ["last_return", "volume_change"])


def crash_forecast(monthly: DataFrame, known_before: date = date(2022, 1, 1), crash_pct: float = -30) -> DataFrame:
    """(token_name, month_start, crash_probability, crashed) from the last month before ``known_before`` on.

    A logistic model is fitted on months whose following month also ended before ``known_before``, so
    neither a feature nor an outcome it learns from is later.  If these months hold no crash or nothing
    else, every token gets their share of crashes, and 0 without any such month.
    """
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(crash_features(monthly, crash_pct))
    first = F.add_months(F.lit(known_before), -1)
    known = rows.where((F.col("month_start") < first) & F.col("crashed").isNotNull()).select("features", F.col("crashed").cast("double").alias("label"))
    share = known.agg(F.avg("label")).first()[0] or 0.0
    asked = rows.where(F.col("month_start") >= first)
    if 0 < share < 1:
        model = LogisticRegression(regParam=0.01, maxIter=50).fit(known)
        chance = vector_to_array("probability")[1]
        asked = model.transform(asked)
    else:
        chance = F.lit(float(share))
    return asked.select("token_name", "month_start", chance.alias("crash_probability"), "crashed")
