"""Sudden surges in price and volume that soon collapsed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebars.functions import PRICE, pct, volume_decimal


def _collapse(days: Column, fall_pct: int) -> Column:
    """The peak and the collapse of a price over ``days`` (date, close), the first of which is the surge."""
    nothing = F.struct(
        F.lit(0).cast(PRICE).alias("peak"), F.lit(None).cast("date").alias("peak_date"),
        F.lit(None).cast("date").alias("collapse_date"), F.lit(None).cast(PRICE).alias("collapse"))

    def step(state: Column, day: Column) -> Column:
        higher = day["close"] > state["peak"]
        collapsed = day["close"] * 100 < state["peak"] * (100 - fall_pct)
        return F.when(state["collapse_date"].isNotNull(), state).otherwise(F.struct(
            F.when(higher, day["close"]).otherwise(state["peak"]).alias("peak"),
            F.when(higher, day["date"]).otherwise(state["peak_date"]).alias("peak_date"),
            F.when(collapsed, day["date"]).alias("collapse_date"),
            F.when(collapsed, day["close"]).alias("collapse")))

    return F.aggregate(days, nothing, step)


def _without_overlaps(episodes: Column) -> Column:
    """Episodes in date order, less those that begin before an earlier one that stays has collapsed."""
    none = F.filter(episodes, lambda _: F.lit(False))

    def step(kept: Column, episode: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))["collapse_date"]
        return F.when(last >= episode["surge_date"], kept).otherwise(F.concat(kept, F.array(episode)))

    return F.aggregate(episodes, none, step)


def pump_and_dump_episodes(
    raw: DataFrame, rise: float = 1.5, rise_days: int = 7, volume_times: int = 3, volume_days: int = 30, fall_pct: int = 30, fall_days: int = 30
) -> DataFrame:
    """Surges of each token that collapsed: (token_name, surge_date, peak_date, collapse_date, rise_pct, fall_pct).

    A day surges when its close is at least ``rise`` times the lowest of the ``rise_days`` dates before it
    and its volume more than ``volume_times`` the mean of the ``volume_days`` dates before it.  It
    collapses on the first of the next ``fall_days`` dates that closes more than ``fall_pct`` % below the
    highest close since the surge.  A surge up to the collapse of an earlier listed one belongs to that one.

    Rows collapse to one for each token and date (highest close, summed volume) before the windows, so
    these hold at most a token's calendar, however many rows a day has.
    """
    days = raw.groupBy("token_name", "date").agg(F.max("close").alias("close"), F.sum(volume_decimal(F.col("volume"))).alias("volume"))
    order = Window.partitionBy("token_name").orderBy(F.unix_date("date"))
    before = order.rangeBetween(-volume_days, -1)
    seen = days.select(
        "token_name", "date", "close", "volume",
        F.min("close").over(order.rangeBetween(-rise_days, -1)).alias("low"),
        F.sum("volume").over(before).alias("volume_before"), F.count("volume").over(before).alias("days_before"),
        F.collect_list(F.struct("date", "close")).over(order.rangeBetween(0, fall_days)).alias("following"),
    )
    surges = seen.where(
        (F.col("low") > 0) & (F.col("close") >= F.col("low") * F.lit(rise).cast("decimal(6,3)"))
        & (F.col("volume") * F.col("days_before") > F.col("volume_before") * volume_times))
    ended = surges.select("token_name", F.col("date").alias("surge_date"), "low", _collapse(F.col("following"), fall_pct).alias("end")).where("end.collapse_date is not null")
    episode = F.struct(
        "surge_date", F.col("end.peak_date").alias("peak_date"), F.col("end.collapse_date").alias("collapse_date"),
        pct(F.col("end.peak") - F.col("low"), F.col("low"), 2).alias("rise_pct"),
        pct(F.col("end.collapse") - F.col("end.peak"), F.col("end.peak"), 2).alias("fall_pct"))
    listed = ended.groupBy("token_name").agg(F.array_sort(F.collect_list(episode)).alias("episodes"))
    return listed.select("token_name", F.inline(_without_overlaps(F.col("episodes"))))
