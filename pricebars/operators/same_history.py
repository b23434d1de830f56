"""Tokens that hold one price history under several names."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars.operators.graph import components
from pricebars.operators.sequence import reuse_once

#: Width of a price cell in logarithms; most prices lie far from the edge of theirs.
CELL = 0.002


def _cell(price: str, shift: float = 0.0) -> Column:
    return F.floor((F.ln(F.col(price).cast("double")) + shift) / CELL)


def same_history_tokens(
    bars: DataFrame, tolerance: float = 0.0001, min_days: int = 10, min_share: float = 0.9, min_price: float = 0.0001
) -> DataFrame:
    """(token_name, main_name, days, group_tokens) of each token that shares its history with another one.

    A token's day has its highest high and lowest low; days with a price below ``min_price`` don't count.
    Two tokens share a history when at least ``min_share`` of their common days match, ``min_days`` or more
    of them being common; highs and lows match within ``tolerance``.  Linked tokens form a group, named
    after the one with the most days (of several, the first by code points).

    Tokens whose days are all equal are taken together first, so that any number of exact copies costs one
    token's comparisons.  The others meet only where date and rough price agree.
    """
    days = reuse_once(
        bars.groupBy("token_name", "date").agg(F.max("high").alias("high"), F.min("low").alias("low"))
        .where((F.col("high") >= min_price) & (F.col("low") >= min_price)))
    # sums of two hashes over all days tell histories apart, whatever the order of the days
    digests = [F.sum(F.xxhash64(F.lit(salt), "date", "high", "low").cast("decimal(38,0)")).alias(f"digest{salt}") for salt in (1, 2)]
    tokens = reuse_once(days.groupBy("token_name").agg(F.count(F.lit(1)).alias("days"), *digests))
    alike = tokens.where(F.col("days") >= min_days).groupBy("days", "digest1", "digest2").agg(F.min("token_name").alias("first"))
    copies = reuse_once(tokens.join(alike, ["days", "digest1", "digest2"]).select("token_name", "first", "days"))
    own_days = reuse_once(days.join(copies.where("token_name = first").select("token_name"), "token_name", "left_semi"))

    # prices that match lie in one cell or on both sides of an edge: the second token looks there too
    reach = -math.log1p(-tolerance) * 1.01
    near = lambda price: F.explode(F.array_distinct(F.array(_cell(price, -reach), _cell(price, reach))))
    a = own_days.select("date", F.col("token_name").alias("a"), F.col("high").alias("high_a"), F.col("low").alias("low_a"), _cell("high").alias("high_cell"), _cell("low").alias("low_cell"))
    b = own_days.select("date", F.col("token_name").alias("b"), F.col("high").alias("high_b"), F.col("low").alias("low_b"), near("high").alias("high_cell")).withColumn("low_cell", near("low_b"))
    exact = F.lit(tolerance).cast("decimal(10,8)")
    match = lambda x, y: F.abs(F.col(x) - F.col(y)) <= F.greatest(x, y) * exact
    matching = (
        a.join(b, ["date", "high_cell", "low_cell"]).where((F.col("a") < F.col("b")) & match("high_a", "high_b") & match("low_a", "low_b"))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("matching")).where(F.col("matching") >= math.ceil(min_days * min_share))
    )
    common = (
        matching.join(own_days.select(F.col("token_name").alias("a"), "date"), "a")
        .join(own_days.select(F.col("token_name").alias("b"), "date"), ["b", "date"])
        .groupBy("a", "b", "matching").agg(F.count(F.lit(1)).alias("common"))
    )
    sharing = common.where((F.col("common") >= min_days) & (F.col("matching") >= F.col("common") * F.lit(min_share).cast("decimal(4,3)")))
    linked = components(sharing.select("a", "b")).withColumnRenamed("id", "first")
    members = copies.join(linked, "first", "left").select("token_name", "days", F.coalesce("component", "first").alias("group"))
    groups = members.groupBy("group").agg(
        F.min(F.struct(-F.col("days"), "token_name"))["token_name"].alias("main_name"), F.count(F.lit(1)).alias("group_tokens")).where("group_tokens > 1")
    return members.join(groups, "group").select("token_name", "main_name", "days", "group_tokens")
