"""Groups of tokens by when in their life they trade."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.functions import volume_decimal
from pricebars.operators.sequence import reuse_once


def volume_shares(raw: DataFrame, parts: int = 10) -> DataFrame:
    """(token_name, shares): the share of a token's volume in each of ``parts`` equal parts of its life.

    A life runs from the first to the last date, both included.  Tokens without volume are left out.
    Rows collapse to one for each token and date first.
    """
    days = raw.groupBy("token_name", "date").agg(F.sum(volume_decimal(F.col("volume"))).alias("volume"))
    life = Window.partitionBy("token_name")
    first, last = F.min("date").over(life), F.max("date").over(life)
    part = F.floor(F.lit(parts) * F.date_diff("date", first) / (F.date_diff(last, first) + 1))
    volumes = [F.sum(F.when(F.col("part") == i, F.col("volume")).otherwise(0)).cast("double") for i in range(parts)]
    total = F.sum("volume")
    return (
        days.withColumn("part", part).groupBy("token_name")
        .agg(total.alias("total"), F.array(*volumes).alias("volumes")).where("total > 0")
        .select("token_name", F.transform("volumes", lambda v: v / F.col("total").cast("double")).alias("shares"))
    )


def volume_lifecycle_groups(raw: DataFrame, groups: int = 4, starts: int = 8) -> DataFrame:
    """:func:`volume_shares` with ``token_group``, 1 for the tokens that trade earliest in their life.

    The groups are those of k-means, the best of ``starts`` runs from different centres, each run until
    its centres rest.  With fewer different shares than groups, equal shares form a group.
    """
    shares = reuse_once(volume_shares(raw))
    different = shares.select("shares").distinct().limit(groups).count()
    if different < groups:
        grouped = shares.withColumn("cluster", F.col("shares"))
    else:
        points = shares.withColumn("features", array_to_vector("shares"))
        runs = [KMeans(k=groups, seed=seed, maxIter=300, tol=1e-9, predictionCol="cluster").fit(points) for seed in range(starts)]
        grouped = min(runs, key=lambda run: run.summary.trainingCost).transform(points).drop("features")
    lateness = F.aggregate(F.transform("shares", lambda share, i: share * (i + 1)), F.lit(0.0), lambda a, b: a + b)
    centres = grouped.groupBy("cluster").agg(F.avg(lateness).alias("lateness"))
    # one row for each group
    numbers = centres.select("cluster", F.row_number().over(Window.orderBy("lateness", "cluster")).alias("token_group"))
    return grouped.join(F.broadcast(numbers), "cluster").select("token_name", "shares", "token_group")
