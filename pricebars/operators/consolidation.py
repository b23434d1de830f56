"""Several files for one token day: one bar from all of them, and re-sent files against their originals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.functions import PRICE, VOLUME_SUM, volume_decimal

PRICES = ("open", "high", "low", "close")
#: A re-sent file's name ends like this.
RESENT = r" \([0-9]+\)\.csv$"


def consolidated_bars(bars: DataFrame, files: DataFrame) -> DataFrame:
    """One bar for each token day among ``bars``, which carry ``path`` and ``bar_time``.

    Only the file that landed last counts for a day (of those that landed together, the greatest path;
    a file missing from ``files`` landed first).  Its snapshots of the day give the first open, the last
    close, the highest high, the lowest low, the sum of volumes, the smallest known currency and their
    number.  At one time of day the smallest open and the largest close count.

    Snapshots collapse to one row for each file and day before files are compared.
    """
    of_file = bars.groupBy("token_name", "date", "path").agg(
        F.min(F.struct("bar_time", "open"))["open"].alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max(F.struct("bar_time", "close"))["close"].alias("close"), F.sum(volume_decimal(F.col("volume"))).cast(VOLUME_SUM).alias("volume"),
        F.min("currency").alias("currency"), F.count(F.lit(1)).alias("snapshots"))
    bar = F.struct(*PRICES, "volume", "currency", "snapshots")
    latest = F.max_by(bar, F.struct(F.col("landed_at").isNotNull(), "landed_at", "path"))
    return (
        of_file.join(files.select("path", "landed_at"), "path", "left")
        .groupBy("token_name", "date").agg(latest.alias("bar"))
        .select("token_name", "date", *(F.col(f"bar.{name}").cast(PRICE).alias(name) for name in PRICES), "bar.volume", "bar.currency", "bar.snapshots")
    )


def resent_files(bars: DataFrame, files: DataFrame) -> DataFrame:
    """Each re-sent file among ``files`` with its original and the days they share, differ in or have alone.

    A re-sent file is named like its original with `` (1)`` or another number before ``.csv``.  Two days
    are the same when both files hold the same open, high, low and close rows, each equally often.  One
    pass counts rows of both files with opposite signs, so no day is ever gathered in one place.
    """
    original = F.concat(F.regexp_replace("path", RESENT, ""), F.lit(".csv"))
    known = files.select(F.col("path").alias("original_path"))
    pairs = (
        files.where(F.col("path").rlike(RESENT)).select("path", original.alias("wanted"))
        .join(known, F.col("wanted") == F.col("original_path"), "left").select(F.col("path").alias("resent_path"), "original_path")
    )
    sides = pairs.select("resent_path", F.col("resent_path").alias("path"), F.lit(1).alias("side")).unionByName(
        pairs.where(F.col("original_path").isNotNull()).select("resent_path", F.col("original_path").alias("path"), F.lit(-1).alias("side")))
    rows = bars.groupBy("path", "date", *PRICES).agg(F.count(F.lit(1)).alias("rows")).join(sides, "path")
    differences = rows.groupBy("resent_path", "date", *PRICES).agg(
        F.sum(F.col("rows") * F.col("side")).alias("more"), F.max("side").alias("newest"), F.min("side").alias("oldest"))
    days = differences.groupBy("resent_path", "date").agg(
        F.max(F.col("more") != 0).alias("changed"), (F.max("newest") == 1).alias("in_new"), (F.min("oldest") == -1).alias("in_old"))
    count = lambda condition, name: F.count_if(condition).alias(name)
    both = F.col("in_new") & F.col("in_old")
    counted = days.groupBy("resent_path").agg(
        count(both & ~F.col("changed"), "days_same"), count(both & F.col("changed"), "days_changed"),
        count(~F.col("in_old"), "days_new"), count(~F.col("in_new"), "days_missing"))
    return pairs.join(counted, "resent_path", "left").select(
        F.col("resent_path").alias("path"), "original_path",
        *(F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("days_same", "days_changed", "days_new", "days_missing")))
