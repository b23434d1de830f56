"""Plans that split hot keys must give exactly the rows of the simple plans."""

import os
from collections import Counter

from pyspark.sql import functions as F
from pricebars.operators.daily import daily_prices
from pricebars.operators.reports import (
    rolling_risk_categories,
    eligible_tokens,
    token_volatility_stats,
    volatility_index,
    volatility_quartiles,
)
from pricebars.operators.rollups import monthly_summary
from pricebars.operators.sequence import ntile_within, quantile_group, with_global_position


def _raw(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "loaded_prices.parquet"))


def test_hot_tokens_split_by_position_match_window(spark, data_dir):
    raw = _raw(spark, data_dir)
    for window in (7, 30):
        plain = Counter(daily_prices(raw, window=window, hot_token_rows=None).collect())
        split = Counter(daily_prices(raw, window=window, hot_token_rows=300, chunk_rows=41).collect())
        assert plain == split


def test_every_token_hot_with_tiny_chunks(spark, data_dir):
    raw = _raw(spark, data_dir).where(F.col("token_name") == "Sandora_Realms")
    plain = Counter(daily_prices(raw, hot_token_rows=None).collect())
    split = Counter(daily_prices(raw, hot_token_rows=0, chunk_rows=3).collect())
    assert plain == split and sum(plain.values()) > 100


def test_a_token_of_over_a_million_bars_is_split_by_default(spark):
    price = F.lit(1).cast("decimal(20,8)")
    raw = spark.range(1_000_001).select(
        "id", F.lit("Hot").alias("token_name"), F.expr("date_add(date'2000-01-01', cast(id % 9000 as int))").alias("date"),
        *[price.alias(name) for name in ("open", "high", "low", "close")], F.lit(1).cast("long").alias("volume"), F.lit("USD").alias("currency"))
    assert "_chunk" in daily_prices(raw)._jdf.queryExecution().optimizedPlan().toString()


def test_global_position_is_a_dense_total_order(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("k"), F.col("id"))
    positioned, total = with_global_position(df, [F.col("k"), F.col("id")])
    rows = positioned.orderBy("_pos").collect()
    assert total == 5000
    assert [r["_pos"] for r in rows] == list(range(5000))
    assert [(r["k"], r["id"]) for r in rows] == sorted((r["k"], r["id"]) for r in rows)


def test_quantile_groups_equal_ntile(spark):
    for n in range(1, 41):
        df = spark.range(0, n)
        got = [r[0] for r in df.select(quantile_group(F.col("id"), n, 4)).orderBy("id").collect()]
        size, extra = divmod(n, 4)
        expected = []
        for group in range(4):
            expected += [group + 1] * (size + (1 if group < extra else 0))
        assert got == expected, n


def test_distributed_quartiles_match_single_task(spark, data_dir):
    monthly = monthly_summary(daily_prices(_raw(spark, data_dir)))
    eligible = eligible_tokens(token_volatility_stats(monthly))
    assert Counter(volatility_quartiles(eligible).collect()) == Counter(
        volatility_quartiles(eligible, single_task_rows=0).collect()
    )


def test_rolling_quartiles_split_by_position_match_window(spark, data_dir):
    monthly = monthly_summary(daily_prices(_raw(spark, data_dir)))
    plain = Counter(rolling_risk_categories(monthly).collect())
    split = Counter(rolling_risk_categories(monthly, single_task_rows=0).collect())
    assert plain == split and sum(plain.values()) > 100


def test_ntile_within_groups_of_every_size(spark):
    # Group g holds g rows (1 to 40), so every remainder of a 4-way cut occurs.
    df = spark.range(1, 41).select(F.col("id").alias("g")).select(
        "g", F.explode(F.sequence(F.lit(1), F.col("g"))).alias("v")
    )
    order = [F.col("v").desc()]
    window = {(r.g, r.v): r.q for r in ntile_within(df, "g", order, 4, "q", single_task_rows=10**9).collect()}
    split = {(r.g, r.v): r.q for r in ntile_within(df, "g", order, 4, "q", single_task_rows=0).collect()}
    assert window == split and len(window) == 820
