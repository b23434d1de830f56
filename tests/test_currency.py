"""Dominant currency per token and the single-currency monthly table, on made-up rows."""

import datetime as dt
from decimal import Decimal

from pricebars.operators.daily import with_daily_range
from pricebars.operators.rollups import dominant_currencies, monthly_summary, single_currency_monthly
from pricebars.schema import RAW_SCHEMA


def _bar(i, token, day, close, currency):
    price = Decimal(close)
    return (i, token, dt.date(2022, 1, day), price, price, price, price, 100, currency, dt.datetime(2024, 1, 1))


# Made-up bars: a tie between EUR and USD, missing currencies written as NULL
# and as the text NaN, and a token with no known currency at all.
BARS = [
    _bar(1, "tie", 1, "1", "USD"),
    _bar(2, "tie", 2, "2", "EUR"),
    _bar(3, "tie", 3, "4", None),
    _bar(4, "mixed", 1, "10", "USDT"),
    _bar(5, "mixed", 2, "20", "USDT"),
    _bar(6, "mixed", 3, "1000", "EUR"),
    _bar(7, "mixed", 4, "30", "NaN"),
    _bar(8, "unknown", 1, "5", None),
    _bar(9, "unknown", 2, "7", "NaN"),
]


def test_dominant_currency_and_kept_rows(spark):
    raw = spark.createDataFrame(BARS, RAW_SCHEMA)
    dominant = {r["token_name"]: r["quote_currency"] for r in dominant_currencies(raw).collect()}
    assert dominant == {"tie": "EUR", "mixed": "USDT"}
    rows = {r["token_name"]: r for r in single_currency_monthly(with_daily_range(raw)).collect()}
    assert rows["tie"]["quote_currency"] == "EUR" and rows["tie"]["trading_days"] == 2
    assert rows["tie"]["month_open_close"] == Decimal("2")
    assert rows["mixed"]["trading_days"] == 3 and rows["mixed"]["avg_close"] == Decimal("20")
    assert rows["unknown"]["quote_currency"] is None and rows["unknown"]["trading_days"] == 2
    plain = {r["token_name"]: r for r in monthly_summary(with_daily_range(raw)).collect()}
    assert rows["unknown"]["avg_close"] == plain["unknown"]["avg_close"]
