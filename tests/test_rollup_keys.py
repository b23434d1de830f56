"""The month's first and last close at the edges of the day and price ranges."""

import datetime as dt
from decimal import Decimal

from pricebars.operators.daily import with_daily_range
from pricebars.operators.rollups import monthly_summary
from pricebars.schema import RAW_SCHEMA

BIGGEST = Decimal("999999999999.99999999")


def _bar(i, token, day, close):
    price = Decimal(close)
    return (i, token, day, price, price, price, price, 1, "USD", dt.datetime(2024, 1, 1))


# Made-up bars: days before 1970 and near the end of the calendar, the largest
# and smallest representable closes, zero and a negative close, and two bars on
# the first and on the last day of a month.
BARS = [
    _bar(1, "old", dt.date(1, 1, 5), "3"),
    _bar(2, "old", dt.date(1, 1, 5), "2"),
    _bar(3, "old", dt.date(1, 1, 20), str(BIGGEST)),
    _bar(4, "far", dt.date(9999, 12, 1), str(-BIGGEST)),
    _bar(5, "far", dt.date(9999, 12, 31), "0"),
    _bar(6, "far", dt.date(9999, 12, 31), "0.00000001"),
    _bar(7, "epoch", dt.date(1969, 12, 31), "-1.5"),
    _bar(8, "epoch", dt.date(1969, 12, 1), "7.25"),
]


def test_first_and_last_close(spark):
    raw = spark.createDataFrame(BARS, RAW_SCHEMA)
    got = {r["token_name"]: (r["month_open_close"], r["month_close_close"])
           for r in monthly_summary(with_daily_range(raw)).collect()}
    assert got == {
        "old": (Decimal("2"), BIGGEST),
        "far": (-BIGGEST, Decimal("0.00000001")),
        "epoch": (Decimal("7.25"), Decimal("-1.5")),
    }
