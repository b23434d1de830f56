"""Maximum drawdown against a row-by-row restatement, on both physical plans."""

import datetime as dt
import os
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from pricebars.operators.drawdown import DRAWDOWN_COLUMNS, max_drawdown
from pricebars.schema import RAW_SCHEMA
from tests.helpers import bag

D = dt.date


def _bar_key(row):
    # BAR_ORDER with NULL currency first.
    return (row["date"], row["close"], row["open"], row["high"], row["low"], row["volume"],
            (row["currency"] is not None, row["currency"] or ""))


def _brute_force(rows):
    """One pass per token in bar order, as the report is defined."""
    by_token = {}
    for row in rows:
        by_token.setdefault(row["token_name"], []).append(row)
    result = []
    for token, bars in by_token.items():
        bars.sort(key=_bar_key)
        peak_close, peak_day, best = None, None, None
        for bar in bars:
            if peak_close is None or bar["close"] > peak_close:
                peak_close, peak_day = bar["close"], bar["date"]
            drawdown = None
            if peak_close != 0:
                drawdown = ((bar["close"] - peak_close) * 100 / peak_close).quantize(
                    Decimal("0.0001"), rounding=ROUND_HALF_UP
                )
            candidate = (drawdown is None, drawdown if drawdown is not None else Decimal(0))
            if best is None or candidate < best[0]:
                best = (candidate, bar, peak_close, peak_day, drawdown)
        _, trough, peak, peak_on, drawdown = best
        recovery = None
        if drawdown is not None and drawdown < 0:
            later = [b["date"] for b in bars if b["date"] > trough["date"] and b["close"] >= peak]
            recovery = min(later) if later else None
        result.append((
            token, peak_on, peak, trough["date"], trough["close"], drawdown,
            (trough["date"] - peak_on).days, recovery,
            (recovery - trough["date"]).days if recovery else None,
        ))
    return result


def _bar(i, token, day, close, currency="USD", volume=10):
    price = Decimal(close)
    return (i, token, day, price, price, price, price, volume, currency, dt.datetime(2024, 1, 1))


# Made-up bars covering the awkward cases: a tied trough, a recovery at exactly
# the peak close, a token that never falls, one that never recovers, zero
# closes before the first positive one, two bars on one day and a NULL currency.
BARS = [
    _bar(1, "tie", D(2021, 1, 1), "10"),
    _bar(2, "tie", D(2021, 1, 2), "5"),
    _bar(3, "tie", D(2021, 1, 3), "10"),
    _bar(4, "tie", D(2021, 1, 4), "5"),
    _bar(5, "tie", D(2021, 1, 5), "12"),
    _bar(6, "rise", D(2021, 1, 1), "1"),
    _bar(7, "rise", D(2021, 1, 2), "2"),
    _bar(8, "rise", D(2021, 1, 3), "3"),
    _bar(9, "sink", D(2021, 1, 1), "8"),
    _bar(10, "sink", D(2021, 1, 4), "4"),
    _bar(11, "sink", D(2021, 1, 9), "2.5"),
    _bar(12, "zero", D(2021, 1, 1), "0"),
    _bar(13, "zero", D(2021, 1, 2), "0"),
    _bar(14, "zero", D(2021, 1, 3), "3"),
    _bar(15, "zero", D(2021, 1, 4), "1"),
    _bar(16, "same_day", D(2021, 2, 1), "7", currency=None),
    _bar(17, "same_day", D(2021, 2, 1), "9"),
    _bar(18, "same_day", D(2021, 2, 2), "6"),
    _bar(19, "same_day", D(2021, 2, 3), "9.00000001", volume=0),
    _bar(20, "all_zero", D(2021, 3, 1), "0"),
    _bar(21, "all_zero", D(2021, 3, 2), "0"),
    _bar(22, "one", D(2021, 3, 1), "0.00000001"),
]


@pytest.mark.parametrize("hot_token_rows,chunk_rows", [(None, 1), (0, 2), (2, 3)])
def test_made_up_bars(spark, hot_token_rows, chunk_rows):
    raw = spark.createDataFrame(BARS, RAW_SCHEMA)
    got = max_drawdown(raw, hot_token_rows=hot_token_rows, chunk_rows=chunk_rows)
    assert tuple(got.columns) == DRAWDOWN_COLUMNS
    expected = _brute_force([r.asDict() for r in raw.collect()])
    assert bag(got.collect()) == bag(expected)
    by_token = {r["token_name"]: r for r in got.collect()}
    assert by_token["tie"]["trough_date"] == D(2021, 1, 2) and by_token["tie"]["recovery_date"] == D(2021, 1, 3)
    assert by_token["rise"]["max_drawdown_pct"] == 0 and by_token["rise"]["recovery_date"] is None
    assert by_token["sink"]["recovery_days"] is None and by_token["sink"]["max_drawdown_pct"] == Decimal("-68.75")
    assert by_token["all_zero"]["max_drawdown_pct"] is None


def test_stored_bars_match_row_by_row(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.01", "loaded_prices.parquet"))
    expected = bag(_brute_force([r.asDict() for r in raw.collect()]))
    assert bag(max_drawdown(raw).collect()) == expected
    split = Counter(max_drawdown(raw, hot_token_rows=300, chunk_rows=41).collect())
    assert bag(split.elements()) == expected
