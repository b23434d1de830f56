"""Worked examples: small hand-built inputs with values computed by hand."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricebars.operators.cleaning import clean_landed_rows, kept_bars, rejected_rows, tag_landed_rows
from pricebars.operators.daily import daily_prices
from pricebars.operators.reports import crash_recovery, volatility_index, volume_retention
from pricebars.operators.rollups import monthly_summary, weekly_summary
from pricebars.schema import RAW_SCHEMA

D = Decimal


def _bars(spark, token, rows):
    data = [
        (i + 1, token, date.fromisoformat(day), D(o), D(h), D(lo), D(c), v, "USD", None)
        for i, (day, o, h, lo, c, v) in enumerate(rows)
    ]
    return spark.createDataFrame(data, RAW_SCHEMA)


# One token with gaps, a zero close, a zero open and a week spanning New Year.
SERIES = [
    ("2020-12-30", "10", "12", "9", "11", 100),
    ("2020-12-31", "11", "13", "10", "12", 201),
    ("2021-01-01", "12", "12", "8", "9", 0),
    ("2021-01-03", "9", "10", "0", "0", 50),
    ("2021-01-04", "0", "4", "0", "3", 10),
    ("2021-01-05", "3", "7", "3", "6", 21),
    ("2021-01-20", "6", "6", "4", "5", 30),
    ("2021-01-21", "5", "5", "1", "2", 41),
]


def _s(value):
    return None if value is None else format(value.normalize(), "f") if isinstance(value, Decimal) else value


def test_daily_table(spark):
    daily = daily_prices(_bars(spark, "T", SERIES)).orderBy("date").collect()
    got = [
        tuple(_s(r[c]) for c in ("daily_volatility_pct", "price_change", "price_change_pct", "rolling_7d_avg_close", "rolling_7d_volume"))
        for r in daily
    ]
    assert got == [
        ("30", None, None, "11", "100"),
        ("27.2727", "1", "9.0909", "11.5", "301"),
        ("33.3333", "-3", "-25", "10.66666667", "301"),
        ("111.1111", "-9", "-100", "8", "351"),
        (None, "3", None, "7", "361"),
        ("133.3333", "3", "100", "6.83333333", "382"),
        ("33.3333", "-1", "-16.6667", "6.57142857", "412"),
        ("80", "-3", "-60", "5.28571429", "353"),
    ]


def test_weekly_table(spark):
    weekly = weekly_summary(daily_prices(_bars(spark, "T", SERIES))).orderBy("week_start").collect()
    got = [tuple(_s(v) for v in list(r)[1:]) for r in weekly]
    assert got == [
        (date(2020, 12, 28), "8", "0", "13", "351", "88", "50.4293", "33.3333", 4),
        (date(2021, 1, 4), "4.5", "0", "7", "31", "16", "133.3333", None, 2),
        (date(2021, 1, 18), "3.5", "1", "6", "71", "36", "56.6667", "0", 2),
    ]


def test_monthly_table(spark):
    monthly = monthly_summary(daily_prices(_bars(spark, "T", SERIES))).orderBy("month_start").collect()
    got = [tuple(_s(v) for v in list(r)[1:]) for r in monthly]
    assert got == [
        (date(2020, 12, 1), "11.5", "9", "13", "301", "151", "28.6364", "30", 2, "11", "12", "9.0909"),
        (date(2021, 1, 1), "4.16666667", "0", "12", "152", "25", "78.2222", "133.3333", 6, "9", "2", "-77.7778"),
    ]


def _monthly(spark, rows):
    """Monthly rows: (token, 'YYYY-MM', avg_close, total_volume, avg_vol, max_vol, return)."""
    schema = (
        "token_name string, month_start date, avg_close decimal(20,8), total_volume decimal(22,0), "
        "avg_volatility_pct decimal(27,4), max_volatility_pct decimal(27,4), month_price_change_pct decimal(27,4)"
    )
    data = [
        (t, date.fromisoformat(m + "-01"), None if c is None else D(c), D(v), None if a is None else D(a),
         None if x is None else D(x), None if p is None else D(p))
        for t, m, c, v, a, x, p in rows
    ]
    return spark.createDataFrame(data, schema)


def test_volume_retention_ties_zero_and_rounding(spark):
    monthly = _monthly(
        spark,
        [
            ("A", "2020-11", "1", "250", None, None, None),
            ("A", "2021-01", "1", "1000", None, None, None),
            ("A", "2021-04", "1", "40", None, None, None),
            ("A", "2022-02", "1", "1", None, None, None),
            ("TIE", "2021-01", "1", "500", None, None, None),
            ("TIE", "2021-02", "1", "500", None, None, None),
            ("ZERO", "2021-01", "1", "0", None, None, None),
            ("ZERO", "2021-02", "1", "0", None, None, None),
            ("ROUND", "2021-01", "1", "10000000", None, None, None),
            ("ROUND", "2021-02", "1", "1234496", None, None, None),
        ],
    )
    got = {
        (r.token_name, str(r.month_start)[:7], str(r.peak_month)[:7]): (_s(r.volume_retention_pct), r.months_since_peak)
        for r in volume_retention(monthly).collect()
    }
    assert len(got) == 14
    assert got[("A", "2020-11", "2021-01")] == ("25", -2)
    assert got[("A", "2021-04", "2021-01")] == ("4", 3)
    assert got[("A", "2022-02", "2021-01")] == ("0.1", 13)
    assert got[("TIE", "2021-01", "2021-02")] == ("100", -1)
    assert got[("ZERO", "2021-02", "2021-01")] == (None, 1)
    assert got[("ROUND", "2021-02", "2021-01")] == ("12.34", 1)


def test_volatility_index_quartiles_and_filters(spark):
    rows = []
    for token, vols in [
        ("V1", [50, 60, 70]), ("V2", [50, 50, 50]), ("V3", [50, 50, 50]), ("V4", [30, None, None]),
        ("V5", [20, 20, 20]), ("V6", [10, 10, 10]), ("SHORT", [90, 90]), ("EMPTY", [None, None, None]),
        ("HUGE", [100000, 100000, 100000]),
    ]:
        for month, (close, vol) in zip(["2021-01", "2021-02", "2021-03"], zip(["1", "2", "4"], vols)):
            rows.append((token, month, close, "1", None if vol is None else str(vol),
                         None if vol is None else str(2 * vol), "0"))
    got = {r.token_name: r for r in volatility_index(_monthly(spark, rows)).collect()}
    assert set(got) == {"V1", "V2", "V3", "V4", "V5", "V6"}
    assert {t: r.risk_category for t, r in got.items()} == {
        "V1": "High Risk", "V2": "High Risk", "V3": "Medium-High Risk", "V4": "Medium-High Risk",
        "V5": "Medium-Low Risk", "V6": "Low Risk",
    }
    assert _s(got["V1"].avg_monthly_volatility) == "60" and _s(got["V1"].worst_day_volatility) == "140"
    assert _s(got["V4"].avg_monthly_volatility) == "30" and got["V4"].months_of_data == 3
    assert _s(got["V2"].price_std_dev) == "1.52752523"


def test_crash_recovery_classes(spark):
    rows = [
        ("C", "2021-11", "10", "1000", "-50"), ("C", "2021-12", "11", "801", "0"), ("C", "2022-01", "11", "800", "0"),
        ("C", "2022-02", "10", "900", "0"), ("C", "2022-03", "99", "9999", "0"),
        ("GAP", "2021-01", "10", "100", "-40"), ("GAP", "2021-03", "5", "10", "-35"),
        ("ZERO", "2021-01", "10", "0", "-40"), ("ZERO", "2021-02", "20", "5", "0"),
        ("EDGE", "2021-01", "10", "100", "-30"), ("EDGE", "2021-02", "20", "100", None),
        ("LAST", "2021-01", "10", "100", "-40"), ("LAST", "2021-02", "5", "100", "-60"),
        ("TIE", "2021-01", "10", "100", "-40"), ("TIE", "2021-02", "5", "50", "-40"), ("TIE", "2021-03", "6", "50", "0"),
    ]
    monthly = _monthly(spark, [(t, m, c, v, None, None, p) for t, m, c, v, p in rows])
    got = {
        (r.token_name, str(r.crash_month)[:7], r.months_after_crash): (
            _s(r.price_recovery_pct), _s(r.volume_recovery_pct), r.recovery_status
        )
        for r in crash_recovery(monthly).collect()
    }
    assert got == {
        ("C", "2021-11", 1): ("10", "80.1", "Strong Recovery"),
        ("C", "2021-11", 2): ("10", "80", "Price Recovery Only"),
        ("C", "2021-11", 3): ("0", "90", "Volume Recovery Only"),
        ("GAP", "2021-01", 2): ("-50", "10", "No Recovery"),
        ("ZERO", "2021-01", 1): ("100", None, "No Recovery"),
        ("TIE", "2021-01", 1): ("-50", "50", "No Recovery"),
        ("TIE", "2021-01", 2): ("-40", "50", "No Recovery"),
        ("TIE", "2021-02", 1): ("20", "100", "Strong Recovery"),
    }


# Made-up landed rows for the test, dirty on purpose (bad date, missing price,
# repeated row spelled differently, tiny prices, fractional volume).
LANDED = [
    ("prices/Alpha Coin-X.csv", "2021-01-01", "1", "2", "0.5", "1.5", "100", "usd", None),
    ("prices/Alpha Coin-X.csv", "2021-01-01", "1.0", "2", "0.5", "1.5", "100", " USD ", None),
    ("prices/Alpha Coin-X.csv", "junk", "1", "2", "0.5", "1.5", "100", "USD", None),
    ("prices/Alpha Coin-X.csv", "2021-01-02", "N/A", "2", "0.5", "1.5", "100", "USD", None),
    ("prices/Alpha Coin-X.csv", "2021-01-03", "1", "2", "0.5", "1.5", "", "USD", None),
    ("prices/Alpha Coin-X.csv", "2021-01-03", "1", "2", "0.5", "1.5", "0", "USD", None),
    ("prices/Alpha Coin-X.csv", "2021-01-04", "4e-9", "2", "4e-9", "5e-9", "7.9", "USD", None),
    ("prices/b+c.v2.csv", "2021-01-01", "10", "21", "9", "20", "5", "eur", None),
]
LANDED_SCHEMA = "path string, date string, open string, high string, low string, close string, volume string, currency string, marketcap string"


def test_cleaning_rules(spark):
    got = sorted(
        (r.token_name, str(r.date), _s(r.open), _s(r.high), _s(r.low), _s(r.close), r.volume, r.currency)
        for r in clean_landed_rows(spark.createDataFrame(LANDED, LANDED_SCHEMA)).collect()
    )
    assert got == [
        ("Alpha_Coin_X", "2021-01-01", "1", "2", "0.5", "1.5", 100, "USD"),
        ("Alpha_Coin_X", "2021-01-03", "1", "2", "0.5", "1.5", 0, "USD"),
        ("Alpha_Coin_X", "2021-01-03", "1", "2", "0.5", "1.5", 0, "USD"),
        ("Alpha_Coin_X", "2021-01-04", "0", "2", "0", "0.00000001", 7, "USD"),
        ("b+c.v2", "2021-01-01", "10", "21", "9", "20", 5, "EUR"),
    ]


def test_price_too_large_fails_the_load(spark):
    rows = [("prices/X.csv", "2021-01-01", "1e13", "1", "1", "1", "1", "USD", None)]
    with pytest.raises(Exception):
        clean_landed_rows(spark.createDataFrame(rows, LANDED_SCHEMA)).collect()


def test_non_numeric_price_fails_the_load(spark):
    rows = [("prices/X.csv", "2021-01-01", "abc", "1", "1", "1", "1", "USD", None)]
    with pytest.raises(Exception):
        clean_landed_rows(spark.createDataFrame(rows, LANDED_SCHEMA)).where(F.col("open").isNotNull()).collect()


def test_rows_dropped_earlier_never_fail_on_a_bad_price(spark):
    # Made-up rows: a bad day, then a missing close, each with a non-numeric open.
    rows = [
        ("prices/X.csv", "2021-02-30", "abc", "1", "1", "1", "1", "USD", None),
        ("prices/X.csv", "2021-01-02", "abc", "1", "1", "NA", "1", "USD", None),
        ("prices/X.csv", "2021-01-03", "1", "1", "1", "1", "1", "USD", None),
    ]
    got = clean_landed_rows(spark.createDataFrame(rows, LANDED_SCHEMA)).collect()
    assert [str(r.date) for r in got] == ["2021-01-03"]


def test_tagging_agrees_on_rows_dropped_before_a_bad_price(spark):
    # Made-up rows: a bad day, then a missing close, each with a non-numeric open.
    rows = [
        ("prices/X.csv", "2021-02-30", "abc", "1", "1", "1", "1", "USD", None),
        ("prices/X.csv", "2021-01-02", "abc", "1", "1", "NA", "1", "USD", None),
        ("prices/X.csv", "2021-01-03", "1", "1", "1", "1", "1", "USD", None),
    ]
    tagged = tag_landed_rows(spark.createDataFrame(rows, LANDED_SCHEMA))
    assert sorted((r.date, r.reason) for r in rejected_rows(tagged).collect()) == [
        ("2021-01-02", "missing_price"),
        ("2021-02-30", "bad_date"),
    ]
    assert [str(r.date) for r in kept_bars(tagged).collect()] == ["2021-01-03"]


def test_tagging_fails_on_a_bad_price_of_a_kept_row(spark):
    rows = [("prices/X.csv", "2021-01-01", "abc", "1", "1", "1", "1", "USD", None)]
    with pytest.raises(Exception):
        rejected_rows(tag_landed_rows(spark.createDataFrame(rows, LANDED_SCHEMA))).collect()
