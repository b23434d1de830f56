"""Raw-table audits and summaries against pandas restatements, on the odd tables."""

import os
from collections import Counter

import pandas as pd
import pytest

from pricebars import jobs


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    for candidate in (os.path.join(data_dir, "odd"), os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")):
        if os.path.isdir(candidate):
            return candidate
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def raw(odd_dir):
    return pd.read_parquet(os.path.join(odd_dir, "loaded_prices.parquet"))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_duplicate_bars(spark, odd_dir, raw):
    sizes = raw.groupby(["token_name", "date"]).size()
    expected = Counter((t, d, n) for (t, d), n in sizes.items() if n >= 2)
    assert _rows(jobs.duplicate_bar_audit(spark, odd_dir)) == expected


def test_token_coverage(spark, odd_dir, raw):
    got = {r.token_name: r for r in jobs.token_coverage(spark, odd_dir).collect()}
    for token, g in raw.groupby("token_name"):
        r = got[token]
        days = pd.to_datetime(g["date"])
        assert r.bar_rows == len(g) and r.distinct_days == g["date"].nunique()
        assert r.months == days.dt.to_period("M").nunique()
        assert r.missing_days == (days.max() - days.min()).days + 1 - g["date"].nunique()


def test_price_gaps(spark, odd_dir, raw):
    expected = Counter()
    for token, g in raw.groupby("token_name"):
        days = sorted(set(g["date"]))
        for a, b in zip(days, days[1:]):
            if (b - a).days > 1:
                expected[(token, a, b, (b - a).days - 1)] += 1
    assert _rows(jobs.price_gap_audit(spark, odd_dir)) == expected


def test_repeated_loads(spark, odd_dir, raw):
    cols = ["token_name", "date", "open", "high", "low", "close", "volume", "currency"]
    groups = raw.fillna({"currency": "\x00"}).groupby(cols, dropna=False)
    copies = groups.agg(n=("id", "size"), first=("loaded_at", "min"), last=("loaded_at", "max")).reset_index()
    copies = copies[copies["n"] >= 2]
    expected = {
        t: (len(g), int((g["n"] - 1).sum()), g["first"].min(), g["last"].max()) for t, g in copies.groupby("token_name")
    }
    got = {r.token_name: (r.copy_groups, r.extra_rows, pd.Timestamp(r.first_loaded), pd.Timestamp(r.last_loaded))
           for r in jobs.repeated_load_audit(spark, odd_dir).collect()}
    assert got == expected


def test_currency_mix(spark, odd_dir, raw):
    expected = {}
    for token, g in raw.groupby("token_name"):
        values = sorted(set(g["currency"].dropna()))
        nulls = int(g["currency"].isna().sum())
        if len(values) > 1 or nulls:
            expected[token] = (values, nulls, len(g))
    got = {r.token_name: (list(r.currencies), r.null_rows, r.rows) for r in jobs.currency_mix_report(spark, odd_dir).collect()}
    assert got == expected


def test_zero_and_inconsistent_prices(spark, odd_dir, raw):
    zero = {r.token_name: (r.zero_open_rows, r.zero_close_rows, r.all_zero_rows, r.rows)
            for r in jobs.zero_price_audit(spark, odd_dir).collect()}
    for token, g in raw.groupby("token_name"):
        zo, zc = int((g["open"] == 0).sum()), int((g["close"] == 0).sum())
        allz = int(((g["open"] == 0) & (g["high"] == 0) & (g["low"] == 0) & (g["close"] == 0)).sum())
        if zo or zc:
            assert zero[token] == (zo, zc, allz, len(g))
        else:
            assert token not in zero
    bad = {r.token_name: (r.high_below_low, r.open_outside, r.close_outside, r.negative)
           for r in jobs.ohlc_consistency_audit(spark, odd_dir).collect()}
    for token, g in raw.groupby("token_name"):
        counts = (
            int((g["high"] < g["low"]).sum()),
            int(((g["open"] < g["low"]) | (g["open"] > g["high"])).sum()),
            int(((g["close"] < g["low"]) | (g["close"] > g["high"])).sum()),
            int((g[["open", "high", "low", "close"]].min(axis=1) < 0).sum()),
        )
        assert bad.get(token, (0, 0, 0, 0)) == counts


def test_load_runs(spark, odd_dir, raw):
    got = {pd.Timestamp(r.loaded_at): (r.rows, r.tokens, r.min_id, r.max_id) for r in jobs.load_run_history(spark, odd_dir).collect()}
    for loaded_at, g in raw.groupby("loaded_at"):
        assert got[pd.Timestamp(loaded_at)] == (len(g), g["token_name"].nunique(), g["id"].min(), g["id"].max())
    assert len(got) == raw["loaded_at"].nunique()


def test_approx_distinct_tokens_within_five_percent(spark, odd_dir, raw):
    months = pd.to_datetime(raw["date"]).dt.to_period("M")
    exact = raw.groupby(months)["token_name"].nunique()
    got = {r.month_start.strftime("%Y-%m"): r.approx_tokens for r in jobs.approx_distinct_tokens_by_month(spark, odd_dir).collect()}
    assert len(got) == len(exact)
    for period, n in exact.items():
        assert abs(got[str(period)] - n) <= 0.05 * n
