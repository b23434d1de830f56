"""Report roll-ups against pandas restatements of their definitions."""

import math
import os
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from pricebars import jobs
from pricebars.operators.findings import market_volume_concentration


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _round2(x):
    return Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _report(spark, tables, name):
    return getattr(jobs, name)(spark, tables).toPandas()


def test_retention_curve_and_headline(spark, tables):
    ret = _report(spark, tables, "volume_retention_report")
    got = {r.months_since_peak: r for r in jobs.retention_curve(spark, tables).collect()}
    for months, g in ret.groupby("months_since_peak"):
        values = [v for v in g["volume_retention_pct"] if v is not None and not (isinstance(v, float) and math.isnan(v))]
        mean = _round2(sum(values) / len(values)) if values else None
        r = got[months]
        assert (r.report_rows, r.tokens, r.mean_retention_pct) == (len(g), g["token_name"].nunique(), mean)
    first = ret.groupby("token_name")["peak_month"].min().rename("first_peak")
    at3 = ret.join(first, on="token_name")
    at3 = at3[(at3["peak_month"] == at3["first_peak"]) & (at3["months_since_peak"] == 3)]
    got3 = {r.token_name: r.volume_retention_pct for r in jobs.retention_at_three_months(spark, tables).collect()}
    assert got3 == dict(zip(at3["token_name"], at3["volume_retention_pct"]))
    head = jobs.retention_headline(spark, tables).first()
    measured = [v for v in got3.values() if v is not None]
    assert head.tokens_measured == len(measured)
    assert head.tokens_below_5 == sum(1 for v in measured if v < 5)


def test_recovery_and_risk_distributions(spark, tables):
    rec = _report(spark, tables, "crash_recovery_report")
    got = {(r.months_after_crash, r.recovery_status): (r.rows, r.share_pct) for r in jobs.recovery_distribution(spark, tables).collect()}
    totals = rec.groupby("months_after_crash").size()
    expected = {
        (m, s): (len(g), _round2(Decimal(len(g) * 100) / totals[m]))
        for (m, s), g in rec.groupby(["months_after_crash", "recovery_status"])
    }
    assert got == expected
    idx = _report(spark, tables, "volatility_index_report")
    dist = {r.risk_category: (r.tokens, r.min_volatility, r.max_volatility) for r in jobs.risk_distribution(spark, tables).collect()}
    assert dist == {c: (len(g), g["avg_monthly_volatility"].min(), g["avg_monthly_volatility"].max()) for c, g in idx.groupby("risk_category")}


def test_approx_retention_quantiles_rank_window(spark, tables):
    ret = _report(spark, tables, "volume_retention_report")
    ret = ret[ret["volume_retention_pct"].notna()]
    got = {r.months_since_peak: r for r in jobs.approx_retention_quantiles(spark, tables).collect()}
    for months, g in ret.groupby("months_since_peak"):
        values = sorted(g["volume_retention_pct"])
        n = len(values)
        r = got[months]
        assert r.rows == n
        for q, value in ((0.5, r.median_retention_pct), (0.9, r.p90_retention_pct)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_scorecard_and_market_overview(spark, tables):
    monthly = _report(spark, tables, "build_monthly_summary")
    card = {r.token_name: r for r in jobs.token_scorecard(spark, tables).collect()}
    assert set(card) == set(monthly["token_name"])
    recovery = _report(spark, tables, "crash_recovery_report")
    strong = Counter(recovery[recovery["recovery_status"] == "Strong Recovery"]["token_name"])
    for token, g in monthly.groupby("token_name"):
        crashes = [v for v in g["month_price_change_pct"] if v is not None and v < -30]
        assert card[token].months_of_data == len(g)
        assert card[token].worst_crash_pct == (_round2(min(crashes)) if crashes else None)
        assert card[token].strong_recoveries == strong.get(token, 0)
    overview = {r.month_start: r for r in jobs.market_month_overview(spark, tables).collect()}
    for month, g in monthly.groupby("month_start"):
        crashed = sum(1 for v in g["month_price_change_pct"] if v is not None and v < -30)
        r = overview[month]
        assert (r.tokens, r.crash_tokens, r.total_volume) == (len(g), crashed, sum(g["total_volume"]))


def test_volume_concentration_independent_of_salting(spark, data_dir):
    monthly = jobs.build_monthly_summary(spark, os.path.join(data_dir, "sf0.01"))
    rows = monthly.select("month_start", "token_name", "total_volume").toPandas()
    expected = {}
    for month, group in rows.groupby("month_start"):
        ranked = group.sort_values(["total_volume", "token_name"], ascending=[False, True])
        expected[month] = (len(group), int(group.total_volume.sum()), int(ranked.total_volume.head(3).sum()))
    for buckets in (1, 5, 64):
        got = {
            r.month_start: (r.tokens, int(r.total_volume), int(r.top_volume))
            for r in market_volume_concentration(monthly, top=3, salt_buckets=buckets).collect()
        }
        assert got == expected, buckets
