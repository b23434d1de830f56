"""Backtested ratings, surges, life cycles and shared histories against plain loops."""

import itertools
import os
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from math import dist

import pytest
from pyspark.sql import functions as F

from pricebars import jobs
from pricebars.operators.backtest import risk_rating_backtest
from pricebars.operators.lifecycle import volume_lifecycle_groups
from pricebars.operators.reports import volatility_index
from pricebars.operators.same_history import same_history_tokens
from pricebars.operators.surges import pump_and_dump_episodes


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path if os.path.exists(path) else pytest.skip("no such tables")


def rounded(value, places):
    return Decimal(value).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def test_ratings_use_earlier_months_only(spark, tables):
    monthly = jobs.build_monthly_summary(spark, tables).cache()
    found = {(r.month_start, r.risk_category): r for r in risk_rating_backtest(monthly).collect()}
    rows = {(r.token_name, r.month_start): r.month_price_change_pct for r in monthly.collect()}
    months = sorted({month for _, month in rows})
    for month in months[3::max(1, len(months) // 4)]:
        before = (month - timedelta(days=1)).replace(day=1)
        active = [token for token, at in rows if at == before]
        past = monthly.where((F.col("month_start") < month) & F.col("token_name").isin(active))
        tokens = defaultdict(list)
        for r in volatility_index(past).collect():
            tokens[r.risk_category].append(r.token_name)
        assert {category for at, category in found if at == month} == set(tokens)
        for category, names in tokens.items():
            row = found[month, category]
            returns = [rows[name, month] for name in names if rows.get((name, month)) is not None]
            assert (row.tokens, row.vanished, row.crashed) == (len(names), sum((n, month) not in rows for n in names), sum(r < -30 for r in returns))
            assert row.mean_return_pct == (rounded(sum(returns) / len(returns), 4) if returns else None)
    for category in {category for _, category in found}:
        value = 100.0
        for month in months:
            if (month, category) in found:
                value *= 1 + float(found[month, category].mean_return_pct or 0) / 100
                assert found[month, category].basket_value == pytest.approx(value, rel=1e-9)


def plain_episodes(raw):
    days = defaultdict(dict)
    for token, day, close, volume in raw:
        old = days[token].get(day, (close, 0))
        days[token][day] = max(old[0], close), old[1] + volume
    for token, bars in days.items():
        until = date.min
        for day in sorted(bars):
            window = lambda first, last: [(d, *bars[d]) for d in (day + timedelta(days=i) for i in range(first, last + 1)) if d in bars]
            week, month = window(-7, -1), window(-30, -1)
            low = min((close for _, close, _ in week), default=0)
            if day <= until or low <= 0 or 2 * bars[day][0] < 3 * low or bars[day][1] * len(month) <= 3 * sum(v for *_, v in month):
                continue
            peak, peak_date = bars[day][0], day
            for later, close, _ in window(1, 30):
                if close > peak:
                    peak, peak_date = close, later
                if 10 * close < 7 * peak:
                    yield token, day, peak_date, later, rounded((peak - low) * 100 / low, 2), rounded((close - peak) * 100 / peak, 2)
                    until = later
                    break


def test_collapsed_surges(spark, tables):
    raw = jobs.raw_table(spark, tables)
    expected = Counter(plain_episodes(raw.select("token_name", "date", "close", "volume").collect()))
    assert Counter(tuple(r) for r in pump_and_dump_episodes(raw).collect()) == expected


def test_a_surge_within_an_episode_is_part_of_it(spark):
    closes = {0: 1, 1: 1, 2: 2, 3: 4, 4: 2, 5: 4, 6: 1, 7: 1}  # surges on days 2, 3 and 5; collapses on days 4 and 6
    volumes = {2: 10, 3: 40, 5: 90}
    rows = [("T", date(2020, 1, 1) + timedelta(days=i), Decimal(close), volumes.get(i, 1)) for i, close in closes.items()]
    found = pump_and_dump_episodes(spark.createDataFrame(rows, "token_name string, date date, close decimal(20,8), volume long")).collect()
    assert [tuple(r) for r in found] == list(plain_episodes(rows))
    assert [(r.surge_date.day, r.peak_date.day, r.collapse_date.day) for r in found] == [(3, 4, 5), (6, 6, 7)]


def test_life_cycles(spark, tables):
    rows = defaultdict(list)
    for r in jobs.raw_table(spark, tables).select("token_name", "date", "volume").collect():
        rows[r.token_name].append((r.date, r.volume))
    shares = {}
    for token, own in rows.items():
        total, first, last = sum(v for _, v in own), min(own)[0], max(own)[0]
        if total > 0:
            tenths = [0] * 10
            for day, volume in own:
                tenths[10 * (day - first).days // ((last - first).days + 1)] += volume
            shares[token] = [v / total for v in tenths]
    found = jobs.volume_lifecycle_groups(spark, tables).collect()
    assert {r.token_name: pytest.approx(r.shares) for r in found} == shares and len(found) == len(shares)
    members = defaultdict(list)
    for r in found:
        members[r.token_group].append(r.shares)
    centres = {group: [sum(v) / len(own) for v in zip(*own)] for group, own in members.items()}
    lateness = [sum(i * v for i, v in enumerate(centres[group], 1)) for group in sorted(centres)]
    assert sorted(centres) == [1, 2, 3, 4] and lateness == sorted(lateness)
    for r in found:
        assert dist(r.shares, centres[r.token_group]) <= 1.01 * min(dist(r.shares, centre) for centre in centres.values())


def test_few_different_life_cycles(spark):
    days = [date(2020, 1, 1) + timedelta(days=i) for i in range(10)]
    rows = [(name, day, 5 if i == peak else 0) for name, peak in (("late", 9), ("early", 0), ("early too", 0), ("never", None)) for i, day in enumerate(days)]
    raw = spark.createDataFrame(rows, "token_name string, date date, volume long")
    assert {r.token_name: r.token_group for r in volume_lifecycle_groups(raw).collect()} == {"early": 1, "early too": 1, "late": 2}
    assert volume_lifecycle_groups(raw.limit(0)).collect() == []


def plain_groups(bars):
    days = defaultdict(dict)
    for token, day, high, low in bars:
        old = days[token].get(day, (high, low))
        days[token][day] = max(old[0], high), min(old[1], low)
    for own in days.values():
        for day in [day for day, prices in own.items() if min(prices) < Decimal("0.0001")]:
            del own[day]
    group = {token: {token} for token in days}
    for a, b in itertools.combinations(sorted(days), 2):
        common = days[a].keys() & days[b].keys()
        same = sum(all(10000 * abs(x - y) <= max(x, y) for x, y in zip(days[a][d], days[b][d])) for d in common) if len(common) >= 10 else 0
        if same and 10 * same >= 9 * len(common) and group[a] is not group[b]:
            group[a] |= group[b]
            for token in group[b]:
                group[token] = group[a]
    return {(t, min(g, key=lambda n: (-len(days[n]), n)), len(days[t]), len(g)) for t, g in group.items() if len(g) > 1}


def test_shared_histories(spark, tables):
    columns = ["token_name", "date", "high", "low"]
    bars = [tuple(r) for df in (jobs.raw_table(spark, tables), jobs.clean_quote_rows(spark, tables)) for r in df.select(*columns).collect()]
    found = jobs.same_history_tokens(spark, tables).collect()
    assert {tuple(r) for r in found} == plain_groups(bars) and len(found) == len({r.token_name for r in found})


def test_copies_of_made_up_histories(spark):
    def history(name, factor=1.0, days=20, other=0):
        return [(name, date(2020, 1, 1) + timedelta(days=i), *(Decimal(round(p * (other if i < other else factor), 8)).quantize(Decimal("1e-8")) for p in (1.1 + i, 1.0 + i))) for i in range(days)]

    bars = [
        *history("a"), *history("copy 1"), *history("copy 2"), *history("close", 1.00009), *history("chained", 1.00018), *history("far", 1.001),
        *history("two days off", other=2), *history("three days off", other=3), *history("short", days=9), *history("longer", days=30), *history("a"),
    ]
    found = {tuple(r) for r in same_history_tokens(spark.createDataFrame(bars, "token_name string, date date, high decimal(20,8), low decimal(20,8)")).collect()}
    assert found == plain_groups(bars)
    assert {r[0] for r in found} == {"a", "copy 1", "copy 2", "close", "chained", "two days off", "longer"}
