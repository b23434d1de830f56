"""Monthly versions, consolidated and re-sent files, survival, sensitivity, forecast and publishing against plain loops."""

import csv
import os
import re
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricebars import jobs
from pricebars.operators.cleaning import timed_bars
from pricebars.operators.consolidation import resent_files
from pricebars.operators.daily import with_daily_range
from pricebars.operators.forecast import crash_forecast
from pricebars.operators.rollups import monthly_summary
from pricebars.schema import MONTHLY_COLUMNS


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path if os.path.exists(path) else pytest.skip("no such tables")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_monthly_versions(spark, tables):
    history = jobs.monthly_summary_history(spark, tables).cache()
    raw = jobs.raw_table(spark, tables)
    loads = sorted(r[0] for r in raw.select("loaded_at").distinct().collect())
    for at in (loads[0], loads[len(loads) // 2], loads[-1]):
        then = F.lit(at.isoformat(" ")).cast("timestamp_ntz")
        valid = history.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
        assert bag(valid.select(*MONTHLY_COLUMNS)) == bag(monthly_summary(with_daily_range(raw.where(F.col("loaded_at") <= then))))
    assert history.count() == raw.select("token_name", F.trunc("date", "month"), "loaded_at").distinct().count()


def test_consolidated_days(spark, tables):
    landed = {r.path: r.landed_at for r in jobs.table(spark, tables, "quote_files").collect()}
    days = defaultdict(lambda: defaultdict(list))
    for r in timed_bars(jobs.readable_rows(spark, tables)).collect():
        days[r.token_name, r.date][r.path].append(r)
    expected = Counter()
    for (token, day), files in days.items():
        rows = files[max(files, key=lambda p: (landed.get(p) is not None, landed.get(p) or datetime.min, p.encode()))]
        known = [r.currency for r in rows if r.currency is not None]
        expected[token, day, min((r.bar_time, r.open) for r in rows)[1], max(r.high for r in rows), min(r.low for r in rows),
                 max((r.bar_time, r.close) for r in rows)[1], sum(r.volume for r in rows), min(known, default=None), len(rows)] += 1
    assert bag(jobs.consolidate_daily_bars(spark, tables)) == expected


def test_resent_files(spark, tables):
    readable = {r.path for r in jobs.readable_files(spark, tables).collect()}
    days = defaultdict(lambda: defaultdict(Counter))
    for r in timed_bars(jobs.readable_rows(spark, tables)).collect():
        days[r.path][r.date][r.open, r.high, r.low, r.close] += 1
    expected = Counter()
    for path in readable:
        if re.search(r" \([0-9]+\)\.csv\Z", path):
            original = re.sub(r" \([0-9]+\)\.csv\Z", ".csv", path)
            new, old = days[path], days[original] if original in readable else {}
            both = new.keys() & old.keys()
            same = sum(new[d] == old[d] for d in both)
            expected[path, original if original in readable else None, same, len(both) - same, len(new.keys() - old.keys()), len(old.keys() - new.keys())] += 1
    assert bag(jobs.resent_file_comparison(spark, tables)) == expected


def test_resent_file_without_an_original(spark):
    files = spark.createDataFrame([("p/a (2).csv",), ("p/b (1).csv",), ("p/b.csv",), ("p/c (x).csv",)], "path string")
    bars = spark.createDataFrame([("p/a (2).csv", date(2020, 1, 1), 1, 1, 1, 1)], "path string, date date, open int, high int, low int, close int")
    assert bag(resent_files(bars, files)) == Counter({("p/a (2).csv", None, 0, 0, 1, 0): 1, ("p/b (1).csv", "p/b.csv", 0, 0, 0, 0): 1})


def test_forecast_beats_the_share_of_crashes(spark, data_dir):
    monthly = jobs.build_monthly_summary(spark, os.path.join(data_dir, "sf0.1")).cache()
    rows = crash_forecast(monthly).collect()
    assert len(rows) == monthly.where("month_start >= '2021-12-01'").count() and all(0 <= r.crash_probability <= 1 for r in rows)
    returns = {(r.token_name, r.month_start): r.month_price_change_pct for r in monthly.collect()}
    following = lambda day: date(day.year + day.month // 12, day.month % 12 + 1, 1)
    for r in rows:
        change = returns.get((r.token_name, following(r.month_start)))
        assert r.crashed == (None if change is None else change < -30)
    known = [r for r in rows if r.crashed is not None]
    chance, crashed = np.array([r.crash_probability for r in known]), np.array([r.crashed for r in known])
    above = np.sign(chance[crashed][:, None] - chance[~crashed][None]).mean() / 2 + 0.5
    past = [change < -30 for (_, month), change in returns.items() if month < date(2022, 1, 1) and change is not None]
    assert above > 0.54
    assert np.mean((chance - crashed) ** 2) < 1.05 * np.mean((np.mean(past) - crashed) ** 2)


def test_later_months_change_no_earlier_forecast(spark, data_dir):
    monthly = jobs.build_monthly_summary(spark, os.path.join(data_dir, "sf0.01"))
    chances = lambda rows: {(r.token_name, r.month_start): round(r.crash_probability, 9) for r in rows.collect() if r.month_start < date(2022, 4, 1)}
    assert chances(crash_forecast(monthly)) == chances(crash_forecast(monthly.where("month_start < '2022-04-01'")))
    assert {r.crash_probability for r in crash_forecast(monthly.where("month_start >= '2022-01-01'")).collect()} == {0.0}


def test_published_reports(spark, tables, scratch):
    for _ in range(2):
        found = jobs.publish_reports(spark, tables, scratch).collect()
    reports = {
        "volume_retention": (jobs.volume_retention_report, lambda r: (r.token_name.encode(), r.month_start, r.peak_month), "month_start", "volume_retention_pct"),
        "volatility_index": (jobs.volatility_index_report, lambda r: (-r.avg_monthly_volatility, r.token_name.encode()), None, "avg_monthly_volatility"),
        "crash_recovery": (jobs.crash_recovery_report, lambda r: (r.token_name.encode(), r.months_after_crash, r.crash_month), "crash_month", "price_recovery_pct"),
    }
    for name, (report, order, month, value) in reports.items():
        df = report(spark, tables)
        rows = sorted(df.collect(), key=order)
        expected = [(i, r.token_name, r[month] if month else None, r[value]) for i, r in enumerate(rows, 1)]
        assert sorted(tuple(r)[1:] for r in found if r.report == name) == expected
        written = []
        for file in sorted(f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".csv")):
            with open(f"{scratch}/{name}/{file}", newline="", encoding="utf-8") as lines:
                header, *own = csv.reader(lines)
            assert header == df.columns
            written += own
        assert [line[0] for line in written] == [r.token_name for r in rows]
