"""Cleaning against a plain-Python restatement of the rules, on the odd tables."""

import math
import os
import re
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricebars import jobs
from pricebars.operators import cleaning

MISSING = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}


def _field(value):
    if value is None or (isinstance(value, float) and math.isnan(value)) or value in MISSING:
        return None
    return value


def _time(text):
    if text is None:
        return None
    for pattern, fmt in ((r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"), (r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$", None)):
        if re.match(pattern, text):
            try:
                return datetime.strptime(text.replace("T", " "), fmt or "%Y-%m-%d %H:%M:%S")
            except ValueError:
                return None
    return None


def _num(text):
    return None if text is None else float(text)


def brute_force(rows: pd.DataFrame):
    readable = rows[rows["path"].str.match(r"^prices/[^/]*\.csv$")]
    kept, reasons, seen = [], Counter(), set()
    for rec in readable.itertuples(index=False):
        f = {k: _field(getattr(rec, k)) for k in ("date", "open", "high", "low", "close", "volume", "currency", "marketcap")}
        ts = _time(f["date"])
        if ts is None:
            reasons["bad_date"] += 1
            continue
        currency = None if f["currency"] is None else f["currency"].upper().strip()
        key = (rec.path, ts, *[_num(f[p]) for p in ("open", "high", "low", "close", "volume")], f["marketcap"] and str(float(f["marketcap"])), currency)
        if key in seen:
            reasons["duplicate"] += 1
            continue
        seen.add(key)
        if any(f[p] is None for p in ("open", "high", "low", "close")):
            reasons["missing_price"] += 1
            continue
        name = re.sub(r"[\s\-]+", "_", rec.path.rsplit("/", 1)[-1][: -len(".csv")])
        prices = [Decimal(f[p]).quantize(Decimal("1e-8"), ROUND_HALF_UP) for p in ("open", "high", "low", "close")]
        volume = 0 if f["volume"] is None else int(Decimal(f["volume"]))
        kept.append((name, ts.date(), *prices, volume, currency))
    return Counter(kept), reasons, len(readable)


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    for candidate in (os.path.join(data_dir, "odd"), os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")):
        if os.path.isdir(candidate):
            return candidate
    return os.path.join(data_dir, "sf0.001")


def test_clean_rows_match_brute_force(spark, odd_dir):
    rows = pd.read_parquet(os.path.join(odd_dir, "quote_rows.parquet"))
    expected, _, _ = brute_force(rows)
    got = Counter(tuple(r) for r in jobs.clean_quote_rows(spark, odd_dir).collect())
    assert got == expected


def test_quarantine_accounts_for_every_row(spark, odd_dir):
    rows = pd.read_parquet(os.path.join(odd_dir, "quote_rows.parquet"))
    expected_kept, expected_reasons, readable = brute_force(rows)
    rejected = jobs.quarantine_rejected_rows(spark, odd_dir).collect()
    assert Counter(r.reason for r in rejected) == expected_reasons
    assert len(rejected) + sum(expected_kept.values()) == readable
    audit = jobs.cleaning_audit_by_file(spark, odd_dir).collect()
    assert sum(r.rows_read for r in audit) == readable
    assert sum(r.rows_kept for r in audit) == sum(expected_kept.values())
    assert all(r.rows_kept == r.rows_read - r.bad_date_rows - r.duplicate_rows - r.missing_price_rows for r in audit)


def test_tagged_kept_rows_equal_clean_rows(spark, odd_dir):
    rows = jobs.readable_rows(spark, odd_dir)
    tagged = Counter(tuple(r) for r in cleaning.kept_bars(cleaning.tag_landed_rows(rows)).collect())
    assert tagged == Counter(tuple(r) for r in cleaning.clean_landed_rows(rows).collect())


def test_tagging_does_not_depend_on_row_order(spark, odd_dir):
    rows = jobs.readable_rows(spark, odd_dir)
    expected = Counter(cleaning.rejected_rows(cleaning.tag_landed_rows(rows)).collect())
    for seed in (1, 2):
        mixed = rows.repartition(5 + seed).orderBy(F.rand())  # another order each time it is read
        assert Counter(cleaning.rejected_rows(cleaning.tag_landed_rows(mixed)).collect()) == expected


def test_very_many_copies_are_all_listed(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "_COPIES_AT_ONCE", 7)
    fields = "path string, date string, open string, high string, low string, close string, volume string, currency string, marketcap string"
    bar = ("prices/A.csv", "2021-01-01", "1", "1", "1", "1", "1", "USD", None)  # made up for the test
    tagged = cleaning.tag_landed_rows(spark.createDataFrame([bar] * 50, fields))
    assert cleaning.rejected_rows(tagged).count() == 49
    assert cleaning.kept_bars(tagged).count() == 1


def test_ingest_counts(spark, odd_dir):
    rows = pd.read_parquet(os.path.join(odd_dir, "quote_rows.parquet"))
    kept, _, readable = brute_force(rows)
    r = jobs.ingest_counts(spark, odd_dir).first()
    readable_rows = rows[rows["path"].str.match(r"^prices/[^/]*\.csv$")]
    assert r.rows_read == readable
    assert r.tokens_read == readable_rows["path"].str.rsplit("/", n=1).str[-1].str[:-4].nunique()
    assert r.rows_kept == r.rows_written == sum(kept.values())
    assert r.tokens_kept == len({k[0] for k in kept})
