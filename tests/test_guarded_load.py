"""Loads that hold back unsound files, against plain loops."""

import os
from collections import Counter, defaultdict

import pytest

from pricebars import jobs
from pricebars.operators.cleaning import timed_bars
from pricebars.plans import guarded
from pricebars.schema import HELD_TABLE, RAW_COLUMNS, RAW_TABLE
from pricebars.sources.tables import read_table, write_table


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path if os.path.exists(path) else pytest.skip("no such tables")


def reason_of(rows, files_of_token, closes):
    days = Counter(r.date for r in rows)
    if files_of_token > 1:
        return "shared_token"
    if max(days.values()) > 1:
        return "repeated_day"
    if 100 * sum(r.high < r.low for r in rows) > len(rows):
        return "contradiction"
    if any(closes[r.date] and all(100 * abs(r.close - c) > c for c in closes[r.date]) for r in rows):
        return "conflict"
    return None


def test_unsound_files_are_held_back(spark, tables, scratch, monkeypatch):
    stored = jobs.raw_table(spark, tables).select(*RAW_COLUMNS)
    write_table(stored, scratch, RAW_TABLE, "errorifexists")
    closes = defaultdict(lambda: defaultdict(set))
    for r in stored.collect():
        closes[r.token_name][r.date].add(r.close)
    bars = timed_bars(jobs.readable_rows(spark, tables))
    files = defaultdict(list)
    for r in bars.collect():
        files[r.path].append(r)
    tokens = Counter(rows[0].token_name for rows in files.values())
    expected = {}
    for path, rows in files.items():
        token = rows[0].token_name
        reason = reason_of(rows, tokens[token], closes[token])
        added = 0 if reason else sum(not closes[token][r.date] for r in rows)
        expected[path] = (token, len(rows), reason, added)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(guarded, "append_raw", stop)
        with pytest.raises(RuntimeError):
            guarded.guarded_load(spark, scratch, bars)
    before = stored.count()
    assert read_table(spark, scratch, RAW_TABLE).count() == before
    added = sum(row[3] for row in expected.values())
    held = sum(row[1] for row in expected.values() if row[2])
    for again in (False, True):
        found = guarded.guarded_load(spark, scratch, bars).collect()
        assert {r.path: (r.token_name, r.rows, r.reason, r.added_rows) for r in found} == {
            path: (*row[:3], 0 if again else row[3]) for path, row in expected.items()}
        assert read_table(spark, scratch, RAW_TABLE).count() == before + added
        assert spark.read.parquet(f"{scratch}/{HELD_TABLE}").count() == held
