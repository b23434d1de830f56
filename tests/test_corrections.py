"""Replaced days and removed repeats in the raw table, against plain loops, and jobs stopped before their commit."""

import os
from collections import Counter

import pytest

from pricebars import jobs
from pricebars.plans import corrections
from pricebars.schema import BAR_COLUMNS, RAW_COLUMNS, RAW_TABLE
from pricebars.sources.tables import append_raw, read_table, table_path, write_table


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path if os.path.exists(path) else pytest.skip("no such tables")


def seed(spark, tables, warehouse):
    stored = jobs.raw_table(spark, tables).select(*RAW_COLUMNS)
    write_table(stored, warehouse, RAW_TABLE, "errorifexists")
    return rows_of(stored)


def rows_of(df, columns=RAW_COLUMNS):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def stop(*_):
    raise RuntimeError("stopped")


def test_new_days_replace_stored_ones(spark, tables, scratch, monkeypatch):
    before = seed(spark, tables, scratch)
    bars = jobs.clean_quote_rows(spark, tables)
    new = rows_of(bars, BAR_COLUMNS)
    days = {row[:2] for row in new}
    kept = Counter({row: n for row, n in before.items() if row[1:3] not in days})
    with monkeypatch.context() as patch:
        patch.setattr(corrections, "commit", stop)
        with pytest.raises(RuntimeError):
            corrections.upsert_raw(spark, scratch, bars)
    assert rows_of(read_table(spark, scratch, RAW_TABLE)) == before
    largest = max(row[0] for row in before)
    for _ in range(2):
        after = corrections.upsert_raw(spark, scratch, bars).collect()
        old = Counter(tuple(r) for r in after if (r.token_name, r.date) not in days)
        fresh = [r for r in after if (r.token_name, r.date) in days]
        assert old == kept
        assert Counter(tuple(r)[1:9] for r in fresh) == new
        assert len({r.id for r in after}) == len(after) and min(r.id for r in fresh) > largest
        assert len({r.loaded_at for r in fresh}) == 1
        largest = max(r.id for r in after)
    assert rows_of(corrections.upsert_raw(spark, scratch, bars.limit(0))) == Counter(tuple(r) for r in after)
    appended = append_raw(spark, scratch, bars.limit(5))
    assert appended.count() == 5 and read_table(spark, scratch, RAW_TABLE).count() == len(after) + 5


def test_no_bars_write_nothing(spark, scratch, data_dir):
    bars = jobs.clean_quote_rows(spark, os.path.join(data_dir, "sf0.001")).limit(0)
    append_raw(spark, scratch, bars)
    files = lambda: sorted(os.listdir(table_path(scratch, RAW_TABLE)))
    before = files()
    assert append_raw(spark, scratch, bars).count() == 0 and files() == before
