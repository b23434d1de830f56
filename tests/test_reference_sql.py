"""The layers and reports against the exact DuckDB statements beside them."""

import os

import duckdb
import pytest

from pricebars import jobs
from pricebars.operators import reference_sql as sql
from tests.helpers import bag

CASES = sorted(sql.BY_QUERY.items())


def _tables(data_dir):
    found = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") if not os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        found.append(odd)
    return found


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, name, statement):
    for tables in _tables(data_dir):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW loaded_prices AS SELECT * FROM '{tables}/loaded_prices.parquet'")
        df = getattr(jobs, name)(spark, tables)
        expected = con.execute(f"SELECT {', '.join(df.columns)} FROM ({statement})").fetchall()
        got = df.collect()
        assert bag(got) == bag(expected), f"{name} differs on {tables}"
