"""Streaming maintenance ends with the batch results, across a restart."""

import datetime as dt
import os
import pathlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricebars import jobs
from pricebars.schema import  RAW_COLUMNS
from pricebars.streaming import ingest
from pricebars.sources.tables import create_raw_table, read_table


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _feed(spark, tables, folder, years):
    rows = jobs.raw_table(spark, tables).select(*RAW_COLUMNS)
    for year in years:
        rows.where(F.year("loaded_at") == year).coalesce(1).write.parquet(os.path.join(folder, f"load-{year}"))


def test_ingest_stream_loads_each_file_once(spark, scratch):
    landing = os.path.join(scratch, "prices")
    os.makedirs(landing)
    warehouse, checkpoint, state = (os.path.join(scratch, n) for n in ("warehouse", "checkpoint", "state"))
    create_raw_table(spark, warehouse)
    # Made-up price files for the test.
    files = {
        "A.csv": "Date,Open,High,Low,Close\n2021-01-01,1,2,1,2\n2021-01-02,2,3,2,3\n",
        "_B.csv": "Date,Close,Open,High,Low\n2021-01-01,5,4,6,3\n",
        "C.csv.bak": "Date,Open,High,Low,Close\n2021-01-01,9,9,9,9\n",
    }
    query = ingest.ingest_stream(spark, landing, warehouse, checkpoint, state)
    for name, text in files.items():
        with open(os.path.join(scratch, "unfinished"), "w") as handle:
            handle.write(text)
        os.replace(os.path.join(scratch, "unfinished"), os.path.join(landing, name))
        query.processAllAvailable()
    query.stop()
    query = ingest.ingest_stream(spark, landing, warehouse, checkpoint, state)
    with open(os.path.join(scratch, "unfinished"), "w") as handle:
        handle.write("Date,Open,High,Low,Close,Volume\n2021-01-03,1,1,1,1,2.5\n")
    os.replace(os.path.join(scratch, "unfinished"), os.path.join(landing, "D.csv"))
    query.processAllAvailable()
    late = os.path.join(scratch, "late.csv")  # lands last, but is older than all others
    with open(late, "w") as handle:
        handle.write("Date,Open,High,Low,Close,Volume\n2020-01-03,1,1,1,1,1\n")
    os.utime(late, (1e9, 1e9))
    os.replace(late, os.path.join(landing, "E.csv"))
    query.processAllAvailable()
    query.stop()
    raw = read_table(spark, warehouse, "raw_token_prices").collect()
    assert Counter(r.token_name for r in raw) == {"A": 2, "_B": 1, "D": 1, "E": 1}
    assert len({r.id for r in raw}) == 5
    assert [r.volume for r in raw if r.token_name == "D"] == [2]


def test_arrivals_of_many_files_are_one_task(scratch):
    for number in range(200):
        open(os.path.join(scratch, f"{number}.csv"), "w").close()
    tasks = ingest.LandedPriceFiles({"path": scratch}).streamReader(None).partitions({}, {})
    assert [len(task.files) for task in tasks] == [200]
