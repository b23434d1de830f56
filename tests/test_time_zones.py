"""Bar times and load times don't depend on the session's time zone."""

from datetime import datetime

import pytest

from pricebars.functions.dates import parse_bar_time


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_hours_around_a_clock_change_stay_apart(new_york):
    rows = new_york.createDataFrame([("2021-03-14 02:30:00",), ("2021-03-14T03:30:00",), ("2021-02-30",), ("0000-00-00",)], "date string")
    found = [r[0] for r in rows.select(parse_bar_time(rows["date"])).collect()]
    assert found == [datetime(2021, 3, 14, 2, 30), datetime(2021, 3, 14, 3, 30), None, None]
