"""Price-bar analytics on Spark.

Load folders of per-token daily price files, build daily, weekly and monthly
tables, and report volume retention, volatility risk and crash recovery.
Every step is a lazy ``DataFrame -> DataFrame`` function built from Spark's
built-in functions.
"""

from pricebars.operators.cleaning import clean_landed_rows
from pricebars.operators.daily import daily_prices
from pricebars.operators.reports import crash_recovery, volatility_index, volume_retention
from pricebars.operators.rollups import monthly_summary, weekly_summary

__all__ = [
    "clean_landed_rows",
    "crash_recovery",
    "daily_prices",
    "monthly_summary",
    "volatility_index",
    "volume_retention",
    "weekly_summary",
]
