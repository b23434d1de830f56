"""Cleaning landed text rows into typed raw bars.

Input rows carry the file they came from (``path``) and the fields of a price
file as text: date, open, high, low, close, volume, currency and, when the
file has it, marketcap.  The rules, in order:

1. a date that is not ``YYYY-MM-DD`` (optionally with `` HH:MM:SS`` or
   ``THH:MM:SS``) on a real calendar day drops the row;
2. currency is upper-cased and stripped of outer white space;
3. rows of one file equal in date-time, numeric prices, volume, marketcap and
   currency are kept once (missing equals missing; ``1.5`` equals ``1.50``);
4. a row missing any of the four prices is dropped;
5. a missing volume becomes 0 and a fractional one is cut toward zero.

The token is the file name less ``.csv`` with each run of white space or
hyphens replaced by ``_``.  Prices are rounded half away from zero to 8
places; a price too large for ``decimal(20,8)`` fails the load, and so does a
price or volume that is not a number, unless rule 1 or rule 4 drops its row.

Rows of different files are never compared, so a load can be split by file.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebars.functions import (
    LANDED_FIELDS,
    PRICE,
    missing_to_null,
    normalize_currency,
    normalize_token_name,
    parse_bar_time,
    token_from_path,
)
from pricebars.schema import BAR_COLUMNS

PRICE_NAMES = ("open", "high", "low", "close")
# Columns that decide whether two rows of a file are the same row (rule 3).
_DEDUP_KEY = ("path", "_time", "_open", "_high", "_low", "_close", "_volume", "_marketcap", "_currency")

BAD_DATE = "bad_date"
DUPLICATE = "duplicate"
MISSING_PRICE = "missing_price"
# Copies of a dropped row that are written out from one array.
_COPIES_AT_ONCE = 10_000


def _number(text: Column, name: str, kept: Column) -> Column:
    """The text as a double for comparing rows.

    A non-numeric value fails the load when ``kept`` holds (the row has all
    four prices); on a row that rule 4 drops anyway it compares as missing.
    """
    value = text.try_cast("double")
    failure = F.raise_error(F.concat(F.lit(f"not a number in {name}: "), text))
    return F.when(kept & text.isNotNull() & value.isNull(), failure).otherwise(value)


def _price(text: Column) -> Column:
    """The text's exact decimal value rounded half away from zero to 8 places."""
    exact = F.coalesce(text.try_cast("decimal(38,29)"), text.try_cast("decimal(38,8)"))
    return F.round(exact, 8).cast(PRICE)


def _volume(text: Column) -> Column:
    """Volume as a long: missing is 0, a fraction is cut toward zero."""
    return F.coalesce(text.try_cast("decimal(38,10)").cast("bigint"), F.lit(0).cast("bigint"))


def prepare_landed_rows(rows: DataFrame) -> DataFrame:
    """Parse the text fields of landed rows and add the columns the rules use.

    Adds ``_time`` (parsed date-time, NULL when rule 1 drops the row), numeric
    copies of the prices, volume and marketcap, and ``_currency``; keeps the
    original text columns.
    """
    present = set(rows.columns)
    fields = {
        name: (missing_to_null(F.col(name)) if name in present else F.lit(None).cast("string"))
        for name in LANDED_FIELDS
    }
    time = parse_bar_time(fields["date"])
    # Rows that rules 1 and 4 keep; only their numbers may fail the load.
    kept = functools.reduce(operator.and_, [fields[name].isNotNull() for name in PRICE_NAMES], time.isNotNull())
    return rows.select(
        "*",
        *[F.lit(None).cast("string").alias(name) for name in LANDED_FIELDS if name not in present],
        time.alias("_time"),
        *[_number(fields[name], name, kept).alias(f"_{name}") for name in (*PRICE_NAMES, "volume")],
        F.coalesce(fields["marketcap"].try_cast("double").cast("string"), fields["marketcap"]).alias("_marketcap"),
        normalize_currency(fields["currency"]).alias("_currency"),
        fields["volume"].alias("_volume_text"),
        *[fields[name].alias(f"_{name}_text") for name in PRICE_NAMES],
    )


def _missing_price() -> Column:
    """True when a price field is missing.

    It tests the text rather than the parsed number: a present text that is
    not a number fails the load anyway, and a filter on the text needs no
    number parsing (Catalyst pushes the filter below the projection, so a
    test of the parsed value would parse every price twice).
    """
    return functools.reduce(operator.or_, [F.col(f"_{p}_text").isNull() for p in PRICE_NAMES])


def _bar_columns() -> list[Column]:
    """The raw-table columns of a prepared row."""
    return [
        normalize_token_name(token_from_path(F.col("path"))).alias("token_name"),
        F.to_date("_time").alias("date"),
        *[_price(F.col(f"_{p}_text")).alias(p) for p in PRICE_NAMES],
        _volume(F.col("_volume_text")).alias("volume"),
        F.col("_currency").alias("currency"),
    ]


def _to_bars(prepared: DataFrame) -> DataFrame:
    return prepared.select(*_bar_columns())


def clean_landed_rows(rows: DataFrame) -> DataFrame:
    """Typed raw bars from landed text rows (rules 1 to 5); same-day rows stay."""
    return timed_bars(rows).select(*BAR_COLUMNS)


def timed_bars(rows: DataFrame) -> DataFrame:
    """The bars of :func:`clean_landed_rows` with the file they came from (``path``) and their ``bar_time``.

    De-duplication is a grouped aggregation on the rule-3 key with map-side
    partial aggregation, so a large group of copies collapses before the
    shuffle.  Rows missing a price are dropped before it: all rows of a
    rule-3 group share their prices, so the group is dropped either way.
    """
    prepared = prepare_landed_rows(rows).where(F.col("_time").isNotNull()).where(~_missing_price())
    numbers = [_price(F.col(f"_{p}_text")).alias(p) for p in PRICE_NAMES] + [_volume(F.col("_volume_text")).alias("volume")]
    kept = prepared.select(*_DEDUP_KEY, *numbers).groupBy(*_DEDUP_KEY).agg(
        *[F.min(name).alias(name) for name in (*PRICE_NAMES, "volume")]
    )
    return kept.select(
        "path",
        F.col("_time").alias("bar_time"),
        normalize_token_name(token_from_path(F.col("path"))).alias("token_name"),
        F.to_date("_time").alias("date"),
        *PRICE_NAMES,
        "volume",
        F.col("_currency").alias("currency"),
    )


def tag_landed_rows(rows: DataFrame) -> DataFrame:
    """The landed rows with the first rule that drops them (``reason``), or NULL if kept.

    Rows written alike and treated alike come as one row with their number in
    ``copies``.  Of ``k`` rows equal under rule 3, one is kept and ``k - 1``
    are tagged ``duplicate``; the first spelling in text order stays.  Nothing
    depends on the order in which rows are read, and they are read once.
    """
    given = [F.col(name) if name in rows.columns else F.lit(None).cast("string").alias(name) for name in LANDED_FIELDS]
    spellings = rows.select("path", *given).groupBy("path", *LANDED_FIELDS).agg(F.count(F.lit(1)).alias("_copies"))
    prepared = prepare_landed_rows(spellings)
    bad_date = F.col("_time").isNull()
    # rows with a bad date are never compared; their own text keeps their groups small
    alike = Window.partitionBy(*_DEDUP_KEY, F.when(bad_date, F.col("date"))).orderBy(*LANDED_FIELDS)
    kept = (F.row_number().over(alike) == 1).cast("long")

    def tagged(reason: Column, copies: Column) -> Column:
        return F.struct(reason.cast("string").alias("reason"), copies.alias("copies"))

    ways = F.when(bad_date, F.array(tagged(F.lit(BAD_DATE), F.col("_copies")))).otherwise(
        F.array(
            tagged(F.when(_missing_price(), F.lit(MISSING_PRICE)), F.col("_kept")),
            tagged(F.lit(DUPLICATE), F.col("_copies") - F.col("_kept")),
        )
    )
    return prepared.withColumn("_kept", kept).select("*", F.inline(ways)).where("copies > 0").drop("_copies", "_kept")


def rejected_rows(tagged: DataFrame) -> DataFrame:
    """Dropped rows with their text as landed and the rule that dropped them, one row for each copy."""
    step = F.lit(_COPIES_AT_ONCE)
    dropped = tagged.where(F.col("reason").isNotNull()).select("path", *LANDED_FIELDS, "reason", "copies")
    # in two steps, so that no array is as long as a row has copies
    parts = dropped.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, step.cast("long"))))
    each = F.array_repeat(F.lit(True), F.least(step, F.col("copies") - F.col("_from")).cast("int"))
    return parts.withColumn("_copy", F.explode(each)).select("path", *LANDED_FIELDS, "reason")


def kept_bars(tagged: DataFrame) -> DataFrame:
    """The bars of the rows no rule dropped."""
    return _to_bars(tagged.where(F.col("reason").isNull())).select(*BAR_COLUMNS)


def cleaning_audit(tagged: DataFrame) -> DataFrame:
    """Per file: rows read, rows dropped by each rule, rows kept, and volume fixes."""
    kept = F.col("reason").isNull()
    volume_exact = F.col("_volume_text").try_cast("decimal(38,10)")

    def rows_where(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0)).alias(name)

    return tagged.groupBy("path").agg(
        F.sum("copies").alias("rows_read"),
        rows_where(F.col("reason") == BAD_DATE, "bad_date_rows"),
        rows_where(F.col("reason") == DUPLICATE, "duplicate_rows"),
        rows_where(F.col("reason") == MISSING_PRICE, "missing_price_rows"),
        rows_where(kept, "rows_kept"),
        rows_where(kept & F.col("_volume_text").isNull(), "volume_filled"),
        rows_where(kept & (volume_exact != F.floor(volume_exact)), "volume_truncated"),
    )


def ingest_counts(rows: DataFrame, bars: DataFrame) -> DataFrame:
    """One row: rows and tokens read, rows and tokens kept, rows written.

    ``tokens_read`` counts file names before white space and hyphens are
    merged; ``tokens_kept`` counts token names after.  Every kept row is
    written, so ``rows_written`` equals ``rows_kept``.  Both inputs feed one
    aggregation.
    """
    read = rows.select(F.lit(True).alias("_read"), token_from_path(F.col("path")).alias("_token"))
    kept = bars.select(F.lit(False).alias("_read"), F.col("token_name").alias("_token"))
    is_read = F.col("_read")
    return (
        read.unionByName(kept)
        .agg(
            F.count(F.when(is_read, 1)).alias("rows_read"),
            F.countDistinct(F.when(is_read, F.col("_token"))).alias("tokens_read"),
            F.count(F.when(~is_read, 1)).alias("rows_kept"),
            F.countDistinct(F.when(~is_read, F.col("_token"))).alias("tokens_kept"),
        )
        .withColumn("rows_written", F.col("rows_kept"))
    )
