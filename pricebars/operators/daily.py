"""The daily table: each raw bar with its range, change and rolling measures.

Per token, bars are ordered by ``BAR_ORDER``; "previous bar" and "the last N
bars" follow that order, so gaps in dates are not filled and N bars may span
more than N days.

Two physical plans give the same rows:

* A window partitioned by token (one shuffle, the window sorts within it).
  This is the plan for tokens whose rows fit one task.
* Tokens with more than ``hot_token_rows`` rows are split by position: rows
  get their place in a global sort, are cut into chunks of ``chunk_rows``
  positions, and each chunk also receives the ``window - 1`` rows before it
  (its halo) so frames that cross a chunk edge stay exact.  No task holds more
  than ``chunk_rows + window - 1`` rows of a token, however hot it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricebars.functions import PCT4, PRICE, PRICE_CHANGE, VOLUME_SUM, pct, volume_decimal
from pricebars.operators.sequence import with_global_position
from pricebars.schema import BAR_COLUMNS, BAR_ORDER

DEFAULT_HOT_TOKEN_ROWS = 1_000_000
DEFAULT_CHUNK_ROWS = 500_000


def bar_order() -> list[Column]:
    """Sort columns of bars within a token (ascending, NULLs first)."""
    return [F.col(c).asc_nulls_first() for c in BAR_ORDER]


def _rolling_mean(value: Column, frame: WindowSpec) -> Column:
    total = F.sum(value).over(frame).cast("decimal(30,8)")
    return F.round(F.try_divide(total, F.count(value).over(frame)), 8).cast(PRICE)


def _daily_columns(order: WindowSpec, window: int, suffix: str) -> list[Column]:
    """The computed columns of the daily table over a per-token ordered window."""
    previous = F.lag("close").over(order)
    frame = order.rowsBetween(-(window - 1), Window.currentRow)
    return [
        pct(F.col("high") - F.col("low"), F.col("open"), 4, PCT4).alias("daily_volatility_pct"),
        (F.col("close") - previous).cast(PRICE_CHANGE).alias("price_change"),
        pct(F.col("close") - previous, previous, 4, PCT4).alias("price_change_pct"),
        _rolling_mean(F.col("close"), frame).alias(f"rolling_{suffix}_avg_close"),
        F.sum(volume_decimal(F.col("volume"))).over(frame).cast(VOLUME_SUM).alias(f"rolling_{suffix}_volume"),
    ]


def with_daily_range(raw: DataFrame) -> DataFrame:
    """Raw bars with ``daily_volatility_pct`` only.

    It is the one daily column the weekly and monthly roll-ups read, and it
    depends on its own row alone, so roll-ups built from raw bars need no
    window and no shuffle before their own aggregation.
    """
    return raw.withColumn("daily_volatility_pct", pct(F.col("high") - F.col("low"), F.col("open"), 4, PCT4))


def hot_tokens(bars: DataFrame, hot_token_rows: int) -> list[str]:
    """Tokens with more rows than one task should hold (a bounded list)."""
    rows = (
        bars.groupBy("token_name")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > hot_token_rows)
        .select("token_name")
        .collect()
    )
    return [r["token_name"] for r in rows]


def _daily_by_token(bars: DataFrame, window: int, suffix: str) -> DataFrame:
    order = Window.partitionBy("token_name").orderBy(*bar_order())
    return bars.select(*BAR_COLUMNS, *_daily_columns(order, window, suffix))


def _daily_by_position(bars: DataFrame, window: int, suffix: str, chunk_rows: int) -> DataFrame:
    tiebreak = [F.col("id").asc()] if "id" in bars.columns else [F.monotonically_increasing_id().asc()]
    positioned, _ = with_global_position(bars, [F.col("token_name").asc_nulls_first(), *bar_order(), *tiebreak])
    halo = max(window - 1, 1)
    chunk = F.expr(f"_pos div {int(chunk_rows)}")
    last_reader = F.expr(f"(_pos + {halo}) div {int(chunk_rows)}")
    own = positioned.withColumn("_chunk", chunk).withColumn("_halo", F.lit(False))
    # A row is also halo for every later chunk whose first frame reaches back to it.
    borrowed = (
        positioned.where(last_reader > chunk)
        .withColumn("_chunk", F.explode(F.sequence(chunk + 1, last_reader)))
        .withColumn("_halo", F.lit(True))
    )
    order = Window.partitionBy("token_name", "_chunk").orderBy("_pos")
    return (
        own.unionByName(borrowed)
        .select(*BAR_COLUMNS, "_halo", *_daily_columns(order, window, suffix))
        .where(~F.col("_halo"))
        .drop("_halo")
    )


def daily_prices(
    raw: DataFrame,
    window: int = 7,
    hot_token_rows: int | None = DEFAULT_HOT_TOKEN_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Build the daily table from raw bars.

    Adds ``daily_volatility_pct`` ((high - low) * 100 / open), ``price_change``
    and ``price_change_pct`` against the previous bar, and the mean close and
    volume sum over this bar and up to ``window - 1`` bars before it.  The
    rolling columns are named ``rolling_7d_*`` for the default window and
    ``rolling_{window}d_*`` otherwise.  Every raw row gives one row.

    ``hot_token_rows`` is the row count above which a token is split by
    position rather than run in one task; ``None`` never splits.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    suffix = f"{window}d"
    extra = ["id"] if "id" in raw.columns else []
    bars = raw.select(*BAR_COLUMNS, *extra)
    hot = hot_tokens(bars, hot_token_rows) if hot_token_rows is not None else []
    if not hot:
        return _daily_by_token(bars, window, suffix)
    is_hot = F.col("token_name").isin(hot)
    regular = _daily_by_token(bars.where(~is_hot | F.col("token_name").isNull()), window, suffix)
    split = _daily_by_position(bars.where(is_hot), window, suffix, chunk_rows)
    return regular.unionByName(split)
