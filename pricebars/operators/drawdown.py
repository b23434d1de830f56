"""Maximum drawdown: each token's deepest fall below its running peak close.

Per token, bars are taken in ``BAR_ORDER``.  A bar's running peak is the
highest close of the token up to and including that bar (the earliest day
wins among equal closes), and its drawdown is ``(close - peak) * 100 / peak``
rounded half away from zero to 4 places (NULL when the peak is 0).  The
token's maximum drawdown is its most negative drawdown; among equal ones the
earliest bar in the order is the trough.  Recovery is the first day after the
trough day with a close at or above the peak close; a token that never fell
(maximum drawdown 0) has nothing to recover and no recovery day.

This measures resilience at daily resolution, finer than the monthly crash
report, which only sees month-start to month-end returns.

Plans.  The running peak is a cumulative maximum.  Tokens whose rows fit one
task use a window partitioned by token.  Tokens with more than
``hot_token_rows`` rows are split by position into chunks of ``chunk_rows``:
each chunk's own maximum is aggregated, a window over the (few) chunks of the
token gives the maximum of all earlier chunks, and each row combines that with
the cumulative maximum inside its chunk, so no task holds more than one chunk.
The trough is a per-token aggregation (partial aggregation before the
shuffle), checkpointed to the session's ``spark.checkpoint.dir`` (when one is
named) because the recovery reads it again: an equi-join of the bars on token
followed by a minimum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebars.functions import PCT2, PCT4, exact_mean, pct
from pricebars.operators.daily import DEFAULT_CHUNK_ROWS, DEFAULT_HOT_TOKEN_ROWS, bar_order, hot_tokens
from pricebars.operators.sequence import reuse_once, with_global_position
from pricebars.schema import BAR_COLUMNS, BAR_ORDER

DRAWDOWN_COLUMNS = (
    "token_name",
    "peak_date",
    "peak_close",
    "trough_date",
    "trough_close",
    "max_drawdown_pct",
    "drawdown_days",
    "recovery_date",
    "recovery_days",
)

_CUMULATIVE = (Window.unboundedPreceding, Window.currentRow)


def _peak_key() -> Column:
    """A bar's close with its day negated: the maximum is the highest close on its earliest day."""
    return F.struct(F.col("close").alias("close"), F.negative(F.unix_date("date")).alias("neg_day"))


def _peaks_by_token(bars: DataFrame) -> DataFrame:
    running = Window.partitionBy("token_name").orderBy(*bar_order()).rowsBetween(*_CUMULATIVE)
    return bars.select(*BAR_COLUMNS, F.max(_peak_key()).over(running).alias("_peak"))


def _peaks_by_position(bars: DataFrame, chunk_rows: int) -> DataFrame:
    tiebreak = [F.col("id").asc()] if "id" in bars.columns else [F.monotonically_increasing_id().asc()]
    positioned, _ = with_global_position(bars, [F.col("token_name").asc_nulls_first(), *bar_order(), *tiebreak])
    chunked = positioned.withColumn("_chunk", F.expr(f"_pos div {int(chunk_rows)}"))
    earlier = Window.partitionBy("token_name").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        chunked.groupBy("token_name", "_chunk")
        .agg(F.max(_peak_key()).alias("_chunk_peak"))
        .select("token_name", "_chunk", F.max("_chunk_peak").over(earlier).alias("_prior_peak"))
    )
    within = Window.partitionBy("token_name", "_chunk").orderBy("_pos").rowsBetween(*_CUMULATIVE)
    return chunked.join(prior, ["token_name", "_chunk"]).select(
        *BAR_COLUMNS, F.greatest(F.max(_peak_key()).over(within), F.col("_prior_peak")).alias("_peak")
    )


def running_peaks(
    raw: DataFrame, hot_token_rows: int | None = DEFAULT_HOT_TOKEN_ROWS, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Bars with ``_peak``: struct of the running peak close and its negated day number."""
    extra = ["id"] if "id" in raw.columns else []
    bars = raw.select(*BAR_COLUMNS, *extra)
    hot = hot_tokens(bars, hot_token_rows) if hot_token_rows is not None else []
    if not hot:
        return _peaks_by_token(bars)
    is_hot = F.col("token_name").isin(hot)
    regular = _peaks_by_token(bars.where(~is_hot | F.col("token_name").isNull()))
    return regular.unionByName(_peaks_by_position(bars.where(is_hot), chunk_rows))


def max_drawdown(
    raw: DataFrame, hot_token_rows: int | None = DEFAULT_HOT_TOKEN_ROWS, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """One row per token: its peak, trough, maximum drawdown and recovery.

    ``drawdown_days`` runs from the peak day to the trough day and
    ``recovery_days`` from the trough day to the recovery day (NULL when the
    close never got back to the peak).  A token whose peak closes are all 0
    has a NULL drawdown and its first bar as peak and trough.
    """
    peaked = running_peaks(raw, hot_token_rows, chunk_rows)
    peak_close = F.col("_peak.close")
    drawdown = pct(F.col("close") - peak_close, peak_close, 4, PCT4)
    # Smallest drawdown first, NULL drawdowns last, then the earliest bar.
    trough_key = F.struct(
        drawdown.isNull().alias("_missing"),
        drawdown.alias("drawdown"),
        *[F.col(c) for c in BAR_ORDER],
        F.col("_peak").alias("peak"),
    )
    troughs = peaked.groupBy("token_name").agg(F.min(trough_key).alias("_t")).select(
        "token_name",
        F.date_from_unix_date(F.negative(F.col("_t.peak.neg_day"))).alias("peak_date"),
        F.col("_t.peak.close").alias("peak_close"),
        F.col("_t.date").alias("trough_date"),
        F.col("_t.close").alias("trough_close"),
        F.col("_t.drawdown").alias("max_drawdown_pct"),
    )
    # The troughs (one row per token) are read twice below; checkpointing them
    # keeps the sort of every bar from running a second time.
    troughs = reuse_once(troughs)
    fell = troughs.where(F.col("max_drawdown_pct") < 0).select("token_name", "trough_date", "peak_close")
    recovered = (
        raw.select("token_name", "date", "close")
        .join(fell, "token_name")
        .where((F.col("date") > F.col("trough_date")) & (F.col("close") >= F.col("peak_close")))
        .groupBy("token_name")
        .agg(F.min("date").alias("recovery_date"))
    )
    return troughs.join(recovered, "token_name", "left").select(
        "token_name",
        "peak_date",
        "peak_close",
        "trough_date",
        "trough_close",
        "max_drawdown_pct",
        F.datediff("trough_date", "peak_date").alias("drawdown_days"),
        "recovery_date",
        F.datediff("recovery_date", "trough_date").alias("recovery_days"),
    )


# Depth bands of a maximum drawdown, by the size of the fall in percent: each
# band holds falls from its lower bound up to, not including, the next one.
DEPTH_BANDS = ((0, "0-10%"), (10, "10-25%"), (25, "25-50%"), (50, "50-75%"), (75, "75-100%"))


def drawdown_distribution(drawdowns: DataFrame) -> DataFrame:
    """Tokens per depth band of their maximum drawdown, and how many recovered.

    ``drawdowns`` is ``max_drawdown``.  Tokens with no defined drawdown form a
    NULL band.  ``recovered_share_pct`` is the share of the band's tokens that
    closed at their peak again and ``avg_recovery_days`` their mean days from
    trough to recovery (NULL when none recovered).  It is the daily
    counterpart of the recovery distribution after monthly crashes.
    """
    fall = -F.col("max_drawdown_pct")
    band = F.when(fall.isNull(), F.lit(None).cast("string"))
    for (_, label), (upper, _) in zip(DEPTH_BANDS, DEPTH_BANDS[1:]):
        band = band.when(fall < upper, F.lit(label))
    band = band.otherwise(F.lit(DEPTH_BANDS[-1][1]))
    tokens = F.count(F.lit(1))
    recovered = F.count("recovery_date")
    return drawdowns.groupBy(band.alias("depth_band")).agg(
        tokens.alias("tokens"),
        recovered.alias("recovered_tokens"),
        pct(recovered.cast("decimal(20,0)"), tokens.cast("decimal(20,0)"), 2, PCT2).alias("recovered_share_pct"),
        exact_mean(F.col("recovery_days").cast("decimal(10,0)"), 0, 2, PCT2).alias("avg_recovery_days"),
    )
