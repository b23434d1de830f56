"""DuckDB statements that state what the layers, reports and audits return.

They run over the tables registered as views under their own names
(``loaded_prices``) and are used to check the Spark operators.  DuckDB
divides decimals in double precision, so every rounded ratio here is computed
on exact integers: prices scaled by 1e8 to HUGEINT, percentages kept as
integer counts of their last place, and quotients rounded half away from zero
with ``sign(n) * sign(d) * ((2|n| + |d|) // (2|d|))``.
"""

from __future__ import annotations


def _round_div(n: str, d: str) -> str:
    """n / d rounded half away from zero to an integer; NULL when d is 0."""
    return (
        f"(CASE WHEN ({d}) = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
        f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)"
    )


def _units(x: str) -> str:
    """A decimal(20,8) value as an integer count of 1e-8."""
    return f"CAST(({x}) * 100000000 AS HUGEINT)"


def _decimal(units: str, scale: int, out: str) -> str:
    """An integer count of 10^-scale as the decimal type ``out``."""
    return f"CAST(CAST({units} AS DECIMAL(38,0)) / {10 ** scale} AS {out})" if scale else f"CAST({units} AS {out})"


def _pct(num_units: str, den_units: str, places: int, out: str) -> str:
    """(num * 100 / den) rounded to ``places``, both given in the same units."""
    return _decimal(_round_div(f"({num_units}) * {100 * 10 ** places}", den_units), places, out)


_BAR_ORDER = "date, close, open, high, low, volume, currency NULLS FIRST"
_W = f"PARTITION BY token_name ORDER BY {_BAR_ORDER}"

DAILY_TOKEN_PRICES_SQL = f"""
WITH bars AS (
    SELECT token_name, date, open, high, low, close, volume, currency,
           LAG(close) OVER ({_W}) AS prev_close,
           SUM({_units('close')}) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS close_units,
           COUNT(*) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS frame_rows,
           SUM(CAST(volume AS HUGEINT)) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS frame_volume
    FROM loaded_prices
)
SELECT token_name, date, open, high, low, close, volume, currency,
       {_pct(f"{_units('high')} - {_units('low')}", _units('open'), 4, 'DECIMAL(27,4)')} AS daily_volatility_pct,
       CAST(close - prev_close AS DECIMAL(21,8)) AS price_change,
       {_pct(f"{_units('close')} - {_units('prev_close')}", _units('prev_close'), 4, 'DECIMAL(27,4)')} AS price_change_pct,
       {_decimal(_round_div('close_units', 'frame_rows'), 8, 'DECIMAL(20,8)')} AS rolling_7d_avg_close,
       CAST(frame_volume AS DECIMAL(22,0)) AS rolling_7d_volume
FROM bars
"""


def _daily_units(source: str) -> str:
    """Rows of the daily table built from ``source``, range percentage in units of 1e-4."""
    return f"""
daily AS (
    SELECT token_name, date, open, high, low, close, volume,
           {_round_div(f"({_units('high')} - {_units('low')}) * 1000000", _units('open'))} AS vol_units
    FROM {source}
)"""


_DAILY_UNITS = _daily_units("loaded_prices")


def _period_sql(period: str, key: str) -> str:
    return f"""
    SELECT token_name, CAST(date_trunc('{period}', date) AS DATE) AS {key},
           {_decimal(_round_div(f"SUM({_units('close')})", 'COUNT(*)'), 8, 'DECIMAL(20,8)')} AS avg_close,
           MIN(low) AS period_low, MAX(high) AS period_high,
           CAST(SUM(CAST(volume AS HUGEINT)) AS DECIMAL(22,0)) AS total_volume,
           {_decimal(_round_div('SUM(CAST(volume AS HUGEINT))', 'COUNT(*)'), 0, 'DECIMAL(22,0)')} AS avg_daily_volume,
           {_decimal(_round_div('SUM(vol_units)', 'COUNT(vol_units)'), 4, 'DECIMAL(27,4)')} AS avg_volatility_pct,
           CAST(MAX(vol_units) AS DECIMAL(38,0)) / 10000 AS max_vol,
           MAX(close) AS max_close, MIN(open) AS min_open,
           arg_min(close, (date, close)) AS first_close,
           arg_max(close, (date, close)) AS last_close,
           COUNT(*) AS trading_days
    FROM daily
    GROUP BY token_name, CAST(date_trunc('{period}', date) AS DATE)"""


WEEKLY_TOKEN_SUMMARY_SQL = f"""
WITH {_DAILY_UNITS},
weeks AS ({_period_sql('week', 'week_start')})
SELECT token_name, week_start, avg_close, period_low AS week_low, period_high AS week_high,
       total_volume, avg_daily_volume, avg_volatility_pct,
       {_pct(f"{_units('max_close')} - {_units('min_open')}", _units('min_open'), 4, 'DECIMAL(27,4)')} AS week_price_change_pct,
       trading_days
FROM weeks
"""

def _monthly_cte(source: str) -> str:
    """CTEs ending in ``monthly``, the monthly table built from the bars in ``source``."""
    return f"""
{_daily_units(source)},
months AS ({_period_sql('month', 'month_start')}),
monthly AS (
    SELECT token_name, month_start, avg_close, period_low AS month_low, period_high AS month_high,
           total_volume, avg_daily_volume, avg_volatility_pct,
           CAST(max_vol AS DECIMAL(27,4)) AS max_volatility_pct, trading_days,
           first_close AS month_open_close, last_close AS month_close_close,
           {_pct(f"{_units('last_close')} - {_units('first_close')}", _units('first_close'), 4, 'DECIMAL(27,4)')}
               AS month_price_change_pct
    FROM months
)"""


_MONTHLY_CTE = _monthly_cte("loaded_prices")

MONTHLY_TOKEN_SUMMARY_SQL = f"""
WITH {_MONTHLY_CTE}
SELECT * FROM monthly
"""

VOLUME_RETENTION_SQL = f"""
WITH {_MONTHLY_CTE},
peaks AS (
    SELECT token_name, month_start AS peak_month, total_volume AS peak_volume
    FROM monthly m
    WHERE total_volume = (SELECT MAX(total_volume) FROM monthly p WHERE p.token_name = m.token_name)
)
SELECT m.token_name, m.month_start, m.total_volume, p.peak_month, p.peak_volume,
       {_pct('CAST(m.total_volume AS HUGEINT)', 'CAST(p.peak_volume AS HUGEINT)', 2, 'DECIMAL(27,2)')} AS volume_retention_pct,
       CAST(date_diff('month', p.peak_month, m.month_start) AS INTEGER) AS months_since_peak
FROM monthly m JOIN peaks p ON m.token_name = p.token_name
"""

_VOL4 = "CAST(avg_volatility_pct * 10000 AS HUGEINT)"

DAILY_PRICES_WINDOW_30_SQL = (
    DAILY_TOKEN_PRICES_SQL.replace("6 PRECEDING", "29 PRECEDING")
    .replace("rolling_7d_avg_close", "rolling_30d_avg_close")
    .replace("rolling_7d_volume", "rolling_30d_volume")
)

PEAK_VOLUME_MONTHS_SQL = f"""
WITH {_MONTHLY_CTE}
SELECT token_name, month_start AS peak_month, total_volume AS peak_volume
FROM monthly m
WHERE total_volume = (SELECT MAX(total_volume) FROM monthly p WHERE p.token_name = m.token_name)
"""

ALL_CRASH_MONTHS_SQL = f"""
WITH {_MONTHLY_CTE}
SELECT token_name, month_start, month_price_change_pct, avg_close, total_volume
FROM monthly WHERE month_price_change_pct < -30
"""

WORST_CRASH_MONTHS_SQL = f"""
WITH {_MONTHLY_CTE},
crashes AS (SELECT * FROM monthly WHERE month_price_change_pct < -30)
SELECT token_name, month_start AS crash_month, month_price_change_pct AS crash_pct,
       avg_close AS price_at_crash, total_volume AS volume_at_crash
FROM crashes c
WHERE month_price_change_pct = (SELECT MIN(month_price_change_pct) FROM crashes d WHERE d.token_name = c.token_name)
"""

MARKET_MONTH_OVERVIEW_SQL = f"""
WITH {_MONTHLY_CTE},
per_month AS (
    SELECT month_start, COUNT(*) AS tokens, CAST(SUM(total_volume) AS DECIMAL(38,0)) AS total_volume,
           COUNT(*) FILTER (WHERE month_price_change_pct < -30) AS crash_tokens
    FROM monthly GROUP BY month_start
)
SELECT month_start, tokens, total_volume, crash_tokens,
       {_decimal(_round_div('CAST(crash_tokens AS HUGEINT) * 10000', 'CAST(tokens AS HUGEINT)'), 2, 'DECIMAL(27,2)')} AS crash_share_pct
FROM per_month
"""

DUPLICATE_BARS_SQL = """
SELECT token_name, date, COUNT(*) AS rows
FROM loaded_prices GROUP BY token_name, date HAVING COUNT(*) >= 2
"""

REPEATED_LOADS_SQL = """
WITH copies AS (
    SELECT token_name, COUNT(*) AS n, MIN(loaded_at) AS first_loaded, MAX(loaded_at) AS last_loaded
    FROM loaded_prices
    GROUP BY token_name, date, open, high, low, close, volume, currency
    HAVING COUNT(*) >= 2
)
SELECT token_name, COUNT(*) AS copy_groups, CAST(SUM(n - 1) AS BIGINT) AS extra_rows,
       MIN(first_loaded) AS first_loaded, MAX(last_loaded) AS last_loaded
FROM copies GROUP BY token_name
"""

PRICE_GAPS_SQL = """
WITH days AS (SELECT DISTINCT token_name, date FROM loaded_prices),
pairs AS (SELECT token_name, date AS gap_start, LEAD(date) OVER (PARTITION BY token_name ORDER BY date) AS gap_end FROM days)
SELECT token_name, gap_start, gap_end, CAST(date_diff('day', gap_start, gap_end) - 1 AS INTEGER) AS missing_days
FROM pairs WHERE date_diff('day', gap_start, gap_end) > 1
"""

ZERO_PRICES_SQL = """
SELECT token_name,
       COUNT(*) FILTER (WHERE open = 0) AS zero_open_rows,
       COUNT(*) FILTER (WHERE close = 0) AS zero_close_rows,
       COUNT(*) FILTER (WHERE open = 0 AND high = 0 AND low = 0 AND close = 0) AS all_zero_rows,
       COUNT(*) AS rows
FROM loaded_prices GROUP BY token_name
HAVING COUNT(*) FILTER (WHERE open = 0 OR close = 0) > 0
"""

OHLC_INCONSISTENCIES_SQL = """
WITH counts AS (
    SELECT token_name,
           COUNT(*) FILTER (WHERE high < low) AS high_below_low,
           COUNT(*) FILTER (WHERE open < low OR open > high) AS open_outside,
           COUNT(*) FILTER (WHERE close < low OR close > high) AS close_outside,
           COUNT(*) FILTER (WHERE least(open, high, low, close) < 0) AS negative
    FROM loaded_prices GROUP BY token_name
)
SELECT * FROM counts WHERE high_below_low + open_outside + close_outside + negative > 0
"""

TOKEN_COVERAGE_SQL = """
SELECT token_name, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS bar_rows,
       COUNT(DISTINCT date) AS distinct_days, COUNT(DISTINCT date_trunc('month', date)) AS months,
       CAST(date_diff('day', MIN(date), MAX(date)) + 1 - COUNT(DISTINCT date) AS BIGINT) AS missing_days
FROM loaded_prices GROUP BY token_name
"""

WEEKLY_VOLUME_RETENTION_SQL = f"""
WITH {_DAILY_UNITS},
weekly AS (SELECT token_name, week_start, total_volume FROM ({_period_sql('week', 'week_start')})),
peaks AS (
    SELECT token_name, week_start AS peak_week, total_volume AS peak_volume
    FROM weekly w
    WHERE total_volume = (SELECT MAX(total_volume) FROM weekly p WHERE p.token_name = w.token_name)
)
SELECT w.token_name, w.week_start, w.total_volume, p.peak_week, p.peak_volume,
       {_pct('CAST(w.total_volume AS HUGEINT)', 'CAST(p.peak_volume AS HUGEINT)', 2, 'DECIMAL(27,2)')} AS volume_retention_pct,
       CAST(date_diff('day', p.peak_week, w.week_start) / 7 AS INTEGER) AS weeks_since_peak
FROM weekly w JOIN peaks p ON w.token_name = p.token_name
"""

# The peak day is the first day the token closed at its peak close: no earlier
# bar can reach it, or the running peak would have been set there.
MAX_DRAWDOWN_SQL = f"""
WITH peaked AS (
    SELECT token_name, date, close, open, high, low, volume, currency,
           MAX(close) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_close
    FROM loaded_prices
),
scored AS (
    SELECT *, {_pct(f"{_units('close')} - {_units('peak_close')}", _units('peak_close'), 4, 'DECIMAL(27,4)')} AS drawdown
    FROM peaked
),
troughs AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY token_name ORDER BY drawdown IS NULL, drawdown, {_BAR_ORDER}) AS pick
    FROM scored
)
SELECT t.token_name,
       (SELECT MIN(b.date) FROM loaded_prices b WHERE b.token_name = t.token_name AND b.close = t.peak_close) AS peak_date,
       t.peak_close, t.date AS trough_date, t.close AS trough_close, t.drawdown AS max_drawdown_pct,
       CAST(t.date - (SELECT MIN(b.date) FROM loaded_prices b
                      WHERE b.token_name = t.token_name AND b.close = t.peak_close) AS INTEGER) AS drawdown_days,
       r.recovery_date,
       CAST(r.recovery_date - t.date AS INTEGER) AS recovery_days
FROM troughs t
LEFT JOIN LATERAL (
    SELECT MIN(b.date) AS recovery_date FROM loaded_prices b
    WHERE t.drawdown < 0 AND b.token_name = t.token_name AND b.date > t.date AND b.close >= t.peak_close
) r ON TRUE
WHERE t.pick = 1
"""

_RISK_LABEL = """CASE {q} WHEN 1 THEN 'High Risk' WHEN 2 THEN 'Medium-High Risk'
                 WHEN 3 THEN 'Medium-Low Risk' WHEN 4 THEN 'Low Risk' END"""

RISK_CATEGORY_STABILITY_SQL = f"""
WITH {_MONTHLY_CTE},
rated AS (
    SELECT token_name, month_start AS window_end,
           {_decimal(_round_div(f'SUM({_VOL4}) OVER w', 'COUNT(avg_volatility_pct) OVER w'), 4, 'DECIMAL(27,4)')}
               AS avg_monthly_volatility,
           COUNT(*) OVER w AS months_of_data
    FROM monthly
    WINDOW w AS (PARTITION BY token_name ORDER BY year(month_start) * 12 + month(month_start)
                 RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
),
ranked AS (
    SELECT token_name, window_end,
           NTILE(4) OVER (PARTITION BY window_end ORDER BY avg_monthly_volatility DESC, token_name) AS quartile
    FROM rated
    WHERE months_of_data >= 3 AND avg_monthly_volatility IS NOT NULL AND avg_monthly_volatility < 100000
),
steps AS (
    SELECT token_name, window_end, quartile,
           CASE WHEN LAG(quartile) OVER (PARTITION BY token_name ORDER BY window_end) <> quartile
                THEN 1 ELSE 0 END AS changed
    FROM ranked
)
SELECT token_name, COUNT(*) AS windows_rated, SUM(changed) AS category_changes,
       COUNT(DISTINCT quartile) AS distinct_categories,
       {_RISK_LABEL.format(q='arg_min(quartile, window_end)')} AS first_category,
       {_RISK_LABEL.format(q='arg_max(quartile, window_end)')} AS last_category,
       {_pct('SUM(changed)', 'COUNT(*) - 1', 2, 'DECIMAL(27,2)')} AS change_rate_pct
FROM steps GROUP BY token_name
"""

CURRENCY_NORMALIZED_MONTHLY_SQL = f"""
WITH known AS (
    SELECT token_name, currency, COUNT(*) AS n FROM loaded_prices
    WHERE currency IS NOT NULL AND currency <> 'NaN' GROUP BY token_name, currency
),
dominant AS (
    SELECT token_name, arg_min(currency, (-n, currency)) AS quote_currency FROM known GROUP BY token_name
),
kept AS (
    SELECT l.* FROM loaded_prices l LEFT JOIN dominant d ON l.token_name = d.token_name
    WHERE d.quote_currency IS NULL OR l.currency IS NULL OR l.currency = 'NaN' OR l.currency = d.quote_currency
),
{_monthly_cte("kept")}
SELECT m.token_name, d.quote_currency, m.month_start, m.avg_close, m.month_low, m.month_high, m.total_volume,
       m.avg_daily_volume, m.avg_volatility_pct, m.max_volatility_pct, m.trading_days, m.month_open_close,
       m.month_close_close, m.month_price_change_pct
FROM monthly m LEFT JOIN dominant d ON m.token_name = d.token_name
"""

DRAWDOWN_DISTRIBUTION_SQL = f"""
WITH drawdowns AS ({MAX_DRAWDOWN_SQL}),
banded AS (
    SELECT *, CASE WHEN max_drawdown_pct IS NULL THEN NULL
                   WHEN -max_drawdown_pct < 10 THEN '0-10%' WHEN -max_drawdown_pct < 25 THEN '10-25%'
                   WHEN -max_drawdown_pct < 50 THEN '25-50%' WHEN -max_drawdown_pct < 75 THEN '50-75%'
                   ELSE '75-100%' END AS depth_band
    FROM drawdowns
)
SELECT depth_band, COUNT(*) AS tokens, COUNT(recovery_date) AS recovered_tokens,
       {_pct('COUNT(recovery_date)', 'COUNT(*)', 2, 'DECIMAL(27,2)')} AS recovered_share_pct,
       {_decimal(_round_div('SUM(recovery_days) * 100', 'COUNT(recovery_days)'), 2, 'DECIMAL(27,2)')} AS avg_recovery_days
FROM banded GROUP BY depth_band
"""

MARKET_VOLUME_CONCENTRATION_SQL = f"""
WITH {_MONTHLY_CTE},
ranked AS (
    SELECT month_start, total_volume,
           ROW_NUMBER() OVER (PARTITION BY month_start ORDER BY total_volume DESC, token_name) AS pick
    FROM monthly
)
SELECT month_start, COUNT(*) AS tokens, CAST(SUM(total_volume) AS DECIMAL(38,0)) AS total_volume,
       CAST(SUM(CASE WHEN pick <= 10 THEN total_volume END) AS DECIMAL(38,0)) AS top_volume,
       {_pct('CAST(SUM(CASE WHEN pick <= 10 THEN total_volume END) AS HUGEINT)', 'CAST(SUM(total_volume) AS HUGEINT)', 2, 'DECIMAL(27,2)')}
           AS top_share_pct
FROM ranked GROUP BY month_start
"""

LOAD_RUNS_SQL = """
SELECT loaded_at, COUNT(*) AS rows, COUNT(DISTINCT token_name) AS tokens, MIN(date) AS first_date,
       MAX(date) AS last_date, MIN(id) AS min_id, MAX(id) AS max_id
FROM loaded_prices GROUP BY loaded_at
"""

# Statements by the query they state, for running over the stored tables.
BY_QUERY = {
    "build_daily_prices": DAILY_TOKEN_PRICES_SQL,
    "build_weekly_summary": WEEKLY_TOKEN_SUMMARY_SQL,
    "build_monthly_summary": MONTHLY_TOKEN_SUMMARY_SQL,
    "daily_prices_window_30": DAILY_PRICES_WINDOW_30_SQL,
    "volume_retention_report": VOLUME_RETENTION_SQL,
    "peak_volume_months": PEAK_VOLUME_MONTHS_SQL,
    "all_crash_months": ALL_CRASH_MONTHS_SQL,
    "worst_crash_months": WORST_CRASH_MONTHS_SQL,
    "market_month_overview": MARKET_MONTH_OVERVIEW_SQL,
    "duplicate_bar_audit": DUPLICATE_BARS_SQL,
    "repeated_load_audit": REPEATED_LOADS_SQL,
    "price_gap_audit": PRICE_GAPS_SQL,
    "zero_price_audit": ZERO_PRICES_SQL,
    "ohlc_consistency_audit": OHLC_INCONSISTENCIES_SQL,
    "token_coverage": TOKEN_COVERAGE_SQL,
    "load_run_history": LOAD_RUNS_SQL,
    "weekly_volume_retention": WEEKLY_VOLUME_RETENTION_SQL,
    "max_drawdown_by_token": MAX_DRAWDOWN_SQL,
    "risk_category_stability": RISK_CATEGORY_STABILITY_SQL,
    "currency_normalized_monthly": CURRENCY_NORMALIZED_MONTHLY_SQL,
    "drawdown_distribution": DRAWDOWN_DISTRIBUTION_SQL,
    "market_volume_concentration": MARKET_VOLUME_CONCENTRATION_SQL,
}
