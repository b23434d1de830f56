"""Column expressions shared by the operators: arithmetic, text rules and calendar."""

from pricebars.functions.dates import (
    month_start,
    months_between_starts,
    parse_bar_time,
    utc_day,
    week_start,
)
from pricebars.functions.numeric import (
    PCT2,
    PCT4,
    PRICE,
    PRICE_CHANGE,
    STD_DEV,
    VOLUME_SUM,
    exact_mean,
    mean_of_sum,
    pct,
    rounded_stddev,
    volume_decimal,
)
from pricebars.functions.text import (
    LANDED_FIELDS,
    MISSING_VALUES,
    PRICE_FIELDS,
    file_base_name,
    header_names,
    missing_to_null,
    normalize_currency,
    normalize_token_name,
    readable_path,
    skip_reason,
    strip_ws,
    token_from_path,
)

__all__ = [
    "LANDED_FIELDS",
    "MISSING_VALUES",
    "PCT2",
    "PCT4",
    "PRICE",
    "PRICE_CHANGE",
    "PRICE_FIELDS",
    "STD_DEV",
    "VOLUME_SUM",
    "exact_mean",
    "file_base_name",
    "header_names",
    "mean_of_sum",
    "missing_to_null",
    "month_start",
    "months_between_starts",
    "normalize_currency",
    "normalize_token_name",
    "parse_bar_time",
    "pct",
    "readable_path",
    "rounded_stddev",
    "skip_reason",
    "strip_ws",
    "token_from_path",
    "utc_day",
    "volume_decimal",
    "week_start",
]
