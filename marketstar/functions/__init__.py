"""Column expressions shared by the operators: exact rounding and zone-free time."""

from marketstar.functions.exact import (
    cents,
    money,
    money_mean,
    money_ratio,
    money_share_pct,
    percent,
    rounded_ratio,
)
from marketstar.functions.time import (
    TIMESTAMP_PATTERN,
    month_label,
    month_start,
    parse_timestamp,
    whole_days_between,
)

__all__ = [
    "TIMESTAMP_PATTERN",
    "cents",
    "money",
    "money_mean",
    "money_ratio",
    "money_share_pct",
    "month_label",
    "month_start",
    "parse_timestamp",
    "percent",
    "rounded_ratio",
    "whole_days_between",
]
