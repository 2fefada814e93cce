"""Column-level building blocks: tiers, flags, date arithmetic and date filters."""

from martworks.functions.columns import (
    condition_flag,
    customer_tier,
    date_parts,
    days_since,
    days_valid,
    midnight,
    order_value_tier,
    rounded_mean,
    safe_ratio,
    whole_days_elapsed,
)
from martworks.functions.filters import (
    filter_date_range,
    filter_keys,
    filter_lookback,
    filter_since,
    filter_trailing_days,
)

__all__ = [
    "condition_flag",
    "customer_tier",
    "date_parts",
    "days_since",
    "days_valid",
    "filter_date_range",
    "filter_keys",
    "filter_lookback",
    "filter_since",
    "filter_trailing_days",
    "midnight",
    "order_value_tier",
    "rounded_mean",
    "safe_ratio",
    "whole_days_elapsed",
]
