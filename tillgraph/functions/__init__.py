"""Reusable column expressions."""

from tillgraph.functions.columns import (
    cost_or_zero,
    exact_sum,
    finite_number,
    flag,
    iso_date,
    month_of,
    null_missing_tokens,
    utc_date,
    whole_number,
)

__all__ = [
    "cost_or_zero",
    "exact_sum",
    "finite_number",
    "flag",
    "iso_date",
    "month_of",
    "null_missing_tokens",
    "utc_date",
    "whole_number",
]
