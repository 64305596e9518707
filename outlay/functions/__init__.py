"""Column expressions used by the analyses."""

from outlay.functions.expressions import (
    exact_mean,
    exact_sum,
    half_even,
    money_text,
    percent_text,
    plain_number,
    strict_sum,
    sum_or_zero,
    verdict,
    whole_money_text,
)
from outlay.functions.dates import entry_date, iso_date_or_null

__all__ = [
    "exact_mean",
    "exact_sum",
    "half_even",
    "money_text",
    "percent_text",
    "plain_number",
    "strict_sum",
    "sum_or_zero",
    "verdict",
    "whole_money_text",
    "entry_date",
    "iso_date_or_null",
]
