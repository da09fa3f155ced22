"""Reusable column expressions."""

from dealscope.functions.expressions import (
    campaign_normal_form,
    deleted_where,
    in_months,
    in_range,
    money_sum,
    utc_day_start_micros,
)

__all__ = [
    "campaign_normal_form",
    "deleted_where",
    "in_months",
    "in_range",
    "money_sum",
    "utc_day_start_micros",
]
