"""Reusable column expressions (rounding, clipping, time parsing, zone and BMI rules)."""

from wearspark.functions.core import (
    COUNTED_ZONES,
    DAY_NAMES,
    HEART_RATE_ZONES,
    MONTH_NAMES,
    bmi_category_left_closed,
    clip,
    day_name,
    guarded_corr,
    heart_rate_zone,
    heart_rate_zone_order,
    latest_struct,
    month_name,
    parse_raw_time,
    round_half_even,
    safe_div,
    weekday,
)

__all__ = [
    "COUNTED_ZONES",
    "DAY_NAMES",
    "HEART_RATE_ZONES",
    "MONTH_NAMES",
    "bmi_category_left_closed",
    "clip",
    "day_name",
    "guarded_corr",
    "heart_rate_zone",
    "heart_rate_zone_order",
    "latest_struct",
    "month_name",
    "parse_raw_time",
    "round_half_even",
    "safe_div",
    "weekday",
]
