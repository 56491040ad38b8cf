"""Column expressions shared by the operators."""

from costscope.functions.expressions import (
    MONEY,
    cents,
    credits_total,
    in_business_hours,
    last_segment,
    local_time,
    money,
    month_start,
    percent,
    round2,
    trim_blanks,
    utc_date,
    utc_instant,
    utc_yyyymm,
    week_start,
)

__all__ = [
    "MONEY",
    "cents",
    "credits_total",
    "in_business_hours",
    "last_segment",
    "local_time",
    "money",
    "month_start",
    "percent",
    "round2",
    "trim_blanks",
    "utc_date",
    "utc_instant",
    "utc_yyyymm",
    "week_start",
]
