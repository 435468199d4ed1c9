"""Column expressions shared by the models: text cleaning, time and money."""

from farebox.functions.money import EXACT, exact, net_revenue, exact_sum
from farebox.functions.text import lower_trim, trim_ws, upper_trim
from farebox.functions.time import (
    date_key,
    day_of_week,
    hour_of_day,
    minutes_between,
    month_index,
    month_key,
    seconds_between,
    utc_date,
    whole_minutes_between,
)

__all__ = [
    "EXACT",
    "exact",
    "exact_sum",
    "net_revenue",
    "lower_trim",
    "trim_ws",
    "upper_trim",
    "date_key",
    "day_of_week",
    "hour_of_day",
    "minutes_between",
    "month_index",
    "month_key",
    "seconds_between",
    "utc_date",
    "whole_minutes_between",
]
