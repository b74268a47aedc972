"""Column expressions shared by the operators. All are native Spark expressions (no UDFs)."""

from ledgerlens.functions.dates import (
    month_start,
    parse_calendar_time,
    timestamp_literal,
    whole_days_between,
)
from ledgerlens.functions.numeric import as_double, ratio, round_half_even
from ledgerlens.functions.text import contact_label, money_text, run_stamp

__all__ = [
    "as_double",
    "contact_label",
    "money_text",
    "month_start",
    "parse_calendar_time",
    "ratio",
    "round_half_even",
    "run_stamp",
    "timestamp_literal",
    "whole_days_between",
]
