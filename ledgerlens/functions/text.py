"""Text expressions for printable report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_STAMP_FORMAT = "yyyyMMdd_HHmmss"


def money_text(c: Column, places: int = 2) -> Column:
    """Number with comma thousands separators and a fixed number of decimals: 1,234.50."""
    return F.format_number(c, places)


def contact_label(name: Column, email: Column) -> Column:
    """'name (email)', a null part written as the empty string."""
    return F.concat(F.coalesce(name, F.lit("")), F.lit(" ("), F.coalesce(email, F.lit("")), F.lit(")"))


def run_stamp(ts: Column) -> Column:
    """A run stamp such as 20250101_093000."""
    return F.date_format(ts, RUN_STAMP_FORMAT)
