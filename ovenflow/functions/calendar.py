"""Calendar labels for report rows.

Weekday numbers follow Spark's ``dayofweek``: 1 is Sunday and 7 Saturday.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Sunday first, indexed by dayofweek (1 = Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
# Three-letter English month abbreviations, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def weekday_name(day_of_week: Column) -> Column:
    """Name of a weekday number, 1 = Sunday."""
    return F.try_element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), day_of_week)


def month_abbreviation(month: Column) -> Column:
    """Three-letter name of a month number."""
    return F.try_element_at(F.array(*[F.lit(n) for n in MONTH_ABBREVIATIONS]), month)
