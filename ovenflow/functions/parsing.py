"""Column expressions that parse the dirty text fields of order lines.

All parsing is done with built-in Spark SQL functions, so it stays inside
whole-stage code generation and runs in the JVM.  Every function returns
null for input it cannot read instead of raising, which keeps ANSI mode on
while letting bad rows flow to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day first, 1-2 digit day and month, 4-digit year, one separator used twice.
DAY_FIRST_DATE = r"^\d{1,2}([/-])\d{1,2}\1\d{4}$"
# Year first, as databases print dates.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
# Time of day with 1-2 digit hour 0-23 and minute and second 0-59.
TIME_OF_DAY = r"^([01]?\d|2[0-3]):[0-5]\d:[0-5]\d$"
# A full date-time whose time part (hour 00-23) is used.
DATE_TIME = r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"
# A decimal number with optional sign, fraction and exponent.
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# A whole number with optional sign.
WHOLE_NUMBER = r"^[+-]?\d+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove white space at both ends (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_day_first_date(c: str | Column) -> Column:
    """``d/M/yyyy`` or ``d-M-yyyy`` text to a date; null if malformed or impossible.

    The pattern check fixes the shape; one strict date parse then rejects
    impossible days such as 31 February.
    """
    s = strip_space(c)
    return F.when(s.rlike(DAY_FIRST_DATE), F.try_to_date(F.regexp_replace(s, "-", "/"), "d/M/yyyy"))


def time_of_day_text(c: str | Column) -> Column:
    """A valid time of day as ``H:mm:ss`` text, else null.

    Accepts ``H:mm:ss``, ``HH:mm:ss`` and the time part of
    ``yyyy-MM-dd HH:mm:ss``; the patterns themselves bound hour, minute and
    second, so no part has to be checked twice.
    """
    s = strip_space(c)
    return F.when(s.rlike(TIME_OF_DAY), s).when(s.rlike(DATE_TIME), F.substring(s, 12, 8))


def time_of_day(c: str | Column) -> Column:
    """A valid time of day as a wall-clock timestamp on 1970-01-01, else null.

    One parse of one validated text; hour, minute and the offset into the day
    are read from it, so a plan that filters and projects on the time parses
    it once in each.
    """
    text = time_of_day_text(c)
    return F.to_timestamp_ntz(F.concat(F.lit("1970-01-01 "), text), F.lit("yyyy-MM-dd H:mm:ss"))


def combine_day_and_time(day: Column, time: Column) -> Column:
    """Wall-clock timestamp of a date and a ``time_of_day``; null if either is null."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return day.cast("timestamp_ntz") + (time - epoch)


def hour_bucket(day: Column, h: Column) -> Column:
    """Start of the hour of a date and hour, as a wall-clock timestamp.

    Built from the parts rather than with ``date_trunc``, which would pass
    through the session time zone.
    """
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), h, F.lit(0), F.lit(0))


def round_units(c: str | Column) -> Column:
    """Round a quantity half away from zero to a whole ``bigint``; NaN gives null."""
    return F.round(_col(c)).try_cast("bigint")


def round_cents(c: str | Column) -> Column:
    """Round money half away from zero to cents as ``decimal(18,2)``."""
    return F.round(_col(c).try_cast("decimal(38,6)"), 2).try_cast("decimal(18,2)")


def is_number_text(c: str | Column) -> Column:
    """True when the text is a decimal number (no surrounding white space)."""
    return _col(c).rlike(NUMBER)


def is_whole_number_text(c: str | Column) -> Column:
    return _col(c).rlike(WHOLE_NUMBER)
