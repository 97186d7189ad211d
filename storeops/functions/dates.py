"""Validation of the date and time texts carried by punch documents.

Parsing never raises under ANSI mode: components are extracted with a regular
expression, range-checked, and the date is built from clamped parts, so invalid
text yields NULL instead of a task failure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YMD_LOOSE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
YMD_STRICT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
HHMM = r"^([0-9]{1,2}):([0-9]{2})$"


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).try_cast("int")


def parse_ymd(text: Column, zero_padded: bool = False) -> tuple[Column, Column]:
    """``(is_valid, date)`` for year-month-day text naming a real calendar day.

    With ``zero_padded`` the month and day must have two digits (``YYYY-MM-DD``);
    otherwise one or two digits are accepted (``2024-1-5``).
    """
    pattern = YMD_STRICT if zero_padded else YMD_LOOSE
    matched = F.coalesce(text.rlike(pattern), F.lit(False))
    y, m, d = (_part(text, pattern, i) for i in (1, 2, 3))
    first = F.make_date(
        F.coalesce(F.greatest(y, F.lit(1)), F.lit(1)),
        F.coalesce(F.least(F.greatest(m, F.lit(1)), F.lit(12)), F.lit(1)),
        F.lit(1),
    )
    valid = (
        matched
        & (y >= 1)
        & m.between(1, 12)
        & (d >= 1)
        & (d <= F.dayofmonth(F.last_day(first)))
    )
    valid = F.coalesce(valid, F.lit(False))
    return valid, F.when(valid, F.date_add(first, F.coalesce(d, F.lit(1)) - 1))


def parse_hhmm_minute(text: Column) -> Column:
    """Minute of the day for ``H:MM`` / ``HH:MM`` text with hour 0-23 and minute 0-59."""
    h = _part(text, HHMM, 1)
    m = _part(text, HHMM, 2)
    ok = text.rlike(HHMM) & h.between(0, 23) & m.between(0, 59)
    return F.when(ok, h * 60 + m).cast("int")


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date named by separate year, month and day numbers, NULL when not real."""
    first = F.make_date(
        F.coalesce(F.greatest(year, F.lit(1)), F.lit(1)),
        F.coalesce(F.least(F.greatest(month, F.lit(1)), F.lit(12)), F.lit(1)),
        F.lit(1),
    )
    valid = (
        (year >= 1)
        & month.between(1, 12)
        & (day >= 1)
        & (day <= F.dayofmonth(F.last_day(first)))
    )
    return F.when(valid, F.date_add(first, day - 1))
