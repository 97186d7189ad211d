"""The run instant and the fixed local offset.

All timestamps in the lake are UTC without zone (``timestamp_ntz``). Stores keep
local time, a fixed three hours behind UTC. A job is evaluated at one instant,
``as_of``; every derived date or time is computed once on the driver and enters
the plan as a literal, so Catalyst folds it and the job does not depend on the
session time zone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_HOURS = -3


def _parse_instant(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip().replace("T", " "))


def ts_lit(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass(frozen=True)
class RunClock:
    """One evaluation instant and everything the jobs derive from it."""

    as_of: dt.datetime
    offset_hours: int = LOCAL_OFFSET_HOURS

    @classmethod
    def at(cls, as_of, offset_hours: int = LOCAL_OFFSET_HOURS) -> "RunClock":
        return cls(_parse_instant(as_of), offset_hours)

    @property
    def local(self) -> dt.datetime:
        """Store wall-clock time at the run instant."""
        return self.as_of + dt.timedelta(hours=self.offset_hours)

    @property
    def local_date(self) -> dt.date:
        return self.local.date()

    @property
    def local_hhmm(self) -> str:
        return self.local.strftime("%H:%M")

    @property
    def local_weekday(self) -> int:
        """Monday is 0, Sunday is 6."""
        return self.local.weekday()

    @property
    def yesterday(self) -> dt.date:
        """The UTC date before the run instant; month-to-date reports end on it."""
        return self.as_of.date() - dt.timedelta(days=1)

    @property
    def local_day_start(self) -> dt.datetime:
        """Midnight of the local run date read as a UTC instant (the alerts' window start)."""
        d = self.local_date
        return dt.datetime(d.year, d.month, d.day)

    def as_of_col(self) -> Column:
        return ts_lit(self.as_of)

    def local_col(self) -> Column:
        return ts_lit(self.local)


def to_local(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Shift a UTC ``timestamp_ntz`` column to store wall-clock time."""
    return ts + F.make_dt_interval(hours=F.lit(offset_hours))


def local_date(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return F.to_date(to_local(ts, offset_hours))


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in minutes with fractions (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)


HOUR_MICROS = 3_600_000_000
_EPOCH = dt.datetime(1970, 1, 1)


def floor_to_hour(ts: Column) -> Column:
    """Start of the hour of a ``timestamp_ntz``, computed without the session time zone.

    ``date_trunc`` goes through the session zone and would shift hours in zones
    with daylight saving or half-hour offsets; microsecond arithmetic does not.
    """
    micros = F.timestamp_diff("MICROSECOND", ts_lit(_EPOCH), ts)
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, F.lit(HOUR_MICROS)), ts_lit(_EPOCH))
