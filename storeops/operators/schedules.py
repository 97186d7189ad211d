"""Planned shifts: their times, the punches made in them and each employee's usual hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeops.functions.dates import parse_hhmm_minute, parse_ymd
from storeops.operators.attendance import valid_punches

SHIFT_COMPANY = 21
RULES = ["schedule_id", "daily_minutes", "break_minutes", "tolerance_minutes"]


def at_minute(day: Column, minute: Column) -> Column:
    return day.cast("timestamp_ntz") + F.make_dt_interval(mins=minute)


def shifts_ending_on(shifts: DataFrame, day: dt.date, company: int = SHIFT_COMPANY) -> DataFrame:
    """One company's shifts whose end date is ``day``, once each.

    Both filters come before the grouping that removes copies, so only the day's shifts
    are shuffled.
    """
    valid, end_day = parse_ymd(F.col("end_date"))
    that_day = shifts.filter((F.col("company_id") == company) & valid & (end_day == F.lit(day)))
    return that_day.dropDuplicates(["shift_id"])


def planned_shifts(shifts: DataFrame, company: int = SHIFT_COMPANY) -> DataFrame:
    """One company's shifts with an employee and readable times, once each, with their
    local ``planned_start`` and ``planned_end``.

    A shift that does not start before it ends on the clock began the day before.
    """
    valid, day = parse_ymd(F.col("end_date"))
    starts, ends = parse_hhmm_minute(F.col("start_time")), parse_hhmm_minute(F.col("end_time"))
    timed = shifts.filter((F.col("company_id") == company) & F.col("employee_id").isNotNull() & valid)
    timed = timed.withColumns({"_day": day, "_starts": starts, "_ends": ends}).dropna(subset=["_starts", "_ends"])
    first_day = F.when(F.col("_starts") < F.col("_ends"), F.col("_day")).otherwise(F.date_sub("_day", 1))
    planned = timed.withColumns(
        {"planned_start": at_minute(first_day, F.col("_starts")), "planned_end": at_minute(F.col("_day"), F.col("_ends"))}
    )
    return planned.drop("_day", "_starts", "_ends").dropDuplicates(["shift_id"])


def shift_attendance(planned: DataFrame, punches: DataFrame, margin_hours: int = 3) -> DataFrame:
    """First and last punch of every shift, and the minutes it began late or ended early.

    A shift looks for its employee's punches on each day it touches, so the search is an
    equi-join on employee and day. Delays within the schedule's tolerance count as none.
    """
    margin = F.make_dt_interval(hours=F.lit(margin_hours))
    opens, closes = F.col("planned_start") - margin, F.col("planned_end") + margin
    looks = planned.select(
        "shift_id", "employee_id", "planned_start", "planned_end", F.coalesce("tolerance_minutes", F.lit(0)).alias("_tolerance"),
        F.explode(F.sequence(F.to_date(opens), F.to_date(closes), F.expr("interval 1 day"))).alias("work_day"),
    )
    made = valid_punches(punches).select("employee_id", "work_day", at_minute(F.col("work_day"), F.col("minute")).alias("_at"))
    inside = F.when(F.col("_at").between(opens, closes), F.col("_at"))
    found = looks.join(made, ["employee_id", "work_day"], "left").groupBy(
        "shift_id", "employee_id", "planned_start", "planned_end", "_tolerance"
    ).agg(F.min(inside).alias("first_punch"), F.max(inside).alias("last_punch"), F.count(inside).alias("_punches"))

    def delay(start: str, end: str) -> Column:
        minutes = F.timestamp_diff("MINUTE", F.col(start), F.col(end))
        return F.when(minutes > F.greatest("_tolerance", F.lit(0)), minutes).otherwise(F.lit(0)).cast("long")

    return found.select(
        "shift_id", "employee_id", "planned_start", "planned_end", "first_punch", "last_punch",
        F.when(F.col("_punches") > 0, delay("planned_start", "first_punch")).alias("late_min"),
        F.when(F.col("_punches") > 1, delay("last_punch", "planned_end")).alias("early_min"),
    )


def usual_hours(planned: DataFrame, punches: DataFrame) -> DataFrame:
    """Schedule parameters per employee and weekday (1 = Monday).

    The rules are those of the employee's latest shift that starts on that weekday. The
    usual start and end are medians of the first and last punch of the day, as minutes of
    the day: one forgotten punch or one swapped shift does not move them. They are NULL for
    weekdays on which the employee never punched.
    """
    key = ["employee_id", "weekday"]
    day_of = F.weekday("planned_start") + 1
    latest = F.max_by(F.struct(*RULES), F.struct("planned_start", "shift_id"))
    rules = planned.groupBy("employee_id", day_of.alias("weekday")).agg(latest.alias("_rules"), F.count(F.lit(1)).alias("shifts"))
    days = valid_punches(punches).groupBy("employee_id", "work_day").agg(F.min("minute").alias("_first"), F.max("minute").alias("_last"))
    hours = days.groupBy("employee_id", (F.weekday("work_day") + 1).alias("weekday")).agg(
        F.median("_first").alias("usual_start"), F.median("_last").alias("usual_end"), F.count(F.lit(1)).alias("days_worked")
    )
    return rules.join(hours, key, "left").select(
        *key, "_rules.*", "shifts", "usual_start", "usual_end", F.coalesce("days_worked", F.lit(0)).alias("days_worked")
    )
