"""Clock punches: presence, validation, worked time and hourly coverage.

A punch document may be exported several times under the same ``punch_id``; the
copies are identical, so de-duplication is a grouping on ``punch_id`` (or on a
key that contains it) folded into the aggregate that needs it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeops.functions.dates import parse_hhmm_minute, parse_ymd

PUNCH_COMPANY = 21


def validate_punch_dates(punches: DataFrame) -> DataFrame:
    """One row per punch document with its date text, validity and parsed date."""
    valid, day = parse_ymd(F.col("punch_date"))
    return (
        punches.select("punch_id", "punch_date")
        .dropDuplicates(["punch_id"])
        .select("punch_id", "punch_date", valid.alias("date_valid"), day.alias("parsed_date"))
    )


def punches_on_day(punches: DataFrame, day: dt.date, company: int = PUNCH_COMPANY) -> DataFrame:
    """Punches whose date text is exactly ``YYYY-MM-DD`` of ``day`` for one company."""
    return punches.filter(
        (F.col("punch_date") == F.lit(day.isoformat())) & (F.col("company_id") == company)
    )


def punches_in_range(punches: DataFrame, start: dt.date, end: dt.date, company: int = PUNCH_COMPANY) -> DataFrame:
    """Distinct punch documents of a company with a valid date in ``[start, end)``."""
    valid, day = parse_ymd(F.col("punch_date"))
    return (
        punches.filter(F.col("company_id") == company)
        .withColumn("punch_day", day)
        .filter(valid & (F.col("punch_day") >= F.lit(start)) & (F.col("punch_day") < F.lit(end)))
        .dropDuplicates(["punch_id"])
        .select("punch_id", "employee_id", "store_id", "punch_date", "punch_time", "company_id", "punch_day")
    )


def punch_counts(punches: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: distinct punch documents with a time; odd means clocked in.

    The distinct count on ``punch_id`` makes repeated exports count once without a
    separate de-duplication pass.
    """
    counted = punches.groupBy(*keys).agg(
        F.count_distinct(F.when(F.col("punch_time").isNotNull(), F.col("punch_id"))).alias("punch_count")
    )
    return counted.withColumn("on_duty", (F.col("punch_count") % 2) == 1)


def on_duty_staff(punches: DataFrame, day: dt.date, company: int = PUNCH_COMPANY) -> DataFrame:
    day_punches = punches_on_day(punches, day, company).filter(
        F.col("employee_id").isNotNull() & F.col("store_id").isNotNull()
    )
    return punch_counts(day_punches, ["employee_id", "store_id"]).select(
        "employee_id", "store_id", F.col("punch_count").cast("long"), "on_duty"
    )


def missing_clock_out(punches: DataFrame, before: dt.date, company: int = PUNCH_COMPANY) -> DataFrame:
    """Employee-store-days before ``before`` with an odd punch count."""
    valid, day = parse_ymd(F.col("punch_date"), zero_padded=True)
    dated = punches.filter(
        (F.col("company_id") == company)
        & F.col("employee_id").isNotNull()
        & F.col("store_id").isNotNull()
        & valid
    ).withColumn("punch_day", day).filter(F.col("punch_day") < F.lit(before))
    return (
        punch_counts(dated, ["employee_id", "store_id", "punch_day"])
        .filter("on_duty")
        .select("employee_id", "store_id", "punch_day", F.col("punch_count").cast("long"))
    )


def valid_punches(punches: DataFrame) -> DataFrame:
    """Punch documents once each, with a real date and a readable time, any company."""
    valid, day = parse_ymd(F.col("punch_date"))
    minute = parse_hhmm_minute(F.col("punch_time"))
    return (
        punches.filter(F.col("employee_id").isNotNull() & F.col("store_id").isNotNull())
        .select("punch_id", "employee_id", "store_id", valid.alias("_ok"), day.alias("work_day"), minute.alias("minute"))
        .filter(F.col("_ok") & F.col("minute").isNotNull())
        .drop("_ok")
        .dropDuplicates(["punch_id"])
    )


def presence_spans(valid: DataFrame) -> DataFrame:
    """Per employee, store and day, its punched minutes and until when each began a presence.

    Punches pair up in time order: first with second, third with fourth. Between two punched
    minutes the employee is therefore present if the number of punches so far is odd. The
    punches of a minute are counted first, so a day has at most 1,440 rows however often
    somebody punched. ``end_minute`` is NULL where nobody is present or no punch follows.
    """
    day_key = ["employee_id", "store_id", "work_day"]
    in_order = Window.partitionBy(*day_key).orderBy("minute")
    minutes = valid.groupBy(*day_key, "minute").agg(F.count(F.lit(1)).alias("punches"))
    present = F.sum("punches").over(in_order) % 2 == 1
    return minutes.select(
        *day_key, "punches", F.col("minute").alias("start_minute"),
        F.when(present, F.lead("minute").over(in_order)).alias("end_minute"),
    )


def worked_minutes(punches: DataFrame) -> DataFrame:
    spans = presence_spans(valid_punches(punches))
    return spans.groupBy("employee_id", "store_id", "work_day").agg(
        F.sum("punches").alias("punches"),
        F.coalesce(F.sum(F.col("end_minute") - F.col("start_minute")), F.lit(0)).cast("long").alias("worked_minutes"),
        (F.sum("punches") % 2 == 1).alias("open_punch"),
    )


def staff_coverage_hourly(punches: DataFrame) -> DataFrame:
    """Distinct employees present per store and local hour from paired punches."""
    spans = presence_spans(valid_punches(punches)).filter(F.col("end_minute").isNotNull())
    first, last = F.floor(F.col("start_minute") / 60), F.floor((F.col("end_minute") - 1) / 60)
    hours = spans.select(
        "employee_id", "store_id", "work_day", F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("_h")
    )
    hour_start = (F.col("work_day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("_h"))).alias("hour_start")
    return hours.select("store_id", hour_start, "employee_id").groupBy("store_id", "hour_start").agg(
        F.count_distinct("employee_id").alias("staff")
    )
