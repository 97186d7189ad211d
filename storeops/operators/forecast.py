"""Forecasts of store demand: daily merchandise sales and hourly chat arrivals.

Both are seasonal profiles computed with grouped aggregates, so every step is a
hash aggregate keyed by store (partial aggregation on the map side, no hot
group) and the future rows come from a per-store ``sequence`` of bounded length:

* Daily sales: each store's recent level (mean of the last ``recent_days``
  days) times its weekday index (mean sales on that weekday over the
  lookback, divided by the mean of all days). Days without rows inside a
  store's history count as zero sales.
* Hourly arrivals: each store's mean arrivals in the same weekday and hour over
  the last ``weeks`` weeks. An hour without tickets counts as zero; hours before
  a store's first ticket do not count, so a new store is not diluted by weeks it
  did not trade.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeops.functions.clock import HOUR_MICROS, LOCAL_OFFSET_HOURS, ts_lit
from storeops.functions.dates import calendar_date
from storeops.functions.ratios import money_sum

HOURS_PER_WEEK = 168
_EPOCH = dt.datetime(1970, 1, 1)


def _months_between(first: dt.date, last: dt.date) -> list[tuple[int, int]]:
    months, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        months.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def _in_months(months: list[tuple[int, int]]) -> Column:
    """``(year, month)`` membership as ORed equalities, which Parquet pushdown accepts."""
    cond = F.lit(False)
    for y, m in months:
        cond = cond | ((F.col("sale_year") == y) & (F.col("sale_month") == m))
    return cond


def _weekday_count(weekday: int, first: Column, last: Column) -> Column:
    """How many days in ``[first, last]`` fall on ``weekday`` (1 = Sunday)."""
    span = F.datediff(last, first) + 1
    offset = F.pmod(F.lit(weekday) - F.dayofweek(first), F.lit(7))
    return F.when(span > offset, F.floor((span - 1 - offset) / F.lit(7)) + 1).otherwise(F.lit(0))


def daily_sales_forecast(
    merch: DataFrame, through: dt.date, lookback_days: int | None = None, recent_days: int = 7
) -> DataFrame:
    """Forecast each store's daily merchandise sales from the day after ``through``
    to the end of that day's month.

    A store's history runs from its first day with sales rows inside the lookback
    (all of it by default) to ``through``; days inside it without rows are days without sales. The sums
    come from one aggregate per store over the raw rows and the day counts by
    arithmetic, so no calendar is materialised and the table is scanned once.

    Columns: store_id, sale_date, weekday (1 = Sunday), forecast_sales,
    recent_level, weekday_index, history_days.
    """
    window_start = through - dt.timedelta(days=lookback_days - 1) if lookback_days else None
    recent_start = through - dt.timedelta(days=recent_days - 1)
    first_future = through + dt.timedelta(days=1)
    last_future = first_future.replace(
        day=calendar.monthrange(first_future.year, first_future.month)[1]
    )

    sale_date = calendar_date(F.col("sale_year"), F.col("sale_month"), F.col("sale_day"))
    dated = (
        merch.filter(_in_months(_months_between(window_start, through)) if window_start else F.lit(True))
        .select("store_id", sale_date.alias("sale_date"), "merch_actual")
        .filter(F.col("sale_date") <= F.lit(through))
        .filter(F.col("sale_date") >= F.lit(window_start) if window_start else F.lit(True))
        .withColumn("weekday", F.dayofweek("sale_date"))
    )

    def sales_where(cond: Column) -> Column:
        return F.coalesce(money_sum(F.when(cond, F.col("merch_actual"))).cast("double"), F.lit(0.0))

    sums = dated.groupBy("store_id").agg(
        F.min("sale_date").alias("first_day"),
        F.coalesce(money_sum("merch_actual").cast("double"), F.lit(0.0)).alias("total"),
        sales_where(F.col("sale_date") >= F.lit(recent_start)).alias("recent_total"),
        *(sales_where(F.col("weekday") == k).alias(f"_w{k}") for k in range(1, 8)),
    )
    last = F.lit(through)
    history_days = F.datediff(last, F.col("first_day")) + 1
    recent_days_seen = F.datediff(last, F.greatest(F.col("first_day"), F.lit(recent_start))) + 1
    profile = sums.select(
        "store_id",
        history_days.alias("history_days"),
        (F.col("total") / history_days).alias("mean_sales"),
        (F.col("recent_total") / recent_days_seen).alias("recent_level"),
        *(
            F.when(_weekday_count(k, F.col("first_day"), last) > 0,
                   F.col(f"_w{k}") / _weekday_count(k, F.col("first_day"), last)).alias(f"_m{k}")
            for k in range(1, 8)
        ),
    )

    future = profile.select(
        "*", F.explode(F.sequence(F.lit(first_future), F.lit(last_future))).alias("sale_date")
    ).withColumn("weekday", F.dayofweek("sale_date"))
    weekday_mean = F.element_at(F.array(*(F.col(f"_m{k}") for k in range(1, 8))), F.col("weekday"))
    index = (
        F.when(weekday_mean.isNull() | (F.col("mean_sales") == 0), F.lit(1.0))
        .otherwise(weekday_mean / F.col("mean_sales"))
    )
    return future.select(
        "store_id",
        "sale_date",
        "weekday",
        (F.col("recent_level") * index).alias("forecast_sales"),
        "recent_level",
        index.alias("weekday_index"),
        F.col("history_days").cast("long").alias("history_days"),
    )


def local_hour_index(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Whole local hours since 1970-01-01 00:00 local for a UTC ``timestamp_ntz``."""
    micros = F.timestamp_diff("MICROSECOND", ts_lit(_EPOCH), ts)
    return F.floor(micros / F.lit(HOUR_MICROS)).cast("long") + F.lit(offset_hours)


def _slot(hour_index: Column) -> Column:
    """Hour of the week, 0 = Thursday 00:00 (1970-01-01 was a Thursday)."""
    return F.pmod(hour_index, F.lit(HOURS_PER_WEEK))


def _occurrences(slot: Column, start: Column, end: Column) -> Column:
    """How many hours in ``[start, end)`` fall in ``slot`` of the week."""
    span = end - start
    offset = F.pmod(slot - _slot(start), F.lit(HOURS_PER_WEEK))
    return (
        F.when(span > offset, F.floor((span - 1 - offset) / F.lit(HOURS_PER_WEEK)) + 1)
        .otherwise(F.lit(0))
        .cast("long")
    )


def hourly_arrival_forecast(
    current: DataFrame,
    as_of: dt.datetime,
    weeks: int | None = None,
    horizon_hours: int = HOURS_PER_WEEK,
    offset_hours: int = LOCAL_OFFSET_HOURS,
) -> DataFrame:
    """Forecast chat arrivals per store for ``horizon_hours`` local hours from the
    hour holding ``as_of``; the input holds one row per ticket.

    History is all local hours before the current one, or the last ``weeks`` weeks if given.
    Columns: store_id, hour_start (local), weekday (1 = Sunday), hour,
    forecast_arrivals, weeks_observed.
    """
    now_utc = ts_lit(as_of)
    now_h = local_hour_index(now_utc, offset_hours)
    window_start = now_h - F.lit(weeks * HOURS_PER_WEEK) if weeks else F.lit(0)

    arrivals = current.filter(
        F.col("store_id").isNotNull() & (F.col("created_at") < now_utc)
    ).select("store_id", local_hour_index(F.col("created_at"), offset_hours).alias("h"))
    arrivals = arrivals.filter(F.col("h") < now_h)

    # One pass over the tickets: per store and hour of the week, the arrivals in
    # the window and the slot's first hour ever; a store's first hour is then a
    # small aggregate over at most 168 rows per store.
    totals = arrivals.groupBy("store_id", _slot(F.col("h")).alias("slot")).agg(
        F.count(F.when(F.col("h") >= window_start, F.lit(1))).alias("arrivals"),
        F.min("h").alias("slot_first_h"),
    )
    starts = totals.groupBy("store_id").agg(F.min("slot_first_h").alias("first_h"))

    horizon = starts.select(
        "store_id",
        "first_h",
        F.explode(F.sequence(now_h, now_h + F.lit(horizon_hours - 1))).alias("fh"),
    ).withColumn("slot", _slot(F.col("fh")))
    observed = _occurrences(F.col("slot"), F.greatest(window_start, F.col("first_h")), now_h)
    joined = horizon.join(totals.drop("slot_first_h"), ["store_id", "slot"], "left").withColumn(
        "weeks_observed", observed
    )
    hour_start = F.timestamp_add("HOUR", F.col("fh"), ts_lit(_EPOCH))
    return joined.select(
        "store_id",
        hour_start.alias("hour_start"),
        F.dayofweek(hour_start).alias("weekday"),
        F.hour(hour_start).alias("hour"),
        F.when(
            F.col("weeks_observed") > 0,
            F.coalesce(F.col("arrivals"), F.lit(0)).cast("double") / F.col("weeks_observed"),
        ).alias("forecast_arrivals"),
        "weeks_observed",
    )
