"""Store-floor operations: who is on duty, which stores are open, chat queues.

Jobs that use the current ticket state build it once per plan; when the same
state feeds two branches (queue depth and recency, say) Spark reuses the
exchange instead of shuffling the snapshots twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeops.functions.clock import RunClock, floor_to_hour
from storeops.operators import attendance as att
from storeops.operators.forecast import hourly_arrival_forecast
from storeops.operators import stores as st
from storeops.operators import tickets as tk
from storeops.operators.incentives import monthly_results, offers, with_reached
from storeops.operators.people import (
    LOGIN_OFFSET,
    SELLER_ROLE,
    employees_with_role,
)
from storeops.operators.people import employee_accounts as accounts_of
from storeops.operators.schedules import planned_shifts, shifts_ending_on, usual_hours
from storeops.operators.sequences import running_total
from storeops.plans.common import run_clock, tables, tickets_at
from storeops.sources.tables import Tables


def _window_start(clock: RunClock, start) -> dt.datetime:
    """Alert windows start at local midnight of the run date, read as UTC, unless given."""
    return clock.local_day_start if start is None else RunClock.at(start).as_of


# ----------------------------------------------------------------- stores


def store_open_status(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Stores trading today with parsed hours and whether they are open now."""
    return st.store_open_status(tables(spark, tables_dir).stores, run_clock(spark, as_of))


def rollout_exclusion(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Today's trading stores without the pilot stores."""
    t = tables(spark, tables_dir)
    return st.exclude_stores(st.store_open_status(t.stores, run_clock(spark, as_of)), t.rollout)


def rollout_inclusion(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Today's trading stores restricted to the pilot list."""
    t = tables(spark, tables_dir)
    return st.include_stores(st.store_open_status(t.stores, run_clock(spark, as_of)), t.rollout)


def manager_first_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capitalised first name of each store manager."""
    return st.manager_first_names(tables(spark, tables_dir).stores)


# ----------------------------------------------------------------- staff


def on_duty_staff(spark: SparkSession, tables_dir: str, as_of=None, day: dt.date | None = None, company: int = 21) -> DataFrame:
    """Punch count per employee and store on the local run day; odd means present."""
    clock = run_clock(spark, as_of)
    return att.on_duty_staff(tables(spark, tables_dir).punches, day or clock.local_date, company)


def _on_duty_sellers(t: Tables, clock: RunClock, company: int = 21, role: str = SELLER_ROLE) -> DataFrame:
    staff = att.on_duty_staff(t.punches, clock.local_date, company).filter("on_duty")
    open_stores = st.store_open_status(t.stores, clock).filter("is_open").select("store_id")
    sellers = employees_with_role(t.roles, role)
    return (
        staff.join(open_stores, "store_id", "left_semi")
        .join(sellers, "employee_id", "left_semi")
        .select("employee_id", "store_id", "punch_count")
    )


def on_duty_sellers(spark: SparkSession, tables_dir: str, as_of=None, company: int = 21, role: str = SELLER_ROLE) -> DataFrame:
    """Sellers clocked in at a store that is open at the run instant."""
    return _on_duty_sellers(tables(spark, tables_dir), run_clock(spark, as_of), company, role)


def punches_in_range(
    spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None, as_of=None, company: int = 21
) -> DataFrame:
    """Punch documents of one company dated in ``[start, end)``.

    Without bounds the range is the month of the local run date up to that date.
    """
    clock = run_clock(spark, as_of)
    end = end or clock.local_date
    start = start or end.replace(day=1)
    return att.punches_in_range(tables(spark, tables_dir).punches, start, end, company)


def shift_end_filter(spark: SparkSession, tables_dir: str, as_of=None, day: dt.date | None = None, company: int = 21) -> DataFrame:
    """Planned shifts of one company that end on ``day`` (default: the local run date)."""
    clock = run_clock(spark, as_of)
    return shifts_ending_on(tables(spark, tables_dir).shifts, day or clock.local_date, company)


def company_scope_filter(spark: SparkSession, tables_dir: str, company: int = 21) -> DataFrame:
    """Schedule parameters and incentive records of one company, told apart by ``record``.

    ``schedule``: the working-time rules of each employee and weekday, with the hours the
    employee usually keeps. ``incentive``: each offered reward and whether the month's sales
    reached its goal. Columns of the other kind are NULL.
    """
    t = tables(spark, tables_dir)
    schedule = usual_hours(planned_shifts(t.shifts, company), t.punches.filter(F.col("company_id") == company))
    results = monthly_results(t.merchandise_sales, t.service_sales)
    rewards = with_reached(offers(t.incentives, str(company)), results).withColumn("indicator", F.col("_indicator"))
    both = schedule.withColumn("record", F.lit("schedule")).unionByName(
        rewards.drop("company", "_indicator").withColumn("record", F.lit("incentive")), allowMissingColumns=True
    )
    return both.select("record", "employee_id", *(c for c in both.columns if c not in ("record", "employee_id")))


def employee_accounts(spark: SparkSession, tables_dir: str, offset: int = LOGIN_OFFSET) -> DataFrame:
    """Messaging accounts of employees by the login rule."""
    t = tables(spark, tables_dir)
    return accounts_of(t.employees, t.users, offset)


def worked_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes worked per employee, store and local day from paired punches."""
    return att.worked_minutes(tables(spark, tables_dir).punches)


def missing_clock_out(spark: SparkSession, tables_dir: str, as_of=None, company: int = 21) -> DataFrame:
    """Past employee-store-days with an odd punch count."""
    clock = run_clock(spark, as_of)
    return att.missing_clock_out(tables(spark, tables_dir).punches, clock.local_date, company)


def staff_coverage_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees present per store and local hour."""
    return att.staff_coverage_hourly(tables(spark, tables_dir).punches)


def punch_date_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags punch dates that are not real calendar dates in year-month-day form."""
    return att.validate_punch_dates(tables(spark, tables_dir).punches)


# ----------------------------------------------------------------- tickets


def store_queue_depth(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Waiting tickets and customers per store at the run instant."""
    clock = run_clock(spark, as_of)
    return tk.store_queue_depth(tickets_at(spark, tables_dir, clock.as_of))


def recent_ticket_stores(
    spark: SparkSession, tables_dir: str, as_of=None, minutes: int = 3, mode: str = "minute_component"
) -> DataFrame:
    """Stores with a ticket in the last minutes of the local run day."""
    clock = run_clock(spark, as_of)
    current = tickets_at(spark, tables_dir, clock.as_of)
    return tk.recent_ticket_stores(current, clock, minutes, mode)


def ticket_status_counts(
    spark: SparkSession, tables_dir: str, as_of=None, start=None, distinct: bool = False
) -> DataFrame:
    """Per store, touched tickets by status since the window start."""
    clock = run_clock(spark, as_of)
    current = tickets_at(spark, tables_dir, clock.as_of)
    return tk.ticket_status_counts(current, _window_start(clock, start), clock.as_of, distinct)


def tickets_touched(spark: SparkSession, tables_dir: str, as_of=None, start=None, distinct: bool = False) -> DataFrame:
    """Tickets created, started or finished in the window, once per timestamp in it."""
    clock = run_clock(spark, as_of)
    current = tickets_at(spark, tables_dir, clock.as_of)
    return tk.tickets_touched(current, _window_start(clock, start), clock.as_of, distinct)


def tickets_in_window(spark: SparkSession, tables_dir: str, as_of=None, start=None, statuses=None) -> DataFrame:
    """Current tickets in the given statuses created within the window."""
    clock = run_clock(spark, as_of)
    current = tickets_at(spark, tables_dir, clock.as_of)
    return tk.tickets_in_window(current, _window_start(clock, start), clock.as_of, statuses or tk.QUEUE_STATUSES)


def ticket_service_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and local day: ticket flow counts and waiting/handling minutes."""
    return tk.ticket_service_daily(tickets_at(spark, tables_dir))


def ticket_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and local day: tickets cancelled before any seller started them.

    Reports their share of the day's tickets and the minutes from creation to
    the first export that shows each one cancelled.
    """
    return tk.ticket_abandonment(tables(spark, tables_dir).tickets)


def hourly_ticket_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket arrivals per store and local hour, each ticket once."""
    return tk.hourly_arrivals(tickets_at(spark, tables_dir))


def waiting_backlog(spark: SparkSession, tables_dir: str, as_of=None, threshold_minutes: int = 15) -> DataFrame:
    """Per store, tickets waiting longer than the threshold and the oldest one."""
    clock = run_clock(spark, as_of)
    current = tickets_at(spark, tables_dir, clock.as_of)
    return tk.waiting_backlog(current, clock, threshold_minutes)


def ticket_wait_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile waiting minutes per store."""
    return tk.wait_percentiles(tickets_at(spark, tables_dir))


def repeat_contacts(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Per store and local day, the share of finished chats whose customer wrote again soon."""
    return tk.repeat_contacts(tickets_at(spark, tables_dir), days)


def distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers served in chat per store and local day."""
    return tk.distinct_customers(tickets_at(spark, tables_dir))


def queue_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest number of tickets waiting at once per store and local day, and when.

    A ticket waits over ``[created_at, started_at)``. Each interval becomes a +1
    and a -1 event; events are summed per instant first, then a running total in
    time order gives the queue length after each instant. The running total is
    split by hour so the busiest store's day is spread over many tasks.
    """
    current = tickets_at(spark, tables_dir)
    waits = current.filter(
        F.col("store_id").isNotNull()
        & F.col("started_at").isNotNull()
        & (F.col("started_at") > F.col("created_at"))
    ).withColumn("local_day", tk.local_date(F.col("created_at")))
    events = waits.select(
        "store_id",
        "local_day",
        F.explode(
            F.array(
                F.struct(F.col("created_at").alias("ts"), F.lit(1).alias("delta")),
                F.struct(F.col("started_at").alias("ts"), F.lit(-1).alias("delta")),
            )
        ).alias("_e"),
    ).select("store_id", "local_day", "_e.ts", "_e.delta")
    net = events.groupBy("store_id", "local_day", "ts").agg(F.sum("delta").alias("delta"))
    level = running_total(
        net, ["store_id", "local_day"], ["ts"], floor_to_hour(F.col("ts")), "delta", "waiting"
    )
    peak = level.groupBy("store_id", "local_day").agg(
        F.max("waiting").alias("peak_waiting"),
        F.min_by(F.col("ts"), F.struct(-F.col("waiting"), F.col("ts"))).alias("peak_at"),
    )
    return peak.select(
        "store_id", "local_day", F.col("peak_waiting").cast("long"), F.col("peak_at").cast("timestamp_ntz")
    )


# ----------------------------------------------------------------- staff vs queue


def queue_per_seller(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Waiting tickets per on-duty seller in each store."""
    clock = run_clock(spark, as_of)
    t = tables(spark, tables_dir)
    depth = tk.store_queue_depth(tickets_at(spark, tables_dir, clock.as_of)).select("store_id", "waiting_tickets")
    sellers = _on_duty_sellers(t, clock).groupBy("store_id").agg(
        F.count_distinct("employee_id").alias("sellers_on_duty")
    )
    both = depth.join(sellers, "store_id", "full")
    waiting = F.coalesce(F.col("waiting_tickets"), F.lit(0)).cast("long")
    on_duty = F.coalesce(F.col("sellers_on_duty"), F.lit(0)).cast("long")
    return both.select(
        "store_id",
        waiting.alias("waiting_tickets"),
        on_duty.alias("sellers_on_duty"),
        F.when(on_duty > 0, waiting.cast("double") / on_duty.cast("double")).alias("per_seller"),
    )


def unstaffed_queues(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Open stores with customers waiting in chat and no seller clocked in."""
    clock = run_clock(spark, as_of)
    t = tables(spark, tables_dir)
    depth = tk.store_queue_depth(tickets_at(spark, tables_dir, clock.as_of))
    open_now = st.store_open_status(t.stores, clock).filter("is_open").select("store_id")
    staffed = _on_duty_sellers(t, clock).select("store_id")
    return depth.join(open_now, "store_id", "left_semi").join(staffed, "store_id", "left_anti")


def unreachable_staff(spark: SparkSession, tables_dir: str, as_of=None, offset: int = LOGIN_OFFSET) -> DataFrame:
    """On-duty sellers with a queue who cannot be messaged, and why."""
    from storeops.functions.text import login_text

    clock = run_clock(spark, as_of)
    t = tables(spark, tables_dir)
    depth = tk.store_queue_depth(tickets_at(spark, tables_dir, clock.as_of)).select("store_id")
    candidates = _on_duty_sellers(t, clock).join(depth, "store_id", "left_semi").withColumn(
        "_login", login_text(F.col("employee_id"), offset)
    )
    exact = t.users.select(F.col("username").alias("_login"))
    cleaned = t.users.select(
        F.regexp_replace(F.trim(F.col("username")), r"\.0$", "").alias("_login")
    ).distinct().withColumn("_malformed", F.lit(True))
    missing = candidates.join(exact, "_login", "left_anti")
    return missing.join(cleaned, "_login", "left").select(
        "employee_id",
        "store_id",
        F.when(F.col("_malformed"), "malformed_username").otherwise("no_account").alias("reason"),
    )


def queue_demand_forecast(
    spark: SparkSession, tables_dir: str, as_of=None, weeks: int | None = None, horizon_hours: int = 168
) -> DataFrame:
    """Chat arrivals per store and local hour forecast from the same weekday-hour of past weeks.

    Tickets are counted once each, in their state known at the run instant.
    """
    clock = run_clock(spark, as_of)
    current = tickets_at(spark, tables_dir, clock.as_of)
    return hourly_arrival_forecast(current, clock.as_of, weeks, horizon_hours, clock.offset_hours)
