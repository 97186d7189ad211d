"""Alert outboxes: seller and manager queue alerts, observer copies, statements.

One plan per job: the current ticket state is computed once and shared by the
queue counts and the recency flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeops.functions.clock import RunClock
from storeops.operators import alerts as al
from storeops.operators import stores as st
from storeops.operators import tickets as tk
from storeops.operators.people import LOGIN_OFFSET, observers
from storeops.plans.common import run_clock, tables, tickets_at
from storeops.plans.operations import _on_duty_sellers, _window_start
from storeops.session import checkpoint_dataframe
from storeops.sinks import publish
from storeops.sources.tables import Tables

OUTBOX_TAIL = ["type", "image_url", "send_at", "text", "intent"]


def _seller_alerts(t: Tables, clock: RunClock, offset: int, templates: al.Templates, current: DataFrame) -> DataFrame:
    depth = tk.store_queue_depth(current)
    recent = tk.recent_ticket_stores(current, clock)
    return al.seller_alerts(_on_duty_sellers(t, clock), depth, t.stores, recent, t.users, templates, offset)


def seller_alerts(
    spark: SparkSession,
    tables_dir: str,
    as_of=None,
    offset: int = LOGIN_OFFSET,
    templates: al.Templates = al.SELLER_TEMPLATES,
) -> DataFrame:
    """Outbox rows telling each on-duty seller of an open store how many customers wait.

    The rows are appended to the table ``alerts/seller/<run date>``, which holds the alerts
    of all the day's runs.
    """
    clock = run_clock(spark, as_of)
    t = tables(spark, tables_dir)
    current = tickets_at(spark, tables_dir, clock.as_of)
    return publish(_seller_alerts(t, clock, offset, templates, current), f"alerts/seller/{clock.local_date}", append=True)


def _manager_rows(t: Tables, clock: RunClock, start, offset: int, templates: al.Templates, current: DataFrame) -> DataFrame:
    counts = tk.ticket_status_counts(current, _window_start(clock, start), clock.as_of, distinct=False)
    trading = st.store_open_status(t.stores, clock)
    recent = tk.recent_ticket_stores(current, clock)
    return al.manager_alert_rows(counts, trading, recent, t.users, templates, offset)


def observer_mirrors(spark: SparkSession, tables_dir: str, as_of=None, start=None, offset: int = LOGIN_OFFSET) -> DataFrame:
    """Observer copies: the i-th observer by id gets the i-th manager alert in store order."""
    clock = run_clock(spark, as_of)
    t = tables(spark, tables_dir)
    current = tickets_at(spark, tables_dir, clock.as_of)
    rows = _manager_rows(t, clock, start, offset, al.MANAGER_TEMPLATES, current)
    return al.mirror_alerts(rows, observers(t.users))


def _manager_outbox(
    t: Tables, clock: RunClock, start, offset: int, templates: al.Templates, current: DataFrame
) -> tuple[DataFrame, DataFrame]:
    rows = _manager_rows(t, clock, start, offset, templates, current)
    mirrors = al.mirror_alerts(rows, observers(t.users))
    flags = ["is_open", "has_recent_customers"]
    return al.to_outbox(rows, flags), al.to_outbox(mirrors, flags)


def manager_alerts(
    spark: SparkSession,
    tables_dir: str,
    as_of=None,
    start=None,
    offset: int = LOGIN_OFFSET,
    templates: al.Templates = al.MANAGER_TEMPLATES,
) -> DataFrame:
    """Outbox rows telling each manager of a trading store with a queue, plus observer copies.

    The rows are appended to the table ``alerts/manager/<run date>``, which holds the alerts
    of all the day's runs.
    """
    clock = run_clock(spark, as_of)
    t = tables(spark, tables_dir)
    current = tickets_at(spark, tables_dir, clock.as_of)
    managers, mirrors = _manager_outbox(t, clock, start, offset, templates, current)
    return publish(managers.unionByName(mirrors), f"alerts/manager/{clock.local_date}", append=True)


def manager_statement(spark: SparkSession, tables_dir: str, as_of=None, start=None) -> DataFrame:
    """Per store: today's started tickets by status with shares and a closing line."""
    clock = run_clock(spark, as_of)
    current = tickets_at(spark, tables_dir, clock.as_of)
    counts = tk.ticket_status_counts(current, _window_start(clock, start), clock.as_of, distinct=True)
    return al.manager_statement(counts, clock)


def daily_outbox(
    spark: SparkSession,
    tables_dir: str,
    as_of=None,
    start=None,
    offset: int = LOGIN_OFFSET,
) -> DataFrame:
    """The day's send table: seller, manager and observer rows with their kind and run date.

    Published as the newest version of the table ``outbox/<run date>``. A re-run
    replaces that date, also if it has no alerts any more; other dates stay.
    """
    clock = run_clock(spark, as_of)
    t = tables(spark, tables_dir)
    # Seller rows, manager rows and observer copies all read the current tickets.
    # Writing them once to the shared checkpoint folder (one row per ticket)
    # spares every branch its own scan and shuffle of the whole snapshot history.
    current = checkpoint_dataframe(tickets_at(spark, tables_dir, clock.as_of))
    sellers = _seller_alerts(t, clock, offset, al.SELLER_TEMPLATES, current)
    managers, mirrors = _manager_outbox(t, clock, start, offset, al.MANAGER_TEMPLATES, current)
    run_date = F.lit(clock.local_date.isoformat()).cast("date")
    head = ["user_id", "message", "is_open", "has_recent_customers"]
    seller_rows = sellers.select(
        "user_id", "message", F.lit(None).cast("boolean").alias("is_open"), "has_recent_customers", *OUTBOX_TAIL,
        F.lit("seller").alias("kind"),
    )
    manager_rows = managers.select(*head, *OUTBOX_TAIL, F.lit("manager").alias("kind"))
    mirror_rows = mirrors.select(*head, *OUTBOX_TAIL, F.lit("observer").alias("kind"))
    rows = seller_rows.unionByName(manager_rows).unionByName(mirror_rows).withColumn("run_date", run_date)
    return publish(rows, f"outbox/{clock.local_date}")
