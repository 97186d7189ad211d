"""Chat tickets: current state from export snapshots, queues, recency and counts.

The export table holds one row per ticket snapshot. Every ticket job starts from
the *current* state at an instant: per ticket, the snapshot with the greatest
``exported_at`` not after the instant. That is one aggregation on ``ticket_id``
with ``max_by``, combined partially on the map side before the shuffle (sort-based,
since the buffer holds strings), not a window over the table. Because of the map-side
combine, even a ticket holding a third of all snapshots reaches its reducer as one row
per map task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeops.functions.clock import RunClock, floor_to_hour, local_date, minutes_between, to_local, ts_lit
from storeops.functions.text import normalize_person
from storeops.operators.sequences import running_total
from storeops.schemas import (
    CANCELLED,
    FINISHED,
    IN_PROGRESS,
    QUEUE_STATUSES,
    STARTED,
    TICKET_COLUMNS,
    WAITING,
)

MICROS_PER_MINUTE = 60_000_000


def latest_snapshots(
    snapshots: DataFrame, key: str = "ticket_id", order: str = "exported_at", columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``; ties are copies.

    Only ``columns`` (all by default) are kept and shuffled. The optimizer cannot leave out
    those that a job never reads, since they travel in one struct.
    """
    cols = columns or snapshots.columns
    agg = snapshots.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_s"))
    return agg.select(*(F.col("_s." + c).alias(c) for c in cols))


def current_tickets(
    tickets: DataFrame, as_of: dt.datetime | None = None, columns: Sequence[str] = TICKET_COLUMNS
) -> DataFrame:
    """The ``columns`` of each ticket's latest exported state at ``as_of`` (no cutoff when None).

    The cutoff is a literal range on ``exported_at`` and is pushed to the scan.
    """
    if as_of is not None:
        tickets = tickets.filter(F.col("exported_at") <= ts_lit(as_of))
    return latest_snapshots(tickets, columns=columns)


def _in_window(ts: Column, start: dt.datetime, end: dt.datetime) -> Column:
    return ts.between(ts_lit(start), ts_lit(end))


def _touch_count(start: dt.datetime, end: dt.datetime) -> Column:
    stamps = F.array(F.col("created_at"), F.col("started_at"), F.col("finished_at"))
    return F.size(F.filter(stamps, lambda t: _in_window(t, start, end)))


def tickets_touched(current: DataFrame, start: dt.datetime, end: dt.datetime, distinct: bool = False) -> DataFrame:
    """One copy of a ticket per timestamp (created, started, finished) in ``[start, end]``.

    A single scan: the number of in-range stamps is computed per row and the row
    is repeated that many times, instead of three filtered scans and a union.
    """
    n = _touch_count(start, end)
    if distinct:
        return current.filter(n > 0)
    return current.withColumn("_n", n).filter(F.col("_n") > 0).select(
        F.explode(F.array_repeat(F.struct(*TICKET_COLUMNS), F.col("_n"))).alias("_t")
    ).select("_t.*")


def tickets_in_window(
    current: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    statuses=QUEUE_STATUSES,
) -> DataFrame:
    return current.filter(F.col("status").isin(list(statuses)) & _in_window(F.col("created_at"), start, end))


def store_queue_depth(current: DataFrame) -> DataFrame:
    """Waiting tickets and named waiting customers per store (names not deduplicated)."""
    return (
        current.filter((F.col("status") == WAITING) & F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("waiting_tickets"),
            F.count("customer_name").alias("waiting_customers"),
        )
    )


def age_minutes(created_at: Column, as_of: Column) -> Column:
    """Whole minutes from creation to the instant, floored (negative in the future)."""
    return F.floor(F.timestamp_diff("MICROSECOND", created_at, as_of) / F.lit(MICROS_PER_MINUTE)).cast("long")


def recent_ticket_stores(
    current: DataFrame, clock: RunClock, minutes: int = 3, mode: str = "minute_component"
) -> DataFrame:
    """Stores with a ticket created in the last ``minutes`` of the local run day.

    ``minute_component`` tests only the minute part of the age (so 1 h 02 min is
    recent); ``elapsed`` tests the true age.
    """
    if mode not in ("minute_component", "elapsed"):
        raise ValueError(f"unknown recency mode: {mode!r}")
    age = age_minutes(F.col("created_at"), clock.as_of_col())
    if mode == "minute_component":
        recent = F.pmod(age, F.lit(60)) <= minutes
    else:
        recent = (age >= 0) & (age <= minutes)
    today = local_date(F.col("created_at"), clock.offset_hours) == F.lit(clock.local_date)
    return (
        current.filter(F.col("store_id").isNotNull() & today & recent)
        .select("store_id")
        .distinct()
    )


def ticket_status_counts(current: DataFrame, start: dt.datetime, end: dt.datetime, distinct: bool = False) -> DataFrame:
    """Per store, touched tickets by status and the started total.

    Each ticket contributes its number of in-window timestamps (or 1 with
    ``distinct``) as a weight, so the repeated rows of ``tickets_touched`` are
    never materialised.
    """
    n = _touch_count(start, end)
    weight = F.when(n > 0, F.lit(1)) if distinct else n
    rows = current.filter(F.col("store_id").isNotNull() & F.col("status").isNotNull()).select(
        "store_id", "status", weight.cast("long").alias("_w")
    ).filter(F.col("_w") > 0)

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("_w"))), F.lit(0)).cast("long")

    s = F.col("status")
    return rows.groupBy("store_id").agg(
        weighted(s == WAITING).alias("waiting"),
        weighted(s == STARTED).alias("started"),
        weighted(s == IN_PROGRESS).alias("in_progress"),
        weighted(s == FINISHED).alias("finished"),
        weighted(s != WAITING).alias("started_total"),
    )


def ticket_service_daily(current: DataFrame, offset_hours: int = -3) -> DataFrame:
    t = current.filter(F.col("store_id").isNotNull()).withColumn(
        "local_day", local_date(F.col("created_at"), offset_hours)
    )
    wait = minutes_between(F.col("created_at"), F.col("started_at"))
    handle = minutes_between(F.col("started_at"), F.col("finished_at"))
    return t.groupBy("store_id", "local_day").agg(
        F.count(F.lit(1)).alias("created"),
        F.count("started_at").alias("started"),
        F.count("finished_at").alias("finished"),
        F.count_if(F.col("status") == CANCELLED).alias("cancelled"),
        F.count_if(F.col("status") == WAITING).alias("waiting"),
        F.avg(wait).alias("avg_wait_min"),
        F.max(wait).alias("max_wait_min"),
        F.avg(handle).alias("avg_handle_min"),
    )


def ticket_abandonment(snapshots: DataFrame, offset_hours: int = -3) -> DataFrame:
    """Per store and local day: chat tickets that ended cancelled without ever being started.

    Reads the whole snapshot history, not just the current state. A ticket is
    abandoned when its latest snapshot says cancelled and no snapshot ever carried
    a start time. Cancelled tickets have no cancel time of their own, so the
    first export that shows the ticket cancelled bounds how long the customer
    waited before giving up. Two partial aggregations: per ticket, then per
    store and day.
    """
    per_ticket = snapshots.groupBy("ticket_id").agg(
        F.max_by(F.struct("store_id", "status", "created_at"), F.col("exported_at")).alias("_s"),
        F.min(F.when(F.col("status") == CANCELLED, F.col("exported_at"))).alias("cancel_seen_at"),
        F.count("started_at").alias("_starts"),
    )
    t = per_ticket.select(
        "_s.store_id",
        "_s.created_at",
        "cancel_seen_at",
        ((F.col("_s.status") == CANCELLED) & (F.col("_starts") == 0)).alias("_abandoned"),
    ).filter(F.col("store_id").isNotNull())
    gave_up = F.when(F.col("_abandoned"), minutes_between(F.col("created_at"), F.col("cancel_seen_at")))
    daily = t.groupBy("store_id", local_date(F.col("created_at"), offset_hours).alias("local_day")).agg(
        F.count(F.lit(1)).alias("created"),
        F.count_if(F.col("_abandoned")).alias("abandoned"),
        F.avg(gave_up).alias("avg_minutes_to_cancel"),
        F.max(gave_up).alias("max_minutes_to_cancel"),
    )
    return daily.select(
        "store_id",
        "local_day",
        "created",
        "abandoned",
        (F.col("abandoned") / F.col("created")).alias("abandoned_share"),
        "avg_minutes_to_cancel",
        "max_minutes_to_cancel",
    )


def local_hour_start(ts: Column, offset_hours: int = -3) -> Column:
    return floor_to_hour(to_local(ts, offset_hours))


def hourly_arrivals(first_seen: DataFrame, offset_hours: int = -3) -> DataFrame:
    """Ticket arrivals per store and local hour; input has one row per ticket."""
    return (
        first_seen.filter(F.col("store_id").isNotNull())
        .groupBy("store_id", local_hour_start(F.col("created_at"), offset_hours).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )


def waiting_backlog(current: DataFrame, clock: RunClock, threshold_minutes: int = 15) -> DataFrame:
    as_of = clock.as_of_col()
    waited = F.timestamp_diff("MICROSECOND", F.col("created_at"), as_of)
    overdue = current.filter(
        (F.col("status") == WAITING)
        & F.col("store_id").isNotNull()
        & (F.col("created_at") <= as_of)
        & (waited > F.lit(threshold_minutes * MICROS_PER_MINUTE))
    ).withColumn("_wait", waited)
    return overdue.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("overdue"),
        F.min("created_at").alias("oldest_created_at"),
        F.floor(F.max("_wait") / F.lit(MICROS_PER_MINUTE)).cast("long").alias("max_wait_min"),
    )


def wait_percentiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90 waiting minutes per store from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded sketch per store on each task and merges
    them, so the flagship store costs no more memory than any other; the rank
    error is at most ``n / accuracy``.
    """
    t = current.filter(F.col("store_id").isNotNull() & F.col("started_at").isNotNull()).withColumn(
        "_wait", minutes_between(F.col("created_at"), F.col("started_at"))
    )
    agg = t.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.percentile_approx("_wait", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "store_id", "tickets", F.col("_q")[0].alias("p50_wait_min"), F.col("_q")[1].alias("p90_wait_min")
    )


def distinct_customers(current: DataFrame, offset_hours: int = -3) -> DataFrame:
    """Tickets and distinct normalised customers per store and local day.

    The distinct count is exact: Spark de-duplicates (store, day, customer) in a
    first aggregation keyed on all three, which spreads a busy store over many
    tasks, and then counts per (store, day).
    """
    t = current.filter(F.col("store_id").isNotNull()).select(
        "store_id",
        local_date(F.col("created_at"), offset_hours).alias("local_day"),
        normalize_person(F.col("customer_name")).alias("_who"),
    )
    return t.groupBy("store_id", "local_day").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_distinct("_who").alias("customers")
    )


def repeat_contacts(current: DataFrame, days: int = 7, offset_hours: int = -3) -> DataFrame:
    """Finished chats per store and local day, and how many were followed by another one.

    A customer is a name in a store. A chat is repeated if the number of the customer's
    tickets created until ``days`` after its end exceeds the number created until its end.
    Both come from one running count that is split by day, so a very common name or a store
    with most of the chats still spreads over many tasks.
    """
    who = normalize_person(F.col("customer_name"))
    chats = current.filter(F.col("store_id").isNotNull()).withColumn("_who", who).filter(F.col("_who").isNotNull())
    horizon = F.col("finished_at") + F.make_dt_interval(days=F.lit(days))
    own = (F.col("created_at") > F.col("finished_at")) & (F.col("created_at") <= horizon)

    def mark(at: Column, created: int, sign: int) -> Column:
        values = {"at": at, "created": F.lit(created), "sign": F.lit(sign)}
        return F.struct(*(value.alias(name) for name, value in values.items()))

    marks = F.array(mark(F.col("created_at"), 1, 0), mark(F.col("finished_at"), 0, -1), mark(horizon, 0, 1))
    timeline = chats.select("store_id", "_who", "ticket_id", "finished_at", own.alias("_own"), F.inline(marks)).filter("at is not null")
    # At the same instant, tickets are counted before chats look at the count.
    order = [F.col("at"), F.desc("created")]
    counted = running_total(timeline, ["store_id", "_who"], order, F.to_date("at"), "created", "_upto")
    later = F.sum(F.col("_upto") * F.col("sign")) - F.max(F.col("_own").cast("int"))
    chat = counted.filter("sign <> 0").groupBy("store_id", "ticket_id", "finished_at").agg((later > 0).alias("_repeated"))
    daily = chat.groupBy("store_id", local_date(F.col("finished_at"), offset_hours).alias("local_day")).agg(
        F.count(F.lit(1)).alias("finished"), F.count_if("_repeated").alias("repeated")
    )
    return daily.withColumn("repeat_pct", F.lit(100.0) * F.col("repeated") / F.col("finished"))


def shown_waits(snapshots: DataFrame) -> DataFrame:
    """Periods in which a ticket's newest export called it waiting, per store.

    Copies of an export need no grouping of their own: all but the last make an empty
    period, and those are left out.
    """
    in_order = Window.partitionBy("ticket_id").orderBy("begins")
    waiting_at = F.when(F.col("status") == WAITING, F.col("store_id")).alias("store_id")
    exports = snapshots.select("ticket_id", waiting_at, F.col("exported_at").alias("begins"))
    periods = exports.withColumn("ends", F.lead("begins").over(in_order))
    waiting = periods.filter(F.col("store_id").isNotNull() & ~F.col("begins").eqNullSafe(F.col("ends")))
    return waiting.select("store_id", "begins", "ends")


def real_waits(current: DataFrame) -> DataFrame:
    """Periods from a ticket's creation until a seller started it, per store."""
    served = current.filter((F.col("started_at") > F.col("created_at")) & F.col("store_id").isNotNull())
    return served.select("store_id", F.col("created_at").alias("begins"), F.col("started_at").alias("ends"))
