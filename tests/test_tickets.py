"""Ticket operators on small hand-built snapshot histories."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from storeops.operators.sequences import overlapping_periods
from storeops.operators.tickets import current_tickets, real_waits, shown_waits, ticket_abandonment
from storeops.schemas import TABLES

T0 = dt.datetime(2024, 1, 10, 15, 0)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_abandonment_uses_the_whole_history(spark):
    rows = [
        # Waits, then is exported cancelled twice: abandoned, gave up by minute 20.
        ("t1", 7, "NAO_INICIADO", "a", at(0), None, None, at(10)),
        ("t1", 7, "CANCELADO", "a", at(0), None, None, at(20)),
        ("t1", 7, "CANCELADO", "a", at(0), None, None, at(30)),
        ("t1", 7, "CANCELADO", "a", at(0), None, None, at(30)),  # repeated snapshot
        # Started once, later cancelled: not abandoned.
        ("t2", 7, "INICIADO", "b", at(5), at(6), None, at(10)),
        ("t2", 7, "CANCELADO", "b", at(5), None, None, at(40)),
        # Cancelled earlier, reopened later: not abandoned now.
        ("t3", 7, "CANCELADO", "c", at(1), None, None, at(10)),
        ("t3", 7, "NAO_INICIADO", "c", at(1), None, None, at(50)),
        # Latest status unknown: counted as created only.
        ("t4", 7, None, "d", at(2), None, None, at(10)),
        # No store: left out.
        ("t5", None, "CANCELADO", "e", at(3), None, None, at(10)),
        # Another store, created before the local midnight (UTC-3) of the next day.
        ("t6", 8, "CANCELADO", "f", dt.datetime(2024, 1, 11, 2, 30), None, None, dt.datetime(2024, 1, 11, 2, 45)),
    ]
    snapshots = spark.createDataFrame(rows, TABLES["tickets"])
    got = {r.store_id: r.asDict() for r in ticket_abandonment(snapshots).collect()}
    assert set(got) == {7, 8}
    s7 = got[7]
    assert (s7["local_day"], s7["created"], s7["abandoned"]) == (dt.date(2024, 1, 10), 4, 1)
    assert s7["abandoned_share"] == 0.25
    assert s7["avg_minutes_to_cancel"] == s7["max_minutes_to_cancel"] == 20.0
    s8 = got[8]
    assert (s8["local_day"], s8["created"], s8["abandoned"]) == (dt.date(2024, 1, 10), 1, 1)
    assert s8["max_minutes_to_cancel"] == 15.0


def test_shown_waits_order_the_exports_with_one_shuffle(spark):
    waits = ("NAO_INICIADO", "a", at(0), None, None)
    rows = [
        # Repeated exports: one period, until the next different instant.
        ("t1", 7, *waits, at(10)),
        ("t1", 7, *waits, at(10)),
        ("t1", 7, "INICIADO", "a", at(0), at(15), None, at(20)),
        ("t1", 7, "INICIADO", "a", at(0), at(15), None, at(20)),
        # An export without a store or status still ends the period before it.
        ("t2", 7, *waits, at(5)),
        ("t2", None, *waits, at(6)),
        ("t3", 8, *waits, at(5)),
        ("t3", 8, None, "a", at(0), None, None, at(7)),
        # Repeated last exports: open.
        ("t4", 8, *waits, at(9)),
        ("t4", 8, *waits, at(9)),
    ]
    waits = shown_waits(spark.createDataFrame(rows, TABLES["tickets"]))
    assert waits._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert Counter(map(tuple, waits.collect())) == Counter(
        [(7, at(10), at(20)), (7, at(5), at(6)), (8, at(5), at(7)), (8, at(9), None)]
    )


def test_current_tickets_shuffle_only_the_columns_asked_for(spark):
    rows = [
        ("t1", 7, "NAO_INICIADO", "a", at(0), None, None, at(10)),
        ("t1", None, "INICIADO", "a", at(0), at(15), None, at(20)),
        ("t2", 8, "INICIADO", None, at(1), at(2), None, at(10)),
    ]
    current = current_tickets(spark.createDataFrame(rows, TABLES["tickets"]), columns=["store_id", "created_at", "started_at"])
    assert set(map(tuple, current.collect())) == {(None, at(0), at(15)), (8, at(1), at(2))}
    grouped = [line for line in current._jdf.queryExecution().optimizedPlan().toString().splitlines() if "max_by" in line]
    assert grouped and not any("customer_name" in line for line in grouped)
    assert real_waits(current).collect() == [(8, at(1), at(2))]


def test_moments_count_the_periods_around_them(spark):
    periods = spark.createDataFrame(
        [(7, at(0), at(10)), (7, at(0), at(10)), (7, at(10), None), (7, at(-300), at(5)), (8, at(3), at(3)), (None, at(0), None)],
        "store_id long, begins timestamp_ntz, ends timestamp_ntz",
    )
    moments = spark.createDataFrame(
        [(1, 7, at(0)), (2, 7, at(5)), (3, 7, at(10)), (4, 7, at(-301)), (5, 8, at(3)), (6, 9, at(3)), (7, 7, at(900))],
        "id long, store_id long, at timestamp_ntz",
    )
    counted = overlapping_periods(periods, moments, ["store_id"])
    assert dict(counted.select("id", "periods").collect()) == {1: 3, 2: 2, 3: 1, 4: 0, 5: 0, 6: 0, 7: 1}
