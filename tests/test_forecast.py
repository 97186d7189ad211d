"""The demand forecasts against a brute-force recomputation and on held-out days.

The brute force builds the full calendar in plain Python (every day or hour,
zeros included) and applies the definition directly; the Spark jobs count days
and hours by arithmetic instead, so the two meet only if that arithmetic holds.
Inputs are small rows built here, with NULL amounts, impossible dates, repeated
rows, stores that start late and tickets re-exported in several states.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from storeops.operators.forecast import daily_sales_forecast, hourly_arrival_forecast
from storeops.operators.tickets import current_tickets
from storeops.schemas import TABLES


def _sales_row(store, day: dt.date | tuple, actual):
    y, m, d = (day.year, day.month, day.day) if isinstance(day, dt.date) else day
    amount = None if actual is None else Decimal(f"{actual:.2f}")
    return (1, store, 10, 20, y, m, d, Decimal("0.00"), amount, None, None)


def _brute_sales(rows, through: dt.date, lookback: int, recent: int):
    start = through - dt.timedelta(days=lookback - 1)
    recent_start = through - dt.timedelta(days=recent - 1)
    daily = defaultdict(float)
    first = {}
    for r in rows:
        try:
            day = dt.date(r[4], r[5], r[6])
        except ValueError:
            continue
        if not start <= day <= through:
            continue
        daily[(r[1], day)] += float(r[8]) if r[8] is not None else 0.0
        first[r[1]] = min(first.get(r[1], day), day)
    nxt = through + dt.timedelta(days=1)
    out = {}
    for store, f in first.items():
        days = [f + dt.timedelta(days=i) for i in range((through - f).days + 1)]
        values = {d: daily.get((store, d), 0.0) for d in days}
        mean = sum(values.values()) / len(days)
        rec = [v for d, v in values.items() if d >= recent_start]
        level = sum(rec) / len(rec)
        d = nxt
        while d.month == nxt.month:
            same = [v for day, v in values.items() if day.weekday() == d.weekday()]
            index = 1.0 if not same or mean == 0 else (sum(same) / len(same)) / mean
            out[(store, d)] = level * index
            d += dt.timedelta(days=1)
    return out


def test_sales_forecast_matches_brute_force(spark):
    rng = random.Random(7)
    through = dt.date(2024, 1, 16)
    rows = []
    # Store 1: eight weeks of daily rows with a weekday pattern, two sellers a day.
    for i in range(70):
        day = through - dt.timedelta(days=i)
        for _ in range(2):
            rows.append(_sales_row(1, day, 100 + 50 * day.weekday() + rng.uniform(0, 10)))
    # Store 2: starts ten days ago, skips two days, has a NULL amount and a repeated row.
    for i in range(10):
        if i in (3, 4):
            continue
        rows.append(_sales_row(2, through - dt.timedelta(days=i), rng.uniform(50, 80)))
    rows.append(_sales_row(2, through, None))
    rows.append(rows[-2])
    # Store 3: only impossible dates and a row after ``through``: no forecast.
    rows.append(_sales_row(3, (2024, 1, 32), 10.0))
    rows.append(_sales_row(3, (2023, 13, 1), 10.0))
    rows.append(_sales_row(3, dt.date(2024, 1, 17), 10.0))
    # Store 4: all amounts zero, so the weekday index falls back to 1.
    rows.append(_sales_row(4, through - dt.timedelta(days=1), 0.0))

    merch = spark.createDataFrame(rows, TABLES["merchandise_sales"])
    got = {
        (r.store_id, r.sale_date): r.forecast_sales
        for r in daily_sales_forecast(merch, through, lookback_days=56, recent_days=7).collect()
    }
    want = _brute_sales(rows, through, 56, 7)
    assert set(got) == set(want)
    assert {s for s, _ in got} == {1, 2, 4}
    for key, value in want.items():
        assert got[key] == pytest.approx(value, rel=1e-9, abs=1e-9), key


def test_sales_forecast_beats_flat_mean_on_held_out_days(spark):
    """Trained up to the 14th, scored on the 15th to the 31st of a weekly-seasonal store."""
    rng = random.Random(11)
    last = dt.date(2024, 1, 31)
    through = dt.date(2024, 1, 14)
    weekday_level = [300, 320, 340, 360, 500, 900, 150]
    truth, rows = {}, []
    for i in range(90):
        day = last - dt.timedelta(days=i)
        v = weekday_level[day.weekday()] * rng.uniform(0.9, 1.1)
        truth[day] = v
        if day <= through:
            rows.append(_sales_row(9, day, v))
    merch = spark.createDataFrame(rows, TABLES["merchandise_sales"])
    got = {r.sale_date: r.forecast_sales for r in daily_sales_forecast(merch, through).collect()}
    assert sorted(got) == [through + dt.timedelta(days=i) for i in range(1, 18)]
    history = [v for d, v in truth.items() if through - dt.timedelta(days=55) <= d <= through]
    flat = sum(history) / len(history)
    err = sum(abs(got[d] - truth[d]) for d in got) / len(got)
    flat_err = sum(abs(flat - truth[d]) for d in got) / len(got)
    assert err < 0.5 * flat_err


def _ticket(tid, store, created: dt.datetime, exported: dt.datetime, status="FINALIZADO"):
    return (tid, store, status, "cliente", created, None, None, exported)


def _brute_arrivals(tickets, as_of: dt.datetime, weeks: int, horizon: int, offset: int):
    """Definition on a full local-hour calendar, tickets in their latest state at ``as_of``."""
    latest = {}
    for t in tickets:
        if t[7] <= as_of and (t[0] not in latest or t[7] > latest[t[0]][7]):
            latest[t[0]] = t
    shift = dt.timedelta(hours=offset)
    now = (as_of + shift).replace(minute=0, second=0, microsecond=0)
    counts = defaultdict(int)
    first = {}
    for t in latest.values():
        if t[1] is None or t[4] >= as_of:
            continue
        h = (t[4] + shift).replace(minute=0, second=0, microsecond=0)
        if h >= now:
            continue
        counts[(t[1], h)] += 1
        first[t[1]] = min(first.get(t[1], h), h)
    out = {}
    for store, f in first.items():
        start = max(f, now - dt.timedelta(weeks=weeks))
        for i in range(horizon):
            fh = now + dt.timedelta(hours=i)
            # Every past hour in the history window that shares fh's hour of the week.
            back = weeks + horizon // 168 + 2
            past = [fh - dt.timedelta(weeks=k) for k in range(1, back + 1)]
            past = [p for p in past if start <= p < now]
            out[(store, fh)] = (sum(counts[(store, p)] for p in past) / len(past)) if past else None
    return out


def test_arrival_forecast_matches_brute_force(spark):
    rng = random.Random(3)
    as_of = dt.datetime(2024, 1, 17, 22, 30)
    rows = []
    n = 0
    for store, days_back in ((1, 40), (2, 9), (3, 2)):
        for _ in range(400 if store == 1 else 60):
            n += 1
            created = as_of - dt.timedelta(minutes=rng.uniform(0, days_back * 24 * 60))
            rows.append(_ticket(f"t{n}", store, created, created + dt.timedelta(minutes=1)))
    # Re-exported tickets: the later snapshot moves one to another store, and an
    # export after the run instant must not count.
    rows.append(_ticket("t1", 2, rows[0][4], rows[0][7] + dt.timedelta(minutes=5)))
    rows.append(_ticket("t2", 3, rows[1][4], as_of + dt.timedelta(minutes=5)))
    # A ticket without a store, an exact copy, and one created after the run instant.
    rows.append(_ticket("x1", None, as_of - dt.timedelta(hours=2), as_of - dt.timedelta(hours=1)))
    rows.append(rows[5])
    rows.append(_ticket("late", 1, as_of + dt.timedelta(minutes=10), as_of - dt.timedelta(minutes=1)))

    tickets = spark.createDataFrame(rows, TABLES["tickets"])
    got = {
        (r.store_id, r.hour_start): r.forecast_arrivals
        for r in hourly_arrival_forecast(current_tickets(tickets, as_of), as_of, weeks=4, horizon_hours=200).collect()
    }
    want = _brute_arrivals(rows, as_of, 4, 200, -3)
    assert set(got) == set(want)
    for key, value in want.items():
        if value is None:
            assert got[key] is None, key
        else:
            assert got[key] == pytest.approx(value, rel=1e-12), key


def test_arrival_forecast_on_odd_tables(spark, odd):
    from storeops.plans.operations import queue_demand_forecast

    rows = queue_demand_forecast(spark, odd).collect()
    assert rows
    assert all(r.forecast_arrivals is None or (r.forecast_arrivals >= 0 and not math.isnan(r.forecast_arrivals)) for r in rows)
    keys = [(r.store_id, r.hour_start) for r in rows]
    assert len(keys) == len(set(keys))
