"""Jobs with no SQL statement, checked against brute-force versions in plain Python.

Connected components are compared with a union-find, approximate quantiles with
the exact rank of the value they return, and the shift and company-scope filters
with a pass over the raw table rows.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from storeops.operators.sequences import connected_components
from storeops.operators.tickets import wait_percentiles
from storeops.plans import operations, panels
from storeops.schemas import TABLES
from storeops.sources.tables import table_path


def union_find_components(edges):
    """``{right: smallest right id in its component}`` over (left, right) edges."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=repr)] = min(ra, rb, key=repr)

    by_left = defaultdict(list)
    for left, right in edges:
        parent.setdefault(("r", right), ("r", right))
        by_left[left].append(("r", right))
    for nodes in by_left.values():
        for node in nodes[1:]:
            union(nodes[0], node)
    groups = defaultdict(list)
    for node in parent:
        groups[find(node)].append(node[1])
    return {r: min(members) for members in groups.values() for r in members}


def rank_ok(values, q, p, accuracy):
    """``q`` is a value whose rank is within ``n / accuracy`` of ``p * n``."""
    n = len(values)
    below = sum(v < q for v in values)
    at_most = sum(v <= q for v in values)
    slack = math.ceil(n / accuracy) + 1
    return q in values and below - slack <= p * n <= at_most + slack


def test_components_match_union_find(spark):
    edges = [
        (1, 30), (1, 10),  # employee 1 links stores 10 and 30
        (1, 30),  # repeated edge
        (2, 30), (2, 40),  # 40 joins through employee 2
        (3, 20),  # store 20 alone
        (4, 50), (5, 50), (6, 50),  # many employees, one store
        (7, 60), (8, 60), (8, 5),  # store 5 is the smallest id of its group
        (9, 70), (9, 80), (10, 80), (10, 90), (11, 90), (11, 100),  # a long chain
    ]
    df = spark.createDataFrame(edges, "employee_id long, store_id long")
    got = {r.store_id: r.component for r in connected_components(df, "employee_id", "store_id").collect()}
    assert got == union_find_components(edges)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_staff_sharing_clusters_match_union_find(spark, sf001, odd, folder):
    from storeops.operators import attainment as att
    from storeops.plans.common import run_clock, tables

    tables_dir = sf001 if folder == "sf0.01" else odd
    clock = run_clock(spark, None)
    merch = att.month_to_date(tables(spark, tables_dir).merchandise_sales, clock.yesterday)
    edges = [(r.employee_id, r.store_id) for r in merch.select("employee_id", "store_id").distinct().collect()]
    want = union_find_components(edges)
    sizes = Counter(want.values())
    got = {r.store_id: (r.cluster_id, r.cluster_size) for r in panels.staff_sharing_clusters(spark, tables_dir).collect()}
    assert got == {s: (c, sizes[c]) for s, c in want.items()}


def test_wait_percentiles_have_the_right_rank(spark):
    t0 = dt.datetime(2024, 1, 10, 12, 0)
    rows = []
    # A hot store with many tickets, waits 0..199 minutes with repeats.
    for i in range(400):
        rows.append((f"h{i}", 1, "FINALIZADO", "x", t0, t0 + dt.timedelta(minutes=i % 200), None, t0))
    # A store with one ticket, one never started, and a ticket with no store.
    rows.append(("s1", 2, "INICIADO", "y", t0, t0 + dt.timedelta(minutes=7), None, t0))
    rows.append(("s2", 2, "NAO_INICIADO", "y", t0, None, None, t0))
    rows.append(("s3", None, "INICIADO", "z", t0, t0 + dt.timedelta(minutes=3), None, t0))
    current = spark.createDataFrame(rows, TABLES["tickets"])
    got = {r.store_id: r for r in wait_percentiles(current).collect()}
    assert set(got) == {1, 2}
    hot = [float(i % 200) for i in range(400)]
    assert got[1].tickets == 400
    assert rank_ok(hot, got[1].p50_wait_min, 0.5, 10_000)
    assert rank_ok(hot, got[1].p90_wait_min, 0.9, 10_000)
    assert (got[2].tickets, got[2].p50_wait_min, got[2].p90_wait_min) == (1, 7.0, 7.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ticket_wait_percentiles_on_tables(spark, sf001, odd, folder):
    from storeops.functions.clock import minutes_between
    from storeops.operators.tickets import current_tickets
    from storeops.plans.common import tables

    tables_dir = sf001 if folder == "sf0.01" else odd
    cur = current_tickets(tables(spark, tables_dir).tickets).filter(
        F.col("store_id").isNotNull() & F.col("started_at").isNotNull()
    )
    waits = defaultdict(list)
    for r in cur.select("store_id", minutes_between(F.col("created_at"), F.col("started_at")).alias("w")).collect():
        waits[r.store_id].append(r.w)
    got = operations.ticket_wait_percentiles(spark, tables_dir).collect()
    assert {r.store_id for r in got} == set(waits)
    for r in got:
        assert r.tickets == len(waits[r.store_id])
        assert rank_ok(waits[r.store_id], r.p50_wait_min, 0.5, 10_000)
        assert rank_ok(waits[r.store_id], r.p90_wait_min, 0.9, 10_000)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_attainment_quantiles_on_tables(spark, sf001, odd, folder):
    tables_dir = sf001 if folder == "sf0.01" else odd
    scores = panels.month_to_date_attainment(spark, tables_dir).filter(
        (F.col("has_target") == 1) & F.col("merch_pct").isNotNull()
    )
    by_region = defaultdict(list)
    for r in scores.select("region_id", "merch_pct").collect():
        by_region[r.region_id].append(r.merch_pct)
    got = panels.attainment_quantiles(spark, tables_dir).collect()
    assert {r.region_id for r in got} == set(by_region)
    for r in got:
        values = by_region[r.region_id]
        assert r.sellers == len(values)
        for q, p in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)):
            assert rank_ok(values, q, p, 10_000)
        assert r.q25 <= r.q50 <= r.q75


YMD = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$")
HHMM = re.compile(r"^([0-9]{1,2}):([0-9]{2})$")


def _day(text):
    m = YMD.match(text or "")
    if not m:
        return None
    try:
        return dt.date(*(int(g) for g in m.groups()))
    except ValueError:
        return None


def _minute(text):
    m = HHMM.match(text or "")
    if not m:
        return None
    h, mi = int(m.group(1)), int(m.group(2))
    return h * 60 + mi if h <= 23 and mi <= 59 else None


def _raw_rows(tables_dir, name):
    path = table_path(tables_dir, name)
    return pq.read_table(path).to_pylist() if os.path.isfile(path) else pq.ParquetDataset(path).read().to_pylist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shift_end_filter_matches_raw_shifts(spark, sf001, odd, folder):
    tables_dir = sf001 if folder == "sf0.01" else odd
    rows = {r["shift_id"]: r for r in _raw_rows(tables_dir, "shifts") if r["company_id"] == 21}
    day = Counter(_day(r["end_date"]) for r in rows.values() if _day(r["end_date"])).most_common(1)[0][0]
    want = [tuple(r.values()) for r in rows.values() if _day(r["end_date"]) == day]
    got = [tuple(r) for r in operations.shift_end_filter(spark, tables_dir, day=day).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_presence_spans_match_sorted_pairing(spark):
    from storeops.operators.attendance import presence_spans

    day = dt.date(2024, 1, 10)
    # One busy employee-day over many minutes with ties on the minute, a short day with an
    # unmatched last punch, and two punches in one minute.
    rows = [(f"p{i:03d}", 1, 7, day, (i * 7) % 1440) for i in range(301)]
    rows += [("q1", 2, 7, day, 480), ("q2", 2, 7, day, 720), ("q3", 2, 7, day, 900)]
    rows += [("r1", 3, 8, day, 600), ("r2", 3, 8, day, 600)]
    valid = spark.createDataFrame(rows, "punch_id string, employee_id long, store_id long, work_day date, minute int")
    punched = defaultdict(list)
    for _, employee, _, _, minute in rows:
        punched[employee].append(minute)
    present = {e: set() for e in punched}
    for employee, minutes in punched.items():
        ordered = sorted(minutes)
        for start, end in zip(ordered[::2], ordered[1::2]):
            present[employee].update(range(start, end))
    got = {e: set() for e in punched}
    for r in presence_spans(valid).collect():
        if r["end_minute"] is not None:
            assert not got[r["employee_id"]] & set(range(r["start_minute"], r["end_minute"]))
            got[r["employee_id"]].update(range(r["start_minute"], r["end_minute"]))
    assert got == present
