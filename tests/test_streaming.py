"""The streaming reports equal their one-batch definitions in any split into
batches, with rows arriving out of export order, and across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from storeops.operators.tickets import latest_snapshots
from storeops.plans import operations
from storeops.plans.common import HISTORY_CONF
from storeops.streaming import jobs
from storeops.streaming.state import MergedTable
from tests.oracle import  normalize, spark_rows

PARTS = 5


def _split_export(src: str, dest: str, seed: int) -> list[str]:
    """Write the table's rows, shuffled, as PARTS files with increasing modification times."""
    table = pq.read_table(src)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    paths = []
    for i, chunk in enumerate(np.array_split(order, PARTS)):
        path = os.path.join(dest, f"part-{i:02d}.parquet")
        pq.write_table(table.take(chunk), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


CASES = {
    "ticket_state_merge": ("tickets", jobs.current_ticket_stream, jobs.read_current_tickets),
    "live_queue_depth": ("tickets", jobs.queue_depth_stream, jobs.read_queue_depth),
    "arrivals_stream": ("tickets", jobs.first_ticket_stream, jobs.read_arrivals),
    "busy_periods": ("tickets", jobs.first_ticket_stream, jobs.read_busy_periods),
    "queue_escalations": ("tickets", jobs.escalation_stream, jobs.read_escalations),
    "ticket_state_history": ("tickets", jobs.ticket_history_stream, jobs.read_ticket_history),
    "presence_stream": ("punches", jobs.presence_by_day_stream, jobs.read_presence),
}


def test_replayed_batches_and_merged_parts_change_nothing(spark, sf0001, scratch_dir):
    tickets = spark.read.parquet(os.path.join(sf0001, "tickets.parquet"))
    table = MergedTable(spark, scratch_dir, jobs.TICKETS, ["ticket_id"], "exported_at", merge_parts=2)
    for batch_id in (0, 0, 1, 1, 2, 2, 3, 4):
        table.merge(tickets.filter(F.pmod(F.hash("exported_at"), F.lit(5)) == batch_id), batch_id)
    want = latest_snapshots(tickets)
    assert normalize(spark_rows(table.read())[1]) == normalize(spark_rows(want)[1])
    log = spark.read.parquet(table.log_path)
    assert log.filter("size(replaces) > 0").count() >= 2
    # Merges take parts of similar size, so the largest part is not rewritten by every merge.
    assert log.selectExpr("explode(replaces) as part").distinct().count() == log.selectExpr("explode(replaces)").count()


def test_queue_depth_follows_tickets_between_stores_and_replays(spark, scratch_dir):
    at = lambda minute: dt.datetime(2024, 1, 10, 12, minute)
    row = lambda ticket, store, status, minute: (ticket, store, status, None, at(0), None, None, at(minute))
    batches = [
        [row("a", 1, "NAO_INICIADO", 1), row("b", 1, "INICIADO", 5), row("c", 3, "NAO_INICIADO", 2)],
        [row("b", 2, "INICIADO", 6), row("a", 1, "NAO_INICIADO", 0)],  # b moves away, an old export of a comes late
        [row("c", None, "NAO_INICIADO", 7), row("a", 1, "FINALIZADO", 8)],  # store 3 has no ticket left
    ]
    want = [
        {(1, 1, 1, at(5)), (3, 1, 0, at(2))},
        {(1, 1, 0, at(1)), (2, 0, 1, at(6)), (3, 1, 0, at(2))},
        {(1, 0, 0, at(8)), (2, 0, 1, at(6))},
    ]
    current, depth = jobs.current_table(spark, scratch_dir), jobs.depth_table(spark, scratch_dir)
    for batch_id, rows in enumerate(batches):
        for _ in range(2):  # the second time as after a failure
            jobs.merge_queue_depth(current, depth, spark.createDataFrame(rows, jobs.TICKETS), batch_id)
            assert {tuple(r) for r in jobs.read_queue_depth(spark, scratch_dir).collect()} == want[batch_id]


def test_reports_read_past_states_from_the_stored_history(spark, sf0001, scratch_dir):
    """With a stored history the ticket reports work in a folder that has no ticket export."""
    source, result = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "result")
    other_tables = os.path.join(scratch_dir, "tables")
    os.makedirs(source)
    os.makedirs(other_tables)
    _split_export(os.path.join(sf0001, "tickets.parquet"), source, seed=3)
    jobs.ticket_history_stream(spark, source, result, os.path.join(scratch_dir, "checkpoint"), max_files_per_trigger=1)
    reports = (
        operations.tickets_in_window, operations.tickets_touched, operations.store_queue_depth,
        operations.ticket_status_counts, operations.recent_ticket_stores, operations.waiting_backlog,
    )
    for as_of in ("2024-01-10 15:00:00", "2024-01-17 22:30:00"):
        for report in reports:
            want = normalize(spark_rows(report(spark, sf0001, as_of=as_of))[1])
            spark.conf.set(HISTORY_CONF, result)
            try:
                got = normalize(spark_rows(report(spark, other_tables, as_of=as_of))[1])
            finally:
                spark.conf.unset(HISTORY_CONF)
            assert got == want


def test_unreadable_log_stops_the_batch(spark, sf0001, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "log"))
    with open(os.path.join(scratch_dir, "log", "part-0.parquet"), "w") as broken:
        broken.write("not a table")  # made up for the test
    table = MergedTable(spark, scratch_dir, jobs.TICKETS, ["ticket_id"], "exported_at")
    with pytest.raises(Exception):
        table.read()
