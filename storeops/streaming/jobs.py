"""Incremental ticket and presence reports.

The ticket and punch exports arrive as files. Each job reads them as a stream and merges
every micro-batch into a table (:class:`storeops.streaming.state.MergedTable`):

* ``current_ticket_stream``: each ticket's latest exported state.
* ``queue_depth_stream``: the same, and each store's queue depth, of which a batch updates
  only the stores that it touches.
* ``escalation_stream``: tickets that waited too long for a seller, each listed once.
* ``first_ticket_stream``: each ticket's earliest exported state. Hourly arrivals and busy
  periods are read from it.
* ``ticket_history_stream``: every distinct snapshot with its period of validity. The
  tickets as of any past instant and the history of their states are read from it.
* ``presence_by_day_stream``: per employee, store and local day, distinct punch documents
  with a time; an odd count means clocked in.

A batch costs its own rows, whatever the age or order of its snapshots, and no Python runs
per ticket. All jobs checkpoint in a folder the caller names; a restart from it resumes
where the last committed batch ended.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeops.functions.clock import RunClock, floor_to_hour, ts_lit
from storeops.functions.dates import parse_ymd
from storeops.operators.attendance import PUNCH_COMPANY
from storeops.operators.sequences import gap_sessions
from storeops.operators.tickets import hourly_arrivals
from storeops.schemas import IN_PROGRESS, STARTED, TABLES, WAITING
from storeops.session import checkpoint_dataframe, finish, scratch_path
from storeops.sinks import publish
from storeops.sources.tables import table_glob
from storeops.streaming.state import HistoryTable, MergedTable

TICKETS = TABLES["tickets"]
FIRST_SEEN = T.StructType([TICKETS[name] for name in ("ticket_id", "store_id", "created_at", "exported_at")])
DEPTH = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("tickets", T.LongType()),
        T.StructField("waiting", T.LongType()),
        T.StructField("in_service", T.LongType()),
        T.StructField("last_export", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
PRESENCE = T.StructType(
    [
        T.StructField("punch_day", T.DateType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("punch_count", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def read_export_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet export files of ``table`` under ``path``, oldest file first."""
    reader = spark.readStream.schema(TABLES[table]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run(stream_writer, checkpoint: str, available_now: bool, timeout_s: int | None):
    query = stream_writer.option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="10 seconds")
    handle = query.start()
    if available_now:
        finish(handle, timeout_s)
    return handle


# ----------------------------------------------------------------- tickets


def current_table(spark: SparkSession, root: str) -> MergedTable:
    return MergedTable(spark, os.path.join(root, "current"), TICKETS, ["ticket_id"], "exported_at")


def first_table(spark: SparkSession, root: str) -> MergedTable:
    return MergedTable(spark, os.path.join(root, "first"), FIRST_SEEN, ["ticket_id"], "exported_at", newest=False)


def snapshot_table(spark: SparkSession, root: str) -> HistoryTable:
    return HistoryTable(spark, os.path.join(root, "snapshots"), TICKETS, ["ticket_id"], "exported_at")


def depth_table(spark: SparkSession, root: str) -> MergedTable:
    return MergedTable(spark, os.path.join(root, "depth"), DEPTH, ["store_id"], "batch_id")


def escalation_table(spark: SparkSession, root: str) -> MergedTable:
    return MergedTable(spark, os.path.join(root, "escalations"), FIRST_SEEN, ["ticket_id"], "exported_at", newest=False)


def proves_overdue(threshold_minutes: int) -> Column:
    """Whether a snapshot shows that its ticket waited longer than the threshold for a seller."""
    due = F.col("created_at") + F.make_dt_interval(mins=F.lit(threshold_minutes))
    still_waiting = F.col("started_at").isNull() & (F.col("status") == WAITING) & (F.col("exported_at") > due)
    return F.coalesce(F.col("started_at") > due, F.lit(False)) | F.coalesce(still_waiting, F.lit(False))


def _store_counts(tickets: DataFrame, sign: int) -> DataFrame:
    """Each ticket's share in its store's counts."""
    waiting = (F.col("status") == WAITING).cast("long")
    in_service = F.col("status").isin(STARTED, IN_PROGRESS).cast("long")
    return tickets.filter(F.col("store_id").isNotNull()).select(
        "store_id",
        F.lit(sign).cast("long").alias("tickets"),
        (F.coalesce(waiting, F.lit(0)) * sign).alias("waiting"),
        (F.coalesce(in_service, F.lit(0)) * sign).alias("in_service"),
        (F.col("exported_at") if sign > 0 else F.lit(None).cast("timestamp_ntz")).alias("last_export"),
    )


def _sum_counts(rows: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in ("tickets", "waiting", "in_service")]
    return rows.groupBy("store_id").agg(*totals, F.max("last_export").alias("last_export"))


def merge_queue_depth(current: MergedTable, depth: MergedTable, batch: DataFrame, batch_id: int) -> None:
    """Merge a batch of snapshots and write the new counts of the stores that it touches.

    The batch's tickets are looked up in the table as it was before the batch. Their old
    state is taken off their old store's counts and the new one added, so the counts of
    other tickets are never read again. Everything starts from the state before the batch:
    a replayed batch writes the same counts.
    """
    fresh = checkpoint_dataframe(current.keep(batch.select(*TICKETS.names)))
    old = checkpoint_dataframe(current.read(before=batch_id, among=fresh.select("ticket_id")))
    new = current.keep(old.unionByName(fresh))
    change = _sum_counts(_store_counts(new, 1).unionByName(_store_counts(old, -1)))
    known = depth.read(before=batch_id, among=change.select("store_id"))
    counts = checkpoint_dataframe(_sum_counts(change.unionByName(known.drop("batch_id"))))
    # A store's newest export can only go back if the ticket that brought it moves away.
    moved = old.alias("o").join(new.alias("n"), "ticket_id").filter(
        F.col("o.store_id").isNotNull() & ~F.col("o.store_id").eqNullSafe(F.col("n.store_id"))
    )
    left = moved.select(F.col("o.store_id").alias("store_id"), F.col("o.exported_at").alias("last_export"))
    behind = checkpoint_dataframe(left.join(known, ["store_id", "last_export"], "left_semi").select("store_id").distinct())
    if not behind.isEmpty():
        every = current.keep(current.read(before=batch_id).unionByName(fresh)).join(behind, "store_id", "left_semi")
        again = every.groupBy("store_id").agg(F.max("exported_at").alias("_last")).join(behind, "store_id", "right")
        counts = counts.join(again.withColumn("_again", F.lit(True)), "store_id", "left").withColumn(
            "last_export", F.when(F.col("_again"), F.col("_last")).otherwise(F.col("last_export"))
        )
    depth.merge(counts.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)
    current.merge(fresh, batch_id)


def _ticket_stream(merge_into):
    def start(
        spark: SparkSession,
        source: str,
        result_root: str,
        checkpoint: str,
        max_files_per_trigger: int | None = None,
        available_now: bool = True,
        timeout_s: int | None = None,
        cutoff=None,
    ):
        """Start (or resume) merging the ticket export; returns the streaming query.

        Snapshots exported after ``cutoff`` are left out if it is given.
        """
        snapshots = read_export_stream(spark, source, "tickets", max_files_per_trigger)
        if cutoff is not None:
            snapshots = snapshots.filter(F.col("exported_at") <= ts_lit(RunClock.at(cutoff).as_of))
        return _run(snapshots.writeStream.foreachBatch(merge_into(spark, result_root)), checkpoint, available_now, timeout_s)

    return start


current_ticket_stream = _ticket_stream(lambda spark, root: current_table(spark, root).merge)
first_ticket_stream = _ticket_stream(lambda spark, root: first_table(spark, root).merge)
ticket_history_stream = _ticket_stream(lambda spark, root: snapshot_table(spark, root).merge)
queue_depth_stream = _ticket_stream(
    lambda spark, root: partial(merge_queue_depth, current_table(spark, root), depth_table(spark, root))
)


def escalation_stream(spark: SparkSession, source: str, result_root: str, checkpoint: str, threshold_minutes: int = 15, **options):
    """Start (or resume) listing tickets that waited too long, each in the batch that first proves it."""

    def overdue_into(spark: SparkSession, root: str):
        table = escalation_table(spark, root)
        return lambda batch, batch_id: table.merge(batch.filter(proves_overdue(threshold_minutes)), batch_id)

    return _ticket_stream(overdue_into)(spark, source, result_root, checkpoint, **options)


def read_escalations(spark: SparkSession, result_root: str, threshold_minutes: int = 15) -> DataFrame:
    """Every escalated ticket once, with the instant from which it was overdue."""
    due = F.col("created_at") + F.make_dt_interval(mins=F.lit(threshold_minutes))
    return escalation_table(spark, result_root).read().select("ticket_id", "store_id", "created_at", due.alias("due_at"))


def read_current_tickets(spark: SparkSession, result_root: str) -> DataFrame:
    return current_table(spark, result_root).read()


def read_queue_depth(spark: SparkSession, result_root: str) -> DataFrame:
    """Per store: tickets waiting and in service now, and the newest export."""
    return depth_table(spark, result_root).read().filter("tickets > 0").drop("tickets", "batch_id")


def read_tickets_at(spark: SparkSession, result_root: str, as_of=None) -> DataFrame:
    """Each ticket's state as known at ``as_of``, or its latest one, from the stored history."""
    return snapshot_table(spark, result_root).read_at(dt.datetime.max if as_of is None else RunClock.at(as_of).as_of)


def read_arrivals(spark: SparkSession, result_root: str) -> DataFrame:
    """Tickets per store and local hour, each counted once."""
    return hourly_arrivals(first_table(spark, result_root).read())


def read_busy_periods(spark: SparkSession, result_root: str, gap_minutes: int = 30) -> DataFrame:
    """Bursts of arrivals per store, closed by ``gap_minutes`` without a new ticket.

    Sessions are found with hour buckets, so a store with most of the traffic is still
    split over many window partitions.
    """
    first = first_table(spark, result_root).read().filter(F.col("store_id").isNotNull())
    sessions = gap_sessions(first.select("store_id", "created_at"), "store_id", "created_at", gap_minutes, floor_to_hour(F.col("created_at")))
    return sessions.select(
        "store_id",
        F.col("session_start").cast("timestamp_ntz"),
        (F.col("last_event") + F.make_dt_interval(mins=F.lit(gap_minutes))).cast("timestamp_ntz").alias("session_end"),
        F.col("events").cast("long").alias("arrivals"),
    )


def read_ticket_history(spark: SparkSession, result_root: str) -> DataFrame:
    """One row per period in which a ticket's exported state stayed the same."""
    state = ["store_id", "status", "customer_name", "created_at", "started_at", "finished_at"]
    in_order = Window.partitionBy("ticket_id").orderBy("exported_at")
    rows = snapshot_table(spark, result_root).read().withColumn("_state", F.struct(*state))
    before = F.lag("_state").over(in_order)
    opened = rows.withColumn("_opens", (F.row_number().over(in_order) == 1) | ~F.col("_state").eqNullSafe(before))
    numbered = opened.withColumn("version", F.sum(F.col("_opens").cast("long")).over(in_order))
    versions = numbered.groupBy("ticket_id", "version").agg(
        F.first("_state").alias("_state"), F.min("exported_at").alias("valid_from"), F.count(F.lit(1)).alias("snapshots")
    )
    following = F.lead("valid_from").over(Window.partitionBy("ticket_id").orderBy("version"))
    return versions.select("ticket_id", "version", "_state.*", "valid_from", following.alias("valid_to"), "snapshots")


# ----------------------------------------------------------------- presence


def presence_table(spark: SparkSession, root: str) -> MergedTable:
    return MergedTable(spark, os.path.join(root, "presence"), PRESENCE, ["punch_day", "employee_id", "store_id"], "batch_id")


def presence_by_day_stream(
    spark: SparkSession,
    source: str,
    result_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    timeout_s: int | None = None,
    company: int = PUNCH_COMPANY,
):
    """Start (or resume) the presence stream; a batch writes only the days it changes."""
    table = presence_table(spark, result_root)
    punches = read_export_stream(spark, source, "punches", max_files_per_trigger)
    valid, day = parse_ymd(F.col("punch_date"))
    counted = (
        punches.filter(
            (F.col("company_id") == company)
            & F.col("employee_id").isNotNull()
            & F.col("store_id").isNotNull()
            & valid
        )
        .dropDuplicates(["punch_id"])
        .withColumn("punch_day", day)
        .groupBy("punch_day", "employee_id", "store_id")
        .agg(F.count("punch_time").alias("punch_count"))
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    return _run(counted.writeStream.outputMode("update").foreachBatch(apply), checkpoint, available_now, timeout_s)


def read_presence(spark: SparkSession, result_root: str) -> DataFrame:
    rows = presence_table(spark, result_root).read().drop("batch_id")
    return rows.withColumn("on_duty", F.col("punch_count") % 2 == 1)


# ------------------------------------------------- one run over a table folder


def _one_run(spark: SparkSession, tables_dir: str, table: str, start, **options) -> str:
    """Stream a whole table once into a new result folder; returns that folder."""
    root = scratch_path(spark, f"{table}-stream")
    start(spark, table_glob(tables_dir, table), os.path.join(root, "result"), os.path.join(root, "checkpoint"), **options)
    return os.path.join(root, "result")


def ticket_state_merge(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each ticket's latest exported snapshot, up to ``as_of`` only if it is given."""
    return read_current_tickets(spark, _one_run(spark, tables_dir, "tickets", current_ticket_stream, cutoff=as_of))


def live_queue_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue depth per store after streaming the whole ticket export once."""
    return read_queue_depth(spark, _one_run(spark, tables_dir, "tickets", queue_depth_stream))


def arrivals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly arrivals per store after streaming the whole ticket export once."""
    return read_arrivals(spark, _one_run(spark, tables_dir, "tickets", first_ticket_stream))


def busy_periods(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Bursts of ticket arrivals per store after streaming the whole ticket export once."""
    return read_busy_periods(spark, _one_run(spark, tables_dir, "tickets", first_ticket_stream), gap_minutes)


def queue_escalations(spark: SparkSession, tables_dir: str, threshold_minutes: int = 15) -> DataFrame:
    """Tickets that waited too long for a seller, after streaming the whole ticket export once."""
    root = _one_run(spark, tables_dir, "tickets", escalation_stream, threshold_minutes=threshold_minutes)
    return read_escalations(spark, root, threshold_minutes)


def ticket_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each ticket kept its state, to replay any past instant.

    Published as the newest version of the table ``ticket_state_history``.
    """
    history = read_ticket_history(spark, _one_run(spark, tables_dir, "tickets", ticket_history_stream))
    return publish(history, "ticket_state_history")


def presence_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-duty state per employee, store and day after streaming the punch export once."""
    return read_presence(spark, _one_run(spark, tables_dir, "punches", presence_by_day_stream))
