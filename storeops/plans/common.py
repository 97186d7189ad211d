"""What every job shares: the run instant, the table folder and the tickets at an instant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from storeops.functions.clock import RunClock
from storeops.operators.tickets import current_tickets
from storeops.schemas import TICKET_COLUMNS
from storeops.sources.tables import Tables
from storeops.streaming.jobs import read_tickets_at

AS_OF_CONF = "storeops.as_of"

# Result folder of ``ticket_history_stream``. If the session names one, the ticket reports
# read the tickets at their instant from it and never scan the export.
HISTORY_CONF = "storeops.ticket_history.dir"

# Run instant used when a job is given none and the session does not set
# ``storeops.as_of``: Wednesday 2024-01-17 22:30 UTC, 19:30 in the stores.
DEFAULT_AS_OF = "2024-01-17 22:30:00"


def run_clock(spark: SparkSession, as_of=None) -> RunClock:
    """The job's clock: ``as_of`` if given, else the session setting, else the default."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    return RunClock.at(as_of)


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def tickets_at(
    spark: SparkSession, tables_dir: str, as_of=None, columns: Sequence[str] = TICKET_COLUMNS
) -> DataFrame:
    """The ``columns`` of each ticket's latest state exported up to ``as_of`` (no cutoff when None).

    Comes from the stored ticket history if the session names one, else from the export.
    """
    history = spark.conf.get(HISTORY_CONF, None)
    if history:
        return read_tickets_at(spark, history, as_of).select(*columns)
    return current_tickets(tables(spark, tables_dir).tickets, as_of, columns)
