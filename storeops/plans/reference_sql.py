"""Reference SQL for the jobs, written independently for DuckDB.

Each ``sql/<job>.sql`` (beside the batch plans, and beside the streaming jobs)
states what the job returns over the lake tables (views
named after the tables). ``${as_of}`` stands for the run instant and ``${<job>}`` for the
rows of another job. The test suite
runs these in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

from storeops.functions.clock import RunClock
from storeops.plans.common import DEFAULT_AS_OF

SQL_DIR = Path(__file__).with_name("sql")
STREAMING_SQL_DIR = Path(__file__).parent.parent / "streaming" / "sql"
SQL_DIRS = (SQL_DIR, STREAMING_SQL_DIR)


def sql_files() -> dict[str, Path]:
    return {p.stem: p for d in SQL_DIRS for p in sorted(d.glob("*.sql"))}


def reference_sql(name: str, as_of=DEFAULT_AS_OF) -> str:
    text = sql_files()[name].read_text(encoding="utf-8")
    text = text.replace("${as_of}", RunClock.at(as_of).as_of.isoformat(sep=" "))
    return re.sub(r"\$\{(\w+)\}", lambda job: f"({reference_sql(job[1], as_of)})", text)


def reference_queries(as_of=DEFAULT_AS_OF) -> dict[str, str]:
    return {name: reference_sql(name, as_of) for name in sorted(sql_files())}
