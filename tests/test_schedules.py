"""Shifts, usual hours and incentives on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from storeops.plans import operations
from storeops.schemas import TABLES


def _write(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    for name in TABLES:
        spark.createDataFrame(rows.get(name, []), TABLES[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _tables(spark, folder: str) -> str:
    rule = (480, 60, 10)
    sold = lambda employee, month, target, actual: (employee, 7, 1, 1, 2024, month, 5, Decimal(target), Decimal(actual), Decimal(0), Decimal(9))
    monday = lambda i, day, times: [(f"{i}-{day}-{t}", 1, 7, f"2024-01-{day:02d}", t, 21) for t in times]
    return _write(spark, folder, {
        "shifts": [
            (1, 1, 7, 21, 50, "09:00", "2024-01-08", "18:00", *rule),
            (1, 1, 7, 21, 50, "09:00", "2024-01-08", "18:00", *rule),  # a copy
            (2, 1, 7, 21, 51, "10:00", "2024-01-15", "19:00", *rule),
            (3, 1, 7, 21, 50, "22:00", "2024-01-17", "06:00", *rule),  # began on the 16th
            (4, 2, 7, 22, 50, "09:00", "2024-01-08", "18:00", *rule),  # another company
            (5, 3, 7, 21, None, "09:00", "2024-01-08", "18:00", None, None, None),
        ],
        "punches": monday("a", 1, ["09:02", "18:00"]) + monday("b", 8, ["09:10", "12:00", "13:00", "18:05"]) + monday("c", 15, ["10:11", "23:59"]),
        "merchandise_sales": [sold(1, 1, 100, 115), sold(1, 12, 100, 10), sold(2, 1, 0, 50)],
        "incentives": [
            (1, 1, "21", 2024, 1, "mercantil", 100, Decimal(10)),
            (2, 1, "21", 2024, 1, " MERCANTIL ", 115, Decimal(20)),
            (3, 1, "21", 2024, 1, "mercantil", 116, Decimal(99)),
            (3, 1, "21", 2024, 1, "mercantil", 116, Decimal(99)),  # a copy
            (4, 1, "21 ", 2024, 1, "mercantil", 1, Decimal(500)),  # not exactly the company
            (5, 2, "21", 2024, 1, "mercantil", 100, Decimal(10)),  # no target to reach
            (6, 1, "21", 2024, 1, "servico", 100, Decimal(10)),  # nothing sold
        ],
    })


def test_company_scope(spark, scratch_dir):
    rows = operations.company_scope_filter(spark, _tables(spark, scratch_dir)).collect()
    schedule = {
        (r["employee_id"], r["weekday"]): tuple(r[c] for c in ("schedule_id", "tolerance_minutes", "shifts", "usual_start", "usual_end", "days_worked"))
        for r in rows if r["record"] == "schedule"
    }
    # Medians over three Mondays: 9:02, 9:10, 10:11 and 18:00, 18:05, 23:59.
    assert schedule == {(1, 1): (51, 10, 2, 550.0, 1085.0, 3), (1, 2): (50, 10, 1, None, None, 0), (3, 1): (None, None, 1, None, None, 0)}
    reached = {r["incentive_id"]: r["reached"] for r in rows if r["record"] == "incentive"}
    assert reached == {1: True, 2: True, 3: False, 5: False, 6: False}
