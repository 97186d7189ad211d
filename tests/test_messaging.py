"""Results messages on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from storeops.plans.messaging import results_push
from storeops.schemas import TABLES
from storeops.sinks import PUBLISH_CONF, published


def test_sellers_get_their_own_results_over_all_stores(spark, scratch_dir):
    day = (2024, 1, 10)
    money = Decimal
    rows = {
        "employees": [(1, "ANA LIMA", "VENDEDOR", 21), (2, "RUI SA", "CAIXA", 21), (3, "EVA REIS", "VENDEDOR", 21), (4, "LIA", "VENDEDOR", 21)],
        "merchandise_sales": [
            (1, 7, 1, 1, *day, money(100), money(150), money(10), money(5)),
            (1, 8, 1, 2, *day, money(100), money(70), money(10), money(5)),
            (2, 7, 1, 1, *day, money(100), money(100), money(10), money(10)),
            (3, 7, 1, 1, *day, money(100), money(100), money(10), money(10)),
        ],
        "service_sales": [(4, 7, 1, 1, *day, money(10), money(20))],
        # Two accounts for 1, a padded login for 3, one account for 4.
        "users": [(10, "2100000001", None), (11, "2100000001", None), (12, "2100000003 ", None), (13, "2100000004", None)],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, TABLES[name]).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    spark.conf.set(PUBLISH_CONF, os.path.join(scratch_dir, "published"))

    got = {row["user_id"]: row for row in results_push(spark, scratch_dir, as_of="2024-01-18 01:00:00").collect()}

    assert set(got) == {10, 11, 13}
    assert round(got[10]["merch_pct"], 9) == 110.0 and got[10]["credit_pct"] == 50.0 and got[10]["service_pct"] is None
    assert "110.0%" in got[10]["message"] and got[10]["label"] in got[10]["message"]
    assert got[13]["merch_pct"] is None and got[13]["has_target"] is None and "200.0%" in got[13]["message"]
    assert got[10]["type"] == "message" and got[10]["text"] == "" and got[10]["run_date"] == dt.date(2024, 1, 17)
    results_push(spark, scratch_dir, as_of="2024-01-18 01:00:00")
    assert published(spark, "results/2024-01-17").count() == 3
