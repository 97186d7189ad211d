"""Order-dependent helpers on small hand-built groups."""

from __future__ import annotations

from pyspark.sql import functions as F

from storeops.operators.sequences import running_total


def test_running_total_sums_inside_buckets_before_it_joins_their_offsets(spark):
    rows = [("a", 1, 5), ("a", 2, None), ("a", 11, 7), ("a", 12, -1), ("a", 31, None), ("a", 32, 2), ("b", 3, 4), (None, 1, 9)]
    df = spark.createDataFrame(rows, "key string, at int, value long")
    total = running_total(df, ["key"], ["at"], F.floor(F.col("at") / 10), "value", "total")
    plan = total._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Window")
    # A bucket that begins with unknown values has no total before its first known one.
    assert {(r.key, r.at): r.total for r in total.collect()} == {
        ("a", 1): 5, ("a", 2): 5, ("a", 11): 12, ("a", 12): 11, ("a", 31): None, ("a", 32): 13, ("b", 3): 4,
    }
    assert total.columns == ["key", "at", "value", "total"]
