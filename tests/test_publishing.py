"""Published tables: re-runs, empty re-runs, other dates, and reports that write what they return."""

from __future__ import annotations

import os
from storeops.plans import outbox, panels
from storeops.sinks import PUBLISH_CONF, publish, published
from storeops.streaming import jobs


def test_newest_version_counts_even_without_rows(spark, scratch_dir):
    spark.conf.set(PUBLISH_CONF, scratch_dir)
    assert published(spark, "outbox/2024-01-01") is None
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "user_id long, message string")
    publish(rows, "outbox/2024-01-01")
    publish(rows.limit(1), "outbox/2024-01-02")
    assert published(spark, "outbox/2024-01-01").count() == 2
    assert publish(rows.filter("false"), "outbox/2024-01-01").count() == 0
    assert published(spark, "outbox/2024-01-01").count() == 0
    assert published(spark, "outbox/2024-01-02").count() == 1


def test_reports_write_what_they_return(spark, sf0001, scratch_dir):
    spark.conf.set(PUBLISH_CONF, os.path.join(scratch_dir, "reports"))
    panel = panels.team_panel(spark, sf0001)
    assert sorted(map(str, panel.collect())) == sorted(map(str, published(spark, "team_panel").collect()))
    statuses = [row["status"] for row in panel.select("status").collect()]
    assert statuses == sorted(statuses)
    day = outbox.daily_outbox(spark, sf0001)
    run_date = day.first()["run_date"]
    outbox.daily_outbox(spark, sf0001)
    assert published(spark, f"outbox/{run_date}").count() == day.count()


def test_all_alert_runs_of_a_day_can_be_read(spark, sf0001, scratch_dir):
    spark.conf.set(PUBLISH_CONF, os.path.join(scratch_dir, "alerts"))
    for job, name in ((outbox.seller_alerts, "seller"), (outbox.manager_alerts, "manager")):
        first = job(spark, sf0001, as_of="2024-01-17 21:00:00").count()
        second = job(spark, sf0001, as_of="2024-01-17 22:30:00").count()
        assert first and second
        assert published(spark, f"alerts/{name}/2024-01-17").count() == first + second
    # A version that replaces the table ends what was added before it.
    rows = spark.createDataFrame([(1,)], "user_id long")
    publish(rows, "t", append=True)
    publish(rows, "t")
    publish(rows, "t", append=True)
    assert published(spark, "t").count() == 2


def test_current_tickets_have_no_cutoff_unless_given(spark, sf0001):
    tickets = spark.read.parquet(os.path.join(sf0001, "tickets.parquet"))
    every = tickets.select("ticket_id").distinct().count()
    assert jobs.ticket_state_merge(spark, sf0001).count() == every
    assert jobs.ticket_state_merge(spark, sf0001, as_of="2024-01-17 22:30:00").count() < every
