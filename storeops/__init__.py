"""Retail store-operations analytics on Spark.

The package turns the chain's operational tables (sales against targets, the daily
category flash, staff register, clock punches, chat tickets, store master and
messaging accounts) into scorecards, store and queue status, alert outboxes and
data-quality reports.

Layout:

* ``functions``  column expressions (clock, text, dates, ratios)
* ``operators``  DataFrame-to-DataFrame building blocks, one domain per module
* ``sources``    typed readers for the lake tables and the raw exports
* ``plans``      end-to-end jobs that read a table folder and return a report
* ``streaming``  incremental forms of the ticket and punch jobs
* ``sinks``      snapshot, partition and outbox writers
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "sinks"]
