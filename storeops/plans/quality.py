"""Data-quality jobs over the lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeops.operators import quality as q
from storeops.operators import stores as st
from storeops.operators.attainment import store_daily_sales
from storeops.plans.common import run_clock, tables


def sales_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows repeated exactly in the merchandise and service sales tables."""
    t = tables(spark, tables_dir)
    return q.sales_duplicate_report(t.merchandise_sales, t.service_sales)


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes in fact tables missing from the store master or the employee register."""
    t = tables(spark, tables_dir)
    emp, store = "employees", "stores"
    facts = [
        q.code_references(t.merchandise_sales, "merchandise_sales", {"employee_id": emp, "store_id": store}),
        q.code_references(t.service_sales, "service_sales", {"employee_id": emp, "store_id": store}),
        q.code_references(t.category_flash, "category_flash", {"store_id": store}),
        q.code_references(t.punches, "punches", {"employee_id": emp, "store_id": store}),
        q.code_references(t.tickets, "tickets", {"store_id": store}),
    ]
    masters = t.employees.select(F.lit(emp).alias("master"), F.col("employee_id").alias("code")).unionByName(
        t.stores.select(F.lit(store).alias("master"), F.col("store_id").alias("code"))
    )
    return q.orphan_references(facts, masters)


def store_hours_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-master hours that are missing, unreadable or close no later than they open."""
    return st.store_hours_anomalies(tables(spark, tables_dir).stores)


def key_reassignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores that appear under more than one region across sales and flash."""
    t = tables(spark, tables_dir)
    pairs = (
        t.merchandise_sales.select("store_id", "region_id")
        .unionByName(t.service_sales.select("store_id", "region_id"))
        .unionByName(t.category_flash.select("store_id", "region_id"))
    )
    return q.key_reassignments(pairs)


def indicator_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers whose activity-indicator rows disagree."""
    return q.indicator_conflicts(tables(spark, tables_dir).indicators)


def search_term_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer names passed through the search-input guard."""
    return q.search_term_cleaning(tables(spark, tables_dir).tickets)


def sales_feed_gate(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Stores whose latest sales are missing or far from their usual level."""
    t = tables(spark, tables_dir)
    return q.sales_feed_gate(store_daily_sales(t.merchandise_sales, t.service_sales), run_clock(spark, as_of).yesterday)
