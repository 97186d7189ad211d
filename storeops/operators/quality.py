"""Data-quality reports over the lake tables.

Each check pre-aggregates on its own key before comparing against a master
table, so the anti-joins see one row per code, not one per fact row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeops.functions.text import clean_search_term

SALES_KEY_COLUMNS = ["employee_id", "store_id", "division_id", "region_id", "sale_year", "sale_month", "sale_day"]


def exact_duplicates(df: DataFrame, source: str, keep: list[str]) -> DataFrame:
    """Distinct full rows occurring more than once (NULL equals NULL in grouping)."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(F.lit(source).alias("source"), *keep, "copies")
    )


def sales_duplicate_report(merch: DataFrame, service: DataFrame) -> DataFrame:
    return exact_duplicates(merch, "merchandise_sales", SALES_KEY_COLUMNS).unionByName(
        exact_duplicates(service, "service_sales", SALES_KEY_COLUMNS)
    )


def code_references(df: DataFrame, table: str, columns: dict[str, str]) -> DataFrame:
    """(check_name, master, code) for each non-NULL code of ``columns`` in one scan.

    ``columns`` maps a fact column to the master it must exist in.
    """
    refs = F.array(
        *(
            F.struct(
                F.lit(f"{table}.{col}").alias("check_name"),
                F.lit(master).alias("master"),
                F.col(col).cast("long").alias("code"),
            )
            for col, master in columns.items()
        )
    )
    return df.select(F.explode(refs).alias("_r")).select("_r.*").filter(F.col("code").isNotNull())


def orphan_references(facts: list[DataFrame], masters: DataFrame) -> DataFrame:
    """Codes absent from their master, with how many fact rows carry them.

    ``facts`` are outputs of :func:`code_references`; ``masters`` has (master, code).
    Counting happens before the anti-join.
    """
    refs = facts[0]
    for f in facts[1:]:
        refs = refs.unionByName(f)
    counted = refs.groupBy("check_name", "master", "code").agg(F.count(F.lit(1)).alias("row_count"))
    known = masters.select("master", "code").distinct()
    return counted.join(known, ["master", "code"], "left_anti").select("check_name", "code", "row_count")


def key_reassignments(pairs: DataFrame) -> DataFrame:
    """Stores seen under two or more regions; ``pairs`` holds (store_id, region_id) per row."""
    per_region = pairs.groupBy("store_id", "region_id").agg(F.count(F.lit(1)).alias("_n"))
    per_store = per_region.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("regions"),
        F.sum("_n").alias("_total"),
        F.max(F.struct(F.col("_n"), (-F.col("region_id")).alias("_neg"))).alias("_main"),
    )
    return per_store.filter(F.col("regions") >= 2).select(
        "store_id",
        F.col("regions").cast("long"),
        (-F.col("_main._neg")).alias("main_region_id"),
        (F.col("_total") - F.col("_main._n")).cast("long").alias("rows_off"),
    )


def indicator_conflicts(indicators: DataFrame) -> DataFrame:
    versions = indicators.groupBy(*indicators.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("employee_id")
        .agg(F.sum("_n").cast("long").alias("row_count"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("versions") >= 2)
    )


def search_term_cleaning(tickets: DataFrame) -> DataFrame:
    return (
        tickets.select("ticket_id", "exported_at", F.col("customer_name").alias("raw"))
        .dropDuplicates(["ticket_id", "exported_at"])
        .withColumn("cleaned", clean_search_term(F.col("raw")))
    )


def sales_feed_gate(daily: DataFrame, day: dt.date, history_days: int = 28, least_days: int = 7, spreads: int = 5) -> DataFrame:
    """Stores whose sales of ``day`` are missing or far from their usual level.

    ``daily`` has one row per store and day (store_id, sale_date, merch_actual). Usual level
    and spread are the median and the median distance from it over the days before, so one
    campaign day does not widen the limits. Doubled and quadrupled amounts stay whole cents,
    and the comparison is exact.
    """
    value = F.col("merch_actual").cast("decimal(28,2)")
    past = (F.col("sale_date") < F.lit(day)) & (F.col("sale_date") >= F.lit(day - dt.timedelta(days=history_days)))
    stores = daily.filter(past | (F.col("sale_date") == F.lit(day))).groupBy("store_id").agg(
        F.sort_array(F.collect_list(F.when(past, value))).alias("_past"), F.max(F.when(~past, value)).alias("actual")
    )
    days = F.size("_past")

    def middle_two(values: Column) -> Column:
        """Twice the median of a sorted array."""
        return F.get(values, F.floor((days - 1) / 2).cast("int")) + F.get(values, F.floor(days / 2).cast("int"))

    judged = stores.filter(days >= least_days).withColumn("_usual2", middle_two(F.col("_past")))
    away = F.sort_array(F.transform("_past", lambda x: F.abs(x * 2 - F.col("_usual2"))))
    judged = judged.withColumn("_spread4", middle_two(away))
    actual4, usual4, reach4 = F.col("actual") * 4, F.col("_usual2") * 2, F.col("_spread4") * spreads
    reason = F.when(F.col("actual").isNull(), "missing").when(actual4 < usual4 - reach4, "low").when(actual4 > usual4 + reach4, "high")
    return judged.select(
        "store_id", reason.alias("reason"), "actual", (F.col("_usual2").cast("double") / 2).alias("usual"),
        (F.col("_spread4").cast("double") / 4).alias("spread"), days.cast("long").alias("days"),
    ).filter("reason is not null")
