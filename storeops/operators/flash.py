"""The day's category flash: per-store category totals, online share and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeops.functions.clock import RunClock
from storeops.functions.ratios import share

CATEGORY_KEY = ["store_id", "division_id", "region_id", "category"]


def category_totals(flash: DataFrame) -> DataFrame:
    """Summed target, in-store and online sales per store, division, region and category.

    Category text is grouped exactly as written; sums are taken in decimal and
    published as double.
    """
    return flash.groupBy(*CATEGORY_KEY).agg(
        F.sum("merch_target").cast("double").alias("target"),
        F.sum("store_actual").cast("double").alias("store_sales"),
        F.sum("online_actual").cast("double").alias("online_sales"),
    )


def category_panel(flash: DataFrame, clock: RunClock) -> DataFrame:
    return category_totals(flash).withColumn("refreshed_at", clock.local_col())


def _canonical_categories(flash: DataFrame) -> DataFrame:
    return flash.filter(F.col("category").isNotNull()).withColumn(
        "category", F.upper(F.trim(F.col("category")))
    )


def _zsum(col: str):
    return F.sum(F.coalesce(F.col(col), F.lit(0))).cast("decimal(28,2)")


def category_online_share(flash: DataFrame) -> DataFrame:
    agg = _canonical_categories(flash).groupBy("region_id", "category").agg(
        _zsum("merch_target").alias("target"),
        _zsum("store_actual").alias("store_sales"),
        _zsum("online_actual").alias("online_sales"),
    )
    sold = F.col("store_sales") + F.col("online_sales")
    return agg.select(
        "region_id",
        "category",
        "target",
        "store_sales",
        "online_sales",
        share(F.col("online_sales"), sold).alias("online_share"),
        F.when(
            F.col("target") != 0,
            F.lit(100.0) * sold.cast("double") / F.col("target").cast("double"),
        ).alias("attainment_pct"),
    )


def store_category_gaps(flash: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` categories per store with the largest positive shortfall.

    The window runs over per-(store, category) aggregates, so its partitions are
    bounded by the category list, not by the flash rows.
    """
    agg = _canonical_categories(flash).groupBy("store_id", "category").agg(
        _zsum("merch_target").alias("target"),
        (_zsum("store_actual") + _zsum("online_actual")).cast("decimal(28,2)").alias("sales"),
    )
    gaps = agg.withColumn("gap", (F.col("target") - F.col("sales")).cast("decimal(28,2)")).filter(
        F.col("gap") > 0
    )
    w = Window.partitionBy("store_id").orderBy(F.col("gap").desc(), F.col("category").asc())
    return (
        gaps.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select("store_id", "rank", "category", "target", "sales", "gap")
    )
