"""Sales panels: the daily category report, the seller scorecard and their relatives.

Each job takes a session, the folder holding the lake tables and the run instant,
and returns a lazy DataFrame; writing it is the caller's choice (see ``sinks``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeops.operators import attainment as att
from storeops.operators import flash
from storeops.operators.forecast import daily_sales_forecast
from storeops.operators.people import LOGIN_OFFSET, SELLER_COMPANY
from storeops.operators.people import seller_roster as roster_of
from storeops.operators.sequences import connected_components
from storeops.plans.common import run_clock, tables
from storeops.schemas import INDICATOR_COLUMNS
from storeops.sinks import publish

TEAM_PANEL_HEAD = [
    "username",
    "employee_id",
    "short_name",
    "store_id",
    "division_id",
    "region_id",
    "has_target",
    "merch_pct",
    "credit_pct",
    "service_pct",
    "status",
    "label",
    "refreshed_at",
]


def category_panel(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Daily category report: target, in-store and online sales per store and category.

    Published as the newest version of the table ``category_panel``.
    """
    clock = run_clock(spark, as_of)
    return publish(flash.category_panel(tables(spark, tables_dir).category_flash, clock), "category_panel")


def month_to_date_attainment(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Merchandise, credit and service attainment per seller key up to yesterday."""
    clock = run_clock(spark, as_of)
    t = tables(spark, tables_dir)
    return att.month_to_date_attainment(t.merchandise_sales, t.service_sales, clock.yesterday)


def attainment_classification(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Coaching status and label per seller key."""
    return att.classify_attainment(month_to_date_attainment(spark, tables_dir, as_of))


def seller_roster(
    spark: SparkSession, tables_dir: str, company: int = SELLER_COMPANY, offset: int = LOGIN_OFFSET
) -> DataFrame:
    """Employees eligible for the scorecard with display name and login."""
    return roster_of(tables(spark, tables_dir).employees, company, offset)


def team_panel(
    spark: SparkSession,
    tables_dir: str,
    as_of=None,
    company: int = SELLER_COMPANY,
    offset: int = LOGIN_OFFSET,
) -> DataFrame:
    """Month-to-date seller scorecard, ordered by coaching status.

    Published as the newest version of the table ``team_panel``.

    Attainment is aggregated per seller key before any join; the roster join is an
    inner join on the employee alone (a seller in two stores keeps both rows) and
    indicators attach by a left join, one output row per indicator row.
    """
    clock = run_clock(spark, as_of)
    t = tables(spark, tables_dir)
    scores = att.classify_attainment(
        att.month_to_date_attainment(t.merchandise_sales, t.service_sales, clock.yesterday)
    )
    roster = roster_of(t.employees, company, offset).select("employee_id", "short_name", "username")
    panel = (
        scores.join(roster, "employee_id", "inner")
        .join(t.indicators, "employee_id", "left")
        .withColumn("refreshed_at", clock.local_col())
        .withColumn("customers_served", F.col("total_viamais_mes") + F.col("total_leads_mes"))
    )
    columns = TEAM_PANEL_HEAD + [name for name, _ in INDICATOR_COLUMNS] + ["customers_served"]
    written = publish(panel.select(*columns).distinct(), "team_panel")
    return written.orderBy("status", "employee_id", "store_id")


def seller_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and running month-to-date merchandise attainment per seller and store."""
    return att.seller_daily_trend(tables(spark, tables_dir).merchandise_sales)


def store_attainment_rollup(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Merchandise attainment by store with region, division and chain subtotals."""
    clock = run_clock(spark, as_of)
    merch = att.month_to_date(tables(spark, tables_dir).merchandise_sales, clock.yesterday)
    return att.store_attainment_rollup(merch)


def seller_rank_in_store(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each seller's rank within the store by month-to-date merchandise attainment."""
    return att.rank_sellers_in_store(month_to_date_attainment(spark, tables_dir, as_of))


def weekly_indicator_ranking(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per store, sellers ranked by the week's leads and app sales, with the change on the week before."""
    t = tables(spark, tables_dir)
    sellers = month_to_date_attainment(spark, tables_dir, as_of).select("store_id", "employee_id").distinct()
    sources = {
        "leads": "total_leads_semana",
        "leads_prev": "total_leads_semana_prev",
        "app_sales": "total_app_dois_semana",
        "app_sales_prev": "total_app_dois_semana_prev",
    }
    week = t.indicators.groupBy("employee_id").agg(*(F.max(source).alias(name) for name, source in sources.items()))
    rated = sellers.join(roster_of(t.employees).select("employee_id"), "employee_id", "left_semi").join(week, "employee_id")
    ranked = att.with_rank(att.with_rank(rated, "store_id", "leads", "leads_rank"), "store_id", "app_sales", "app_rank")
    return ranked.select(
        "store_id", "employee_id",
        "leads", "leads_prev", (F.col("leads") - F.col("leads_prev")).alias("leads_change"), "leads_rank",
        "app_sales", "app_sales_prev", (F.col("app_sales") - F.col("app_sales_prev")).alias("app_change"), "app_rank",
    )


def region_leaderboard(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Top five stores per region by month-to-date merchandise attainment."""
    return att.region_leaderboard(store_attainment_rollup(spark, tables_dir, as_of))


def category_online_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online share and attainment per region and canonical category of the flash."""
    return flash.category_online_share(tables(spark, tables_dir).category_flash)


def store_category_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, the ten categories furthest below target in the flash."""
    return flash.store_category_gaps(tables(spark, tables_dir).category_flash)


def seller_multi_store(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Sellers with month-to-date merchandise sales in two or more stores."""
    clock = run_clock(spark, as_of)
    return att.seller_multi_store(att.month_to_date(tables(spark, tables_dir).merchandise_sales, clock.yesterday))


def month_end_projection(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Month-end merchandise attainment if each seller keeps the month-to-date pace."""
    clock = run_clock(spark, as_of)
    return att.month_end_projection(tables(spark, tables_dir).merchandise_sales, clock.yesterday)


def store_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily store totals of merchandise, credit and service targets and actuals."""
    t = tables(spark, tables_dir)
    return att.store_daily_sales(t.merchandise_sales, t.service_sales)


def store_scorecard(
    spark: SparkSession, tables_dir: str, as_of=None, company: int = SELLER_COMPANY
) -> DataFrame:
    """Store attainment with the number of rostered sellers in each coaching status."""
    clock = run_clock(spark, as_of)
    t = tables(spark, tables_dir)
    merch = att.month_to_date(t.merchandise_sales, clock.yesterday)
    service = att.month_to_date(t.service_sales, clock.yesterday)
    classified = att.classify_attainment(
        att.combine_attainment(att.merchandise_attainment(merch), att.service_attainment(service))
    )
    return att.store_scorecard(merch, service, classified, roster_of(t.employees, company))


def attainment_quantiles(spark: SparkSession, tables_dir: str, as_of=None, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of sellers' merchandise attainment per region.

    ``percentile_approx`` merges bounded per-task sketches, so a region holding
    most sellers costs no more memory than a small one; rank error <= n/accuracy.
    """
    scores = month_to_date_attainment(spark, tables_dir, as_of).filter(
        (F.col("has_target") == 1) & F.col("merch_pct").isNotNull()
    )
    agg = scores.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.percentile_approx("merch_pct", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select(
        "region_id", "sellers", *(F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75")))
    )


def staff_sharing_clusters(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Connected groups of stores linked by sellers who sold in both this month."""
    clock = run_clock(spark, as_of)
    merch = att.month_to_date(tables(spark, tables_dir).merchandise_sales, clock.yesterday)
    labels = connected_components(merch.select("employee_id", "store_id"), "employee_id", "store_id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        "store_id", F.col("component").alias("cluster_id"), "cluster_size"
    )


def sales_forecast(
    spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int | None = None, recent_days: int = 7
) -> DataFrame:
    """Daily merchandise sales per store forecast for the rest of the month.

    History ends yesterday; the forecast is the store's recent daily level times
    its weekday index over all days, or the last ``lookback_days`` if given.
    """
    clock = run_clock(spark, as_of)
    merch = tables(spark, tables_dir).merchandise_sales
    return daily_sales_forecast(merch, clock.yesterday, lookback_days, recent_days)
