"""Sales against targets: month-to-date attainment, coaching status and rollups.

Every operator aggregates before it joins. Aggregations run as partial (map-side)
plus final hash aggregates, so a seller or store holding a large share of the
rows only makes its partial buffers bigger, never a single oversized task.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeops.functions.ratios import attainment_pct, money_sum
from storeops.operators.sequences import running_total

SELLER_KEY = ["employee_id", "store_id", "division_id", "region_id"]

# Coaching status and label texts of the seller scorecard.
NO_TARGET = ("Sem meta", "Colaborador não possui meta.")
RECOGNISE = ("Reconheça", "Atingindo Mercantil, CDC e S&S")
ANALYSE = ("Analise", "Não atingiu nenhum indicador")
INCENTIVE = "Incentive"
MET_LABELS = {
    (True, True, False): "Atingindo Mercantil e CDC",
    (True, False, True): "Atingindo Mercantil e S&S",
    (True, False, False): "Atingindo Mercantil",
    (False, True, True): "Atingindo CDC e S&S",
    (False, True, False): "Atingindo CDC",
    (False, False, True): "Atingindo S&S",
}


def month_to_date(sales: DataFrame, through: dt.date) -> DataFrame:
    """Rows of ``through``'s month up to and including that day.

    The three literal comparisons reach the Parquet scan as pushed filters and
    prune partitions when the table is partitioned by year and month.
    """
    return sales.filter(
        (F.col("sale_year") == through.year)
        & (F.col("sale_month") == through.month)
        & (F.col("sale_day") <= through.day)
    )


def whole_month(sales: DataFrame, month_of: dt.date) -> DataFrame:
    return sales.filter(
        (F.col("sale_year") == month_of.year) & (F.col("sale_month") == month_of.month)
    )


def merchandise_attainment(merch: DataFrame, key: list[str] = SELLER_KEY) -> DataFrame:
    """Per seller key: merchandise and credit percentages and the target flag."""
    agg = merch.groupBy(*key).agg(
        F.sum("merch_target").alias("_mt"),
        F.sum("merch_actual").alias("_ma"),
        F.sum("credit_target").alias("_ct"),
        F.sum("credit_actual").alias("_ca"),
    )
    return agg.select(
        *key,
        F.when(F.col("_mt") == 0, F.lit(0)).otherwise(F.lit(1)).cast("int").alias("has_target"),
        attainment_pct(F.col("_ma"), F.col("_mt")).alias("merch_pct"),
        attainment_pct(F.col("_ca"), F.col("_ct")).alias("credit_pct"),
    )


def service_attainment(service: DataFrame, key: list[str] = SELLER_KEY) -> DataFrame:
    agg = service.groupBy(*key).agg(
        F.sum("service_target").alias("_st"), F.sum("service_actual").alias("_sa")
    )
    return agg.select(*key, attainment_pct(F.col("_sa"), F.col("_st")).alias("service_pct"))


def combine_attainment(merch_att: DataFrame, service_att: DataFrame, key: list[str] = SELLER_KEY) -> DataFrame:
    """Full outer join on the whole seller key; a side that is missing leaves NULLs.

    Both inputs come out of aggregations hash-partitioned on the same key, so the
    join adds no exchange of its own.
    """
    return merch_att.join(service_att, key, "full").select(
        *key, "has_target", "merch_pct", "credit_pct", "service_pct"
    )


def month_to_date_attainment(
    merch: DataFrame, service: DataFrame, through: dt.date, key: list[str] = SELLER_KEY
) -> DataFrame:
    return combine_attainment(
        merchandise_attainment(month_to_date(merch, through), key),
        service_attainment(month_to_date(service, through), key),
        key,
    )


def _met(c: Column, threshold: float) -> Column:
    return c >= threshold


def _missed(c: Column, threshold: float) -> Column:
    return c < threshold


def classify_attainment(scores: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Add the coaching ``status`` and ``label``; the first matching rule wins."""
    m, c, s = F.col("merch_pct"), F.col("credit_pct"), F.col("service_pct")
    no_target = F.col("has_target") == 0
    all_met = _met(m, threshold) & _met(c, threshold) & _met(s, threshold)
    all_missed = _missed(m, threshold) & _missed(c, threshold) & _missed(s, threshold)
    any_null = m.isNull() | c.isNull() | s.isNull()

    status = (
        F.when(no_target, NO_TARGET[0])
        .when(all_met, RECOGNISE[0])
        .when(all_missed, ANALYSE[0])
        .otherwise(INCENTIVE)
    )
    label = (
        F.when(no_target, NO_TARGET[1])
        .when(all_met, RECOGNISE[1])
        .when(all_missed, ANALYSE[1])
        .when(any_null, ANALYSE[1])
    )
    for (mm, cm, sm), text in MET_LABELS.items():
        cond = (
            (_met(m, threshold) if mm else _missed(m, threshold))
            & (_met(c, threshold) if cm else _missed(c, threshold))
            & (_met(s, threshold) if sm else _missed(s, threshold))
        )
        label = label.when(cond, text)
    label = label.otherwise(ANALYSE[1])
    return scores.withColumn("status", status).withColumn("label", label)


def seller_daily_trend(merch: DataFrame) -> DataFrame:
    """Daily and running month-to-date merchandise sums per seller and store.

    Rows are summed per day on the map side before the shuffle; a month has at most 31
    days, so each window partition is bounded by the calendar however many rows a seller
    has.
    """
    month_key = ["employee_id", "store_id", "sale_year", "sale_month"]
    daily = (
        merch.groupBy(*month_key, "sale_day")
        .agg(money_sum("merch_target").alias("day_target"), money_sum("merch_actual").alias("day_actual"))
    )
    w = Window.partitionBy(*month_key).orderBy("sale_day").rowsBetween(Window.unboundedPreceding, 0)
    out = daily.withColumn("mtd_target", F.sum("day_target").over(w).cast("decimal(28,2)")).withColumn(
        "mtd_actual", F.sum("day_actual").over(w).cast("decimal(28,2)")
    )
    return out.select(
        "employee_id",
        "store_id",
        "sale_year",
        "sale_month",
        "sale_day",
        "day_target",
        "day_actual",
        "mtd_target",
        "mtd_actual",
        attainment_pct(F.col("mtd_actual"), F.col("mtd_target")).alias("mtd_pct"),
    )


def store_attainment_rollup(merch_mtd: DataFrame) -> DataFrame:
    """Store, region, division and chain subtotals of merchandise attainment.

    Rows are first reduced to one per (division, region, store, seller), which is
    what the distinct-seller counts need, and only that reduced set is expanded
    into the four grouping levels.
    """
    per_seller = merch_mtd.groupBy("division_id", "region_id", "store_id", "employee_id").agg(
        F.sum("merch_target").alias("_t"), F.sum("merch_actual").alias("_a")
    )
    rolled = per_seller.rollup("division_id", "region_id", "store_id").agg(
        F.sum("_t").cast("decimal(28,2)").alias("target"),
        F.sum("_a").cast("decimal(28,2)").alias("actual"),
        F.count_distinct("employee_id").alias("sellers"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "store")
        .when(F.col("_gid") == 1, "region")
        .when(F.col("_gid") == 3, "division")
        .otherwise("total")
    )
    return rolled.select(
        level.alias("level"),
        "division_id",
        "region_id",
        "store_id",
        "target",
        "actual",
        attainment_pct(F.col("actual"), F.col("target")).alias("pct"),
        F.col("sellers").cast("long").alias("sellers"),
    )


def with_rank(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Competition rank of ``value`` within ``group``, greatest first; NULL has no rank.

    Equal values are counted first, and the running count is split by the value's whole
    part, so no window holds all rows of a large group.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    upto = running_total(counts, [group], [F.desc(value)], -F.floor(F.col(value)), "_n", "_upto")
    return df.join(upto.select(group, value, (F.col("_upto") - F.col("_n") + 1).cast("int").alias(out)), [group, value], "left")


def rank_sellers_in_store(attainment: DataFrame) -> DataFrame:
    """Competition rank (ties share, next skips) of sellers within each store by merch_pct."""
    rated = attainment.filter((F.col("has_target") == 1) & F.col("merch_pct").isNotNull()).select(*SELLER_KEY, "merch_pct")
    sizes = rated.groupBy("store_id").agg(F.count(F.lit(1)).alias("sellers_in_store"))
    return with_rank(rated, "store_id", "merch_pct", "rank").join(sizes, "store_id").select(
        *SELLER_KEY, "merch_pct", "rank", "sellers_in_store"
    )


def region_leaderboard(rollup: DataFrame, top: int = 5) -> DataFrame:
    stores = rollup.filter(
        (F.col("level") == "store") & (F.col("target") > 0) & F.col("pct").isNotNull()
    )
    w = Window.partitionBy("region_id").orderBy(
        F.col("pct").desc(), F.col("store_id").asc(), F.col("division_id").asc()
    )
    return (
        stores.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= top)
        .select("region_id", "position", "store_id", "division_id", "pct")
    )


def seller_multi_store(merch_mtd: DataFrame) -> DataFrame:
    per_store = merch_mtd.groupBy("employee_id", "store_id").agg(F.sum("merch_actual").alias("_a"))
    return (
        per_store.groupBy("employee_id")
        .agg(
            F.count("store_id").alias("stores"),
            F.min("store_id").alias("first_store"),
            F.sum("_a").cast("decimal(28,2)").alias("actual"),
        )
        .filter(F.col("stores") >= 2)
    )


def month_end_projection(merch: DataFrame, through: dt.date) -> DataFrame:
    """Extend each seller's month-to-date pace to the whole month."""
    days_in_month = calendar.monthrange(through.year, through.month)[1]
    d = through.day
    month = whole_month(merch, through)
    agg = month.groupBy(*SELLER_KEY).agg(
        F.sum(F.when(F.col("sale_day") <= d, F.col("merch_actual"))).cast("decimal(28,2)").alias("mtd_actual"),
        money_sum("merch_target").alias("month_target"),
    )
    projected = F.col("mtd_actual").cast("double") * F.lit(float(days_in_month)) / F.lit(float(d))
    return agg.select(
        *SELLER_KEY,
        "mtd_actual",
        "month_target",
        projected.alias("projected_actual"),
        F.when(
            F.col("month_target") != 0,
            F.lit(100.0) * projected / F.col("month_target").cast("double"),
        ).alias("projected_pct"),
    )


def store_daily_sales(merch: DataFrame, service: DataFrame) -> DataFrame:
    from storeops.functions.dates import calendar_date

    def dated(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "sale_date", calendar_date(F.col("sale_year"), F.col("sale_month"), F.col("sale_day"))
        ).filter(F.col("sale_date").isNotNull())

    m = dated(merch).groupBy("store_id", "sale_date").agg(
        *(money_sum(c).alias(c) for c in ("merch_target", "merch_actual", "credit_target", "credit_actual"))
    )
    s = dated(service).groupBy("store_id", "sale_date").agg(
        *(money_sum(c).alias(c) for c in ("service_target", "service_actual"))
    )
    return m.join(s, ["store_id", "sale_date"], "full").select(
        "store_id",
        "sale_date",
        "merch_target",
        "merch_actual",
        "credit_target",
        "credit_actual",
        "service_target",
        "service_actual",
    )


def store_attainment(merch_mtd: DataFrame, service_mtd: DataFrame) -> DataFrame:
    """Merchandise, credit and service percentages per store."""
    m = merch_mtd.groupBy("store_id").agg(
        F.sum("merch_target").alias("_mt"),
        F.sum("merch_actual").alias("_ma"),
        F.sum("credit_target").alias("_ct"),
        F.sum("credit_actual").alias("_ca"),
    )
    s = service_mtd.groupBy("store_id").agg(
        F.sum("service_target").alias("_st"), F.sum("service_actual").alias("_sa")
    )
    return m.join(s, "store_id", "full").select(
        "store_id",
        attainment_pct(F.col("_ma"), F.col("_mt")).alias("merch_pct"),
        attainment_pct(F.col("_ca"), F.col("_ct")).alias("credit_pct"),
        attainment_pct(F.col("_sa"), F.col("_st")).alias("service_pct"),
    )


def store_scorecard(
    merch_mtd: DataFrame, service_mtd: DataFrame, classified: DataFrame, roster: DataFrame
) -> DataFrame:
    """Store attainment plus the number of rostered sellers in each coaching status."""
    pct = store_attainment(merch_mtd, service_mtd)
    rostered = classified.join(roster.select("employee_id"), "employee_id", "left_semi")

    def n_status(name: str) -> Column:
        return F.count_distinct(F.when(F.col("status") == name, F.col("employee_id")))

    counts = rostered.groupBy("store_id").agg(
        n_status(RECOGNISE[0]).alias("recognise"),
        n_status(INCENTIVE).alias("incentive"),
        n_status(ANALYSE[0]).alias("analyse"),
        n_status(NO_TARGET[0]).alias("no_target"),
    )
    out = pct.join(counts, "store_id", "left")
    return out.select(
        "store_id",
        "merch_pct",
        "credit_pct",
        "service_pct",
        *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("recognise", "incentive", "analyse", "no_target")),
    )
