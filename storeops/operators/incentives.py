"""Rewards offered to sellers against what they sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sales measure behind each indicator of an offer, in the order of the payout's columns.
INDICATORS = {"mercantil": "merch", "cdc": "credit", "servico": "service"}
COMPANY = "21"


def monthly_results(merch: DataFrame, service: DataFrame) -> DataFrame:
    """Sold and targeted money per employee, month and indicator."""
    key = ["employee_id", F.col("sale_year").alias("year"), F.col("sale_month").alias("month")]

    def summed(sales: DataFrame, indicators: list[str]) -> DataFrame:
        names = [(i, f"{INDICATORS[i]}_{kind}") for i in indicators for kind in ("actual", "target")]
        sums = sales.groupBy(*key).agg(*(F.sum(name).alias(name) for _, name in names))
        rows = (
            F.struct(F.lit(i).alias("_indicator"), F.col(f"{INDICATORS[i]}_actual").alias("actual"), F.col(f"{INDICATORS[i]}_target").alias("target"))
            for i in indicators
        )
        return sums.select("employee_id", "year", "month", F.inline(F.array(*rows)))

    return summed(merch, ["mercantil", "cdc"]).unionByName(summed(service, ["servico"]))


def offers(incentives: DataFrame, company: str = COMPANY) -> DataFrame:
    """One company's complete offers, once each, with the plain name of their indicator."""
    indicator = F.lower(F.trim("indicator"))
    valid = (F.col("company") == company) & indicator.isin(*INDICATORS)
    complete = incentives.filter(valid).dropna(subset=["employee_id", "min_pct", "reward"])
    return complete.dropDuplicates(["incentive_id"]).withColumn("_indicator", indicator)


def with_reached(offered: DataFrame, results: DataFrame) -> DataFrame:
    """Offers with ``reached``: whether the month's attainment is at least ``min_pct``.

    Money is compared as decimals (100 x sold against goal x target), so an attainment of
    exactly the goal reaches it. A target of zero counts as an attainment of zero.
    """
    sold, due = F.col("actual") * 100, F.col("target") * F.col("min_pct")
    reached = (
        F.when(F.col("target") == 0, F.col("min_pct") <= 0).when(F.col("target") > 0, sold >= due).otherwise(sold <= due)
    )
    joined = offered.join(results, ["employee_id", "year", "month", "_indicator"], "left")
    return joined.withColumn("reached", F.coalesce(reached, F.lit(False))).drop("actual", "target")


def payout(reached: DataFrame) -> DataFrame:
    """What each employee with an offer earns: per indicator the reached offer with the
    highest goal, on a tie the one with the highest reward."""

    def best(indicator: str):
        pays = F.col("reached") & (F.col("_indicator") == indicator)
        top = F.max(F.when(pays, F.struct("min_pct", "reward")))
        return F.coalesce(top["reward"], F.lit(0).cast("decimal(18,2)"))

    columns = {f"{measure}_reward": best(indicator) for indicator, measure in INDICATORS.items()}
    earned = reached.groupBy("employee_id").agg(*(value.alias(name) for name, value in columns.items()))
    total = sum((F.col(name).cast("decimal(28,2)") for name in columns), F.lit(0))
    return earned.withColumn("total_reward", total.cast("decimal(28,2)"))
