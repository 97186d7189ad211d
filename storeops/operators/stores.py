"""Store master: today's opening hours, open/closed state and pilot lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeops.functions.clock import RunClock
from storeops.functions.text import first_name, hours_bounds

STORE_COLUMNS = [
    "store_id",
    "hours_weekday",
    "hours_saturday",
    "hours_sunday",
    "manager_id",
    "manager_name",
    "brand",
]
DAY_COLUMNS = {"weekday": "hours_weekday", "saturday": "hours_saturday", "sunday": "hours_sunday"}
CLOSED_MARK = "FECHADA"


def hours_column_for(weekday: int) -> str:
    """Monday to Friday use the weekday hours, Saturday and Sunday their own."""
    if weekday <= 4:
        return "hours_weekday"
    return "hours_sunday" if weekday == 6 else "hours_saturday"


def store_open_status(stores: DataFrame, clock: RunClock) -> DataFrame:
    """Stores trading today, their parsed hours and whether they are open now.

    The day's column is chosen on the driver from the run instant, so the plan
    carries a plain column reference. A row with any NULL among the seven master
    columns is dropped, as is a row whose text for today says ``FECHADA``.
    """
    today = hours_column_for(clock.local_weekday)
    trading = stores.na.drop(subset=STORE_COLUMNS).filter(~F.col(today).contains(CLOSED_MARK))
    opens, closes = hours_bounds(F.col("hours"))
    now = F.lit(clock.local_hhmm)
    return (
        trading.select("store_id", F.col(today).alias("hours"), "brand", "manager_id", "manager_name")
        .withColumn("opens", opens)
        .withColumn("closes", closes)
        .withColumn(
            "is_open",
            F.coalesce((F.col("opens") <= now) & (now <= F.col("closes")), F.lit(False)),
        )
        .select("store_id", "hours", "opens", "closes", "is_open", "brand", "manager_id", "manager_name")
    )


def exclude_stores(stores: DataFrame, listed: DataFrame) -> DataFrame:
    return stores.join(listed.select("store_id"), "store_id", "left_anti")


def include_stores(stores: DataFrame, listed: DataFrame) -> DataFrame:
    return stores.join(listed.select("store_id"), "store_id", "left_semi")


def manager_first_names(stores: DataFrame) -> DataFrame:
    return stores.filter(F.col("manager_name").isNotNull()).select(
        "store_id", "manager_id", first_name(F.col("manager_name")).alias("first_name")
    )


def store_hours_anomalies(stores: DataFrame) -> DataFrame:
    """Hours text that is missing, cannot be parsed, or closes no later than it opens."""
    stacked = stores.select(
        "store_id",
        F.explode(
            F.array(
                *(
                    F.struct(F.lit(day).alias("day_type"), F.col(col).alias("hours"))
                    for day, col in DAY_COLUMNS.items()
                )
            )
        ).alias("_d"),
    ).select("store_id", "_d.day_type", "_d.hours")
    opens, closes = hours_bounds(F.col("hours"))
    closed = F.upper(F.col("hours")).contains(CLOSED_MARK)
    problem = (
        F.when(F.col("hours").isNull(), "missing")
        .when(closed, None)
        .when(opens.isNull(), "unparsed")
        .when(closes <= opens, "not_after_open")
    )
    return stacked.withColumn("problem", problem).filter(F.col("problem").isNotNull())
