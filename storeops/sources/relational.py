"""Copies of relational sales tables into the lake.

The sales systems keep one table per sales line (merchandise, services) with
the same key columns. A copy reads the table over JDBC in parallel slices and
writes it as Parquet partitioned by ``sale_year`` and ``sale_month``:

* Slices are ranges of one numeric column (``employee_id`` by default, which
  has many distinct values). Spark's JDBC reader gives the first slice every
  value below its upper edge *and* every NULL, and the last slice every value
  at or above its lower edge, so bounds only shape the slices: rows outside
  them or with NULL are still read exactly once. Bounds not given are computed
  by the source in a subquery that returns one row.
* A month filter is a DataFrame filter on the partition columns; Spark pushes
  it into each slice's ``WHERE`` clause, so the source returns only those
  months.
* Only the months read are replaced in the lake; other months stay as they were. A month
  that was read and has no rows in the source any more is emptied.

Types come from the source: ``DECIMAL(18,2)`` money stays ``decimal(18,2)``.
Each slice writes its own files per month, so no month is gathered into one
task and there is no shuffle between the read and the write.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeops.sinks import write_partitions

SALES_PARTITIONS = ["sale_year", "sale_month"]


def bounds_query(table: str, column: str) -> str:
    """A subquery that gives the smallest and largest value of ``column`` as one row."""
    return f"(SELECT MIN({column}) AS lower_bound, MAX({column}) AS upper_bound FROM {table}) bounds"


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None):
    """``(min, max)`` of ``column`` in ``table``, computed by the source."""
    row = spark.read.jdbc(url, bounds_query(table, column), properties=properties or {}).first()
    return row[0], row[1]


def read_sql_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    properties: dict | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A relational table as a DataFrame, read in ``num_partitions`` range slices.

    Without ``partition_column`` the table is read by one task. Missing bounds
    are looked up in the source; an empty table is read as one slice.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        lo, hi = column_bounds(spark, url, table, partition_column, props)
        lower_bound = lo if lower_bound is None else lower_bound
        upper_bound = hi if upper_bound is None else upper_bound
    if lower_bound is None or upper_bound is None or lower_bound >= upper_bound:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(lower_bound),
        upperBound=int(upper_bound),
        numPartitions=num_partitions,
        properties=props,
    )


def in_months(months: Iterable[tuple[int, int]]) -> Column:
    """``(sale_year, sale_month)`` membership as ORed equalities, which JDBC and Parquet push down."""
    cond = F.lit(False)
    for year, month in months:
        cond = cond | ((F.col("sale_year") == year) & (F.col("sale_month") == month))
    return cond


def months_in(spark: SparkSession, path: str) -> set[tuple]:
    """The months a sales copy holds; its partition columns tell them."""
    try:
        copy = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return set()
    return {tuple(row) for row in copy.select(*SALES_PARTITIONS).distinct().collect()}


def write_sales_copy(spark: SparkSession, source: DataFrame, target: str, months: Iterable[tuple[int, int]] | None = None) -> DataFrame:
    """Write a sales table read from any source into ``target``; return the copy as read back.

    ``months`` limits the copy (and the replaced partitions) to those ``(year, month)``
    pairs; ``None`` copies everything and so replaces every month. Months without rows in
    the source are emptied in the copy. Column names are lower-cased; rows keep their
    repeats and NULLs and columns their types. The source is read once: which months it
    had is noted while the rows are written.
    """
    source = source.toDF(*(c.lower() for c in source.columns))
    schema = source.schema
    if months is not None:
        months = {tuple(month) for month in months}
        source = source.filter(in_months(months))
    asked = months_in(spark, target) if months is None else months
    noted = Observation()
    month = F.to_json(F.struct(*SALES_PARTITIONS), {"ignoreNullFields": "false"})
    write_partitions(source.observe(noted, F.collect_set(month).alias("months")), target, SALES_PARTITIONS)
    found = {tuple(json.loads(text).values()) for text in noted.get["months"]}
    nothing = spark.createDataFrame([], T.StructType([f for f in schema if f.name not in SALES_PARTITIONS]))
    for values in asked - found:
        folders = (f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(SALES_PARTITIONS, values))
        nothing.write.mode("overwrite").parquet(os.path.join(target, *folders))
    copy = spark.read.schema(schema).parquet(target)
    return (copy if months is None else copy.filter(in_months(months))).select(*schema.names)


def copy_sales_table(
    spark: SparkSession,
    url: str,
    table: str,
    target: str,
    months: Iterable[tuple[int, int]] | None = None,
    partition_column: str | None = "employee_id",
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Copy a relational sales table into ``target`` with sliced JDBC reads.

    The month filter is applied before any action, so Spark pushes it into each
    slice's ``WHERE`` clause.
    """
    source = read_sql_table(
        spark, url, table, partition_column, lower_bound, upper_bound, num_partitions, properties
    )
    return write_sales_copy(spark, source, target, months)
