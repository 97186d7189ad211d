"""Typed readers for the lake tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers project the declared columns and cast them to the declared types, so a
job's plan starts from a known schema and Parquet column pruning and filter
pushdown apply from the first operator.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeops.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def table_glob(tables_dir: str, name: str) -> str:
    """A glob matching exactly the table's path, whether it is one file or a folder.

    Spark's file stream source takes a folder or a glob, not a single file; a
    one-letter character class turns the plain path into a glob with one match.
    """
    return os.path.join(tables_dir, f"[{name[0]}]{name[1:]}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one lake table with its declared schema."""
    schema = TABLES[name]
    raw = spark.read.parquet(table_path(tables_dir, name))
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, path).tickets``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
