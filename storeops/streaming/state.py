"""Tables that micro-batches keep up to date, safe to replay.

A batch appends only its own rows, in a folder of its own (a part), and then lists that
part in the table's log. Readers keep the row with the newest (or oldest) order value of
each key. Which row wins does not depend on the order of the batches or on how often one
is written, so a batch that runs again after a failure changes nothing.

Parts of similar size are merged into a larger one. A row is thus rewritten a few times
while the table grows, never once per batch. Merged parts stay on disk for readers that
have already listed them; the owner of the folder may delete those the log calls replaced.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeops.functions.clock import ts_lit

LOG_SCHEMA = "batch_id long, part string, rows long, replaces array<string>"


class MergedTable:
    """One row per ``key``: the one with the greatest ``order``, or the smallest if not ``newest``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        key: list[str],
        order: str,
        newest: bool = True,
        merge_parts: int = 8,
    ):
        self.spark, self.root, self.schema = spark, root, schema
        self.key, self.order, self.newest, self.merge_parts = key, order, newest, merge_parts
        self.stored = schema
        self.log_path = os.path.join(root, "log")

    def keep(self, rows: DataFrame) -> DataFrame:
        """The winning row of each key."""
        pick = F.max_by if self.newest else F.min_by
        row = pick(F.struct(*self.schema.names), F.col(self.order)).alias("_row")
        return rows.groupBy(*self.key).agg(row).select("_row.*")

    def _live(self) -> list:
        """Log entries of the parts that no merged part replaces."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []  # no batch has committed yet
        replaced = {part for entry in log for part in entry["replaces"]}
        return [entry for entry in log if entry["part"] not in replaced]

    def _read_parts(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.stored)
        return self.spark.read.schema(self.stored).parquet(*(os.path.join(self.root, part) for part in parts))

    def _write(self, rows: DataFrame, batch_id: int, replaces: list[str]) -> None:
        part = uuid.uuid4().hex
        path = os.path.join(self.root, part)
        self.keep(rows).write.parquet(path)
        entry = (batch_id, part, self.spark.read.schema(self.stored).parquet(path).count(), replaces)
        self.spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Add the rows of a batch; first merge earlier parts if many have the same size."""
        by_size = defaultdict(list)
        for entry in self._live():
            if entry["batch_id"] < batch_id:
                by_size[max(entry["rows"], 1).bit_length() // 3].append(entry["part"])
        for parts in by_size.values():
            if len(parts) >= self.merge_parts:
                # Listed under the batch before this one, so that a replay still finds it.
                self._write(self._read_parts(parts), batch_id - 1, parts)
        self._write(batch.select(*self.schema.names), batch_id, [])

    def read(self, before: int | None = None, among: DataFrame | None = None) -> DataFrame:
        """The table, or its state before a batch, or only the keys that ``among`` holds."""
        rows = self._read_parts([e["part"] for e in self._live() if before is None or e["batch_id"] < before])
        if among is not None:
            rows = rows.join(among, self.key, "left_semi")
        return self.keep(rows).select(*self.schema.names)


class HistoryTable(MergedTable):
    """Every row of each key, one per ``order`` value, readable as of any instant.

    Each row is stored with the instant until which it was the newest of its key in its
    part. A read as of an instant thus filters each part down to one row per key while
    scanning, and only those few rows are compared between parts.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: list[str], order: str, **options):
        super().__init__(spark, root, schema, key, order, **options)
        self.stored = T.StructType([*schema.fields, T.StructField("valid_until", schema[order].dataType)])

    def keep(self, rows: DataFrame) -> DataFrame:
        following = F.lead(self.order).over(Window.partitionBy(*self.key).orderBy(self.order))
        distinct = rows.select(*self.schema.names).repartition(*self.key).dropDuplicates([*self.key, self.order])
        return distinct.withColumn("valid_until", following)

    def read_at(self, instant: dt.datetime) -> DataFrame:
        """Each key's newest row whose order value is not after ``instant``."""
        at = ts_lit(instant)
        valid: Column = (F.col(self.order) <= at) & (F.col("valid_until").isNull() | (F.col("valid_until") > at))
        rows = self._read_parts([entry["part"] for entry in self._live()]).filter(valid)
        return MergedTable.keep(self, rows)
