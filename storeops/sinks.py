"""Writers for published tables.

* Panels and outboxes are published as versions: each run writes a folder of its own
  and then lists it in the table's log, as a version that replaces the table or one that
  adds to it. Readers see the last replacement, also when it has no rows, and all that was
  added since. Nothing is deleted, so a reader or a failed run never meets a half-written
  table.
* Sales copies are partitioned by year and month and replace only the months read, by
  Spark's dynamic partition overwrite.
"""

from __future__ import annotations

import os
import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeops.session import work_dir

PUBLISH_CONF = "storeops.publish.dir"
LOG_SCHEMA = "version string, append boolean"


def write_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; others stay as they were."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def publish_dir(spark: SparkSession) -> str:
    """The folder of published tables, by default one in the shared work folder."""
    return spark.conf.get(PUBLISH_CONF, None) or os.path.join(work_dir(spark), "published")


def publish(df: DataFrame, name: str, partition_by: str | None = None, append: bool = False) -> DataFrame:
    """Write ``df`` as the newest version of the table ``name``; returns what was written.

    With ``append`` the rows come on top of those already there. With ``partition_by`` the
    files are split by that column, each value in one task, so its values should each have
    a moderate number of rows.
    """
    spark = df.sparkSession
    root = os.path.join(publish_dir(spark), name)
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    path = os.path.join(root, "versions", version)
    if partition_by:
        df.repartition(partition_by).write.partitionBy(partition_by).parquet(path)
    else:
        df.write.parquet(path)
    entry = spark.createDataFrame([(version, append)], LOG_SCHEMA).coalesce(1)
    entry.write.mode("append").parquet(os.path.join(root, "log"))
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def published(spark: SparkSession, name: str) -> DataFrame | None:
    """The rows of a published table; None before its first version."""
    root = os.path.join(publish_dir(spark), name)
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(os.path.join(root, "log"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = log.filter("not append").agg(F.coalesce(F.max("version"), F.lit(""))).first()[0]
    versions = [row["version"] for row in log.filter(F.col("version") >= last).collect()]
    # Each version is read by itself, since its path tells Spark its partition columns.
    parts = [spark.read.parquet(os.path.join(root, "versions", version)) for version in sorted(versions)]
    return reduce(DataFrame.unionByName, parts)
