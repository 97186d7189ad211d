"""Order-dependent computations that stay distributed when one key is very large.

A window partitioned by store alone sends the whole history of the busiest store
to one task. These helpers split an ordered group into coarse, order-preserving
buckets (for example the hour of a timestamp), solve each bucket in its own
window partition, and stitch buckets together through a per-bucket summary that
is small (one row per key and bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeops.functions.clock import floor_to_hour
from storeops.session import checkpoint_dataframe


def running_total(
    df: DataFrame,
    keys: list[str],
    order: list,
    bucket: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Inclusive running sum of ``value`` within ``keys`` in ``order``, split by ``bucket``.

    ``bucket`` must be non-decreasing in ``order``. The sum of all earlier buckets
    comes from a window over the per-bucket totals; the rows of a bucket are
    summed in a window partitioned by key and bucket. That window comes before the
    join on (key, bucket), which then needs no shuffle or sort of its own for the rows.
    """
    with_bucket = df.withColumn("_bucket", bucket)
    totals = with_bucket.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_bt"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off"))
    inside = (
        Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = with_bucket.withColumn("_inside", F.sum(value).over(inside))
    joined = summed.join(offsets, [*keys, "_bucket"], "inner")
    return joined.withColumn(out, F.col("_off") + F.col("_inside")).drop("_off", "_inside", "_bucket")


def previous_in_order(
    df: DataFrame,
    keys: list[str],
    ts: str,
    bucket: Column,
    out: str,
) -> DataFrame:
    """The previous ``ts`` within ``keys`` (NULL for the first), split by ``bucket``.

    Inside a bucket it is a ``lag``; the first row of a bucket takes the last
    ``ts`` of the closest earlier non-empty bucket.
    """
    with_bucket = df.withColumn("_bucket", bucket)
    last = with_bucket.groupBy(*keys, "_bucket").agg(F.max(ts).alias("_last"))
    prev_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last.select(*keys, "_bucket", F.lag("_last").over(prev_bucket).alias("_carry"))
    joined = with_bucket.join(carried, [*keys, "_bucket"], "inner")
    inside = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    return joined.withColumn(out, F.coalesce(F.lag(ts).over(inside), F.col("_carry"))).drop(
        "_carry", "_bucket"
    )


def overlapping_periods(periods: DataFrame, moments: DataFrame, keys: list[str]) -> DataFrame:
    """``moments`` with ``periods``: how many periods of the same keys contain each moment.

    ``periods`` has the keys, ``begins`` and ``ends`` (excluded, NULL for open ones), and
    ``moments`` the keys and ``at``. One running count over all of a key's events, split by
    hour, answers every moment; no moment is joined with the periods around it.
    """
    own = [c for c in moments.columns if c not in (*keys, "at")]
    event = lambda at, change: F.struct(F.col(at).alias("at"), F.lit(change).alias("_change"))
    changes = periods.select(*keys, F.inline(F.array(event("begins", 1), event("ends", -1)))).filter("at is not null")
    asked = moments.withColumns({"_change": F.lit(0).cast("long"), "_asks": F.lit(True)})
    timeline = asked.unionByName(changes, allowMissingColumns=True)
    # Changes at the very moment count, so they come first.
    order = [F.col("at"), F.col("_asks").asc_nulls_first()]
    counted = running_total(timeline, keys, order, floor_to_hour(F.col("at")), "_change", "periods")
    return counted.filter("_asks").select(*keys, "at", *own, "periods")


def with_position(df: DataFrame, order: list[str], out: str) -> DataFrame:
    """Dense 1-based position of every row in ``order``, without a single-partition window.

    Rows are range-partitioned and sorted, so partition ``i`` precedes ``i+1``;
    the result is checkpointed to fix partition contents, per-partition counts
    (one row per partition) give each partition's offset, and a row's position is
    its offset plus its place in the partition.
    """
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    fixed = checkpoint_dataframe(ranged)
    counts = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        fixed.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_off") + (F.col("_mid") - F.col("_first")) + 1)
        .drop("_part", "_mid", "_first", "_off")
    )


def gap_sessions(
    events: DataFrame,
    key: str,
    ts: str,
    gap_minutes: int,
    bucket: Column,
) -> DataFrame:
    """Sessions per ``key``: an event joins the current session when it comes less
    than ``gap_minutes`` after the previous event, otherwise it opens a new one.

    Returns (key, session_start, last_event, events).
    """
    gap_us = gap_minutes * 60_000_000
    prev = previous_in_order(events, [key], ts, bucket, "_prev")
    starts = prev.withColumn(
        "_start",
        F.when(
            F.col("_prev").isNull()
            | (F.timestamp_diff("MICROSECOND", F.col("_prev"), F.col(ts)) >= gap_us),
            F.lit(1),
        ).otherwise(F.lit(0)),
    )
    # A tie on the timestamp puts the session-opening row first.
    numbered = running_total(
        starts, [key], [F.col(ts), F.col("_start").desc()], bucket, "_start", "_session"
    )
    return numbered.groupBy(key, "_session").agg(
        F.min(ts).alias("session_start"),
        F.max(ts).alias("last_event"),
        F.count(F.lit(1)).alias("events"),
    )


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """(u, v) pairs with the smallest neighbour of each u added as ``low``."""
    low = pairs.groupBy("u").agg(F.min("v").alias("low"))
    return pairs.join(low, "u")


def linked_groups(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (u, v) with the smallest node it reaches.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours likewise. The graph
    turns into stars in a number of rounds that grows with the logarithm of its
    size, not with its diameter. Edges are never expanded into all pairs of a group,
    and each round is written to the shared checkpoint folder.

    Returns (node, component). Nodes without an edge to another node are absent.
    """
    edges = checkpoint_dataframe(
        edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            _to_smallest(both)
            .filter("v > u")
            .select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
            .distinct()
        )
        small = _to_smallest(large)
        edges = checkpoint_dataframe(
            small.select("u", F.col("low").alias("v"))
            .unionByName(small.filter("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v")))
            .distinct()
        )
        now = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of a bipartite graph, labelled by the smallest ``right`` id.

    The graph is first reduced to links between ``right`` nodes: each ``left`` node ties its
    smallest neighbour to its others. Many ``left`` nodes make the same few links, so the
    rounds that follow do not depend on how many there are.

    Returns (``right``, component) for every ``right`` node.
    """
    pairs = checkpoint_dataframe(edges.select(F.col(left).alias("_left"), F.col(right).alias(right)).distinct())
    hubs = pairs.groupBy("_left").agg(F.min(right).alias("u"))
    groups = linked_groups(pairs.join(hubs, "_left").select("u", F.col(right).alias("v")))
    nodes = pairs.select(right).filter(F.col(right).isNotNull()).distinct()
    return nodes.join(groups, F.col(right) == F.col("node"), "left").select(right, F.coalesce("component", right).alias("component"))
