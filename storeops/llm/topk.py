"""Exact top-k search by inner product over a bit-sliced index.

The rows are dealt into blocks. In a block, each attribute is kept as bitmaps, one
per binary digit, with one bit for each row. A query's coarse scores come from adding
the top slices of all attributes with bitmap arithmetic. The slices of the sum then
select the best rows from the most significant one downward. The digits left out
bound the error, so all rows that could still belong to the result are known; they
are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEPT_DIGITS = 5


def add_bitmaps(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Sum of bitmaps, given per binary weight, as one bitmap per digit of the sum.

    Three bitmaps of a weight become one of that weight and a carry, all of a weight's
    triples at once.
    """
    digits, carried = [], []
    weight = 0
    while weight < len(columns) or carried:
        maps = [*(columns[weight] if weight < len(columns) else []), *carried]
        stack, carried = np.array(maps), []
        while len(stack) > 1:
            if len(stack) == 2:
                carried.append(stack[0] & stack[1])
                stack = (stack[0] ^ stack[1])[None]
                break
            third = len(stack) // 3
            a, b, c = stack[:third], stack[third : 2 * third], stack[2 * third : 3 * third]
            half = a ^ b
            carried.extend((a & b) | (half & c))
            stack = np.concatenate((half ^ c, stack[3 * third :]))
        digits.append(stack[0] if len(stack) else None)
        weight += 1
    blank = next((np.zeros_like(d) for d in digits if d is not None), None)
    return [blank if d is None else d for d in digits]


def ones(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


def kth_largest(digits: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The k-th largest sum among the rows of a bitmap, or 0 if there are fewer."""
    value, above, equal = 0, 0, rows
    for weight in reversed(range(len(digits))):
        high = equal & digits[weight]
        count = ones(high)
        if above + count >= k:
            value, equal = value | 1 << weight, high
        else:
            above, equal = above + count, equal & ~digits[weight]
    return value if above + ones(equal) >= k else 0


def at_least(digits: list[np.ndarray], rows: np.ndarray, value: int) -> np.ndarray:
    """The rows whose sum reaches ``value``."""
    if value <= 0:
        return rows
    if value >> len(digits):
        return np.zeros_like(rows)
    above, equal = np.zeros_like(rows), rows
    for weight in reversed(range(len(digits))):
        if value >> weight & 1:
            equal = equal & digits[weight]
        else:
            above, equal = above | (equal & digits[weight]), equal & ~digits[weight]
    return above | equal


class BitSlicedIndex:
    """Bitmaps of the leading digits of integer attributes; values (rows, attributes)."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.least = values.min(axis=0)
        shifted = values - self.least
        self.dropped = max(0, int(shifted.max(initial=0)).bit_length() - KEPT_DIGITS)
        coarse = shifted >> self.dropped
        self.all = self.bitmap(np.ones(len(values), bool))
        self.slices = [[self.bitmap(coarse[:, i] >> d & 1 == 1) for d in range(KEPT_DIGITS)] for i in range(values.shape[1])]

    @staticmethod
    def bitmap(rows: np.ndarray) -> np.ndarray:
        packed = np.packbits(rows, bitorder="little")
        return np.pad(packed, (0, -len(packed) % 8)).view(np.uint64)

    def candidates(self, query: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
        """Indices that include the ``k`` best of the rows marked in a bitmap.

        A negative weight counts the missing bits of a slice instead of the set ones,
        which moves all scores by the same amount.
        """
        columns: list[list[np.ndarray]] = []
        for weight, slices in zip(query.tolist(), self.slices):
            for digit, bitmap in enumerate(slices):
                part = bitmap if weight > 0 else ~bitmap & self.all
                for place in range(abs(weight).bit_length()):
                    if abs(weight) >> place & 1:
                        columns.extend([] for _ in range(digit + place + 1 - len(columns)))
                        columns[digit + place].append(part)
        if not columns:
            best = rows
        else:
            digits = add_bitmaps(columns)
            # Each dropped rest is below one unit of the last kept digit.
            slack = int(np.abs(query).sum())
            best = at_least(digits, rows, kth_largest(digits, rows, k) - slack)
        return np.flatnonzero(np.unpackbits(best.view(np.uint8), count=len(self.values), bitorder="little"))


class Block:
    """Candidate rows with one index for each length of vector."""

    def __init__(self, rows: pd.DataFrame):
        self.indexes: dict[int, tuple[np.ndarray, BitSlicedIndex]] = {}
        for width, same in rows.groupby(rows["values"].map(len)):
            self.indexes[width] = same["vec_id"].to_numpy(), BitSlicedIndex(np.stack(same["values"].to_numpy()).astype(np.int64))

    def search(self, queries: pd.DataFrame, k: int) -> pd.DataFrame:
        """The ``k`` best rows for each query, the query's own id left out."""
        found: list[tuple[np.ndarray, ...]] = []
        for query_id, query in zip(queries["vec_id"], queries["values"]):
            if len(query) in self.indexes:
                ids, index = self.indexes[len(query)]
                near = index.candidates(query, index.bitmap(ids != query_id), k)
                scores = index.values[near] @ query.astype(np.int64)
                top = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(top), query_id), ids[near][top], scores[top]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def top_k(
    vectors: DataFrame,
    queries: Column,
    k: int = 5,
    scale: int = 256,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = 16_384,
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``queries`` marks.

    Components become ``floor(scale * x)`` first. Every row is a candidate but the
    query's own id; equal scores go to the smaller id. Returns query_id, rank (from 1),
    vec_id and score; a query with fewer candidates gets them all.

    Vectors that are null or hold a null or non-finite component take no part, nor do
    rows with a null id. Vectors meet only others of their own length; empty ones take
    no part. Rows that repeat an id are candidates of their own. An empty table gives
    an empty result.
    """
    limit = F.lit(float("inf"))
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    rows = vectors.select(
        F.col(vec_id).alias("vec_id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("values"),
        F.coalesce(queries, F.lit(False)).alias("_asks"),
        (whole & (F.size(vector) > 0) & F.col(vec_id).isNotNull()).alias("_whole"),
    ).filter("_whole")
    blocks = -(-rows.count() // block_rows) or 1

    # Each row is in one block, and every query passes by every block.
    candidates = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"), "vec_id", "values")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    asking = rows.filter("_asks").select(every.alias("block"), F.lit(True).alias("asks"), "vec_id", "values")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Blocks come one after the other, each with its candidates before the queries."""
        number, held, block = None, [], None
        for batch in batches:
            for (at, asks), rows in batch.groupby(["block", "asks"]):
                if at != number:
                    number, held, block = at, [], None
                if not asks:
                    held.append(rows)
                elif held or block:
                    if block is None:
                        block, held = Block(pd.concat(held)), []
                    yield block.search(rows, k)

    both = candidates.unionByName(asking).repartition("block").sortWithinPartitions("block", "asks")
    found = both.mapInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
