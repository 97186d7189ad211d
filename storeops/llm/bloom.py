"""Pairs of Bloom filters that find what occurs more than once in a large table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from storeops.llm.texts import BATCH_BYTES, in_slices
from storeops.session import checkpoint_dataframe

SLICE_BYTES = 1 << 16
BITS_PER_ROW = 512


def filter_bits(rows: int, most: int = 1 << 30) -> int:
    """A power of two with room for each row's hashes; ``most`` bounds the memory.

    Beyond the bound a filter lets more through to the exact step behind it, whose
    result stays the same.
    """
    return min(most, 1 << max(20, (rows * BITS_PER_ROW - 1).bit_length()))


def probes(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two bit positions for each 64-bit hash, as an array of shape (2, hashes)."""
    return np.stack([hashes & np.uint64(bits - 1), (hashes >> np.uint64(32)) & np.uint64(bits - 1)]).astype(np.int64)


def known(filled: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have both of their bits set in the packed filter."""
    at = probes(hashes, 8 * len(filled))
    return ((filled[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=0)


def fill(filled: np.ndarray, hashes: np.ndarray) -> None:
    at = probes(hashes, 8 * len(filled)).ravel()
    np.bitwise_or.at(filled, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))


def gathered(parts: DataFrame, merge: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], bits: int) -> np.ndarray:
    """One filter from the slices that many tasks filled.

    ``merge`` joins the parts of whole slices into (slice long, filled binary). It runs in
    parallel tasks before the driver fetches the result, one partition after the other.
    """
    merged = checkpoint_dataframe(parts.repartition("slice").mapInPandas(merge, "slice long, filled binary"))
    whole = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        whole[row["slice"] : row["slice"] + SLICE_BYTES] = np.frombuffer(row["filled"], np.uint8)
    return whole


def repeat_filter(
    texts: DataFrame, hashed: Callable[..., tuple[np.ndarray, np.ndarray]], bits: int, together: int | None = None
) -> np.ndarray:
    """The filter of hashes that occur two or more times in ``texts`` (data binary, without nulls).

    ``hashed`` takes a row's columns and gives its distinct hashes and those that it repeats by itself.
    With ``together`` it takes lists, the columns of neighbouring rows with about so many bytes of data,
    and answers for all of them at once.
    Each task fills two filters, for hashes seen once and seen twice, and sends only
    their non-empty slices, compressed, since few of their bits are set. Merged, a bit counts as seen twice if one side has it twice
    or both have it once. The result has no false negatives.
    """

    def fill_both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in in_slices(batches, "data", together or BATCH_BYTES):
            columns = [column.to_pylist() for column in batch.columns]
            for row in [columns] if together else zip(*columns):
                hashes, again = hashed(*row)
                if len(hashes):
                    fill(twice, np.concatenate((again, hashes[known(once, hashes)])))
                    fill(once, hashes)
        squeeze = zstandard.ZstdCompressor().compress
        for k in range(0, len(once), SLICE_BYTES):
            part = once[k : k + SLICE_BYTES]
            if part.any():
                yield pa.RecordBatch.from_pydict({"slice": [k], "once": [squeeze(part)], "twice": [squeeze(twice[k : k + SLICE_BYTES])]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for k, a, b in zip(batch["slice"], batch["once"], batch["twice"]):
                a, b = np.frombuffer(expand(a), np.uint8), np.frombuffer(expand(b), np.uint8)
                once, twice = merged.get(k, (np.zeros_like(a), np.zeros_like(b)))
                merged[k] = once | a, twice | b | (once & a)
        for k, (_, twice) in merged.items():
            if twice.any():
                yield pd.DataFrame({"slice": [k], "filled": [twice.tobytes()]})

    return gathered(texts.mapInArrow(fill_both, "slice long, once binary, twice binary"), merge, bits)


def key_filter(keys: DataFrame, most: int = 1 << 27) -> np.ndarray:
    """A filter of the 64-bit keys in ``keys`` (key long), of at most ``most`` bits.

    Each task fills its own filter and sends the non-empty slices, compressed.
    """
    bits = min(most, 1 << max(20, (keys.count() * 16).bit_length()))

    def fill_one(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filled = np.zeros(bits // 8, np.uint8)
        for batch in batches:
            fill(filled, batch["key"].to_numpy().view(np.uint64))
        squeeze = zstandard.ZstdCompressor().compress
        for k in range(0, len(filled), SLICE_BYTES):
            part = filled[k : k + SLICE_BYTES]
            if part.any():
                yield pd.DataFrame({"slice": [k], "part": [squeeze(part)]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict[int, np.ndarray] = {}
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for k, part in zip(batch["slice"], batch["part"]):
                merged[k] = merged.get(k, np.uint8(0)) | np.frombuffer(expand(part), np.uint8)
        for k, part in merged.items():
            yield pd.DataFrame({"slice": [k], "filled": [part.tobytes()]})

    return gathered(keys.mapInPandas(fill_one, "slice long, part binary"), merge, bits)
