"""Shared text columns and readers for the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeops.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, with the columns its files declare."""
    return spark.read.parquet(table_path(tables_dir, name))


def utf8(column: str) -> Column:
    """The column's text as UTF-8 bytes; null counts as empty.

    Python's ``bytes`` methods treat only the six ASCII white-space characters and
    the letters A-Z specially, which is what the operators' word rules ask for.
    """
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


def code_points(data: bytes) -> int:
    return len(data) if data.isascii() else len(data.decode("utf-8", "replace"))


BATCH_BYTES = 1 << 24
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def byte_class(*members: int) -> np.ndarray:
    """A table that says of each byte value whether it is one of ``members``."""
    return np.isin(np.arange(256), members)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow array of texts without nulls, and where each text starts and ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def in_slices(batches: Iterator[pa.RecordBatch], column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have about ``most`` bytes, or one text if that is longer."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = raw_bytes(batch.column(column))
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
                yield batch.slice(first, last - first)
                first = last


class Words(NamedTuple):
    """The words of many texts in one Arrow array, in order."""

    words: pa.Array
    stops: np.ndarray  # how many words stand before each text, and in all of them
    pieces: np.ndarray  # the piece of text that each word stands in


def split_words(texts: pa.Array, gaps: np.ndarray, breaks: np.ndarray | None = None) -> Words:
    """Split texts at the bytes in ``gaps``, with A-Z in lower case.

    Words with a byte of ``breaks`` between them stand in different pieces. Neither
    words nor pieces go across texts.
    """
    data, offsets = raw_bytes(texts)
    inside = ~gaps[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first_bytes = offsets[:-1][offsets[:-1] < len(data)]
    starts[first_bytes] = inside[first_bytes]
    letters = LOWER[data[inside]]
    places = np.append(np.flatnonzero(starts[inside]), len(letters)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(letters)])
    at = np.flatnonzero(starts)
    stops = np.searchsorted(at, offsets)
    pieces = np.repeat(np.arange(len(texts)), np.diff(stops))
    if breaks is not None:
        pieces += np.cumsum(breaks[data], dtype=np.int64)[at]
    return Words(words, stops, pieces)
