"""Removal of word sequences that occur more than once in a collection.

A sequence of ``size`` words can only repeat if the shorter ones within it do. The
search therefore goes up in levels, each twice as long as the one before: of every
``size``-word window that is still a candidate, the sub-window with the smallest hash
is looked up among the repeated ones of that length. Windows that repeat at one
length alone are extended to the next. Bloom filters hold the repeated sub-windows;
they have false positives but miss nothing. The last level compares the whole windows by
a shuffle of their 128-bit hashes, which differ for different words at any size of collection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeops.llm.bloom import filter_bits, known, repeat_filter
from storeops.llm.texts import in_slices, utf8

FACTOR = np.uint64(0x9E3779B97F4A7C15)
SHORTEST = 8
# Texts of about so many bytes are searched in one go; most are short, and one by one the calls cost more than the work.
TOGETHER_BYTES = 1 << 20


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each window of ``size`` words, built from windows of half the size."""
    if len(words) < size:
        return words[:0]
    if size == 1:
        return words
    half = window_hashes(words, (size + 1) // 2)
    shift = size // 2
    # Each length has a factor of its own, so that the order of the words counts.
    return half[: len(half) - shift] * (FACTOR ^ np.uint64(size << 8)) + half[shift:]


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest value of each run of ``size`` neighbours."""
    reach = 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = size - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 128-bit hash of each word of the texts, as two rows of 64-bit numbers, and the place of its text."""
    digests = [b"".join(map(xxhash.xxh3_128_digest, text.split())) for text in texts]
    hashes = np.ascontiguousarray(np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2).T)
    return hashes, np.repeat(np.arange(len(texts)), [len(d) // 16 for d in digests])


def levels(size: int, shortest: int = SHORTEST) -> list[int]:
    """Window lengths below ``size`` that are searched first, each half the next."""
    lengths = [-(-size // 2)]
    while lengths[0] > 2 * shortest:
        lengths.insert(0, -(-lengths[0] // 2))
    return [length for length in lengths if length < size]


def anchors(words: np.ndarray, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest sub-window hash of each window, and the hashes of all sub-windows."""
    subs = window_hashes(words, length)
    return sliding_min(subs, size - length + 1), subs


def candidates(words: np.ndarray, owners: np.ndarray, size: int, filters: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Where windows of ``size`` words start that have a repeated sub-window at every length so far.

    ``owners`` says which text each word is in. A window lies in one text.
    """
    at = np.flatnonzero(owners[: max(0, len(words) - size + 1)] == owners[size - 1 :])
    for length, filled in filters:
        if len(at):
            best = anchors(words, length, size)[0][at]
            runs = np.flatnonzero(np.concatenate(([True], best[1:] != best[:-1])))
            at = at[np.repeat(known(filled, best[runs]), np.diff(np.append(runs, len(best))))]
    return at


def repeat_filters(texts: DataFrame, size: int, lengths: list[int]) -> list[tuple[int, np.ndarray]]:
    """For each length a filter of the repeated sub-windows in ``texts`` (data binary)."""
    context = texts.sparkSession.sparkContext
    bits = filter_bits(texts.count())
    filters: list[tuple[int, np.ndarray]] = []
    for length in lengths:
        held = context.broadcast(filters)

        def hashed(data: list[bytes], length: int = length, held=held) -> tuple[np.ndarray, np.ndarray]:
            (words, _), owners = word_hashes(data)
            at = candidates(words, owners, size, held.value)
            if not len(at):
                return words[:0], words[:0]
            best, subs = anchors(words, length, size)
            best, subs = np.unique(best[at]), np.sort(subs)
            return best, np.intersect1d(best, subs[1:][subs[1:] == subs[:-1]])

        filters = [*filters, (length, repeat_filter(texts.select("data"), hashed, bits, TOGETHER_BYTES))]
        if not filters[-1][1].any():
            break
    return filters


def in_other_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The (row, start) of windows that are sure to repeat or equal a neighbour.

    Windows come sorted by both halves of their hash. The last one of a batch waits for
    the next batch.
    """
    held, seen = None, None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch])
        if not len(table):
            continue
        hashes = np.column_stack([table["hash"].to_numpy(), table["also"].to_numpy()])
        same = (hashes[1:] == hashes[:-1]).all(axis=1)
        found = np.append(seen is not None and (hashes[0] == seen).all(), same)
        found[:-1] |= same
        found |= table["place"].to_numpy() > 0
        seen = hashes[-2] if len(hashes) > 1 else seen
        held = table.slice(len(hashes) - 1).combine_chunks().to_batches()[0]
        yield from table.slice(0, len(hashes) - 1).filter(pa.array(found[:-1])).select(["row", "start"]).to_batches()
    if held is not None:
        last = np.array([held["hash"][0].as_py(), held["also"][0].as_py()])
        if held["place"][0].as_py() > 0 or (seen is not None and (last == seen).all()):
            yield held.select(["row", "start"])


def repeated_windows(texts: DataFrame, size: int) -> DataFrame:
    """Windows of ``size`` words that start in more than one place.

    ``texts`` has (row long, data binary). Returns (row, starts array<int>), where a
    start may be listed more than once.
    """
    filters = repeat_filters(texts, size, levels(size))
    held = texts.sparkSession.sparkContext.broadcast(filters)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per candidate window, with its place among the equal ones of its slice:
        0 for the only one, 1 for the first of several, 2 for the others. Of equal windows
        only the first goes to the comparison, but all of them are sure to repeat."""
        for batch in batches:
            for k in range(0, batch.num_rows, 1024):
                hashes, rows, starts = [], [], []
                for part in in_slices([batch.slice(k, 1024)], "data", TOGETHER_BYTES):
                    words, owners = word_hashes(part["data"].to_pylist())
                    at = candidates(words[0], owners, size, held.value)
                    if len(at):
                        hashes.append(np.stack([window_hashes(half, size)[at] for half in words]))
                        rows.append(part["row"].to_numpy()[owners[at]])
                        starts.append((at - np.searchsorted(owners, owners[at])).astype(np.int32))
                if hashes:
                    hashes = np.concatenate(hashes, axis=1).view(np.int64)
                    order = np.lexsort(hashes)
                    new = np.append(True, (hashes[:, order[1:]] != hashes[:, order[:-1]]).any(axis=0))
                    place = np.full(len(order), 2, np.int8)
                    place[order[new]] = np.diff(np.append(np.flatnonzero(new), len(order))) > 1
                    yield pa.RecordBatch.from_arrays(
                        [*hashes, np.concatenate(rows), np.concatenate(starts), place],
                        ["hash", "also", "row", "start", "place"],
                    )

    rows = texts.mapInArrow(windows, "hash long, also long, row long, start int, place byte")
    return (
        rows.repartition(F.when(F.col("place") == 2, F.col("row")).otherwise(F.col("hash")))
        .sortWithinPartitions("hash", "also")
        .mapInArrow(in_other_places, "row long, start int")
        .groupBy("row")
        .agg(F.collect_list("start").alias("starts"))
    )


def without_words(text: bytes, starts: np.ndarray, size: int) -> tuple[bytes, int, int]:
    """The text without the words that the windows cover, its words and those removed."""
    words = text.split()
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(starts)
    change[starts] += 1
    np.subtract.at(change, starts + size, 1)
    gone = np.cumsum(change)[:-1] > 0
    return b" ".join(w for w, drop in zip(words, gone.tolist()) if not drop), len(words), int(gone.sum())


def row_key(doc_id: str, text: str) -> Column:
    """Rows with the same key have the same text, so they share their windows."""
    return F.xxhash64(F.col(doc_id), utf8(text))


def drop_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 35, into: str = "words") -> DataFrame:
    """Remove every word that lies in a ``size``-word sequence found in two or more places.

    Places in the same document count too, and all of them lose the words. Returns
    ``docs`` with the text replaced and a struct column ``into`` (n_words, n_removed). Texts
    that lose words keep the others, joined by one space; the rest stay as they are.

    Null and empty texts have no words; a null text becomes an empty one. Repeated rows
    and rows with a null id are places of their own, so long texts among them repeat.
    An empty table gives an empty result.
    """

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cleaned(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for data, found in zip(texts, starts):
            kept, words, removed = (data, len(data.split()), 0) if found is None else without_words(data, found, size)
            rows.append((kept.decode("utf-8", "replace"), words, removed))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    repeats = repeated_windows(docs.select(row_key(doc_id, text).alias("row"), utf8(text).alias("data")), size)
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("_row"), row_key(doc_id, text).alias("row"))
    joined = rows.join(repeats, "row", "left").withColumn("_new", cleaned(utf8(f"_row.{text}"), "starts"))
    return joined.select(
        *(F.col("_new.text" if c == text else f"_row.`{c}`").alias(c) for c in docs.columns if c != into),
        F.struct("_new.n_words", "_new.n_removed").alias(into),
    )
