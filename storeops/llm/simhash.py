"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Two 64-bit fingerprints that differ in four bits or fewer have a half that differs
in two or fewer. Each half has two 16-bit segments. The binary Golay code covers
the space of 23-bit words with balls of radius 3, so two segments that differ in up
to two bits both lie within distance 4 of one codeword; a segment has one to six
such codewords. That gives these cases, of which every close pair meets one:

* one segment of a half is equal and the other has a codeword in common;
* every one of the four segments differs in exactly one bit.

Fingerprints that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeops.llm.texts import utf8
from storeops.operators.sequences import linked_groups
from storeops.session import checkpoint_dataframe, scratch_path

GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
CHUNK = 1 << 22


def simhash(text: bytes, shingle: int, seed: int = 42) -> int:
    """A bit is set if more than half of the text's shingle hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = max(1, len(words) - shingle + 1)
    starts = np.concatenate(([0], ends[: last - 1] + 1)).tolist()
    stops = ends[min(shingle, len(words)) - 1 :].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], seed) for a, b in zip(starts, stops)], "<u8")
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k : k + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


@cache
def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codeword indices within distance 4 of each 16-bit segment.

    Returns the indices (65536 x 6), how many there are, and the nearest one.
    """
    rest = np.zeros(23, np.int64)
    for i in range(23):
        word = 1 << i
        for k in range(i, 10, -1):
            if word >> k & 1:
                word ^= GENERATOR << (k - 11)
        rest[i] = word
    bits = np.arange(23)
    patterns, syndromes = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    last = [np.full(1, -1)]
    for _ in range(4):
        more = bits[None, :] > last[-1][:, None]
        row, bit = np.nonzero(more)
        patterns.append(patterns[-1][row] | (1 << bit))
        syndromes.append(syndromes[-1][row] ^ rest[bit])
        last.append(bit)
    of: list[list[int]] = [[] for _ in range(2048)]
    for pattern, syndrome in zip(np.concatenate(patterns).tolist(), np.concatenate(syndromes).tolist()):
        of[syndrome].append(pattern)
    count = np.array([len(x) for x in of])
    table = np.array([x + [0] * (6 - len(x)) for x in of])
    values = np.arange(1 << 16)
    syndrome = np.zeros_like(values)
    for i in range(16):
        syndrome ^= np.where(values >> i & 1, rest[i], 0)
    near = (values[:, None] ^ table[syndrome]) >> 11
    return near, count[syndrome], near[:, 0]


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of fingerprints as (row, key); rows with an equal key may be close.

    In the last case one fingerprint of a pair is found at its nearest codewords. One
    wrong bit in each segment also turns all four parities, so they are part of the key.
    """
    near, count, nearest = golay_tables()
    segments = [((prints >> np.uint64(16 * i)) & np.uint64(0xFFFF)).astype(np.int64) for i in range(4)]
    rows, keys = [], []

    def add(row: np.ndarray, key: np.ndarray, case: int) -> None:
        rows.append(row)
        keys.append(key | case << 40)

    slots = np.arange(6)
    for case, (equal, fuzzy) in enumerate([(0, 1), (1, 0), (2, 3), (3, 2)]):
        row, slot = np.nonzero(slots < count[segments[fuzzy]][:, None])
        add(row, segments[equal][row] << 12 | near[segments[fuzzy][row], slot], case)
    parity = sum((np.bitwise_count(s).astype(np.int64) & 1) << i for i, s in enumerate(segments))
    every = np.arange(len(prints))
    add(every, parity << 24 | nearest[segments[0]] << 12 | nearest[segments[1]], 4)
    row, slot = np.nonzero(slots < count[segments[0]][:, None])
    again, other = np.nonzero(slots < count[segments[1][row]][:, None])
    row, slot = row[again], slot[again]
    key = (parity[row] ^ 15) << 24 | near[segments[0][row], slot] << 12 | near[segments[1][row], other]
    add(row, key, 4)
    return np.concatenate(rows), np.concatenate(keys)


def link_bucket(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is close in one bucket, at most one per member.

    Each member is compared with those that no link has reached yet, so a large
    group of near copies costs little more than one pass.
    """
    left, reached = np.arange(len(prints)), []
    while len(left):
        if not reached:
            reached.append(left[0])
            left = left[1:]
        at = reached.pop()
        close = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
        if close.any():
            found = left[close]
            yield np.full(len(found), ids[at]), ids[found]
            reached.extend(found.tolist())
            left = left[~close]


def link_sorted(keys: np.ndarray, prints: np.ndarray, ids: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links within the runs of equal keys: short runs all at once, long ones one by one."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    us, vs = [], []
    short = np.repeat(sizes, sizes) <= 32
    for gap in range(1, min(32, sizes.max(initial=0))):
        a = np.flatnonzero((keys[gap:] == keys[:-gap]) & short[gap:])
        a = a[np.bitwise_count(prints[a] ^ prints[a + gap]) <= max_bits]
        us.append(ids[a])
        vs.append(ids[a + gap])
    for start, size in zip(starts[sizes > 32], sizes[sizes > 32]):
        _, own = np.unique(prints[start : start + size], return_index=True)
        for u, v in link_bucket(prints[start + own], ids[start + own], max_bits):
            us.append(u)
            vs.append(v)
    return pd.DataFrame({"u": np.concatenate(us or [ids[:0]]), "v": np.concatenate(vs or [ids[:0]])}).drop_duplicates()


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (u, v) between ids whose fingerprints differ in ``max_bits`` or fewer bits.

    ``prints`` has distinct fingerprints: (print long, id long). Only links that
    connect a bucket are made, never all of its pairs.
    """
    if max_bits > 4:
        raise ValueError("the keys find differences of up to four bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1 << 14):
                part = batch.slice(k, 1 << 14)
                values, ids = (part.column(i).to_numpy(zero_copy_only=False) for i in range(2))
                row, key = golay_keys(values.view(np.uint64))
                yield pa.RecordBatch.from_arrays([key, values[row], ids[row]], ["key", "print", "id"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate((h, c.to_numpy(zero_copy_only=False))) for h, c in zip(held, batch.columns)]
            done = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if done:
                yield pa.RecordBatch.from_pandas(links(*(h[:done] for h in held)), preserve_index=False)
                held = [h[done:] for h in held]
        if len(held[0]):
            yield pa.RecordBatch.from_pandas(links(*held), preserve_index=False)

    def links(keys: np.ndarray, values: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
        return link_sorted(keys, values.view(np.uint64), ids, max_bits)

    buckets = prints.mapInArrow(keyed, "key long, print long, id long").repartition("key").sortWithinPartitions("key")
    return buckets.mapInArrow(linked, "u long, v long").distinct()


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """Groups of documents linked by fingerprints at most ``max_bits`` bits apart.

    Returns (doc_id, fingerprint, component_id): the fingerprint as 16 hex digits and
    the smallest id of the group, the document itself included. Each row given comes
    back once. Texts without words, null ones too, have fingerprint zero and are
    linked like any other. A null id takes no part in choosing the smallest; a group of
    null ids only has a null component. An empty table gives an empty result.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(data, shingle) for data in texts], np.uint64).view(np.int64))

    marked = checkpoint_dataframe(docs.select(F.col(doc_id).cast("long").alias("doc_id"), fingerprints(utf8(text)).alias("_print")))
    prints = checkpoint_dataframe(marked.groupBy("_print").agg(F.min("doc_id").alias("_first")))
    links = fingerprint_links(prints.filter("_first is not null").select("_print", "_first"), max_bits)
    groups = linked_groups(links)
    labelled = prints.join(groups, F.col("_first") == F.col("node"), "left").select(
        F.col("_print").alias("_group_print"), F.coalesce("component", "_first").alias("component_id")
    )
    return marked.join(labelled, F.col("_print") == F.col("_group_print"), "left").select(
        "doc_id", F.lpad(F.lower(F.hex("_print")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies, the first one read.

    Rows are told apart by their place, not their id: of repeated rows one stays, and rows
    with a null id are like any other. Texts without words are near copies of each other.
    An empty table gives an empty result. All columns stay, whatever their names.
    """
    path = scratch_path(docs.sparkSession, "placed")
    placed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.monotonically_increasing_id().alias("place"))
    placed.write.option("compression", "zstd").parquet(path)  # the places have to stay as they are
    placed = docs.sparkSession.read.parquet(path)
    copies = near_duplicates(placed, "place", "row.text").filter("doc_id <> component_id").select(F.col("doc_id").alias("place"))
    return placed.join(copies, "place", "left_anti").select("row.*")
