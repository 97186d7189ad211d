"""Removal of byte strings that an earlier document holds, by sorted suffixes.

Most repeated text stands in long copies, so texts are first cut into chunks at places
that depend on a few neighbouring bytes only. A chunk that an earlier document holds
whole is removed without sorting, and each different chunk stays in one document.

Of what is left, only windows that can repeat are sorted: those whose sub-window with
the smallest hash occurs again somewhere. Each run of such windows travels as one piece
of text to the partition of that sub-window, where all its other occurrences arrive too.
There prefix doubling ranks the suffixes of the pieces: it sorts them by their first eight
bytes, and then again and again by the ranks of two neighbouring parts, until the ranks
cover a whole window. Equal strings then share a rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeops.llm.bloom import filter_bits, key_filter, known, repeat_filter
from storeops.llm.substrings import FACTOR, row_key, sliding_min
from storeops.llm.texts import in_slices, utf8
from storeops.session import scratch_path

UNIT_BYTES = 1 << 20
CHUNK_WINDOWS = 128  # on average
CHUNK = pa.schema({"high": pa.int64(), "low": pa.int64(), "doc": pa.int64()})
STRETCH = pa.schema({"row": pa.int64(), "doc": pa.int64(), "first": pa.int32(), "last": pa.int32(), "data": pa.binary()})
PIECE = pa.schema({"anchor": pa.int64(), "row": pa.int64(), "doc": pa.int64(), "first": pa.int32(), "last": pa.int32(), "piece": pa.binary()})
RUN = pa.schema({"row": pa.int64(), "first": pa.int32(), "last": pa.int32()})


def eight_bytes(text: bytes) -> np.ndarray:
    """A mixed 64-bit number for the eight bytes from each place on; zeros follow the text."""
    mixed = np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,)) * FACTOR
    mixed ^= mixed >> np.uint64(32)
    return mixed


def string_hashes(text: bytes, size: int) -> np.ndarray:
    """Hash of each string of ``size`` bytes, eight or more, built from overlapping shorter ones."""
    hashes, length = eight_bytes(text)[: max(0, len(text) - 7)], 8
    while length < size:
        # The last step may overlap more, so that it ends at the size asked for.
        shift = min(length, size - length)
        longer = hashes[: max(0, len(hashes) - shift)] * (FACTOR ^ np.uint64(length << 8))
        longer += hashes[shift:]
        hashes, length = longer, length + shift
    return hashes


def smallest_inside(text: bytes, size: int) -> np.ndarray:
    """For each ``size``-byte window the smallest hash of the strings half as long within it."""
    half = max(8, -(-size // 2))
    return sliding_min(string_hashes(text, half), size - half + 1)


def chunks(text: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the chunks of a text begin and end, in windows of ``size`` bytes, and their 128-bit hashes.

    A chunk's hash covers all bytes of its windows.
    """
    windows = len(text) - size + 1
    if windows < 1:
        return np.zeros(1, np.int64), np.empty((0, 2), np.uint64)
    marks = eight_bytes(text)[1:windows] < np.uint64((1 << 64) // CHUNK_WINDOWS)
    edges = np.concatenate(([0], np.flatnonzero(marks) + 1, [windows]))
    ends = edges.tolist()
    digests = b"".join(xxhash.xxh3_128_digest(text[a : b + size - 1]) for a, b in zip(ends, ends[1:]))
    return edges, np.frombuffer(digests, np.uint64).reshape(-1, 2)


def holder_hash(doc: int) -> np.uint64:
    """The hash that Spark's ``xxhash64`` gives a document's number."""
    return np.uint64(xxhash.xxh64_intdigest(doc.to_bytes(8, "little", signed=True), 42))


def first_holders(texts: DataFrame, size: int) -> np.ndarray:
    """A filter of all pairs of a chunk and the smallest document that holds it."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "data"):
            found = [chunks(data, size)[1] for data in batch["data"].to_pylist()]
            docs = np.repeat(batch["doc"].to_numpy(), list(map(len, found)))
            if len(docs):
                yield pa.RecordBatch.from_arrays([*np.concatenate(found).T.copy().view(np.int64), docs], schema=CHUNK)

    firsts = texts.select("doc", "data").mapInArrow(hashed, "high long, low long, doc long").groupBy("high", "low").agg(F.min("doc").alias("doc"))
    path = scratch_path(texts.sparkSession, "first-holders")
    firsts.select(F.col("low").bitwiseXOR(F.xxhash64("doc")).alias("key")).write.parquet(path)
    return key_filter(texts.sparkSession.read.parquet(path))


def copied_chunks(text: bytes, doc: int, size: int, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The edges of a text's chunks, and which of them a smaller document is sure to hold.

    The filter lets some copies pass as first ones. They are found by sorting instead.
    """
    edges, hashes = chunks(text, size)
    return edges, ~known(firsts, hashes[:, 1] ^ holder_hash(doc))


def runs_of(flags: np.ndarray) -> np.ndarray:
    """Start and end of each run of true values, one row per run."""
    return np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])))).reshape(-1, 2)


def places(values: np.ndarray) -> np.ndarray:
    """The values' places, from 0, among the different ones."""
    order = np.argsort(values)
    ordered = values[order]
    found = np.zeros(len(values), np.int64)
    found[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
    return found


def suffix_ranks(text: bytes, depth: int) -> np.ndarray:
    """The order of the suffixes of ``text`` by their first ``depth`` bytes, eight or more.

    Suffixes that are equal so far share a rank. Shorter ones than ``depth`` have no meaningful rank.
    """
    ranks, length = places(np.ndarray(len(text), ">u8", text + bytes(8), strides=(1,)).astype(np.uint64)), 8
    while length < depth:
        # The last step may overlap more, so that it ends at the depth asked for.
        shift = min(length, depth - length)
        pairs = ranks << 32
        pairs[:-shift] |= ranks[shift:]
        ranks, length = places(pairs), length + shift
    return ranks


def found_earlier(pieces: list[bytes], docs: np.ndarray, size: int) -> list[np.ndarray]:
    """For each piece, which of its ``size``-byte windows a piece of a smaller document has."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    counts = lengths - size + 1
    firsts = np.cumsum(lengths) - lengths
    shift = np.cumsum(counts) - counts
    starts = np.arange(counts.sum()) + np.repeat(firsts - shift, counts)
    owner = np.repeat(docs, counts)
    ranks = suffix_ranks(b"".join(pieces), size)[starts]
    least = np.full(ranks.max() + 1, docs.max())
    np.minimum.at(least, ranks, owner)
    return np.split(least[ranks] < owner, shift[1:])


def repeats_of_earlier(texts: DataFrame, size: int) -> DataFrame:
    """Runs of windows that a document with a smaller id holds too.

    ``texts`` has (row long, doc long, data binary). Returns
    (row, runs array<struct<first int, last int>>), the first and last start of each run.
    """
    context = texts.sparkSession.sparkContext
    holders = context.broadcast(first_holders(texts, size))

    def parted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's runs of copied chunks, without data, and the stretches between them."""
        for batch in in_slices(batches, "data"):
            rows = []
            for row, doc, data in zip(*(batch[name].to_pylist() for name in ("row", "doc", "data"))):
                edges, copied = copied_chunks(data, doc, size, holders.value)
                rows.extend((row, doc, a, b - 1, None) for a, b in edges[runs_of(copied)].tolist())
                rows.extend((row, doc, a, b - 1, data[a : b + size - 1]) for a, b in edges[runs_of(~copied)].tolist())
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), STRETCH.types)), schema=STRETCH)

    def anchored(doc: int, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The smallest sub-windows of a text outside its copied chunks. Those that only it repeats don't matter."""
        edges, copied = copied_chunks(data, doc, size, holders.value)
        best = [smallest_inside(data[a : b + size - 1], size) for a, b in edges[runs_of(~copied)].tolist()]
        best = np.unique(np.concatenate([x[np.append(True, x[1:] != x[:-1])] for x in best])) if best else np.zeros(0, np.uint64)
        return best, best[:0]

    n_bytes = texts.agg(F.sum(F.length("data"))).first()[0] or 0
    repeated = context.broadcast(repeat_filter(texts.select("doc", "data"), anchored, filter_bits(n_bytes // 1024)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per run of windows with the same smallest sub-window, if that repeats.

        Of the copies of a piece in one batch, only that of the smallest document goes to
        the comparison. The others are sure to be copies. They travel without their text,
        by row, so that a passage of many documents does not gather in one task.
        """
        for batch in parted(batches):
            keys, rows, docs, firsts, lasts, pieces = [], [], [], [], [], []
            smallest: dict[bytes, int] = {}
            copied = batch.filter(pc.is_null(batch["data"]))
            if copied.num_rows:
                yield pa.RecordBatch.from_arrays([copied["row"], *copied.columns], schema=PIECE)
            for row, doc, start, _, data in zip(*(column.to_pylist() for column in batch.filter(pc.is_valid(batch["data"])).columns)):
                best = smallest_inside(data, size)
                edges = np.concatenate(([0], np.flatnonzero(best[1:] != best[:-1]) + 1, [len(best)]))
                found = np.flatnonzero(known(repeated.value, best[edges[:-1]]))
                at, ends = edges[found], edges[found + 1]
                keys.append(best[at].view(np.int64))
                rows.append(np.full(len(at), row))
                docs.append(np.full(len(at), doc))
                firsts.append((at + start).astype(np.int32))
                lasts.append((ends + start - 1).astype(np.int32))
                for a, b in zip(at.tolist(), ends.tolist()):
                    piece = data[a : b + size - 1]
                    pieces.append(piece)
                    if doc < smallest.get(piece, doc + 1):
                        smallest[piece] = doc
            if pieces:
                anchor, row, doc, first, last = map(np.concatenate, (keys, rows, docs, firsts, lasts))
                copy = doc > np.fromiter(map(smallest.__getitem__, pieces), np.int64, len(pieces))
                columns = map(pa.array, (np.where(copy, row, anchor), row, doc, first, last))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(pieces, pa.binary(), mask=copy)], schema=PIECE)

    def compare(frame: pd.DataFrame) -> pa.RecordBatch:
        """Rows sorted by anchor, piece and document.

        Copies of a piece need no sorting, nor does the only piece of an anchor.
        """
        copies = frame["piece"].isna()
        runs = [frame.loc[copies, RUN.names]]
        frame = frame[~copies]
        if len(frame):
            anchor, pieces, docs = frame["anchor"].to_numpy(), frame["piece"].tolist(), frame["doc"].to_numpy()
            new = np.array([True, *(a != b for a, b in zip(pieces, pieces[1:]))])
            new[1:] |= anchor[1:] != anchor[:-1]
            different, own = np.flatnonzero(new), np.cumsum(new) - 1
            runs.append(frame[docs > docs[different][own]][RUN.names])
            shared = np.zeros(len(different), bool)
            same = anchor[different[1:]] == anchor[different[:-1]]
            shared[1:] |= same
            shared[:-1] |= same
            if shared.any():
                compared = different[shared]
                masks = dict(zip(np.flatnonzero(shared).tolist(), found_earlier([pieces[i] for i in compared], docs[compared], size)))
                some = shared[own] & (docs == docs[different][own])
                parts = [
                    (row, first + a, first + b - 1)
                    for row, first, k in zip(frame["row"][some].tolist(), frame["first"][some].tolist(), own[some].tolist())
                    if masks[k].any()
                    for a, b in runs_of(masks[k]).tolist()
                ]
                runs.append(pd.DataFrame(parts, columns=RUN.names))
        return pa.RecordBatch.from_pandas(pd.concat(runs).astype({"row": "int64", "first": "int32", "last": "int32"}), RUN, preserve_index=False)

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compares the pieces of whole anchors, about ``UNIT_BYTES`` at a time."""
        held_rows, held_bytes = [], 0
        for batch in batches:
            frame = batch.to_pandas()
            for k in range(0, len(frame), 4096):
                part = frame.iloc[k : k + 4096]
                held_rows.append(part)
                held_bytes += part["piece"].str.len().sum() + len(part)
                if held_bytes > UNIT_BYTES:
                    whole = pd.concat(held_rows, ignore_index=True)
                    ends = int(np.searchsorted(whole["anchor"], whole["anchor"].iloc[-1]))
                    if ends:
                        yield compare(whole.iloc[:ends])
                    held_rows = [whole.iloc[ends:]]
                    held_bytes = held_rows[0]["piece"].str.len().sum()
        if held_rows:
            yield compare(pd.concat(held_rows, ignore_index=True))

    return (
        texts.mapInArrow(cut, "anchor long, row long, doc long, first int, last int, piece binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "piece", "doc")
        .mapInArrow(ranked, "row long, first int, last int")
        .groupBy("row")
        .agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    )


def drop_earlier_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 50) -> DataFrame:
    """Remove every byte that lies in a ``size``-byte string found in an earlier document.

    Earlier means a smaller id. ``size`` is eight or more. Returns doc_id, kept (the remaining bytes), n_bytes,
    n_removed and n_spans, the number of gaps that the removal leaves.

    Null and empty texts are empty. Rows with the same id don't count as earlier than
    each other; a null id comes after all others. An empty table gives an empty result.
    """

    order = F.coalesce(F.col(doc_id).cast("long"), F.lit(2**63 - 1))
    rows = docs.select(F.col(doc_id).alias("doc_id"), order.alias("doc"), row_key(doc_id, text).alias("row"), utf8(text).alias("data"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cleaned(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for data, found in zip(texts, runs):
            gone = np.zeros(len(data), bool)
            for run in () if found is None else found:
                gone[run["first"] : run["last"] + size] = True
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            rows.append((kept, len(data), int(gone.sum()), len(runs_of(gone))))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    repeats = repeats_of_earlier(rows.select("row", "doc", "data"), size)
    return rows.join(repeats, "row", "left").select("doc_id", cleaned("data", "runs").alias("_new")).select("doc_id", "_new.*")
