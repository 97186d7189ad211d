"""Byte-level BPE encoding of a whole collection, each distinct word encoded once.

Texts are split into the words that the vocabulary merges within. Words go to buckets
by hash, a bucket encodes each of its distinct words once, and the ids return to where
the words stood. To keep the shuffles small, a block of texts lists each of its words
once and stands for the text by positions in that list.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 6 << 20
ZSTD_LEVEL = 9


@cache
def ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks(path), special_tokens={})


@cache
def token_bytes(path: str) -> pa.BinaryArray:
    """The bytes of each token, at the place of its id."""
    table: list[bytes | None] = [None] * (max(ranks(path).values()) + 1)
    for token, rank in ranks(path).items():
        table[rank] = token
    return pa.array(table, pa.binary())


def squeeze(values: np.ndarray) -> bytes:
    """Compressed 32-bit numbers, first all their lowest bytes, then the next."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.compress(planes.tobytes(), ZSTD_LEVEL)


def expand(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def squeeze_words(words: list[bytes]) -> tuple[bytes, bytes]:
    return squeeze(np.fromiter(map(len, words), np.uint32, len(words))), zstandard.compress(b"".join(words), ZSTD_LEVEL)


def expand_words(lengths: bytes, data: bytes) -> list[bytes]:
    ends = np.cumsum(expand(lengths), dtype=np.int64).tolist()
    joined = zstandard.decompress(data)
    return [joined[a:b] for a, b in zip([0, *ends], ends)]


ROWS = "bucket int, block long, part int, sizes binary, data binary, docs array<long>, codes binary, places binary"


def block_rows(ids: list[int | None], texts: list[str], block: int, buckets: int) -> pd.DataFrame:
    """The block itself (part -1) and the distinct words that it asks each bucket for."""
    split = regex.compile(PATTERN).findall
    words = [pa.array(split(text), pa.string()) for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    coded = pa.concat_arrays(words).dictionary_encode()
    codes = coded.indices.to_numpy()
    del words
    dictionary = coded.dictionary.cast(pa.binary())
    bucket = np.fromiter((xxhash.xxh3_64_intdigest(w) % buckets for w in dictionary.to_pylist()), np.int64, len(dictionary))
    # Frequent words get small numbers, which compress well.
    counted = np.bincount(codes, minlength=len(dictionary))
    by_count = np.argsort(-counted, kind="stable")
    number = np.empty(len(dictionary), np.int64)
    number[by_count] = np.arange(len(dictionary))
    # Words that stand once come last, in the order of the text: a zero is enough for them.
    marked = np.where(counted == 1, 0, number + 1)
    keys = pa.table({"bucket": bucket, "word": dictionary})
    order = pc.sort_indices(keys, [("bucket", "ascending"), ("word", "ascending")]).to_numpy()
    distinct = dictionary.take(pa.array(order)).to_pylist()
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = [(block % buckets, block, -1, squeeze(counts), None, ids, squeeze(marked[codes]), squeeze(number[order]))]
    for part in range(buckets):
        asked = distinct[ends[part] : ends[part + 1]]
        if asked:
            rows.append((part, block, part, *squeeze_words(asked), None, None, None))
    return pd.DataFrame(rows, columns=[column.split()[0] for column in ROWS.split(", ")])


def reassemble(rows: pd.DataFrame) -> pd.DataFrame:
    """The token ids of a block's texts, from the block and the buckets' answers."""
    home = rows[rows["part"] < 0].iloc[0]
    answers = rows[rows["part"] >= 0].sort_values("part")
    none = [np.zeros(0, np.uint32)]
    sizes = np.concatenate([*map(expand, answers["sizes"]), *none]).astype(np.int64)
    tokens = np.concatenate([*map(expand, answers["data"]), *none])
    places, codes, counts = (expand(data).astype(np.int64) for data in (home["places"], home["codes"], home["sizes"]))
    single = np.flatnonzero(codes == 0)
    codes[single] = np.arange(len(places) - len(single), len(places)) + 1
    codes -= 1
    answered = np.empty_like(places)
    answered[places] = np.arange(len(places))
    table = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), tokens)
    found = pa.chunked_array([table]).take(pa.array(answered[codes])).combine_chunks()
    found = found.chunk(0) if isinstance(found, pa.ChunkedArray) else found
    flat = found.flatten().to_numpy().astype("<u4")
    ends = found.offsets.to_numpy()[np.concatenate(([0], np.cumsum(counts)))].tolist() if len(codes) else [0] * (len(counts) + 1)
    ids = pd.Series(home["docs"], dtype="Int64")
    return pd.DataFrame({"doc_id": ids, "ids": [flat[a:b].tobytes() for a, b in zip(ends, ends[1:])]})


def encode(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: (doc_id, ids), as little-endian 32-bit integers.

    ``vocabulary`` is a file of token ranks. Special tokens' strings are ordinary text.
    One row comes back per row given, also for repeated rows and null ids. Null and
    empty texts have no ids. An empty table gives an empty result.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A task that runs again numbers its blocks as before.
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            size = batch["text"].str.len().cumsum() // BLOCK_CHARS
            for _, part in batch.groupby(size):
                ids = [None if pd.isna(i) else int(i) for i in part["doc_id"]]
                yield block_rows(ids, part["text"].tolist(), block, buckets)
                block += 1

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, bytes] = {}
        encoder = encoding(vocabulary)
        for batch in batches:
            for i in np.flatnonzero(batch["part"] >= 0):
                words = expand_words(batch.at[i, "sizes"], batch.at[i, "data"])
                for word in words:
                    if word not in known:
                        known[word] = array("I", encoder.encode_ordinary(word.decode())).tobytes()
                ids = [known[word] for word in words]
                batch.at[i, "sizes"] = squeeze(np.fromiter(map(len, ids), np.uint32, len(ids)) // 4)
                batch.at[i, "data"] = squeeze(np.frombuffer(b"".join(ids), np.uint32))
            yield batch

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    answers = rows.mapInPandas(pack, ROWS).repartition(buckets, "bucket").mapInPandas(answer, ROWS)
    return answers.groupBy("block").applyInPandas(reassemble, "doc_id long, ids binary")


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes of its token ids, looked up in the vocabulary's table."""

    @F.pandas_udf("binary")
    def bytes_of(column: pd.Series) -> pd.Series:
        def joined(data: bytes) -> bytes:
            found = token_bytes(vocabulary).take(pa.array(np.frombuffer(data, "<u4")))
            _, ends, content = found.buffers()
            return content.to_pybytes()[: np.frombuffer(ends, np.int32)[len(found)]] if len(found) else b""

        return column.map(joined)

    return encoded.withColumn(into, bytes_of(ids))
