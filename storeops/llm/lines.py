"""Removal of lines that many documents share.

Two Bloom filters are filled in one pass: the first holds the line keys seen in a
document, the second those seen in two or more. Only lines that the second filter
knows are sent over the network, where exact counts confirm them and choose the
document that keeps them. A Bloom filter has no false negatives, so no shared line
is missed; a false positive costs one more row in the exact count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeops.llm.bloom import filter_bits, known, repeat_filter
from storeops.llm.texts import code_points, utf8
from storeops.session import checkpoint_dataframe


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The line trimmed and with A-Z lower-cased, or None if it is too short to count."""
    if len(line) < min_chars:
        return None
    key = line.strip().lower()
    return key if len(key) >= min_chars and code_points(key) >= min_chars else None


def line_keys(text: bytes, min_chars: int) -> set[bytes]:
    keys = {line_key(line, min_chars) for line in text.split(b"\n")}
    keys.discard(None)
    return keys


def key_hashes(keys: Iterable[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(key) for key in keys], np.uint64)


def digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def shared_lines(docs: DataFrame, doc_id: str, text: str, min_chars: int, min_docs: int) -> DataFrame:
    """Per document the digests of the lines it must drop: (_id, _drop array<binary>)."""

    def hashed(data: bytes) -> tuple[np.ndarray, np.ndarray]:
        return key_hashes(line_keys(data, min_chars)), np.zeros(0, np.uint64)

    filled = repeat_filter(docs.select(utf8(text).alias("data")), hashed, filter_bits(docs.count()))
    repeats = docs.sparkSession.sparkContext.broadcast(filled)

    @F.pandas_udf("array<binary>")
    def suspects(texts: pd.Series) -> pd.Series:
        def of(data: bytes) -> list[bytes]:
            keys = list(line_keys(data, min_chars))
            return [digest(k) for k, hit in zip(keys, known(repeats.value, key_hashes(keys))) if hit] if keys else []

        return texts.map(of)

    found = checkpoint_dataframe(
        docs.select(F.col(doc_id).alias("_id"), F.explode(suspects(utf8(text))).alias("_line"))
    )
    counted = found.groupBy("_line").agg(F.count(F.lit(1)).alias("_n"), F.max("_id").alias("_keeper"))
    # Written once, so that the join can split the rows of a very common line.
    shared = checkpoint_dataframe(counted.filter(F.col("_n") >= min_docs))
    return (
        found.join(shared, "_line")
        .filter(F.col("_id") != F.col("_keeper"))
        .groupBy("_id")
        .agg(F.collect_set("_line").alias("_drop"))
    )


def drop_shared_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5, into: str = "lines"
) -> DataFrame:
    """Remove lines found in ``min_docs`` or more documents from all but the largest id.

    Lines are compared trimmed and with A-Z lower-cased; shorter ones than
    ``min_chars`` code points always stay. Returns ``docs`` with the text replaced
    and a struct column ``into`` (n_lines, n_dropped).

    A null or empty text is one empty line. Each row counts as a document, also one
    that repeats another row; rows with a null id keep all their lines. An empty
    table gives an empty result.
    """

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        rows = []
        for data, drop in zip(texts, drops):
            lines = data.split(b"\n")
            kept = lines
            if drop is not None:
                gone = {bytes(d) for d in drop}
                kept = [x for x in lines if (k := line_key(x, min_chars)) is None or digest(k) not in gone]
            rows.append((b"\n".join(kept).decode("utf-8", "replace"), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    drops = shared_lines(docs, doc_id, text, min_chars, min_docs)
    rows = docs.select(F.col(doc_id).alias("_id"), F.struct(*(docs[c] for c in docs.columns)).alias("_row"))
    cleaned = rows.join(drops, "_id", "left").withColumn("_new", without(utf8(f"_row.{text}"), "_drop"))
    return cleaned.select(
        *(F.col("_new.text" if c == text else f"_row.`{c}`").alias(c) for c in docs.columns if c != into),
        F.struct("_new.n_lines", "_new.n_dropped").alias(into),
    )
