"""Phrases whose words stand together more often than by chance.

Frequent phrases are found by growing length: a phrase can only be frequent if its parts
are. Words are counted first, then pairs of frequent words, then longer phrases whose pairs
are all frequent. Each task counts the phrases of its own texts, and the counts of a phrase
meet in one partition. So a pass ships at most a row for every phrase that stands in the text.

These passes ship hashes, of 80 bits so that no two phrases are likely to share one. A last
pass looks up the words of the frequent phrases. Each text has a mark, and a phrase is sent
only from texts with the smallest mark that it occurs under, so about once in all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeops.llm.bloom import key_filter, known
from storeops.llm.texts import byte_class, in_slices, raw_bytes, split_words, utf8
from storeops.session import checkpoint_dataframe

BREAKS = byte_class(*b".,;:!?", *range(0x0A, 0x0E))
GAPS = BREAKS | byte_class(*b" \t")
SHARD_BYTES = 1 << 24
ROWS_AT_ONCE = 1 << 16
MARKS = 1 << 16
SPREAD = (1 << 32) + 1  # puts a mark into both halves of a key


class Shard:
    """Texts of one language that one task mines together."""

    def __init__(self, lang: str):
        self.lang, self.n_bytes = lang, 0
        self.words: list[pa.Array] = []
        self.pieces: list[np.ndarray] = []
        self.marks: list[np.ndarray] = []

    def add(self, texts: pa.Array) -> None:
        found = split_words(texts, GAPS, BREAKS)
        self.n_bytes += len(raw_bytes(texts)[0])
        before = self.pieces[-1][-1] + 1 if self.pieces else 0
        if len(found.words):
            self.words.append(found.words)
            self.pieces.append(found.pieces + before)
            marks = np.array([xxhash.xxh64_intdigest(text) % MARKS for text in texts.to_pylist()], np.uint16)
            self.marks.append(np.repeat(marks, np.diff(found.stops)))

    def encoded(self) -> Shard:
        """Number the distinct words and hash each once.

        Texts are put in the order of their marks, so a phrase first stands under its smallest.
        """
        coded = pa.concat_arrays(self.words).dictionary_encode()
        marks = np.concatenate(self.marks)
        order = np.argsort(marks, kind="stable")
        self.words, self.marks, self.pieces = [], [marks[order]], [np.concatenate(self.pieces)[order]]
        self.codes = coded.indices.to_numpy()[order].astype(np.int64)
        self.distinct = coded.dictionary
        seed = xxhash.xxh64_intdigest(self.lang)
        digests = b"".join(xxhash.xxh3_128_digest(w, seed) for w in self.distinct.to_pylist())
        self.hashes = np.frombuffer(digests, np.uint64).reshape(-1, 2).T.copy()
        return self

    def keys(self, at: np.ndarray, size: int, half: int = 0) -> np.ndarray:
        """64-bit hashes of the phrases of ``size`` words that start at the given places.

        The second ``half`` of the words' hashes gives other, independent ones.
        """
        key = np.full(len(at), size, np.uint64)
        for k in range(size):
            key = (key ^ self.hashes[half][self.codes[at + k]]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(32)
        return key

    def tails(self, at: np.ndarray, size: int) -> np.ndarray:
        """16 more bits of each phrase's hash."""
        return (self.keys(at, size, 1) >> np.uint64(48)).astype(np.int64)

    def texts(self, at: np.ndarray, size: int) -> pa.Array:
        words = [self.distinct.take(pa.array(self.codes[at + k])) for k in range(size)]
        return pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.binary())) if size > 1 else words[0]

    def mine(self, longest: int, kept: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Distinct phrases by size: (size, where each first stands, how often it occurs).

        ``kept(at, size, counts)`` says which phrases count. A longer phrase is looked at
        only where both of its parts that are one word shorter do.
        """
        pieces = self.pieces[0]
        at, names, n_names = np.arange(len(self.codes)), self.codes, len(self.distinct)
        for size in range(1, longest + 1):
            if size > 1:
                whole = pieces[at] == pieces[np.minimum(at + size - 1, len(pieces) - 1)]
                at = at[whole & (at + size <= len(self.codes))]
                at = at[(named[at] >= 0) & (named[at + 1] >= 0)]
                names, distinct = pd.factorize(named[at] * n_names + named[at + 1])
                n_names = len(distinct)
            counts = np.bincount(names, minlength=n_names)
            first = np.zeros(n_names, np.int64)
            first[names[::-1]] = at[::-1]
            keep = kept(first, size, counts)
            if not keep.any():
                return
            yield size, first[keep], counts[keep]
            stays = keep[names]
            at = at[stays]
            named = np.full(len(self.codes) + 1, -1, np.int64)
            named[at] = names[stays]


def shards(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[Shard]:
    """Gather the texts of a task by language, about ``shard_bytes`` in a shard, and number their words.

    Shards without words are left out.
    """
    open_shards: dict[str, Shard] = {}
    for batch in in_slices(batches, "data", shard_bytes // 4):
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            shard = open_shards.setdefault(lang, Shard(lang))
            shard.add(batch.column("data").filter(pc.equal(langs.indices, code)))
            if shard.n_bytes >= shard_bytes and shard.pieces:
                yield open_shards.pop(lang).encoded()
    for lang in list(open_shards):
        if open_shards[lang].pieces:
            yield open_shards.pop(lang).encoded()


def parts_of(rows: int) -> Iterator[slice]:
    """Slices of so many rows that a batch of them stays small."""
    return (slice(k, k + ROWS_AT_ONCE) for k in range(0, rows, ROWS_AT_ONCE))


def frequent_keys(texts: DataFrame, support: int, longest: int, shard_bytes: int) -> tuple[DataFrame, np.ndarray]:
    """All phrases that occur ``support`` times or more, as (key, tail, a, mark), and a filter of their keys.

    ``key`` and ``tail`` are the phrase's hash, ``mark`` is the smallest of the texts that it occurs in.
    """
    found, wanted, filtered = None, None, 0
    for most in sorted({1, min(2, longest), longest}):

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in shards(batches, shard_bytes):
                kept = lambda at, size, counts: known(wanted, shard.keys(at, size)) if size <= filtered else np.ones(len(at), bool)
                for size, at, counts in shard.mine(most, kept):
                    for part in parts_of(len(at) if size > filtered else 0):
                        # One number for count, tail and mark takes less room in a shuffle than three.
                        seen = counts[part] << 32 | shard.tails(at[part], size) << 16 | shard.marks[0][at[part]]
                        yield pa.RecordBatch.from_arrays([pa.array(shard.keys(at[part], size).view(np.int64)), pa.array(seen)], ["key", "seen"])

        # A shard has each phrase once, so its rows are not worth combining before they travel.
        rows = texts.mapInArrow(count, "key long, seen long").repartition("key")
        rows = rows.selectExpr("key", "shiftright(seen, 16) & 65535 AS tail", "shiftright(seen, 32) AS n", "seen & 65535 AS mark")
        counts = rows.groupBy("key", "tail").agg(F.sum("n").alias("a"), F.min("mark").alias("mark"))
        often = checkpoint_dataframe(counts.filter(F.col("a") >= support))
        found = often if found is None else found.union(often)
        wanted, filtered = key_filter(found.select("key")), most
    return found, wanted


def frequent(texts: DataFrame, support: int, longest: int, shard_bytes: int) -> DataFrame:
    """Phrases that occur ``support`` times or more: (lang, phrase, size, a).

    A row of size 0 has the number of all words of its language. The filters let a few other
    phrases through, which the join with the frequent ones drops.
    """
    found, wanted = frequent_keys(texts, support, longest, shard_bytes)
    places = key_filter(found.select(F.col("key").bitwiseXOR(F.col("mark") * SPREAD).alias("key")))
    names = ["lang", "phrase", "size", "key", "tail", "n"]

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_bytes):
            nothing = pa.array([None], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([shard.lang]), pa.array([""]), pa.array([0], pa.int32()), nothing, nothing, pa.array([len(shard.codes)])], names)
            for size, at, counts in shard.mine(longest, lambda at, size, counts: known(wanted, shard.keys(at, size))):
                here = known(places, shard.keys(at, size) ^ shard.marks[0][at] * np.uint64(SPREAD))
                at, counts = at[here], counts[here]
                for part in parts_of(len(at)):
                    phrases = shard.texts(at[part], size).cast(pa.string())
                    same = np.zeros(len(phrases), np.int32)
                    key, tail = pa.array(shard.keys(at[part], size).view(np.int64)), pa.array(shard.tails(at[part], size))
                    yield pa.RecordBatch.from_arrays([pa.array([shard.lang]).take(pa.array(same)), phrases, pa.array(same + np.int32(size)), key, tail, pa.array(counts[part])], names)

    spelt = texts.mapInArrow(spell, "lang string, phrase string, size int, key long, tail long, n long")
    once = spelt.groupBy("lang", "phrase", "size", "key", "tail").agg(F.sum("n").alias("n")).join(found, ["key", "tail"], "left")
    return once.select("lang", "phrase", "size", F.when(F.col("size") == 0, F.col("n")).otherwise(F.col("a")).alias("a")).filter("a IS NOT NULL")


def score_cuts(found: DataFrame, words: DataFrame) -> DataFrame:
    """Each phrase of two or more words at its worst cut: (lang, phrase, a, l, r, n, score).

    The score is 1000 times how often the phrase occurs over how often its two parts would
    meet by chance. Products are exact decimals.
    """
    split = F.split("phrase", " ")
    cuts = found.filter("size > 1").select("lang", "phrase", "a", split.alias("_words"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("_cut"))
    halves = cuts.select(
        "lang", "phrase", "a", "_cut",
        F.array_join(F.slice("_words", F.lit(1), F.col("_cut")), " ").alias("_left"),
        F.array_join(F.slice("_words", F.col("_cut") + 1, F.size("_words")), " ").alias("_right"),
    )
    left = found.select("lang", F.col("phrase").alias("_left"), F.col("a").alias("l"))
    right = found.select("lang", F.col("phrase").alias("_right"), F.col("a").alias("r"))
    score = F.expr("cast(1000 as decimal(4,0)) * cast(a as decimal(17,0)) * cast(n as decimal(17,0)) div (cast(l as decimal(19,0)) * r)")
    scored = halves.join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).join(words, "lang").withColumn("score", score)
    worst = F.min(F.struct("score", "_cut", "l", "r", "n")).alias("_at")
    return scored.groupBy("lang", "phrase", "a").agg(worst).select("lang", "phrase", "a", "_at.l", "_at.r", "_at.n", "_at.score")


def whole_phrases(scored: DataFrame) -> DataFrame:
    """Without phrases that occur only inside a longer frequent one.

    It is enough to look one word further: if a phrase always stands in a longer one, it
    also always stands in each phrase between the two.
    """
    split = F.split("phrase", " ")
    parts = scored.filter(F.size(split) > 2).select(
        "lang", "a", F.explode(F.array(F.slice(split, 1, F.size(split) - 1), F.slice(split, 2, F.size(split) - 1))).alias("_part")
    )
    inner = parts.select("lang", "a", F.array_join("_part", " ").alias("phrase"))
    return scored.join(inner, ["lang", "phrase", "a"], "left_anti")


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", support: int = 100, longest: int = 5, top: int = 2000,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """The ``top`` phrases of each language by score: (lang, rank, phrase, a, l, r, n, score).

    Words are what stands between spaces and tabs, with A-Z in lower case. Phrases have two
    to ``longest`` words and do not go across punctuation marks or line ends. ``a`` counts a
    phrase, ``l`` and ``r`` the two parts of its lowest-scoring cut, ``n`` all words of the
    language. Ties go to the phrase with more occurrences, then to the smaller one by bytes.

    Null and empty texts have no words. Rows with a null language count as ``und``.
    Repeated rows count each time. An empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), utf8(text).alias("data"))
    found = checkpoint_dataframe(frequent(texts, support, longest, shard_bytes))
    words = found.filter("size = 0").select("lang", F.col("a").alias("n"))
    scored = checkpoint_dataframe(score_cuts(found.filter("size > 0"), words))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = whole_phrases(scored).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
