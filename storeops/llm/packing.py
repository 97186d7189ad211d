"""Best-fit packing of tokenized documents into sequences of a fixed length.

The packing is planned on the histogram of piece lengths, which has as many entries
as a sequence has tokens, however many documents there are. The plan says how many
pieces of each length go to which kind of sequence. Every piece then takes its
place by joining the plan on its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache
from itertools import compress
from operator import not_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from storeops.llm.texts import in_slices
from storeops.session import checkpoint_dataframe

RANK_ROWS = 50_000
CACHED_WORDS = 1_000_000
BATCH_BYTES = 1 << 23
MARKS = ".,;:!?"


@cache
def ends_in_letter(char: str) -> bool:
    """Whether a word's last character is still a letter once it is normalised."""
    return unicodedata.normalize("NFC", char.lower())[-1:].isalpha()


class WordEncoder:
    """Encodes texts by their distinct words, each once while the cache has room.

    It serves vocabularies that lower-case texts and drop white space, so tokens never
    cross it. Letters and punctuation marks don't share a token either: a word is
    encoded without the marks that end it.
    """

    def __init__(self, path: str):
        # A task has one core, so threads of the tokenizer's own would only cost memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.normalizer = self.tokenizer.normalizer or normalizers.Sequence([])
        self.ids: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Put the ids of new words in the cache."""
        stems = {word: word.rstrip(MARKS) for word in words}
        whole = {s if ends_in_letter(s[-1:]) else w for w, s in stems.items()}
        marks = {w[len(s) :] for w, s in stems.items()}
        new = [part for part in whole | marks if part not in self.ids]
        ready = [w.lower() == w and unicodedata.is_normalized("NFC", w) for w in new]
        # Most words are in normal form already. They need no normalising and are encoded as
        # one text, whose tokens say by their places which word they belong to.
        self.tokenizer.normalizer = normalizers.Sequence([])
        plain = list(compress(new, ready))
        for k in range(0, len(plain), 10_000):
            part = plain[k : k + 10_000]
            encoded = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            places = np.fromiter((start for start, _ in encoded.offsets), np.int64, len(encoded.ids))
            words = np.cumsum([0, *(len(word) + 1 for word in part)])
            stops = (4 * np.searchsorted(places, words)).tolist()
            ids = array("I", encoded.ids).tobytes()
            self.ids.update((word, ids[i:j]) for word, i, j in zip(part, stops, stops[1:]))
        self.tokenizer.normalizer = self.normalizer
        others = list(compress(new, map(not_, ready)))
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.ids.update((word, array("I", e.ids).tobytes()) for word, e in zip(others, encoded))
        self.ids.update((w, self.ids[s] + self.ids[w[len(s) :]]) for w, s in stems.items() if w not in self.ids)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.ids) > CACHED_WORDS:
            # The words of this batch are the likeliest to come again.
            self.ids = {word: self.ids[word] for word in distinct if word in self.ids}
        self.learn([word for word in distinct if word not in self.ids])
        ids = [self.ids[word] for word in distinct]
        stops = np.cumsum([0, *map(len, ids)], dtype=np.int32) // 4
        lists = pa.ListArray.from_arrays(stops, np.frombuffer(b"".join(ids), np.uint32)).take(coded.indices)
        flat = lists.flatten().to_numpy()
        ends = lists.offsets.to_numpy()[words.offsets.to_numpy() - words.offsets[0].as_py()].tolist()
        for first, last in zip(ends[:-1], ends[1:]):
            yield flat[first:last]


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder per worker process, whose cached words serve all of its tasks."""
    return WordEncoder(path)


def cut(docs: DataFrame, tokenizer: str, doc_id: str, text: str, size: int, end: int) -> DataFrame:
    """Token pieces of at most ``size``: (doc_id, piece, start, length, ids_crc32)."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", BATCH_BYTES):
            rows = []
            for k, ids in enumerate(encoder(tokenizer).encode(batch.column("text"))):
                ids = np.append(ids, np.uint32(end)).astype("<u4")
                for i, start in enumerate(range(0, len(ids), size)):
                    part = ids[start : start + size]
                    rows.append((k, i, start, len(part), zlib.crc32(part)))
            document, piece, *numbers = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(document)), pa.array(piece.astype(np.int32)), *map(pa.array, numbers)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(pieces, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def plan(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit over lengths, longest first, a group of equal sequences at a time.

    Rows say: the pieces of ``length`` with ranks from ``first`` up to ``last`` go to
    the sequences from ``sequence`` on, ``each`` to a sequence, the first at ``offset``.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # room left: (first sequence, how many)
    rooms: list[int] = []
    rows, opened = [], 0

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in free:
                free[room] = []
                insort(rooms, room)
            free[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = free[room].pop()
                if not free[room]:
                    del free[room], rooms[at]
            else:
                room, first, count = size, opened, -(-left // (size // length))
                opened += count
            each = min(room // length, left)
            used = min(count, left // each)
            rows.append((length, rank, rank + used * each, first, each, size - room))
            leave(room - each * length, first, used)
            leave(room, first + used, count - used)
            left, rank = left - used * each, rank + used * each
    return rows


def pack(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", size: int = 2048, end: int = 0
) -> DataFrame:
    """Pack whole documents into sequences of at most ``size`` tokens.

    Each document is its token ids and the id ``end``. Only documents longer than a
    sequence are cut, into full pieces and a rest. Returns one row per piece: doc_id,
    piece, start, length, ids_crc32 (of the ids as little-endian 32-bit integers),
    sequence_id and offset. The pieces of a sequence leave no gaps.

    Null and empty texts are packed as the single id ``end``. Repeated rows and rows
    with a null id are packed like any other. An empty table gives an empty result.
    """
    pieces = checkpoint_dataframe(cut(docs, tokenizer, doc_id, text, size, end))
    by_length = {row["length"]: row["count"] for row in pieces.groupBy("length").count().toLocalIterator()}
    schema = "length long, first long, last long, sequence long, each long, place long"
    places = docs.sparkSession.createDataFrame(plan(by_length, size), schema)

    # Ranks are counted in buckets, so that a very common length is not one task's work.
    buckets = -(-max(by_length.values(), default=1) // RANK_ROWS)
    bucketed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = bucketed.groupBy("length", "_bucket").count().select(
        "length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        bucketed.withColumn("_in", F.row_number().over(within))
        .join(starts, ["length", "_bucket"])
        .withColumn("_rank", F.col("_before") + F.col("_in") - 1)
    )
    # The plan has a few rows per length and at most ``size`` lengths.
    placed = ranked.join(F.broadcast(places), "length").filter("_rank >= first and _rank < last")
    turn = F.col("_rank") - F.col("first")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(turn / F.col("each"))).alias("sequence_id"),
        (F.col("place") + turn % F.col("each") * F.col("length")).alias("offset"),
    )
