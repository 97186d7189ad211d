"""A text quality classifier that is a sum of lookup tables.

The model is a generalised additive one with pairwise interactions. Each feature of a text
falls into a bin, and each bin adds or takes some log-odds; some pairs of features have a
table of their own. The tables are learned by boosting: shallow trees are fitted to one
feature after the other, round after round, each adding a little to its table. Every score
can thus be read off as a few numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeops.llm.texts import byte_class, in_slices, raw_bytes, split_words, utf8

SPACE = byte_class(*b" \t\n\v\f\r")
CLASSES = {
    "symbols": byte_class(*b"#*$%&<>@^~=+_{}[]\\/"),
    "bars": byte_class(*b"|"),
    "exclamations": byte_class(*b"!?"),
    "stops": byte_class(*b".,;:"),
    "digits": byte_class(*b"0123456789"),
    "capitals": byte_class(*range(ord("A"), ord("Z") + 1)),
    "newlines": byte_class(*b"\n"),
    "characters": ~SPACE & ~byte_class(*range(0x80, 0xC0)),  # one byte of each code point
}
FEATURES = [*CLASSES, "words", "distinct", "repeated"]


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text: marks and letters per word, the logarithm of the
    number of words, and the shares of distinct words and of words equal to the one before."""
    data, offsets = raw_bytes(texts)
    found = split_words(texts, SPACE)
    n_words = np.diff(found.stops)
    per_word = 1 / np.maximum(n_words, 1)

    def per_text(marks: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marks))[ends])

    codes = found.words.dictionary_encode().indices.to_numpy().astype(np.int64)
    text = found.pieces
    again = np.append(False, (codes[1:] == codes[:-1]) & (text[1:] == text[:-1]))[: len(codes)]
    distinct = np.unique(text * (codes.max(initial=0) + 1) + codes) // (codes.max(initial=0) + 1)
    columns = [per_text(marks[data], offsets) * per_word for marks in CLASSES.values()]
    columns += [np.log1p(n_words), np.bincount(distinct, minlength=len(texts)) * per_word, per_text(again, found.stops) * per_word]
    return np.column_stack(columns)


def whole_features(texts: pa.Array) -> np.ndarray:
    """Features of any number of texts, a few megabytes at a time."""
    batches = in_slices(iter([pa.RecordBatch.from_arrays([texts], ["data"])]), "data")
    return np.concatenate([np.zeros((0, len(FEATURES))), *(text_features(batch.column("data")) for batch in batches)])


# ------------------------------------------------------------ boosting


def gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def step(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + 1.0)


def best_cut(g: np.ndarray, h: np.ndarray) -> int:
    """After how many bins to cut an ordered row of bins in two."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    return 1 + int(np.argmax(gain(left_g, left_h) + gain(g.sum() - left_g, h.sum() - left_h)))


def tree_1d(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Steps of a tree over the bins of one feature, given their gradients and curvatures."""
    if depth == 0 or len(g) < 2:
        return np.full(len(g), step(g.sum(), h.sum()))
    cut = best_cut(g, h)
    return np.concatenate([tree_1d(g[:cut], h[:cut], depth - 1), tree_1d(g[cut:], h[cut:], depth - 1)])


def tree_2d(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Steps of a tree over two features, which cuts the first and then each side by the
    second, and what it gains over no tree."""
    above_g, above_h = np.cumsum(g, axis=0), np.cumsum(h, axis=0)
    best = []
    for side_g, side_h in ((above_g, above_h), (above_g[-1] - above_g, above_h[-1] - above_h)):
        left_g, left_h = np.cumsum(side_g, axis=1), np.cumsum(side_h, axis=1)
        best.append(gain(left_g, left_h) + gain(left_g[:, -1:] - left_g, left_h[:, -1:] - left_h))
    row = int(np.argmax(best[0].max(axis=1) + best[1].max(axis=1)))
    steps = np.zeros_like(g)
    for side, rows in ((0, slice(0, row + 1)), (1, slice(row + 1, None))):
        column = int(np.argmax(best[side][row])) + 1
        for columns in (slice(0, column), slice(column, None)):
            steps[rows, columns] = step(g[rows, columns].sum(), h[rows, columns].sum())
    return steps, float(best[0][row].max() + best[1][row].max() - gain(g.sum(), h.sum()))


@dataclass
class AdditiveModel:
    """Log-odds ``base`` plus a table per feature and a table per chosen pair of features."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, features.T)]

    def odds(self, bins: list[np.ndarray], n: int) -> np.ndarray:
        total = np.full(n, self.base)
        for table, at in zip(self.tables, bins):
            total += table[at]
        for (a, b), table in self.pairs.items():
            total += table[bins[a], bins[b]]
        return total

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.odds(self.bins(features), len(features))))


def fit(
    features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, max_bins: int = 32, n_pairs: int = 6
) -> AdditiveModel:
    """Learn the tables from features and labels between 0 and 1.

    The tables of single features come first. The pairs whose tree explains most of what
    they leave open then get tables too. Without labels every score is one half.
    """
    model = AdditiveModel()
    if not len(labels):
        return model
    mean = np.clip(labels.mean(), 0.001, 0.999)
    model.base = float(np.log(mean / (1 - mean)))
    # Edges lie between values that occur, so that rounding does not move a text to another bin.
    values = [np.unique(np.quantile(column, np.linspace(0, 1, max_bins + 1))) for column in features.T]
    model.edges = [(column[1:] + column[:-1]) / 2 for column in values]
    model.tables = [np.zeros(len(edges) + 1) for edges in model.edges]
    bins = model.bins(features)
    odds = model.odds(bins, len(labels))

    def slopes(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-odds))
        return np.bincount(at, labels - chance, size), np.bincount(at, chance * (1 - chance), size)

    for _ in range(rounds):
        for table, at in zip(model.tables, bins):
            change = rate * tree_1d(*slopes(at, len(table)))
            table += change
            odds += change[at]

    def pair_slopes(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(model.tables[a]), len(model.tables[b])
        g, h = slopes(bins[a] * shape[1] + bins[b], shape[0] * shape[1])
        return g.reshape(shape), h.reshape(shape)

    explained = {pair: tree_2d(*pair_slopes(*pair))[1] for pair in combinations(range(len(bins)), 2)}
    chosen = sorted(explained, key=explained.get, reverse=True)[:n_pairs]
    model.pairs = {(a, b): np.zeros((len(model.tables[a]), len(model.tables[b]))) for a, b in chosen}
    for _ in range(rounds // 3):
        for (a, b), table in model.pairs.items():
            change = rate * tree_2d(*pair_slopes(a, b))[0]
            table += change
            odds += change[bins[a], bins[b]]
    return model


# ------------------------------------------------------------ tables


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, fixed by their text; a null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, sample_rows: int) -> AdditiveModel:
    """Fit the model to at most ``sample_rows`` labelled documents that are not held out.

    The sample is drawn by a hash of the id. A document with several labels has their mean.
    """
    known = labels.filter(~held_out(F.col(doc_id)) & F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("_id"))
    order = F.xxhash64("_id")
    chosen = known.agg(F.avg(F.least(F.greatest(F.col(label), F.lit(0)), F.lit(1))).alias("_label")).orderBy(order).limit(sample_rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "data"):
            rows = pa.FixedSizeListArray.from_arrays(text_features(batch.column("data")).ravel(), len(FEATURES))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], rows.cast(pa.list_(pa.float64()))], ["_id", "_label", "features"])

    # The sample's size is bounded, so it is sent to the documents.
    texts = docs.select(F.col(doc_id).alias("_doc"), utf8(text).alias("data")).join(F.broadcast(chosen), F.col("_doc") == F.col("_id"))
    measured = texts.select("_id", "_label", "data").mapInArrow(measure, "_id long, _label double, features array<double>")
    # Ids that stand in many rows could bring more documents than labels.
    sample = measured.orderBy(order, "features").limit(sample_rows).toPandas()
    features = np.array(sample["features"].tolist()).reshape(-1, len(FEATURES))
    return fit(features, sample["_label"].to_numpy(float))


def classify(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample_rows: int = 50_000,
    threshold: float = 0.7,
) -> DataFrame:
    """Score every document by a model learned from labelled ones.

    Returns (doc_id, held_out, score, predicted), one row per row given: whether the
    document's label was kept from the training, the chance of label 1, and 1 if that is at
    least ``threshold``. Only the text counts. Null and empty texts have no words and get
    the score of such texts. Without any label every score is one half. An empty table
    gives an empty result.
    """
    model = train(docs, labels, doc_id, text, label, sample_rows)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(whole_features(texts)))

    result = docs.select(F.col(doc_id).alias("doc_id"), held_out(F.col(doc_id)).alias("held_out"), scored(utf8(text)).alias("score"))
    return result.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
