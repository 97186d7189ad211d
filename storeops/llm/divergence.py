"""How far the word use of each source is from that of the others.

Terms are counted by 64-bit digests, which have a fixed width, and rare ones are dropped
before any text is moved. Only then do the kept digests get their terms back, as the
smallest and the largest text found for each. Where the two differ, several terms share a
digest, and these few terms are counted again by their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeops.llm.bloom import key_filter, known
from storeops.llm.texts import byte_class, in_slices, split_words, utf8
from storeops.session import checkpoint_dataframe

GAPS = byte_class(*(c for c in range(128) if not chr(c).isalpha()))
STEP_BYTES = 1 << 22
BLOCK = 128
TERMS_PER_TASK = 4096
PART_SCALE = 1_000_000_000
GROUP = ["lang", "source"]
TERM = ["lang", "digest", "term"]


def term_digest(term: bytes) -> int:
    return xxhash.xxh64_intdigest(term)


def count_terms(
    texts: DataFrame, group: list[str], digest: Callable[[bytes], int], wanted: np.ndarray | None = None, named: str = ""
) -> DataFrame:
    """Occurrences ``n`` and documents ``df`` of each term in each batch of texts.

    Terms are digests, counted per ``group``. ``wanted`` is a filter of the digests to count.
    ``named`` adds the text: to ``every`` row, or ``once`` per batch for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "data", 1 << 25):
            # Small steps keep the memory low: only the words and how many each text has outlive a step.
            parts = [split_words(part.column("data"), GAPS)[:2] for part in in_slices([batch], "data", STEP_BYTES)]
            coded = pa.chunked_array([words for words, _ in parts]).dictionary_encode().chunks
            sizes = [np.diff(stops) for _, stops in parts]
            del parts
            dictionary = coded[0].dictionary
            if not len(dictionary):
                continue
            digests = np.array([digest(word) for word in dictionary.to_pylist()], np.uint64)
            groups = pa.Table.from_batches([batch.select(group)]).group_by(group).aggregate([])
            numbers = {tuple(row.values()): k for k, row in enumerate(groups.to_pylist())}
            of_text = np.array([numbers[row] for row in zip(*(batch.column(c).to_pylist() for c in group))])
            ok = None if wanted is None else known(wanted, digests)
            counted, before = [], 0
            for part, size in zip(coded, sizes):
                codes, text = part.indices.to_numpy(), np.repeat(np.arange(before, before + len(size)), size)
                before += len(size)
                if ok is not None:
                    codes, text = codes[ok[codes]], text[ok[codes]]
                counted.append(np.unique(text * len(digests) + codes, return_counts=True))
            pairs, per_text = map(np.concatenate, zip(*counted))
            in_group = of_text[pairs // len(digests)] * len(digests) + pairs % len(digests)
            keys, place, df = np.unique(in_group, return_inverse=True, return_counts=True)
            n = np.bincount(place, per_text, len(keys)).astype(np.int64)
            code = keys % len(digests)
            rows = groups.take(pa.array(keys // len(digests))).combine_chunks()
            columns = [*(rows.column(c).combine_chunks() for c in group), pa.array(digests[code].view(np.int64)), pa.array(n), pa.array(df)]
            names = [*group, "digest", "n", "df"]
            if named:
                shown = np.full(len(keys), named == "every")
                langs = rows.column("lang").combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
                shown[np.unique(langs * len(digests) + code, return_index=True)[1]] = True
                columns.append(dictionary.take(pa.array(code, mask=~shown)).cast(pa.string()))
                names.append("term")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = ", ".join(f"{c} string" for c in group) + ", digest long, n long, df long" + (", term string" if named else "")
    return texts.mapInArrow(count, schema)


def kept_terms(texts: DataFrame, min_docs: int, digest: Callable[[bytes], int]) -> tuple[DataFrame, DataFrame]:
    """The terms of each language in ``min_docs`` or more documents, and their counts by source.

    Returns (lang, digest, term) and (lang, source, digest, term, n).
    """
    by_digest = count_terms(texts, ["lang"], digest).groupBy("lang", "digest").agg(F.sum("df").alias("df"))
    frequent = checkpoint_dataframe(by_digest.filter(F.col("df") >= min_docs).select("lang", "digest"))
    wanted = key_filter(frequent.select(F.col("digest").alias("key")).distinct())
    counted = checkpoint_dataframe(count_terms(texts, GROUP, digest, wanted, named="once"))

    ends = counted.filter("term is not null").groupBy("lang", "digest").agg(F.min("term").alias("term"), F.max("term").alias("_last"))
    ends = checkpoint_dataframe(frequent.join(ends, ["lang", "digest"]))
    plain = ends.filter("term = _last").select(*TERM)
    counts = counted.groupBy(*GROUP, "digest").agg(F.sum("n").alias("n")).join(plain, ["lang", "digest"])
    counts = counts.select(*GROUP, "digest", "term", "n")
    shared = checkpoint_dataframe(ends.filter("term <> _last").select("lang", "digest"))
    if shared.isEmpty():
        return plain, counts
    again = count_terms(texts, GROUP, digest, key_filter(shared.select(F.col("digest").alias("key"))), named="every")
    again = again.join(shared, ["lang", "digest"], "left_semi").groupBy(*GROUP, "digest", "term")
    again = checkpoint_dataframe(again.agg(F.sum("n").alias("n"), F.sum("df").alias("df")))
    split = again.groupBy(*TERM).agg(F.sum("df").alias("_df")).filter(F.col("_df") >= min_docs).select(*TERM)
    return plain.unionByName(split), counts.unionByName(again.drop("df").join(split, TERM, "left_semi").select(*counts.columns))


def part(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of a source's words in billionths, in whole numbers."""
    wide = lambda c: c.cast("decimal(20,0)")
    words = F.greatest(wide(total) + 5 * wide(terms), F.lit(1))
    return F.call_function("div", wide(count + 5) * F.lit(PART_SCALE), words) + 1


def source_distances(groups: DataFrame, parts: DataFrame, terms_per_task: int = TERMS_PER_TASK) -> DataFrame:
    """Summed differences of all pairs of sources of a language: (lang, source, item, value).

    ``groups`` has every source with the share ``base`` of a term that it lacks, ``parts``
    the shares of those it has. Sources are compared in blocks, and terms in slices, so
    that a task holds one small table of shares however many there are of either.
    """
    numbered = groups.withColumn("_no", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1)
    numbered = checkpoint_dataframe(
        numbered.withColumn("_blocks", F.ceil(F.count(F.lit(1)).over(Window.partitionBy("lang")) / BLOCK))
    )
    slices = F.ceil(F.greatest("terms", F.lit(1)) / terms_per_task)
    here = numbered.select(*GROUP, "_no", "_blocks", "base", slices.alias("_slices"))
    absent = here.withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_slices") - 1)))
    present = parts.join(here, GROUP).withColumn("_slice", F.pmod(F.xxhash64("digest", "term"), F.col("_slices")))
    own = F.floor(F.col("_no") / BLOCK)
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1), lambda other: F.struct(F.least(own, other).alias("_a"), F.greatest(own, other).alias("_b"))
    )
    rows = absent.unionByName(present, allowMissingColumns=True).select(
        "lang", "_slice", F.inline(pairs), F.col("_no"), F.col("base"), "digest", "term", "p"
    )

    def compare(table: pa.Table) -> pa.Table:
        frame = table.to_pandas()
        listed = frame[frame["digest"].isna()].sort_values("_no")
        had = frame[frame["digest"].notna()]
        term = had.groupby(["digest", "term"], sort=False).ngroup().to_numpy()
        numbers, base = listed["_no"].to_numpy(), listed["base"].to_numpy()
        shares = np.repeat(base[:, None], term.max(initial=-1) + 1, axis=1)
        shares[np.searchsorted(numbers, had["_no"].to_numpy()), term] = had["p"].to_numpy(np.int64)
        first = numbers // BLOCK == frame["_a"].iloc[0]
        last = numbers // BLOCK == frame["_b"].iloc[0]
        sums = [np.abs(shares[last] - row).sum(axis=1) for row in shares[first]]
        a, b = np.repeat(numbers[first], last.sum()), np.tile(numbers[last], first.sum())
        return pa.table({"lang": [frame["lang"].iloc[0]] * len(a), "a": a, "b": b, "value": np.concatenate(sums), "n": np.full(len(a), shares.shape[1])})

    seen = rows.groupBy("lang", "_slice", "_a", "_b").applyInArrow(compare, "lang string, a long, b long, value long, n long")
    seen = seen.filter("a < b").groupBy("lang", "a", "b").agg(F.sum("value").alias("_value"), F.sum("n").alias("_n"))
    sides = [
        numbered.select("lang", F.col("_no").alias(no), F.col("source").alias(f"_{no}"), F.col("base").alias(f"_base_{no}"), *more)
        for no, more in (("a", ["terms"]), ("b", []))
    ]
    # Terms that neither source has differ by what the two give to a missing term.
    unseen = (F.col("terms") - F.col("_n")) * F.abs(F.col("_base_a") - F.col("_base_b"))
    pairs = seen.join(sides[0], ["lang", "a"]).join(sides[1], ["lang", "b"]).withColumn("value", F.col("_value") + unseen)
    one, other = (F.struct(F.col(x).alias("source"), F.col(y).alias("item"), "value") for x, y in (("_a", "_b"), ("_b", "_a")))
    return pairs.select("lang", F.inline(F.array(one, other)))


def audit(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    min_docs: int = 30,
    top: int = 50,
    digest: Callable[[bytes], int] = term_digest,
) -> DataFrame:
    """Which sources of a language differ most, and by which terms.

    Terms are runs of letters and non-ASCII characters with A-Z in lower case, in at least
    ``min_docs`` documents of the language. Each has a smoothed share of the words of a
    source and of the language, in billionths. Rows with part ``pair`` give the summed
    differences in share to each other source of the language; rows with part ``term`` give
    the ``top`` terms that the source uses more than the language does, and by how much.

    Returns (lang, source, part, item, value, rank), ranked by value, ties by item. Null
    texts, languages and sources count as empty. Repeated rows count each time. An empty
    table gives an empty result.
    """
    named = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    texts = docs.select(named(lang).alias("lang"), named(source).alias("source"), utf8(text).alias("data"))
    terms, counts = (checkpoint_dataframe(frame) for frame in kept_terms(texts, min_docs, digest))

    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = texts.select(*GROUP).distinct().join(totals, GROUP, "left").join(sizes, "lang", "left").fillna(0, ["total", "terms"])
    groups = checkpoint_dataframe(groups.withColumn("base", part(F.lit(0), F.col("total"), F.col("terms"))))
    parts = counts.join(groups, GROUP).select(*GROUP, "digest", "term", part(F.col("n"), F.col("total"), F.col("terms")).alias("p"))

    whole = counts.groupBy(*TERM).agg(F.sum("n").alias("n")).join(
        groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms")), "lang"
    )
    whole = whole.select(*TERM, part(F.col("n"), F.col("total"), F.col("terms")).alias("q"))
    more = parts.join(whole, TERM).filter("p > q").select(*GROUP, F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    place = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    found = [("pair", source_distances(groups, parts).withColumn("rank", place)), ("term", more.withColumn("rank", place).filter(F.col("rank") <= top))]
    pair, term = (frame.select(*GROUP, F.lit(name).alias("part"), "item", "value", "rank") for name, frame in found)
    return pair.unionByName(term)
