"""Training-corpus pipeline: from raw documents to packed token sequences.

Every stage takes all that the stage before it kept, is written as a table and read
again by the next one, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeops.llm import lines, packing, quality, simhash, substrings
from storeops.llm.queries import tokenizer_file
from storeops.llm.texts import read
from storeops.session import scratch_path


def _retexted(cleaned: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the length brought up to date with the new text."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*(length.alias(c) if c == "n_chars" else cleaned[c] for c in docs.columns))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, null and empty texts among them."""
    return quality.keep_good(docs)


def unshared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share. Null texts become empty; no row goes."""
    return _retexted(lines.drop_shared_lines(docs, into="_counts"), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, whatever their ids."""
    return simhash.keep_one_of_each(docs)


def unrepeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop passages that stand in more than one place. A text may end up empty; no row goes."""
    return _retexted(substrings.drop_repeats(docs, into="_counts"), docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of what is left into sequences. An empty text is one end token."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", unshared_lines),
    ("near-duplicates", one_of_each),
    ("substring dedup", unrepeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; returns the packed pieces.

    Columns that the stages do not know stay until the last one. An empty table gives an
    empty result.
    """
    kept = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, kept, sf_dir).write.parquet(path)
        kept = spark.read.parquet(path)
    return kept
