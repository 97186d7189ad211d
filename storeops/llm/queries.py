"""Jobs that apply the training-data operators to whole tables.

Each takes the session and the folder that holds the tables, and returns one row
per document, page, piece or hit.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeops.llm import (
    bpe,
    classifier,
    divergence,
    licenses,
    lines,
    packing,
    phrases,
    quality,
    simhash,
    substrings,
    suffixes,
    topk,
    wrappers,
)
from storeops.llm.texts import read
from storeops.session import checkpoint_dataframe


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", "text")
    measured = checkpoint_dataframe(quality.measure(docs).drop("text"))
    return quality.judge(measured).select(
        "doc_id", *(f"quality.{name}" for name in quality.MEASURES), "base_failed", "kept", "source", "host_rate"
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many shared lines every document loses, with a hash of what it keeps."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.drop_shared_lines(docs).select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's token pieces in sequences of 2048 tokens."""
    docs = read(spark, tables_dir, "documents")
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and labels of every document."""
    return licenses.scan(read(spark, tables_dir, "documents"))


def vector_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors for every fiftieth one."""
    return topk.top_k(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words every document loses to passages repeated elsewhere, with a hash of the rest."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.array_join(F.array_remove(F.split("text", "[ \t-\r]+"), ""), " ")
    return substrings.drop_repeats(docs).select(
        "doc_id", "words.n_words", "words.n_removed", F.sha2(kept, 256).alias("kept_sha256")
    )


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and hash of every document's token ids, with a hash of the decoded text."""
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.decode(bpe.encode(read(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return wrappers.extract(read(spark, tables_dir, "pages"))


def earlier_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes every document loses to strings of earlier ones, with a hash of the rest."""
    return suffixes.drop_earlier_strings(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's word use is from that of the others, and its most typical terms."""
    return divergence.audit(read(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together more often than by chance."""
    return phrases.collocations(read(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score for every document."""
    return classifier.classify(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
