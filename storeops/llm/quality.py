"""Quality rules with host-level verdicts.

Each document is measured once. The share of documents that break a rule is then
aggregated per host and shrunk towards the share of all hosts with a beta prior
fitted to them, so that a host with three documents is not judged on three
documents alone. A document goes if it breaks a hard rule. The limits of the other
rules are wide on a host without failures and narrow as its rate rises, so a table
stays on a good host, while a text with a symbol for every word goes on any. Clean
documents of bad hosts stay.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from storeops.llm.texts import code_points, utf8
from storeops.session import checkpoint_dataframe, scratch_path

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a ``window``-word sequence found twice or more in ``words``."""
    windows = len(words) - window + 1
    if windows < 2 or len(set(zip(*(words[i:] for i in range(window))))) == windows:
        return 0
    first: dict[tuple, int] = {}
    starts = set()
    for i, seen in enumerate(zip(*(words[i:] for i in range(window)))):
        if seen in first:
            starts.update((first[seen], i))
        else:
            first[seen] = i
    covered, end = 0, 0
    for start in sorted(starts):
        covered += start + window - max(start, end)
        end = start + window
    return covered


def measure_text(text: bytes) -> tuple[int, int, int, int, int, int]:
    """The measures of one text, in the order of ``MEASURES``."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        code_points(b"".join(words)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(text) for text in texts], columns=MEASURES)


def hard_failure(m: str, min_words: int, max_repeat_pct: int) -> Column:
    words, repeats = F.col(f"{m}.n_words"), F.col(f"{m}.n_repeat_words")
    return (words < min_words) | (100 * repeats > max_repeat_pct * words)


def soft_failure(m: str, strictness: Column | None = None) -> Column:
    """Too many symbols, too many repeated lines, or words of an unusual mean length.

    ``strictness`` moves each limit from its widest (0) to its narrowest (1, the default).
    The widest is one symbol per word, all lines repeated, and a mean word of one
    character or of a thousand, since some languages put no spaces between words.
    """
    words, chars = F.col(f"{m}.n_words"), F.col(f"{m}.word_chars")
    strict = F.lit(1.0) if strictness is None else strictness
    limit = lambda widest, narrowest: widest * (1 - strict) + narrowest * strict
    return (
        (10 * F.col(f"{m}.n_symbols") > limit(10, 1) * words)
        | (10 * F.col(f"{m}.n_dup_lines") > limit(10, 3) * F.col(f"{m}.n_lines"))
        | (chars < limit(1, 2) * words)
        | (chars > limit(1000, 15) * words)
    )


def measure(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into`` of the text's measures."""
    return docs.withColumn(into, measures(utf8(text)))


def host_rates(measured: DataFrame, host: str, failed: Column) -> DataFrame:
    """Failure rate per host, shrunk by a beta prior fitted to all hosts' counts.

    Rates of small hosts differ by chance alone. The prior's mean and strength (method of
    moments for the beta-binomial distribution) come from what the counts differ beyond
    that. If chance explains all of it, every host gets the common rate.
    """
    hosts = checkpoint_dataframe(
        measured.groupBy(F.coalesce(F.col(host).cast("string"), F.lit("")).alias("_host")).agg(
            F.count(F.lit(1)).alias("_n"), F.sum(failed.cast("long")).alias("_failed")
        )
    )
    n, bad = F.col("_n").cast("double"), F.col("_failed").cast("double")
    total, squares, n_hosts, all_bad = hosts.agg(F.sum(n), F.sum(n * n), F.count(F.lit(1)), F.sum(bad)).first()
    mean = (all_bad or 0.0) / (total or 1.0)
    spread = hosts.agg(F.sum(n * (bad / n - mean) ** 2)).first()[0] or 0.0
    chance = mean * (1 - mean)
    # Expected spread: chance * ((hosts - 1) * (1 - r) + r * (total - squares / total)) for a correlation r.
    room = (total - squares / total - (n_hosts - 1)) * chance if total else 0.0
    correlation = min(1.0, max(0.0, (spread - chance * (n_hosts - 1)) / room)) if room > 0 else 0.0
    own = F.lit(correlation) * n / (1 + (n - 1) * correlation)
    return hosts.select("_host", (own * bad / n + (1 - own) * mean).alias("_host_rate"))


def judge(
    measured: DataFrame,
    host: str = "source",
    measures_in: str = "quality",
    min_words: int = 20,
    max_repeat_pct: int = 30,
    max_host_rate: float = 0.8,
) -> DataFrame:
    """Add ``base_failed``, ``host_rate`` and ``kept`` to measured documents.

    The rules are at their strictest on hosts whose rate is ``max_host_rate`` or more.
    One row comes back per row given, whatever its other columns hold. Null and
    empty texts have no words and fail. Rows with a null host share the host named
    by the empty string. An empty table gives an empty result.
    """
    hard = hard_failure(measures_in, min_words, max_repeat_pct)
    broken = hard | soft_failure(measures_in)
    rates = host_rates(measured, host, broken)
    strictness = F.least(F.lit(1.0), F.col("_host_rate") / max_host_rate)
    joined = measured.join(rates, F.coalesce(F.col(host).cast("string"), F.lit("")) == F.col("_host"), "left")
    return joined.select(
        *(measured[c] for c in measured.columns if c not in ("base_failed", "host_rate", "kept")),
        hard.alias("base_failed"),
        F.col("_host_rate").alias("host_rate"),
        (~hard & ~soft_failure(measures_in, strictness)).alias("kept"),
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns only, whatever their names.

    Null and empty texts go. Repeated rows and rows with a null id or host are judged like
    any other. An empty table gives an empty result. The measured documents are written to
    the shared work folder once, since the host rates and the verdicts both need them.
    """
    own = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    path = scratch_path(docs.sparkSession, "measured")
    own.select("row", F.col("row.source").alias("host"), measures(utf8("row.text")).alias("quality")).write.option("compression", "zstd").parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    return judge(measured, host="host").filter("kept").select("row.*")
