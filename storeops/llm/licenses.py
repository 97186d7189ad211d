"""Licence notices and identifier tags in documents.

One Aho-Corasick automaton finds notice phrases and the words of the identifier tag
in a single pass over each text. Behind a tag stands a licence expression with
``and``, ``or`` and ``with``; a shunting-yard parser collects the licences it names.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeops.llm.texts import utf8

# Notice phrases whose places are counted, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further phrases that only add a label.
VARIANTS = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
}
TAG = "spdx license identifier"
EXPRESSION = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)")
TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
BINDS = {"or": 1, "and": 2, "with": 3}
# Bytes other than ASCII digits, a-z and those of characters beyond ASCII separate words.
SEPARATED = bytes(c if c >= 128 or chr(c).isdigit() or "a" <= chr(c) <= "z" else 32 for c in range(256))


@cache
def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*PHRASES, *VARIANTS, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def named(expression: str) -> set[str]:
    """Every licence that an expression names, none if it is malformed.

    ``a with e`` is one licence. ``with`` binds tightest, then ``and``. Reading stops at the
    first word that cannot continue the expression, since notices may go on after it.
    """
    values: list[set[str]] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        right, left = values.pop(), values.pop()
        if operator == "with":
            values.append({" with ".join(" and ".join(sorted(side)) for side in (left, right))})
        else:
            values.append(left | right)

    operand_next = True
    for token in TOKEN.findall(expression.lower()):
        if operand_next:
            if token == "(":
                waiting.append(token)
            elif token == ")" or token in BINDS:
                return set()
            else:
                values.append({token})
                operand_next = False
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        elif token in BINDS:
            while waiting and waiting[-1] != "(" and BINDS[waiting[-1]] >= BINDS[token]:
                apply(waiting.pop())
            waiting.append(token)
            operand_next = True
        else:
            break
    if operand_next or "(" in waiting:
        return set()
    while waiting:
        apply(waiting.pop())
    return values[0]


def tagged(text: bytes) -> set[str]:
    """Licences named by the identifier tags of a lower-cased text."""
    return set().union(*(named(found.decode("utf-8", "replace")) for found in EXPRESSION.findall(text)))


def scan_text(text: bytes) -> tuple[int, int, int | None, int | None, str, str, float]:
    lower = text.lower()
    words = lower.translate(SEPARATED).split()
    spaced = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels = [], set(), set()
    at = counted = 0
    has_tags = False
    for end, phrase in sorted((end - len(phrase) - 1, phrase) for end, phrase in automaton().iter(spaced)):
        at += spaced.count(" ", counted, end)
        counted = end
        if phrase in PHRASES:
            places.append(at)
            base.add(PHRASES[phrase])
        elif phrase in VARIANTS:
            labels.add(VARIANTS[phrase])
        else:
            has_tags = True
    if has_tags:
        labels |= tagged(lower)
    score = 1.0 if labels - set(VARIANTS.values()) else 1 - 0.5 ** (len(places) + len(labels))
    first, last = (places[0], places[-1]) if places else (None, None)
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(base | labels)), score


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence notices of every document.

    Returns doc_id, n_words, n_base (places of the counted phrases), first_word and
    last_word (their smallest and largest start, null without any), base_labels,
    labels (with those of variants and identifier tags) and score: how sure it is that
    the text carries a licence, 1 for a readable identifier tag.

    One row comes back per row given. Null and empty texts have no words and no
    labels. An empty table gives an empty result.
    """

    @F.pandas_udf(
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
    def scanned(texts: pd.Series) -> pd.DataFrame:
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        rows = pd.DataFrame([scan_text(data) for data in texts], columns=names)
        return rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select(F.col(doc_id).alias("doc_id"), scanned(utf8(text)).alias("_found")).select("doc_id", "_found.*")
