"""Phrase mining, the source audit and the quality classifier, over small made-up rows."""

from __future__ import annotations

import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from storeops.llm import classifier, divergence, phrases

SCHEMA = "doc_id long, text string, lang string, source string, digest int, term int, n int"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in two languages, with nulls, copies, marks and control characters."""
    rng = random.Random(8)
    words = ["new", "York", "city", "of", "the", "l'été", "ß", "漢字", "x\x00y", "A-b", "and", "7"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "! "]
    texts = [None, "", " \n ", "New York City" * 3]
    for _ in range(150):
        text = "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.choice([3, 30, 60])))
        texts.append(text + "in New York city of light " * rng.randrange(3))
    texts += [texts[10]] * 20
    langs, sources = [None, "en", "en", "", "und"], [None, "s1", "s2", "s3", ""]
    return [(k, text, langs[k % 5], sources[k * 7 // 3 % 5], 1, 2, 3) for k, text in enumerate(texts)]


def counted_phrases(rows, support: int, top: int) -> list[tuple]:
    found, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            found[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for lang, counts in found.items():
        often = {phrase: a for phrase, a in counts.items() if a >= support}
        inner = {
            p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= often[p[i : i + k]]
        }
        scored = []
        for p, a in often.items():
            if len(p) > 1 and p not in inner:
                score, cut = min((1000 * a * n[lang] // (often[p[:k]] * often[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), often[p[:cut]], often[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(result)


def test_collocations(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    expected = counted_phrases(rows, 12, 40)
    assert len(expected) > 40
    for shard_bytes in (1 << 24, 2000):  # one shard per task and language, and many
        found = phrases.collocations(frame, support=12, top=40, shard_bytes=shard_bytes)
        assert sorted(map(tuple, found.collect())) == expected
    assert phrases.collocations(frame.filter("false")).count() == 0


def test_phrases_of_rare_words_are_not_kept(spark, monkeypatch):
    """However small a shard's share of the text is, it must not report all that it has."""
    sizes = []

    def measured(frame):
        frame = frame.localCheckpoint()
        sizes.append(frame.count())
        return frame

    monkeypatch.setattr(phrases, "checkpoint_dataframe", measured)
    # Made-up texts: one frequent phrase among words that occur once.
    texts = [(k, f"a{k} b{k} new york c{k} d{k}", "en") for k in range(200)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, lang string").coalesce(2)
    found = phrases.collocations(frame, support=100, shard_bytes=50).collect()
    assert [(row.phrase, row.a, row.l, row.r, row.n) for row in found] == [("new york", 200, 200, 200, 1200)]
    assert max(sizes) < 10


def test_phrases_are_spelt_about_once(spark, monkeypatch):
    """The texts of frequent phrases must not be sent again from every part of the table."""
    # Made-up texts: the same frequent phrase among words that occur once.
    texts = [(k, f"a{k} b{k} new york c{k}", "en") for k in range(300)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, lang string").coalesce(2)
    spelt = []

    def measured(self, *args, **options):
        rows = whole(self, *args, **options).localCheckpoint()
        if "phrase" in rows.columns:
            spelt.append(rows.filter("size > 0").count())
        return rows

    whole = type(frame).mapInArrow
    monkeypatch.setattr(type(frame), "mapInArrow", measured)
    found = phrases.collocations(frame, support=100, shard_bytes=50).collect()
    assert [(row.phrase, row.a, row.l, row.r, row.n) for row in found] == [("new york", 300, 300, 300, 1500)]
    assert len(spelt) == 1 and 3 <= spelt[0] < 10


def audited(rows, min_docs: int, top: int) -> list[tuple]:
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    kept = {lang: [t for t, df in terms.items() if df >= min_docs] for lang, terms in documents.items()}

    def shares(n: Counter, lang: str) -> dict[str, int]:
        total = sum(n[t] for t in kept[lang]) + 5 * len(kept[lang])
        return {t: 1 + 10**9 * (n[t] + 5) // total for t in kept[lang]}

    parts = {group: shares(n, group[0]) for group, n in counts.items()}
    whole = {lang: shares(sum((n for g, n in counts.items() if g[0] == lang), Counter()), lang) for lang in kept}
    result = []
    for (lang, source), p in parts.items():
        others = [(g[1], q) for g, q in parts.items() if g[0] == lang and g[1] != source]
        pairs = sorted((-sum(abs(p[t] - q[t]) for t in p), item.encode()) for item, q in others)
        terms = sorted((whole[lang][t] - p[t], t.encode()) for t in p if counts[lang, source][t] and p[t] > whole[lang][t])
        for part, ranked in (("pair", pairs), ("term", terms[:top])):
            result += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(result)


def test_source_audit(spark, rows, monkeypatch):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    expected = audited(rows, 10, 3)
    assert {row[2] for row in expected} == {"pair", "term"}
    assert sorted(map(tuple, divergence.audit(frame, min_docs=10, top=3).collect())) == expected
    # Few digests, so that terms share them, and small blocks of sources and terms.
    monkeypatch.setattr(divergence, "BLOCK", 2)
    monkeypatch.setattr(divergence, "TERMS_PER_TASK", 3)
    few = divergence.audit(frame, min_docs=10, top=3, digest=lambda term: zlib.crc32(term) % 7)
    assert sorted(map(tuple, few.collect())) == expected
    assert {row["value"] for row in divergence.audit(frame, min_docs=1000).collect()} == {0}
    assert divergence.audit(frame.filter("false")).count() == 0


def test_text_features():
    texts = ["", "Two two\nTWO ß", None, "a | b!  ", "b"]
    found = classifier.whole_features(pa.array([(t or "").encode() for t in texts], pa.binary()))
    named = [dict(zip(classifier.FEATURES, row)) for row in found]
    assert named[1] == pytest.approx(
        {"symbols": 0, "bars": 0, "exclamations": 0, "stops": 0, "digits": 0, "capitals": 1, "newlines": 0.25, "characters": 2.5,
         "words": np.log(5), "distinct": 0.5, "repeated": 0.5}
    )
    assert named[3]["bars"] == named[3]["exclamations"] == pytest.approx(1 / 3)
    assert not found[0].any() and not found[2].any() and named[4]["repeated"] == 0


def test_model_learns_an_interaction():
    # Made-up labels that depend on two features together, on neither alone.
    values = np.random.default_rng(1).random((4000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 2] > 0.5)).astype(float)
    model = classifier.fit(values[:3000], labels[:3000], n_pairs=1)
    assert list(model.pairs) == [(0, 2)]
    assert ((model.score(values[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


def test_classifier_on_held_out_rows(spark):
    # Made-up texts: prose is good, words that end in symbols are not.
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = [(k, " ".join(word() + ("$#" if k % 3 == 0 else "") for _ in range(rng.randrange(5, 60)))) for k in range(600)]
    docs = spark.createDataFrame([*rows, (None, None), (600, ""), (3, rows[3][1])], "doc_id long, text string")
    labels = [(k, None if k % 50 == 1 else int(k % 3 != 0)) for k in range(500)] + [(None, 1), (9999, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    found = classifier.classify(docs, labels).collect()
    assert len(found) == len(rows) + 3
    for row in found:
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        if row["doc_id"] is not None:
            assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
            assert row["doc_id"] == 600 or row["predicted"] == (row["doc_id"] % 3 != 0)
    assert {row["score"] for row in classifier.classify(docs, labels.filter("false")).collect()} == {0.5}
    assert classifier.classify(docs.filter("false"), labels).count() == 0


def test_term_counts_take_little_memory():
    class InThisProcess:
        def mapInArrow(self, count, schema):
            return count

    # Made-up texts that fill several steps.
    text = b" ".join([b"some", b"made", b"up", b"words"] * 13000)
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 64, "data": [text] * 64})
    count = divergence.count_terms(InThisProcess(), ["lang"], divergence.term_digest)
    tracemalloc.start()
    try:
        found = [row for part in count(iter([batch])) for row in part.to_pylist()]
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sorted((row["n"], row["df"]) for row in found) == [(13000 * 64, 64)] * 4
    assert most < 5 * len(text) * 64
