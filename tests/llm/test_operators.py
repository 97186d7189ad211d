"""Training-data operators against brute-force versions, over small made-up rows.

The documents hold nulls, empty and repeated texts, shared lines and passages, a null id,
and columns whose names clash with those the operators add.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storeops.llm import bloom, bpe, licenses, lines, packing, quality, simhash, substrings, suffixes, topk, wrappers
from storeops.operators.sequences import linked_groups

SCHEMA = "doc_id long, text string, source string, n_chars int, row string, lines int, words int, quality int, kept int"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["été", "the", "And", "of", "x.", "naïve,", "1999", "it's", "ß", "漢字", "low", "HIGH!"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, line = text(60), "  Shared LINE with more than forty characters in it, é \t"
    texts = [None, "", " \n\t ", "one", text(40), text(3000)]
    texts += [f"{text(20)}\n{line if k % 2 else line.lower()}\n{text(15)}" for k in range(7)]
    texts += [f"{text(30)} {passage} {text(30)}" for _ in range(3)]
    return texts + [texts[4]] * 3 + ["a b c d e f g h " * 20, "\x00 \x1c control \x85 marks"]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 5 == 0 else f"host{k % 3}", 1, "r", 2, 3, 4, 5) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_null_id_and_repeated_rows_come_back(spark, docs):
    odd = docs.unionByName(docs.limit(4)).unionByName(docs.limit(1).selectExpr("null as doc_id", *docs.columns[1:]))
    n = odd.count()
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    for frame in (odd, odd.filter("false")):
        expected = n if frame is odd else 0
        assert quality.judge(quality.measure(frame, into="measured"), measures_in="measured").count() == expected
        assert lines.drop_shared_lines(frame).count() == expected
        assert simhash.near_duplicates(frame).count() == expected
        assert substrings.drop_repeats(frame).count() == expected
        assert len(suffixes.drop_earlier_strings(frame).collect()) == expected
        assert licenses.scan(frame).count() == expected
        assert bpe.encode(frame, vocabulary).count() == expected


def test_quality(docs, texts):
    judged = quality.judge(quality.measure(docs, into="measured"), measures_in="measured")
    for row in judged.collect():
        words = (texts[row["doc_id"]] or "").encode().split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen, repeated = Counter(windows), set()
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated.update(range(i, i + 8))
        assert (row["measured"]["n_words"], row["measured"]["n_repeat_words"]) == (len(words), len(repeated))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])
    assert set(quality.keep_good(docs).columns) == set(docs.columns)


def test_quality_limits_follow_the_host(spark):
    # Made-up texts: clean prose, a table, and words that all end in symbols.
    words = [f"word{k}" for k in range(40)]
    clean, table = " ".join(words), " | ".join(words)
    one, three = " ".join(f"{w}#" for w in words), " ".join(f"{w}$$$" for w in words)
    good = [("good", text) for text in [clean] * 40 + [table, one, three]]
    bad = [("bad", text) for text in [clean] + [table] * 40 + [one, three]]
    frame = spark.createDataFrame(good + bad, "source string, text string")
    kept = {(row["source"], row["text"]) for row in quality.keep_good(frame).collect()}
    assert kept == {("good", clean), ("good", table), ("bad", clean)}


def test_hosts_with_equal_true_rates_are_judged_alike(spark):
    # Made-up counts: 3,000 hosts of three documents that all fail at the same true rate.
    rng = np.random.default_rng(6)
    rows = [(f"host{k}", bool(rng.random() < 0.15)) for k in range(3000) for _ in range(3)]
    rates = [r["_host_rate"] for r in quality.host_rates(spark.createDataFrame(rows, "h string, bad boolean"), "h", F.col("bad")).collect()]
    assert max(rates) - min(rates) < 0.05 and abs(np.mean(rates) - 0.15) < 0.02
    # Hosts that truly differ keep most of their own rate.
    rows = [(f"host{k}", i < 90 * (k % 2)) for k in range(20) for i in range(100)]
    rates = quality.host_rates(spark.createDataFrame(rows, "h string, bad boolean"), "h", F.col("bad"))
    assert {round(r["_host_rate"], 1) for r in rates.collect()} == {0.0, 0.9}


def test_shared_lines(docs, texts):
    key = lambda line: line.encode().strip().lower()
    found = defaultdict(set)
    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(key(line).decode()) >= 40:
                found[key(line)].add(k)
    for row in lines.drop_shared_lines(docs).select("doc_id", "text").collect():
        kept = [x for x in (texts[row["doc_id"]] or "").split("\n") if len(found[key(x)]) < 5 or max(found[key(x)]) == row["doc_id"]]
        assert row["text"] == "\n".join(kept)


def test_golay_keys_find_every_close_pair():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 1 << 63, 3000, np.uint64)
    b = a.copy()
    for k in range(len(b)):
        places = [16 * s + rng.integers(16) for s in range(4)] if k % 2 else rng.choice(64, k % 5, replace=False)
        for bit in places:
            b[k] ^= np.uint64(1) << np.uint64(bit)
    keys = [set(zip(*map(np.ndarray.tolist, simhash.golay_keys(prints)))) for prints in (a, b)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(len(a)))


def test_near_duplicates(docs):
    rows = {row["doc_id"]: row for row in simhash.near_duplicates(docs).collect()}
    prints = {k: int(row["fingerprint"], 16) for k, row in rows.items()}
    for k in rows:
        reached, left = {k}, [k]
        while left:
            at = left.pop()
            near = {j for j in prints if (prints[at] ^ prints[j]).bit_count() <= 4} - reached
            reached |= near
            left.extend(near)
        assert rows[k]["component_id"] == min(reached)


def test_one_row_of_each_group_stays(spark):
    # Made-up copies: repeated rows, a null id and a text that stands alone.
    text, other = " ".join(f"w{k}" for k in range(50)), " ".join(f"v{k}" for k in range(50))
    rows = [(1, text, 7), (1, text, 7), (2, text, 7), (None, text, 7), (None, other, 7), (None, None, 7), (9, "", 7)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, place int").repartition(3)
    kept = simhash.keep_one_of_each(frame)
    assert kept.columns == frame.columns
    assert sorted(row["text"] or "" for row in kept.collect()) == ["", other, text]
    assert simhash.keep_one_of_each(frame.filter("false")).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).selectExpr("id as u", "id + 1 as v").union(spark.sql("select 900L, 800L"))
    found = {row["node"]: row["component"] for row in linked_groups(chain).collect()}
    assert found == {**{k: 0 for k in range(201)}, 900: 800, 800: 800}


def test_packing(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    places, lengths = defaultdict(list), Counter()
    encoded = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(texts)}
    assert packing.pack(docs.filter("false"), path).count() == 0
    for row in packing.pack(docs, path, size=64).collect():
        assert row["start"] == 64 * row["piece"]
        ids = encoded[row["doc_id"]][row["start"] : row["start"] + row["length"]]
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        places[row["sequence_id"]].append((row["offset"], row["length"]))
        lengths[row["doc_id"]] += row["length"]
    assert lengths == {k: len(ids) for k, ids in encoded.items()}
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= 64


def test_repeated_passages(docs, texts):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    for row in substrings.drop_repeats(docs).select("doc_id", "words.n_removed").collect():
        words = split[row["doc_id"]]
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert row["n_removed"] == len(gone)


def test_passage_repeated_in_one_document_only(spark):
    passage, other = (" ".join(f"{name}{k}" for k in range(40)) for name in "pq")
    rows = [(1, f"{passage} between {passage}"), (2, other), (3, f"{other} end"), (4, "alone " * 3)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        frame = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
        found = {row["doc_id"]: row["text"] for row in substrings.drop_repeats(frame).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert found == {1: "between", 2: "", 3: "end", 4: "alone " * 3}


def test_passages_do_not_run_on_into_the_next_document(spark):
    words = [f"w{k}" for k in range(40)]
    halves = [" ".join(words[:20]), " ".join(words[20:])]
    rows = [(1, halves[0]), (2, halves[1]), (3, ""), (4, halves[0]), (4, halves[1]), (None, None), (5, " ".join(words))]
    found = substrings.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert Counter((r["doc_id"], r["text"], r["words"]["n_removed"]) for r in found.collect()) == Counter((k, t or "", 0) for k, t in rows)


def test_windows_with_half_a_hash_in_common_are_not_equal():
    names = ["hash", "also", "row", "start", "place"]
    batches = [[(1, 1, 10, 0, 0), (1, 2, 11, 1, 0)], [(1, 2, 12, 2, 0), (1, 3, 13, 3, 0)], [], [(2, 3, 14, 4, 1)], [(3, 3, 15, 5, 0)], [(3, 3, 16, 6, 0)]]
    batches = [pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], pa.schema([(n, pa.int64()) for n in names])) for rows in batches]
    found = [row["row"] for batch in substrings.in_other_places(iter(batches)) for row in batch.to_pylist()]
    assert found == [11, 12, 14, 15, 16]


def test_filter_slices_are_merged_in_one_stage(spark):
    def merge(batches):
        stage = TaskContext.get().stageId() % 255 + 1
        for batch in batches:
            for k in batch["slice"]:
                yield pd.DataFrame({"slice": [k], "filled": [bytes([stage]) * bloom.SLICE_BYTES]})

    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        slices = spark.range(8).select((F.col("id") * bloom.SLICE_BYTES).alias("slice"))
        assert len(set(bloom.gathered(slices, merge, 64 * bloom.SLICE_BYTES).tolist())) == 1
    finally:
        spark.conf.set(coalesce, before)


def test_filters_know_their_keys(spark):
    keys = np.random.default_rng(3).integers(-(2**63), 2**63 - 1, 3000)
    hashes = keys.view(np.uint64)
    kept = bloom.key_filter(spark.createDataFrame([(int(k),) for k in keys[:2000]], "key long").repartition(3))
    assert bloom.known(kept, hashes[:2000]).all() and not bloom.known(kept, hashes[2000:]).any()
    texts = spark.createDataFrame([(bytearray(keys[a:b].tobytes()),) for a, b in ((0, 1000), (500, 1500), (1500, 3000))], "data binary").repartition(3)
    twice = bloom.repeat_filter(texts, lambda data: (np.frombuffer(data, np.uint64), np.zeros(0, np.uint64)), 1 << 22)
    assert bloom.known(twice, hashes[500:1000]).all() and not bloom.known(twice, hashes[1000:]).any()

    def of_many(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        assert len(texts) == 3
        found, counts = np.unique(np.frombuffer(b"".join(texts), np.uint64), return_counts=True)
        return found, found[counts > 1]

    twice = bloom.repeat_filter(texts.coalesce(1), of_many, 1 << 22, together=1 << 20)
    assert bloom.known(twice, hashes[500:1000]).all() and not bloom.known(twice, hashes[1000:]).any()


def test_strings_of_earlier_documents(spark, docs, texts):
    assert_earlier_strings_go(docs, texts)
    # Made-up near copies of one long text, in no order, and parts of it in other texts.
    edited = []
    for k in range(6):
        words = texts[5].split(" ")
        words[100 * k + 50 : 100 * k + 53] = [f"edit{k}"]
        edited += [" ".join(words), " ".join(words[400 * k : 400 * k + 300]) + f" end {k}"]
    rows = [(k, t) for k, t in enumerate(edited)]
    assert_earlier_strings_go(spark.createDataFrame(rows[::-1], "doc_id long, text string").repartition(4), edited)


def assert_earlier_strings_go(docs, texts):
    first = {}
    data = [(t or "").encode() for t in texts]
    for k, text in enumerate(data):
        for i in range(len(text) - 49):
            first.setdefault(text[i : i + 50], k)
    for row in suffixes.drop_earlier_strings(docs).collect():
        text = data[row["doc_id"]]
        gone = {j for i in range(len(text) - 49) if first[text[i : i + 50]] < row["doc_id"] for j in range(i, i + 50)}
        assert bytes(row["kept"]) == bytes(b for i, b in enumerate(text) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(text), len(gone), spans)


def test_byte_pair_encoding_round_trip(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    whole = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=bpe.ranks(path), special_tokens={})
    for row in bpe.decode(bpe.encode(docs, path), path).collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == whole.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text


def test_licence_expressions():
    assert licenses.named("MIT OR (A-2 WITH e AND (b or c))") == {"mit", "a-2 with e", "b", "c"}
    assert licenses.named("(a and b) with e or c") == {"a and b with e", "c"}
    assert licenses.named("(mit") == licenses.named("mit and") == licenses.named("") == set()
    found = licenses.scan_text(b"See the MIT  license, mit license. SPDX-License-Identifier: Zlib OR MIT")
    assert found[1:6] == (2, 2, 4, "mit", "mit,zlib")
    # Made-up expression with 2,048 ways to satisfy it.
    pairs = " AND ".join(f"(a{k} OR b{k})" for k in range(11))
    labels = licenses.scan_text(f"SPDX-License-Identifier: {pairs}".encode())[5]
    assert labels == ",".join(sorted(f"{name}{k}" for name in "ab" for k in range(11)))


def test_many_licence_tags_take_linear_time():
    # Made-up text of 40,000 tags; scanning the whole text for each would take hours.
    text = b"SPDX-License-Identifier: Zlib\n" * 40_000
    assert licenses.scan_text(text)[5] == "zlib"


def test_licence_notices(spark):
    """Made-up texts of licence words in all orders, against a search word by word."""
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    rng = random.Random(12)
    words = ["GNU", "general", "public", "license", "apache", "CC", "by", "MIT", "é", "mit1"]
    gaps = [" ", "-", ", ", "\n", "  "]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [None, "", "GNU General Public License" * 2, "apache license"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licenses.scan(frame).collect():
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), texts[row["doc_id"]] or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = {
            (k, label) for phrase, label in phrases.items() for k in range(len(found)) if found[k : k + phrase.count(" ") + 1] == phrase.split()
        }
        starts = [k for k, _ in places]
        assert (row["n_words"], row["n_base"]) == (len(found), len(places))
        assert (row["first_word"], row["last_word"]) == ((min(starts), max(starts)) if starts else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(row["base_labels"].split(",")) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_top_k(spark):
    rng = np.random.default_rng(2)
    rows = [(k, rng.normal(size=6).round(1).tolist()) for k in range(300)] + [(300, None), (301, [None] * 6), (302, [float("nan")] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    values = np.floor(256 * np.array([v for _, v in rows[:300]], np.float32).astype(float)).astype(int)
    found = defaultdict(list)
    for row in topk.top_k(frame, frame["vec_id"] % 50 == 0, block_rows=70).orderBy("rank").collect():
        found[row["query_id"]].append((row["vec_id"], row["score"]))
    for query in range(0, 300, 50):
        scores = values @ values[query]
        assert found[query] == sorted(((k, int(s)) for k, s in enumerate(scores) if k != query), key=lambda x: (-x[1], x[0]))[:5]


def test_page_text(spark):
    # Made-up pages: one marks its article, the others only share a template.
    marked = "<nav>Menu</nav><article><h1>A &amp; B</h1><p>one\n two<br>three<p class=ad>buy</p></article><footer>f</footer>"
    plain = "<div>Site name</div><div class=post><p>{}</div><form>search</form><div id=comments>hi</div>"
    pages = [(1, "http://a.x/1", marked), (2, "http://b.x/1", plain.format("first")), (3, "http://b.x/2", plain.format("second")), (4, None, None)]
    found = wrappers.extract(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {1: "A & B\none two three", 2: "first", 3: "second", 4: ""}


def page_cases() -> dict[str, str]:
    """Made-up pages by the text that they should give."""
    deep = "<div>" * 600
    return {
        "before\nafter": "<![foo[ x ]]><p>before<p>after<![if !IE]>",
        "deep\nend": f"{deep}deep{'</div>' * 600}<p>end",
        "The story": '<div class="main-header">Site</div><div class=post><p>The story</div>',
        "Related news": '<article class="related-news"><p>Related news</article><div>Other</div>',
        "in main": '<div id="main"><p>in main</div><p>outside',
        "a < b & c": "<p>a &lt; b &amp; c<![",
        "": "<html><body><nav>Menu</nav><script>var a = '<p>x</p>'</script>",
    }


def test_unusual_pages(spark):
    rows = [(k, f"http://h{k}.x/", html, text) for k, (text, html) in enumerate(page_cases().items())]
    # The header of the third page shows as template only next to another page of its host.
    rows.append((90, rows[2][1], rows[2][2].replace("The story", "Another"), "Another"))
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert {r["page_id"]: r["text"] for r in wrappers.extract(frame).collect()} == {row[0]: row[3] for row in rows}
    assert wrappers.extract(frame.filter("false")).count() == 0
    assert wrappers.extract(frame.unionByName(frame)).count() == 2 * len(rows)


def test_template_text_within_marked_articles_goes(spark):
    page = "<article><h1>{0}</h1><p>{0} text</p><div>Read on in our shop</div></article><footer>f</footer>"
    pages = [(k, "http://a.x/", page.format(name)) for k, name in enumerate(["one", "two", "three"])]
    found = wrappers.extract(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r["text"] for r in found.collect()} == {f"{name}\n{name} text" for name in ("one", "two", "three")}


def test_text_that_one_page_has_is_not_template(spark):
    # Made-up pages without an article mark: one host's pages differ, the other's are copies.
    page = "<div>Site name</div><h1>{0}</h1>{1}<p>{0} text</p>"
    extra = "<blockquote>A quote</blockquote><table><tr><td>7</table><h2>More</h2>"
    htmls = [page.format("first", extra), page.format("second", ""), page.format("third", "<blockquote>Another</blockquote>")]
    pages = [(k, f"http://a.x/{k}", html) for k, html in enumerate(htmls)]
    pages += [(k, f"http://b.x/{k}", page.format("same", "")) for k in (3, 4)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in wrappers.extract(frame).collect()} == {
        0: "first\nA quote\n7\nMore\nfirst text",
        1: "second\nsecond text",
        2: "third\nAnother\nthird text",
        3: "Site name\nsame\nsame text",
        4: "Site name\nsame\nsame text",
    }
