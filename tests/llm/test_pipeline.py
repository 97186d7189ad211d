"""The whole corpus pipeline over small made-up documents."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_pipeline_on_odd_rows(spark, scratch_dir):
    # Made-up documents: prose, a near copy, repeated rows, nulls, a shared line and a shared passage.
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    line, passage = prose(12), prose(50)
    texts = [f"{prose(60)}\n{line}\n{prose(60)}" for _ in range(8)]
    texts += [f"{prose(60)} {passage} {prose(60)}" for _ in range(2)] + [prose(80)]
    rows = [(k, text, 1, 2) for k, text in enumerate(texts)]
    rows += [rows[10], rows[10], (None, texts[10], 1, 2), (20, None, 1, 2), (21, "", 1, 2), (22, "too few words", 1, 2)]
    schema = "doc_id long, text string, lines int, words int"
    frame = spark.createDataFrame([(*row, "host", len(row[1] or "")) for row in rows], schema + ", source string, n_chars long")
    frame.write.parquet(os.path.join(scratch_dir, "documents.parquet"))

    docs = frame
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == frame.columns, name
    kept = docs.collect()
    assert len(kept) == 11
    assert all(row["n_chars"] == len(row["text"]) and (row["lines"], row["words"]) == (1, 2) for row in kept)
    assert sum(line in row["text"] for row in kept) <= 1
    assert not any(passage in row["text"] for row in kept)

    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    assert len({row["doc_id"] for row in pieces}) == len(pieces) == 11
