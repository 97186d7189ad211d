"""Raw exports on small files: differing headers, bad lines only, and line numbers."""

from __future__ import annotations

import os

from storeops.sources.exports import ingest_punch_exports, ingest_store_master, ingest_ticket_exports

HEADER = ["CD_FIL", "HORÁRIO DE ABERTURA SEG A SEX", "HORÁRIO DE ABERTURA SÁB", "HORÁRIO DE ABERTURA DOM", "CD_FUN_GER", "NOME_GERENTE_LOJA", "BAND"]


def _write(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")


def test_headers_of_different_widths_and_repeated_names(spark, scratch_dir):
    source = os.path.join(scratch_dir, "incoming")
    _write(source, "narrow.csv", [";".join(HEADER), "1;a;b;c;10;Ana;CB"])
    # Two extra columns share a name, one has none, and the order differs.
    _write(source, "wide.csv", [";".join(["OBS", *HEADER[::-1], "OBS", ""]), "x;PF;Rui;20;f;e;d;2;y;z", "x;PF;Eva;2O;f;e;d;3;y;z"])
    _write(source, "short.csv", [";".join(HEADER[:5]), "3; g ;;;30"])
    quarantine = os.path.join(scratch_dir, "quarantine")
    got = ingest_store_master(spark, os.path.join(source, "*.csv"), os.path.join(scratch_dir, "stores"), quarantine)
    assert {tuple(r) for r in got.collect()} == {
        (1, "a", "b", "c", 10, "Ana", "CB"),
        (2, "d", "e", "f", 20, "Rui", "PF"),
        (3, " g ", None, None, 30, None, None),
    }
    bad = spark.read.parquet(quarantine).collect()
    assert [(os.path.basename(r["file"]), r["line_no"], r["line"]) for r in bad] == [("wide.csv", 3, "x;PF;Eva;2O;f;e;d;3;y;z")]


def test_a_first_load_with_only_bad_lines_gives_an_empty_table(spark, scratch_dir):
    for ingest in (ingest_ticket_exports, ingest_punch_exports):
        root = os.path.join(scratch_dir, ingest.__name__)
        source, quarantine = os.path.join(root, "incoming"), os.path.join(root, "quarantine")
        _write(source, "a.txt", ["not a document", "[1]"])  # made up for the test
        args = (source, os.path.join(root, "rows"), quarantine, os.path.join(root, "checkpoint"))
        assert ingest(spark, *args).count() == 0
        assert sorted((r["line_no"], r["line"]) for r in spark.read.parquet(quarantine).collect()) == [(1, "not a document"), (2, "[1]")]


def test_line_numbers_in_files_of_several_blocks(spark, scratch_dir):
    source, quarantine = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "quarantine")
    good = '{"_id": "p%d", "cd_fun": 1, "cd_fil_rlg": 2, "dt_mrred": "2024-01-05", "hr_mrred": "08:00", "cd_empgcb": 21}'
    lines = [f"bad {i}" if i % 97 == 0 else good % i for i in range(1, 2001)]
    _write(source, "a.txt", lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = ingest_punch_exports(spark, source, os.path.join(scratch_dir, "rows"), quarantine, os.path.join(scratch_dir, "checkpoint"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows.count() == sum(not line.startswith("bad") for line in lines)
    bad = {r["line_no"]: r["line"] for r in spark.read.parquet(quarantine).collect()}
    assert bad == {i: line for i, line in enumerate(lines, 1) if line.startswith("bad")}
