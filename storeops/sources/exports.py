"""Readers for the raw exports: the store master text file and JSON-lines documents.

Raw files are read as text so that every line keeps its place: a malformed line
goes to a quarantine table with its file and line number instead of failing
the job or vanishing. Line numbers are exact without sending a file through
one task: Spark splits text files into blocks and reads each line in the block
where it starts, so a line's number is the count of lines in the file's earlier
blocks plus its position inside its own block. Only one row per block (its
line count) is aggregated across the cluster, and only quarantined lines are
joined with it. Good lines are never numbered.

Document exports are ingested incrementally: a file stream over the export
folder, listing paths only, acts as the ledger of files already loaded (its
checkpoint), and each micro-batch parses its own files and writes them under a
partition named by the batch id, so a replayed batch replaces its own rows
instead of adding them again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from storeops.functions.dates import parse_hhmm_minute, parse_ymd
from storeops.schemas import TABLES, TICKET_COLUMNS
from storeops.session import finish

QUARANTINE_COLUMNS = ["file", "line_no", "line", "reason"]


# ------------------------------------------------------------ placed lines

# Where a line stands: its file, the block it was read in and its order of reading.
PLACE = ["file", "block", "pos"]


def placed_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of the text files as ``line``, with the columns of ``PLACE``."""
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )


def numbered(some: DataFrame, lines: DataFrame) -> DataFrame:
    """``some`` of the placed ``lines`` with their ``line_no`` in the file, from 1."""
    blocks = lines.groupBy("file", "block").agg(F.count(F.lit(1)).alias("_n"), F.min("pos").alias("_first"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    line_no = (F.col("_before") + F.col("pos") - F.col("_first") + 1).cast("long")
    return some.join(offsets, ["file", "block"]).withColumn("line_no", line_no)


REASON = "_reason"
HEADER = "header"  # the reason of lines that are neither rows nor malformed


# ------------------------------------------------------------ store master

# Source header names of the store master and the columns they fill.
STORE_MASTER_COLUMNS = {
    "CD_FIL": "store_id",
    "HORÁRIO DE ABERTURA SEG A SEX": "hours_weekday",
    "HORÁRIO DE ABERTURA SÁB": "hours_saturday",
    "HORÁRIO DE ABERTURA DOM": "hours_sunday",
    "CD_FUN_GER": "manager_id",
    "NOME_GERENTE_LOJA": "manager_name",
    "BAND": "brand",
}
STORE_MASTER_IDS = ("CD_FIL", "CD_FUN_GER")
WHOLE_NUMBER = r"^[+-]?[0-9]+$"


@dataclass
class ParsedExport:
    """Every placed line with its parsed fields and ``_reason``, NULL for a good line.

    ``rows`` and ``quarantine`` are the two sides of that one frame. A job that
    writes both should call :meth:`persisted` first. Otherwise the optimizer
    pushes each side's filter into the parse, and every field is parsed again
    for the filter and once more for each output.
    """

    docs: DataFrame
    row_columns: dict[str, Column]

    @property
    def rows(self) -> DataFrame:
        return self.docs.filter(F.col(REASON).isNull()).select(
            *(value.alias(name) for name, value in self.row_columns.items())
        )

    @property
    def quarantine(self) -> DataFrame:
        bad = self.docs.filter(F.col(REASON) != HEADER).select(*PLACE, "line", F.col(REASON).alias("reason"))
        return numbered(bad, self.docs).select(*QUARANTINE_COLUMNS)

    def persisted(self) -> ParsedExport:
        """The same export over a cached frame of only the typed fields, and the text of bad lines."""
        # Typed only on good lines: a cast of a quarantined line's text could fail.
        typed = [F.when(F.col(REASON).isNull(), value).alias(name) for name, value in self.row_columns.items()]
        kept = self.docs.select(*PLACE, F.when(F.col(REASON).isNotNull(), F.col("line")).alias("line"), *typed, REASON)
        return ParsedExport(
            kept.persist(StorageLevel.MEMORY_AND_DISK), {name: F.col(name) for name in self.row_columns}
        )

    def unpersist(self) -> None:
        self.docs.unpersist()


def _csv_fields(line: Column, width: int, sep: str) -> Column:
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    return F.from_csv(line, schema, {"sep": sep, "mode": "PERMISSIVE"})


def parse_store_master(lines: DataFrame, sep: str = ";") -> ParsedExport:
    """Store rows from placed lines of ``sep``-separated text with a header per file.

    A file's header says in which place each column stands, so order and number of columns
    may differ between files. A name that a header repeats means its first place; a column
    that it lacks is NULL. Text is kept as written; an empty field is NULL. A line whose
    store or manager code is not a whole number is quarantined.
    """
    # The first line of a file stands in its first block.
    firsts = lines.filter(F.col("block") == 0).groupBy("file").agg(F.min_by("line", "pos").alias("_header"), F.min("pos").alias("_top"))
    width = firsts.agg(F.max(F.size(F.split(F.col("_header"), sep, -1)))).first()[0] or 1

    def fields(line: Column) -> Column:
        parsed = _csv_fields(line, width, sep)
        return F.array(*(parsed[f"c{i}"] for i in range(width)))

    names = F.transform(fields(F.regexp_replace("_header", "^\\x{FEFF}", "")), F.trim)
    headers = firsts.withColumn("_names", names).select(
        "file", "_top", *(F.array_position("_names", source).alias(f"_at_{column}") for source, column in STORE_MASTER_COLUMNS.items())
    )
    split = lines.join(headers, "file").withColumn("_fields", fields(F.col("line")))
    rows = split.withColumns(
        {c: F.when(F.col(f"_at_{c}") > 0, F.get("_fields", F.col(f"_at_{c}") - 1)) for c in STORE_MASTER_COLUMNS.values()}
    )
    bad = F.lit(False)
    for source in STORE_MASTER_IDS:
        text = F.col(STORE_MASTER_COLUMNS[source])
        bad = bad | (text.isNotNull() & ~F.coalesce(text.rlike(WHOLE_NUMBER) & text.try_cast("long").isNotNull(), F.lit(False)))
    reason = F.when((F.col("pos") == F.col("_top")) | (F.col("line") == ""), HEADER).when(bad, "store or manager code is not a whole number")
    schema = {f.name: f.dataType for f in TABLES["stores"].fields}
    parsed = rows.select(*PLACE, "line", *STORE_MASTER_COLUMNS.values(), reason.alias(REASON))
    return ParsedExport(parsed, {dst: F.col(dst).cast(schema[dst]) for dst in STORE_MASTER_COLUMNS.values()})


def read_store_master(spark: SparkSession, paths: str | list[str], sep: str = ";") -> ParsedExport:
    return parse_store_master(placed_lines(spark, paths), sep)


def ingest_store_master(
    spark: SparkSession, paths: str | list[str], dest: str, quarantine_dest: str, sep: str = ";"
) -> DataFrame:
    """Read the store master text, write the typed store table and its quarantine."""
    parsed = read_store_master(spark, paths, sep).persisted()
    try:
        parsed.rows.write.mode("overwrite").parquet(dest)
        parsed.quarantine.write.mode("overwrite").parquet(quarantine_dest)
    finally:
        parsed.unpersist()
    return spark.read.parquet(dest)


# ------------------------------------------------------------ JSON documents


def _json_object(line: Column) -> tuple[Column, Column]:
    """``(variant, is_object)`` for one text line.

    A line that parses and whose first character after JSON whitespace is ``{``
    is an object. This avoids deriving the whole document's schema per line.
    """
    v = F.try_parse_json(line)
    is_object = F.coalesce(v.isNotNull() & line.rlike(r"^[ \t\r\n]*\{"), F.lit(False))
    return v, is_object


def _has(v: Column, field: str) -> Column:
    """The object carries ``field`` with a non-null value."""
    value = F.variant_get(v, f"$.{field}", "variant")
    return F.coalesce(value.isNotNull() & ~F.is_variant_null(value), F.lit(False))


ISO_INSTANT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)(Z|[+-][0-9]{2}:?[0-9]{2})?$"


def with_utc_instants(df: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Add each ``out`` column of ``texts`` as the ISO-8601 text column parsed to UTC.

    The value is a ``timestamp_ntz``, NULL when the text does not parse. A ``Z``
    or numeric offset is applied; text without one is read as UTC. Each step is
    its own projection, so every regex runs once per value instead of once per
    place the parsed value is used.
    """
    def tmp(out: str, part: str) -> str:
        return f"_{out}_{part}"

    df = df.withColumns(
        {
            tmp(out, part): F.regexp_extract(F.col(text), ISO_INSTANT, idx)
            for out, text in texts.items()
            for part, idx in (("day", 1), ("time", 2), ("zone", 4))
        }
        | {tmp(out, "ok"): F.col(text).rlike(ISO_INSTANT) for out, text in texts.items()}
    )

    def offset_minutes(zone: Column) -> Column:
        digits = F.regexp_replace(zone, ":", "")
        sign = F.when(F.substring(digits, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        whole = F.substring(digits, 2, 2).cast("int") * 60 + F.substring(digits, 4, 2).cast("int")
        return F.when((zone == "") | (zone == "Z"), F.lit(0)).otherwise(sign * whole)

    df = df.withColumns(
        {
            tmp(out, "wall"): F.when(
                F.col(tmp(out, "ok")),
                F.concat_ws(" ", F.col(tmp(out, "day")), F.col(tmp(out, "time"))).try_cast("timestamp_ntz"),
            )
            for out in texts
        }
        | {tmp(out, "mins"): offset_minutes(F.col(tmp(out, "zone"))) for out in texts}
    )
    df = df.withColumns(
        {out: F.col(tmp(out, "wall")) - F.make_dt_interval(mins=F.col(tmp(out, "mins"))) for out in texts}
    )
    return df.drop(*(tmp(out, part) for out in texts for part in ("day", "time", "zone", "ok", "wall", "mins")))


# Source field of each ticket column and whether the document must carry it.
TICKET_FIELDS = {
    "ticket_id": ("_id", "string", True),
    "store_id": ("filial", "bigint", False),
    "status": ("status", "string", False),
    "customer_name": ("nome", "string", False),
    "created_at": ("dataHoraCadastro", "instant", True),
    "started_at": ("dataHoraInicioAtendimento", "instant", False),
    "finished_at": ("dataHoraFinalAtendimento", "instant", False),
    "exported_at": ("exportedAt", "instant", True),
}


def parse_ticket_documents(lines: DataFrame) -> ParsedExport:
    """Ticket snapshots from placed JSON lines; malformed lines are quarantined.

    A line must be a JSON object carrying ``_id``, ``dataHoraCadastro`` and
    ``exportedAt``, and every timestamp it carries must parse. Absent fields are
    NULL and unknown fields are ignored. The document is parsed once, each field
    is read once, and the quarantine reason refers to the read columns.
    """
    v, is_object = _json_object(F.col("line"))
    docs = lines.withColumn("_v", v).withColumn("_obj", is_object)
    instants = {c: f"_text_{c}" for c, (_, kind, _) in TICKET_FIELDS.items() if kind == "instant"}
    docs = docs.withColumns(
        {f"_has_{c}": _has(F.col("_v"), source) for c, (source, _, _) in TICKET_FIELDS.items()}
        | {
            (instants[c] if kind == "instant" else c): F.try_variant_get(
                F.col("_v"), f"$.{source}", "string" if kind == "instant" else kind
            )
            for c, (source, kind, _) in TICKET_FIELDS.items()
        }
    )
    docs = with_utc_instants(docs, instants)
    reason = F.when(~F.col("_obj"), F.lit("not a JSON object"))
    for column, (source, kind, required) in TICKET_FIELDS.items():
        present = F.col(f"_has_{column}")
        if required:
            reason = reason.when(~present, F.lit(f"missing {source}"))
        if kind == "instant":
            reason = reason.when(present & F.col(column).isNull(), F.lit(f"{source} is not an ISO-8601 instant"))
    docs = docs.withColumn(REASON, reason)
    return ParsedExport(docs, {c: F.col(c).cast(TABLES["tickets"][c].dataType) for c in TICKET_COLUMNS})


PUNCH_FIELDS = {
    "punch_id": ("_id", "string"),
    "employee_id": ("cd_fun", "bigint"),
    "store_id": ("cd_fil_rlg", "bigint"),
    "punch_date": ("dt_mrred", "string"),
    "punch_time": ("hr_mrred", "string"),
    "company_id": ("cd_empgcb", "int"),
}
PUNCH_TABLE_COLUMNS = [
    "punch_id", "employee_id", "store_id", "punch_date", "punch_day", "punch_time", "punch_minute", "company_id",
]


def parse_punch_documents(lines: DataFrame) -> ParsedExport:
    """Typed punches from placed JSON lines; documents without a real date are quarantined."""
    v, is_object = _json_object(F.col("line"))
    docs = lines.withColumn("_v", v).withColumn("_obj", is_object)
    for column, (source, kind) in PUNCH_FIELDS.items():
        docs = docs.withColumn(column, F.try_variant_get(F.col("_v"), f"$.{source}", kind))
    valid, day = parse_ymd(F.col("punch_date"))
    docs = docs.withColumn("punch_day", day).withColumn("punch_minute", parse_hhmm_minute(F.col("punch_time")))
    reason = (
        F.when(~F.col("_obj"), F.lit("not a JSON object"))
        .when(F.col("punch_date").isNull(), F.lit("missing dt_mrred"))
        .when(~valid, F.lit("dt_mrred is not a calendar date"))
    )
    docs = docs.withColumn(REASON, reason)
    return ParsedExport(docs, {c: F.col(c) for c in PUNCH_TABLE_COLUMNS})


# ------------------------------------------------------------ incremental ingestion

BATCH_COLUMN = "ingest_batch"

# Spark's fixed schema of the binary-file source; only ``path`` is ever read.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def ingest_exports(
    spark: SparkSession,
    source: str,
    dest: str,
    quarantine_dest: str,
    checkpoint: str,
    parse: Callable[[DataFrame], ParsedExport],
    partition_by: tuple[str, ...] = (),
    glob: str | None = None,
    max_files_per_trigger: int = 1000,
    timeout_s: int | None = None,
) -> None:
    """Load every export file under ``source`` not loaded before, once.

    Runs until the files present at start are loaded. Rows are written under
    ``partition_by`` plus the batch id; the quarantine under the batch id.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(source).select("path")

    def load(batch: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in batch.collect()]
        if not paths:
            return
        parsed = parse(placed_lines(spark, paths)).persisted()
        tag = F.lit(batch_id).cast("long").alias(BATCH_COLUMN)
        try:
            (
                parsed.rows.select("*", tag)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*partition_by, BATCH_COLUMN)
                .parquet(dest)
            )
            (
                parsed.quarantine.select("*", tag)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BATCH_COLUMN)
                .parquet(quarantine_dest)
            )
        finally:
            parsed.unpersist()

    query = files.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finish(query, timeout_s)


def read_ingested(spark: SparkSession, dest: str, schema: T.StructType) -> DataFrame:
    """The ingested table; empty if no load had a good line."""
    return spark.read.schema(schema).parquet(dest).select(*schema.names)


def ingest_ticket_exports(
    spark: SparkSession, source: str, dest: str, quarantine_dest: str, checkpoint: str, glob: str | None = None
) -> DataFrame:
    """Append newly exported ticket documents to the snapshot table; return the table."""
    ingest_exports(spark, source, dest, quarantine_dest, checkpoint, parse_ticket_documents, glob=glob)
    return read_ingested(spark, dest, TABLES["tickets"])


PUNCH_TABLE = T.StructType(
    [
        T.StructField("punch_id", T.StringType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("punch_date", T.StringType()),
        T.StructField("punch_day", T.DateType()),
        T.StructField("punch_time", T.StringType()),
        T.StructField("punch_minute", T.IntegerType()),
        T.StructField("company_id", T.IntegerType()),
    ]
)


def ingest_punch_exports(
    spark: SparkSession, source: str, dest: str, quarantine_dest: str, checkpoint: str, glob: str | None = None
) -> DataFrame:
    """Append newly exported punch documents, partitioned by local date; return the table."""
    ingest_exports(
        spark, source, dest, quarantine_dest, checkpoint, parse_punch_documents, partition_by=("punch_day",), glob=glob
    )
    return read_ingested(spark, dest, PUNCH_TABLE)


# ------------------------------------------------------------ catalog profiles


def read_profile(spark: SparkSession, alias: str, catalog: dict[str, str]) -> DataFrame:
    """The catalog table named by ``alias``; an unknown alias raises before any read."""
    if alias not in catalog:
        raise KeyError(f"unknown profile alias {alias!r}; known: {sorted(catalog)}")
    return spark.table(catalog[alias])
