"""Bronze: land CSV and JSON files incrementally with stored types and lineage.

CSV columns bind by header name, never by position. A CSV file is parsed by
Spark's reader, so quoted line breaks, blank lines and any number of columns are
fine; with the reader option ``multiLine`` set to false, large files without
quoted line breaks are split over tasks. Each file is parsed once, into a stored
table, and numbered from there, so executors may come and go in between. A JSON file is one array and is read
whole by one task; one that breaks off is kept as a single row without values,
numbered 0, with its text in ``_rescued_data``.

The stored schema of an entity starts with the model's columns and is only ever
widened: a column first seen in a later file is appended, and older rows read it
as NULL.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almacen.model import ENTITIES, stored_type
from almacen.sources.landing import type_records
from almacen.streaming import versions
from almacen.streaming.compaction import read_table
from almacen.streaming.layout import Layout, batch_dir

# Back-filled files carry old times; by default those a week older than the newest would be skipped.
MAX_FILE_AGE = "36500d"
# Quotes inside quoted fields are doubled, white space is data, and "" is an empty text, not a missing one.
# With a fixed line end, line breaks inside quotes stay as they are; see _without_return for files with CRLF.
CSV_OPTIONS = {"nullValue": "\0", "lineSep": "\n", "multiLine": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

_BROKEN = "_corrupt_record"
# A record's fields as they landed, a JSON object of texts.
TEXT_COLUMN = "_record"


def _landed_file(source_prefix: str):
    """The file's path below the landing folder, under source_prefix, and its landing time."""
    # Spark gives the path as a URL, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    relative = F.regexp_extract(path, r"([^/]+/[^/]+)$", 1)
    return [
        F.concat(F.lit(source_prefix.rstrip("/") + "/"), relative).alias("_file"),
        F.col("_metadata.file_modification_time").alias("_landed"),
    ]


def _numbers_as_texts(json_text: Column) -> Column:
    """JSON with every number in quotes, so that its digits stay as they are (0.10).

    Escaped characters are set aside as control characters, which JSON doesn't
    allow; then every other stretch between quotes lies outside of all texts.
    """
    plain = F.replace(F.replace(json_text, F.lit("\\\\"), F.lit("\1")), F.lit('\\"'), F.lit("\2"))
    quoted = F.transform(F.split(plain, '"'), lambda part, i: F.when(i % 2 == 0, F.regexp_replace(part, "-?[0-9][0-9.eE+-]*", '"$0"')).otherwise(part))
    return F.replace(F.replace(F.array_join(quoted, '"'), F.lit("\2"), F.lit('\\"')), F.lit("\1"), F.lit("\\\\"))


def parse_json(files: DataFrame, options: dict[str, str] | None = None) -> DataFrame:
    """Whole-text files (``_file, _landed, value``) to one row per array element."""
    records = F.from_json(_numbers_as_texts(F.col("value")), "array<map<string,string>>", options)
    rows = files.withColumn("records", records).select(
        "_file",
        "_landed",
        F.when(F.col("records").isNull(), F.col("value")).alias("broken"),
        F.posexplode(F.coalesce("records", F.array(F.lit(None).cast("map<string,string>")))).alias("pos", "fields"),
    )
    number = F.when(F.col("broken").isNull(), F.col("pos") + 1).otherwise(0).cast("int")
    return rows.select("_file", "_landed", number.alias("_record_no"), "fields", "broken")


def parse_csv(
    spark: SparkSession, paths: list[str], width: int, source_prefix: str, staging: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Parse CSV files once and store their rows, headers included, in ``staging``.

    ``width`` is the expected number of columns; if a header names more, the
    files are parsed again with room for all of them.
    """
    settings = {**CSV_OPTIONS, **(options or {}), "header": "false", "columnNameOfCorruptRecord": _BROKEN}
    separator = settings.get("sep", settings.get("delimiter", ","))
    while True:
        columns = [f"c{i}" for i in range(width)]
        schema = ", ".join(f"{c} string" for c in [*columns, _BROKEN])
        # A blank line of a file with CRLF is a lone carriage return.
        blank = (F.col("c0") == "\r") & F.coalesce(*columns[1:], F.lit(None).cast("string")).isNull()
        spark.read.options(**settings).schema(schema).csv(_literal(paths)).where(~F.coalesce(blank, F.lit(False))).select(
            *_landed_file(source_prefix),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("seq"),
            F.array(*columns).alias("row"),
            F.col(_BROKEN).alias("line"),
        ).write.mode("overwrite").parquet(staging)
        lines = spark.read.parquet(staging)
        header = lines.where("block = 0").groupBy("_file").agg(F.min_by("line", "seq").alias("line"))
        widest = header.agg(F.max(F.size(F.split("line", F.lit(re.escape(separator)))))).first()[0] or 0
        if widest <= width:
            return lines
        width = widest


def _literal(paths: list[str]) -> list[str]:
    """Paths in which brackets and the like stand for themselves, not for a pattern."""
    return [re.sub(r"([\\\[\]{}*?])", r"\\\1", p) for p in paths]


def parse_files(
    spark: SparkSession, paths: list[str], layout: Layout, entity: str, source_prefix: str = "/landing", options: dict[str, str] | None = None
) -> DataFrame:
    """The records of whole files: ``_file, _landed, _record_no, fields, broken``."""
    if ENTITIES[entity].file_format == "csv":
        width = len(read_schema(spark, layout.schema(entity), entity))
        return number_csv(parse_csv(spark, paths, width, source_prefix, layout.staging(entity), options))
    files = spark.read.options(**(options or {})).text(_literal(paths), wholetext=True)
    return parse_json(files.select(*_landed_file(source_prefix), "value"), options)


def number_csv(lines: DataFrame) -> DataFrame:
    """Stored CSV rows as ``_file, _landed, _record_no, fields``, numbered in file order.

    A file may have been split into blocks. A row's number is its place within
    its block, plus the rows of the blocks before it; the header is number 0.
    """
    blocks = lines.groupBy("_file", "block").agg(F.min("seq").alias("first"), F.count("*").alias("n"), F.min_by("row", "seq").alias("top"))
    in_order = Window.partitionBy("_file").orderBy("block")
    before = F.coalesce(F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = blocks.select("_file", "block", (before - F.col("first")).alias("shift"), _header(F.first("top").over(in_order)).alias("header"))
    placed = lines.join(places, ["_file", "block"]).withColumn("_record_no", (F.col("seq") + F.col("shift")).cast("int"))
    values = F.transform(F.slice("row", F.lit(1), F.size("header")), lambda v, i: F.when(i < F.size("header") - 1, v).otherwise(_without_return(v)))
    fields = F.map_from_arrays("header", values)
    return placed.where("_record_no > 0").select("_file", "_landed", "_record_no", fields.alias("fields"), F.lit(None).cast("string").alias("broken"))


def _without_return(value: Column) -> Column:
    """The last value of a line without the carriage return of a line end CRLF; missing if nothing else is there."""
    return F.when(value != "\r", F.regexp_replace(value, "\r\\z", ""))


def _header(row: Column) -> Column:
    """Column names of a header row; unnamed ones between others are called after their position."""
    row = F.transform(row, _without_return)
    named = F.array_max(F.transform(row, lambda name, i: F.when(name != "", i + 1).otherwise(0)))
    return F.transform(F.slice(row, F.lit(1), named), lambda name, i: F.when(name != "", name).otherwise(F.concat(F.lit("_c"), i.cast("string"))))


def read_schema(spark: SparkSession, path: str, entity: str) -> dict[str, str]:
    """The stored schema (column to type, in stored order); the model's columns if none is stored yet."""
    stored = versions.latest(spark, path)[1]
    return json.loads(stored) if stored else dict(ENTITIES[entity].stored_types)


def write_schema(spark: SparkSession, path: str, schema: dict[str, str]) -> None:
    """Store a changed schema as the next version."""
    version, stored = versions.latest(spark, path)
    if stored is None or json.loads(stored) != schema:
        versions.append(spark, path, version + 1, json.dumps(schema))


def widen(schema: dict[str, str], records: DataFrame, file_format: str) -> dict[str, str]:
    """Append columns first seen in ``records``, in order of first landing.

    A CSV column is present where the header names it; a JSON field where some
    record holds it non-NULL. Only column names reach the driver: one row per
    new column, and few records name one.
    """
    fields = F.col("fields")
    if file_format == "json":
        fields = F.map_filter("fields", lambda k, v: v.isNotNull())
    unknown = F.array_except(F.map_keys("fields"), F.array(*[F.lit(c) for c in schema]))
    present = records.where(F.size(unknown) > 0).select("_landed", F.posexplode(F.map_keys(fields)).alias("pos", "c"))
    firsts = (
        present.groupBy("c").agg(F.min(F.struct("_landed", "pos")).alias("first")).orderBy("first").collect()
    )
    out = dict(schema)
    for r in firsts:
        if r["c"] not in out:
            out[r["c"]] = stored_type(r["c"])
    return out


def record_table_stream(spark: SparkSession, path: str, entity: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Landed records kept as a table (one row per record, values as text).

    New files under ``path`` are picked up in landing order; every row is one
    record, verbatim repeats included.
    """
    e = ENTITIES[entity]
    text_cols = [c for c in e.columns]
    ddl = ", ".join(
        [f"`{c}` {'bigint' if c.endswith('_id') else 'string'}" for c in text_cols]
        + ["_source_file string", "_landed_at timestamp", "_record_no int"]
    )
    rows = spark.readStream.schema(ddl).option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", MAX_FILE_AGE).parquet(path)
    fields = F.create_map(*[x for c in text_cols for x in (F.lit(c), F.col(c).cast("string"))])
    return rows.select(
        F.col("_source_file").alias("_file"), F.col("_landed_at").alias("_landed"), "_record_no", fields.alias("fields"), F.lit(None).cast("string").alias("broken")
    )


def file_stream(
    spark: SparkSession, landing_dir: str, entity: str, source_prefix: str = "/landing", options: dict[str, str] | None = None
) -> DataFrame:
    """Landed files of an entity as they arrive, in modification-time (landing) order.

    JSON files come parsed; CSV files come as paths, which :func:`start` reads.
    At most 1,000 files are taken per micro-batch unless ``options`` say otherwise.
    """
    is_csv = ENTITIES[entity].file_format == "csv"
    source = {"maxFilesPerTrigger": "1000", "maxFileAge": MAX_FILE_AGE, **(options or {})}
    reader = spark.readStream.options(**source)
    folder = f"{landing_dir.rstrip('/')}/{entity}"
    if is_csv:
        return reader.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary").load(folder).select("path")
    files = reader.option("wholetext", "true").format("text").load(folder)
    return parse_json(files.select(*_landed_file(source_prefix), "value"), options)


def land(records: DataFrame, schema: dict[str, str], keep_text: bool = False) -> DataFrame:
    """Typed bronze rows of parsed records, with rescued values, lineage and, if wanted, the text of every field."""
    cols = records.select(
        *[F.col("fields")[c].alias(c) for c in schema],
        F.col("_landed").alias("_ingest_timestamp"),
        F.col("_file").alias("_source_file"),
        "_record_no",
        F.col("broken").alias("_broken"),
        F.to_json(F.map_filter("fields", lambda k, v: v.isNotNull())).alias(TEXT_COLUMN),
    )
    typed = type_records(cols if keep_text else cols.drop(TEXT_COLUMN), schema)
    return typed.withColumn("_rescued_data", F.coalesce("_rescued_data", F.when(F.col("_broken").isNotNull(), F.to_json(F.create_map(F.lit(_BROKEN), F.col("_broken")))))).drop("_broken")


def bronze_schema_ddl(schema: dict[str, str]) -> str:
    cols = [f"`{c}` {t}" for c, t in schema.items()]
    cols += ["_rescued_data string", "_ingest_timestamp timestamp", "_source_file string", "_record_no int"]
    return ", ".join(cols)


def read_bronze(spark: SparkSession, layout: Layout, entity: str) -> DataFrame:
    """The bronze table, every batch read with the current stored schema; empty before the first batch."""
    ddl = bronze_schema_ddl(read_schema(spark, layout.schema(entity), entity))
    table = read_table(spark, layout, "bronze", entity, ddl)
    return spark.createDataFrame([], ddl) if table is None else table


def landed_records(spark: SparkSession, layout: Layout, entity: str) -> DataFrame:
    """What landed, as it landed: ``entidad, _source_file, registro, _rescued_data``.

    ``registro`` holds a record's fields as texts, where the stream kept them; a
    file that broke off is one row without it, with its text in ``_rescued_data``.
    """
    ddl = f"_source_file string, _record_no int, _rescued_data string, {TEXT_COLUMN} string"
    table = read_table(spark, layout, "bronze", entity, ddl)
    table = spark.createDataFrame([], ddl) if table is None else table
    broken = F.when(F.col("_record_no") == 0, F.from_json("_rescued_data", "map<string,string>")[_BROKEN])
    return table.select(F.lit(entity).alias("entidad"), "_source_file", F.col(TEXT_COLUMN).alias("registro"), broken.alias("_rescued_data"))


def store(
    spark: SparkSession, records: DataFrame, layout: Layout, entity: str, batch_id: int, file_format: str, keep_text: bool = False, from_table: bool = False
) -> None:
    """Write parsed records as one batch of the bronze table, after widening its stored schema; see :func:`widen`.

    Parsed files are kept in between. Records ``from_table`` are read twice instead: as
    maps of texts they take many times the room that they take in the table.
    """
    if not from_table:
        records = records.persist()
    try:
        schema = widen(read_schema(spark, layout.schema(entity), entity), records, file_format)
        write_schema(spark, layout.schema(entity), schema)
        land(records, schema, keep_text).write.mode("overwrite").parquet(batch_dir(layout.bronze(entity), batch_id))
    finally:
        if not from_table:
            records.unpersist()


def start(
    spark: SparkSession,
    records: DataFrame,
    layout: Layout,
    entity: str,
    source_prefix: str = "/landing",
    options: dict[str, str] | None = None,
    keep_text: bool = False,
    from_table: bool = False,
) -> StreamingQuery:
    """Start the bronze stream of one entity over a stream of landed records or CSV paths.

    ``records`` is :func:`file_stream` or :func:`record_table_stream`. The
    stream stops when no new input is left. ``keep_text`` also stores every
    record's fields as they landed. ``from_table`` says that the records come from a record table.
    """
    if versions.latest(spark, layout.archive_log(entity))[1]:
        raise ValueError(f"files of {entity} are archived once they have landed; go on landing them with the archive")
    by_path = records.columns == ["path"]
    columns = ENTITIES[entity].columns
    if from_table:
        # Micro-batches keep the table's columns, so that each value is found without building a map for its record.
        records = records.select("_file", "_landed", "_record_no", "broken", *[F.col("fields")[c].alias(c) for c in columns])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if by_path:
            # A micro-batch holds a bounded number of files; only their paths come here.
            paths = [r["path"] for r in batch.collect()]
            if not paths:
                return
            batch = parse_files(spark, paths, layout, entity, source_prefix, options)
        if from_table:
            fields = F.create_map(*[x for c in columns for x in (F.lit(c), F.col(c))])
            batch = batch.select("_file", "_landed", "_record_no", fields.alias("fields"), "broken")
        store(spark, batch, layout, entity, batch_id, "csv" if by_path else "json", keep_text, from_table)

    return (
        records.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", layout.checkpoint("bronze", entity))
        .trigger(availableNow=True)
        .start()
    )
