"""Land files and clear the landing folder: stored files go to an archive, broken ones to quarantine.

Files are taken in batches, and a log notes the two steps of each batch: its records
are stored in bronze, then its files are moved. A run first moves the files that an
earlier one stored and left. Both steps can be repeated: storing overwrites the folder
of its own batch, and a file that lies in the archive already isn't moved again.

What waits in the landing folder is new, so nothing has to be remembered about past
files: neither their names nor their times matter. Each batch has its own archive
folders, so a file never replaces an earlier one of the same name::

    <archive>/archivo/<batch>/<entity>/<file>       records stored
    <archive>/cuarentena/<batch>/<entity>/<file>    JSON that breaks off

``<archive>/archivo/*`` can serve as the landing folder of a rebuild.

The archive must lie on the file system of the landing folder, one that renames files
in one step, and only one run may land an entity's files at a time. Files must appear
whole: upload them under a name that starts with ``_`` or ``.`` and rename them. One
that is replaced while its batch is landed stays for the next batch.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.model import ENTITIES
from almacen.streaming import bronze, versions
from almacen.streaming.compaction import batch_files
from almacen.streaming.layout import Layout, batch_dir

STORED, MOVED = "stored", "moved"
ARCHIVE, QUARANTINE = "archivo", "cuarentena"
HASH_BYTES = 8 << 20

_OUTCOME = "_source_file string, destino string, registros long, bytes long, sha256 string"


def waiting(spark: SparkSession, folder: str) -> DataFrame:
    """The files in a landing folder: ``path, length, modified``."""
    ddl = "path string, modificationTime timestamp, length long, content binary"
    files = versions.read_if_present(spark, folder, ddl, "binaryFile")
    files = spark.createDataFrame([], ddl) if files is None else files
    return files.select("path", "length", F.col("modificationTime").alias("modified"))


def land_and_archive(
    spark: SparkSession,
    landing_dir: str,
    layout: Layout,
    entity: str,
    archive_dir: str,
    source_prefix: str = "/landing",
    options: dict[str, str] | None = None,
    keep_text: bool = False,
    max_files: int = 1000,
) -> None:
    """Land every waiting file of an entity in bronze and move it away, oldest first, ``max_files`` at a time."""
    log = layout.archive_log(entity)
    version, entry = versions.latest(spark, log)
    if entry is None:
        # Noted before anything is stored, so that a stop can't make the first batch look like an older one.
        version, entry = 1, f"{MOVED} {_last_batch(spark, layout, entity)}"
        versions.append(spark, log, version, entry)
    step, number = entry.split()
    batch = int(number)
    while True:
        if step == MOVED:
            batch += 1
            listed = batch_dir(layout.archive_lists(entity), batch)
            files = waiting(spark, f"{landing_dir.rstrip('/')}/{entity}").orderBy("modified", "path").limit(max_files)
            files.write.mode("overwrite").parquet(listed)
            paths = [r["path"] for r in spark.read.parquet(listed).select("path").collect()]
            if not paths:
                return
            records = bronze.parse_files(spark, paths, layout, entity, source_prefix, options)
            bronze.store(spark, records, layout, entity, batch, ENTITIES[entity].file_format, keep_text)
            step = STORED
        else:
            moved = _move(_outcomes(spark, layout, entity, batch, source_prefix), archive_dir, entity, batch)
            moved.write.mode("overwrite").parquet(batch_dir(layout.archived(entity), batch))
            step = MOVED
        version += 1
        versions.append(spark, log, version, f"{step} {batch}")


def archived_files(spark: SparkSession, layout: Layout, entity: str) -> DataFrame:
    """Every file that was moved: ``entidad, _source_file, destino, registros, bytes, sha256``."""
    files = versions.read_if_present(spark, f"{layout.archived(entity)}/batch_*", _OUTCOME)
    files = spark.createDataFrame([], _OUTCOME) if files is None else files
    return files.select(F.lit(entity).alias("entidad"), "*")


def _last_batch(spark: SparkSession, layout: Layout, entity: str) -> int:
    """The newest batch that bronze holds from its stream; -1 if there is none."""
    files = batch_files(spark, layout.bronze(entity))
    last = None if files is None else files.agg(F.max("batch")).first()[0]
    return -1 if last is None else last


def _outcomes(spark: SparkSession, layout: Layout, entity: str, batch: int, source_prefix: str) -> DataFrame:
    """The files of a stored batch with their records in bronze and where they belong."""
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    files = spark.read.parquet(batch_dir(layout.archive_lists(entity), batch))
    files = files.withColumn("_source_file", F.concat(F.lit(f"{source_prefix.rstrip('/')}/{entity}/"), name))
    stored = spark.read.parquet(batch_dir(layout.bronze(entity), batch)).groupBy("_source_file").agg(
        F.count_if(F.col("_record_no") > 0).alias("registros"),
        F.bool_or(F.col("_record_no") == 0).alias("broken"),
        F.max("_ingest_timestamp").alias("read"),
    )
    return files.join(stored, "_source_file", "left").select(
        "path",
        "_source_file",
        F.when(F.col("broken"), QUARANTINE).otherwise(ARCHIVE).alias("destino"),
        F.coalesce("registros", F.lit(0)).alias("registros"),
        F.unix_millis(F.coalesce("read", "modified")).alias("modified"),
    )


def _move(files: DataFrame, archive_dir: str, entity: str, batch: int) -> DataFrame:
    """Move files and return what became of them; those replaced since they were read stay and are left out."""
    archive = re.sub(r"^\w+:(//[^/]*)?(?=/)", "", archive_dir.rstrip("/"))

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            moved = []
            for row in rows.to_pylist():
                target = f"{archive}/{row['destino']}/{batch:010d}/{entity}/{row['path'].rsplit('/', 1)[1]}"
                found = _move_file(row["path"], target, row["modified"])
                if found:
                    moved.append({**row, "bytes": found[0], "sha256": found[1]})
            yield pa.RecordBatch.from_pylist(moved, schema)

    text, number = pa.string(), pa.int64()
    schema = pa.schema({"_source_file": text, "destino": text, "registros": number, "bytes": number, "sha256": text})
    tasks = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(tasks).mapInArrow(move, _OUTCOME)


def _move_file(path: str, target: str, modified: int) -> tuple[int, str] | None:
    """Size and SHA-256 of the file at its target; None if another one has taken its place in the landing folder."""
    from pyarrow import fs

    scheme, host, source = re.fullmatch(r"(\w+):(?://([^/]*))?(/.*)", path).groups()
    store = fs.LocalFileSystem() if scheme == "file" else fs.FileSystem.from_uri(f"{scheme}://{host or ''}/")[0]
    missing = lambda name: store.get_file_info(name).type == fs.FileType.NotFound
    if missing(target):
        waits = store.get_file_info(source)
        if waits.type != fs.FileType.NotFound and waits.mtime_ns // 1_000_000 != modified:
            return None
        store.create_dir(target.rsplit("/", 1)[0])
        try:
            store.move(source, target)
        except FileNotFoundError:
            if missing(target):  # else another attempt of this task has moved it
                raise
    digest, size = hashlib.sha256(), 0
    with store.open_input_stream(target) as content:
        while chunk := content.read(HASH_BYTES):
            digest.update(chunk)
            size += len(chunk)
    return size, digest.hexdigest()
