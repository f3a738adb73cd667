"""Write and read WARC archives as a table of chunks, so that no payload is held whole.

A payload travels as rows of record, chunk number and bytes, and becomes one
WARC segment per row: the first opens the record, the others continue it.
Every input row is a record with a key of its own; the given id, which may be
missing or repeated, goes along as a value.
Digests are carried from chunk to chunk. Archives are text files whose lines
end in the record separator, so Spark writes and splits them by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.session import new_run_dir

CHUNK_BYTES = 1 << 20
MIN_REVISIT_BYTES = 1000

_VERSION = "WARC/1.1"
_END = "\r\n\r\n"
_URN = "urn:record:"


def _cuts(data: bytes, chunk_bytes: int) -> list[int]:
    """Ends of a payload's chunks. No chunk begins with a version line, even after a line break, or has one after an empty line."""
    version, hidden = (_VERSION.encode(), f"\r\n{_VERSION}".encode()), (_END + _VERSION).encode()
    ends, start = [], 0
    while start < len(data) or not ends:
        end = min(start + chunk_bytes, len(data))
        if data.startswith(version, start):
            end = start + 6
        elif (at := data.find(hidden, start, end)) >= 0:
            end = at + len(_END) + 4
        ends.append(end)
        start = end
    return ends


def chunk_table(
    payloads: DataFrame, id_column: str, payload_column: str, chunk_bytes: int = CHUNK_BYTES, url_column: str | None = None
) -> DataFrame:
    """record_key, record_id, url, chunk_no (from 0), last and chunk; a null or empty payload has one empty chunk.

    A payload is also cut wherever it looks like the start of a record, so that
    readers may split archives at separators alone. Keys are dealt anew whenever
    the table is computed, so it has to be written before it is read twice.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, record, url, payload in zip(*(batch.column(i).to_pylist() for i in range(3)), batch.column(3)):
                data = payload.as_py()
                ends = _cuts(data, chunk_bytes)
                for n, (start, end) in enumerate(zip([0, *ends], ends)):
                    row = {"record_key": key, "record_id": record, "url": url, "chunk_no": n, "last": n == len(ends) - 1, "chunk": data[start:end]}
                    yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([("record_key", pa.int64()), ("record_id", pa.int64()), ("url", pa.string()), ("chunk_no", pa.int32()), ("last", pa.bool_()), ("chunk", pa.binary())])
    url = F.lit(None).cast("string") if url_column is None else F.col(url_column)
    rows = payloads.select(F.col(id_column).cast("bigint").alias("record_id"), url.alias("url"), F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("chunk"))
    simple = (F.octet_length("chunk") <= chunk_bytes) & ~F.contains("chunk", F.lit(_VERSION.encode()))
    # Even keys for one part and odd ones for the other, whatever tasks read them.
    key = lambda odd: (2 * F.monotonically_increasing_id() + odd).alias("record_key")
    whole = rows.where(simple).select(key(0), "record_id", "url", F.lit(0).alias("chunk_no"), F.lit(True).alias("last"), "chunk")
    several = rows.where(~simple).select(key(1), "record_id", "url", "chunk")
    return whole.unionByName(several.mapInArrow(cut, "record_key bigint, record_id bigint, url string, chunk_no int, last boolean, chunk binary"))


def payload_digests(chunks: DataFrame) -> DataFrame:
    """record_key, record_id, payload_bytes and payload_digest (SHA-1) of chunked payloads.

    The chunks of a record meet in order in one task, which carries a running
    digest and holds no more than one batch of chunks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, length = hashlib.sha1(), 0
        for batch in batches:
            found = []
            for key, record, n, last, chunk in zip(*(batch.column(i).to_pylist() for i in range(4)), batch.column(4)):
                if n == 0:
                    digest, length = hashlib.sha1(), 0
                data = chunk.as_buffer()
                digest.update(data)
                length += data.size
                if last:
                    found.append({"record_key": key, "record_id": record, "payload_bytes": length, "payload_digest": digest.hexdigest()})
            yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([("record_key", pa.int64()), ("record_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    single = F.col("last") & (F.col("chunk_no") == 0)
    one = chunks.where(single).select("record_key", "record_id", F.octet_length("chunk").cast("bigint").alias("payload_bytes"), F.sha1("chunk").alias("payload_digest"))
    several = chunks.where(~single).select("record_key", "record_id", "chunk_no", "last", "chunk").repartition("record_key").sortWithinPartitions("record_key", "chunk_no")
    return one.unionByName(several.mapInArrow(run, "record_key bigint, record_id bigint, payload_bytes bigint, payload_digest string"))


def record_types(digests: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """digests with record_type, and refers_to_key and refers_to, the key and id of the record that a revisit repeats.

    Of equal payloads of at least min_bytes the one with the largest record_id
    is the response and the others revisit it; of equal ids the largest key
    counts, and a missing id comes last. Smaller payloads are all responses.
    """
    long = digests.where(F.col("payload_bytes") >= min_bytes)
    latest = F.max(F.struct("record_id", "record_key")).alias("latest")
    shared = long.groupBy("payload_digest").agg(latest, F.count("*").alias("n")).where("n > 1").drop("n")
    other = F.col("latest.record_key") != F.col("record_key")
    return digests.join(shared, "payload_digest", "left").select(
        "record_key",
        "record_id",
        "payload_bytes",
        "payload_digest",
        F.when(other, "revisit").otherwise("response").alias("record_type"),
        F.when(other, F.col("latest.record_key")).alias("refers_to_key"),
        F.when(other, F.col("latest.record_id")).alias("refers_to"),
    )


def _line(name: str, value: Column, when: Column | None = None) -> Column:
    line = F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    return line if when is None else F.when(when, line).otherwise("")


def write_archives(chunks: DataFrame, records: DataFrame, path: str) -> None:
    """Write gzipped WARC files from a chunk table and records with the columns of record_types.

    A revisit holds no payload and names its response. Records are named by
    their keys; the given ids stand in fields of their own. Records without a URL
    have their own name as target, and white space in a URL is left out. A record in several
    segments numbers them, and its last segment tells the total length.
    """
    urn = lambda record, n: F.concat(F.lit(f"<{_URN}"), record.cast("string"), F.lit("/"), n.cast("string"), F.lit(">"))
    record, n, first = F.col("record_key"), F.col("chunk_no"), F.col("chunk_no") == 0
    revisit = F.col("record_type") == "revisit"
    segmented = ~revisit & ~(first & F.col("last"))
    block = F.when(revisit, F.lit(b"")).otherwise(F.col("chunk"))
    header = F.concat(
        F.lit(f"{_VERSION}\r\n"),
        _line("WARC-Type", F.when(first, F.col("record_type")).otherwise("continuation")),
        _line("WARC-Record-ID", urn(record, n)),
        _line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7f]", ""), F.concat(F.lit(_URN), record.cast("string")))),
        _line("Given-ID", F.col("record_id").cast("string"), F.col("record_id").isNotNull()),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest"), first),
        _line("Payload-Length", F.col("payload_bytes").cast("string"), first),
        _line("WARC-Refers-To", urn(F.col("refers_to_key"), F.lit(0)), revisit),
        _line("Refers-To-Given-ID", F.col("refers_to").cast("string"), F.col("refers_to").isNotNull()),
        _line("WARC-Segment-Number", (n + 1).cast("string"), segmented),
        _line("WARC-Segment-Origin-ID", urn(record, F.lit(0)), ~first),
        _line("WARC-Segment-Total-Length", F.col("payload_bytes").cast("string"), segmented & F.col("last")),
        _line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    segments = chunks.join(records.drop("record_id"), "record_key").where(first | ~revisit)
    value = F.concat(header.cast("binary"), block).cast("string")
    segments.select(value.alias("value")).write.option("lineSep", _END).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(records, chunks) of archives: each record's type and reference, and the payloads as a chunk table."""
    raw = spark.read.option("lineSep", f"{_END}{_VERSION}\r\n").text(path)
    cut = raw.select(F.substring_index("value", _END, 1).alias("head"), F.col("value").cast("binary").alias("data"))
    field = lambda pattern: F.nullif(F.regexp_extract("head", f"(?m)^{pattern}", 1), F.lit(""))
    parsed = cut.select(
        field(rf"WARC-Record-ID: <{_URN}(\d+)/").cast("bigint").alias("record_key"),
        field(r"Given-ID: (-?\d+)").cast("bigint").alias("record_id"),
        field(rf"WARC-Record-ID: <{_URN}\d+/(\d+)>").cast("int").alias("chunk_no"),
        field(r"WARC-Type: (\w+)").alias("record_type"),
        field(rf"WARC-Refers-To: <{_URN}(\d+)/").cast("bigint").alias("refers_to_key"),
        field(r"Refers-To-Given-ID: (-?\d+)").cast("bigint").alias("refers_to"),
        field(r"WARC-Payload-Digest: sha1:(\w+)").alias("payload_digest"),
        field(r"Payload-Length: (\d+)").cast("bigint").alias("payload_bytes"),
        (field(r"WARC-Segment-Number: (\d+)").isNull() | field(r"WARC-Segment-Total-Length: (\d+)").isNotNull()).alias("last"),
        F.substring("data", F.octet_length("head") + len(_END) + 1, field(r"Content-Length: (\d+)").cast("int")).alias("chunk"),
    )
    records = parsed.where("record_type != 'continuation'").select(
        "record_key", "record_id", "record_type", "refers_to_key", "refers_to", "payload_digest", "payload_bytes"
    )
    return records, parsed.where("record_type != 'revisit'").select("record_key", "record_id", "chunk_no", "last", "chunk")


def archive_pages(
    pages: DataFrame, id_column: str = "page_id", payload_column: str = "html", chunk_bytes: int = CHUNK_BYTES, url_column: str | None = None
) -> DataFrame:
    """Write one record per row, read the archives back, and return what they hold.

    record_id, payload_bytes, payload_digest, record_type and refers_to; length
    and digest of a response come from the payload that was read, those of a
    revisit from its header. Null payloads are empty. Rows without an id or
    with a repeated one are records like any other. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = new_run_dir(spark, "warc")
    chunk_table(pages, id_column, payload_column, chunk_bytes, url_column).write.option("compression", "zstd").parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    write_archives(chunks, record_types(payload_digests(chunks)), f"{folder}/archives")
    records, held = read_archives(spark, f"{folder}/archives")
    columns = ["record_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = payload_digests(held).withColumns({"record_type": F.lit("response"), "refers_to": F.lit(None).cast("bigint")})
    return responses.select(*columns).unionByName(records.where("record_type = 'revisit'").select(*columns))
