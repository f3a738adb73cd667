"""WARC archives in chunks, by a round trip through files."""

import gzip
import hashlib
from collections import Counter

import pytest

from almacen.llm import warc_chunks
from almacen.llm.warc_chunks import archive_pages


def test_round_trip(spark):
    """Payloads made up for the test, one of them an archive itself."""
    long = "é<p>line</p>\r\n" * 200
    pages = [(1, long), (2, long), (3, "short"), (4, "short"), (5, None), (6, ""), (7, "WARC/1.1\r\n\r\nx\r\n\r\nWARC/1.1\r\n\r\n" + long), (None, "x"), (-8, "\r\n\r\n")]
    rows = spark.createDataFrame(pages, "page_id long, html string")
    found = {r["record_id"]: tuple(r)[1:] for r in archive_pages(rows, chunk_bytes=1000).collect()}
    data = {i: (text or "").encode() for i, text in pages}
    expected = {i: (len(d), hashlib.sha1(d).hexdigest(), "response", None) for i, d in data.items()}
    expected[1] = (*expected[1][:2], "revisit", 2)
    assert found == expected


def test_repeated_and_missing_ids(spark):
    """Every row comes back once with its own length and digest, also when rows of one id have several chunks."""
    one, two, three = ("".join(f"<p>{c}{i}</p>" for i in range(400)) for c in "abc")
    pages = [(1, one), (1, one), (1, two), (1, "short"), (1, "short"), (None, three), (None, three), (None, None), (5, two)]
    rows = spark.createDataFrame(pages, "page_id long, html string")
    found = Counter(tuple(r) for r in archive_pages(rows, chunk_bytes=1000).collect())
    row = lambda i, text, kind="response", of=None: (i, len(text), hashlib.sha1(text.encode()).hexdigest(), kind, of)
    expected = [row(1, one), row(1, one, "revisit", 1), row(1, two, "revisit", 5), row(5, two), row(1, "short"), row(1, "short")]
    expected += [row(None, three), row(None, three, "revisit"), row(None, "")]
    assert found == Counter(expected)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 13, 1000])
def test_payloads_that_look_like_records(spark, chunk_bytes):
    """Version lines wherever a chunk may begin or end, made up for the test."""
    texts = ["\r\nWARC/1.1\r\n", "\r\n\r\nWARC/1.1\r\nx", "WARC/1.1\r\n" * 3, "ab\r\nWARC/1.1\r\n\r\n", "\r\n\r\n\r\nWARC/1.1\r\n\r\nWARC/1.1\r\n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "page_id long, html string")
    found = {r["record_id"]: (r["payload_bytes"], r["payload_digest"]) for r in archive_pages(rows, chunk_bytes=chunk_bytes).collect()}
    assert found == {i: (len(t), hashlib.sha1(t.encode()).hexdigest()) for i, t in enumerate(texts)}


def test_every_record_has_the_required_fields(spark, tmp_path):
    pages = [(1, "http://a.b/c d\r\nX: y", "short"), (2, None, "long " * 300), (3, "http://a.b/", "long " * 300)]
    chunks = warc_chunks.chunk_table(spark.createDataFrame(pages, "page_id long, link string, html string"), "page_id", "html", 1000, "link")
    chunks.write.parquet(f"{tmp_path}/chunks")
    chunks = spark.read.parquet(f"{tmp_path}/chunks")
    warc_chunks.write_archives(chunks, warc_chunks.record_types(warc_chunks.payload_digests(chunks)), f"{tmp_path}/warc")
    whole = "".join(gzip.open(f).read().decode() for f in (tmp_path / "warc").glob("*.gz"))
    heads = [h.split("\r\n\r\n")[0].split("\r\n") for h in whole.split("WARC/1.1\r\n")[1:]]
    fields = [dict(line.split(": ", 1) for line in head) for head in heads]
    assert len(fields) == 4 and all({"WARC-Type", "WARC-Record-ID", "WARC-Date", "WARC-Target-URI", "Content-Length"} <= set(f) for f in fields)
    assert {f["WARC-Target-URI"] for f in fields if f.get("Given-ID") == "1"} == {"http://a.b/cdX:y"}
