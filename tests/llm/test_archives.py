"""Pages written to compressed archives and read back, and archives with damaged records."""

from __future__ import annotations

import hashlib
import uuid

import pytest
import zstandard

from cartwheel.llm import warc
from cartwheel.session import shared_dir

#: Made-up pages: small and large copies, null and empty ones, and characters of several bytes.
LARGE = "<p>größer 日本語</p>" * 80
PAGES = [(1, "http://example.org/a b\r\n", LARGE), (2, None, LARGE), (3, "http://example.org/c", LARGE), (4, "x", "<p>small"),
         (5, "x", "<p>small"), (6, "y", None), (7, "y", ""), (None, "z", LARGE), (8, "long", "a b " * 500_000),
         (9, "twice", "t" * 1000), (9, "twice", "t" * 1000)]


@pytest.fixture(scope="module")
def archives(spark):
    path = f"{shared_dir(spark)}/test-{uuid.uuid4().hex}"
    rows = [(*row, "other") for row in PAGES] + [(k, "u", f"<p>page {k} of the made-up site</p>", "other")
                                                 for k in range(100, 400)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3),
                        path)
    return path


def test_pages_come_back(spark, archives):
    rows = warc.read_archives(spark, archives).collect()
    assert len(rows) == len(PAGES) + 300 and not any(row.problem for row in rows)
    got = sorted((row.record_id, row.record_type, row.refers_to or "", row.payload_bytes, row.payload_digest) for row in rows
                 if not row.record_id[len(warc.RECORD_ID):].startswith(("1", "2", "3")) or len(row.record_id) < 13)
    want = []
    for page, _, html in PAGES:
        payload = (html or "").encode()
        first = 3 if html == LARGE and page != 3 else None
        want.append((f"{warc.RECORD_ID}{page or ''}", "revisit" if first else "response",
                     f"{warc.RECORD_ID}{first}" if first else "", len(payload), hashlib.sha1(payload).hexdigest()))
    assert got == sorted(want)
    kept = {row.record_id: row for row in rows}
    assert bytes(kept[f"{warc.RECORD_ID}3"].payload).decode() == LARGE
    assert kept[f"{warc.RECORD_ID}1"].target_uri == "http://example.org/a%20b%0D%0A"


def test_archives_start_with_their_dictionary(spark, archives):
    for row in spark.read.format("binaryFile").load(archives).collect():
        assert bytes(row.content[:4]) == b"\x5d\x2a\x4d\x18"


def _record(body: bytes, **changed: str) -> bytes:
    fields = {"WARC-Type": "resource", "WARC-Record-ID": "<urn:x>", "WARC-Date": "2026-01-01T00:00:00Z",
              "Content-Length": str(len(body))} | {name.replace("_", "-"): value for name, value in changed.items()}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v).encode() + b"\r\n" + body + b"\r\n\r\n"


def test_damaged_records_are_named_and_passed_over():
    # made-up archive of another tool: a compressed dictionary, digests in base 32, and a damaged frame in the middle
    dictionary = zstandard.train_dictionary(4096, [_record(f"number {k} of many".encode() * 9) for k in range(900)])
    packed = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    compress = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True, write_content_size=False).compress
    broken = bytearray(compress(_record(b"lost in transit" * 5)))
    broken[-6] ^= 255
    frames = [warc._skippable(packed), compress(_record(b"fine", WARC_Payload_Digest="sha1:" + "A" * 32)),
              compress(_record(b"whole")), bytes(broken), compress(_record(b"short", Content_Length="4")),
              compress(_record(b"no date", WARC_Date="")), compress(_record(b"last")), compress(_record(b"cut off"))[:-9]]
    rows = list(warc.read_archive(b"".join(frames)))
    assert [(row["problem"] or "").split(" ")[:2] for row in rows] == [
        ["the", "content's"], [""], ["frame", "at"], ["the", "record's"], ["no", "header"], [""], ["frame", "at"]]
    assert rows[1]["payload"] == b"whole" and rows[5]["payload_digest"] == hashlib.sha1(b"last").hexdigest()
    assert list(warc.read_archive(b"")) == []


def test_no_pages(spark):
    path = f"{shared_dir(spark)}/test-{uuid.uuid4().hex}"
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0
