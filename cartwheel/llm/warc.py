"""Web pages in Zstandard-compressed WARC archives: written by Spark tasks, and read back record by record.

An archive is a row of Zstandard frames. The first is a skippable frame that
holds the archive's dictionary; each record then has a frame of its own, so one
record can be read without those before it. Copies of a page become revisit
records, which name the record that holds the content.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.storage import with_small
from cartwheel.llm.text import slices
from cartwheel.session import shared_dir
from cartwheel.sources.tables import stored

#: Pages of fewer bytes are written in full even if they repeat.
REVISIT_BYTES = 1000
#: Size of an archive's dictionary, and the part of each of its first pages that it is made from.
DICTIONARY_BYTES, SAMPLE_BYTES = 1 << 16, 1 << 14
#: What record ids begin with; the page's id follows.
RECORD_ID = "urn:x-page:"

_FRAME = b"\x28\xb5\x2f\xfd"
_DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
#: A skippable frame without content. Spark's text writer puts it after each record as the end of a line.
_EMPTY_FRAME = "P*M\x18\0\0\0\0"
_RECORD = {"record_id": pa.string(), "record_type": pa.string(), "target_uri": pa.string(), "refers_to": pa.string(),
           "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(), "problem": pa.string()}


def write_archives(pages: DataFrame, path: str, date: dt.datetime | None = None) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to new archives in folder ``path``.

    Of equal pages of at least REVISIT_BYTES, the one with the largest page_id
    is a response and the others are revisits of it; rows that share this id are
    all responses, and so are all smaller pages. Null html counts as empty, a
    null url leaves out the target, and a null page_id leaves the record id
    without a number. ``date`` is the time of capture, now if not given. Each
    task writes one archive, through Spark's own committed writer, so the folder
    may lie in any store and a repeated task leaves no second copy. The files
    end in .txt, the writer's fixed name. Nothing is written over.
    """
    rows = pages.select(F.col("page_id").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    same = ["digest", "size", "hash"]
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload"),
                             "hash": F.xxhash64("payload")})
    copies = rows.where(F.col("size") >= REVISIT_BYTES).groupBy(*same).agg(
        F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = with_small(rows, stored(copies, "page-copies"), same).select(
        F.col("page_id").cast("string").alias("page_id"), "url", "digest", "payload",
        F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id").cast("string")).alias("refers_to"))
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = slices(batches)
        for first in batches:
            trained = _trained([_record(row, stamp)[:SAMPLE_BYTES] for row in first.to_pylist()])
            compressor = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)
            frames = [_skippable(trained.as_bytes())] if trained else []
            for batch in chain([first], batches):
                frames += [compressor.compress(_record(row, stamp)) for row in batch.to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
                frames = []

    rows.mapInArrow(archived, "frame binary").select(F.col("frame").cast("string")).write.option(
        "lineSep", _EMPTY_FRAME).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``path``, checked against its own headers.

    Returns archive (the file), record_id, record_type, target_uri, refers_to,
    payload_bytes, payload_digest (SHA-1 as lower-case hex), payload and problem.
    The payload is what follows the HTTP headers, or the whole block of other
    records; a revisit has none, and its size and digest are those that its
    headers give for the full content. ``payloads=False`` leaves the payload
    null. ``problem`` is null for a sound record; else it says which check
    failed: the frame, the version line, a required header, a length or the
    digest. After a damaged frame, reading goes on at the next one. An archive
    is held in memory as a whole by the task that reads it.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows, held = [], 0
                for row in read_archive(content.as_buffer()):
                    held += len(row["payload"] or b"") if payloads else 0
                    rows.append(row if payloads else row | {"payload": None})
                    if len(rows) == 1000 or held > 1 << 24:
                        yield _batch(name.as_py(), rows)
                        rows, held = [], 0
                yield _batch(name.as_py(), rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(records, "archive string, record_id string, record_type string, target_uri string, "
                            "refers_to string, payload_bytes long, payload_digest string, payload binary, problem string")


def read_archive(data) -> Iterator[dict]:
    """The records of one archive given as bytes or a buffer."""
    view = memoryview(data).cast("B")
    decompressor, at = zstandard.ZstdDecompressor(), 0
    if view[:4] == _DICTIONARY_FRAME:
        content = bytes(view[8:8 + int.from_bytes(view[4:8], "little")])
        if content[:4] == _FRAME:
            content = decompressor.decompressobj().decompress(content)
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
    while at < len(view):
        try:
            end = _frame_end(view, at)
            if view[at:at + 4] == _FRAME:
                yield _parsed(decompressor.decompressobj().decompress(view[at:end]))
        except (zstandard.ZstdError, EOFError) as error:
            yield dict.fromkeys(_RECORD) | {"problem": f"frame at byte {at}: {error}"}
            following = re.compile(re.escape(_FRAME)).search(view, at + 1)
            end = following.start() if following else len(view)
        at = end


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to archives and read back: its size, digest, record type and, for a revisit, the page that holds the content."""
    path = f"{shared_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType

    def page(record: str):
        return F.nullif(F.substring_index(record, ":", -1), F.lit("")).cast(kind)

    return read_archives(spark, path, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "problem")


def _trained(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like these, or none if they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return None


def _skippable(content: bytes) -> bytes:
    return _DICTIONARY_FRAME + len(content).to_bytes(4, "little") + content


def _record(row: dict, stamp: str) -> bytes:
    payload, original = row["payload"], row["refers_to"]
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if original is not None else http + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{row['page_id'] or ''}>",
        "WARC-Date": stamp,
        "WARC-Target-URI": row["url"] and re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", row["url"]),
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "WARC-Refers-To": original and f"<{RECORD_ID}{original}>",
        "WARC-Profile": original and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _frame_end(view: memoryview, at: int) -> int:
    """Where the frame that begins at ``at`` ends, from the sizes of its blocks."""
    def number(start: int, size: int) -> int:
        if start + size > len(view):
            raise EOFError("the archive ends inside it")
        return int.from_bytes(view[start:start + size], "little")

    if number(at, 4) >> 4 == 0x184D2A5:  # skippable
        end = at + 8 + number(at + 4, 4)
    else:
        head = view[at:at + 18]
        end, last = at + zstandard.frame_header_size(head), False
        while not last:
            block = number(end, 3)
            last, repeated = block & 1, block >> 1 & 3 == 1
            end += 3 + (1 if repeated else block >> 3)
        end += 4 * zstandard.get_frame_parameters(head).has_checksum
    if end > len(view):
        raise EOFError("the archive ends inside it")
    return end


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _size(fields: dict[str, str]) -> int:
    size = fields.get("content-length", "")
    return int(size) if size.isascii() and size.isdigit() else -1


def _hex_digest(value: str | None) -> str | None:
    """A SHA-1 header value as lower-case hex; archives commonly write it in base 32."""
    name, _, digest = (value or "").partition(":")
    if name.lower() != "sha1":
        return None
    return base64.b32decode(digest, casefold=True).hex() if re.fullmatch("[A-Za-z2-7]{32}", digest) else digest.lower()


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    fields = _fields(lines)
    size, kind = _size(fields), fields.get("warc-type")
    missing = [name for name in ("warc-type", "warc-record-id", "warc-date") if not fields.get(name)]
    payload, full, digest = rest[:max(size, 0)], None, _hex_digest(fields.get("warc-payload-digest"))
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        full = _size(_fields(http.split(b"\r\n")[1:]))
    problem = None
    if not version.startswith(b"WARC/"):
        problem = "no version line"
    elif missing:
        problem = f"no header {missing[0]}"
    elif size < 0 or rest[size:] != b"\r\n\r\n":
        problem = "the record's length is not the one in its header"
    elif kind == "revisit":
        payload = None
    else:
        found = hashlib.sha1(payload).hexdigest()
        if kind == "response" and full not in (None, -1, len(payload)):
            problem = "the content's length is not the one in its header"
        elif digest not in (None, found):
            problem = "the content's digest is not the one in its header"
        full, digest = len(payload), found
    return {"record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": kind,
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_bytes": None if full == -1 else full, "payload_digest": digest, "payload": payload, "problem": problem}


def _batch(archive: str, rows: list[dict]) -> pa.RecordBatch:
    columns = [pa.array([row[name] for row in rows], kind) for name, kind in _RECORD.items()]
    return pa.RecordBatch.from_arrays([pa.array([archive] * len(rows), pa.string()), *columns], ["archive", *_RECORD])
