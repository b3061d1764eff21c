"""Writing web pages as WARC archives and reading archives back in splits.

Every record is a gzip member of its own, so an archive can be read from any byte on: a task
scans its byte range for the gzip magic number, accepts a candidate only if it decodes to a
WARC header, and owns the records that start inside its range, wherever they end.
"""

import base64
import re
import uuid
import zlib
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, functions as F

from loanbook.llm.storage import stored

MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 64 << 10
HEAD_BYTES = 4096
BATCH_BYTES = 4 << 20

RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_digest string, payload_length long, payload binary, file string, offset long, error string")


def link_revisits(pages: DataFrame, page_id: str, payload: str, min_bytes: int = 1000) -> DataFrame:
    """Add ``payload_digest`` (hex SHA-1) and ``refers_to``: of pages with equal payloads of at
    least ``min_bytes``, all but the one with the largest id refer to that one.

    A null payload counts as empty. Only digests that occur twice or more are joined, from a
    stored table, so Spark broadcasts them if they are few and splits a hot digest if not.
    """
    body = F.coalesce(F.col(payload), F.lit(b""))
    pages = pages.withColumns({payload: body, "payload_digest": F.sha1(body)})
    kept = stored(pages.where(F.length(payload) >= min_bytes).groupBy("payload_digest")
                  .agg(F.max(page_id).alias("refers_to"), F.count("*").alias("copies"))
                  .where("copies > 1").drop("copies"), "repeated-payloads")
    refers_to = F.when(F.col("refers_to") != F.col(page_id), F.col("refers_to"))
    return pages.join(kept, "payload_digest", "left").withColumn("refers_to", refers_to)


def write_archives(records: DataFrame, folder: str, written_at: str, file_bytes: int = 1 << 30) -> DataFrame:
    """Write ``record_id``, ``target_uri``, ``payload``, ``payload_digest`` (hex SHA-1) and
    ``refers_to`` as WARC records and return the files: ``path``, ``bytes``, ``records``.

    A row with ``refers_to`` becomes a revisit record, which holds the HTTP header but not the
    payload. A task starts a new file after ``file_bytes``. File names are unique to a task
    attempt and the returned list holds those of the committed attempts only, so a repeated or
    speculative task does no harm.
    """
    def write(batches):
        filesystem, base = pa.fs.FileSystem.from_uri(folder)
        filesystem.create_dir(base, recursive=True)
        out = None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, size, count = filesystem.open_output_stream(f"{base}/{name}", compression=None), 0, 0
                member = _member(row, written_at)
                out.write(member)
                size, count = size + len(member), count + 1
                if size >= file_bytes:
                    out.close()
                    yield _files(f"{folder}/{name}", size, count)
                    out = None
        if out is not None:
            out.close()
            yield _files(f"{folder}/{name}", size, count)

    columns = ["record_id", "target_uri", "payload", "payload_digest", "refers_to"]
    return stored(records.select(columns).mapInArrow(write, "path string, bytes long, records long"), "archive-files")


def _files(path, size, count):
    return pa.RecordBatch.from_pydict({"path": [path], "bytes": [size], "records": [count]})


def _member(row, written_at):
    """One gzip member: WARC header, HTTP header and, unless it is a revisit, the payload."""
    payload, revisit = row["payload"] or b"", row["refers_to"] is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if not revisit:
        block += payload
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": written_at,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), row["target_uri"] or "") or None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def read_archives(files: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """Records of the archives listed in ``files`` (``path``, ``bytes``), one task per
    ``split_bytes`` of archive. See ``RECORD_SCHEMA`` for the columns.

    ``payload_length`` is the full payload's length also for a revisit, which has an empty
    ``payload``. A member that is damaged or cut short gives a row with only ``file``,
    ``offset`` and ``error``; reading goes on at the next valid member. One limit: an archive
    that itself lies uncompressed inside a record can be taken for records of its own.
    """
    ranges = files.where("bytes > 0").select(
        "path", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes))).alias("start"))
    tasks = max(1, ranges.count())

    def read(batches):
        for batch in batches:
            for split in batch.to_pylist():
                rows, held = [], 0
                for row in _records(split["path"], split["start"], split["start"] + split_bytes):
                    rows.append(row)
                    held += len(row["payload"] or b"") + 500
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
                        for n, t in (c.split() for c in RECORD_SCHEMA.split(", "))])
    return ranges.repartition(tasks).mapInArrow(read, RECORD_SCHEMA)


def _records(path, start, end):
    """The records of an archive whose member starts in ``[start, end)``."""
    filesystem, name = pa.fs.FileSystem.from_uri(path)
    with filesystem.open_input_file(name) as source:
        for record in scan_records(source, start, end):
            yield record | {"file": path}


def scan_records(source, start: int, end: int):
    """Records that start in ``[start, end)`` of an open archive, which is read through once."""
    empty = dict.fromkeys(c.split()[0] for c in RECORD_SCHEMA.split(", "))
    at, ahead = _next_member(source, start, end), b""
    while at is not None:
        try:
            data, ahead = _inflate(source, ahead)
            yield empty | _parse(data) | {"offset": at}
            at = source.tell() - len(ahead)
            if len(ahead) < HEAD_BYTES:
                ahead += source.read(READ_BYTES)
        except (zlib.error, ValueError) as problem:
            yield empty | {"offset": at, "error": str(problem)}
            at, ahead = at + 1, b""
        if at >= end:
            break
        # the next record starts where this one ended; only after damage or foreign data is it looked for
        if not _is_record(ahead):
            at, ahead = _next_member(source, at, end), b""


def _next_member(source, at, end):
    """Start of the first valid WARC member in ``[at, end)``, where ``source`` then stands, or None."""
    while at < end:
        source.seek(at)
        block = source.read(min(READ_BYTES, end - at) + len(MAGIC) - 1)
        found = block.find(MAGIC)
        while found >= 0:
            source.seek(at + found)
            if _is_record(source.read(HEAD_BYTES)):
                source.seek(at + found)
                return at + found
            found = block.find(MAGIC, found + 1)
        if len(block) < len(MAGIC):
            return None
        at += READ_BYTES
    return None


def _is_record(data):
    """Whether ``data`` starts with a gzip member that holds a WARC header."""
    try:
        return zlib.decompressobj(31).decompress(data[:HEAD_BYTES], 64).startswith(b"WARC/")
    except zlib.error:
        return False


def _inflate(source, ahead):
    """Content of the next member, and what was read beyond it; ``ahead`` was read before."""
    member, parts = zlib.decompressobj(31), []
    while not member.eof:
        block, ahead = ahead or source.read(READ_BYTES), b""
        if not block:
            raise ValueError("archive ends inside a record")
        parts.append(member.decompress(block))
    return b"".join(parts), member.unused_data


def _headers(head):
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parse(data):
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _headers(head)
    block = rest[:int(warc.get("content-length", 0))]
    length = None
    if warc.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(b"\r\n\r\n")
        length = _headers(http).get("content-length")
    digest = warc.get("warc-payload-digest", "")
    return {
        "record_id": warc.get("warc-record-id", "").strip("<>"),
        "record_type": warc.get("warc-type"),
        "target_uri": warc.get("warc-target-uri"),
        "refers_to": warc["warc-refers-to"].strip("<>") if "warc-refers-to" in warc else None,
        "payload_digest": base64.b32decode(digest[5:]).hex() if digest.startswith("sha1:") else None,
        "payload_length": int(length) if length and length.isdigit() else len(block),
        "payload": block,
    }


def numbered_id(page_id: str) -> Column:
    """Record id of a page with an integer id: a URI, as the format wants."""
    return F.concat(F.lit("urn:page:"), F.col(page_id).cast("string"))


def id_number(record_id: str) -> Column:
    """The integer in an id made by :func:`numbered_id`."""
    return F.substring_index(F.col(record_id), ":", -1).cast("long")
