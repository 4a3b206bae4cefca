"""Web archives (WARC 1.1, one gzip member per record): a writer, and a reader that splits files.

A task of the reader owns the records that start in its byte range. It looks for the first bytes of
a gzip member, takes a place for a record only if a WARC header can be decoded there, and reads the
last record to its end beyond the range. So neither an index nor whole files per task are needed.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.remote_files import locate
from eventlens.session import checkpointed, ship_package

SPLIT_BYTES = 16 << 20
_MAGIC = b"\x1f\x8b\x08"
_NAME = b"WARC/"
_PART = 1 << 16
_ID = "<urn:page:{}>"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of ``payload`` in upper-case base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, date: str) -> bytes:
    head = {"WARC-Type": "response" if first_id is None else "revisit", "WARC-Record-ID": _ID.format("" if page_id is None else page_id), "WARC-Date": date}
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if first_id is not None:
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _ID.format(first_id)}
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head |= {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http;msgtype=response"}
    block += payload if first_id is None else b""
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(block)}).items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    context = TaskContext.get()
    files, path = locate(f"{folder}/pages-{context.partitionId():05d}-{context.taskAttemptId()}.warc.gz")
    size = 0
    with files.open_output_stream(path, compression=None) as out:
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "payload", "first_id"))):
                size += out.write(_record(*row, date))
    yield pa.record_batch({"path": [path.rpartition("/")[2]], "bytes": pa.array([size], pa.int64())})


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` to archives in ``folder``; returns their names and ``bytes``.

    Of equal payloads of ``least_bytes`` or more, the page with the largest id is stored in full and
    the others as revisits of it. A null payload is empty, a null address is left out. Pages without
    an id are always stored in full, and so are all rows that share the largest id. A file that a
    repeated task left behind is not in the result and holds nothing new.
    """
    ship_package(pages.sparkSession)
    files, path = locate(folder)
    files.create_dir(path)
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(payload_col, F.lit("")).cast("binary").alias("payload")).withColumn("sha", F.sha2("payload", 256))
    repeated = rows.filter(F.length("payload") >= least_bytes).groupBy("sha").agg(F.max("id").alias("last_id"), F.min("id").alias("other")).filter("last_id <> other")
    first = F.when(F.col("id") < F.col("last_id"), F.col("last_id")).alias("first_id")
    return checkpointed(rows.join(repeated, "sha", "left").select("id", "url", "payload", first).mapInArrow(
        lambda batches: _write(batches, folder, date), "path string, bytes long"), "archives")


def _members(path: str, start: int, end: int) -> Iterator[bytes]:
    """The gzip members with a WARC header that start in ``path`` from ``start`` to before ``end``."""
    files, name = locate(path)
    with files.open_input_file(name) as file:
        data = file.read_at(end - start + len(_MAGIC) - 1, start)
        at = data.find(_MAGIC)
        while 0 <= at < end - start:
            unpacker, parts, place = zlib.decompressobj(31), [b""], at
            try:
                while not unpacker.eof:
                    part = data[place : place + _PART] or file.read_at(_PART, start + place)
                    if not part and parts[0].startswith(_NAME):
                        raise EOFError(f"{path} ends inside the record at {start + at}")
                    out = unpacker.decompress(part)
                    place += len(part)
                    if len(parts[0]) < len(_NAME):
                        parts[0] += out
                    else:
                        parts.append(out)
                    if not part or parts[0][: len(_NAME)] != _NAME[: len(parts[0])]:
                        raise zlib.error("a member without a record, or no member")
            except zlib.error:
                at = data.find(_MAGIC, at + 1)
                continue
            yield b"".join(parts)
            at = data.find(_MAGIC, place - len(unpacker.unused_data))


def _unchunked(body: bytes) -> bytes:
    """The content of a body sent in chunks, each after a line with its length in hexadecimal."""
    parts, at = [], 0
    while (line := body.find(b"\r\n", at)) >= 0:
        size = int(body[at:line].partition(b";")[0], 16)
        if not size:
            break
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size + 2
    return b"".join(parts)


def _parsed(record: bytes) -> dict:
    """The fields of one record of any type. What it does not say is null."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])}
    kind, block = fields.get("warc-type"), block[: int(fields["content-length"])]
    raw = payload = block
    stated = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, raw = block.partition(b"\r\n\r\n")
        payload = _unchunked(raw) if re.search(rb"(?im)^transfer-encoding:.*chunked", http) else raw
        stated = re.search(rb"(?im)^content-length: *(\d+)", http)
    length = len(payload) if kind != "revisit" else int(stated[1]) if stated else None
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    algorithm, _, digest = fields.get("warc-payload-digest", "").rpartition(":")
    # Archives differ in whether they take the digest before or after chunks are put together.
    if kind == "response" and algorithm.lower() == "sha1" and len(digest) == 32 and "warc-truncated" not in fields and digest not in (payload_digest(payload), payload_digest(raw)):
        raise ValueError(f"damaged payload in record {fields.get('warc-record-id')}")
    return {
        "id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind, "refers_to": page("warc-refers-to"),
        "payload_bytes": length, "payload_digest": digest or None, "payload": None if kind == "revisit" else payload}


_SCHEMA = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _read(batches: Iterator[pa.RecordBatch], with_payload: bool) -> Iterator[pa.RecordBatch]:
    schema = _SCHEMA if with_payload else _SCHEMA.remove(_SCHEMA.get_field_index("payload"))
    for batch in batches:
        for split in batch.to_pylist():
            rows, size = [], 0
            for member in _members(split["path"], split["start"], split["end"]):
                rows.append(_parsed(member))
                size += len(member) if with_payload else 500
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(spark: SparkSession, archives: DataFrame, folder: str, with_payload: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of ``archives`` (``path`` in ``folder``, ``bytes``), checked against their digests.

    Archives may come from elsewhere. Every type of record is returned under its ``record_type``; the
    payload is what follows the HTTP header, with chunks put together, or else the whole block. Revisits
    have no payload, but the length and digest of the one they repeat as far as they state them. ``id``
    and ``refers_to`` are null where records were not written by :func:`write_warc`.
    """
    ship_package(spark)
    starts = F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes).cast("long")))
    splits = archives.filter("bytes > 0").select(F.concat(F.lit(f"{folder}/"), "path").alias("path"), "bytes", starts.alias("start"))
    splits = splits.select("path", "start", F.least(F.col("start") + split_bytes, "bytes").alias("end"))
    # Dealt out by number: a few rows dealt by key would end up in one task.
    splits = splits.repartition(max(1, splits.count()))
    payload = ", payload binary" if with_payload else ""
    return splits.mapInArrow(
        lambda batches: _read(batches, with_payload),
        f"id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string{payload}")
