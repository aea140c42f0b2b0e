"""Web archives in ZIP packages: written by tasks, read by range without extraction.

A package is a ZIP file with stored (uncompressed) members: WARC data, one
gzip member per record, and an index of the records' places in it. The reader
takes the ZIP directory from the end of the file, ZIP64 fields included, finds
the members, and then reads just the ranges it needs.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import stored, work_path

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Bytes of compressed records that one range read takes, unless a record is longer.
RANGE_BYTES = 4 << 20
_RECORD = "<urn:page:{}>"
_DATE = "2024-01-01T00:00:00Z"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Member:
    """A ZIP member: compression ``method`` (0: stored), its data's ``offset`` in the file, and ``size``."""

    name: str
    method: int
    offset: int
    size: int


def _at(file, offset: int, size: int) -> bytes:
    file.seek(offset)
    return file.read(size)


def zip_members(file, length: int) -> list[Member]:
    """The members of a ZIP file of ``length`` bytes, from its central directory.

    ``file`` needs ``seek`` and ``read``. Raises ``ValueError`` for a file
    without a directory.
    """
    tail_at = max(0, length - 65_557)
    tail = _at(file, tail_at, length - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end-of-directory record")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if (count == 0xFFFF or size == 0xFFFFFFFF or start == 0xFFFFFFFF) and tail[max(0, end - 20) : end].startswith(b"PK\6\7"):
        (record_at,) = struct.unpack_from("<Q", tail, end - 12)
        count, size, start = struct.unpack_from("<QQQ", _at(file, record_at, 56), 32)
    directory, at, members = _at(file, start, size), 0, []
    for _ in range(count):
        if directory[at : at + 4] != b"PK\1\2":
            raise ValueError("damaged ZIP directory")
        method, packed, full = struct.unpack_from("<H8xII", directory, at + 10)
        n_name, n_extra, n_comment = struct.unpack_from("<HHH", directory, at + 28)
        (local,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8", "replace")
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + n :]
        own = struct.unpack_from("<HH", _at(file, local, 30), 26)
        members.append(Member(name, method, local + 30 + sum(own), packed))
        at += 46 + n_name + n_extra + n_comment
    return members


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {' '.join(str(v).split())}" for k, v in fields.items() if v is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode("utf-8", "replace")


def _warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record; a revisit keeps the response's headers and leaves the payload out."""
    revisit = refers_to is not None
    block = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}) + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _RECORD.format("" if page_id is None else page_id), "WARC-Date": _DATE, "WARC-Target-URI": url,
        "WARC-Refers-To": _RECORD.format(refers_to) if revisit else None, "WARC-Profile": _SAME_PAYLOAD if revisit else None,
        "WARC-Payload-Digest": "sha1:" + payload_digest(payload), "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    return _headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def _write_package(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Writes a task's pages to a package of its own; a repeated task writes another one."""
    batches = (b for b in batches if b.num_rows)
    first = next(batches, None)
    if first is None:
        return
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base)
    path = f"{folder}/{uuid.uuid4().hex}.wacz"
    index, at = [], 0
    with store.open_output_stream(f"{base}/{path.rpartition('/')[2]}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(DATA, "w", force_zip64=True) as data:
            for batch in (first, *batches):
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    record = _warc_record(page_id, url, (html or "").encode("utf-8", "surrogatepass"), refers_to)
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    packed = packer.compress(record) + packer.flush()
                    data.write(packed)
                    index.append([at, len(packed)])
                    at += len(packed)
        with package.open(INDEX, "w", force_zip64=True) as places:
            for offset, size in index:
                places.write(json.dumps({"offset": offset, "length": size}).encode() + b"\n")
    yield pa.RecordBatch.from_pylist([{"path": path, "length": store.get_file_info(f"{base}/{path.rpartition('/')[2]}").size}])


def write_packages(pages: DataFrame) -> DataFrame:
    """Writes ``page_id``, ``url`` and ``html`` as WARC packages to shared storage.

    Of pages with equal payloads, the one with the largest id is written in
    full and the others refer to it. NULL html is an empty payload. Returns
    the packages that finished tasks wrote, as ``path`` and ``length``.
    """
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    keyed = keyed.withColumn("key", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    repeated = keyed.groupBy("key").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    linked = keyed.join(repeated, "key", "left").select("page_id", "url", "html", F.expr("nullif(kept, page_id)").alias("refers_to"))
    folder = re.sub("^(file:)?/+", "file:///", work_path(pages.sparkSession, "packages"))
    return stored(linked.mapInArrow(partial(_write_package, folder=folder), "path string, length long"), "written")


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ranges of the file that hold a package's records."""
    for batch in batches:
        for path, length in zip(*(c.to_pylist() for c in batch.columns)):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                members = {m.name: m for m in zip_members(file, length)}
                data, index = members[DATA], members[INDEX]
                if data.method or index.method:
                    raise ValueError(f"{path}: members are compressed, so they cannot be read by range")
                ranges: list[dict] = []
                held = RANGE_BYTES
                for line in _at(file, index.offset, index.size).splitlines():
                    place = json.loads(line)
                    held += place["length"]
                    if held > RANGE_BYTES:
                        ranges.append({"path": path, "offset": data.offset + place["offset"], "sizes": []})
                        held = place["length"]
                    ranges[-1]["sizes"].append(place["length"])
            if ranges:
                yield pa.RecordBatch.from_pylist(ranges)


def _parse(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    http, _, body = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    full = next(int(line[15:]) for line in http.decode("latin-1").split("\r\n") if line.lower().startswith("content-length:"))
    response = fields["WARC-Type"] == "response"
    number = lambda key: int(n) if (n := fields.get(key, "").removeprefix("<urn:page:").removesuffix(">")) else None
    digest = payload_digest(body) if response else fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if response and (len(body) != full or "sha1:" + digest != fields["WARC-Payload-Digest"]):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": full, "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "url": fields.get("WARC-Target-URI"), "payload": body if response else None}


_ROW = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])


def _read(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    schema = _ROW if payloads else pa.schema(list(_ROW)[:-1])
    for batch in batches:
        for path, offset, sizes in zip(*(c.to_pylist() for c in batch.columns)):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                packed = memoryview(_at(file, offset, sum(sizes)))
            rows, at = [], 0
            for size in sizes:
                row = _parse(zlib.decompress(packed[at : at + size], 31))
                at += size
                rows.append(row if payloads else {k: v for k, v in row.items() if k != "payload"})
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_packages(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per WARC record of the packages listed with ``path`` and ``length``.

    ``page_id``, ``payload_bytes`` and ``payload_digest`` (of the full
    payload, for revisits too), ``record_type``, ``refers_to``, ``url`` and,
    if wanted, ``payload`` (NULL for revisits). Large packages are read by
    many tasks, each its own ranges. Raises an error for damaged records.
    """
    ranges = packages.select("path", "length").mapInArrow(_located, "path string, offset long, sizes array<long>")
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string" + ", payload binary" * payloads
    return ranges.repartition(F.col("path"), F.col("offset")).mapInArrow(partial(_read, payloads=payloads), schema)
