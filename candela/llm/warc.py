"""Web pages as WARC archives: a writer that stores equal payloads once, and a sequential reader.

An archive is a row of gzip members, one for each record. The reader
decompresses as it goes, takes each record's length from its header and checks
the payload's digest, so it holds one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm import shared_files
from candela.llm.batches import stored
from candela.session import new_location

_CHUNK = 1 << 18
_END = b"\r\n\r\n"
# Payloads below this size are stored in full each time; a reference would not be shorter.
LEAST_REVISIT = 100


@dataclass
class Record:
    """A record's WARC headers, the HTTP headers of its block, and the payload after them."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


_DIGESTS = ("md5", "sha1", "sha256", "sha512")


def _fits(payload: bytes, digest: str) -> bool:
    """Whether a digest like ``sha1:<base32>`` or ``sha256:<hex>`` is the payload's; an unknown kind is not checked."""
    kind, _, value = digest.partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in _DIGESTS:
        return True
    found = hashlib.new(kind, payload).digest()
    return value.lower() == found.hex() or value.upper().rstrip("=") == base64.b32encode(found).decode().rstrip("=")


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a gzip-compressed archive in order.

    Raises ``ValueError`` for a member that ends early, holds more or less than
    its content length says, or whose payload does not match its digest. A
    response without a digest is read as it is.
    """
    raw = stream.read(_CHUNK)
    while raw:
        member, data = zlib.decompressobj(31), bytearray()
        need = None
        while not member.eof:
            if not raw:
                raise ValueError("the archive ends inside a record")
            data += member.decompress(raw)
            raw = member.unused_data or (b"" if member.eof else stream.read(_CHUNK))
            if need is None and (at := data.find(_END)) >= 0:
                headers = _fields(bytes(data[:at]))
                need = at + 4 + int(headers["content-length"]) + 4
            if need is not None and len(data) > need:
                raise ValueError("a record is longer than its content length")
        if need is None or len(data) != need or data[-4:] != _END:
            raise ValueError("a record does not match its content length")
        head, _, payload = bytes(data[at + 4 : -4]).partition(_END)
        record = Record(headers, _fields(head), payload)
        if headers["warc-type"] == "response" and not _fits(payload, headers.get("warc-payload-digest", "")):
            raise ValueError(f"the payload of {headers['warc-record-id']} does not match its digest")
        yield record
        raw = raw or stream.read(_CHUNK)


def format_record(page_id: int, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """One compressed record: the page itself, or a reference to the page that holds the same payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    kind = "response" if refers_to is None else "revisit"
    lines = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {quote(url or f'urn:page:{page_id}', safe=':/?#[]@!$&()*+,;=%')}",
        "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha256:{digest}", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + _END + block + _END) + packer.flush()


def write_archives(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write every page to archives in the shared folder and return their list, ``(path, records)``.

    Of pages with equal payloads of at least ``LEAST_REVISIT`` bytes, the one
    with the smallest key is stored and the others refer to it. A null payload
    is empty. Each task writes files of its own; only those of tasks that
    finished are listed, so a repeated task leaves no record twice.
    """
    folder = new_location(pages.sparkSession, "warc")
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).cast("bigint").alias("id"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload"), "digest": F.sha2("payload", 256)})
    held = rows.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.min("id").alias("holder"), F.count("*").alias("n"))
    rows = rows.join(held.where("n > 1"), "digest", "left").select(
        "id", "url", "size", "digest", F.when(F.col("id") != F.col("holder"), F.col("holder")).alias("refers_to"),
        F.when(F.col("id") != F.col("holder"), F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )

    def write(batches):
        path, n, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "payload", "size", "digest", "refers_to"))):
                out = out or shared_files.create(path)
                out.write(format_record(*row))
                n += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    return stored(rows.mapInArrow(write, "path string, records bigint"), "archives")


def read_archives(archives: DataFrame, payload: bool = True) -> DataFrame:
    """Read the listed archives: ``(id, url, type, refers_to, size, digest)`` of each record, and its ``payload``.

    ``size`` and ``digest`` are those of the full payload, of a reference too.
    """

    number = lambda name: int(name.strip("<>").rpartition(":")[2])
    schema = "id bigint, url string, type string, refers_to bigint, size bigint, digest string" + ", payload binary" * payload

    def run(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with shared_files.read(path) as stream:
                    for r in read_records(stream):
                        h = r.headers
                        refers = h.get("warc-refers-to")
                        row = (number(h["warc-record-id"]), h["warc-target-uri"], h["warc-type"], number(refers) if refers else None,
                               int(r.http["content-length"]), h["warc-payload-digest"].removeprefix("sha256:"))
                        rows.append(row + (r.payload,) * payload)
                        held += len(r.payload) * payload + 200
                        if held > _CHUNK * 32:
                            yield _batch(rows, arrow)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows, arrow)

    arrow = pa.schema([
        ("id", pa.int64()), ("url", pa.string()), ("type", pa.string()), ("refers_to", pa.int64()), ("size", pa.int64()),
        ("digest", pa.string()), *[("payload", pa.binary())] * payload,
    ])
    # About one file a task; each is read from its start to its end.
    spread = archives.select("path").repartition(max(1, archives.count()), F.xxhash64("path"))
    return spread.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
