"""Web archives (WARC 1.1): written by tasks, read back record by record."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import reliable_checkpoint

ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 18
_END = b"\r\n\r\n"
_RECORDS = ("page_id long, record_type string, url string, payload_bytes long, payload_digest string, "
            "refers_to long, intact boolean")


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file that Spark names, and its path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *[f"{k}: {v}" for k, v in fields.items() if v is not None]]
    return "\r\n".join(lines).encode("utf-8") + _END


def _record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record.  A revisit keeps the response's HTTP headers and leaves the payload out."""
    block = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block += payload if refers_to is None else b""
    return _headers("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "urn:unknown"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block)}) + block + _END


def with_revisits(pages: DataFrame, id_col: str, html_col: str, least: int = 100) -> DataFrame:
    """Add ``digest`` (SHA-256 of the payload) and ``refers_to``: the smallest id with an equal payload.

    ``refers_to`` is null for that page itself and for payloads under ``least`` bytes.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    marked = pages.withColumn("digest", F.sha2(payload, 256))
    first = (marked.where(F.octet_length(html_col) >= least).groupBy("digest")
             .agg(F.min(id_col).alias("first"), F.max(id_col).alias("last")).where("first <> last")
             .select("digest", "first"))
    return (marked.join(first, "digest", "left")
            .withColumn("refers_to", F.when(F.col("first") != F.col(id_col), F.col("first"))).drop("first"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write a record for every page; returns the archives' names (``path``) and sizes (``records``).

    Each record is a gzip member of its own.  A null page body is an empty payload.
    Pages need an id.  Every try of a task writes files under new names, and only
    those of tries that ended are in the result, so a lost executor leaves no half
    archive in it.  ``folder`` is any place that all executors reach.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    known = with_revisits(pages.where(F.col(id_col).isNotNull()).select(id_col, url_col, html_col), id_col, html_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        out, name, count, size = None, "", 0, 0

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

        for batch in batches:
            for page, url, html, digest, refers in zip(*batch.columns, strict=True):
                if out is None:
                    name, count, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                member = zlib.compressobj(6, zlib.DEFLATED, 31)
                payload = (html.as_py() or "").encode("utf-8")
                data = member.compress(_record(page.as_py(), url.as_py(), payload, digest.as_py(), refers.as_py(),
                                               date)) + member.flush()
                out.write(data)
                count, size = count + 1, size + len(data)
                if size >= ARCHIVE_BYTES:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    return reliable_checkpoint(known.select(
        F.col(id_col).cast("long"), url_col, html_col, "digest", F.col("refers_to").cast("long")).mapInArrow(
        run, "path string, records long"))


def _members(stream) -> Iterator[bytes]:
    """Unpacked bytes of each gzip member, in order; only one member is held at a time."""
    data, member, parts = b"", zlib.decompressobj(31), []
    while data or (data := stream.read(READ_BYTES)):
        parts.append(member.decompress(data))
        data = b""
        if member.eof:
            yield b"".join(parts)
            data, member, parts = member.unused_data, zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (
        line.partition(":") for line in head.decode("utf-8").split("\r\n")[1:])}


def _parsed(member: bytes) -> tuple:
    """A record's values; its block is cut by the stated length, and the payload checked by its digest."""
    head, _, rest = member.partition(_END)
    fields = _fields(head)
    length = int(fields["content-length"])
    block, after = rest[:length], rest[length:]
    http, _, payload = block.partition(_END)
    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha256:")
    size = int(_fields(http)["content-length"])
    intact = after == _END and len(block) == length and (
        kind == "revisit" or (size == len(payload) and hashlib.sha256(payload).hexdigest() == digest))
    page, refers = (int(v.strip("<>").rpartition(":")[2]) if v else None
                    for v in (fields["warc-record-id"], fields.get("warc-refers-to")))
    return page, kind, fields.get("warc-target-uri"), size, digest, refers, intact


def read_archives(archives: DataFrame) -> DataFrame:
    """Read archives named in the column ``path``; one row per record.

    ``payload_bytes`` and ``payload_digest`` are of the full payload, for revisits too.
    ``intact`` is false where lengths or the digest do not hold.  A file is read from
    start to end in small steps, and a record is unpacked on its own.
    """
    names = [c.split()[0] for c in _RECORDS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            store, name = open_store(path)
            rows = []
            with store.open_input_stream(name, compression=None) as stream:
                for member in _members(stream):
                    rows.append(_parsed(member))
                    if len(rows) == 5000:
                        yield _batch(rows, names)
                        rows = []
            if rows:
                yield _batch(rows, names)

    return archives.select("path").mapInArrow(run, _RECORDS)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
