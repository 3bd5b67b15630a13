"""Web archives (WARC 1.1): writing one gzip member per record, and reading them sequentially.

Tasks write archive files straight to a folder that all executors share and return what they wrote;
only files named in that list count, so a file left by a lost or repeated task is never read. The
reader streams a file in small pieces, inflates them incrementally, frames each record by its
Content-Length and checks the digests it carries. Neither side holds more than one record.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldchain.llm.staging import staged
from coldchain.session import new_run_dir

#: Equal payloads below this size are stored again instead of pointing to the first.
LEAST_REVISIT_BYTES = 100
#: A task begins a new file when the last has this many bytes.
FILE_BYTES = 1 << 30
PIECE_BYTES = 1 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = "id long, type string, uri string, refers_to long, payload_bytes long, payload_digest string, payload binary, intact boolean"


def record_uri(page_id: int | None) -> str:
    return f"<urn:x-page:{page_id}>" if page_id is not None else uuid.uuid4().urn.join("<>")


def page_of(uri: str | None) -> int | None:
    """The page number in a record's URI; None for records of other origin."""
    number = (uri or "").strip("<>").removeprefix("urn:x-page:")
    return int(number) if number.lstrip("-").isdigit() else None


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record: the page as an HTTP response, or only its HTTP head if it revisits another."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_uri(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=~") if url and url.strip() else record_uri(page_id).strip("<>"),
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if refers_to is None:
        block += payload
    else:
        head |= {"WARC-Profile": REVISIT, "WARC-Refers-To": record_uri(refers_to)}
    head |= {"WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return zlib.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, 31)


def read_members(source: BinaryIO) -> Iterator[bytes]:
    """Contents of the gzip members of a stream, one at a time."""
    inflate, parts, rest = zlib.decompressobj(31), [], b""
    while rest or (rest := source.read(PIECE_BYTES)):
        parts.append(inflate.decompress(rest))  # may be empty, but tells that a member began
        rest = inflate.unused_data
        if inflate.eof:
            yield b"".join(parts)
            inflate, parts = zlib.decompressobj(31), []
    if parts:
        raise EOFError("the archive ends within a record")


def parse_record(member: bytes) -> dict:
    """Fields of one record; intact tells whether its length and digests hold."""
    head, _, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    size = int(fields["content-length"])
    block = rest[:size]
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    revisit = fields["warc-type"] == "revisit"
    intact = rest[size:] == b"\r\n\r\n" and len(block) == size and fields.get("warc-block-digest") in (None, f"sha256:{hashlib.sha256(block).hexdigest()}")
    if revisit:
        lengths = [int(v) for k, _, v in (x.partition(b":") for x in http.split(b"\r\n")) if k.strip().lower() == b"content-length"]
        digest, length, payload = stated, lengths[0] if lengths else None, None
    else:
        digest, length = hashlib.sha256(payload).hexdigest(), len(payload)
        intact = intact and stated in ("", digest)
    return {
        "id": page_of(fields.get("warc-record-id")), "type": fields["warc-type"], "uri": fields.get("warc-target-uri"), "refers_to": page_of(fields.get("warc-refers-to")),
        "payload_bytes": length, "payload_digest": digest, "payload": payload, "intact": intact,
    }


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a record for each page (page_id, url, html) and return the files: path, records, bytes.

    Payloads are the html in UTF-8, empty for NULL. Of equal payloads of at least 100 bytes the
    smallest page_id is stored, and the others become revisits of it. A page without an id is stored
    in full. ``folder`` must be reachable from every executor; by default it is a new one in the
    cluster's shared folder.
    """
    folder = folder or new_run_dir(pages.sparkSession, "archives")
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"  # Arrow asks for a full address
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    sized = pages.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).select("page_id", "digest")
    first = sized.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = sized.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name, out, records, size = "", None, 0, 0

        def done() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records], "bytes": [size]})

        for batch in batches:
            for page_id, url, payload, digest, refers_to in zip(*(batch.column(i) for i in range(5)), strict=True):
                if out is None:
                    name, records, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                data = make_record(page_id.as_py(), url.as_py(), payload.as_py(), digest.as_py(), refers_to.as_py(), date)
                out.write(data)
                records, size = records + 1, size + len(data)
                if size >= FILE_BYTES:
                    yield done()
                    out = None
        if out is not None:
            yield done()

    rows = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to")
    return staged(rows.mapInArrow(write, "path string, records long, bytes long"), "archive-files")


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of the archives in the column path, each file read by one task from start to end.

    ``intact`` is false where a length or digest doesn't match. A file that ends within a record
    fails. Revisits have no payload; their payload_bytes come from the HTTP head they keep. Without
    ``payloads`` the column payload is NULL.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("type", pa.string()), ("uri", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("intact", pa.bool_())])
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = pafs.FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_stream(name, compression=None) as source:
                for member in read_members(source):
                    row = parse_record(member)
                    held += len(row["payload"] or b"") if payloads else 0
                    rows.append(row if payloads else row | {"payload": None})
                    if held >= 8 * PIECE_BYTES or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, RECORDS)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write the pages to archives, read them back, and describe each page's record."""
    records = read_archives(write_archives(pages), payloads=False)
    checked = F.when(F.col("intact"), F.col("payload_digest")).otherwise(F.raise_error(F.concat(F.lit("damaged record "), F.col("uri"))))
    return records.select(F.col("id").alias("page_id"), "payload_bytes", checked.alias("payload_digest"), F.col("type").alias("record_type"), "refers_to")
