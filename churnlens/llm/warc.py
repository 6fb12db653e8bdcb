"""Write pages as WARC archives and read archives back in parts of any size.

Every record is a gzip member of its own. A reading task gets a range of
bytes, looks for the first gzip header in it that opens a WARC record, and
reads all records that start in its range, the last one to its end. So one
large archive can be read by many tasks without an index.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.shared import open_folder
from churnlens.llm.words import slices
from churnlens.sources.storage import work_path

MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 32 << 20
MORE_BYTES = 1 << 20
MAGIC = b"\x1f\x8b\x08"
OPENING = b"WARC/1."
PAGE = "urn:page:"
LEVEL = 4

RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def to_record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One WARC record; with ``original`` a revisit of that page, without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%/:?#[]@!$&'()*+,;=~")
    if page_id is not None:
        fields["WARC-Concurrent-To"] = f"<{PAGE}{page_id}>"
    if original is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{PAGE}{original}>"
    body = http if original is not None else http + payload
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(body)}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def from_record(record: bytes) -> tuple:
    """The row of ``RECORDS`` that a record holds; the digest of a response is taken from its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        return int(fields[name].strip("<>").removeprefix(PAGE)) if name in fields else None

    kind, size, digest = fields["WARC-Type"], len(payload), fields.get("WARC-Payload-Digest", "").partition(":")[2]
    if kind == "revisit":
        size = int(http.lower().partition(b"content-length:")[2].split(b"\r\n")[0])
    else:
        digest = hashlib.sha256(payload).hexdigest()
    return page("WARC-Concurrent-To"), fields.get("WARC-Target-URI"), kind, page("WARC-Refers-To"), size, digest, payload


def write_archives(spark: SparkSession, pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` of all pages; returns ``file`` and ``bytes`` of the archives.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes the
    smallest ``page_id`` is stored and the others are revisits of it. A null
    page is an empty payload. A task that runs again writes a new file, and
    only files in the returned list belong to the archive. ``folder`` is one
    that all executors share, by default a new one beside the checkpoints.
    """
    folder = folder or work_path(spark, "warc")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    shared = (
        pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    pages = pages.join(shared, "digest", "left")
    pages = pages.withColumn("original", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as file:
            for batch in slices(batches, "html"):
                for row in batch.to_pylist():
                    record = to_record(row["page_id"], row["url"], row["html"].encode(), row["digest"], row["original"], date)
                    packer = zlib.compressobj(LEVEL, wbits=31)
                    data = packer.compress(record) + packer.flush()
                    file.write(data)
                    size += len(data)
        if size:
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "bytes": [size]})

    return pages.mapInArrow(write, "file string, bytes long").checkpoint()


def records_in(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Records of an open archive that start in the byte range from ``start`` up to ``end``.

    Damaged members are passed over; reading goes on at the next valid one.
    """
    file.seek(start)
    data = file.read(end - start + MORE_BYTES)
    place, own = 0, end - start
    while 0 <= (place := data.find(MAGIC, place)) < own:
        while True:
            unpack = zlib.decompressobj(31)
            try:
                record = unpack.decompress(data[place : place + 256], 8)
                if not record.startswith(OPENING):
                    break
                record += unpack.decompress(unpack.unconsumed_tail + data[place + 256 : place + MORE_BYTES])
                fed = min(place + MORE_BYTES, len(data))
                while not unpack.eof:
                    if fed == len(data):
                        more = file.read(MORE_BYTES)
                        if not more:
                            break
                        data += more
                    record += unpack.decompress(data[fed : fed + MORE_BYTES])
                    fed = min(fed + MORE_BYTES, len(data))
            except zlib.error:
                break
            if not unpack.eof:
                break
            yield record
            place = fed - len(unpack.unused_data)
            if place >= own:
                return
        place += 1


def read_archives(spark: SparkSession, files: DataFrame, split_bytes: int = SPLIT_BYTES, payload: bool = True) -> DataFrame:
    """All records of the archives listed in ``files`` (``file``, ``bytes``), a row of ``RECORDS`` each.

    A task reads ``split_bytes`` of one archive. Without ``payload`` that
    column is null and only size and digest are returned.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
             ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
        )
        for part in (row for batch in batches for row in batch.to_pylist()):
            system, path = open_folder(part["file"])
            rows, size = [], 0
            with system.open_input_file(path) as file:
                for record in records_in(file, part["start"], min(part["start"] + split_bytes, part["bytes"])):
                    row = from_record(record)
                    rows.append(row if payload else (*row[:-1], None))
                    size += len(record)
                    if size > 4 * MORE_BYTES:
                        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    parts = files.select("file", "bytes", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes))).alias("start"))
    tasks = parts.count()
    return parts.repartition(max(1, tasks)).mapInArrow(read, RECORDS)
