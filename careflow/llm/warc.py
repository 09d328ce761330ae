"""Web archives: write pages as WARC records with an index, then read selected records by byte range.

The index is made while writing and is stored before anything is read: one row
per record with its file, offset, length, URL and payload digest. Records are
then picked from the index, and neighbouring ones are fetched in one read.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.storage import broadcast_if_small, shared_path, stored

# Compressed bytes after which a task starts another archive file.
ARCHIVE_BYTES = 1 << 28
# Records further apart are read separately; one read covers at most READ_BYTES beyond its first record.
GAP_BYTES = 1 << 16
READ_BYTES = 1 << 23
# Payloads below this many bytes are stored again each time.
MIN_REVISIT_BYTES = 0
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, payload_digest string, path string, offset long, length long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _files(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path behind a folder as Spark names it (``file:/a``, ``hdfs://host/a``)."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record, compressed on its own. A revisit keeps the HTTP headers and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{RECORD_ID}{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    pack = zlib.compressobj(3, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def parsed(member: bytes) -> dict:
    """A compressed record as a row of ``RECORDS``; the digest of a response is taken from the bytes read."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    told = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind, number = fields["WARC-Type"], lambda name: fields[name].strip("<>").removeprefix(RECORD_ID)
    if kind == "response" and payload_digest(payload) != told:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": None if (own := number("WARC-Record-ID")) == "None" else int(own),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": told,
        "record_type": kind,
        "refers_to": int(number("WARC-Refers-To")) if kind == "revisit" else None,
        "payload": payload if kind == "response" else None,
    }


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=schema)


_INDEX_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()), ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_RECORDS_ARROW = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) below ``folder``; return the stored index.

    Of pages with equal payloads the one with the smallest page_id is written in
    full; the others refer to it. A null html is an empty payload, a null url is left
    out. Rows that repeat a page_id with the same payload are written alike. ``folder`` must be
    reachable from all executors. A task that is run again writes files of its own; the index
    names only those of the run that counted.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", F.sha1(html).alias("sha1"), F.octet_length(html).alias("bytes")).where(F.col("bytes") >= min_revisit_bytes)
    firsts = hashed.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = stored(hashed.join(firsts, "sha1").where("page_id > refers_to").select("page_id", "sha1", "refers_to").distinct(), "revisits")
    rows = pages.select("page_id", "url", html.alias("payload"), F.sha1(html).alias("sha1"))
    rows = rows.join(broadcast_if_small(revisits), ["page_id", "sha1"], "left").drop("sha1")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _files(folder)
        files.create_dir(root)
        out, name = None, ""
        for batch in batches:
            index = []
            for page_id, url, payload, refers_to in zip(*(batch.column(k).to_pylist() for k in ("page_id", "url", "payload", "refers_to")), strict=True):
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                digest = payload_digest(payload)
                member = record(page_id, url, payload, digest, refers_to, date)
                index.append({"page_id": page_id, "url": url, "payload_digest": digest, "path": f"{folder}/{name}", "offset": out.tell(), "length": len(member)})
                out.write(member)
            yield _batch(index, _INDEX_ARROW)
        if out is not None:
            out.close()

    return stored(rows.mapInArrow(write, INDEX), "warc-index")


def _ranges(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Group index rows, sorted by file and offset, into runs that one read fetches."""
    run: list[dict] = []
    for row in rows:
        if run and (row["path"] != run[0]["path"] or row["offset"] - run[-1]["offset"] - run[-1]["length"] > GAP_BYTES or row["offset"] - run[0]["offset"] > READ_BYTES):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that the rows of ``index`` name, as ``RECORDS``; rows may be any selection of an index.

    The payload is null for revisits, and throughout if ``with_payload`` is false. Every response is checked against its digest.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, path = None, None
        for run in _ranges(row for batch in batches for row in batch.to_pylist()):
            if run[0]["path"] != path:
                path = run[0]["path"]
                files, name = _files(path)
                source = files.open_input_file(name)
            first, last = run[0]["offset"], run[-1]["offset"] + run[-1]["length"]
            source.seek(first)
            chunk = io.BytesIO(source.read(last - first)).getbuffer()
            found = [parsed(chunk[row["offset"] - first :][: row["length"]]) for row in run]
            yield _batch([r if with_payload else {**r, "payload": None} for r in found], _RECORDS_ARROW)

    places = index.select("path", "offset", "length")
    stretch = F.floor(F.col("offset") / (8 * READ_BYTES))
    # A fixed number, as the few bytes of the index say nothing about those of the archives.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return places.repartition(tasks, "path", stretch).sortWithinPartitions("path", "offset").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then list what the archives hold."""
    index = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), shared_path(spark, "warc"))
    return read_records(index, with_payload=False).drop("payload")
