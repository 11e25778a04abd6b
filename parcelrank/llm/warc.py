"""Web archives compressed with a dictionary of their own.

Each archive is a ``.warc.zst`` file. Its first frame is skippable and holds a
Zstandard dictionary trained on records of the archive; every record follows as
a frame of its own, so one record can be read without the others and still
compresses as if it had seen its neighbours. Pages with a payload that another
page already has are stored as revisit records without it.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrank.operators.lineage import materialize

ARCHIVE_BYTES = 32 * 1024 * 1024  # records of one archive, uncompressed
DICTIONARY_BYTES = 64 * 1024
TRAINING_BYTES = 2 * 1024 * 1024
SKIPPABLE_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id: int, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    digest = b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {quote(url or f'urn:page:{page_id}', safe='%/:?#[]@!$&()*+,;=~')}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if original is not None:
        head[3:3] = [f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    samples, size = [], 0
    for r in records:
        samples.append(r[: TRAINING_BYTES // 16])
        size += len(samples[-1])
        if size >= TRAINING_BYTES:
            break
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8)
    except zstandard.ZstdError:  # too few records to learn from: their own beginning serves as the dictionary
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _write(folder: str, records: list[bytes]) -> str:
    shared = _dictionary(records)
    data = shared.as_bytes()
    name = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.zst"
    fs, path = FileSystem.from_uri(name)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
    with fs.open_output_stream(path) as out:
        out.write(struct.pack("<II", SKIPPABLE_FRAME, len(data)) + data)
        for r in records:
            out.write(compressor.compress(r))
    return name


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page (``page_id``, ``url``, ``html``) and return the ``path`` of each archive.

    ``folder`` is a URI that all executors reach. Of pages with equal payloads
    the one with the smallest id is stored in full. A null html is an empty
    payload, a null url is replaced by the page's URN. A task that runs twice
    leaves a file that no returned path names. No pages give no archives.
    """
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    repeated = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    repeated, _ = materialize(repeated.select("digest", "first"), "repeated-payloads")
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for b in batches:
            for page, url, payload, first in zip(*(c.to_pylist() for c in b.columns)):
                records.append(_record(page, url, payload, None if first in (None, page) else first, date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.record_batch([[_write(folder, records)]], ["path"])
                    records, size = [], 0
        if records:
            yield pa.record_batch([[_write(folder, records)]], ["path"])

    joined = rows.join(repeated, "digest", "left").select("page_id", "url", "payload", "first")
    return materialize(joined.mapInArrow(run, "path string"), "archives")[0]


def records_of(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of one archive, read as a stream."""
    fs, name = FileSystem.from_uri(path)
    with fs.open_input_stream(name) as f:
        magic, size = struct.unpack("<II", f.read(8))
        if magic != SKIPPABLE_FRAME:
            raise ValueError(f"{path} does not start with a dictionary frame")
        shared = zstandard.ZstdCompressionDict(f.read(size))
        with zstandard.ZstdDecompressor(dict_data=shared).stream_reader(f, read_across_frames=True) as reader:
            buffer = b""

            def need(enough) -> None:
                nonlocal buffer
                while not enough() and (more := reader.read(1 << 20)):
                    buffer += more

            while True:
                need(lambda: b"\r\n\r\n" in buffer)
                if not buffer:
                    return
                head, _, buffer = buffer.partition(b"\r\n\r\n")
                headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                length = int(headers["Content-Length"])
                need(lambda: len(buffer) >= length + 4)
                yield headers, buffer[:length]
                buffer = buffer[length + 4 :]


def read_archives(paths: DataFrame) -> DataFrame:
    """One row per archived page: ids, payload size and digest, record type and, for responses, the html.

    A response whose payload does not match its digest is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def number(record_id: str) -> int | None:
            found = re.search(r"urn:page:(-?\d+)", record_id)
            return int(found[1]) if found else None

        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

        def batch(rows):
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for path in (p for b in batches for p in b.column("path").to_pylist()):
            rows = []
            for headers, block in records_of(path):
                http, _, payload = block.partition(b"\r\n\r\n")
                size = int(http.rpartition(b"Content-Length: ")[2])
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                full = headers["WARC-Type"] == "response"
                if full and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"damaged payload of {headers['WARC-Record-ID']} in {path}")
                refers = None if full else number(headers["WARC-Refers-To"])
                page = number(headers["WARC-Record-ID"])
                rows.append((page, size, digest, headers["WARC-Type"], refers, payload.decode() if full else None))
                if len(rows) == 1000:
                    yield batch(rows)
                    rows = []
            if rows:
                yield batch(rows)

    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, html string"
    # A given number of partitions is not merged again, so the archives are read in parallel.
    return paths.repartition(max(paths.count(), 1)).mapInArrow(run, schema)
