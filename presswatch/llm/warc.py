"""Web archives in WARC files compressed with a shared Zstandard dictionary."""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.llm.tables import bounded_sample, stored
from presswatch.session import new_run_dir

#: A skippable Zstandard frame of this kind at the start of a file holds the
#: dictionary of all frames after it.
_DICTIONARY_FRAME = 0x184D2A5D
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"

#: Bytes of one archive file, about, and of the dictionary; records that the
#: dictionary is trained on, and how much of each payload.
_FILE_BYTES, _DICTIONARY_BYTES = 64 << 20, 64 << 10
_SAMPLE, _SAMPLE_CHARS = 500, 8192


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit of page
    ``original``, which has the headers of the response and no payload."""
    page = "" if page_id is None else page_id
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"{_ID}{page}")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    more = f"WARC-Profile: {_REVISIT}\r\nWARC-Refers-To: <{_ID}{original}>\r\n"
    if original is None:
        block += payload
    head = (
        f"WARC/1.1\r\nWARC-Type: {'response' if original is None else 'revisit'}\r\n"
        f"WARC-Record-ID: <{_ID}{page}>\r\nWARC-Target-URI: {target}\r\nWARC-Date: {date}\r\n"
        f"WARC-Payload-Digest: sha256:{digest}\r\n{'' if original is None else more}"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return head.encode() + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes], size: int = _DICTIONARY_BYTES) -> bytes:
    """A dictionary for records like these; empty if there are too few to
    learn from."""
    size = min(size, sum(map(len, records)) // 8)
    try:
        return zstandard.train_dictionary(size, records).as_bytes() if len(records) >= 8 and size >= 1024 else b""
    except zstandard.ZstdError:
        return b""


class ArchiveFile:
    """Writes records to an open file, each in a Zstandard frame of its own."""

    def __init__(self, out: BinaryIO, dictionary: bytes):
        self.out, self.size, self.records = out, 0, 0
        data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.compressor = zstandard.ZstdCompressor(dict_data=data)
        if dictionary:
            self._put(struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary)

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def add(self, data: bytes) -> None:
        self._put(self.compressor.compress(data))
        self.records += 1


def read_records(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with names in lower case, and block of every record."""
    start = source.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == _DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(source.read(struct.unpack("<I", start[4:])[0]))
        start = b""
    frames = zstandard.ZstdDecompressor(dict_data=dictionary)
    text = io.BufferedReader(frames.stream_reader(_Chained(start, source), read_across_frames=True), 1 << 20)
    while line := text.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one was expected: {line[:40]!r}")
        headers = {}
        while (line := text.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = text.read(int(headers["content-length"]))
        if text.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record does not end where its length says")
        yield headers, block


class _Chained(io.RawIOBase):
    """Bytes already read, then the rest of their file."""

    def __init__(self, first: bytes, rest: BinaryIO):
        self.first, self.rest = first, rest

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        first, self.first = self.first, b""
        return first or self.rest.read(size)


def with_originals(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Add ``payload``, its ``digest`` and ``original``: for pages whose
    payload of at least ``least_bytes`` bytes another page with a smaller id
    has too, the smallest such id."""
    held = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    held = held.withColumn("digest", F.sha2("payload", 256))
    shared = (
        held.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("digest").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    original = F.when(F.col("page_id").eqNullSafe(F.col("original")), None).otherwise(F.col("original"))
    return held.join(shared, "digest", "left").withColumn("original", original)


def write_archives(
    pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 100
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``)
    below ``folder`` and return the archives' ``path`` and ``records``.

    ``folder`` is a path or URI that every executor reaches; by default a new
    one in the shared folder.  The dictionary is trained on a bounded sample
    of records and stands at the head of every file, so each file can be read
    alone.  Files have new names on every attempt, and only those in the
    returned table count: what a lost or repeated task leaves is ignored.

    Null html is an empty payload.  Rows repeated with the smallest id of
    their payload are all responses.  An empty table gives no archives.
    """
    folder = folder or new_run_dir(pages.sparkSession, "warc")
    sample = pages.select("page_id", "url", F.left("html", F.lit(_SAMPLE_CHARS)).alias("html"))
    drawn = bounded_sample(sample, _SAMPLE, F.xxhash64("page_id", "url")).collect()
    trained = train_dictionary([record(r.page_id, r.url, (r.html or "").encode(), "0" * 64, None, date) for r in drawn])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(top, recursive=True)
        done, archive, name = [], None, ""
        for batch in batches:
            for r in batch.to_pylist():
                if archive is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.zst"
                    archive = ArchiveFile(files.open_output_stream(f"{top}/{name}", compression=None), trained)
                archive.add(record(r["page_id"], r["url"], r["payload"].encode(), r["digest"], r["original"], date))
                if archive.size >= _FILE_BYTES:
                    archive.out.close()
                    done.append((name, archive.records))
                    archive = None
        if archive is not None:
            archive.out.close()
            done.append((name, archive.records))
        yield pa.RecordBatch.from_arrays(
            [pa.array([f"{folder}/{n}" for n, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())],
            names=["path", "records"],
        )

    found = with_originals(pages, least_bytes).select("page_id", "url", "payload", "digest", "original")
    return stored(found.mapInArrow(write, "path string, records long"), "warc-files")


RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives at ``path``, read from the files
    alone: responses have the digest worked out from their payload, revisits
    the one in their headers."""

    def page(reference: str) -> int | None:
        number = reference.strip("<>").removeprefix(_ID)
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, name = pyarrow.fs.FileSystem.from_uri(path)
                rows = []
                with files.open_input_stream(name, compression=None) as source:
                    for headers, block in read_records(source):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        kind, size = headers["warc-type"], int(http.rpartition(b":")[2])
                        if kind == "response":
                            digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
                        else:
                            digest = headers["warc-payload-digest"].removeprefix("sha256:")
                        refers_to = page(headers["warc-refers-to"]) if kind == "revisit" else None
                        rows.append((page(headers["warc-record-id"]), size, digest, kind, refers_to))
                columns = zip(*rows) if rows else [()] * 5
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)],
                    names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
                )

    # A shuffle deals the files out again, whatever the number of tasks that
    # their list is stored in.
    return archives.select("path").repartition("path").mapInArrow(read, RECORDS)
