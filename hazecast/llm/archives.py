"""Web archives (WARC) of pages, compressed record by record with a dictionary of their own.

A file begins with a skippable Zstandard frame that holds a dictionary built
from its records, as the format of dictionary-compressed WARC files lays down.
Each record is a frame of its own, so that it can be read alone. Pages with the
same payload are stored once; the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.common import file_system, join_narrow, new_folder, saved

#: Magic number of the frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Records whose total size reaches this are what a file's dictionary is built from.
SAMPLE_BYTES = 2 << 20
DICTIONARY_BYTES = 64 << 10
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit record without the payload if ``refers_to`` is given."""
    name = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    block = HTTP if refers_to is not None else HTTP + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else name,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "X-Payload-Length": len(payload),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def dictionary(records: list[bytes]) -> bytes:
    """A trained dictionary, or the last bytes of the records where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:]


class ArchiveWriter:
    """Holds records back until there are enough for a dictionary, then writes each as it comes."""

    def __init__(self, stream):
        self._stream, self._held, self._size, self._zstd = stream, [], 0, None

    def add(self, data: bytes) -> None:
        if self._zstd:
            self._stream.write(self._zstd.compress(data))
            return
        self._held.append(data)
        self._size += len(data)
        if self._size >= SAMPLE_BYTES:
            self._begin()

    def _begin(self) -> None:
        words = dictionary(self._held)
        self._stream.write(struct.pack("<II", DICTIONARY_FRAME, len(words)) + words)
        self._zstd = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(words))
        held, self._held = self._held, []
        for data in held:
            self.add(data)

    def finish(self) -> None:
        if self._held:
            self._begin()


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in an archive."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive has no dictionary frame")
    words = zstandard.ZstdCompressionDict(stream.read(size))
    with zstandard.ZstdDecompressor(dict_data=words).stream_reader(stream, read_across_frames=True) as plain:
        held = b""
        while True:
            while b"\r\n\r\n" not in held and (more := plain.read(1 << 16)):
                held += more
            if not held:
                return
            head, _, held = held.partition(b"\r\n\r\n")
            fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
            length = int(fields["Content-Length"])
            parts, missing = [held], length + 4 - len(held)
            while missing > 0 and (more := plain.read(max(missing, 1 << 16))):
                parts.append(more)
                missing -= len(more)
            held = b"".join(parts)
            yield fields, held[:length]
            held = held[length + 4 :]


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, home = file_system(folder)
        path = f"{folder}/{uuid.uuid4().hex}.warc.zst"  # what a lost task leaves is never listed
        writer = stream = None
        for batch in batches:
            for row in zip(*(batch.column(x) for x in ("page_id", "url", "html", "refers_to"))):
                page_id, url, html, refers_to = (x.as_py() for x in row)
                if writer is None:
                    files.create_dir(home, recursive=True)
                    stream = files.open_output_stream(file_system(path)[1])
                    writer = ArchiveWriter(stream)
                writer.add(record(page_id, url, (html or "").encode(), refers_to, date))
        if writer:
            writer.finish()
            stream.close()
            yield pa.record_batch([[path]], ["path"])
    return run


def _number(name: str | None) -> int | None:
    return int(name[len("<urn:page:") : -1]) if name and name.startswith("<urn:page:") else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}

    def out(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds.values())], list(kinds))

    for batch in batches:
        for path in batch.column("path").to_pylist():
            files, name = file_system(path)
            rows, held = [], 0
            with files.open_input_stream(name) as stream:
                for fields, block in read_records(stream):
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    payload = None
                    if fields["WARC-Type"] == "response":
                        payload = block.partition(b"\r\n\r\n")[2]
                        if hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{path}: {fields['WARC-Record-ID']} does not have its digest")
                    rows.append((_number(fields["WARC-Record-ID"]), int(fields["X-Payload-Length"]), digest, fields["WARC-Type"], _number(fields.get("WARC-Refers-To")), payload))
                    held += len(block)
                    if held > 1 << 22:
                        yield out(rows)
                        rows, held = [], 0
            if rows:
                yield out(rows)


def write_archives(pages: DataFrame, folder: str, least_shared: int = 1000) -> DataFrame:
    """Write a record per page to archives in ``folder``, and return the stored list of files (``path``).

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored. Of pages with equal payloads of ``least_shared`` bytes or more, the
    one with the largest ``page_id`` holds it and the others refer to it; rows
    that repeat that page hold it too. A null html is an empty payload, a null
    url is recorded as the record's own name, and pages without an id are never
    referred to. ``folder`` must be one that all executors share.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(html.cast("binary")).alias("digest"))
    large = rows.where(F.octet_length(html) >= least_shared)
    shared = saved(large.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").select("digest", "keeper"), "shared")
    placed = join_narrow(rows, shared, "digest", "left")
    other = ~F.col("page_id").eqNullSafe(F.col("keeper"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    marked = placed.select("page_id", "url", "html", F.when(other, F.col("keeper")).alias("refers_to"))
    return saved(marked.mapInArrow(_write(folder, date), "path string"), "archives")


def read_archives(files: DataFrame) -> DataFrame:
    """The records in listed archives; ``payload`` is null in records that refer to another."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return files.repartition(max(1, files.count())).mapInArrow(_read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back, without the payloads."""
    return read_archives(write_archives(spark.read.parquet(f"{folder}/pages.parquet"), new_folder(spark, "warc"))).drop("payload")
