"""Files of token ids as compressed byte planes.

A file holds the ids of many documents in a row, in blocks of a fixed number of
ids. A block is transposed, so that the first bytes of all its ids stand
together, then the second ones and so on; each of these planes is compressed
with Zstandard on its own. High planes of small ids are nearly free, and low
planes compress better than mixed bytes. After the blocks come the block index,
the documents' ids and lengths, and a trailer of fixed size that tells where
these begin, so that a reader can go straight to any block.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.llm.common import file_system, new_folder, saved, text_blocks
from hazecast.llm.tokens import encoder, vocabulary_path

MAGIC = b"IDPLANE1"
WIDTH = 4
#: Where the block index and the document table begin, the table's end, ids in the file.
TRAILER = struct.Struct("<QQQQ8s")
#: A block: its offset, its number of ids, the compressed size of each plane.
BLOCK = np.dtype([("offset", "<u8"), ("ids", "<u4"), ("planes", "<u4", (WIDTH,))])
#: A document: its id, whether it has one, its number of ids.
DOCUMENT = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("ids", "<u8")])


class PlaneWriter:
    """Writes documents' ids (little-endian unsigned 32-bit) to a binary stream."""

    def __init__(self, stream, block_ids: int = 1 << 16):
        self._stream, self._size = stream, block_ids * WIDTH
        self._held, self._blocks, self._docs = bytearray(), [], []
        self._zstd = zstandard.ZstdCompressor(level=3)
        self.ids = 0
        stream.write(MAGIC)
        self._at = len(MAGIC)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._docs.append((doc_id or 0, doc_id is not None, len(ids) // WIDTH))
        self.ids += len(ids) // WIDTH
        self._held += ids
        while len(self._held) >= self._size:
            self._flush(self._size)

    def _write(self, data: bytes) -> None:
        self._stream.write(data)
        self._at += len(data)

    def _flush(self, size: int) -> None:
        planes = np.frombuffer(bytes(self._held[:size]), np.uint8).reshape(-1, WIDTH).T
        packed = [self._zstd.compress(np.ascontiguousarray(x)) for x in planes]
        self._blocks.append((self._at, size // WIDTH, [len(x) for x in packed]))
        self._write(b"".join(packed))
        del self._held[:size]

    def finish(self) -> None:
        if self._held:
            self._flush(len(self._held))
        index = self._at
        self._write(np.array(self._blocks, BLOCK).tobytes())
        table = self._at
        self._write(self._zstd.compress(np.array(self._docs, DOCUMENT).tobytes()))
        self._stream.write(TRAILER.pack(index, table, self._at, self.ids, MAGIC))


class PlaneReader:
    """Reads a file of :class:`PlaneWriter` from a seekable binary stream."""

    def __init__(self, stream):
        self._stream, self._zstd = stream, zstandard.ZstdDecompressor()
        stream.seek(stream.size() - TRAILER.size)
        index, table, end, self.ids, magic = TRAILER.unpack(stream.read(TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a file of id planes")
        stream.seek(index)
        self.blocks = np.frombuffer(stream.read(table - index), BLOCK)
        self.documents = np.frombuffer(self._zstd.decompress(stream.read(end - table)), DOCUMENT)

    def block(self, number: int) -> bytes:
        """The ids of one block."""
        block = self.blocks[number]
        self._stream.seek(int(block["offset"]))
        planes = [np.frombuffer(self._zstd.decompress(self._stream.read(int(n))), np.uint8) for n in block["planes"]]
        return np.stack(planes, 1).tobytes()

    def __iter__(self) -> Iterator[tuple[int | None, int, bytes]]:
        """Each document's id, its start in the file and its ids."""
        held, at, number, start = b"", 0, 0, 0
        for doc_id, known, ids in self.documents.tolist():
            parts, missing = [], ids * WIDTH
            while missing:
                if at == len(held):
                    held, at, number = self.block(number), 0, number + 1
                parts.append(held[at : at + missing])
                at += len(parts[-1])
                missing -= len(parts[-1])
            yield doc_id if known else None, start, b"".join(parts)
            start += ids


def _write(folder: str, vocabulary: str, end_id: int, block_ids: int):
    end = end_id.to_bytes(WIDTH, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A name of its own: what a lost or repeated task leaves is never listed, so never read.
        files, home = file_system(folder)
        path = f"{folder}/{uuid.uuid4().hex}.planes"
        writer = stream = None
        for batch in batches:
            for first, texts in text_blocks(batch.column("text")):
                if writer is None:
                    files.create_dir(home, recursive=True)
                    stream = files.open_output_stream(file_system(path)[1])
                    writer = PlaneWriter(stream, block_ids)
                doc_ids = batch.column("doc_id").slice(first, len(texts)).to_pylist()
                for doc_id, ids in zip(doc_ids, encoder(vocabulary).encode(texts.to_pylist())):
                    writer.add(doc_id, ids + end)
        if writer:
            writer.finish()
            stream.close()
            yield pa.record_batch([[TaskContext.get().partitionId()], [path], [writer.ids]], ["part", "path", "ids"])
    return run


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def out(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["doc_id", "start", "n_tokens", "ids"])

    for batch in batches:
        for path, base in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            files, name = file_system(path)
            rows, held = [], 0
            with files.open_input_file(name) as stream:
                for doc_id, start, ids in PlaneReader(stream):
                    rows.append((doc_id, base + start, len(ids) // WIDTH, ids))
                    held += len(ids)
                    if held > 1 << 22:
                        yield out(rows)
                        rows, held = [], 0
            if rows:
                yield out(rows)


def write_ids(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = 0, block_ids: int = 1 << 16) -> DataFrame:
    """Encode all texts and write their ids to files in ``folder``, in ascending order of ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each
    text's ids end with ``end_id``; a null text counts as empty. Rows without a
    ``doc_id`` come first; rows with the same one stand in the order of their
    text's hash. Returns the stored list of files: ``path``, ``ids`` and
    ``start`` (ids in the files before it). ``folder`` must be one that all
    executors share.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    files = saved(ordered.mapInArrow(_write(folder, vocabulary_path(vocabulary), end_id, block_ids), "part long, path string, ids long"), "id-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "ids", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))


def read_ids(files: DataFrame) -> DataFrame:
    """The documents in files that :func:`write_ids` lists: ``doc_id``, ``start``, ``n_tokens`` and ``ids``."""
    return files.repartition(max(1, files.count())).mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary")


def stored_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' ids written as byte planes and read back, with a checksum instead of the ids."""
    files = write_ids(spark.read.parquet(f"{folder}/documents.parquet"), new_folder(spark, "id-planes"))
    return read_ids(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
