"""Training sequences of power-of-two lengths, each from one document.

Every document's ids are cut into full-length pieces and one piece for each
binary digit of the rest. A piece is a sequence of its own: nothing is padded
and no sequence crosses documents. Sequences of one length form a bucket, which
a trainer can batch without padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.common import text_blocks
from hazecast.llm.tokens import encoder, vocabulary_path

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def binary_lengths(n: int, longest: int) -> list[int]:
    """Lengths that add up to ``n``: as many of ``longest`` as fit, then falling powers of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def _cut(vocabulary: str, end_id: int, longest: int):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        made = [0] * longest.bit_length()
        for batch in batches:
            for first, texts in text_blocks(batch.column("text")):
                doc_ids = batch.column("doc_id").slice(first, len(texts)).to_pylist()
                rows = []
                for doc_id, ids in zip(doc_ids, encoder(vocabulary).encode(texts.to_pylist())):
                    ids += end
                    start, tokens = 0, len(ids) // 4
                    for length in binary_lengths(tokens, longest):
                        bucket = length.bit_length() - 1
                        # Bucket, task, and the sequence's place among the task's own of that bucket.
                        sequence = bucket << 58 | task << 33 | made[bucket]
                        made[bucket] += 1
                        rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], tokens, sequence, 0))
                        start += length
                yield pa.record_batch([pa.array(x, pa.binary() if i == 3 else pa.int64()) for i, x in enumerate(zip(*rows))],
                                      ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return run


def binary_pieces(docs: DataFrame, vocabulary: str | None = None, end_id: int = 1, longest: int = 2048) -> DataFrame:
    """Cut each document's token ids into sequences whose lengths are powers of two.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A text's
    ids end with ``end_id``, so a null or empty text gives one piece of one id.
    ``longest`` must be a power of two, up to 2**30. Returns one row per piece:
    ``doc_id``, ``start`` (ids of the document before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (0: a piece fills its sequence). Sequence ids ascend with the
    bucket, so their order keeps equal lengths together. Repeated rows give
    pieces each. No row is shuffled.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_cut(vocabulary_path(vocabulary), end_id, longest), SCHEMA)


def write_buckets(pieces: DataFrame, folder: str) -> None:
    """Write pieces as one folder for each length, ready to be batched without padding."""
    pieces.write.partitionBy("length").parquet(folder)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 2048 ids, with a checksum instead of the ids."""
    pieces = binary_pieces(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
