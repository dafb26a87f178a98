"""Compact codes for vectors: each part is named by its nearest entry in a learnt codebook.

All arithmetic is on whole numbers. Parts and entries go through a Walsh-Hadamard
transform, which multiplies squared distances by its size and gathers slow
changes in its first coefficients. Squared differences are added up in that
order, and an entry is left out as soon as its sum exceeds the distance of
another one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.common import join_narrow, saved

SCALE = 1024
#: Parts compared with all entries at a time, and coefficients that all entries are compared by.
BLOCK_ROWS, FIRST_COEFFICIENTS = 2048, 4


def padded(length: int) -> int:
    """The smallest power of two that holds ``length`` components."""
    return 1 << max(length - 1, 0).bit_length()


def _walsh(rows: np.ndarray) -> np.ndarray:
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), size)
        half *= 2
    return rows


@lru_cache
def _by_sign_changes(size: int) -> np.ndarray:
    waves = _walsh(np.eye(size, dtype=np.int64))
    return np.argsort((waves[:, 1:] != waves[:, :-1]).sum(1))


def coefficients(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, padded with zeros, from the fewest sign changes to the most."""
    size = padded(parts.shape[1])
    rows = np.zeros((len(parts), size), np.int64)
    rows[:, : parts.shape[1]] = parts
    return _walsh(rows)[:, _by_sign_changes(size)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each row, the first of equally near ones, and its squared distance."""
    left, right = coefficients(parts), coefficients(entries)
    size = right.shape[1]
    reach = 2 * max(int(np.abs(x).max(initial=0)) for x in (left, right))
    if size * reach * reach < 1 << 31:
        left, right = left.astype(np.int32), right.astype(np.int32)
    nearest, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for at in range(0, len(parts), BLOCK_ROWS):
        block = left[at : at + BLOCK_ROWS]
        sums = np.zeros((len(block), len(right)), left.dtype)
        for k in range(min(FIRST_COEFFICIENTS, size)):
            step = block[:, k, None] - right[:, k]
            sums += step * step
        likely = block - right[sums.argmin(1)]
        limit = (likely * likely).sum(1, dtype=left.dtype)
        row, entry = np.nonzero(sums <= limit[:, None])
        total, done = sums[row, entry], FIRST_COEFFICIENTS
        while done < size:
            step = block[row, done : 2 * done] - right[entry, done : 2 * done]
            total = total + (step * step).sum(1, dtype=left.dtype)
            done *= 2
            near = total <= limit[row]
            row, entry, total = row[near], entry[near], total[near]
        order = np.lexsort((entry, total, row))
        first = order[np.searchsorted(row[order], np.arange(len(block)))]
        nearest[at : at + len(block)], distance[at : at + len(block)] = entry[first], total[first] // size
    return nearest, distance


def _parts(batch: pa.RecordBatch, parts: int, length: int) -> Iterator[np.ndarray]:
    """Each part of all vectors of a batch; missing components at the end are zeros."""
    vectors = batch.column("components")
    sizes = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(vectors), parts * length), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return (rows[:, k * length : (k + 1) * length] for k in range(parts))


def _totals(codebooks: np.ndarray):
    """Number and sum of the parts that are nearest to each entry, for all rows of a task."""
    parts, entries, length = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for k, rows in enumerate(_parts(batch, parts, length)):
                nearest, _ = nearest_entries(rows, codebooks[k])
                counts[k] += np.bincount(nearest, minlength=entries)
                np.add.at(sums[k], nearest, rows)
        part, entry = np.nonzero(counts)
        used = pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))
        yield pa.record_batch([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), used], ["part", "entry", "rows", "sums"])
    return run


def _codes(codebooks: np.ndarray):
    parts, _, length = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = [nearest_entries(rows, codebooks[k]) for k, rows in enumerate(_parts(batch, parts, length))]
            text = np.stack([x for x, _ in named], 1).astype(np.uint8).tobytes().hex()
            codes = [text[at : at + 2 * parts] for at in range(0, len(text), 2 * parts)]
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(sum(x for _, x in named))],
                                  ["vec_id", "label", "code", "error"])
    return run


def coded(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """A code for each vector in ``vectors`` (``vec_id``, ``embedding``, ``label``), from codebooks fitted to all of them.

    Components become ``floor(1024 * x)``. The codebook of each part starts with
    the vectors of the smallest ids; each round names the nearest entry of every
    part and moves each entry to the mean of its parts, rounded down. At most
    256 entries fit the two hexadecimal digits that each takes in ``code``.

    Vectors that are null or hold a null, NaN or infinite component are left out;
    repeated rows count and are returned as often as they come; an empty table
    gives an empty result. Vectors shorter than the longest one, and lengths that
    the number of parts does not divide, are filled up with zeros. Components so
    large that sums could overflow (65,536 for parts of 16) count as that limit.

    Returns ``vec_id``, ``code``, ``error`` (squared distance to the named
    entries), ``label_error`` (its sum over all vectors of the same label, nulls
    together) and ``codebooks_sha256``. Only codebooks, whose size does not depend
    on the number of vectors, pass through the driver.
    """
    usable = vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    length = -(-longest // parts)
    most = (1 << 30) // padded(length)
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(most))), F.lit(-float(most)))).cast("int"))
    kept = saved(usable.select(F.col("vec_id").cast("long"), "label", whole.alias("components")), "components")
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "components").limit(entries).select("components").collect()
    start = np.zeros((len(first), parts * length), np.int64)
    for row, (components,) in zip(start, first):
        row[: len(components)] = components
    codebooks = np.ascontiguousarray(start.reshape(len(first), parts, length).swapaxes(0, 1))
    for _ in range(rounds):
        totals = kept.mapInArrow(_totals(codebooks), "part long, entry long, rows long, sums array<long>")
        by_place = totals.select("part", "entry", "rows", F.posexplode("sums").alias("place", "value")).groupBy("part", "entry", "place")
        codebooks = codebooks.copy()
        for part, entry, place, rows, value in by_place.agg(F.sum("rows"), F.sum("value")).collect():
            codebooks[part, entry, place] = value // rows
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    label = kept.schema["label"].dataType.simpleString()
    codes = saved(kept.mapInArrow(_codes(codebooks), f"vec_id long, label {label}, code string, error long"), "codes")
    by_label = saved(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label_errors")
    return join_narrow(codes, by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of four bytes for all embeddings."""
    return coded(spark.read.parquet(f"{folder}/embeddings.parquet"))
