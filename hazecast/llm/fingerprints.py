"""Near duplicates by SimHash: fingerprints that differ in few bits, found through BK-trees.

Fingerprints are cut into blocks. Two that differ in at most ``radius`` bits
agree on all blocks but ``radius``, so they meet in a shard of fingerprints that
agree on those. Each shard has a BK-tree, in which a node's children are keyed by
their distance to it, and every fingerprint of the shard follows only the edges
within the radius of its own distance. A shard leaves so few bits free that its
tree fits in a task however many documents there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.common import join_narrow, saved
from hazecast.llm.jaccard_join import components

BITS = 64
#: Blocks of a fingerprint; with a radius of 2, a shard's fingerprints differ in 16 bits only.
BLOCKS = 8
#: Bytes of a long text that are cut into words at a time.
PIECE_BYTES = 1 << 20
#: Fingerprints that search their trees at a time.
QUERY_ROWS = 1024
SEED = 42
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def shingles(text: bytes, width: int) -> Iterator[list[bytes]]:
    """All runs of ``width`` words of a text, A-Z as a-z, piece by piece; the whole sequence where there are fewer words."""
    at, words, whole = 0, [], False
    while at < len(text):
        cut = _SPACE.search(text, at + PIECE_BYTES)
        end = cut.end() if cut else len(text)
        words += text[at:end].lower().split()
        at = end
        if len(words) >= width:
            whole = True
            yield [b" ".join(x) for x in zip(*(words[k:] for k in range(width)))]
            words = words[len(words) - width + 1 :]
    if words and not whole:
        yield [b" ".join(words)]


def fingerprint(text: bytes, width: int = 3) -> int:
    """Each bit is 1 if more than half the hashes of the text's shingles have it; 0 without words."""
    ones, hashes = np.zeros(BITS, np.int64), 0
    for some in shingles(text, width):
        values = np.fromiter((xxhash.xxh64_intdigest(x, SEED) for x in some), "<u8", len(some))
        hashes += len(values)
        for part in np.array_split(values, len(values) // 4096 + 1):
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > hashes, bitorder="little").view("<u8")[0])


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(x.as_py() or b"", width) for x in batch.column("text").cast(pa.large_binary())]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.array(values, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])
    return run


def grow_trees(shard: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A BK-tree for each run of equal ``shard``, whose first row is its root.

    Returns the edges as ``parent row * (BITS + 1) + distance`` in ascending order, with the child row of each.
    """
    group, rows = -shard - 1, np.arange(len(values))  # negative: roots have no parent
    edges, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(rows):
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        edges.append(group[first])
        children.append(rows[first])
        node = np.repeat(rows[first], np.diff(np.append(first, len(rows))))
        below = np.ones(len(rows), bool)
        below[first] = False
        rows, node = rows[below], node[below]
        group = node * (BITS + 1) + np.bitwise_count(values[rows] ^ values[node])
        order = np.argsort(group, kind="stable")
        rows, group = rows[order], group[order]
    edge, child = np.concatenate(edges), np.concatenate(children)
    order = np.argsort(edge)
    return edge[order], child[order]


def search_trees(root: np.ndarray, values: np.ndarray, edge: np.ndarray, child: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of different rows of a tree that differ in at most ``radius`` bits; ``root`` is each row's root."""
    found = [(np.zeros(0, np.int64),) * 2]
    for at in range(0, len(values), QUERY_ROWS):
        query = np.arange(at, min(at + QUERY_ROWS, len(values)))
        node = root[query]
        while len(query):
            apart = np.bitwise_count(values[query] ^ values[node]).astype(np.int64)
            hit = (apart <= radius) & (query != node)
            found.append((query[hit], node[hit]))
            low = np.searchsorted(edge, node * (BITS + 1) + np.maximum(apart - radius, 0))
            high = np.searchsorted(edge, node * (BITS + 1) + np.minimum(apart + radius, BITS), "right")
            ways = high - low
            query = np.repeat(query, ways)
            node = child[np.repeat(high - np.cumsum(ways), ways) + np.arange(len(query))]
    return tuple(np.concatenate(x) for x in zip(*found))


def smallest_linked(rows: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each row reaches through the links, which hold both directions."""
    least = np.arange(rows)
    while True:
        before = least
        least = least.copy()
        np.minimum.at(least, a, before[b])
        least = least[least]
        if (least == before).all():
            return least


def _links(radius: int):
    """From fingerprints in the order of their shards: each one with the first that it is connected with in its shard."""
    def in_shards(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        new = np.concatenate([[True], (keys[1:] != keys[:-1]).any(1)])[: len(keys)]
        start = np.flatnonzero(new)
        shared = np.repeat(np.diff(np.append(start, len(keys))) > 1, np.diff(np.append(start, len(keys))))
        shard, values = np.cumsum(new)[shared], values[shared]
        root = np.searchsorted(shard, shard)
        links = search_trees(root, values, *grow_trees(shard, values), radius)
        least = smallest_linked(len(values), *links)
        linked = least != np.arange(len(values))
        return pa.record_batch([pa.array(x.view(np.int64)) for x in (values[linked], values[least[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros((0, 2), np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            blocks, held, own = (x.to_numpy() for x in batch.columns)
            keys = np.concatenate([keys, np.stack([blocks, held], 1)])
            values = np.concatenate([values, own.view(np.uint64)])
            if len(keys):
                last = int(np.argmax((keys == keys[-1]).all(1)))  # this shard may go on
                yield in_shards(keys[:last], values[:last])
                keys, values = keys[last:], values[last:]
        yield in_shards(keys, values)
    return run


def _shards(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint once for every choice of ``radius`` blocks in which it may differ from others."""
    size = BITS // BLOCKS
    masks = [sum(((1 << size) - 1) << size * k for k in range(BLOCKS) if k not in free) for free in combinations(range(BLOCKS), radius)]
    held = [F.struct(F.lit(i).cast("long").alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("held")) for i, m in enumerate(masks)]
    return fingerprints.select(F.inline(F.array(*held)), "fingerprint")


def fingerprint_groups(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """Connected groups of documents whose fingerprints differ in at most ``radius`` bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A text of
    fewer words than ``width`` counts as one shingle; null, empty and blank texts
    have the fingerprint zero and are linked like any other. Repeated rows are
    returned as often as they come. Rows without a ``doc_id`` take part; a group of
    such rows alone has a null ``component_id``.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``
    (the smallest ``doc_id`` of the group). Texts are read once and not shuffled,
    and equal fingerprints count as one.
    """
    columns = docs.select(F.col("doc_id").cast("long"), "text")
    measured = saved(columns.mapInArrow(_fingerprints(width), "doc_id long, fingerprint long"), "fingerprints")
    first = saved(measured.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "different")
    met = _shards(first.select("fingerprint"), radius).repartition("blocks", "held").sortWithinPartitions("blocks", "held", "fingerprint")
    connected = saved(components(met.mapInArrow(_links(radius), "a long, b long")), "components")
    smallest = first.join(connected, first.fingerprint == connected.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    ids = smallest.groupBy("component").agg(F.min("first").alias("component_id"))
    named = saved(smallest.join(ids, "component").select("fingerprint", "component_id"), "groups")
    return join_narrow(measured, named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the documents by fingerprints of three-word shingles that differ in at most two bits."""
    return fingerprint_groups(spark.read.parquet(f"{folder}/documents.parquet"))
