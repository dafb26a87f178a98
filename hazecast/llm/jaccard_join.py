"""Groups of documents whose word-shingle sets have a high Jaccard similarity.

Candidates come from PartEnum signatures. Sets are put in bands of similar size,
so that two linked sets are in one band or in neighbouring ones, and the number
of shingles in which they can differ is bounded by some ``k``. The shingle
domain is dealt by hash to groups of three parts each. With more than ``k / 2``
groups, two linked sets differ by at most one shingle in some group and so agree
on two of its parts: a signature for each pair of parts makes them meet.
Sets that met are compared by four bits for each part, since no more parts than
shingles can differ, and what is left shingle by shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.common import join_narrow, saved, text_blocks
from hazecast.llm.shingles import mix, shingle_sets

#: Members that one task compares with each other; larger groups are compared block by block.
BLOCK_MEMBERS = 4096
#: Members of a larger group that every one of its blocks holds, so that blocks of one family are linked.
PIVOTS = 64
#: Contents of a signature below which unrelated sets often agree by chance.
FEW_SHINGLES = 2


class Bands:
    """Size bands for a similarity of ``percent`` / 100, with the groups that each needs."""

    def __init__(self, percent: int):
        self.percent = percent
        self.last: list[int] = [0]
        self.groups: list[int] = [0]
        self.spare: list[int] = [0]
        self.most: list[int] = [0]

    def _extend(self, size: int) -> None:
        while self.last[-1] < size:
            low = self.last[-1] + 1
            high = low * 100 // self.percent
            k = (100 - self.percent) * 2 * high // (100 + self.percent)
            least = k // 2 + 1
            spare = 0
            for more in range(1, least):
                # With `more` groups too many, as many groups may hold a nearly empty signature.
                mean = 2 * low / (3 * (least + more))
                few = (least + more) * min(1.0, 3 * math.exp(-mean) * (1 + mean))
                if few + 2 * math.sqrt(few) <= more:
                    spare = more
                    break
            self.last.append(high)
            self.most.append(k)
            self.groups.append(least + spare if k else 0)
            self.spare.append(spare)

    def reach(self, band: int) -> None:
        while len(self.last) <= band:
            self._extend(self.last[-1] + 1)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        self._extend(int(sizes.max(initial=0)))
        self._extend(self.last[-1] + 1)
        return np.searchsorted(self.last, sizes)


def _parts(values: np.ndarray, bounds: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number and hash of each set's shingles in each part of its groups, and where each set's parts begin."""
    sizes = np.diff(bounds)
    begin = np.concatenate([[0], np.cumsum(3 * groups)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    used = groups[owner] > 0
    owner, value = owner[used], values[used]
    slot = begin[owner] + (value % (3 * groups[owner]).astype(np.uint64)).astype(np.int64)
    sums = np.zeros(begin[-1], np.uint64)
    np.add.at(sums, slot, mix(value ^ np.uint64(0xA5A5A5A55A5A5A5A)))
    return np.bincount(slot, minlength=begin[-1]), sums, begin


def signatures(values: np.ndarray, bounds: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set for its own band and for the next one; with the set's position.

    A band whose sets must be equal to be linked needs none. The lowest bit tells
    odd bands from even ones, and so which of the two a signature is for.
    """
    sizes = np.diff(bounds)
    band = bands.of(sizes)
    found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for at in (band, band + 1):
        groups = np.asarray(bands.groups)[at] * (sizes > 0)
        spare = np.asarray(bands.spare)[at]
        if not groups.any():
            continue
        held, sums, _ = _parts(values, bounds, groups)
        held, sums = held.reshape(-1, 3), sums.reshape(-1, 3)
        few = held.sum(1, keepdims=True) - held < FEW_SHINGLES
        first = np.concatenate([[0], np.cumsum(groups)])
        of_set = np.repeat(np.arange(len(sizes)), groups)
        # A set leaves out its nearly empty signatures where another is sure to be shared.
        groups_with_few = np.bincount(of_set, few.any(1), len(sizes))
        keep = ~few | (groups_with_few > spare)[of_set][:, None]
        place = (np.arange(len(of_set)) - first[of_set])[:, None] * 3 + np.arange(3)
        salt = mix(at[of_set].astype(np.uint64)[:, None] * np.uint64(1 << 32) + place.astype(np.uint64) + np.uint64(1))
        signature = mix((sums.sum(1, keepdims=True, dtype=np.uint64) - sums) ^ salt) >> np.uint64(1) << np.uint64(1)
        found.append((signature | (at[of_set] & 1).astype(np.uint64)[:, None])[keep])
        owners.append(np.broadcast_to(of_set[:, None], keep.shape)[keep])
    return np.concatenate(found), np.concatenate(owners)


def sketch(parts: np.ndarray) -> bytes:
    """Four bits of each part's hash."""
    high = (parts >> np.uint64(60)).astype(np.uint8)
    high = np.append(high, np.zeros(len(high) % 2, np.uint8))
    return (high[::2] << 4 | high[1::2]).tobytes()


def close_sets(sketches: list[bytes], upper: np.ndarray, most: int) -> np.ndarray:
    """Which sets that met for one band have another one that differs from them in at most ``most`` parts.

    Sets of the band below, which are not ``upper``, are not compared with each other: they meet for their own band too.
    """
    packed = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
    parts = np.concatenate([packed >> 4, packed & 15], 1)
    close = np.zeros(len(parts), bool)
    right = np.flatnonzero(upper)

    def compare(rows: np.ndarray, others: np.ndarray) -> None:
        step = max(1, (1 << 24) // max(1, len(others) * parts.shape[1]))
        for at in range(0, len(rows), step):
            some = rows[at : at + step]
            near = (parts[some, None] != parts[others]).sum(2) <= most
            near &= some[:, None] != others
            close[some] |= near.any(1)
            close[others] |= near.any(0)

    # In a family of near copies most sets are close to one of a few; only the others are compared with all.
    compare(np.arange(len(parts)), right[:: max(1, len(right) // 16)])
    compare(np.flatnonzero(~close & upper), np.arange(len(parts)))
    compare(np.flatnonzero(~close & ~upper), right)
    return close


def _set_keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set; equal sets have equal keys."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values + np.uint64(7)), out=sums[1:])
    return mix((sums[bounds[1:]] - sums[bounds[:-1]]) ^ mix(np.diff(bounds).astype(np.uint64))).view(np.int64)


def _measure(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column("text")):
                values, bounds = shingle_sets(texts, width)
                yield pa.record_batch([*(batch.column(x).slice(first, len(texts)) for x in ("doc_id", "row_key")), pa.array(np.diff(bounds)),
                                       pa.array(_set_keys(values, bounds))], ["doc_id", "row_key", "n_shingles", "set_key"])
    return run


def _sign(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in batches:
            for _, texts in text_blocks(batch.column("text")):
                values, bounds = shingle_sets(texts, width)
                signature, owner = signatures(values, bounds, bands)
                yield pa.record_batch([pa.array(signature.view(np.int64)), pa.array(_set_keys(values, bounds)[owner])],
                                      ["signature", "set_key"])
    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in the order of their signatures: each set with the first set of the same signature, if they differ, and the signature's last bit."""
    last, hub = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        signature, key = (batch.column(i).to_numpy() for i in range(2))
        new = np.ones(len(key), bool)
        new[1:] = signature[1:] != signature[:-1]
        new[0] = signature[0] != last
        start = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
        hubs = np.where(start < 0, hub, key[start])
        last, hub = signature[-1], hubs[-1]
        other = hubs != key
        pairs = np.stack([hubs[other], signature[other] & 1], 1)
        pairs = np.unique(np.concatenate([np.column_stack([pairs, x]) for x in (key[other], hubs[other])]), axis=0)
        yield pa.record_batch([pa.array(pairs[:, k]) for k in range(3)], ["hub", "odd", "set_key"])


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_blocks(batch.column("text")):
                values, bounds = shingle_sets(texts, width)
                yield pa.record_batch([pa.array(_set_keys(values, bounds)),
                                       pa.array([values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                                      ["set_key", "shingles"])
    return run


def _sketches(width: int, percent: int):
    """Each set's sketch for its own band and for the next one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in batches:
            for _, texts in text_blocks(batch.column("text")):
                values, bounds = shingle_sets(texts, width)
                band, keys = bands.of(np.diff(bounds)), pa.array(_set_keys(values, bounds))
                for at in (band, band + 1):
                    _, sums, begin = _parts(values, bounds, np.asarray(bands.groups)[at])
                    held = pa.array([sketch(sums[a:b]) for a, b in zip(begin, begin[1:])], pa.binary())
                    yield pa.record_batch([keys, pa.array(at & 1, pa.int64()), pa.array(at, pa.int64()), pa.array(at == band), held],
                                          ["set_key", "odd", "band", "upper", "sketch"])
    return run


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever the linked pairs among ``sets`` connect: at most one fewer than there are sets.

    Sets are compared one with all others, through the sets that hold each
    shingle. Those already connected with the most central set need no
    comparison of their own: the other side of each of their links makes it.
    """
    sizes = np.array([len(x) for x in sets])
    order = np.argsort(np.concatenate(sets), kind="stable")
    owner = np.repeat(np.arange(len(sets)), sizes)[order]
    value = np.concatenate(sets)[order]
    edge = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1], [True]]))
    run = np.empty(len(value), np.int64)
    run[order] = np.repeat(np.arange(len(edge) - 1), np.diff(edge))
    begins = np.concatenate([[0], np.cumsum(sizes)])
    shared = np.diff(edge)
    central = int(np.argmax([shared[run[a:b]].sum() / max(b - a, 1) for a, b in zip(begins, begins[1:])]))
    part = np.arange(len(sets))
    links = []
    for x in [central, *range(len(sets))]:
        if x != central and part[x] == part[central] or not sizes[x] or (x == central and links):
            continue
        runs = run[begins[x] : begins[x + 1]]
        runs = runs[shared[runs] > 1]
        length = shared[runs]
        at = np.repeat(edge[runs] - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
        both = np.bincount(owner[at], minlength=len(sets))
        for y in np.flatnonzero((100 * both >= percent * (sizes + sizes[x] - both)) & (part != part[x])):
            if part[y] != part[x]:
                links.append((x, int(y)))
                part[part == part[y]] = part[x]
    return links


def _by_group(batches: Iterator[pa.RecordBatch], keys: int = 3) -> Iterator[tuple[tuple, list[tuple]]]:
    """The rows of each group, told by the first ``keys`` columns, from rows in the order of their groups."""
    group, held = None, []
    for batch in batches:
        for row in zip(*(x.to_pylist() for x in batch.columns)):
            if row[:keys] != group:
                if len(held) > 1:
                    yield group, held
                group, held = row[:keys], []
            held.append(row[keys:])
    if len(held) > 1:
        yield group, held


def _keep_close(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for (hub, band, i, j), rows in _by_group(batches, 4):
            keys, upper, sketches = zip(*rows)
            bands.reach(band)
            keep = np.array(keys)[close_sets(sketches, np.array(upper), bands.most[band])]
            yield pa.record_batch([*(pa.array(np.full(len(keep), x), pa.int64()) for x in (hub, i, j)), pa.array(keep, pa.int64())], ["hub", "i", "j", "set_key"])
    return run


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by_group(batches):
            held = dict(rows)  # copies of a set may come twice
            names, sets = list(held), [np.frombuffer(x, np.uint64) for x in held.values()]
            found = linked_pairs(sets, percent) if len(sets) > 1 else []
            yield pa.record_batch([pa.array([names[a] for a, _ in found], pa.int64()), pa.array([names[b] for _, b in found], pa.int64())], ["a", "b"])
    return run


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (a, b: long), as ``node, component``.

    Alternates between linking a node's larger neighbours and its smaller ones
    to the smallest, until nothing changes; every round is a table in the shared
    folder. Nodes without an edge do not appear.
    """
    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def star(rows: DataFrame, larger: bool) -> DataFrame:
        # a > b in every row; each node's edges go to the smallest of its neighbours and itself.
        around = rows.union(rows.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else rows
        least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        joined = around.join(least, "a")
        moved = joined.where("b > a" if larger else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            moved = moved.union(least.select("a", F.col("least").alias("b")))
        return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    rows = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = state(rows)
    while before[0]:
        rows = saved(star(star(rows, True), False), "edges")
        after = state(rows)
        if after == before:
            break
        before = after
    return rows.select(F.col("a").alias("node"), F.col("b").alias("component")).union(rows.select("b", "b").distinct())


def first_blocks(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each group's sets in blocks of up to about BLOCK_MEMBERS; those of a larger group share some PIVOTS sets."""
    blocks = F.ceil(F.col("size") / BLOCK_MEMBERS).cast("long")
    own = F.pmod("set_key", blocks)
    pivot = (blocks > 1) & (F.pmod(F.xxhash64("set_key"), F.col("size")) < PIVOTS)
    held = F.when(pivot, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(own))
    return members.join(sizes, ["hub", "odd"]).select("hub", "odd", F.explode(held).alias("i"), "set_key").withColumn("j", F.col("i"))


def other_blocks(members: DataFrame, of_set: DataFrame) -> DataFrame:
    """Blocks in which the sets outside their group's largest component meet all others of the group.

    Sets that are already connected need no comparison with each other, so a large
    family of near copies costs no more than its few unconnected sets ask for.
    """
    group = ["hub", "odd"]
    known = members.join(of_set.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    parts = known.groupBy(*group, "component").agg(F.count("*").alias("n"))
    main = parts.groupBy(*group).agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("size"))
    outside = F.ceil((F.col("size") - F.col("main.n")) / BLOCK_MEMBERS).cast("long")
    inside = F.ceil(F.col("main.n") / BLOCK_MEMBERS).cast("long")
    main = main.select(*group, F.col("main.component").alias("largest"), outside.alias("outside"), inside.alias("inside")).where("outside > 0")
    settled = F.col("component") == F.col("largest")
    return (
        known.join(main, group)
        .withColumn("own", F.when(settled, F.col("outside") + F.pmod("set_key", "inside")).otherwise(F.pmod("set_key", "outside")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("outside") + F.when(settled, 0).otherwise(F.col("inside")) - 1)))
        .select("hub", "odd", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_key")
    )


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Connected groups of documents linked by a shingle similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    runs of non-white-space with A-Z as a-z. Returns one row per document:
    ``doc_id``, ``n_shingles`` (size of its set) and ``component_id`` (the
    smallest ``doc_id`` of its group, itself included). A text of fewer words
    than ``width`` counts as one shingle; null, empty and blank texts have an
    empty set, link with nothing and form their own group. Repeated rows are
    returned as often as they come. Rows without a ``doc_id`` take part; a group
    of such rows alone has a null ``component_id``.

    Texts are read four times and never shuffled unless the ids that select
    them outgrow a broadcast; those without an id are shuffled once. Equal sets, however many, count as one set;
    64-bit hashes stand for shingles and for whole sets.
    """
    # Texts without an id are told by their hash.
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row_key"), "text")
    measured = saved(texts.mapInArrow(_measure(width), "doc_id long, row_key long, n_shingles long, set_key long"), "sets")
    filled = measured.where("n_shingles > 0")
    # One row of each group of equal sets goes on; the others are told by their ids.
    first = filled.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
    copies = saved(filled.join(first.where("rows > 1"), "set_key").where("doc_id <> first").select("doc_id").distinct(), "copies")
    unnamed = saved(texts.where("doc_id is null").distinct(), "unnamed")
    single = join_narrow(texts.where("doc_id is not null"), copies, "doc_id", "left_anti").unionByName(unnamed)
    signed = single.select("text").mapInArrow(_sign(width, percent), "signature long, set_key long")
    together = signed.repartition("signature").sortWithinPartitions("signature", "set_key")
    members = saved(together.mapInArrow(_meet, "hub long, odd long, set_key long").distinct(), "members")

    def texts_of(keys: DataFrame) -> DataFrame:
        """One text of each set in ``keys``."""
        own = filled.join(keys.select("set_key").distinct(), "set_key", "left_semi").groupBy("set_key").agg(F.coalesce(F.min("doc_id"), F.min("row_key")).alias("row_key"))
        return join_narrow(single, saved(own.select("row_key").distinct(), "wanted"), "row_key").select("text")

    def in_groups(rows: DataFrame, *groups: str) -> DataFrame:
        return rows.repartition(*groups).sortWithinPartitions(*groups)

    def links(placed: DataFrame) -> DataFrame:
        """Links that connect what the linked sets within each block (hub, odd, i, j) connect."""
        sketches = texts_of(placed).mapInArrow(_sketches(width, percent), "set_key long, odd long, band long, upper boolean, sketch binary")
        sketched = placed.join(sketches, ["set_key", "odd"]).select("hub", "band", "i", "j", "set_key", "upper", "sketch")
        close = saved(in_groups(sketched, "hub", "band", "i", "j").mapInArrow(_keep_close(percent), "hub long, i long, j long, set_key long").distinct(), "close")
        sets = texts_of(close).mapInArrow(_sets(width), "set_key long, shingles binary")
        return in_groups(close.join(sets, "set_key").select("hub", "i", "j", "set_key", "shingles"), "hub", "i", "j").mapInArrow(_compare(percent), "a long, b long")

    sizes = saved(members.groupBy("hub", "odd").agg(F.count("*").alias("size")), "sizes")
    of_set = saved(components(links(first_blocks(members, sizes))), "components")
    large = sizes.where(F.col("size") > BLOCK_MEMBERS)
    if not large.isEmpty():
        rest = saved(other_blocks(members.join(large, ["hub", "odd"]), of_set), "blocks")
        of_set = saved(components(of_set.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links(rest))), "components")
    smallest = (
        first.join(of_set, first.set_key == of_set.node, "left")
        .select("set_key", "first", F.coalesce("component", "set_key").alias("component"))
    )
    ids = smallest.groupBy("component").agg(F.min("first").alias("component_id"))
    named = saved(smallest.join(ids, "component").select("set_key", "component_id"), "groups")
    return (
        measured.withColumn("set_key", F.when(F.col("n_shingles") > 0, F.col("set_key")))
        .join(named, "set_key", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest ``doc_id`` stays.

    Rows keep all their columns. Documents without words or without a ``doc_id``
    stay; of rows repeated under one ``doc_id``, one stays.
    """
    groups = similar_groups(docs, width, percent)
    dropped = saved(groups.where("doc_id <> component_id").select("doc_id").distinct(), "dropped")
    kept = join_narrow(docs, dropped, "doc_id", "left_anti")
    repeated = saved(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    once = join_narrow(kept, repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return join_narrow(kept, repeated, "doc_id", "left_anti").unionByName(once)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the documents whose sets of three-word shingles have a similarity of 0.9 or more."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=90)
