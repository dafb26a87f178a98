"""Nearest neighbours by cosine, through low-dimensional random projections.

Sums of Gaussian multiples of a vector's components are few, yet their squared
distances are those of the vectors times a chi-square variable. A kd-tree over
them yields candidates in the order of their projected distance. The search
checks these against the vectors themselves and stops once a nearer vector would,
with the wanted probability, already have come.

The upper levels of the tree deal the vectors to cells, each one task's work. A
query first searches the cell it falls into. What it finds there tells which other
cells the stopping test still asks for, and only these are searched as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.llm.common import saved

LEAF_ROWS = 64
#: What rounding may add to the squared distance of equal vectors.
ROUNDING = 1e-12
#: Most vectors and queries that a task is meant to hold.
INDEX_ROWS, QUERY_ROWS = 8192, 1024
#: Most cells, and vectors whose projections are collected to lay them out. Past CELLS * INDEX_ROWS vectors, a cell is shared by several tasks.
CELLS, SAMPLE_ROWS = 4096, 131_072


def chi_square_quantile(dimensions: int, probability: float) -> float:
    """Wilson and Hilferty's approximation."""
    part = 2 / (9 * dimensions)
    return dimensions * (1 - part + NormalDist().inv_cdf(probability) * part**0.5) ** 3


def kd_leaves(points: np.ndarray, most: int = LEAF_ROWS) -> list[np.ndarray]:
    """Rows of each leaf: halved at the median of the widest dimension until small."""
    leaves, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= most:
            leaves.append(rows)
            continue
        own = points[rows]
        order = np.argpartition(own[:, np.argmax(np.ptp(own, 0))], len(rows) // 2)
        open_ += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def split_tree(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Dimension and border of each inner node of a full kd-tree; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""
    parts, widest, borders = [points], [], []
    for node in range(2**depth - 1):
        own = parts[node]
        widest.append(int(np.argmax(np.ptp(own, 0))) if len(own) else 0)
        borders.append(float(np.median(own[:, widest[-1]])) if len(own) else 0.0)
        low = own[:, widest[-1]] <= borders[-1]
        parts += [own[low], own[~low]]
    return np.array(widest, int), np.array(borders)


def cell_of(points: np.ndarray, tree: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The leaf of ``split_tree`` that each point falls into, from 0."""
    widest, borders = tree
    node = np.zeros(len(points), int)
    while len(borders) and len(node) and node[0] < len(borders):  # all leaves are equally deep
        node = 2 * node + 1 + (points[np.arange(len(points)), widest[node]] > borders[node])
    return node - len(borders)


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box: nothing in the box is nearer."""
    near = np.zeros((len(points), len(low)))
    for d in range(points.shape[1]):
        near += np.maximum(0, np.maximum(low[:, d] - points[:, d, None], points[:, d, None] - high[:, d])) ** 2
    return near


def projected(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    return vectors @ np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], dimensions))


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, dimensions: int, certainty: float, known: np.ndarray | float = -np.inf):
    """Up to ``k`` nearest rows of each query as arrays ``query row, row, cosine``; all vectors have length 1.

    ``known``: a cosine that ``k`` other vectors are known to reach, for each query.
    """
    points, asked = projected(vectors, dimensions), projected(queries, dimensions)
    leaves = kd_leaves(points)
    low, high = (np.array([f(points[x], axis=0) for x in leaves]) for f in (np.min, np.max))
    near = box_distances(asked, low, high)
    order = np.argsort(near, axis=1)
    size = max(map(len, leaves))
    rows = np.full((len(leaves), size), -1)
    for i, x in enumerate(leaves):
        rows[i, : len(x)] = x
    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), -1)
    limit = chi_square_quantile(dimensions, certainty)
    known = np.broadcast_to(known, len(queries))
    active = np.arange(len(queries))
    for step in range(len(leaves)):
        leaf = order[active, step]
        # With the k-th best at squared distance 2 - 2 * cosine, all nearer ones have probably come.
        # Copies of a query's vector are all looked at, as the smallest of their ids rank first.
        active = active[near[active, leaf] <= limit * (np.maximum(0, 2 - 2 * np.maximum(best[active, -1], known[active])) + ROUNDING)]
        if not len(active):
            break
        leaf = order[active, step]
        new = rows[leaf]
        score = np.einsum("qrd,qd->qr", vectors[new], queries[active])
        score[(new < 0) | (ids[new] == query_ids[active, None])] = -np.inf
        score, new = np.concatenate([best[active], score], 1), np.concatenate([found[active], new], 1)
        keep = np.lexsort((np.where(new < 0, np.iinfo(np.int64).max, ids[new]), -score), axis=1)[:, :k]
        best[active], found[active] = np.take_along_axis(score, keep, 1), np.take_along_axis(new, keep, 1)
    query, place = np.nonzero(best > -np.inf)
    return query, found[query, place], best[query, place]


def _unit(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    """Vectors of one length as a matrix of rows of length 1."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = flat.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _project(dimensions: int):
    """Adds the projection of each vector, whatever its length, as the column ``point``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in pc.unique(batch["size"]):
                own = batch.filter(pc.equal(batch["size"], size))
                points = projected(_unit(own["embedding"], len(own)), dimensions)
                lists = pa.ListArray.from_arrays(np.arange(0, points.size + 1, dimensions, dtype=np.int32), points.ravel())
                yield pa.RecordBatch.from_arrays([*own.columns, lists], [*own.schema.names, "point"])
    return run


def _search(k: int, dimensions: int, certainty: float):
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not index.num_rows or not queries.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        (vectors, ids), (asked, asked_ids) = ((_unit(x["embedding"], x.num_rows), x["vec_id"].to_numpy()) for x in (index, queries))
        known, outs = queries["known"].to_numpy(), []
        for at in range(0, len(asked), 128):
            own = slice(at, at + 128)
            query, row, score = search(vectors, ids, asked[own], asked_ids[own], k, dimensions, certainty, known[own])
            outs.append((asked_ids[at + query], ids[row], score))
        return pa.table([np.concatenate(x) for x in zip(*outs)], names)
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, dimensions: int = 12, certainty: float = 0.95) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query: ``query_id, rank, vec_id, score`` (cosine, ranks from 1).

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored.
    Rows without an id, and vectors that are null, zero, or hold a null or
    non-finite component, take no part; vectors of different lengths are not
    compared. A query does not find rows of its own ``vec_id``. Equal cosines
    rank by ``vec_id``. Each true neighbour is found with at least about
    ``certainty``; more ``dimensions`` check fewer vectors at a higher cost each.

    All vectors are indexed; only the borders of the cells come from a sample.
    Of equal vectors, those with the ``k + 1`` smallest ids are searched, as no
    other can be among the ``k`` nearest of any query.
    """
    def usable(rows: DataFrame) -> DataFrame:
        good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
        kept = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(F.col("vec_id").isNotNull() & good)
        return kept.withColumn("size", F.size("embedding"))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        schema = "vec_id long, embedding array<double>, size int, point array<double>"
        return saved(rows.select("vec_id", "embedding", "size").mapInArrow(_project(dimensions), schema), name)

    copy = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    index = stored(usable(vectors).withColumn("copy", copy).where(F.col("copy") <= k + 1), "vectors")
    asked = stored(usable(queries.dropDuplicates(["vec_id"])), "queries")
    rows = index.count()
    depth = min(CELLS, max(1, -(-rows // INDEX_ROWS)) * 2 - 1).bit_length() - 1
    parts = max(1, -(-rows // (CELLS * INDEX_ROWS)))
    sample = index.select("point").sample(min(1.0, SAMPLE_ROWS / max(1, rows)), 1).toArrow()["point"].combine_chunks()
    tree = split_tree(sample.flatten().to_numpy().reshape(-1, dimensions), depth)

    @F.pandas_udf("int")
    def cell(points: pd.Series) -> pd.Series:
        return pd.Series(cell_of(np.array(points.tolist()).reshape(-1, dimensions), tree))

    index = saved(index.withColumn("cell", cell("point")), "cells")
    ends = [f(F.col("point")[d]) for f in (F.min, F.max) for d in range(dimensions)]
    boxes = np.array([list(x) for x in index.groupBy("cell").agg(*ends).collect()]).reshape(-1, 1 + 2 * dimensions)
    cells, low, high = boxes[:, 0].astype(int), boxes[:, 1 : 1 + dimensions], boxes[:, 1 + dimensions :]
    limit = chi_square_quantile(dimensions, certainty)

    @F.pandas_udf("array<int>")
    def other_cells(points: pd.Series, known: pd.Series, home: pd.Series) -> pd.Series:
        near = box_distances(np.array(points.tolist()).reshape(-1, dimensions), low, high)
        open_ = near <= limit * (np.maximum(0, 2 - 2 * known.to_numpy()) + ROUNDING)[:, None]
        return pd.Series([cells[x & (cells != own)] for x, own in zip(open_, home)])

    def found_in(visits: DataFrame) -> DataFrame:
        """The nearest vectors in the cell of each row of ``visits``; many queries of one cell are dealt to several tasks."""
        blocks = visits.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("blocks"))
        left = index.join(F.broadcast(blocks), "cell").select("*", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(parts)).alias("part"), F.explode(F.sequence(F.lit(1), "blocks")).alias("block"))
        right = visits.join(F.broadcast(blocks), "cell").select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), (1 + F.pmod(F.xxhash64("vec_id"), "blocks")).alias("block"))
        names, own = ["size", "cell", "part", "block"], ["vec_id", "embedding"]
        keys = [F.col(x).cast("long").alias(x) for x in names]  # both sides are only dealt alike with equal types
        pairs = left.select(*keys, *own).groupBy(*names).cogroup(right.select(*keys, *own, "known").groupBy(*names))
        return pairs.applyInArrow(_search(k, dimensions, certainty), "query_id long, vec_id long, score double")

    def best(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    asked = asked.withColumn("cell", cell("point")).withColumn("known", F.lit(float("-inf")))
    first = saved(best(found_in(asked)).drop("rank"), "nearest")
    reached = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") == k, F.min("score")).alias("reached"))
    again = asked.join(reached, "vec_id", "left").withColumn("known", F.coalesce("reached", "known"))
    again = saved(again.withColumn("cell", F.explode(other_cells("point", "known", "cell"))).select("vec_id", "embedding", "size", "cell", "known"), "visits")
    return best(first.union(found_in(again))).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
