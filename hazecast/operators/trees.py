"""Regression trees for forests and boosting, grown level by level.

Every feature is cut into at most BINS ranges once. From then on a row is one
byte for each feature and the number to fit, and rows lie in blocks of arrays.
For each level of a tree, every partition adds up its rows by node, feature and
range. Only these sums are shuffled, and a node's best split is found where they
meet: their size depends on the numbers of nodes and partitions, not of rows.

A tree is held as a full binary tree, level by level. A node that is not split
sends all its rows to the left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
#: A cut above every range: all rows go left.
UNSPLIT = 255
#: Trees of a forest that grow together; bounds the sums that a task holds (4 MB for each at the tenth level).
TREES_AT_ONCE = 20
#: Most sums of a node (8 KB each for fifteen features) that are added up without a shuffle.
FEW_SUMS = 1000
#: Rows that are worth a partition of their own.
LEAST_ROWS = 10_000


class Tree(NamedTuple):
    """Feature and last left range of every inner node, and the value of every leaf."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def depth(self) -> int:
        """Levels down to the last node that is split."""
        split = np.flatnonzero(self.cut != UNSPLIT)
        return int(split[-1] + 1).bit_length() if len(split) else 0

    def nodes(self, ranges: np.ndarray, level: int) -> np.ndarray:
        """The node of ``level``, counted from its left, that each row reaches."""
        n = ranges.shape[1]
        flat, start, row, node = ranges.ravel(), self.feature.astype(np.int64) * n, np.arange(n), np.zeros(n, np.int64)
        for _ in range(level):
            node = 2 * node + 1 + (flat[start[node] + row] > self.cut[node])
        return node - (2**level - 1)

    def values(self, ranges: np.ndarray) -> np.ndarray:
        return self.value[self.nodes(ranges, len(self.value).bit_length() - 1)]


def _ranges(columns: list, cuts: list) -> np.ndarray:
    """The range of every value, a line for each feature; missing values lie in the last one."""
    return np.stack([np.searchsorted(c, np.asarray(x, dtype=float)).astype(np.uint8) for x, c in zip(columns, cuts)])


def _spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A thousandth of each block's values, from the least to the largest: evenly spaced ones of each sorted column."""
    for some in batched(batches, 10):
        values = np.sort(pd.concat(some).to_numpy(dtype=float), axis=0)
        yield pd.DataFrame(values[np.linspace(0, len(values) - 1, min(len(values), 1001)).round().astype(int)], columns=some[0].columns)


def _cuts(found: np.ndarray) -> list[float]:
    """At most BINS - 1 bounds, halfway between values that follow each other in ``found``."""
    values = np.unique(found)
    values = values[np.isfinite(values)]
    between = values[:-1] + np.diff(values) / 2
    if len(between) >= BINS:
        between = between[np.linspace(0, len(between) - 1, BINS - 1).round().astype(int)]
    return between.tolist()


def to_blocks(rows: DataFrame, features: list[str], label: str) -> tuple[RDD, float, list]:
    """Blocks of ``(ranges, label less its mean)``, that mean, and the bounds between each feature's ranges."""
    sc = rows.sparkSession.sparkContext
    typed = rows.select(*[F.col(c).cast("double").alias(c) for c in [*features, label]]).repartition(sc.defaultParallelism).persist()
    n, mean = typed.agg(F.count(label), F.avg(label)).first()
    if not n:
        raise ValueError("no training rows")
    inputs = typed.select(*features)
    found = inputs.mapInPandas(_spread, inputs.schema).toPandas()
    cuts = [_cuts(found[f].to_numpy()) for f in features]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in batched(batches, 10):
            pdf = pd.concat(some)
            ranges = _ranges([pdf[f] for f in features], cuts)
            yield pd.DataFrame({"ranges": [ranges.tobytes()], "rest": [(pdf[label].to_numpy() - mean).tobytes()]})

    packed = typed.mapInPandas(pack, "ranges binary, rest binary").rdd
    blocks = packed.map(lambda b: (np.frombuffer(b[0], np.uint8).reshape(len(cuts), -1), np.frombuffer(b[1])))
    blocks = blocks.coalesce(min(sc.defaultParallelism, -(-n // LEAST_ROWS))).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.checkpoint()
    blocks.count()
    typed.unpersist()
    return blocks, mean, cuts


def bootstrap(rng: np.random.Generator, n: int) -> np.ndarray:
    """How often each row of a block is drawn: as many draws as rows, with replacement."""
    return np.bincount(rng.integers(0, n, n), minlength=n)


def four_fifths(rng: np.random.Generator, n: int) -> np.ndarray:
    """Each row once, with a chance of 80%."""
    return rng.random(n) < 0.8


def _level_sums(part: int, blocks: Iterator[tuple], trees: dict[int, Tree], level: int, draw: Callable) -> Iterator[tuple]:
    """``(tree, node)`` with the drawn rows' count and sum by feature and range."""
    sums = {}
    for i, (ranges, rest) in enumerate(blocks):
        for seed, tree in trees.items():
            times = draw(np.random.default_rng([seed, part, i]), len(rest))
            rows = np.flatnonzero(times)
            drawn, count = ranges[:, rows], times[rows].astype(float)
            total, first = count * rest[rows], tree.nodes(drawn, level) * BINS
            if seed not in sums:
                sums[seed] = np.zeros((len(ranges), 2, BINS << level))
            for line, into in zip(drawn, sums[seed]):
                at = first + line
                into[0] += np.bincount(at, count, BINS << level)
                into[1] += np.bincount(at, total, BINS << level)
    for seed, found in sums.items():
        by_node = found.reshape(len(found), 2, -1, BINS).transpose(2, 0, 1, 3)
        for node in np.flatnonzero(by_node[:, 0, 0].any(axis=1)).tolist():
            yield (seed, node), by_node[node].copy()


def _best_split(sums: np.ndarray, least: int) -> tuple[int, int, float, float]:
    """Feature, last left range and both means of the split that leaves the smallest squared error."""
    n, total = sums[0].sum(axis=1)
    left_n, left = sums.cumsum(axis=2)[:, :, :-1].transpose(1, 0, 2)
    right_n, right = n - left_n, total - left
    valid = (left_n > 0) & (right_n > 0)
    explained = np.where(valid, left**2 / np.maximum(left_n, 1) + right**2 / np.maximum(right_n, 1), -1.0)
    f, cut = np.unravel_index(explained.argmax(), explained.shape)
    if n < least or explained[f, cut] <= total**2 / n * (1 + 1e-12):
        return 0, UNSPLIT, total / n, 0.0
    return int(f), int(cut), left[f, cut] / left_n[f, cut], right[f, cut] / right_n[f, cut]


def grow(blocks: RDD, seeds: list[int], depth: int, draw: Callable, least: int = 2) -> list[Tree]:
    """A tree for each seed, on the rows that ``draw`` gives it; nodes of fewer than ``least`` drawn rows stay whole."""
    inner = 2**depth - 1
    trees = {s: Tree(np.zeros(inner, np.uint8), np.full(inner, UNSPLIT, np.uint8), np.zeros(inner + 1)) for s in seeds}
    for level in range(depth):
        nodes, parts, best = len(seeds) << level, blocks.getNumPartitions(), partial(_best_split, least=least)
        sums = blocks.mapPartitionsWithIndex(partial(_level_sums, trees=trees, level=level, draw=draw))
        if nodes * parts <= FEW_SUMS:
            splits = [(key, best(found)) for key, found in sums.reduceByKeyLocally(np.add).items()]
        else:
            splits = sums.reduceByKey(np.add, min(parts, 1 + nodes // 256)).mapValues(best).collect()
        for (seed, node), (f, cut, left, right) in splits:
            tree, at = trees[seed], 2**level - 1 + node
            tree.feature[at], tree.cut[at] = f, cut
            if level == depth - 1:
                tree.value[2 * node:2 * node + 2] = left, right
    return list(trees.values())


def without(blocks: RDD, tree: Tree, rate: float, written: bool) -> RDD:
    """What ``rate`` times the tree leaves of the blocks' numbers; takes the place of ``blocks``."""
    left = blocks.map(lambda b: (b[0], b[1] - rate * tree.values(b[0]))).persist(StorageLevel.MEMORY_AND_DISK)
    if written:
        left.checkpoint()
    left.count()
    blocks.unpersist()
    return left


class TreeSum(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Appends ``prediction``: ``base`` plus ``rate`` times the sum of what all trees say."""

    base = Param(Params._dummy(), "base", "prediction without trees")
    rate = Param(Params._dummy(), "rate", "factor of every tree")
    cuts = Param(Params._dummy(), "cuts", "bounds between the ranges of each feature")
    nodes = Param(Params._dummy(), "nodes", "features, cuts and leaf values of each tree")

    @classmethod
    def of(cls, trees: list[Tree], features: list[str], cuts: list, base: float, rate: float) -> TreeSum:
        return cls()._set(inputCols=features, cuts=cuts, base=base, rate=rate, nodes=[[a.tolist() for a in t] for t in trees])

    @property
    def trees(self) -> list[Tree]:
        return [Tree(np.array(f, np.uint8), np.array(c, np.uint8), np.array(v, float)) for f, c, v in self.getOrDefault("nodes")]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees, cuts, base, rate = self.trees, *[self.getOrDefault(p) for p in ("cuts", "base", "rate")]

        @F.pandas_udf("double")
        def predicted(*columns: pd.Series) -> pd.Series:
            ranges = _ranges(columns, cuts)
            return pd.Series(base + rate * sum(tree.values(ranges) for tree in trees))

        return dataset.withColumn("prediction", predicted(*[F.col(c).cast("double") for c in self.getInputCols()]))
