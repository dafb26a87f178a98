"""Shared steps of the corpus jobs: tables in the shared folder, joins with checked sizes, text blocks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.session import shared_dir

#: Largest side that is broadcast, in rows of a few numbers each (some tens of MB in memory).
BROADCAST_ROWS = 1_000_000


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder of its own in the cluster's shared folder; nothing is created yet."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read from a table in the shared folder.

    Later steps then reread files that every executor sees instead of repeating
    the work or depending on the executors that did it.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def join_narrow(rows: DataFrame, narrow: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with a stored table of a few numeric columns, which is counted first.

    Up to BROADCAST_ROWS it is broadcast, so that ``rows`` (which may carry whole
    texts) stay where they are. A larger one takes an ordinary shuffled join,
    whose skewed partitions Spark splits at run time.
    """
    small = narrow.count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(narrow) if small else narrow.hint("merge"), on, how)


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path there. ``file:`` may have one to three slashes."""
    if path.startswith("file:"):
        path = "/" + unquote(path[5:]).lstrip("/")
    if path.startswith("/"):
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


def text_blocks(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of texts into runs of rows of at most ``most_bytes``, or one longer text; with each run's first row."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    sizes = pa.compute.binary_length(texts).to_numpy(zero_copy_only=False)
    first, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > most_bytes:
            yield first, texts.slice(first, row - first)
            first, held = row, 0
        held += int(size)
    if first < len(texts):
        yield first, texts.slice(first)
