"""Tables whose content changes in one step.

A table's folder holds data folders and a small pointer that names, for each
partition, the folder that holds it. A write puts new folders beside the old
ones and then replaces the pointer, which the file system does in one step. A
job that breaks off before that leaves the table as it was, and readers that
have begun keep the files they began with.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

POINTER = "_current.json"


def _open(spark: SparkSession, path: str):
    """The file system of ``path`` and the path there, through Spark's own Hadoop client and settings."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def _pointer(spark: SparkSession, path: str) -> dict | None:
    files, where = _open(spark, f"{path}/{POINTER}")
    if not files.exists(where):
        return None
    stream = files.open(where)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _commit(spark: SparkSession, path: str, schema: StructType, parts: dict[str, str]) -> None:
    """Make ``parts`` the content of the table."""
    files, new = _open(spark, f"{path}/_next-{uuid.uuid4().hex}")
    stream = files.create(new)
    stream.write(json.dumps({"schema": schema.jsonValue(), "parts": parts}).encode())
    stream.close()
    jvm = spark._jvm
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    client = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    client.rename(new, jvm.org.apache.hadoop.fs.Path(f"{path}/{POINTER}"), how)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was ever committed at ``path``."""
    return _pointer(spark, path.rstrip("/")) is not None


def write(df: DataFrame, path: str, by: str, keep_others: bool, emptied: list[str] = []) -> None:
    """Write ``df`` in partitions of ``by``, in place of the stored ones or, with ``keep_others``, of those that it holds.

    Partitions in ``emptied`` lose their stored rows also where ``df`` has none for them.

    Spark deals rows to tasks by partition, splits large partitions and lets small
    ones share a task, so the number of files follows the size of the data.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    folder = f"data-{uuid.uuid4().hex}"
    df.hint("rebalance", by).write.partitionBy(by).parquet(f"{path}/{folder}")
    files, where = _open(spark, f"{path}/{folder}")
    names = [x.getPath().getName() for x in files.listStatus(where)]
    parts = {x.split("=", 1)[1]: f"{folder}/{x}" for x in names if x.startswith(f"{by}=")}
    before = _pointer(spark, path) if keep_others else None
    kept = {k: x for k, x in before["parts"].items() if k not in emptied} if before else {}
    _commit(spark, path, df.drop(by).schema, kept | parts)


def read(spark: SparkSession, path: str, parts: list[str] | None = None) -> DataFrame:
    """The table's current content without its partition column; with ``parts`` only those partitions are opened."""
    path = path.rstrip("/")
    current = _pointer(spark, path)
    if current is None:
        raise FileNotFoundError(f"no table was committed at {path}")
    schema = StructType.fromJson(current["schema"])
    folders = [f"{path}/{x}" for name, x in current["parts"].items() if parts is None or name in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Partitions that no longer belong to the table, for a retention job to remove once no reader needs them."""
    path = path.rstrip("/")
    used = set((_pointer(spark, path) or {"parts": {}})["parts"].values())
    files, where = _open(spark, path)
    folders = [x.getPath() for x in files.listStatus(where) if x.getPath().getName().startswith("data-")]
    held = [f"{x.getName()}/{y.getPath().getName()}" for x in folders for y in files.listStatus(x) if y.isDirectory()]
    return sorted(f"{path}/{x}" for x in held if x not in used)
