"""Versioned Parquet tables on any Hadoop-compatible file system.

Parquet files cannot be updated in place, so a stored table here is a folder
of versions: `v=00000001-<tag>`, `v=00000002-<tag>`, ... Each job that
changes the table writes a complete new version; a version counts only once
its `_SUCCESS` marker exists, so a job stopped half-way leaves no visible
partial version. The tag names the change (a batch id, an as-of date), which
lets a rerun see that its change is already in and do nothing twice.

A version may hold only some partitions of the table, such as the months that
changed; the newest version of each partition is then the current one.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d{8})-(.*)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


@contextmanager
def scratch_dir(spark: SparkSession, parent: str) -> Iterator[str]:
    """A new folder under `parent` for intermediate tables, deleted when the block ends."""
    path = f"{parent}/_scratch-{uuid.uuid4().hex}"
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)
    try:
        yield path
    finally:
        fs.delete(jpath, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Committed versions of a table as (number, tag), oldest first."""
    out = []
    for name in list_dirs(spark, root):
        m = _VERSION.match(name)
        if m and exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append((int(m.group(1)), m.group(2)))
    return sorted(out)


def version_path(root: str, number: int, tag: str) -> str:
    return f"{root}/v={number:08d}-{tag}"


def current_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest committed version, or None for a new table."""
    vs = versions(spark, root)
    return version_path(root, *vs[-1]) if vs else None


def has_tag(spark: SparkSession, root: str, tag: str) -> bool:
    return any(t == tag for _, t in versions(spark, root))


def commit_version(df: DataFrame, root: str, tag: str, partition: str | None = None) -> str:
    """Write `df` as the next version of the table at `root`; returns its folder.

    With `partition`, the version has one folder per value of that column and
    replaces these values only.
    """
    spark = df.sparkSession
    vs = versions(spark, root)
    path = version_path(root, (vs[-1][0] + 1) if vs else 1, tag)
    if partition:
        df.hint("rebalance", partition).write.mode("overwrite").partitionBy(partition).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return path


def current_partitions(spark: SparkSession, root: str) -> dict[str, str]:
    """The newest folder of every partition of a table that is versioned by partition."""
    newest = {}
    for number, tag in versions(spark, root):
        path = version_path(root, number, tag)
        newest |= {name: f"{path}/{name}" for name in list_dirs(spark, path)}
    return newest


def read_current(spark: SparkSession, root: str, schema) -> DataFrame:
    """The latest version of a table, or an empty frame of `schema`."""
    path = current_path(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
