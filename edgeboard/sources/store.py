"""Append-only versioned table store on any Hadoop-compatible file system.

Each write goes to a new folder ``v<NNNNNN>-<id>`` beside the earlier ones;
Spark's ``_SUCCESS`` marker commits it. Readers take the highest committed
version, so a write that stopped part-way is simply ignored and a rerun adds
the next version. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{6})-[0-9a-f]+$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def _versions(spark: SparkSession, store_dir: str) -> list[tuple[int, str, bool]]:
    fs, jpath, jvm = _fs(spark, store_dir)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        match = _VERSION.match(name)
        if match and status.isDirectory():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(match.group(1)), f"{store_dir.rstrip('/')}/{name}", bool(done)))
    return sorted(found)


def latest_version(spark: SparkSession, store_dir: str) -> str | None:
    """Path of the newest committed version, or None."""
    committed = [path for _, path, done in _versions(spark, store_dir) if done]
    return committed[-1] if committed else None


def write_version(frame: DataFrame, store_dir: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``frame`` as the next version of the store and return its path."""
    spark = frame.sparkSession
    versions = _versions(spark, store_dir)
    number = (versions[-1][0] + 1) if versions else 1
    path = f"{store_dir.rstrip('/')}/v{number:06d}-{uuid.uuid4().hex[:12]}"
    writer = frame.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, store_dir: str) -> DataFrame:
    """The newest committed version; fails if the store holds none."""
    path = latest_version(spark, store_dir)
    if path is None:
        raise FileNotFoundError(f"no committed table in {store_dir}")
    return spark.read.parquet(path)


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` once to a new ``path`` and return the written table.

    Reading the written files back cuts the lineage, so later steps restart
    from storage rather than recomputing upstream work.
    """
    frame.write.mode("errorifexists").parquet(path)
    return frame.sparkSession.read.parquet(path)
