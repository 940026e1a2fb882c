"""A keyed change log: the upsert sink of the streaming jobs.

Each micro-batch appends the new version of every key it touched to its own
folder ``b<batch>-<id>``, committed by Spark's ``_SUCCESS`` marker. The
current table is the winning version per key across all committed folders.
Appends cost only the batch's size, a replayed batch after a restart adds an
identical folder that resolves to the same rows, and nothing is overwritten
or deleted. Compaction writes the resolved table as a new base folder.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeboard.session import new_work_dir

_FOLDER = re.compile(r"^b(\d{12})-[0-9a-f]+$")
_BASE = re.compile(r"^base(\d{12})-[0-9a-f]+$")


def _committed(spark: SparkSession, root: str, pattern: re.Pattern) -> list[tuple[int, str]]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        match = pattern.match(name)
        if match and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((int(match.group(1)), f"{root.rstrip('/')}/{name}"))
    return sorted(found)


def committed_batches(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """``(batch_id, path)`` of committed batch folders, in batch order."""
    return _committed(spark, root, _FOLDER)


def batch_writer(root: str, transform: Callable[[DataFrame, int], DataFrame]):
    """A ``foreachBatch`` function appending ``transform(batch)`` with its batch id.

    The batch is written to a folder of its own first: every further pass over
    it would read its files and update its state again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = new_work_dir(spark, "streams", "batches")
        batch.write.parquet(folder)
        changes = transform(spark.read.schema(batch.schema).parquet(folder), batch_id)
        if changes.isEmpty():
            return
        path = f"{root.rstrip('/')}/b{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        changes.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(path)

    return write


def read_changes(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The newest compacted base plus every committed batch after it."""
    bases = _committed(spark, root, _BASE)
    since, folders = (bases[-1][0], [bases[-1][1]]) if bases else (-1, [])
    # A batch replayed after a stop has several folders with the same rows; the first one counts.
    once: dict[int, str] = {}
    for batch, path in committed_batches(spark, root):
        once.setdefault(batch, path)
    folders += [path for batch, path in once.items() if batch > since]
    if not folders:
        return None
    return spark.read.parquet(*folders)


def compact(spark: SparkSession, root: str, resolve) -> str | None:
    """Write the resolved change log as a new base folder; later reads start from it.

    ``resolve`` maps the change rows to the rows to keep, ``_batch`` included.
    Earlier folders stay in place (nothing is deleted); readers skip them.
    """
    changes = read_changes(spark, root)
    if changes is None:
        return None
    last = changes.agg(F.max("_batch")).first()[0]
    path = f"{root.rstrip('/')}/base{int(last):012d}-{uuid.uuid4().hex[:12]}"
    resolve(changes).write.mode("errorifexists").parquet(path)
    return path


def resolve_latest(changes: DataFrame, key: list[str], order: list[Column], keep_batch: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (an aggregate, combined map-side)."""
    cols = [c for c in changes.columns if c != "_batch" or keep_batch]
    latest = changes.groupBy(*key).agg(F.max_by(F.struct(*cols), F.struct(*order, F.col("_batch"))).alias("_row"))
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def resolve_latest_batch(changes: DataFrame, key: list[str], keep_batch: bool = False) -> DataFrame:
    """One row per key from the latest batch that wrote the key."""
    return resolve_latest(changes, key, [], keep_batch)
