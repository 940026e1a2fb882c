"""Where jobs keep their outputs: a folder under the cluster's checkpoint dir.

Stored models, written tables and lineage checkpoints go to shared storage
named by ``spark.checkpoint.dir``; a machine-local folder would vanish with
its executor. Each run writes to a fresh sub-folder, so nothing written
earlier is ever replaced or removed.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage such as HDFS or S3"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def dataset_key(tables_dir: str) -> str:
    """Short stable name for a folder of input tables."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def new_work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used folder path under the checkpoint root."""
    return "/".join([checkpoint_root(spark), "edgeboard", *parts, uuid.uuid4().hex])


def stable_work_dir(spark: SparkSession, *parts: str) -> str:
    """A fixed folder path under the checkpoint root, for stores that grow by versions."""
    return "/".join([checkpoint_root(spark), "edgeboard", *parts])
