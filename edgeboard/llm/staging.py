"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from edgeboard.session import new_work_dir

# Whether Spark removes the shuffle files of a query as soon as that query has ended.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a fresh shared folder and read it back.

    This cuts the lineage: what follows reads the written rows even if the
    executors that made them are lost. Nothing reads the shuffles behind the
    written rows again, so their files are freed at once; otherwise those of many
    steps would stay on the executors' disks until the driver collects garbage.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, "llm", name)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)
