"""Intermediate tables in the folder that the driver and all executors share.

A written table outlives the executors that computed it, so jobs that loop or read an expensive
result several times store it here instead of keeping it in executor memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's spark.checkpoint.dir; where that is unset, a folder in the shared warehouse."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for copies a job writes."""
    return f"{shared_folder(spark)}/heatwatch/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written once as Parquet and read back: computed once, lineage cut, size known to the planner."""
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
