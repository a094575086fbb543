"""Stored tables that change: new rows take the place of those with the same key.

A change is first written whole beside the table, then put in place partition by partition. If the job
ends in between, the next change finds the written copy and puts it in place first, so a stop never
loses rows. A new table holds none yet and is written at once. One job at a time may change a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.sources.workspace import stored


def _file_system(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, path: str) -> bool:
    files, path = _file_system(spark, path)
    return files.exists(path)


def _put_in_place(rows: DataFrame, table: str, part: str | None) -> None:
    if part:
        writer = rows.hint("rebalance", F.col(part)).write.partitionBy(part)
    else:
        writer = rows.write
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic" if part else "static").parquet(table)


def _finish_last_change(spark: SparkSession, table: str, part: str | None) -> None:
    if exists(spark, f"{table}-changing/_SUCCESS"):
        _put_in_place(spark.read.parquet(f"{table}-changing"), table, part)


def replace_parts(rows: DataFrame, table: str, part: str | None = None) -> None:
    """Put rows in the place of the partitions they fall in; without part, of the whole table."""
    spark, copy = rows.sparkSession, f"{table}-changing"
    if not exists(spark, table):
        _put_in_place(rows, table, part)
        return
    rows.write.mode("overwrite").parquet(copy)
    _put_in_place(spark.read.schema(rows.schema).parquet(copy), table, part)
    files, path = _file_system(spark, copy)
    files.delete(path, True)


def touched_rows(changes: DataFrame, table: str, part: str | None = None) -> DataFrame | None:
    """The stored rows in the partitions that changes fall in; None where there is no table yet.

    part is a span of the calendar, so the list of touched ones stays short.
    """
    spark = changes.sparkSession
    _finish_last_change(spark, table, part)
    if not exists(spark, table):
        return None
    held = spark.read.schema(changes.schema).parquet(table).select(*changes.columns)
    return held.where(F.col(part).isin([r[0] for r in changes.select(part).distinct().collect()])) if part else held


def upsert(rows: DataFrame, table: str, keys: Sequence[str], part: str | None = None) -> DataFrame:
    """Store rows, which take the place of stored ones with the same keys; returns the table.

    The keys hold no nulls and decide the partition. Repeating an upsert changes nothing.
    """
    rows = stored(rows, "changes")
    held = touched_rows(rows, table, part)
    replace_parts(rows if held is None else held.join(rows, list(keys), "left_anti").unionByName(rows), table, part)
    return rows.sparkSession.read.schema(rows.schema).parquet(table).select(*rows.columns)
