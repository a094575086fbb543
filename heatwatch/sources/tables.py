"""Loading of the stored tables that the jobs read.

A data folder holds one Parquet table per name: hourly_raw (raw lines as delivered), revisions
(later corrections), stations (register), departments and heat_thresholds (reference tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLE = "hourly_raw"
REVISIONS_TABLE = "revisions"
STATIONS_TABLE = "stations"
DEPARTMENTS_TABLE = "departments"
THRESHOLDS_TABLE = "heat_thresholds"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, RAW_TABLE)


def load_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, REVISIONS_TABLE)


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, STATIONS_TABLE)


def load_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, DEPARTMENTS_TABLE)


def load_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, THRESHOLDS_TABLE)
