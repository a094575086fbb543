"""The stored table of current readings: one row per station-hour, kept up to date by merges.

A row keeps the text of the latest delivery and, for each measure, the latest correction. Both are
maxima, so batches may come in any order and a repeated one changes nothing. A correction that comes
before its reading waits in the table without being shown. Each merge rewrites only the years it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.functions.parsing import parse_decimal, parse_reading_time
from heatwatch.operators.cleaning import LATEST_COLUMNS, delivery_order, has_temperatures
from heatwatch.operators.repeats import split_repeated
from heatwatch.operators.revisions import REVISED_COLUMNS, REVISED_MEASURES, valid_revisions
from heatwatch.sources.upserts import replace_parts, touched_rows
from heatwatch.sources.workspace import stored

DELIVERY = "struct<received_at: timestamp_ntz, source_file: string, T: string, TN: string, TX: string, U: string, station_name: string>"
CORRECTION = "struct<issued_at: timestamp_ntz, revision_id: bigint, value: string>"
CORRECTIONS = {measure: f"corrected_{measure}" for measure in REVISED_MEASURES}


def delivered_hours(raw: DataFrame) -> DataFrame:
    """Raw lines that the cleaning keeps and that have a valid hour, as rows of the table."""
    delivery = F.struct("received_at", "source_file", "T", "TN", "TX", "U", F.col("NOM_USUEL").alias("station_name"))
    return raw.where(has_temperatures()).select(
        F.col("NUM_POSTE").alias("station_id"),
        parse_reading_time("AAAAMMJJHH").alias("timestamp"),
        delivery.cast(DELIVERY).alias("delivery"),
        *[F.lit(None).cast(CORRECTION).alias(c) for c in CORRECTIONS.values()],
    ).where(F.col("timestamp").isNotNull())


def corrected_hours(revisions: DataFrame) -> DataFrame:
    """Valid corrections as rows of the table."""
    correction = F.struct("issued_at", "revision_id", "value").cast(CORRECTION)
    return valid_revisions(revisions).select(
        "station_id",
        "timestamp",
        F.lit(None).cast(DELIVERY).alias("delivery"),
        *[F.when(F.col("measure") == measure, correction).alias(c) for measure, c in CORRECTIONS.items()],
    )


def _combined(rows: DataFrame) -> DataFrame:
    order = F.when(F.col("delivery").isNotNull(), delivery_order("delivery."))
    single, others = split_repeated(rows.drop("year"), ["station_id", "timestamp"])
    combined = others.groupBy("station_id", "timestamp").agg(
        F.max_by("delivery", order).alias("delivery"), *[F.max(c).alias(c) for c in CORRECTIONS.values()]
    )
    return single.unionByName(combined).withColumn("year", F.year("timestamp"))


def merge(changes: DataFrame, table: str) -> DataFrame:
    """Merge delivered_hours or corrected_hours into the table; returns the station-hours they touch, with repeats.

    The changes are parsed once, and combined once: with each other and with what the table holds.
    """
    changes = stored(changes.withColumn("year", F.year("timestamp")), "station-hours")
    held = touched_rows(changes, table, "year")
    replace_parts(_combined(changes if held is None else held.unionByName(changes)), table, "year")
    return changes.select("station_id", "timestamp", "year")


def _readings(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).where(F.col("delivery").isNotNull())


def latest_readings(spark: SparkSession, table: str) -> DataFrame:
    """The latest delivery of each station-hour, without corrections."""
    derived = {
        "departement": F.substring("station_id", 1, 2),
        **{REVISED_MEASURES[m]: parse_decimal(f"delivery.{m}") for m in ("T", "TN", "TX")},
        **{c: F.col(f"delivery.{c}") for c in ("station_name", "source_file", "received_at")},
    }
    return _readings(spark, table).select(*[derived.get(c, F.col(c)).alias(c) for c in LATEST_COLUMNS])


def revised_readings(spark: SparkSession, table: str, touched: DataFrame | None = None) -> DataFrame:
    """The latest delivery of each station-hour with its corrections; touched days only, if given."""
    rows = _readings(spark, table)
    if touched is not None:
        days = touched.select("station_id", F.to_date("timestamp").alias("date")).distinct()
        years = [r[0] for r in touched.select("year").distinct().collect()]
        rows = rows.where(F.col("year").isin(years)).withColumn("date", F.to_date("timestamp"))
        rows = rows.join(days, ["station_id", "date"], "left_semi")
    corrected = [F.col(c).isNotNull() for c in CORRECTIONS.values()]
    values = {
        column: parse_decimal(F.when(F.col(CORRECTIONS[m]).isNotNull(), F.col(CORRECTIONS[m]).value).otherwise(F.col(f"delivery.{m}")))
        for m, column in REVISED_MEASURES.items()
    } | {"revised": corrected[0] | corrected[1] | corrected[2] | corrected[3]}
    return rows.select(*[values.get(c, F.col(c)).alias(c) for c in REVISED_COLUMNS])
