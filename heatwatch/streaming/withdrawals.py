"""Withdrawal of heat alerts that a later correction shows to be wrong.

Alerts and corrections are two streams that meet by station and hour, in either order. What may still
meet is kept from batch to batch: one row per station-hour with an alert or a withdrawing correction,
for as long as corrections count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.functions.parsing import is_number, parse_decimal, parse_reading_time
from heatwatch.sources.workspace import stored

HOT_C = 35.0
CORRECTION_DAYS = 1095

ALERT_SCHEMA = "station_id string, departement string, timestamp timestamp_ntz, alert_t_c double, first_received_at timestamp_ntz"
CORRECTION = "struct<issued_at: timestamp_ntz, revision_id: bigint, corrected_t_c: double>"


def alert_stream(spark: SparkSession, alerts: str) -> DataFrame:
    """Stream of the alerts that hot_alerts_stream has written to the folder `alerts`."""
    return spark.readStream.schema(ALERT_SCHEMA).parquet(alerts)


def alerts_and_corrections(alerts: DataFrame, revisions: DataFrame, threshold: float = HOT_C, correction_days: int = CORRECTION_DAYS) -> DataFrame:
    """Both streams as one, for withdrawals_writer.

    A revision of T withdraws the alert of its station-hour when its value is missing or a number below the
    threshold and it was issued at most correction_days after the hour, never before it. All others only
    tell how far the corrections have come.
    """
    hour, value = parse_reading_time("AAAAMMJJHH"), parse_decimal("value")
    lowers = (F.col("measure") == "T") & (F.col("value").isNull() | (is_number(value) & (value < threshold)))
    in_time = F.col("issued_at").between(hour, hour + F.expr(f"INTERVAL {correction_days} DAYS"))
    correction = F.struct("issued_at", "revision_id", value.alias("corrected_t_c")).cast(CORRECTION)
    corrections = revisions.select(
        F.col("NUM_POSTE").alias("station_id"),
        hour.alias("timestamp"),
        F.lit(None).cast("double").alias("alert_t_c"),
        F.lit(None).cast("timestamp_ntz").alias("first_received_at"),
        F.when(lowers & in_time, correction).alias("correction"),
        F.lit(None).cast("timestamp_ntz").alias("alerts_until"),
        F.col("issued_at").alias("corrections_until"),
    )
    raised = alerts.select(
        "station_id",
        "timestamp",
        "alert_t_c",
        "first_received_at",
        F.lit(None).cast(CORRECTION).alias("correction"),
        F.least("timestamp", "first_received_at").alias("alerts_until"),
        F.lit(None).cast("timestamp_ntz").alias("corrections_until"),
    )
    return raised.unionByName(corrections).withColumn("withdrawn", F.lit(False))


def withdrawals_writer(folder: str, correction_days: int = CORRECTION_DAYS):
    """A foreachBatch function that writes each withdrawal once, by the earliest correction of its station-hour.

    Corrections arrive in the order they were issued, so one is the earliest as soon as any later one has
    been seen; of several issued at once the smallest revision_id counts. Station-hours are forgotten once
    both streams have passed the time in which corrections count. The state has two folders that take
    turns, and each batch its own folder of withdrawals: a repeated batch finds what the one before it left and
    writes the same rows again.
    """

    def write(arrived: DataFrame, batch_id: int) -> None:
        spark = arrived.sparkSession
        if batch_id:
            arrived = arrived.unionByName(spark.read.schema(arrived.schema).parquet(f"{folder}/open/{(batch_id - 1) % 2}"))
        hours = arrived.groupBy("station_id", "timestamp").agg(
            F.max("alert_t_c").alias("alert_t_c"),
            F.min("first_received_at").alias("first_received_at"),
            F.min("correction").alias("correction"),
            F.max("alerts_until").alias("alerts_until"),
            F.max("corrections_until").alias("corrections_until"),
            F.max("withdrawn").alias("withdrawn"),
        )
        hours = stored(hours, "alert-hours")
        alerts_until, corrections_until = hours.agg(F.max("alerts_until"), F.max("corrections_until")).first()
        until = {"alerts_until": F.lit(alerts_until).cast("timestamp_ntz"), "corrections_until": F.lit(corrections_until).cast("timestamp_ntz")}
        hours = hours.withColumns(until)
        settled = F.col("first_received_at").isNotNull() & (F.col("correction.issued_at") < F.col("corrections_until"))
        found = hours.where(settled & ~F.col("withdrawn")).select(
            "station_id",
            "timestamp",
            "alert_t_c",
            "correction.corrected_t_c",
            "correction.revision_id",
            F.greatest("correction.issued_at", "first_received_at").alias("withdrawn_at"),
        )
        found.write.mode("overwrite").parquet(f"{folder}/withdrawals/batch={batch_id}")
        passed = F.col("timestamp") + F.expr(f"INTERVAL {correction_days} DAYS") < F.least("alerts_until", "corrections_until")
        both_seen = F.col("alerts_until").isNotNull() & F.col("corrections_until").isNotNull()
        kept = hours.where((F.col("first_received_at").isNotNull() | F.col("correction").isNotNull()) & ~(both_seen & passed))
        kept.withColumn("withdrawn", F.col("withdrawn") | F.coalesce(settled, F.lit(False))).write.mode("overwrite").parquet(f"{folder}/open/{batch_id % 2}")

    return write


def read_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """All withdrawals so far, one row per station-hour."""
    return spark.read.parquet(f"{folder}/withdrawals").drop("batch")
