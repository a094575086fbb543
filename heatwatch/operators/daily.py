"""Daily aggregates of clean readings: station-days and department-days.

Every analysis of days first reduces hourly readings to one row per station or department and
date. These are hash aggregates with map-side partial aggregation, so the shuffle carries at
most one partial row per key and task, whatever the number of hourly lines per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.functions.parsing import is_number
from heatwatch.operators.cleaning import CLEAN_READINGS_SQL


def with_date(readings: DataFrame) -> DataFrame:
    """Add (or replace) the calendar date of the reading's timestamp."""
    return readings.withColumn("date", F.to_date("timestamp"))


def daily_station_extremes(clean: DataFrame) -> DataFrame:
    """Largest tx_c and smallest tn_c per (departement, station_id, station_name, date).

    The whole calendar date counts and one reading suffices. Nulls are ignored and NaN ranks
    above every number, as in Spark's own ordering. Readings without a time form one null-date
    row per station and name.
    """
    return (
        clean.select(
            "departement", "station_id", "station_name", F.to_date("timestamp").alias("date"), "tx_c", "tn_c"
        )
        .groupBy("departement", "station_id", "station_name", "date")
        .agg(F.max("tx_c").alias("temperature_jour_c"), F.min("tn_c").alias("temperature_nuit_c"))
    )


def daily_department_max(clean: DataFrame) -> DataFrame:
    """Largest hourly t_c per (departement, date), all stations pooled."""
    return (
        clean.select("departement", F.to_date("timestamp").alias("date"), "t_c")
        .groupBy("departement", "date")
        .agg(F.max("t_c").alias("temperature_max_c"))
    )


def revised_day_extremes(readings: DataFrame) -> DataFrame:
    """Per station and date of corrected readings: numeric extremes, hours and corrected hours."""
    number = {c: F.when(is_number(c), F.col(c)) for c in ("tx_c", "tn_c")}
    return readings.groupBy("station_id", F.to_date("timestamp").alias("date")).agg(
        F.max(number["tx_c"]).alias("tx_max_c"),
        F.min(number["tn_c"]).alias("tn_min_c"),
        F.count("*").alias("nb_hours"),
        F.count_if("revised").alias("nb_revised_hours"),
    )


def station_day_values(clean: DataFrame) -> DataFrame:
    """Day and night values per (station_id, date), names pooled, NaN and nulls ignored.

    day_c is the largest numeric tx_c of the date and night_c the smallest numeric tn_c; each is
    null when the date has no such number. Readings without a time are left out. departement is
    the first two characters of the id, so it is constant per station.
    """
    return (
        clean.where(F.col("timestamp").isNotNull())
        .select(
            "station_id",
            "departement",
            F.to_date("timestamp").alias("date"),
            F.when(is_number("tx_c"), F.col("tx_c")).alias("tx"),
            F.when(is_number("tn_c"), F.col("tn_c")).alias("tn"),
        )
        .groupBy("station_id", "departement", "date")
        .agg(F.max("tx").alias("day_c"), F.min("tn").alias("night_c"))
    )


# Reference SQL (DuckDB dialect) for the daily aggregates, over a view named hourly_raw.
DAILY_STATION_EXTREMES_SQL = f"""
SELECT departement, station_id, station_name, CAST("timestamp" AS DATE) AS "date",
       max(tx_c) AS temperature_jour_c, min(tn_c) AS temperature_nuit_c
FROM ({CLEAN_READINGS_SQL})
GROUP BY ALL
"""

DAILY_DEPARTMENT_MAX_SQL = f"""
SELECT departement, CAST("timestamp" AS DATE) AS "date", max(t_c) AS temperature_max_c
FROM ({CLEAN_READINGS_SQL})
GROUP BY ALL
"""

# Day values: per station and date, names pooled, the largest numeric tx_c and smallest tn_c.
DAY_VALUES_SQL = f"""(
  SELECT station_id, departement, CAST("timestamp" AS DATE) AS "date",
         max(CASE WHEN NOT isnan(tx_c) THEN tx_c END) AS day_c,
         min(CASE WHEN NOT isnan(tn_c) THEN tn_c END) AS night_c
  FROM ({CLEAN_READINGS_SQL}) WHERE "timestamp" IS NOT NULL
  GROUP BY station_id, departement, CAST("timestamp" AS DATE))"""
