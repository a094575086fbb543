"""Summaries of clean readings: hot readings, decade frequencies, hottest days and day counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.functions.numeric import pct_half_up
from heatwatch.functions.parsing import descending_text_key, is_number
from heatwatch.operators.cleaning import CLEAN_READINGS_SQL
from heatwatch.operators.daily import DAILY_DEPARTMENT_MAX_SQL

HOT_C = 35.0


def hot_hourly_readings(clean: DataFrame, threshold: float = HOT_C) -> DataFrame:
    """Every reading with t_c >= threshold (NaN included), hottest first, then by time and station.

    No limit: the full result is range-partitioned and sorted in parallel.
    """
    return (
        clean.where(F.col("t_c") >= threshold)
        .select(
            "departement", "station_id", "station_name", "timestamp", F.col("t_c").alias("temperature_c")
        )
        .orderBy(F.desc("temperature_c"), F.asc_nulls_first("timestamp"), F.asc("station_id"))
    )


def _decade(year_col: str = "year") -> F.Column:
    return (F.floor(F.col(year_col) / 10) * 10).cast("int")


def _frequency(clean: DataFrame, keys: list[str], threshold: float) -> DataFrame:
    """Counts of all and of hot readings per key in one pass over the data.

    A single conditional aggregate replaces a second scan and a join; the null-decade group
    keeps a hot count of 0.
    """
    hot = (F.col("t_c") >= threshold) & F.col("decennie").isNotNull()
    counts = (
        clean.select(*[k for k in keys if k != "decennie"], _decade().alias("decennie"), "t_c")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("nb_releves_total"), F.count_if(hot).alias("nb_releves_ge_35c"))
    )
    return counts.withColumn(
        "frequence_releves_ge_35c_pct",
        F.coalesce(pct_half_up(F.col("nb_releves_ge_35c"), F.col("nb_releves_total")), F.lit(0.0)),
    )


def heat_frequency_by_decade(clean: DataFrame, threshold: float = HOT_C) -> DataFrame:
    """Per decade: all readings, readings >= threshold and their percentage (half up, 2 places)."""
    return _frequency(clean, ["decennie"], threshold).orderBy(F.asc_nulls_first("decennie"))


def decade_frequency_by_department(clean: DataFrame, threshold: float = HOT_C) -> DataFrame:
    """As heat_frequency_by_decade, per (departement, decennie)."""
    return _frequency(clean, ["departement", "decennie"], threshold)


def top_hottest_days(department_days: DataFrame, k: int = 10) -> DataFrame:
    """The k hottest department-days; ties by earlier date (null first), then departement.

    Sort and limit stay adjacent so Spark plans a top-k (TakeOrderedAndProject): each task keeps
    its k best rows and only those reach the final merge.
    """
    return (
        department_days.orderBy(
            F.desc_nulls_last("temperature_max_c"), F.asc_nulls_first("date"), F.asc("departement")
        )
        .limit(k)
        .select("departement", F.date_format("date", "yyyy-MM-dd").alias("date"), "temperature_max_c")
    )


def top_hottest_days_dated(department_days: DataFrame, k: int = 10) -> DataFrame:
    """Benchmark form of top_hottest_days: date kept as a date, temperature named temp_max."""
    return (
        department_days.orderBy(
            F.desc_nulls_last("temperature_max_c"), F.asc_nulls_first("date"), F.asc("departement")
        )
        .limit(k)
        .select("departement", "date", F.col("temperature_max_c").alias("temp_max"))
    )


def hot_day_count(clean: DataFrame, threshold: float = HOT_C) -> DataFrame:
    """Number of distinct dates with a reading strictly above threshold; a null date counts once.

    Distinct dates are found with distinct() (a hash aggregate, partial per task), then counted; the
    global aggregate always returns one row, 0 when nothing qualifies.
    """
    dates = (
        clean.where(F.col("t_c") > threshold).select(F.to_date("timestamp").alias("date")).distinct()
    )
    return dates.agg(F.count(F.lit(1)).alias("nb_jours_t_sup_35"))


def hot_readings_by_month(clean: DataFrame, threshold: float = HOT_C) -> DataFrame:
    """Per (departement, month): readings, hot readings and distinct hot dates."""
    hot = F.col("t_c") >= threshold
    return (
        clean.where(F.col("month").isNotNull())
        .select("departement", "month", "t_c", F.to_date("timestamp").alias("date"))
        .groupBy("departement", "month")
        .agg(
            F.count(F.lit(1)).alias("nb_releves"),
            F.count_if(hot).alias("nb_releves_ge_35c"),
            F.count_distinct(F.when(hot, F.col("date"))).alias("nb_jours_ge_35c"),
        )
    )


def heat_season_bounds(department_days: DataFrame, threshold: float = 30.0) -> DataFrame:
    """First and last date per (departement, year) whose department maximum reached threshold."""
    return (
        department_days.where(
            F.col("date").isNotNull() & is_number("temperature_max_c") & (F.col("temperature_max_c") >= threshold)
        )
        .groupBy("departement", F.year("date").alias("year"))
        .agg(
            F.min("date").alias("first_hot_date"),
            F.max("date").alias("last_hot_date"),
            F.count(F.lit(1)).alias("nb_hot_days"),
        )
    )


def regional_daily_max(department_days: DataFrame, departments: DataFrame) -> DataFrame:
    """Highest department maximum per (region, date), the department reaching it and the count.

    The department register is a small reference table, broadcast after a size check. The
    hottest department is chosen with a grouped max over (temperature, inverted code), so ties go
    to the smallest code without a window.
    """
    regions = F.broadcast(departments.select("departement", "region"))
    joined = department_days.where(F.col("date").isNotNull()).join(regions, "departement", "inner")
    top = F.max_by(
        F.col("departement"), F.struct(F.col("temperature_max_c"), descending_text_key("departement"))
    )
    return joined.groupBy("region", "date").agg(
        F.max("temperature_max_c").alias("temperature_max_c"),
        F.when(F.max("temperature_max_c").isNotNull(), top).alias("hottest_departement"),
        F.count(F.lit(1)).alias("nb_departements"),
    )


def approx_hot_station_counts(clean: DataFrame, threshold: float = HOT_C, rsd: float = 0.01) -> DataFrame:
    """Per date with a reading >= threshold: estimated distinct stations, exact reading count.

    approx_count_distinct is a HyperLogLog++ sketch of fixed size per group, merged across tasks,
    with relative standard deviation rsd; small counts are exact in its sparse mode.
    """
    return (
        clean.where(F.col("timestamp").isNotNull() & (F.col("t_c") >= threshold))
        .groupBy(F.to_date("timestamp").alias("date"))
        .agg(
            F.approx_count_distinct("station_id", rsd).alias("nb_stations_approx"),
            F.count(F.lit(1)).alias("nb_releves"),
        )
    )


def approx_hot_day_count(clean: DataFrame, threshold: float = HOT_C, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct non-null dates with a reading strictly above threshold.

    One HyperLogLog++ sketch for the whole table, built per task and merged: no shuffle of dates.
    """
    return (
        clean.where(F.col("t_c") > threshold)
        .select(F.to_date("timestamp").alias("date"))
        .agg(F.approx_count_distinct("date", rsd).alias("nb_jours_approx"))
    )


# Reference SQL (DuckDB dialect) for the summaries, over a view named hourly_raw. Percentages are
# rounded half up on exact integers: (hot * 20000 + total) // (2 * total) / 100.
HOT_HOURLY_READINGS_SQL = f"""
SELECT departement, station_id, station_name, "timestamp", t_c AS temperature_c
FROM ({CLEAN_READINGS_SQL})
WHERE t_c >= 35.0
ORDER BY temperature_c DESC, "timestamp" ASC NULLS FIRST, station_id
"""

_FREQUENCY_SQL = """
SELECT {keys}, CAST(count(*) AS BIGINT) AS nb_releves_total,
       CAST(count(*) FILTER (WHERE t_c >= 35.0 AND decennie IS NOT NULL) AS BIGINT) AS nb_releves_ge_35c,
       CAST((count(*) FILTER (WHERE t_c >= 35.0 AND decennie IS NOT NULL) * 20000 + count(*))
            // (2 * count(*)) AS DOUBLE) / 100 AS frequence_releves_ge_35c_pct
FROM (SELECT *, CAST(floor("year" / 10) * 10 AS INTEGER) AS decennie FROM ({clean}))
GROUP BY {keys}
"""

HEAT_FREQUENCY_BY_DECADE_SQL = (
    _FREQUENCY_SQL.format(keys="decennie", clean=CLEAN_READINGS_SQL) + "ORDER BY decennie NULLS FIRST\n"
)

DECADE_FREQUENCY_BY_DEPARTMENT_SQL = _FREQUENCY_SQL.format(keys="departement, decennie", clean=CLEAN_READINGS_SQL)

TOP_HOTTEST_DAYS_SQL = f"""
SELECT departement, strftime("date", '%Y-%m-%d') AS "date", temperature_max_c
FROM ({DAILY_DEPARTMENT_MAX_SQL})
ORDER BY temperature_max_c DESC NULLS LAST, "date" ASC NULLS FIRST, departement
LIMIT 10
"""

TOP_HOTTEST_DAYS_DATED_SQL = f"""
SELECT departement, "date", temperature_max_c AS temp_max
FROM ({DAILY_DEPARTMENT_MAX_SQL})
ORDER BY temperature_max_c DESC NULLS LAST, "date" ASC NULLS FIRST, departement
LIMIT 10
"""

HOT_DAY_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS nb_jours_t_sup_35
FROM (SELECT DISTINCT CAST("timestamp" AS DATE) AS d FROM ({CLEAN_READINGS_SQL}) WHERE t_c > 35.0)
"""

HEAT_SEASON_BOUNDS_SQL = f"""
SELECT departement, CAST(year("date") AS INTEGER) AS "year", min("date") AS first_hot_date,
       max("date") AS last_hot_date, CAST(count(*) AS BIGINT) AS nb_hot_days
FROM ({DAILY_DEPARTMENT_MAX_SQL})
WHERE "date" IS NOT NULL AND NOT isnan(temperature_max_c) AND temperature_max_c >= 30.0
GROUP BY departement, year("date")
"""

HOT_READINGS_BY_MONTH_SQL = f"""
SELECT departement, "month", CAST(count(*) AS BIGINT) AS nb_releves,
       CAST(count(*) FILTER (WHERE t_c >= 35.0) AS BIGINT) AS nb_releves_ge_35c,
       CAST(count(DISTINCT CASE WHEN t_c >= 35.0 THEN CAST("timestamp" AS DATE) END) AS BIGINT) AS nb_jours_ge_35c
FROM ({CLEAN_READINGS_SQL}) WHERE "month" IS NOT NULL
GROUP BY departement, "month"
"""

REGIONAL_DAILY_MAX_SQL = f"""
WITH d AS (
  SELECT r.region, m."date", m.departement, m.temperature_max_c
  FROM ({DAILY_DEPARTMENT_MAX_SQL}) m JOIN departments r ON r.departement = m.departement
  WHERE m."date" IS NOT NULL
)
SELECT region, "date", max(temperature_max_c) AS temperature_max_c,
       min(departement) FILTER (WHERE temperature_max_c = mx) AS hottest_departement,
       CAST(count(*) AS BIGINT) AS nb_departements
FROM (SELECT *, max(temperature_max_c) OVER (PARTITION BY region, "date") AS mx FROM d)
GROUP BY region, "date"
"""
