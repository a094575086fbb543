"""Station register jobs: names over time, register merge, unregistered stations, profiles.

Readings are first reduced to one row per station (or per station, hour and name) by partially
aggregated hash aggregates; only those small per-station rows meet the register in joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.functions.parsing import is_number
from heatwatch.operators.cleaning import CLEAN_READINGS_DELIVERED_SQL, CLEAN_READINGS_SQL
from heatwatch.operators.episodes import HEATWAVE_DAYS_SQL, with_heatwave_flag


def station_name_history(clean: DataFrame) -> DataFrame:
    """Periods of consecutive readings under one exact station_name, per station.

    Readings are ordered by timestamp then name. They are first collapsed to one row per
    (station_id, timestamp, station_name) with a count, which bounds a station's window by its
    hours and names rather than by its repeated deliveries; a name change, including a return to
    an earlier name, opens a new period.
    """
    per_hour = (
        clean.where(F.col("timestamp").isNotNull())
        .groupBy("station_id", "timestamp", "station_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("station_id").orderBy("timestamp", "station_name")
    changed = (F.lag("station_name").over(w).isNull()) | (F.lag("station_name").over(w) != F.col("station_name"))
    flagged = per_hour.withColumn("_new", changed.cast("int"))
    periods = flagged.withColumn(
        "period", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return periods.groupBy("station_id", "period", "station_name").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.sum("n").cast("long").alias("nb_releves"),
    ).select("station_id", "station_name", "first_seen", "last_seen", "nb_releves")


def reading_summary(clean: DataFrame) -> DataFrame:
    """Per station with timed readings: latest name, first and last reading hour and count.

    The latest name is that of the latest reading by timestamp, then received_at, then name.
    `clean` must carry received_at.
    """
    return (
        clean.where(F.col("timestamp").isNotNull())
        .groupBy("station_id")
        .agg(
            F.max_by("station_name", F.struct("timestamp", "received_at", "station_name")).alias("latest_name"),
            F.min("timestamp").alias("first_reading"),
            F.max("timestamp").alias("last_reading"),
            F.count(F.lit(1)).alias("nb_releves"),
        )
    )


def station_register_upsert(register: DataFrame, clean: DataFrame) -> DataFrame:
    """The register merged with what the readings show: one row per station in either.

    The name comes from the latest reading, else the register; the department from the register,
    else the id's first two characters. A full outer join of two per-station tables.
    """
    seen = reading_summary(clean)
    reg = register.select(
        "station_id", F.col("station_name").alias("reg_name"), F.col("departement").alias("reg_dept"), F.lit(True).alias("in_register")
    )
    merged = reg.join(seen, "station_id", "full_outer")
    return merged.select(
        "station_id",
        F.coalesce("latest_name", "reg_name").alias("station_name"),
        F.coalesce("reg_dept", F.substring("station_id", 1, 2)).alias("departement"),
        "first_reading",
        "last_reading",
        F.coalesce("nb_releves", F.lit(0)).cast("long").alias("nb_releves"),
        F.coalesce("in_register", F.lit(False)).alias("in_register"),
    )


def unregistered_stations(clean: DataFrame, register: DataFrame) -> DataFrame:
    """Stations of the clean readings whose id is not in the register, with counts and reading span."""
    per_station = clean.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("nb_releves"),
        F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"),
    )
    ids = register.select("station_id")
    return per_station.join(ids, "station_id", "left_anti")


def station_profile(clean: DataFrame, register: DataFrame, departments: DataFrame, thresholds: DataFrame) -> DataFrame:
    """One descriptive row per station of the clean readings.

    The readings are read once and reduced to station-days, which give both the counts and the heatwave
    days; the few departments are broadcast.
    """
    days = clean.groupBy("departement", "station_id", "station_name", F.to_date("timestamp").alias("date")).agg(
        F.count("*").alias("n"),
        F.max(F.when(is_number("t_c"), F.col("t_c"))).alias("max_t_c"),
        F.max("tx_c").alias("temperature_jour_c"),
        F.min("tn_c").alias("temperature_nuit_c"),
    )
    dates = with_heatwave_flag(days, thresholds).groupBy("station_id", "date").agg(
        F.sum("n").alias("n"), F.max("max_t_c").alias("max_t_c"), F.max("heatwave").alias("heatwave")
    )
    per_station = dates.groupBy("station_id").agg(
        F.sum("n").alias("nb_releves"),
        F.min(F.year("date")).alias("first_year"),
        F.max(F.year("date")).alias("last_year"),
        F.max("max_t_c").alias("max_t_c"),
        F.count_if("heatwave").alias("nb_heatwave_days"),
    )
    reg = register.select("station_id", "alti", "station_kind")
    dept = F.broadcast(departments.select("departement", "dept_name", "region"))
    return (
        per_station.withColumn("departement", F.substring("station_id", 1, 2))
        .join(dept, "departement", "left")
        .join(reg, "station_id", "left")
        .select(
            "station_id",
            "departement",
            "dept_name",
            "region",
            "alti",
            "station_kind",
            "nb_releves",
            "first_year",
            "last_year",
            "max_t_c",
            "nb_heatwave_days",
        )
    )


def register_date_mismatch(register: DataFrame, clean: DataFrame) -> DataFrame:
    """Registered stations with readings dated before opened_on or after closed_on.

    Readings are counted per station and date before they meet the register.
    """
    days = (
        clean.where(F.col("timestamp").isNotNull())
        .groupBy("station_id", F.to_date("timestamp").alias("d"))
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("n"))
    )

    def readings(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        days.join(register.select("station_id", "opened_on", "closed_on"), "station_id")
        .groupBy("station_id", "opened_on", "closed_on")
        .agg(
            F.min("first").alias("first_reading"),
            F.max("last").alias("last_reading"),
            readings(F.col("d") < F.col("opened_on")).alias("nb_before"),
            readings(F.col("d") > F.col("closed_on")).alias("nb_after"),
        )
        .where((F.col("nb_before") > 0) | (F.col("nb_after") > 0))
    )


# Reference SQL (DuckDB dialect) for the station queries, over views hourly_raw, stations,
# departments and heat_thresholds.
STATION_NAME_HISTORY_SQL = f"""
WITH r AS (SELECT station_id, station_name, "timestamp" FROM ({CLEAN_READINGS_SQL}) WHERE "timestamp" IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(station_name) OVER w IS NULL OR lag(station_name) OVER w <> station_name
                 THEN 1 ELSE 0 END AS brk
  FROM r WINDOW w AS (PARTITION BY station_id ORDER BY "timestamp", station_name)
),
p AS (
  SELECT *, sum(brk) OVER (PARTITION BY station_id ORDER BY "timestamp", station_name
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM f
)
SELECT station_id, station_name, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       CAST(count(*) AS BIGINT) AS nb_releves
FROM p GROUP BY station_id, period, station_name
"""

STATION_REGISTER_UPSERT_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_READINGS_DELIVERED_SQL}) WHERE "timestamp" IS NOT NULL),
seen AS (
  SELECT station_id, min("timestamp") AS first_reading, max("timestamp") AS last_reading, count(*) AS nb
  FROM c GROUP BY station_id
),
latest AS (
  SELECT station_id, station_name FROM (
    SELECT station_id, station_name, row_number() OVER (PARTITION BY station_id
      ORDER BY "timestamp" DESC, received_at DESC, station_name DESC) AS rn FROM c)
  WHERE rn = 1
)
SELECT coalesce(r.station_id, s.station_id) AS station_id,
       coalesce(l.station_name, r.station_name) AS station_name,
       coalesce(r.departement, substr(s.station_id, 1, 2)) AS departement,
       s.first_reading, s.last_reading, CAST(coalesce(s.nb, 0) AS BIGINT) AS nb_releves,
       r.station_id IS NOT NULL AS in_register
FROM stations r
FULL OUTER JOIN seen s ON r.station_id = s.station_id
LEFT JOIN latest l ON l.station_id = s.station_id
"""

UNREGISTERED_STATIONS_SQL = f"""
SELECT station_id, CAST(count(*) AS BIGINT) AS nb_releves, min("timestamp") AS first_reading,
       max("timestamp") AS last_reading
FROM ({CLEAN_READINGS_SQL})
WHERE station_id NOT IN (SELECT station_id FROM stations)
GROUP BY station_id
"""

STATION_PROFILE_SQL = f"""
WITH p AS (
  SELECT station_id, substr(station_id, 1, 2) AS departement, count(*) AS nb, min("year") AS fy,
         max("year") AS ly, max(CASE WHEN NOT isnan(t_c) THEN t_c END) AS mx
  FROM ({CLEAN_READINGS_SQL}) GROUP BY station_id
),
hw AS (SELECT station_id, count(DISTINCT "date") AS n FROM ({HEATWAVE_DAYS_SQL}) GROUP BY station_id)
SELECT p.station_id, p.departement, d.dept_name, d.region, s.alti, s.station_kind,
       CAST(p.nb AS BIGINT) AS nb_releves, p.fy AS first_year, p.ly AS last_year, p.mx AS max_t_c,
       CAST(coalesce(hw.n, 0) AS BIGINT) AS nb_heatwave_days
FROM p
LEFT JOIN departments d ON d.departement = p.departement
LEFT JOIN stations s ON s.station_id = p.station_id
LEFT JOIN hw ON hw.station_id = p.station_id
"""

REGISTER_DATE_MISMATCH_SQL = f"""
SELECT c.station_id, s.opened_on, s.closed_on, min(c."timestamp") AS first_reading,
       max(c."timestamp") AS last_reading,
       CAST(count(*) FILTER (WHERE CAST(c."timestamp" AS DATE) < s.opened_on) AS BIGINT) AS nb_before,
       CAST(count(*) FILTER (WHERE CAST(c."timestamp" AS DATE) > s.closed_on) AS BIGINT) AS nb_after
FROM ({CLEAN_READINGS_SQL}) c JOIN stations s ON s.station_id = c.station_id
WHERE c."timestamp" IS NOT NULL
GROUP BY c.station_id, s.opened_on, s.closed_on
HAVING nb_before > 0 OR nb_after > 0
"""
