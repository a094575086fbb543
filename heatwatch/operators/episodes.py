"""Heatwave days and episodes.

A station-day is a heatwave day when its daily maximum and minimum both reach the thresholds of
its department valid on that date. An episode is a run of at least three consecutive heatwave days
at one station, found with the gaps-and-islands pattern: lag over the station's days, a flag where
the run breaks, and a running sum of the flags as the run number.

Window partitions are keyed by station (or department) over day-level rows, never hourly rows, so
a partition holds at most one row per calendar date and name: about 20,000 rows for 55 years,
however many hourly lines the busiest station delivers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from heatwatch.operators.daily import DAILY_STATION_EXTREMES_SQL, DAY_VALUES_SQL

MIN_EPISODE_DAYS = 3

THRESHOLD_SCHEMA = StructType(
    [
        StructField("departement", StringType(), False),
        StructField("day_min_c", DoubleType(), False),
        StructField("night_min_c", DoubleType(), False),
        StructField("valid_from", DateType(), False),
        StructField("valid_to", DateType(), True),
    ]
)

# Default heatwave thresholds per department: daily maximum >= day_min_c and daily minimum
# >= night_min_c, valid for all dates. Bouches-du-Rhône 35/24, Gironde 35/21, Rhône 34/20.
DEFAULT_THRESHOLDS = [("13", 35.0, 24.0), ("33", 35.0, 21.0), ("69", 34.0, 20.0)]


def default_thresholds(spark: SparkSession) -> DataFrame:
    """The default thresholds as a threshold table, open-ended from 1900-01-01."""
    import datetime

    start = datetime.date(1900, 1, 1)
    return spark.createDataFrame(
        [(d, day, night, start, None) for d, day, night in DEFAULT_THRESHOLDS], THRESHOLD_SCHEMA
    )


def _valid_on(date_col: str = "date") -> F.Column:
    return (F.col(date_col) >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col(date_col) <= F.col("valid_to"))
    )


def qualifying_days(
    days: DataFrame,
    thresholds: DataFrame,
    day_col: str,
    night_col: str,
    keys: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Rows of `days` meeting a threshold row of their department valid on their date.

    `extra_keys` are threshold columns that fan one day out into variants (such as an offset);
    without them the join is a left semi join, so overlapping threshold rows never duplicate a day.
    The threshold table, some rows per department, is broadcast, which keeps the large side unshuffled.
    """
    t = F.broadcast(
        thresholds.select("departement", "day_min_c", "night_min_c", "valid_from", "valid_to", *extra_keys)
        .withColumnRenamed("departement", "_t_dept")
    )
    cond = (
        (F.col("departement") == F.col("_t_dept"))
        & _valid_on("date")
        & (F.col(day_col) >= F.col("day_min_c"))
        & (F.col(night_col) >= F.col("night_min_c"))
    )
    d = days.where(F.col("date").isNotNull())
    if not extra_keys:
        return d.join(t, cond, "left_semi").select(*keys)
    return d.join(t, cond, "inner").select(*extra_keys, *keys).distinct()


def heatwave_days(extremes: DataFrame, thresholds: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Station-days whose daily extremes both reach their department's thresholds (key columns)."""
    return qualifying_days(
        extremes,
        thresholds,
        "temperature_jour_c",
        "temperature_nuit_c",
        ["departement", "station_id", "station_name", "date"],
        extra_keys,
    )


def with_heatwave_flag(extremes: DataFrame, thresholds: DataFrame) -> DataFrame:
    """All station-days, with heatwave telling which of them heatwave_days would keep."""
    limits = thresholds.groupBy(F.col("departement").alias("_t_dept")).agg(
        F.collect_list(F.struct("day_min_c", "night_min_c", "valid_from", "valid_to")).alias("_limits")
    )

    def reached(t: F.Column) -> F.Column:
        valid = (F.col("date") >= t["valid_from"]) & (t["valid_to"].isNull() | (F.col("date") <= t["valid_to"]))
        return valid & (F.col("temperature_jour_c") >= t["day_min_c"]) & (F.col("temperature_nuit_c") >= t["night_min_c"])

    joined = extremes.join(F.broadcast(limits), F.col("departement") == F.col("_t_dept"), "left")
    return joined.withColumn("heatwave", F.coalesce(F.exists("_limits", reached), F.lit(False))).drop("_t_dept", "_limits")


def with_valid_threshold(days: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Rows of days whose department has a threshold row valid on their date, with it as the struct limit.

    Of several valid rows the one with the latest valid_from counts.
    """
    limits = thresholds.groupBy(F.col("departement").alias("_t_dept")).agg(
        F.collect_list(F.struct("valid_from", "valid_to", "day_min_c", "night_min_c")).alias("_limits")
    )

    def valid(t: F.Column) -> F.Column:
        return (F.col("date") >= t["valid_from"]) & (t["valid_to"].isNull() | (F.col("date") <= t["valid_to"]))

    joined = days.join(F.broadcast(limits), F.col("departement") == F.col("_t_dept"))
    return joined.withColumn("limit", F.array_max(F.filter("_limits", valid))).where("limit is not null").drop("_t_dept", "_limits")


def seasonal_heatwave_days(extremes: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Station-days that reach their department's thresholds for the month, with their temperatures.

    Thresholds differ by calendar month, so heat early or late in the season counts where it is
    unusual. A NaN temperature passes and a null one fails, as in heatwave_days.
    """
    t = F.broadcast(thresholds.withColumnsRenamed({"departement": "_t_dept", "month": "_t_month"}))
    reached = (F.col("temperature_jour_c") >= F.col("day_min_c")) & (F.col("temperature_nuit_c") >= F.col("night_min_c"))
    same = (F.col("departement") == F.col("_t_dept")) & (F.month("date") == F.col("_t_month"))
    days = extremes.where(F.col("date").isNotNull())
    return days.join(t, same & _valid_on("date") & reached, "left_semi").select(
        "departement", "station_id", "station_name", "date", "temperature_jour_c", "temperature_nuit_c"
    )


def department_heatwave_overlap(days: DataFrame, min_days: int = MIN_EPISODE_DAYS, min_departments: int = 2) -> DataFrame:
    """Stations in heatwave on the dates when at least min_departments departments are.

    days are heatwave days; a station is in heatwave on those that belong to a run of min_days. Dates
    are counted before they meet the stations again, so a date with very many stations is never
    gathered in one task.
    """
    runs = number_runs(days, ["departement", "station_id"], "date", ["station_name"])
    run = ["departement", "station_id", "station_name", "run_id"]
    long_runs = runs.groupBy(*run).agg(F.count("*").alias("n")).where(F.col("n") >= min_days)
    hot = runs.join(long_runs, run, "left_semi").select("date", "departement", "station_id").distinct()
    dates = hot.groupBy("date").agg(
        F.count_distinct("departement").alias("nb_departements"), F.count_distinct("station_id").alias("nb_stations")
    )
    return hot.join(dates.where(F.col("nb_departements") >= min_departments), "date")


def number_runs(
    df: DataFrame, partition: Sequence[str], date_col: str = "date", order_extra: Sequence[str] = ()
) -> DataFrame:
    """Add run_id: runs of consecutive dates within each partition, numbered from 1.

    Rows are taken in (date, *order_extra) order; a row continues the run only when its date is
    exactly one day after the previous row's date. A missing date, or a repeated one, starts a
    new run. One window specification serves both the lag and the running sum, so Spark sorts
    each partition once.
    """
    w = Window.partitionBy(*partition).orderBy(date_col, *order_extra)
    prev = F.lag(date_col).over(w)
    start = F.when(F.datediff(F.col(date_col), prev) == 1, F.lit(0)).otherwise(F.lit(1))
    return df.withColumn("_start", start).withColumn(
        "run_id",
        F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long"),
    ).drop("_start")


def heat_episode_types(day_values: DataFrame, thresholds: DataFrame, min_days: int = MIN_EPISODE_DAYS) -> DataFrame:
    """Runs of hot dates per station, told apart by length and by whether the nights were hot too.

    day_values are those of daily.station_day_values. A run with min_days consecutive heatwave days is a
    canicule; any other of at least min_days is a vague_de_chaleur, a shorter one a chaleur_ponctuelle.
    """
    t = F.broadcast(thresholds.withColumnRenamed("departement", "_t_dept"))
    reached = (F.col("departement") == F.col("_t_dept")) & _valid_on("date") & (F.col("day_c") >= F.col("day_min_c"))
    night_too = F.coalesce(F.max(F.col("night_c") >= F.col("night_min_c")), F.lit(False))
    hot = day_values.join(t, reached).groupBy("departement", "station_id", "date", "day_c").agg(night_too.alias("heatwave"))
    runs = number_runs(hot, ["departement", "station_id"])
    last_days = Window.partitionBy("departement", "station_id", "run_id").orderBy("date").rowsBetween(1 - min_days, 0)
    held = F.count_if("heatwave").over(last_days) == min_days
    length = F.count("*")
    return (
        runs.withColumn("held", held)
        .groupBy("departement", "station_id", "run_id")
        .agg(
            F.min("date").alias("date_debut"),
            F.max("date").alias("date_fin"),
            length.alias("duree_jours"),
            F.max("day_c").alias("peak_jour_c"),
            F.when(F.max("held"), "canicule").when(length >= min_days, "vague_de_chaleur").otherwise("chaleur_ponctuelle").alias("heat_type"),
        )
        .drop("run_id")
    )


def heatwave_episodes(
    days: DataFrame, min_days: int = MIN_EPISODE_DAYS, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Runs of at least `min_days` consecutive heatwave days at one station, split by name.

    Runs are found per (departement, station_id) in date then name order; each run is then split
    by station_name, so a rename ends an episode and a name that returns continues its own.
    duree_jours counts days, not end minus start. sequence_id numbers the station's runs from 1.
    """
    part = [*extra_keys, "departement", "station_id"]
    runs = number_runs(days, part, "date", ["station_name"])
    return (
        runs.groupBy(*part, "station_name", F.col("run_id").alias("sequence_id"))
        .agg(
            F.min("date").alias("date_debut"),
            F.max("date").alias("date_fin"),
            F.count(F.lit(1)).alias("duree_jours"),
        )
        .where(F.col("duree_jours") >= min_days)
        .select(*extra_keys, "departement", "station_id", "station_name", "sequence_id", "date_debut", "date_fin", "duree_jours")
    )


def _longest_per(episodes: DataFrame, group: Sequence[str]) -> DataFrame:
    """The longest episode per group; ties by earliest start, smallest station_id, then name.

    A grouped min over a struct whose first field is the negated length: a hash aggregate with
    partial aggregation, so a department with many episodes is reduced before the shuffle.
    """
    best = F.min(
        F.struct(
            (-F.col("duree_jours")).alias("neg"),
            "date_debut",
            "station_id",
            "station_name",
            "date_fin",
            "duree_jours",
        )
    ).alias("b")
    return episodes.groupBy(*group).agg(best)


def longest_heatwave_by_department(episodes: DataFrame) -> DataFrame:
    """Each department's longest single-station episode, dates as 'yyyy-MM-dd', by departement."""
    return (
        _longest_per(episodes, ["departement"])
        .select(
            "departement",
            F.col("b.station_id").alias("station_id"),
            F.col("b.station_name").alias("station_name"),
            F.date_format("b.date_debut", "yyyy-MM-dd").alias("date_debut"),
            F.date_format("b.date_fin", "yyyy-MM-dd").alias("date_fin"),
            F.col("b.duree_jours").alias("duree_jours"),
        )
        .orderBy("departement")
    )


def longest_heatwave_per_year(episodes: DataFrame) -> DataFrame:
    """Each department's longest episode per year of its start date."""
    return _longest_per(
        episodes.withColumn("year", F.year("date_debut")), ["departement", "year"]
    ).select(
        "departement",
        "year",
        F.col("b.station_id").alias("station_id"),
        F.col("b.station_name").alias("station_name"),
        F.col("b.date_debut").alias("date_debut"),
        F.col("b.date_fin").alias("date_fin"),
        F.col("b.duree_jours").alias("duree_jours"),
    )


def heatwave_counts_by_decade(episodes: DataFrame) -> DataFrame:
    """Number, total and longest length of episodes, and stations, per department and decade."""
    return (
        episodes.withColumn("decennie", (F.floor(F.year("date_debut") / 10) * 10).cast("int"))
        .groupBy("departement", "decennie")
        .agg(
            F.count(F.lit(1)).alias("nb_episodes"),
            F.sum("duree_jours").cast("long").alias("nb_jours"),
            F.max("duree_jours").alias("max_duree_jours"),
            F.count_distinct("station_id").alias("nb_stations"),
        )
    )


def heatwave_day_counts_by_year(days: DataFrame) -> DataFrame:
    """Heatwave station-days, stations and dates per department and year."""
    return (
        days.select("departement", F.year("date").alias("year"), "station_id", "date")
        .distinct()
        .groupBy("departement", "year")
        .agg(
            F.count(F.lit(1)).alias("nb_station_days"),
            F.count_distinct("station_id").alias("nb_stations"),
            F.count_distinct("date").alias("nb_dates"),
        )
    )


def episode_intensity(extremes: DataFrame, thresholds: DataFrame, min_days: int = MIN_EPISODE_DAYS) -> DataFrame:
    """Per episode: excess of the daily maximum over the day threshold summed over its days,
    the peak daily maximum and the mean daily minimum.

    The episode's days are found as for heatwave_episodes and carry their temperatures along.
    """
    keys, values = ["departement", "station_id", "station_name"], ["temperature_jour_c", "temperature_nuit_c"]
    days = qualifying_days(extremes, thresholds, *values, [*keys, "date", *values])
    runs = number_runs(days, ["departement", "station_id"], "date", ["station_name"])
    t = F.broadcast(thresholds.withColumnRenamed("departement", "_t_dept"))
    joined = runs.join(t, (F.col("departement") == F.col("_t_dept")) & _valid_on("date"), "inner")
    return (
        joined.groupBy(*keys, F.col("run_id").alias("sequence_id"))
        .agg(
            F.sum(F.col("temperature_jour_c") - F.col("day_min_c")).alias("intensity_c_days"),
            F.max("temperature_jour_c").alias("peak_jour_c"),
            F.avg("temperature_nuit_c").alias("mean_nuit_c"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") >= min_days)
        .drop("_n")
    )


def shifted_thresholds(thresholds: DataFrame, offsets: Sequence[float]) -> DataFrame:
    """One copy of the threshold table per offset, both thresholds raised by it (offset_c)."""
    copies = [
        thresholds.select(
            F.lit(float(o)).alias("offset_c"),
            "departement",
            (F.col("day_min_c") + F.lit(float(o))).alias("day_min_c"),
            (F.col("night_min_c") + F.lit(float(o))).alias("night_min_c"),
            "valid_from",
            "valid_to",
        )
        for o in offsets
    ]
    out = copies[0]
    for c in copies[1:]:
        out = out.unionByName(c)
    return out


def threshold_sensitivity(
    extremes: DataFrame, thresholds: DataFrame, offsets: Sequence[float] = (-2.0, -1.0, 0.0, 1.0, 2.0)
) -> DataFrame:
    """Episode count, longest and total length per offset and department with a threshold row."""
    shifted = shifted_thresholds(thresholds, offsets)
    days = heatwave_days(extremes, shifted, extra_keys=["offset_c"])
    episodes = heatwave_episodes(days, extra_keys=["offset_c"])
    stats = episodes.groupBy("offset_c", "departement").agg(
        F.count(F.lit(1)).alias("nb_episodes"),
        F.max("duree_jours").alias("max_duree_jours"),
        F.sum("duree_jours").cast("long").alias("nb_jours"),
    )
    frame = shifted.select("offset_c", "departement").distinct()
    return frame.join(stats, ["offset_c", "departement"], "left").select(
        "offset_c",
        "departement",
        F.coalesce("nb_episodes", F.lit(0)).cast("long").alias("nb_episodes"),
        "max_duree_jours",
        F.coalesce("nb_jours", F.lit(0)).cast("long").alias("nb_jours"),
    )


def department_heatwave_episodes(
    day_values: DataFrame, thresholds: DataFrame, min_days: int = MIN_EPISODE_DAYS
) -> DataFrame:
    """Department-wide episodes judged on the mean of the department's station day values.

    Station values are averaged per (departement, date); qualifying dates are then grouped into
    runs per department. The window is keyed by department over dates, one row per date.
    """
    dept_days = day_values.groupBy("departement", "date").agg(
        F.avg("day_c").alias("jour_c"), F.avg("night_c").alias("nuit_c")
    )
    q = qualifying_days(dept_days, thresholds, "jour_c", "nuit_c", ["departement", "date", "jour_c"])
    runs = number_runs(q, ["departement"], "date")
    return (
        runs.groupBy("departement", "run_id")
        .agg(
            F.min("date").alias("date_debut"),
            F.max("date").alias("date_fin"),
            F.count(F.lit(1)).alias("duree_jours"),
            F.avg("jour_c").alias("mean_jour_c"),
        )
        .where(F.col("duree_jours") >= min_days)
        .select("departement", "date_debut", "date_fin", "duree_jours", "mean_jour_c")
    )


# Reference SQL (DuckDB dialect) for heatwave days and episodes, over views hourly_raw and
# heat_thresholds.
HEATWAVE_DAYS_SQL = f"""
SELECT departement, station_id, station_name, "date"
FROM ({DAILY_STATION_EXTREMES_SQL}) d
WHERE "date" IS NOT NULL AND EXISTS (
  SELECT 1 FROM heat_thresholds t
  WHERE t.departement = d.departement
    AND d."date" >= t.valid_from AND (t.valid_to IS NULL OR d."date" <= t.valid_to)
    AND d.temperature_jour_c >= t.day_min_c AND d.temperature_nuit_c >= t.night_min_c)
"""

HEATWAVE_EPISODES_SQL = f"""
WITH days AS ({HEATWAVE_DAYS_SQL}),
flagged AS (
  SELECT *, CASE WHEN "date" - lag("date") OVER w = 1 THEN 0 ELSE 1 END AS brk
  FROM days WINDOW w AS (PARTITION BY departement, station_id ORDER BY "date", station_name)
),
runs AS (
  SELECT *, sum(brk) OVER (PARTITION BY departement, station_id ORDER BY "date", station_name
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM flagged
)
SELECT departement, station_id, station_name, CAST(run_id AS BIGINT) AS sequence_id,
       min("date") AS date_debut, max("date") AS date_fin, CAST(count(*) AS BIGINT) AS duree_jours
FROM runs
GROUP BY departement, station_id, station_name, run_id
HAVING count(*) >= 3
"""

LONGEST_HEATWAVE_BY_DEPARTMENT_SQL = f"""
SELECT departement, station_id, station_name, strftime(date_debut, '%Y-%m-%d') AS date_debut,
       strftime(date_fin, '%Y-%m-%d') AS date_fin, duree_jours
FROM (
  SELECT *, row_number() OVER (PARTITION BY departement
                               ORDER BY duree_jours DESC, date_debut, station_id, station_name) AS rang
  FROM ({HEATWAVE_EPISODES_SQL})
)
WHERE rang = 1
ORDER BY departement
"""

HEATWAVE_DAY_COUNTS_BY_YEAR_SQL = f"""
SELECT departement, CAST(year("date") AS INTEGER) AS "year",
       CAST(count(DISTINCT (station_id, "date")) AS BIGINT) AS nb_station_days,
       CAST(count(DISTINCT station_id) AS BIGINT) AS nb_stations,
       CAST(count(DISTINCT "date") AS BIGINT) AS nb_dates
FROM ({HEATWAVE_DAYS_SQL}) GROUP BY departement, year("date")
"""

HEATWAVE_COUNTS_BY_DECADE_SQL = f"""
SELECT departement, CAST(floor(year(date_debut) / 10) * 10 AS INTEGER) AS decennie,
       CAST(count(*) AS BIGINT) AS nb_episodes, CAST(sum(duree_jours) AS BIGINT) AS nb_jours,
       max(duree_jours) AS max_duree_jours, CAST(count(DISTINCT station_id) AS BIGINT) AS nb_stations
FROM ({HEATWAVE_EPISODES_SQL}) GROUP BY ALL
"""

LONGEST_HEATWAVE_PER_YEAR_SQL = f"""
SELECT departement, "year", station_id, station_name, date_debut, date_fin, duree_jours FROM (
  SELECT *, CAST(year(date_debut) AS INTEGER) AS "year",
         row_number() OVER (PARTITION BY departement, year(date_debut)
                            ORDER BY duree_jours DESC, date_debut, station_id, station_name) AS rang
  FROM ({HEATWAVE_EPISODES_SQL}))
WHERE rang = 1
"""

EPISODE_INTENSITY_SQL = f"""
WITH e AS ({HEATWAVE_EPISODES_SQL}),
x AS ({DAILY_STATION_EXTREMES_SQL})
SELECT e.departement, e.station_id, e.station_name, e.sequence_id,
       sum(x.temperature_jour_c - t.day_min_c) AS intensity_c_days,
       max(x.temperature_jour_c) AS peak_jour_c, avg(x.temperature_nuit_c) AS mean_nuit_c
FROM e
JOIN x ON x.departement = e.departement AND x.station_id = e.station_id AND x.station_name = e.station_name
      AND x."date" BETWEEN e.date_debut AND e.date_fin
JOIN heat_thresholds t ON t.departement = x.departement AND x."date" >= t.valid_from
      AND (t.valid_to IS NULL OR x."date" <= t.valid_to)
GROUP BY e.departement, e.station_id, e.station_name, e.sequence_id
"""

THRESHOLD_SENSITIVITY_SQL = f"""
WITH offs(o) AS (VALUES (-2.0), (-1.0), (0.0), (1.0), (2.0)),
x AS ({DAILY_STATION_EXTREMES_SQL}),
days AS (
  SELECT o.o, x.departement, x.station_id, x.station_name, x."date"
  FROM x, offs o
  WHERE x."date" IS NOT NULL AND EXISTS (
    SELECT 1 FROM heat_thresholds t WHERE t.departement = x.departement
      AND x."date" >= t.valid_from AND (t.valid_to IS NULL OR x."date" <= t.valid_to)
      AND x.temperature_jour_c >= t.day_min_c + o.o AND x.temperature_nuit_c >= t.night_min_c + o.o)
),
flagged AS (
  SELECT *, CASE WHEN "date" - lag("date") OVER w = 1 THEN 0 ELSE 1 END AS brk
  FROM days WINDOW w AS (PARTITION BY o, departement, station_id ORDER BY "date", station_name)
),
runs AS (
  SELECT *, sum(brk) OVER (PARTITION BY o, departement, station_id ORDER BY "date", station_name
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM flagged
),
ep AS (
  SELECT o, departement, count(*) AS n FROM runs
  GROUP BY o, departement, station_id, station_name, run_id HAVING count(*) >= 3
),
frame AS (SELECT DISTINCT o.o, t.departement FROM offs o, heat_thresholds t)
SELECT CAST(f.o AS DOUBLE) AS offset_c, f.departement, CAST(count(ep.n) AS BIGINT) AS nb_episodes,
       CAST(max(ep.n) AS BIGINT) AS max_duree_jours, CAST(coalesce(sum(ep.n), 0) AS BIGINT) AS nb_jours
FROM frame f LEFT JOIN ep ON ep.o = f.o AND ep.departement = f.departement
GROUP BY f.o, f.departement
"""

DEPARTMENT_HEATWAVE_EPISODES_SQL = f"""
WITH sv AS ({DAY_VALUES_SQL}),
dd AS (SELECT departement, "date", avg(day_c) AS jour_c, avg(night_c) AS nuit_c FROM sv GROUP BY ALL),
q AS (
  SELECT * FROM dd WHERE EXISTS (
    SELECT 1 FROM heat_thresholds t WHERE t.departement = dd.departement
      AND dd."date" >= t.valid_from AND (t.valid_to IS NULL OR dd."date" <= t.valid_to)
      AND dd.jour_c >= t.day_min_c AND dd.nuit_c >= t.night_min_c)
),
r AS (
  SELECT *, sum(brk) OVER (PARTITION BY departement ORDER BY "date"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM (SELECT *, CASE WHEN "date" - lag("date") OVER (PARTITION BY departement ORDER BY "date") = 1
                       THEN 0 ELSE 1 END AS brk FROM q)
)
SELECT departement, min("date") AS date_debut, max("date") AS date_fin, CAST(count(*) AS BIGINT) AS duree_jours,
       avg(jour_c) AS mean_jour_c
FROM r GROUP BY departement, run_id HAVING count(*) >= 3
"""
