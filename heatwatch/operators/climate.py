"""Station climatology from day values: hot days, tropical nights, records, trends, percentiles.

Everything here starts from station_day_values (one row per station and date, names pooled,
NaN ignored), so hourly lines are reduced by a partially aggregated hash aggregate before any
window or sort. A station's day-level series is bounded by the calendar (about 20,000 dates for
55 years), whatever the number of hourly lines its sensors deliver; windows keyed by station
therefore stay small even for the busiest station.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.functions.parsing import is_number, parse_decimal, parse_reading_time
from heatwatch.operators.cleaning import CLEAN_READINGS_SQL
from heatwatch.operators.daily import DAY_VALUES_SQL

HOT_DAY_C = 30.0
VERY_HOT_DAY_C = 35.0
TROPICAL_NIGHT_C = 20.0
RECORD_MIN_PRIOR_DAYS = 365
TREND_MIN_DAYS_PER_YEAR = 300
TREND_MIN_YEARS = 10


def day_values(station_days: DataFrame) -> DataFrame:
    """Station-days with a day value (numeric daily maximum): station_id, departement, date, day_c."""
    return station_days.where(F.col("day_c").isNotNull()).select("station_id", "departement", "date", "day_c")


def hot_days_per_station_year(
    station_days: DataFrame, hot_c: float = HOT_DAY_C, very_hot_c: float = VERY_HOT_DAY_C
) -> DataFrame:
    """Per (station_id, year): dates with a day value, dates reaching hot_c and very_hot_c, top value."""
    return (
        day_values(station_days)
        .groupBy("station_id", F.year("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("nb_days"),
            F.count_if(F.col("day_c") >= hot_c).alias("nb_days_ge_30"),
            F.count_if(F.col("day_c") >= very_hot_c).alias("nb_days_ge_35"),
            F.max("day_c").alias("max_tx_c"),
        )
    )


def tropical_nights(station_days: DataFrame, night_c: float = TROPICAL_NIGHT_C) -> DataFrame:
    """Per (station_id, year): dates with a night value and those whose night value >= night_c."""
    return (
        station_days.where(F.col("night_c").isNotNull())
        .groupBy("station_id", F.year("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("nb_days"),
            F.count_if(F.col("night_c") >= night_c).alias("nb_tropical_nights"),
        )
    )


def monthly_station_climatology(station_days: DataFrame) -> DataFrame:
    """Per (station_id, calendar month): mean day and night values, dates and distinct years."""
    return station_days.groupBy("station_id", F.month("date").alias("month")).agg(
        F.avg("day_c").alias("mean_tx_c"),
        F.avg("night_c").alias("mean_tn_c"),
        F.count(F.lit(1)).alias("nb_days"),
        F.count_distinct(F.year("date")).alias("nb_years"),
    )


def station_warming_trend(
    station_days: DataFrame,
    min_days_per_year: int = TREND_MIN_DAYS_PER_YEAR,
    min_years: int = TREND_MIN_YEARS,
) -> DataFrame:
    """Least-squares slope of the annual mean day value against year, in degrees per decade.

    Station-years need min_days_per_year dated day values; stations need min_years such years.
    The slope is covar_pop / var_pop, both computed by Spark's numerically stable streaming
    aggregates, so no sums of squares of large years are formed.
    """
    yearly = (
        day_values(station_days)
        .groupBy("station_id", F.year("date").alias("year"))
        .agg(F.avg("day_c").alias("mean_c"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_days_per_year)
    )
    return (
        yearly.groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("nb_years"),
            (F.covar_pop("year", "mean_c") / F.var_pop("year") * F.lit(10.0)).alias("slope_c_per_decade"),
            F.avg("mean_c").alias("mean_tx_c"),
        )
        .where(F.col("nb_years") >= min_years)
    )


def daily_records_broken(station_days: DataFrame, min_prior_days: int = RECORD_MIN_PRIOR_DAYS) -> DataFrame:
    """Dates whose day value is strictly above every earlier day value of the station.

    Only dates with at least min_prior_days earlier dated day values count. The running maximum
    and count come from one window per station over its dates (bounded by the calendar).
    """
    w = Window.partitionBy("station_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return (
        day_values(station_days)
        .select(
            "station_id",
            "date",
            F.col("day_c").alias("temperature_jour_c"),
            F.max("day_c").over(w).alias("previous_record"),
            F.count(F.lit(1)).over(w).alias("nb_prior_days"),
        )
        .where(
            (F.col("nb_prior_days") >= min_prior_days)
            & (F.col("temperature_jour_c") > F.col("previous_record"))
        )
    )


def three_day_heat_indicators(station_days: DataFrame) -> DataFrame:
    """Three-day means of day and night values ending on each date with d, d-1 and d-2 complete.

    Each complete station-day is sent to its own date and the two following ones, then grouped by
    (station_id, date): a date keeps its row when all three offsets arrived, offset 0 included.
    This is one hash aggregate on (station_id, date), spread over all tasks, with no window.
    """
    complete = station_days.where(F.col("day_c").isNotNull() & F.col("night_c").isNotNull())
    shifted = complete.select(
        "station_id",
        F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("k"),
        "date",
        "day_c",
        "night_c",
    ).select("station_id", F.date_add("date", F.col("k")).alias("date"), "k", "day_c", "night_c")
    return (
        shifted.groupBy("station_id", "date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("k") == 0).alias("own"),
            F.avg("night_c").alias("ibm_n_c"),
            F.avg("day_c").alias("ibm_x_c"),
        )
        .where((F.col("n") == 3) & (F.col("own") == 1))
        .select("station_id", "date", "ibm_n_c", "ibm_x_c")
    )


def station_tx_percentiles(station_days: DataFrame, ps: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Nearest-rank percentiles of each station's day values: the ceil(p * n)-th smallest.

    percentile_disc is exact and keeps one counter per distinct value of a group, which for
    temperatures to a tenth of a degree is a few hundred entries per station.
    """
    names = {0.5: "p50_tx_c", 0.9: "p90_tx_c", 0.99: "p99_tx_c"}
    aggs = [
        F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY day_c)").alias(names.get(p, f"p{p}_tx_c"))
        for p in ps
    ]
    return day_values(station_days).groupBy("station_id").agg(F.count(F.lit(1)).alias("nb_days"), *aggs)


def approx_daily_max_quantiles(
    station_days: DataFrame, ps: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 1000
) -> DataFrame:
    """Approximate quantiles of day values per department, within 1 / accuracy of the rank.

    percentile_approx keeps a bounded Greenwald-Khanna sketch per group and merges partial
    sketches across tasks, so memory does not grow with the department's size. Every returned
    value is one of the inputs.
    """
    q = F.percentile_approx("day_c", list(ps), accuracy)
    return (
        day_values(station_days)
        .groupBy("departement")
        .agg(F.count(F.lit(1)).alias("nb_days"), q.alias("q"))
        .select(
            "departement",
            "nb_days",
            F.col("q")[0].alias("q50_c"),
            F.col("q")[1].alias("q90_c"),
            F.col("q")[2].alias("q99_c"),
        )
    )


def hour_of_daily_max(clean: DataFrame) -> DataFrame:
    """Per (departement, hour): station-days whose peak falls in that hour, and their share.

    The peak hour of a station-day is the earliest hour with the day's largest numeric t_c,
    found as the max of (t_c, -hour). The share divides by all station-days of the department,
    taken from a window over the at most 24 rows of each department.
    """
    peaks = (
        clean.where(F.col("timestamp").isNotNull() & is_number("t_c"))
        .groupBy("station_id", "departement", F.to_date("timestamp").alias("date"))
        .agg(F.max(F.struct(F.col("t_c"), (-F.col("hour")).alias("neg_hour"))).alias("p"))
        .select("departement", (-F.col("p.neg_hour")).alias("hour"))
    )
    counts = peaks.groupBy("departement", "hour").agg(F.count(F.lit(1)).alias("nb_station_days"))
    total = F.sum("nb_station_days").over(Window.partitionBy("departement"))
    return counts.select(
        "departement",
        "hour",
        "nb_station_days",
        (F.col("nb_station_days") * F.lit(100.0) / total).alias("pct"),
    )


def station_temperature_records(clean: DataFrame) -> DataFrame:
    """Per station: highest and lowest numeric t_c, the earliest time each was read, readings used."""
    r = clean.where(F.col("timestamp").isNotNull() & is_number("t_c"))
    return r.groupBy("station_id").agg(
        F.min(F.struct((-F.col("t_c")).alias("neg"), F.col("timestamp"))).alias("hi"),
        F.min(F.struct(F.col("t_c"), F.col("timestamp"))).alias("lo"),
        F.count(F.lit(1)).alias("nb_releves"),
    ).select(
        "station_id",
        (-F.col("hi.neg")).alias("max_t_c"),
        F.col("hi.timestamp").alias("max_at"),
        F.col("lo.t_c").alias("min_t_c"),
        F.col("lo.timestamp").alias("min_at"),
        "nb_releves",
    )


def humidex(t: F.Column, td: F.Column) -> F.Column:
    """Felt temperature from air temperature and dew point (°C), Environment Canada's formula."""
    vapour = F.lit(6.11) * F.exp(F.lit(5417.7530) * (F.lit(1 / 273.16) - F.lit(1.0) / (F.lit(273.15) + td)))
    return t + F.lit(0.5555) * (vapour - F.lit(10.0))


def humidex_hours(raw: DataFrame) -> DataFrame:
    """station_id, date, hour, t and humidex (hx) of every line with a valid time and numeric T and TD."""
    lines = raw.select(
        F.col("NUM_POSTE").alias("station_id"),
        parse_reading_time("AAAAMMJJHH").alias("ts"),
        parse_decimal("T").alias("t"),
        parse_decimal("TD").alias("td"),
    ).where(F.col("ts").isNotNull() & is_number("t") & is_number("td"))
    return lines.select("station_id", F.to_date("ts").alias("date"), F.hour("ts").alias("hour"), "t", humidex(F.col("t"), F.col("td")).alias("hx"))


def humidex_daily_max(raw: DataFrame) -> DataFrame:
    """Per (station_id, date): largest hourly humidex, T at that humidex (largest on ties), hours used.

    Repeated lines give equal values and so change neither the maximum nor the distinct hour count.
    """
    return (
        humidex_hours(raw)
        .groupBy("station_id", "date")
        .agg(F.max(F.struct("hx", "t")).alias("m"), F.count_distinct("hour").alias("nb_hours"))
        .select("station_id", "date", F.col("m.hx").alias("humidex_max"), F.col("m.t").alias("t_at_max"), "nb_hours")
    )


def heat_stress_days(raw: DataFrame, level: float = 40.0) -> DataFrame:
    """Per (station_id, date) with an hour whose humidex reaches level: its maximum and those hours."""
    return (
        humidex_hours(raw)
        .where(F.col("hx") >= level)
        .groupBy("station_id", "date")
        .agg(
            F.max("hx").alias("humidex_max"),
            F.count_distinct("hour").alias("nb_stress_hours"),
            F.min("hour").alias("first_stress_hour"),
            F.max("hour").alias("last_stress_hour"),
        )
    )


def excess_heat_factor(day_values: DataFrame) -> DataFrame:
    """Severity of each three-day spell: heat above the station's norm, times heat above the past month.

    day_values are those of daily.station_day_values; a day's mean is halfway between its day and night
    value. The norm t95_c is the nearest-rank 95th percentile of the station's means. Windows hold one row
    per date, so the calendar bounds them.
    """
    station = Window.partitionBy("station_id")
    by_date = station.orderBy("day")
    rank = F.row_number().over(station.orderBy("m"))
    spell = [F.col("m"), F.lead("m", 1).over(by_date), F.lead("m", 2).over(by_date)]
    norm_rank = F.floor((95 * F.count("*").over(station) + 99) / 100)
    days = (
        day_values.select("station_id", "date", ((F.col("day_c") + F.col("night_c")) / 2).alias("m"))
        .where(F.col("m").isNotNull())
        .withColumn("day", F.unix_date("date"))
        .select(
            "*",
            rank.alias("rank"),
            norm_rank.alias("norm_rank"),
            ((spell[0] + spell[1] + spell[2]) / 3).alias("t3_c"),
            F.lead("day", 2).over(by_date).alias("spell_end"),
            F.avg("m").over(by_date.rangeBetween(-30, -1)).alias("prior_c"),
        )
        .withColumn("t95_c", F.max(F.when(F.col("rank") == F.col("norm_rank"), F.col("m"))).over(station))
    )
    change = F.when(F.col("prior_c").isNotNull(), F.greatest(F.lit(1.0), F.col("t3_c") - F.col("prior_c")))
    ehf = (F.col("t3_c") - F.col("t95_c")) * change
    return days.where(F.col("spell_end") == F.col("day") + 2).select(
        "station_id", "date", "t3_c", "t95_c", "prior_c", F.when(F.abs(ehf) < 1e-6, 0.0).otherwise(ehf).alias("ehf")
    )


# Reference SQL (DuckDB dialect) for the climatology queries, over a view named hourly_raw.
_NUMERIC_T_SQL = f"""(SELECT * FROM ({CLEAN_READINGS_SQL})
  WHERE "timestamp" IS NOT NULL AND t_c IS NOT NULL AND NOT isnan(t_c))"""

STATION_TEMPERATURE_RECORDS_SQL = f"""
SELECT station_id, max(t_c) AS max_t_c, min("timestamp") FILTER (WHERE t_c = mx) AS max_at,
       min(t_c) AS min_t_c, min("timestamp") FILTER (WHERE t_c = mn) AS min_at,
       CAST(count(*) AS BIGINT) AS nb_releves
FROM (SELECT *, max(t_c) OVER (PARTITION BY station_id) AS mx, min(t_c) OVER (PARTITION BY station_id) AS mn
      FROM {_NUMERIC_T_SQL})
GROUP BY station_id
"""

HOUR_OF_DAILY_MAX_SQL = f"""
WITH peaks AS (
  SELECT departement, min("hour") FILTER (WHERE t_c = mx) AS "hour"
  FROM (SELECT *, max(t_c) OVER (PARTITION BY station_id, CAST("timestamp" AS DATE)) AS mx FROM {_NUMERIC_T_SQL})
  GROUP BY station_id, departement, CAST("timestamp" AS DATE)
)
SELECT departement, "hour", CAST(count(*) AS BIGINT) AS nb_station_days,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY departement) AS pct
FROM peaks GROUP BY departement, "hour"
"""

TROPICAL_NIGHTS_SQL = f"""
SELECT station_id, CAST(year("date") AS INTEGER) AS "year", CAST(count(*) AS BIGINT) AS nb_days,
       CAST(count(*) FILTER (WHERE night_c >= 20.0) AS BIGINT) AS nb_tropical_nights
FROM {DAY_VALUES_SQL} WHERE night_c IS NOT NULL
GROUP BY station_id, year("date")
"""

HOT_DAYS_PER_STATION_YEAR_SQL = f"""
SELECT station_id, CAST(year("date") AS INTEGER) AS "year", CAST(count(*) AS BIGINT) AS nb_days,
       CAST(count(*) FILTER (WHERE day_c >= 30.0) AS BIGINT) AS nb_days_ge_30,
       CAST(count(*) FILTER (WHERE day_c >= 35.0) AS BIGINT) AS nb_days_ge_35,
       max(day_c) AS max_tx_c
FROM {DAY_VALUES_SQL} WHERE day_c IS NOT NULL
GROUP BY station_id, year("date")
"""

MONTHLY_STATION_CLIMATOLOGY_SQL = f"""
SELECT station_id, CAST(month("date") AS INTEGER) AS "month", avg(day_c) AS mean_tx_c, avg(night_c) AS mean_tn_c,
       CAST(count(*) AS BIGINT) AS nb_days, CAST(count(DISTINCT year("date")) AS BIGINT) AS nb_years
FROM {DAY_VALUES_SQL}
GROUP BY station_id, month("date")
"""

DAILY_RECORDS_BROKEN_SQL = f"""
SELECT station_id, "date", temperature_jour_c, previous_record, nb_prior_days FROM (
  SELECT station_id, "date", day_c AS temperature_jour_c,
         max(day_c) OVER w AS previous_record, CAST(count(*) OVER w AS BIGINT) AS nb_prior_days
  FROM {DAY_VALUES_SQL} WHERE day_c IS NOT NULL
  WINDOW w AS (PARTITION BY station_id ORDER BY "date" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
WHERE nb_prior_days >= 365 AND temperature_jour_c > previous_record
"""

THREE_DAY_HEAT_INDICATORS_SQL = f"""
WITH d AS (SELECT * FROM {DAY_VALUES_SQL} WHERE day_c IS NOT NULL AND night_c IS NOT NULL)
SELECT a.station_id, a."date", (a.night_c + b.night_c + c.night_c) / 3 AS ibm_n_c,
       (a.day_c + b.day_c + c.day_c) / 3 AS ibm_x_c
FROM d a
JOIN d b ON b.station_id = a.station_id AND b."date" = a."date" - 1
JOIN d c ON c.station_id = a.station_id AND c."date" = a."date" - 2
"""

STATION_TX_PERCENTILES_SQL = f"""
SELECT station_id, CAST(max(n) AS BIGINT) AS nb_days,
       min(day_c) FILTER (WHERE rn >= 0.5 * n) AS p50_tx_c,
       min(day_c) FILTER (WHERE rn >= 0.9 * n) AS p90_tx_c,
       min(day_c) FILTER (WHERE rn >= 0.99 * n) AS p99_tx_c
FROM (SELECT station_id, day_c, row_number() OVER (PARTITION BY station_id ORDER BY day_c) AS rn,
             count(*) OVER (PARTITION BY station_id) AS n
      FROM {DAY_VALUES_SQL} WHERE day_c IS NOT NULL)
GROUP BY station_id
"""

HUMIDEX_DAILY_MAX_SQL = r"""
WITH l AS (
  SELECT NUM_POSTE AS station_id, ts,
    CASE WHEN regexp_full_match(T, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(trim(T) AS DOUBLE) END AS t,
    CASE WHEN regexp_full_match(TD, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(trim(TD) AS DOUBLE) END AS td
  FROM (SELECT *, CASE WHEN regexp_full_match(AAAAMMJJHH, '[0-9]{10}') THEN try_strptime(AAAAMMJJHH, '%Y%m%d%H') END AS ts
        FROM hourly_raw)
),
x AS (
  SELECT station_id, CAST(ts AS DATE) AS d, hour(ts) AS h, t,
    t + 0.5555::DOUBLE * (6.11::DOUBLE * exp(5417.7530::DOUBLE * (1.0::DOUBLE / 273.16::DOUBLE - 1.0::DOUBLE / (273.15::DOUBLE + td))) - 10.0::DOUBLE) AS hx
  FROM l WHERE ts IS NOT NULL AND t IS NOT NULL AND td IS NOT NULL
)
SELECT station_id, d AS "date", max(hx) AS humidex_max, max(t) FILTER (WHERE hx = mx) AS t_at_max,
       CAST(count(DISTINCT h) AS BIGINT) AS nb_hours
FROM (SELECT *, max(hx) OVER (PARTITION BY station_id, d) AS mx FROM x)
GROUP BY station_id, d
"""

STATION_WARMING_TREND_SQL = f"""
WITH y AS (
  SELECT station_id, year("date") AS yr, avg(day_c) AS m, count(*) AS n
  FROM {DAY_VALUES_SQL} WHERE day_c IS NOT NULL GROUP BY station_id, year("date")
)
SELECT station_id, CAST(count(*) AS BIGINT) AS nb_years, regr_slope(m, yr) * 10 AS slope_c_per_decade,
       avg(m) AS mean_tx_c
FROM y WHERE n >= 300 GROUP BY station_id HAVING count(*) >= 10
"""
