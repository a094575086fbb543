"""Corrections to single readings merged into the station-hour table.

A revision targets one measure of one station-hour. Per target the latest issued revision wins;
the winners are pivoted into one row per station-hour and merged into the current readings with
a left join on (station_id, timestamp).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.functions.parsing import DECIMAL_PATTERN, parse_decimal, parse_reading_time
from heatwatch.operators.cleaning import CLEAN_READINGS_DELIVERED_SQL, latest_delivery_readings
from heatwatch.operators.daily import DAILY_STATION_EXTREMES_SQL
from heatwatch.operators.episodes import HEATWAVE_EPISODES_SQL

# Measures a revision may correct, and the clean column each one sets.
REVISED_MEASURES = {"T": "t_c", "TN": "tn_c", "TX": "tx_c", "U": "u_pct"}

REVISED_COLUMNS = ["station_id", "timestamp", "t_c", "tn_c", "tx_c", "u_pct", "revised"]


def valid_revisions(revisions: DataFrame) -> DataFrame:
    """Revisions of a real hour and a known measure whose value is a plain decimal number or null."""
    return revisions.select(
        F.col("NUM_POSTE").alias("station_id"),
        parse_reading_time("AAAAMMJJHH").alias("timestamp"),
        "measure",
        "value",
        "issued_at",
        "revision_id",
    ).where(
        F.col("timestamp").isNotNull()
        & F.col("measure").isin(list(REVISED_MEASURES))
        & (F.col("value").isNull() | F.col("value").rlike(DECIMAL_PATTERN))
    )


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """One row per station-hour with a valid revision: for each measure, its winning value.

    Per (station, hour, measure) the latest issued_at wins, ties by larger revision_id; repeated rows
    change nothing. Each measure gives a struct column rev_<measure> whose field v is the new value
    (null withdraws it); the struct itself is null when the measure was not revised.
    """
    valid = valid_revisions(revisions).withColumn("order", F.struct("issued_at", "revision_id"))
    picks = [
        F.max_by(F.struct(parse_decimal("value").alias("v")), F.when(F.col("measure") == m, F.col("order"))).alias(
            f"rev_{m}"
        )
        for m in REVISED_MEASURES
    ]
    return valid.groupBy("station_id", "timestamp").agg(*picks)


def apply_revisions(current: DataFrame, revisions: DataFrame) -> DataFrame:
    """The current station-hour readings with their winning revisions applied.

    `current` has one row per (station_id, timestamp) and the columns t_c, tn_c, tx_c, u_pct.
    Revisions of absent readings create nothing. Other columns of `current` are kept; revised
    tells whether any measure was corrected.
    """
    wins = winning_revisions(revisions)
    merged = current.join(wins, ["station_id", "timestamp"], "left")
    sets = {
        col: F.when(F.col(f"rev_{m}").isNotNull(), F.col(f"rev_{m}.v")).otherwise(F.col(col))
        for m, col in REVISED_MEASURES.items()
    }
    any_rev = F.lit(False)
    for m in REVISED_MEASURES:
        any_rev = any_rev | F.col(f"rev_{m}").isNotNull()
    keep = [c for c in current.columns if c not in sets]
    return merged.select(*keep, *[e.alias(c) for c, e in sets.items()], any_rev.alias("revised"))


def current_revised_readings(raw: DataFrame, revisions: DataFrame) -> DataFrame:
    """Latest delivery per station-hour, with humidity, after corrections: all columns kept."""
    return apply_revisions(latest_delivery_readings(raw, with_humidity=True), revisions)


# Reference SQL (DuckDB dialect) for corrected readings, over views hourly_raw and revisions: the
# latest delivery per station-hour with the winning correction of each measure applied.
_PLAIN_DECIMAL = r"'\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*'"

_REVISED_READINGS_SQL = f"""
WITH cur AS (
  SELECT * FROM (
    SELECT station_id, station_name, departement, "timestamp", t_c, tn_c, tx_c,
      CASE WHEN regexp_full_match(u_text, {_PLAIN_DECIMAL}) THEN CAST(trim(u_text) AS DOUBLE)
           WHEN trim(u_text) = 'NaN' THEN 'NaN'::DOUBLE END AS u_pct,
      row_number() OVER (PARTITION BY station_id, "timestamp"
                         ORDER BY received_at DESC, source_file DESC, t_text, tn_text, tx_text,
                                  u_text NULLS LAST, station_name) AS rn
    FROM ({CLEAN_READINGS_DELIVERED_SQL}) WHERE "timestamp" IS NOT NULL)
  WHERE rn = 1
),
rev AS (
  SELECT NUM_POSTE AS station_id, try_strptime(AAAAMMJJHH, '%Y%m%d%H') AS ts, measure, value FROM (
    SELECT *, row_number() OVER (PARTITION BY NUM_POSTE, AAAAMMJJHH, measure
                                 ORDER BY issued_at DESC, revision_id DESC) AS rn
    FROM (SELECT DISTINCT revision_id, NUM_POSTE, AAAAMMJJHH, measure, value, issued_at FROM revisions)
    WHERE regexp_full_match(AAAAMMJJHH, '[0-9]{{10}}') AND try_strptime(AAAAMMJJHH, '%Y%m%d%H') IS NOT NULL
      AND measure IN ('T', 'TN', 'TX', 'U') AND (value IS NULL OR regexp_full_match(value, {_PLAIN_DECIMAL})))
  WHERE rn = 1
),
piv AS (
  SELECT station_id, ts,
    bool_or(measure = 'T') AS has_t, max(CASE WHEN measure = 'T' THEN CAST(trim(value) AS DOUBLE) END) AS v_t,
    bool_or(measure = 'TN') AS has_tn, max(CASE WHEN measure = 'TN' THEN CAST(trim(value) AS DOUBLE) END) AS v_tn,
    bool_or(measure = 'TX') AS has_tx, max(CASE WHEN measure = 'TX' THEN CAST(trim(value) AS DOUBLE) END) AS v_tx,
    bool_or(measure = 'U') AS has_u, max(CASE WHEN measure = 'U' THEN CAST(trim(value) AS DOUBLE) END) AS v_u
  FROM rev GROUP BY station_id, ts
)
SELECT c.station_id, c.station_name, c.departement, c."timestamp",
  CASE WHEN p.has_t THEN p.v_t ELSE c.t_c END AS t_c,
  CASE WHEN p.has_tn THEN p.v_tn ELSE c.tn_c END AS tn_c,
  CASE WHEN p.has_tx THEN p.v_tx ELSE c.tx_c END AS tx_c,
  CASE WHEN p.has_u THEN p.v_u ELSE c.u_pct END AS u_pct,
  coalesce(p.has_t OR p.has_tn OR p.has_tx OR p.has_u, false) AS revised
FROM cur c LEFT JOIN piv p ON p.station_id = c.station_id AND p.ts = c."timestamp"
"""

APPLY_REVISIONS_SQL = f"""
SELECT station_id, "timestamp", t_c, tn_c, tx_c, u_pct, revised FROM ({_REVISED_READINGS_SQL})
"""

_REVISED_EXTREMES_SQL = f"""
SELECT departement, station_id, station_name, CAST("timestamp" AS DATE) AS "date",
       max(tx_c) AS temperature_jour_c, min(tn_c) AS temperature_nuit_c
FROM ({_REVISED_READINGS_SQL})
GROUP BY departement, station_id, station_name, CAST("timestamp" AS DATE)
"""

# The heatwave episode rules applied to the corrected readings: the episode SQL with its daily
# extremes taken from the corrected station-hours instead of every clean line.
HEATWAVE_EPISODES_CURRENT_SQL = (
    "SELECT departement, station_id, station_name, date_debut, date_fin, duree_jours FROM ("
    + HEATWAVE_EPISODES_SQL.replace(DAILY_STATION_EXTREMES_SQL, _REVISED_EXTREMES_SQL)
    + ")"
)
