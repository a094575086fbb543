"""From raw lines to clean readings, and the data-hygiene steps around it.

normalize_readings is the single typed view every analysis starts from. The other operators
handle what real deliveries contain: exact repeats, re-deliveries of a station-hour, later
corrections and lines that fail validation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.functions.parsing import descending_text_key, is_blank, parse_decimal, parse_reading_time
from heatwatch.operators.repeats import counted_lines, split_repeated
from heatwatch.operators.schema import CLEAN_COLUMNS

DELIVERY_COLUMNS = ["source_file", "received_at"]


def clean_reading_columns(ts: Column | None = None) -> list[Column]:
    """The 14 clean columns as expressions over a raw line."""
    ts = parse_reading_time("AAAAMMJJHH") if ts is None else ts
    return [
        F.col("NUM_POSTE").alias("station_id"),
        F.col("NOM_USUEL").alias("station_name"),
        F.substring("NUM_POSTE", 1, 2).alias("departement"),
        F.col("LAT"),
        F.col("LON"),
        F.col("ALTI"),
        ts.alias("timestamp"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
        parse_decimal("T").alias("t_c"),
        parse_decimal("TN").alias("tn_c"),
        parse_decimal("TX").alias("tx_c"),
    ]


def has_temperatures() -> Column:
    """Lines the cleaning keeps: T, TN and TX all present and non-empty (checked before parsing)."""
    return ~is_blank("T") & ~is_blank("TN") & ~is_blank("TX")


def normalize_readings(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw lines to clean readings.

    Lines missing T, TN or TX are dropped; repeated lines are kept. Malformed times and numbers
    become null rather than failing. `keep` names extra raw columns to carry along, such as
    source_file and received_at.
    """
    extra = [F.col(c) for c in (keep or [])]
    return raw.where(has_temperatures()).select(*clean_reading_columns(), *extra)


def dedup_readings(raw: DataFrame) -> DataFrame:
    """Distinct raw lines; all columns compared, nulls equal to nulls.

    Only lines that may have a copy are shuffled; all others stay where they were read.
    """
    return counted_lines(raw).drop("copies")


LATEST_COLUMNS = [
    "station_id",
    "station_name",
    "departement",
    "timestamp",
    "t_c",
    "tn_c",
    "tx_c",
    "source_file",
    "received_at",
]


def delivery_order(prefix: str = "") -> Column:
    """Sort key of the deliveries of a station-hour; the largest is the current one.

    The latest received_at, then the larger source_file, the smaller T, TN, TX and U text (a missing U
    last) and the smaller station name. prefix leads to the columns inside a struct.
    """
    texts = [descending_text_key(prefix + c) for c in ("T", "TN", "TX", "U", "station_name")]
    return F.struct(F.col(prefix + "received_at"), F.col(prefix + "source_file"), *texts)


def latest_delivery_readings(raw: DataFrame, with_humidity: bool = False) -> DataFrame:
    """One reading per station-hour: the most recently delivered clean reading wins.

    Ties go to the larger source_file, then to the smaller T, TN, TX text, then to the smaller U
    text (a missing U last) and station name, so the pick never depends on task order. Lines dropped by the
    cleaning never win. Station-hours delivered once stay where they were read. The others meet in a
    grouped max_by, keyed by the hour too, which spreads even the busiest station over all tasks.

    with_humidity adds u_pct, the winning line's U read as a number.
    """
    clean = raw.where(has_temperatures()).select(
        *clean_reading_columns(),
        "source_file",
        "received_at",
        "T",
        "TN",
        "TX",
        "U",
    ).where(F.col("timestamp").isNotNull())
    payload = ["station_name", "departement", "t_c", "tn_c", "tx_c", "source_file", "received_at", "U"]
    single, others = split_repeated(clean, ["station_id", "timestamp"])
    latest = others.groupBy("station_id", "timestamp").agg(F.max_by(F.struct(*payload), delivery_order()).alias("w"))
    winner = single.select("station_id", "timestamp", F.struct(*payload).alias("w")).unionByName(latest)
    cols = [F.col(c) if c in ("station_id", "timestamp") else F.col(f"w.{c}").alias(c) for c in LATEST_COLUMNS]
    if with_humidity:
        cols.append(parse_decimal(F.col("w.U")).alias("u_pct"))
    return winner.select(*cols)


# Reference SQL (DuckDB dialect) for the clean readings, over a view named hourly_raw. It states
# the same rules as normalize_readings and is the base of the other reference queries.
_CLEAN_READINGS_TEMPLATE = r"""
SELECT
  NUM_POSTE AS station_id,
  NOM_USUEL AS station_name,
  substr(NUM_POSTE, 1, 2) AS departement,
  LAT, LON, ALTI,
  ts AS "timestamp",
  CAST(year(ts) AS INTEGER) AS "year",
  CAST(month(ts) AS INTEGER) AS "month",
  CAST(day(ts) AS INTEGER) AS "day",
  CAST(hour(ts) AS INTEGER) AS "hour",
  CASE WHEN regexp_full_match(T, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN TRY_CAST(trim(T) AS DOUBLE)
       WHEN trim(T) = 'NaN' THEN 'NaN'::DOUBLE END AS t_c,
  CASE WHEN regexp_full_match(TN, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN TRY_CAST(trim(TN) AS DOUBLE)
       WHEN trim(TN) = 'NaN' THEN 'NaN'::DOUBLE END AS tn_c,
  CASE WHEN regexp_full_match(TX, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN TRY_CAST(trim(TX) AS DOUBLE)
       WHEN trim(TX) = 'NaN' THEN 'NaN'::DOUBLE END AS tx_c{extra}
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(AAAAMMJJHH, '[0-9]{10}') THEN try_strptime(AAAAMMJJHH, '%Y%m%d%H') END AS ts
  FROM hourly_raw
  WHERE T IS NOT NULL AND T <> '' AND TN IS NOT NULL AND TN <> '' AND TX IS NOT NULL AND TX <> ''
)
"""

CLEAN_READINGS_SQL = _CLEAN_READINGS_TEMPLATE.replace("{extra}", "")

# The clean readings with their delivery and the raw temperature text, for delivery-aware queries.
CLEAN_READINGS_DELIVERED_SQL = _CLEAN_READINGS_TEMPLATE.replace(
    "{extra}", ", source_file, received_at, T AS t_text, TN AS tn_text, TX AS tx_text, U AS u_text"
)

DEDUP_READINGS_SQL = "SELECT DISTINCT * FROM hourly_raw"

LATEST_DELIVERY_READINGS_SQL = f"""
SELECT station_id, station_name, departement, "timestamp", t_c, tn_c, tx_c, source_file, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, "timestamp"
    ORDER BY received_at DESC, source_file DESC, t_text, tn_text, tx_text, u_text NULLS LAST, station_name) AS rn
  FROM ({CLEAN_READINGS_DELIVERED_SQL}) WHERE "timestamp" IS NOT NULL)
WHERE rn = 1
"""
