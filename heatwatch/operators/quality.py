"""Data-quality checks on raw lines and clean readings.

Validation reasons, repeated lines and deliveries, late lines, quality codes, contradictory
readings, sensor spikes, outages and hourly coverage. All of them are aggregates keyed by station
and hour or by file, or windows over one row per station-hour, whose length the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.functions.parsing import DECIMAL_PATTERN, is_blank, is_number, parse_reading_time
from heatwatch.operators.cleaning import CLEAN_READINGS_DELIVERED_SQL, CLEAN_READINGS_SQL, LATEST_DELIVERY_READINGS_SQL, normalize_readings
from heatwatch.operators.repeats import counted_lines, split_repeated
from heatwatch.operators.schema import CODED_MEASURES
from heatwatch.sources.upserts import exists

TEMPERATURE_TEXT = ["T", "TN", "TX"]
PLAUSIBLE_MIN_C = -60.0
PLAUSIBLE_MAX_C = 60.0
LATE_AFTER_HOURS = 24
SPIKE_JUMP_C = 10.0
GAP_MIN_HOURS = 24
MAX_FILLED_HOURS = 3


def rejection_reason(min_c: float = PLAUSIBLE_MIN_C, max_c: float = PLAUSIBLE_MAX_C) -> F.Column:
    """The first validation a raw line fails, or null when it passes every check.

    In order: bad_time (not a real yyyyMMddHH hour), missing_temperature (T, TN or TX null or
    empty), bad_number (not a plain '.' decimal; NaN fails), tn_above_tx, out_of_range.
    """
    plain = [F.col(c).rlike(DECIMAL_PATTERN) for c in TEMPERATURE_TEXT]
    t, tn, tx = (F.col(c).try_cast("double") for c in TEMPERATURE_TEXT)
    out = [(v < min_c) | (v > max_c) for v in (t, tn, tx)]
    return (
        F.when(parse_reading_time("AAAAMMJJHH").isNull(), F.lit("bad_time"))
        .when(is_blank("T") | is_blank("TN") | is_blank("TX"), F.lit("missing_temperature"))
        .when(~(plain[0] & plain[1] & plain[2]), F.lit("bad_number"))
        .when(tn > tx, F.lit("tn_above_tx"))
        .when(out[0] | out[1] | out[2], F.lit("out_of_range"))
    )


def quarantine_bad_readings(raw: DataFrame) -> DataFrame:
    """Raw lines failing validation, with their first failing reason; repeats kept."""
    return (
        raw.select("NUM_POSTE", "AAAAMMJJHH", "source_file", "received_at", rejection_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def append_new_files(rows: DataFrame, path: str) -> None:
    """Append the rows of delivered files that have none at path yet, so that a repeated run adds nothing."""
    if exists(rows.sparkSession, path):
        held = rows.sparkSession.read.parquet(path).select(F.col("source_file").alias("held")).distinct()
        rows = rows.join(held, F.col("source_file").eqNullSafe(F.col("held")), "left_anti")
    rows.write.mode("append").parquet(path)


def split_by_quality(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Add passing lines to the clean readings and failing ones to the quarantine; returns the latter.

    The clean readings keep source_file and received_at. The quarantine keeps only what identifies a line.
    raw holds whole files; those already stored are left as they are.
    """
    passing = raw.where(rejection_reason().isNull())
    append_new_files(normalize_readings(passing, keep=["source_file", "received_at"]), clean_path)
    append_new_files(quarantine_bad_readings(raw), quarantine_path)
    return raw.sparkSession.read.parquet(quarantine_path)


def delivery_figures(raw: DataFrame, max_missing_pct: float = 10.0, max_repeated_pct: float = 1.0) -> DataFrame:
    """Quality figures of every delivered file, and whether it is accepted.

    Lines are counted by content, then by hour, station and file, so no file meets in one task before it is small.
    """
    copies = counted_lines(raw)
    missing = is_blank("T") | is_blank("TN") | is_blank("TX")
    hours = copies.groupBy("source_file", "NUM_POSTE", parse_reading_time("AAAAMMJJHH").alias("hour")).agg(
        F.sum("copies").alias("lines"), F.count("*").alias("distinct"), F.sum(F.when(missing, F.col("copies")).otherwise(0)).alias("missing")
    )
    span = F.timestamp_diff("HOUR", F.min("hour"), F.max("hour")) + 1
    stations = hours.groupBy("source_file", "NUM_POSTE").agg(
        *[F.sum(c).alias(c) for c in ("lines", "distinct", "missing")], span.alias("span"), F.count("hour").alias("present")
    )

    def pct(part: Column, whole: Column) -> Column:
        return part * 100.0 / whole

    lines = F.sum("lines")
    figures = stations.groupBy("source_file").agg(
        lines.alias("nb_lines"),
        F.count("*").alias("nb_stations"),
        pct(F.max("lines"), lines).alias("max_station_pct"),
        pct(F.sum("missing"), lines).alias("pct_missing"),
        pct(lines - F.sum("distinct"), lines).alias("pct_repeated"),
        pct(F.sum("span") - F.sum("present"), F.sum("span")).alias("pct_absent_hours"),
    )
    accepted = (F.col("pct_missing") <= max_missing_pct) & (F.col("pct_repeated") <= max_repeated_pct)
    return figures.withColumn("accepted", accepted)


def publish_accepted_files(raw: DataFrame, folder: str) -> DataFrame:
    """Store each file's figures, the clean readings of accepted files and the held lines of the others.

    raw holds whole files; those already judged are left as they are.
    """
    append_new_files(delivery_figures(raw), f"{folder}/figures")
    figures = raw.sparkSession.read.parquet(f"{folder}/figures")
    accepted = raw.join(figures.where("accepted"), "source_file", "left_semi")
    append_new_files(normalize_readings(accepted, keep=["source_file", "received_at"]), f"{folder}/clean")
    append_new_files(raw.join(figures.where("NOT accepted"), "source_file", "left_semi"), f"{folder}/held")
    return figures


def data_quality_by_station(raw: DataFrame) -> DataFrame:
    """Per station: lines, shares of missing T, U and PMER, bad times and exactly repeated lines.

    Copies of a line are counted first; every figure is then a sum over distinct lines, since copies
    share all flags.
    """
    flags = {
        "m_t": is_blank("T"),
        "m_u": is_blank("U"),
        "m_pmer": is_blank("PMER"),
        "bad_time": parse_reading_time("AAAAMMJJHH").isNull(),
    }
    per_line = counted_lines(raw).select(
        F.col("NUM_POSTE").alias("station_id"),
        "copies",
        *[F.when(cond, F.col("copies")).otherwise(F.lit(0)).alias(k) for k, cond in flags.items()],
    )
    s = per_line.groupBy("station_id").agg(
        F.sum("copies").alias("nb_lines"),
        F.count(F.lit(1)).alias("nb_distinct"),
        *[F.sum(k).alias(k) for k in flags],
    )

    def pct(k: str) -> F.Column:
        return F.col(k) * F.lit(100.0) / F.col("nb_lines")

    return s.select(
        "station_id",
        F.col("nb_lines").cast("long").alias("nb_lines"),
        pct("m_t").alias("pct_missing_t"),
        pct("m_u").alias("pct_missing_u"),
        pct("m_pmer").alias("pct_missing_pmer"),
        F.col("bad_time").cast("long").alias("nb_bad_time"),
        (F.col("nb_lines") - F.col("nb_distinct")).cast("long").alias("nb_repeated_lines"),
    )


def duplicate_station_hours(clean: DataFrame) -> DataFrame:
    """Station-hours read more than once; distinct t_c values among them (null and NaN one each)."""
    timed = clean.where(F.col("timestamp").isNotNull()).select("station_id", "timestamp", "t_c")
    return (
        split_repeated(timed, ["station_id", "timestamp"])[1]
        .groupBy("station_id", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("nb_lines"),
            (F.count_distinct("t_c") + F.max(F.col("t_c").isNull().cast("int"))).cast("long").alias("nb_distinct_t"),
        )
        .where(F.col("nb_lines") >= 2)
        .withColumn("conflicting", F.col("nb_distinct_t") > 1)
    )


def late_arrivals(raw: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per delivered file: lines, lines received more than late_after_hours after their hour, max delay.

    The delay compares wall-clock times: received_at minus the reading hour, both zone-free.
    """
    ts = parse_reading_time("AAAAMMJJHH")
    delay_us = F.timestamp_diff("MICROSECOND", ts, F.col("received_at"))
    return (
        raw.select("source_file", delay_us.alias("delay_us"))
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("nb_lines"),
            F.count_if(F.col("delay_us") > late_after_hours * 3_600_000_000).alias("nb_late"),
            F.max("delay_us").alias("max_us"),
        )
        .select("source_file", "nb_lines", "nb_late", (F.col("max_us") / F.lit(86_400_000_000.0)).alias("max_delay_days"))
    )


def quality_code_summary(raw: DataFrame) -> DataFrame:
    """Per (measure, quality code): values carrying the code and their share of all lines.

    The nine code columns are unpivoted into (measure, code) pairs and counted in one partially
    aggregated pass; the share divides by the line count, the sum over each measure's codes.
    """
    codes = raw.select(*[F.col(f"Q{m}").alias(m) for m in CODED_MEASURES]).unpivot(
        [], CODED_MEASURES, "measure", "quality_code"
    )
    counts = codes.groupBy("measure", "quality_code").agg(F.count(F.lit(1)).alias("nb_values"))
    total = F.sum("nb_values").over(Window.partitionBy("measure"))
    return counts.select(
        "measure", "quality_code", "nb_values", (F.col("nb_values") * F.lit(100.0) / total).alias("pct")
    )


def tn_tx_inconsistency(clean: DataFrame) -> DataFrame:
    """Readings with numeric t_c, tn_c, tx_c where tn_c > tx_c, or else t_c lies outside them."""
    issue = F.when(F.col("tn_c") > F.col("tx_c"), F.lit("tn_above_tx")).when(
        (F.col("t_c") < F.col("tn_c")) | (F.col("t_c") > F.col("tx_c")), F.lit("t_outside_range")
    )
    return (
        clean.where(is_number("t_c") & is_number("tn_c") & is_number("tx_c"))
        .select("station_id", "timestamp", "t_c", "tn_c", "tx_c", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def _neighbours(current: DataFrame) -> DataFrame:
    """Numeric readings with the time and temperature of the station's readings before and after.

    `current` has one reading per station-hour, so a station's window is bounded by the calendar.
    """
    w = Window.partitionBy("station_id").orderBy("timestamp")
    reading = F.struct("timestamp", "t_c")
    return current.where(is_number("t_c")).select(
        "station_id", "timestamp", "t_c", F.lag(reading).over(w).alias("before"), F.lead(reading).over(w).alias("after")
    )


def spike_detection(current: DataFrame, jump_c: float = SPIKE_JUMP_C) -> DataFrame:
    """Readings whose t_c is more than jump_c above, or below, those exactly an hour before and after."""
    hour = F.expr("INTERVAL 1 HOUR")
    t, before, after = F.col("t_c"), F.col("before.t_c"), F.col("after.t_c")
    adjacent = (F.col("before.timestamp") == F.col("timestamp") - hour) & (F.col("after.timestamp") == F.col("timestamp") + hour)
    up = (t - before > jump_c) & (t - after > jump_c)
    down = (before - t > jump_c) & (after - t > jump_c)
    return _neighbours(current).where(adjacent & (up | down)).select(
        "station_id", "timestamp", "t_c", before.alias("prev_t_c"), after.alias("next_t_c")
    )


def gap_fill_interpolation(current: DataFrame, max_missing: int = MAX_FILLED_HOURS) -> DataFrame:
    """Readings with numeric t_c plus linearly interpolated values for short gaps (filled true).

    The hours missing before the station's next reading are filled when there are at most max_missing;
    only they are created beside the readings themselves.
    """
    hours = F.timestamp_diff("HOUR", F.col("timestamp"), F.col("after.timestamp"))
    steps = F.when(hours.between(2, max_missing + 1), F.sequence(F.lit(0), (hours - 1).cast("int"))).otherwise(F.array(F.lit(0)))
    step = F.col("step")
    rise = (F.col("after.t_c") - F.col("t_c")) * (step / F.col("hours"))
    return _neighbours(current).select("*", hours.alias("hours"), F.explode(steps).alias("step")).select(
        "station_id",
        F.timestamp_add("HOUR", step, F.col("timestamp")).alias("timestamp"),
        F.when(step == 0, F.col("t_c")).otherwise(F.col("t_c") + rise).alias("t_c"),
        (step > 0).alias("filled"),
    )


def station_hours(clean: DataFrame) -> DataFrame:
    """Distinct (station_id, timestamp) pairs with a valid time."""
    return clean.where(F.col("timestamp").isNotNull()).select("station_id", "timestamp").distinct()


def station_gaps(clean: DataFrame, min_gap_hours: int = GAP_MIN_HOURS) -> DataFrame:
    """Stretches of more than min_gap_hours between consecutive distinct reading hours of a station.

    After de-duplication a station has at most one row per hour (about 480,000 for 55 years), so
    the lag window keyed by station is bounded by the calendar, not by delivery volume.
    """
    w = Window.partitionBy("station_id").orderBy("timestamp")
    pairs = station_hours(clean).select(
        "station_id", F.lag("timestamp").over(w).alias("gap_start"), F.col("timestamp").alias("gap_end")
    )
    hours = F.timestamp_diff("HOUR", F.col("gap_start"), F.col("gap_end"))
    return pairs.where(F.col("gap_start").isNotNull() & (F.timestamp_diff("SECOND", F.col("gap_start"), F.col("gap_end")) > min_gap_hours * 3600)).select(
        "station_id", "gap_start", "gap_end", (hours - F.lit(1)).cast("long").alias("missing_hours")
    )


def station_hourly_coverage(clean: DataFrame) -> DataFrame:
    """Per (station_id, year): distinct reading hours, hours in the year and their share."""
    leap = ((F.col("year") % 4 == 0) & (F.col("year") % 100 != 0)) | (F.col("year") % 400 == 0)
    hours_in_year = F.when(leap, F.lit(8784)).otherwise(F.lit(8760))
    return (
        station_hours(clean)
        .groupBy("station_id", F.year("timestamp").alias("year"))
        .agg(F.count(F.lit(1)).alias("nb_hours"))
        .select(
            "station_id",
            "year",
            "nb_hours",
            hours_in_year.alias("hours_in_year"),
            (F.col("nb_hours") * F.lit(100.0) / hours_in_year).alias("coverage_pct"),
        )
    )


def revision_conflicts(revisions: DataFrame, raw: DataFrame) -> DataFrame:
    """Targets corrected by two or more distinct revisions; distinct values, latest value, target found.

    Only raw lines of a conflicting target, few beside all lines, are reduced to distinct keys.
    """
    r = revisions.select("revision_id", "NUM_POSTE", "AAAAMMJJHH", "measure", "value", "issued_at").distinct()
    g = r.groupBy(F.col("NUM_POSTE").alias("station_id"), "AAAAMMJJHH", "measure").agg(
        F.count_distinct("revision_id").alias("nb_revisions"),
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).cast("long").alias("nb_distinct_values"),
        F.max_by("value", F.struct("issued_at", "revision_id")).alias("latest_value"),
    ).where(F.col("nb_revisions") >= 2)
    lines = raw.select(F.col("NUM_POSTE").alias("station_id"), "AAAAMMJJHH")
    keys = lines.join(g, ["station_id", "AAAAMMJJHH"], "left_semi").distinct().withColumn("target_found", F.lit(True))
    return g.join(keys, ["station_id", "AAAAMMJJHH"], "left").select(
        "station_id",
        "AAAAMMJJHH",
        "measure",
        "nb_revisions",
        "nb_distinct_values",
        "latest_value",
        F.coalesce("target_found", F.lit(False)).alias("target_found"),
    )



# Reference SQL (DuckDB dialect) for the data-quality queries, over a view named hourly_raw.
_RAW_TIMED_SQL = r"""(SELECT *,
  CASE WHEN regexp_full_match(AAAAMMJJHH, '[0-9]{10}') THEN try_strptime(AAAAMMJJHH, '%Y%m%d%H') END AS ts
  FROM hourly_raw)"""

_PLAIN = r"'\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*'"

QUARANTINE_BAD_READINGS_SQL = f"""
SELECT NUM_POSTE, AAAAMMJJHH, source_file, received_at, reason FROM (
  SELECT *, CASE
    WHEN ts IS NULL THEN 'bad_time'
    WHEN T IS NULL OR T = '' OR TN IS NULL OR TN = '' OR TX IS NULL OR TX = '' THEN 'missing_temperature'
    WHEN NOT (regexp_full_match(T, {_PLAIN}) AND regexp_full_match(TN, {_PLAIN}) AND regexp_full_match(TX, {_PLAIN}))
      THEN 'bad_number'
    WHEN CAST(trim(TN) AS DOUBLE) > CAST(trim(TX) AS DOUBLE) THEN 'tn_above_tx'
    WHEN CAST(trim(T) AS DOUBLE) NOT BETWEEN -60 AND 60 OR CAST(trim(TN) AS DOUBLE) NOT BETWEEN -60 AND 60
      OR CAST(trim(TX) AS DOUBLE) NOT BETWEEN -60 AND 60 THEN 'out_of_range'
  END AS reason
  FROM {_RAW_TIMED_SQL})
WHERE reason IS NOT NULL
"""

DATA_QUALITY_BY_STATION_SQL = f"""
WITH lines AS (SELECT *, count(*) AS copies FROM hourly_raw GROUP BY ALL)
SELECT NUM_POSTE AS station_id, CAST(sum(copies) AS BIGINT) AS nb_lines,
  sum(CASE WHEN T IS NULL OR T = '' THEN copies ELSE 0 END) * 100.0 / sum(copies) AS pct_missing_t,
  sum(CASE WHEN U IS NULL OR U = '' THEN copies ELSE 0 END) * 100.0 / sum(copies) AS pct_missing_u,
  sum(CASE WHEN PMER IS NULL OR PMER = '' THEN copies ELSE 0 END) * 100.0 / sum(copies) AS pct_missing_pmer,
  CAST(sum(CASE WHEN ts IS NULL THEN copies ELSE 0 END) AS BIGINT) AS nb_bad_time,
  CAST(sum(copies) - count(*) AS BIGINT) AS nb_repeated_lines
FROM (SELECT *, CASE WHEN regexp_full_match(AAAAMMJJHH, '[0-9]{{10}}') THEN try_strptime(AAAAMMJJHH, '%Y%m%d%H') END AS ts
      FROM lines)
GROUP BY NUM_POSTE
"""

DUPLICATE_STATION_HOURS_SQL = f"""
SELECT station_id, "timestamp", CAST(count(*) AS BIGINT) AS nb_lines,
  CAST(count(DISTINCT t_c) + max(CASE WHEN t_c IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS nb_distinct_t,
  count(DISTINCT t_c) + max(CASE WHEN t_c IS NULL THEN 1 ELSE 0 END) > 1 AS conflicting
FROM ({CLEAN_READINGS_SQL}) WHERE "timestamp" IS NOT NULL
GROUP BY station_id, "timestamp" HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = f"""
SELECT source_file, CAST(count(*) AS BIGINT) AS nb_lines,
  CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 86400000000) AS BIGINT) AS nb_late,
  max(epoch_us(received_at) - epoch_us(ts)) / 86400000000.0 AS max_delay_days
FROM {_RAW_TIMED_SQL} GROUP BY source_file
"""

QUALITY_CODE_SUMMARY_SQL = (
    "SELECT measure, quality_code, CAST(count(*) AS BIGINT) AS nb_values,\n"
    "  count(*) * 100.0 / (SELECT count(*) FROM hourly_raw) AS pct\nFROM (\n"
    + "\n  UNION ALL ".join(f"SELECT '{m}' AS measure, Q{m} AS quality_code FROM hourly_raw" for m in CODED_MEASURES)
    + "\n) GROUP BY measure, quality_code\n"
)

TN_TX_INCONSISTENCY_SQL = f"""
SELECT station_id, "timestamp", t_c, tn_c, tx_c,
  CASE WHEN tn_c > tx_c THEN 'tn_above_tx' ELSE 't_outside_range' END AS issue
FROM ({CLEAN_READINGS_SQL})
WHERE t_c IS NOT NULL AND NOT isnan(t_c) AND tn_c IS NOT NULL AND NOT isnan(tn_c)
  AND tx_c IS NOT NULL AND NOT isnan(tx_c)
  AND (tn_c > tx_c OR t_c < tn_c OR t_c > tx_c)
"""

REVISION_CONFLICTS_SQL = """
WITH r AS (SELECT DISTINCT revision_id, NUM_POSTE, AAAAMMJJHH, measure, value, issued_at FROM revisions),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY NUM_POSTE, AAAAMMJJHH, measure
                               ORDER BY issued_at DESC, revision_id DESC) AS rn
  FROM r
)
SELECT NUM_POSTE AS station_id, AAAAMMJJHH, measure,
       CAST(count(DISTINCT revision_id) AS BIGINT) AS nb_revisions,
       CAST(count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS nb_distinct_values,
       max(CASE WHEN rn = 1 THEN value END) AS latest_value,
       EXISTS (SELECT 1 FROM hourly_raw h WHERE h.NUM_POSTE = ranked.NUM_POSTE
               AND h.AAAAMMJJHH = ranked.AAAAMMJJHH) AS target_found
FROM ranked
GROUP BY NUM_POSTE, AAAAMMJJHH, measure
HAVING count(DISTINCT revision_id) >= 2
"""

STATION_GAPS_SQL = f"""
WITH h AS (SELECT DISTINCT station_id, "timestamp" FROM ({CLEAN_READINGS_SQL}) WHERE "timestamp" IS NOT NULL),
p AS (SELECT station_id, lag("timestamp") OVER (PARTITION BY station_id ORDER BY "timestamp") AS gs,
             "timestamp" AS ge FROM h)
SELECT station_id, gs AS gap_start, ge AS gap_end, CAST(date_diff('hour', gs, ge) - 1 AS BIGINT) AS missing_hours
FROM p WHERE gs IS NOT NULL AND ge - gs > INTERVAL 24 HOUR
"""

STATION_HOURLY_COVERAGE_SQL = f"""
SELECT station_id, CAST(year("timestamp") AS INTEGER) AS "year", CAST(count(DISTINCT "timestamp") AS BIGINT) AS nb_hours,
       CAST(CASE WHEN (year("timestamp") % 4 = 0 AND year("timestamp") % 100 <> 0) OR year("timestamp") % 400 = 0
            THEN 8784 ELSE 8760 END AS INTEGER) AS hours_in_year,
       count(DISTINCT "timestamp") * 100.0 / CASE WHEN (year("timestamp") % 4 = 0 AND year("timestamp") % 100 <> 0)
            OR year("timestamp") % 400 = 0 THEN 8784 ELSE 8760 END AS coverage_pct
FROM ({CLEAN_READINGS_SQL}) WHERE "timestamp" IS NOT NULL
GROUP BY station_id, year("timestamp")
"""

_CURRENT_NUMERIC_SQL = f"""(SELECT station_id, "timestamp", t_c FROM ({LATEST_DELIVERY_READINGS_SQL})
  WHERE t_c IS NOT NULL AND NOT isnan(t_c))"""

SPIKE_DETECTION_SQL = f"""
WITH c AS {_CURRENT_NUMERIC_SQL}
SELECT c.station_id, c."timestamp", c.t_c, p.t_c AS prev_t_c, n.t_c AS next_t_c
FROM c
JOIN c p ON p.station_id = c.station_id AND p."timestamp" = c."timestamp" - INTERVAL 1 HOUR
JOIN c n ON n.station_id = c.station_id AND n."timestamp" = c."timestamp" + INTERVAL 1 HOUR
WHERE (c.t_c - p.t_c > 10.0 AND c.t_c - n.t_c > 10.0) OR (p.t_c - c.t_c > 10.0 AND n.t_c - c.t_c > 10.0)
"""

GAP_FILL_INTERPOLATION_SQL = f"""
WITH c AS {_CURRENT_NUMERIC_SQL},
nx AS (
  SELECT *, lead("timestamp") OVER w AS nts, lead(t_c) OVER w AS nt
  FROM c WINDOW w AS (PARTITION BY station_id ORDER BY "timestamp")
)
SELECT station_id, "timestamp", t_c, false AS filled FROM c
UNION ALL
SELECT station_id, "timestamp" + to_hours(k) AS "timestamp",
       t_c + (nt - t_c) * (CAST(k AS DOUBLE) / date_diff('hour', "timestamp", nts)) AS t_c, true AS filled
FROM nx CROSS JOIN (SELECT unnest([1, 2, 3]) AS k) r
WHERE nts IS NOT NULL AND date_diff('hour', "timestamp", nts) <= 4 AND k < date_diff('hour', "timestamp", nts)
"""
