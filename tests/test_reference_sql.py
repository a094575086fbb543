"""The Spark jobs against independent DuckDB SQL over the same stored tables, at sf0.01."""

from __future__ import annotations

import os

import duckdb
import pytest

from heatwatch.operators import cleaning, climate, daily, episodes, quality, revisions, spatial, stations, summaries
from heatwatch.sources import files
from heatwatch.plans import jobs

from result_rows import norm, rows_of, sort_key

TABLES = ["hourly_raw", "revisions", "stations", "departments", "heat_thresholds", "network_hourly"]

CASES = {
    "normalize_readings": (jobs.normalize_readings, cleaning.CLEAN_READINGS_SQL, False),
    "hot_hourly_readings": (jobs.hot_hourly_readings, summaries.HOT_HOURLY_READINGS_SQL, True),
    "heat_frequency_by_decade": (jobs.heat_frequency_by_decade, summaries.HEAT_FREQUENCY_BY_DECADE_SQL, True),
    "decade_frequency_by_department": (
        jobs.decade_frequency_by_department,
        summaries.DECADE_FREQUENCY_BY_DEPARTMENT_SQL,
        False,
    ),
    "daily_station_extremes": (jobs.daily_station_extremes, daily.DAILY_STATION_EXTREMES_SQL, False),
    "heatwave_days": (jobs.heatwave_days, episodes.HEATWAVE_DAYS_SQL, False),
    "heatwave_episodes": (jobs.heatwave_episodes, episodes.HEATWAVE_EPISODES_SQL, False),
    "longest_heatwave_by_department": (
        jobs.longest_heatwave_by_department,
        episodes.LONGEST_HEATWAVE_BY_DEPARTMENT_SQL,
        True,
    ),
    "daily_department_max": (jobs.daily_department_max, daily.DAILY_DEPARTMENT_MAX_SQL, False),
    "top_hottest_days": (jobs.top_hottest_days, summaries.TOP_HOTTEST_DAYS_SQL, True),
    "top_hottest_days_dated": (jobs.top_hottest_days_dated, summaries.TOP_HOTTEST_DAYS_DATED_SQL, True),
    "hot_day_count": (jobs.hot_day_count, summaries.HOT_DAY_COUNT_SQL, True),
    "dedup_readings": (jobs.dedup_readings, cleaning.DEDUP_READINGS_SQL, False),
    "latest_delivery_readings": (jobs.latest_delivery_readings, cleaning.LATEST_DELIVERY_READINGS_SQL, False),
    "quarantine_bad_readings": (jobs.quarantine_bad_readings, quality.QUARANTINE_BAD_READINGS_SQL, False),
    "data_quality_by_station": (jobs.data_quality_by_station, quality.DATA_QUALITY_BY_STATION_SQL, False),
    "duplicate_station_hours": (jobs.duplicate_station_hours, quality.DUPLICATE_STATION_HOURS_SQL, False),
    "late_arrivals": (jobs.late_arrivals, quality.LATE_ARRIVALS_SQL, False),
    "quality_code_summary": (jobs.quality_code_summary, quality.QUALITY_CODE_SUMMARY_SQL, False),
    "tn_tx_inconsistency": (jobs.tn_tx_inconsistency, quality.TN_TX_INCONSISTENCY_SQL, False),
    "revision_conflicts": (jobs.revision_conflicts, quality.REVISION_CONFLICTS_SQL, False),
    "station_name_history": (jobs.station_name_history, stations.STATION_NAME_HISTORY_SQL, False),
    "station_register_upsert": (jobs.station_register_upsert, stations.STATION_REGISTER_UPSERT_SQL, False),
    "unregistered_stations": (jobs.unregistered_stations, stations.UNREGISTERED_STATIONS_SQL, False),
    "station_profile": (jobs.station_profile, stations.STATION_PROFILE_SQL, False),
    "register_date_mismatch": (jobs.register_date_mismatch, stations.REGISTER_DATE_MISMATCH_SQL, False),
    "station_temperature_records": (jobs.station_temperature_records, climate.STATION_TEMPERATURE_RECORDS_SQL, False),
    "hour_of_daily_max": (jobs.hour_of_daily_max, climate.HOUR_OF_DAILY_MAX_SQL, False),
    "tropical_nights": (jobs.tropical_nights, climate.TROPICAL_NIGHTS_SQL, False),
    "hot_days_per_station_year": (jobs.hot_days_per_station_year, climate.HOT_DAYS_PER_STATION_YEAR_SQL, False),
    "monthly_station_climatology": (jobs.monthly_station_climatology, climate.MONTHLY_STATION_CLIMATOLOGY_SQL, False),
    "daily_records_broken": (jobs.daily_records_broken, climate.DAILY_RECORDS_BROKEN_SQL, False),
    "three_day_heat_indicators": (jobs.three_day_heat_indicators, climate.THREE_DAY_HEAT_INDICATORS_SQL, False),
    "station_tx_percentiles": (jobs.station_tx_percentiles, climate.STATION_TX_PERCENTILES_SQL, False),
    "heat_season_bounds": (jobs.heat_season_bounds, summaries.HEAT_SEASON_BOUNDS_SQL, False),
    "hot_readings_by_month": (jobs.hot_readings_by_month, summaries.HOT_READINGS_BY_MONTH_SQL, False),
    "regional_daily_max": (jobs.regional_daily_max, summaries.REGIONAL_DAILY_MAX_SQL, False),
    "heatwave_day_counts_by_year": (jobs.heatwave_day_counts_by_year, episodes.HEATWAVE_DAY_COUNTS_BY_YEAR_SQL, False),
    "heatwave_counts_by_decade": (jobs.heatwave_counts_by_decade, episodes.HEATWAVE_COUNTS_BY_DECADE_SQL, False),
    "longest_heatwave_per_year": (jobs.longest_heatwave_per_year, episodes.LONGEST_HEATWAVE_PER_YEAR_SQL, False),
    "episode_intensity": (jobs.episode_intensity, episodes.EPISODE_INTENSITY_SQL, False),
    "threshold_sensitivity": (jobs.threshold_sensitivity, episodes.THRESHOLD_SENSITIVITY_SQL, False),
    "station_gaps": (jobs.station_gaps, quality.STATION_GAPS_SQL, False),
    "station_hourly_coverage": (jobs.station_hourly_coverage, quality.STATION_HOURLY_COVERAGE_SQL, False),
    "spike_detection": (jobs.spike_detection, quality.SPIKE_DETECTION_SQL, False),
    "gap_fill_interpolation": (jobs.gap_fill_interpolation, quality.GAP_FILL_INTERPOLATION_SQL, False),
    "humidex_daily_max": (jobs.humidex_daily_max, climate.HUMIDEX_DAILY_MAX_SQL, False),
    "station_warming_trend": (jobs.station_warming_trend, climate.STATION_WARMING_TREND_SQL, False),
    "station_neighbours": (jobs.station_neighbours, spatial.STATION_NEIGHBOURS_SQL, False),
    "heat_cluster_components": (jobs.heat_cluster_components, spatial.HEAT_CLUSTER_COMPONENTS_SQL, False),
    "heat_map_grid": (jobs.heat_map_grid, spatial.HEAT_MAP_GRID_SQL, False),
    "csv_declared_schema": (jobs.csv_declared_schema, files.CSV_DECLARED_SCHEMA_SQL, False),
    "parquet_roundtrip": (jobs.parquet_roundtrip, cleaning.CLEAN_READINGS_SQL, False),
    "avro_roundtrip": (jobs.avro_roundtrip, cleaning.CLEAN_READINGS_SQL, False),
    "parquet_partitioned_scan": (jobs.parquet_partitioned_scan, files.PARQUET_PARTITIONED_SCAN_SQL, False),
    "apply_revisions": (jobs.apply_revisions, revisions.APPLY_REVISIONS_SQL, False),
    "heatwave_episodes_current": (jobs.heatwave_episodes_current, revisions.HEATWAVE_EPISODES_CURRENT_SQL, False),
    "department_heatwave_episodes": (
        jobs.department_heatwave_episodes,
        episodes.DEPARTMENT_HEATWAVE_EPISODES_SQL,
        False,
    ),
}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    """sf0.01 and the small table copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql, ordered = CASES[name]
    needed = ["heat_thresholds"] + (["departments"] if name in ("station_profile", "regional_daily_max") else [])
    if not all(os.path.exists(os.path.join(folder, f"{t}.parquet")) for t in needed):
        pytest.skip("sample folder lacks a table this query reads")
    got = rows_of(job(spark, folder))
    want = [tuple(norm(v) for v in r) for r in duck(folder).execute(sql).fetchall()]
    if ordered:
        assert got == want
    else:
        assert sorted(got, key=sort_key) == sorted(want, key=sort_key)
