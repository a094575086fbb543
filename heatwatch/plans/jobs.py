"""Jobs over a data folder of stored tables, one per analysis.

Each job reads what it needs from data_dir (see heatwatch.sources.tables), composes operators
and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatwatch.operators import (
    cleaning,
    climate,
    daily,
    episodes,
    fire,
    long_records,
    models,
    quality,
    revisions,
    scales,
    similar,
    spatial,
    spread,
    stations,
    summaries,
)
from heatwatch.sources import files, station_hours, tables, upserts, workspace


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_readings(tables.load_raw(spark, data_dir))


def _extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_station_extremes(_clean(spark, data_dir))


def _heatwave_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.heatwave_days(_extremes(spark, data_dir), tables.load_thresholds(spark, data_dir))


def _episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.heatwave_episodes(_heatwave_days(spark, data_dir))


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clean readings of all raw lines."""
    return _clean(spark, data_dir)


def hot_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings at or above 35 °C, hottest first."""
    return summaries.hot_hourly_readings(_clean(spark, data_dir))


def heat_frequency_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of readings at or above 35 °C per decade."""
    return summaries.heat_frequency_by_decade(_clean(spark, data_dir))


def decade_frequency_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of readings at or above 35 °C per department and decade."""
    return summaries.decade_frequency_by_department(_clean(spark, data_dir))


def daily_station_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maximum and minimum per station, name and date."""
    return _extremes(spark, data_dir)


def heatwave_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days meeting their department's day and night thresholds."""
    return _heatwave_days(spark, data_dir)


def heatwave_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more heatwave days at one station."""
    return _episodes(spark, data_dir)


def longest_heatwave_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's longest single-station heatwave."""
    return episodes.longest_heatwave_by_department(_episodes(spark, data_dir))


def longest_heatwave_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's longest heatwave per year."""
    return episodes.longest_heatwave_per_year(_episodes(spark, data_dir))


def heatwave_counts_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatwave episode counts and lengths per department and decade."""
    return episodes.heatwave_counts_by_decade(_episodes(spark, data_dir))


def heatwave_day_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatwave station-days, stations and dates per department and year."""
    return episodes.heatwave_day_counts_by_year(_heatwave_days(spark, data_dir))


def episode_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Excess heat, peak and mean night of each heatwave episode."""
    return episodes.episode_intensity(_extremes(spark, data_dir), tables.load_thresholds(spark, data_dir))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episode counts and lengths when all thresholds shift by -2 to +2 °C."""
    return episodes.threshold_sensitivity(_extremes(spark, data_dir), tables.load_thresholds(spark, data_dir))


def department_heatwave_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatwaves judged on department means of station day values."""
    return episodes.department_heatwave_episodes(
        daily.station_day_values(_clean(spark, data_dir)), tables.load_thresholds(spark, data_dir)
    )


def daily_department_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest hourly temperature per department and date."""
    return daily.daily_department_max(_clean(spark, data_dir))


def top_hottest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hottest department-days."""
    return summaries.top_hottest_days(daily.daily_department_max(_clean(spark, data_dir)))


def top_hottest_days_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hottest department-days, date kept as a date."""
    return summaries.top_hottest_days_dated(daily.daily_department_max(_clean(spark, data_dir)))


def hot_day_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dates with a reading above 35 °C."""
    return summaries.hot_day_count(_clean(spark, data_dir))


def hot_readings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot readings and hot dates per department and calendar month."""
    return summaries.hot_readings_by_month(_clean(spark, data_dir))


def heat_season_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day reaching 30 °C per department and year."""
    return summaries.heat_season_bounds(daily.daily_department_max(_clean(spark, data_dir)))


def regional_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest temperature per region and date through the department register."""
    return summaries.regional_daily_max(
        daily.daily_department_max(_clean(spark, data_dir)), tables.load_departments(spark, data_dir)
    )


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with exact repeats removed."""
    return cleaning.dedup_readings(tables.load_raw(spark, data_dir))


def latest_delivery_readings(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One reading per station-hour, the latest delivery winning, merged into the stored table of current readings."""
    table = table or workspace.scratch_folder(spark, "station-hours")
    station_hours.merge(station_hours.delivered_hours(tables.load_raw(spark, data_dir)), table)
    return station_hours.latest_readings(spark, table)


def _station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.station_day_values(_clean(spark, data_dir))


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.latest_delivery_readings(tables.load_raw(spark, data_dir))


def _current_revised(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.current_revised_readings(tables.load_raw(spark, data_dir), tables.load_revisions(spark, data_dir))


def apply_revisions(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Current station-hour readings with the latest corrections, both merged into the stored table."""
    table = table or workspace.scratch_folder(spark, "station-hours")
    delivered = station_hours.delivered_hours(tables.load_raw(spark, data_dir))
    station_hours.merge(delivered.unionByName(station_hours.corrected_hours(tables.load_revisions(spark, data_dir))), table)
    return station_hours.revised_readings(spark, table)


def heatwave_episodes_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatwave episodes on de-duplicated, corrected readings."""
    extremes = daily.daily_station_extremes(_current_revised(spark, data_dir))
    days = episodes.heatwave_days(extremes, tables.load_thresholds(spark, data_dir))
    return episodes.heatwave_episodes(days).select(
        "departement", "station_id", "station_name", "date_debut", "date_fin", "duree_jours"
    )


def quarantine_bad_readings(spark: SparkSession, data_dir: str, clean: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Raw lines failing validation, with the first reason; both they and the passing lines are stored."""
    clean = clean or workspace.scratch_folder(spark, "clean")
    quarantine = quarantine or workspace.scratch_folder(spark, "quarantine")
    return quality.split_by_quality(tables.load_raw(spark, data_dir), clean, quarantine)


def data_quality_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, bad times and repeated lines per station."""
    return quality.data_quality_by_station(tables.load_raw(spark, data_dir))


def duplicate_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-hours delivered more than once, and whether their temperatures disagree."""
    return quality.duplicate_station_hours(_clean(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late lines and longest delay per delivered file."""
    return quality.late_arrivals(tables.load_raw(spark, data_dir))


def quality_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values per measure and quality code."""
    return quality.quality_code_summary(tables.load_raw(spark, data_dir))


def tn_tx_inconsistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose minimum, maximum and instant temperature contradict each other."""
    return quality.tn_tx_inconsistency(_clean(spark, data_dir))


def spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly temperatures jumping away from both neighbouring hours."""
    return quality.spike_detection(_current(spark, data_dir))


def gap_fill_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly series with gaps of up to three hours filled linearly."""
    return quality.gap_fill_interpolation(_current(spark, data_dir))


def station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages longer than a day per station."""
    return quality.station_gaps(_clean(spark, data_dir))


def station_hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the hours of each year with a reading, per station."""
    return quality.station_hourly_coverage(_clean(spark, data_dir))


def revision_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings corrected more than once with differing values."""
    return quality.revision_conflicts(tables.load_revisions(spark, data_dir), tables.load_raw(spark, data_dir))


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods under each station name."""
    return stations.station_name_history(_clean(spark, data_dir))


def station_register_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The station register merged with what the readings show, upserted into the stored register."""
    clean = cleaning.normalize_readings(tables.load_raw(spark, data_dir), keep=["received_at"])
    merged = stations.station_register_upsert(tables.load_stations(spark, data_dir), clean)
    return upserts.upsert(merged, table or workspace.scratch_folder(spark, "register"), ["station_id"])


def unregistered_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations reporting readings but absent from the register."""
    return stations.unregistered_stations(_clean(spark, data_dir), tables.load_stations(spark, data_dir))


def station_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One descriptive row per reporting station."""
    return stations.station_profile(
        _clean(spark, data_dir),
        tables.load_stations(spark, data_dir),
        tables.load_departments(spark, data_dir),
        tables.load_thresholds(spark, data_dir),
    )


def register_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with readings outside their registered opening and closing dates."""
    return stations.register_date_mismatch(tables.load_stations(spark, data_dir), _clean(spark, data_dir))


def station_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three nearest other stations of each registered station."""
    return spatial.station_neighbours(tables.load_stations(spark, data_dir))


def heat_cluster_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearby stations in heatwave on the same date."""
    return spatial.heat_cluster_components(_heatwave_days(spark, data_dir), tables.load_stations(spark, data_dir))


def heat_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maximum temperatures on a regular grid between the stations that report side by side."""
    return spatial.heat_map_grid(cleaning.normalize_readings(tables.load_table(spark, data_dir, "network_hourly")))


def station_temperature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest temperature ever read per station, and when."""
    return climate.station_temperature_records(_clean(spark, data_dir))


def hour_of_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of the daily peak per department."""
    return climate.hour_of_daily_max(_clean(spark, data_dir))


def humidex_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maximum humidex per station."""
    return climate.humidex_daily_max(tables.load_raw(spark, data_dir))


def heat_stress_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days whose humidex reaches 40, with the hours at or above it."""
    return climate.heat_stress_days(tables.load_raw(spark, data_dir))


def seasonal_heatwave_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatwave days by thresholds that vary by month."""
    return episodes.seasonal_heatwave_days(_extremes(spark, data_dir), tables.load_table(spark, data_dir, "seasonal_thresholds"))


def department_heatwave_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates with several departments in heatwave, over the stations that report side by side."""
    clean = cleaning.normalize_readings(tables.load_table(spark, data_dir, "network_hourly"))
    days = episodes.heatwave_days(daily.daily_station_extremes(clean), tables.load_thresholds(spark, data_dir))
    return episodes.department_heatwave_overlap(days)


def tropical_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tropical nights per station and year."""
    return climate.tropical_nights(_station_days(spark, data_dir))


def hot_days_per_station_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot and very hot days per station and year."""
    return climate.hot_days_per_station_year(_station_days(spark, data_dir))


def monthly_station_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily maximum and minimum per station and calendar month."""
    return climate.monthly_station_climatology(_station_days(spark, data_dir))


def station_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warming trend of the annual mean daily maximum per station."""
    return climate.station_warming_trend(_station_days(spark, data_dir))


def daily_records_broken(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days beating the station's earlier record daily maximum."""
    return climate.daily_records_broken(_station_days(spark, data_dir))


def three_day_heat_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-day running means of daily minimum and maximum per station."""
    return climate.three_day_heat_indicators(_station_days(spark, data_dir))


def station_tx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentiles of each station's daily maxima."""
    return climate.station_tx_percentiles(_station_days(spark, data_dir))


def approx_daily_max_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of daily maxima per department."""
    return climate.approx_daily_max_quantiles(_station_days(spark, data_dir))


def approx_hot_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct stations above 35 °C per date."""
    return summaries.approx_hot_station_counts(_clean(spark, data_dir))


def approx_hot_day_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct dates above 35 °C."""
    return summaries.approx_hot_day_count(_clean(spark, data_dir))


def csv_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines as the nine declared text columns, selected by name."""
    return files.with_declared_schema(tables.load_raw(spark, data_dir))


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings written as zstd Parquet to a new folder and read back."""
    return files.parquet_roundtrip(_clean(spark, data_dir), workspace.scratch_folder(spark, "parquet-roundtrip"))


def avro_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings written as Avro to a new folder and read back."""
    return files.avro_roundtrip(_clean(spark, data_dir), workspace.scratch_folder(spark, "avro-roundtrip"))


def parquet_partitioned_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings stored by department and year; department 13, 2000-2024 read back."""
    path = workspace.scratch_folder(spark, "partitioned")
    files.write_partitioned(_clean(spark, data_dir), path)
    return files.read_partitioned(spark, path)


def reading_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading scored against its station's hour-and-month baseline."""
    return models.reading_anomaly_model(_clean(spark, data_dir))


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate type of each station from its monthly profile of daily maxima."""
    return models.station_climate_clusters(_station_days(spark, data_dir))


def next_day_tmax_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day maximum forecast per station, trained before 2015 and scored 2015-2024."""
    return models.next_day_tmax_forecast(_station_days(spark, data_dir))


def heatwave_day_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatwave-day probability per station-date from the three previous dates."""
    return models.heatwave_day_classifier(_station_days(spark, data_dir), _heatwave_days(spark, data_dir))


def heat_episode_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolated hot days, heat waves and full heatwaves of each station."""
    return episodes.heat_episode_types(_station_days(spark, data_dir), tables.load_thresholds(spark, data_dir))


def excess_heat_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of every three-day spell at each station."""
    return climate.excess_heat_factor(_station_days(spark, data_dir))


def delivery_quality_gate(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Quality figures per delivered file; only files that pass are published."""
    return quality.publish_accepted_files(tables.load_raw(spark, data_dir), folder or workspace.scratch_folder(spark, "gate"))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_table(spark, data_dir, "daily_history")


def heatwave_return_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each station can expect a heatwave as long or as intense as each one it has seen."""
    days = long_records.history_day_values(_history(spark, data_dir))
    return long_records.heatwave_return_periods(days, tables.load_thresholds(spark, data_dir))


def station_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years in which a station's readings shifted against its neighbours."""
    lines = _history(spark, data_dir)
    return long_records.station_breaks(long_records.history_day_values(lines), long_records.station_partners(lines))


def long_outage_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maxima during long outages, estimated from neighbouring stations."""
    lines = _history(spark, data_dir)
    return long_records.long_outage_estimates(long_records.history_day_values(lines), long_records.station_partners(lines))


def _network_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_readings(tables.load_table(spark, data_dir, "network_hourly"))


def hot_spell_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which order, and how many days apart, hot spells reach neighbouring departments."""
    spells = spread.local_hot_spells(daily.station_day_values(_network_readings(spark, data_dir)), tables.load_thresholds(spark, data_dir))
    return spread.hot_spell_propagation(spells, tables.load_table(spark, data_dir, "department_neighbours"))


def heat_area_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected hot areas of the heat map, followed from day to day through splits and merges."""
    return spread.heat_area_tracks(spatial.heat_map_grid(_network_readings(spark, data_dir)))


def multi_scale_heat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat figures for every place and period, from one station's season to the whole network over all years."""
    days = daily.station_day_values(_clean(spark, data_dir))
    return scales.multi_scale_heat_summary(days, tables.load_departments(spark, data_dir))


def fire_weather_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily forest-fire danger per station, with dryness carried over from day to day."""
    return fire.fire_weather_index(fire.noon_weather(tables.load_raw(spark, data_dir)))


def similar_summers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most similar summers of other years for each summer at a station."""
    return similar.similar_summers(similar.summers(long_records.history_day_values(_history(spark, data_dir))))
