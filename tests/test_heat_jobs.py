"""Hand-worked cases: heat stress, seasonal thresholds, overlapping heatwaves, percentages, times, alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from heatwatch.functions.numeric import pct_half_up
from heatwatch.functions.parsing import parse_reading_time
from heatwatch.operators import climate, episodes
from heatwatch.operators.schema import RAW_SCHEMA
from heatwatch.sources.workspace import scratch_folder


def test_percentages_near_a_boundary(spark):
    df = spark.createDataFrame([(1_999_999, 40_000_000_000), (2_000_000, 40_000_000_000), (1, 0)], "part long, total long")
    assert [r[0] for r in df.select(pct_half_up(F.col("part"), F.col("total"))).collect()] == [0.0, 0.01, None]


def test_times_have_ten_digits_and_nothing_else(spark):
    df = spark.createDataFrame([("2024080114",), ("2024080114\n",), ("2024080124",)], "t string")
    assert [r[0] for r in df.select(parse_reading_time("t")).collect()] == [dt.datetime(2024, 8, 1, 14), None, None]


def test_heat_stress_days(spark):
    # At 35 °C and a dew point of 25 °C humidex is about 47; at 30 and 10 it is about 31.
    rows = [("13000001", "2024080114", "35", "25"), ("13000001", "2024080114", "35", "25"), ("13000001", "2024080117", "34", "25"),
            ("13000001", "2024080118", "30", "10"), ("13000001", "2024080214", "30", "10"), ("13000001", "2024080314", "NaN", "25")]
    found = climate.heat_stress_days(spark.createDataFrame(rows, "NUM_POSTE string, AAAAMMJJHH string, T string, TD string")).collect()
    assert len(found) == 1 and tuple(found[0])[3:] == (2, 14, 17) and 46 < found[0].humidex_max < 48


def test_seasonal_days(spark):
    day = "departement string, station_id string, station_name string, date date, temperature_jour_c double, temperature_nuit_c double"
    rows = [("13", "1", "A", dt.date(2024, m, 10), t, 20.0) for m, t in [(5, 30.0), (7, 30.0), (8, 36.0), (9, 40.0)]]
    limits = [("13", 5, 30.0, 18.0), ("13", 5, 30.0, 18.0), ("13", 7, 35.0, 18.0), ("13", 8, 35.0, 18.0)]
    schema = "departement string, month int, day_min_c double, night_min_c double, valid_from date, valid_to date"
    thresholds = spark.createDataFrame([(*x, dt.date(2000, 1, 1), None) for x in limits], schema)
    found = episodes.seasonal_heatwave_days(spark.createDataFrame(rows, day), thresholds)
    assert sorted(r.date.month for r in found.collect()) == [5, 8]


def test_overlapping_heatwaves(spark):
    rows = [("13", "1", "A", d) for d in (1, 2, 3, 4)] + [("33", "2", "B", d) for d in (3, 4, 5)] + [("69", "3", "C", d) for d in (3, 4)]
    days = spark.createDataFrame([(*r[:3], dt.date(2024, 7, r[3])) for r in rows], "departement string, station_id string, station_name string, date date")
    found = sorted((r.date.day, r.departement, r.nb_departements, r.nb_stations) for r in episodes.department_heatwave_overlap(days).collect())
    assert found == [(3, "13", 2, 2), (3, "33", 2, 2), (4, "13", 2, 2), (4, "33", 2, 2)]


def line(hour: dt.datetime, received: dt.datetime, t: str) -> tuple:
    values = {"NUM_POSTE": "13000001", "NOM_USUEL": "A", "AAAAMMJJHH": hour.strftime("%Y%m%d%H"), "T": t, "TN": t, "TX": t}
    values |= {"source_file": "f", "received_at": received}
    return tuple(values.get(f.name) for f in RAW_SCHEMA.fields)
