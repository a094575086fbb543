"""Fire danger against the worked example published with the equations, and on odd lines. Station names are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from heatwatch.operators import fire

WEATHER = "station_id string, date date, t_c double, u_pct double, wind_kmh double, rain_mm double"
LINES = "NUM_POSTE string, AAAAMMJJHH string, T string, U string, FF string, RR1 string, received_at timestamp_ntz"


def test_published_example(spark):
    days = [(17.0, 42.0, 25.0, 0.0), (20.0, 21.0, 25.0, 2.4), (8.5, 40.0, 17.0, 0.0), (6.5, 25.0, 6.0, 0.0)]
    rows = [("a", dt.date(1985, 4, 13 + i), *day) for i, day in enumerate(days)]
    found = fire.fire_weather_index(spark.createDataFrame(rows, WEATHER)).orderBy("date").collect()
    expected = [(87.7, 8.5, 19.0, 10.9, 8.5, 10.1), (86.2, 10.4, 23.6, 8.8, 10.4, 9.3), (87.0, 11.8, 26.1, 6.5, 11.7, 7.6), (88.8, 13.2, 28.2, 4.9, 13.1, 6.2)]
    for row, values in zip(found, expected, strict=True):
        assert tuple(row)[2:] == pytest.approx(values, abs=0.06)


def test_codes_start_anew_after_a_long_gap(spark):
    dates = [dt.date(2024, 7, 1), dt.date(2024, 7, 8), dt.date(2024, 7, 16)]
    rows = [("a", date, 30.0, 30.0, 10.0, 0.0) for date in dates]
    first, second, third = fire.fire_weather_index(spark.createDataFrame(rows, WEATHER)).orderBy("date").collect()
    assert second.dc > first.dc and tuple(third)[2:] == tuple(first)[2:]
    assert fire.fire_weather_index(spark.createDataFrame([], WEATHER)).collect() == []


def test_extreme_weather_gives_numbers(spark):
    rows = [("a", dt.date(2024, 7, 1 + i), t, u, w, r) for i, (t, u, w, r) in enumerate([(70.0, 0.0, 0.0, 0.0), (-40.0, 100.0, 90.0, 900.0), (45.0, 100.0, 0.0, 3.0), (20.0, 0.0, 200.0, 0.6)])]
    found = fire.fire_weather_index(spark.createDataFrame(rows, WEATHER)).collect()
    assert len(found) == 4 and all(value >= 0 for row in found for value in tuple(row)[2:])


def test_noon_weather_of_odd_lines(spark):
    early, late = dt.datetime(2024, 7, 2), dt.datetime(2024, 7, 3)
    lines = [
        ("a", "2024070112", "30", "50", "2", "0.4", early), ("a", "2024070112", "30", "50", "2", "0.4", early),
        ("a", "2024070112", "31", "mq", "3", None, late), ("a", "2024070112", "29", "120", "NaN", None, late),
        ("a", "2024063013", None, None, None, "1.0", early), ("a", "2024063012", None, None, None, "5.0", early),
        ("a", "2024070100", None, None, None, "-3", early), ("a", "2024070113", "20", "50", "2", "7", early),
        ("a", "2024070212", "30", None, "2", "0", early), ("a", "bad", "30", "50", "2", "0", early),
    ]
    found = fire.noon_weather(spark.createDataFrame(lines, LINES)).collect()
    assert [tuple(r) for r in found] == [("a", dt.date(2024, 7, 1), 31.0, 100.0, pytest.approx(10.8), 1.4)]
