"""Night temperatures of town and country stations on hand-worked rows. Stations and readings are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from heatwatch.operators import nights

READINGS = "station_id string, timestamp timestamp_ntz, t_c double"
PARTNERS = [("town", "field"), ("town", "field"), ("town", "hill"), ("field", "field"), ("gone", "field")]


def at(day, hour, minute=0):
    return dt.datetime(2024, 7, day, hour, minute)


@pytest.fixture
def tables(spark):
    rows = [
        ("town", at(1, 20), 40.0), ("town", at(1, 21), 30.0), ("town", at(1, 23), 28.0), ("town", at(2, 5), 24.0), ("town", at(2, 6), 40.0), ("town", at(2, 2), float("nan")),
        ("town", at(2, 22), 26.0), ("town", at(3, 23), 27.0), ("town", at(4, 12), 40.0),
        ("field", at(1, 20, 30), 25.0), ("field", at(1, 22), 24.0), ("field", at(2, 0), 22.0), ("field", at(2, 6), 20.0), ("field", at(2, 20), 10.0), ("field", at(3, 23), None), ("field", at(3, 22), 25.0),
        ("hill", at(2, 22, 10), 21.0),
    ]
    stations = [("town", 100), ("field", 300), ("hill", None)]
    return spark.createDataFrame(rows, READINGS), spark.createDataFrame(PARTNERS, "town_id string, country_id string"), spark.createDataFrame(stations, "station_id string, alti int")


def test_readings_meet_the_nearest_of_their_partner(tables):
    found = nights.night_differences(*tables[:2]).orderBy("country_id", "timestamp").collect()
    assert [tuple(r)[1:] for r in found] == [
        ("field", dt.date(2024, 7, 1), at(1, 21), 30.0, 25.0), ("field", dt.date(2024, 7, 1), at(1, 23), 28.0, 24.0), ("field", dt.date(2024, 7, 1), at(2, 5), 24.0, 20.0),
        ("field", dt.date(2024, 7, 3), at(3, 23), 27.0, 25.0), ("hill", dt.date(2024, 7, 2), at(2, 22), 26.0, 21.0),
    ]


def test_monthly_excess(spark, tables):
    field, hill = nights.town_country_night_heat(*tables).orderBy("country_id").collect()
    first = (5 + 4 + 4) / 3
    assert tuple(field) == ("town", "field", 7, 2, pytest.approx((first + 2) / 2), pytest.approx((first + 2) / 2 - 1.3), pytest.approx(first), dt.date(2024, 7, 1))
    assert tuple(hill) == ("town", "hill", 7, 1, 5.0, None, 5.0, dt.date(2024, 7, 2))
    assert nights.town_country_night_heat(tables[0].limit(0), *tables[1:]).collect() == []
