"""The five report questions on small hand-built readings with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from heatwatch.operators import daily, episodes, summaries
from heatwatch.operators.schema import CLEAN_SCHEMA
from heatwatch.sources.files import heat_report


def readings(spark, rows):
    """rows: (station_id, name, 'yyyy-mm-dd hh', t_c, tn_c, tx_c) -> clean readings."""
    out = []
    for sid, name, when, t, tn, tx in rows:
        ts = dt.datetime.strptime(when, "%Y-%m-%d %H")
        out.append((sid, name, sid[:2], "0", "0", "0", ts, ts.year, ts.month, ts.day, ts.hour, t, tn, tx))
    return spark.createDataFrame(out, CLEAN_SCHEMA)


def longest(spark, clean):
    days = episodes.heatwave_days(daily.daily_station_extremes(clean), episodes.default_thresholds(spark))
    return [tuple(r) for r in episodes.longest_heatwave_by_department(episodes.heatwave_episodes(days)).collect()]


@pytest.fixture(scope="module")
def summer(spark):
    """Two stations in a heatwave, one of them across a month's end, and a mild one in another decade."""
    rows = [("13420007", "Pins", f"2011-{d} 16", t, 24.5, t) for d, t in [("06-29", 35.5), ("06-30", 36.5), ("07-01", 35.0), ("07-02", 33.0)]]
    rows += [("33110002", "Dune", f"2011-06-{d} 13", 38.5 + d % 3, 21.5, 38.5 + d % 3) for d in (27, 28, 29)]
    rows += [("69200009", "Quai", f"1998-07-{d} 17", t, 15.0, t) for d, t in [(11, 29.0), (12, 35.25), (14, 31.5), (15, 30.0)]]
    return readings(spark, rows)


def test_hot_hourly_readings(summer):
    got = [r["temperature_c"] for r in summaries.hot_hourly_readings(summer).collect()]
    assert got == [40.5, 39.5, 38.5, 36.5, 35.5, 35.25, 35.0]


def test_decade_frequency(summer):
    got = [tuple(r) for r in summaries.heat_frequency_by_decade(summer).collect()]
    assert got == [(1990, 4, 1, 25.0), (2010, 7, 6, 85.71)]


def test_longest_heatwaves(spark, summer):
    assert longest(spark, summer) == [
        ("13", "13420007", "Pins", "2011-06-29", "2011-07-01", 3),
        ("33", "33110002", "Dune", "2011-06-27", "2011-06-29", 3),
    ]


def test_top_hottest_days(summer):
    got = [tuple(r) for r in summaries.top_hottest_days(daily.daily_department_max(summer)).collect()]
    assert len(got) == 10 and got[0] == ("33", "2011-06-29", 40.5) and got[-1] == ("69", "1998-07-15", 30.0)


def test_hot_day_count_is_strict(summer):
    assert summaries.hot_day_count(summer).first()[0] == 5


def test_report_holds_all_answers_in_order(spark, summer):
    rows = heat_report(summer, episodes.default_thresholds(spark)).collect()
    parts = {name: [r for r in rows if r.section == name] for name in dict.fromkeys(r.section for r in rows)}
    assert list(parts) == ["heat_frequency_by_decade", "hot_hourly_readings", "longest_heatwave_by_department", "top_hottest_days"]
    assert [(r.decennie, r.frequence_releves_ge_35c_pct) for r in parts["heat_frequency_by_decade"]] == [(1990, 25.0), (2010, 85.71)]
    assert [r.temperature_c for r in parts["hot_hourly_readings"]] == [40.5, 39.5, 38.5, 36.5, 35.5, 35.25, 35.0]
    assert [(r.departement, r.duree_jours) for r in parts["longest_heatwave_by_department"]] == [("13", 3), ("33", 3)]
    assert [r.temperature_max_c for r in parts["top_hottest_days"]][:2] == [40.5, 39.5] and len(parts["top_hottest_days"]) == 10


def aug(sid, name, days, tx=36.0, tn=25.0, hour=14, month="2024-08"):
    return [(sid, name, f"{month}-{d:02d} {hour:02d}", tx, tn, tx) for d in days]


@pytest.mark.parametrize(
    "rows, expected",
    [
        (aug("13001", "A", [1, 2, 3], 35.0, 24.0) + aug("33001", "A", [1, 2, 3], 35.0, 21.0)
         + aug("69001", "A", [1, 2, 3], 34.0, 20.0), [("13", 3), ("33", 3), ("69", 3)]),
        (aug("13001", "A", [1, 2, 3], 34.9, 24.0) + aug("13002", "A", [1, 2, 3], 35.0, 23.9), []),
        (aug("13001", "A", [1, 2, 4, 5]), []),
        (aug("13001", "A", [30, 31], month="2019-12") + aug("13001", "A", [1, 2], month="2020-01"), [("13", 4)]),
        (aug("13001", "A", [28, 29], month="2024-02") + aug("13001", "A", [1], month="2024-03"), [("13", 3)]),
        (aug("75001", "A", [1, 2, 3, 4, 5]), []),
        (aug("13001", "A", [1, 2, 3]) + [("13001", "A", "2024-08-02 04", 21.0, 20.0, 21.0)], []),
        (aug("13001", "A", [1, 2]) + aug("13002", "A", [3, 4]), []),
        (aug("13001", "A", [1, 2]) + aug("13001", "B", [3, 4]), []),
        (aug("13001", "A", [1, 2, 3]) * 2, [("13", 3)]),
    ],
    ids=["exact", "below", "gap", "year-end", "leap", "no-threshold", "cool-hour", "relay", "rename", "dups"],
)
def test_episode_edges(spark, rows, expected):
    assert [(r[0], r[5]) for r in longest(spark, readings(spark, rows))] == expected


def test_rename_and_back_continues_own_name(spark):
    rows = aug("13001", "A", [1, 2]) + aug("13001", "B", [3]) + aug("13001", "A", [4])
    assert longest(spark, readings(spark, rows)) == [("13", "13001", "A", "2024-08-01", "2024-08-04", 3)]


def test_ties_pick_earliest_then_smallest_station(spark):
    rows = aug("13001", "A", [6, 7, 8]) + aug("13002", "A", [1, 2, 3])
    assert longest(spark, readings(spark, rows))[0][1] == "13002"
    rows = aug("13002", "A", [1, 2, 3]) + aug("13001", "A", [1, 2, 3])
    assert longest(spark, readings(spark, rows))[0][1] == "13001"


def test_empty_input(spark):
    empty = spark.createDataFrame([], CLEAN_SCHEMA)
    assert summaries.hot_hourly_readings(empty).count() == 0
    assert summaries.hot_day_count(empty).collect()[0][0] == 0
    assert longest(spark, empty) == []
