"""Hot spells from department to department and hot areas over the map, against plain versions. All values are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from heatwatch.operators import spread
from heatwatch.operators.episodes import THRESHOLD_SCHEMA

START = dt.date(2020, 6, 1)


def day(n):
    return START + dt.timedelta(n)


def test_local_spells_need_half_of_the_stations(spark):
    hot = {"a": [36] * 6, "b": [36, 36, 36, 20, 20, 36], "c": [20, None, 20, None, 20, 36], "d": [20, 20, 20, None, 36, 36]}
    rows = [(s, "13", day(i), v and float(v), 0.0) for s, values in hot.items() for i, v in enumerate(values)]
    rows += [("e", "99", day(i), 50.0, 0.0) for i in range(5)]
    values = spark.createDataFrame(rows, "station_id string, departement string, date date, day_c double, night_c double")
    limits = spark.createDataFrame([("13", 35.0, 24.0, day(-9), None)], THRESHOLD_SCHEMA)
    assert [tuple(r) for r in spread.local_hot_spells(values, limits).collect()] == [("13", day(0), day(5))]
    assert spread.local_hot_spells(values, limits, 7).count() == 0


def test_propagation_by_hand(spark):
    """13 starts, reaches 84 a day later and 30 through it; 06 is too late; 75 has no neighbour."""
    spells = [("13", 0, 4), ("84", 1, 5), ("83", 1, 3), ("30", 4, 9), ("06", 8, 12), ("75", 1, 4), ("13", 30, 33)]
    table = spark.createDataFrame([(d, day(a), day(b)) for d, a, b in spells], "departement string, date_debut date, date_fin date")
    pairs = spark.createDataFrame([("13", "84"), ("84", "13"), ("83", "13"), ("30", "84"), ("30", "83"), ("06", "30")], "departement string, neighbour string")
    found = {(r.departement, r.date_debut): tuple(r) for r in spread.hot_spell_propagation(table, pairs).collect()}
    assert found == {
        ("13", day(0)): (day(0), "13", "13", day(0), day(4), 0, 1, None),
        ("84", day(1)): (day(0), "13", "84", day(1), day(5), 1, 2, "13"),
        ("83", day(1)): (day(0), "13", "83", day(1), day(3), 1, 2, "13"),
        ("30", day(4)): (day(0), "13", "30", day(4), day(9), 4, 4, "83"),
        ("06", day(8)): (day(8), "06", "06", day(8), day(12), 0, 1, None),
        ("75", day(1)): (day(1), "75", "75", day(1), day(4), 0, 1, None),
        ("13", day(30)): (day(30), "13", "13", day(30), day(33), 0, 1, None),
    }
    assert spread.hot_spell_propagation(table.limit(0), pairs).count() == 0


def plain_tracks(points):
    """Flood fill of every date, and tracks followed from area to area."""
    areas = {}
    for date in sorted({d for d, _, _ in points}):
        left = {(a, o) for d, a, o in points if d == date}
        while left:
            todo, area = [min(left)], set()
            while todo:
                p = todo.pop()
                if p in left:
                    left.remove(p)
                    area.add(p)
                    todo += [(p[0] + a, p[1] + o) for a, o in ((0.25, 0), (-0.25, 0), (0, 0.25), (0, -0.25))]
            areas[date, min(area)] = area

    def linked(key, step):
        shared = {k: len(v & areas[key]) for k, v in areas.items() if k[0] == key[0] + dt.timedelta(step)}
        return {k: n for k, n in shared.items() if n}

    def best(links):
        return min(links, key=lambda k: (-links[k], k), default=None)

    track, out = {}, set()
    for key, area in sorted(areas.items()):
        before, after = linked(key, -1), linked(key, 1)
        previous = best(before)
        track[key] = track[previous] if previous and best(linked(previous, 1)) == key else key
        first = track[key]
        out.add((key[0], first[0], *first[1], len(area), round(sum(a for a, _ in area) / len(area), 6), round(sum(o for _, o in area) / len(area), 6), len(before), len(after)))
    return out


def test_tracks_equal_a_flood_fill(spark):
    rng = random.Random(6)
    points = {(day(d), 44 + a * 0.25, -0.5 + o * 0.25) for d in range(8) for a in range(7) for o in range(7) if rng.random() < 0.55 and d != 5}
    points |= {(day(1), 10.0, 179.75), (day(1), 10.0, -180.0), (day(1), 90.0, 0.0), (day(1), -90.0, 0.0), (dt.date(1960, 1, 1), 0.0, 0.0)}
    rows = [(*p, 35.0 - 1e-9 if i % 2 else 36.0) for i, p in enumerate(sorted(points))] + [(day(3), 20.0, 20.0, 34.99)]
    found = spread.heat_area_tracks(spark.createDataFrame(rows, "date date, lat double, lon double, tx_c double")).collect()
    assert {(r.date, r.first_date, r.first_lat, r.first_lon, r.nb_points, round(r.lat, 6), round(r.lon, 6), r.nb_before, r.nb_after) for r in found} == plain_tracks(points)
    assert max(Counter((r.first_date, r.first_lat, r.first_lon) for r in found).values()) > 2
    assert max(r.nb_before for r in found) > 1 and max(r.nb_after for r in found) > 1
