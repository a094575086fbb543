"""The heat map against distances to every point of the grid."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from heatwatch.operators.schema import CLEAN_SCHEMA
from heatwatch.operators.spatial import heat_map_grid


def reading(station: str, lat: str, lon: str, tx: float | None, hour: int = 12) -> tuple:
    ts = dt.datetime(2024, 7, 1, hour)
    return (station, "A", station[:2], lat, lon, "0", ts, 2024, 7, 1, hour, tx, tx, tx)


def distance(a: tuple[float, float], b: tuple[float, float]) -> float:
    (p, q), turn = (map(math.radians, (a[0], b[0]))), math.radians(b[1] - a[1])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(turn / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_grid_holds_every_point_in_reach(spark):
    """Stations beside a pole, on both sides of the 180th meridian, and one exactly on a point."""
    places = {"1": (89.7, 10.0, 1.0), "2": (-16.9, 179.9, 30.0), "3": (-17.1, -179.8, 20.0), "4": (45.0, 5.0, 36.0), "5": (45.1, 5.1, 30.0)}
    rows = [reading(s, str(lat), str(lon), v) for s, (lat, lon, v) in places.items()]
    rows += [reading("4", "45.0", "5.0", 20.0, 13), reading("6", "x", "5", 40.0), reading("7", "91", "5", 40.0), reading("8", "45", "5", math.nan), *rows[:2]]
    found = {(r.lat, r.lon): (r.tx_c, r.nb_stations) for r in heat_map_grid(spark.createDataFrame(rows, CLEAN_SCHEMA), step=0.5).collect()}
    want = {}
    for lat in (i * 0.5 for i in range(-180, 181)):
        here = [p for p in places.values() if abs(p[0] - lat) < 1]
        for lon in (j * 0.5 for j in range(-360, 360)) if here else ():
            near = [(distance(p[:2], (lat, lon)), p[2]) for p in here]
            near = [x for x in near if x[0] <= 100]
            if near:
                on_it = [v for km, v in near if km == 0]
                mean = on_it[0] if on_it else sum(v / km**2 for km, v in near) / sum(1 / km**2 for km, _ in near)
                want[lat, lon] = (pytest.approx(mean), len(near))
    assert found == want and found[45.0, 5.0] == (36.0, 2) and len({lon for lat, lon in found if lat == 90}) == 720
