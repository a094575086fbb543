"""Every subtotal of the summary against the same figures worked out directly. All values are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from heatwatch.operators.scales import multi_scale_heat_summary

SEASONS = {12: "winter", 1: "winter", 2: "winter", 3: "spring", 4: "spring", 5: "spring", 6: "summer", 7: "summer", 8: "summer"}


def test_every_subtotal_equals_its_own_aggregate(spark):
    rng = random.Random(9)
    days = {(s, dt.date(1999, 11, 1) + dt.timedelta(rng.randrange(900))): rng.choice([None, *range(20, 41)]) for s in ("13a", "13b", "84a", "99x") for _ in range(200)}
    rows = [(s, s[:2], d, v and float(v), 0.0) for (s, d), v in days.items()]
    values = spark.createDataFrame(rows, "station_id string, departement string, date date, day_c double, night_c double")
    departments = spark.createDataFrame([("13", "A", "South"), ("84", "B", "South"), ("75", "C", "North")], "departement string, dept_name string, region string")
    cells = {}
    for s, dept, d, v, _ in rows:
        if v is not None:
            places = [("station", s), ("departement", dept), ("all", "all")] + [("region", "South")] * (dept != "99")
            season = f"{d.year + (d.month == 12)}-{SEASONS.get(d.month, 'autumn')}"
            for place in places:
                for period in (("season", season), ("year", str(d.year)), ("decade", str(d.year // 10 * 10)), ("all", "all")):
                    cells.setdefault((*place, *period), []).append((s, d, v))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in multi_scale_heat_summary(values, departments).collect()}
    assert found.keys() == cells.keys()
    for key, own in cells.items():
        hot = [d for _, d, v in own if v >= 35]
        mean = pytest.approx(sum(v for *_, v in own) / len(own))
        assert found[key] == (len({s for s, *_ in own}), len(own), len(hot), len(set(hot)), max(v for *_, v in own), mean)
    assert multi_scale_heat_summary(values.limit(0), departments).count() == 0
