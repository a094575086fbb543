"""Heatwave episodes on random day sets against a plain Python run finder."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DateType, StringType, StructField, StructType

from heatwatch.operators import episodes

DAY_SCHEMA = StructType(
    [
        StructField("departement", StringType(), False),
        StructField("station_id", StringType(), False),
        StructField("station_name", StringType(), False),
        StructField("date", DateType(), False),
    ]
)
START = dt.date(2024, 7, 1)


def python_episodes(rows, min_days=3):
    """Runs of consecutive dates per station in (date, name) order, split by name."""
    out = set()
    by_station = {}
    for dept, sid, name, day in sorted(set(rows)):
        by_station.setdefault((dept, sid), []).append((day, name))
    for (dept, sid), days in by_station.items():
        days.sort()
        runs, current, prev = [], [], None
        for day, name in days:
            if prev is not None and (day - prev).days == 1:
                current.append((day, name))
            else:
                if current:
                    runs.append(current)
                current = [(day, name)]
            prev = day
        runs.append(current)
        for run in runs:
            names = {}
            for day, name in run:
                names.setdefault(name, []).append(day)
            for name, ds in names.items():
                if len(ds) >= min_days:
                    out.add((dept, sid, name, min(ds), max(ds), len(ds)))
    return out


day_rows = st.lists(
    st.tuples(
        st.sampled_from(["13001", "13002", "33001"]),
        st.sampled_from(["A", "B", "A "]),
        st.integers(min_value=0, max_value=40),
    ),
    max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(day_rows)
def test_episodes_match_python(spark, rows):
    data = [(sid[:2], sid, name, START + dt.timedelta(days=k)) for sid, name, k in rows]
    days = spark.createDataFrame(data, DAY_SCHEMA).repartition(3)
    got = {
        (r["departement"], r["station_id"], r["station_name"], r["date_debut"], r["date_fin"], r["duree_jours"])
        for r in episodes.heatwave_episodes(days.distinct()).collect()
    }
    assert got == python_episodes(data)
