"""Hand-worked cases: merges into stored tables, heat episode types, excess heat, the gate for delivered files."""

from __future__ import annotations

import datetime as dt

from heatwatch.operators import climate, episodes, quality
from heatwatch.operators.schema import RAW_SCHEMA
from heatwatch.sources import upserts
from heatwatch.sources.workspace import scratch_folder

DAY_VALUES = "station_id string, departement string, date date, day_c double, night_c double"


def line(hour: str, t: str | None, received: int = 1, file: str = "f", station: str = "13000001") -> tuple:
    values = {"NUM_POSTE": station, "NOM_USUEL": "A", "AAAAMMJJHH": hour, "T": t, "TN": t, "TX": t}
    values |= {"source_file": file, "received_at": dt.datetime(2024, 8, received)}
    return tuple(values.get(f.name) for f in RAW_SCHEMA.fields)


def correction(number: int, hour: str, value: str | None) -> tuple:
    return (number, "13000001", hour, "T", value, "1", dt.datetime(2024, 9, number), None)


def test_a_change_cut_short_is_finished_by_the_next(spark):
    table = scratch_folder(spark, "register")
    rows = [spark.createDataFrame(r, "id string, n int") for r in ([("a", 1), ("b", 1)], [("a", 2), ("c", 2)], [("c", 3)])]
    upserts.upsert(rows[0], table, ["id"])
    rows[1].write.parquet(f"{table}-changing")  # as a job leaves it that stops before the change is in place
    assert sorted(tuple(r) for r in upserts.upsert(rows[2], table, ["id"]).collect()) == [("a", 2), ("c", 3)]
    assert not upserts.exists(spark, f"{table}-changing")


def test_heat_episode_types(spark):
    hot = {1: (36, 22), 2: (36, 22), 3: (37, 22), 5: (36, 10), 6: (36, 22), 7: (38, 22), 9: (36, None), 11: (30, 22)}
    days = spark.createDataFrame([("1", "13", dt.date(2024, 7, d), float(x), n and float(n)) for d, (x, n) in hot.items()], DAY_VALUES)
    limits = [("13", 35.0, 20.0, dt.date(2000, 1, 1), None)] * 2
    thresholds = spark.createDataFrame(limits, episodes.THRESHOLD_SCHEMA)
    found = [(r.date_debut.day, r.date_fin.day, r.duree_jours, r.peak_jour_c, r.heat_type) for r in episodes.heat_episode_types(days, thresholds).collect()]
    assert sorted(found) == [(1, 3, 3, 37.0, "canicule"), (5, 7, 3, 38.0, "vague_de_chaleur"), (9, 9, 1, 36.0, "chaleur_ponctuelle")]


def test_excess_heat_factor(spark):
    # Daily means 20, 20, 26, 26, 32; the 95th percentile of five values is the largest.
    means = [20.0, 20.0, 26.0, 26.0, 32.0]
    rows = [("1", "13", dt.date(2024, 7, 1 + i), m + 5, m - 5) for i, m in enumerate(means)] + [("1", "13", dt.date(2024, 7, 7), 30.0, None)]
    found = sorted(tuple(r)[1:] for r in climate.excess_heat_factor(spark.createDataFrame(rows, DAY_VALUES)).collect())
    assert [(d.day, round(t3, 6), t95, prior, ehf and round(ehf, 6)) for d, t3, t95, prior, ehf in found] == [
        (1, 22.0, 32.0, None, None),
        (2, 24.0, 32.0, 20.0, -32.0),
        (3, 28.0, 32.0, 20.0, -32.0),
    ]


def test_only_accepted_files_are_published(spark):
    good = [line("2024070110", "20"), line("2024070113", "21"), line("bad", "21", station="13000002")]
    repeated = [line("2024070110", "20", file="r")] * 2
    missing = [line("2024070110", None, file="m")]
    folder = scratch_folder(spark, "gate")
    for lines in (good, good + repeated + missing):  # the first file comes twice
        found = quality.publish_accepted_files(spark.createDataFrame(lines, RAW_SCHEMA), folder)
    figures = {r.source_file: tuple(r)[1:] for r in found.collect()}
    assert figures["f"] == (3, 2, 200 / 3, 0.0, 0.0, 50.0, True)
    assert figures["r"] == (2, 1, 100.0, 0.0, 50.0, 0.0, False) and figures["m"] == (1, 1, 100.0, 100.0, 0.0, 0.0, False)
    assert spark.read.parquet(f"{folder}/clean").count() == 3 and spark.read.parquet(f"{folder}/held").count() == 3


def test_lines_are_split_once_however_often_the_job_runs(spark):
    raw = [line("2024070110", "20"), line("bad", "21"), line("2024070111", "99", file="g")]
    folder = scratch_folder(spark, "split")
    for lines in (raw[:2], raw, raw):
        held = quality.split_by_quality(spark.createDataFrame(lines, RAW_SCHEMA), f"{folder}/clean", f"{folder}/held")
    assert sorted((r.source_file, r.reason) for r in held.collect()) == [("f", "bad_time"), ("g", "out_of_range")]
    assert spark.read.parquet(f"{folder}/clean").count() == 1
