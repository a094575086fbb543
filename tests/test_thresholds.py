"""Rolling thresholds against exact shares of the readings, over files that arrive in any order."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import numpy as np
import pytest

from heatwatch.operators.schema import RAW_SCHEMA
from heatwatch.streaming import thresholds


def lines(spark, rows):
    """Made-up raw lines from (station, hour text, TX text)."""
    names = [f.name for f in RAW_SCHEMA.fields]
    filled = {"NOM_USUEL": "A", "T": "1", "TN": "1", "source_file": "f", "received_at": dt.datetime(2024, 1, 1)}
    return spark.createDataFrame([tuple((filled | {"NUM_POSTE": s, "AAAAMMJJHH": h, "TX": x}).get(n) for n in names) for s, h, x in rows], RAW_SCHEMA)


@pytest.fixture(scope="module")
def readings():
    rng = np.random.default_rng(7)
    years = rng.choice([1980, 1981, 1995, 2009, 2010, 2024], 30_000)
    values = np.round(rng.normal(28, 5, 30_000) + (years - 2000) / 10, 1)
    return [("13000001" if i % 5 else "84000001", f"{y}07{1 + i % 31:02d}{i % 24:02d}", str(v)) for i, (y, v) in enumerate(zip(years, values))]


def test_thresholds_keep_their_rank_whatever_the_order_of_files(spark, readings):
    base = tempfile.mkdtemp(prefix="thresholds-")
    odd = [("13000001", "bad", "40"), ("13000001", "2024070112", "NaN"), ("13000001", "2024070112", "3,5"), ("13000001", "2023070112", "NaN")]
    paths = [f"{base}/{name}" for name in ("landing", "sketches", "checkpoint")]
    for start in (20_000, 0, 10_000, None, None):
        if start is not None:
            lines(spark, readings[start : start + 10_000] + odd).coalesce(1).write.mode("append").parquet(paths[0])
        thresholds.take_new_files(spark, *paths)
    found = {(r.departement, r.month, r.year): r for r in thresholds.read_thresholds(spark, paths[1]).collect()}
    assert set(found) == {(s[:2], 7, int(h[:4])) for s, h, _ in readings}
    for (department, _, year), r in found.items():
        own = np.sort([float(v) for s, h, v in readings if s[:2] == department and year - 30 < int(h[:4]) <= year])
        assert r.nb_readings == len(own)
        for name, p in thresholds.PERCENTILES.items():
            below, upto = np.searchsorted(own, r[name], "left") / len(own), np.searchsorted(own, r[name], "right") / len(own)
            assert below <= p + 0.005 and upto >= p - 0.005
        assert r.p90_tx_c <= r.p95_tx_c <= r.p99_tx_c


def test_a_run_that_stopped_before_its_commit_is_made_good(spark, readings):
    """The last batch's commit is missing, as after a stop while its sketches were being written."""
    base = tempfile.mkdtemp(prefix="thresholds-")
    paths = [f"{base}/{name}" for name in ("landing", "sketches", "checkpoint")]
    for start in (0, 500):
        lines(spark, readings[start : start + 500]).coalesce(1).write.mode("append").parquet(paths[0])
        thresholds.take_new_files(spark, *paths)
    commits = f"{paths[2]}/commits"
    for name in os.listdir(commits):
        if name.lstrip(".").startswith("1"):
            os.remove(f"{commits}/{name}")
    shutil.rmtree(f"{paths[1]}/batch=1")
    thresholds.take_new_files(spark, *paths)
    assert spark.read.parquet(paths[1]).groupBy().sum("nb_readings").first()[0] == 1000
