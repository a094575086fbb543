"""Plans: filters reach the scan, reads prune partitions, no Python evaluation in the hot path."""

from __future__ import annotations

from heatwatch.plans import jobs
from heatwatch.sources import files, workspace


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_filters_pushed_and_columns_pruned(spark, sf001):
    p = plan(jobs.hot_day_count(spark, sf001))
    assert "PushedFilters: [IsNotNull(T)" in p
    assert "ReadSchema: struct<AAAAMMJJHH:string,T:string,TN:string,TX:string>" in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_decade_frequency_scans_once(spark, sf001):
    assert plan(jobs.heat_frequency_by_decade(spark, sf001)).count("FileScan parquet") == 1


def test_top_days_is_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan(jobs.top_hottest_days(spark, sf001))


def test_partitioned_read_prunes(spark, sf001):
    path = workspace.scratch_folder(spark, "pruning")
    files.write_partitioned(jobs.normalize_readings(spark, sf001), path)
    df = files.read_partitioned(spark, path, ["13"], 2000, 2024)
    p = plan(df)
    assert "PartitionFilters: [isnotnull(departement" in p and "year" in p
    assert df.schema["departement"].dataType.simpleString() == "string"
    assert df.where("departement <> '13' or year < 2000 or year > 2024").count() == 0
