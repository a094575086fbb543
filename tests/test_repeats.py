"""Rows with a key of their own stay where they were read; only the others meet. All lines are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from heatwatch.operators import cleaning, quality, repeats
from heatwatch.operators.schema import RAW_SCHEMA
from heatwatch.sources import station_hours
from heatwatch.sources.workspace import scratch_folder


def lines(spark, hours, received=1, t="20.0"):
    values = {"NUM_POSTE": "13000001", "NOM_USUEL": "A", "T": t, "TN": t, "TX": t, "source_file": "f", "received_at": dt.datetime(2024, 8, received)}
    rows = [tuple((values | {"AAAAMMJJHH": f"20240701{h:02}"}).get(f.name) for f in RAW_SCHEMA.fields) for h in hours]
    return spark.createDataFrame(rows, RAW_SCHEMA).repartition(4).withColumn("QT", F.spark_partition_id().cast("string"))


def moved(found, read_in):
    return found.where(F.spark_partition_id() != read_in.cast("int")).count()


def test_lines_without_a_copy_are_not_shuffled(spark):
    raw = lines(spark, range(24)).localCheckpoint()
    assert cleaning.dedup_readings(raw).count() == 24
    assert moved(cleaning.dedup_readings(raw), F.col("QT")) == 0


def test_copies_are_counted_nulls_included(spark):
    rows = spark.createDataFrame([("a", None), ("a", None), (None, "a"), ("b", "c"), (None, None), (None, None), (None, None)], "x string, y string")
    found = {(r.x, r.y): r.copies for r in repeats.counted_lines(rows).collect()}
    assert found == {("a", None): 2, (None, "a"): 1, ("b", "c"): 1, (None, None): 3}
    assert repeats.counted_lines(rows.limit(0)).count() == 0


def test_station_hours_delivered_once_are_not_shuffled(spark):
    raw = lines(spark, range(24)).withColumn("NOM_USUEL", F.col("QT")).localCheckpoint()
    found = cleaning.latest_delivery_readings(raw)
    assert found.count() == 24 and moved(found, F.col("station_name")) == 0


def test_only_repeated_station_hours_are_returned(spark):
    raw = lines(spark, range(24)).unionByName(lines(spark, [3, 4], 2)).unionByName(lines(spark, [4], 3, "21.0"))
    found = quality.duplicate_station_hours(cleaning.normalize_readings(raw)).collect()
    assert sorted((r.timestamp.hour, r.nb_lines, r.nb_distinct_t, r.conflicting) for r in found) == [(3, 2, 1, False), (4, 3, 2, True)]
    latest = {r.timestamp.hour: r.t_c for r in cleaning.latest_delivery_readings(raw).collect()}
    assert len(latest) == 24 and latest[3] == 20.0 and latest[4] == 21.0


def test_merges_shuffle_no_station_hour_that_comes_once(spark):
    raw = lines(spark, range(24)).withColumn("NOM_USUEL", F.col("QT")).localCheckpoint()
    found = station_hours._combined(station_hours.delivered_hours(raw))
    assert found.count() == 24 and moved(found, F.col("delivery.station_name")) == 0


def test_a_merge_reads_its_changes_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    table = scratch_folder(spark, "hours")
    for received in (1, 2):
        raw = lines(spark, [*range(24), 3], received)
        station_hours.merge(station_hours.delivered_hours(raw.mapInArrow(counted, raw.schema)), table)
        assert read.value == 25 * received
    found = station_hours.latest_readings(spark, table).collect()
    assert len(found) == 24 and {r.received_at.day for r in found} == {2}
