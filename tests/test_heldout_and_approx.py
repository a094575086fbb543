"""Held-out quality of the forecasting models and error bounds of the approximate sketches, at sf0.01."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from heatwatch.plans import jobs


def test_forecast_beats_persistence(spark, sf001):
    forecast = jobs.next_day_tmax_forecast(spark, sf001)
    assert forecast.where(F.col("date") < F.lit("2015-01-01").cast("date")).count() == 0
    days = jobs._station_days(spark, sf001).where(F.col("day_c").isNotNull())
    yesterday = days.select("station_id", F.date_add("date", 1).alias("date"), F.col("day_c").alias("persist"))
    j = forecast.join(yesterday, ["station_id", "date"], "inner")
    assert j.count() == forecast.count() > 0
    mae, base = j.agg(
        F.avg(F.abs(F.col("predicted_tx_c") - F.col("actual_tx_c"))),
        F.avg(F.abs(F.col("persist") - F.col("actual_tx_c"))),
    ).first()
    assert mae < base


def auc(rows):
    """Area under the ROC curve of (score, label) pairs, ties counted half."""
    pos = [s for s, y in rows if y]
    neg = [s for s, y in rows if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_heatwave_classifier_ranks_better_than_yesterday(spark, sf001):
    scored = jobs.heatwave_day_classifier(spark, sf001)
    labels = jobs.heatwave_days(spark, sf001).select("station_id", "date").distinct()
    yesterday = labels.select("station_id", F.date_add("date", 1).alias("date"), F.lit(1.0).alias("y1"))
    rows = scored.join(yesterday, ["station_id", "date"], "left").select(
        "probability", "actual", F.coalesce("y1", F.lit(0.0)).alias("y1")
    ).collect()
    model_auc = auc([(r["probability"], r["actual"]) for r in rows])
    base_auc = auc([(r["y1"], r["actual"]) for r in rows])
    assert model_auc > 0.8 and model_auc > base_auc


def test_approx_hot_day_count_within_two_percent(spark, sf001):
    exact = (
        jobs.normalize_readings(spark, sf001)
        .where((F.col("t_c") > 35.0) & F.col("timestamp").isNotNull())
        .select(F.to_date("timestamp").alias("d"))
        .distinct()
        .count()
    )
    approx = jobs.approx_hot_day_count(spark, sf001).first()["nb_jours_approx"]
    assert abs(approx - exact) <= 0.02 * exact


def test_approx_hot_station_counts(spark, sf001):
    hot = jobs.normalize_readings(spark, sf001).where(F.col("timestamp").isNotNull() & (F.col("t_c") >= 35.0))
    exact = hot.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count_distinct("station_id").alias("n"), F.count(F.lit(1)).alias("r")
    )
    got = jobs.approx_hot_station_counts(spark, sf001)
    j = exact.join(got, "date", "full_outer").collect()
    assert all(r["nb_releves"] == r["r"] for r in j)
    assert all(abs(r["nb_stations_approx"] - r["n"]) <= 0.05 * r["n"] for r in j)


def test_approx_quantiles_rank_error(spark, sf001):
    days = jobs._station_days(spark, sf001).where(F.col("day_c").isNotNull())
    values = {}
    for r in days.select("departement", "day_c").collect():
        values.setdefault(r["departement"], []).append(r["day_c"])
    for row in jobs.approx_daily_max_quantiles(spark, sf001).collect():
        vs = sorted(values[row["departement"]])
        n = len(vs)
        assert row["nb_days"] == n
        for p, col in [(0.5, "q50_c"), (0.9, "q90_c"), (0.99, "q99_c")]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == row[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
