"""Heat thresholds from the last decades of readings, kept up to date without reading old files again.

Every batch of new files is reduced to one quantile sketch per department, month and year. Sketches merge, so the
thresholds of any span of years come from the stored sketches alone, however many lines lie behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.functions.parsing import is_number
from heatwatch.operators.cleaning import normalize_readings
from heatwatch.streaming.jobs import raw_line_stream, run_batches

# Values that a level of a sketch holds. A rank is then off by about 0.1 % of the readings, rarely by 0.2 %; up to
# this many readings are kept as they are.
SKETCH_VALUES = 4096
WINDOW_YEARS = 30
PERCENTILES = {"p90_tx_c": 0.90, "p95_tx_c": 0.95, "p99_tx_c": 0.99}
KEY = ["departement", "month", "year"]


def temperature_sketches(lines: DataFrame) -> DataFrame:
    """Number and sketch of the daily-maximum readings of raw lines per department, month and year.

    Lines without a valid hour or a numeric TX don't count; repeated lines count as often as they occur.
    """
    readings = normalize_readings(lines).where(F.col("timestamp").isNotNull() & is_number("tx_c"))
    return readings.groupBy(*KEY).agg(F.count("*").alias("nb_readings"), F.kll_sketch_agg_double("tx_c", SKETCH_VALUES).alias("sketch"))


def take_new_files(spark: SparkSession, landing: str, table: str, checkpoint: str) -> None:
    """Add sketches of the files that arrived in landing since the last run.

    The checkpoint records which files a batch holds before the batch runs, and a batch always writes the same
    sub-folder. So a run that stopped midway is made good by the next one, and one without new files changes nothing.
    """

    def write(lines: DataFrame, batch_id: int) -> None:
        temperature_sketches(lines).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    run_batches(raw_line_stream(spark, landing), write, checkpoint, "append")


def rolling_percentile_thresholds(sketches: DataFrame, years: int = WINDOW_YEARS) -> DataFrame:
    """Percentiles of tx_c per department, calendar month and year, over the `years` years that end with it.

    sketches may hold several rows of a key, one for each batch. Only years with a reading of their own in
    that department and month have a row.
    """
    merged = sketches.groupBy(*KEY).agg(F.sum("nb_readings").alias("nb_readings"), F.kll_merge_agg_double("sketch", SKETCH_VALUES).alias("sketch"))
    covered = F.explode(F.sequence(F.col("year"), F.col("year") + (years - 1)))
    spans = merged.select("departement", "month", "nb_readings", "sketch", covered.alias("year")).join(merged.select(*KEY), KEY, "left_semi")
    whole = spans.groupBy(*KEY).agg(F.sum("nb_readings").alias("nb_readings"), F.kll_merge_agg_double("sketch", SKETCH_VALUES).alias("sketch"))
    return whole.select(*KEY, "nb_readings", *[F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in PERCENTILES.items()])


def read_thresholds(spark: SparkSession, table: str, years: int = WINDOW_YEARS) -> DataFrame:
    """The thresholds as they follow from all files taken so far."""
    return rolling_percentile_thresholds(spark.read.parquet(table), years)
