"""How much warmer nights stay in town than in the open country nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.functions.parsing import is_number

# Hours of the night, the first on the date it belongs to, the last on the morning after.
NIGHT_BEGINS, NIGHT_ENDS = 21, 5
TOLERANCE_MINUTES = 60
# Air cools by this much with each metre of height.
COOLING_C_PER_M = 0.0065
PAIR = ["town_id", "country_id"]


def night_differences(readings: DataFrame, partners: DataFrame, tolerance_minutes: int = TOLERANCE_MINUTES) -> DataFrame:
    """Every reading of a town station at night beside the nearest in time of its partner in the country.

    readings has one row per station_id and timestamp with t_c; partners has town_id and country_id. Of two
    equally near readings the earlier counts; town readings without any within the tolerance are left out, and
    so are temperatures that aren't numbers. Returns town_id, country_id, night, timestamp, town_c, country_c.
    """
    hours = readings.where(is_number("t_c")).select("station_id", "timestamp", "t_c")
    pairs = partners.select(*PAIR).where("town_id <> country_id").distinct()
    reading = F.struct("timestamp", "t_c")
    margin = -(-tolerance_minutes // 60)

    def at_night(hours_more: int) -> F.Column:
        return (F.hour("timestamp") >= NIGHT_BEGINS - hours_more) | (F.hour("timestamp") <= NIGHT_ENDS + hours_more)

    in_town = hours.where(at_night(0)).withColumnRenamed("station_id", "town_id").join(pairs, "town_id").select(*PAIR, "timestamp", F.col("t_c").alias("town_c"), F.lit(None).cast("struct<timestamp: timestamp_ntz, t_c: double>").alias("country"))
    outside = hours.where(at_night(margin)).withColumnRenamed("station_id", "country_id").join(pairs, "country_id").select(*PAIR, "timestamp", F.lit(None).cast("double").alias("town_c"), reading.alias("country"))
    both = in_town.unionByName(outside).withColumn("night", F.to_date(F.col("timestamp") - F.expr("INTERVAL 12 HOURS")))
    night = Window.partitionBy(*PAIR, "night").orderBy("timestamp")
    before = F.last("country", ignorenulls=True).over(night.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.first("country", ignorenulls=True).over(night.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    met = both.withColumns({"before": before, "after": after}).where("town_c is not null")

    def away(side: str) -> F.Column:
        return F.abs(F.timestamp_diff("SECOND", F.col(f"{side}.timestamp"), F.col("timestamp")))

    nearest = F.when(F.col("after").isNull() | (away("before") <= away("after")), F.col("before")).otherwise(F.col("after"))
    found = met.withColumn("nearest", nearest)
    near = F.abs(F.timestamp_diff("SECOND", F.col("nearest.timestamp"), F.col("timestamp"))) <= tolerance_minutes * 60
    return found.where(near).select(*PAIR, "night", "timestamp", "town_c", F.col("nearest.t_c").alias("country_c"))


def town_country_night_heat(readings: DataFrame, partners: DataFrame, stations: DataFrame, tolerance_minutes: int = TOLERANCE_MINUTES) -> DataFrame:
    """Per pair of stations and calendar month, how much warmer the town's nights are (see night_differences).

    A night counts by the mean of its differences. excess_c is the mean over nb_nights nights,
    excess_same_height_c what is left of it at equal height (null where an altitude is unknown), and
    largest_excess_c that of the night largest_on, the earliest if several tie.
    """
    nights = night_differences(readings, partners, tolerance_minutes).groupBy(*PAIR, "night").agg(F.avg(F.col("town_c") - F.col("country_c")).alias("excess_c"))
    largest = F.max(F.struct("excess_c", (-F.unix_date("night")).alias("earliest")))
    months = nights.groupBy(*PAIR, F.month("night").alias("month")).agg(F.count("*").alias("nb_nights"), F.avg("excess_c").alias("excess_c"), largest.alias("largest"))
    heights = stations.groupBy("station_id").agg(F.max("alti").alias("height"))
    for side in PAIR:
        months = months.join(heights.select(F.col("station_id").alias(side), F.col("height").alias(f"{side}_height")), side, "left")
    by_height = (F.col("country_id_height") - F.col("town_id_height")) * COOLING_C_PER_M
    return months.select(
        *PAIR,
        "month",
        "nb_nights",
        "excess_c",
        (F.col("excess_c") - by_height).alias("excess_same_height_c"),
        F.col("largest.excess_c").alias("largest_excess_c"),
        F.date_from_unix_date(-F.col("largest.earliest")).alias("largest_on"),
    )
