"""Heat at every scale at once: from one station's season to the whole network over all years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_C = 35.0


def _places() -> Column:
    """The places a station belongs to; region is null where the department isn't registered."""
    levels = {"station": F.col("station_id"), "departement": F.col("departement"), "region": F.col("region"), "all": F.lit("all")}
    return F.array(*[F.struct(F.lit(level).alias("place_level"), place.alias("place")) for level, place in levels.items()])


def _periods() -> Column:
    """The periods a date belongs to. A winter starts in the December before its year."""
    month, year = F.month("date"), F.year("date")
    season = F.when(month.isin(12, 1, 2), "winter").when(month < 6, "spring").when(month < 9, "summer").otherwise("autumn")
    levels = {
        "season": F.concat_ws("-", (year + (month == 12).cast("int")).cast("string"), season),
        "year": year.cast("string"),
        "decade": (year - F.pmod(year, F.lit(10))).cast("string"),
        "all": F.lit("all"),
    }
    return F.array(*[F.struct(F.lit(level).alias("period_level"), period.alias("period")) for level, period in levels.items()])


def multi_scale_heat_summary(day_values: DataFrame, departments: DataFrame, hot_c: float = HOT_C) -> DataFrame:
    """Figures of station-days for every pair of a place (station, department, region, all) and a period.

    day_values are those of daily.station_day_values. Periods are season, year, decade and all. Station-days are added up
    per station and period first, so a larger place adds up one row per station, and counting these rows counts
    its stations. Hot dates are made distinct per place before they are counted per period.
    """
    regions = F.broadcast(departments.select("departement", "region").distinct())
    days = day_values.where("day_c is not null").join(regions, "departement", "left")
    station = ["station_id", "departement", "region"]
    per_station = (
        days.select(*station, "day_c", F.explode(_periods()).alias("p"))
        .groupBy(*station, "p.period_level", "p.period")
        .agg(F.count("*").alias("n"), F.count_if(F.col("day_c") >= hot_c).alias("hot"), F.max("day_c").alias("most"), F.sum("day_c").alias("total"))
    )
    key = ["place_level", "place", "period_level", "period"]
    summary = (
        per_station.select("*", F.explode(_places()).alias("at"))
        .select("*", "at.*")
        .where("place is not null")
        .groupBy(*key)
        .agg(
            F.count("*").alias("nb_stations"),
            F.sum("n").alias("nb_station_days"),
            F.sum("hot").alias("nb_hot_station_days"),
            F.max("most").alias("max_tx_c"),
            (F.sum("total") / F.sum("n")).alias("mean_tx_c"),
        )
    )
    hot_dates = days.where(F.col("day_c") >= hot_c).select("date", F.explode(_places()).alias("at")).select("date", "at.*").where("place is not null").distinct()
    hot_dates = hot_dates.select("place_level", "place", F.explode(_periods()).alias("p")).groupBy("place_level", "place", "p.period_level", "p.period")
    counted = summary.join(hot_dates.agg(F.count("*").alias("nb_hot_dates")), key, "left")
    return counted.select(
        *key, "nb_stations", "nb_station_days", "nb_hot_station_days", F.coalesce("nb_hot_dates", F.lit(0)).alias("nb_hot_dates"), "max_tx_c", "mean_tx_c"
    )
