"""Daily forest-fire danger by the Canadian Fire Weather Index System (Van Wagner and Pickett, 1985).

Lines are reduced to one row per station and date first. What a day adds by its own weather is worked out in
Spark for all days at once; only the moisture carried over from the day before is followed date by date,
at most one row per date and station.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.functions.parsing import is_number, parse_decimal, parse_reading_time

LONGEST_GAP_DAYS = 7
FINITE = 1.7976931348623157e308
# Moisture codes at the start of a record: fine fuel, duff and drought.
START_CODES = (85.0, 6.0, 15.0)
# Day-length factors from January to December, for the duff code and the drought code.
DUFF_DAY_LENGTH = (6.5, 7.5, 9.0, 12.8, 13.9, 13.9, 12.4, 10.9, 9.4, 8.0, 7.0, 6.0)
DROUGHT_DAY_LENGTH = (-1.6, -1.6, -1.6, 0.9, 3.8, 5.8, 6.4, 5.0, 2.4, 0.4, -1.6, -1.6)


def noon_weather(lines: DataFrame) -> DataFrame:
    """Per station and date with T, U and FF at 12h: t_c, u_pct, wind_kmh, and rain_mm of the 24 hours up to then.

    Of several lines for a station-hour the one delivered last counts, value by value, among those holding a
    number; ties go to the largest. Hours without rain figures count as dry. Humidity is limited to 0-100,
    negative wind and rain count as 0.
    """
    values = {name: parse_decimal(name) for name in ("T", "U", "FF", "RR1")}
    numbers = {name: F.when(is_number(value) & (F.abs(value) <= FINITE), F.struct("received_at", value.alias("value"))) for name, value in values.items()}
    named = lines.select(F.col("NUM_POSTE").alias("station_id"), parse_reading_time("AAAAMMJJHH").alias("hour"), *[n.alias(name) for name, n in numbers.items()])
    hours = named.where("hour is not null").groupBy("station_id", "hour").agg(*[F.max(name)["value"].alias(name) for name in values])
    at_noon = {name: F.max(F.when(F.hour("hour") == 12, F.col(source))).alias(name) for name, source in (("t_c", "T"), ("u_pct", "U"), ("wind_ms", "FF"))}
    rain = F.sum(F.greatest("RR1", F.lit(0.0)).try_cast("decimal(28,6)"))
    days = hours.groupBy("station_id", F.to_date(F.col("hour") + F.expr("INTERVAL 11 HOURS")).alias("date")).agg(*at_noon.values(), rain.alias("rain"))
    return days.where("t_c is not null and u_pct is not null and wind_ms is not null").select(
        "station_id",
        "date",
        "t_c",
        F.least(F.greatest("u_pct", F.lit(0.0)), F.lit(100.0)).alias("u_pct"),
        (F.greatest("wind_ms", F.lit(0.0)) * 3.6).alias("wind_kmh"),
        F.coalesce(F.round("rain", 1).cast("double"), F.lit(0.0)).alias("rain_mm"),
    )


def _with_day_terms(days: DataFrame) -> DataFrame:
    """Add what a day's own weather does to the three moisture codes."""
    t, u, wind = F.col("t_c"), F.col("u_pct"), F.col("wind_kmh")
    warmth = 0.18 * (21.1 - t) * (1 - F.exp(-0.115 * u))

    def kept(dryness: Column) -> Column:
        """Share of the distance to its balance that fine fuel keeps over the day."""
        rate = 0.424 * (1 - F.pow(dryness, 1.7)) + 0.0694 * F.sqrt(wind) * (1 - F.pow(dryness, 8))
        return F.pow(F.lit(10.0), -rate * 0.581 * F.exp(0.0365 * t))

    def of_month(factors: tuple[float, ...]) -> Column:
        return F.element_at(F.array(*map(F.lit, factors)), F.month("date"))

    return days.withColumns({
        "dry_balance": 0.942 * F.pow(u, 0.679) + 11 * F.exp((u - 100) / 10) + warmth,
        "wet_balance": 0.618 * F.pow(u, 0.753) + 10 * F.exp((u - 100) / 10) + warmth,
        "kept_drying": kept(u / 100),
        "kept_wetting": kept(1 - u / 100),
        "duff_gain": 1.894e-4 * (F.greatest(t, F.lit(-1.1)) + 1.1) * (100 - u) * of_month(DUFF_DAY_LENGTH),
        "drought_gain": F.greatest(0.36 * (F.greatest(t, F.lit(-2.8)) + 2.8) + of_month(DROUGHT_DAY_LENGTH), F.lit(0.0)) / 2,
    })


def fine_fuel_code(code: float, rain: float, dry: float, wet: float, kept_drying: float, kept_wetting: float) -> float:
    """The fine fuel moisture code after a day that began with `code`."""
    moisture = 147.2 * (101 - code) / (59.5 + code)
    if rain > 0.5:
        soaked = 42.5 * (rain - 0.5) * math.exp(-100 / (251 - moisture)) * (1 - math.exp(-6.93 / (rain - 0.5)))
        if moisture > 150:
            soaked += 0.0015 * (moisture - 150) ** 2 * math.sqrt(rain - 0.5)
        moisture = min(moisture + soaked, 250.0)
    if moisture > dry:
        moisture = dry + (moisture - dry) * kept_drying
    elif moisture < wet:
        moisture = wet - (wet - moisture) * kept_wetting
    return min(max(59.5 * (250 - moisture) / (147.2 + moisture), 0.0), 101.0)


def duff_code(code: float, rain: float, gain: float) -> float:
    """The duff moisture code after a day that began with `code`."""
    if rain > 1.5:
        if code <= 33:
            slope = 100 / (0.5 + 0.3 * code)
        else:
            slope = 14 - 1.3 * math.log(code) if code <= 65 else 6.2 * math.log(code) - 17.2
        net = 0.92 * rain - 1.27
        moisture = math.exp(5.6348 - code / 43.43) + 1000 * net / (48.77 + slope * net)
        code = max(244.72 - 43.43 * math.log(moisture), 0.0)
    return code + gain


def drought_code(code: float, rain: float, gain: float) -> float:
    """The drought code after a day that began with `code`."""
    if rain > 2.8:
        moisture = 800 * math.exp(-code / 400) + 3.937 * (0.83 * rain - 1.27)
        code = max(400 * math.log(800 / moisture), 0.0)
    return code + gain


def _carried_over(longest_gap_days: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def follow(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        gaps = pd.to_datetime(days["date"]).diff().dt.days
        codes, found = START_CODES, []
        for gap, day in zip(gaps, days.itertuples(index=False)):
            fine, duff, drought = codes if gap <= longest_gap_days else START_CODES
            codes = (
                fine_fuel_code(fine, day.rain_mm, day.dry_balance, day.wet_balance, day.kept_drying, day.kept_wetting),
                duff_code(duff, day.rain_mm, day.duff_gain),
                drought_code(drought, day.rain_mm, day.drought_gain),
            )
            found.append(codes)
        out = days[["station_id", "date", "wind_kmh"]].reset_index(drop=True)
        return out.join(pd.DataFrame(found, columns=["ffmc", "dmc", "dc"]))

    return follow


def fire_weather_index(weather: DataFrame, longest_gap_days: int = LONGEST_GAP_DAYS) -> DataFrame:
    """The three moisture codes, and spread (isi), fuel (bui) and danger (fwi), per station and date of noon_weather.

    Each date builds on the station's latest earlier one; after more than longest_gap_days without any, the
    codes start anew. Day-length factors are those for Canada at every station.
    """
    fields = "station_id string, date date, wind_kmh double, ffmc double, dmc double, dc double"
    days = _with_day_terms(weather).groupBy("station_id").applyInPandas(_carried_over(longest_gap_days), fields)
    ffmc, dmc, dc, isi, bui = (F.col(c) for c in ("ffmc", "dmc", "dc", "isi", "bui"))
    moisture = 147.2 * (101 - ffmc) / (59.5 + ffmc)
    spread = 0.208 * F.exp(0.05039 * F.col("wind_kmh")) * 91.9 * F.exp(-0.1386 * moisture) * (1 + F.pow(moisture, 5.31) / 4.93e7)
    both = dmc + 0.4 * dc
    fuel = F.when(both == 0, 0.0).when(dmc <= 0.4 * dc, 0.8 * dmc * dc / both).otherwise(dmc - (1 - 0.8 * dc / both) * (0.92 + F.pow(0.0114 * dmc, 1.7)))
    load = F.when(bui <= 80, 0.626 * F.pow(bui, 0.809) + 2).otherwise(1000 / (25 + 108.64 * F.exp(-0.023 * bui)))
    danger = 0.1 * isi * load
    return (
        days.withColumns({"isi": spread, "bui": F.greatest(fuel, F.lit(0.0))})
        .withColumn("fwi", F.when(danger > 1, F.exp(2.72 * F.pow(0.434 * F.log(danger), 0.647))).otherwise(danger))
        .select("station_id", "date", "ffmc", "dmc", "dc", "isi", "bui", "fwi")
    )
