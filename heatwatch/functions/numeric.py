"""Numeric expressions: exact half-up percentages and great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def pct_half_up(part: Column, total: Column, decimals: int = 2) -> Column:
    """part * 100 / total, rounded half up to `decimals` places, computed exactly.

    The rounding is one integer division, (part * 2 * 10^(d+2) + total) div (2 * total), so nothing
    can move a value across a rounding boundary. Null when total is 0.
    """
    scale = 10 ** (decimals + 2)
    num = part.cast("decimal(38,0)") * F.lit(2 * scale) + total.cast("decimal(38,0)")
    den = total.cast("decimal(38,0)") * F.lit(2)
    rounded = F.call_function("div", num, F.nullif(den, F.lit(0)))
    return (rounded.cast("double") / F.lit(float(10**decimals))).alias("pct")


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in kilometres on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
