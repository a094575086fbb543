"""Comparable rows of Spark and DuckDB results."""

from __future__ import annotations

import math


def norm(v):
    """Comparable form of a cell: floats rounded to 9 places, NaN as a marker string."""
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def sort_key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)
