"""Column expressions shared by the operators: parsing, rounding and distances."""

from heatwatch.functions.parsing import (
    DECIMAL_PATTERN,
    descending_text_key,
    is_blank,
    is_number,
    parse_decimal,
    parse_reading_time,
)
from heatwatch.functions.numeric import great_circle_km, pct_half_up

__all__ = [
    "DECIMAL_PATTERN",
    "descending_text_key",
    "is_blank",
    "is_number",
    "parse_decimal",
    "parse_reading_time",
    "great_circle_km",
    "pct_half_up",
]
