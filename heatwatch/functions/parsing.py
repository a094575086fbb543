"""Parsing of the text fields of raw readings.

Raw exports carry every value as text. These expressions turn them into typed values without ever
raising: anything malformed becomes null, so one bad line cannot fail a job over billions of lines.
All of them are built-in Spark expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with '.' as separator, optionally signed, with surrounding blanks allowed.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"

# A reading hour written yyyyMMddHH: exactly ten digits.
TIME_PATTERN = r"\A[0-9]{10}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the value is null or the empty string."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def parse_decimal(c: Column | str) -> Column:
    """Read text as a double: plain decimals parse, 'NaN' gives NaN, anything else gives null.

    Comma decimals, letters, exponents and type suffixes are rejected, which Spark's own cast
    would otherwise accept in part (for example '1.5d' or '1e3').
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double")).when(
        F.trim(c) == F.lit("NaN"), F.lit(float("nan"))
    )


def is_number(c: Column | str) -> Column:
    """True when a double column holds a real number: neither null nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def parse_reading_time(c: Column | str) -> Column:
    """Read yyyyMMddHH as a zone-free timestamp; null unless it names a real date and hour 0-23.

    The value is assembled from its parts with try_make_timestamp_ntz rather than parsed in the
    session time zone, so daylight-saving gaps never shift or drop an hour.
    """
    c = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    return F.when(
        c.rlike(TIME_PATTERN),
        F.try_make_timestamp_ntz(
            part(1, 4), part(5, 2), part(7, 2), part(9, 2), F.lit(0), F.lit(0)
        ),
    )


def descending_text_key(c: Column | str) -> Column:
    """A sort key under which smaller text compares larger, for ties resolved inside a max.

    Text compares on its UTF-8 bytes; mapping each byte b to 255 - b (hex digit by hex digit) and
    appending a terminator above every hex digit reverses the order, prefixes included. Null
    stays null.
    """
    c = _col(c)
    hexed = F.hex(F.encode(c, "UTF-8"))
    flipped = F.translate(hexed, "0123456789ABCDEF", "FEDCBA9876543210")
    return F.when(c.isNotNull(), F.concat(flipped, F.lit("Z")))
