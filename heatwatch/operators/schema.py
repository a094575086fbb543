"""Column layouts of raw lines and clean readings."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The nine raw columns the cleaning needs, in the order they are declared.
REQUIRED_RAW_COLUMNS = ["NUM_POSTE", "NOM_USUEL", "LAT", "LON", "ALTI", "AAAAMMJJHH", "T", "TN", "TX"]

# Declared text schema of the nine required raw columns; all nullable text.
DECLARED_RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in REQUIRED_RAW_COLUMNS])

# Measures of a raw line that carry a quality code column Q<measure>, in file order.
CODED_MEASURES = ["RR1", "FF", "DD", "T", "TD", "TN", "TX", "U", "PMER"]

# Full layout of a stored raw line: identity, measures with their codes, delivery metadata.
RAW_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in REQUIRED_RAW_COLUMNS[:6]]
    + [
        StructField(name, StringType(), True)
        for m in CODED_MEASURES
        for name in (m, f"Q{m}")
    ]
    + [
        StructField("source_file", StringType(), True),
        StructField("received_at", TimestampNTZType(), True),
    ]
)

# Layout of a clean reading.
CLEAN_SCHEMA = StructType(
    [
        StructField("station_id", StringType(), True),
        StructField("station_name", StringType(), True),
        StructField("departement", StringType(), True),
        StructField("LAT", StringType(), True),
        StructField("LON", StringType(), True),
        StructField("ALTI", StringType(), True),
        StructField("timestamp", TimestampNTZType(), True),
        StructField("year", IntegerType(), True),
        StructField("month", IntegerType(), True),
        StructField("day", IntegerType(), True),
        StructField("hour", IntegerType(), True),
        StructField("t_c", DoubleType(), True),
        StructField("tn_c", DoubleType(), True),
        StructField("tx_c", DoubleType(), True),
    ]
)

CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]
