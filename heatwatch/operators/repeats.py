"""Rows that share their key with other rows, told apart from the rest without moving whole rows.

Most delivered lines come once, and most station-hours are delivered once. Only the others have to meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The bitmap has 64 bits in each of 2**WORD_BITS words.
WORD_BITS = 20


def split_repeated(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose keys no other row has, and the others.

    Only 64-bit hashes of the keys travel to be counted. Those that come more than once fill a bitmap of fixed
    size, which every task gets. Rows that share a bit with them by chance land among the others, which
    therefore still have to be grouped by their keys.
    """
    hashed = F.xxhash64(*keys)
    word, bit = F.shiftrightunsigned("_hash", 64 - WORD_BITS), F.col("_hash").bitwiseAND(F.lit(63)).cast("int")
    repeated = rows.select(hashed.alias("_hash")).groupBy("_hash").agg(F.count("*").alias("n")).where("n > 1")
    words = repeated.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit"))
    words = words.groupBy("_word").agg(F.bit_or("bit").alias("_bits"))
    marked = rows.withColumn("_hash", hashed).withColumn("_word", word).join(F.broadcast(words), "_word", "left")
    shared = F.coalesce(F.getbit("_bits", bit), F.lit(0)) == 1
    return marked.where(~shared).select(*rows.columns), marked.where(shared).select(*rows.columns)


def counted_lines(raw: DataFrame) -> DataFrame:
    """Each different line once, with the number of its copies; nulls are equal to nulls."""
    single, others = split_repeated(raw, raw.columns)
    counted = others.groupBy(*raw.columns).agg(F.count("*").alias("copies"))
    return single.withColumn("copies", F.lit(1).cast("long")).unionByName(counted)
