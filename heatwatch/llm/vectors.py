"""Tables of vectors as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filled(vector: Column) -> Column:
    """True for a vector that is not null and holds neither null, NaN nor an infinite entry."""
    whole = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(whole, F.lit(False))


def of_one_length(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows with filled vectors of the most frequent length, the longest if tied, and that length."""
    rows = rows.where(filled(F.col(vector)) & (F.size(vector) > 0))
    length = F.size(vector).alias("length")
    most = rows.groupBy(length).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(length == (most.length if most else 0)), most.length if most else 0


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """A list column without nulls as a matrix with one row for each list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
