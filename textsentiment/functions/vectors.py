"""Long form of Spark ML vectors without densifying them.

An ML vector is stored as ``{type, size, indices, values}``. Its entries are read from there
as arrays, on the JVM, with no Python and no dense array of all slots.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_entries(c: Column | str) -> Column:
    """array<struct<index:int, value:double>> of the stored entries of a vector.

    Sparse vectors give their stored entries; dense vectors give every position.
    Entries stored with value 0 are kept, so filter on ``value`` where needed.
    """
    v = F.col(c) if isinstance(c, str) else c
    shape = F.unwrap_udt(v)
    dense_positions = F.when(F.size(shape["values"]) > 0,
                             F.sequence(F.lit(0), F.size(shape["values"]) - 1)
                             ).otherwise(F.array().cast("array<int>"))
    indices = F.when(shape["type"] == 1, dense_positions).otherwise(shape["indices"])
    return F.arrays_zip(indices.alias("index"), shape["values"].alias("value"))
