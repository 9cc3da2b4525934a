"""A join that stays even when single keys hold a large part of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_COMMON = 1000


def join_by_count(rows: DataFrame, named: DataFrame, key: Sequence[str], total: int) -> DataFrame:
    """Join `rows`, `total` in number, to `named`: one row per key, `held` says how many rows
    have it.

    Keys that hold a thousandth of all rows or more are at most MOST_COMMON in number; they are
    broadcast, so that their rows stay where they are. All others are shuffled.
    """
    common = F.broadcast(named.where(F.col("held") * MOST_COMMON >= total))
    others = named.where(F.col("held") * MOST_COMMON < total)
    spread = rows.join(common.select(*key), key, "left_anti").join(others, key)
    return rows.join(common, key).unionByName(spread)
