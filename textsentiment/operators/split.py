"""Seeded random splits that do not depend on partitioning.

``DataFrame.randomSplit`` draws per partition, so the same seed gives different sides
when the input is laid out differently. Here a row's side comes from an MD5 of the seed
and the row's own values and, for exact copies, the copy's number. It is the same on every run
and every layout, and each copy is drawn independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform_draw(seed: int, keys: Sequence[Column | str]) -> Column:
    """A number in [0, 1): the first 32 bits of md5('<seed>:<key1>:<key2>...') / 2^32.

    Null keys are skipped, as ``concat_ws`` does.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    text = F.concat_ws(":", F.lit(str(seed)), *[c.cast("string") for c in cols])
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return head.cast("double") / F.lit(float(2 ** 32))


def split_label(weights: Sequence[float], names: Sequence[str], seed: int,
                keys: Sequence[Column | str]) -> Column:
    """The name of the side each row falls on, by cumulative normalised weights."""
    if len(weights) != len(names) or not weights:
        raise ValueError("one name per weight is required")
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative and not all zero")
    draw = uniform_draw(seed, keys)
    bounds, acc = [], 0.0
    for w in weights:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds[:-1], names[:-1]))):
        expr = F.when(draw < F.lit(bound), F.lit(name)).otherwise(expr)
    return expr


def keyed_split(df: DataFrame, weights: Sequence[float], seed: int,
                keys: Sequence[Column | str],
                names: Sequence[str] | None = None,
                column: str = "split") -> DataFrame:
    """Add a ``split`` column naming each row's side.

    Rows that are equal in all columns are counted and then drawn one by one, as the number of
    each copy joins the draw. Name every column whose value matters as a key.
    """
    names = list(names) if names is not None else [str(i) for i in range(len(weights))]
    # Copies are counted before they are shuffled, so a row that is repeated a million times is
    # shuffled once for each task.
    counted = df.groupBy(*df.columns).agg(F.count("*").cast("int").alias("_copies"))
    numbered = counted.select(*df.columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
    return numbered.withColumn(column, split_label(weights, names, seed, [*keys, "_copy"])) \
        .drop("_copy")
