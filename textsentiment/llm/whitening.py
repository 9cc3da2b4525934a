"""Whitened embeddings, from a covariance that is summed without any rounding.

Entries are read as whole steps (64 to a unit by default), so that all sums are exact in any
order. Only squares are summed: those of each dimension's centred values, and those of the sum
of each two dimensions. A covariance is half of what the variance of a sum exceeds the two
variances by. The matrix of covariances is as small as the vectors are long; its eigenvectors
are found on the driver and sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsentiment.llm.storage import read_corpus, stored

COMPONENTS = 32
STEPS = 64
# Squares of two entries' sum, over one slice of vectors, stay within 64 bits.
MOST_STEPS = 1 << 24
SLICE = 1024
# An eigenvalue this small beside the largest is rounding: the vectors don't vary there.
LEAST_SHARE = 1e-12

RESULT = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
          "explained double, identity_error double")


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and embedding (as doubles) of the rows whose vector has entries, all finite."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        (F.size("embedding") > 0) & ~odd)


def _slices(batches: Iterator[pa.RecordBatch], steps: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors as whole steps, a slice of rows at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE):
            rows = batch.slice(first, SLICE)
            vectors = rows.column(1)
            whole = np.floor(steps * vectors.flatten().to_numpy(zero_copy_only=False))
            if np.abs(whole).max() >= MOST_STEPS:
                raise ValueError(f"an embedding has an entry of {MOST_STEPS // steps} or more")
            yield rows.column(0), whole.astype(np.int64).reshape(rows.num_rows, -1)


def _totals(vectors: DataFrame, count, kind: str = "decimal(38,0)") -> dict:
    """Sum what `count` finds in each task, keyed by (i, j): a few numbers a dimension or pair."""
    rows = vectors.mapInArrow(count, f"i int, j int, total {kind}").groupBy("i", "j").agg(
        F.sum("total").alias("total"))
    return {(row.i, row.j): row.total for row in rows.collect()}


def _table(keys: list, totals: list, kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([i for i, _ in keys], pa.int32()), pa.array([j for _, j in keys], pa.int32()),
         pa.array(totals, kind)], ["i", "j", "total"])


def dimension_sums(vectors: DataFrame, steps: int) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each dimension, in steps."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for _, whole in _slices(batches, steps):
            n, sums = n + len(whole), sums + whole.sum(axis=0).astype(object)
        if n:
            yield _table([(i, 0) for i in range(-1, len(sums))], [n, *sums], pa.decimal128(38, 0))

    found = _totals(vectors, add)
    n = int(found.pop((-1, 0), 0))
    return n, [int(found[i, 0]) for i in range(len(found))]


def covariance(vectors: DataFrame, steps: int, n: int, sums: list[int]) -> np.ndarray:
    """The covariance matrix of the vectors in steps, each entry rounded once at the end."""
    centre = np.array([total // n for total in sums], np.int64)
    pairs = list(combinations_with_replacement(range(len(sums)), 2))

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(pairs), object)
        for _, whole in _slices(batches, steps):
            whole = whole - centre
            found = []
            for i in range(len(centre)):
                both = whole[:, i:] + whole[:, i:i + 1]
                both[:, 0] = whole[:, i]
                found.append(np.einsum("ij,ij->j", both, both))
            held += np.concatenate(found).astype(object)
        yield _table(pairs, held.tolist(), pa.decimal128(38, 0))

    found = _totals(vectors, squares)
    # What the centres, being whole, leave of each sum.
    rest = [total - n * int(middle) for total, middle in zip(sums, centre, strict=True)]
    spread = {(i, j): n * int(total) - (rest[i] + (rest[j] if i != j else 0)) ** 2
              for (i, j), total in found.items()}
    matrix = np.zeros((len(sums), len(sums)))
    for i, j in pairs:
        twice = 2 * spread[i, i] if i == j else spread[i, j] - spread[i, i] - spread[j, j]
        matrix[i, j] = matrix[j, i] = twice / (2 * n * n)
    return matrix


def _identity_error(white: DataFrame, n: int, size: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    pairs = [(i, j) for i in range(size) for j in range(-1, size)]

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((size, size + 1))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            held += np.column_stack([rows.sum(axis=0), rows.T @ rows])
        yield _table(pairs, held.ravel().tolist(), pa.float64())

    found = _totals(white.select("whitened"), moments, "double")
    held = np.array([found[pair] for pair in pairs]).reshape(size, size + 1) / n
    return float(np.abs(held[:, 1:] - np.outer(held[:, 0], held[:, 0]) - np.eye(size)).max())


def whiten(embeddings: DataFrame, components: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """One row for each usable vector and component: vec_id, component, n, deviation, whitened,
    explained, identity_error.

    n counts the vectors and deviation is the squared distance of one from their mean, in steps
    and times n squared, exactly. Components are numbered from 1 by falling variance; whitened is
    the vector's centred place along one, with a variance of 1 over all vectors, and explained that
    component's share of the whole variance. identity_error measures the result: the largest
    difference between the covariance of `whitened` and the identity.

    `embeddings` needs vec_id and embedding; other columns are ignored. Vectors that are null,
    empty or hold null or non-finite entries are left out; repeated rows and null ids stay.
    Vectors of different lengths raise an error. There are fewer components where the vectors vary
    in fewer directions, and no rows for an empty table or equal vectors.
    """
    spark, vectors = embeddings.sparkSession, usable_vectors(embeddings)
    least, most = vectors.agg(F.min(F.size("embedding")), F.max(F.size("embedding"))).first()
    if least != most:
        raise ValueError(f"embeddings have between {least} and {most} entries")
    n, sums = dimension_sums(vectors, steps)
    values, axes = np.linalg.eigh(covariance(vectors, steps, n, sums)) if n else (np.zeros(0), None)
    order = np.argsort(-values, kind="stable")[:components]
    order = [k for k in order if values[k] > LEAST_SHARE * values.max()]
    if not order:
        return spark.createDataFrame([], RESULT)
    scaled = axes[:, order] / np.sqrt(values[order])
    centre = np.array([total // n for total in sums], np.int64)
    rest = np.array([total - n * int(middle) for total, middle in zip(sums, centre, strict=True)])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, whole in _slices(batches, steps):
            whole = whole - centre
            far = n * whole - rest
            if len(rest) * int(np.abs(far).max()) ** 2 >= 1 << 63:
                far = far.astype(object)
            white = (whole - rest / n) @ scaled
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array((far * far).sum(axis=1).tolist(), pa.decimal128(38, 0)),
                 pa.array(list(white), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    white = stored(vectors.mapInArrow(
        project, "vec_id long, deviation decimal(38,0), whitened array<double>"), "whitened")
    shares = F.array(*[F.lit(float(values[k] / values.sum())) for k in order])
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", shares[F.col("place")].alias("explained"),
        F.lit(_identity_error(white, n, len(order))).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along the 32 directions in which they vary most."""
    rows = whiten(read_corpus(spark, tables_dir, "embeddings", "vec_id", "embedding"))
    return rows.withColumn("deviation", F.col("deviation").cast("long"))
