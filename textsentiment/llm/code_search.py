"""Exact nearest neighbours among binary codes of embeddings.

A code is the signs of an embedding's products with fixed random directions. The angle between
two embeddings shows in the share of bits that differ.

Codes are indexed by segments of 16 bits. A query looks up its own segment values first, then all
values one bit away, then two, and so on. After radius r, a code not met yet differs in more than
r bits of every segment. So all codes within SEGMENTS * (r + 1) - 1 bits have been met, and a
query ends once that many bits hold its k nearest codes.

The nearest embeddings are the nearest CANDIDATES rows by code, put in order by their cosine.
Rows with the same code are searched as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsentiment.llm.storage import read_corpus, stored

SEGMENTS = 32
SEGMENT_BITS = 16
BITS = SEGMENTS * SEGMENT_BITS
# Queries and codes that one task takes.
QUERY_BLOCK = 1024
CODE_BLOCK = 1 << 17
SLICE = 1024
CANDIDATES = 200
NEIGHBOURS = 10
QUERY_EVERY = 20


def _directions(size: int) -> np.ndarray:
    """Random directions, one for each bit. They are drawn in sets at right angles to each
    other, which measure an angle more closely than independent ones."""
    high = max(size, 1)
    wide = min(high, BITS)
    drawn = np.random.default_rng(11).normal(size=(-(-BITS // wide), high, wide))
    return np.concatenate(list(np.linalg.qr(drawn)[0]), axis=1)[:size, :BITS]


def binary_codes(vectors: DataFrame) -> DataFrame:
    """(vec_id, code) for each row with an id and an embedding without nulls; others have no
    code. A code is BITS / 8 bytes. Embeddings of any length can be mixed."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[int, np.ndarray] = {}
        for batch in batches:
            lists = batch.column(1)
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            ends, codes = np.cumsum(sizes), np.zeros((len(sizes), BITS // 8), np.uint8)
            for size in np.unique(sizes):
                if size not in directions:
                    directions[size] = _directions(size)
                same = np.flatnonzero(sizes == size)
                for rows in np.split(same, range(SLICE, len(same), SLICE)):
                    matrix = values[(ends[rows] - size)[:, None] + np.arange(size)]
                    codes[rows] = np.packbits(matrix @ directions[size] > 0, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([code.tobytes() for code in codes], pa.binary())],
                ["vec_id", "code"])

    whole = "vec_id is not null and embedding is not null and not exists(embedding, x -> x is null)"
    return vectors.where(whole).select("vec_id", "embedding").mapInArrow(
        encode, "vec_id long, code binary")


class SegmentIndex:
    """Codes, one a row of 16-bit segments, listed by the value of each segment."""

    def __init__(self, codes: np.ndarray):
        self.size, self.words = len(codes), codes.view(np.uint64)
        values = np.arange((1 << SEGMENT_BITS) + 1)
        self.members = np.argsort(codes.T, axis=1, kind="stable").ravel()
        self.starts = np.stack([np.searchsorted(np.sort(column), values) for column in codes.T])
        flips = values[:-1].astype(np.uint16)
        self.flips = [flips[np.bitwise_count(flips) == r] for r in range(SEGMENT_BITS + 1)]

    def at_radius(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The codes that differ from `code` in exactly `radius` bits of some segment."""
        values = code[:, None] ^ self.flips[radius]
        segment = np.arange(SEGMENTS)[:, None]
        first = self.starts[segment, values]
        lengths = self.starts[segment, values.astype(np.int64) + 1] - first
        filled = lengths > 0
        first, lengths = (first + segment * self.size)[filled], lengths[filled]
        before = np.cumsum(lengths) - lengths
        return self.members[np.repeat(first - before, lengths) + np.arange(lengths.sum())]

    def nearest(self, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest codes and their distances; codes at one distance in index order."""
        unmet = BITS + 1
        distance = np.full(self.size, unmet)
        for radius in range(SEGMENT_BITS + 1):
            met = np.zeros(self.size, bool)
            met[self.at_radius(code, radius)] = True
            new = np.flatnonzero(met & (distance == unmet))
            distance[new] = np.bitwise_count(self.words[new] ^ code.view(np.uint64)).sum(axis=1)
            covered = SEGMENTS * (radius + 1) - 1
            if np.count_nonzero(distance <= covered) >= min(k, self.size):
                break
        near = np.flatnonzero(distance <= covered)
        near = near[np.argsort(distance[near], kind="stable")][:k]
        return near, distance[near]


def _searched(asked: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """(query, number, first, distance) of the k nearest codes of every query in each block of
    codes. Codes at one distance are ordered by `first`."""
    ask_blocks, code_blocks = (max(1, -(-table.count() // size)) for table, size in (
        (asked, QUERY_BLOCK), (index, CODE_BLOCK)))

    def dealt(number: str, blocks: int):
        return F.pmod(F.xxhash64(number), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    rows = asked.select(
        F.lit(True).alias("asks"), F.col("query").alias("number"), F.lit(0).cast("long")
        .alias("first"), "code", dealt("query", ask_blocks).alias("one"),
        every(code_blocks).alias("other")).unionByName(index.select(
            F.lit(False).alias("asks"), "number", "first", "code", every(ask_blocks).alias("one"),
            dealt("number", code_blocks).alias("other")))

    def search(block: pa.Table) -> pa.Table:
        asks, number, first = (block.column(name).to_numpy() for name in (
            "asks", "number", "first"))
        codes = np.frombuffer(b"".join(block.column("code").to_pylist()), np.uint16).reshape(
            -1, SEGMENTS)
        one, other = np.flatnonzero(asks), np.flatnonzero(~asks)
        other = other[np.argsort(first[other], kind="stable")]
        found = []
        if len(one) and len(other):
            held = SegmentIndex(codes[other])
            for row in one:
                near, distance = held.nearest(codes[row], k)
                found.append((np.full(len(near), number[row]), number[other[near]],
                              first[other[near]], distance))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 4
        return pa.table(columns, ["query", "number", "first", "distance"])

    return rows.groupBy("one", "other").applyInArrow(
        search, "query long, number long, first long, distance long")


def nearest_rows(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k rows of `codes` nearest to each row of `queries`, other than the row itself.

    Both tables have vec_id and code. Returned: query_id, rank from 1, vec_id, distance, by
    distance and then vec_id. With fewer than k other rows, all of them are returned. Repeated
    rows of one vec_id count once. An empty table gives no rows.
    """
    codes, queries = codes.distinct(), stored(queries.distinct(), "query-codes")
    order = Window.partitionBy("code").orderBy("vec_id")
    members = stored(codes.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1),
                     "code-members")
    number = F.monotonically_increasing_id()
    index = stored(members.groupBy("code").agg(F.min("vec_id").alias("first")).withColumn(
        "number", number), "codes")
    asked = stored(queries.select("code").distinct().withColumn("query", number), "asked-codes")

    # The first k + 1 codes in this order hold the first k + 1 rows.
    place = F.row_number().over(Window.partitionBy("query").orderBy("distance", "first"))
    near = _searched(asked, index, k + 1).withColumn("place", place).where(F.col("place") <= k + 1)
    rows = near.join(index.select("number", "code"), "number").join(members, "code").select(
        "query", "vec_id", F.col("distance").cast("int").alias("distance"))
    # Only the first k + 1 rows of a query can be among the k of its own.
    place = F.row_number().over(Window.partitionBy("query").orderBy("distance", "vec_id"))
    rows = rows.withColumn("place", place).where(F.col("place") <= k + 1).drop("place")
    pairs = queries.join(asked, "code").select(F.col("vec_id").alias("query_id"), "query").join(
        rows, "query").where("query_id <> vec_id").groupBy("query_id", "vec_id").agg(
        F.min("distance").alias("distance"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "distance").where(
        F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, asks: str, k: int = NEIGHBOURS,
                    candidates: int = CANDIDATES) -> DataFrame:
    """The k rows nearest by cosine among the `candidates` nearest by code, for each row that
    meets the condition `asks`.

    `vectors` has vec_id and embedding. Returned: query_id, rank from 1, vec_id, distance (bits of
    the codes that differ), similarity (cosine), by similarity and then vec_id. Embeddings of
    different lengths, of length zero or with entries that are not finite have no similarity and
    come last. Rows without a code are neither asked for nor found.
    """
    codes = stored(binary_codes(vectors), "binary-codes")
    near = stored(nearest_rows(codes, codes.where(asks), candidates).drop("rank"), "near-codes")

    def product(one, other):
        return F.aggregate(F.zip_with(one, other, lambda a, b: a * b), F.lit(0.0),
                           lambda total, x: total + x)

    wide = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    size = F.sqrt(product("v", "v"))
    units = wide.select("vec_id", F.transform("v", lambda x: F.try_divide(x, size)).alias("unit"))
    asked = units.where(asks).select(F.col("vec_id").alias("query_id"), F.col("unit").alias("own"))
    cosine = product("own", "unit")
    measured = near.join(asked, "query_id").join(units, "vec_id").select(
        "query_id", "vec_id", "distance", F.when(~F.isnan(cosine), cosine).alias("similarity"))
    best = measured.groupBy("query_id", "vec_id").agg(
        F.min("distance").alias("distance"), F.max("similarity").alias("similarity"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(
        F.desc_nulls_last("similarity"), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "distance", "similarity").where(
        F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest rows of every embedding whose id is divisible by 20."""
    return nearest_vectors(read_corpus(spark, tables_dir, "embeddings", "vec_id", "embedding"),
                           f"vec_id % {QUERY_EVERY} = 0")
