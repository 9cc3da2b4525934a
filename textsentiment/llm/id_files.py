"""Token ids of a corpus in compact files, in ascending order of doc_id.

Ids are coded with a static range asymmetric numeral system. One frequency table, counted
over all documents, serves every block. A block holds whole documents and can be decoded
alone. Its ids are dealt over interleaved lanes; every CHECKPOINT_STEPS steps the lanes'
states and the place in the coded words are kept, so the parts between two checkpoints are
decoded at the same time. Each block carries a checksum of its coded words.

The files are Parquet, one row per block, so any storage that Spark reaches can hold them
and a lost task rewrites only its own file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsentiment.llm.encoding import encoded_documents, tokenizer_file
from textsentiment.llm.storage import read_corpus, stored

SCALE_BITS = 20
LOWEST_STATE = np.uint64(1 << 31)
WORD = np.uint64(32)
BLOCK_IDS = 1 << 18
MOST_LANES = 2048
CHECKPOINT_STEPS = 128

DEALT = ("part int, first long, doc_ids array<long>, sizes array<int>, ids binary, "
         "used array<int>, counts array<long>")
BLOCK = ("part int, first long, doc_ids array<long>, sizes array<int>, n_ids long, lanes int, "
         "words binary, states binary, places array<int>, checksum long")
DOCUMENT = "doc_id long, start long, n_tokens long, ids_crc32 long"


class FrequencyTable:
    """Counts of all ids scaled to sum to 2^SCALE_BITS, each id at least 1."""

    def __init__(self, counts: np.ndarray):
        total = 1 << SCALE_BITS
        if len(counts) > total // 2:
            raise ValueError(f"more than {total // 2} different ids")
        share = counts.astype(np.float64) / max(1, counts.sum())
        scaled = 1 + np.floor(share * (total - len(counts))).astype(np.int64)
        scaled[np.argmax(scaled)] += total - scaled.sum()
        self.sizes = scaled.astype(np.uint64)
        self.starts = (np.cumsum(scaled) - scaled).astype(np.uint64)
        self.ids = np.repeat(np.arange(len(counts), dtype=np.uint32), scaled)
        self.common = int(np.argmax(scaled))

    def encode(self, ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        """(lanes, coded words, lane states per checkpoint, word place per checkpoint)."""
        lanes = int(min(MOST_LANES, max(1, len(ids) // CHECKPOINT_STEPS)))
        steps = -(-len(ids) // lanes)
        padded = np.full(steps * lanes, self.common, np.int64)
        padded[:len(ids)] = ids
        padded = padded.reshape(steps, lanes)
        state = np.full(lanes, LOWEST_STATE, np.uint64)
        words, written, states, places = [], 0, [], []
        scale = np.uint64(SCALE_BITS)
        for step in range(steps - 1, -1, -1):
            size = self.sizes[padded[step]]
            full = state >= size << np.uint64(63 - SCALE_BITS)
            if full.any():
                words.append(state[full].astype(np.uint32))
                written += len(words[-1])
                state = np.where(full, state >> WORD, state)
            whole = state // size
            state = (whole << scale) + (state - whole * size) + self.starts[padded[step]]
            if step % CHECKPOINT_STEPS == 0:
                states.append(state)
                places.append(written)
        coded = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
        return (lanes, coded, np.concatenate(states[::-1]) if states else np.zeros(0, np.uint64),
                written - np.array(places[::-1], np.int64))

    def decode(self, n_ids: int, lanes: int, words: np.ndarray, states: np.ndarray,
               places: np.ndarray) -> np.ndarray:
        """The ids of a block; the parts after its checkpoints are decoded side by side."""
        steps, parts = -(-n_ids // lanes), len(places)
        found = np.zeros((parts, CHECKPOINT_STEPS, lanes), np.uint32)
        state, place = states.reshape(parts, lanes).copy(), places.astype(np.int64)
        mask, scale = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS)
        for step in range(min(steps, CHECKPOINT_STEPS)):
            if step == steps - (parts - 1) * CHECKPOINT_STEPS:
                parts -= 1
                state, place = state[:parts], place[:parts]
            slot = state & mask
            ids = self.ids[slot.astype(np.int64)]
            found[:parts, step] = ids
            state = self.sizes[ids] * (state >> scale) + slot - self.starts[ids]
            low = state < LOWEST_STATE
            taken = np.cumsum(low, axis=1)
            at = (place[:, None] + taken - 1)[low]
            state[low] = state[low] << WORD | words[at]
            place = place + taken[:, -1]
        return found.reshape(-1)[:n_ids]


def _deal_blocks(vocabulary) -> callable:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, counts = TaskContext.get().partitionId(), 0, np.zeros(0, np.int64)
        keys, runs, held = [], [], 0
        for key, ids in encoded_documents(batches, vocabulary.value):
            if runs and held + len(ids) > BLOCK_IDS:
                joined = np.concatenate(runs)
                counts = _added(counts, joined)
                yield block(part, first, keys, runs, joined)
                first, keys, runs, held = first + held, [], [], 0
            keys.append(key)
            runs.append(ids.astype("<u4"))
            held += len(ids)
        if runs:
            joined = np.concatenate(runs)
            yield block(part, first, keys, runs, joined, _added(counts, joined))

    def block(part: int, first: int, keys: list, runs: list, ids: np.ndarray,
              counts: np.ndarray | None = None) -> pa.RecordBatch:
        """One block; the last of a task also has the counts of all the task's ids."""
        if ids.max() < 1 << 16:
            ids = ids.astype("<u2")
        used = None if counts is None else np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([first], pa.int64()),
             pa.array([keys], pa.list_(pa.int64())),
             pa.array([[len(run) for run in runs]], pa.list_(pa.int32())),
             pa.array([ids.tobytes()], pa.binary()), pa.array([used], pa.list_(pa.int32())),
             pa.array([None if used is None else counts[used]], pa.list_(pa.int64()))],
            ["part", "first", "doc_ids", "sizes", "ids", "used", "counts"])

    return deal


def _block_ids(row: dict) -> np.ndarray:
    narrow = len(row["ids"]) == 2 * sum(row["sizes"])
    return np.frombuffer(row["ids"], "<u2" if narrow else "<u4")


def _added(counts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """`counts` of all ids so far, with those of one more block."""
    more = np.bincount(ids, minlength=len(counts))
    more[:len(counts)] += counts
    return more


def write_ids(documents: DataFrame, tokenizer_name: str = "byte_bpe_50k.json",
              tokenizer_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write every document's ids; returns the stored blocks and the stored table (id, n).

    `documents` needs doc_id and text; other columns are ignored. Each row is written once,
    in ascending order of doc_id, nulls first and equal ids by text; every row ends with the
    end id, so a null or empty text has that id alone. An empty table gives no blocks.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        tokenizer_file(tokenizer_name, tokenizer_dir))
    ordered = (documents.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    dealt = stored(ordered.mapInArrow(_deal_blocks(vocabulary), DEALT), "token-ids", "lz4")
    counted = dealt.select(F.inline(F.arrays_zip(F.col("used").alias("id"), F.col("counts").alias("n"))))
    counts = stored(counted.groupBy("id").agg(F.sum("n").alias("n")), "token-counts")
    table = documents.sparkSession.sparkContext.broadcast(_dense(counts))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = FrequencyTable(table.value)
        for batch in batches:
            for row in batch.to_pylist():
                ids = _block_ids(row)
                lanes, words, states, places = frequencies.encode(ids)
                coded = words.astype("<u4").tobytes()
                row = {k: row[k] for k in ("part", "first", "doc_ids", "sizes")} | {
                    "n_ids": len(ids), "lanes": lanes, "words": coded,
                    "states": states.astype("<u8").tobytes(), "places": places.tolist(),
                    "checksum": zlib.crc32(coded)}
                yield pa.RecordBatch.from_pylist([row], _BLOCK_SCHEMA)

    blocks = dealt.drop("used", "counts").mapInArrow(encode, BLOCK)
    return stored(blocks, "id-blocks"), counts


_BLOCK_SCHEMA = pa.schema([
    ("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("sizes", pa.list_(pa.int32())), ("n_ids", pa.int64()), ("lanes", pa.int32()),
    ("words", pa.binary()), ("states", pa.binary()), ("places", pa.list_(pa.int32())),
    ("checksum", pa.int64())])


def _dense(counts: DataFrame) -> np.ndarray:
    """The counts as an array; it has one entry per id of the vocabulary."""
    rows = counts.collect()
    dense = np.zeros(1 + max((row.id for row in rows), default=0), np.int64)
    for row in rows:
        dense[row.id] = row.n
    return dense


def read_ids(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """Decode stored blocks: doc_id, start (ids of all documents before it), n_tokens and the
    CRC-32 of its ids as little-endian 32-bit integers. A damaged block raises an error."""
    table = blocks.sparkSession.sparkContext.broadcast(_dense(counts))
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0))
                         .alias("part_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = FrequencyTable(table.value)
        for batch in batches:
            for row in batch.to_pylist():
                if zlib.crc32(row["words"]) != row["checksum"]:
                    raise ValueError(f"damaged block at id {row['first']} of part {row['part']}")
                ids = frequencies.decode(
                    row["n_ids"], row["lanes"], np.frombuffer(row["words"], "<u4"),
                    np.frombuffer(row["states"], "<u8"), np.array(row["places"], np.int64))
                sizes = np.array(row["sizes"], np.int64)
                ends = np.cumsum(sizes)
                raw = memoryview(ids.astype("<u4").tobytes())
                crcs = [zlib.crc32(raw[4 * (end - size):4 * end])
                        for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["part_start"] + row["first"] + ends - sizes),
                     pa.array(sizes), pa.array(crcs, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row for each part, that is for each task that wrote a file.
    return blocks.join(F.broadcast(parts), "part").mapInArrow(decode, DOCUMENT)


def written_and_read_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids written to files and read back from them."""
    return read_ids(*write_ids(read_corpus(spark, tables_dir, "documents", "doc_id", "text")))
