"""Pack documents into training sequences of fixed length.

Sum-of-squares packing: a document goes to the fill level where the sum over levels of the
squared number of windows at that level grows least, which keeps windows of every fill in
stock. The counts sit in one array indexed by level.

Every task packs the documents it reads, so no row is shuffled. A document longer than a
window first fills whole windows. Windows still open when a task ends, or when too many are
open, are completed by cutting pieces of the emptiest ones into the fullest. The last few
tokens of a task become sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from textsentiment.llm.encoding import encoded_documents, tokenizer_file
from textsentiment.llm.storage import read_corpus

WINDOW_TOKENS = 4096
OPEN_WINDOWS = 2048

PACKED = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class SequencePacker:
    """Places documents online; `closed` holds finished sequences as lists of pieces.

    A piece is (doc_id, document's ids, start, length).
    """

    def __init__(self, size: int = WINDOW_TOKENS, most_open: int = OPEN_WINDOWS):
        self.size, self.most_open = size, most_open
        self.levels = np.zeros(size + 1, np.int64)
        self.windows: dict[int, list[list]] = defaultdict(list)
        self.n_open = 0
        self.closed: list[list] = []

    def level_for(self, length: int) -> int:
        """Fill level (0: a new window) where a piece of this length adds least to the
        sum of squared counts; among equals the fullest."""
        counts = self.levels[:self.size - length + 1]
        grown = 2 * self.levels[length:] + 1
        grown[-1] = 0
        change = np.where(counts > 0, grown - 2 * counts + 1, np.iinfo(np.int64).max)
        change[0] = grown[0]
        return int(len(change) - 1 - np.argmin(change[::-1]))

    def put(self, level: int, window: list, fill: int) -> None:
        if fill == self.size:
            self.closed.append(window)
            return
        self.windows[fill].append(window)
        self.levels[fill] += 1
        self.n_open += 1

    def take(self, level: int) -> list:
        if not level:
            return []
        self.levels[level] -= 1
        self.n_open -= 1
        return self.windows[level].pop()

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        start = 0
        while len(ids) - start >= self.size:
            self.closed.append([(doc_id, ids, start, self.size)])
            start += self.size
        length = len(ids) - start
        if length:
            level = self.level_for(length)
            window = self.take(level)
            window.append((doc_id, ids, start, length))
            self.put(level, window, level + length)
            if self.n_open > self.most_open:
                self.complete()

    def complete(self) -> list:
        """Fill the fullest open windows with cuts of the emptiest; one stays open."""
        left = [(fill, window) for fill in sorted(self.windows) for window in self.windows[fill]]
        self.windows.clear()
        self.levels[:] = 0
        self.n_open = 0
        low, spare = 0, []
        while len(left) > low or spare:
            if len(left) == low:
                fill, window = 0, []
            else:
                fill, window = left.pop()
            while fill < self.size and (spare or low < len(left)):
                if not spare:
                    spare = left[low][1]
                    low += 1
                doc_id, ids, start, length = spare.pop()
                part = min(length, self.size - fill)
                window.append((doc_id, ids, start, part))
                fill += part
                if part < length:
                    spare.append((doc_id, ids, start + part, length - part))
            if fill < self.size:
                self.put(0, window, fill)
                return window
            self.closed.append(window)
        return []

    def finish(self) -> None:
        """Close everything: what fills no window goes to sequences of 2^k tokens."""
        pieces = self.complete()
        left = sum(piece[3] for piece in pieces)
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            window = []
            while room:
                doc_id, ids, start, length = pieces.pop()
                part = min(length, room)
                window.append((doc_id, ids, start, part))
                room -= part
                if part < length:
                    pieces.append((doc_id, ids, start + part, length - part))
            self.closed.append(window)


def _rows(packer: SequencePacker, first_sequence: int) -> pa.RecordBatch:
    rows = []
    for number, window in enumerate(packer.closed, first_sequence):
        offset = 0
        for doc_id, ids, start, length in window:
            crc = zlib.crc32(ids[start:start + length].astype("<u4", copy=False).tobytes())
            rows.append((doc_id, start, length, crc, len(ids), number, offset))
            offset += length
    names = [field.split()[0] for field in PACKED.split(", ")]
    columns = zip(*rows) if rows else [()] * len(names)
    packer.closed = []
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None,
                   window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """One row per piece of a document placed in a sequence.

    `documents` needs doc_id and text; other columns are ignored. A document's ids are those
    of the word-level vocabulary, then the end id; a null or empty text has the end id alone.
    Rows are packed one by one, so repeated rows and null doc_ids are packed as well. An
    empty table gives no rows.
    """
    spark = documents.sparkSession
    vocabulary = spark.sparkContext.broadcast(tokenizer_file("word_bpe_49k.json", tokenizer_dir))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SequencePacker(window_tokens)
        sequence = TaskContext.get().partitionId() << 33
        for doc_id, ids in encoded_documents(batches, vocabulary.value):
            packer.add(doc_id, ids.copy())
            if len(packer.closed) >= 4096:
                done = len(packer.closed)
                yield _rows(packer, sequence)
                sequence += done
        packer.finish()
        yield _rows(packer, sequence)

    return documents.select("doc_id", "text").mapInArrow(pack, PACKED)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens."""
    return pack_documents(read_corpus(spark, tables_dir, "documents", "doc_id", "text"))
