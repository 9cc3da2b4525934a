"""Byte-level BPE ids of whole texts, and the texts of ids, from a table of ranks.

The distinct pre-tokens of a slice of texts are encoded together in padded matrices, one
per length class. In each round every row merges its leftmost pair of lowest rank; pairs are
found in a hash table held in arrays. Merged cells are closed up, and finished rows leave.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from textsentiment.llm.encoding import MEMO_CHARS, text_slices, tokenizer_file
from textsentiment.llm.merges import NO_RANK, PairTable, gather
from textsentiment.llm.storage import read_corpus

PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
             r"|\s+(?!\S)|\s+")
MATRIX_BYTES = 512

ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class BytePairs:
    """Encodes and decodes with mergeable ranks given as lines `base64 rank`.

    A pre-token that is itself a token gets that id. One longer than MATRIX_BYTES takes the
    same merges from a heap, as a round for each merge would be quadratic in its length.
    """

    def __init__(self, lines: str):
        import regex

        self.split = regex.compile(PRE_TOKEN).findall
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in (line.split() for line in lines.splitlines() if line)}
        self.bytes_to_id = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = PairTable(_pairs(self.ranks))
        size = max(self.ranks.values()) + 1
        tokens, decimals = [b""] * size, [b"%d " % i for i in range(size)]
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_pool, self.token_starts, self.token_lengths = _pool(tokens)
        self.digit_pool, self.digit_starts, self.digit_lengths = _pool(decimals)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool = np.zeros(0, np.int32)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.held = 0

    def merge_long(self, token: bytes) -> list[int]:
        """The same merges for one long pre-token: lowest rank first, then leftmost."""
        ids = self.bytes_to_id[np.frombuffer(token, np.uint8)]
        queue = [(int(r), i) for i, r in enumerate(self.pairs.find(ids[:-1], ids[1:]))
                 if r != NO_RANK]
        heapq.heapify(queue)
        ends = list(range(1, len(token) + 1))
        before = list(range(-1, len(token) - 1))
        find = self.ranks.get
        while queue:
            rank, i = heapq.heappop(queue)
            middle = ends[i]
            if middle is None or middle >= len(token) or find(token[i:ends[middle]]) != rank:
                continue
            ends[i], ends[middle] = ends[middle], None
            if ends[i] < len(token):
                before[ends[i]] = i
                joined = find(token[i:ends[ends[i]]])
                if joined is not None:
                    heapq.heappush(queue, (joined, i))
            if before[i] >= 0:
                joined = find(token[before[i]:ends[i]])
                if joined is not None:
                    heapq.heappush(queue, (joined, before[i]))
        found, i = [], 0
        while i < len(token):
            found.append(find(token[i:ends[i]]))
            i = ends[i]
        return found

    def learn(self, pre_tokens: list[str]) -> None:
        """Encode pre-tokens met for the first time."""
        raw = [token.encode() for token in pre_tokens]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        whole = np.fromiter((self.ranks.get(token, -1) for token in raw), np.int32, len(raw))
        ids = np.zeros(int(sizes.sum()), np.int32)
        at = np.cumsum(sizes) - sizes
        counts = np.ones(len(raw), np.int64)
        ids[at[whole >= 0]] = whole[whole >= 0]
        rest = np.flatnonzero(whole < 0)
        for i in rest[sizes[rest] > MATRIX_BYTES]:
            merged = self.merge_long(raw[i])
            counts[i] = len(merged)
            ids[at[i]:at[i] + len(merged)] = merged
        rest = rest[sizes[rest] <= MATRIX_BYTES]
        flat = self.bytes_to_id[np.frombuffer(b"".join(raw), np.uint8)]
        merged, counts[rest] = self.pairs.merge(gather(flat, at[rest], sizes[rest]), sizes[rest])
        ids[gather(np.arange(len(ids)), at[rest], counts[rest])] = merged
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(counts) - counts])
        self.lengths = np.concatenate([self.lengths, counts])
        self.pool = np.concatenate([self.pool, gather(ids, at, counts)])
        self.held += sum(map(len, pre_tokens))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the id count of each text."""
        if self.held > MEMO_CHARS:
            self.forget()
        parts = [self.split(text) for text in texts]
        new = list(set().union(*parts).difference(self.known))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)),
                                  strict=True))
            self.learn(new)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        found = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parts)), np.int64,
                            int(sizes.sum()))
        lengths = self.lengths[found]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.cumsum(sizes)
        return gather(self.pool, self.starts[found], lengths), sums[ends] - sums[ends - sizes]

    def decode(self, ids: np.ndarray) -> bytes:
        return gather(self.token_pool, self.token_starts[ids], self.token_lengths[ids]).tobytes()

    def decimals(self, ids: np.ndarray) -> bytes:
        """The ids in decimal, joined by one space."""
        joined = gather(self.digit_pool, self.digit_starts[ids], self.digit_lengths[ids])
        return joined[:-1].tobytes()


def _pairs(ranks: dict[bytes, int]) -> dict[int, int]:
    """All ways to join two tokens to a third."""
    pairs = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs[left << 32 | right] = rank
    return pairs


def _pool(items: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, items), np.int64, len(items))
    return np.frombuffer(b"".join(items), np.uint8), np.cumsum(lengths) - lengths, lengths


@lru_cache(maxsize=2)
def byte_pairs(lines: str) -> BytePairs:
    """The worker's coder for a rank table; it outlives a task."""
    return BytePairs(lines)


def encode_and_decode(documents: DataFrame, ranks_name: str = "byte_bpe_50k.tiktoken",
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's ids and of the bytes that the ids decode to.

    `documents` needs doc_id and text; other columns are ignored. Each row gives one row,
    repeated rows and null doc_ids included. A null or empty text has no ids; its digests are
    those of no bytes.
    """
    lines = documents.sparkSession.sparkContext.broadcast(
        tokenizer_file(ranks_name, tokenizer_dir))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(lines.value)
        for keys, texts in text_slices(batches):
            ids, sizes = coder.encode(texts)
            ends = np.cumsum(sizes)
            digests = [[hashlib.sha256(write(ids[end - size:end])).hexdigest()
                        for end, size in zip(ends, sizes, strict=True)]
                       for write in (coder.decimals, coder.decode)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(sizes), *map(pa.array, digests)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(coded, ENCODED)


def coded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with byte-level BPE and decoded again."""
    return encode_and_decode(read_corpus(spark, tables_dir, "documents", "doc_id", "text"))
