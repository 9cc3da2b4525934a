"""Byte-pair merges of many short pre-tokens at once, in padded numpy matrices."""

from __future__ import annotations

import numpy as np

NO_RANK = np.int32(2**31 - 1)
MATRIX_CELLS = 1 << 20


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pool's runs [start, start + length), one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return pool[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


class PairTable:
    """The id that two adjacent ids merge to, a hash table in two arrays.

    `pairs` maps left << 32 | right to the merged id. Ids also rank the merges: a lower id is
    merged first.
    """

    def __init__(self, pairs: dict[int, int]):
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int32)
        keys = np.fromiter(pairs, np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self.slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = values[placed]
            keys, values = keys[~placed], values[~placed]
            slots = (slots[~placed] + 1) & ((1 << self.bits) - 1)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_RANK where it does not merge."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slots = self.slots(keys)
        found = self.ranks[slots]
        held = self.keys[slots]
        astray = np.flatnonzero((held != keys) & (held != -1))
        found[held != keys] = NO_RANK
        while len(astray):
            slots[astray] = (slots[astray] + 1) & ((1 << self.bits) - 1)
            held = self.keys[slots[astray]]
            hit = held == keys[astray]
            found[astray[hit]] = self.ranks[slots[astray[hit]]]
            astray = astray[~hit & (held != -1)]
        return found

    def merge_rows(self, cells: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """Merge every row of a matrix padded with -1 to the end; the same matrix, closed up."""
        done = np.full(cells.shape, -1, np.int32)
        rows = np.arange(len(cells))
        ranks = np.full((len(cells), cells.shape[1]), NO_RANK, np.int32)
        inside = np.arange(1, cells.shape[1]) < widths[:, None]
        ranks[:, :-1][inside] = self.find(cells[:, :-1][inside], cells[:, 1:][inside])
        while len(cells):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(cells)), at]
            over = lowest == NO_RANK
            if over.any():
                done[rows[over], :cells.shape[1]] = cells[over]
                keep = ~over
                cells, ranks, rows, at, lowest = (x[keep] for x in (cells, ranks, rows, at, lowest))
                if not len(cells):
                    break
            line, width = np.arange(len(cells)), cells.shape[1]
            cells[line, at] = lowest
            stay = np.arange(width) != at[:, None] + 1
            cells = cells[stay].reshape(-1, width - 1)
            ranks = ranks[stay].reshape(-1, width - 1)
            for shift in (-1, 0):
                left = at + shift
                fits = (left >= 0) & (left < width - 2)
                i, j = line[fits], left[fits]
                right = cells[i, j + 1]
                some = right >= 0
                ranks[i[~some], j[~some]] = NO_RANK
                i, j = i[some], j[some]
                ranks[i, j] = self.find(cells[i, j], cells[i, j + 1])
            ranks[line[at >= width - 2], -1] = NO_RANK
        return done

    def merge(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge runs of ids, given one after the other; the merged runs and their sizes."""
        at, counts = np.cumsum(sizes) - sizes, np.zeros(len(sizes), np.int64)
        out = np.zeros(len(ids), np.int32)
        rest = np.argsort(sizes, kind="stable")
        while len(rest):
            width = int(sizes[rest[0]]) * 5 // 4 + 2
            bucket = rest[:max(1, MATRIX_CELLS // width)]
            bucket = bucket[sizes[bucket] <= width]
            rest = rest[len(bucket):]
            cells = np.full((len(bucket), width), -1, np.int32)
            cells[np.arange(width) < sizes[bucket][:, None]] = gather(ids, at[bucket],
                                                                      sizes[bucket])
            merged = self.merge_rows(cells, sizes[bucket])
            counts[bucket] = (merged >= 0).sum(axis=1)
            out[gather(np.arange(len(ids)), at[bucket], counts[bucket])] = merged[merged >= 0]
        return gather(out, at, counts), counts
