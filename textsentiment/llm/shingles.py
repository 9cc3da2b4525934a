"""Sets of word shingles of whole texts, as 64-bit hashes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_IS_WORD = np.ones(256, np.uint8)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2^bits powers of an odd base modulo 2^64, and their inverses."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        factors = np.full(1 << bits, base, np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ values >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ values >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ values >> np.uint64(33)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, ASCII letters in lower case, and each text's count.

    Words are runs of characters other than ASCII white space.
    """
    raw = [text.encode() for text in texts]
    data = np.frombuffer(b"\n" + b"\n".join(raw) + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(_IS_WORD[data])) + 1
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers(max(20, len(data).bit_length()))
    sums = np.cumsum(_CODES[data] * powers[:len(data)])
    words = mixed((sums[ends - 1] - sums[starts - 1]) * inverses[starts])
    bounds = 1 + np.cumsum(np.fromiter((len(r) + 1 for r in raw), np.int64, len(raw)))
    return words, np.diff(np.searchsorted(starts, bounds), prepend=0)


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """The sorted distinct `size`-word shingles of each text.

    A text with fewer words has all of them as its one shingle; one without words has none.
    """
    words, counts = word_hashes(texts)
    joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for place in range(size):
        joined = mixed(joined + words[place:place + len(joined)])
    joined = joined.view(np.int64)
    sets, first = [], 0
    for count in counts.tolist():
        if count >= size:
            sets.append(np.unique(joined[first:first + count - size + 1]))
        elif count:
            whole = np.full(1, count, np.uint64)
            for word in words[first:first + count]:
                whole = mixed(whole + word)
            sets.append(whole.view(np.int64))
        else:
            sets.append(np.zeros(0, np.int64))
        first += count
    return sets
