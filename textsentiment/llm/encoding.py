"""Token ids of whole texts with a `tokenizers` vocabulary, reusing repeated words.

A space followed by a non-space character always begins a new pre-token in the two
vocabulary kinds used here (byte-level pre-tokens, and words whose white space is
dropped). A text can therefore be cut before such spaces, and the ids of the cuts, joined,
are the ids of the text. Natural text repeats its words, so each worker encodes a distinct
cut once and looks the rest up.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from textsentiment.llm.merges import PairTable, gather

END_ID = 2
SLICE_CHARS = 2_000_000
MEMO_CHARS = 8_000_000
# Matrices pay off from about so many new cuts at once; the library encodes fewer ones faster.
FEW_CUTS = 64

# A word of Latin letters and the marks after it: two pre-tokens in either vocabulary kind.
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]{1,60})([.,;:!?]*)")
_OPEN_SPACE = re.compile(r" (?=\s|\Z)")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Content of a vocabulary file in `tokenizer_dir` (default: TOKENIZER_DIR).

    Read where the job is started and sent along, so executors need no copy of the
    folder. Vocabularies are a few megabytes, whatever the input's size.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, name), encoding="utf-8") as file:
        return file.read()


def cuts(text: str) -> list:
    """The text cut before each space that a non-space character follows.

    The first cut comes as a one-element tuple; the others lack their leading space.
    """
    parts = text.split(" ")
    if _OPEN_SPACE.search(text):
        joined = parts[:1]
        for part in parts[1:]:
            if part and not part[0].isspace():
                joined.append(part)
            else:
                joined[-1] += " " + part
        parts = joined
    parts[0] = (parts[0],)
    return parts


class Pool:
    """An array that grows at its end; `held` may have unused room behind `size` values."""

    def __init__(self, kind: type):
        self.held, self.size = np.zeros(1024, kind), 0

    def extend(self, values) -> None:
        end = self.size + len(values)
        if end > len(self.held):
            grown = np.zeros(2 * end, self.held.dtype)
            grown[:self.size] = self.held[:self.size]
            self.held = grown
        self.held[self.size:end] = values
        self.size = end


def byte_characters() -> list[str]:
    """The character that stands for each byte in a vocabulary file: printable ones stand for
    themselves, the others for those from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class PlainWords:
    """Merges of ordinary words, many at once, with the merge list of a vocabulary.

    A vocabulary with a suffix for word ends has lower-case words without their space.
    """

    def __init__(self, model: dict):
        ids, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [merge if isinstance(merge, list) else merge.split(" ")
                  for merge in model["merges"]]
        merged = [ids[left + right] for left, right in merges]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids do not follow its merges")
        self.pairs = PairTable({ids[left] << 32 | ids[right]: to for (left, right), to
                                in zip(merges, merged, strict=True)})
        self.inner = np.array([ids[c] for c in byte_characters()], np.int32)
        self.last = np.array([ids[c + self.suffix] for c in byte_characters()], np.int32)

    def encode(self, matches: list[re.Match]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all matches of _PLAIN, and the id count of each."""
        parts = list(chain.from_iterable(match.groups() for match in matches))
        if self.suffix:
            parts = [part.lstrip(" ").lower() for part in parts]
        raw = [part.encode() for part in parts]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        ids, ends = self.inner[data], np.cumsum(sizes)[sizes > 0] - 1
        ids[ends] = self.last[data[ends]]
        merged, counts = self.pairs.merge(ids, sizes)
        return merged, counts.reshape(-1, 2).sum(axis=1)


class TextEncoder(dict):
    """Maps a cut to its number; `encode` turns texts into ids.

    The memory for known cuts is bounded: beyond MEMO_CHARS characters it starts afresh.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.plain = PlainWords(json.loads(vocabulary)["model"])
        self.forget()

    def forget(self) -> None:
        self.clear()
        self[None] = 0
        self.pool, self.starts, self.lengths = Pool(np.uint32), Pool(np.int64), Pool(np.int64)
        self.pool.extend([END_ID])
        self.starts.extend([0])
        self.lengths.extend([1])
        self.new: list[str] = []
        self.held = 0

    def __missing__(self, cut) -> int:
        self[cut] = number = len(self)
        self.new.append(cut[0] if isinstance(cut, tuple) else " " + cut)
        return number

    def learn(self) -> None:
        """Encode the cuts met for the first time."""
        if not self.new:
            return
        if len(self.new) < FEW_CUTS:
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(self.new,
                                                                   add_special_tokens=False)]
            self.add(list(map(len, ids)), list(chain.from_iterable(ids)))
            return
        matches = list(map(_PLAIN.fullmatch, self.new))
        rest = [cut for cut, match in zip(self.new, matches, strict=True) if not match]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        merged, sizes = self.plain.encode([match for match in matches if match])
        lengths, plain = np.zeros(len(matches), np.int64), np.array([m is not None for m in matches])
        lengths[plain], lengths[~plain] = sizes, np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.zeros(int(lengths.sum()), np.uint32)
        is_plain = np.repeat(plain, lengths)
        flat[is_plain] = merged
        flat[~is_plain] = np.fromiter(chain.from_iterable(ids), np.uint32)
        self.add(lengths, flat)

    def add(self, lengths: Sequence[int], ids: Sequence[int]) -> None:
        """Keep the ids of the new cuts, given one cut after the other."""
        self.starts.extend(self.pool.size + np.cumsum(lengths) - lengths)
        self.lengths.extend(lengths)
        self.pool.extend(ids)
        self.held += sum(map(len, self.new))
        self.new = []

    def numbers(self, texts: list[str], end: bool) -> tuple[np.ndarray, np.ndarray]:
        """Cut numbers of all texts, and how many each text has."""
        if self.held > MEMO_CHARS:
            self.forget()
        parts = [cuts(text) for text in texts]
        if end:
            for part in parts:
                part.append(None)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        found = np.fromiter(map(self.__getitem__, chain.from_iterable(parts)), np.int64,
                            int(sizes.sum()))
        self.learn()
        return found, sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by END_ID, and the id count of each text."""
        found, sizes = self.numbers(texts, end=True)
        lengths = self.lengths.held[found]
        ids = gather(self.pool.held, self.starts.held[found], lengths)
        sums = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.cumsum(sizes)
        return ids, sums[ends] - sums[ends - sizes]


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> TextEncoder:
    """The worker's encoder for a vocabulary; it outlives a task."""
    return TextEncoder(vocabulary)


def text_slices(batches: Iterable[pa.RecordBatch], most_chars: int = SLICE_CHARS
                ) -> Iterator[tuple[list, list[str]]]:
    """(doc ids, texts) of the batches' doc_id and text columns in runs of about
    `most_chars` characters; a null text is empty."""
    for batch in batches:
        keys = batch.column("doc_id").to_pylist()
        column = batch.column("text")
        first, held, texts = 0, 0, []
        for i in range(len(keys)):
            text = column[i].as_py() or ""
            texts.append(text)
            held += len(text)
            if held >= most_chars:
                yield keys[first:i + 1], texts
                first, held, texts = i + 1, 0, []
        if texts:
            yield keys[first:], texts


def encoded_documents(batches: Iterable[pa.RecordBatch], vocabulary: str
                      ) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids closed by END_ID) of each document."""
    model = encoder(vocabulary)
    for keys, texts in text_slices(batches):
        ids, sizes = model.encode(texts)
        ends = np.cumsum(sizes)
        for key, end, size in zip(keys, ends.tolist(), sizes.tolist(), strict=True):
            yield key, ids[end - size:end]
