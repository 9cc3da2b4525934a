"""Keep a document's token count up to date while its text is edited.

A document is cut into leaves at places where pre-tokens always begin. A segment tree over the
leaves holds characters and tokens of every range. An edit re-encodes the leaves it touches and
one more on either side, as an edit can move the pre-token borders next to it; then the sums
above those leaves are renewed. The new text is cut into leaves again, so a place that is edited
often doesn't grow one large leaf. The rest of the text is neither read nor encoded again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from textsentiment.llm.encoding import TextEncoder, cuts, encoder, tokenizer_file

LEAF_CUTS = 8

COUNTED = ("doc_id long, n_chars long, n_tokens long, n_edits long, new_chars long, "
           "new_tokens long, encoded_chars long")


def joined(parts: list) -> str:
    """The text of consecutive cuts; the first of a text is a tuple."""
    first, *rest = parts
    head = first[0] if isinstance(first, tuple) else " " + first
    return " ".join([head, *rest]) if rest else head


class EditedText:
    """Token counts of one text under edits.

    `tree[:, 1]` holds the totals (characters, tokens); node i's children are 2i and 2i + 1,
    and the leaves are the last `width` nodes.
    """

    def __init__(self, text: str, model: TextEncoder, cut_tokens: np.ndarray | None = None):
        """`cut_tokens` may give the tokens of each of the text's cuts, if they are known."""
        self.model = model
        parts = cuts(text)
        self.leaves = [joined(parts[i:i + LEAF_CUTS]) for i in range(0, len(parts), LEAF_CUTS)]
        if cut_tokens is None:
            cut_tokens = model.lengths.held[model.numbers([text], end=False)[0]]
        self.grow([len(x) for x in self.leaves],
                  np.add.reduceat(cut_tokens, np.arange(0, len(parts), LEAF_CUTS)))
        self.encoded_chars = 0

    def grow(self, chars: np.ndarray | list[int], tokens: np.ndarray) -> None:
        """Build the tree over the characters and tokens of all leaves."""
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.tree = np.zeros((2, 2 * self.width), np.int64)
        self.tree[:, self.width:self.width + len(self.leaves)] = chars, tokens
        first = self.width
        while first > 1:
            level = self.tree[:, first:2 * first]
            first //= 2
            self.tree[:, first:2 * first] = level[:, ::2] + level[:, 1::2]

    @property
    def chars(self) -> int:
        return int(self.tree[0, 1])

    @property
    def tokens(self) -> int:
        return int(self.tree[1, 1])

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before it."""
        node, before = 1, 0
        while node < self.width:
            node *= 2
            if place - before >= self.tree[0, node]:
                before += int(self.tree[0, node])
                node += 1
        return node - self.width, before

    def neighbour(self, leaf: int, step: int) -> int:
        """The next leaf with text in a direction, or the last one passed."""
        while 0 <= leaf + step < len(self.leaves):
            leaf += step
            if self.leaves[leaf]:
                break
        return leaf

    def put(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        node = self.width + leaf
        change = np.array([len(text), tokens]) - self.tree[:, node]
        while node:
            self.tree[:, node] += change
            node //= 2

    def replace(self, low: int, high: int, parts: list, cut_tokens: np.ndarray) -> None:
        """Put new cuts in the place of the leaves from `low` to `high`."""
        room, needed = high - low + 1, -(-len(parts) // LEAF_CUTS)
        # Leaves may hold twice their cuts before the tree gets new ones.
        count = needed if needed > 2 * room else min(needed, room)
        bounds = np.linspace(0, len(parts), count + 1).astype(int)
        texts = [joined(parts[a:b]) for a, b in zip(bounds, bounds[1:])]
        tokens = np.add.reduceat(cut_tokens, bounds[:-1])
        if count <= room:
            texts += [""] * (room - count)
            for leaf, text, size in zip(range(low, high + 1), texts, [*tokens, *[0] * room]):
                self.put(leaf, text, int(size))
            return
        chars, held = self.tree[:, self.width:self.width + len(self.leaves)]
        self.leaves[low:high + 1] = texts
        self.grow(np.concatenate([chars[:low], [len(x) for x in texts], chars[high + 1:]]),
                  np.concatenate([held[:low], tokens, held[high + 1:]]))

    def edit(self, start: int, length: int, text: str) -> None:
        """Replace `length` characters from `start`; places beyond the end mean the end."""
        start = min(max(start, 0), self.chars)
        end = min(start + max(length, 0), self.chars)
        first, before = self.leaf_at(min(start, max(self.chars - 1, 0)))
        last, _ = self.leaf_at(min(end, max(self.chars - 1, 0)))
        low, high = self.neighbour(first, -1), self.neighbour(last, 1)
        before -= sum(len(self.leaves[leaf]) for leaf in range(low, first))
        old = "".join(self.leaves[low:high + 1])
        new = old[:start - before] + text + old[end - before:]
        numbers, _ = self.model.numbers([new], end=False)
        self.replace(low, high, cuts(new), self.model.lengths.held[numbers])
        self.encoded_chars += len(new)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def count_after_edits(documents: DataFrame, tokenizer_name: str = "byte_bpe_50k.json",
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of each document before and after its edits.

    `documents` needs doc_id, text and edits, an array of (start, length, text) that are
    applied in order, each to the text that the ones before it left. Returned for each row:
    doc_id, n_chars, n_tokens, n_edits, new_chars, new_tokens, encoded_chars (characters
    encoded again). A null text is empty, null edits are none, and a null start or length is 0.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        tokenizer_file(tokenizer_name, tokenizer_dir))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(vocabulary.value)
        for batch in small_batches(batches):
            rows = []
            texts = [text.as_py() or "" for text in batch.column(1)]
            numbers, sizes = model.numbers(texts, end=False)
            cut_tokens, ends = model.lengths.held[numbers], np.cumsum(sizes)
            for doc_id, text, edits, end, size in zip(batch.column(0), texts, batch.column(2),
                                                      ends, sizes, strict=True):
                state = EditedText(text, model, cut_tokens[end - size:end])
                edits = [edit for edit in edits.as_py() or [] if edit]
                row = [doc_id.as_py(), state.chars, state.tokens, len(edits)]
                for edit in edits:
                    state.edit(edit["start"] or 0, edit["length"] or 0, edit["text"] or "")
                rows.append((*row, state.chars, state.tokens, state.encoded_chars))
            names = [field.split()[0] for field in COUNTED.split(", ")]
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return documents.select("doc_id", "text", "edits").mapInArrow(count, COUNTED)
