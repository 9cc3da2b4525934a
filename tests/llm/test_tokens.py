"""Token ids, packing, id files and edited counts against the tokenizer libraries."""

import random
import zlib

import numpy as np
import pytest

from textsentiment.llm.byte_pairs import PRE_TOKEN, BytePairs, encode_and_decode
from textsentiment.llm.encoding import TextEncoder, tokenizer_file
from textsentiment.llm.id_files import FrequencyTable, read_ids, write_ids
from textsentiment.llm.packing import SequencePacker, pack_documents
from textsentiment.llm.token_counts import EditedText, count_after_edits

PIECES = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "a", "B", "é", "İ", "Σ", "1", "'s", "!",
          "中", "é", "<|endoftext|>", "🙂", "the", "ing,", "zz" * 40, "abc" * 300]
DOCUMENTS = [(3, "A day in May.\nAnd  another"), (1, None), (2, ""), (2, ""), (None, "no id"),
             (7, "word " * 9000), (5, "don't stop")]


def odd_texts(count: int) -> list[str]:
    draw = random.Random(count)
    return ["".join(draw.choices(PIECES, k=draw.randint(0, 12))) for _ in range(count)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(k, t, "x") for k, t in DOCUMENTS],
                                 "doc_id long, text string, start string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    model = TextEncoder(tokenizer_file(name))
    texts = odd_texts(3000)
    ids, sizes = model.encode(texts)
    want = [x.ids + [2] for x in model.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert sizes.tolist() == [len(x) for x in want]
    assert ids.tolist() == [i for x in want for i in x]


def test_byte_pairs_equal_the_library():
    import tiktoken

    coder = BytePairs(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PRE_TOKEN, mergeable_ranks=coder.ranks,
                                special_tokens={})
    texts = odd_texts(3000)
    ids, sizes = coder.encode(texts)
    want = [library.encode_ordinary(text) for text in texts]
    assert sizes.tolist() == [len(x) for x in want]
    assert ids.tolist() == [i for x in want for i in x]
    assert coder.decode(ids) == "".join(texts).encode()


def test_every_row_is_encoded_and_decoded(spark, documents):
    import hashlib

    rows = encode_and_decode(documents).collect()
    assert sorted((str(r.doc_id), r.decoded_sha256) for r in rows) == sorted(
        (str(k), hashlib.sha256((t or "").encode()).hexdigest()) for k, t in DOCUMENTS)
    assert encode_and_decode(documents.limit(0)).count() == 0


@pytest.mark.parametrize("size", [0, 1, 129, 5000, 200_001])
def test_entropy_coding_round_trip(size):
    ids = np.random.default_rng(size).zipf(1.3, size) % 50_000
    table = FrequencyTable(np.bincount(ids, minlength=50_001))
    assert (table.decode(size, *table.encode(ids)) == ids).all()


def test_id_files_hold_all_documents_in_order(documents):
    blocks, counts = write_ids(documents)
    rows = sorted(read_ids(blocks, counts).collect(), key=lambda r: r.start)
    texts = sorted(((k is not None, k or 0, t or ""), k) for k, t in DOCUMENTS)
    assert [r.doc_id for r in rows] == [k for _, k in texts]
    model, start = TextEncoder(tokenizer_file("byte_bpe_50k.json")), 0
    for row, ((_, _, text), _) in zip(rows, texts, strict=True):
        ids, _ = model.encode([text])
        assert (row.start, row.n_tokens, row.ids_crc32) == (
            start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
        start += len(ids)
    empty = write_ids(documents.limit(0))
    assert read_ids(*empty).count() == 0


def test_damaged_blocks_are_refused(documents):
    from pyspark.sql import functions as F

    blocks, counts = write_ids(documents)
    # Deliberately corrupted for the test.
    damaged = blocks.withColumn("checksum", F.col("checksum") + 1)
    with pytest.raises(Exception, match="damaged block"):
        read_ids(damaged, counts).collect()


def test_packing_places_every_id_once():
    draw = np.random.default_rng(4)
    packer = SequencePacker(64, most_open=20)
    sizes = [int(n) for n in draw.integers(1, 200, 500)]
    for doc_id, size in enumerate(sizes):
        packer.add(doc_id, np.arange(size))
    packer.finish()
    seen = [[] for _ in sizes]
    for window in packer.closed:
        length = sum(piece[3] for piece in window)
        assert length == 64 or length & (length - 1) == 0
        for doc_id, _, start, size in window:
            seen[doc_id] += range(start, start + size)
    assert [sorted(x) for x in seen] == [list(range(size)) for size in sizes]
    assert sum(64 - sum(p[3] for p in w) > 0 for w in packer.closed) <= 6


def test_packed_pieces_are_gapless(documents):
    rows = pack_documents(documents).collect()
    by_sequence = {}
    for row in rows:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 4096
    assert sum(r.doc_tokens for r in rows if r.start == 0) == sum(r.length for r in rows)
    assert pack_documents(documents.limit(0)).count() == 0


def test_counts_follow_edits(spark):
    model = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    draw = random.Random(5)
    for text in odd_texts(200):
        state = EditedText(text, model)
        for new in odd_texts(4):
            start, length = draw.randint(0, len(text) + 2), draw.choice([0, 1, 3, 50])
            text = text[:start] + new + text[start + length:]
            state.edit(start, length, new)
            ids = model.tokenizer.encode(text, add_special_tokens=False).ids
            assert (state.chars, state.tokens) == (len(text), len(ids))
    rows = spark.createDataFrame(
        [(1, "one two", [(0, 3, "six"), None]), (2, None, None), (None, "a", [(None, None, None)])],
        "doc_id long, text string, edits array<struct<start:int,length:int,text:string>>")
    assert {r.doc_id: (r.n_edits, r.new_chars) for r in count_after_edits(rows).collect()} == {
        1: (1, 7), 2: (0, 0), None: (1, 1)}


def test_repeated_insertions_at_one_place_stay_cheap():
    model = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    text = "some plain words of a long text " * 1000
    state, encoded = EditedText(text, model), []
    for _ in range(300):
        before = state.encoded_chars
        state.edit(16_000, 0, "eight more words that are put in here again ")
        text = text[:16_000] + "eight more words that are put in here again " + text[16_000:]
        encoded.append(state.encoded_chars - before)
    ids = model.tokenizer.encode(text, add_special_tokens=False).ids
    assert (state.chars, state.tokens) == (len(text), len(ids))
    assert "".join(state.leaves) == text
    assert max(encoded) < 6 * encoded[0]
