"""Near duplicates, quality, licenses, chat windows and code search against brute force."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from textsentiment.llm import code_search, near_duplicates
from textsentiment.llm.chat import format_conversations, read_back
from textsentiment.llm.code_search import binary_codes, nearest_rows, nearest_vectors
from textsentiment.llm.license_scan import scan_licenses
from textsentiment.llm.near_duplicates import group_near_duplicates, without_near_duplicates
from textsentiment.llm.quality_model import fit_quality, good_documents
from textsentiment.llm.quality_rules import check_documents, kept_by_rules

DOCUMENT = "doc_id long, text string, source string, kept string"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(
        c.lower() if c.isascii() else c for c in text or ""))
    if len(words) < size:
        return {tuple(words)} - {()}
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_VALUES", 1000)
    monkeypatch.setattr(near_duplicates, "CELLS", 200)
    draw, words = random.Random(2), [f"w{i}" for i in range(3000)]
    texts = ["", None, "one", "ONE", "É one", "é one"]
    for _ in range(12):
        base = draw.choices(words, k=draw.choice([6, 40, 300]))
        for _ in range(draw.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 40))):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    sets = [shingles(text, 4) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, one in enumerate(sets):
            for j in range(i):
                if one and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    rows = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCUMENT)
    found = {r.doc_id: r for r in group_near_duplicates(rows, 4).collect()}
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(texts))] == group
    kept = without_near_duplicates(rows)
    assert kept.columns == rows.columns and kept.count() > 0
    assert group_near_duplicates(rows.limit(0)).count() == 0


def test_rows_grow_with_a_group_not_with_its_square(spark, monkeypatch):
    # Documents that share about half of their shingles: many lists, and no link.
    draw, sizes, kept = random.Random(4), [], near_duplicates.stored

    def counted(df, purpose, codec="zstd"):
        table = kept(df, purpose, codec)
        sizes[-1] = max(sizes[-1], table.count())
        return table

    monkeypatch.setattr(near_duplicates, "stored", counted)
    shared = [f"s{i}" for i in range(300)]
    for group in (50, 100):
        texts = [" ".join(word if draw.random() < 0.72 else f"d{doc}w{i}" for i, word in enumerate(shared))
                 for doc in range(group)]
        rows = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCUMENT)
        sizes.append(0)
        found = group_near_duplicates(rows, 1).collect()
        assert {r.component_id for r in found} == set(range(group))
    assert sizes[1] < 2.5 * sizes[0]


def test_links_of_a_block_only_join_its_components(spark):
    # Forty components whose members are all similar: 780 pairs, of which 39 join them all.
    every = list(range(40))
    lists = spark.createDataFrame([(7, 1, i, i, i > 0) for i in every],
                                  "value long, blocks int, doc_id long, component long, outside boolean")
    values = spark.createDataFrame([(i, every, every) for i in every],
                                   "doc_id long, sketch array<long>, shingles array<long>")
    links = near_duplicates.links_in_blocks(lists, values, values, 80)
    assert links.count() == 39
    assert {r.component_id for r in near_duplicates.components(links).collect()} == {0}


def test_links_near_a_low_threshold(spark):
    # Pairs of 300 words each that share 204: a similarity of 51.5%.
    texts = [" ".join(f"p{pair}w{i}" for i in range(start, start + 300))
             for pair in range(20) for start in (0, 96)]
    rows = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCUMENT)
    found = {r.doc_id: r.component_id for r in group_near_duplicates(rows, 1, 50).collect()}
    assert found == {i: i - i % 2 for i in range(40)}


def test_one_row_of_each_group_stays(spark, scratch_dir):
    one, other = (" ".join(f"{name}{i}" for i in range(40)) for name in "ab")
    rows = spark.createDataFrame(
        [(5, one, None, None), (3, one, None, None), (3, one, None, None), (None, one, None, None),
         (None, other, None, None), (None, other, None, None), (7, "", None, None),
         (7, "", None, None)], DOCUMENT)
    rows.repartition(3).write.parquet(f"{scratch_dir}/rows")
    files = spark.read.parquet(f"{scratch_dir}/rows").withColumnRenamed("source", "row")
    for found in without_near_duplicates(rows), without_near_duplicates(files, from_files=True):
        kept = [(r.doc_id, r.text) for r in found.collect()]
        assert sorted(kept, key=str) == [(3, one), (7, ""), (7, ""), (None, other)]
    assert found.columns == files.columns


def test_rules_count_whole_texts(spark):
    draw = random.Random(3)
    texts = [None, "", "a b " * 40, "x\nx\n\n \nx #$", *(" ".join(
        draw.choices(["a", "b", "c\n", "#d", "é", "\t", "e|"], k=200)) for _ in range(20))]
    rows = spark.createDataFrame([(i, t, draw.choice(["h", None]), "extra")
                                  for i, t in enumerate(texts)], DOCUMENT)
    for row in check_documents(rows).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines,
                row.n_repeat_words) == (len(words), len("".join(words)), len(re.findall(
                    r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert kept_by_rules(rows).columns == rows.columns


def test_a_bad_host_is_judged_more_strictly(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    marked = " ".join(f"word{i}#" for i in range(80))
    rows = [(i, "short", "bad", None) for i in range(90)] + [(90, clean, "bad", None), (91, marked, "bad", None)]
    rows += [(100 + i, clean, f"good{i % 9}", None) for i in range(90)] + [(200, marked, "good1", None)]
    frame = spark.createDataFrame(rows, DOCUMENT)
    kept = {r.doc_id for r in check_documents(frame).where("kept").collect()}
    assert 90 in kept and 200 in kept and 91 not in kept and not kept & set(range(90))
    assert {r.doc_id for r in kept_by_rules(frame).collect()} == kept


def test_quality_is_learned_from_labels(spark):
    draw = random.Random(1)
    good = [" ".join(draw.choices(["day", "time", "year", "way", "thing"], k=60)) for _ in range(60)]
    bad = ["BUY!! NOW!! " * 30 + str(i) for i in range(60)]
    rows = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(
        [x for pair in zip(good, bad) for x in pair])] + [(None, None, None, None)], DOCUMENT)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(3, None), (None, 1)],
                                   "doc_id long, quality int")
    kept = good_documents(rows, labels)
    assert kept.columns == rows.columns
    assert {r.doc_id for r in kept.collect()} - {None} == set(range(0, 120, 2))
    assert fit_quality(rows, labels.limit(0)).scores(np.zeros((1, 7)))[0] == pytest.approx(0.5)


def test_license_notices(spark):
    texts = ["Released under the MIT License. under the mit license", None, "cc by nc",
             "This work is licensed under the new GNU General Public License, version 3.", "é É"]
    rows = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)]
                                 + [(2, "cc by nc", None, None)], DOCUMENT)
    found = sorted(map(tuple, scan_licenses(rows).collect()))
    assert [row[:7] for row in found] == [
        (0, 9, 2, 1, 5, "mit", "mit"), (1, 0, 0, None, None, "", ""),
        (2, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc"), (2, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc"),
        (3, 13, 0, None, None, "", "gpl-3"), (4, 2, 0, None, None, "", "")]
    assert scan_licenses(rows.limit(0)).count() == 0


def test_repeated_or_reordered_words_are_no_notice(spark):
    notice = "this work is licensed under a creative commons attribution"
    texts = ["this work is " * 5, "of this software " * 13, f"{notice} {notice}",
             notice.replace("under", "now under"),
             "creative commons attribution under a creative is licensed under this work is"]
    rows = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCUMENT)
    assert {r.doc_id: r.labels for r in scan_licenses(rows).collect()} == {
        0: "", 1: "", 2: "cc-by", 3: "cc-by", 4: ""}


def test_chat_windows_read_back(spark):
    import hashlib

    # Chat turns made up for the test; some hold the template's own markers.
    said = ["</turn>", "<turn:user>&lt;", None, "plain", "a & b\n", "x" * 900]
    draw = random.Random(6)
    turns = [(talk, turn, "system" if not turn and talk % 2 else draw.choice(
        ["user", "assistant"]), draw.choice(said)) for talk in range(6) for turn in range(90)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = format_conversations(frame, 700, 100)
    assert windows.count() > 60
    for row in read_back(windows).collect():
        own = [(role, text or "") for talk, _, role, text in turns if talk == row.conv_id]
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (
            "".join(f"{role}\n{text}\n" for role, text in own),
            "".join(text for role, text in own if role == "assistant"))]
        assert [row.n_turns, row.turns_sha256, row.loss_sha256] == [len(own), *digests]
    odd = spark.createDataFrame([(None, None, None, None), (1, None, "user", "b"), (1, 1, "user", "a")],
                                frame.schema)
    assert {r.conv_id: r.n_turns for r in read_back(format_conversations(odd)).collect()} == {
        None: 1, 1: 2}


def test_chat_windows_are_full(spark):
    # Chat turns made up for the test: 20 tokens each with their markers, and a longer one.
    turns = [(talk, turn, "assistant" if turn % 2 else "user" if turn else "system",
              "x" * (48 if (talk, turn) != (2, 30) else 1200))
             for talk, count in ((1, 10), (2, 60), (3, 11)) for turn in range(count)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = {}
    for row in format_conversations(frame, 200, 60).orderBy("conv_id", "window").collect():
        windows.setdefault(row.conv_id, []).append((row.tokens, row.n_repeated))
    assert windows[1] == [(200, 0)]
    assert windows[3] == [(200, 0), (200, 9)]
    # The long turn stands alone with the opening, and does not fit as the next one's history.
    assert [tokens for tokens, _ in windows[2] if tokens != 200] == [20 + 308, 20 + 6 * 20]
    assert sum(len(row.loss) for row in format_conversations(frame, 200, 60).collect()) == 40


def differing_bits(one, other):
    return sum(((a ^ b) & 0xFFFFFFFF).bit_count() for a, b in zip(one, other, strict=True))


def test_code_search_is_exact(spark):
    draw = np.random.default_rng(8)
    vectors = [(i, draw.normal(size=8).tolist()) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(15)] + [(900, None), (None, [1.0] * 8)]
    codes = binary_codes(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"))
    all_codes = {r.vec_id: r.code for r in codes.collect()}
    assert len(all_codes) == 315
    found = {}
    for row in nearest_rows(codes, codes.where(F.col("vec_id") % 40 == 0), 5).collect():
        found.setdefault(row.query_id, []).append((row.rank, row.distance, row.vec_id))
    for query, rows in found.items():
        want = sorted((differing_bits(all_codes[query], code), key)
                      for key, code in all_codes.items() if key != query)[:5]
        assert [row[1:] for row in sorted(rows)] == want
    assert len(found) == 8


def test_a_search_ends_at_the_radius_that_covers_it():
    draw = np.random.default_rng(4)
    codes = draw.integers(0, 1 << 16, (3000, code_search.SEGMENTS)).astype(np.uint16)
    codes[1000:1020] = codes[0]
    codes[1000:1020, 3] ^= (1 << np.arange(20) % 16).astype(np.uint16)
    index, radii = code_search.SegmentIndex(codes), []
    look_up = index.at_radius
    index.at_radius = lambda code, radius: radii.append(radius) or look_up(code, radius)
    for row, k in ((0, 21), (7, 40), (9, 5000)):
        distance = np.bitwise_count(codes ^ codes[row]).sum(axis=1)
        want = np.argsort(distance, kind="stable")[:k]
        near, found = index.nearest(codes[row], k)
        assert near.tolist() == want.tolist() and found.tolist() == distance[want].tolist()
        if row == 0:
            assert radii == [0]


def test_nearest_vectors_are_mostly_the_nearest_by_cosine(spark):
    vectors = np.random.default_rng(9).normal(size=(1000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = list(enumerate(vectors.tolist()))
    odd = [(2000, None), (2001, [0.0] * 64), (2002, [float("nan")] * 64), (2003, [1.0]),
           (3, rows[3][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, "vec_id < 50").collect()
    cosine = vectors @ vectors.T
    np.fill_diagonal(cosine, -2)
    best = {(i, int(j)) for i in range(50) for j in np.argsort(-cosine[i])[:10]}
    assert len(found) == 500
    assert len(best & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(best)
    assert nearest_vectors(table.limit(0), "vec_id < 50").count() == 0
