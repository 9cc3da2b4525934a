"""Feature reports against their reference SQL, and the hashed and approximate reports
against brute-force versions, over the sf0.01 tables."""

import math
import re
from collections import Counter

import pytest

from textsentiment.plans import corpus as corpus_plans
from textsentiment.plans import features as f
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (f.ngram_vocabulary, f.NGRAM_VOCABULARY_SQL),
    (f.count_vectorize_posts, f.COUNT_VECTORIZE_POSTS_SQL),
    (f.ngram_idf_weights, f.NGRAM_IDF_WEIGHTS_SQL),
    (f.ngram_tfidf_features, f.NGRAM_TFIDF_FEATURES_SQL),
]


@pytest.mark.parametrize("query, reference", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, tables_dir, query, reference):
    assert_same(query(spark, tables_dir), tables_dir, reference)


def murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86_32, signed, as a test-side statement of the slot rule."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF

    n = len(data) - len(data) % 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n:]
    if tail:
        k = int.from_bytes(tail, "little")
        k = rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_hashed_term_counts_match_plain_murmur3(spark, tables_dir):
    tokens = corpus_plans.tokenize_posts(spark, tables_dir).collect()
    expected = Counter()
    for r in tokens:
        expected[(r["post_id"], murmur3_x86_32(r["token"].encode("utf-8")) % (1 << 17))] += 1
    actual = Counter()
    for r in f.hashed_term_counts(spark, tables_dir).collect():
        actual[(r["post_id"], r["slot"])] += r["count"]
    assert actual == expected


def test_hashed_slot_collisions_brute_force(spark, tables_dir):
    tokens = {r["token"] for r in corpus_plans.tokenize_posts(spark, tables_dir).collect()}
    slots = Counter(murmur3_x86_32(t.encode("utf-8")) % (1 << 17) for t in tokens)
    row = f.hashed_slot_collisions(spark, tables_dir).first()
    assert row["n_tokens"] == len(tokens)
    assert row["n_slots_used"] == len(slots)
    assert row["n_shared_slots"] == sum(1 for c in slots.values() if c >= 2)
    assert row["n_colliding_tokens"] == sum(c for c in slots.values() if c >= 2)


def _python_tokens(text):
    lowered = (text or "").lower()
    if lowered == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]", lowered)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_hashed_tfidf_features_brute_force(spark, tables_dir):
    rows = corpus_plans.load_labelled_corpus(spark, tables_dir).where(
        "target IS NOT NULL").collect()
    per_row = []
    for r in rows:
        slots = Counter(murmur3_x86_32(t.encode("utf-8")) % (1 << 17)
                        for t in _python_tokens(r["text"]))
        per_row.append((r["post_id"], slots))
    doc_freq = Counter(slot for _, slots in per_row for slot in slots)
    n = len(per_row)
    expected = Counter()
    for post_id, slots in per_row:
        for slot, count in slots.items():
            df = doc_freq[slot]
            weight = math.log((n + 1) / (df + 1)) if df >= 5 else 0.0
            if weight != 0:
                expected[(post_id, slot, round(count * weight, 6))] += 1
    actual = Counter((r["post_id"], r["slot"], round(r["value"], 6))
                     for r in f.hashed_tfidf_features(spark, tables_dir).collect())
    assert actual == expected


def test_approx_distinct_grams_within_tolerance(spark, tables_dir):
    _, exact = duckdb_rows(tables_dir, "SELECT n, count(DISTINCT gram) FROM ("
                           + corpus_plans.TRAINING_GRAMS_SQL + ") GROUP BY n")
    approx = {r["n"]: r["approx_distinct"]
              for r in f.approx_distinct_grams(spark, tables_dir).collect()}
    for n, count in exact:
        assert abs(approx[n] - count) <= 0.05 * count


def test_approx_top_grams_within_tolerance(spark, tables_dir):
    _, rows = duckdb_rows(tables_dir, "SELECT n, gram, count(*) FROM ("
                          + corpus_plans.TRAINING_GRAMS_SQL + ") GROUP BY n, gram")
    exact, totals = {}, Counter()
    for n, gram, c in rows:
        exact[(n, gram)] = c
        totals[n] += c
    out = f.approx_top_grams(spark, tables_dir).collect()
    for n in (1, 2, 3):
        mine = [r for r in out if r["n"] == n]
        ordered = sorted((c for (m, _), c in exact.items() if m == n), reverse=True)
        assert len(mine) == min(100, len(ordered))
        floor = ordered[min(100, len(ordered)) - 1] - 0.002 * totals[n]
        for r in mine:
            assert abs(r["approx_count"] - exact[(n, r["gram"])]) <= 0.001 * totals[n]
            assert exact[(n, r["gram"])] >= floor
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))
    assert not math.isnan(float(len(out)))
