"""Equal texts, spelling variants and whitened embeddings against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from textsentiment.llm.exact_duplicates import group_equal_texts
from textsentiment.llm.spellings import group_spellings
from textsentiment.llm.whitening import whiten

DOCUMENT = "doc_id long, text string, row string, name string"


@pytest.mark.parametrize("hash_bits", [64, 2])
def test_equal_texts_share_a_name(spark, hash_bits):
    draw = random.Random(5)
    parts = ["ab", "é", " ", "\n\t", "abcdefgh", " ", "x"]
    texts = ["", None, " ", "\n \t", "a" * 8, "a" * 9, "a" * 16, "a" * 4000, "a" * 4001]
    texts += ["".join(draw.choices(parts, k=draw.choice([1, 2, 3, 30]))) for _ in range(150)]
    texts += ["many copies of one text"] * 60 + texts[:40]
    rows = spark.createDataFrame([(i, t, "extra", None) for i, t in enumerate(texts)], DOCUMENT)
    groups = {}
    for key, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(key)
    want = sorted((key, keys[0], len(keys), key == keys[0], hashlib.sha256(text.encode()).hexdigest())
                  for text, keys in groups.items() for key in keys)
    assert sorted(map(tuple, group_equal_texts(rows, 8, hash_bits).collect())) == want


def test_one_of_repeated_rows_stays(spark):
    rows = spark.createDataFrame(
        [(4, "a b", None, None), (3, "a  b", None, None), (3, "a\nb", None, None), (None, "a b", None, None),
         (None, "c", None, None), (None, "c", None, None)], DOCUMENT)
    found = group_equal_texts(rows).collect()
    assert [r.group_size for r in found if r.keep_id == 3] == [4] * 4
    assert [(r.doc_id, r.keep_id) for r in found if r.kept and r.doc_id] == [(3, 3)]
    assert sorted(r.kept for r in found if r.keep_id is None) == [False, True]
    assert group_equal_texts(rows.limit(0)).count() == 0


def one_edit(one, other):
    short, long = sorted([one, other], key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long)) == 1
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spellings_equal_all_pairs(spark):
    draw, words = random.Random(7), ["Receive", "received", "définition", "aaaaaaa", "AAAAAAAA", "abababab"]
    letters, said = "abeiÉé", []
    for _ in range(250):
        word = list(draw.choice(words))
        for _ in range(draw.choice([0, 1, 1, 2])):
            place = draw.randrange(len(word))
            word[place:place + draw.randint(0, 1)] = draw.choices(letters, k=draw.randint(0, 1))
        said += ["".join(word)] * draw.choice([1, 2, 3, 40])
    draw.shuffle(said)
    texts = [None, "", "9", "z" * 50_000, "z" * 50_000, *("-".join(said[i:i + 50]) for i in range(0, len(said), 50))]
    counts = Counter("".join(c.lower() if c.isascii() else c for c in word) for text in texts
                     for word in re.findall("[A-Za-zÀ-ÿ]+", text or "") if len(word) >= 7)
    counts = {word: n for word, n in counts.items() if n > 1}
    near = {word: [x for x in counts if one_edit(word, x)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 10 * counts[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    want = sorted((w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w)))
                  for w, n in counts.items())
    rows = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCUMENT)
    assert len(forms) > 20 and sorted(map(tuple, group_spellings(rows).collect())) == want
    assert group_spellings(rows.limit(0)).count() == 0


def test_whitened_vectors_are_uncorrelated(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(3000, 6)) @ draw.normal(size=(6, 6)) + 5).astype(np.float32)
    odd = [None, [], [1.0, None] + [0.0] * 4, [float("nan")] * 6, [float("inf")] * 6]
    rows = spark.createDataFrame(
        [(i, v, "extra") for i, v in enumerate([*vectors.tolist(), vectors[0].tolist(), *odd])],
        "vec_id long, embedding array<float>, component string")
    found = whiten(rows, components=4).orderBy("vec_id", "component").collect()
    steps = np.floor(64 * np.vstack([vectors, vectors[:1]]).astype(np.float64))
    n = len(steps)
    assert len(found) == 4 * n and {r.n for r in found} == {n}
    values, axes = np.linalg.eigh(np.cov(steps.T, bias=True))
    order = np.argsort(-values)[:4]
    want = (steps - steps.mean(axis=0)) @ axes[:, order] / np.sqrt(values[order])
    got = np.array([r.whitened for r in found]).reshape(n, 4)
    assert np.allclose(got * np.sign(got[0]), want * np.sign(want[0]), atol=1e-8)
    assert np.allclose([r.explained for r in found[:4]], values[order] / values.sum())
    assert found[0].identity_error < 1e-9
    whole = steps.astype(int)
    far = n * whole - whole.sum(axis=0)
    assert [int(r.deviation) for r in found[::4]] == [int(sum(int(x) ** 2 for x in row)) for row in far]


def test_vectors_that_vary_little(spark):
    schema = "vec_id long, embedding array<double>"
    line = spark.createDataFrame([(i, [i / 64, 2.0, i / 32]) for i in range(5)], schema)
    assert whiten(line).count() == 5
    assert whiten(line.where("vec_id = 1")).count() == 0
    assert whiten(line.limit(0)).count() == 0
    with pytest.raises(ValueError):
        whiten(line.unionByName(spark.createDataFrame([(9, [1.0])], schema)))
