"""Reports on the fitted models, against values worked out here from their parts."""

import math
import re

import numpy as np
import pytest

from textsentiment.functions.text import clean_light
from textsentiment.plans import training


def usable_posts(spark, tables_dir):
    """All posts, and those whose label is an integer, with the text cleaned for training."""
    posts = spark.read.parquet(f"{tables_dir}/labelled_posts.parquet").select(
        "polarity", clean_light("text").alias("text")).collect()
    return posts, [p for p in posts if re.fullmatch(r"[+-]?[0-9]+", p.polarity or "")]


def test_baseline_summary_follows_from_its_predictions(spark, tables_dir):
    posts, usable = usable_posts(spark, tables_dir)
    summary = training.train_hashed_baseline(spark, tables_dir).first()
    assert (summary.n_rows, summary.n_labelled) == (len(posts), len(usable))
    assert summary.n_train + summary.n_validation + summary.n_test == len(usable)
    assert abs(summary.n_train - 0.98 * len(usable)) <= 4 * (0.98 * 0.02 * len(usable)) ** 0.5
    rows = training.baseline_validation_predictions(spark, tables_dir).collect()
    assert len(rows) == summary.n_validation
    right = [row.prediction == int(row.polarity) for row in rows]
    assert summary.accuracy == pytest.approx(sum(right) / len(rows))
    good = [row.probability_positive for row in rows if int(row.polarity) == 4]
    bad = [row.probability_positive for row in rows if int(row.polarity) != 4]
    wins = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert summary.roc_auc == pytest.approx(wins / (len(good) * len(bad)))


def test_baseline_coefficients_give_its_probabilities(spark, tables_dir):
    weights = {row.slot: row.coefficient
               for row in training.baseline_lr_coefficients(spark, tables_dir).collect()}
    model, split = training.fit_baseline(spark, tables_dir)
    rows = model.transform(split.where("split = 'test'")).select("features", "probability")
    for row in rows.collect():
        found = zip(row.features.indices.tolist(), row.features.values.tolist())
        margin = weights[None] + sum(value * weights.get(slot, 0.0) for slot, value in found)
        assert row.probability[1] == pytest.approx((1 + math.tanh(margin / 2)) / 2, abs=1e-9)


def test_ngram_coefficients_give_its_probabilities(spark, tables_dir):
    weights = training.ngram_lr_coefficients(spark, tables_dir).collect()
    model = training.saved_ngram_model(spark, tables_dir, holdout=False)
    texts = spark.createDataFrame([("good morning to you",), ("so sad today",), ("",)], "text string")
    for row in model.transform(texts).collect():
        values, margins = row.features.toArray(), np.zeros(len(row.probability))
        for weight in weights:
            margins[int(weight.class_label)] += weight.coefficient * (
                1 if weight.feature is None else values[weight.feature])
        shares = np.exp(margins - margins.max())
        assert row.probability.toArray() == pytest.approx(shares / shares.sum(), abs=1e-9)


def test_vocabulary_sizes_of_all_rows(spark, small_tables_dir):
    _, usable = usable_posts(spark, small_tables_dir)
    grams = {1: set(), 2: set(), 3: set()}
    for post in usable:
        words = re.split(r"\s", (post.text or "").lower().rstrip())
        for n, found in grams.items():
            found.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    row = training.train_ngram_all_rows(spark, small_tables_dir).first()
    assert tuple(row) == (len(usable), *(min(6000, len(found)) for found in grams.values()))


def test_both_models_are_compared_on_one_split(spark, small_tables_dir):
    _, usable = usable_posts(spark, small_tables_dir)
    rows = {row.model: row
            for row in training.compare_baseline_and_ngram(spark, small_tables_dir).collect()}
    hashed, ngram = rows.pop("hashed"), rows.pop("ngram")
    assert not rows and (hashed.n_train, hashed.n_test) == (ngram.n_train, ngram.n_test)
    assert hashed.n_train + hashed.n_test == len(usable)
    right = training.holdout_correct_rows(spark, small_tables_dir).count()
    assert ngram.accuracy == pytest.approx(right / ngram.n_test)
    assert 0.5 < hashed.accuracy <= 1
