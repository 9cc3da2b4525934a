"""Model-dependent reports: properties their purpose states, and model quality on a
planted corpus built here."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from textsentiment.operators import models
from textsentiment.operators.models import fit_hashed_model, fit_ngram_model
from textsentiment.operators.split import keyed_split
from textsentiment.plans import scoring, training
from textsentiment.sources.models import load_model


def test_score_comment_files_orders_each_file(spark, tables_dir):
    rows = scoring.score_comment_files(spark, tables_dir).collect()
    total = spark.read.parquet(f"{tables_dir}/comment_rows.parquet").count()
    assert len(rows) == total
    by_file = defaultdict(list)
    for r in rows:
        assert r["prediction"] in (0.0, 4.0)
        by_file[r["file_name"]].append(r)
    for group in by_file.values():
        group.sort(key=lambda r: r["ordinal"])
        assert [r["ordinal"] for r in group] == list(range(len(group)))
        for a, b in zip(group, group[1:]):
            assert (a["prediction"] > b["prediction"]
                    or (a["prediction"] == b["prediction"] and a["row_index"] <= b["row_index"]))
    # Equal cleaned texts get equal predictions.
    seen = {}
    for r in rows:
        assert seen.setdefault(r["text"], r["prediction"]) == r["prediction"]


def test_exported_predictions_read_back_in_order(spark, tables_dir):
    back = scoring.export_predictions_csv(spark, tables_dir).collect()
    by_file = defaultdict(list)
    for r in back:
        by_file[r["file_name"]].append(r)
    for group in by_file.values():
        group.sort(key=lambda r: r["ordinal"])
        assert [r["ordinal"] for r in group] == list(range(len(group)))
        assert all(a["prediction"] >= b["prediction"] for a, b in zip(group, group[1:]))


def test_file_means_and_top_positive(spark, tables_dir):
    scored = scoring.scored_comment_rows(spark, tables_dir).collect()
    expected = defaultdict(lambda: [0, 0])
    for r in scored:
        expected[r["file_name"]][0] += 1
        expected[r["file_name"]][1] += r["prediction"] == 4.0
    for r in scoring.comment_file_mean_sentiment(spark, tables_dir).collect():
        n, pos = expected[r["file_name"]]
        assert (r["n_rows"], r["n_positive"]) == (n, pos)
        assert abs(r["mean_sentiment"] - 4 * pos / n) < 1e-12
    top = scoring.top_positive_comments(spark, tables_dir).orderBy("rank").collect()
    best = sorted(scored, key=lambda r: (-r["probability_4"], r["file_name"], r["row_index"]))
    assert [r["rank"] for r in top] == list(range(1, 21))
    assert [(r["file_name"], r["row_index"]) for r in top] == [
        (r["file_name"], r["row_index"]) for r in best[:20]]


def test_holdout_reports_agree(spark, tables_dir):
    summary = training.train_ngram_holdout(spark, tables_dir).first()
    assert summary["n_train"] + summary["n_test"] == summary["n_labelled"]
    n = summary["n_labelled"]
    assert abs(summary["n_train"] - 0.8 * n) <= 4 * (n * 0.8 * 0.2) ** 0.5
    preds = training.predict_holdout_posts(spark, tables_dir).collect()
    assert len(preds) == summary["n_test"]
    for r in preds:
        assert r["prediction"] in (0.0, 4.0)
        assert 0 <= r["probability_0"] <= 1 and 0 <= r["probability_4"] <= 1
        assert r["probability_0"] + r["probability_4"] <= 1 + 1e-9
    correct = training.holdout_correct_rows(spark, tables_dir).count()
    assert abs(correct / len(preds) - summary["accuracy"]) < 1e-12
    confusion = training.holdout_confusion_counts(spark, tables_dir).collect()
    assert sum(r["n_rows"] for r in confusion) == len(preds)
    assert sum(r["n_rows"] for r in confusion if r["prediction"] == r["target"]) == correct
    exact = training.holdout_roc_auc(spark, tables_dir).first()
    binned = training.approx_roc_auc_binned(spark, tables_dir).first()
    assert abs(exact["roc_auc"] - binned["roc_auc_binned"]) <= 0.01
    # Rank-sum statement of the exact area, on the same scores.
    pos = [r["probability_4"] for r in preds if r["target"] == 4]
    neg = [r["probability_4"] for r in preds if r["target"] == 0]
    allv = sorted((v, i < len(pos)) for i, v in enumerate(pos + neg))
    ranks, k = {}, 0
    while k < len(allv):
        j = k
        while j < len(allv) and allv[j][0] == allv[k][0]:
            j += 1
        ranks[allv[k][0]] = (k + j + 1) / 2
        k = j
    rank_sum = sum(ranks[v] for v in pos)
    auc = (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    assert abs(exact["roc_auc"] - auc) < 1e-9


def _planted(spark, n=2000, with_not=True):
    # Invented rows for the test: filler words plus one sentiment phrase.
    rng = random.Random(11)
    filler = ["day", "the", "was", "we", "then", "city", "team", "rain", "phone", "week"]
    phrases = [("good", 4), ("not bad", 4), ("bad", 0), ("not good", 0)]
    if not with_not:
        phrases = [("good", 4), ("bad", 0)]
    rows = []
    for i in range(n):
        phrase, target = phrases[i % len(phrases)]
        words = rng.sample(filler, 4)
        words.insert(rng.randint(0, 4), phrase)
        rows.append((i, " ".join(words), target, str(target)))
    return spark.createDataFrame(rows, "post_id long, text string, target int, polarity string")


def test_ngram_model_separates_negated_phrases(spark):
    df = keyed_split(_planted(spark), [0.8, 0.2], 2000, ["post_id"], ["train", "test"])
    fit = fit_ngram_model(df.where("split = 'train'"), min_doc_freq=1)
    scored = fit.model.transform(df.where("split = 'test'"))
    acc = scored.agg(F.avg((F.col("prediction") == F.col("target")).cast("double"))).first()[0]
    assert acc > 0.95
    assert set(r[0] for r in scored.select("prediction").distinct().collect()) <= {0.0, 4.0}
    # No held-out-only term enters the vocabulary.
    assert set(fit.vocabulary[1]) <= {w for r in df.where("split = 'train'").collect()
                                      for w in r["text"].split()}


@pytest.mark.parametrize("with_not", [False])
def test_hashed_model_learns_plain_phrases(spark, with_not):
    df = keyed_split(_planted(spark, with_not=with_not), [0.8, 0.2], 2000, ["post_id"],
                     ["train", "test"])
    model = fit_hashed_model(df.where("split = 'train'"), min_doc_freq=1)
    scored = model.transform(df.where("split = 'test'"))
    acc = scored.agg(F.avg((F.col("predicted_label").cast("int") == F.col("target"))
                           .cast("double"))).first()[0]
    assert acc > 0.95


@pytest.mark.parametrize("num_features", [4, 1 << 12])
def test_coefficients_of_full_and_of_mostly_empty_slots(spark, num_features):
    model = fit_hashed_model(_planted(spark, 200), num_features=num_features, min_doc_freq=1)
    found = {r.slot: r.coefficient for r in training.hashed_coefficients(spark, model).collect()}
    lr = model.stages[4]
    assert found.pop(None) == lr.intercept
    assert found == {i: v for i, v in enumerate(lr.coefficients.toArray()) if v}


def test_the_fit_reads_each_text_once_and_counts_like_its_stages(spark, monkeypatch):
    reads, vectors, fit_idf = spark.sparkContext.accumulator(0), [], models.fit_idf

    def read(text):
        reads.add(1)
        return text

    def kept(rows, *args):
        vectors.extend(rows.select("tf").collect())
        return fit_idf(rows, *args)

    monkeypatch.setattr(models, "fit_idf", kept)
    # Made up for the test: texts without words, with empty tokens and with unknown grams.
    texts = ["", "a", "a b a b a", "b\t\tb c", "x y z", "a b c a b c"] * 5
    rows = spark.createDataFrame([(t, 4 * (i % 2)) for i, t in enumerate(texts)], "text string, target int")
    fit = fit_ngram_model(rows.withColumn("text", F.udf(read)("text")), vocab_size=4, min_doc_freq=1)
    assert reads.value == len(texts)
    expected = PipelineModel(fit.model.stages[:-2]).transform(rows).select("tf").collect()
    assert Counter(tuple(v.tf.toArray()) for v in vectors) == Counter(tuple(v.tf.toArray()) for v in expected)


def test_classifiers_read_a_small_corpus_in_few_parts(spark, monkeypatch):
    parts, fit = [], LogisticRegression.fit

    def counting_fit(self, rows):
        parts.append(rows.rdd.getNumPartitions())
        return fit(self, rows)

    monkeypatch.setattr(LogisticRegression, "fit", counting_fit)
    rows = _planted(spark, 400).repartition(60)
    fit_ngram_model(rows, min_doc_freq=1)
    fit_hashed_model(rows, num_features=1 << 10, min_doc_freq=1)
    assert len(parts) == 2 and max(parts) <= 30


def test_saved_model_reloads_and_scores_equally(spark, tables_dir):
    row = training.model_save_load_roundtrip(spark, tables_dir).first()
    assert row["n_equal"] == row["n_scored"] and row["max_probability_diff"] == 0.0


def test_score_comment_csv_files(spark, tables_dir, scratch_dir):
    import os

    from textsentiment.plans.scoring import score_comment_csv_files

    training.saved_ngram_model(spark, tables_dir, holdout=False)
    model_path = training.ngram_model_path(spark, tables_dir, holdout=False)
    os.makedirs(f"{scratch_dir}/in")
    # Invented comment files, made up for the test: quoted commas, doubled quotes, a line
    # break inside a field and an empty field.
    with open(f"{scratch_dir}/in/a.csv", "w", encoding="utf-8") as fh:
        fh.write('index,text,target\n0,"say ""hi"" now",0\n1,"a ""b, c"" d",0\n2,,0\n'
                 '3,"x\ny",0\n')
    with open(f"{scratch_dir}/in/b.csv", "w", encoding="utf-8") as fh:
        fh.write("index,text,target\n0,great day,0\n1,awful rain,0\n")
    table = score_comment_csv_files(spark, f"{scratch_dir}/in/*.csv", model_path,
                                    f"{scratch_dir}/out").collect()
    by_file = defaultdict(list)
    for r in table:
        by_file[r["file_name"]].append(r)
    assert sorted(by_file) == ["a.csv", "b.csv"]
    assert sorted(r["ordinal"] for r in by_file["a.csv"]) == [0, 1, 2, 3]
    texts = {r["row_index"]: r["text"] for r in by_file["a.csv"]}
    assert texts == {0: "say hi now", 1: "a b c d", 2: "", 3: "x y"}


def test_vocabulary_coverage_matches_reference_sql(spark, tables_dir):
    from textsentiment.plans.features import VOCABULARY_COVERAGE_SQL
    from tests.oracle import assert_same

    assert_same(scoring.vocabulary_coverage(spark, tables_dir), tables_dir,
                VOCABULARY_COVERAGE_SQL)


def test_sentiment_drift_brute_force(spark, tables_dir):
    daily = {(r["platform"], r["day"]): (r["n_comments"], r["n_positive"])
             for r in scoring.daily_sentiment_trend(spark, tables_dir).collect()}
    import datetime

    for r in scoring.sentiment_drift(spark, tables_dir).collect():
        n = pos = 0
        for k in range(1, 8):
            prev = daily.get((r["platform"], r["day"] - datetime.timedelta(days=k)))
            if prev:
                n, pos = n + prev[0], pos + prev[1]
        assert r["trailing_comments"] == n
        if n == 0:
            assert r["trailing_mean"] is None and r["drift"] is None
        else:
            assert abs(r["trailing_mean"] - 4 * pos / n) < 1e-12
            assert abs(r["drift"] - (r["mean_sentiment"] - 4 * pos / n)) < 1e-12


def test_exported_comments_are_scored_as_written(spark, small_tables_dir):
    reported = {r.request_id: tuple(r)[3:] for r in
                scoring.sentiment_by_request(spark, small_tables_dir).collect() if r.n_comments}
    found = {r.request_id: tuple(r)[1:] for r in
             scoring.score_exported_comments(spark, small_tables_dir).collect()}
    assert found and found == reported


def test_contributions_add_up_to_the_log_odds(spark, small_tables_dir):
    model = training.saved_ngram_model(spark, small_tables_dir, holdout=False)
    comments = scoring.all_platform_comments(spark, small_tables_dir).where("request_id is not null")
    odds = defaultdict(list)
    for r in model.transform(comments.withColumn("text", scoring.clean_full("text"))).select(
            "request_id", "rawPrediction").collect():
        odds[r.request_id].append(r.rawPrediction[4] - r.rawPrediction[0])
    start = model.stages[-1].interceptVector[4] - model.stages[-1].interceptVector[0]
    parts = defaultdict(dict)
    for r in scoring.request_contributions(spark, small_tables_dir).collect():
        parts[r.request_id][r.n, r.gram] = r.contribution
    assert parts
    for request, own in parts.items():
        assert start + sum(own.values()) == pytest.approx(sum(odds[request]) / len(odds[request]))
    rows = scoring.explain_request_sentiment(spark, small_tables_dir).collect()
    for request, own in parts.items():
        for direction, sign in (("up", 1), ("down", -1)):
            best = sorted((-sign * value, *gram) for gram, value in own.items() if sign * value > 0)[:10]
            found = sorted((r.rank, r.n, r.gram, r.contribution) for r in rows
                           if (r.request_id, r.direction) == (request, direction))
            assert [rank for rank, *_ in found] == list(range(1, len(best) + 1))
            assert [abs(value) for *_, value in found] == pytest.approx([-b[0] for b in best])


def test_tuning_picks_the_order_that_the_phrases_need(spark, scratch_dir):
    rows = _planted(spark)
    settings = training.tune_on_rows(rows, f"{scratch_dir}/tuned").collect()
    assert [(r["max_n"], r["reg"]) for r in settings] == [
        (n, reg) for n in (1, 2, 3) for reg in (0.0, 0.01)]
    sizes = [r["n_features"] for r in settings]
    assert sizes[::2] == sizes[1::2] and sizes[0] < sizes[2] < sizes[4]
    chosen, = (r for r in settings if r["chosen"])
    best = max(settings, key=lambda r: (r["validation_accuracy"], -r["max_n"], r["reg"]))
    assert chosen == best and chosen["max_n"] > 1
    assert [r for r in settings if r["test_accuracy"] is not None] == [chosen]
    # The saved model gives the reported accuracy on the test rows, whose words it never learned.
    split = keyed_split(rows, training.TUNING_WEIGHTS, 2000, ["post_id", "polarity", "text"],
                        ["train", "validation", "test"])
    scored = load_model(f"{scratch_dir}/tuned").transform(split.where("split = 'test'"))
    accuracy = scored.agg(F.avg((F.col("prediction") == F.col("target")).cast("double"))).first()[0]
    assert accuracy == pytest.approx(chosen["test_accuracy"])
    learned = {w for r in split.where("split = 'train'").collect() for w in r["text"].split()}
    assert set(load_model(f"{scratch_dir}/tuned").stages[chosen["max_n"] + 1].vocabulary) <= learned
