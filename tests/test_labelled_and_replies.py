"""Reports on replies, on labelled comments and on two models, from rows built here."""

import json

import pytest
from pyspark.sql import functions as F

from textsentiment.plans import scoring, training
from textsentiment.sources.models import last_two_models, record_model
from textsentiment.sources.tables import SCHEMAS


def thread(text, *replies):
    """An invented comment thread."""
    item = {"snippet": {"topLevelComment": {"snippet": {"textOriginal": text}}}}
    if replies:
        item["replies"] = {"comments": [{"snippet": {"textOriginal": r}} for r in replies]}
    return item


@pytest.fixture()
def by_first_word(monkeypatch):
    """Score texts with 'good' as positive and all others as negative."""
    def score(spark, tables_dir, rows):
        return rows.withColumn("prediction", F.when(F.col("text").contains("good"), 4.0)
                               .otherwise(0.0))
    monkeypatch.setattr(scoring, "score_texts", score)


def test_replies_beside_their_comments(spark, scratch_dir, by_first_word):
    odd = [thread("bad", "good"), "text", {"replies": "none"}, {"replies": {"comments": {}}},
           {"replies": {"comments": [{}, 3]}}]
    payloads = [(1, "v", [thread("good one", "good", "bad", None), thread("alone")]),
                (1, "v", [thread("good one", "good", "bad", None), thread("alone")]),
                (2, "v", odd), (3, "w", [thread("good")])]
    rows = [(i, None, video, None, None, json.dumps({"items": items})) for i, video, items in payloads]
    spark.createDataFrame(rows, SCHEMAS["thread_responses"]).write.parquet(
        f"{scratch_dir}/thread_responses.parquet")
    found = scoring.reply_sentiment_by_video(spark, scratch_dir).collect()
    # Comments 'good one', 'bad' and one without a text; 3 + 1 + 2 replies, 2 of them good.
    assert [tuple(row) for row in found] == [("v", 3, 6, 4 / 3, 8 / 6, 3)]


def test_only_undisputed_labels_count(spark, scratch_dir):
    labels = [("a", 0, "4"), ("a", 0, "4"), ("a", 1, "0"), ("a", 1, "4"), ("a", 2, "2"),
              ("a", 3, "0"), ("a", 3, None), ("gone", 0, "4")]
    spark.createDataFrame([(i, f, n, p, "x", None) for i, (f, n, p) in enumerate(labels)],
                          SCHEMAS["comment_labels"]).write.parquet(
        f"{scratch_dir}/comment_labels.parquet")
    comments = [("a", i, None if i == 3 else f"t{i}", 0) for i in range(5)] * 2
    spark.createDataFrame(comments, SCHEMAS["comment_rows"]).write.parquet(
        f"{scratch_dir}/comment_rows.parquet")
    found = scoring.labelled_comments(spark, scratch_dir).orderBy("row_index").collect()
    assert [tuple(row) for row in found] == [("a", 0, "t0", 4), ("a", 3, None, 0)]


def test_history_names_the_previous_model(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("textsentiment.sources.models.load_model", lambda path: path)
    history = f"{scratch_dir}/history"
    record_model(spark, history, "first")
    with pytest.raises(ValueError):
        last_two_models(spark, history)
    record_model(spark, history, "second")
    for _ in range(2):  # The second time, the newest model is saved again.
        record_model(spark, history, "third")
    assert last_two_models(spark, history) == ("second", "third")


def test_drift_of_two_models(spark, small_tables_dir):
    rows = scoring.model_drift_by_request(spark, small_tables_dir).collect()
    assert len(rows) == 240 and any(row.n_comments for row in rows)
    for row in rows:
        assert row.n_changed >= abs(row.n_positive_current - row.n_positive_previous)
        assert (row.drift is None) == (row.n_comments == 0)


def test_two_training_runs_can_be_compared(spark, scratch_dir):
    # Invented posts: 'fine' is first a word of negative posts, then of positive ones.
    payload = json.dumps({"data": [{"text": "fine"}, {"text": "awful"}]})
    for name, rows in {"search_responses": [(1, 10, None, None, payload)], "thread_responses": [],
                       "fetch_requests": [(10, "search", "q", 5, None, True)]}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch_dir}/{name}.parquet")
    with pytest.raises(ValueError):
        scoring.drift_since_last_training(spark, scratch_dir)
    for fine, other in ((0, "great"), (4, "great day")):
        posts = [(i, str(label), None, None, text) for i, (label, text) in enumerate(
            [(fine, "fine"), (0, "awful"), (4, other)] * 10)]
        spark.createDataFrame(posts, SCHEMAS["labelled_posts"]).write.mode("overwrite").parquet(
            f"{scratch_dir}/labelled_posts.parquet")
        training.train_ngram_all_rows(spark, scratch_dir)
    row, = scoring.drift_since_last_training(spark, scratch_dir).collect()
    assert (row.n_comments, row.n_positive_previous, row.n_positive_current, row.n_changed,
            row.drift) == (2, 0, 1, 1, 2.0)


def test_sentiment_of_requests_and_videos(spark, scratch_dir, by_first_word):
    # Invented responses: one landed twice, one without a request and one without comments.
    posts = json.dumps({"data": [{"text": "good"}, {"text": "bad"}]})
    tables = {
        "search_responses": [(1, 10, None, None, posts), (1, 10, None, None, posts),
                             (2, None, None, None, posts)],
        "thread_responses": [(i, 11, video, None, None, json.dumps({"items": items}))
                             for i, video, items in (
                                 (5, "v", [thread("good"), thread("good too"), thread("bad")]),
                                 (6, "v", [thread("bad")]), (7, "w", []))],
        "fetch_requests": [(i, "search", f"q{i}", 5, None, True) for i in (10, 11, 12)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch_dir}/{name}.parquet")
    requests = scoring.sentiment_by_request(spark, scratch_dir).orderBy("request_id").collect()
    assert [tuple(row) for row in requests] == [
        (10, "search", "q10", 2, 1, 2.0), (11, "search", "q11", 4, 2, 2.0),
        (12, "search", "q12", 0, 0, None)]
    videos = scoring.sentiment_by_video(spark, scratch_dir).collect()
    assert [tuple(row) for row in videos] == [("v", 2, 4, 2, 2.0)]
