"""Operators on small rows built here: splits, positions, top-k, payloads, metrics."""

import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsentiment.operators.features import token_gram_totals
from textsentiment.operators.split import keyed_split
from textsentiment.plans.features import count_vectorize_posts
from textsentiment.sources.csv import read_csv, write_csv
from textsentiment.sources.responses import SEARCH, THREADS, extract_texts, payload_failures


def test_split_is_disjoint_complete_and_layout_independent(spark):
    df = spark.range(2000).select(F.col("id").alias("post_id"),
                                  (F.col("id") % 7).cast("string").alias("text"))
    a = keyed_split(df, [0.8, 0.2], 2000, ["post_id", "text"], ["train", "test"])
    b = keyed_split(df.repartition(13), [0.8, 0.2], 2000, ["post_id", "text"],
                    ["train", "test"])
    sides_a = {r["post_id"]: r["split"] for r in a.collect()}
    sides_b = {r["post_id"]: r["split"] for r in b.collect()}
    assert sides_a == sides_b and len(sides_a) == 2000
    n_train = sum(1 for s in sides_a.values() if s == "train")
    assert abs(n_train - 1600) <= 4 * (2000 * 0.8 * 0.2) ** 0.5


def test_payload_shapes(spark):
    # Invented API pages, made up for the test, including a truncated one.
    search = spark.createDataFrame([
        (1, '{"data":[{"text":"a"},{"id":1}]}'), (2, '{"meta":{}}'),
        (3, '{"data":[{"text":null}]}'), (4, "{bad"), (5, '{"data":[]}')],
        "response_id long, payload string")
    got = sorted(tuple(r) for r in extract_texts(search, SEARCH).collect())
    assert got == [(1, 0, "a"), (1, 1, ""), (3, 0, "")]
    reasons = {r["response_id"]: r["reason"] for r in payload_failures(search, SEARCH).collect()}
    assert reasons == {2: "no_array", 4: "invalid_json"}
    threads = spark.createDataFrame([
        (9, '{"items":[{"snippet":{"topLevelComment":{"snippet":{"textOriginal":"b"}}}},'
            '{"snippet":{}}]}')], "response_id long, payload string")
    assert sorted(tuple(r) for r in extract_texts(threads, THREADS).collect()) == [
        (9, 0, "b"), (9, 1, "")]


def test_raw_corpus_csv(spark, scratch_dir):
    from textsentiment.sources.corpus import read_labelled_csv

    # Invented corpus lines, made up for the test.
    lines = ['"4","1","d","q","amy","@bo lovely day, really http://example.com/a"',
             '"0","2","d","q","bo","can\'t stand this rain"',
             '"x","3","d","q","cy","a bad label becomes null"']
    path = f"{scratch_dir}/corpus.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = sorted(tuple(r) for r in read_labelled_csv(spark, path).collect())
    assert rows == [(1, "@bo lovely day, really http://example.com/a", "4", 4),
                    (2, "can't stand this rain", "0", 0),
                    (3, "a bad label becomes null", "x", None)]


def test_vector_entries_sparse_dense_and_empty(spark):
    from pyspark.ml.linalg import Vectors

    from textsentiment.functions.vectors import vector_entries

    df = spark.createDataFrame([(1, Vectors.sparse(5, [1, 3], [2.0, 0.0])),
                                (2, Vectors.dense([0.5, 0.0, 1.5])),
                                (3, Vectors.sparse(4, [], [])),
                                (4, Vectors.dense([]))], ["id", "v"])
    got = {r["id"]: [(e["index"], e["value"]) for e in r["e"]]
           for r in df.select("id", vector_entries("v").alias("e")).collect()}
    assert got == {1: [(1, 2.0), (3, 0.0)], 2: [(0, 0.5), (1, 0.0), (2, 1.5)], 3: [], 4: []}


def test_comment_csv_reader_fails_on_missing_column_or_path(spark, scratch_dir):
    import pytest

    from textsentiment.sources.csv import read_comments_csv

    # An invented comment file, made up for the test, without its target column.
    with open(f"{scratch_dir}/broken.csv", "w", encoding="utf-8") as fh:
        fh.write("index,text\n0,hello\n")
    with pytest.raises(Exception):
        read_comments_csv(spark, f"{scratch_dir}/broken.csv").collect()
    with pytest.raises(Exception):
        read_comments_csv(spark, f"{scratch_dir}/missing/*.csv").collect()


def test_comment_csv_columns_are_found_by_name(spark, scratch_dir):
    from textsentiment.sources.csv import read_comments_csv

    # Comment files made up for the test.
    files = {"plain.csv": 'index,text,target\n0,"a, b",0\n', "turned [1].csv": "target,text,index\n0,c,5\n",
             "more.csv": '"index",note,text,target,text\n1,x,"d\ne",0,no\n', "empty.csv": "",
             "header.csv": "index,text,target\n"}
    for name, content in files.items():
        with open(f"{scratch_dir}/{name}", "w", encoding="utf-8") as fh:
            fh.write(content)
    rows = read_comments_csv(spark, f"{scratch_dir}/*.csv").collect()
    assert sorted(map(tuple, rows)) == [("more.csv", 1, "d\ne", 0), ("plain.csv", 0, "a, b", 0),
                                        ("turned [1].csv", 5, "c", 0)]
    assert read_comments_csv(spark, f"{scratch_dir}/empty.csv").count() == 0


def test_grams_of_token_batches_are_counted_like_exploded_grams(spark):
    rows = [(["a", "b", "a", "b"],), ([],), ([""],), (["b"],), (["a", "b", "c"],), (None,)]
    df = spark.createDataFrame(rows, "tokens array<string>").coalesce(1)
    for n in (1, 2, 3):
        expected = Counter((n, " ".join(t[i:i + n])) for t, in rows if t for i in range(len(t) - n + 1))
        found = token_gram_totals(df, "tokens", n).collect()
        assert {(r["n"], r["gram"]): r["count"] for r in found} == expected


def test_gram_arrays_are_not_cached(spark, small_tables_dir, monkeypatch):
    cached = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *_: cached.append(df.columns) or df)
    assert count_vectorize_posts(spark, small_tables_dir).count() > 0
    assert not cached


def test_many_result_folders_are_listed_in_few_tasks(spark, scratch_dir):
    tracker, most = spark.sparkContext.statusTracker(), 4 * spark.sparkContext.defaultParallelism
    count = max(40, most + 5)
    rows = spark.range(count).select(F.col("id").alias("name"), F.lit("a").alias("text"))
    write_csv(rows.coalesce(1), f"{scratch_dir}/results", ["name"])
    spark.sparkContext.setJobGroup("listing", "read many folders")
    try:
        found = read_csv(spark, f"{scratch_dir}/results", T.StructType.fromDDL("text string, name long"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("listing")
              for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) <= most
    assert found.count() == count
