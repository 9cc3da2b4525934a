"""Corpus reports against their reference SQL over the sf0.01 tables."""

import pytest

from textsentiment.plans import corpus as c
from tests.oracle import assert_same

CASES = [
    (c.load_labelled_corpus, c.LOAD_LABELLED_CORPUS_SQL),
    (c.quarantine_bad_labels, c.QUARANTINE_BAD_LABELS_SQL),
    (c.preview_posts, c.PREVIEW_POSTS_SQL),
    (c.label_index, c.LABEL_INDEX_SQL),
    (c.split_labelled_posts, c.SPLIT_LABELLED_POSTS_SQL),
    (c.tokenize_posts, c.TOKENIZE_POSTS_SQL),
    (c.post_ngrams, c.POST_NGRAMS_SQL),
    (c.top_terms_by_label, c.TOP_TERMS_BY_LABEL_SQL),
    (c.conflicting_label_posts, c.CONFLICTING_LABEL_POSTS_SQL),
    (c.prolific_authors, c.PROLIFIC_AUTHORS_SQL),
]


@pytest.mark.parametrize("query, reference", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, tables_dir, query, reference):
    assert_same(query(spark, tables_dir), tables_dir, reference)


def test_row_ids_are_unique_and_complete(spark, tables_dir):
    df = c.add_row_id(spark, tables_dir)
    total = spark.read.parquet(f"{tables_dir}/labelled_posts.parquet").count()
    assert df.count() == total
    assert df.select("row_id").distinct().count() == total
    assert df.where("row_id IS NULL").count() == 0
