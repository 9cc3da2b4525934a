"""Cleaning reports against their reference SQL over the sf0.01 tables."""

import pytest

from textsentiment.plans import cleaning as c
from tests.oracle import assert_same

CASES = [
    (c.clean_light_posts, c.CLEAN_LIGHT_POSTS_SQL),
    (c.clean_full_comments, c.CLEAN_FULL_COMMENTS_SQL),
    (c.clean_social_posts, c.CLEAN_SOCIAL_POSTS_SQL),
    (c.strip_mentions, c.STRIP_MENTIONS_SQL),
    (c.strip_urls, c.STRIP_URLS_SQL),
    (c.lowercase_texts, c.LOWERCASE_TEXTS_SQL),
    (c.strip_punct_digits, c.STRIP_PUNCT_DIGITS_SQL),
    (c.squeeze_whitespace, c.SQUEEZE_WHITESPACE_SQL),
    (c.null_to_empty, c.NULL_TO_EMPTY_SQL),
]


@pytest.mark.parametrize("query, reference", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, tables_dir, query, reference):
    assert_same(query(spark, tables_dir), tables_dir, reference)
