"""Cleaning reports: each cleaner and each of its steps applied to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsentiment.functions import text as tx
from textsentiment.functions.text import WS
from textsentiment.plans.sqltext import CLEAN_FULL, CLEAN_LIGHT, CLEAN_SOCIAL, LOWER, sql
from textsentiment.sources.tables import read_table


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labelled_posts", ["post_id", "text"])


def _comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comment_rows", ["file_name", "row_index", "text"])


def clean_light_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training cleaner over every corpus text: post_id, text."""
    return _posts(spark, tables_dir).select("post_id", tx.clean_light("text").alias("text"))


def clean_full_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring cleaner over every comment text: file_name, row_index, text."""
    return _comments(spark, tables_dir).select(
        "file_name", "row_index", tx.clean_full("text").alias("text"))


def clean_social_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingestion cleaner over every corpus text: post_id, text."""
    return _posts(spark, tables_dir).select("post_id", tx.clean_social("text").alias("text"))


def strip_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every '@' with the non-whitespace run after it deleted from every corpus text."""
    return _posts(spark, tables_dir).select("post_id", tx.strip_mentions("text").alias("text"))


def strip_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lower-case 'http' run deleted from every corpus text (case-sensitive)."""
    return _posts(spark, tables_dir).select("post_id", tx.strip_urls("text").alias("text"))


def lowercase_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus text lower-cased with full Unicode case mapping."""
    return _posts(spark, tables_dir).select("post_id", tx.lowercase("text").alias("text"))


def strip_punct_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII punctuation marks and digits deleted from every corpus text."""
    return _posts(spark, tables_dir).select("post_id",
                                            tx.strip_punct_digits("text").alias("text"))


def squeeze_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace runs collapsed to one space and trimmed, for every corpus text."""
    return _posts(spark, tables_dir).select("post_id",
                                            tx.squeeze_whitespace("text").alias("text"))


def null_to_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing comment texts replaced by the empty string."""
    return _comments(spark, tables_dir).select("file_name", "row_index",
                                               tx.null_to_empty("text").alias("text"))


CLEAN_LIGHT_POSTS_SQL = f"SELECT post_id, {sql(CLEAN_LIGHT, 'text')} AS text FROM labelled_posts"

CLEAN_FULL_COMMENTS_SQL = (f"SELECT file_name, row_index, {sql(CLEAN_FULL, 'text')} AS text "
                           "FROM comment_rows")

CLEAN_SOCIAL_POSTS_SQL = f"SELECT post_id, {sql(CLEAN_SOCIAL, 'text')} AS text FROM labelled_posts"

STRIP_MENTIONS_SQL = (f"SELECT post_id, regexp_replace(text, '@[^{WS}]+', '', 'g') AS text "
                      "FROM labelled_posts")

STRIP_URLS_SQL = (f"SELECT post_id, regexp_replace(text, 'http[^{WS}]+', '', 'g') AS text "
                  "FROM labelled_posts")

LOWERCASE_TEXTS_SQL = f"SELECT post_id, {sql(LOWER, 'text')} AS text FROM labelled_posts"

STRIP_PUNCT_DIGITS_SQL = ("SELECT post_id, translate(text, "
                          "'!\"#$%&''()*+,-./:;<=>?@[\\]^_`{|}~1234567890', '') AS text "
                          "FROM labelled_posts")

SQUEEZE_WHITESPACE_SQL = (f"SELECT post_id, trim(regexp_replace(text, '[{WS}]+', ' ', 'g')) "
                          "AS text FROM labelled_posts")

NULL_TO_EMPTY_SQL = "SELECT file_name, row_index, coalesce(text, '') AS text FROM comment_rows"
