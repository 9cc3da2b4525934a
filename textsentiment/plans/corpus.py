"""Corpus reports: loading, label checks, row ids, previews, splits, tokens and grams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsentiment.functions.text import clean_light
from textsentiment.functions.tokens import tokenize
from textsentiment.operators.features import gram_rows
from textsentiment.operators.ranking import group_top_k, top_k
from textsentiment.operators.split import keyed_split
from textsentiment.plans.sqltext import CLEAN_LIGHT, LOWER, sql
from textsentiment.session import fresh_dir
from textsentiment.sources.corpus import (bad_label_rows, labelled_rows,
                                          load_labelled_corpus as read_corpus)
from textsentiment.sources.tables import read_table

SPLIT_SEED = 2000
TRAIN_TEST_WEIGHTS = (0.8, 0.2)


def split_keys():
    """The row values a split draw is keyed on."""
    return ["post_id", "polarity", "text"]


def load_labelled_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table: post_id, text as stored, target as an integer or null."""
    return read_corpus(spark, tables_dir)


def quarantine_bad_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose label is not an integer literal, written to their own table for review.

    Returns the quarantine table as written: post_id, polarity, user_name.
    """
    target = fresh_dir(spark, "quarantine-bad-labels")
    bad_label_rows(spark, tables_dir).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def add_row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A unique 64-bit id for every row, exact repeats included, without a shuffle."""
    posts = read_table(spark, tables_dir, "labelled_posts", ["post_id", "polarity", "text"])
    return posts.select(F.monotonically_increasing_id().alias("row_id"),
                        "post_id", "polarity", "text")


def preview_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five labelled rows with the smallest post_id, cleaned for training."""
    rows = labelled_rows(spark, tables_dir).select(
        "post_id", clean_light("text").alias("text"), "target")
    return rows.orderBy("post_id", "text", "target").limit(5)


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each label with its row count and its index by descending frequency."""
    counts = labelled_rows(spark, tables_dir).groupBy(F.col("polarity").alias("label")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    # One row per distinct label: a handful of rows, so a global window is cheap here.
    order = Window.orderBy(F.desc("n_rows"), F.asc("label"))
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("double"))


def split_labelled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled row with its side of the seeded 80/20 train/test split."""
    rows = labelled_rows(spark, tables_dir)
    split = keyed_split(rows, TRAIN_TEST_WEIGHTS, SPLIT_SEED, split_keys(), ["train", "test"])
    return split.select("post_id", "target", "split")


def tokenize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every raw corpus text, as the classifiers' tokenizer splits it."""
    posts = read_table(spark, tables_dir, "labelled_posts", ["post_id", "text"])
    return posts.select("post_id", F.posexplode(tokenize("text")).alias("pos", "token")) \
        .withColumn("pos", F.col("pos").cast("int"))


def post_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1-, 2- and 3-grams of every cleaned corpus text."""
    posts = read_table(spark, tables_dir, "labelled_posts", ["post_id", "text"])
    tokens = posts.select("post_id", tokenize(clean_light("text")).alias("tokens"))
    return gram_rows(tokens, "tokens", keep=["post_id"]).select("post_id", "n", "pos", "gram")


def top_terms_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent unigrams of the cleaned training texts for each label."""
    rows = labelled_rows(spark, tables_dir).select(
        "target", tokenize(clean_light("text")).alias("tokens"))
    counts = (rows.select("target", F.explode("tokens").alias("term"))
              .groupBy("target", "term").agg(F.count(F.lit(1)).alias("count")))
    top = group_top_k(counts, ["target"], [F.desc("count"), F.asc("term")], 20, key="term")
    return top.select("target", "rank", "term", "count")


# Reference SQL -------------------------------------------------------------------------

_INTEGER_LABEL = ("CASE WHEN regexp_full_match(polarity, '[+-]?[0-9]+') "
                  "THEN TRY_CAST(polarity AS INTEGER) END")

LOAD_LABELLED_CORPUS_SQL = f"SELECT post_id, text, {_INTEGER_LABEL} AS target FROM labelled_posts"

QUARANTINE_BAD_LABELS_SQL = (f"SELECT post_id, polarity, user_name FROM labelled_posts "
                             f"WHERE ({_INTEGER_LABEL}) IS NULL")

PREVIEW_POSTS_SQL = (
    f"SELECT post_id, {sql(CLEAN_LIGHT, 'text')} AS text, {_INTEGER_LABEL} AS target "
    f"FROM labelled_posts WHERE ({_INTEGER_LABEL}) IS NOT NULL "
    "ORDER BY post_id, text, target LIMIT 5"
)

LABEL_INDEX_SQL = (
    "SELECT label, n_rows, CAST(row_number() OVER (ORDER BY n_rows DESC, label) - 1 AS DOUBLE) "
    "AS label_index FROM (SELECT polarity AS label, count(*) AS n_rows FROM labelled_posts "
    f"WHERE ({_INTEGER_LABEL}) IS NOT NULL GROUP BY polarity)"
)

SPLIT_LABELLED_POSTS_SQL = (
    f"SELECT post_id, {_INTEGER_LABEL} AS target, CASE WHEN "
    "('0x' || substr(md5(concat_ws(':', '2000', CAST(post_id AS VARCHAR), polarity, text, "
    "CAST(row_number() OVER (PARTITION BY post_id, polarity, text) AS VARCHAR))), 1, 8))"
    "::BIGINT / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split "
    f"FROM labelled_posts WHERE ({_INTEGER_LABEL}) IS NOT NULL"
)

# Tokens of a lower-cased text {x}: split at single ASCII whitespace characters,
# trailing empty tokens dropped; '' gives [''].
_TOKENS = (
    r"CASE WHEN {x} = '' THEN [''] "
    r"WHEN regexp_replace({x}, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] "
    r"ELSE string_split_regex(regexp_replace({x}, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END"
)

TOKENIZE_POSTS_SQL = (
    "SELECT post_id, CAST(pos - 1 AS INTEGER) AS pos, tokens[pos] AS token FROM ("
    f"SELECT post_id, tokens, unnest(generate_series(1, len(tokens))) AS pos FROM ("
    f"SELECT post_id, {_TOKENS.replace('{x}', 'lt')} AS tokens FROM ("
    f"SELECT post_id, {sql(LOWER, 'coalesce(text, {y})').replace('{y}', chr(39) * 2)} AS lt "
    "FROM labelled_posts)))"
)


def _grams_sql(where: str, select_extra: str = "") -> str:
    """Rows (row_id, post_id, target, n, pos, gram) of the cleaned, tokenised texts."""
    lowered = sql(LOWER, sql(CLEAN_LIGHT, "text"))
    return (
        "SELECT row_id, post_id, target, n, CAST(pos AS INTEGER) AS pos, "
        "array_to_string(tokens[pos + 1 : pos + n], ' ') AS gram FROM ("
        "SELECT row_id, post_id, target, tokens, n, "
        "unnest(generate_series(0, len(tokens) - n)) AS pos FROM ("
        f"SELECT row_id, post_id, target, {_TOKENS.replace('{x}', 'lt')} AS tokens FROM ("
        f"SELECT row_number() OVER () AS row_id, post_id, {_INTEGER_LABEL} AS target, "
        f"{lowered} AS lt {select_extra} FROM labelled_posts {where})), "
        "(VALUES (1), (2), (3)) AS orders(n) WHERE len(tokens) >= n)"
    )


ALL_GRAMS_SQL = _grams_sql("")
TRAINING_GRAMS_SQL = _grams_sql(f"WHERE ({_INTEGER_LABEL}) IS NOT NULL")

POST_NGRAMS_SQL = f"SELECT post_id, CAST(n AS INTEGER) AS n, pos, gram FROM ({ALL_GRAMS_SQL})"

TOP_TERMS_BY_LABEL_SQL = (
    "SELECT target, CAST(rank AS INTEGER) AS rank, term, count FROM ("
    "SELECT target, term, count, row_number() OVER (PARTITION BY target "
    "ORDER BY count DESC, term) AS rank FROM ("
    f"SELECT target, gram AS term, count(*) AS count FROM ({TRAINING_GRAMS_SQL}) "
    "WHERE n = 1 GROUP BY target, gram)) WHERE rank <= 20"
)


# Corpus quality ------------------------------------------------------------------------

def conflicting_label_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts landed more than once with different usable labels, which contradict each
    other in training: post_id, n_rows, labels (distinct labels, comma-separated)."""
    rows = labelled_rows(spark, tables_dir)
    per_post = rows.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_set("polarity")).alias("labels"))
    return (per_post.where(F.size("labels") > 1)
            .select("post_id", "n_rows", F.array_join("labels", ",").alias("labels")))


def prolific_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 authors with the most corpus rows, with their positive rows, rows holding
    links and share of the corpus, to spot accounts that dominate the training data:
    rank, user_name, n_posts, n_positive, n_with_links, share_of_corpus."""
    posts = read_table(spark, tables_dir, "labelled_posts", ["user_name", "polarity", "text"])
    total = posts.count()
    per_user = posts.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("polarity").rlike(r"^[+-]?[0-9]+\z")
                   & (F.col("polarity").try_cast("int") == 4)).alias("n_positive"),
        F.count_if(F.col("text").rlike("https?://")).alias("n_with_links"))
    top = top_k(per_user, 20, [F.desc("n_posts"), "user_name"])
    return top.select("rank", "user_name", "n_posts", "n_positive", "n_with_links",
                      (F.col("n_posts") / F.lit(float(max(total, 1)))).alias("share_of_corpus"))


CONFLICTING_LABEL_POSTS_SQL = (
    "SELECT post_id, count(*) AS n_rows, array_to_string(list_sort(list_distinct(list(polarity))), "
    f"',') AS labels FROM labelled_posts WHERE ({_INTEGER_LABEL}) IS NOT NULL GROUP BY post_id "
    "HAVING count(DISTINCT polarity) > 1"
)

PROLIFIC_AUTHORS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, user_name) AS INTEGER) AS rank, "
    "user_name, n_posts, n_positive, n_with_links, n_posts / (SELECT count(*) FROM "
    "labelled_posts) AS share_of_corpus FROM (SELECT user_name, count(*) AS n_posts, "
    f"count(*) FILTER (WHERE ({_INTEGER_LABEL}) = 4) AS n_positive, count(*) FILTER "
    "(WHERE regexp_matches(text, 'https?://')) AS n_with_links FROM labelled_posts "
    "GROUP BY user_name) ORDER BY n_posts DESC, user_name LIMIT 20"
)
