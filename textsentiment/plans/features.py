"""Feature reports: the n-gram vocabulary and TF-IDF, the hashed baseline's features,
and approximate gram statistics used to size the vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsentiment.functions.text import clean_light
from textsentiment.functions.tokens import tokenize
from textsentiment.operators.features import (HASHED_MIN_DOC_FREQ, VOCABULARY_SIZE, fit_idf,
                                              gram_rows, gram_totals, hashing_tf, top_grams,
                                              vector_long_form)
from textsentiment.operators.models import fit_ngram_features, prepare_ngrams
from textsentiment.plans.corpus import _INTEGER_LABEL, _TOKENS, TRAINING_GRAMS_SQL
from textsentiment.plans.sqltext import CLEAN_FULL, sql
from textsentiment.session import stored
from textsentiment.sources.corpus import labelled_rows
from textsentiment.sources.tables import read_table


def training_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows (integer label, repeats kept) with cleaned tokens: post_id, target,
    tokens."""
    rows = labelled_rows(spark, tables_dir)
    return rows.select("post_id", "target", tokenize(clean_light("text")).alias("tokens"))


def ngram_vocabulary_table(tokens: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """n, slot, gram, count: the ``size`` most frequent grams of each order."""
    return top_grams(gram_totals(gram_rows(tokens, "tokens")), size)


def ngram_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each order, the 6000 most frequent grams of the labelled training texts."""
    return ngram_vocabulary_table(training_tokens(spark, tables_dir))


def _fit(spark: SparkSession, tables_dir: str, with_idf: bool = True):
    """Fit the n-gram feature stages on the training rows; returns them and the rows' counts.

    The cleaned texts are stored for all passes. Their grams take many times the room, so each
    pass forms them again.
    """
    rows = labelled_rows(spark, tables_dir).select("post_id", clean_light("text").alias("text"))
    return fit_ngram_features(prepare_ngrams(stored(rows, "cleaned-posts")), with_idf=with_idf)


def count_vectorize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each vocabulary gram occurs in each labelled row: post_id, n, slot, count."""
    fitted, counted = _fit(spark, tables_dir, with_idf=False)
    offsets = fitted.offsets()
    entries = vector_long_form(counted, "tf", ["post_id"], "feature", "count")
    # The feature index of the assembled vector maps back to (order, slot).
    n_col = F.lit(None).cast("int")
    for n in sorted(offsets):
        n_col = F.when(F.col("feature") >= offsets[n], F.lit(n)).otherwise(n_col)
    start = F.lit(0)
    for n in sorted(offsets):
        start = F.when(F.col("feature") >= offsets[n], F.lit(offsets[n])).otherwise(start)
    return entries.select("post_id", n_col.alias("n"),
                          (F.col("feature") - start).cast("int").alias("slot"),
                          F.col("count").cast("bigint").alias("count"))


def ngram_idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDF weight and document frequency of every vocabulary gram: n, slot, gram,
    doc_freq, weight.

    Weights come from the fitted IDF stage. Document frequencies are counted from the
    count vectors, since the fitted stage reports 0 for grams under the threshold.
    """
    fitted, counted = _fit(spark, tables_dir)
    weights = fitted.idf.idf.toArray().tolist()
    rows = []
    for n, offset in fitted.offsets().items():
        for slot, gram in enumerate(fitted.vocabulary[n]):
            rows.append((n, slot, gram, offset + slot, float(weights[offset + slot])))
    schema = T.StructType([
        T.StructField("n", T.IntegerType(), False),
        T.StructField("slot", T.IntegerType(), False),
        T.StructField("gram", T.StringType(), False),
        T.StructField("feature", T.IntegerType(), False),
        T.StructField("weight", T.DoubleType(), False),
    ])
    table = spark.createDataFrame(rows, schema)
    doc_freq = (vector_long_form(counted, "tf", [], "feature", "_count")
                .groupBy("feature").agg(F.count(F.lit(1)).alias("doc_freq")))
    return (table.join(doc_freq, "feature", "left")
            .select("n", "slot", "gram",
                    F.coalesce("doc_freq", F.lit(0)).cast("bigint").alias("doc_freq"), "weight"))


def ngram_tfidf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled row's assembled TF-IDF vector in long form: post_id, feature, value."""
    fitted, counted = _fit(spark, tables_dir)
    return vector_long_form(fitted.idf.transform(counted), "features", ["post_id"],
                            "feature", "value")


def _hashed_counts(rows: DataFrame) -> DataFrame:
    tokens = rows.select("post_id", tokenize("text").alias("words"))
    return hashing_tf("words", "tf").transform(tokens)


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw corpus text's tokens counted into 131072 hashed slots: post_id, slot, count."""
    posts = read_table(spark, tables_dir, "labelled_posts", ["post_id", "text"])
    counts = vector_long_form(_hashed_counts(posts), "tf", ["post_id"], "slot", "count")
    return counts.withColumn("count", F.col("count").cast("bigint"))


def hashed_tfidf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The baseline's hashed TF-IDF vector of each labelled row, IDF fitted on all
    labelled rows (min doc freq 5), in long form: post_id, slot, value."""
    rows = labelled_rows(spark, tables_dir).select("post_id", "text")
    counted = _hashed_counts(rows)
    idf = fit_idf(counted, "tf", "features", HASHED_MIN_DOC_FREQ)
    return vector_long_form(idf.transform(counted), "features", ["post_id"], "slot", "value")


def hashed_slot_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct corpus tokens share a hashed slot at width 131072."""
    posts = read_table(spark, tables_dir, "labelled_posts", ["text"])
    distinct_tokens = posts.select(F.explode(tokenize("text")).alias("token")).distinct()
    slotted = vector_long_form(
        hashing_tf("words", "tf").transform(
            distinct_tokens.select(F.array("token").alias("words"))),
        "tf", [], "slot", "_count")
    per_slot = slotted.groupBy("slot").agg(F.count(F.lit(1)).alias("tokens"))
    return per_slot.agg(
        F.sum("tokens").cast("bigint").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_slots_used"),
        F.count_if(F.col("tokens") >= 2).alias("n_shared_slots"),
        F.coalesce(F.sum(F.when(F.col("tokens") >= 2, F.col("tokens"))), F.lit(0))
        .cast("bigint").alias("n_colliding_tokens"),
    )


def approx_distinct_grams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct grams of each order (HyperLogLog++, about 1% error)."""
    grams = gram_rows(training_tokens(spark, tables_dir), "tokens")
    return grams.groupBy("n").agg(
        F.approx_count_distinct("gram", rsd=0.01).cast("bigint").alias("approx_distinct"))


TOP_GRAMS = 100
TOP_GRAMS_TRACKED = 100000


def approx_top_grams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent grams of each order with approximate counts, from
    mergeable frequent-items sketches (bounded memory per task)."""
    grams = gram_rows(training_tokens(spark, tables_dir), "tokens")
    sketched = grams.groupBy("n").agg(
        F.expr(f"approx_top_k(gram, {TOP_GRAMS}, {TOP_GRAMS_TRACKED})").alias("top"))
    return (sketched.select("n", F.posexplode("top").alias("pos", "e"))
            .select("n", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("e.item").alias("gram"),
                    F.col("e.count").cast("bigint").alias("approx_count")))


# Reference SQL -------------------------------------------------------------------------

_VOCAB = (
    "SELECT CAST(n AS INTEGER) AS n, CAST(slot AS INTEGER) AS slot, gram, count FROM ("
    "SELECT n, gram, count, row_number() OVER (PARTITION BY n ORDER BY count DESC, gram) - 1 "
    f"AS slot FROM (SELECT n, gram, count(*) AS count FROM ({TRAINING_GRAMS_SQL}) "
    "GROUP BY n, gram)) WHERE slot < 6000"
)

NGRAM_VOCABULARY_SQL = _VOCAB

COUNT_VECTORIZE_POSTS_SQL = (
    "SELECT g.post_id, CAST(g.n AS INTEGER) AS n, v.slot, count(*) AS count "
    f"FROM ({TRAINING_GRAMS_SQL}) g JOIN ({_VOCAB}) v ON g.n = v.n AND g.gram = v.gram "
    "GROUP BY g.row_id, g.post_id, g.n, v.slot"
)

_DOC_FREQ = (
    "SELECT v.n, v.slot, v.gram, count(DISTINCT g.row_id) AS doc_freq "
    f"FROM ({_VOCAB}) v LEFT JOIN ({TRAINING_GRAMS_SQL}) g ON g.n = v.n AND g.gram = v.gram "
    "GROUP BY v.n, v.slot, v.gram"
)

_N_TRAINING = f"(SELECT count(*) FROM labelled_posts WHERE ({_INTEGER_LABEL}) IS NOT NULL)"

NGRAM_IDF_WEIGHTS_SQL = (
    "SELECT n, slot, gram, doc_freq, CASE WHEN doc_freq >= 6 THEN "
    f"ln(({_N_TRAINING} + 1.0) / (doc_freq + 1.0)) ELSE 0.0 END AS weight FROM ({_DOC_FREQ})"
)

NGRAM_TFIDF_FEATURES_SQL = (
    "WITH w AS (" + NGRAM_IDF_WEIGHTS_SQL + "), "
    "sizes AS (SELECT n, count(*) AS size FROM w GROUP BY n), "
    "offs AS (SELECT n, coalesce(sum(size) OVER (ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND 1 PRECEDING), 0) AS offset FROM sizes), "
    f"c AS (SELECT g.row_id, g.post_id, g.n, v.slot, count(*) AS cnt FROM ({TRAINING_GRAMS_SQL}) g "
    f"JOIN ({_VOCAB}) v ON g.n = v.n AND g.gram = v.gram GROUP BY g.row_id, g.post_id, g.n, v.slot) "
    "SELECT c.post_id, CAST(o.offset + c.slot AS INTEGER) AS feature, c.cnt * w.weight AS value "
    "FROM c JOIN w ON c.n = w.n AND c.slot = w.slot JOIN offs o ON c.n = o.n WHERE w.weight <> 0"
)


def _comment_grams_sql() -> str:
    """(file_name, n, gram) of the scoring-cleaned comment texts, as the model forms them."""
    return (
        "SELECT file_name, n, array_to_string(tokens[pos + 1 : pos + n], ' ') AS gram FROM ("
        "SELECT file_name, tokens, n, unnest(generate_series(0, len(tokens) - n)) AS pos FROM ("
        f"SELECT file_name, {_TOKENS.replace('{x}', 'ct')} AS tokens FROM ("
        f"SELECT file_name, {sql(CLEAN_FULL, 'text')} AS ct FROM comment_rows)), "
        "(VALUES (1), (2), (3)) AS orders(n) WHERE len(tokens) >= n)"
    )


VOCABULARY_COVERAGE_SQL = (
    "SELECT f.file_name, coalesce(g.n_grams, 0) AS n_grams, coalesce(g.n_known, 0) AS n_known, "
    "CASE WHEN coalesce(g.n_grams, 0) = 0 THEN NULL ELSE g.n_known / g.n_grams END AS coverage "
    "FROM (SELECT DISTINCT file_name FROM comment_rows) f LEFT JOIN ("
    "SELECT c.file_name, count(*) AS n_grams, count(v.gram) AS n_known "
    "FROM (" + "{grams}" + ") c LEFT JOIN (" + _VOCAB + ") v ON c.n = v.n AND c.gram = v.gram "
    "GROUP BY c.file_name) g ON f.file_name = g.file_name"
).replace("{grams}", _comment_grams_sql())
