"""Scoring jobs: comment files and gathered comments scored with the saved n-gram model,
and the sentiment reports built on them.

Texts are cleaned with the scoring cleaner before the model sees them. Predictions are
0.0 (negative) or 4.0 (positive), so a mean prediction is 4 x the positive share.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, NGram, Tokenizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsentiment.functions.text import clean_full, clean_light, clean_social
from textsentiment.functions.vectors import vector_entries
from textsentiment.operators.metrics import accuracy_expr, roc_auc
from textsentiment.operators.models import class_probability
from textsentiment.operators.ranking import positional_index, top_k
from textsentiment.plans.ingestion import (all_platform_comments, platform_comments, responses,
                                           write_comments_by_request)
from textsentiment.plans.training import (NGRAM_ALL_ROWS, POSITIVE, fit_ngram_before,
                                          model_history, ngram_model_path, saved_ngram_model)
from textsentiment.session import fresh_dir, path_exists
from textsentiment.sources.csv import read_comments_csv, read_csv, write_csv
from textsentiment.sources.models import last_two_models, load_model, record_model
from textsentiment.sources.responses import THREADS
from textsentiment.sources.tables import read_table


def score_texts(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    """Clean ``rows.text`` for scoring and add prediction and probability_4."""
    model = saved_ngram_model(spark, tables_dir, holdout=False)
    scored = model.transform(rows.withColumn("text", clean_full("text")))
    return scored.select(*rows.columns, "prediction",
                         class_probability("probability", POSITIVE).alias("probability_4"))


def scored_comment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comment_rows row scored: file_name, row_index, text (cleaned), prediction,
    probability_4."""
    rows = read_table(spark, tables_dir, "comment_rows", ["file_name", "row_index", "text"])
    return score_texts(spark, tables_dir, rows)


def sentiment_aggregates(prediction: str = "prediction"):
    """n_comments, n_positive and mean_sentiment (null over no rows)."""
    n = F.count(F.lit(1))
    pos = F.count_if(F.col(prediction) == float(POSITIVE))
    return [n.alias("n_comments"), pos.alias("n_positive"),
            F.try_divide(4.0 * pos, n).alias("mean_sentiment")]


def write_scored_files(spark: SparkSession, scored: DataFrame, out_dir: str) -> DataFrame:
    """Store the scored rows, number each file's rows by prediction (highest first, then
    row_index), store them as a table and write one results folder per file (ordinal, text,
    prediction). Returns the stored table: file_name, ordinal, row_index, text,
    prediction."""
    # Numbering reads its input twice; the model runs once, for the stored rows.
    scored.write.mode("overwrite").parquet(f"{out_dir}/scored")
    scored = spark.read.parquet(f"{out_dir}/scored")
    ranked = positional_index(scored, ["file_name"], [F.desc("prediction"), "row_index"],
                              "ordinal")
    ranked.select("file_name", "ordinal", "row_index", "text", "prediction") \
        .write.mode("overwrite").parquet(f"{out_dir}/table")
    # Numbering has dealt the rows out by file and prediction, so they are only put in order
    # within their tasks here. A file that spans several tasks has several part files.
    write_csv(ranked.select("file_name", "ordinal", "text", "prediction")
              .sortWithinPartitions("file_name", "ordinal"), f"{out_dir}/results",
              partition_by=["file_name"])
    return spark.read.parquet(f"{out_dir}/table")


def score_comment_csv_files(spark: SparkSession, csv_paths: str, model_path: str,
                            out_dir: str) -> DataFrame:
    """Score comment CSV files with a saved model and write one results folder per file under
    ``out_dir``; returns the stored results table. The columns index, text and target are found
    by header name."""
    model = load_model(model_path)
    rows = read_comments_csv(spark, csv_paths).select("file_name", "row_index", "text")
    scored = model.transform(rows.withColumn("text", clean_full("text")))
    return write_scored_files(spark, scored.select("file_name", "row_index", "text",
                                                   "prediction"), out_dir)


def _results(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    out_dir = fresh_dir(spark, "score-comment-files")
    table = write_scored_files(spark, scored_comment_rows(spark, tables_dir), out_dir)
    return table, f"{out_dir}/results"


def score_comment_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every comment file and write one results folder per file (ordinal, text,
    prediction; highest prediction first). Returns file_name, ordinal, row_index, text,
    prediction."""
    table, _ = _results(spark, tables_dir)
    return table


def export_predictions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written results folders read back: file_name, ordinal, text, prediction."""
    _, results_dir = _results(spark, tables_dir)
    schema = T.StructType([T.StructField("ordinal", T.LongType()),
                           T.StructField("text", T.StringType()),
                           T.StructField("prediction", T.DoubleType()),
                           T.StructField("file_name", T.StringType())])
    back = read_csv(spark, results_dir, schema)
    return back.select("file_name", "ordinal", F.coalesce("text", F.lit("")).alias("text"),
                       "prediction")


def comment_file_mean_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean predicted sentiment of each comment file: file_name, n_rows, n_positive,
    mean_sentiment."""
    scored = scored_comment_rows(spark, tables_dir)
    agg = scored.groupBy("file_name").agg(*sentiment_aggregates())
    return agg.select("file_name", F.col("n_comments").alias("n_rows"), "n_positive",
                      "mean_sentiment")


def top_positive_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 comments most likely positive: rank, file_name, row_index, text,
    probability_4."""
    scored = scored_comment_rows(spark, tables_dir)
    top = top_k(scored, 20, [F.desc("probability_4"), "file_name", "row_index"])
    return top.select("rank", "file_name", "row_index", "text", "probability_4")


def scored_gathered_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments of both platforms (ingestion-cleaned), cleaned again for scoring and
    scored: source, response_id, request_id, video_id, row_index, fetched_at, text,
    prediction, probability_4."""
    comments = all_platform_comments(spark, tables_dir, with_times=True)
    return score_texts(spark, tables_dir, comments)


def sentiment_by_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean predicted sentiment of each fetch request's comments, both platforms."""
    per_request = (scored_gathered_comments(spark, tables_dir)
                   .where(F.col("request_id").isNotNull())
                   .groupBy("request_id").agg(*sentiment_aggregates()))
    requests = read_table(spark, tables_dir, "fetch_requests",
                          ["request_id", "platform", "query_text"])
    joined = requests.join(per_request, "request_id", "left")
    return joined.select("request_id", "platform", "query_text",
                         F.coalesce("n_comments", F.lit(0)).alias("n_comments"),
                         F.coalesce("n_positive", F.lit(0)).alias("n_positive"),
                         "mean_sentiment")


def sentiment_by_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean predicted sentiment of each video's top-level comments."""
    comments = platform_comments(spark, tables_dir, THREADS, ["video_id"])
    scored = score_texts(spark, tables_dir, comments)
    return scored.groupBy("video_id").agg(
        F.countDistinct("response_id").alias("n_responses"), *sentiment_aggregates())


def daily_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean predicted sentiment per platform, by UTC day of fetch."""
    scored = scored_gathered_comments(spark, tables_dir)
    # UTC calendar day, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    return scored.groupBy(F.col("source").alias("platform"), day.alias("day")).agg(
        *sentiment_aggregates())


def vocabulary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each comment file the saved n-gram model can see: file_name,
    n_grams (1-, 2- and 3-grams of the scoring-cleaned texts), n_known (those in the
    model's vocabulary) and coverage = n_known / n_grams (null without grams). A falling
    coverage says the model's vocabulary no longer fits the incoming comments."""
    model = saved_ngram_model(spark, tables_dir, holdout=False)
    rows = read_table(spark, tables_dir, "comment_rows", ["file_name", "text"])
    # Apply the model's stages up to the count vectors; IDF and the classifier are not
    # needed.
    counting = PipelineModel(stages=[s for s in model.stages if isinstance(
        s, (Tokenizer, NGram, CountVectorizerModel, VectorAssembler))])
    counted = counting.transform(rows.withColumn("text", clean_full("text")))
    grams = [c for c in counted.columns if c.startswith("grams_")]
    total = sum((F.size(c) for c in grams), F.lit(0))
    known = F.aggregate(vector_entries("tf").getField("value"), F.lit(0.0),
                        lambda acc, v: acc + v)
    per_row = counted.select("file_name", total.alias("_total"), known.alias("_known"))
    agg = per_row.groupBy("file_name").agg(F.sum("_total").cast("bigint").alias("n_grams"),
                                           F.sum("_known").cast("bigint").alias("n_known"))
    return agg.withColumn("coverage", F.try_divide(F.col("n_known").cast("double"),
                                                   F.col("n_grams")))


TRAILING_DAYS = 7


def sentiment_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean sentiment of gathered comments per platform against the pooled mean of
    the previous seven days: platform, day, n_comments, mean_sentiment, trailing_comments,
    trailing_mean (null without earlier comments) and drift = mean_sentiment -
    trailing_mean. A large drift flags a shift in what comes in."""
    daily = daily_sentiment_trend(spark, tables_dir).withColumn(
        "_day", F.unix_date("day"))
    # One row per platform and day, so each window partition holds a few hundred rows.
    before = (Window.partitionBy("platform").orderBy("_day")
              .rangeBetween(-TRAILING_DAYS, -1))
    trailing_n = F.sum("n_comments").over(before)
    trailing_pos = F.sum("n_positive").over(before)
    out = daily.select("platform", "day", "n_comments", "mean_sentiment",
                       F.coalesce(trailing_n, F.lit(0)).cast("bigint").alias("trailing_comments"),
                       F.try_divide(4.0 * trailing_pos, trailing_n).alias("trailing_mean"))
    return out.withColumn("drift", F.col("mean_sentiment") - F.col("trailing_mean"))


def written_file_sentiment(spark: SparkSession, results_dir: str) -> DataFrame:
    """Mean sentiment of each comments file, from its written results: file_name, n_rows,
    n_positive, mean_sentiment."""
    results = read_csv(spark, results_dir, T.StructType([
        T.StructField("ordinal", T.LongType()), T.StructField("text", T.StringType()),
        T.StructField("prediction", T.DoubleType()), T.StructField("file_name", T.StringType())]))
    return results.groupBy("file_name").agg(*sentiment_aggregates()).withColumnRenamed(
        "n_comments", "n_rows")


def score_exported_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the comments exported per fetch request as they were written, and report each
    request's mean from its results: request_id, n_rows, n_positive, mean_sentiment."""
    saved_ngram_model(spark, tables_dir, holdout=False)
    out_dir = fresh_dir(spark, "exported-results")
    score_comment_csv_files(spark, write_comments_by_request(spark, tables_dir),
                            ngram_model_path(spark, tables_dir, holdout=False), out_dir)
    request = F.regexp_extract("file_name", "^request_id=([0-9]+)$", 1).cast("long")
    return written_file_sentiment(spark, f"{out_dir}/results").select(
        request.alias("request_id"), "n_rows", "n_positive", "mean_sentiment")


def labelled_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct comments that people judged positive or negative without disagreeing:
    file_name, row_index, text, label (0 or 4)."""
    key = ["file_name", "row_index"]
    judged = read_table(spark, tables_dir, "comment_labels", [*key, "polarity"]).where(
        F.col("polarity").isin("0", "4")).groupBy(*key).agg(
        F.min("polarity").alias("least"), F.max("polarity").alias("most")).where("least = most")
    comments = read_table(spark, tables_dir, "comment_rows", [*key, "text"]).distinct()
    return comments.join(judged, key).select(*key, "text", F.col("least").cast("int").alias("label"))


def comment_scoring_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the saved model judges comments that people labelled, with texts cleaned for
    scoring ('full') and as in training ('light'): cleaner, n_comments, n_positive, accuracy,
    roc_auc (null if a label is absent)."""
    model = saved_ngram_model(spark, tables_dir, holdout=False)
    comments = labelled_comments(spark, tables_dir).withColumn("text", F.coalesce("text", F.lit("")))
    rows = []
    for name, cleaner in (("full", clean_full), ("light", clean_light)):
        path = fresh_dir(spark, f"labelled-comments-{name}")
        model.transform(comments.withColumn("text", cleaner("text"))).select(
            "label", "prediction", class_probability("probability", POSITIVE).alias("p")
        ).write.parquet(path)
        scored = spark.read.parquet(path)
        n, accuracy = scored.agg(F.count("*"), accuracy_expr(F.col("label"),
                                                             F.col("prediction"))).first()
        n_positive, _, area = roc_auc(scored, "p", F.col("label") == POSITIVE)
        rows.append((name, n, n_positive, accuracy, area))
    return spark.createDataFrame(rows, "cleaner string, n_comments long, n_positive long, "
                                       "accuracy double, roc_auc double")


def reply_sentiment_by_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment of each video's replies beside the comments they answer: video_id, n_answered,
    n_replies, mean_answered, mean_reply, n_opposed (replies predicted unlike their comment).
    Videos without replies have no row."""
    threads = responses(spark, tables_dir, THREADS, "texts", "replies")
    comment = ["video_id", "response_id", "row_index"]
    answered = threads.select("video_id", "response_id", F.posexplode(
        F.arrays_zip("texts", "replies")).alias("row_index", "thread")).where(
        F.size("thread.replies") > 0)
    # The comment itself comes first, at place 0.
    texts = answered.select(*comment, F.posexplode(F.concat(
        F.array("thread.texts"), F.col("thread.replies"))).alias("place", "text")).withColumn(
        "text", clean_social("text"))
    positive, is_reply = F.col("prediction") == float(POSITIVE), F.col("place") > 0
    per_comment = score_texts(spark, tables_dir, texts).groupBy(*comment).agg(
        F.max(~is_reply & positive).alias("positive"), F.count_if(is_reply).alias("n"),
        F.count_if(is_reply & positive).alias("n_positive"))
    opposed = F.when(F.col("positive"), F.col("n") - F.col("n_positive")).otherwise(
        F.col("n_positive"))
    return per_comment.groupBy("video_id").agg(
        F.count("*").alias("n_answered"), F.sum("n").alias("n_replies"),
        (4.0 * F.count_if("positive") / F.count("*")).alias("mean_answered"),
        (4.0 * F.sum("n_positive") / F.sum("n")).alias("mean_reply"),
        F.sum(opposed).alias("n_opposed"))


REASONS = 10


def gram_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """What each vocabulary gram adds to the log-odds of a positive against a negative text, for
    each unit of its TF-IDF value: feature, n, gram, weight. Model-sized."""
    classifier = model.stages[-1]
    matrix = classifier.coefficientMatrix.toArray()
    grams = [(n, gram) for stage in model.stages if isinstance(stage, CountVectorizerModel)
             for n, gram in ((int(stage.getInputCol().removeprefix("grams_")), gram)
                             for gram in stage.vocabulary)]
    weights = (matrix[POSITIVE] - matrix[0]).tolist()
    return spark.createDataFrame([(i, n, gram, weight) for i, ((n, gram), weight) in enumerate(
        zip(grams, weights, strict=True))], "feature int, n int, gram string, weight double")


def request_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each gram adds to the log-odds of a request's comments on average: request_id, n, gram,
    n_comments (that contain the gram), contribution."""
    model = saved_ngram_model(spark, tables_dir, holdout=False)
    requests = read_table(spark, tables_dir, "fetch_requests", ["request_id"])
    comments = all_platform_comments(spark, tables_dir).join(requests, "request_id", "left_semi").select(
        "request_id", clean_full("text").alias("text"))
    # Entry -1 stands for the comment itself, so one aggregation also counts the comments.
    entries = F.concat(F.array(F.struct(F.lit(-1).alias("index"), F.lit(0.0).alias("value"))),
                       vector_entries("features"))
    sums = PipelineModel(model.stages[:-1]).transform(comments).select(
        "request_id", F.inline(entries).alias("feature", "value")).groupBy("request_id", "feature").agg(
        F.count("*").alias("n_comments"), F.sum("value").alias("value"))
    whole = F.max(F.when(F.col("feature") == -1, F.col("n_comments"))).over(Window.partitionBy("request_id"))
    return sums.withColumn("whole", whole).join(gram_weights(spark, model), "feature").select(
        "request_id", "n", "gram", "n_comments",
        (F.col("value") * F.col("weight") / F.col("whole")).alias("contribution"))


def explain_request_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words and phrases that push each request's sentiment up most, and the ten that push
    it down: request_id, direction, rank, n, gram, n_comments, contribution."""
    found = request_contributions(spark, tables_dir).where("contribution != 0").withColumn(
        "direction", F.when(F.col("contribution") > 0, "up").otherwise("down"))
    # A request has at most as many rows as the vocabulary has grams.
    strongest = Window.partitionBy("request_id", "direction").orderBy(
        F.desc(F.abs("contribution")), "n", "gram")
    return found.withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= REASONS).select(
        "request_id", "direction", "rank", "n", "gram", "n_comments", "contribution")


PREVIOUS_MODEL_BEFORE = datetime(2026, 8, 1, tzinfo=timezone.utc)


def model_drift_by_request(spark: SparkSession, tables_dir: str,
                           before: datetime = PREVIOUS_MODEL_BEFORE) -> DataFrame:
    """Each fetch request's sentiment under the model of all labelled posts and the one before
    it, fitted on posts created before a given time: request_id, platform, query_text,
    n_comments, n_positive_previous, n_positive_current, n_changed, mean_previous,
    mean_current, drift (the means and drift are null without comments)."""
    history = fresh_dir(spark, "model-history")
    record_model(spark, history, fit_ngram_before(spark, tables_dir, before))
    saved_ngram_model(spark, tables_dir, holdout=False)
    record_model(spark, history, ngram_model_path(spark, tables_dir, holdout=False))
    return drift_between(spark, tables_dir, *last_two_models(spark, history))


def drift_since_last_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same report for the last two models of all labelled posts that training jobs saved, to
    see what the newest retrain changed. The posts must have changed between the two jobs."""
    history = model_history(spark, tables_dir, NGRAM_ALL_ROWS)
    if not path_exists(spark, history):
        raise ValueError(f"no model was trained on {tables_dir}")
    return drift_between(spark, tables_dir, *last_two_models(spark, history))


def drift_between(spark: SparkSession, tables_dir: str, previous: PipelineModel,
                  current: PipelineModel) -> DataFrame:
    """Each fetch request's sentiment under two models."""
    comments = all_platform_comments(spark, tables_dir).where("request_id is not null").select(
        "request_id", clean_full("text").alias("text"))
    once = previous.transform(comments).select("request_id", "text", F.col("prediction").alias("old"))
    both = current.transform(once).select("request_id", "old", F.col("prediction").alias("new"))
    counts = both.groupBy("request_id").agg(
        F.count("*").alias("n_comments"),
        F.count_if(F.col("old") == float(POSITIVE)).alias("n_positive_previous"),
        F.count_if(F.col("new") == float(POSITIVE)).alias("n_positive_current"),
        F.count_if(F.col("old") != F.col("new")).alias("n_changed"))
    requests = read_table(spark, tables_dir, "fetch_requests",
                          ["request_id", "platform", "query_text"])
    rows = requests.join(counts, "request_id", "left").na.fill(
        0, ["n_comments", "n_positive_previous", "n_positive_current", "n_changed"])
    for name in ("previous", "current"):
        rows = rows.withColumn(f"mean_{name}", F.try_divide(
            4.0 * F.col(f"n_positive_{name}"), F.col("n_comments")))
    return rows.withColumn("drift", F.col("mean_current") - F.col("mean_previous"))
