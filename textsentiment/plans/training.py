"""Training and evaluation jobs: the hashed baseline and the n-gram TF-IDF model.

Models are saved under the shared folder (``spark.checkpoint.dir``) in a folder named
for the input they were fitted on, so scoring jobs load the model the training job
saved instead of fitting again. Each job also notes its model in a history that outlasts the
session, one for each kind of model and corpus, so that a retrained model can be compared with
the one before it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsentiment.functions.text import clean_full, clean_light
from textsentiment.operators.metrics import accuracy_expr, roc_auc
from textsentiment.operators.models import (baseline_labels, class_probability,
                                            fit_hashed_model, fit_ngram_model,
                                            fit_ngram_settings)
from textsentiment.operators.split import keyed_split
from textsentiment.plans.corpus import SPLIT_SEED, TRAIN_TEST_WEIGHTS, split_keys
from textsentiment.session import fresh_dir, input_identity, stable_dir, stored
from textsentiment.sources.corpus import labelled_rows, read_labelled_csv
from textsentiment.sources.models import load_model, model_exists, record_model, save_model
from textsentiment.sources.tables import read_table, table_path

BASELINE_WEIGHTS = (0.98, 0.01, 0.01)
BASELINE_SIDES = ("train", "validation", "test")
POSITIVE = 4
TUNING_WEIGHTS = (0.8, 0.1, 0.1)
TUNING_PENALTIES = (0.0, 0.01)
# Part of a saved model's folder name; change it when the fitted stages change.
MODEL_FORMAT = "ngram-lr-v2"
# Kinds of models, which name their folders and histories.
NGRAM_HOLDOUT, NGRAM_ALL_ROWS = "ngram-model-holdout", "ngram-model-all-rows"
NGRAM_TUNED, HASHED = "ngram-model-tuned", "hashed-model"


def _corpus_identity(spark: SparkSession, tables_dir: str) -> str:
    return input_identity(spark, table_path(tables_dir, "labelled_posts"))


def ngram_model_path(spark: SparkSession, tables_dir: str, holdout: bool) -> str:
    """Where the n-gram model fitted on this corpus is saved."""
    kind = NGRAM_HOLDOUT if holdout else NGRAM_ALL_ROWS
    return stable_dir(spark, kind, MODEL_FORMAT, _corpus_identity(spark, tables_dir))


def model_history(spark: SparkSession, tables_dir: str, kind: str) -> str:
    """Where the models of one kind, fitted on this corpus as it changed, are noted."""
    return stable_dir(spark, f"{kind}-history", table_path(tables_dir, "labelled_posts"))


def _save_as_newest(spark: SparkSession, tables_dir: str, kind: str, model: PipelineModel,
                    path: str) -> None:
    save_model(model, path)
    record_model(spark, model_history(spark, tables_dir, kind), path)


def training_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows with the seeded 80/20 split: post_id, polarity, text, target, split."""
    return keyed_split(labelled_rows(spark, tables_dir), TRAIN_TEST_WEIGHTS, SPLIT_SEED,
                       split_keys(), ["train", "test"])


def _cleaned(df: DataFrame) -> DataFrame:
    return df.withColumn("text", clean_light("text"))


def fit_ngram_holdout(spark: SparkSession, tables_dir: str, split: DataFrame | None = None):
    """Fit the n-gram model on the train side and save it; returns (fit, split rows).

    ``split`` may pass already-cleaned split rows (see ``cleaned_training_split``).
    """
    split = split if split is not None else cleaned_training_split(spark, tables_dir)
    fit = fit_ngram_model(split.where(F.col("split") == "train"))
    _save_as_newest(spark, tables_dir, NGRAM_HOLDOUT, fit.model,
                    ngram_model_path(spark, tables_dir, holdout=True))
    return fit, split


def cleaned_training_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 80/20 split rows with the text cleaned for training."""
    return _cleaned(training_split(spark, tables_dir))


def fit_ngram_all_rows(spark: SparkSession, tables_dir: str, with_count: bool = False):
    """Fit the n-gram model on every labelled row and save it; returns the fit (and the
    number of rows used when ``with_count``)."""
    # The fit reads its rows once, so nothing is kept in memory beside the classifier's vectors.
    # They are dealt out first, as a small corpus may lie in a single file.
    rows = labelled_rows(spark, tables_dir)
    fit = fit_ngram_model(_cleaned(rows.repartition("post_id")))
    n_rows = rows.count() if with_count else None
    _save_as_newest(spark, tables_dir, NGRAM_ALL_ROWS, fit.model,
                    ngram_model_path(spark, tables_dir, holdout=False))
    return (fit, n_rows) if with_count else fit


def fit_ngram_before(spark: SparkSession, tables_dir: str, before: datetime) -> str:
    """Fit the n-gram model on the labelled rows created before a time; returns the path it is
    saved under. A model saved for the same rows is kept."""
    path = stable_dir(spark, "ngram-model-before", MODEL_FORMAT, before.isoformat(),
                      _corpus_identity(spark, tables_dir))
    if not model_exists(spark, path):
        save_model(fit_ngram_model(_cleaned(labelled_rows(spark, tables_dir, before))).model, path)
    return path


def train_from_csv(spark: SparkSession, csv_paths: str, train_share: float, test_share: float,
                   model_path: str, history_dir: str | None = None) -> DataFrame:
    """Fit the n-gram model on headerless corpus CSV files and save it, overwriting. With a
    history folder, the model is noted there as the newest.

    One row: train_share, n_rows (records), n_labelled, n_train, n_test and accuracy on the
    test rows, null without any. With no test share, all labelled records are trained on.
    """
    records = read_labelled_csv(spark, csv_paths, multi_line=True)
    n_rows = records.count()
    rows = _cleaned(records.where(F.col("target").isNotNull()))
    if test_share > 0:
        rows = keyed_split(rows, (train_share, test_share), SPLIT_SEED, split_keys(),
                           ["train", "test"])
    else:
        rows = rows.withColumn("split", F.lit("train"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_ngram_model(rows.where(F.col("split") == "train")).model
        save_model(model, model_path)
        if history_dir:
            record_model(spark, history_dir, model_path)
        n_train = rows.where(F.col("split") == "train").count()
        n_test, accuracy = 0, None
        if test_share > 0:
            n_test, accuracy = model.transform(rows.where(F.col("split") == "test")).agg(
                F.count("*"), accuracy_expr(F.col("target"), F.col("prediction"))).first()
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(float(train_share), n_rows, n_train + n_test, n_train, n_test, accuracy)],
        "train_share double, n_rows long, n_labelled long, n_train long, n_test long, "
        "accuracy double")


def saved_ngram_model(spark: SparkSession, tables_dir: str, holdout: bool) -> PipelineModel:
    """The saved n-gram model for this corpus, fitting and saving it first if missing."""
    path = ngram_model_path(spark, tables_dir, holdout)
    if not model_exists(spark, path):
        if holdout:
            fit_ngram_holdout(spark, tables_dir)
        else:
            fit_ngram_all_rows(spark, tables_dir)
    return load_model(path)


def _holdout_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_ngram_model(spark, tables_dir, holdout=True)
    test = _cleaned(training_split(spark, tables_dir).where(F.col("split") == "test"))
    return model.transform(test)


def predict_holdout_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The n-gram model's test rows: post_id, target, prediction, probability_0/4."""
    scored = _holdout_scored(spark, tables_dir)
    return scored.select("post_id", "target", "prediction",
                         class_probability("probability", 0).alias("probability_0"),
                         class_probability("probability", POSITIVE).alias("probability_4"))


def holdout_correct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows whose predicted class equals the true target."""
    return (predict_holdout_posts(spark, tables_dir)
            .where(F.col("prediction") == F.col("target").cast("double"))
            .select("post_id", "target", "prediction"))


def holdout_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (true target, predicted class) over the test rows."""
    return (predict_holdout_posts(spark, tables_dir).groupBy("target", "prediction")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def _auc_row(spark, n_pos, n_neg, auc) -> DataFrame:
    schema = T.StructType([T.StructField("n_positive", T.LongType()),
                           T.StructField("n_negative", T.LongType()),
                           T.StructField("roc_auc", T.DoubleType())])
    return spark.createDataFrame([(n_pos, n_neg, auc)], schema)


def holdout_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the positive-class probability on test rows."""
    scored = predict_holdout_posts(spark, tables_dir).where(F.col("target").isin(0, POSITIVE))
    n_pos, n_neg, auc = roc_auc(scored, "probability_4", F.col("target") == POSITIVE, 0)
    return _auc_row(spark, n_pos, n_neg, auc)


def approx_roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same area from at most 1000 score bins, as the default evaluator reports it."""
    scored = predict_holdout_posts(spark, tables_dir).where(F.col("target").isin(0, POSITIVE))
    _, _, auc = roc_auc(scored, "probability_4", F.col("target") == POSITIVE, 1000)
    schema = T.StructType([T.StructField("roc_auc_binned", T.DoubleType())])
    return spark.createDataFrame([(auc,)], schema)


def train_ngram_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on 80% of the labelled rows, save the model, report hold-out accuracy.

    The cleaned split rows are stored for the job, so the input is read and cleaned once for
    counting, fitting and evaluation, and memory is left to the classifier's vectors.
    """
    split = stored(cleaned_training_split(spark, tables_dir), "cleaned-split")
    fit, _ = fit_ngram_holdout(spark, tables_dir, split)
    counts = split.agg(F.count(F.lit(1)).alias("n_labelled"),
                       F.count_if(F.col("split") == "train").alias("n_train"),
                       F.count_if(F.col("split") == "test").alias("n_test")).first()
    scored = fit.model.transform(split.where(F.col("split") == "test"))
    accuracy = scored.agg(accuracy_expr(F.col("target"), F.col("prediction"))).first()[0]
    schema = T.StructType([T.StructField("n_labelled", T.LongType()),
                           T.StructField("n_train", T.LongType()),
                           T.StructField("n_test", T.LongType()),
                           T.StructField("accuracy", T.DoubleType())])
    return spark.createDataFrame(
        [(counts["n_labelled"], counts["n_train"], counts["n_test"], accuracy)], schema)


def train_ngram_all_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on every labelled row, save the model, report the vocabulary sizes."""
    fit, n_train = fit_ngram_all_rows(spark, tables_dir, with_count=True)
    sizes = fit.vocabulary_sizes
    schema = T.StructType([T.StructField("n_train", T.LongType()),
                           T.StructField("n_unigrams", T.IntegerType()),
                           T.StructField("n_bigrams", T.IntegerType()),
                           T.StructField("n_trigrams", T.IntegerType())])
    return spark.createDataFrame(
        [(n_train, sizes.get(1, 0), sizes.get(2, 0), sizes.get(3, 0))], schema)


def tuned_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the n-gram model chosen on this corpus's validation rows is saved."""
    return stable_dir(spark, NGRAM_TUNED, MODEL_FORMAT, _corpus_identity(spark, tables_dir))


def tune_ngram_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose the n-gram model's highest gram order and its penalty on validation rows, test the
    chosen model and save it: max_n, reg, n_features, validation_accuracy, chosen, test_accuracy.

    Of equally accurate settings, the one with fewer orders and then the larger penalty is chosen.
    """
    path = tuned_model_path(spark, tables_dir)
    settings = tune_on_rows(_cleaned(labelled_rows(spark, tables_dir)), path)
    record_model(spark, model_history(spark, tables_dir, NGRAM_TUNED), path)
    return settings


def tune_on_rows(rows: DataFrame, model_path: str) -> DataFrame:
    """The same for any cleaned rows with post_id, polarity, text and target."""
    split = stored(keyed_split(rows, TUNING_WEIGHTS, SPLIT_SEED, split_keys(),
                               list(BASELINE_SIDES)), "tuning-split")
    train, validation, test = (split.where(F.col("split") == side) for side in BASELINE_SIDES)
    settings = fit_ngram_settings(train, validation, TUNING_PENALTIES)
    best = max(settings, key=lambda s: (s.accuracy or 0.0, -s.max_n, s.reg_param))
    save_model(best.model, model_path)
    test_accuracy = best.model.transform(test).agg(
        accuracy_expr(F.col("target"), F.col("prediction"))).first()[0]
    return rows.sparkSession.createDataFrame(
        [(s.max_n, s.reg_param, s.n_features, s.accuracy, s is best,
          test_accuracy if s is best else None) for s in settings],
        "max_n int, reg double, n_features long, validation_accuracy double, chosen boolean, "
        "test_accuracy double")


def ngram_lr_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The n-gram model's coefficient matrix in long form (non-zero entries) and the
    intercepts (feature null): class_label, feature, coefficient."""
    lr = saved_ngram_model(spark, tables_dir, holdout=False).stages[-1]
    matrix = lr.coefficientMatrix.toArray()
    rows = []
    for k, intercept in enumerate(lr.interceptVector.toArray().tolist()):
        rows.append((float(k), None, float(intercept)))
        for j, value in enumerate(matrix[k].tolist()):
            if value != 0.0:
                rows.append((float(k), j, float(value)))
    schema = T.StructType([T.StructField("class_label", T.DoubleType()),
                           T.StructField("feature", T.IntegerType()),
                           T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


# Hashed baseline -----------------------------------------------------------------------

def _baseline_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = labelled_rows(spark, tables_dir).withColumn("text", F.coalesce("text", F.lit("")))
    return keyed_split(rows, BASELINE_WEIGHTS, SPLIT_SEED, split_keys(), list(BASELINE_SIDES))


def _baseline_scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
    labels = baseline_labels(model)
    positive = [i for i, label in enumerate(labels) if int(label) == POSITIVE]
    scored = model.transform(rows)
    probability = (class_probability("probability", positive[0]) if positive
                   else F.lit(0.0))
    return scored.select("post_id", "polarity", "target",
                         F.col("predicted_label").cast("double").alias("prediction"),
                         probability.alias("probability_positive"))


def baseline_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the baseline fitted on this corpus's train side is saved."""
    return stable_dir(spark, HASHED, MODEL_FORMAT, _corpus_identity(spark, tables_dir))


def fit_baseline(spark: SparkSession, tables_dir: str, refit: bool = False):
    """The baseline fitted on the 98% train side and the split rows. A baseline saved for
    this corpus is loaded unless ``refit``; a fresh fit is saved for later reports."""
    split = _baseline_split(spark, tables_dir)
    path = baseline_model_path(spark, tables_dir)
    if not refit and model_exists(spark, path):
        return load_model(path), split
    split = stored(split, "baseline-split")
    model = fit_hashed_model(split.where(F.col("split") == "train"))
    _save_as_newest(spark, tables_dir, HASHED, model, path)
    return model, split


def train_hashed_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the baseline on the 98% train side; report split sizes and validation
    accuracy and ROC-AUC."""
    n_rows = read_table(spark, tables_dir, "labelled_posts", ["post_id"]).count()
    model, split = fit_baseline(spark, tables_dir, refit=True)
    counts = split.agg(F.count(F.lit(1)).alias("n_labelled"),
                       *[F.count_if(F.col("split") == s).alias(f"n_{s}")
                         for s in BASELINE_SIDES]).first()
    scored = _baseline_scored(model, split.where(F.col("split") == "validation"))
    accuracy = scored.agg(accuracy_expr(F.col("target"), F.col("prediction"))).first()[0]
    _, _, auc = roc_auc(scored, "probability_positive", F.col("target") == POSITIVE, 0)
    schema = T.StructType([T.StructField(c, T.LongType()) for c in
                           ("n_rows", "n_labelled", "n_train", "n_validation", "n_test")]
                          + [T.StructField("accuracy", T.DoubleType()),
                             T.StructField("roc_auc", T.DoubleType())])
    return spark.createDataFrame([(n_rows, counts["n_labelled"], counts["n_train"],
                                   counts["n_validation"], counts["n_test"], accuracy, auc)],
                                 schema)


def baseline_validation_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The baseline's validation rows: post_id, polarity, prediction,
    probability_positive."""
    model, split = fit_baseline(spark, tables_dir)
    scored = _baseline_scored(model, split.where(F.col("split") == "validation"))
    return scored.select("post_id", "polarity", "prediction", "probability_positive")


def baseline_lr_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The baseline's non-zero coefficients by hashed slot, and its intercept (slot
    null): slot, coefficient."""
    model, _ = fit_baseline(spark, tables_dir)
    return hashed_coefficients(spark, model)


def hashed_coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The same for any fitted baseline. Spark keeps few coefficients as a sparse vector and many
    as a dense one."""
    lr = model.stages[4]
    rows = [(None, float(lr.intercept))]
    rows += [(i, v) for i, v in enumerate(lr.coefficients.toArray().tolist()) if v != 0.0]
    schema = T.StructType([T.StructField("slot", T.IntegerType()),
                           T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def compare_baseline_and_ngram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both models fitted on the same 80% train rows, compared on the same test rows."""
    split = stored(training_split(spark, tables_dir), "training-split").withColumn(
        "text", F.coalesce("text", F.lit("")))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    counts = split.agg(F.count_if(F.col("split") == "train").alias("n_train"),
                       F.count_if(F.col("split") == "test").alias("n_test")).first()
    hashed = fit_hashed_model(train)
    hashed_scored = _baseline_scored(hashed, test)
    hashed_acc = hashed_scored.agg(accuracy_expr(F.col("target"), F.col("prediction"))).first()[0]
    ngram = saved_ngram_model(spark, tables_dir, holdout=True)
    ngram_scored = ngram.transform(_cleaned(test))
    ngram_acc = ngram_scored.agg(accuracy_expr(F.col("target"), F.col("prediction"))).first()[0]
    schema = T.StructType([T.StructField("model", T.StringType()),
                           T.StructField("n_train", T.LongType()),
                           T.StructField("n_test", T.LongType()),
                           T.StructField("accuracy", T.DoubleType())])
    return spark.createDataFrame([
        ("hashed", counts["n_train"], counts["n_test"], hashed_acc),
        ("ngram", counts["n_train"], counts["n_test"], ngram_acc)], schema)


def model_save_load_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the all-rows model, save it, reload it from storage and score every comment
    with both: n_scored, n_equal, max_probability_diff."""
    fitted = fit_ngram_model(_cleaned(labelled_rows(spark, tables_dir))).model
    path = fresh_dir(spark, "roundtrip-model")
    save_model(fitted, path)
    reloaded = load_model(path)
    rows = read_table(spark, tables_dir, "comment_rows", ["text"]).select(
        clean_full("text").alias("text"))
    first = fitted.transform(rows).select(
        "text", F.col("prediction").alias("p1"),
        F.col("probability").alias("prob1"))
    both = reloaded.transform(first).select(
        "p1", "prediction", vector_to_array("prob1").alias("a"),
        vector_to_array("probability").alias("b"))
    diff = F.array_max(F.transform(F.arrays_zip("a", "b"),
                                   lambda e: F.abs(e["a"] - e["b"])))
    return both.agg(F.count(F.lit(1)).alias("n_scored"),
                    F.count_if(F.col("p1") == F.col("prediction")).alias("n_equal"),
                    F.coalesce(F.max(diff), F.lit(0.0)).alias("max_probability_diff"))
