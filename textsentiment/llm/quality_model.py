"""Score text quality with gradient-boosted trees over document statistics.

Spark ML fits the trees on binned statistics of labelled documents. The fitted trees are then
laid out as arrays, each tree a complete binary tree, and whole batches of documents walk down
all trees at once in numpy. Only the statistics travel to Python, never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from textsentiment.llm.statistics import (bind, count_of, duplicate_lines,
                                          repeated_window_words, words)
from textsentiment.llm.storage import free_name, read_corpus, stored
from textsentiment.session import fresh_dir

LABELLED_ROWS = 40_000
KEEP_SCORE = 0.7
TREES = 12
DEPTH = 3


def features(text: Column) -> Column:
    """The statistics of a whole text as an array of doubles; a null text counts as empty."""
    whole = F.coalesce(text, F.lit(""))

    def of(found: Column) -> Column:
        n_words = F.greatest(F.size(found), F.lit(1))
        values = [
            F.log1p(F.size(found)),
            F.length(F.array_join(found, "")) / n_words,
            F.size(F.array_distinct(found)) / n_words,
            repeated_window_words(found) / n_words,
            duplicate_lines(whole) / n_words,
            count_of(whole, r"[#*$%&|<>!?]") / n_words,
            count_of(whole, r"[A-Z]") / n_words,
        ]
        return F.array(*[value.cast("double") for value in values])

    return bind(words(text), of)


@dataclass
class TreeArrays:
    """Trees as arrays (tree, node); node n's children are 2n + 1 and 2n + 2.

    A row goes right where its feature exceeds the threshold. A leaf above the last level
    passes its value down its left children, with a threshold that nothing exceeds.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int

    def scores(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros((len(rows), len(self.feature)), np.int64)
        tree, line = np.arange(len(self.feature)), np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            right = rows[line, self.feature[tree, node]] > self.threshold[tree, node]
            node = 2 * node + 1 + right
        margin = self.value[tree, node].sum(axis=1)
        return 1 / (1 + np.exp(-2 * margin))


def constant_model(score: float) -> TreeArrays:
    """A model that gives every text the same score, strictly between 0 and 1."""
    return TreeArrays(np.zeros((1, 1), np.int64), np.full((1, 1), np.inf),
                      np.full((1, 1), np.log(score / (1 - score)) / 2), 0)


def flatten(spark: SparkSession, path: str, weights: list[float], depth: int) -> TreeArrays:
    """Arrays of a saved tree ensemble. Its size depends on the model's settings alone."""
    size = 2 ** (depth + 1) - 1
    model = TreeArrays(np.zeros((len(weights), size), np.int64),
                       np.full((len(weights), size), np.inf), np.zeros((len(weights), size)), depth)
    nodes = {(row.treeID, row.nodeData.id): row.nodeData
             for row in spark.read.parquet(f"{path}/data").collect()}
    for tree, weight in enumerate(weights):
        places = [(0, nodes[tree, 0])]
        while places:
            at, node = places.pop()
            model.value[tree, at] = weight * node.prediction
            if 2 * at + 2 >= size:
                continue
            if node.leftChild < 0:
                places.append((2 * at + 1, node))
                continue
            model.feature[tree, at] = node.split.featureIndex
            model.threshold[tree, at] = node.split.leftCategoriesOrThreshold[0]
            places += [(2 * at + 1, nodes[tree, node.leftChild]),
                       (2 * at + 2, nodes[tree, node.rightChild])]
    return model


def training_rows(documents: DataFrame, labels: DataFrame, most_rows: int) -> DataFrame:
    """(features, label) of at most `most_rows` labelled documents, chosen by a hash of the
    doc_id. A doc_id with several labels counts as good if most of them say so; null labels
    and null doc_ids are ignored, as are labels without a document."""
    one = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
           .agg((F.avg("quality") >= 0.5).cast("double").alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    # At most `most_rows` rows of 16 bytes.
    return documents.select("doc_id", "text").join(F.broadcast(one), "doc_id").select(
        features(F.col("text")).alias("features"), "label")


def fit_quality(documents: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS
                ) -> TreeArrays:
    """Fit the trees on labelled documents (doc_id, text) and labels (doc_id, quality 0 or 1).

    If the labels do not hold both classes, every text gets the same score: 0.99, 0.01, or
    0.5 without any label.
    """
    spark = documents.sparkSession
    rows = stored(training_rows(documents, labels, most_rows), "quality-features")
    classes = [row.label for row in rows.select("label").distinct().collect()]
    if len(classes) < 2:
        return constant_model({0.0: 0.01, 1.0: 0.99}[classes[0]] if classes else 0.5)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=64, stepSize=0.3, seed=1,
                          featuresCol="vector")
    model = trees.fit(rows.select(array_to_vector("features").alias("vector"), "label"))
    path = fresh_dir(spark, "quality-trees")
    model.write().save(path)
    return flatten(spark, path, model.treeWeights, DEPTH)


def scored(rows: DataFrame, statistics: str, model: TreeArrays, score: str) -> DataFrame:
    """`rows` with its column of statistics replaced by a score from 0 to 1, the last column;
    higher means label 1 is likelier. Other columns pass through unchanged."""
    place = rows.columns.index(statistics)
    kept = [field for field in rows.schema.fields if field.name != statistics]
    schema = StructType([*kept, StructField(score, DoubleType())])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(place).flatten().to_numpy(zero_copy_only=False)
            found = model.scores(values.reshape(len(batch), -1)) if len(batch) else []
            columns = [column for i, column in enumerate(batch.columns) if i != place]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.float64())],
                                             schema.names)

    return rows.mapInArrow(score_batches, schema)


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `documents` that score KEEP_SCORE or more, with all their columns.

    `documents` needs doc_id and text. A null or empty text is scored as a text without words.
    """
    model = fit_quality(documents, labels)
    statistics, score = free_name(documents, "statistics"), free_name(documents, "quality_score")
    rows = scored(documents.withColumn(statistics, features(F.col("text"))), statistics, model,
                  score)
    return rows.where(F.col(score) >= KEEP_SCORE).drop(score)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's labels are kept for measuring; a null doc_id is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, by a model that never saw the held-out labels."""
    documents = read_corpus(spark, tables_dir, "documents", "doc_id", "text")
    labels = read_corpus(spark, tables_dir, "labels", "doc_id", "quality").where(~held_out())
    rows = documents.select("doc_id", held_out().alias("held_out"),
                            features(F.col("text")).alias("statistics"))
    return scored(rows, "statistics", fit_quality(documents, labels), "score").withColumn(
        "predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
