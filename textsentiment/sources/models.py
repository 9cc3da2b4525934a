"""Saving and loading fitted models on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from textsentiment.session import path_exists

HISTORY_SCHEMA = "version long, previous long, path string"


def save_model(model: PipelineModel, path: str) -> None:
    """Persist every fitted stage, overwriting ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Restore a fitted model from storage."""
    return PipelineModel.load(path)


def record_model(spark: SparkSession, history_dir: str, path: str) -> None:
    """Note a saved model as the newest of a history. Models noted before stay where they are.

    The history is a small table: version (from 1), previous (null for the first), path. A model
    saved again over the newest one replaced it, so nothing is noted.
    """
    newest = None
    if path_exists(spark, history_dir):
        newest = spark.read.schema(HISTORY_SCHEMA).parquet(history_dir).orderBy(
            F.desc("version")).first()
    if newest and newest["path"] == path:
        return
    last = newest["version"] if newest else None
    spark.createDataFrame([((last or 0) + 1, last, path)], HISTORY_SCHEMA).write.mode(
        "append").parquet(history_dir)


def last_two_models(spark: SparkSession, history_dir: str
                    ) -> tuple[PipelineModel, PipelineModel]:
    """The previous and the current model of a history, loaded from storage."""
    history = spark.read.schema(HISTORY_SCHEMA).parquet(history_dir)
    rows = history.orderBy(F.desc("version")).limit(2).collect()
    if len(rows) < 2:
        raise ValueError(f"{history_dir} has no previous model")
    return load_model(rows[1]["path"]), load_model(rows[0]["path"])


def model_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/metadata")
