"""The labelled training corpus: raw posts with a string label as landed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsentiment.sources.tables import read_table

# An optionally signed decimal integer literal, the only usable label text.
INTEGER_LITERAL = r"^[+-]?[0-9]+\z"


def integer_label(polarity: Column | str) -> Column:
    """The label as an integer, or null when it is not an integer literal ('4.0', '',
    'neg' and null all give null)."""
    p = F.col(polarity) if isinstance(polarity, str) else polarity
    return F.when(p.rlike(INTEGER_LITERAL), p.try_cast("int"))


def load_labelled_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """post_id, text (as stored), target (integer label or null); nothing is cleaned."""
    posts = read_table(spark, tables_dir, "labelled_posts", ["post_id", "polarity", "text"])
    return posts.select("post_id", "text", integer_label("polarity").alias("target"))


def labelled_rows(spark: SparkSession, tables_dir: str, before: datetime | None = None
                  ) -> DataFrame:
    """Rows usable for training: post_id, polarity, text, target (never null); with
    ``before``, only those created earlier."""
    posts = read_table(spark, tables_dir, "labelled_posts")
    if before is not None:
        posts = posts.where(F.col("created_at") < F.lit(before))
    return (posts.select("post_id", "polarity", "text")
            .where(F.col("polarity").isNotNull())
            .withColumn("target", integer_label("polarity")).where(F.col("target").isNotNull()))


def bad_label_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose label cannot be used: post_id, polarity, user_name."""
    posts = read_table(spark, tables_dir, "labelled_posts", ["post_id", "polarity", "user_name"])
    return posts.where(integer_label("polarity").isNull())


# The raw corpus as a headerless CSV file: label, id, date, query, user, text.
RAW_CORPUS_CSV_SCHEMA = T.StructType([
    T.StructField("polarity", T.StringType(), True),
    T.StructField("post_id", T.StringType(), True),
    T.StructField("date", T.StringType(), True),
    T.StructField("query", T.StringType(), True),
    T.StructField("user_name", T.StringType(), True),
    T.StructField("text", T.StringType(), True),
])


def read_labelled_csv(spark: SparkSession, paths: str | list[str],
                      encoding: str = "UTF-8", multi_line: bool = False) -> DataFrame:
    """Read a headerless six-field corpus CSV into (post_id, text, polarity, target).

    Every field is read as text with a declared schema; the label is then parsed like the
    Parquet corpus's. ``multi_line`` allows line breaks inside quoted fields, at the cost
    of reading each file in one piece.
    """
    df = (spark.read.schema(RAW_CORPUS_CSV_SCHEMA)
          .options(header="false", quote='"', escape='"', encoding=encoding,
                   multiLine=str(multi_line).lower(), mode="PERMISSIVE")
          .csv(paths))
    return df.select(F.col("post_id").try_cast("bigint").alias("post_id"), "text",
                     "polarity", integer_label("polarity").alias("target"))
