"""Declared schemas of the input tables and a reader that enforces them.

Every table is read with its declared schema, never with type inference, and only the
columns a job asks for are read (the Parquet scan prunes the rest).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LABELLED_POSTS = T.StructType([
    T.StructField("post_id", T.LongType(), True),
    T.StructField("polarity", T.StringType(), True),
    T.StructField("created_at", T.TimestampType(), True),
    T.StructField("user_name", T.StringType(), True),
    T.StructField("text", T.StringType(), True),
])

SEARCH_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType(), True),
    T.StructField("request_id", T.LongType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
    T.StructField("payload", T.StringType(), True),
])

THREAD_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType(), True),
    T.StructField("request_id", T.LongType(), True),
    T.StructField("video_id", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
    T.StructField("payload", T.StringType(), True),
])

COMMENT_ROWS = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("row_index", T.LongType(), True),
    T.StructField("text", T.StringType(), True),
    T.StructField("target", T.IntegerType(), True),
])

FETCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("platform", T.StringType(), True),
    T.StructField("query_text", T.StringType(), True),
    T.StructField("max_results", T.IntegerType(), True),
    T.StructField("created_at", T.TimestampType(), True),
    T.StructField("active", T.BooleanType(), True),
])

COMMENT_LABELS = T.StructType([
    T.StructField("label_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("row_index", T.LongType(), True),
    T.StructField("polarity", T.StringType(), True),
    T.StructField("annotator", T.StringType(), True),
    T.StructField("labelled_at", T.TimestampType(), True),
])

SCHEMAS = {
    "labelled_posts": LABELLED_POSTS,
    "search_responses": SEARCH_RESPONSES,
    "thread_responses": THREAD_RESPONSES,
    "comment_rows": COMMENT_ROWS,
    "comment_labels": COMMENT_LABELS,
    "fetch_requests": FETCH_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one table with its declared schema, keeping only ``columns`` if given.

    The column selection reaches the Parquet scan, so other columns are never read.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
