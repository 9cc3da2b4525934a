"""Intermediate tables, and readers of the corpus tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsentiment.session import fresh_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete each query's shuffle files when the query ends.

    Only for queries whose result is written to storage: their shuffles are never read
    again, and a large job would otherwise hold several copies of its input on disk.
    """
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)


def stored(df: DataFrame, purpose: str, codec: str = "zstd") -> DataFrame:
    """Write `df` as Parquet under the shared folder and read it back.

    Later steps read the files, so the work before them is done once and a lost executor
    costs only its own tasks.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    with shuffles_dropped(spark):
        df.write.option("compression", codec).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_corpus(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """One corpus table, reading only the named columns."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(*columns)


def numbered_by_place(df: DataFrame, name: str) -> DataFrame:
    """`df`, read from Parquet files, with a column that numbers its rows by file and by place in
    the file. The numbers are the same at each reading, however the files are dealt to tasks.

    The only table that is made holds one row for each file, as the file listing does.
    """
    place, path = df.metadataColumn("_metadata"), free_name(df, "file_path_of_row")
    files = stored(df.select(place["file_path"].alias(path)).distinct().withColumn(
        name, F.row_number().over(Window.orderBy(path)) - 1), "files")
    at = free_name(df, "place_of_row")
    placed = df.withColumns({path: place["file_path"], at: place["row_index"]})
    return placed.join(files, path).withColumn(
        name, F.shiftleft(F.col(name).cast("long"), 40) + F.col(at)).drop(path, at)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until the table has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def same_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of `like`, in its order."""
    return df.select(*[f"`{column}`" for column in like.columns])
