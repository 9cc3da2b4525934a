"""Comment and result CSV files.

One dialect for reading and writing: comma-separated, a header row, fields quoted only
where needed, an inner quote doubled, line breaks kept inside quoted fields, leading
and trailing blanks kept. Files are written by the executors as folders of part files;
nothing passes through the driver.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

COMMENTS_FILE_SCHEMA = T.StructType([
    T.StructField("index", T.LongType(), True),
    T.StructField("text", T.StringType(), True),
    T.StructField("target", T.IntegerType(), True),
])


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with a folder of CSV part files (one folder per partition value
    when ``partition_by`` is given)."""
    writer = df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let each task list many folders. By default every folder of results is a task of its own,
    which takes longer than reading the files."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def _first_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The header line of each file: file_path, header. Files without any line are left out."""
    with few_listing_tasks(spark):
        lines = spark.read.text(paths)
    lines = lines.select("value", "_metadata.file_path", "_metadata.file_block_start")
    # One task reads the start of a file, in order, so the first line it meets is the header.
    return lines.where("file_block_start = 0").groupBy("file_path").agg(F.first("value").alias("header"))


def _files_with(spark: SparkSession, paths: list[str], header: str) -> list[str]:
    """The files that start with a header line, as paths that Spark reads literally."""
    found = _first_lines(spark, paths).where(F.col("header") == header)
    files = [unquote(row.file_path) for row in found.collect()]
    return [re.sub(r"([\\*?{}\[\]])", r"\\\1", file) for file in files]


def _file_schema(header: str, wanted: T.StructType, example: str) -> tuple[T.StructType, list[str]]:
    """The schema of files with this header, and the wanted columns that their folders name.

    Columns that nobody asked for are text. Names are numbered, as a header may repeat one; the
    first column of a name counts.
    """
    names = next(csv.reader([header.removeprefix("\ufeff")]), [])
    folders = [f.name for f in wanted.fields if f.name not in names and f"/{f.name}=" in unquote(example)]
    missing = [f.name for f in wanted.fields if f.name not in names and f.name not in folders]
    if missing:
        raise ValueError(f"{unquote(example)} has no column {', '.join(missing)}")
    kinds = {names.index(f.name): f for f in wanted.fields if f.name in names}
    return T.StructType([kinds.get(i, T.StructField(f"_unused_{i}", T.StringType()))
                         for i in range(len(names))] + [wanted[name] for name in folders]), folders


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
             keep: Sequence[Column] = ()) -> DataFrame:
    """Read the columns of a declared schema from CSV files, and ``keep`` columns of metadata.

    Each file's columns are found by its own header, so their order doesn't matter and others are
    ignored. A column can also be named by the files' folders (``name=value``). A missing column
    fails the job, as does a missing path.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    headers = _first_lines(spark, paths).groupBy("header").agg(F.min("file_path")).collect()
    tables = []
    for header, example in headers:
        found, folders = _file_schema(header, schema, example)
        reader = spark.read.options(**CSV_READ_OPTIONS).schema(found)
        files = paths
        if len(headers) > 1:
            files = _files_with(spark, paths, header)
            if folders:
                reader = reader.option("basePath", unquote(example).split(f"/{folders[0]}=")[0])
        with few_listing_tasks(spark):
            tables.append(reader.csv(files).select(*schema.names, *keep))
    if not tables:
        # No file has a line.
        return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(paths).select(
            *schema.names, *keep)
    return reduce(DataFrame.unionByName, tables)


def write_comments_csv(comments: DataFrame, path: str, extra: Sequence[str] = ("response_id",),
                       partition_by: Sequence[str] = (),
                       order_by: Sequence[str] | None = None) -> None:
    """Write comments with header index,text,target (then ``extra`` columns).

    ``comments`` has row_index, text, target. Each task writes its rows sorted by
    ``order_by`` (default: partition columns, then extra columns, then index), so a
    file reads top to bottom in that order.
    """
    cols = [F.col("row_index").alias("index"), "text", "target", *extra, *partition_by]
    out = comments.select(*cols)
    order = list(order_by) if order_by is not None else [*partition_by, *extra, "index"]
    write_csv(out.sortWithinPartitions(*order), path, partition_by)


def read_comments_csv(spark: SparkSession, paths: str | Sequence[str],
                      extra: Sequence[T.StructField] = ()) -> DataFrame:
    """Read comment files: file_name, row_index, text, target (plus ``extra`` columns).

    ``file_name`` is the name of the file each record came from; a folder of part files, as Spark
    writes them, counts as one file and has the folder's name. An empty field reads as null.
    """
    schema = T.StructType([*COMMENTS_FILE_SCHEMA.fields, *extra])
    # The path is a URI, in which a plus sign stands for itself.
    names = F.split(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")), "/")
    place = F.when(F.element_at(names, -1).startswith("part-"), -2).otherwise(-1)
    name = F.url_decode(F.element_at(names, place))
    df = read_csv(spark, paths, schema, [name.alias("file_name")])
    return df.select("file_name", F.col("index").alias("row_index"), "text", "target",
                     *[f.name for f in extra])
