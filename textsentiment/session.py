"""Session-level helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this library runs well with; applied by ``recommended_session``
# and documented in the README for cluster deployments.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def recommended_session(master: str = "local[*]", app_name: str = "textsentiment",
                        shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or get) a session with the recommended settings.

    On a cluster, ``master`` is normally supplied by ``spark-submit`` and
    ``spark.checkpoint.dir`` must name a folder on shared storage.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, models and streaming checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the one set on
    the SparkContext). When neither is set, a session on one machine gets a fresh local
    folder; on a cluster that is an error, as its machines do not share local folders.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if not base:
        base = context_dir
    if not base:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise ValueError("set spark.checkpoint.dir to a folder that the cluster shares")
        base = tempfile.mkdtemp(prefix="textsentiment-")
    if not context_dir:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, named for its purpose."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows that several steps read to the shared folder, and read them from there."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stable_dir(spark: SparkSession, purpose: str, *identity: str) -> str:
    """A folder under the shared folder that is the same for the same identity.

    Used to find a model saved by an earlier job on the same input.
    """
    digest = hashlib.sha1("\x00".join(identity).encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/{purpose}-{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def input_identity(spark: SparkSession, path: str) -> str:
    """A string that changes when the files under ``path`` change: total length, file
    count and modification time, read from the file system's metadata only."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    return (f"{fs.makeQualified(hadoop_path).toString()}:{summary.getLength()}:"
            f"{summary.getFileCount()}:{status.getModificationTime()}")
