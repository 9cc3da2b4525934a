"""Ingestion jobs: stored API responses to comment tables, checks and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsentiment.operators.merge import merge_into, read_merged
from textsentiment.operators.ranking import positional_index
from textsentiment.plans.sqltext import CLEAN_SOCIAL, sql
from textsentiment.session import fresh_dir
from textsentiment.sources.csv import read_comments_csv, read_csv, write_comments_csv
from textsentiment.sources.responses import (SEARCH, THREADS, PayloadShape,
                                             comment_rows_from_responses, distinct_responses,
                                             extract_texts, payload_failures, read_responses,
                                             without_payload)
from textsentiment.sources.tables import read_table

_RESPONSE_COLUMNS = ["response_id", "request_id", "fetched_at", "landed_at", "payload"]


def responses(spark: SparkSession, tables_dir: str, shape: PayloadShape,
              *fields: str) -> DataFrame:
    """Distinct responses of one platform with the named fields of their payloads. The
    payloads themselves are not shuffled."""
    cols = [*_RESPONSE_COLUMNS, *shape.extra_columns]
    return distinct_responses(without_payload(
        read_responses(spark, tables_dir, shape, cols), shape, fields))


def extract_search_payload_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text of every element of each search response's data array, in order."""
    return extract_texts(responses(spark, tables_dir, SEARCH, "texts"), SEARCH)


def extract_thread_payload_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw top-level comment text of every item of each thread response, in order."""
    return extract_texts(responses(spark, tables_dir, THREADS, "texts"), THREADS)


def platform_comments(spark: SparkSession, tables_dir: str, shape: PayloadShape,
                      keep=()) -> DataFrame:
    """Cleaned comments of one platform: response_id, keep..., row_index, text, target."""
    return comment_rows_from_responses(
        responses(spark, tables_dir, shape, "texts"), shape, keep)


def ingest_platform(spark: SparkSession, tables_dir: str, shape: PayloadShape,
                    out_dir: str | None = None) -> DataFrame:
    """Ingest one platform: quarantine invalid payloads, store the comments as a table
    and as CSV (header index,text,target,response_id), and return the stored table."""
    out_dir = out_dir or fresh_dir(spark, f"ingest-{shape.platform}")
    distinct = responses(spark, tables_dir, shape, "texts", "reason")
    payload_failures(distinct, shape).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    comments = comment_rows_from_responses(distinct, shape, shape.extra_columns)
    comments.write.mode("overwrite").parquet(f"{out_dir}/comments")
    stored = comments.sparkSession.read.parquet(f"{out_dir}/comments")
    write_comments_csv(stored, f"{out_dir}/csv", extra=("response_id",))
    return stored


def ingest_search_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search responses to comments: response_id, row_index, text, target."""
    return ingest_platform(spark, tables_dir, SEARCH).select(
        "response_id", "row_index", "text", "target")


def ingest_thread_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thread responses to comments: response_id, video_id, row_index, text, target."""
    return ingest_platform(spark, tables_dir, THREADS).select(
        "response_id", "video_id", "row_index", "text", "target")


def all_platform_comments(spark: SparkSession, tables_dir: str, with_times: bool = False
                          ) -> DataFrame:
    """Both platforms' comments in one table, marked by source."""
    extra = ["fetched_at"] if with_times else []
    search = platform_comments(spark, tables_dir, SEARCH, ["request_id", *extra]).select(
        F.lit("search").alias("source"), "response_id", "request_id",
        F.lit(None).cast("string").alias("video_id"), "row_index", "text", "target", *extra)
    threads = platform_comments(spark, tables_dir, THREADS,
                                ["request_id", "video_id", *extra]).select(
        F.lit("threads").alias("source"), "response_id", "request_id", "video_id",
        "row_index", "text", "target", *extra)
    return search.unionByName(threads)


def ingest_all_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One comments table from both platforms: source, response_id, request_id,
    video_id, row_index, text, target."""
    return all_platform_comments(spark, tables_dir)


def validate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored payload that cannot be ingested, with the reason, written to a
    quarantine table: platform, response_id, reason."""
    failures = None
    for shape in (SEARCH, THREADS):
        part = payload_failures(responses(spark, tables_dir, shape, "reason"), shape)
        failures = part if failures is None else failures.unionByName(part)
    target = fresh_dir(spark, "quarantine-payloads")
    failures.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def response_next_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The paging token of every stored response ('' when missing): platform,
    response_id, next_token."""
    out = None
    for shape in (SEARCH, THREADS):
        part = responses(spark, tables_dir, shape, "next_token").select(
            F.lit(shape.platform).alias("platform"), "response_id", "next_token")
        out = part if out is None else out.unionByName(part)
    return out


def response_summary(distinct: DataFrame, shape: PayloadShape) -> DataFrame:
    """One row per response: platform, response_id, request_id, fetched_at, landed_at,
    n_comments, invalid (1 when the payload cannot be ingested)."""
    return distinct.select(
        F.lit(shape.platform).alias("platform"), "response_id", "request_id", "fetched_at",
        "landed_at", "n_comments",
        F.when(F.col("reason").isNotNull(), 1).otherwise(0).alias("invalid"))


def request_fetch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch request: responses stored, comments extracted, unusable payloads and
    the fetch time range."""
    per_response = None
    for shape in (SEARCH, THREADS):
        part = response_summary(
            responses(spark, tables_dir, shape, "n_comments", "reason"), shape)
        per_response = part if per_response is None else per_response.unionByName(part)
    per_request = (per_response.where(F.col("request_id").isNotNull())
                   .groupBy("request_id", "platform")
                   .agg(F.count(F.lit(1)).alias("n_responses"),
                        F.sum("n_comments").alias("n_comments"),
                        F.sum("invalid").cast("bigint").alias("n_invalid"),
                        F.min("fetched_at").alias("first_fetched_at"),
                        F.max("fetched_at").alias("last_fetched_at")))
    requests = read_table(spark, tables_dir, "fetch_requests", ["request_id", "platform"])
    joined = requests.join(per_request, ["request_id", "platform"], "left")
    return joined.select(
        "request_id", "platform",
        F.coalesce("n_responses", F.lit(0)).cast("bigint").alias("n_responses"),
        F.coalesce("n_comments", F.lit(0)).cast("bigint").alias("n_comments"),
        F.coalesce("n_invalid", F.lit(0)).cast("bigint").alias("n_invalid"),
        "first_fetched_at", "last_fetched_at")


def comment_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of cleaned comment length per
    platform (rank error at most 1/10000 of the count)."""
    comments = all_platform_comments(spark, tables_dir)
    q = F.percentile_approx(F.length("text"), [0.5, 0.9, 0.99], 10000)
    agg = comments.groupBy(F.col("source").alias("platform")).agg(
        F.count(F.lit(1)).alias("n_comments"), q.alias("q"))
    return agg.select("platform", "n_comments", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"),
                      F.col("q")[2].cast("int").alias("p99"))


_EXPORT_EXTRA = [T.StructField("response_id", T.LongType(), True)]


def export_comments_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the thread comments as CSV and read them back with the same dialect:
    response_id, row_index, text, target."""
    out_dir = fresh_dir(spark, "export-comments")
    comments = platform_comments(spark, tables_dir, THREADS)
    write_comments_csv(comments, out_dir, extra=("response_id",))
    back = read_comments_csv(spark, out_dir, _EXPORT_EXTRA)
    return back.select("response_id", "row_index",
                       F.coalesce("text", F.lit("")).alias("text"), "target")


def write_comments_by_request(spark: SparkSession, tables_dir: str) -> str:
    """Write one comments CSV folder per fetch request, ready for scoring; returns the folder
    that holds them. Comments are numbered within the request by (fetched_at, response_id,
    row_index)."""
    comments = all_platform_comments(spark, tables_dir, with_times=True)
    requests = read_table(spark, tables_dir, "fetch_requests", ["request_id"])
    kept = comments.join(requests, "request_id", "left_semi")
    numbered = positional_index(kept, ["request_id"],
                                ["fetched_at", "response_id", "row_index"], "index")
    out_dir = fresh_dir(spark, "export-by-request")
    write_comments_csv(numbered.select("request_id", F.col("index").alias("row_index"),
                                       "text", "target", "response_id"),
                       out_dir, extra=("response_id",), partition_by=("request_id",),
                       order_by=("request_id", "index"))
    return out_dir


def export_comments_by_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One comments CSV folder per fetch request; returns the files read back."""
    out_dir = write_comments_by_request(spark, tables_dir)
    schema = T.StructType([T.StructField("index", T.LongType()),
                           T.StructField("text", T.StringType()),
                           T.StructField("target", T.IntegerType()),
                           T.StructField("response_id", T.LongType()),
                           T.StructField("request_id", T.LongType())])
    back = read_csv(spark, out_dir, schema)
    # Within a request a response's comments are consecutive and complete, so the
    # position inside the response is the offset from the response's first index.
    first = back.groupBy("request_id", "response_id").agg(F.min("index").alias("_first"))
    return (back.join(first, ["request_id", "response_id"])
            .select("request_id", "index", "response_id",
                    (F.col("index") - F.col("_first")).alias("row_index"),
                    F.coalesce("text", F.lit("")).alias("text"), "target"))


# Reference SQL -------------------------------------------------------------------------

def _extract_sql(table: str, array_key: str, text_path: str) -> str:
    return (
        "SELECT response_id, CAST(pos - 1 AS BIGINT) AS pos, "
        f"coalesce(json_extract_string(arr[pos], '{text_path}'), '') AS text FROM ("
        "SELECT response_id, arr, unnest(generate_series(1, len(arr))) AS pos FROM ("
        f"SELECT response_id, json_extract(payload, '$.{array_key}')::JSON[] AS arr FROM ("
        f"SELECT response_id, first(payload ORDER BY landed_at, payload) AS payload "
        f"FROM {table} GROUP BY response_id) WHERE json_valid(payload) "
        f"AND json_type(payload, '$.{array_key}') = 'ARRAY'))"
    )


EXTRACT_SEARCH_PAYLOAD_TEXTS_SQL = _extract_sql("search_responses", "data", "$.text")
EXTRACT_THREAD_PAYLOAD_TEXTS_SQL = _extract_sql(
    "thread_responses", "items", "$.snippet.topLevelComment.snippet.textOriginal")

INGEST_SEARCH_COMMENTS_SQL = (
    f"SELECT response_id, pos AS row_index, {sql(CLEAN_SOCIAL, 'text')} AS text, "
    f"CAST(0 AS INTEGER) AS target FROM ({EXTRACT_SEARCH_PAYLOAD_TEXTS_SQL})"
)

INGEST_THREAD_COMMENTS_SQL = (
    f"SELECT e.response_id, v.video_id, e.pos AS row_index, {sql(CLEAN_SOCIAL, 'e.text')} "
    f"AS text, CAST(0 AS INTEGER) AS target FROM ({EXTRACT_THREAD_PAYLOAD_TEXTS_SQL}) e "
    "JOIN (SELECT response_id, first(video_id ORDER BY landed_at, payload) AS video_id "
    "FROM thread_responses GROUP BY response_id) v ON e.response_id = v.response_id"
)

INGEST_ALL_PLATFORMS_SQL = (
    "SELECT 'search' AS source, c.response_id, r.request_id, CAST(NULL AS VARCHAR) AS video_id, "
    f"c.row_index, c.text, c.target FROM ({INGEST_SEARCH_COMMENTS_SQL}) c JOIN ("
    "SELECT response_id, first(request_id ORDER BY landed_at, payload) AS request_id "
    "FROM search_responses GROUP BY response_id) r ON c.response_id = r.response_id "
    "UNION ALL SELECT 'threads', c.response_id, r.request_id, c.video_id, c.row_index, c.text, "
    f"c.target FROM ({INGEST_THREAD_COMMENTS_SQL}) c JOIN ("
    "SELECT response_id, first(request_id ORDER BY landed_at, payload) AS request_id "
    "FROM thread_responses GROUP BY response_id) r ON c.response_id = r.response_id"
)


def _failures_sql(platform: str, table: str, array_key: str) -> str:
    return (
        f"SELECT '{platform}' AS platform, response_id, CASE WHEN NOT json_valid(payload) "
        f"THEN 'invalid_json' ELSE 'no_array' END AS reason FROM (SELECT response_id, "
        f"first(payload ORDER BY landed_at, payload) AS payload FROM {table} "
        "GROUP BY response_id) WHERE NOT json_valid(payload) OR "
        f"coalesce(json_type(payload, '$.{array_key}'), '') <> 'ARRAY'"
    )


VALIDATE_PAYLOADS_SQL = (_failures_sql("search", "search_responses", "data") + " UNION ALL "
                         + _failures_sql("threads", "thread_responses", "items"))

def _next_token_sql(platform: str, table: str, path: str) -> str:
    return (
        f"SELECT '{platform}' AS platform, response_id, coalesce(CASE WHEN json_valid(payload) "
        f"THEN json_extract_string(payload, '{path}') END, '') AS next_token FROM ("
        "SELECT response_id, first(payload ORDER BY landed_at, payload) AS payload "
        f"FROM {table} GROUP BY response_id)"
    )


RESPONSE_NEXT_TOKENS_SQL = (_next_token_sql("search", "search_responses", "$.meta.next_token")
                            + " UNION ALL "
                            + _next_token_sql("threads", "thread_responses", "$.nextPageToken"))

EXPORT_COMMENTS_CSV_SQL = ("SELECT response_id, row_index, text, target FROM ("
                           + INGEST_THREAD_COMMENTS_SQL + ")")



# Keyed merge of newly landed responses -------------------------------------------------

COMMENT_KEY = ("source", "response_id", "row_index")
COMMENTS_TABLE = "source string, response_id long, row_index long, text string, target int"
# Response ids rise with time by about 2^48 in 19 hours, so a partition holds three days.
RESPONSE_ID_RANGE = 1 << 50


def merge_response_batch(spark: SparkSession, table_dir: str, search_batch: DataFrame,
                         thread_batch: DataFrame, id_range: int = RESPONSE_ID_RANGE) -> None:
    """Merge the comments of newly landed responses into the persistent comments table
    keyed by (source, response_id, row_index). A response landed again, or a batch run
    again, replaces its rows with equal ones instead of adding copies. Only the ranges of
    ``id_range`` response ids that the batch falls into are rewritten."""
    parts = []
    for shape, batch in ((SEARCH, search_batch), (THREADS, thread_batch)):
        comments = comment_rows_from_responses(distinct_responses(batch), shape)
        parts.append(comments.select(F.lit(shape.platform).alias("source"), "response_id",
                                     "row_index", "text", "target"))
    merge_into(spark, table_dir, parts[0].unionByName(parts[1]), COMMENT_KEY, "source",
               "response_id", id_range)


def read_comments_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The persistent comments table: source, response_id, row_index, text, target."""
    return read_merged(spark, table_dir, COMMENTS_TABLE).select(*COMMENT_KEY, "text", "target")


def _first_copies_sql(platform: str, table: str, array_key: str) -> str:
    """One row per response id (the earliest-landed copy) with its array key."""
    return (
        f"SELECT '{platform}' AS platform, response_id, "
        "first(request_id ORDER BY landed_at, payload) AS request_id, "
        "first(fetched_at ORDER BY landed_at, payload) AS fetched_at, "
        "first(payload ORDER BY landed_at, payload) AS payload, "
        f"'{array_key}' AS k FROM {table} GROUP BY response_id"
    )


_FIRST_COPIES_SQL = (_first_copies_sql("search", "search_responses", "data") + " UNION ALL "
                     + _first_copies_sql("threads", "thread_responses", "items"))

REQUEST_FETCH_SUMMARY_SQL = (
    f"WITH r AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS vp FROM ("
    f"{_FIRST_COPIES_SQL})), f AS (SELECT platform, request_id, count(*) AS n_responses, "
    "CAST(coalesce(sum(CASE WHEN json_type(vp, '$.' || k) = 'ARRAY' "
    "THEN json_array_length(vp, '$.' || k) END), 0) AS BIGINT) AS n_comments, "
    "count(*) FILTER (WHERE coalesce(json_type(vp, '$.' || k), '') <> 'ARRAY') AS n_invalid, "
    "min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at "
    "FROM r WHERE request_id IS NOT NULL GROUP BY platform, request_id) "
    "SELECT q.request_id, q.platform, coalesce(f.n_responses, 0) AS n_responses, "
    "coalesce(f.n_comments, 0) AS n_comments, coalesce(f.n_invalid, 0) AS n_invalid, "
    "f.first_fetched_at, f.last_fetched_at FROM fetch_requests q LEFT JOIN f "
    "ON q.request_id = f.request_id AND q.platform = f.platform"
)

EXPORT_COMMENTS_BY_REQUEST_SQL = (
    f"WITH r AS ({_FIRST_COPIES_SQL}), c AS ("
    "SELECT r.request_id, r.fetched_at, c.response_id, c.row_index, c.text, c.target "
    f"FROM ({INGEST_SEARCH_COMMENTS_SQL}) c JOIN r ON r.platform = 'search' "
    "AND r.response_id = c.response_id UNION ALL "
    "SELECT r.request_id, r.fetched_at, c.response_id, c.row_index, c.text, c.target "
    f"FROM ({INGEST_THREAD_COMMENTS_SQL}) c JOIN r ON r.platform = 'threads' "
    "AND r.response_id = c.response_id) "
    "SELECT request_id, row_number() OVER (PARTITION BY request_id "
    "ORDER BY fetched_at, response_id, row_index) - 1 AS index, response_id, row_index, "
    "text, target FROM c WHERE request_id IN (SELECT request_id FROM fetch_requests)"
)
