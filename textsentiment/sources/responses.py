"""Stored web-API responses: post-search pages and video comment-thread pages.

A response row holds one JSON page. What a job needs of a page (texts, paging token, reason
of failure) is taken where the page is read; only that is shuffled to drop pages landed
twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsentiment.functions.json import (allow_repeated_keys, element_texts, elements,
                                          parsed_json, text_or_empty)
from textsentiment.functions.text import clean_social
from textsentiment.sources.tables import read_table


@dataclass(frozen=True)
class PayloadShape:
    """Where the texts sit in a platform's response: an array key and a text path."""
    platform: str
    table: str
    array_key: str
    text_path: tuple[str, ...]
    next_token_path: tuple[str, ...]
    extra_columns: tuple[str, ...] = ()


SEARCH = PayloadShape("search", "search_responses", "data", ("text",),
                      ("meta", "next_token"))
THREADS = PayloadShape("threads", "thread_responses", "items",
                       ("snippet", "topLevelComment", "snippet", "textOriginal"),
                       ("nextPageToken",), ("video_id",))
REPLIES_PATH = ("replies", "comments")
REPLY_TEXT_PATH = ("snippet", "textOriginal")


def read_responses(spark: SparkSession, tables_dir: str, shape: PayloadShape,
                   columns: Sequence[str]) -> DataFrame:
    """The given columns of one platform's stored responses."""
    return read_table(spark, tables_dir, shape.table, columns)


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id: a page landed twice counts once.

    The earliest landed copy is kept, then the one with the least payload (or its hash), so
    the choice does not depend on the order rows arrive in.
    """
    cols = [c for c in responses.columns if c != "response_id"]
    if "landed_at" not in cols:
        return responses.dropDuplicates(["response_id"])
    order = [c for c in ("landed_at", "payload_key", "payload") if c in cols]
    first = F.min_by(F.struct(*cols), F.struct(*order)).alias("_first")
    return responses.groupBy("response_id").agg(first).select("response_id", "_first.*")


def payload_fields(shape: PayloadShape, page: str) -> dict:
    """What can be read from a parsed payload, by name: ``texts``, ``replies`` (for each comment,
    the texts that answer it), ``n_comments``, ``next_token`` and ``reason`` ('invalid_json',
    'no_array' or null when it can be ingested)."""
    found = elements(page, [shape.array_key])
    return {
        "texts": element_texts(found, shape.text_path),
        "replies": F.transform(found, lambda element: F.coalesce(
            element_texts(elements(element, REPLIES_PATH), REPLY_TEXT_PATH),
            F.array().cast("array<string>"))),
        "n_comments": F.coalesce(F.array_size(found), F.lit(0)).cast("bigint"),
        "next_token": text_or_empty(page, shape.next_token_path),
        "reason": F.when(F.col(page).isNull(), F.lit("invalid_json"))
                   .when(found.isNull(), F.lit("no_array")),
    }


def without_payload(responses: DataFrame, shape: PayloadShape, fields: Sequence[str]
                    ) -> DataFrame:
    """Replace each payload by the named fields and ``payload_key``, a hash of it."""
    allow_repeated_keys(responses.sparkSession)
    found = payload_fields(shape, "_page")
    return responses.withColumn("_page", parsed_json("payload")).select(
        *[c for c in responses.columns if c != "payload"],
        F.xxhash64("payload").alias("payload_key"), *[found[f].alias(f) for f in fields])


def extract_texts(responses: DataFrame, shape: PayloadShape, keep: Sequence[str] = ()
                  ) -> DataFrame:
    """One row per array element of each usable payload: keep..., response_id, pos, text.

    ``responses`` has payloads or their ``texts``. The text is the decoded string at the
    text path; a missing key or JSON null gives ''. Invalid JSON, a missing array and an
    empty array give no rows.
    """
    if "texts" not in responses.columns:
        responses = without_payload(responses, shape, ["texts"])
    exploded = responses.select("response_id", *keep, F.posexplode("texts").alias("pos", "text"))
    return exploded.withColumn("pos", F.col("pos").cast("bigint"))


def comment_rows_from_responses(responses: DataFrame, shape: PayloadShape,
                                keep: Sequence[str] = ()) -> DataFrame:
    """The comments table of a platform: response_id, keep..., row_index, text, target.

    Texts are cleaned with the social cleaner and numbered within their response.
    """
    texts = extract_texts(responses, shape, keep)
    return texts.select("response_id", *keep, F.col("pos").alias("row_index"),
                        clean_social("text").alias("text"),
                        F.lit(0).cast("int").alias("target"))


def payload_failures(responses: DataFrame, shape: PayloadShape) -> DataFrame:
    """platform, response_id, reason for every payload that cannot be ingested."""
    if "reason" not in responses.columns:
        responses = without_payload(responses, shape, ["reason"])
    return responses.where(F.col("reason").isNotNull()).select(
        F.lit(shape.platform).alias("platform"), "response_id", "reason")
