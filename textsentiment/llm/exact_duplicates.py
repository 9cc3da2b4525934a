"""Documents with the same text, told by integer names that no two texts share.

Each text is cut into blocks of fixed size. All distinct blocks are sorted and numbered, and a
block's number is its name. Then each document's neighbouring names are joined in pairs, the
distinct pairs are sorted and numbered in turn, and so on until every document has one name.
Equal names come from equal pairs and so, in the end, from equal texts.

Texts are shuffled once, when their distinct blocks are gathered. After that blocks are found
by a 64-bit hash; those whose hash another block shares are looked up by their content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsentiment.llm.joins import join_by_count
from textsentiment.llm.storage import read_corpus, stored

BLOCK_BYTES = 4096
WHITE_SPACE = r"[\x20\x09-\x0D]+"
NO_NEIGHBOUR = -1


def text_blocks(documents: DataFrame, block_bytes: int = BLOCK_BYTES,
                hash_bits: int = 64) -> DataFrame:
    """Every text in blocks: row (a number for the document's row), doc_id, text_sha256 (both
    with the first block only), size (blocks of the text), place, hash, block."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ").cast("binary")
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                             text.alias("text"))
    size = F.greatest(F.lit(1), F.ceil(F.octet_length("text") / block_bytes)).cast("int")
    blocks = texts.select("row", "doc_id", F.sha2("text", 256).alias("sha"), size.alias("size"),
                          F.posexplode(F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.substring(
                              F.col("text"), i * block_bytes + 1, F.lit(block_bytes)))).alias("place", "block"))
    first = F.col("place") == 0
    return blocks.select(
        "row", F.when(first, F.col("doc_id")).alias("doc_id"),
        F.when(first, F.col("sha")).alias("text_sha256"), "size", "place",
        F.shiftright(F.xxhash64("block"), 64 - hash_bits).alias("hash"), "block")


def numbered(distinct: DataFrame, key: list[str], purpose: str) -> DataFrame:
    """The distinct keys sorted and numbered, stored with their numbers as `name`. Sorting
    makes the numbers the same when a lost task runs again."""
    return stored(distinct.sortWithinPartitions(*key).withColumn(
        "name", F.monotonically_increasing_id()), purpose)


def named_blocks(blocks: DataFrame, total: int) -> DataFrame:
    """The names of all blocks: row, size, place, name."""
    names = numbered(blocks.groupBy("hash", "block").agg(F.count("*").alias("held")),
                     ["hash", "block"], "block-names")
    shared = stored(names.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"),
                    "shared-hashes")
    places = blocks.select("row", "size", "place", "hash")
    alone = join_by_count(places, names.select("hash", "name", "held").join(
        shared, "hash", "left_anti"), ["hash"], total)
    # Hardly any: blocks that differ and yet have one hash.
    others = join_by_count(blocks.select("row", "size", "place", "hash", "block").join(
        shared, "hash", "left_semi"), names.join(shared, "hash", "left_semi"), ["hash", "block"], total)
    columns = ["row", "size", "place", "name"]
    return alone.select(*columns).unionByName(others.select(*columns))


def named_pairs(names: DataFrame) -> DataFrame:
    """Names for the pairs of neighbouring names; a last name without a neighbour is paired with
    none. Each document then has half as many."""
    left = F.col("place") % 2 == 0
    pairs = stored(names.groupBy("row", "size", F.expr("place div 2").cast("int").alias("half")).agg(
        F.max(F.when(left, F.col("name"))).alias("left"),
        F.coalesce(F.max(F.when(~left, F.col("name"))), F.lit(NO_NEIGHBOUR)).alias("right")), "pairs")
    key = ["left", "right"]
    found = numbered(pairs.groupBy(*key).agg(F.count("*").alias("held")), key, "pair-names")
    return join_by_count(pairs, found, key, pairs.count()).select(
        "row", F.ceil(F.col("size") / 2).cast("int").alias("size"),
        F.col("half").alias("place"), "name")


def group_equal_texts(documents: DataFrame, block_bytes: int = BLOCK_BYTES,
                      hash_bits: int = 64) -> DataFrame:
    """One row for each row of `documents`: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after replacing each run of ASCII white space by one space;
    null counts as empty. Of equal texts one row stays: that with the least doc_id, a row
    without one only if none has one, and any one of rows that share the least doc_id. keep_id
    is its doc_id. `documents` needs doc_id and text; other columns are ignored. An empty table
    gives no rows. `hash_bits` sets how many bits of a hash find a block; fewer give the same
    result in more time.
    """
    blocks = stored(text_blocks(documents, block_bytes, hash_bits), "text-blocks")
    total, longest = blocks.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(1))).first()
    names, level, finished = named_blocks(blocks, total), 0, None
    while True:
        done = names.where("size = 1").select("row", F.lit(level).alias("level"), "name")
        finished = done if finished is None else finished.unionByName(done)
        if longest == 1:
            break
        names, longest, level = named_pairs(names.where("size > 1")), -(-longest // 2), level + 1

    heads = blocks.where("place = 0").select("row", "doc_id", "text_sha256")
    rows = stored(heads.join(finished, "row"), "named-documents")
    key = ["level", "name"]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    groups = stored(rows.groupBy(*key).agg(F.count("*").alias("held"), first.alias("first")),
                    "text-groups")
    return join_by_count(rows, groups, key, rows.count()).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("held").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts differ at most in white space."""
    return group_equal_texts(read_corpus(spark, tables_dir, "documents", "doc_id", "text"))
