"""Groups of documents whose word shingles are nearly the same.

Each distinct shingle set is sketched by its SKETCH smallest hashes, all from one hash
function. Two sets that are similar enough share most of their sketches, so it is enough to
index the rarest few retained values of each: one of them must be common. The inverted lists
of those values give the candidate pairs, the joined sketches estimate their similarity, and
the full sets decide.

A list can hold thousands of near copies. Its members are first compared with one member
only, which joins most of them into few components. Then the members of different components
that share a list are compared inside tasks, block by block: their sketches first, and the full
sets of those that have a likely partner. Only links leave the tasks, so no link is lost and no
list is expanded into its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsentiment.llm.components import components
from textsentiment.llm.encoding import text_slices
from textsentiment.llm.shingles import mixed, shingle_sets
from textsentiment.llm.storage import (free_name, numbered_by_place, read_corpus, same_columns,
                                       stored)

SKETCH = 64
SIMILAR_PERCENT = 80
SHINGLE_WORDS = 5
SLICE = 1_000_000
# Values of all sets that one task compares, and entries of one of its matrices.
BLOCK_VALUES = 2_000_000
CELLS = 4_000_000

SKETCHED = "doc_id long, n_shingles long, set_sum long, set_mix long, sketch array<long>"


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_slices(batches, SLICE):
            sets = shingle_sets(texts, size)
            sums = [(int(s.sum()), int(mixed(s.view(np.uint64)).sum().view(np.int64)))
                    for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([x for x, _ in sums], pa.int64()),
                 pa.array([x for _, x in sums], pa.int64()),
                 pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_sum", "set_mix", "sketch"])

    return sketch


def _full_sets(size: int):
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_slices(batches, SLICE):
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()),
                 pa.array(shingle_sets(texts, size), pa.list_(pa.int64()))],
                ["doc_id", "shingles"])

    return full


def least_shared(percent: int) -> float:
    """The least share of their sketches that similar sets have in common.

    Two sets of similarity s share about s of their sketches or more; this is four standard
    deviations less. The same margin holds for the similarity that two sketches estimate.
    """
    similar = percent / 100
    return max(0.0, similar - 4 * math.sqrt(similar * (1 - similar) / SKETCH))


def _indexed_values(percent: int) -> Column:
    """How many retained values, rarest first, must be indexed so that no similar set is
    missed. A small set's sketch, and that of any similar one, is the whole set."""
    n, kept = F.col("n_shingles"), F.least(F.col("n_shingles"), F.lit(SKETCH))
    return F.when(100 * n <= percent * SKETCH, n - F.ceil(n * percent / 100) + 1).otherwise(
        kept - int(least_shared(percent) * SKETCH) + 1)


def inverted_lists(distinct: DataFrame, percent: int) -> DataFrame:
    """(value, doc_id, n_shingles) for the indexed values that two or more documents retain."""
    values = distinct.select("doc_id", "n_shingles", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("held")).where("held > 1")
    # At most SKETCH values are gathered for a document.
    ranked = values.join(shared, "value").groupBy("doc_id", "n_shingles").agg(
        F.sort_array(F.collect_list(F.struct("held", "value"))).alias("ranked"))
    alone = F.least(F.col("n_shingles"), F.lit(SKETCH)) - F.size("ranked")
    first = F.greatest(F.lit(0), _indexed_values(percent) - alone).cast("int")
    rows = stored(ranked.select("doc_id", "n_shingles", F.explode(
        F.slice("ranked", F.lit(1), first)["value"]).alias("value")), "inverted-lists")
    longer = rows.groupBy("value").agg(F.count("*").alias("held")).where("held > 1")
    return stored(rows.join(longer.select("value"), "value"), "inverted-lists")


def _sizes_fit(n: Column, m: Column, percent: int) -> Column:
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _pair(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def confirmed(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar: estimated on the joined sketches first, then counted
    on the full sets."""
    def side(table: DataFrame, key: str, column: str) -> DataFrame:
        return table.select(F.col("doc_id").alias(key), F.col(column).alias(f"{column}_{key}"))

    rough = pairs.join(side(sketches, "a", "sketch"), "a").join(side(sketches, "b", "sketch"), "b")
    joint = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), joint))
    likely = rough.where(common >= least_shared(percent) * F.size(joint)).select("a", "b")
    exact = likely.join(side(sets, "a", "shingles"), "a").join(side(sets, "b", "shingles"), "b")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    total = F.size("shingles_a") + F.size("shingles_b")
    # 100 * intersection >= percent * union, with union = total - intersection.
    return stored(exact.where((100 + percent) * both >= percent * total).select("a", "b"), "links")


def open_lists(lists: DataFrame, found: DataFrame) -> DataFrame:
    """The lists whose members lie in several components: value, blocks, doc_id, component,
    outside. Every pair across components has a member that is outside the list's
    largest component. Of lists with the same members, told by two sums of hashes, one is enough.
    A list has one block for each BLOCK_VALUES shingles of its members, which is mostly one."""
    members = lists.join(found, "doc_id", "left").select(
        "value", "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component"))
    marks = [F.sum(F.xxhash64("doc_id", F.lit(i)).cast("decimal(38,0)")).alias(f"mark_{i}") for i in (0, 1)]
    parts = members.groupBy("value", "component").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("size"), *marks)
    largest = parts.groupBy("value").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"),
        F.sum("n").alias("held"), F.sum("size").alias("size"), F.count("*").alias("parts"),
        F.sum("mark_0").alias("mark_0"), F.sum("mark_1").alias("mark_1")).where("parts > 1")
    once = largest.groupBy("held", "mark_0", "mark_1").agg(
        F.min(F.struct("value", "largest", "size")).alias("first")).select("first.*")
    return stored(members.join(once, "value").select(
        "value", F.ceil(F.col("size") / BLOCK_VALUES).cast("int").alias("blocks"), "doc_id", "component",
        (F.col("component") != F.col("largest")).alias("outside")), "open-lists")


def common_counts(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set in `one` with every set in `other`."""
    sizes = np.fromiter(map(len, [*one, *other]), np.int64, len(one) + len(other))
    _, column, held = np.unique(np.concatenate([*one, *other]), return_inverse=True,
                                return_counts=True)
    row, shared = np.repeat(np.arange(len(sizes)), sizes), held[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    counts = np.zeros((len(one), len(other)), np.float32)
    width = max(64, CELLS // len(sizes))
    for first in range(0, int(column.max(initial=-1)) + 1, width):
        here = (column >= first) & (column < first + width)
        held_by = np.zeros((len(sizes), min(width, int(column.max()) + 1 - first)), np.float32)
        held_by[row[here], column[here] - first] = 1
        counts += held_by[:len(one)] @ held_by[len(one):].T
    return counts


def dealt_blocks(lists: DataFrame) -> DataFrame:
    """Deal each list into its blocks. One task compares the outside members of
    block `one`, which ask, with all members of block `other`."""
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    rows = lists.withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    return rows.where("outside").select(
        "value", "doc_id", "component", F.lit(True).alias("asks"), F.col("own").alias("one"),
        F.explode(every).alias("other")).unionByName(rows.select(
            "value", "doc_id", "component", F.lit(False).alias("asks"), F.explode(every)
            .alias("one"), F.col("own").alias("other")))


def _similar(block: pa.Table, similar) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Members that ask, all others, and which of these are similar to which and in another
    component, for some of those that ask at a time. `similar` judges by the size of what two
    sets share and of both together."""
    asks, parts = block.column("asks").to_numpy(), block.column("component").to_numpy()
    held = block.column("held_values").combine_chunks()
    held = np.split(held.flatten().to_numpy(), np.cumsum(held.value_lengths().to_numpy())[:-1])
    sizes = np.fromiter(map(len, held), np.int64, len(held))
    asking, other = np.flatnonzero(asks), np.flatnonzero(~asks)
    if not len(other):
        return
    step, others = max(1, CELLS // len(other)), [held[i] for i in other]
    for first in range(0, len(asking), step):
        one = asking[first:first + step]
        both = common_counts([held[i] for i in one], others)
        found = similar(both, sizes[one][:, None] + sizes[other] - both)
        yield one, other, found & (parts[one][:, None] != parts[other])


def links_in_blocks(lists: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) across the components of lists. A task keeps only links that join components
    which its other links have not joined yet, so it has fewer links than components."""
    least = least_shared(percent)

    def likely(block: pa.Table) -> pa.Table:
        # What two sketches share is at least what they share of their joined sketch.
        kept = np.zeros(len(block), bool)
        for one, other, found in _similar(block, lambda both, either: both >= least * np.minimum(
                either, SKETCH)):
            kept[one[found.any(axis=1)]] = kept[other[found.any(axis=0)]] = True
        return block.drop_columns(["held_values"]).filter(pa.array(kept))

    def compare(block: pa.Table) -> pa.Table:
        ids = block.column("doc_id").to_numpy()
        joined = np.unique(block.column("component").to_numpy(), return_inverse=True)[1]
        links = []
        for one, other, found in _similar(block, lambda both, either: 100 * both >= percent * either):
            for i in np.flatnonzero(found.any(axis=1)):
                hits, own = other[found[i]], joined[one[i]]
                hits = hits[joined[hits] != own]
                parts, first = np.unique(joined[hits], return_index=True)
                links += [sorted((int(ids[one[i]]), int(ids[j]))) for j in hits[first]]
                if len(parts):
                    joined[np.isin(joined, parts)] = own
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    def in_blocks(members: DataFrame, values: DataFrame, column: str, work, schema) -> DataFrame:
        held = values.select("doc_id", F.col(column).alias("held_values"))
        return members.join(held, "doc_id").groupBy("value", "one", "other").applyInArrow(work, schema)

    # The order of columns in which a join by doc_id leaves them.
    dealt = dealt_blocks(lists).select("doc_id", "value", "component", "asks", "one", "other")
    close = stored(in_blocks(dealt, sketches, "sketch", likely, dealt.schema), "likely-members")
    return stored(in_blocks(close, sets, "shingles", compare, "a long, b long").distinct(), "links")


def group_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row for each row of `documents`: doc_id, n_shingles, component_id, kept.

    Two documents are linked when 100 * |A and B| >= percent * |A or B| for their sets of
    shingles, ASCII letters in lower case; component_id is the least doc_id that links reach,
    and kept marks that document. `documents` needs doc_id and text; other columns are
    ignored. A text without words (or null) is linked with nothing. Rows that share a doc_id
    share a component. A row with a null doc_id is in no component and is kept. An empty
    table gives no rows.
    """
    texts = documents.select("doc_id", "text")
    sketches = stored(texts.mapInArrow(_sketches(shingle_words), SKETCHED), "sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "set_sum", "set_mix"]
    classes = stored(filled.groupBy(*same).agg(F.min("doc_id").alias("first")), "same-sets")
    distinct = stored(filled.join(
        classes.select(*same, F.col("first").alias("doc_id")), [*same, "doc_id"], "left_semi")
        .dropDuplicates([*same, "doc_id"]), "distinct-sketches")

    lists = inverted_lists(distinct, percent)
    listed = lists.select("doc_id").distinct()
    sets = stored(texts.join(listed, "doc_id", "left_semi").mapInArrow(
        _full_sets(shingle_words), "doc_id long, shingles array<long>"), "full-sets")
    member = F.struct(F.xxhash64("doc_id"), "doc_id", "n_shingles")
    hubs = lists.groupBy("value").agg(F.min(member).alias("hub"))
    star = stored(lists.join(hubs, "value").where(
        (F.col("doc_id") != F.col("hub.doc_id"))
        & _sizes_fit(F.col("n_shingles"), F.col("hub.n_shingles"), percent)
    ).select(*_pair(F.col("doc_id"), F.col("hub.doc_id"))).distinct(), "star-pairs")
    links = confirmed(star, distinct, sets, percent)
    blocks = links_in_blocks(open_lists(lists, components(links)), distinct, sets, percent)
    # Documents that share a doc_id, or a set, belong together whatever the sketches say.
    ids = filled.join(classes, same).where("doc_id > first").select(
        F.col("first").alias("a"), F.col("doc_id").alias("b"))
    repeated = ids.groupBy("b").agg(F.min("a").alias("a"), F.max("a").alias("last")).where(
        "a < last").select("a", F.col("last").alias("b"))
    links = links.unionByName(blocks).unionByName(repeated)

    named = classes.join(components(links).withColumnRenamed("doc_id", "first"), "first", "left")
    named = named.select(*same, F.coalesce("component_id", "first").alias("component_id"))
    rows = sketches.drop("sketch").join(named, same, "left")
    component = F.coalesce("component_id", "doc_id")
    return rows.select("doc_id", "n_shingles", component.alias("component_id"),
                       F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(documents: DataFrame, from_files: bool = False) -> DataFrame:
    """The rows of `documents` with one row of each group, and all their columns.

    That is a row with the group's least doc_id; one with a null doc_id stays only if all of the
    group have none. Rows are told apart even if they share a doc_id. Rows without words stay.

    Set `from_files` if `documents` was read from Parquet files and no row was multiplied since.
    Rows are then told apart by their places in the files, and no copy of them is stored.
    """
    row = free_name(documents, "row")
    # The numbers of rows that are not in files could differ at the next reading.
    rows = numbered_by_place(documents, row) if from_files else stored(
        documents.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    groups = stored(group_near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).select(
        F.col("doc_id").alias("number"), "component_id"), "row-groups")
    named = groups.join(rows.select(F.col(row).alias("number"), "doc_id"), "number")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number"))
    kept = named.groupBy("component_id").agg(first["number"].alias("number")).select("number")
    dropped = groups.join(kept, "number", "left_anti").select(F.col("number").alias(row))
    return same_columns(rows.join(dropped, row, "left_anti"), documents)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents by distinct 4-word shingles."""
    return group_near_duplicates(read_corpus(spark, tables_dir, "documents", "doc_id", "text"), 4)
