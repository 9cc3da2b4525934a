"""Spelling variants: words of a corpus grouped with the frequent word that they vary.

Two words are near when one inserted, deleted or replaced character turns one into the other.
The shorter word (or either, at equal length) gives two disjoint chunks, its first and last half.
One edit can spoil only one of them, so the other stands unchanged in the longer word, at the same
place or one further. The spoilt half gives two chunks in turn, and one of those is unchanged as
well. The longer word gives its grams at the same places. Where words meet on both chunks, the
letters between them decide. So few words meet that are not near, even if thousands share an
ending.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsentiment.llm.storage import stored

LEAST_LENGTH = 7
LEAST_COUNT = 2
TIMES_RARER = 10
MOST_HELD = 200_000


def _count_words(least_length: int):
    # A shorter run holds no match, and a longer one is matched whole.
    word = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")

    def batch(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()),
             pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for rows in batches:
            for text in rows.column(0):
                # On bytes, lower() changes A-Z alone.
                counts.update(word.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > MOST_HELD:
                    yield batch(counts)
                    counts = Counter()
        yield batch(counts)

    return count


def word_counts(documents: DataFrame, least_length: int = LEAST_LENGTH,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """The words of all texts with their number of occurrences: word, n.

    A word is a longest run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case.
    """
    return (documents.select("text").mapInArrow(_count_words(least_length), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _parts(words: DataFrame, shorter: int, in_length: int) -> DataFrame:
    """Each word's four pairs of chunks that one edit can leave, as a hash in `met`, and the
    letters `between` them. The chunks are those of a word `shorter` by one or as long, found in
    one of `in_length` letters more; each stands at the word's start or end, whatever its shift."""
    half = F.floor((F.length("word") - shorter) / 2).cast("int")
    quarter = F.floor((F.length("word") - shorter - F.col("half")) / 2).cast("int")
    sized = words.withColumn("half", half).withColumn("quarter", quarter)
    half, quarter, none = F.col("half"), F.col("quarter"), F.lit(0)
    ends = [(half + quarter, none), (half, quarter), (quarter, half), (none, half + quarter)]
    parts = sized.select("word", "n", F.posexplode(F.array(*[F.struct(
        first.alias("first"), last.alias("last")) for first, last in ends])).alias("place", "kept"))
    first, last, length = F.col("kept.first"), F.col("kept.last"), F.length("word")
    return parts.select("word", "n", F.xxhash64(
        F.left("word", first), F.right("word", last), "place", length + in_length,
        F.lit(max(shorter, in_length))).alias("met"),
        F.substring("word", first + 1, length - first - last).alias("between"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, each once: one, n_one, other, n_other."""
    chunks = _parts(words, 0, 0).withColumn("longer", F.lit(False)).unionByName(
        _parts(words, 0, 1).withColumn("longer", F.lit(True)))
    grams = _parts(words, 0, 0).unionByName(_parts(words, 1, 0)).select(
        F.col("word").alias("other"), F.col("n").alias("n_other"), "met",
        F.col("between").alias("other_between"))
    # The comparison is part of the join, so only near words leave it. Most are told apart by the
    # letters between the chunks; the words themselves decide.
    near = ((F.levenshtein("between", "other_between", 1) == 1)
            & (F.levenshtein("word", "other", 1) == 1))
    once = F.col("longer") | (F.col("word") < F.col("other"))
    # Tables of exploded words are larger than Spark's estimate, so neither is broadcast.
    pairs = chunks.alias("c").join(grams.alias("g").hint("merge"), (F.col("c.met") == F.col("g.met")) & once & near)
    return pairs.select(F.col("word").alias("one"), F.col("n").alias("n_one"), "other",
                        "n_other").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): follow each word's form to the last one. `forms` has word and form.

    A form is several times as frequent as its word, so there are no circles and few steps; each
    pass doubles the distance covered.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def group_spellings(documents: DataFrame, least_length: int = LEAST_LENGTH,
                    least_count: int = LEAST_COUNT, times_rarer: int = TIMES_RARER) -> DataFrame:
    """One row for each word of the texts: word, form, root, n, n_near, form_n.

    n counts the word in all texts, n_near its near words. Its form is the most frequent near
    word (the first in code-point order of equally frequent ones) if that occurs at least
    `times_rarer` times as often, else null, as is form_n, the form's count. The root is where
    forms lead in the end, the word itself if it has none. `documents` needs a text column; other
    columns are ignored, and a null text has no words. Repeated rows count again. An empty table
    gives no rows.
    """
    if least_length < 3:
        raise ValueError("words need three characters or more for two chunks")
    words = stored(word_counts(documents, least_length, least_count), "word-counts")
    pairs = stored(near_words(words), "near-words")
    near = pairs.select(F.col("one").alias("word"), F.col("other").alias("near"), F.col("n_other").alias("near_n"))
    near = near.unionByName(pairs.select(F.col("other").alias("word"), F.col("one").alias("near"),
                                         F.col("n_one").alias("near_n")))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(
        F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    enough = -F.col("best.order") >= times_rarer * F.col("n")
    rows = stored(words.join(best, "word", "left").select(
        "word", F.when(enough, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, -F.col("best.order")).alias("form_n")), "word-forms")
    roots = last_forms(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
