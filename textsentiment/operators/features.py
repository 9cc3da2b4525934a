"""Text features: n-gram rows, vocabularies, hashed and counted term frequencies, IDF.

Vocabularies are chosen here rather than by ``CountVectorizer.fit``, which breaks ties
at the size cap differently depending on partitioning. Grams are ranked by total count,
then by the gram itself, and the kept list is handed to
``CountVectorizerModel.from_vocabulary`` so that the fitted models are stock Spark ML
stages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel, HashingTF, IDF, IDFModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsentiment.functions.tokens import ngrams
from textsentiment.functions.vectors import vector_entries

NUM_HASHED_FEATURES = 1 << 17
VOCABULARY_SIZE = 6000
NGRAM_MIN_DOC_FREQ = 6
HASHED_MIN_DOC_FREQ = 5
NGRAM_ORDERS = (1, 2, 3)


def gram_rows(df: DataFrame, tokens_col: str, orders: Sequence[int] = NGRAM_ORDERS,
              keep: Sequence[str] = ()) -> DataFrame:
    """One row per (row, order, position): ``keep`` columns, n, pos, gram.

    All orders come from one pass over the input, without a union that would scan it
    once per order.
    """
    per_order = F.array(*[
        F.struct(F.lit(n).alias("n"), ngrams(tokens_col, n).alias("grams")) for n in orders
    ])
    return (df.select(*keep, F.inline(per_order))
            .select(*keep, "n", F.posexplode("grams").alias("pos", "gram"))
            .withColumn("pos", F.col("pos").cast("int")))


def gram_totals(grams: DataFrame) -> DataFrame:
    """Total occurrences of every (n, gram). Partial counts are combined map-side."""
    return grams.groupBy("n", "gram").agg(F.count(F.lit(1)).alias("count"))


def batch_grams(rows: pa.ListArray, n: int) -> tuple[pa.Array, np.ndarray]:
    """All grams of ``n`` words of a batch of token arrays, and the row that each comes from."""
    tokens = rows.flatten()
    sizes = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
    ends = np.repeat(np.cumsum(sizes), sizes)
    starts = np.flatnonzero(np.arange(len(tokens)) + n <= ends)
    words = [tokens.take(pa.array(starts + i)) for i in range(n)]
    return pc.binary_join_element_wise(*words, " "), np.repeat(np.arange(len(rows)), sizes)[starts]


def token_gram_totals(df: DataFrame, tokens_col: str, n: int) -> DataFrame:
    """The same for one order, from the rows' token arrays.

    Each task joins and counts the grams of a batch of rows at once, so only a batch's distinct
    grams become rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch_grams(batch.column(0), n)[0].value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")],
                                             ["gram", "count"])

    counted = df.select(tokens_col).mapInArrow(count, "gram string, count long")
    return counted.groupBy(F.lit(n).alias("n"), "gram").agg(F.sum("count").alias("count"))


def top_grams(totals: DataFrame, k: int, orders: Sequence[int] = NGRAM_ORDERS) -> DataFrame:
    """The ``k`` most frequent grams of each order: n, slot, gram, count.

    Ties on count go by gram in code-point order. Each order is a bounded top-k (a
    per-task heap of k rows), so no task ever holds all distinct grams of an order;
    the final numbering runs on at most k rows per order.
    """
    heads = None
    for n in orders:
        head = (totals.where(F.col("n") == n)
                .orderBy(F.desc("count"), F.asc("gram")).limit(k))
        heads = head if heads is None else heads.unionByName(head)
    order = Window.partitionBy("n").orderBy(F.desc("count"), F.asc("gram"))
    return (heads.withColumn("slot", (F.row_number().over(order) - 1).cast("int"))
            .select(F.col("n").cast("int").alias("n"), "slot", "gram",
                    F.col("count").cast("bigint").alias("count")))


def vocabulary_lists(vocab: DataFrame, orders: Sequence[int] = NGRAM_ORDERS
                     ) -> dict[int, list[str]]:
    """The vocabulary of each order as a slot-ordered list (at most k terms per order)."""
    rows = vocab.select("n", "slot", "gram").collect()
    lists: dict[int, list[str]] = {n: [] for n in orders}
    for row in sorted(rows, key=lambda r: (r["n"], r["slot"])):
        lists[row["n"]].append(row["gram"])
    return lists


def count_vectorizer(vocabulary: list[str], input_col: str, output_col: str
                     ) -> CountVectorizerModel:
    """A stock count-vectorizer stage over a fixed vocabulary."""
    return CountVectorizerModel.from_vocabulary(vocabulary, inputCol=input_col,
                                                outputCol=output_col)


def vocabulary_counts(df: DataFrame, tokens_col: str, label_col: str,
                      vocabulary: dict[int, list[str]]) -> DataFrame:
    """The label of each row and, in ``tf``, how often each vocabulary gram occurs in its tokens.

    The vectors equal those that the count-vectorizer stages give when their outputs are assembled
    in the vocabulary's order. A batch of rows is counted at once and no gram arrays are made.
    """
    sizes = {n: len(terms) for n, terms in vocabulary.items()}
    offsets = dict(zip(sizes, np.cumsum([0, *sizes.values()]).tolist()))
    width = sum(sizes.values())
    terms = df.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {n: pa.array(grams, pa.string()) for n, grams in terms.value.items() if grams}
        for batch in batches:
            # Row and feature of each known gram, as one number.
            places = [np.zeros(0, np.int64)]
            for n, grams in known.items():
                found, rows = batch_grams(batch.column(0), n)
                slots = pc.fill_null(pc.index_in(found, grams), -1).to_numpy(zero_copy_only=False)
                places.append((rows * width + slots + offsets[n])[slots >= 0])
            entries, counts = np.unique(np.concatenate(places), return_counts=True)
            ends = np.searchsorted(entries, np.arange(len(batch) + 1) * width).astype(np.int32)
            vectors = pa.StructArray.from_arrays([
                pa.array(np.zeros(len(batch), np.int8)),
                pa.array(np.full(len(batch), width, np.int32)),
                pa.ListArray.from_arrays(ends, (entries % width).astype(np.int32)),
                pa.ListArray.from_arrays(ends, counts.astype(np.float64)),
            ], ["type", "size", "indices", "values"])
            yield pa.RecordBatch.from_arrays([vectors, batch.column(1)], ["tf", label_col])

    schema = T.StructType([T.StructField("tf", VectorUDT()), df.schema[label_col]])
    return df.select(tokens_col, label_col).mapInArrow(count, schema)


def hashing_tf(input_col: str, output_col: str,
               num_features: int = NUM_HASHED_FEATURES) -> HashingTF:
    """Term counts in hashed slots (MurmurHash3 x86_32, seed 42, of the UTF-8 bytes)."""
    return HashingTF(numFeatures=num_features, inputCol=input_col, outputCol=output_col)


def fit_idf(df: DataFrame, input_col: str, output_col: str, min_doc_freq: int) -> IDFModel:
    """Fit IDF weights ln((N + 1) / (df + 1)); slots below ``min_doc_freq`` weigh 0."""
    return IDF(minDocFreq=min_doc_freq, inputCol=input_col, outputCol=output_col).fit(df)


def vector_long_form(df: DataFrame, vector_col: str, keep: Sequence[str],
                     index_name: str, value_name: str, drop_zeros: bool = True) -> DataFrame:
    """One row per stored entry of a vector column: ``keep`` columns, index, value."""
    out = (df.select(*keep, F.explode(vector_entries(vector_col)).alias("_e"))
           .select(*keep, F.col("_e.index").cast("int").alias(index_name),
                   F.col("_e.value").alias(value_name)))
    return out.where(F.col(value_name) != 0) if drop_zeros else out
