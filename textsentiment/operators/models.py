"""Classifiers: the n-gram TF-IDF model and the hashed-term baseline.

Both are fitted as stock Spark ML stages and returned as a ``PipelineModel``, so a saved
model reloads with ``PipelineModel.load`` without this package. Text cleaning happens
before the model (training and scoring clean differently), not inside it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, NGram, StringIndexer, Tokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsentiment.operators.features import (HASHED_MIN_DOC_FREQ, NGRAM_MIN_DOC_FREQ,
                                              NGRAM_ORDERS, NUM_HASHED_FEATURES,
                                              VOCABULARY_SIZE, count_vectorizer, fit_idf,
                                              hashing_tf, token_gram_totals, top_grams,
                                              vocabulary_counts, vocabulary_lists)
from textsentiment.operators.metrics import accuracy_expr
from textsentiment.session import stored

MAX_ITER = 100


@dataclass
class NgramModelFit:
    model: PipelineModel
    vocabulary: dict[int, list[str]] = field(default_factory=dict)

    @property
    def vocabulary_sizes(self) -> dict[int, int]:
        return {n: len(v) for n, v in self.vocabulary.items()}


def ngram_stages(text_col: str = "text", orders=NGRAM_ORDERS):
    """The stateless front of the n-gram model: tokenizer and one NGram per order."""
    stages = [Tokenizer(inputCol=text_col, outputCol="words")]
    stages += [NGram(n=n, inputCol="words", outputCol=f"grams_{n}") for n in orders]
    return stages


@dataclass
class NgramFeatures:
    """The fitted feature stages of the n-gram model and the vocabulary they use."""
    front: PipelineModel
    vectorizers: list
    assembler: VectorAssembler
    idf: object
    vocabulary: dict[int, list[str]]

    @property
    def stages(self) -> list:
        return [*self.front.stages, *self.vectorizers, self.assembler, self.idf]

    def offsets(self) -> dict[int, int]:
        """Where each order's slots start in the assembled vector."""
        out, at = {}, 0
        for n, terms in self.vocabulary.items():
            if terms:
                out[n] = at
                at += len(terms)
        return out


def fit_ngram_features(prepared: DataFrame, vocab_size: int = VOCABULARY_SIZE,
                       min_doc_freq: int = NGRAM_MIN_DOC_FREQ, orders=NGRAM_ORDERS,
                       text_col: str = "text", with_idf: bool = True
                       ) -> tuple[NgramFeatures, DataFrame]:
    """Fit vocabularies and IDF on rows with the front stages' arrays (see ``prepare_ngrams``).
    Returns the fitted stages and the rows with their count vectors in ``tf``;
    ``with_idf=False`` skips the IDF pass (``idf`` is None)."""
    fitted = fit_ngram_vocabulary(prepared, vocab_size, orders, text_col)
    counted = fitted.assembler.transform(
        PipelineModel(stages=fitted.vectorizers).transform(prepared))
    if with_idf:
        fitted.idf = fit_idf(counted, "tf", "features", min_doc_freq)
    return fitted, counted


def fit_ngram_vocabulary(tokenized: DataFrame, vocab_size: int = VOCABULARY_SIZE,
                         orders=NGRAM_ORDERS, text_col: str = "text") -> NgramFeatures:
    """The feature stages without their IDF, from the token arrays in ``words``."""
    # Each order is counted on its own, so no task forms the grams of another one for it.
    heads = [top_grams(token_gram_totals(tokenized, "words", n), vocab_size, (n,)) for n in orders]
    vocab = vocabulary_lists(reduce(DataFrame.unionByName, heads), orders)
    vectorizers = [count_vectorizer(vocab[n], f"grams_{n}", f"tf_{n}")
                   for n in orders if vocab[n]]
    if not vectorizers:
        raise ValueError("the training texts hold no grams")
    assembler = VectorAssembler(inputCols=[v.getOutputCol() for v in vectorizers],
                                outputCol="tf")
    front = PipelineModel(stages=ngram_stages(text_col, orders))
    return NgramFeatures(front, vectorizers, assembler, None, vocab)


def prepare_ngrams(rows: DataFrame, text_col: str = "text", orders=NGRAM_ORDERS) -> DataFrame:
    """Rows with the tokenizer's words and the NGram stages' arrays added."""
    return PipelineModel(stages=ngram_stages(text_col, orders)).transform(rows)


def fit_ngram_model(train: DataFrame, text_col: str = "text", label_col: str = "target",
                    vocab_size: int = VOCABULARY_SIZE, min_doc_freq: int = NGRAM_MIN_DOC_FREQ,
                    orders=NGRAM_ORDERS, reg_param: float = 0.0) -> NgramModelFit:
    """Fit tokenizer, n-grams, per-order vocabularies, IDF and logistic regression.

    ``train`` holds already-cleaned, non-null texts and a numeric label. The label is
    used as is, so labels 0 and 4 give a five-class multinomial model whose prediction
    is 0.0 or 4.0. IDF is fitted once over the concatenated count vectors, which gives
    the same weights as one IDF per order in a single pass.
    """
    # Texts are read, cleaned and tokenised once; the vocabulary and the vectors come from the tokens.
    tokenizer = Tokenizer(inputCol=text_col, outputCol="words")
    tokenized = stored(tokenizer.transform(train.select(text_col, label_col))
                       .select("words", label_col), "training-tokens")
    fitted = fit_ngram_vocabulary(tokenized, vocab_size, orders, text_col)
    # Tokens become sparse count vectors once; all later passes read those. As stored vectors are
    # read in parts of an even size, the classifier's many passes have few tasks on a small corpus,
    # and its own copy of the weighted vectors is the only one that takes memory.
    vectors = stored(vocabulary_counts(tokenized, "words", label_col, fitted.vocabulary),
                     "count-vectors")
    fitted.idf = fit_idf(vectors, "tf", "features", min_doc_freq)
    lr = LogisticRegression(labelCol=label_col, featuresCol="features",
                            maxIter=MAX_ITER, regParam=reg_param)
    classifier = lr.fit(fitted.idf.transform(vectors).select("features", label_col))
    seen = {int(r[0]) for r in vectors.select(label_col).distinct().collect()}
    restrict_to_seen_labels(classifier, seen)
    model = PipelineModel(stages=[*fitted.stages, classifier])
    return NgramModelFit(model=model, vocabulary=fitted.vocabulary)


@dataclass
class NgramSetting:
    """An n-gram model fitted with grams up to `max_n` words and a penalty, and how well it does."""
    max_n: int
    reg_param: float
    n_features: int
    accuracy: float | None
    model: PipelineModel


def fit_ngram_settings(train: DataFrame, validation: DataFrame, reg_params: Sequence[float],
                       text_col: str = "text", label_col: str = "target",
                       vocab_size: int = VOCABULARY_SIZE, min_doc_freq: int = NGRAM_MIN_DOC_FREQ,
                       orders=NGRAM_ORDERS) -> list[NgramSetting]:
    """Fit the n-gram model for every highest order and penalty, and measure each on `validation`.

    Vocabularies, weights and classifiers come from `train` alone. An order's vocabulary does not
    depend on the other orders, so the texts of both sides are counted once, and each setting
    joins the counts of its orders.
    """
    fitted, counted = fit_ngram_features(
        prepare_ngrams(train.select(text_col, label_col), text_col, orders), vocab_size,
        min_doc_freq, orders, text_col, with_idf=False)
    vectorizers = dict(zip(fitted.offsets(), fitted.vectorizers, strict=True))
    columns = [label_col, *[v.getOutputCol() for v in fitted.vectorizers]]
    sides = [rows.select(*columns).persist(StorageLevel.MEMORY_AND_DISK) for rows in (
        counted, PipelineModel(stages=fitted.vectorizers).transform(
            prepare_ngrams(validation.select(text_col, label_col), text_col, orders)))]
    settings = []
    try:
        seen = {int(r[0]) for r in sides[0].select(label_col).distinct().collect()}
        for max_n in orders:
            used = {n: v for n, v in vectorizers.items() if n <= max_n}
            assembler = VectorAssembler(inputCols=[v.getOutputCol() for v in used.values()],
                                        outputCol="tf")
            learned, checked = (assembler.transform(side).select("tf", label_col)
                                for side in sides)
            idf = fit_idf(learned, "tf", "features", min_doc_freq)
            front = ngram_stages(text_col, [n for n in orders if n <= max_n])
            for reg_param in reg_params:
                classifier = LogisticRegression(
                    labelCol=label_col, featuresCol="features", maxIter=MAX_ITER,
                    regParam=reg_param).fit(idf.transform(learned).select("features", label_col))
                restrict_to_seen_labels(classifier, seen)
                accuracy = classifier.transform(idf.transform(checked)).agg(
                    accuracy_expr(F.col(label_col), F.col("prediction"))).first()[0]
                settings.append(NgramSetting(
                    max_n, reg_param, sum(len(fitted.vocabulary[n]) for n in used), accuracy,
                    PipelineModel(stages=[*front, *used.values(), assembler, idf, classifier])))
    finally:
        for side in sides:
            side.unpersist()
    return settings


def fit_hashed_model(train: DataFrame, text_col: str = "text", label_col: str = "polarity",
                     num_features: int = NUM_HASHED_FEATURES,
                     min_doc_freq: int = HASHED_MIN_DOC_FREQ, reg_param: float = 0.0
                     ) -> PipelineModel:
    """The baseline: tokenizer, hashed term counts, IDF, label indexer, binomial LR,
    and a final stage mapping the predicted index back to the original label."""
    tokenizer = Tokenizer(inputCol=text_col, outputCol="words")
    hashed = hashing_tf("words", "tf", num_features)
    base = train.select(text_col, label_col)
    counted = stored(hashed.transform(tokenizer.transform(base)).select("tf", label_col),
                     "hashed-vectors")
    idf = fit_idf(counted, "tf", "features", min_doc_freq)
    indexer = StringIndexer(inputCol=label_col, outputCol="label").fit(counted)
    lr = LogisticRegression(maxIter=MAX_ITER, regParam=reg_param,
                            featuresCol="features", labelCol="label")
    classifier = lr.fit(indexer.transform(idf.transform(counted)).select("features", "label"))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label",
                             labels=indexer.labels)
    return PipelineModel(stages=[tokenizer, hashed, idf, indexer, classifier, to_label])


def restrict_to_seen_labels(classifier, seen: set[int]) -> None:
    """Let the classifier predict only labels present in training.

    Labels 0 and 4 give five classes, three of them never seen; an unregularised fit
    can still leave one of those on top for an unusual text. A class threshold scales
    each class's probability before the arg-max, so a huge threshold on unseen classes
    keeps them out of the prediction while their probabilities are reported as fitted.
    The thresholds are part of the saved model.
    """
    k = classifier.numClasses
    if k > 2 and len(seen) < k:
        classifier.setThresholds([1.0 if c in seen else 1e300 for c in range(k)])


def class_probability(probability: Column | str, class_index: int) -> Column:
    """Probability of one class from a probability vector (a handful of classes)."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return vector_to_array(p).getItem(class_index)


def baseline_labels(model: PipelineModel) -> list[str]:
    """The baseline's labels in index order."""
    return list(model.stages[3].labels)
