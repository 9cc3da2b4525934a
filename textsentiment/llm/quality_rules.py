"""Keep or drop documents by rules on their text and on the host they come from.

A document fails the base rules when it has fewer than 50 words or more than half of its
words stand in repeated 3-word windows. The failures are counted for each host (`source`),
and each host's failure rate is shrunk towards the rate of all hosts with a beta prior
fitted to the hosts themselves, so a host with few documents is not judged on them alone.

On a host whose shrunk rate is far above the usual one, documents must also pass stricter
rules on symbols and repeated lines. A clean document is therefore kept on any host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsentiment.llm.statistics import (bind, count_of, duplicate_lines,
                                          repeated_window_words, words)
from textsentiment.llm.storage import free_name, read_corpus, same_columns, stored

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
BAD_HOST_RATE = 0.3
BAD_HOST_TIMES_USUAL = 1.5
STRICT_SYMBOLS_PER_WORD = 0.2
STRICT_DUPLICATE_LINES_PER_WORD = 0.05


def rule_statistics(text: Column) -> Column:
    """The counts that the rules use, as one struct."""
    whole = F.coalesce(text, F.lit(""))
    return bind(words(text), lambda found: F.struct(
        F.size(found).cast("long").alias("n_words"),
        F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
        count_of(whole, r"[#*$%&|<>]").cast("long").alias("n_symbols"),
        duplicate_lines(whole).cast("long").alias("n_dup_lines"),
        repeated_window_words(found).alias("n_repeat_words")))


def fails_base(counts: Column) -> Column:
    return ((counts["n_words"] < LEAST_WORDS)
            | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"]))


def fails_strict(counts: Column) -> Column:
    return ((counts["n_symbols"] > STRICT_SYMBOLS_PER_WORD * counts["n_words"])
            | (counts["n_dup_lines"] > STRICT_DUPLICATE_LINES_PER_WORD * counts["n_words"]))


def host_verdicts(checked: DataFrame) -> DataFrame:
    """One row for each non-null source: n_docs, n_failed, failure_rate (shrunk), bad_host.

    The prior's mean is the mean of the hosts' rates. Its weight (a + b, in documents)
    follows from how much the rates vary beyond what chance gives, kept within 1 and 10,000;
    with one host, or hosts that do not differ, it is 10,000.
    """
    hosts = stored(checked.where(F.col("source").isNotNull()).groupBy("source")
                   .agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long"))
                        .alias("n_failed")), "host-counts")
    rate = F.col("n_failed") / F.col("n_docs")
    usual, spread, noise = hosts.agg(F.avg(rate), F.var_pop(rate),
                                     F.avg(1 / F.col("n_docs"))).first()
    usual, weight = usual or 0.0, 1e4
    beyond = (spread or 0.0) - usual * (1 - usual) * (noise or 0.0)
    if beyond > 0:
        weight = min(1e4, max(1.0, usual * (1 - usual) / beyond - 1))
    shrunk = (F.col("n_failed") + usual * weight) / (F.col("n_docs") + weight)
    return hosts.withColumn("failure_rate", shrunk).withColumn(
        "bad_host", F.col("failure_rate") > max(BAD_HOST_RATE, BAD_HOST_TIMES_USUAL * usual))


def check_documents(documents: DataFrame) -> DataFrame:
    """One row for each row of `documents`: doc_id, the counts, base_failed, kept.

    `documents` needs doc_id, text and source; other columns are ignored. A null text has no
    words and fails. A document without a source is judged by the base rules alone. Repeated
    rows each get a row and count for their host. An empty table gives no rows.
    """
    counted = documents.select("doc_id", "source", rule_statistics(F.col("text")).alias("counts"))
    checked = stored(counted.select("doc_id", "source", "counts.*", fails_base(F.col("counts"))
                                    .alias("base_failed"),
                                    fails_strict(F.col("counts")).alias("strict_failed")),
                     "rule-counts")
    bad = host_verdicts(checked).where("bad_host").select("source", "bad_host")
    rejected = F.col("base_failed") | (F.col("strict_failed") & F.coalesce("bad_host", F.lit(False)))
    return checked.join(bad, "source", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~rejected).alias("kept"))


def kept_by_rules(documents: DataFrame) -> DataFrame:
    """The rows of `documents` that the rules keep, with all their columns.

    A first pass judges the hosts. The second decides on each row where it stands: only the
    list of bad hosts is joined, so texts are not shuffled while that list is small.
    """
    failed = bind(rule_statistics(F.col("text")), fails_base)
    bad = stored(host_verdicts(documents.select("source", failed.alias("base_failed")))
                 .where("bad_host").select("source"), "bad-hosts")
    flag = free_name(documents, "on_bad_host")
    rejected = bind(rule_statistics(F.col("text")), lambda counts: fails_base(counts) | (
        fails_strict(counts) & F.coalesce(flag, F.lit(False))))
    joined = documents.join(bad.withColumn(flag, F.lit(True)), "source", "left")
    return same_columns(joined.where(~rejected), documents)


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether the rules keep it."""
    return check_documents(read_corpus(spark, tables_dir, "documents", "doc_id", "text", "source"))
