"""Find license notices in whole texts, even with a few words changed.

Every run of GRAM_WORDS words of every document is joined with the same runs of known notices.
A match votes for the diagonal `place in text - place in notice`: an unbroken notice puts all
its votes on one diagonal, and one with words added or left out spreads them over neighbouring
diagonals, which are merged. Then the text is compared with the notice run by run: a notice
counts as found when enough of its different runs are there in its own order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsentiment.llm.storage import read_corpus

GRAM_WORDS = 3
NEAR_DIAGONALS = 3
LEAST_COVERED = 0.7

# Exact phrases and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Wording of notices that may be slightly changed, and their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this "
    "software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except "
    "in compliance with the license": "apache-2",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "it under the terms of the gnu general public license as published by the free software "
    "foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are "
    "permitted provided that the following conditions are met": "bsd",
    "this work is licensed under a creative commons attribution": "cc-by",
    "all rights reserved": "all-rights-reserved",
}


def notice_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]
                 ) -> DataFrame:
    """Word runs of the known wordings: gram, notice, label, exact, at (place), n_grams. The
    empty run stands for the end of a text."""
    rows = [("", -1, "", False, 0, 1)]
    for number, (wording, label) in enumerate([*phrases.items(), *notices.items()]):
        words = wording.split()
        grams = [" ".join(words[i:i + GRAM_WORDS]) for i in range(len(words) - GRAM_WORDS + 1)]
        if not grams:
            raise ValueError(f"fewer than {GRAM_WORDS} words: {wording!r}")
        rows += [(gram, number, label, number < len(phrases), at, len(grams))
                 for at, gram in enumerate(grams)]
    return spark.createDataFrame(
        rows, "gram string, notice int, label string, exact boolean, at int, n_grams int")


def runs_in_order(matches: Column, n_grams: Column) -> Column:
    """The most matches (place, at), sorted, that follow each other in both the text and the
    notice, with at most NEAR_DIAGONALS words added or left out between two of them."""
    def add(state: Column, match: Column) -> Column:
        # Matches further back are too far away to be followed by this one.
        recent = F.filter(state["recent"], lambda r: match["place"] - r["place"]
                          <= n_grams + NEAR_DIAGONALS)
        shift = match["place"] - match["at"]
        before = F.filter(recent, lambda r: (r["place"] < match["place"]) & (
            r["at"] < match["at"]) & (F.abs(shift - r["place"] + r["at"]) <= NEAR_DIAGONALS))
        length = F.coalesce(F.array_max(F.transform(before, lambda r: r["length"])), F.lit(0)) + 1
        return F.struct(F.array_append(recent, F.struct(
            match["place"].alias("place"), match["at"].alias("at"), length.alias("length")))
            .alias("recent"), F.greatest(state["most"], length).alias("most"))

    start = F.struct(F.array().cast("array<struct<place:int,at:int,length:int>>").alias("recent"),
                     F.lit(0).alias("most"))
    return F.aggregate(matches, start, add)["most"]


def scan_licenses(documents: DataFrame, phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None) -> DataFrame:
    """One row for each row of `documents`.

    doc_id; n_words; n_base, the places where a phrase's words stand one after the other;
    first_word and last_word, the least and greatest of them (words from 0, null if none);
    base_labels and labels, sorted and comma-joined ('' if none), the latter with those of
    the notices; score, the largest share of a wording that was found (0 if none).

    Letters A-Z count as lower case; words are runs of letters, digits and characters beyond
    ASCII. `documents` needs doc_id and text; other columns are ignored. A null text is
    empty. Repeated rows each get a row. An empty table gives no rows.
    """
    grams = notice_grams(documents.sparkSession, PHRASES if phrases is None else phrases,
                         NOTICES if notices is None else notices)
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
                     lambda word: word != "")
    found = documents.select("doc_id", F.xxhash64(text).alias("content"), words.alias("words"))
    runs = F.transform("words", lambda word, i: F.concat_ws(
        " ", word, *[F.get("words", i + k) for k in range(1, GRAM_WORDS)]))
    placed = found.select("doc_id", "content", F.posexplode(
        F.array_append(runs, F.lit(""))).alias("place", "gram"))
    # The known wordings have a few hundred runs, whatever the size of the input.
    matched = placed.join(F.broadcast(grams), "gram")

    document = ["doc_id", "content"]
    diagonal = matched.groupBy(*document, "notice", "label", "exact", "n_grams",
                               (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("ats"), F.count("*").alias("n_rows")).withColumn(
        "votes", F.size("ats"))
    along = Window.partitionBy(*document, "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > NEAR_DIAGONALS
    merged = diagonal.withColumn("part", F.sum(F.coalesce(apart, F.lit(True)).cast("int"))
                                 .over(along)).groupBy(
        *document, "notice", "label", "exact", "n_grams", "part").agg(
        F.collect_list(F.struct("diagonal", "ats")).alias("runs"), F.max("n_rows").alias("n_rows"),
        F.sum((F.col("votes") == F.col("n_grams")).cast("int")).alias("whole"),
        F.min(F.when(F.col("votes") == F.col("n_grams"), F.col("diagonal"))).alias("first"),
        F.max(F.when(F.col("votes") == F.col("n_grams"), F.col("diagonal"))).alias("last"))

    ending, exact = F.col("notice") < 0, F.col("exact") & (F.col("whole") > 0)
    different = F.size(F.array_distinct(F.flatten("runs.ats")))
    matches = F.array_sort(F.flatten(F.transform("runs", lambda run: F.transform(
        run["ats"], lambda at: F.struct((run["diagonal"] + at).alias("place"), at.alias("at"))))))
    merged = merged.withColumn("covered", F.when(exact, F.lit(1.0)).when(
        ~ending & ~F.col("exact") & (different / F.col("n_grams") >= LEAST_COVERED),
        runs_in_order(matches, F.col("n_grams")) / F.col("n_grams")).otherwise(F.lit(0.0)))
    covered = F.col("covered")
    held = covered >= LEAST_COVERED

    def joined(condition: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    rows = merged.groupBy(*document).agg(
        F.max(F.when(ending, F.col("last"))).cast("long").alias("n_words"),
        F.coalesce(F.sum(F.when(exact, F.col("whole"))), F.lit(0)).cast("long").alias("n_base"),
        F.min(F.when(exact, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("last"))).cast("long").alias("last_word"),
        joined(exact).alias("base_labels"), joined(held).alias("labels"),
        F.coalesce(F.max(F.when(held, covered)), F.lit(0.0)).alias("score"),
        F.max(F.when(ending, F.col("n_rows"))).alias("copies"))
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop(
        "content", "copies", "copy")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document."""
    return scan_licenses(read_corpus(spark, tables_dir, "documents", "doc_id", "text"))
