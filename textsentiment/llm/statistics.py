"""Statistics of whole texts as Spark column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once for each row, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda word: word != "")


def repeated_window_words(found: Column) -> Column:
    """How many words lie in 3-word windows that occur more than once among `found`."""
    windows = F.transform(
        F.slice(found, F.lit(1), F.greatest(F.size(found) - 2, F.lit(0))),
        lambda word, i: F.struct(
            F.xxhash64(word, F.get(found, i + 1), F.get(found, i + 2)).alias("key"),
            i.alias("at")))

    def repeated(ordered: Column) -> Column:
        return F.sort_array(F.transform(
            F.filter(ordered, lambda window, k:
                     (window["key"] == F.get(ordered, k - 1)["key"])
                     | (window["key"] == F.get(ordered, k + 1)["key"])),
            lambda window: window["at"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.least(
            F.lit(3), F.coalesce(F.get(starts, k + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    return bind(F.sort_array(windows), lambda ordered: bind(repeated(ordered), covered))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def count_of(text: Column, characters: str) -> Column:
    """How many characters of a text are in a regular expression's class."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{characters}+", ""))
