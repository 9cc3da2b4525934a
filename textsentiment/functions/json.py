"""JSON payload access as native column expressions.

Stored API responses are JSON text. A payload is parsed once, strictly, into a variant, and all
that a job needs of it is read from there. A step of a path follows an object's key, so text
that merely looks like JSON inside a string is never entered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let the session's variants hold objects that repeat a key, which is valid JSON. The last
    value counts."""
    spark.conf.set(REPEATED_KEYS, "true")


def json_path(keys: Sequence[str]) -> str:
    """The JSONPath for a sequence of object keys, e.g. ('meta', 'next_token')."""
    return "$" + "".join(f"['{k}']" for k in keys)


def parsed_json(c: Column | str) -> Column:
    """The text as a variant; null if it is null or not exactly one JSON value.

    Spark's parser stops after the first value. So the text is parsed as the first entry of an
    array whose second entry is the text's own hash, which is found there only if the whole text
    is one value. Select the result as a column of its own before reading from it, so that it is
    computed once.
    """
    text, mark = _col(c), F.xxhash64(_col(c))
    marked = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    # A lambda's argument is computed once, though it is used twice.
    whole = F.transform(F.array(marked), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "bigint") == mark, F.try_variant_get(v, "$[0]", "variant")))
    return whole[0]


def text_or_empty(variant: Column | str, keys: Sequence[str]) -> Column:
    """The string that object keys lead to; a missing key, a JSON null or no variant gives ''."""
    return F.coalesce(F.try_variant_get(_col(variant), json_path(keys), "string"), F.lit(""))


def elements(variant: Column | str, keys: Sequence[str]) -> Column:
    """The array that object keys lead to, as variants of any kind; null if there is none."""
    return F.try_variant_get(_col(variant), json_path(keys), "array<variant>")


def json_path_or_empty(c: Column | str, keys: Sequence[str]) -> Column:
    """The string that object keys lead to in a JSON text; '' if the text is not valid JSON.

    An empty key sequence returns the input itself.
    """
    return text_or_empty(parsed_json(c), keys) if keys else _col(c)


def element_texts(array: Column, text_path: Sequence[str]) -> Column:
    """The string at ``text_path`` of every element; a missing key or null gives ''."""
    return F.transform(array, lambda element: text_or_empty(element, text_path))
