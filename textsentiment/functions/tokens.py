"""Tokens and n-grams as native column expressions.

``tokenize`` reproduces Spark ML's ``Tokenizer`` (lower-case, then split at each single
ASCII whitespace character, trailing empty tokens dropped) so that long-form reports
and the fitted models see the same tokens. ``ngrams`` reproduces ``NGram``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Java's regex class \s matches, which is where Tokenizer splits.
TOKEN_SEPARATORS = r"[ \t\n\x0B\f\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(c: Column | str) -> Column:
    """Lower-case and split at single ASCII whitespace characters.

    '' gives [''], a text of separators only gives [], leading and inner empty tokens
    stay and trailing ones go. Null is treated as ''.
    """
    lowered = F.lower(F.coalesce(_col(c), F.lit("")))
    without_tail = F.regexp_replace(lowered, TOKEN_SEPARATORS + r"+\z", "")
    return (F.when(lowered == "", F.array(F.lit("")))
            .when(without_tail == "", F.array().cast("array<string>"))
            .otherwise(F.split(without_tail, TOKEN_SEPARATORS, -1)))


def ngrams(tokens: Column | str, n: int) -> Column:
    """The space-joined runs of ``n`` consecutive tokens, in order; [] when too short."""
    t = _col(tokens)
    return F.when(
        F.size(t) >= n,
        F.transform(F.sequence(F.lit(0), F.size(t) - n),
                    lambda i: F.array_join(F.slice(t, i + 1, n), " ")),
    ).otherwise(F.array().cast("array<string>"))
