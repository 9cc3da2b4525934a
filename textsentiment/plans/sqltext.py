"""Shared fragments of the reference SQL that states what the cleaning reports return.

The SQL is written for DuckDB over the input tables registered as views. Java's
lower-casing applies full case mapping, so the SQL first rewrites the two letters whose
full mapping differs from the simple one: capital dotted I and a word-final capital sigma.
"""

from textsentiment.functions.text import WS

# Lower-casing with full case mapping, for an expression named {x}.
LOWER = (r"lower(regexp_replace(replace({x}, 'İ', 'i̇'), "
         r"'(\pL)Σ(\PL|$)', '\1ς\2', 'g'))")

CLEAN_LIGHT = (
    "trim(regexp_replace(regexp_replace(regexp_replace(coalesce({x}, ''), "
    f"'@[^{WS}]+', '', 'g'), 'http[^{WS}]+', '', 'g'), '[{WS}]+', ' ', 'g'))"
)

# The 32 ASCII punctuation marks and 10 digits (a single quote doubled for SQL).
PUNCT_DIGITS_SQL = "'!\"#$%&''()*+,-./:;<=>?@[\\]^_`{|}~1234567890'"

CLEAN_FULL = (
    "trim(regexp_replace(translate(" + LOWER.replace("{x}", (
        "regexp_replace(regexp_replace(coalesce({x}, ''), "
        f"'@[^{WS}]+', '', 'g'), 'http[^{WS}]+', '', 'g')")) +
    f", {PUNCT_DIGITS_SQL}, ''), '[{WS}]+', ' ', 'g'))"
)

_EMOTICONS = r"(:\)|:-\)|:\(|:-\(|:D|;\)|:P|xD|<3)"
_EMOTICON_STEP = f"regexp_replace({{y}}, '(^|[{WS}]){_EMOTICONS}([{WS}]|$)', '\\1\\3', 'g')"

CLEAN_SOCIAL = (
    "trim(regexp_replace(regexp_replace(regexp_replace("
    + _EMOTICON_STEP.replace("{y}", _EMOTICON_STEP.replace("{y}", (
        f"regexp_replace(regexp_replace(regexp_replace(coalesce({{x}}, ''), "
        f"'(https?://|www\\.)[^{WS}]*', '', 'g'), '[@#][A-Za-z0-9_]+', '', 'g'), "
        f"'^[{WS}]*RT([{WS}]|$)', '\\1')")))
    + ", '[^ -~]', '', 'g'), '(^| )[0-9]+', '\\1', 'g'), ' +', ' ', 'g'))"
)


def sql(fragment: str, x: str) -> str:
    return fragment.replace("{x}", x)
