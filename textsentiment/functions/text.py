"""Text cleaners as native Spark column expressions.

Three cleaners serve three stages of the work:

* ``clean_light``  for training texts: drops mentions and links, squeezes whitespace,
  and keeps case, punctuation and digits;
* ``clean_full``   for texts to be scored: also lower-cases and drops ASCII punctuation
  and digits;
* ``clean_social`` for texts pulled from the web APIs: drops links, mentions, hashtags,
  retweet markers, emoticons, non-ASCII characters and numbers that start a word.

Every step is a ``regexp_replace``/``translate``/``lower`` so whole-stage code generation
covers the cleaning and no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.split() sees it: U+0009..U+000D, U+001C..U+0020, U+0085,
# U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000 (29 characters).
# Written for use inside a character class; Java and RE2 both read this syntax.
WS = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# The 32 ASCII punctuation marks followed by the 10 digits, deleted by the scoring cleaner.
PUNCT_DIGITS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~1234567890"

# Emoticon tokens dropped by the social cleaner.
EMOTICONS = [":)", ":-)", ":(", ":-(", ":D", ";)", ":P", "xD", "<3"]

MENTION_PATTERN = f"@[^{WS}]+"
URL_PATTERN = f"http[^{WS}]+"
WS_RUN_PATTERN = f"[{WS}]+"

SOCIAL_LINK_PATTERN = f"(?:https?://|www\\.)[^{WS}]*"
SOCIAL_TAG_PATTERN = "[@#][A-Za-z0-9_]+"
SOCIAL_RETWEET_PATTERN = f"^[{WS}]*RT(?![^{WS}])"
SOCIAL_EMOTICON_PATTERN = (
    f"(?<![^{WS}])(?:" + "|".join(
        "".join("\\" + ch if ch in "()[].*+?|^$\\" else ch for ch in e) for e in EMOTICONS
    ) + f")(?![^{WS}])"
)
NON_PRINTABLE_ASCII_PATTERN = "[^ -~]"
LEADING_DIGITS_PATTERN = "(?<![^ ])[0-9]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_to_empty(c: Column | str) -> Column:
    """Null becomes the empty string; every other value is unchanged."""
    return F.coalesce(_col(c), F.lit(""))


def strip_mentions(c: Column | str) -> Column:
    """Delete every '@' with the run of non-whitespace characters right after it."""
    return F.regexp_replace(_col(c), MENTION_PATTERN, "")


def strip_urls(c: Column | str) -> Column:
    """Delete every lower-case 'http' followed by at least one non-whitespace character,
    together with that run. 'HTTP://', 'www.' and a lone 'http' stay."""
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def lowercase(c: Column | str) -> Column:
    """Unicode lower-casing with full case mapping (final sigma by context)."""
    return F.lower(_col(c))


def strip_punct_digits(c: Column | str) -> Column:
    """Delete the 32 ASCII punctuation marks and the digits, without inserting spaces."""
    return F.translate(_col(c), PUNCT_DIGITS, "")


def squeeze_whitespace(c: Column | str) -> Column:
    """Replace each run of whitespace by one space and trim both ends."""
    # After the replacement every whitespace run is a single U+0020, so trimming spaces
    # trims all whitespace.
    return F.trim(F.regexp_replace(_col(c), WS_RUN_PATTERN, " "))


def clean_light(c: Column | str) -> Column:
    """Training cleaner: mentions, then links, then whitespace. Null becomes ''."""
    return squeeze_whitespace(strip_urls(strip_mentions(null_to_empty(c))))


def clean_full(c: Column | str) -> Column:
    """Scoring cleaner, in this order: null to '', mentions, links, lower-case,
    punctuation and digits, whitespace. Applied once; it is not idempotent."""
    return squeeze_whitespace(
        strip_punct_digits(lowercase(strip_urls(strip_mentions(null_to_empty(c))))))


def clean_social(c: Column | str) -> Column:
    """Ingestion cleaner for texts pulled from social-media APIs.

    In order: links ('http://', 'https://', 'www.' with the rest of the word); '@' or
    '#' tags made of ASCII letters, digits and '_'; a leading 'RT' token; emoticon
    tokens; every character outside printable ASCII (line breaks vanish without a
    space); a run of digits that starts a space-delimited word; then runs of spaces
    squeezed and the ends trimmed. Case and other punctuation stay.
    """
    x = null_to_empty(c)
    x = F.regexp_replace(x, SOCIAL_LINK_PATTERN, "")
    x = F.regexp_replace(x, SOCIAL_TAG_PATTERN, "")
    x = F.regexp_replace(x, SOCIAL_RETWEET_PATTERN, "")
    x = F.regexp_replace(x, SOCIAL_EMOTICON_PATTERN, "")
    x = F.regexp_replace(x, NON_PRINTABLE_ASCII_PATTERN, "")
    x = F.regexp_replace(x, LEADING_DIGITS_PATTERN, "")
    return F.trim(F.regexp_replace(x, " +", " "))
