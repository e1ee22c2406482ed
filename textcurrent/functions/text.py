"""Text features: word tokens, hashtags, mentions and normalised text.

All of these are built-in Spark expressions (regular expressions and array functions), so
they run inside the JVM stage that reads the rows. Only Unicode NFC normalisation, which
Spark SQL lacks, is a vectorised pandas helper.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The model sees at most 512 positions: a start token, 510 word tokens and an end token.
MAX_TOKENS = 510

# A word token is a maximal run of Unicode letters (general category L).
WORD_PATTERN = r"\p{L}+"
# A hashtag is '#' then a maximal run of Unicode letters, decimal digits and underscores.
HASHTAG_PATTERN = r"#([\p{L}\p{Nd}_]+)"
# A mention is '@' then a maximal run of ASCII letters, digits, underscores and dots.
MENTION_PATTERN = r"@([A-Za-z0-9_.]+)"
# The characters Python's str.split() treats as white space, written out for Java's regex.
WHITESPACE_CLASS = (r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029"
                    r"\u202F\u205F\u3000]")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_word_tokens(text: Column | str) -> Column:
    """Every letter-run token of the lower-cased text, in text order; NULL text gives []."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(text), F.lit(""))),
                                F.lit(WORD_PATTERN), 0)


def word_tokens(text: Column | str, limit: int = MAX_TOKENS) -> Column:
    """The first ``limit`` letter-run tokens of the lower-cased text."""
    return F.slice(all_word_tokens(text), 1, limit)


def token_set(text: Column | str) -> Column:
    """The distinct letter-run tokens of the whole lower-cased text."""
    return F.array_distinct(all_word_tokens(text))


def hashtags(text: Column | str) -> Column:
    """Distinct lower-cased hashtags of a text, without the '#'."""
    found = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(HASHTAG_PATTERN), 1)
    return F.array_distinct(F.transform(found, lambda t: F.lower(t)))


def mentions(text: Column | str) -> Column:
    """Distinct lower-cased mentioned names, trailing dots removed, empty names dropped."""
    found = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(MENTION_PATTERN), 1)
    cleaned = F.transform(found, lambda m: F.regexp_replace(F.lower(m), r"\.+$", ""))
    return F.array_distinct(F.filter(cleaned, lambda m: m != F.lit("")))


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form of each text; NULL stays NULL."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def normalized_text(text: Column | str) -> Column:
    """NFC, lower case, white-space runs collapsed to one space, ends trimmed.

    ASCII text is already in NFC, so only other rows take the pandas helper's result.
    """
    t = _col(text)
    composed = F.when(t.rlike(r"^[\x00-\x7F]*$"), t).otherwise(nfc(t))
    collapsed = F.regexp_replace(F.lower(composed), WHITESPACE_CLASS + "+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def code_point_length(text: Column | str) -> Column:
    """Number of Unicode code points (Spark's length counts code points, not UTF-16 units)."""
    return F.length(_col(text))
