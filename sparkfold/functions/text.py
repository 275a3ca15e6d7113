"""Tokenising text into words and hashtags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters other than ASCII letters, digits and underscore separate
# normalised words (the ASCII meaning of \W).
NON_WORD_PATTERN = "[^A-Za-z0-9_]+"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(text: Column | str) -> Column:
    """Tokens of ``text`` split on the single space character, empties dropped.

    Tabs and other white space stay inside tokens.
    """
    return F.filter(F.split(_as_col(text), " ", -1), lambda t: t != "")


def normalized_words(text: Column | str, pattern: str = NON_WORD_PATTERN) -> Column:
    """Lower-cased tokens of ``text`` split on ``pattern``, empties dropped."""
    parts = F.filter(F.split(_as_col(text), pattern, -1), lambda t: t != "")
    return F.transform(parts, lambda t: F.lower(t))


def hashtags(text: Column | str) -> Column:
    """Space-separated tokens that start with '#', kept exactly as written."""
    return F.filter(space_tokens(text), lambda t: t.startswith("#"))


def decode_utf8(raw: Column | str) -> Column:
    """Bytes decoded as UTF-8; invalid sequences become U+FFFD. NULL stays NULL."""
    return F.make_valid_utf8(_as_col(raw).cast("string"))
