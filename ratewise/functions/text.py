"""Tokenisation of review text as column expressions (JVM-side, no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.split() treats as white space: ASCII blanks, the
# information separators 0x1c-0x1f, NEL, no-break space and the Unicode space
# separators, line and paragraph separators.
WHITESPACE_CLASS = (
    "\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
)
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b)))
              + "\u2028\u2029\u202f\u205f\u3000")

# ASCII punctuation, as in Python's string.punctuation.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Characters stripped from both ends of a token before a lexicon lookup.
SENTIMENT_STRIP = '.,!"?'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_whitespace(text: Column | str) -> Column:
    """Non-empty runs of non-white-space characters; null text gives an empty array."""
    words = F.split(F.translate(_col(text), WHITESPACE, " " * len(WHITESPACE)), " ")  # far faster than a pattern of all blanks
    return F.coalesce(F.array_remove(words, ""), F.array().cast("array<string>"))


def normalize_delete(text: Column | str) -> Column:
    """Lower-case and delete every ASCII punctuation character."""
    return F.translate(F.lower(_col(text)), ASCII_PUNCTUATION, "")


def normalize_space(text: Column | str) -> Column:
    """Lower-case and replace every ASCII punctuation character by a space."""
    return F.translate(F.lower(_col(text)), ASCII_PUNCTUATION, " " * len(ASCII_PUNCTUATION))


def tokens(text: Column | str, mode: str = "delete") -> Column:
    """Tokens of ``text`` in one of three modes: raw, delete or space."""
    if mode == "raw":
        return split_whitespace(text)
    if mode == "delete":
        return split_whitespace(normalize_delete(text))
    if mode == "space":
        return split_whitespace(normalize_space(text))
    raise ValueError(f"unknown tokenisation mode {mode!r}")


def strip_chars(token: Column, chars: str = SENTIMENT_STRIP) -> Column:
    """Strip any of ``chars`` from both ends of a token."""
    cls = "".join("\\" + c if c in "\\^-]" else c for c in chars)
    return F.regexp_replace(token, f"^[{cls}]+|[{cls}]+$", "")


def text_length(text: Column | str) -> Column:
    """Character count; null text has length 0."""
    return F.coalesce(F.length(_col(text)), F.lit(0))


def log_length(text: Column | str) -> Column:
    """ln(1 + character count), null text counting 0."""
    return F.log1p(text_length(text).cast("double"))


def strip_whitespace(text: Column | str) -> Column:
    """Trim every Unicode white-space character (as Python's str.strip does) from both ends."""
    return F.regexp_replace(_col(text), f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")
