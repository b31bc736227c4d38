"""Column functions for cleaning and tokenising text.

All functions map Columns to Columns with built-in Spark SQL expressions, so
they stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.stopwords import ENGLISH_STOP_WORDS

# Characters that the clean word count deletes: anything except ASCII letters,
# ASCII digits and Java whitespace (space, tab, LF, vertical tab, form feed, CR).
NOT_ALNUM = r"[^a-zA-Z0-9\s]"

# Token delimiters of the word count: space, tab, LF, CR and form feed.
# Vertical tab is not among them, so it stays inside a token.
TOKEN_DELIMITERS = "[ \t\n\r\f]+"

# Characters that term normalisation deletes after lowercasing: anything
# except a-z and Java whitespace.
NOT_LOWER_LETTER = r"[^a-z\s]"

# Term separator: runs of Java whitespace, vertical tab included.
WHITESPACE_RUN = r"\s+"

# Literal, case-sensitive markers around a book body.
START_MARKER = "*** START OF"
END_MARKER = "*** END OF"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_punctuation(text: Column | str) -> Column:
    """Delete every character that is not an ASCII letter, digit or whitespace; case is kept."""
    return F.regexp_replace(_col(text), NOT_ALNUM, "")


def whitespace_tokens(text: Column | str) -> Column:
    """Split on space, tab, LF, CR and form feed; empty tokens are dropped."""
    return F.array_remove(F.split(_col(text), TOKEN_DELIMITERS), "")


def clean_tokens(text: Column | str, lowercase: bool = False) -> Column:
    """Tokens of the clean word count: punctuation deleted, then whitespace-split."""
    cleaned = strip_punctuation(text)
    if lowercase:
        cleaned = F.lower(cleaned)
    return whitespace_tokens(cleaned)


def strip_boilerplate(text: Column | str, start: str = START_MARKER,
                      end: str = END_MARKER) -> Column:
    """Keep the text after the last start marker, then before the first end marker.

    A missing marker cuts nothing on its side.  The rest of the start-marker
    line stays in the body.
    """
    after_start = F.substring_index(_col(text), start, -1)
    return F.substring_index(after_start, end, 1)


def normalize_text(text: Column | str) -> Column:
    """Lowercase, then delete everything except a-z and whitespace (digits go too)."""
    return F.regexp_replace(F.lower(_col(text)), NOT_LOWER_LETTER, "")


def regex_tokens(text: Column | str, pattern: str = WHITESPACE_RUN,
                 lowercase: bool = True) -> Column:
    """Split on a regex and drop empty strings; lowercase first unless told not to."""
    c = F.lower(_col(text)) if lowercase else _col(text)
    return F.array_remove(F.split(c, pattern), "")


def remove_stop_words(tokens: Column | str, words=ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words from a token array, keeping order and repeats."""
    stop = list(words)
    return F.filter(_col(tokens), lambda t: ~t.isin(stop))


def body_terms(text: Column | str) -> Column:
    """Ordered normalised terms of a book body, stop words removed, repeats kept."""
    return remove_stop_words(regex_tokens(normalize_text(strip_boilerplate(text)),
                                          lowercase=False))
