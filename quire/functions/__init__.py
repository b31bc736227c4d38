"""Column-level building blocks: text cleaning, tokenising and header extraction."""

from quire.functions.header import (
    extract_author,
    extract_encoding,
    extract_language,
    extract_release_date,
    extract_title,
    file_name,
    release_year,
)
from quire.functions.stopwords import ENGLISH_STOP_WORDS
from quire.functions.text import (
    body_terms,
    clean_tokens,
    normalize_text,
    regex_tokens,
    remove_stop_words,
    strip_boilerplate,
    strip_punctuation,
    whitespace_tokens,
)

__all__ = [
    "ENGLISH_STOP_WORDS",
    "body_terms",
    "clean_tokens",
    "extract_author",
    "extract_encoding",
    "extract_language",
    "extract_release_date",
    "extract_title",
    "file_name",
    "normalize_text",
    "regex_tokens",
    "release_year",
    "remove_stop_words",
    "strip_boilerplate",
    "strip_punctuation",
    "whitespace_tokens",
]
