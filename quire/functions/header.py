"""Column functions that read book header fields out of a whole text.

Each field takes the first match anywhere in the text; labels are
case-insensitive and unanchored, so an earlier ``Subtitle:`` is read as the
title.  A missing field gives ``''``; a missing or impossible date gives a NULL
year.  Patterns are Java regular expressions, evaluated by Spark in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header label patterns; group 1 is the field value.  In Java regex, '.' stops
# at CR, LF, U+0085, U+2028 and U+2029, and '\s' also matches line ends.
TITLE_PATTERN = r"(?i)Title:\s*(.+)"
AUTHOR_PATTERN = r"(?i)Author:\s*(.+)"
RELEASE_DATE_PATTERN = r"(?i)Release Date:\s*([A-Za-z]+ \d{1,2}, \d{4}|[A-Za-z]+, \d{4})"
LANGUAGE_PATTERN = r"(?i)Language:\s*([A-Za-z\-]+)"
ENCODING_PATTERN = r"(?i)Character set encoding:\s*([^\s\r\n]+)"

# Parenthesised asides removed from author names, shortest match each.
PARENTHESES_PATTERN = r"\(.*?\)"

# Date formats tried in order for the release year; the first real date wins.
RELEASE_DATE_FORMATS = ("MMMM d, yyyy", "MMM d, yyyy", "MMMM, yyyy", "MMM, yyyy")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """The last '/'-separated segment of a path."""
    return F.substring_index(_col(path), "/", -1)


def extract_title(text: Column | str) -> Column:
    """Rest of the line after 'Title:', trimmed of spaces (tabs stay)."""
    return F.trim(F.regexp_extract(_col(text), TITLE_PATTERN, 1))


def extract_author(text: Column | str) -> Column:
    """Rest of the line after 'Author:', every '(...)' removed, trimmed of spaces."""
    raw = F.regexp_extract(_col(text), AUTHOR_PATTERN, 1)
    return F.trim(F.regexp_replace(raw, PARENTHESES_PATTERN, ""))


def extract_release_date(text: Column | str) -> Column:
    """Date text shaped 'Month d, yyyy' or 'Month, yyyy' after 'Release Date:'."""
    return F.regexp_extract(_col(text), RELEASE_DATE_PATTERN, 1)


def extract_language(text: Column | str) -> Column:
    """First run of letters and hyphens after 'Language:', upper-cased."""
    return F.upper(F.regexp_extract(_col(text), LANGUAGE_PATTERN, 1))


def extract_encoding(text: Column | str) -> Column:
    """First non-whitespace run after 'Character set encoding:', case kept."""
    return F.regexp_extract(_col(text), ENCODING_PATTERN, 1)


def release_year(date_str: Column | str) -> Column:
    """Year of the first format that parses to a real date, else NULL (never an error)."""
    c = _col(date_str)
    parsed = F.coalesce(*[F.try_to_date(c, fmt) for fmt in RELEASE_DATE_FORMATS])
    return F.year(parsed).cast("int")
