"""Text expressions: UTF-16 length, title cleaning, query keys and tokens.

All are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalink.settings import DEFAULT_TITLE_PATTERNS, DEFAULT_TOKEN_PATTERN


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf16_length(c) -> Column:
    """Length in UTF-16 code units: a character outside the Basic Multilingual Plane counts 2.

    Spark's ``length`` counts code points, which differs for emoji and other astral characters.
    Null stays null.
    """
    return F.floor(F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")


def clean_title(c, patterns: Iterable[str] = DEFAULT_TITLE_PATTERNS) -> Column:
    """Erase every match of each pattern, in order; nothing is trimmed. Null stays null."""
    out = _col(c)
    for pattern in patterns:
        out = F.regexp_replace(out, pattern, "")
    return out


def lower_query(c) -> Column:
    """The search and cache key of a title: the title lower-cased, with null as ''."""
    return F.lower(F.coalesce(_col(c), F.lit("")))


def tokens(c, pattern: str = DEFAULT_TOKEN_PATTERN) -> Column:
    """Distinct tokens of a text: the maximal runs of ``pattern`` in its lower-cased form."""
    return F.array_distinct(F.regexp_extract_all(F.lower(_col(c)), F.lit(pattern), 0))


def has_token(c, pattern: str = DEFAULT_TOKEN_PATTERN) -> Column:
    """True when the lower-cased text holds at least one token."""
    return F.lower(_col(c)).rlike(pattern)
