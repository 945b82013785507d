"""Job settings and their defaults."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Title-cleaning patterns, applied one after another, each erasing every match.
# Order matters: merging them into one alternation changes the result.
DEFAULT_TITLE_PATTERNS: tuple[str, ...] = (
    "VHS",
    r"\((.*?)\)",
    r"\[(.*?)\]",
    "&amp",
    "[^A-Za-z0-9 ]+",
)

# A token is a maximal run of these characters in lower-cased text.
DEFAULT_TOKEN_PATTERN = "[a-z0-9]+"


@dataclass(frozen=True)
class Settings:
    """Parameters of the enrichment job.

    min_year, max_year: reviews whose UTC year lies in [min_year, max_year] survive.
    require_review_text: drop reviews whose text is null or empty (white space counts as text).
    title_limit, title_keep: the title-length gate on raw titles, in UTF-16 code units.
        ``keep="long"`` keeps titles of at least ``title_limit`` units, ``keep="short"``
        keeps titles of at most ``title_limit`` units, and a limit <= 0 keeps everything.
    title_patterns: regular expressions erased from titles, in order.
    max_query_length: queries of this many UTF-16 code units or more are not searched.
    fetch: the most posts kept per query, newest (largest id) first.
    token_pattern: what a searchable token is.
    keep_empty: keep products whose search found nothing, with an empty post list.
    """

    min_year: int = 2011
    max_year: int = 2013
    require_review_text: bool = True
    title_limit: int = 100
    title_keep: str = "long"
    title_patterns: tuple[str, ...] = field(default=DEFAULT_TITLE_PATTERNS)
    max_query_length: int = 500
    fetch: int = 500
    token_pattern: str = DEFAULT_TOKEN_PATTERN
    keep_empty: bool = True

    def __post_init__(self) -> None:
        if self.title_keep not in ("long", "short"):
            raise ValueError(f"title_keep must be 'long' or 'short', not {self.title_keep!r}")
        if self.min_year > self.max_year:
            raise ValueError("min_year must not exceed max_year")
        if self.fetch < 1:
            raise ValueError("fetch must be at least 1")

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)
