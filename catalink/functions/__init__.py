"""Column expressions shared by the operators: text, time and strict JSON parsing."""

from catalink.functions.text import clean_title, lower_query, tokens, utf16_length
from catalink.functions.time import utc_year_bounds

__all__ = ["clean_title", "lower_query", "tokens", "utf16_length", "utc_year_bounds"]
