"""Word tokens of review text and of search queries.

A token is a maximal run of Unicode letters or decimal digits in the
lower-cased text; everything else separates tokens, so a combining accent
splits a word. There is no stemming and there are no stop words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def tokens(text: Column | str) -> Column:
    """Array of the tokens of a text column, in order, repeats kept; NULL text gives NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(t), F.lit(TOKEN_PATTERN), 0)


def distinct_tokens(text: Column | str) -> Column:
    """Distinct tokens of a text column."""
    return F.array_distinct(tokens(text))


def token_count(text: Column | str) -> Column:
    """Number of tokens, 0 for NULL text."""
    return F.coalesce(F.array_size(tokens(text)), F.lit(0))
