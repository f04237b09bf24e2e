"""Native column expressions shared by the catalogue operators."""

from filmlake.functions.numbers import (
    decade_of,
    mask_outside,
    movie_label,
    parse_number,
    parse_whole_number,
    weighted_score,
)
from filmlake.functions.text import (
    GENRE_ALIASES,
    NULL_TOKENS,
    canonical_genres,
    null_if_token,
    sorted_distinct_join,
    strip_space,
)

__all__ = [
    "GENRE_ALIASES",
    "NULL_TOKENS",
    "canonical_genres",
    "decade_of",
    "mask_outside",
    "movie_label",
    "null_if_token",
    "parse_number",
    "parse_whole_number",
    "sorted_distinct_join",
    "strip_space",
    "weighted_score",
]
