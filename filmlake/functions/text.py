"""Column expressions that clean the text of raw catalogue dumps.

Every function here returns a native Spark ``Column`` so the work stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a dump writes instead of a value. The dump's own marker is ``\N``;
# the rest are the spellings that common CSV readers treat as missing by
# default. A field equal to one of these, exactly, is null.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "\\N",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Genre spellings that name the same genre, matched case-sensitively after
# trimming. Other tokens pass through unchanged.
GENRE_ALIASES: dict[str, str] = {
    "Science Fiction": "Sci-Fi",
    "Noir": "Film-Noir",
    "Rom-Com": "Romance",
}

# Leading or trailing white space of any Unicode kind (tabs included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def null_if_token(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null when the text is null or exactly one of ``tokens``; else the text unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~c.isin(*tokens), c)


def strip_space(c: Column) -> Column:
    """Remove white space at both ends, tabs and Unicode spaces included."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def canonical_genres(c: Column | str, aliases: dict[str, str] | None = None) -> Column:
    """Canonical packed genre list: split on commas, trim, drop empties, map
    aliases, deduplicate, sort by code point and join with ``,``.

    A null input gives the empty string, as does a list of empty tokens.
    """
    c = F.col(c) if isinstance(c, str) else c
    aliases = GENRE_ALIASES if aliases is None else aliases
    alias_map = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    tokens = F.transform(F.split(F.coalesce(c, F.lit("")), ",", -1), strip_space)
    tokens = F.filter(tokens, lambda t: t != F.lit(""))
    mapped = F.transform(tokens, lambda t: F.coalesce(F.try_element_at(alias_map, t), t))
    return F.array_join(F.array_sort(F.array_distinct(mapped)), ",")


def sorted_distinct_join(values: Column, sep: str) -> Column:
    """Join the distinct non-null values of an aggregated array, sorted by code
    point; null when there are none."""
    arr = F.array_sort(F.array_distinct(values))
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))
