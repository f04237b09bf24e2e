"""Column expressions that parse and derive the catalogue's numbers.

Parsing never throws: malformed text becomes null, so the build works the same
with Spark's ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlake.functions.text import null_if_token


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A decimal number with or without an exponent. Spark's own cast also takes
# suffixes (90d), hexadecimal numbers and words for infinity.
DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_number(c: Column | str) -> Column:
    """The number a text spells, as double; null for null tokens and text that
    is not a decimal number."""
    text = null_if_token(_col(c))
    return F.when(text.rlike(DECIMAL_NUMBER), text).try_cast("double")


def parse_whole_number(c: Column | str) -> Column:
    """The whole number a text spells, as bigint; null when the text is not a
    number or not whole (``1999.0`` is 1999, ``1999.5`` is null)."""
    d = parse_number(c)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def mask_outside(c: Column | str, low: float | None, high: float | None) -> Column:
    """The value when it lies within ``[low, high]``; null otherwise. A bound of
    ``None`` is open."""
    c = _col(c)
    keep = F.lit(True)
    if low is not None:
        keep = keep & (c >= F.lit(low))
    if high is not None:
        keep = keep & (c <= F.lit(high))
    return F.when(keep, c)


def decade_of(year: Column | str) -> Column:
    """Start of the year's decade (1994 -> 1990), as bigint."""
    y = _col(year)
    return (F.floor(y / F.lit(10)) * F.lit(10)).cast("bigint")


def weighted_score(rating: Column | str, votes: Column | str) -> Column:
    """Vote-weighted score ``rating * log10(votes + 1)``; missing votes count as 0."""
    return _col(rating) * F.log10(F.coalesce(_col(votes), F.lit(0)) + F.lit(1))


def movie_label(title: Column | str, year: Column | str) -> Column:
    """Display label ``"Title (Year)"``, with ``Untitled`` and ``?`` for nulls."""
    return F.concat(
        F.coalesce(_col(title), F.lit("Untitled")),
        F.lit(" ("),
        F.coalesce(_col(year).cast("string"), F.lit("?")),
        F.lit(")"),
    )
