"""The catalogue filter bar as one Spark predicate.

A ``FilterSpec`` holds the user's settings and yields a single ``Column``;
inactive settings contribute nothing, so the predicate Catalyst sees is
exactly the active conjunction and pushes down to the Parquet scan where the
column allows it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_FIRST_YEAR = 1990
DEFAULT_LAST_YEAR = 2025


def _any_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def title_matches(pattern: str, column: str = "primaryTitle") -> Column:
    """Unanchored regular-expression search, case ignored for all Unicode
    letters; a null title searches as the empty text."""
    return F.coalesce(F.col(column), F.lit("")).rlike(f"(?iu){pattern}")


def packed_contains_any(column: str, codes: list[str] | tuple[str, ...]) -> Column:
    """True when the packed text (null as empty) contains any code as a plain,
    case-sensitive substring; ``AS`` therefore also matches ``XAS``."""
    text = F.coalesce(F.col(column), F.lit(""))
    return _any_of([text.contains(F.lit(c)) for c in codes])


def packed_overlaps(column: str, codes: list[str] | tuple[str, ...]) -> Column:
    """Exact-code variant: true when a comma-separated code equals a chosen one."""
    return F.arrays_overlap(
        F.split(F.coalesce(F.col(column), F.lit("")), ","), F.array(*[F.lit(c) for c in codes])
    )


@dataclass(frozen=True)
class FilterSpec:
    """Settings of the filter bar.

    ``year_range`` is inclusive at both ends. Its default start is
    ``max(1990, earliest catalogue year)``; every catalogue row lies at or after
    the earliest year, so that bound is the same as 1990 and needs no pass
    over the data.
    """

    year_range: tuple[int, int] = (DEFAULT_FIRST_YEAR, DEFAULT_LAST_YEAR)
    min_votes: int = 0
    genres: tuple[str, ...] = ()
    include_adult: bool = False
    query: str = ""
    regions: tuple[str, ...] = ()
    languages: tuple[str, ...] = ()
    exact_locales: bool = False

    def condition(self, columns: list[str] | None = None) -> Column:
        """The conjunction of the active settings. ``columns`` lists the
        input's columns; the adult, region and language settings apply only
        when their column exists."""
        has = (lambda c: True) if columns is None else (lambda c: c in columns)
        lo, hi = self.year_range
        conds = [
            F.col("startYear").between(F.lit(lo), F.lit(hi)),
            F.coalesce(F.col("numVotes"), F.lit(0)) >= F.lit(self.min_votes),
        ]
        if self.genres:
            conds.append(F.col("genre").isin(*self.genres))
        if not self.include_adult and has("isAdult"):
            conds.append(F.coalesce(F.col("isAdult"), F.lit(0)) == F.lit(0))
        if self.query:
            conds.append(title_matches(self.query))
        locale = packed_overlaps if self.exact_locales else packed_contains_any
        if self.regions and has("regions"):
            conds.append(locale("regions", self.regions))
        if self.languages and has("languages"):
            conds.append(locale("languages", self.languages))
        return reduce(lambda a, b: a & b, conds)

    def apply(self, catalogue: DataFrame) -> DataFrame:
        return catalogue.where(self.condition(catalogue.columns))


def filter_genres(d: DataFrame, genres: list[str] | tuple[str, ...]) -> DataFrame:
    """Rows of the chosen genres only (exact match); no genres keeps all rows."""
    return d.where(F.col("genre").isin(*genres)) if genres else d


def filter_regions(d: DataFrame, regions: list[str] | tuple[str, ...]) -> DataFrame:
    return d.where(packed_contains_any("regions", regions)) if regions else d


def filter_languages(d: DataFrame, languages: list[str] | tuple[str, ...]) -> DataFrame:
    return d.where(packed_contains_any("languages", languages)) if languages else d


def search_title(d: DataFrame, query: str) -> DataFrame:
    return d.where(title_matches(query)) if query else d


def runtime_window(d: DataFrame, low: float = 40, high: float = 240) -> DataFrame:
    """Rows with a rating and a runtime inside ``[low, high]``."""
    return d.where(
        F.col("averageRating").isNotNull()
        & F.col("runtimeMinutes").isNotNull()
        & F.col("runtimeMinutes").between(F.lit(low), F.lit(high))
    )


def popular_since(min_votes: int, start_year: int) -> Column:
    """Predicate of the light view: enough votes and recent enough (nulls fail)."""
    return (F.col("numVotes") >= F.lit(min_votes)) & (F.col("startYear") >= F.lit(start_year))
