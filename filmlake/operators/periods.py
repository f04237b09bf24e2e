"""Period-by-genre aggregates, facet lists and catalogue-wide bounds.

The period tables are small (periods x genres) however large the catalogue
is, so each is one hash aggregation with a map-side partial step: a hot genre
such as Drama is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-null values, summed as decimals so the result does not
    depend on the order in which partitions are combined."""
    c = F.col(c) if isinstance(c, str) else c
    total = F.sum(c.cast("decimal(38,12)")).cast("double")
    return F.try_divide(total, F.count(c).cast("double"))


def agg_by_period(catalogue: DataFrame, period: str, out_name: str | None = None) -> DataFrame:
    """Per period and non-null genre: distinct titles, mean rating over the
    rows, and the vote total (0 when all are null).

    ``(tconst, genre)`` is the catalogue's key, so counting rows of a group
    counts its distinct titles without a second aggregation level.
    """
    out_name = out_name or period
    return (
        catalogue.where(F.col("genre").isNotNull())
        .groupBy(F.col(period).alias(out_name), "genre")
        .agg(
            F.count("tconst").alias("count"),
            exact_mean("averageRating").alias("avg_rating"),
            F.coalesce(F.sum("numVotes"), F.lit(0)).cast("bigint").alias("total_votes"),
        )
        .orderBy(out_name, "genre")
    )


def agg_year_genre(catalogue: DataFrame) -> DataFrame:
    """Per release year and genre: titles, mean rating, total votes."""
    return agg_by_period(catalogue, "startYear", "year")


def agg_decade_genre(catalogue: DataFrame) -> DataFrame:
    """Per decade and genre, computed from the titles themselves."""
    return agg_by_period(catalogue, "decade")


def genre_facets(catalogue: DataFrame) -> DataFrame:
    """Distinct non-null genres offered as filter choices."""
    return catalogue.where(F.col("genre").isNotNull()).select("genre").distinct()


def locale_facets(catalogue: DataFrame) -> DataFrame:
    """Distinct region and language codes inside the packed locale columns."""
    parts = []
    for kind, column in (("region", "regions"), ("language", "languages")):
        if column in catalogue.columns:
            parts.append(
                catalogue.where(F.col(column).isNotNull()).select(
                    F.lit(kind).alias("kind"),
                    F.explode(F.split(F.col(column), ",")).alias("code"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def year_bounds(
    catalogue: DataFrame,
    *,
    floor_year: int = 1990,
    default_end: int = 2025,
    empty_min: int = 1900,
) -> DataFrame:
    """The year slider's bounds: earliest year (``empty_min`` when there is
    none), default start ``max(floor_year, min_year)`` and default end."""
    min_year = F.coalesce(F.min("startYear"), F.lit(empty_min)).cast("bigint")
    return catalogue.agg(min_year.alias("min_year")).select(
        "min_year",
        F.greatest(F.lit(floor_year).cast("bigint"), F.col("min_year")).alias("default_start"),
        F.lit(default_end).cast("bigint").alias("default_end"),
    )


def distinct_titles_per_genre_approx(catalogue: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct titles per genre; ``rsd`` is the
    relative standard deviation (0.01 keeps a 5% bound at five deviations).
    Sketches merge across tasks, so no title list is ever shuffled."""
    return (
        catalogue.where(F.col("genre").isNotNull())
        .groupBy("genre")
        .agg(F.approx_count_distinct("tconst", rsd=rsd).cast("double").alias("titles_estimate"))
    )
