"""Per-director and per-year summaries of the catalogue.

Both are single hash aggregations over catalogue rows with map-side partial
aggregation, so a prolific director or a dominant genre is pre-summed in every
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.catalogue import DIRECTOR_ROLES, credits_in_roles, person_names
from filmlake.operators.periods import exact_mean


def director_stats(catalogue: DataFrame, principals: DataFrame, names: DataFrame) -> DataFrame:
    """Per director name: catalogue titles directed, mean title rating, total
    votes and the best title by weighted score (ties by id).

    Names come from the credits rather than from the catalogue's packed
    director text, so a name that itself contains a comma stays whole; each
    title counts once per name, however many genre rows or repeated credits
    it has."""
    titles = catalogue.groupBy("tconst").agg(
        F.first("averageRating", ignorenulls=True).alias("averageRating"),
        F.first("numVotes", ignorenulls=True).alias("numVotes"),
        F.first("weighted_score", ignorenulls=True).alias("weighted_score"),
    )
    credits = credits_in_roles(principals, DIRECTOR_ROLES).join(titles.select("tconst"), "tconst", "left_semi")
    named = (
        credits.distinct()
        .join(person_names(names), "nconst")
        .where(F.col("name").isNotNull())
        .select("tconst", F.col("name").alias("director"))
        .distinct()
    )
    per_name = named.join(titles, "tconst")
    best = F.min(
        F.struct(
            F.coalesce(-F.col("weighted_score"), F.lit(float("inf"))).alias("s"),
            F.col("tconst").alias("t"),
        )
    )
    return per_name.groupBy("director").agg(
        F.count(F.lit(1)).cast("bigint").alias("titles"),
        exact_mean("averageRating").alias("avg_rating"),
        F.coalesce(F.sum("numVotes"), F.lit(0)).cast("bigint").alias("total_votes"),
        best.getField("t").alias("best_tconst"),
    )


def genre_year_share(catalogue: DataFrame) -> DataFrame:
    """Per release year and genre: distinct titles and their share of all
    titles released that year (a title with three genres counts in each)."""
    per_cell = (
        catalogue.where(F.col("genre").isNotNull())
        .groupBy(F.col("startYear").alias("year"), "genre")
        .agg(F.count(F.lit(1)).alias("titles"))
    )
    per_year = (
        catalogue.groupBy(F.col("startYear").alias("year"))
        .agg(F.count_distinct("tconst").alias("year_titles"))
    )
    return per_cell.join(per_year, "year").select(
        "year",
        "genre",
        F.col("titles").cast("bigint").alias("titles"),
        (F.col("titles") / F.col("year_titles")).alias("share"),
    )
