"""Overview figures for any filter setting, from small summaries of the catalogue.

The summaries hold one row per release year, genre and adult flag: exact sums of
ratings and votes, and a HyperLogLog sketch of the title ids. Their size depends on
the number of years and genres only, so a catalogue of any size is answered from a
few thousand rows. A title has one year and one adult flag, so the titles of different
years and flags add up; only the sketches of different genres have to be merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: With 2^14 registers a merged sketch has a standard error of 0.8%.
PRECISION = 14
SUMS = ("titles", "rating_sum", "rating_n", "votes")


def summarise(catalogue: DataFrame, precision: int = PRECISION) -> DataFrame:
    """The summaries: ``startYear``, ``genre``, ``isAdult``, the ``sketch`` of the
    title ids, and the sums over the rows."""
    adult = (F.coalesce("isAdult", F.lit(0)) != 0).alias("isAdult")
    return catalogue.groupBy("startYear", "genre", adult).agg(
        F.hll_sketch_agg("tconst", precision).alias("sketch"),
        F.sum(F.col("averageRating").cast("decimal(38,12)")).alias("rating_sum"),
        F.count("averageRating").alias("rating_n"),
        F.sum("numVotes").alias("votes"),
    )


def _figures(years: DataFrame, *setting: str) -> DataFrame:
    """Headline figures per setting, from its sums per year."""
    fewer, later = F.col("titles"), -F.col("startYear")
    return years.groupBy(*setting).agg(
        F.coalesce(F.sum("titles"), F.lit(0)).cast("double").alias("movies"),
        F.try_divide(F.sum("rating_sum").cast("double"), F.sum("rating_n").cast("double")).alias("avg_rating"),
        F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("total_votes"),
        F.max_by("startYear", F.struct(fewer, later)).alias("busiest_year"),
    )


def figures_for(
    summaries: DataFrame,
    first_year: int,
    last_year: int,
    genres: tuple[str, ...] = (),
    include_adult: bool = False,
) -> DataFrame:
    """One row of figures for a range of years, any number of genres (none: all
    rows, also those without a genre) and the adult setting. Nothing found gives 0,
    null, 0, null."""
    kept = summaries.where(F.col("startYear").between(first_year, last_year))
    if genres:
        kept = kept.where(F.col("genre").isin(*genres))
    if not include_adult:
        kept = kept.where(~F.col("isAdult"))
    titles = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("titles")
    return _figures(kept.groupBy("startYear").agg(titles, *[F.sum(c).alias(c) for c in SUMS[1:]]))


def figures_by_filter(summaries: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Figures for every first year in a range, every pair of genres (or one genre
    twice) and both adult settings, as far as some row meets the setting.

    The titles of two genres are those of each less those in both. Only the last number
    needs merged sketches, found within a year; all else adds up from plain numbers."""
    cells = summaries.where(F.col("genre").isNotNull() & F.col("startYear").between(first_year, last_year))
    cells = cells.withColumn("titles", F.hll_sketch_estimate("sketch"))
    genres = [F.lit(r.genre) for r in cells.select("genre").distinct().collect()]
    key = ("startYear", "isAdult")
    pair = (F.least("genre", "other").alias("genre_a"), F.greatest("genre", "other").alias("genre_b"))
    other = F.explode(F.array(*genres) if genres else F.array().cast("array<string>")).alias("other")
    single = cells.select(*key, "genre", *SUMS, other).select(*key, *pair, *SUMS)
    second = cells.select(*key, F.col("genre").alias("other"), F.col("sketch").alias("sketch_2"), F.col("titles").alias("titles_2"))
    merged = F.hll_sketch_estimate(F.hll_union("sketch", "sketch_2"))
    both = cells.join(second, list(key)).where("genre < other")
    both = both.select(*key, *pair, (merged - F.col("titles") - F.col("titles_2")).alias("titles"))
    adult = F.when(F.col("isAdult"), F.array(F.lit(True))).otherwise(F.array(F.lit(True), F.lit(False)))
    years = (
        single.unionByName(both, allowMissingColumns=True)
        .withColumn("include_adult", F.explode(adult))
        .groupBy("genre_a", "genre_b", "include_adult", "startYear")
        .agg(*[F.sum(c).alias(c) for c in SUMS])
    )
    starts = F.explode(F.sequence(F.lit(first_year).cast("bigint"), F.col("startYear"))).alias("from_year")
    return _figures(years.select("*", starts), "from_year", "genre_a", "genre_b", "include_adult")
