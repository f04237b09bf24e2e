"""Build the cleaned movie catalogue from the raw dumps.

The catalogue (``movies_clean``) has one row per retained movie and canonical
genre, with its rating, directors and alternative-title locales attached. It is
built as one lazy plan:

1. type the title dump, keep movies released from ``min_year`` on, mask
   implausible runtimes and canonicalise the genre list;
2. left-join ratings and keep titles with enough votes;
3. reduce credits and alternative titles to the retained titles with
   semi-joins *before* the wide work (name lookup, grouping), so the credit and
   alias dumps are cut down to the movies at the scan side of the shuffle;
4. aggregate directors and locales per title and attach them;
5. explode the genre list into rows.

All per-title aggregates come out hash-partitioned on ``tconst``, so attaching
them to the movies needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions import (
    NULL_TOKENS,
    canonical_genres,
    decade_of,
    mask_outside,
    null_if_token,
    parse_number,
    parse_whole_number,
    sorted_distinct_join,
    weighted_score,
)

MOVIES_CLEAN_COLUMNS: tuple[tuple[str, str], ...] = (
    ("tconst", "string"),
    ("primaryTitle", "string"),
    ("originalTitle", "string"),
    ("startYear", "bigint"),
    ("endYear", "bigint"),
    ("decade", "bigint"),
    ("runtimeMinutes", "double"),
    ("isAdult", "tinyint"),
    ("genre", "string"),
    ("genres", "string"),
    ("averageRating", "double"),
    ("numVotes", "bigint"),
    ("weighted_score", "double"),
    ("director", "string"),
    ("regions", "string"),
    ("languages", "string"),
)

DIRECTOR_ROLES: tuple[str, ...] = ("director",)
CAST_ROLES: tuple[str, ...] = ("actor", "actress")


def typed_titles(basics: DataFrame) -> DataFrame:
    """The title dump with its declared types: null tokens resolved in text,
    years as whole numbers, runtime as a number (unmasked). One row per input
    row, nothing filtered."""
    return basics.select(
        F.col("tconst"),
        null_if_token("titleType").alias("titleType"),
        null_if_token("primaryTitle").alias("primaryTitle"),
        null_if_token("originalTitle").alias("originalTitle"),
        F.col("isAdult").cast("double").alias("isAdult"),
        parse_whole_number("startYear").alias("startYear"),
        parse_whole_number("endYear").alias("endYear"),
        parse_number("runtimeMinutes").alias("runtimeMinutes"),
        null_if_token("genres").alias("genres"),
    )


def is_recent_movie(title_type: str = "movie", min_year: int = 1990) -> Column:
    """Whether a row of the title dump has the type and year that ``movie_titles`` keeps,
    to leave out other rows before they are joined. The type must not be a null token."""
    return (F.col("titleType") == F.lit(title_type)) & (parse_whole_number("startYear") >= F.lit(min_year))


def movie_titles(
    basics: DataFrame,
    *,
    title_type: str = "movie",
    min_year: int = 1990,
    runtime_min: float | None = 100,
    runtime_max: float | None = 300,
) -> DataFrame:
    """Typed movies released in or after ``min_year``: one row per title with a
    masked runtime, a filled adult flag and the canonical packed genres."""
    # A title type that is not a null token can be matched on the raw column,
    # which lets the Parquet scan skip row groups of other types.
    raw = basics.where(F.col("titleType") == F.lit(title_type)) if title_type not in NULL_TOKENS else basics
    typed = typed_titles(raw)
    return typed.where(
        (F.col("titleType") == F.lit(title_type)) & (F.col("startYear") >= F.lit(min_year))
    ).select(
        "tconst",
        "primaryTitle",
        "originalTitle",
        "startYear",
        "endYear",
        mask_outside("runtimeMinutes", runtime_min, runtime_max).alias("runtimeMinutes"),
        F.coalesce(F.col("isAdult"), F.lit(0.0)).cast("tinyint").alias("isAdult"),
        canonical_genres("genres").alias("genres"),
    )


def votes_at_least(min_votes: int) -> Column:
    """Vote filter; a title without a ratings row counts as 0 votes."""
    return F.coalesce(F.col("numVotes"), F.lit(0)) >= F.lit(min_votes)


def attach_ratings(movies: DataFrame, ratings: DataFrame, *, min_votes: int = 1) -> DataFrame:
    """Left-join the rating of each title and keep those with enough votes."""
    r = ratings.select("tconst", "averageRating", "numVotes")
    return movies.join(r, "tconst", "left").where(votes_at_least(min_votes))


def credits_in_roles(principals: DataFrame, roles: tuple[str, ...]) -> DataFrame:
    """Credits whose category is exactly one of ``roles``."""
    return principals.where(F.col("category").isin(*roles)).select("tconst", "nconst")


def person_names(names: DataFrame) -> DataFrame:
    """``(nconst, name)`` with null tokens resolved, as stored otherwise."""
    return names.select("nconst", null_if_token("primaryName").alias("name"))


def directors_per_title(
    principals: DataFrame, names: DataFrame, titles: DataFrame | None = None
) -> DataFrame:
    """Per title with a named director credit: distinct names sorted by code
    point and joined with ``", "``. ``titles`` restricts the credits first."""
    credits = credits_in_roles(principals, DIRECTOR_ROLES)
    if titles is not None:
        credits = credits.join(titles.select("tconst"), "tconst", "left_semi")
    credits = credits.distinct()
    named = credits.join(person_names(names), "nconst").where(F.col("name").isNotNull())
    return named.groupBy("tconst").agg(
        sorted_distinct_join(F.collect_set("name"), ", ").alias("director")
    )


def locales_per_title(akas: DataFrame, titles: DataFrame | None = None) -> DataFrame:
    """Per title with alternative titles: distinct regions and languages, each
    sorted by code point and joined with ``,``; null when there are none."""
    a = akas.select(
        F.col("titleId").alias("tconst"),
        null_if_token("region").alias("region"),
        null_if_token("language").alias("language"),
    )
    if titles is not None:
        a = a.join(titles.select("tconst"), "tconst", "left_semi")
    return a.groupBy("tconst").agg(
        sorted_distinct_join(F.collect_set("region"), ",").alias("regions"),
        sorted_distinct_join(F.collect_set("language"), ",").alias("languages"),
    )


def explode_genres(movies: DataFrame) -> DataFrame:
    """One row per genre of the packed list; a title without genres keeps one
    row with null ``genre`` and null ``genres``."""
    packed = F.when(F.col("genres") != F.lit(""), F.col("genres"))
    return movies.withColumn("genres", packed).withColumn(
        "genre", F.explode_outer(F.split(F.col("genres"), ","))
    )


def conform(df: DataFrame, columns: tuple[tuple[str, str], ...]) -> DataFrame:
    """Select ``columns`` in order with their types; absent ones become typed nulls."""
    present = set(df.columns)
    return df.select(
        [
            (F.col(c) if c in present else F.lit(None)).cast(t).alias(c)
            for c, t in columns
        ]
    )


def retained_movies(
    basics: DataFrame,
    ratings: DataFrame,
    *,
    min_year: int = 1990,
    min_votes: int = 1,
    runtime_min: float | None = 100,
    runtime_max: float | None = 300,
) -> DataFrame:
    """Movies passing the type, year and vote filters, one row per title, with
    their ratings but before credits and locales are attached."""
    movies = movie_titles(
        basics, min_year=min_year, runtime_min=runtime_min, runtime_max=runtime_max
    )
    return attach_ratings(movies, ratings, min_votes=min_votes)


def attach_attributes(
    movies: DataFrame,
    principals: DataFrame,
    names: DataFrame,
    akas: DataFrame | None,
) -> DataFrame:
    """Attach directors and locales to movies (one row per title)."""
    out = movies.join(directors_per_title(principals, names, titles=movies), "tconst", "left")
    if akas is not None:
        out = out.join(locales_per_title(akas, titles=movies), "tconst", "left")
    return out


def finish_catalogue(movies: DataFrame) -> DataFrame:
    """Explode genres and derive decade and weighted score: catalogue rows in
    the catalogue's column order and types."""
    out = explode_genres(movies)
    out = out.withColumn("decade", decade_of("startYear")).withColumn(
        "weighted_score", weighted_score("averageRating", "numVotes")
    )
    return conform(out, MOVIES_CLEAN_COLUMNS)


def attach_people_and_locales(
    movies: DataFrame,
    principals: DataFrame,
    names: DataFrame,
    akas: DataFrame | None,
) -> DataFrame:
    """Explode retained movies into catalogue rows with directors and locales."""
    return finish_catalogue(attach_attributes(movies, principals, names, akas))


def build_movies_clean(
    basics: DataFrame,
    ratings: DataFrame,
    principals: DataFrame,
    names: DataFrame,
    akas: DataFrame | None = None,
    *,
    min_year: int = 1990,
    min_votes: int = 1,
    runtime_min: float | None = 100,
    runtime_max: float | None = 300,
) -> DataFrame:
    """The cleaned catalogue: one row per retained movie and canonical genre.

    Without ``akas`` every rule holds and ``regions``/``languages`` are null.
    """
    movies = retained_movies(
        basics,
        ratings,
        min_year=min_year,
        min_votes=min_votes,
        runtime_min=runtime_min,
        runtime_max=runtime_max,
    )
    return attach_people_and_locales(movies, principals, names, akas)


TITLES_TABLE_COLUMNS: tuple[str, ...] = (
    "tconst",
    "primaryTitle",
    "startYear",
    "averageRating",
    "numVotes",
    "regions",
    "languages",
    "genres",
    "director",
    "decade",
    "runtimeMinutes",
    "isAdult",
)


def titles_table(catalogue: DataFrame) -> DataFrame:
    """One row per title of the genre-exploded catalogue, without ``genre``.

    Every kept column is constant within a title, so one ``first`` per title is
    exact; optional columns missing from the input are left out."""
    cols = [c for c in TITLES_TABLE_COLUMNS if c in catalogue.columns]
    rest = [c for c in cols if c != "tconst"]
    return catalogue.groupBy("tconst").agg(*[F.first(c, ignorenulls=True).alias(c) for c in rest])
