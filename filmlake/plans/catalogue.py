"""Catalogue jobs: from the raw dumps in a folder to the derived tables.

Each job takes a session and the folder holding the dumps and returns a
DataFrame. Jobs that the catalogue build defines as writing a table write it
under ``out_dir`` (default: a ``filmlake`` folder inside the folder that
``spark.checkpoint.dir`` names) as an atomically visible new version, and return the
committed table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmlake.operators import catalogue as cat
from filmlake.operators import people, periods
from filmlake.sources import current_version, dump_exists, lasting_dir, locate_dump, read_dump, read_table, write_table
from filmlake.sources.fs import files_digest


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Where derived tables go: ``out_dir``, or a folder under the configured
    checkpoint folder, where later sessions find them again."""
    return out_dir.rstrip("/") if out_dir else f"{lasting_dir(spark)}/filmlake"


def read_inputs(spark: SparkSession, folder: str, *, with_akas: bool = True) -> dict[str, DataFrame]:
    """The catalogue dumps, each with only the columns the build reads. The
    alternative-titles dump is optional: ``None`` when absent or not wanted."""
    inputs = {
        "basics": read_dump(spark, folder, "title_basics"),
        "ratings": read_dump(spark, folder, "title_ratings", ["tconst", "averageRating", "numVotes"]),
        "principals": read_dump(spark, folder, "title_principals", ["tconst", "nconst", "category"]),
        "names": read_dump(spark, folder, "name_basics", ["nconst", "primaryName"]),
        "akas": None,
    }
    if with_akas and dump_exists(spark, folder, "title_akas"):
        inputs["akas"] = read_dump(spark, folder, "title_akas", ["titleId", "region", "language"])
    return inputs


def catalogue(spark: SparkSession, folder: str, *, with_akas: bool = True, **params) -> DataFrame:
    """The cleaned catalogue as a lazy plan over the dumps (nothing written)."""
    i = read_inputs(spark, folder, with_akas=with_akas)
    return cat.build_movies_clean(
        i["basics"], i["ratings"], i["principals"], i["names"], i["akas"], **params
    )


def movies_clean(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build the catalogue and write it as table ``movies_clean``."""
    root = output_root(spark, out_dir)
    return spark.read.parquet(write_table(catalogue(spark, folder), root, "movies_clean"))


def dumps_digest(spark: SparkSession, folder: str) -> str:
    """A digest of the dumps in a folder, which changes when one of them does."""
    names = ["title_basics", "title_ratings", "title_principals", "name_basics", "title_akas"]
    return files_digest(spark, [locate_dump(spark, folder, n) for n in names if n != "title_akas" or dump_exists(spark, folder, n)])


def saved_catalogue(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The catalogue as saved from the same dumps before; it is built and saved
    only if there is none, or a dump has changed since."""
    root = f"{output_root(spark, out_dir)}/saved/{dumps_digest(spark, folder)}"
    if current_version(spark, root, "movies_clean") is None:
        write_table(catalogue(spark, folder), root, "movies_clean")
    return read_table(spark, root, "movies_clean")


def movies_clean_no_akas(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The catalogue built as if the alternative-titles dump were absent."""
    root = output_root(spark, out_dir)
    df = catalogue(spark, folder, with_akas=False)
    return spark.read.parquet(write_table(df, root, "movies_clean"))


def agg_year_genre(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the year-by-genre table."""
    root = output_root(spark, out_dir)
    df = periods.agg_year_genre(catalogue(spark, folder))
    return spark.read.parquet(write_table(df, root, "agg_year_genre")).orderBy("year", "genre")


def agg_decade_genre(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the decade-by-genre table."""
    root = output_root(spark, out_dir)
    df = periods.agg_decade_genre(catalogue(spark, folder))
    return spark.read.parquet(write_table(df, root, "agg_decade_genre")).orderBy("decade", "genre")


def title_basics_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The title dump typed as declared, one row per input row."""
    return cat.typed_titles(read_dump(spark, folder, "title_basics"))


def directors_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted director names of every title with named director credits."""
    return cat.directors_per_title(
        read_dump(spark, folder, "title_principals", ["tconst", "nconst", "category"]),
        read_dump(spark, folder, "name_basics", ["nconst", "primaryName"]),
    )


def locales_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct regions and languages of every title with alternatives."""
    return cat.locales_per_title(
        read_dump(spark, folder, "title_akas", ["titleId", "region", "language"])
    )


def titles_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per catalogue title."""
    return cat.titles_table(catalogue(spark, folder))


def genre_facets(spark: SparkSession, folder: str) -> DataFrame:
    return periods.genre_facets(catalogue(spark, folder))


def locale_facets(spark: SparkSession, folder: str) -> DataFrame:
    return periods.locale_facets(catalogue(spark, folder))


def year_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return periods.year_bounds(catalogue(spark, folder))


def distinct_titles_per_genre_approx(spark: SparkSession, folder: str) -> DataFrame:
    return periods.distinct_titles_per_genre_approx(catalogue(spark, folder))


def director_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Titles, mean rating, votes and best title of every director."""
    i = read_inputs(spark, folder)
    movies = cat.build_movies_clean(i["basics"], i["ratings"], i["principals"], i["names"], i["akas"])
    return people.director_stats(movies, i["principals"], i["names"])


def genre_year_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each genre's share of the titles released in a year."""
    return people.genre_year_share(catalogue(spark, folder))
