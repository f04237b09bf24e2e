"""The whole catalogue build: five dumps in, four derived tables out.

Stages are written as tables and read back, so every later stage starts from
committed data with short lineage, and each table appears atomically (see
``filmlake.sources.tables``). The job returns one audit row per stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators import catalogue as cat
from filmlake.operators import collaboration as co
from filmlake.operators import periods
from filmlake.plans.catalogue import output_root, read_inputs
from filmlake.sources import read_table
from filmlake.sources.tables import checkpoint_table

DERIVED_TABLES = ("movies_clean", "agg_year_genre", "agg_decade_genre", "collabs_edges")


def _audit(stage: str, df: DataFrame, titles: bool) -> DataFrame:
    return df.agg(
        F.lit(stage).alias("stage"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        (F.count_distinct("tconst") if titles else F.lit(None)).cast("bigint").alias("titles"),
    )


def write_derived_tables(spark: SparkSession, folder: str, root: str) -> dict[str, DataFrame]:
    """Write the four derived tables, and return them with the movies that pass the
    type and year filters, as ``year_filter``. Works without the
    alternative-titles dump."""
    i = read_inputs(spark, folder)
    typed = checkpoint_table(cat.movie_titles(i["basics"]), root, "stage_movie_titles")
    # Stored once, because the credits and alternative titles are each cut to
    # the retained movies and the catalogue itself starts from them.
    voted = checkpoint_table(cat.attach_ratings(typed, i["ratings"]), root, "stage_retained_movies")
    clean = cat.attach_people_and_locales(voted, i["principals"], i["names"], i["akas"])
    clean = checkpoint_table(clean, root, "movies_clean")
    edges = co.collab_edges(voted.select("tconst"), i["principals"], i["names"])
    return {
        "year_filter": typed,
        "movies_clean": clean,
        "agg_year_genre": checkpoint_table(periods.agg_year_genre(clean), root, "agg_year_genre"),
        "agg_decade_genre": checkpoint_table(periods.agg_decade_genre(clean), root, "agg_decade_genre"),
        "collabs_edges": checkpoint_table(edges, root, "collabs_edges"),
    }


def prep_refresh(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build and write ``movies_clean``, ``agg_year_genre``,
    ``agg_decade_genre`` and ``collabs_edges`` from the dumps in ``folder``,
    and return the stage audit (stage, rows, titles). A rerun on the same dumps
    gives the same tables and counts."""
    typed, clean, year, decade, edges = write_derived_tables(spark, folder, output_root(spark, out_dir)).values()
    parts = [
        typed.agg(F.lit("year_filter").alias("stage"), F.count(F.lit(1)).cast("bigint").alias("rows"),
                  F.lit(None).cast("bigint").alias("titles")),
        clean.agg(F.lit("vote_filter").alias("stage"), F.count_distinct("tconst").cast("bigint").alias("rows"),
                  F.lit(None).cast("bigint").alias("titles")),
        _audit("movies_clean", clean, True),
        _audit("agg_year_genre", year, False),
        _audit("agg_decade_genre", decade, False),
        _audit("collab_edges", edges, True),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def derived_table(spark: SparkSession, name: str, out_dir: str | None = None) -> DataFrame:
    """The committed version of a derived table written by ``prep_refresh``."""
    if name not in DERIVED_TABLES:
        raise KeyError(name)
    return read_table(spark, output_root(spark, out_dir), name)
