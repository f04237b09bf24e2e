"""Overview jobs: the filter bar and every figure computed from its result.

``filtered_movies`` is the working set ``d``; the other jobs derive their
figures from it with the overview's default settings. ``overview_outputs``
runs one filter setting and delivers all overview outputs from a single
materialised ``d``, as a dashboard refresh does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmlake.operators import filters as flt
from filmlake.operators import overview as ov
from filmlake.operators import summaries
from filmlake.plans.catalogue import catalogue, movies_clean, output_root, saved_catalogue
from filmlake.sources import read_table, write_table
from filmlake.sources.export import export_records
from filmlake.sources.tables import checkpoint_table

TOP_FIELDS = ["primaryTitle", "startYear", "genre", "averageRating", "numVotes", "director"]
ALL_FILTERS = flt.FilterSpec(
    year_range=(1990, 2025),
    min_votes=10,
    genres=("Drama", "Comedy", "Action"),
    include_adult=False,
    query="the|er",
    regions=("US", "GB", "DE"),
    languages=("en", "fr", "de"),
)


def filtered_movies(spark: SparkSession, folder: str, spec: flt.FilterSpec | None = None) -> DataFrame:
    """Catalogue rows kept by the filter bar (default settings unless given)."""
    return (spec or flt.FilterSpec()).apply(catalogue(spark, folder))


def filtered_movies_all_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The filter bar with every setting active; key and tested columns."""
    d = filtered_movies(spark, folder, ALL_FILTERS)
    return d.select("tconst", "genre", "primaryTitle", "startYear", "numVotes", "regions", "languages")


def movies_light(
    spark: SparkSession,
    folder: str,
    *,
    min_votes: int = 10000,
    start_year: int = 1990,
    out_dir: str | None = None,
) -> DataFrame:
    """Popular recent rows read from the written catalogue table, so the vote
    and year predicates and the eight columns are pushed into the scan."""
    table = movies_clean(spark, folder, out_dir=out_dir)
    return ov.movies_light(table, min_votes=min_votes, start_year=start_year)


def kpi_light(spark: SparkSession, folder: str) -> DataFrame:
    rows = ov.movies_light(catalogue(spark, folder), min_votes=10000, start_year=1970)
    return ov.kpi_light(rows)


def kpi_light_approx(spark: SparkSession, folder: str) -> DataFrame:
    rows = ov.movies_light(catalogue(spark, folder), min_votes=10000, start_year=1970)
    return ov.kpi_light_approx(rows)


def search_title(spark: SparkSession, folder: str, query: str = "ночь|fire") -> DataFrame:
    return flt.search_title(filtered_movies(spark, folder), query).select(
        "tconst", "genre", "primaryTitle"
    )


def filter_regions(spark: SparkSession, folder: str, regions: tuple[str, ...] = ("AS", "DE")) -> DataFrame:
    return flt.filter_regions(filtered_movies(spark, folder), regions).select(
        "tconst", "genre", "regions"
    )


def filter_languages(
    spark: SparkSession, folder: str, languages: tuple[str, ...] = ("mn", "fr")
) -> DataFrame:
    return flt.filter_languages(filtered_movies(spark, folder), languages).select(
        "tconst", "genre", "languages"
    )


def filter_genres(
    spark: SparkSession, folder: str, genres: tuple[str, ...] = ("Drama", "Sci-Fi")
) -> DataFrame:
    return flt.filter_genres(filtered_movies(spark, folder), genres).select(
        "tconst", "genre", "genres", "averageRating"
    )


def overview_kpis(spark: SparkSession, folder: str, spec: flt.FilterSpec | None = None) -> DataFrame:
    return ov.overview_kpis(filtered_movies(spark, folder, spec))


def movies_per_year(spark: SparkSession, folder: str, spec: flt.FilterSpec | None = None) -> DataFrame:
    return ov.movies_per_year(filtered_movies(spark, folder, spec))


def rating_by_genre(spark: SparkSession, folder: str, spec: flt.FilterSpec | None = None) -> DataFrame:
    return ov.rating_by_genre(filtered_movies(spark, folder, spec))


def top_genres(spark: SparkSession, folder: str, spec: flt.FilterSpec | None = None) -> DataFrame:
    return ov.top_genres(filtered_movies(spark, folder, spec))


def top_movies(
    spark: SparkSession, folder: str, spec: flt.FilterSpec | None = None, out_dir: str | None = None
) -> DataFrame:
    """The hundred best filtered movies, also written as ``top_movies.csv``."""
    root = output_root(spark, out_dir)
    top = checkpoint_table(ov.top_movies(filtered_movies(spark, folder, spec)), root, "top_movies")
    export_records(top, f"{root}/exports/top_movies.csv", {c: c for c in TOP_FIELDS}, line="rank")
    return top


def browse_table(
    spark: SparkSession, folder: str, spec: flt.FilterSpec | None = None, out_dir: str | None = None
) -> DataFrame:
    """One row per filtered movie, also written as ``filtered_table.csv``."""
    root = output_root(spark, out_dir)
    browse = checkpoint_table(ov.browse_table(filtered_movies(spark, folder, spec)), root, "browse_table")
    export_records(browse, f"{root}/exports/filtered_table.csv", {c: c for c in [*TOP_FIELDS, "tconst"]})
    return browse


def runtime_rating_sample(spark: SparkSession, folder: str, spec: flt.FilterSpec | None = None) -> DataFrame:
    return ov.runtime_rating_sample(filtered_movies(spark, folder, spec))


def top_movies_by_genre(spark: SparkSession, folder: str, spec: flt.FilterSpec | None = None) -> DataFrame:
    return ov.top_movies_by_genre(filtered_movies(spark, folder, spec))


def overview_summaries(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Summarise the catalogue for quick overview figures and save the result."""
    root = output_root(spark, out_dir)
    return spark.read.parquet(write_table(summaries.summarise(catalogue(spark, folder)), root, "overview_summaries"))


def quick_kpis(
    spark: SparkSession,
    out_dir: str | None = None,
    *,
    year_range: tuple[int, int] = (flt.DEFAULT_FIRST_YEAR, flt.DEFAULT_LAST_YEAR),
    genres: tuple[str, ...] = (),
    include_adult: bool = False,
) -> DataFrame:
    """The headline figures for one filter setting, from the saved summaries alone."""
    saved = read_table(spark, output_root(spark, out_dir), "overview_summaries")
    return summaries.figures_for(saved, *year_range, genres, include_adult)


def overview_by_filter(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Save the summaries, and answer from them for every first year, pair of genres and
    adult setting."""
    saved = overview_summaries(spark, folder, out_dir)
    return summaries.figures_by_filter(saved, flt.DEFAULT_FIRST_YEAR, flt.DEFAULT_LAST_YEAR)


def overview_outputs(
    spark: SparkSession,
    folder: str,
    spec: flt.FilterSpec | None = None,
    out_dir: str | None = None,
) -> dict[str, DataFrame]:
    """All overview outputs for one filter setting.

    ``d`` is taken from the saved catalogue and written once, and every figure
    reads it. The top list and the browse table are
    also exported as CSV under ``<out_dir>/exports``.
    """
    root = output_root(spark, out_dir)
    d = spark.read.parquet(write_table((spec or flt.FilterSpec()).apply(saved_catalogue(spark, folder, out_dir)), root, "filtered_movies"))
    top = ov.top_movies(d)
    browse = ov.browse_table(d)
    export_records(top, f"{root}/exports/top_movies.csv", {c: c for c in TOP_FIELDS}, line="rank")
    export_records(browse, f"{root}/exports/filtered_table.csv", {c: c for c in [*TOP_FIELDS, "tconst"]})
    return {
        "overview_kpis": ov.overview_kpis(d),
        "movies_per_year": ov.movies_per_year(d),
        "top_genres": ov.top_genres(d),
        "runtime_rating_sample": ov.runtime_rating_sample(d),
        "top_movies": top,
        "browse_table": browse,
    }
