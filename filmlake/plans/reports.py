"""Report jobs: each writes a CSV file as a user downloads it, and returns what
the file holds. A report without rows has no file.

Files go to ``<out_dir>/exports``, each in place of an earlier one of its name.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.operators import collaboration as co
from filmlake.operators import heatmap as hm
from filmlake.operators import overview as ov
from filmlake.operators import recommend as rec
from filmlake.operators.filters import FilterSpec
from filmlake.plans import build, collaboration, heatmap, overview, recommend
from filmlake.plans.catalogue import output_root
from filmlake.sources import write_table
from filmlake.sources.export import export_records
from filmlake.sources.tables import checkpoint_table

RECENT_DRAMAS = FilterSpec(
    year_range=(2000, 2020),
    min_votes=100,
    genres=("Drama", "Comedy", "Thriller"),
    include_adult=False,
    query="er",
)


def top_movies_export(
    spark: SparkSession, folder: str, spec: FilterSpec | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write the hundred best filtered movies to ``top_movies.csv``. Returns the
    records of the file: ``line``, 0 for the header and else the rank, and
    ``record``."""
    top = ov.top_movies(overview.filtered_movies(spark, folder, spec))
    path = f"{output_root(spark, out_dir)}/exports/top_movies.csv"
    return export_records(top, path, {c: c for c in overview.TOP_FIELDS}, line="rank")


def recommendations_export(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    top_k: int = 10,
    seed_label: str | None = None,
    **pool: int | None,
) -> DataFrame:
    """Write the recommendations for a movie to ``recommendations_knn.csv``, with
    similarities to six places. Returns ``rank`` and ``record`` of every record
    after the header. ``pool`` are settings of ``rec_pool``."""
    found = recommend.recommended(recommend.rec_pool(spark, folder, **pool), top_k, seed_label)
    records = recommend.write_recommendations(found, output_root(spark, out_dir))
    return records.where("line > 0").select(F.col("line").alias("rank"), "record")


def collab_pairs_export(
    spark: SparkSession, folder: str, min_films: int = 3, max_people: int = 150, out_dir: str | None = None
) -> DataFrame:
    """Write all pairs of the capped collaboration network to
    ``collaboration_pairs.csv``. Returns ``record`` and ``is_header``."""
    pairs = collaboration.collab_pairs_capped(spark, folder, min_films, max_people)
    path = f"{output_root(spark, out_dir)}/exports/collaboration_pairs.csv"
    records = export_records(pairs, path, collaboration.PAIR_EXPORT_NAMES)
    return records.select("record", (F.col("line") == 0).alias("is_header"))


def heatmap_normalized_export(
    spark: SparkSession,
    folder: str,
    grain: str = "decade",
    measure: str = "count",
    focus: tuple[str, ...] = (),
    normalize: bool = True,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the heatmap, scaled by row, as a matrix with a column for each genre.
    Returns its cells: ``line`` and ``position`` in the file from 1, the period,
    ``genre`` and ``value``."""
    source = heatmap.period_source(spark, folder, grain, measure)
    cells = hm.heatmap_long(source, focus, normalize)
    if not source.table.isEmpty():
        heatmap.write_matrix(spark, source, focus, normalize, out_dir)

    def numbered(column: str, name: str) -> DataFrame:
        # One row per period or genre, so a single task can number them.
        return cells.select(column).distinct().withColumn(name, F.row_number().over(Window.orderBy(column)))

    placed = cells.join(numbered(source.period, "line"), source.period).join(numbered("genre", "position"), "genre")
    return placed.select("line", "position", source.period, "genre", "value")


def overview_report(
    spark: SparkSession, folder: str, spec: FilterSpec = RECENT_DRAMAS, out_dir: str | None = None
) -> DataFrame:
    """The whole overview for one filter setting, as ``section``, ``label`` and
    ``value``: headline figures, titles per year and the best genres. The best
    movies and the filtered table are written as CSV, and the sample of run times
    and ratings as table ``runtime_rating_sample``."""
    out = overview.overview_outputs(spark, folder, spec, out_dir)
    write_table(out["runtime_rating_sample"], output_root(spark, out_dir), "runtime_rating_sample")
    kpis = out["overview_kpis"]
    figures = F.explode(F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("value")) for c in kpis.columns]))
    years, genres = out["movies_per_year"], out["top_genres"]
    return (
        kpis.select(figures.alias("f"))
        .select(F.lit("kpi").alias("section"), "f.*")
        .unionByName(
            years.select(
                F.lit("movies_per_year").alias("section"),
                F.col("startYear").cast("bigint").cast("string").alias("label"),
                F.col("movies").cast("double").alias("value"),
            )
        )
        .unionByName(genres.select(F.lit("top_genres").alias("section"), F.col("genre").alias("label"), F.col("avg_rating").alias("value")))
    )


def publish_reports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build the derived tables once and write every report from them, with default
    settings. Returns each ``file`` with the number of its ``fields`` and, after the
    header, ``records``. A report without records has no file and no row."""
    root = output_root(spark, out_dir)
    build.write_derived_tables(spark, folder, root)
    tables = {name: build.derived_table(spark, name, root) for name in build.DERIVED_TABLES}
    movies = checkpoint_table(FilterSpec().apply(tables["movies_clean"]), root, "filtered_movies")
    pairs = co.pairs_capped(co.pair_counts(tables["collabs_edges"]))
    found = recommend.recommended(rec.rec_pool(tables["movies_clean"]))
    top, browse = overview.TOP_FIELDS, [*overview.TOP_FIELDS, "tconst"]
    written = {
        "top_movies.csv": (len(top), export_records(ov.top_movies(movies), f"{root}/exports/top_movies.csv", {c: c for c in top}, line="rank")),
        "filtered_table.csv": (len(browse), export_records(ov.browse_table(movies), f"{root}/exports/filtered_table.csv", {c: c for c in browse})),
        "recommendations_knn.csv": (len(recommend.RECOMMENDATION_EXPORT), recommend.write_recommendations(found, root)),
        "collaboration_pairs.csv": (
            len(collaboration.PAIR_EXPORT_NAMES),
            export_records(pairs, f"{root}/exports/collaboration_pairs.csv", collaboration.PAIR_EXPORT_NAMES),
        ),
    }
    for grain, measure, normalize in product(("decade", "year"), ("count", "avg_rating"), (False, True)):
        source = hm.select_source(tables["agg_year_genre"], tables["agg_decade_genre"], grain, measure)
        if not source.table.isEmpty():
            _, header, records = heatmap.write_matrix(spark, source, (), normalize, root)
            written[heatmap.matrix_name(source, normalize)] = len(header), records
    counts = [(name, fields, records.count() - 1) for name, (fields, records) in written.items()]
    return spark.createDataFrame([c for c in counts if c[2] > 0], "file string, fields bigint, records bigint")
