"""Collaboration jobs: edges from the dumps, then pairs, degrees, the capped
network and its graph figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmlake.operators import catalogue as cat
from filmlake.operators import collaboration as co
from filmlake.operators import network
from filmlake.plans.catalogue import output_root, read_inputs
from filmlake.sources import read_dump, read_table, shared_dir, write_table
from filmlake.sources.export import export_records

PAIR_EXPORT_NAMES = {"director": "Director", "actor": "Actor", "films": "Films together"}


def edges_from_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Collaboration edges of the retained movies, as a lazy plan."""
    i = read_inputs(spark, folder, with_akas=False)
    titles = cat.retained_movies(i["basics"], i["ratings"]).select("tconst")
    return co.collab_edges(titles, i["principals"], i["names"])


def collab_edges(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the ``collabs_edges`` table."""
    root = output_root(spark, out_dir)
    return spark.read.parquet(write_table(edges_from_dumps(spark, folder), root, "collabs_edges"))


def read_edges(spark: SparkSession, out_dir: str | None = None) -> DataFrame:
    """The written ``collabs_edges`` table: the three edge columns, null
    endpoints dropped, repeated rows removed."""
    edges = read_table(spark, output_root(spark, out_dir), "collabs_edges")
    return edges.select("tconst", "director", "actor").dropna(subset=["director", "actor"]).distinct()


def _pairs(spark: SparkSession, folder: str, min_films: int = 3) -> DataFrame:
    return co.pair_counts(edges_from_dumps(spark, folder), min_films)


def collab_pair_counts(spark: SparkSession, folder: str, min_films: int = 3) -> DataFrame:
    return _pairs(spark, folder, min_films)


def collab_degree(spark: SparkSession, folder: str, min_films: int = 3) -> DataFrame:
    return co.degree(_pairs(spark, folder, min_films))


def collab_top_people(
    spark: SparkSession, folder: str, min_films: int = 3, max_people: int = 150
) -> DataFrame:
    return co.top_people(_pairs(spark, folder, min_films), max_people)


def collab_pairs_capped(
    spark: SparkSession, folder: str, min_films: int = 3, max_people: int = 150
) -> DataFrame:
    return co.pairs_capped(_pairs(spark, folder, min_films), max_people)


def collab_top_pairs(
    spark: SparkSession, folder: str, min_films: int = 3, max_people: int = 150
) -> DataFrame:
    return co.top_pairs(collab_pairs_capped(spark, folder, min_films, max_people))


def collab_preview(
    spark: SparkSession, folder: str, min_films: int = 3, max_people: int = 150
) -> DataFrame:
    return co.preview(collab_pairs_capped(spark, folder, min_films, max_people))


def collab_graph_edges(
    spark: SparkSession, folder: str, min_films: int = 3, max_people: int = 150
) -> DataFrame:
    return co.graph_edges(collab_pairs_capped(spark, folder, min_films, max_people))


def collab_graph_size(
    spark: SparkSession, folder: str, min_films: int = 3, max_people: int = 150, out_dir: str | None = None
) -> DataFrame:
    """Nodes and edges of the capped network. Its pairs are also written as CSV, and the
    top pairs as table ``collab_top_pairs``."""
    report = collaboration_report(spark, folder, min_films=min_films, max_people=max_people, out_dir=out_dir)
    write_table(report["collab_top_pairs"], output_root(spark, out_dir), "collab_top_pairs")
    return report["collab_graph_size"]


def collab_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Films, partners and mean rating of every director and actor."""
    ratings = read_dump(spark, folder, "title_ratings", ["tconst", "averageRating"])
    return co.profiles(edges_from_dumps(spark, folder), ratings)


def collab_components(spark: SparkSession, folder: str, min_films: int = 3) -> DataFrame:
    return co.connected_components(_pairs(spark, folder, min_films))


def collab_suggestions(spark: SparkSession, folder: str, min_films: int = 3, k: int = 10) -> DataFrame:
    """Actors whom each director has never worked with, but their peers often cast."""
    edges = _stored_edges(spark, folder)
    return network.suggestions(co.pair_counts(edges, min_films), edges, k)


def collab_paths(spark: SparkSession, folder: str, start: str | None = None, min_films: int = 3) -> DataFrame:
    """The shortest chain of collaborations from everyone to ``start`` (default: the
    person of the highest degree; without one there are no rows)."""
    edges = _stored_edges(spark, folder)
    if start is None:
        top = co.top_people(co.pair_counts(edges, min_films), 1).first()
        if top is None:
            return spark.createDataFrame([], "name string, distance int, via string, tconst string")
        start = top["name"]
    return network.paths(edges, start)


def _stored_edges(spark: SparkSession, folder: str) -> DataFrame:
    shared_dir(spark)
    return edges_from_dumps(spark, folder).checkpoint()


def collaboration_report(
    spark: SparkSession,
    folder: str,
    *,
    min_films: int = 3,
    max_people: int = 150,
    out_dir: str | None = None,
) -> dict[str, DataFrame]:
    """The network page for one setting: capped pairs written once, then graph
    size and top pairs from them, and every capped pair exported as CSV with
    display names. No pairs left gives empty tables and no file."""
    root = output_root(spark, out_dir)
    capped = spark.read.parquet(
        write_table(co.pairs_capped(_pairs(spark, folder, min_films), max_people), root, "collab_pairs")
    )
    export_records(capped, f"{root}/exports/collaboration_pairs.csv", PAIR_EXPORT_NAMES)
    return {
        "collab_pairs_capped": capped,
        "collab_graph_size": co.graph_size(co.graph_edges(capped)),
        "collab_top_pairs": co.top_pairs(capped),
        "collab_preview": co.preview(capped),
    }
