"""Director-actor collaboration network.

People are identified by name as stored, so namesakes merge and names that
differ in case or trailing space stay apart.

Scale notes: credits are cut to retained movies and deduplicated before the
director x cast fan-out, which is bounded by the largest cast of one title;
the name lookup is a plain join, in which adaptive execution splits a person
with very many credits over several tasks; pair counts and degrees aggregate
map-side first, so a hot person is pre-summed in every task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.catalogue import CAST_ROLES, DIRECTOR_ROLES, person_names
from filmlake.operators.components import component_labels
from filmlake.operators.overview import ranked
from filmlake.operators.periods import exact_mean
from filmlake.sources.fs import shared_dir
from filmlake.sources.tables import checkpoint_table


def collab_edges(
    titles: DataFrame,
    principals: DataFrame,
    names: DataFrame,
) -> DataFrame:
    """Distinct ``(tconst, director, actor)`` name triples of the given titles.

    Every exact ``director`` credit pairs with every exact ``actor`` or
    ``actress`` credit of the same title (a person may pair with themself);
    credits whose person has no name are dropped.
    """
    roles = DIRECTOR_ROLES + CAST_ROLES
    credits = (
        principals.where(F.col("category").isin(*roles))
        .select(
            "tconst",
            "nconst",
            F.col("category").isin(*DIRECTOR_ROLES).alias("is_director"),
        )
        .join(titles.select("tconst").distinct(), "tconst", "left_semi")
        .distinct()
    )
    named = credits.join(person_names(names), "nconst").where(F.col("name").isNotNull())
    named = named.select("tconst", "is_director", "name").distinct()
    directors = named.where(F.col("is_director")).select("tconst", F.col("name").alias("director"))
    cast = named.where(~F.col("is_director")).select("tconst", F.col("name").alias("actor"))
    return directors.join(cast, "tconst", "inner").select("tconst", "director", "actor").distinct()


def pair_counts(edges: DataFrame, min_films: int = 3) -> DataFrame:
    """Films per ordered (director, actor) pair, keeping ``films >= min_films``."""
    return (
        edges.where(F.col("director").isNotNull() & F.col("actor").isNotNull())
        .groupBy("director", "actor")
        .agg(F.count(F.lit(1)).alias("films"))
        .where(F.col("films") >= F.lit(min_films))
    )


def profiles(edges: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per ``role`` (director or actor) and ``name``: distinct ``films``
    and ``partners``, the partner of most films (ties by name) with their number,
    and the mean rating of the films, each counted once."""
    director, actor = F.col("director"), F.col("actor")
    sides = F.array(
        F.struct(F.lit("director").alias("role"), director.alias("name"), actor.alias("partner")),
        F.struct(F.lit("actor").alias("role"), actor.alias("name"), director.alias("partner")),
    )
    sides = edges.select("tconst", F.explode(sides).alias("side")).select("tconst", "side.*")
    together = sides.groupBy("role", "name", "partner").agg(F.count(F.lit(1)).alias("n"))
    partners = together.groupBy("role", "name").agg(
        F.count(F.lit(1)).alias("partners"),
        F.min_by("partner", F.struct(-F.col("n"), F.col("partner"))).alias("top_partner"),
        F.max("n").alias("films_together"),
    )
    scores = ratings.groupBy("tconst").agg(exact_mean("averageRating").alias("score"))
    films = sides.select("role", "name", "tconst").distinct().join(scores, "tconst", "left")
    films = films.groupBy("role", "name").agg(F.count(F.lit(1)).alias("films"), exact_mean("score").alias("avg_rating"))
    return films.join(partners, ["role", "name"]).select(
        "role", "name", "films", "partners", "top_partner", "films_together", "avg_rating"
    )


def degree(pairs: DataFrame) -> DataFrame:
    """Weighted degree per name over both roles; a self-pair counts twice."""
    ends = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("director").alias("name"), F.col("films")),
                F.struct(F.col("actor").alias("name"), F.col("films")),
            )
        ).alias("e")
    )
    return ends.groupBy(F.col("e.name").alias("name")).agg(
        F.sum("e.films").cast("bigint").alias("score")
    )


def top_people(pairs: DataFrame, max_people: int = 150) -> DataFrame:
    """The ``max_people`` names with the highest degree, ties by name."""
    order = (F.col("score").desc(), F.col("name").asc())
    return degree(pairs).orderBy(*order).limit(max_people)


def pairs_capped(pairs: DataFrame, max_people: int = 150) -> DataFrame:
    """Pairs whose director and actor both rank among the top people."""
    top = top_people(pairs, max_people).select("name")
    return (
        pairs.join(top.withColumnRenamed("name", "director"), "director", "left_semi")
        .join(top.withColumnRenamed("name", "actor"), "actor", "left_semi")
        .select("director", "actor", "films")
    )


def top_pairs(capped: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` pairs with the most films together, ranked from 1."""
    order = (F.col("films").desc(), F.col("director").asc(), F.col("actor").asc())
    return ranked(capped, order, n).select("rank", "director", "actor", "films")


def preview(capped: DataFrame, n: int = 50) -> DataFrame:
    """Any ``min(n, rows)`` pairs, for a quick look."""
    return capped.limit(n)


def graph_edges(capped: DataFrame) -> DataFrame:
    """Undirected weighted edges: ``src`` the smaller name, ``dst`` the larger,
    weight the largest ``films`` of the rows merged; rows with a null or empty
    name are skipped and self-pairs become self-loops."""
    ok = (
        F.col("director").isNotNull()
        & F.col("actor").isNotNull()
        & (F.col("director") != F.lit(""))
        & (F.col("actor") != F.lit(""))
    )
    return (
        capped.where(ok)
        .groupBy(
            F.least("director", "actor").alias("src"), F.greatest("director", "actor").alias("dst")
        )
        .agg(F.max("films").cast("bigint").alias("weight"))
    )


def graph_size(edges: DataFrame) -> DataFrame:
    """Distinct endpoint names and edge rows (self-loops included), in one pass:
    each edge emits both ends and marks one of them as the edge's own row."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("name"), F.lit(1).alias("edge")),
                F.struct(F.col("dst").alias("name"), F.lit(0).alias("edge")),
            )
        ).alias("e")
    )
    return ends.agg(
        F.count_distinct("e.name").cast("bigint").alias("nodes"),
        F.coalesce(F.sum("e.edge"), F.lit(0)).cast("bigint").alias("edges"),
    )


def connected_components(links: DataFrame, src: str = "director", dst: str = "actor") -> DataFrame:
    """Connected components of an undirected graph given as node-pair rows.

    Returns one row per node: ``component`` is the smallest node name reachable
    from it (itself included) and ``size`` the component's node count.
    """
    root = f"{shared_dir(links.sparkSession)}/components-{uuid.uuid4().hex}"
    labelled = checkpoint_table(component_labels(links, src, dst), root, "labels")
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    # Read back from a table, so that a component with most nodes can be split over tasks.
    sizes = checkpoint_table(sizes, root, "sizes")
    return labelled.join(sizes, "component").select(F.col("node").alias("name"), "component", "size")
