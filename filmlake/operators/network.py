"""Suggestions and shortest chains in the network of directors and actors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.sources.fs import shared_dir
from filmlake.sources.tables import checkpoint_table

PATH_SCHEMA = "name string, via string, tconst string"


def suggestions(pairs: DataFrame, edges: DataFrame, k: int = 10, busy_from: int = 1000) -> DataFrame:
    """For every director, the ``k`` actors they have never worked with whom their
    peers cast most, ties by name.

    ``pairs`` are the regular pairs with their ``films``. Peers of a director share at
    least one regular actor with them, and an actor scores the films with all peers.
    ``edges`` tell who has worked together at all.

    An actor who is a regular of more than ``busy_from`` directors makes all of these
    peers of each other. Such pairs of directors are never formed: the scores that
    peers through busy actors give are summed once for every set of busy actors that
    some director works with (their circle). A director then takes the best of that
    list, as far down as the actors they know already could fill it. Peers found through
    other actors are paired, and left out where they are in the circle too. The
    result does not depend on ``busy_from``.
    """
    root = f"{shared_dir(pairs.sparkSession)}/suggestions-{uuid.uuid4().hex}"
    pairs = checkpoint_table(pairs, root, "pairs")
    known = checkpoint_table(edges.select("director", "actor").distinct(), root, "known")
    busy = pairs.groupBy("actor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > busy_from)
    busy = busy.select("actor", F.lit(True).alias("busy"))
    regulars = pairs.join(busy, "actor", "left")
    circles = regulars.where("busy").groupBy("director").agg(F.array_sort(F.collect_set("actor")).alias("circle"))
    circles = checkpoint_table(circles, root, "circles")

    members = circles.select("circle").distinct().select("circle", F.explode("circle").alias("actor"))
    members = members.join(pairs, "actor").select("circle", "director").distinct()
    by_circle = members.join(pairs, "director").groupBy("circle", "actor").agg(F.sum("films").alias("shared"))
    by_circle = checkpoint_table(by_circle, root, "by-circle")

    depth = known.groupBy("director").agg((F.count(F.lit(1)) + F.lit(k + 1)).alias("depth")).join(circles, "director")
    deepest = depth.agg(F.max("depth")).first()[0] or 0
    best_first = Window.partitionBy("circle").orderBy(F.col("shared").desc(), "actor")
    listed = by_circle.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= deepest)
    places = depth.select("director", "circle", F.explode(F.sequence(F.lit(1), F.col("depth").cast("int"))).alias("place"))
    from_circle = places.join(listed, ["circle", "place"]).select("director", "actor", F.col("shared").alias("score"))

    others = regulars.where("busy IS NULL").join(circles, "director", "left").select("actor", "director", "circle")
    peers = others.select("actor", F.col("director").alias("peer"), F.col("circle").alias("peer_circle"))
    in_circle = F.coalesce(F.arrays_overlap("circle", "peer_circle"), F.lit(False))
    peers = others.join(peers, "actor").where((F.col("director") != F.col("peer")) & ~in_circle)
    own = (
        peers.select("director", "peer")
        .distinct()
        .join(pairs.withColumnRenamed("director", "peer"), "peer")
        .groupBy("director", "actor")
        .agg(F.sum("films").alias("own"))
    )
    own = own.join(circles, "director", "left").join(by_circle, ["circle", "actor"], "left")
    own = own.select("director", "actor", (F.col("own") + F.coalesce("shared", F.lit(0))).alias("score"))

    # An actor found both ways has the full score in ``own`` and a part of it in the list.
    scores = own.unionByName(from_circle).groupBy("director", "actor").agg(F.max("score").cast("bigint").alias("score"))
    new = scores.where("director != actor").join(known, ["director", "actor"], "left_anti")
    place = F.row_number().over(Window.partitionBy("director").orderBy(F.col("score").desc(), "actor"))
    return new.withColumn("rank", place.cast("int")).where(F.col("rank") <= k).select("director", "rank", "actor", "score")


def paths(edges: DataFrame, start: str) -> DataFrame:
    """How many collaborations separate each person from ``start``, and the person and
    title before them on the chain (the smallest of equally short ones).

    The search goes out one link at a time. People linked to those of one distance are at
    most one nearer or farther, so only the last two distances are needed to tell who is
    new, and each distance is written to a folder of its own."""
    spark = edges.sparkSession
    root = f"{shared_dir(spark)}/paths-{uuid.uuid4().hex}"
    ends = F.explode(
        F.array(
            F.struct(F.col("director").alias("via"), F.col("actor").alias("name")),
            F.struct(F.col("actor").alias("via"), F.col("director").alias("name")),
        )
    ).alias("ends")
    links = edges.where("director != actor").select("tconst", ends).groupBy("ends.via", "ends.name")
    links = checkpoint_table(links.agg(F.min("tconst").alias("tconst")), root, "links")

    def store(people: DataFrame, distance: int) -> DataFrame:
        folder = f"{root}/people/distance={distance}"
        people.write.parquet(folder)
        return spark.read.schema(PATH_SCHEMA).parquet(folder)

    before, last, distance = None, store(spark.createDataFrame([(start, None, None)], PATH_SCHEMA), 0), 0
    while not last.isEmpty():
        near = links.join(last.select(F.col("name").alias("via")), "via")
        near = near.groupBy("name").agg(F.min(F.struct("via", "tconst")).alias("step")).select("name", "step.*")
        for seen in (last, before):
            if seen is not None:
                near = near.join(seen.select("name"), "name", "left_anti")
        distance += 1
        before, last = last, store(near, distance)
    found = spark.read.schema(f"{PATH_SCHEMA}, distance int").parquet(f"{root}/people")
    return found.select("name", "distance", "via", "tconst")
