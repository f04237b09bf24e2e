"""Connected components of an undirected graph held as a table of links.

Rounds alternate large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). They need about log^2(n) rounds,
however long the longest path is. A component's centre ends up with nearly all
of its links, so no step may put a node's links into one task: the smallest
neighbour is found by a partial aggregate, written to the shared folder, and
joined back from there, where adaptive execution splits an oversized node over
several tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.sources.fs import shared_dir
from filmlake.sources.tables import checkpoint_table


def component_labels(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row per node of ``links``: ``node`` and ``component``, the smallest
    node reachable from it, itself included.

    Links with a null end are ignored. A node linked only to itself is its own
    component."""
    root = f"{shared_dir(links.sparkSession)}/components-{uuid.uuid4().hex}"
    pairs = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    links = checkpoint_table(
        pairs.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), root, "links"
    )
    stars, before = links.where("u > v"), None
    while (state := _fingerprint(stars)) != before:
        before = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        smallest = checkpoint_table(smallest, root, "large-star-centres")
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = checkpoint_table(large.distinct(), root, "large-star")
        smallest = checkpoint_table(large.groupBy("u").agg(F.min("v").alias("m")), root, "small-star-centres")
        moved = large.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        own = smallest.select("u", F.col("m").alias("v"))
        stars = checkpoint_table(moved.unionByName(own).distinct(), root, "stars")
    # Every node of a settled star is either a leaf or the centre of leaves.
    centres = stars.select(F.col("v").alias("u"), "v").distinct()
    alone = links.where("u = v").join(stars, "u", "left_anti").join(centres, "u", "left_anti")
    return stars.unionByName(centres).unionByName(alone).select(
        F.col("u").alias("node"), F.col("v").alias("component")
    )


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and order-free hash, which tell whether a round changed anything."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
