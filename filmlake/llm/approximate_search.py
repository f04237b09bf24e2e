"""Approximate nearest vectors by inner product.

Vectors are projected to a few random directions with normally distributed
components. Such a projection is stable: the squared distance of two projected
vectors, over that of the vectors themselves, follows a chi-square distribution. A
kd-tree holds the projected vectors, and gives them to a query roughly in the order
of their projected distance. Each is verified by its true product, until the test
holds: a vector from this projected distance on would be nearer than the worst of
the best ones only with the chance of ``1 - certainty``. So each true neighbour is
found with the chance of ``certainty`` at least.

Vectors of any length are searched by distance: each gets one more component that
brings it to the length of the longest, and products and distances then have the same
order. Equal vectors are searched once, and their ids are put back at the end.

Scale: the upper levels of the tree, fitted on a sample of bounded size, divide
all vectors into cells, and each cell into blocks with a lower tree each. A query first
searches the cell it falls into, and then those that the test cannot rule out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.llm.tables import corpus_table, staged

#: Random directions; an even number, for which the chi-square distribution is a finite sum.
DIRECTIONS = 12
#: Vectors in a cell, about, and the greatest number of cells and of vectors that they are fitted on.
CELL_ROWS, MOST_CELLS, SAMPLE = 16_384, 4096, 40_000
#: Vectors in a leaf of a lower tree, and bytes of the vectors in a block and of the queries in a pack.
LEAF, BLOCK_BYTES, PACK_BYTES = 64, 4 << 20, 1 << 18
#: Leaves verified before the test is applied for the first time.
FIRST_LEAVES = 8


def chi_square_bound(certainty: float) -> float:
    """What the sum of ``DIRECTIONS`` squared normal variables exceeds with the
    chance of ``1 - certainty``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        half = (low + high) / 4
        term, total = 1.0, 0.0
        for i in range(DIRECTIONS // 2):
            total += term
            term *= half / (i + 1)
        low, high = (2 * half, high) if exp(-half) * total > 1 - certainty else (low, 2 * half)
    return high


def projected(longest: float, is_query: bool) -> Callable[[Column], Column]:
    """A function from vectors to their projections. Vectors are scaled by the longest
    one and filled up to its length, and queries scaled to that length themselves."""

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), index=vectors.index, dtype=object)
        for length, same in vectors.groupby(vectors.map(len)):
            matrix = np.stack(same.to_numpy()).astype(float)
            lengths = np.linalg.norm(matrix, axis=1)
            scaled = matrix / (lengths[:, None] if is_query else longest)
            rest = np.zeros(len(same)) if is_query else np.sqrt(np.maximum(0, 1 - (lengths / longest) ** 2))
            directions = np.random.default_rng(length).normal(size=(length + 1, DIRECTIONS))
            out[same.index] = list(scaled @ directions[:-1] + rest[:, None] * directions[-1])
        return out

    return project


def upper_tree(sample: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """The direction and the value at which each node divides the sample in halves.
    Node ``i`` has the children ``2 i`` and ``2 i + 1``."""
    directions, values = np.zeros(1 << levels, int), np.zeros(1 << levels)
    held = {1: sample}
    for node in range(1, 1 << levels):
        points = held.pop(node)
        if len(points):
            directions[node] = np.ptp(points, axis=0).argmax()
            values[node] = np.median(points[:, directions[node]])
        right = points[:, directions[node]] > values[node]
        held[2 * node], held[2 * node + 1] = points[~right], points[right]
    return directions, values


def cell_of(tree: tuple[np.ndarray, np.ndarray]) -> Callable[[Column], Column]:
    directions, values = tree

    @F.pandas_udf("int")
    def cell(points: pd.Series) -> pd.Series:
        node = np.ones(len(points), int)
        matrix = np.stack(points.to_numpy()) if len(points) else np.zeros((0, DIRECTIONS))
        while len(node) and node[0] < len(values):
            node = 2 * node + (matrix[np.arange(len(node)), directions[node]] > values[node])
        return pd.Series(node, index=points.index)

    return cell


def leaf_order(points: np.ndarray) -> np.ndarray:
    """An order of points in which every ``LEAF`` of them are a leaf of a kd-tree."""
    order, waiting = np.arange(len(points)), [(0, len(points))]
    while waiting:
        a, b = waiting.pop()
        if b - a > LEAF:
            half = LEAF * ((b - a + LEAF) // (2 * LEAF))
            some = points[order[a:b]]
            order[a:b] = order[a:b][np.argpartition(some[:, np.ptp(some, axis=0).argmax()], half)]
            waiting += [(a, a + half), (a + half, b)]
    return order


def groups(batches: Iterator[pd.DataFrame], most_bytes: int) -> Iterator[tuple[dict, pd.DataFrame]]:
    """Rows of one vector length and cell, so many bytes of vectors at a time."""
    for batch in batches:
        for (length, cell), rows in batch.groupby(["length", "cell"]):
            most = max(LEAF, most_bytes // (8 * length))
            for i in range(0, len(rows), most):
                yield {"length": length, "cell": cell}, rows.iloc[i : i + most]


def stacked(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)


def index_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks in the order of a kd-tree, with the corners of all its leaves, and of
    the whole."""
    for place, rows in groups(batches, BLOCK_BYTES):
        points = stacked(rows["point"])
        order, leaves = leaf_order(points), np.arange(0, len(points), LEAF)
        low, high = (f.reduceat(points[order], leaves) for f in (np.minimum, np.maximum))
        rows = rows.iloc[order]
        block = {"keys": rows["key"].tolist(), "vectors": stacked(rows["vector"]).tobytes(), "corners": np.stack([low, high]).tobytes()}
        yield pd.DataFrame([place | block | {"low": low.min(axis=0), "high": high.max(axis=0)}])


def query_packs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for place, rows in groups(batches, PACK_BYTES):
        columns = {c: stacked(rows[c]).tobytes() for c in ("vector", "point")} | {"reach": rows["reach"].to_numpy(float).tobytes()}
        yield pd.DataFrame([place | {"query": rows["key"].tolist()} | columns])


def verified(pair, k: int, longest: float, bound: float) -> pd.DataFrame:
    """The best ``k`` vectors of a block for each query of a pack. Leaves are verified
    from the nearest one on, as far as the test does not rule them out. ``reach`` is the
    squared distance of the worst of the best ones so far."""
    vectors = np.frombuffer(pair.vectors).reshape(len(pair.keys), -1)
    queries, points = (np.frombuffer(x).reshape(len(pair.query), -1) for x in (pair.vector, pair.point))
    low, high = np.frombuffer(pair.corners).reshape(2, -1, 1, DIRECTIONS)
    away = (np.maximum(0, np.maximum(low - points, points - high)) ** 2).sum(axis=2).T
    reach = np.frombuffer(pair.reach)[:, None]
    lengths, most = np.linalg.norm(queries, axis=1, keepdims=True) * longest, min(k, len(vectors))
    distances, done = np.full((len(queries), len(vectors)), np.inf), np.zeros(away.shape, bool)
    first = np.sort(away, axis=1)[:, min(FIRST_LEAVES, away.shape[1]) - 1, None]
    for furthest in (first, np.inf):
        chosen = (away <= furthest) & (away < bound * reach) & ~done
        done |= chosen
        for leaf in np.flatnonzero(chosen.any(axis=0)):
            some, rows = np.flatnonzero(chosen[:, leaf]), slice(leaf * LEAF, (leaf + 1) * LEAF)
            distances[some, rows] = 2 - 2 * (queries[some] @ vectors[rows].T) / lengths[some]
        best = np.argpartition(distances, most - 1, axis=1)[:, :most]
        found = np.take_along_axis(distances, best, axis=1)
        if most == k:
            reach = np.minimum(reach, found.max(axis=1, keepdims=True))
    scores = (vectors[best] * queries[:, None]).sum(axis=2)  # alike wherever a vector stands in a block
    query, place = np.nonzero(np.isfinite(found) & (found <= reach))
    columns = {"query": np.asarray(pair.query, object)[query], "key": np.asarray(pair.keys, object)[best[query, place]]}
    return pd.DataFrame(columns | {"score": scores[query, place], "distance": found[query, place]})


def nearest_approximately(
    vectors: DataFrame, id: str, vector: str, is_query: Column, *, k: int = 20, certainty: float = 0.98
) -> DataFrame:
    """Nearly always the ``k`` best vectors for each query: ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``, the inner product. Equal scores go to the smaller id.

    Queries are the rows where ``is_query`` holds. A row is no candidate for its own
    id. Null ids and vectors that are null, zero, or hold null or non-finite components
    take no part. Only vectors of equal length are compared. Repeated rows count once;
    if an id has several vectors, each is searched for and found, and its queries may
    have fewer results. Ids are integers; other columns are ignored."""
    spark, usable = vectors.sparkSession, F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.when(usable, F.col(vector)).alias("vector"), is_query.alias("is_query"))
    rows = rows.where(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0))
    hashes = [F.hex(F.xxhash64(*salt, "vector")) for salt in ((), (F.lit(1),))]
    rows = rows.withColumn("key", F.concat_ws("-", *hashes))

    # A query needs at most so many copies of a vector, one of which may be itself.
    first = Window.partitionBy("key").orderBy("id")
    members = rows.select("key", "id").distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1).drop("n")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    kinds = rows.groupBy("key").agg(F.first("vector").alias("vector"), F.max("is_query").alias("is_query"))
    kinds = staged(kinds.withColumn("norm", norm).withColumn("length", F.size("vector")), "distinct-vectors")
    count, longest = kinds.agg(F.count(F.lit(1)), F.max("norm")).first()
    longest = longest or 1.0
    points = staged(kinds.withColumn("point", projected(longest, False)(F.col("vector"))), "projected-vectors")
    sample = points.sample(min(1.0, SAMPLE / max(1, count)), seed=0).select("point").limit(2 * SAMPLE).collect()
    levels = min(MOST_CELLS, count // CELL_ROWS + 1).bit_length() - 1
    cell = cell_of(upper_tree(np.array([r.point for r in sample]).reshape(-1, DIRECTIONS), levels))

    part = F.pmod(F.xxhash64("key"), F.lit(1 + (count >> levels) // (64 * CELL_ROWS)))
    placed = points.select("key", "vector", "point", "length", cell(F.col("point")).alias("cell"), part.alias("part"))
    placed = placed.repartition("length", "cell", "part").sortWithinPartitions("length", "cell")
    schema = "length int, cell int, keys array<string>, vectors binary, corners binary, low array<double>, high array<double>"
    index = staged(placed.mapInPandas(index_blocks, schema), "index")

    bound = chi_square_bound(certainty)

    def search(queries: DataFrame) -> DataFrame:
        queries = queries.select("length", "cell", "key", "vector", "point", "reach").repartition("length", "cell")
        packs = queries.sortWithinPartitions("length", "cell").mapInPandas(
            query_packs, "length int, cell int, query array<string>, vector binary, point binary, reach binary"
        )
        pairs = staged(packs, "query-packs").join(index.drop("low", "high"), ["length", "cell"])

        def search_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            return (verified(pair, k + 1, longest, bound) for batch in batches for pair in batch.itertuples())

        return staged(pairs.mapInPandas(search_pairs, "query string, key string, score double, distance double"), "found")

    queries = kinds.where("is_query").withColumn("point", projected(longest, True)(F.col("vector")))
    queries = staged(queries.withColumn("home", cell(F.col("point"))), "queries")
    at_home = search(queries.withColumn("cell", F.col("home")).withColumn("reach", F.lit(float("inf"))))
    nearer = Window.partitionBy("query").orderBy("distance")
    reach = at_home.withColumn("n", F.row_number().over(nearer)).where(F.col("n") == k + 1).select(F.col("query").alias("key"), F.col("distance").alias("reach"))
    corners = {c: F.array(*(f(F.col(c)[i]) for i in range(DIRECTIONS))).alias(c) for c, f in (("low", F.min), ("high", F.max))}
    cells = index.groupBy("length", "cell").agg(*corners.values())
    point, low, high = (F.col(c) for c in ("point", "low", "high"))
    away = sum(F.pow(F.greatest(F.lit(0.0), low[i] - point[i], point[i] - high[i]), 2) for i in range(DIRECTIONS))
    others = queries.join(reach, "key", "left").fillna({"reach": float("inf")}).join(F.broadcast(cells), "length")
    found = at_home.unionByName(search(others.where((F.col("cell") != F.col("home")) & (away < bound * F.col("reach")))))

    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = found.join(members, "key").withColumn("n", F.row_number().over(by_score)).where(F.col("n") <= k + 1)
    best = best.groupBy(F.col("query").alias("key")).agg(F.array_sort(F.collect_list(F.struct("n", "id", "score"))).alias("best"))
    own = rows.where("is_query").select(F.col("id").alias("query_id"), "key").distinct().join(best, "key")
    others = F.slice(F.filter("best", lambda x: x["id"] != F.col("query_id")), 1, k)
    own = own.select("query_id", F.posexplode(others).alias("place", "found"))
    return own.select("query_id", (F.col("place") + 1).alias("rank"), F.col("found.id").alias("vec_id"), "found.score")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest found of all embeddings for those whose id is divisible by 20."""
    return nearest_approximately(corpus_table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0)
