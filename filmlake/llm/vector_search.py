"""Exact nearest vectors by inner product.

Every query is scored against every vector, but the scores are not kept. Each
pass counts them in a histogram per query, finds the bin in which the k-th best
score lies, and the next pass divides that bin further, until few scores are left
in it. A last pass returns the scores from that bin on, and ties are broken by id.

Components are integers, so scores are exact and equal ones really tie. Pairs with
a vector too long for exact scores in double precision are searched on their own:
double precision with its greatest error leaves few vectors for each query, and
these are scored again in whole numbers of any size.

Scale: queries and vectors are packed into blocks, and each task multiplies
pairs of blocks. A pass sends at most one count per query, bin and task, and the
last pass about k rows per query, however many vectors tie.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import mul

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.llm.tables import corpus_table, staged

QUERY_BLOCK, VECTOR_BLOCK = 2048, 8192
BINS = 512
#: Scores in the k-th one's bin, as a multiple of k, from which on it is divided further.
CROWD = 8
#: Sums of products below this are exact in double precision.
EXACT = 2.0**53


def scaled(vector: Column, factor: int) -> Column:
    """Each component as the integer below ``factor`` times it; null if the vector
    is null or has a component that is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("double")))


def packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of vectors of equal length: ``dim``, ``ids`` and ``matrix``."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, same in batch.groupby(batch["vector"].map(len)):
                for i in range(0, len(same), rows):
                    some = same.iloc[i : i + rows]
                    matrix = np.stack(some["vector"].to_numpy()).astype(np.float64)
                    yield pd.DataFrame({"dim": [dim], "ids": [some["id"].tolist()], "matrix": [matrix.tobytes()]})

    return vectors.mapInPandas(pack, "dim int, ids array<long>, matrix binary")


def scores(pair) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of some vectors and their scores, one row for each query. A query's own
    vector has the score -inf. Vectors of another length have none."""
    if pair.dim != pair.v_dim:
        return
    queries = np.frombuffer(pair.matrix).reshape(len(pair.ids), pair.dim)
    vectors = np.frombuffer(pair.v_matrix).reshape(len(pair.v_ids), pair.dim)
    step = max(1, (1 << 22) // len(queries))
    for i in range(0, len(vectors), step):
        ids = np.asarray(pair.v_ids[i : i + step])
        out = queries @ vectors[i : i + step].T
        out[np.asarray(pair.ids)[:, None] == ids] = -np.inf
        yield ids, out


def histograms(width: float, bins: int):
    """Count scores in ``bins`` bins from each query's lower bound on. Widths are
    powers of two and bounds are multiples of them, so no score is rounded into
    another bin."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[int, np.ndarray] = {}  # by query block; a task meets few of them
        for pair in (p for batch in batches for p in batch.itertuples()):
            mine = counts.setdefault(pair.block, np.zeros(len(pair.ids) * BINS, np.int64))
            low = np.asarray(pair.low)[:, None]
            for _, out in scores(pair):
                at = np.floor(out / width) - low / width
                query, vector = np.nonzero((at >= 0) & (at < bins))
                mine += np.bincount(query * BINS + at[query, vector].astype(np.int64), minlength=len(mine))
        for block, mine in counts.items():
            used = np.flatnonzero(mine)
            yield pd.DataFrame({"block": block, "query": used // BINS, "bin": used % BINS, "n": mine[used]})

    return run


def narrowed(width: float):
    """Move each query's lower bound to the bin of its k-th best score."""

    def run(queries: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        low, need = (np.asarray(queries[c].iloc[0]) for c in ("low", "need"))
        found = np.zeros((len(low), BINS), np.int64)
        found[counts["query"], counts["bin"]] = counts["n"]
        above = found[:, ::-1].cumsum(axis=1)[:, ::-1]
        enough = above >= need[:, None]
        at = np.where(enough.any(axis=1), BINS - 1 - enough[:, ::-1].argmax(axis=1), 0)
        inside = found[np.arange(len(low)), at]
        need = need - (above[np.arange(len(low)), at] - inside)
        return queries.assign(low=[low + at * width], need=[need], crowd=int(inside.max()))

    return run


def best(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in (p for batch in batches for p in batch.itertuples()):
            low = np.maximum(np.asarray(pair.low), -EXACT)[:, None]
            for ids, out in scores(pair):
                query, vector = np.nonzero(out >= low)
                found = pd.DataFrame({"query_id": np.asarray(pair.ids)[query], "vec_id": ids[vector], "score": out[query, vector].astype(np.int64)})
                order = found.assign(row=query).sort_values(["row", "score", "vec_id"], ascending=[True, False, True])
                yield order.groupby("row").head(k).drop(columns="row")

    return run


def best_of_long(k: int):
    """As ``best``, for scores that double precision may round."""
    greatest = 2**63 - 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in (p for batch in batches for p in batch.itertuples() if p.dim == p.v_dim):
            queries = np.frombuffer(pair.matrix).reshape(len(pair.ids), pair.dim)
            vectors, ids = np.frombuffer(pair.v_matrix).reshape(len(pair.v_ids), pair.dim), np.asarray(pair.v_ids)
            error = (pair.dim + 2) * 2.0**-52 * np.linalg.norm(vectors, axis=1)
            for id, query in zip(pair.ids, queries, strict=True):
                about, margin = vectors @ query, error * np.linalg.norm(query)
                about[ids == id] = np.nan
                others = np.flatnonzero(~np.isnan(about))
                least = np.sort((about - margin)[others])[-k:][:1]
                chosen = [i for i in others if about[i] + margin[i] >= least[0]]
                whole = [int(x) for x in query]
                exact = [sum(map(mul, whole, map(int, vectors[i]))) for i in chosen]
                exact = [min(greatest, max(-greatest - 1, s)) for s in exact]
                found = sorted(zip(exact, ids[chosen].tolist(), strict=True), key=lambda x: (-x[0], x[1]))[:k]
                yield pd.DataFrame({"query_id": id, "vec_id": [i for _, i in found], "score": [s for s, _ in found]})

    return run


def nearest(vectors: DataFrame, id: str, vector: str, is_query: Column, *, k: int = 10, factor: int = 1024) -> DataFrame:
    """The ``k`` best vectors for each query: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the inner product of the scaled integer components.
    Equal scores go to the smaller id first.

    Queries are the rows where ``is_query`` holds. A row is no candidate for its
    own id. Null ids and vectors that are null or hold null or non-finite
    components take no part. Components and scores beyond 64 bits count as the
    greatest or smallest such number. Only vectors of equal length are compared.
    Repeated rows count as many times as they stand in the table. Ids are integers;
    other columns are ignored."""
    session = vectors.sparkSession
    vectors = vectors.select(F.col(id).cast("long").alias("id"), scaled(F.col(vector), factor).alias("vector"), is_query.alias("is_query"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    every = vectors.where("id IS NOT NULL AND vector IS NOT NULL").withColumn("norm", norm)
    vectors, long = every.where(F.col("norm") < EXACT**0.5), every.where(F.col("norm") >= EXACT**0.5)
    count, norm = vectors.where("is_query").agg(F.count(F.lit(1)), F.max("norm")).first()
    norm = (norm or 0.0) * (vectors.agg(F.max("norm")).first()[0] or 0.0)
    candidates = packed(vectors.select("id", "vector"), VECTOR_BLOCK)
    candidates = staged(candidates, "vector-blocks").selectExpr("dim AS v_dim", "ids AS v_ids", "matrix AS v_matrix")
    queries = packed(vectors.where("is_query").select("id", "vector").repartition(1 + count // QUERY_BLOCK), QUERY_BLOCK)
    bound = max(BINS, 1 << (int(norm) + 1).bit_length())  # above every score
    low, width, bins = -float(bound), float(2 * bound // BINS), BINS
    queries = queries.select(
        F.monotonically_increasing_id().alias("block"),
        "*",
        F.transform("ids", lambda _: F.lit(low)).alias("low"),
        F.transform("ids", lambda _: F.lit(k).cast("long")).alias("need"),
        F.lit(0).cast("long").alias("crowd"),
    )
    queries, schema = staged(queries, "query-blocks"), queries.schema
    while True:
        # A stated set of queries against all vectors, block by block.
        pairs = queries.crossJoin(candidates)
        counts = pairs.mapInPandas(histograms(width, bins), "block long, query long, bin long, n long")
        counts = counts.groupBy("block", "query", "bin").agg(F.sum("n").alias("n"))
        queries = staged(
            queries.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(narrowed(width), schema), "query-blocks"
        )
        crowd = queries.agg(F.max("crowd")).first()[0] or 0
        if crowd <= CROWD * k or width <= 1:
            break
        # The next bins fill this one exactly: scores above it are already counted.
        bins = int(min(BINS, width))
        width /= bins
    found = queries.crossJoin(candidates).mapInPandas(best(k), "query_id long, vec_id long, score long")
    if not long.isEmpty():
        for some, others in ((every, long), (long, vectors)):
            some = packed(some.where("is_query").select("id", "vector"), QUERY_BLOCK)
            others = packed(others.select("id", "vector"), VECTOR_BLOCK).toDF("v_dim", "v_ids", "v_matrix")
            found = found.unionByName(some.crossJoin(others).mapInPandas(best_of_long(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest of all embeddings for those whose id is divisible by 100."""
    return nearest(corpus_table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0)
