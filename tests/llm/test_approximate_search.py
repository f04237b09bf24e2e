"""Recall of the approximate search against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlake.llm import approximate_search


def brute(vectors: dict[int, np.ndarray], every: int, k: int) -> dict[int, list[tuple[int, float]]]:
    ids, matrix = np.array(list(vectors)), np.stack(list(vectors.values()))
    found = {}
    for q in ids[ids % every == 0]:
        scores = (matrix * vectors[q]).sum(axis=1)
        found[int(q)] = [(int(ids[i]), float(scores[i])) for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
    return found


def results(found) -> dict[int, list[tuple[int, float]]]:
    out: dict[int, list] = {}
    for query, rank, id, score in sorted(map(tuple, found.collect())):
        out.setdefault(query, []).append((id, score))
        assert rank == len(out[query])
    return out


@pytest.mark.parametrize("lengths", ["unit", "mixed"])
def test_recall(spark, monkeypatch, lengths):
    monkeypatch.setattr(approximate_search, "CELL_ROWS", 400)
    monkeypatch.setattr(approximate_search, "BLOCK_BYTES", 8 * 32 * 300)
    random = np.random.default_rng(1)
    matrix = np.repeat(random.normal(size=(40, 32)), 100, axis=0) + 0.2 * random.normal(size=(4000, 32))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True) if lengths == "unit" else random.uniform(1, 3, size=(4000, 1))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, v array<double>")
    got = results(approximate_search.nearest_approximately(table, "vec_id", "v", F.col("vec_id") % 20 == 0, k=10))
    want = brute(dict(enumerate(matrix)), 20, 10)
    assert got.keys() == want.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 10 * len(want)
    for q, found in got.items():
        assert [s for _, s in found] == [float((matrix[i] * matrix[q]).sum()) for i, _ in found]


def test_copies_and_odd_vectors(spark):
    random = np.random.default_rng(2)
    vectors = dict(enumerate([*random.normal(size=(60, 4)), *[np.array([1.0, 2.0, 0.0, 1.0])] * 90]))
    odd = [(200, None), (220, [1.0, None] * 2), (240, [float("nan")] * 4), (260, [0.0] * 4), (None, [1.0] * 4), (280, [1.0, 2.0]), (300, [])]
    rows = [*((i, v.tolist()) for i, v in vectors.items()), *odd, (7, vectors[7].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>").withColumn("key", F.lit(1)).withColumn("score", F.lit("x"))
    is_query = F.col("vec_id") % 20 == 0
    assert results(approximate_search.nearest_approximately(table, "vec_id", "v", is_query)) == brute(vectors, 20, 20)
    assert approximate_search.nearest_approximately(table.where("false"), "vec_id", "v", is_query).isEmpty()


def test_chi_square_bound():
    sums = (np.random.default_rng(0).normal(size=(200_000, approximate_search.DIRECTIONS)) ** 2).sum(axis=1)
    assert abs((sums <= approximate_search.chi_square_bound(0.9)).mean() - 0.9) < 0.005
