"""Connected components against a brute-force union-find, and the
approximate figures against exact ones."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from filmlake.operators import collaboration as co
from filmlake.operators import overview as ov
from filmlake.operators import periods
from filmlake.operators.reference_sql import reference_sql
from filmlake.plans import collaboration
from filmlake.plans.catalogue import catalogue
from sql_comparison import duck_for


def union_find_components(pairs: list[tuple[str, str]]) -> dict[str, tuple[str, int]]:
    parent: dict[str, str] = {}

    def find(x: str) -> str:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict[str, list[str]] = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    out = {}
    for members in groups.values():
        smallest = min(members)
        for m in members:
            out[m] = (smallest, len(members))
    return out


def test_components_small_graphs(spark):
    # A long chain (many label hops), a star, a self-loop-only node and a cycle.
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)][::-1]
    star = [("hub", f"s{i}") for i in range(10)]
    rows = chain + star + [("solo", "solo"), ("x", "y"), ("y", "z"), ("z", "x")]
    df = spark.createDataFrame(rows, "director string, actor string")
    got = {r["name"]: (r["component"], r["size"]) for r in co.connected_components(df).collect()}
    want = union_find_components([r for r in rows])
    assert got == want


def test_components_on_the_network(spark, sf001):
    got = {r["name"]: (r["component"], r["size"]) for r in collaboration.collab_components(spark, sf001).collect()}
    pairs = duck_for(sf001).execute(reference_sql("collab_pair_counts")).fetchall()
    want = union_find_components([(d, a) for d, a, _ in pairs])
    assert got == want


def test_distinct_titles_estimate_within_five_percent(spark, odd):
    mc = catalogue(spark, odd)
    est = {r["genre"]: r["titles_estimate"] for r in periods.distinct_titles_per_genre_approx(mc).collect()}
    exact = {
        r["genre"]: r["n"]
        for r in mc.where(F.col("genre").isNotNull()).groupBy("genre").agg(F.count_distinct("tconst").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for g, n in exact.items():
        assert abs(est[g] - n) <= 0.05 * n


def test_approximate_median_rank(spark, sf001):
    mc = catalogue(spark, sf001)
    rows = ov.movies_light(mc, min_votes=100, start_year=1970)
    approx = ov.kpi_light_approx(rows).first()
    exact = ov.kpi_light(rows).first()
    assert approx["movies"] == exact["movies"]
    assert approx["avg_rating"] == pytest.approx(exact["avg_rating"], rel=1e-9)
    years = sorted(r["startYear"] for r in rows.collect())
    n = len(years)
    ranks = [i for i, y in enumerate(years) if y == approx["median_year"]]
    assert any(abs(i - n / 2) <= 0.01 * n + 1 for i in ranks)
