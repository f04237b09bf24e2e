"""Queries whose result a SQL statement cannot pin down, checked against
brute-force versions computed in Python from the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from filmlake.operators import collaboration as co
from filmlake.operators import filters as flt
from filmlake.operators import overview as ov
from filmlake.plans import collaboration, heatmap, overview
from filmlake.plans.catalogue import catalogue


def test_runtime_sample_is_exact_size_distinct_and_repeatable(spark, sf001):
    d = overview.filtered_movies(spark, sf001)
    eligible = {
        (r["tconst"], r["genre"])
        for r in flt.runtime_window(d).select("tconst", "genre").collect()
    }
    for n in (6000, 50):
        sample = ov.runtime_rating_sample(d, n=n).collect()
        keys = [(r["tconst"], r["genre"]) for r in sample]
        assert len(keys) == min(n, len(eligible))
        assert len(set(keys)) == len(keys)
        assert set(keys) <= eligible
        again = ov.runtime_rating_sample(d.repartition(7), n=n).collect()
        assert sorted(keys, key=repr) == sorted(((r["tconst"], r["genre"]) for r in again), key=repr)
    other_seed = {(r["tconst"], r["genre"]) for r in ov.runtime_rating_sample(d, n=50, seed=2).collect()}
    assert other_seed != set(keys)


def test_sample_rows_carry_their_own_values(spark, sf0001):
    d = overview.filtered_movies(spark, sf0001)
    sample = ov.runtime_rating_sample(d, n=20)
    s_, d_ = sample.alias("s"), d.alias("d")
    joined = s_.join(
        d_, (F.col("s.tconst") == F.col("d.tconst")) & F.col("s.genre").eqNullSafe(F.col("d.genre"))
    )
    mismatched = joined.where(
        (F.col("s.runtimeMinutes") != F.col("d.runtimeMinutes"))
        | (F.col("s.averageRating") != F.col("d.averageRating"))
        | ~F.col("s.primaryTitle").eqNullSafe(F.col("d.primaryTitle"))
    )
    assert joined.count() == sample.count() and mismatched.count() == 0


def test_preview_is_a_subset_of_the_capped_pairs(spark, sf001):
    capped = {tuple(r) for r in collaboration.collab_pairs_capped(spark, sf001).collect()}
    preview = [tuple(r) for r in collaboration.collab_preview(spark, sf001).collect()]
    assert len(preview) == min(50, len(capped))
    assert len(set(preview)) == len(preview) and set(preview) <= capped
    few = spark.createDataFrame([("a", "b", 3)], "director string, actor string, films bigint")
    assert co.preview(few).count() == 1


def test_heatmap_source_picks_table_and_measure(spark, sf0001):
    out = heatmap.heatmap_source_select(spark, sf0001, grain="year", measure="avg_rating")
    assert out.columns == ["year", "genre", "avg_rating"]
    decade = heatmap.heatmap_source_select(spark, sf0001)
    assert decade.columns == ["decade", "genre", "count"]
    assert decade.count() == catalogue(spark, sf0001).where(F.col("genre").isNotNull()).select("decade", "genre").distinct().count()
