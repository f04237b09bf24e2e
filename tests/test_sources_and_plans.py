"""Sources and sinks round trips, and plan shapes that matter at scale."""

from __future__ import annotations

import csv
import glob
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from filmlake.functions import canonical_genres
from filmlake.operators import filters as flt
from filmlake.operators import overview as ov
from filmlake.operators import periods
from filmlake.operators.heatmap import HeatmapSourceError, select_source
from filmlake.plans import collaboration
from filmlake.plans.catalogue import catalogue, movies_clean
from filmlake.sources import (
    DumpNotFoundError,
    current_version,
    export_csv,
    locate_dump,
    read_table,
    write_table,
)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_missing_dump_fails_clearly(spark, scratch_dir):
    with pytest.raises(DumpNotFoundError, match="title.basics.tsv.gz"):
        locate_dump(spark, scratch_dir, "title_basics")


def test_compressed_dump_preferred(spark, scratch_dir):
    for name in ("title.basics.tsv", "title.basics.tsv.gz"):
        open(os.path.join(scratch_dir, name), "w").close()
    assert locate_dump(spark, scratch_dir, "title_basics").endswith(".tsv.gz")


def test_table_versions_become_visible_atomically(spark, scratch_dir):
    root = f"{scratch_dir}/tables"
    write_table(spark.range(3), root, "t")
    first = current_version(spark, root, "t")
    # A version folder whose job never committed stays invisible.
    os.makedirs(f"{root}/t/v-99999999999999999999-deadbeef")
    spark.range(5).write.parquet(f"{root}/t/v-99999999999999999999-deadbeef/data")
    assert current_version(spark, root, "t") == first
    write_table(spark.range(7), root, "t")
    assert read_table(spark, root, "t").count() == 7


def test_csv_export_keeps_text_exactly(spark, scratch_dir):
    # Made-up rows: a leading space, an embedded quote and comma, empty and null.
    rows = [(" lead", 'say "hi", ok', ""), ("x", None, "y")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = export_csv(df, f"{scratch_dir}/out", {"a": "A", "b": "B", "c": "C"}, single_part=True)
    (part,) = glob.glob(f"{path}/part-*.csv")
    with open(part, newline="") as fh:
        got = list(csv.reader(fh))
    assert got[0] == ["A", "B", "C"]
    assert got[1] == [" lead", 'say "hi", ok', ""]
    assert got[2] == ["x", "", "y"]


def test_canonical_genres_idempotent(spark):
    raw = ["Science Fiction , Action,Sci-Fi", " drama,Drama ,,", "Noir\t,Rom-Com", None, "", "Sci-fi,Sci-Fi"]
    df = spark.createDataFrame([(r,) for r in raw], "g string")
    once = df.select(canonical_genres("g").alias("g"))
    twice = once.select(canonical_genres("g").alias("g"))
    assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]
    assert [r[0] for r in once.collect()] == [
        "Action,Sci-Fi",
        "Drama,drama",
        "Film-Noir,Romance",
        "",
        "",
        "Sci-Fi,Sci-fi",
    ]


def test_title_search_ignores_unicode_case(spark):
    # Made-up titles in several scripts.
    titles = ["НОЧЬ в городе", "Wildfire", "Élan", "plain", None]
    df = spark.createDataFrame([(t,) for t in titles], "primaryTitle string")
    hits = [r[0] for r in df.where(flt.title_matches("ночь|FIRE|élan")).collect()]
    assert hits == ["НОЧЬ в городе", "Wildfire", "Élan"]


def test_light_view_pushes_filters_and_prunes_columns(spark, sf0001, scratch_dir):
    table = movies_clean(spark, sf0001, out_dir=scratch_dir)
    plan = plan_text(ov.movies_light(table, min_votes=10000, start_year=1990))
    assert "PushedFilters: [IsNotNull(numVotes), IsNotNull(startYear), GreaterThanOrEqual(numVotes,10000)" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "director" not in read_schema and "genre:" not in read_schema


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    mc = catalogue(spark, sf0001)
    a = sorted(map(tuple, periods.agg_year_genre(mc).collect()))
    b = sorted(map(tuple, periods.agg_year_genre(mc.repartition(13, "genre")).collect()))
    assert a == b


def test_decade_counts_are_sums_of_year_counts(spark, sf0001):
    mc = catalogue(spark, sf0001)
    years = periods.agg_year_genre(mc).withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("bigint"))
    summed = {
        (r["decade"], r["genre"]): (r["c"], r["v"])
        for r in years.groupBy("decade", "genre").agg(F.sum("count").alias("c"), F.sum("total_votes").alias("v")).collect()
    }
    decades = {(r["decade"], r["genre"]): (r["count"], r["total_votes"]) for r in periods.agg_decade_genre(mc).collect()}
    assert summed == decades


def test_degree_sums_to_twice_the_films(spark, sf0001):
    pairs = collaboration.collab_pair_counts(spark, sf0001, min_films=1)
    from filmlake.operators.collaboration import degree

    total_films = pairs.agg(F.sum("films")).first()[0]
    total_score = degree(pairs).agg(F.sum("score")).first()[0]
    assert total_score == 2 * total_films


def test_heatmap_source_errors(spark):
    table = spark.createDataFrame([(1990, "Drama", 3)], "decade bigint, genre string, value bigint")
    assert select_source(None, table, "decade", "count").measure == "value"
    with pytest.raises(HeatmapSourceError):
        select_source(None, table.drop("value"), "decade", "count")
    with pytest.raises(HeatmapSourceError):
        select_source(table, None, "year", "count")


def test_exact_locale_codes(spark):
    df = spark.createDataFrame(
        [("a", "US,XAS"), ("b", "AS"), ("c", None), ("d", "GB")], "tconst string, regions string"
    )
    assert sorted(r[0] for r in df.where(flt.packed_contains_any("regions", ["AS"])).collect()) == ["a", "b"]
    assert sorted(r[0] for r in df.where(flt.packed_overlaps("regions", ["AS"])).collect()) == ["b"]
    movies = df.withColumn("startYear", F.lit(2000)).withColumn("numVotes", F.lit(5))
    exact = flt.FilterSpec(regions=("AS",), exact_locales=True)
    assert [r["tconst"] for r in exact.apply(movies).collect()] == ["b"]


def test_command_line_build(spark, sf0001, scratch_dir, capsys):
    from filmlake.__main__ import main

    main(["build", sf0001, scratch_dir])
    out = capsys.readouterr().out
    assert "movies_clean" in out and "year_filter" in out


def test_a_second_process_finds_the_tables(sf0001, scratch_dir):
    """Both processes only share ``spark.checkpoint.dir``."""
    script = """
import sys
from pyspark.sql import SparkSession
from filmlake.plans import catalogue, feed
from filmlake.sources import keyed_log, read_table
first, shared, folder = sys.argv[1:]
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", shared).getOrCreate()
if first == "yes":
    catalogue.agg_year_genre(spark, folder)
rows = read_table(spark, catalogue.output_root(spark), "agg_year_genre").count()
feed.ratings_latest_stream(spark, folder)
batches = keyed_log.batch_ids(spark, feed.stream_dir(spark, folder, "ratings_latest") + "/table")
print("found", rows > 0, batches)
"""
    for first in ("yes", "no"):
        run = subprocess.run([sys.executable, "-c", script, first, f"{scratch_dir}/shared", sf0001], capture_output=True, text=True, check=True)
        assert "found True [0]" in run.stdout
