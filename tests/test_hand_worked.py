"""A ten-title catalogue worked out by hand, read from tab-separated dumps.

The dumps are made up for this test. They exercise the TSV path: a
compressed and a plain copy of the same dump (the compressed one must win),
reordered and extra columns, the ``\\N`` null marker, a region code ``NA``
that is a null token, and a title that starts with a double quote.
"""

from __future__ import annotations

import gzip
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from filmlake.operators import catalogue as cat
from filmlake.operators import collaboration as co
from filmlake.operators import filters as flt
from filmlake.operators import heatmap as hm
from filmlake.operators import overview as ov
from filmlake.operators import periods
from filmlake.operators import recommend as rec
from filmlake.plans import build
from filmlake.plans.catalogue import catalogue, read_inputs
from filmlake.sources import read_dump

N = "\\N"

# Columns deliberately reordered, with an extra "note" column.
BASICS = [
    ["note", "genres", "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear", "runtimeMinutes"],
    ["x", "Science Fiction , Action,Sci-Fi", "t01", "movie", "Alpha", "Alpha", "0", "1999", N, "100"],
    ["x", "Drama", "t02", "movie", "Beta", "Beta", "0", "2000", N, "99"],
    ["x", "Noir,Drama,,Action", "t03", "movie", "Alpha", "Alpha", N, "1999", N, "300"],
    ["x", N, "t04", "movie", N, N, "0", "2000", N, "301"],
    ["x", "Rom-Com", "t05", "movie", "Gamma", "Gamma", "1", "1990", N, "240"],
    ["x", "Drama", "t06", "short", "Brief", "Brief", "0", "2001", N, "10"],
    ["x", "Drama", "t07", "movie", "Early", "Early", "0", "1989", N, "120"],
    ["x", "Drama", "t08", "movie", "Broken", "Broken", "0", "abc", N, "120"],
    ["x", "Drama", "t09", "movie", "Unrated", "Unrated", "0", "2005", N, "120"],
    ["x", "Drama", "t10", "movie", "Late", "Late", "0", "2026", N, "120"],
    ["x", "Drama", "t11", "tvEpisode", '"Quoted', '"Quoted', "0", "2010", N, "30"],
]
RATINGS = [
    ["tconst", "averageRating", "numVotes"],
    ["t01", "8.0", "99999"],
    ["t02", "6.0", "9999"],
    ["t03", "7.0", "999999"],
    ["t04", "5.0", "9"],
    ["t05", "4.0", "99"],
    ["t06", "9.0", "99"],
    ["t07", "9.0", "99"],
    ["t08", "9.0", "99"],
    ["t10", "9.0", "999"],
]
NAMES = [
    ["nconst", "primaryName", "primaryProfession", "birthYear"],
    ["n1", "Ann Lee", "director", N],
    ["n2", "Bob Lee", "actor", N],
    ["n3", "Cy Ray", "actor", N],
    ["n4", "Cy Ray", "actress", N],
    ["n5", N, "actor", N],
]
PRINCIPALS = [
    ["tconst", "ordering", "nconst", "category", "job", "characters"],
    ["t01", "1", "n1", "director", N, N],
    ["t01", "2", "n2", "actor", N, N],
    ["t01", "3", "n3", "actor", N, N],
    ["t01", "4", "n4", "actress", N, N],
    ["t02", "1", "n1", "director", N, N],
    ["t02", "2", "n1", "actress", N, N],
    ["t02", "3", "n2", "actor", N, N],
    ["t03", "1", "n3", "director", N, N],
    ["t03", "2", "n2", "director", N, N],
    ["t03", "3", "n1", "actress", N, N],
    ["t03", "4", "n5", "actor", N, N],
    ["t04", "1", "n2", "writer", N, N],
    ["t06", "1", "n1", "director", N, N],
    ["t06", "2", "n2", "actor", N, N],
]
AKAS = [
    ["titleId", "ordering", "title", "region", "language", "types", "attributes", "isOriginalTitle"],
    ["t01", "1", "A", "US", "en", N, N, "0"],
    ["t01", "2", "A", "GB", "en", N, N, "0"],
    ["t01", "3", "A", "US", N, N, N, "0"],
    ["t02", "1", "B", "XAS", "cmn", N, N, "0"],
    ["t03", "1", "C", "AS", "mn", N, N, "0"],
    ["t03", "2", "C", "NA", N, N, N, "0"],
    ["t05", "1", "G", "FR", N, N, N, "0"],
    ["t06", "1", "B", "DE", "de", N, N, "0"],
]


def _tsv(rows: list[list[str]]) -> str:
    return "".join("\t".join(r) + "\n" for r in rows)


def write_dumps(folder: str, with_akas: bool = True) -> str:
    os.makedirs(folder, exist_ok=True)
    files = {
        "title.basics": BASICS,
        "title.ratings": RATINGS,
        "name.basics": NAMES,
        "title.principals": PRINCIPALS,
    }
    if with_akas:
        files["title.akas"] = AKAS
    for stem, rows in files.items():
        with gzip.open(f"{folder}/{stem}.tsv.gz", "wt", encoding="utf-8") as fh:
            fh.write(_tsv(rows))
    # A stale plain copy of the ratings: the compressed dump must be preferred.
    with open(f"{folder}/title.ratings.tsv", "w", encoding="utf-8") as fh:
        fh.write(_tsv([RATINGS[0]]))
    return folder


@pytest.fixture(scope="module")
def dumps():
    return write_dumps(tempfile.mkdtemp(prefix="filmlake-dumps-"))


@pytest.fixture(scope="module")
def mc(spark, dumps):
    return catalogue(spark, dumps).persist()


def by_title(df, cols):
    return {r["tconst"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_build_counts(spark, dumps, scratch_dir):
    audit = {r["stage"]: (r["rows"], r["titles"]) for r in build.prep_refresh(spark, dumps, scratch_dir).collect()}
    assert audit["year_filter"] == (7, None)
    assert audit["vote_filter"] == (6, None)
    assert audit["movies_clean"] == (9, 6)
    assert audit["agg_year_genre"] == (7, None)
    assert audit["collab_edges"] == (6, 3)


def test_typed_titles_keep_quote(spark, dumps):
    typed = cat.typed_titles(read_dump(spark, dumps, "title_basics"))
    row = typed.where(F.col("tconst") == "t11").first()
    assert row["primaryTitle"] == '"Quoted'
    assert typed.count() == len(BASICS) - 1
    assert typed.where(F.col("tconst") == "t08").first()["startYear"] is None


def test_genres_runtime_score(mc):
    rows = by_title(mc.dropDuplicates(["tconst"]), ["genres", "runtimeMinutes", "weighted_score"])
    assert rows["t01"][0] == "Action,Sci-Fi"
    assert rows["t03"][0] == "Action,Drama,Film-Noir"
    assert rows["t05"][0] == "Romance"
    assert rows["t04"][0] is None
    assert rows["t01"][1] == 100 and rows["t03"][1] == 300
    assert rows["t02"][1] is None and rows["t04"][1] is None
    expected = {"t01": 40, "t02": 24, "t03": 42, "t04": 5, "t05": 8, "t10": 27}
    for t, score in expected.items():
        assert rows[t][2] == pytest.approx(score, rel=1e-4)
    assert mc.where(F.col("tconst") == "t04").count() == 1


def test_directors_and_locales(mc):
    rows = by_title(mc.dropDuplicates(["tconst"]), ["director", "regions", "languages"])
    assert rows["t03"] == ("Bob Lee, Cy Ray", "AS", "mn")
    assert rows["t01"][1:] == ("GB,US", "en")
    assert rows["t05"][1:] == ("FR", None)


def test_without_akas(spark, scratch_dir):
    folder = write_dumps(f"{scratch_dir}/no-akas", with_akas=False)
    assert read_inputs(spark, folder)["akas"] is None
    rows = catalogue(spark, folder).collect()
    assert len(rows) == 9
    assert all(r["regions"] is None and r["languages"] is None for r in rows)


def test_year_genre_table(mc):
    rows = {(r["year"], r["genre"]): r for r in periods.agg_year_genre(mc).collect()}
    assert len(rows) == 7
    action = rows[(1999, "Action")]
    assert (action["count"], action["total_votes"]) == (2, 1099998)
    assert action["avg_rating"] == pytest.approx(7.5)


def test_light_figures(mc):
    light = ov.movies_light(mc, min_votes=10000, start_year=1970)
    k = ov.kpi_light(light).first()
    assert (k["movies"], k["median_year"]) == (5, 1999)
    assert k["avg_rating"] == pytest.approx(7.4)
    empty = ov.kpi_light(light.where(F.lit(False))).first()
    assert (empty["movies"], empty["avg_rating"], empty["median_year"]) == (0, None, 0)


def test_overview(mc):
    d = flt.FilterSpec().apply(mc)
    k = ov.overview_kpis(d).first()
    assert k["movies"] == 4 and k["total_votes"] == 3210003 and k["busiest_year"] == 1999
    assert k["avg_rating"] == pytest.approx(48 / 7)
    top = [(r["tconst"], r["genre"]) for r in ov.top_movies(d).orderBy("rank").collect()]
    assert top == [("t03", "Action"), ("t01", "Action"), ("t02", "Drama"), ("t04", None)]
    empty = ov.overview_kpis(d.where(F.lit(False))).first()
    assert tuple(empty) == (0, None, 0, None)
    assert {r["tconst"] for r in flt.filter_regions(d, ["AS"]).collect()} == {"t02", "t03"}
    assert {r["tconst"] for r in flt.filter_languages(d, ["mn"]).collect()} == {"t02", "t03"}
    sample = ov.runtime_rating_sample(d).collect()
    assert sorted((r["tconst"], r["genre"]) for r in sample) == [("t01", "Action"), ("t01", "Sci-Fi")]


def test_normalized_heatmap(mc):
    src = hm.select_source(None, periods.agg_decade_genre(mc), "decade", "count")
    cells = {(r["decade"], r["genre"]): r["value"] for r in hm.heatmap_long(src, normalize=True).collect()}
    assert cells[(1990, "Action")] == 1.0
    assert all(cells[(1990, g)] == 0.5 for g in ("Sci-Fi", "Drama", "Film-Noir", "Romance"))
    assert cells[(2000, "Drama")] == 1.0 and cells[(2000, "Action")] == 0.0
    assert cells[(2020, "Drama")] == 1.0
    one = hm.heatmap_long(src, focus=["Drama"]).collect()
    assert {r["decade"] for r in one} == {1990, 2000, 2020}


def test_collaboration(spark, dumps, mc):
    i = read_inputs(spark, dumps)
    edges = co.collab_edges(mc.select("tconst"), i["principals"], i["names"])
    assert edges.count() == 6
    assert edges.where((F.col("tconst") == "t01") & (F.col("actor") == "Cy Ray")).count() == 1
    pairs = co.pair_counts(edges, 1)
    deg = {r["name"]: r["score"] for r in co.degree(pairs).collect()}
    assert deg == {"Ann Lee": 7, "Bob Lee": 3, "Cy Ray": 2}
    capped = co.pairs_capped(pairs, 2)
    assert capped.count() == 3
    size = co.graph_size(co.graph_edges(capped)).first()
    assert (size["nodes"], size["edges"]) == (2, 2)
    none_left = co.graph_size(co.graph_edges(co.pairs_capped(co.pair_counts(edges, 99), 2))).first()
    assert (none_left["nodes"], none_left["edges"]) == (0, 0)


def test_recommender(mc):
    pool = rec.rec_pool(mc, min_votes=1000, pool_max=4)
    assert sorted(r["tconst"] for r in pool.collect()) == ["t01", "t03"]
    full = rec.rec_pool(mc, min_votes=1000)
    labels = {r["label"]: r["tconst"] for r in rec.rec_seed_lookup(full).collect()}
    assert labels["Alpha (1999)"] == "t03"
    out = rec.recommend_similar(full, "t03").orderBy("rank").collect()
    assert [r["tconst"] for r in out] == ["t02", "t01"]
    assert out[0]["similarity"] == pytest.approx(43 / math.sqrt(52 * 37))
    assert out[1]["similarity"] == pytest.approx(57 / math.sqrt(52 * 66))
    one = rec.recommend_similar(rec.rec_pool(mc, min_votes=999999))
    assert one.count() == 0
    vectors = {r["tconst"]: r["features"] for r in rec.genre_feature_vectors(full).collect()}
    assert vectors["t02"] == [0.0, 1.0, 0.0, 0.0, 6.0]


def test_build_without_akas(spark, scratch_dir):
    folder = write_dumps(f"{scratch_dir}/no-akas", with_akas=False)
    audit = {r["stage"]: (r["rows"], r["titles"]) for r in build.prep_refresh(spark, folder, f"{scratch_dir}/out").collect()}
    assert audit["movies_clean"] == (9, 6) and audit["collab_edges"] == (6, 3)
    table = build.derived_table(spark, "movies_clean", f"{scratch_dir}/out")
    assert table.where(F.col("regions").isNotNull() | F.col("languages").isNotNull()).count() == 0
