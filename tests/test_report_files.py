"""Report files hold exactly the records that their jobs return, and the
approximate neighbour search keeps frequent director words."""

from __future__ import annotations

import csv
import glob
import io

import pytest
from filmlake.operators.filters import FilterSpec
from filmlake.plans import catalogue, collaboration, heatmap, overview, reports
from filmlake.sources.export import export_records


def file_text(path: str) -> str:
    with open(path, encoding="utf-8", newline="") as file:
        return file.read()


def test_records_are_quoted_only_where_needed(spark, scratch_dir):
    # Made-up titles with every character that matters to a CSV file.
    rows = [(1, "plain ", 8.0), (2, 'a "b"', None), (3, "x,y", 7.5), (4, "two\nlines", 1.0), (5, None, 2.0), (6, "", 3.0)]
    df = spark.createDataFrame(rows, "rank int, title string, rating double")
    got = export_records(df, f"{scratch_dir}/t.csv", {"title": "Title", "rating": "Rating"}, line="rank")
    want = ["Title,Rating", "plain ,8.0", '"a ""b""",', '"x,y",7.5', '"two\nlines",1.0', ",2.0", ",3.0"]
    assert [r["record"] for r in got.orderBy("line").collect()] == want
    text = file_text(f"{scratch_dir}/t.csv")
    assert text == "\n".join(want) + "\n"
    assert len(list(csv.reader(io.StringIO(text)))) == len(want)


def test_a_file_replaces_the_earlier_one(spark, scratch_dir):
    for title in ("first", "second"):
        df = spark.createDataFrame([(title,)], "title string")
        export_records(df, f"{scratch_dir}/exports/t.csv", {"title": "Title"})
        assert file_text(f"{scratch_dir}/exports/t.csv") == f"Title\n{title}\n"


def test_publish_reports(spark, sf0001, scratch_dir):
    for _ in range(2):
        listed = {r["file"]: r for r in reports.publish_reports(spark, sf0001, scratch_dir).collect()}
        files = glob.glob(f"{scratch_dir}/exports/*.csv")
        assert {f.rpartition("/")[2] for f in files} == set(listed)
        assert len(listed) >= 11  # few titles may leave no frequent pairs
        for path in files:
            with open(path, newline="", encoding="utf-8") as file:
                header, *records = csv.reader(file)
            name = path.rpartition("/")[2]
            assert (len(header), len(records)) == (listed[name]["fields"], listed[name]["records"])
            assert {len(r) for r in records} == {len(header)}


def test_no_rows_no_file(spark, scratch_dir):
    df = spark.createDataFrame([], "title string")
    assert export_records(df, f"{scratch_dir}/none.csv", {"title": "Title"}).count() == 0
    assert not glob.glob(f"{scratch_dir}/none.csv*")


def test_top_movies_and_recommendations(spark, sf0001, scratch_dir):
    got = reports.top_movies_export(spark, sf0001, out_dir=scratch_dir).orderBy("line").collect()
    assert [r["line"] for r in got] == list(range(len(got)))
    assert file_text(f"{scratch_dir}/exports/top_movies.csv") == "".join(r["record"] + "\n" for r in got)
    recs = reports.recommendations_export(spark, sf0001, scratch_dir, min_votes=100).collect()
    assert sorted(r["rank"] for r in recs) == list(range(1, 11))
    for r in recs:
        places = next(csv.reader([r["record"]]))[0].split(".")[1]
        assert 1 <= len(places) <= 6 and (places == "0" or places[-1] != "0")


def test_collaboration_pairs(spark, sf0001, scratch_dir):
    got = reports.collab_pairs_export(spark, sf0001, 2, 50, scratch_dir)
    pairs = collaboration.collab_pairs_capped(spark, sf0001, 2, 50).count()
    assert got.where("is_header").count() == 1 and got.count() == pairs + 1


def test_heatmap_cells_match_the_file(spark, sf0001, scratch_dir):
    cells = {(r["line"], r["position"]): r for r in reports.heatmap_normalized_export(spark, sf0001, out_dir=scratch_dir).collect()}
    with open(f"{scratch_dir}/exports/genre_heatmap_decade_norm_count.csv", newline="") as file:
        header, *records = csv.reader(file)
    assert len(cells) == len(records) * (len(header) - 1) > 0
    for i, record in enumerate(records, 1):
        for j, value in enumerate(record[1:], 1):
            cell = cells[i, j]
            assert (str(cell["decade"]), cell["genre"], cell["value"]) == (record[0], header[j], pytest.approx(float(value)))


def test_overview_for_given_settings(spark, sf0001, scratch_dir):
    got = {(r["section"], r["label"]): r["value"] for r in reports.overview_report(spark, sf0001, out_dir=scratch_dir).collect()}
    movies = overview.filtered_movies(spark, sf0001, reports.RECENT_DRAMAS)
    assert got["kpi", "movies"] == movies.select("tconst").distinct().count()
    none = reports.overview_report(spark, sf0001, FilterSpec(min_votes=10**12), scratch_dir).collect()
    assert {(r["label"], r["value"]) for r in none} == {("movies", 0), ("avg_rating", None), ("total_votes", 0), ("busiest_year", None)}


def test_saved_catalogue_is_built_once(spark, sf0001, scratch_dir):
    first = catalogue.saved_catalogue(spark, sf0001, scratch_dir)
    assert first.inputFiles() == catalogue.saved_catalogue(spark, sf0001, scratch_dir).inputFiles()


def test_matrix_name_tells_scaling(spark, sf0001, scratch_dir):
    assert heatmap.export_heatmap(spark, sf0001, out_dir=scratch_dir).endswith("genre_heatmap_decade_count.csv")
