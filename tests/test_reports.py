"""Report jobs deliver every figure from one working set and write their CSV
exports with the expected headers and rows."""

from __future__ import annotations

import csv
import glob

from filmlake.operators import overview as ov
from filmlake.plans import build, collaboration, heatmap, overview


def read_csv_export(path: str) -> list[list[str]]:
    rows: list[list[str]] = []
    for part in sorted(glob.glob(f"{path}/part-*.csv")) or [path]:
        with open(part, newline="") as fh:
            got = list(csv.reader(fh))
        if got:
            if not rows:
                rows.append(got[0])
            rows.extend(got[1:])
    return rows


def test_overview_outputs(spark, sf0001, scratch_dir):
    out = overview.overview_outputs(spark, sf0001, out_dir=scratch_dir)
    assert set(out) == {
        "overview_kpis",
        "movies_per_year",
        "top_genres",
        "runtime_rating_sample",
        "top_movies",
        "browse_table",
    }
    top = read_csv_export(f"{scratch_dir}/exports/top_movies.csv")
    assert top[0] == ["primaryTitle", "startYear", "genre", "averageRating", "numVotes", "director"]
    assert len(top) - 1 == out["top_movies"].count()
    browse = read_csv_export(f"{scratch_dir}/exports/filtered_table.csv")
    assert browse[0][-1] == "tconst" and len(browse) - 1 == out["browse_table"].count()
    direct = ov.overview_kpis(overview.filtered_movies(spark, sf0001)).first()
    assert tuple(out["overview_kpis"].first()) == tuple(direct)


def test_collaboration_report(spark, sf0001, scratch_dir):
    out = collaboration.collaboration_report(spark, sf0001, min_films=2, max_people=50, out_dir=scratch_dir)
    pairs = read_csv_export(f"{scratch_dir}/exports/collaboration_pairs.csv")
    assert pairs[0] == ["Director", "Actor", "Films together"]
    assert len(pairs) - 1 == out["collab_pairs_capped"].count()
    size = out["collab_graph_size"].first()
    assert size["edges"] <= out["collab_pairs_capped"].count()
    empty = collaboration.collaboration_report(spark, sf0001, min_films=10_000, out_dir=f"{scratch_dir}/e")
    assert empty["collab_pairs_capped"].count() == 0
    assert tuple(empty["collab_graph_size"].first()) == (0, 0)


def test_heatmap_export(spark, sf0001, scratch_dir):
    path = heatmap.export_heatmap(spark, sf0001, grain="decade", measure="count", out_dir=scratch_dir)
    rows = read_csv_export(path)
    genres = rows[0][1:]
    assert rows[0][0] == "decade" and genres == sorted(genres)
    long = heatmap.genre_heatmap(spark, sf0001)
    assert (len(rows) - 1) * len(genres) == long.count()


def test_derived_tables_readable_after_build(spark, sf0001, scratch_dir):
    audit = {r["stage"]: r["rows"] for r in build.prep_refresh(spark, sf0001, scratch_dir).collect()}
    for name, stage in (("movies_clean", "movies_clean"), ("collabs_edges", "collab_edges")):
        assert build.derived_table(spark, name, scratch_dir).count() == audit[stage]
    edges = collaboration.read_edges(spark, scratch_dir)
    assert edges.count() == audit["collab_edges"]
