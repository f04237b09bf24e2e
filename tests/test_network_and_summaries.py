"""Suggestions, shortest chains and saved summaries against brute force."""

from __future__ import annotations

import pytest

from filmlake.operators import network, summaries
from filmlake.operators.reference_sql import reference_sql
from filmlake.plans import collaboration, overview
from sql_comparison import compare_with_sql, data_root, duck_for

PAIRS = "director string, actor string, films long"
EDGES = "tconst string, director string, actor string"


@pytest.mark.parametrize("busy_from", [0, 1, 3, 1000])
def test_suggestions_do_not_depend_on_who_counts_as_busy(spark, scratch_dir, busy_from):
    """Made-up people: ``Star`` is a regular of every director."""
    films = {(f"D{d:02}", f"A{(d * a) % 17:02}"): 1 + (d + a) % 5 for d in range(12) for a in range(1, 6)}
    films |= {(f"D{d:02}", "Star"): 3 for d in range(12)} | {("D03", "D05"): 4, ("D04", "A99"): 1}
    edges = [(f"t{i}", d, a) for (d, a), n in films.items() for i in range(n)]
    con = duck_for("")
    con.execute("CREATE TABLE collab_edges (tconst TEXT, director TEXT, actor TEXT)")
    con.executemany("INSERT INTO collab_edges VALUES (?, ?, ?)", edges)
    con.execute("CREATE TABLE collab_pair_counts AS SELECT director, actor, count(*) AS films FROM collab_edges GROUP BY ALL HAVING films >= 3")
    pairs = spark.createDataFrame([(d, a, n) for (d, a), n in films.items() if n >= 3], PAIRS)
    got = network.suggestions(pairs, spark.createDataFrame(edges, EDGES), busy_from=busy_from)
    statement = reference_sql("collab_suggestions")
    compare_with_sql(got, con, statement[statement.rindex("WITH peers") :].rstrip().removesuffix(")"), scratch_dir)


def shortest_chains(edges: list[tuple], start: str) -> set[tuple]:
    titles: dict[tuple, str] = {}
    near: dict[str, set] = {}
    for tconst, a, b in edges:
        if a != b:
            for pair in ((a, b), (b, a)):
                titles[pair] = min(tconst, titles.get(pair, tconst))
                near.setdefault(pair[0], set()).add(pair[1])
    distance, queue = {start: 0}, [start]
    for name in queue:
        for other in near.get(name, ()):
            if other not in distance:
                distance[other] = distance[name] + 1
                queue.append(other)
    found = {(start, 0, None, None)}
    for name in queue[1:]:
        via = min(o for o in near[name] if distance.get(o) == distance[name] - 1)
        found.add((name, distance[name], via, titles[name, via]))
    return found


def test_paths(spark):
    """Made-up people: a chain, a shortcut, a person alone and a pair apart."""
    edges = [(f"t{i}", f"P{i}", f"P{i + 1}") for i in range(8)]
    edges += [("t9", "P4", "P0"), ("t0", "P5", "P4"), ("t1", "Solo", "Solo"), ("t2", "X", "Y"), ("t3", "P2", "Q"), ("t3", "P0", "P0")]
    table = spark.createDataFrame(edges, EDGES)
    for start in ("P0", "Q", "Solo", "Nobody"):
        got = [tuple(r) for r in network.paths(table, start).collect()]
        assert len(got) == len(set(got)) and set(got) == shortest_chains(edges, start)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_paths_from_the_best_connected_person(spark, name):
    folder = str(data_root() / name)
    got = [tuple(r) for r in collaboration.collab_paths(spark, folder).collect()]
    edges = [tuple(r) for r in collaboration.edges_from_dumps(spark, folder).collect()]
    top = collaboration.collab_top_people(spark, folder, max_people=1).first()
    assert set(got) == (shortest_chains(edges, top["name"]) if top else set()) and len(got) == len(set(got))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_figures_from_summaries(spark, scratch_dir, name):
    folder = str(data_root() / name)
    overview.overview_by_filter(spark, folder, scratch_dir).write.parquet(f"{scratch_dir}/figures")
    con = duck_for(folder)
    con.execute(f"CREATE TABLE movies_clean AS {reference_sql('movies_clean')}")
    con.execute(
        """CREATE TABLE want AS
        WITH g AS (SELECT DISTINCT genre FROM movies_clean WHERE genre IS NOT NULL),
        s AS (SELECT y AS from_year, a.genre AS genre_a, b.genre AS genre_b, adult AS include_adult
              FROM range(1990, 2026) r(y), g a, g b, (VALUES (true), (false)) t(adult) WHERE a.genre <= b.genre),
        years AS (SELECT s.*, startYear, count(DISTINCT tconst) AS n, sum(averageRating) AS r, count(averageRating) AS rn, sum(numVotes) AS v
              FROM s JOIN movies_clean m ON startYear BETWEEN from_year AND 2025 AND genre IN (genre_a, genre_b) AND (include_adult OR isAdult = 0)
              GROUP BY ALL)
        SELECT from_year, genre_a, genre_b, include_adult, sum(n) AS movies, sum(r) / sum(rn) AS avg_rating, sum(v) AS total_votes,
               list(startYear) FILTER (WHERE n >= 0.9 * most) AS busy
        FROM (SELECT *, max(n) OVER (PARTITION BY from_year, genre_a, genre_b, include_adult) AS most FROM years) GROUP BY ALL"""
    )
    wrong = con.execute(
        f"""SELECT count(*) FROM want w FULL JOIN '{scratch_dir}/figures/*.parquet' g USING (from_year, genre_a, genre_b, include_adult)
        WHERE (abs(g.movies - w.movies) <= 0.05 * w.movies AND abs(g.avg_rating - w.avg_rating) < 1e-9
               AND g.total_votes = w.total_votes AND list_contains(w.busy, g.busiest_year)) IS NOT TRUE"""
    ).fetchone()
    assert wrong == (0,) and con.execute("SELECT count(*) FROM want").fetchone()[0] > 0
    # One setting with three genres, and all rows, from the saved summaries.
    for genres, test in ((("Drama", "Comedy", "Action"), "genre IN ('Drama', 'Comedy', 'Action')"), ((), "true")):
        got = overview.quick_kpis(spark, scratch_dir, year_range=(2000, 2010), genres=genres).first()
        movies, rating, votes = con.execute(
            f"""SELECT count(DISTINCT tconst), avg(averageRating), sum(numVotes) FROM movies_clean
            WHERE startYear BETWEEN 2000 AND 2010 AND isAdult = 0 AND {test}"""
        ).fetchone()
        assert abs(got.movies - movies) <= 0.05 * movies and got.total_votes == votes
        assert got.avg_rating == pytest.approx(rating)
    assert tuple(overview.quick_kpis(spark, scratch_dir, genres=("None such",)).first()) == (0.0, None, 0, None)


def test_merged_sketches_of_many_titles(spark):
    """Made-up titles, more than a sketch holds exactly: half of each genre in both."""
    rows = spark.range(90_000).selectExpr(
        "concat('t', id) AS tconst", "2000L AS startYear", "0Y AS isAdult", "7.0D AS averageRating", "1L AS numVotes",
        "explode(CASE WHEN id < 30000 THEN array('A') WHEN id < 60000 THEN array('A', 'B') ELSE array('B') END) AS genre",
    )
    for row in summaries.figures_by_filter(summaries.summarise(rows), 2000, 2000).collect():
        exact = 90_000 if row.genre_a != row.genre_b else 60_000
        assert abs(row.movies - exact) < 0.05 * exact
