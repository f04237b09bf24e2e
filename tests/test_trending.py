"""Daily charts of made-up vote counts."""

from __future__ import annotations

from datetime import date

from filmlake.operators.trending import trending


def test_changes_on_one_day_and_repeated_rows(spark):
    """A title measured again exactly ``days`` later gains and loses on one day. The
    history is shuffled by title only once."""
    rows = [("a", "A", 1, 10), ("a", "A", 3, 15), ("a", "A", 5, 30), ("b", None, 1, 10), ("b", None, 3, 15), ("c", "C", 4, 99)]
    rows = [(t, title, date(2026, 1, d), n) for t, title, d, n in rows]
    measured = spark.createDataFrame(rows + rows[:2], "tconst string, primaryTitle string, day date, numVotes bigint")
    charts = trending(measured, days=2)
    plan = charts._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning(tconst" in line for line in plan.splitlines()) == 1
    found = sorted((r.day.day, r.rank, r.tconst, r.primaryTitle, r.votes_gained) for r in charts.collect())
    assert found == [(3, 1, "a", "A", 5), (3, 2, "b", None, 5), (4, 1, "a", "A", 5), (4, 2, "b", None, 5), (5, 1, "a", "A", 15)]
