"""The catalogue and its edges kept current by change feeds, against DuckDB
statements over the changed dumps, for shuffled feeds in several batches."""

from __future__ import annotations

import random
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from filmlake.operators.reference_sql import reference_sql
from filmlake.plans import sync
from filmlake.plans.incremental import uneven_rows
from filmlake.sources import current_version, keyed_log, read_table
from sql_comparison import compare_with_sql, data_root, duck_for

DUMPS = {"title_basics": "title_changes", "title_principals": "credit_changes", "name_basics": "name_changes"}


def changed(con, source: Path, to: Path) -> None:
    """Write the dumps with all changes applied."""
    for dump, feed in DUMPS.items():
        keys = sync.FEEDS[feed][0]
        columns = [c for c in sync.columns_of(feed) if c not in ("changed_at", "deleted")]
        order = ", ".join(f"{c} DESC NULLS LAST" for c in sync.columns_of(feed) if c not in keys)
        same = " AND ".join(f"d.{k} = c.{k}" for k in keys)
        con.execute(
            f"""COPY (
                WITH c AS (SELECT * FROM '{source}/{feed}.parquet'
                           QUALIFY row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY {order}) = 1)
                SELECT {", ".join(columns)} FROM '{source}/{dump}.parquet' d WHERE NOT EXISTS (FROM c WHERE {same})
                UNION ALL SELECT {", ".join(columns)} FROM c WHERE NOT deleted
            ) TO '{to}/{dump}.parquet'"""
        )
    con.execute(f"COPY ({reference_sql('ratings_merge')}) TO '{to}/title_ratings.parquet'")
    shutil.copy(source / "title_akas.parquet", to)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_sync_over_several_batches_and_a_restart(spark, scratch_dir, name):
    source, folder, after = data_root() / name, Path(scratch_dir) / "feeds", Path(scratch_dir) / "after"
    folder.mkdir()
    after.mkdir()
    for dump in (*DUMPS, "title_ratings", "title_akas"):
        shutil.copy(source / f"{dump}.parquet", folder)
    changed(duck_for(str(source)), source, after)
    con, shuffled = duck_for(str(after)), random.Random(3)
    parts = {}
    for feed in sync.FEEDS:
        table = pq.read_table(source / f"{feed}.parquet")
        order = shuffled.sample(range(table.num_rows), table.num_rows)
        parts[feed] = [table.take(order[i::3]) for i in range(3)]
    job = sync.CatalogueSync(spark, str(folder), f"{scratch_dir}/out", snapshot_every=2)
    for some in ([0, 1], [2]):  # a new run goes on where the first one stopped
        for feed, tables in parts.items():
            for i in some:
                pq.write_table(tables[i], folder / f"{feed}-{i}.parquet")
        job = sync.CatalogueSync(spark, str(folder), f"{scratch_dir}/out", snapshot_every=2)
        job.run(max_files_per_trigger=1)
    compare_with_sql(job.catalogue(), con, reference_sql("movies_clean"), scratch_dir)
    compare_with_sql(job.edges(), con, reference_sql("collab_edges"), scratch_dir)
    compare_with_sql(job.agg_year_genre(), con, reference_sql("agg_year_genre"), scratch_dir)
    compare_with_sql(job.agg_decade_genre(), con, reference_sql("agg_decade_genre"), scratch_dir)
    columns = ["tconst", "primaryTitle", "originalTitle", "startYear", "endYear", "runtimeMinutes", "isAdult", "genres", "averageRating", "numVotes", "director", "regions", "languages"]
    con.execute(f"CREATE TABLE after AS {reference_sql('movies_clean')}")
    after.joinpath("clean").mkdir()
    con.execute(f"COPY after TO '{after}/clean/after.parquet'")
    con = duck_for(str(source))
    con.execute(f"CREATE TABLE before AS {reference_sql('movies_clean')}")
    con.execute(f"CREATE TABLE after AS FROM '{after}/clean/after.parquet'")
    each = " UNION ALL ".join(
        f"SELECT coalesce(b.tconst, a.tconst) AS tconst, '{c}' AS column_name, CAST(b.{c} AS TEXT) AS old_value, CAST(a.{c} AS TEXT) AS new_value "
        f"FROM (SELECT DISTINCT {', '.join(columns)} FROM before) b FULL JOIN (SELECT DISTINCT {', '.join(columns)} FROM after) a ON a.tconst = b.tconst "
        f"WHERE a.{c} IS DISTINCT FROM b.{c}"
        for c in columns
    )
    compare_with_sql(job.changes(), con, each, scratch_dir)
    # Repeated feed rows change nothing.
    written = [keyed_log.batch_ids(spark, log) for log in (job.catalogue_log, job.agg_log)]
    pq.write_table(parts["title_changes"][0], folder / "title_changes-again.parquet")
    job.run()
    assert [keyed_log.batch_ids(spark, log) for log in (job.catalogue_log, job.agg_log)] == written


def test_namesakes_renames_and_removed_credits(spark, scratch_dir):
    """Made-up people: an edge stays while another credit or namesake gives it."""
    folder = f"{scratch_dir}/dumps"

    def write(table: str, rows: list[tuple], schema: str) -> None:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{folder}/{table}.parquet")

    basics = "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult double, startYear string, endYear string, runtimeMinutes string, genres string"
    write("title_basics", [(t, "movie", "T", "T", 0.0, y, None, "120", "Drama") for t, y in (("t1", "2000"), ("t2", "1980"))], basics)
    write("title_ratings", [("t1", 7.0, 10), ("t2", 7.0, 10)], "tconst string, averageRating double, numVotes long")
    write("name_basics", [("d", "Dee"), ("a", "Ann"), ("b", "Ann"), ("c", "Cy")], "nconst string, primaryName string")
    credits = [(t, i, n, c, None, None) for t in ("t1", "t2") for i, (n, c) in enumerate([("d", "director"), ("a", "actor"), ("b", "actress"), ("c", "actor")])]
    write("title_principals", credits, "tconst string, ordering int, nconst string, category string, job string, characters string")
    job = sync.CatalogueSync(spark, folder, f"{scratch_dir}/out")

    def edges() -> list[tuple]:
        job.run()
        return sorted(tuple(r) for r in job.edges().collect())

    day = [datetime(2026, 1, d) for d in range(1, 9)]
    both = [("t1", "Dee", "Ann"), ("t1", "Dee", "Cy")]
    assert edges() == both
    write("credit_changes", [("t1", 1, day[2], True, None, None, None, None)], sync.FEEDS["credit_changes"][1])
    assert edges() == both  # the namesake still gives the edge
    write("name_changes", [("b", day[3], False, "Bea", None, None, None, None), ("b", day[1], True, *[None] * 5)], sync.FEEDS["name_changes"][1])
    assert edges() == [("t1", "Dee", "Bea"), ("t1", "Dee", "Cy")]
    # The renamed person also played in t2, which is too old to be listed, so only t1 is worked out.
    for table in ("basics", "credits"):
        assert {r.tconst for r in read_table(spark, f"{job.dir}/batches", table).collect()} == {"t1"}
    write("title_changes", [("t2", day[4], False, "movie", "T", "T", None, "1999", None, None, "Drama")], sync.FEEDS["title_changes"][1])
    assert edges()[2:] == [("t2", "Dee", "Ann"), ("t2", "Dee", "Bea"), ("t2", "Dee", "Cy")]
    write("name_changes", [("d", day[5], True, *[None] * 5)], sync.FEEDS["name_changes"][1])
    assert edges() == []
    # Joins with large tables need these as stored tables, not as unions.
    for table in ("names", "basics", "ratings", "old_movies_clean", "old_collabs_edges"):
        assert current_version(spark, f"{job.dir}/batches", table) is not None


def test_rows_are_compared_by_how_often_they_occur(spark):
    """Made-up rows with nulls and repeats, compared in one shuffle."""
    schema = "tconst string, genre string"
    new = spark.createDataFrame([("a", None), ("b", "Drama"), ("b", "Drama"), ("c", None), (None, None)], schema)
    old = spark.createDataFrame([("a", None), ("b", "Drama"), ("c", "War"), (None, None)], schema)
    uneven = uneven_rows(new, old)
    assert uneven._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {tuple(r) for r in uneven.collect()} == {("b", "Drama", 1), ("c", None, 1), ("c", "War", -1)}
