"""The rating feed as a stream: results must not depend on arrival order or
batch boundaries, and a stopped job must resume without loss or double count."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from filmlake.operators.reference_sql import reference_sql
from filmlake.plans import feed, incremental
from sql_comparison import compare_with_sql, duck_for

TABLES = ("title_basics", "title_ratings", "title_principals", "name_basics", "title_akas")


def split_feed(src_folder: str, dst: str, parts: int, seed: int, with_tables: bool = True) -> list[str]:
    """Copy the feed into ``parts`` shuffled files (and link the other dumps)."""
    os.makedirs(dst, exist_ok=True)
    table = pq.read_table(f"{src_folder}/rating_snapshots.parquet")
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    paths = []
    for i in range(parts):
        chunk = table.take(order[i::parts])
        path = f"{dst}/rating_snapshots-{i:03d}.parquet"
        pq.write_table(chunk, path)
        paths.append(path)
    if with_tables:
        for t in TABLES:
            os.symlink(f"{src_folder}/{t}.parquet", f"{dst}/{t}.parquet")
    return paths


@pytest.mark.parametrize("seed", [1, 2])
def test_latest_independent_of_order_and_batches(spark, sf0001, scratch_dir, seed, monkeypatch):
    folder = f"{scratch_dir}/feed"
    split_feed(sf0001, folder, parts=4, seed=seed)
    monkeypatch.setattr(feed, "SNAPSHOT_EVERY", 2)
    out = feed.ratings_latest_stream(spark, folder, out_dir=f"{scratch_dir}/out", max_files_per_trigger=1)
    compare_with_sql(out, duck_for(sf0001), reference_sql("ratings_latest_stream"), scratch_dir)


def test_restart_resumes_without_loss_or_double_count(spark, sf0001, scratch_dir):
    staging = f"{scratch_dir}/staging"
    paths = split_feed(sf0001, staging, parts=4, seed=3, with_tables=False)
    folder = f"{scratch_dir}/feed"
    os.makedirs(folder)
    out = f"{scratch_dir}/out"
    for p in paths[:2]:
        os.symlink(p, f"{folder}/{os.path.basename(p)}")
    feed.snapshot_daily_counts_stream(spark, folder, out_dir=out)
    # The job stops; more files arrive; a new run resumes from the checkpoint.
    for p in paths[2:]:
        os.symlink(p, f"{folder}/{os.path.basename(p)}")
    counts = feed.snapshot_daily_counts_stream(spark, folder, out_dir=out)
    compare_with_sql(counts, duck_for(sf0001), reference_sql("snapshot_daily_counts_stream"), scratch_dir)
    # Rerunning with nothing new changes nothing.
    again = feed.snapshot_daily_counts_stream(spark, folder, out_dir=out)
    compare_with_sql(again, duck_for(sf0001), reference_sql("snapshot_daily_counts_stream"), scratch_dir)


def test_replaced_dump_is_read_again(spark, sf0001, scratch_dir):
    folder, out = f"{scratch_dir}/feed", f"{scratch_dir}/out"
    split_feed(sf0001, folder, parts=1, seed=5)
    before = incremental.movies_clean_incremental(spark, folder, out).count()
    basics = pq.read_table(f"{sf0001}/title_basics.parquet")
    at = basics.column_names.index("primaryTitle")
    os.unlink(f"{folder}/title_basics.parquet")  # a link made by this test
    pq.write_table(basics.set_column(at, "primaryTitle", pa.array(["Another title"] * basics.num_rows)), f"{folder}/title_basics.parquet")
    after = incremental.movies_clean_incremental(spark, folder, out)
    assert after.count() == before
    assert [r[0] for r in after.select("primaryTitle").distinct().collect()] == ["Another title"]


def test_feed_as_a_folder_of_part_files(spark, sf0001, scratch_dir):
    folder = f"{scratch_dir}/feed"
    spark.read.parquet(f"{sf0001}/rating_snapshots.parquet").repartition(3).write.parquet(f"{folder}/rating_snapshots.parquet")
    out = feed.ratings_latest_stream(spark, folder, out_dir=f"{scratch_dir}/out")
    compare_with_sql(out, duck_for(sf0001), reference_sql("ratings_latest_stream"), scratch_dir)
    with pytest.raises(FileNotFoundError):
        feed.ratings_latest_stream(spark, f"{scratch_dir}/nothing", out_dir=f"{scratch_dir}/out")


def test_repeated_values_write_nothing(spark, sf0001, scratch_dir):
    from filmlake.sources import keyed_log

    folder = f"{scratch_dir}/feed"
    split_feed(sf0001, folder, parts=1, seed=5)
    job = incremental.IncrementalCatalogue(spark, folder, f"{scratch_dir}/out")
    job.run()
    written = keyed_log.batch_ids(spark, job.catalogue_log), keyed_log.batch_ids(spark, job.agg_log)
    last = keyed_log.batch_ids(spark, job.latest_log)[-1]
    job.apply_batch(spark.read.parquet(f"{job.latest_log}/_batch={last}").drop("_deleted"), last + 1)
    assert (keyed_log.batch_ids(spark, job.catalogue_log), keyed_log.batch_ids(spark, job.agg_log)) == written


def test_replayed_batch_is_idempotent(spark, sf0001, scratch_dir):
    folder = f"{scratch_dir}/feed"
    split_feed(sf0001, folder, parts=2, seed=7)
    job = incremental.IncrementalCatalogue(spark, folder, f"{scratch_dir}/out")
    job.run(max_files_per_trigger=1)
    from filmlake.sources import keyed_log

    last = keyed_log.batch_ids(spark, job.latest_log)[-1]
    latest = spark.read.parquet(f"{job.latest_log}/_batch={last}").drop("_deleted")
    before = sorted(map(tuple, job.catalogue().collect()), key=repr)
    job.apply_batch(latest, last)
    after = sorted(map(tuple, job.catalogue().collect()), key=repr)
    assert before == after


def test_daily_counts_with_bounded_state(spark, sf0001, scratch_dir):
    # A horizon longer than the feed's whole span drops nothing.
    counts = feed.snapshot_daily_counts_stream(spark, sf0001, out_dir=f"{scratch_dir}/out", state_horizon="400 days")
    compare_with_sql(counts, duck_for(sf0001), reference_sql("snapshot_daily_counts_stream"), scratch_dir)


def test_ratings_merge_in_place_is_idempotent(spark, sf0001, scratch_dir):
    from filmlake.sources import keyed_log

    out = f"{scratch_dir}/out"
    first = feed.ratings_merge(spark, sf0001, out_dir=out)
    compare_with_sql(first, duck_for(sf0001), reference_sql("ratings_merge"), scratch_dir)
    path = f"{feed.stream_dir(spark, sf0001, 'ratings_table', out)}/updates"
    assert keyed_log.batch_ids(spark, path) == [0]
    again = feed.ratings_merge(spark, sf0001, out_dir=out)
    assert keyed_log.batch_ids(spark, path) == [0]
    compare_with_sql(again, duck_for(sf0001), reference_sql("ratings_merge"), scratch_dir)
