"""Rating-feed jobs: stream the feed into keyed tables and merge ratings.

Each streaming job keeps its checkpoint and table under
``<out_dir>/streams/<job>-<feed id>``, where the feed id is derived from the
feed folder, so rerunning a job on the same feed resumes where it stopped and
a different feed never shares state with it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators import catalogue as cat
from filmlake.operators.trending import trending
from filmlake.plans.catalogue import output_root, read_inputs
from filmlake.sources import keyed_log, read_dump, shared_dir
from filmlake.streaming import ratings_feed as rf

LATEST_SCHEMA = "tconst string, snapshot_ts timestamp, averageRating double, numVotes bigint"
DAILY_SCHEMA = "day date, snapshots bigint, titles bigint"
# Batches between snapshots of a stream's keyed table.
SNAPSHOT_EVERY = 20


def stream_dir(spark: SparkSession, folder: str, job: str, out_dir: str | None = None) -> str:
    feed_id = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark, out_dir)}/streams/{job}-{feed_id}"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ratings_latest_stream(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the feed into the latest-rating table and return that table."""
    base = stream_dir(spark, folder, "ratings_latest", out_dir)
    feed = rf.read_feed_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    _run(
        rf.upsert_stream(
            rf.latest_ratings(feed),
            f"{base}/table",
            f"{base}/checkpoint",
            keys=["tconst"],
            snapshot_every=SNAPSHOT_EVERY,
        )
    )
    return _read(spark, f"{base}/table", ["tconst"], LATEST_SCHEMA)


def snapshot_daily_counts_stream(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    state_horizon: str | None = None,
) -> DataFrame:
    """Stream the feed into per-day counts and return the counts table."""
    base = stream_dir(spark, folder, "snapshot_daily_counts", out_dir)
    feed = rf.read_feed_stream(spark, folder)
    _run(
        rf.upsert_stream(
            rf.daily_counts(feed, state_horizon),
            f"{base}/table",
            f"{base}/checkpoint",
            keys=["day"],
            snapshot_every=SNAPSHOT_EVERY,
        )
    )
    return _read(spark, f"{base}/table", ["day"], DAILY_SCHEMA)


def _read(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    current = keyed_log.read_current(spark, path, keys, schema)
    if current is None:
        return spark.createDataFrame([], schema)
    return current.select(*[c.split()[0] for c in schema.split(", ")])


def rating_history_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The whole feed cleaned to one row per title and snapshot."""
    return rf.rating_history_clean(read_dump(spark, folder, "rating_snapshots"))


def rating_trends_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """How each title's rating and votes develop from month to month."""
    return rf.monthly_trends(rating_history_clean(spark, folder))


def trending_movies(spark: SparkSession, folder: str, days: int = 30, k: int = 10) -> DataFrame:
    """Daily charts of the movies whose votes grew most."""
    i = read_inputs(spark, folder, with_akas=False)
    movies = cat.retained_movies(i["basics"], i["ratings"]).select("tconst", "primaryTitle")
    history = rating_history_clean(spark, folder).where(F.col("numVotes").isNotNull())
    last = history.groupBy("tconst", rf.utc_day().alias("day")).agg(F.max_by("numVotes", "snapshot_ts").alias("numVotes"))
    shared_dir(spark)
    return trending(last.join(movies, "tconst").checkpoint(), days, k)


RATINGS_SCHEMA = "tconst string, averageRating double, numVotes bigint"


def ratings_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The ratings table: the ratings dump with every merged update applied."""
    base = read_dump(spark, folder, "title_ratings", ["tconst", "averageRating", "numVotes"])
    path = f"{stream_dir(spark, folder, 'ratings_table', out_dir)}/updates"
    updates = keyed_log.newest_rows(spark, path, ["tconst"], RATINGS_SCHEMA)
    if updates is None:
        return base
    current = updates.where(~F.col(keyed_log.DELETED_COLUMN)).select(*base.columns)
    return base.join(updates.select("tconst"), "tconst", "left_anti").unionByName(current)


def ratings_merge(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed's latest complete ratings into the ratings table in
    place and return the table.

    Only rows whose values differ from the table are written, as one batch
    of the table's keyed log (update or insert by title), so merging the same
    feed again writes nothing and leaves the table unchanged."""
    path = f"{stream_dir(spark, folder, 'ratings_table', out_dir)}/updates"
    current = ratings_table(spark, folder, out_dir)
    latest = rf.latest_ratings(read_dump(spark, folder, "rating_snapshots"))
    merged = rf.ratings_merge(current, latest)
    changed = merged.join(current, ["tconst", "averageRating", "numVotes"], "left_anti").persist()
    try:
        if not changed.isEmpty():
            ids = keyed_log.batch_ids(spark, path)
            keyed_log.write_batch(changed, path, (ids[-1] + 1) if ids else 0)
    finally:
        changed.unpersist()
    return ratings_table(spark, folder, out_dir)
