"""The rating history feed, read as a stream.

Rows arrive out of order, some weeks late, some delivered twice, and a
correction repeats a (title, snapshot) with a later ``ingested_at``. Every
operator here is order-insensitive, so the result after all rows have arrived
does not depend on arrival order or batch boundaries:

* the latest rating per title is a streaming ``max`` over an ordering struct
  (snapshot time, arrival time, votes, rating; nulls lowest), kept in Spark's
  checkpointed state store;
* daily counts deduplicate rows and (day, title) pairs in state, then count.

No row is dropped for lateness by default. ``state_horizon`` (for example
``"45 days"``) bounds the deduplication state with an event-time watermark
for feeds whose lateness is known to be bounded.

Results are upserted through ``foreachBatch`` into a keyed log table (see
``filmlake.sources.keyed_log``), and progress is checkpointed, so a restarted
query resumes at the first uncommitted batch and replays it idempotently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filmlake.sources import keyed_log
from filmlake.sources.fs import any_match

FEED_SCHEMA = (
    "tconst string, snapshot_ts timestamp, averageRating double, numVotes bigint, "
    "ingested_at timestamp"
)
FEED_COLUMNS = ("tconst", "snapshot_ts", "averageRating", "numVotes", "ingested_at")
FEED_FILES = "rating_snapshots*.parquet"


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    *,
    files: str = FEED_FILES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The feed in ``folder`` as a streaming source: files that match ``files``,
    or folders of part files that do. ``FileNotFoundError`` if there is neither."""
    path = f"{folder.rstrip('/')}/{files}"
    if not any_match(spark, path):
        raise FileNotFoundError(f"no rating feed matches {path}")
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def utc_day(ts: str = "snapshot_ts") -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def _newest(*fields: str) -> Column:
    """Ordering struct whose maximum is the newest row; nulls sort lowest."""
    return F.max(F.struct(*[F.col(f) for f in fields]))


def rating_history_clean(feed: DataFrame) -> DataFrame:
    """One row per (title, snapshot): the latest delivery, then the larger
    vote count, then the larger rating. Exact repeats collapse."""
    best = _newest("ingested_at", "numVotes", "averageRating")
    return feed.groupBy("tconst", "snapshot_ts").agg(best.alias("b")).select(
        "tconst", "snapshot_ts", "b.averageRating", "b.numVotes", "b.ingested_at"
    )


def latest_ratings(feed: DataFrame) -> DataFrame:
    """Per title, the values of its newest snapshot (batch or streaming input;
    on a stream the result is the running state per title)."""
    best = _newest("snapshot_ts", "ingested_at", "numVotes", "averageRating")
    return feed.groupBy("tconst").agg(best.alias("b")).select(
        "tconst", "b.snapshot_ts", "b.averageRating", "b.numVotes"
    )


def daily_counts(feed: DataFrame, state_horizon: str | None = None) -> DataFrame:
    """Per UTC day of measurement: distinct rows and distinct titles.

    Two deduplications feed one sum, which works on a stream as on a batch:
    each distinct row adds one snapshot and each distinct (day, title) adds
    one title to its own day, however late it arrives."""
    f = feed.withColumn("day", utc_day())
    if state_horizon:
        f = f.withWatermark("snapshot_ts", state_horizon)
    rows = f.dropDuplicates([*FEED_COLUMNS]).select("day", F.lit(1).alias("s"), F.lit(0).alias("t"))
    # The window holds event time, by which the state of past days can be dropped.
    titles = f.withColumn("window", F.window("snapshot_ts", "1 day")).dropDuplicates(["window", "tconst"]).select("day", F.lit(0).alias("s"), F.lit(1).alias("t"))
    return (
        rows.unionByName(titles)
        .groupBy("day")
        .agg(F.sum("s").cast("bigint").alias("snapshots"), F.sum("t").cast("bigint").alias("titles"))
    )


def monthly_trends(history: DataFrame) -> DataFrame:
    """Per title and UTC month of measurement, the last complete values of the
    cleaned history, and their change since the title's month before."""
    complete = history.where(F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull())
    last = complete.groupBy("tconst", F.trunc(utc_day(), "month").alias("month")).agg(
        _newest("snapshot_ts", "averageRating", "numVotes").alias("b")
    )
    earlier = Window.partitionBy("tconst").orderBy("month")
    return last.select("tconst", "month", "b.averageRating", "b.numVotes").withColumns(
        {
            "rating_change": F.col("averageRating") - F.lag("averageRating").over(earlier),
            "votes_gained": F.col("numVotes") - F.lag("numVotes").over(earlier),
        }
    )


def ratings_merge(ratings: DataFrame, latest: DataFrame) -> DataFrame:
    """Current ratings with the feed applied: a feed row with both values
    replaces its title's row or adds one; all other rows stay. Applying the
    same feed twice gives the same table."""
    upd = latest.where(F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull()).select(
        "tconst", "averageRating", "numVotes"
    )
    return (
        ratings.select("tconst", "averageRating", "numVotes")
        .join(upd.select("tconst"), "tconst", "left_anti")
        .unionByName(upd)
    )


def upsert_stream(
    result: DataFrame,
    table_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    on_batch=None,
    keys: list[str] | None = None,
    snapshot_every: int | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, upserting each batch's
    changed keys into the keyed log at ``table_path``. ``on_batch(df, id)``
    runs after the batch is written, within the same exactly-once batch.
    With ``keys`` and ``snapshot_every`` the log is snapshotted every so many
    batches, which keeps reads of a long-running table bounded."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        keyed_log.write_batch(batch, table_path, batch_id)
        if on_batch is not None:
            on_batch(batch, batch_id)
        if keys and snapshot_every and (batch_id + 1) % snapshot_every == 0:
            keyed_log.snapshot(batch.sparkSession, table_path, keys, batch_id)

    writer = (
        result.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(apply)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
