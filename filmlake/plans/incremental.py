"""Keep the catalogue and its year-by-genre table current as ratings arrive.

A one-time base build writes, under the job's state folder:

* ``title_attrs``: movies passing the type and year filters with directors and
  locales attached, one row per title and no ratings yet;
* ``movies_clean``: the catalogue built from the current ratings dump;
* ``agg_state``: per (year, genre) the title count, the exact decimal sum and
  count of ratings and the vote total, from which the published averages
  follow.

Then the feed streams in. Each micro-batch carries the titles whose newest
feed value changed. For those titles only, the batch

1. works out the merged rating (the feed value when it has both rating and
   votes, else the ratings dump's row),
2. rebuilds their catalogue rows from ``title_attrs`` (titles may enter or
   leave through the vote filter) and upserts them into a keyed log over the
   base catalogue, and
3. adds the new rows and subtracts the old rows per (year, genre), upserting
   only the groups that changed; groups left without titles are deleted.

Titles and groups whose values stay the same are not written again. Every read
inside a batch sees the tables as they stood before it, so a batch replayed after
a restart writes exactly what it wrote the first time, and the stream's checkpoint
resumes at the first uncommitted batch.

The state belongs to the dumps it was built from: when one of them is replaced, the
next run starts over from the new ones and reads the whole feed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators import catalogue as cat
from filmlake.plans.catalogue import dumps_digest, read_inputs
from filmlake.plans.feed import stream_dir
from filmlake.sources import current_version, keyed_log, read_dump, write_table
from filmlake.streaming import ratings_feed as rf

AGG_KEYS = ["year", "genre"]
AGG_STATE_SCHEMA = (
    "year bigint, genre string, count bigint, rating_sum decimal(38,12), rating_n bigint, "
    "total_votes bigint"
)
CATALOGUE_SCHEMA = ", ".join(f"{c} {t}" for c, t in cat.MOVIES_CLEAN_COLUMNS)
BASE_TABLES = ("title_attrs", "movies_clean", "agg_state")


def _group_sums(rows: DataFrame, sign: int) -> DataFrame:
    """Signed per-(year, genre) contributions of catalogue rows."""
    s = F.lit(sign)
    return (
        rows.where(F.col("genre").isNotNull())
        .groupBy(F.col("startYear").alias("year"), "genre")
        .agg(
            (F.count(F.lit(1)) * s).alias("count"),
            (F.coalesce(F.sum(F.col("averageRating").cast("decimal(38,12)")), F.lit(0)) * s)
            .cast("decimal(38,12)")
            .alias("rating_sum"),
            (F.count("averageRating") * s).alias("rating_n"),
            (F.coalesce(F.sum("numVotes"), F.lit(0)) * s).cast("bigint").alias("total_votes"),
        )
    )


def agg_state_of(catalogue: DataFrame) -> DataFrame:
    """Additive per-(year, genre) state of a catalogue."""
    return _group_sums(catalogue, 1)


def published_agg(state: DataFrame) -> DataFrame:
    """The year-by-genre table from its additive state."""
    return state.where(F.col("count") > 0).select(
        "year",
        "genre",
        F.col("count").cast("bigint").alias("count"),
        F.try_divide(F.col("rating_sum").cast("double"), F.col("rating_n").cast("double")).alias(
            "avg_rating"
        ),
        F.col("total_votes").cast("bigint").alias("total_votes"),
    ).orderBy("year", "genre")


def by_title(df: DataFrame) -> DataFrame:
    """Rows range-partitioned and sorted by title id, so every Parquet row
    group covers a narrow id range and an id filter can skip most of them."""
    return df.repartitionByRange("tconst").sortWithinPartitions("tconst")


def uneven_rows(new: DataFrame, old: DataFrame) -> DataFrame:
    """Each row that one table has more often than the other, once, with how many ``more``
    the new one has. Both are compared in one shuffle."""
    both = new.withColumn("more", F.lit(1)).unionByName(old.withColumn("more", F.lit(-1)))
    return both.groupBy(*new.columns).agg(F.sum("more").alias("more")).where("more != 0")


class IncrementalCatalogue:
    """State and batch logic of the incremental catalogue for one dump folder."""

    job = "catalogue_incremental"
    base_tables = BASE_TABLES

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        out_dir: str | None = None,
        snapshot_every: int = 20,
    ):
        self.spark = spark
        self.snapshot_every = snapshot_every
        self.folder = folder
        self.dir = f"{stream_dir(spark, folder, self.job, out_dir)}/{dumps_digest(spark, folder)}"
        self.base = f"{self.dir}/base"
        self.catalogue_log = f"{self.dir}/movies_clean_log"
        self.agg_log = f"{self.dir}/agg_state_log"
        self.latest_log = f"{self.dir}/ratings_latest"

    def base_ready(self) -> bool:
        return all(current_version(self.spark, self.base, t) is not None for t in self.base_tables)

    def build_base(self) -> None:
        """Write the three base tables (only when they are not all committed)."""
        if self.base_ready():
            return
        i = read_inputs(self.spark, self.folder)
        movies = cat.movie_titles(i["basics"])
        attrs = cat.attach_attributes(movies, i["principals"], i["names"], i["akas"])
        attrs = self.spark.read.parquet(write_table(by_title(attrs), self.base, "title_attrs"))
        clean = cat.finish_catalogue(cat.attach_ratings(attrs, i["ratings"]))
        clean = self.spark.read.parquet(write_table(by_title(clean), self.base, "movies_clean"))
        write_table(agg_state_of(clean), self.base, "agg_state")

    def _base(self, name: str) -> DataFrame:
        return self.spark.read.parquet(current_version(self.spark, self.base, name))

    def _over_base(self, base: DataFrame, log: str, keys: list[str], schema: str, before: int | None) -> DataFrame:
        """Base rows whose key the log never touched, plus the log's current rows."""
        newest = keyed_log.newest_rows(self.spark, log, keys, schema, before=before)
        if newest is None:
            return base
        current = newest.where(~F.col(keyed_log.DELETED_COLUMN)).select(*base.columns)
        return base.join(newest.select(*keys).distinct(), keys, "left_anti").unionByName(current)

    def catalogue(self, before: int | None = None) -> DataFrame:
        return self._over_base(
            self._base("movies_clean"), self.catalogue_log, ["tconst"], CATALOGUE_SCHEMA, before
        )

    def agg_state(self, before: int | None = None) -> DataFrame:
        return self._over_base(self._base("agg_state"), self.agg_log, AGG_KEYS, AGG_STATE_SCHEMA, before)

    def apply_batch(self, latest: DataFrame, batch_id: int) -> None:
        """Apply one batch of changed latest feed values (see module doc)."""
        spark = self.spark
        touched = latest.select("tconst", "averageRating", "numVotes")
        cached = []

        def keep(df: DataFrame) -> DataFrame:
            cached.append(df.persist())
            return df

        try:
            keep(touched)
            ratings = read_dump(spark, self.folder, "title_ratings", ["tconst", "averageRating", "numVotes"])
            complete = F.col("f.averageRating").isNotNull() & F.col("f.numVotes").isNotNull()
            merged = (
                touched.alias("f")
                .join(ratings.alias("r"), "tconst", "left")
                .select(
                    "tconst",
                    F.when(complete, F.col("f.averageRating")).otherwise(F.col("r.averageRating")).alias("averageRating"),
                    F.when(complete, F.col("f.numVotes")).otherwise(F.col("r.numVotes")).alias("numVotes"),
                    (complete | F.col("r.tconst").isNotNull()).alias("rated"),
                )
                .where(F.col("rated"))
                .drop("rated")
            )
            attrs = self._base("title_attrs").join(touched.select("tconst"), "tconst", "left_semi")
            new_rows = keep(cat.finish_catalogue(cat.attach_ratings(attrs, merged)))
            old_rows = keep(self.catalogue(before=batch_id).join(touched.select("tconst"), "tconst", "left_semi"))
            self.replace_rows(old_rows, new_rows, batch_id)
        finally:
            for frame in cached:
                frame.unpersist()

    def replace_rows(self, old_rows: DataFrame, new_rows: DataFrame, batch_id: int) -> None:
        """Put new catalogue rows of some titles in place of the old ones, and change
        the sums of the groups that differ."""
        cached = []

        def keep(df: DataFrame) -> DataFrame:
            cached.append(df.persist())
            return df

        try:
            # Titles whose rows stay as they are need no update.
            differ = keep(uneven_rows(new_rows, old_rows).select("tconst").distinct())
            if differ.isEmpty():
                self._snapshot(batch_id)
                return
            new_rows = new_rows.join(differ, "tconst", "left_semi").select(new_rows.columns)
            old_rows = old_rows.join(differ, "tconst", "left_semi")
            gone = old_rows.select("tconst").distinct().join(new_rows.select("tconst"), "tconst", "left_anti")
            keyed_log.write_batch(new_rows, self.catalogue_log, batch_id, deleted=gone)

            delta = _group_sums(new_rows, 1).unionByName(_group_sums(old_rows, -1))
            delta = delta.groupBy(*AGG_KEYS).agg(
                *[F.sum(c).alias(c) for c in ("count", "rating_sum", "rating_n", "total_votes")]
            ).where("count != 0 OR rating_sum != 0 OR rating_n != 0 OR total_votes != 0")
            before = self.agg_state(before=batch_id)
            cols = ("count", "rating_sum", "rating_n", "total_votes")
            updated = keep(
                delta.alias("d")
                .join(before.alias("b"), AGG_KEYS, "left")
                .select(
                    *AGG_KEYS,
                    *[
                        (F.coalesce(F.col(f"b.{c}"), F.lit(0)) + F.col(f"d.{c}")).alias(c)
                        for c in cols
                    ],
                )
                .select(
                    "year",
                    "genre",
                    F.col("count").cast("bigint").alias("count"),
                    F.col("rating_sum").cast("decimal(38,12)").alias("rating_sum"),
                    F.col("rating_n").cast("bigint").alias("rating_n"),
                    F.col("total_votes").cast("bigint").alias("total_votes"),
                )
            )
            keyed_log.write_batch(
                updated.where(F.col("count") > 0),
                self.agg_log,
                batch_id,
                deleted=updated.where(F.col("count") <= 0).select(*AGG_KEYS),
            )
            self._snapshot(batch_id)
        finally:
            for frame in cached:
                frame.unpersist()

    def _snapshot(self, batch_id: int) -> None:
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            keyed_log.snapshot(self.spark, self.catalogue_log, ["tconst"], batch_id, CATALOGUE_SCHEMA)
            keyed_log.snapshot(self.spark, self.agg_log, AGG_KEYS, batch_id, AGG_STATE_SCHEMA)

    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Build the base if needed, then apply every pending feed batch."""
        self.build_base()
        feed = rf.read_feed_stream(self.spark, self.folder, max_files_per_trigger=max_files_per_trigger)
        query = rf.upsert_stream(
            rf.latest_ratings(feed),
            self.latest_log,
            f"{self.dir}/checkpoint",
            on_batch=self.apply_batch,
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def movies_clean_incremental(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The catalogue kept current by the rating feed."""
    job = IncrementalCatalogue(spark, folder, out_dir)
    job.run()
    return job.catalogue()


def agg_year_genre_incremental(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The year-by-genre table kept current by the rating feed."""
    job = IncrementalCatalogue(spark, folder, out_dir)
    job.run()
    return published_agg(job.agg_state())
