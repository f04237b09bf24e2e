"""Keep the whole catalogue current as titles, credits, names and ratings change.

Four feeds are read as one stream: ratings, and changed records of titles, credits
and people. Rows arrive in any order, so the newest record of each key counts, and
what arrives late is compared with the record that counted before.

A batch then follows each change to the titles it can reach:

* a changed title, credit or rating reaches its own title;
* a changed person reaches all titles they have a credit in, found in an index of the
  credits by person that is stored once.

Only these titles are worked out again, from the dumps with all changes applied, and
only what differs from before is written: catalogue rows by title, sums by year and
genre, and single collaboration edges. An edge stays as long as any credit or namesake
gives it.

Each batch writes to folders of its own and reads the tables as they stood before it, so
a batch replayed after a stop gives the same result, and the stream goes on from the
last committed positions of all feeds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators import catalogue as cat
from filmlake.operators import collaboration as co
from filmlake.operators.changes import changed_values
from filmlake.plans.catalogue import read_inputs
from filmlake.plans.incremental import CATALOGUE_SCHEMA, IncrementalCatalogue, agg_state_of, by_title, published_agg, uneven_rows
from filmlake.sources import keyed_log, read_dump, write_table
from filmlake.sources.tables import checkpoint_table
from filmlake.streaming.ratings_feed import FEED_SCHEMA, ratings_merge

#: Each feed with its key and its columns. The first column after the key tells which
#: record is the newest; equal ones are told apart by the others, in order.
FEEDS = {
    "title_changes": (
        ["tconst"],
        "tconst string, changed_at timestamp, deleted boolean, titleType string, primaryTitle string, originalTitle string, "
        "isAdult double, startYear string, endYear string, runtimeMinutes string, genres string",
    ),
    "credit_changes": (
        ["tconst", "ordering"],
        "tconst string, ordering int, changed_at timestamp, deleted boolean, nconst string, category string, job string, characters string",
    ),
    "name_changes": (
        ["nconst"],
        "nconst string, changed_at timestamp, deleted boolean, primaryName string, birthYear string, deathYear string, "
        "primaryProfession string, knownForTitles string",
    ),
    "rating_snapshots": (["tconst"], FEED_SCHEMA),
}
TITLE_COLUMNS = [
    "tconst",
    "titleType",
    "primaryTitle",
    "originalTitle",
    "isAdult",
    "startYear",
    "endYear",
    "runtimeMinutes",
    "genres",
]
RATING_ORDER = ["snapshot_ts", "ingested_at", "numVotes", "averageRating"]
EDGE_COLUMNS = ["tconst", "director", "actor"]
EDGE_SCHEMA = "tconst string, director string, actor string"
#: Up to so many ids are looked up by a filter, which lets a scan skip most of a sorted table.
FEW_IDS = 1000


def columns_of(feed: str) -> list[str]:
    return [c.split()[0] for c in FEEDS[feed][1].split(", ")]


def newness(feed: str) -> Column:
    """What orders the records of one key; nulls are lowest."""
    keys = FEEDS[feed][0]
    order = RATING_ORDER if feed == "rating_snapshots" else [c for c in columns_of(feed) if c not in keys]
    return F.struct(*order)


def rows_with(table: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows of a table whose ``key`` is among ``ids``, a stored table that lists each
    of them once, so that its first rows tell whether they are few."""
    few = [r[0] for r in ids.select(key).limit(FEW_IDS + 1).collect()]
    return table.where(F.col(key).isin(few)) if len(few) <= FEW_IDS else table.join(ids.select(key), key, "left_semi")


class CatalogueSync(IncrementalCatalogue):
    """State and batch logic of the catalogue and its edges for one folder of dumps
    and feeds."""

    job = "catalogue_sync"
    base_tables = ("movies_clean", "agg_state", "collabs_edges", "credits_by_person")

    @property
    def edge_log(self) -> str:
        return f"{self.dir}/collabs_edges_log"

    def build_base(self) -> None:
        """The tables as the dumps give them, and the index of credits by person."""
        if self.base_ready():
            return
        i = read_inputs(self.spark, self.folder)
        clean = cat.build_movies_clean(*(i[n] for n in ("basics", "ratings", "principals", "names", "akas")))
        clean = self.spark.read.parquet(write_table(by_title(clean), self.base, "movies_clean"))
        write_table(agg_state_of(clean), self.base, "agg_state")
        write_table(by_title(co.collab_edges(clean, i["principals"], i["names"])), self.base, "collabs_edges")
        credits = i["principals"].where(F.col("category").isin(*cat.DIRECTOR_ROLES, *cat.CAST_ROLES))
        # A title that lists a person twice may stay twice, as titles found here are made distinct later.
        credits = credits.select("nconst", "tconst").repartitionByRange("nconst", "tconst").sortWithinPartitions("nconst")
        write_table(credits, self.base, "credits_by_person")

    def edges(self, before: int | None = None) -> DataFrame:
        return self._over_base(self._base("collabs_edges"), self.edge_log, EDGE_COLUMNS, EDGE_SCHEMA, before)

    def records(self, feed: str, before: int) -> DataFrame:
        """The newest record of every key of a feed, as known before a batch."""
        keys, schema = FEEDS[feed]
        found = keyed_log.read_current(self.spark, f"{self.dir}/{feed}", keys, schema, before=before)
        return self.spark.createDataFrame([], schema) if found is None else found.select(columns_of(feed))

    def accept(self, feed: str, arrived: DataFrame, batch_id: int) -> DataFrame:
        """Store the records that are newer than those known, and return them."""
        keys, _ = FEEDS[feed]
        newest = arrived.groupBy(*keys).agg(F.max_by(F.struct(*columns_of(feed)), newness(feed)).alias("row")).select("row.*")
        known = self.records(feed, batch_id).select(*keys, newness(feed).alias("known"))
        newer = newest.join(known, keys, "left").where(F.col("known").isNull() | (newness(feed) > F.col("known")))
        keyed_log.write_batch(newer.select(columns_of(feed)), f"{self.dir}/{feed}", batch_id)
        return self.spark.read.parquet(f"{self.dir}/{feed}/{keyed_log.BATCH_COLUMN}={batch_id}")

    def current(self, dump: str, feed: str, columns: list[str], ids: DataFrame, batch_id: int) -> DataFrame:
        """Some columns of a dump with all changes applied, for ids of the first one."""
        (key, *_), (keys, _) = columns, FEEDS[feed]
        changes = rows_with(self.records(feed, batch_id + 1), key, ids)
        unchanged = rows_with(read_dump(self.spark, self.folder, dump, columns), key, ids).join(changes, keys, "left_anti")
        return unchanged.unionByName(changes.where(~F.col("deleted")).select(columns))

    def apply_feeds(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one batch of rows of all feeds."""
        batch.persist()
        try:
            changed = {f: self.accept(f, batch.where(F.col(f).isNotNull()).select(f"{f}.*"), batch_id) for f in FEEDS}
        finally:
            batch.unpersist()
        reached = [rows.select("tconst") for f, rows in changed.items() if f != "name_changes"]
        for credits in (self._base("credits_by_person"), self.records("credit_changes", batch_id + 1)):
            reached.append(rows_with(credits, "nconst", changed["name_changes"]).select("tconst"))
        folder = f"{self.dir}/batches"
        titles = checkpoint_table(reduce(DataFrame.unionByName, reached).distinct(), folder, "titles")
        if titles.isEmpty():
            return

        # Tables with changes applied are stored, as a join may fail where one side is a union of shuffled tables and
        # adaptive execution changes its parts. Most are also read several times.
        # Series, episodes and old films leave first, as nothing else is needed of titles that are never listed.
        basics = self.current("title_basics", "title_changes", TITLE_COLUMNS, titles, batch_id).where(cat.is_recent_movie())
        basics = checkpoint_table(basics, folder, "basics")
        credits = self.current("title_principals", "credit_changes", ["tconst", "ordering", "nconst", "category"], basics, batch_id)
        credits = checkpoint_table(credits.where(F.col("category").isin(*cat.DIRECTOR_ROLES, *cat.CAST_ROLES)), folder, "credits")
        people = checkpoint_table(credits.select("nconst").distinct(), folder, "people")
        names = checkpoint_table(self.current("name_basics", "name_changes", ["nconst", "primaryName"], people, batch_id), folder, "names")
        inputs = read_inputs(self.spark, self.folder)
        latest = rows_with(self.records("rating_snapshots", batch_id + 1), "tconst", basics)
        ratings = checkpoint_table(ratings_merge(rows_with(inputs["ratings"], "tconst", basics), latest), folder, "ratings")
        new = checkpoint_table(cat.build_movies_clean(basics, ratings, credits, names, inputs["akas"]), folder, "movies_clean")
        old = checkpoint_table(rows_with(self.catalogue(before=batch_id), "tconst", titles), folder, "old_movies_clean")
        self.replace_rows(old, new, batch_id)

        new = checkpoint_table(co.collab_edges(new, credits, names), folder, "collabs_edges")
        old = checkpoint_table(rows_with(self.edges(before=batch_id), "tconst", titles).select(EDGE_COLUMNS), folder, "old_collabs_edges")
        uneven = uneven_rows(new, old)
        added, gone = (uneven.where(side).select(EDGE_COLUMNS) for side in ("more > 0", "more < 0"))
        keyed_log.write_batch(added, self.edge_log, batch_id, deleted=gone)

    def _snapshot(self, batch_id: int) -> None:
        super()._snapshot(batch_id)
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            # Edges of this batch are not written yet.
            keyed_log.snapshot(self.spark, self.edge_log, EDGE_COLUMNS, batch_id - 1, EDGE_SCHEMA)
            for feed, (keys, schema) in FEEDS.items():
                keyed_log.snapshot(self.spark, f"{self.dir}/{feed}", keys, batch_id, schema)

    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Build the base if needed, then apply all rows of the feeds not read yet."""
        self.build_base()
        streams = []
        for feed, (_, schema) in FEEDS.items():
            reader = self.spark.readStream.schema(schema)
            if max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
            # A feed without files yet is read too, so that it may begin later.
            streams.append(reader.parquet(f"{self.folder.rstrip('/')}/{feed}*.parquet").select(F.struct("*").alias(feed)))
        feeds = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
        writer = feeds.writeStream.foreachBatch(self.apply_feeds).option("checkpointLocation", f"{self.dir}/checkpoint")
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def changes(self) -> DataFrame:
        """What all feeds together have changed in the catalogue that the dumps give. Only
        titles that a batch has written are compared."""
        base = self._base("movies_clean")
        written = keyed_log.newest_rows(self.spark, self.catalogue_log, ["tconst"], CATALOGUE_SCHEMA)
        if written is None:
            return changed_values(base.limit(0), base.limit(0))
        before = base.join(written.select("tconst").distinct(), "tconst", "left_semi")
        return changed_values(before, written.where(~F.col(keyed_log.DELETED_COLUMN)))

    def agg_year_genre(self) -> DataFrame:
        return published_agg(self.agg_state())

    def agg_decade_genre(self) -> DataFrame:
        """Sums of years add up to those of their decade, as a title has one year."""
        decade = (F.floor(F.col("year") / 10) * 10).cast("bigint").alias("year")
        sums = [F.sum(c).alias(c) for c in ("count", "rating_sum", "rating_n", "total_votes")]
        return published_agg(self.agg_state().groupBy(decade, "genre").agg(*sums)).withColumnRenamed("year", "decade")


def catalogue_sync(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The catalogue kept current by all feeds."""
    job = CatalogueSync(spark, folder, out_dir)
    job.run()
    return job.catalogue()


def collab_edges_sync(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The collaboration edges kept current by all feeds."""
    job = CatalogueSync(spark, folder, out_dir)
    job.run()
    return job.edges()


def catalogue_changes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every value of the catalogue that the feeds change, to look over before it is
    published."""
    job = CatalogueSync(spark, folder, out_dir)
    job.run()
    return job.changes()
