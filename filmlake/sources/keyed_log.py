"""A keyed table that streaming jobs upsert into, one micro-batch at a time.

Each micro-batch writes only the rows it changes into its own folder
``<path>/_batch=<id>``, replacing that folder if the batch is replayed after a
restart, so a batch is applied exactly once however often it runs. The
table's current content is, per key, the row of the newest batch; a row with
``_deleted`` set removes its key. Writes therefore cost the size of the
change, not of the table; a reader resolves the newest row per key with one
shuffle on the key. Every so many batches a snapshot of the newest rows is
stored, and readers start from the newest snapshot, so the batch folders a
read scans stay bounded however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.sources.fs import list_dirs, path_exists

BATCH_COLUMN = "_batch"
DELETED_COLUMN = "_deleted"
SNAPSHOTS = "_snapshots"


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Committed batch ids (folders with a ``_SUCCESS`` marker), ascending."""
    ids = []
    for name in list_dirs(spark, path):
        if name.startswith(f"{BATCH_COLUMN}="):
            if path_exists(spark, f"{path}/{name}/_SUCCESS"):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def write_batch(df: DataFrame, path: str, batch_id: int, deleted: DataFrame | None = None) -> None:
    """Write one batch's changed rows (and keys to delete) as batch ``batch_id``."""
    rows = df.withColumn(DELETED_COLUMN, F.lit(False))
    if deleted is not None:
        tomb = deleted
        for c, t in df.dtypes:
            if c not in tomb.columns:
                tomb = tomb.withColumn(c, F.lit(None).cast(t))
        rows = rows.unionByName(tomb.select(*df.columns).withColumn(DELETED_COLUMN, F.lit(True)))
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def snapshot_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch ids that have a committed snapshot, ascending."""
    folder = f"{path}/{SNAPSHOTS}"
    ids = []
    for name in list_dirs(spark, folder):
        if name.startswith("through=") and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def newest_rows(
    spark: SparkSession,
    path: str,
    keys: list[str],
    schema: str | None = None,
    *,
    before: int | None = None,
) -> DataFrame | None:
    """Per key, the rows of its newest batch before ``before``, deletions
    included, with the batch id in ``_batch``. Reading starts at the newest
    committed snapshot, so only later batch folders are scanned. ``None`` when
    nothing was written yet."""
    snaps = [i for i in snapshot_ids(spark, path) if before is None or i < before]
    start = snaps[-1] if snaps else None
    ids = [
        i
        for i in batch_ids(spark, path)
        if (before is None or i < before) and (start is None or i > start)
    ]
    parts = []
    if start is not None:
        snap = spark.read
        if schema is not None:
            snap = snap.schema(f"{schema}, {DELETED_COLUMN} boolean, {BATCH_COLUMN} bigint")
        parts.append(snap.parquet(f"{path}/{SNAPSHOTS}/through={start}"))
    if ids:
        reader = spark.read.option("basePath", path)
        if schema is not None:
            reader = reader.schema(f"{schema}, {DELETED_COLUMN} boolean, {BATCH_COLUMN} bigint")
        parts.append(reader.parquet(*[f"{path}/{BATCH_COLUMN}={i}" for i in ids]))
    if not parts:
        return None
    rows = parts[0].withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("bigint"))
    for p in parts[1:]:
        rows = rows.unionByName(p.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("bigint")))
    if start is None and len(ids) == 1:
        return rows  # no other batch has an older row
    newest = F.max(BATCH_COLUMN).over(Window.partitionBy(*keys))
    return rows.withColumn("_newest", newest).where(F.col(BATCH_COLUMN) == F.col("_newest")).drop("_newest")


def read_current(
    spark: SparkSession,
    path: str,
    keys: list[str],
    schema: str | None = None,
    *,
    before: int | None = None,
) -> DataFrame | None:
    """Current rows: per key, the rows of its newest batch (a key may own
    several rows within one batch), without deleted keys. ``before`` reads the
    table as it stood before that batch. ``None`` when no batch exists."""
    rows = newest_rows(spark, path, keys, schema, before=before)
    if rows is None:
        return None
    return rows.where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN, BATCH_COLUMN)


def snapshot(spark: SparkSession, path: str, keys: list[str], through: int, schema: str | None = None) -> None:
    """Store the newest rows of every key up to batch ``through`` (deletions
    included) so later reads skip the older batch folders. Writing the same
    snapshot again is a no-op, so a replayed batch may call it safely."""
    if through in snapshot_ids(spark, path):
        return
    rows = newest_rows(spark, path, keys, schema, before=through + 1)
    if rows is not None:
        rows.write.mode("overwrite").parquet(f"{path}/{SNAPSHOTS}/through={through}")
