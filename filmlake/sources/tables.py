"""Derived tables written so that a reader never sees a partial version.

Each write goes to a fresh version folder ``<root>/<name>/v-<time>-<id>``.
Spark's output committer drops a ``_SUCCESS`` marker only when the whole job has
committed, and readers pick the newest version that carries it. A write that
stops halfway therefore stays invisible, and a rerun simply adds a newer
version: replacing a table is one marker appearing, with no rename or delete on
the read path. Superseded versions are left in place: a DataFrame obtained
earlier may still be reading one, so removing old versions is left to the
table's owner once no reader needs them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from filmlake.sources.fs import list_dirs, path_exists


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    names = sorted(n for n in list_dirs(spark, table_dir) if n.startswith("v-"))
    return [n for n in names if path_exists(spark, f"{table_dir}/{n}/_SUCCESS")]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest committed version, or None when there is none."""
    table_dir = table_path(root, name)
    versions = _versions(spark, table_dir)
    return f"{table_dir}/{versions[-1]}" if versions else None


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    *,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as the new version of table ``name`` and return its folder."""
    table_dir = table_path(root, name)
    version = f"{table_dir}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest committed version of a table; ``FileNotFoundError`` if none."""
    version = current_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"table {name!r} has no committed version under {root}")
    return spark.read.parquet(version)


def checkpoint_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` and read it back, cutting its lineage at a shared table."""
    return df.sparkSession.read.parquet(write_table(df, root, name))
