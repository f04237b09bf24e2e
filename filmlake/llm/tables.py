"""Reading the corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from filmlake.sources.fs import shared_dir
from filmlake.sources.tables import checkpoint_table


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Later stages restart from the files when an executor is lost, and joins on
    the result start with plain exchanges, whose oversized partitions adaptive
    execution can split."""
    return checkpoint_table(df, f"{shared_dir(df.sparkSession)}/{uuid.uuid4().hex}", name)
