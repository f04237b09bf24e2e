"""Validation jobs over the raw dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmlake.operators import validation as va
from filmlake.sources import read_dump


def malformed_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and malformed values in the title dump's numeric-text columns."""
    return va.malformed_value_report(read_dump(spark, folder, "title_basics"))


def orphan_reference_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each dump whose title or person id matches no title or person."""
    basics = read_dump(spark, folder, "title_basics", ["tconst"])
    names = read_dump(spark, folder, "name_basics", ["nconst"])
    ratings = read_dump(spark, folder, "title_ratings", ["tconst"])
    principals = read_dump(spark, folder, "title_principals", ["tconst", "nconst"])
    akas = read_dump(spark, folder, "title_akas", ["titleId"])
    feed = read_dump(spark, folder, "rating_snapshots", ["tconst"])
    return va.orphan_reference_counts(
        basics,
        names,
        [
            ("title_ratings", "tconst", ratings, "title"),
            ("title_principals", "tconst", principals, "title"),
            ("title_principals", "nconst", principals, "person"),
            ("title_akas", "titleId", akas, "title"),
            ("rating_snapshots", "tconst", feed, "title"),
        ],
    )
