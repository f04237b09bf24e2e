"""What differs between two versions of the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPARED = (
    "tconst",
    "primaryTitle",
    "originalTitle",
    "startYear",
    "endYear",
    "runtimeMinutes",
    "isAdult",
    "genres",
    "averageRating",
    "numVotes",
    "director",
    "regions",
    "languages",
)


def as_text(column: str, kind: str) -> Column:
    """A value as text: fractions as the shortest plain decimal, never with an exponent."""
    text = F.col(column).cast("string")
    if kind != "double":
        return text
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), plain).otherwise(text)


def changed_values(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per title and column whose value differs, with the old and the new value
    as text. A title that only one version has is compared with nulls, its id included,
    so an added or removed title has a row for each value it has."""

    def titles(version: DataFrame, side: str) -> DataFrame:
        values = [F.first(as_text(c, kind)).alias(c) for c, kind in version.dtypes if c in COMPARED]
        one_each = version.groupBy(F.col("tconst").alias("id")).agg(*values)
        return one_each.select("id", F.struct(*COMPARED).alias(side))

    both = titles(before, "old").join(titles(after, "new"), "id", "full")
    values = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value"))
            for c in COMPARED
        ]
    )
    changes = both.select(F.col("id").alias("tconst"), F.explode(values).alias("v")).select("tconst", "v.*")
    return changes.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
