"""Daily charts of the titles whose votes grew most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trending(measured: DataFrame, days: int = 30, k: int = 10) -> DataFrame:
    """For every day on which anything was measured, the ``k`` titles that gained most
    votes over the ``days`` before, ties by id.

    ``measured`` has one row per title and ``day`` of measurement, with the title's
    last ``numVotes`` of that day. A title's gain changes only on such a day and
    ``days`` after it, so each title is followed from one change to the next. A gain
    above zero lasts at most ``days`` days, which bounds the rows a measurement adds to
    the charts, however long the history is.
    """
    title = ("tconst", "primaryTitle")
    none = F.lit(None).cast("bigint")
    change = F.explode(
        F.array(
            F.struct("day", F.col("numVotes").alias("now"), none.alias("earlier")),
            F.struct(F.date_add("day", days).alias("day"), none.alias("now"), F.col("numVotes").alias("earlier")),
        )
    ).alias("change")
    changes = measured.select(*title, change).select(*title, "change.*")
    # Changes of one day see each other's values; only the last of them leads on to a later day.
    in_order = Window.partitionBy(*title).orderBy("day")
    gains = changes.select(
        *title,
        "day",
        F.lead("day").over(in_order).alias("until"),
        (F.last("now", ignorenulls=True).over(in_order) - F.last("earlier", ignorenulls=True).over(in_order)).alias("votes_gained"),
    ).where("votes_gained > 0 AND until > day")
    charts = gains.select(F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"), *title, "votes_gained")
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.col("votes_gained").desc(), "tconst"))
    return (
        charts.withColumn("rank", place.cast("int"))
        .where(F.col("rank") <= k)
        .join(measured.select("day").distinct(), "day", "left_semi")
        .select("day", "rank", *title, "votes_gained")
    )
