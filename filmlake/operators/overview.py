"""Overview figures, trends and rankings over a filtered catalogue.

``d`` below is the catalogue after the filter bar: one row per title and
genre. Figures that the overview counts over genre rows (mean rating, vote
total, the light figures) weigh a three-genre title three times, on purpose.

Scale notes: every ranking is a top-k (``TakeOrderedAndProject`` or a window
with a per-group limit that Spark applies before the shuffle), the exact
median reads a per-year histogram instead of gathering values, and keep-first
per title is a hash aggregation on ``tconst``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.operators.filters import popular_since, runtime_window
from filmlake.operators.periods import exact_mean

LIGHT_COLUMNS: tuple[str, ...] = (
    "tconst",
    "primaryTitle",
    "startYear",
    "runtimeMinutes",
    "genres",
    "averageRating",
    "numVotes",
    "isAdult",
)


def ranking() -> tuple[Column, ...]:
    """Order of the best-movie lists: weighted score, votes and rating, all
    descending, then id."""
    return (
        F.col("weighted_score").desc_nulls_last(),
        F.col("numVotes").desc_nulls_last(),
        F.col("averageRating").desc_nulls_last(),
        F.col("tconst").asc(),
    )


def movies_light(
    catalogue: DataFrame, *, min_votes: int = 10000, start_year: int = 1990
) -> DataFrame:
    """Narrow projection of popular recent catalogue rows (one per genre row).
    Over a Parquet catalogue both predicates and the eight columns reach the
    scan."""
    return catalogue.where(popular_since(min_votes, start_year)).select(*LIGHT_COLUMNS)


def _decimal_sum(c: str) -> Column:
    return F.sum(F.col(c).cast("decimal(38,12)"))


def kpi_light(rows: DataFrame) -> DataFrame:
    """Row count, mean rating and median year (truncated) over light rows.

    The median is exact: a per-year histogram (one row per distinct year) is
    scanned in year order for the middle positions, so no task ever holds the
    row values themselves. Empty input gives 0, null, 0.
    """
    hist = rows.groupBy("startYear").agg(
        F.count(F.lit(1)).alias("n"),
        _decimal_sum("averageRating").alias("rating_sum"),
        F.count("averageRating").alias("rating_n"),
    )
    return median_from_histogram(hist, "startYear").select(
        F.col("rows").alias("movies"),
        F.try_divide(F.col("rating_sum").cast("double"), F.col("rating_n").cast("double")).alias(
            "avg_rating"
        ),
        F.coalesce(F.col("median").cast("bigint"), F.lit(0).cast("bigint")).alias("median_year"),
    )


def median_from_histogram(hist: DataFrame, value: str) -> DataFrame:
    """One row: total ``rows``, summed extra columns and the ``median`` of
    ``value`` (mean of the two middle values for an even count), from a
    histogram with count column ``n``. Null values are not counted.

    The histogram has one row per distinct value, so the cumulative window
    runs over a small table (a few hundred years), never over the rows.
    """
    h = hist.where(F.col(value).isNotNull())
    cum = h.withColumn(
        "cum", F.sum("n").over(Window.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("total", F.sum("n").over(Window.partitionBy()))
    lo_pos = F.floor((F.col("total") - 1) / 2)
    hi_pos = F.floor(F.col("total") / 2)
    extra = [c for c in hist.columns if c not in (value, "n")]
    return cum.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        *[F.sum(c).alias(c) for c in extra],
        (
            (
                F.min(F.when(F.col("cum") > lo_pos, F.col(value)))
                + F.min(F.when(F.col("cum") > hi_pos, F.col(value)))
            )
            / F.lit(2.0)
        ).alias("median"),
    )


def kpi_light_approx(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As ``kpi_light`` with a sketch median (rank error at most n/accuracy)."""
    return rows.agg(
        F.count(F.lit(1)).alias("movies"),
        exact_mean("averageRating").alias("avg_rating"),
        F.coalesce(
            F.percentile_approx("startYear", 0.5, accuracy).cast("bigint"), F.lit(0).cast("bigint")
        ).alias("median_year"),
    )


def overview_kpis(d: DataFrame) -> DataFrame:
    """Distinct movies, mean rating and vote total over the rows, and the
    busiest year (most distinct titles, earliest on a tie).

    A title has one release year, so the per-year figures add up to the
    catalogue-wide ones: one shuffle on year and title, then one tiny global
    aggregation. Empty input gives 0, null, 0, null.
    """
    per_year = d.groupBy("startYear").agg(
        F.count_distinct("tconst").alias("titles"),
        _decimal_sum("averageRating").alias("rating_sum"),
        F.count("averageRating").alias("rating_n"),
        F.sum("numVotes").alias("votes"),
    )
    known = F.col("startYear").isNotNull()
    return per_year.agg(
        F.coalesce(F.sum("titles"), F.lit(0)).cast("bigint").alias("movies"),
        F.try_divide(
            F.sum("rating_sum").cast("double"), F.sum("rating_n").cast("double")
        ).alias("avg_rating"),
        F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("total_votes"),
        F.max_by(
            F.when(known, F.col("startYear")),
            F.when(known, F.struct(F.col("titles"), (-F.col("startYear")).alias("earlier"))),
        ).alias("busiest_year"),
    )


def movies_per_year(d: DataFrame) -> DataFrame:
    """Distinct titles per release year present in ``d``."""
    return d.groupBy("startYear").agg(F.count_distinct("tconst").alias("movies"))


def rating_by_genre(d: DataFrame) -> DataFrame:
    """Mean rating per non-null genre over its rows."""
    return (
        d.where(F.col("genre").isNotNull())
        .groupBy("genre")
        .agg(exact_mean("averageRating").alias("avg_rating"))
    )


def ranked(df: DataFrame, order: list[Column] | tuple[Column, ...], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based ``rank``. The limit
    runs as a distributed top-k; numbering touches only the ``n`` kept rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_genres(d: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` genres with the highest mean rating (ties by name)."""
    r = rating_by_genre(d)
    order = (F.col("avg_rating").desc_nulls_last(), F.col("genre").asc())
    return ranked(r, order, n).select("rank", "genre", "avg_rating")


def first_genre_rows(d: DataFrame) -> DataFrame:
    """One row per title: its row with the smallest genre; a null genre only
    when it is the title's sole row. Other columns come from that row."""
    rest = [c for c in d.columns if c not in ("tconst", "genre")]
    best = F.min(
        F.struct(
            F.col("genre").isNull().alias("_no_genre"),
            F.col("genre"),
            *[F.col(c) for c in rest],
        )
    )
    return d.groupBy("tconst").agg(best.alias("_row")).select(
        "tconst", *[F.col(f"_row.{c}").alias(c) for c in d.columns if c != "tconst"]
    )


def top_movies(d: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` best titles by weighted score, votes, rating (all descending)
    then id, each shown with its first genre."""
    cols = ["tconst", "primaryTitle", "startYear", "genre", "averageRating", "numVotes", "director"]
    firsts = first_genre_rows(d.select(*cols, "weighted_score"))
    return ranked(firsts, ranking(), n).select("rank", *cols)


def browse_table(d: DataFrame) -> DataFrame:
    """One browsable row per title with its first genre."""
    cols = ["tconst", "primaryTitle", "startYear", "genre", "averageRating", "numVotes", "director"]
    return first_genre_rows(d.select(*cols))


def runtime_rating_sample(d: DataFrame, n: int = 6000, seed: int = 1) -> DataFrame:
    """Exactly ``min(n, eligible)`` eligible rows, drawn uniformly without
    replacement: rows are ordered by a seeded 64-bit hash of their key and the
    first ``n`` kept, a distributed top-k that reruns identically."""
    cols = [
        "tconst",
        "genre",
        "runtimeMinutes",
        "averageRating",
        "numVotes",
        "primaryTitle",
        "startYear",
        "director",
    ]
    key = F.xxhash64(F.lit(seed), F.col("tconst"), F.col("genre"))
    return (
        runtime_window(d)
        .select(*cols)
        .orderBy(key, F.col("tconst"), F.col("genre").asc_nulls_first())
        .limit(n)
    )


def top_movies_by_genre(d: DataFrame, k: int = 10) -> DataFrame:
    """Per genre, its ``k`` best rows by weighted score, votes, rating, then id.
    The per-genre limit is applied inside each task before the shuffle, so a
    dominant genre sends only ``k`` rows per task."""
    w = Window.partitionBy("genre").orderBy(*ranking())
    return (
        d.where(F.col("genre").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("genre", "rank", "tconst", "primaryTitle", "weighted_score", "numVotes")
    )
