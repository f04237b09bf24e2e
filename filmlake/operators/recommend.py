"""Genre-and-rating recommender over a capped pool of popular movies.

A title's feature vector is one 0/1 indicator per pool genre plus its
unscaled rating, and similarity is the cosine of two vectors. For genre sets
A, B and ratings a, b that cosine has the closed form

    (|A n B| + a*b) / sqrt((|A| + a^2) * (|B| + b^2))

so it is computed from array functions on the packed genre lists; no vector
is materialised to score a pair.

The pool is capped at ``pool_max`` rows, so its size is bounded whatever the
catalogue holds: the single-seed search reads the seed as literals, and the
every-title search works on distinct (genre set, rating) signatures, pairs
only signatures that share a genre, and reaches the others through their
position in one shared ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.functions import movie_label
from filmlake.sources.fs import shared_dir
from filmlake.operators.overview import LIGHT_COLUMNS, movies_light

SIMILARITY_DIGITS = 9


def rec_pool(
    catalogue: DataFrame,
    *,
    min_votes: int = 10000,
    start_year: int = 1970,
    pool_max: int | None = 8000,
) -> DataFrame:
    """The ``pool_max`` most-voted light rows (ties by id), only then one row
    per title; so the pool usually holds fewer than ``pool_max`` titles.
    ``pool_max=None`` keeps every light row."""
    light = movies_light(catalogue, min_votes=min_votes, start_year=start_year)
    if pool_max is not None:
        light = light.orderBy(F.col("numVotes").desc_nulls_last(), F.col("tconst")).limit(pool_max)
    return light.dropDuplicates(["tconst"]).select(*LIGHT_COLUMNS)


def _popularity_key() -> Column:
    """Ascending key: most votes, then highest rating, then smallest id."""
    return F.struct(
        F.coalesce(-F.col("numVotes"), F.lit(2**63 - 1)).alias("v"),
        F.coalesce(-F.col("averageRating"), F.lit(float("inf"))).alias("r"),
        F.col("tconst").alias("t"),
    )


def rec_seed_lookup(pool: DataFrame) -> DataFrame:
    """One row per display label: the pool title a user picking it gets
    (most votes, then highest rating, then smallest id)."""
    labelled = pool.withColumn("label", movie_label("primaryTitle", "startYear"))
    return labelled.groupBy("label").agg(F.min(_popularity_key()).alias("k")).select(
        "label", F.col("k.t").alias("tconst")
    )


def genre_array(c: str = "genres") -> Column:
    """Genre tokens of a packed list; null gives an empty array."""
    return F.when(F.col(c).isNull() | (F.col(c) == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(F.col(c), ",")
    )


def genre_vocabulary(pool: DataFrame) -> list[str]:
    """Sorted distinct genre tokens of the pool (a few dozen)."""
    tokens = pool.select(F.explode(genre_array()).alias("g")).distinct().orderBy("g")
    return [r[0] for r in tokens.collect()]


def genre_feature_vectors(pool: DataFrame) -> DataFrame:
    """Per pool title: one 1.0/0.0 per vocabulary genre in order, then its rating."""
    vocab = genre_vocabulary(pool)  # bounded by the size of the pool
    g = genre_array()
    cells = [F.when(F.array_contains(g, F.lit(v)), F.lit(1.0)).otherwise(F.lit(0.0)) for v in vocab]
    return pool.select(
        "tconst", F.array(*cells, F.col("averageRating").cast("double")).alias("features")
    )


def cosine(a_genres: Column, a_rating: Column, b_genres: Column, b_rating: Column) -> Column:
    """Cosine of two genre-indicator-plus-rating vectors (closed form)."""
    shared = F.size(F.array_intersect(a_genres, b_genres)).cast("double")
    num = shared + a_rating * b_rating
    den = F.sqrt((F.size(a_genres) + a_rating * a_rating) * (F.size(b_genres) + b_rating * b_rating))
    return F.try_divide(num, den)


def default_seed(pool: DataFrame) -> str | None:
    """The most popular pool title: most votes, highest rating, smallest id."""
    row = pool.agg(F.min(_popularity_key()).alias("k")).first()
    return None if row is None or row["k"] is None else row["k"]["t"]


def resolve_seed(pool: DataFrame, label: str | None = None) -> str | None:
    """The seed title for a display label, or the default seed without one."""
    if label is None:
        return default_seed(pool)
    row = rec_seed_lookup(pool).where(F.col("label") == F.lit(label)).first()
    return None if row is None else row["tconst"]


def recommend_similar(pool: DataFrame, seed: str | None = None, top_k: int = 10) -> DataFrame:
    """The ``top_k`` other pool titles most similar to ``seed`` (default: the
    most popular), by similarity rounded to 9 places then id; ``similarity``
    is unrounded. An empty pool gives an empty result."""
    seed = seed if seed is not None else default_seed(pool)
    cols = ["tconst", "similarity", "primaryTitle", "startYear", "averageRating", "numVotes"]
    if seed is None:
        return pool.limit(0).select(
            F.lit(0).cast("int").alias("rank"),
            *[F.lit(None).cast("double").alias(c) if c == "similarity" else F.col(c) for c in cols],
        )
    row = pool.where(F.col("tconst") == F.lit(seed)).select("genres", "averageRating").first()
    if row is None:
        raise ValueError(f"seed {seed!r} is not in the pool")
    seed_genres = F.array(*[F.lit(g) for g in (row["genres"] or "").split(",") if g]).cast(
        "array<string>"
    )
    seed_rating = F.lit(row["averageRating"]).cast("double")
    scored = pool.where(F.col("tconst") != F.lit(seed)).withColumn(
        "similarity", cosine(seed_genres, seed_rating, genre_array(), F.col("averageRating").cast("double"))
    )
    order = (F.round("similarity", SIMILARITY_DIGITS).desc_nulls_last(), F.col("tconst"))
    top = scored.orderBy(*order).limit(top_k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", *cols
    )


def knn_all_titles(pool: DataFrame, k: int = 10) -> DataFrame:
    """For every pool title its ``k`` nearest other pool titles, exactly,
    ranked by similarity rounded to 9 places, then id.

    No pair of signatures is formed blindly. Titles with the same genre set
    and rating (a signature) score alike, so each signature is a seed once and
    keeps ``k + 1`` candidates (room for the seed title itself); then every
    seed title drops itself and keeps ``k``. A seed's candidates come from two
    places:

    * partners sharing a genre, found by an equi-join on genre tokens;
    * partners sharing none: their cosine is ``a / |x_a|`` times
      ``b / |x_b|``, so they rank by the partner's own factor alone. Titles are
      numbered once in that order; the seed's blocked positions (partners that
      share a genre) are skipped with array functions, and the first ``k + 1``
      free positions are joined back by position.
    """
    members = pool.select(
        "tconst",
        F.array_sort(genre_array()).alias("g"),
        F.col("averageRating").cast("double").alias("r"),
    ).withColumn(
        "sig",
        F.concat_ws("|", F.array_join("g", ","), F.coalesce(F.col("r").cast("string"), F.lit("null"))),
    )
    sigs = members.groupBy("sig").agg(F.first("g").alias("g"), F.first("r").alias("r"))
    seeds = sigs.select(F.col("sig").alias("ssig"), F.col("g").alias("sg"), F.col("r").alias("sr"))
    order = (F.round("similarity", SIMILARITY_DIGITS).desc_nulls_last(), F.col("tconst"))

    # Partners sharing at least one genre.
    tokens = sigs.select("sig", F.explode("g").alias("token"))
    # Read by three branches below, so stored once in the shared checkpoint
    # folder rather than recomputed.
    shared_dir(pool.sparkSession)
    sharing = (
        tokens.select(F.col("sig").alias("ssig"), "token")
        .join(tokens.select(F.col("sig").alias("psig"), "token"), "token")
        .select("ssig", "psig")
        .distinct()
        .checkpoint()
    )
    firsts = members.withColumn(
        "pos", F.row_number().over(Window.partitionBy("sig").orderBy("tconst"))
    ).where(F.col("pos") <= k + 1)
    # Score signature pairs first; every member of a partner signature scores
    # alike, so only the k + 1 best partner signatures (ties kept) can hold a
    # seed's k + 1 best titles.
    partner_attrs = sigs.select(F.col("sig").alias("psig"), F.col("g").alias("pg"), F.col("r").alias("pr"))
    best_partner_sigs = (
        sharing.join(seeds, "ssig")
        .join(partner_attrs, "psig")
        .withColumn("similarity", cosine(F.col("sg"), F.col("sr"), F.col("pg"), F.col("pr")))
        .withColumn(
            "place",
            F.rank().over(
                Window.partitionBy("ssig").orderBy(F.round("similarity", SIMILARITY_DIGITS).desc_nulls_last())
            ),
        )
        .where(F.col("place") <= k + 1)
    )
    shared_candidates = best_partner_sigs.join(
        firsts.select(F.col("sig").alias("psig"), "tconst"), "psig"
    ).select("ssig", "tconst", "similarity")

    # Partners sharing no genre, in the order of their own factor. A seed needs
    # them only when its sharing candidates could be beaten: fewer than k + 1
    # of them, or the best possible genre-free score (the seed's factor times
    # the largest partner factor) reaching its (k + 1)-th sharing score.
    factor = F.try_divide(F.col("r"), F.sqrt(F.size("g") + F.col("r") * F.col("r")))
    ranked_members = (
        members.withColumn("v", factor)
        .withColumn(
            "pos",
            F.row_number().over(Window.orderBy(F.round("v", 12).desc_nulls_last(), F.col("tconst"))),
        )
        .checkpoint()
    )
    best_factor = ranked_members.agg(F.max("v")).first()[0] or 0.0
    shared_top = (
        shared_candidates.withColumn("pos", F.row_number().over(Window.partitionBy("ssig").orderBy(*order)))
        .where(F.col("pos") <= k + 1)
        .groupBy("ssig")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.round("similarity", SIMILARITY_DIGITS)).alias("kth"))
    )
    seed_factor = F.try_divide(F.col("sr"), F.sqrt(F.size("sg") + F.col("sr") * F.col("sr")))
    needy = (
        seeds.join(shared_top, "ssig", "left")
        .where(
            F.col("n").isNull()
            | (F.col("n") < F.lit(k + 1))
            | (F.round(seed_factor * F.lit(best_factor), SIMILARITY_DIGITS) >= F.col("kth"))
        )
        .select("ssig", "sg", "sr")
    )
    n_members = F.lit(pool.count())
    blocked = (
        sharing.join(needy.select("ssig"), "ssig", "left_semi")
        .join(ranked_members.select(F.col("sig").alias("psig"), "pos"), "psig")
        .groupBy("ssig")
        .agg(F.array_sort(F.collect_list("pos")).alias("blocked"))
    )
    free = needy.join(blocked, "ssig", "left").withColumn(
        "blocked", F.coalesce(F.col("blocked"), F.array().cast("array<int>"))
    )
    last = F.least(
        F.aggregate(
            "blocked",
            F.lit(k + 1),
            lambda acc, b: acc + F.when(b <= acc, F.lit(1)).otherwise(F.lit(0)),
        ),
        n_members,
    )
    free_positions = F.array_except(F.sequence(F.lit(1), last), F.col("blocked"))
    disjoint_candidates = (
        free.where(last >= F.lit(1))
        .select("ssig", "sg", "sr", F.explode(free_positions).alias("pos"))
        .join(ranked_members.select("pos", "tconst", "g", "r"), "pos")
        .select("ssig", "tconst", cosine(F.col("sg"), F.col("sr"), F.col("g"), F.col("r")).alias("similarity"))
    )

    candidates = (
        shared_candidates.unionByName(disjoint_candidates)
        .withColumn("pos", F.row_number().over(Window.partitionBy("ssig").orderBy(*order)))
        .where(F.col("pos") <= k + 1)
        .select("ssig", "tconst", "similarity")
    )
    seed_titles = members.select(F.col("tconst").alias("seed"), F.col("sig").alias("ssig"))
    return (
        seed_titles.join(candidates, "ssig")
        .where(F.col("tconst") != F.col("seed"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("seed").orderBy(*order)).cast("int"))
        .where(F.col("rank") <= k)
        .select("seed", "rank", "tconst", "similarity")
    )
