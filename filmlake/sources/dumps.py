"""Locate and read the raw catalogue dumps by column name.

A dump arrives as a tab-separated file with a header, gzip-compressed
(``title.basics.tsv.gz``) or plain (``title.basics.tsv``), or already converted
to Parquet (``title_basics.parquet``). Columns are always picked by header name,
so a dump may carry extra or reordered columns. Text is kept as text: null
tokens and number parsing are the cleaning operators' job, so that cleaning
rules live in one place whatever the file format.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.numbers import DECIMAL_NUMBER
from filmlake.sources.fs import path_exists


@dataclass(frozen=True)
class DumpSpec:
    """A dump's file stem, table name and declared columns with Spark types."""

    stem: str
    table: str
    columns: tuple[tuple[str, str], ...]

    @property
    def types(self) -> dict[str, str]:
        return dict(self.columns)


DUMPS: dict[str, DumpSpec] = {
    spec.table: spec
    for spec in (
        DumpSpec(
            "title.basics",
            "title_basics",
            (
                ("tconst", "string"),
                ("titleType", "string"),
                ("primaryTitle", "string"),
                ("originalTitle", "string"),
                ("isAdult", "double"),
                ("startYear", "string"),
                ("endYear", "string"),
                ("runtimeMinutes", "string"),
                ("genres", "string"),
            ),
        ),
        DumpSpec(
            "title.ratings",
            "title_ratings",
            (("tconst", "string"), ("averageRating", "double"), ("numVotes", "bigint")),
        ),
        DumpSpec(
            "title.principals",
            "title_principals",
            (
                ("tconst", "string"),
                ("ordering", "int"),
                ("nconst", "string"),
                ("category", "string"),
                ("job", "string"),
                ("characters", "string"),
            ),
        ),
        DumpSpec(
            "name.basics",
            "name_basics",
            (
                ("nconst", "string"),
                ("primaryName", "string"),
                ("birthYear", "string"),
                ("deathYear", "string"),
                ("primaryProfession", "string"),
                ("knownForTitles", "string"),
            ),
        ),
        DumpSpec(
            "title.akas",
            "title_akas",
            (
                ("titleId", "string"),
                ("ordering", "int"),
                ("title", "string"),
                ("region", "string"),
                ("language", "string"),
                ("types", "string"),
                ("attributes", "string"),
                ("isOriginalTitle", "tinyint"),
            ),
        ),
        DumpSpec(
            "rating.snapshots",
            "rating_snapshots",
            (
                ("tconst", "string"),
                ("snapshot_ts", "timestamp"),
                ("averageRating", "double"),
                ("numVotes", "bigint"),
                ("ingested_at", "timestamp"),
            ),
        ),
    )
}


class DumpNotFoundError(FileNotFoundError):
    """No file of a dump exists in the folder."""


def dump_candidates(folder: str, name: str) -> list[str]:
    """Paths tried for a dump, in order of preference: compressed TSV, plain TSV,
    then a Parquet table."""
    spec = DUMPS[name]
    folder = folder.rstrip("/")
    return [
        f"{folder}/{spec.stem}.tsv.gz",
        f"{folder}/{spec.stem}.tsv",
        f"{folder}/{spec.table}.parquet",
    ]


def locate_dump(spark: SparkSession, folder: str, name: str) -> str:
    """The first existing file of the dump; ``DumpNotFoundError`` naming every
    path tried when none exists. Existence is checked through Hadoop's file
    system, so remote stores work the same as local folders."""
    tried = dump_candidates(folder, name)
    for path in tried:
        if path_exists(spark, path):
            return path
    raise DumpNotFoundError(f"dump {name!r} not found; tried: {', '.join(tried)}")


def dump_exists(spark: SparkSession, folder: str, name: str) -> bool:
    return any(path_exists(spark, p) for p in dump_candidates(folder, name))


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """A header TSV as all-text columns named by the header. Quoting is off, so a
    stray ``"`` stays part of its field; gzip is read from the extension."""
    return spark.read.csv(
        path,
        sep="\t",
        header=True,
        quote="",
        escape="",
        inferSchema=False,
        enforceSchema=False,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        mode="PERMISSIVE",
    )


def read_dump(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: list[str] | tuple[str, ...] | None = None,
) -> DataFrame:
    """Read ``columns`` (default: all declared) of a dump by name, typed as
    declared. Numeric columns in a TSV are parsed leniently: text that is not a
    number, such as ``\\N``, becomes null."""
    spec = DUMPS[name]
    wanted = list(columns) if columns is not None else [c for c, _ in spec.columns]
    path = locate_dump(spark, folder, name)
    if path.endswith(".parquet"):
        raw = spark.read.parquet(path)
    else:
        raw = read_tsv(spark, path)
        if path.endswith(".gz"):
            # Gzip cannot be split: a dump of few compressed files arrives in
            # few partitions, so spread its rows before the wide work starts.
            parallelism = spark.sparkContext.defaultParallelism
            if raw.rdd.getNumPartitions() < parallelism:
                raw = raw.repartition(parallelism)
    missing = [c for c in wanted if c not in raw.columns]
    if missing:
        raise ValueError(f"dump {name!r} at {path} lacks columns {missing}")
    types = spec.types
    out = []
    for c in wanted:
        t = types.get(c, "string")
        if t == "string" or dict(raw.dtypes)[c] == t:
            out.append(F.col(c))
        else:
            text = F.when(F.col(c).rlike(DECIMAL_NUMBER), F.col(c)) if t == "double" else F.col(c)
            out.append(text.try_cast(t).alias(c))
    return raw.select(*out)
