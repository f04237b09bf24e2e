"""Period-by-genre heatmap from the pre-aggregated period tables.

The matrix is a Spark pivot: one row per period, one column per genre in
ascending order, absent cells 0. The long form has one row per grid cell: every
genre is combined with the few hundred periods that there are, and the cells are
joined to that grid, so it holds for any number of genres.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRAIN_COLUMNS = {"decade": "decade", "year": "year"}
MEASURE_COLUMNS = {"count": "count", "avg_rating": "avg_rating"}
FALLBACK_MEASURE = "value"


class HeatmapSourceError(ValueError):
    """The period table lacks the key or measure columns the heatmap needs."""


@dataclass(frozen=True)
class HeatmapSource:
    table: DataFrame
    period: str
    measure: str


def select_source(
    year_table: DataFrame | None,
    decade_table: DataFrame | None,
    grain: str = "decade",
    measure: str = "count",
) -> HeatmapSource:
    """Pick the period table for ``grain`` and its measure column, falling back
    to a generic ``value`` column; fail clearly when keys or measure are
    missing."""
    if grain not in GRAIN_COLUMNS:
        raise HeatmapSourceError(f"unknown grain {grain!r}; use one of {sorted(GRAIN_COLUMNS)}")
    if measure not in MEASURE_COLUMNS:
        raise HeatmapSourceError(f"unknown measure {measure!r}; use one of {sorted(MEASURE_COLUMNS)}")
    table = decade_table if grain == "decade" else year_table
    if table is None:
        raise HeatmapSourceError(f"no {grain} table given")
    period = GRAIN_COLUMNS[grain]
    missing = sorted({period, "genre"} - set(table.columns))
    if missing:
        raise HeatmapSourceError(f"period table lacks key columns: {', '.join(missing)}")
    if MEASURE_COLUMNS[measure] in table.columns:
        column = MEASURE_COLUMNS[measure]
    elif FALLBACK_MEASURE in table.columns:
        column = FALLBACK_MEASURE
    else:
        raise HeatmapSourceError(
            f"period table has neither {MEASURE_COLUMNS[measure]!r} nor {FALLBACK_MEASURE!r}"
        )
    return HeatmapSource(table, period, column)


def _focused(source: HeatmapSource, focus: list[str] | tuple[str, ...] = ()) -> DataFrame:
    t = source.table.select(source.period, "genre", source.measure)
    return t.where(F.col("genre").isin(*focus)) if focus else t


def _genres(t: DataFrame) -> list[str]:
    """Sorted distinct genres of an aggregated period table (a few dozen)."""
    genres = [r[0] for r in t.select("genre").distinct().orderBy("genre").collect()]
    return genres


def _positional_pivot(source: HeatmapSource, t: DataFrame, genres: list[str]) -> DataFrame:
    """Pivot on the genre's position in ``genres``. Columns are named by
    position, since genre names that differ only in case (``Drama`` and
    ``drama``) are distinct genres but would clash as column names."""
    positions = F.array_position(F.array(*[F.lit(g) for g in genres]), F.col("genre")) - 1
    return (
        t.withColumn("_gi", positions.cast("int"))
        .groupBy(source.period)
        .pivot("_gi", list(range(len(genres))))
        .agg(F.avg(F.col(source.measure).cast("double")))
        .fillna(0.0)
    )


def heatmap_wide(
    source: HeatmapSource, focus: list[str] | tuple[str, ...] = (), normalize: bool = False
) -> DataFrame:
    """The matrix: a period column, then one column per genre (ascending);
    duplicate cells are averaged and absent cells are 0. Column names are the
    genres, so write it with case-sensitive column resolution when two genres
    differ only in case. ``normalize`` scales rows as in ``heatmap_long``."""
    t = _focused(source, focus).where(F.col("genre").isNotNull())
    genres = _genres(t)
    if not genres:
        return t.select(source.period).limit(0)
    wide = _positional_pivot(source, t, genres)
    cells = [F.col(f"`{i}`") for i in range(len(genres))]
    if normalize:
        largest = F.array_max(F.filter(F.array(*cells), lambda x: x != 0))
        cells = [F.coalesce(F.try_divide(c, largest), F.lit(0.0)) for c in cells]
    return wide.select(source.period, *[c.alias(g) for c, g in zip(cells, genres, strict=True)]).orderBy(source.period)


def heatmap_long(
    source: HeatmapSource,
    focus: list[str] | tuple[str, ...] = (),
    normalize: bool = False,
) -> DataFrame:
    """One row per (period, genre) cell of the full grid with its ``value``.

    With ``normalize`` every period row is divided by its largest non-zero
    cell; a row of zeros stays 0."""
    t = _focused(source, focus).where(F.col("genre").isNotNull())
    cells = t.groupBy(source.period, "genre").agg(F.avg(F.col(source.measure).cast("double")).alias("value"))
    # Genres are free text of any number; periods are bounded by the calendar.
    kind = dict(t.dtypes)[source.period]
    periods = [F.lit(r[0]).cast(kind) for r in t.select(source.period).distinct().collect()]
    grid = t.select("genre").distinct().select(F.explode(F.array(*periods).cast(f"array<{kind}>")).alias("_period"), "genre")
    same = grid["_period"].eqNullSafe(cells[source.period]) & (grid["genre"] == cells["genre"])
    long = grid.join(cells, same, "left").select(
        grid["_period"].alias(source.period), grid["genre"], F.coalesce(cells["value"], F.lit(0.0)).alias("value")
    )
    if normalize:
        row_max = F.max(F.when(F.col("value") != 0, F.col("value"))).over(
            Window.partitionBy(source.period)
        )
        long = long.withColumn("value", F.coalesce(F.try_divide(F.col("value"), row_max), F.lit(0.0)))
    return long
