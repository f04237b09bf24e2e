"""Heatmap jobs: the period tables from the dumps, then the genre matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators import heatmap as hm
from filmlake.operators import periods
from filmlake.plans.catalogue import catalogue, output_root
from filmlake.sources import shared_dir
from filmlake.sources.export import csv_record, write_records
from filmlake.sources.tables import checkpoint_table

NORMALIZED_FOCUS = ("Drama", "Comedy", "Horror", "Western")


def period_source(spark: SparkSession, folder: str, grain: str, measure: str) -> hm.HeatmapSource:
    """The period table and measure of a heatmap, stored for its several reads."""
    build = {"year": periods.agg_year_genre, "decade": periods.agg_decade_genre}.get(grain)
    table = build and checkpoint_table(build(catalogue(spark, folder)), f"{shared_dir(spark)}/heatmap", grain)
    year_table, decade_table = (table if grain == g else None for g in ("year", "decade"))
    return hm.select_source(year_table, decade_table, grain, measure)


def heatmap_source_select(
    spark: SparkSession, folder: str, grain: str = "decade", measure: str = "count"
) -> DataFrame:
    """The period table and measure the heatmap would use: (period, genre, measure)."""
    s = period_source(spark, folder, grain, measure)
    return s.table.select(s.period, "genre", s.measure)


def genre_heatmap(
    spark: SparkSession,
    folder: str,
    grain: str = "decade",
    measure: str = "count",
    focus: tuple[str, ...] = (),
    normalize: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """The full period x genre grid in long form; absent cells are 0. The matrix is
    also written as CSV."""
    source = period_source(spark, folder, grain, measure)
    if not source.table.isEmpty():
        write_matrix(spark, source, focus, normalize, out_dir)
    return hm.heatmap_long(source, focus, normalize)


def genre_heatmap_year_rating(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return genre_heatmap(spark, folder, grain="year", measure="avg_rating", out_dir=out_dir)


def heatmap_normalized(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return genre_heatmap(spark, folder, focus=NORMALIZED_FOCUS, normalize=True, out_dir=out_dir)


def export_heatmap(
    spark: SparkSession,
    folder: str,
    grain: str = "decade",
    measure: str = "count",
    focus: tuple[str, ...] = (),
    out_dir: str | None = None,
    normalize: bool = False,
) -> str:
    """Write the matrix as CSV: the period column, then one column per genre."""
    return write_matrix(spark, period_source(spark, folder, grain, measure), focus, normalize, out_dir)[0]


def genre_heatmap_normalized_year(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Mean ratings by year and genre, each year scaled by its largest cell, so
    that genres can be compared over time. The matrix is also written as CSV."""
    source = period_source(spark, folder, "year", "avg_rating")
    write_matrix(spark, source, (), True, out_dir)
    return hm.heatmap_long(source, normalize=True)


def matrix_name(source: hm.HeatmapSource, normalize: bool) -> str:
    return f"genre_heatmap_{source.period}_{'norm_' * normalize}{'count' if source.measure == 'count' else 'avg'}.csv"


def write_matrix(
    spark: SparkSession, source: hm.HeatmapSource, focus: tuple[str, ...], normalize: bool, out_dir: str | None
) -> tuple[str, list[str], DataFrame]:
    """Write the matrix as one CSV file, in place of an earlier one: its path, the
    names in its header and its records."""
    cells = hm.heatmap_long(source, focus, normalize)
    row = F.array_sort(F.collect_list(F.struct("genre", "value")))
    rows = cells.groupBy(source.period).agg(row.alias("row")).select(source.period, "row.value")
    genres = [r[0] for r in cells.select("genre").distinct().orderBy("genre").collect()]  # the header's names
    values = F.array_join(F.transform("value", lambda v: v.cast("string")), ",")
    records = rows.select(F.col(source.period).alias("line"), F.concat_ws(",", source.period, values).alias("record"))
    header = [source.period, *genres]
    path = f"{output_root(spark, out_dir)}/exports/{matrix_name(source, normalize)}"
    written = write_records(spark.range(1).select(csv_record([F.lit(n) for n in header])).first()[0], records, path)
    return path, header, written
