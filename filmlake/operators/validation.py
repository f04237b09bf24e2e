"""Data-quality reports over the raw dumps.

Both reports are single aggregations: the value report scans the title dump
once, and each reference check counts a dump's rows by id and joins the counts
with the referenced ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions import NULL_TOKENS, parse_number, parse_whole_number

NUMERIC_TEXT_COLUMNS: dict[str, str] = {
    "startYear": "whole",
    "endYear": "whole",
    "runtimeMinutes": "number",
}


def malformed_value_report(basics: DataFrame) -> DataFrame:
    """Per numeric-text column of the title dump: rows checked, missing (null
    or a null token) and malformed (present but not a number; for years also
    not whole)."""
    aggs = [F.count(F.lit(1)).alias("checked")]
    for c, kind in NUMERIC_TEXT_COLUMNS.items():
        missing = F.col(c).isNull() | F.col(c).isin(*NULL_TOKENS)
        parsed = parse_whole_number(c) if kind == "whole" else parse_number(c)
        aggs.append(F.count(F.when(missing, 1)).alias(f"{c}__missing"))
        aggs.append(F.count(F.when(~missing & parsed.isNull(), 1)).alias(f"{c}__malformed"))
    totals = basics.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("checked").alias("checked"),
            F.col(f"{c}__missing").alias("missing"),
            F.col(f"{c}__malformed").alias("malformed"),
        )
        for c in NUMERIC_TEXT_COLUMNS
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select(
        F.col("r.column_name").alias("column_name"),
        F.col("r.checked").cast("bigint").alias("checked"),
        F.col("r.missing").cast("bigint").alias("missing"),
        F.col("r.malformed").cast("bigint").alias("malformed"),
    )


def orphan_counts(
    table: DataFrame,
    table_name: str,
    column: str,
    referenced_ids: DataFrame,
) -> DataFrame:
    """One row: rows of ``table`` and rows whose ``column`` matches no id of
    ``referenced_ids`` (a one-column frame). Repeated rows count each time.
    Rows are counted by id before the join, so a very common id is one row in it."""
    ids = referenced_ids.select(F.col(referenced_ids.columns[0]).alias("_id")).distinct()
    ids = ids.withColumn("_hit", F.lit(True))
    refs = table.groupBy(F.col(column).alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
    return refs.join(ids, "_id", "left").agg(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("orphans"),
    )


def orphan_reference_counts(
    basics: DataFrame,
    names: DataFrame,
    references: list[tuple[str, str, DataFrame, str]],
) -> DataFrame:
    """Orphan counts for each ``(table_name, column, table, target)``, where
    target ``title`` checks against the title ids and ``person`` against the
    person ids."""
    targets = {"title": basics.select("tconst"), "person": names.select("nconst")}
    parts = [orphan_counts(t, tn, c, targets[target]) for tn, c, t, target in references]
    return reduce(lambda a, b: a.unionByName(b), parts)
