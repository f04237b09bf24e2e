"""CSV exports of report tables, as a user downloads them.

The writer keeps text exactly: leading and trailing spaces survive, an empty
string stays distinguishable from null, and a quote inside a field is escaped
by doubling. ``export_csv`` writes folders of part files, for tables of any size;
``export_records`` writes one file under its exact name, as a user downloads it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.sources.fs import file_names, path_exists, remove_scratch, replace_file, shared_dir
from filmlake.sources.tables import checkpoint_table

CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def unused_path(df: DataFrame, path: str) -> str:
    return f"{path}-{time.time_ns()}" if path_exists(df.sparkSession, path) else path


def export_csv(
    df: DataFrame,
    path: str,
    columns: dict[str, str] | list[str] | None = None,
    *,
    single_part: bool = False,
) -> str:
    """Write ``df`` to ``path`` as CSV with a header.

    ``columns`` selects columns in order; a dict also renames them to display
    names, e.g. ``{"primaryTitle": "Title"}``. Returns the folder written: an
    earlier export at ``path`` stays, and the new one gets a later name.
    """
    if isinstance(columns, dict):
        df = df.select([df[c].alias(n) for c, n in columns.items()])
    elif columns is not None:
        df = df.select(*columns)
    if single_part:
        df = df.coalesce(1)
    path = unused_path(df, path)
    df.write.options(**CSV_OPTIONS).csv(path)
    return path


def csv_record(fields: list[Column]) -> Column:
    """One record of a CSV file. Only fields with a comma, a quote or a line break are
    quoted, and null is an empty field."""
    texts, quote = [F.coalesce(f.cast("string"), F.lit("")) for f in fields], F.lit('"')
    quoted = [F.concat(quote, F.replace(t, quote, F.lit('""')), quote) for t in texts]
    return F.concat_ws(",", *[F.when(t.rlike('[,"\r\n]'), q).otherwise(t) for t, q in zip(texts, quoted, strict=True)])


def write_records(header: str, records: DataFrame, path: str) -> DataFrame:
    """Write ``record`` of all rows, by ``line``, after a header to the one file
    ``path``, in place of an earlier one. Returns the records of the file with their
    lines, 0 for the header. Without rows nothing is written or returned.

    A download is one file, so one task copies it, from records stored before."""
    spark = records.sparkSession
    # Stored first, so that the file and the records returned are the same.
    rows = checkpoint_table(records.select(F.col("line").cast("int"), "record"), shared_dir(spark), "records")
    if rows.isEmpty():
        return rows
    whole = spark.createDataFrame([(0, header)], rows.schema).unionByName(rows)
    folder, _, name = path.rpartition("/")
    parts = f"{folder}/_{name}-{uuid.uuid4().hex}"
    whole.coalesce(1).sortWithinPartitions("line").select("record").write.text(parts)
    (part,) = (n for n in file_names(spark, parts) if n.startswith("part-"))
    replace_file(spark, f"{parts}/{part}", path)
    remove_scratch(spark, parts)
    return whole


def export_records(df: DataFrame, path: str, columns: dict[str, str], *, line: str | None = None) -> DataFrame:
    """Write ``df`` as the CSV file ``path``, in place of an earlier one, and return
    the records that it holds, as ``line``, 0 for the header, and ``record``.

    ``columns`` maps columns to display names. ``line`` names an integer column,
    from 1, by which records are ordered; without it their order is open. Without
    rows nothing is written."""
    records = df.select((df[line] if line else F.lit(1)).alias("line"), csv_record([df[c] for c in columns]).alias("record"))
    return write_records(",".join(columns.values()), records, path)
