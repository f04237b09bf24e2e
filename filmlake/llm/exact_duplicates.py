"""Groups of equal documents by naming their blocks.

Every text is cut into blocks of a fixed number of bytes. Sorting all blocks
gives each distinct one an integer name; adjacent pairs of names are then
sorted and named in the same way, until one name stands for each whole text.
Names come from comparing contents, not from hashes, so equal names always mean
equal texts.

Scale: each text is shuffled once, and every later level holds only integers of
the texts that are still longer than one block, half as many as the level
before. Blocks are dealt out by ranges of (hash, row), so a block that a third
of all rows share is spread over many tasks; a short table of the blocks at the
edges of tasks joins up what the ranges cut apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from filmlake.llm.tables import corpus_table, staged

BLOCK_BYTES = 64 * 1024


def _name_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal blocks in a partition sorted by key and block.

    Runs with the partition's first or last key may go on in its neighbours.
    ``edge`` repeats their block: for the first key in the rows, for the last in
    extra rows without ``row``."""
    name, block, key, first, schema = TaskContext.get().partitionId() << 40, None, None, None, None
    tail: dict[int, bytes] = {}
    for batch in batches:
        names, edges = [], []
        for next_key, next_block in zip(batch.column("key").to_pylist(), batch.column("block").to_pylist(), strict=True):
            new = next_block != block
            if next_key != key:
                first, key, tail = next_key if first is None else first, next_key, {}
            if new:
                name, block = name + 1, next_block
                tail[name] = block
            names.append(name)
            edges.append(block if new and key == first else None)
        out = batch.drop_columns(["key", "block"])
        out = out.append_column("name", pa.array(names, pa.int64())).append_column("edge", pa.array(edges, pa.binary()))
        schema = out.schema
        yield out
    if tail:
        closing = {"name": list(tail), "edge": list(tail.values())}
        columns = [pa.array(closing.get(f.name, [None] * len(tail)), f.type) for f in schema]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def name_blocks(blocks: DataFrame) -> DataFrame:
    """Replace the binary column ``block`` by ``name``, an integer that is equal
    for equal blocks only. ``row`` and ``pos`` identify a block's place."""
    kept = [StructField(f.name, f.dataType) for f in blocks.schema if f.name != "block"]
    schema = StructType([*kept, StructField("name", LongType()), StructField("edge", BinaryType())])
    partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Spark gathers a sample of what the ranges are made of, so that is a short key.
    keyed = blocks.withColumn("key", F.xxhash64("block")).repartitionByRange(partitions, "key", "row", "pos")
    named = staged(keyed.sortWithinPartitions("key", "block", "row", "pos").mapInArrow(_name_sorted, schema), "named-blocks")
    edges = named.where(F.col("edge").isNotNull()).select("name", "edge")
    common = edges.groupBy("edge").agg(F.min("name").alias("common"))
    renamed = edges.join(common, "edge").where("name != common").select("name", "common").distinct()
    return (
        named.where(F.col("row").isNotNull())
        .join(staged(renamed, "cut-runs"), "name", "left")
        .select(*(f.name for f in kept), F.coalesce("common", "name").alias("name"))
    )


def exact_duplicate_groups(docs: DataFrame, id: str, text: str, **columns: Column) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``keep_id`` (the largest id among the
    rows of equal text), ``group_size`` (their number) and ``kept``.

    A null text counts as empty. Rows that repeat an id are counted one by one,
    and share its fate. Null ids are never the largest; in a group of only null
    ids all are kept. Other columns of ``docs`` are ignored; ``columns`` adds
    expressions over them to the result."""
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    size = F.greatest(F.lit(1), F.ceil(F.octet_length(content) / BLOCK_BYTES)).cast("int")
    parts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(F.col(id).alias("id"), *(c.alias(n) for n, c in columns.items())).alias("doc"),
        size.alias("n"),
        F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.substring(content, i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES))).alias("parts"),
    ).select("row", "doc", "n", F.posexplode("parts").alias("pos", "block"))
    # A document's own columns travel with its first block only.
    first = parts.select("row", "pos", "n", F.when(F.col("pos") == 0, F.col("doc")).alias("doc"), "block")
    named = staged(name_blocks(first), "first-names")
    level = named.where("n > 1").select("row", "pos", "n", "name")
    longest = named.agg(F.max("n")).first()[0] or 1
    whole = []
    while longest > 1:
        pair = F.concat_ws(",", F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))), F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))))
        pairs = level.groupBy("row", F.floor(F.col("pos") / 2).cast("int").alias("pos"), F.ceil(F.col("n") / 2).cast("int").alias("n")).agg(pair.cast("binary").alias("block"))
        level = staged(name_blocks(pairs), "pair-names")
        whole.append(level.where("n = 1").select("row", F.lit(len(whole) + 1).alias("level"), "name"))
        level, longest = level.where("n > 1"), (longest + 1) // 2
    texts = named.where("n = 1").select("doc", F.lit(0).alias("level"), "name")
    for finished in whole:
        texts = texts.unionByName(named.where("n > 1 AND pos = 0").select("row", "doc").join(finished, "row").drop("row"))
    groups = texts.groupBy("level", "name").agg(F.max("doc.id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return texts.join(staged(groups, "groups"), ["level", "name"]).select(
        F.col("doc.id").alias(id),
        "keep_id",
        "group_size",
        F.col("doc.id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *(F.col(f"doc.{n}").alias(n) for n in columns),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over all documents, with each text's SHA-256."""
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return exact_duplicate_groups(corpus_table(spark, folder, "documents"), "doc_id", "text", text_sha256=digest)
