"""An order of documents that mixes their sources at target weights.

Each source is cut into blocks of equal size, and each block is placed in one
slot of the mix. With a weight of w, a source's block k may not come before slot
k / w and must come before slot (k + 1) / w. These are the release times and
deadlines of proportionally fair (Pfair) scheduling; giving every slot to the
released block with the earliest deadline keeps them all, so at any point of the
mix no source is a whole block away from its share.

Release times and deadlines follow from the exact weight over the whole mix, and
every source has a weight of its own, whatever their number.

Scale: all work on rows is DataFrame functions. Sizes before a document come from
sums over ranges of a random order, added up range by range, so a source with a
third of all rows is spread over many tasks. The schedule takes one step per block
on the driver, which holds three numbers for each source and writes the slots
piece by piece.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from functools import reduce
from heapq import heappop, heappush
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.llm.tables import corpus_table, staged

#: Share of the mix for all sources together that given weights do not name.
UNNAMED = 0.001
#: Weights are whole multiples of the total over this, so that times are exact.
RESOLUTION = 1 << 40
#: Blocks scheduled between two writes.
PIECE = 1 << 20
BLOCK_CHARS = 1 << 16
#: Without given weights, a source weighs as much as this power of its size.
FLATTENING = 0.5
ROWS_PER_RANGE = 10_000


def earliest_deadline_first(blocks: list[int], weights: list[float], spare: float = 0) -> Iterator[tuple[int, int, int]]:
    """The slot of every block, in order: source, block and slot. ``blocks`` has the
    number of each source's blocks; ``spare`` is weight whose slots stay empty."""
    unit = (sum(weights) + spare) / RESOLUTION
    shares = [max(1, round(w / unit)) for w in weights]
    total = sum(shares) + (round(spare / unit) if spare else 0)
    done = [0] * len(blocks)
    waiting = [(0, source) for source, n in enumerate(blocks) if n]
    ready: list[tuple[int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            source = heappop(waiting)[1]
            heappush(ready, (-(-(done[source] + 1) * total // shares[source]), source))
        source = heappop(ready)[1]
        yield source, done[source], slot
        done[source] += 1
        slot += 1
        if done[source] < blocks[source]:
            heappush(waiting, (done[source] * total // shares[source], source))


def block_slots(spark: SparkSession, numbers: list[int], steps: Iterator[tuple[int, int, int]]) -> DataFrame:
    """A schedule as a table: ``_source`` (its number), ``_block`` and ``_slot``."""
    pieces: list[DataFrame] = []
    while (piece := list(islice(steps, PIECE))) or not pieces:
        columns = [[numbers[source] for source, _, _ in piece], [b for _, b, _ in piece], [s for _, _, s in piece]]
        table = pa.table([pa.array(c, pa.int64()) for c in columns], names=["_source", "_block", "_slot"])
        pieces.append(staged(spark.createDataFrame(table), "block-slots"))
    return reduce(DataFrame.unionAll, pieces)


def mix_sources(
    docs: DataFrame,
    id: str,
    source: str,
    text: str,
    *,
    weights: Mapping[str, float] | None = None,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``docs`` with ``mix_group``, the source if it has a weight of its own, else
    null; ``mix_slot``, the slot of the mix that the row belongs to; and
    ``mix_key``, which orders the rows of a slot. These replace any such columns.

    ``weights`` names sources; all others, null among them, share a thousandth of
    the mix. Without it, every source is weighted by its size, flattened, and null
    is a source like any other. Null texts have no size. When a source has no more
    blocks, its slots stay empty and the others go on, so no row is lost. Rows with
    equal ids may stand in either order."""
    # Numbered, so that no column of the table has the name of one made here.
    kept = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    docs, id, source, text = docs.toDF(*kept.values()), kept[id], kept[source], kept[text]
    size = F.coalesce(F.char_length(text), F.lit(0)).cast("long")
    group, weight = F.col(source), F.pow(F.greatest(F.lit(1), F.sum("_size")), F.lit(FLATTENING))
    if weights is not None:
        given = F.from_json(F.lit(json.dumps({k: float(w) for k, w in weights.items()})), "map<string,double>")
        group = F.when(F.map_contains_key(given, F.coalesce(source, F.lit(""))), F.col(source))
        others = sum(weights.values()) * UNNAMED / (1 - UNNAMED) or 1.0
        weight = F.coalesce(F.try_element_at(given, F.col("mix_group")), F.lit(others))
    sizes = docs.select(group.alias("mix_group"), size.alias("_size")).groupBy("mix_group")
    sizes = sizes.agg(F.sum("_size").alias("size"), F.count(F.lit(1)).alias("n"), weight.alias("weight"))
    sizes = staged(sizes.withColumn("_source", F.monotonically_increasing_id()), "source-sizes")
    found = sizes.select("_source", "size", "n", "weight", F.col("mix_group").isNotNull().alias("named")).orderBy(F.desc("size"), "mix_group").collect()
    rows = sum(r["n"] for r in found)
    absent = max(0.0, sum(weights.values()) - sum(r["weight"] for r in found if r["named"])) if weights else 0.0
    steps = earliest_deadline_first([r["size"] // block_chars + 1 for r in found], [r["weight"] for r in found], absent)
    slots = block_slots(docs.sparkSession, [r["_source"] for r in found], steps)

    bits = max(0, (rows // ROWS_PER_RANGE).bit_length())
    docs = docs.withColumns(
        {
            "mix_key": F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id)), 1),
            "_size": size,
            "mix_group": group,
        }
    ).withColumn("_range", F.shiftright("mix_key", 63 - bits))
    ranges = docs.groupBy("mix_group", "_range").agg(F.sum("_size").alias("_in_range"))
    earlier = Window.partitionBy("mix_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_in_range").over(earlier), F.lit(0)))
    ranges = ranges.join(sizes.select(F.col("mix_group").alias("_g"), "_source"), F.col("mix_group").eqNullSafe(F.col("_g")))
    # Each range brings the slots of the blocks that its rows can start in.
    first, last = (F.floor(F.col("_before") / block_chars), F.floor((F.col("_before") + F.col("_in_range")) / block_chars))
    blocks = ranges.select("_g", F.col("_range").alias("_r"), "_before", "_source", F.explode(F.sequence(first, last)).alias("_block"))
    turns = F.transform(F.array_sort(F.collect_list(F.struct("_block", "_slot"))), lambda x: x["_slot"])
    ranges = staged(blocks.join(slots, ["_source", "_block"]).groupBy("_g", "_r", "_before").agg(turns.alias("_slots")), "range-slots")
    before = Window.partitionBy("mix_group", "_range").orderBy("mix_key", id).rowsBetween(Window.unboundedPreceding, -1)
    placed = docs.withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    placed = placed.join(ranges, F.col("mix_group").eqNullSafe(F.col("_g")) & (F.col("_range") == F.col("_r")))
    block = F.floor((F.col("_before") + F.col("_start")) / block_chars) - F.floor(F.col("_before") / block_chars)
    placed = placed.withColumn("mix_slot", F.element_at("_slots", (block + 1).cast("int")))
    added = ["mix_group", "mix_slot", "mix_key"]
    return placed.select(*(F.col(n).alias(c) for c, n in kept.items() if c not in added), *added)


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """The rows of a mix in its order, from the first file written to the last."""
    return mixed.orderBy("mix_slot", "mix_key")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix of all sources. ``balanced`` holds up
    to the first slot at which a source has run out, so these rows, in order, meet
    the target weights."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = staged(mix_sources(docs, "doc_id", "source", "text").drop("text"), "mix")
    last = mixed.groupBy("mix_group").agg(F.max("mix_slot").alias("last")).agg(F.min("last")).first()[0]
    return mixed.withColumn("balanced", F.col("mix_slot") <= F.lit(last).cast("long"))
