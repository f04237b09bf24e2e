"""Groups of nearly equal documents by SimHash fingerprints.

A fingerprint has 64 bits, hence eight bytes. Fingerprints that differ in at
most four bits differ in at most four bytes, so they share at least four bytes
at the same positions. The inverted index therefore lists fingerprints under
the values of a few byte positions; within a list, pairs are first held to the
guaranteed number of shared bytes and then to the exact bit distance.

Scale: the index holds distinct fingerprints, so a thousand copies of a text
count once. A list never emits all its pairs: it emits a spanning forest of its
links, at most one link for each fingerprint, which is enough for the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.tables import corpus_table, staged
from filmlake.operators.components import component_labels

BYTES = 8
SEED = 42
#: Comparisons held in memory at a time.
BLOCK = 1 << 21


def shingle_hashes(text: bytes, size: int) -> Iterator[np.ndarray]:
    """Hashes of every run of ``size`` words, a bounded number at a time."""
    words = text.lower().split()
    joined = b" ".join(words)
    if len(words) <= size:
        if words:
            yield np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64)
        return
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1]
    ends = ends[size - 1 :]
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), 1 << 16):
        spans = zip(starts[i : i + (1 << 16)].tolist(), ends[i : i + (1 << 16)].tolist(), strict=True)
        yield np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)


def fingerprint(text: bytes | None, size: int) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 if it has no word."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text or b"", size):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str, size: int) -> Column:
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, size) for t in texts], dtype="int64")

    return simhash(docs[text].cast("binary"))


def index_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that fingerprints within ``max_bits`` bits
    agree on all positions of at least one set.

    They agree on at least ``8 - max_bits`` positions. For four or more, twenty
    triples are enough: split the positions into three classes and take the
    triples inside a class or with two positions in a class and one in the next
    (Turán's construction)."""
    shared = BYTES - max_bits
    if not 0 < shared <= BYTES:
        raise ValueError(f"the bit distance must be between 0 and {BYTES - 1}")
    if shared < 4:
        return list(combinations(range(BYTES), shared))
    kind = [p % 3 for p in range(BYTES)]
    patterns = {tuple(sorted(x)) for c in range(3) for x in ((c, c, c), (c, c, (c + 1) % 3))}
    return [t for t in combinations(range(BYTES), 3) if tuple(sorted(kind[p] for p in t)) in patterns]


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between distinct fingerprints.

    A search in breadth: what is reached is compared only with what is not yet
    reached, so a tight group costs little more than one pass over it."""
    left, right = [], []
    while len(prints) > 1:
        frontier, prints = prints[:1], prints[1:]
        while len(frontier) and len(prints):
            n = max(1, BLOCK // len(prints))
            block, frontier = frontier[:n], frontier[n:]
            differ = block[:, None] ^ prints[None, :]
            shared = (differ.view(np.uint8).reshape(*differ.shape, BYTES) == 0).sum(axis=2)
            near = (shared >= BYTES - max_bits) & (np.bitwise_count(differ) <= max_bits)
            hit = near.any(axis=0)
            left.append(prints[hit])
            right.append(block[near.argmax(axis=0)[hit]])
            frontier, prints = np.concatenate([frontier, prints[hit]]), prints[~hit]
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def lists_to_links(max_bits: int):
    """For partitions sorted by index key: the links inside every list."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(last: int) -> pd.DataFrame:
            starts = np.flatnonzero(np.r_[True, key[1:last] != key[: last - 1]]) if last else np.zeros(0, int)
            sizes = np.diff(np.r_[starts, last])
            found = [spanning_links(prints[s : s + n], max_bits) for s, n in zip(starts[sizes > 1], sizes[sizes > 1], strict=True)]
            a, b = (np.concatenate([np.zeros(0, np.uint64), *(x[i] for x in found)]) for i in (0, 1))
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        for batch in batches:
            key = np.concatenate([key, batch["key"].to_numpy(np.int64)])
            prints = np.concatenate([prints, batch["print"].to_numpy(np.int64).view(np.uint64)])
            whole = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last list may go on
            yield links(whole)
            key, prints = key[whole:], prints[whole:]
        yield links(len(key))

    return run


def near_duplicate_groups(docs: DataFrame, id: str, text: str, *, shingle: int = 4, max_bits: int = 4, **columns: Column) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``fingerprint`` (a signed integer)
    and ``component_id``, the smallest id reachable over links of at most
    ``max_bits`` differing bits.

    Words are runs without ASCII white space, with A to Z in lower case. A text
    of fewer than ``shingle`` words is one shingle; null and empty texts have
    fingerprint 0 and are linked like any other. Repeated rows are linked to
    each other. Null ids are never the smallest; a group of only null ids has a
    null ``component_id``. Other columns of ``docs`` are ignored; ``columns`` adds
    expressions over them to the result."""
    prints = staged(
        docs.select(
            F.col(id).alias("doc"), with_fingerprint(docs, text, shingle).alias("print"), *(c.alias(n) for n, c in columns.items())
        ),
        "fingerprints",
    )
    distinct = staged(prints.groupBy("print").agg(F.min("doc").alias("smallest")), "distinct-fingerprints")
    keys = []
    for i, positions in enumerate(index_positions(max_bits)):
        key = F.lit(i).cast("long")
        for p in positions:
            key = F.shiftleft(key, 8).bitwiseOR(F.shiftright("print", 8 * p).bitwiseAND(F.lit(255)))
        keys.append(key)
    index = distinct.select("print", F.explode(F.array(*keys)).alias("key"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = (
        index.repartition(partitions, "key")
        .sortWithinPartitions("key")
        .mapInPandas(lists_to_links(max_bits), "a long, b long")
    )
    groups = component_labels(links, "a", "b").withColumnRenamed("node", "print")
    linked = distinct.join(groups, "print")
    smallest = linked.groupBy("component").agg(F.min("smallest").alias("reached"))
    reached = staged(
        distinct.join(
            staged(groups.join(smallest, "component").select("print", "reached"), "linked"), "print", "left"
        ).select("print", F.coalesce("reached", "smallest").alias("component_id")),
        "components",
    )
    return prints.join(reached, "print").select(
        F.col("doc").alias(id), F.col("print").alias("fingerprint"), "component_id", *columns
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprints over four-word
    shingles, linked at four or fewer differing bits."""
    found = near_duplicate_groups(corpus_table(spark, folder, "documents"), "doc_id", "text")
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
