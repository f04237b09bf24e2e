"""Removal of word passages that occur more than once in the corpus.

A passage of ``window`` words is repeated if its suffix shares its first
``window`` words with another suffix: in the suffix tree of the corpus, both
hang below one inner node at that depth or deeper. Only that level of the tree
matters here, so suffixes are cut to their first ``window`` words, and each is
known by a 64-bit label of this prefix, built up from the labels of its halves.
The suffixes are divided by label into groups that fit in memory, and sorting a
group finds the nodes with two or more leaves.

Scale: a chunk of documents sends each distinct label once, with its place only
if the label is new to the chunk. A passage that a third of all documents share
thus costs one label for each chunk, not one for each occurrence. About nine
bytes for each word are shuffled, and one group of labels is in memory at a
time. Two different passages get the same label with a chance of 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.tables import corpus_table, staged

#: Bytes of text that a task takes into memory at a time.
CHUNK_BYTES = 8 << 20
#: Bytes of text whose suffixes make up a group, about.
GROUP_BYTES = 64 << 20
#: The group number is the top of a label, so the top byte need not be sent.
LEAST_GROUP_BITS = 8
LABEL_BYTES = 7


def joined_label(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels of two neighbouring runs of words as one."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(32)
    return x * np.uint64(0xD6E8FEB86659FD93)


def prefix_labels(words: np.ndarray, depth: int) -> np.ndarray:
    """Label of the first ``depth`` words of every suffix that has so many."""
    label, width, out, done = words, 1, None, 0
    while True:
        if depth & width:
            rest = label[done:]
            out = rest if out is None else joined_label(out[: len(rest)], rest[: len(out)])
            done += width
        if width * 2 > depth:
            return out[: max(0, len(words) - depth + 1)]
        label, width = joined_label(label[:-width], label[width:]), width * 2


def packed(places: np.ndarray) -> tuple[bytes, bytes]:
    """Ascending places as their low 16 bits, and how many have each high part."""
    return places.astype(np.uint16).tobytes(), np.bincount(places >> 16).astype(np.uint32).tobytes()


def unpacked(low: bytes, high: bytes) -> np.ndarray:
    counts = np.frombuffer(high, np.uint32)
    return (np.repeat(np.arange(len(counts)), counts) << 16) | np.frombuffer(low, np.uint16)


def divide_suffixes(window: int, group_bits: int, chunk_bytes: int):
    """For chunks of documents: the suffixes' labels by group.

    A chunk gives a row for each group it has labels of: the labels, and the
    places of the first of them, which are new to the chunk. One more row holds
    its documents and the places that the chunk itself shows as repeated."""

    def rows(chunk: int, docs: pd.DataFrame) -> Iterator[dict]:
        hashes = []
        for text in docs["text"]:
            words = text.split()
            hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
        lengths = np.array([len(h) for h in hashes])
        ends = np.cumsum(lengths)
        whole = np.zeros(ends[-1], bool)  # where a suffix has a whole window within its document
        for end, length in zip(ends, lengths, strict=True):
            whole[end - length : max(end - length, end - window + 1)] = True
        places = np.flatnonzero(whole)
        labels = prefix_labels(np.concatenate(hashes), window)[places] if len(places) else np.zeros(0, np.uint64)
        order = np.argsort(labels, kind="stable")
        starts = np.flatnonzero(np.r_[True, labels[order[1:]] != labels[order[:-1]]][: len(order)])
        counts = np.diff(np.r_[starts, len(order)])
        seen = np.zeros(ends[-1], bool)
        seen[places[order[np.repeat(counts > 1, counts)]]] = True
        home = {"ids": docs["id"].tolist(), "hashes": docs["hash"].tolist(), "lengths": lengths.tolist()}
        part = xxhash.xxh64_intdigest(chunk.to_bytes(8, "little")) >> (64 - group_bits)
        yield {"part": part, "chunk": chunk, "seen": np.packbits(seen).tobytes()} | home

        kept = np.sort(order[starts])  # one suffix for each label
        labels, places = labels[kept], places[kept]
        known, part = seen[places], labels >> np.uint64(64 - group_bits)
        order = np.lexsort((places, known, part))
        labels, places, known, part = labels[order], places[order], known[order], part[order]
        cuts = np.r_[np.flatnonzero(np.r_[True, part[1:] != part[:-1]][: len(part)]), len(part)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            low, high = packed(places[a:b][~known[a:b]])
            short = labels[a:b].view(np.uint8).reshape(-1, 8)[:, :LABEL_BYTES].tobytes()
            yield {"part": int(part[a]), "chunk": chunk, "labels": short, "low": low, "high": high}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["part", "chunk", "labels", "low", "high", "ids", "hashes", "lengths", "seen"]
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            share = batch["text"].map(len).cumsum() // chunk_bytes
            for _, docs in batch.groupby(share):
                yield pd.DataFrame(list(rows(chunk, docs))).reindex(columns=columns).astype(object).where(lambda d: d.notna(), None)
                chunk += 1

    return run


def inner_nodes(group: pd.DataFrame) -> pd.DataFrame:
    """Places of the suffixes of a group that share their label with another.
    The documents of chunks that are at home here pass through."""
    home, sent = group[group["labels"].isna()], group[group["labels"].notna()]
    out = [home.drop(columns=["part", "labels"])]
    if len(sent):
        labels = np.zeros((sum(map(len, sent["labels"])) // LABEL_BYTES, 8), np.uint8)
        labels[:, :LABEL_BYTES] = np.frombuffer(b"".join(sent["labels"]), np.uint8).reshape(-1, LABEL_BYTES)
        labels = labels.view(np.uint64).ravel()
        order = np.argsort(labels)
        starts = np.flatnonzero(np.r_[True, labels[order[1:]] != labels[order[:-1]]])
        counts = np.diff(np.r_[starts, len(order)])
        shared = np.zeros(len(labels), bool)
        shared[order[np.repeat(counts > 1, counts)]] = True
        at, found = 0, []
        for row in sent.itertuples():
            places = unpacked(row.low, row.high)
            low, high = packed(places[shared[at : at + len(places)]])
            at += len(row.labels) // LABEL_BYTES
            if low:
                found.append((row.chunk, low, high))
        out.append(pd.DataFrame(found, columns=["chunk", "low", "high"]))
    return pd.concat(out).reindex(columns=["chunk", "low", "high", "ids", "hashes", "lengths", "seen"]).astype(object).where(lambda d: d.notna(), None)


def covered_words(window: int):
    """For the rows of one chunk: the ranges of repeated words of each document."""

    def run(chunk: pd.DataFrame) -> pd.DataFrame:
        home = chunk[chunk["ids"].notna()].iloc[0]
        lengths = np.asarray(home["lengths"], np.int64)
        starts = np.unpackbits(np.frombuffer(home["seen"], np.uint8))[: lengths.sum()].astype(bool)
        for low, high in chunk.loc[chunk["low"].notna(), ["low", "high"]].itertuples(index=False):
            starts[unpacked(low, high)] = True
        depth = np.cumsum(starts, dtype=np.int64)
        depth[window:] -= depth[:-window].copy()  # repeated windows that cover a word
        ends = np.cumsum(lengths)
        spans = []
        for end, length in zip(ends, lengths, strict=True):
            edges = np.flatnonzero(np.diff(np.r_[False, depth[end - length : end] > 0, False]))
            spans.append((edges[::2].tolist(), edges[1::2].tolist()))
        out = {"id": home["ids"], "hash": home["hashes"], "starts": [a for a, _ in spans], "ends": [b for _, b in spans]}
        return pd.DataFrame(out)

    return run


def without_ranges(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    def kept(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, str]:
        words = text.split()
        left = [w for a, b in zip([0, *ends], [*starts, len(words)], strict=True) for w in words[a:b]]
        return len(words), len(words) - len(left), b" ".join(left).decode()

    rows = [kept(*x) for x in zip(texts, starts, ends, strict=True)]
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])


def remove_repeated_passages(
    docs: DataFrame, id: str, text: str, *, window: int = 35, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the words that no repeated window covers, joined by spaces.

    Words are runs without ASCII white space. A window is ``window`` successive
    words of one document; it is repeated if its words also start anywhere else,
    in the same document too. A null text has no words. Rows that repeat an id
    and its text repeat each other. Other columns are ignored."""
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    size = docs.agg(F.sum(F.octet_length(content))).first()[0] or 0
    groups = max(size // GROUP_BYTES, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1)
    group_bits = max(LEAST_GROUP_BITS, groups.bit_length())
    docs = docs.select(F.col(id).alias("id"), F.xxhash64(content).alias("hash"), content.alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    home = f"ids array<{kind}>, hashes array<long>, lengths array<long>, seen binary"
    places = "low binary, high binary"
    suffixes = docs.mapInPandas(divide_suffixes(window, group_bits, chunk_bytes), f"part long, chunk long, labels binary, {places}, {home}")
    repeats = suffixes.groupBy("part").applyInPandas(inner_nodes, f"chunk long, {places}, {home}")
    ranges = repeats.groupBy("chunk").applyInPandas(
        covered_words(window), f"id {kind}, hash long, starts array<int>, ends array<int>"
    )
    ranges = staged(ranges.dropDuplicates(["id", "hash"]), "repeated-ranges")
    without = F.pandas_udf(without_ranges, "n_words long, n_removed long, kept_text string")
    same = docs["id"].eqNullSafe(ranges["id"]) & (docs["hash"] == ranges["hash"])
    return docs.join(ranges, same).select(
        docs["id"].alias(id), without(docs["text"], ranges["starts"], ranges["ends"]).alias("out")
    ).select(id, "out.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of 35 words that occur elsewhere too."""
    found = remove_repeated_passages(corpus_table(spark, folder, "documents"), "doc_id", "text")
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
