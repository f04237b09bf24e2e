"""Byte-pair encoding of texts and decoding of ids.

The merge rules can never join two bytes that stand next to each other inside
no vocabulary token. Such a byte pair is a certain cut: the text is cut there,
each fragment is encoded by itself, and the ids are put one after the other.
Fragments are short and recur all the time, so a task remembers their ids.

The vocabulary is a JSON file of a byte-level model: tokens in printable form
with their ids, merges in order of priority, and added tokens that are taken
out of the text first. Ids equal those that the public ``tokenizers`` library
gives for the same file without special tokens added around a text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.tables import corpus_table

#: How byte-level models of this family split a text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
ASCII_SPACE = b" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f"
#: Half the number of fragments whose ids a task remembers, and their greatest length.
REMEMBERED, REMEMBERED_BYTES = 200_000, 40
#: Fragments in memory at a time, but for what a task remembers.
FRAGMENTS = 100_000
#: Texts whose ids a worker holds and sends back at a time.
TEXTS = 500
#: Longer words are merged one by one.
LONG_WORD = 100


def joined(table: pa.Array, places: np.ndarray) -> bytes:
    """The entries of a table of bytes at some places, one after the other."""
    _, ends, data = table.take(pa.array(places)).buffers()
    return data.to_pybytes()[: np.frombuffer(ends, np.int64)[len(places)]] if len(places) else b""


def printable_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file:
    itself where it is visible, else the next character from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    def __init__(self, vocabulary: dict) -> None:
        byte = printable_bytes()
        model = vocabulary["model"]
        as_bytes = {t: bytes(byte[c] for c in t) for t in model["vocab"]}
        ids = {as_bytes[t]: i for t, i in model["vocab"].items()}
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.no_merge = len(merges)
        self.merged_id = np.array([ids[as_bytes[a + b]] for a, b in merges], np.int64)
        codes = np.array([ids[as_bytes[a]] << 32 | ids[as_bytes[b]] for a, b in merges], np.int64)
        self.rank = {code: i for i, code in enumerate(codes.tolist())}
        #: Pairs of ids in ascending order, and the priority of each one's merge.
        self.priority = np.argsort(codes)
        self.pairs = codes[self.priority]
        added = {t["content"].encode(): t["id"] for t in vocabulary.get("added_tokens", [])}
        self.added = {t: np.int32(i).tobytes() for t, i in added.items()}
        self.added_pattern = regex.compile(b"|".join(regex.escape(t) for t in sorted(added, key=len, reverse=True)) or b"(?!)")
        tokens = {i: t for t, i in (ids | added).items()}
        #: The bytes of each id, none for one that is not in the vocabulary and for the last
        #: place, and each id as a number with a comma.
        self.tokens = pa.array([tokens.get(i, b"") for i in range(max(tokens) + 2)], pa.large_binary())
        self.numbers = pa.array([b"%d," % i for i in range(max(tokens) + 1)], pa.large_binary())
        self.cut_after = self.certain_cuts(as_bytes.values())
        #: Ids of fragments met before; the older half is given up when the newer is full.
        self.newer: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    @staticmethod
    def certain_cuts(tokens) -> np.ndarray:
        """For each pair of bytes, whether a text is certainly cut between them.

        Only ASCII pairs count, so that no character is torn apart. After white
        space and before an apostrophe the first split looks further than one
        byte, so there is no cut there."""
        cut = np.zeros((256, 256), bool)
        cut[:128, :128] = True
        cut[list(ASCII_SPACE)] = False
        cut[:, ord("'")] = False
        for token in tokens:
            for a, b in pairwise(token):
                cut[a, b] = False
        return cut.ravel()

    def priorities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Priority of the merge of each two ids; ``no_merge`` if there is none."""
        codes = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
        return np.where(self.pairs[at] == codes, self.priority[at], self.no_merge)

    def merged(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of words: in each step, every word's best pair is merged."""
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank = self.priorities(ids, np.r_[ids[1:], 0])
        finished = []
        while len(ids):
            last = np.r_[word[1:] != word[:-1], True]
            rank[last] = self.no_merge
            starts = np.flatnonzero(np.r_[True, last[:-1]])
            sizes = np.diff(np.r_[starts, len(ids)])
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            done = best == self.no_merge
            finished.append((word[done], ids[done]))
            at = np.flatnonzero((rank == best) & ~done)
            at = at[np.r_[True, word[at[1:]] != word[at[:-1]]][: len(at)]]  # the leftmost of equal pairs
            ids[at] = self.merged_id[rank[at]]
            left = ~done
            left[at + 1] = False
            at = (np.cumsum(left) - 1)[at]
            ids, word, rank = ids[left], word[left], rank[left]
            for changed in (at, at[at > 0] - 1):
                rank[changed] = self.priorities(ids[changed], ids[np.minimum(changed + 1, len(ids) - 1)])
        word, ids = (np.concatenate([x[k] for x in finished]) for k in (0, 1))
        order = np.argsort(word, kind="stable")
        packed, ends = ids[order].astype(np.int32).tobytes(), 4 * np.cumsum(np.bincount(word, minlength=len(words)))
        return [packed[a:b] for a, b in pairwise([0, *ends.tolist()])]

    def merged_long(self, word: bytes) -> bytes:
        """The same for one word of any length, in n log n steps."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)]
        ranks = self.priorities(ids[:-1], ids[1:])
        ids, after, before = ids.tolist(), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(int(ranks[i]), int(i), ids[i], ids[i + 1]) for i in np.flatnonzero(ranks < self.no_merge)]
        heapify(queue)
        while queue:
            rank, i, a, b = heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = int(self.merged_id[rank]), -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(ids):
                    rank = self.rank.get(ids[left] << 32 | ids[right])
                    if rank is not None:
                        heappush(queue, (rank, left, ids[left], ids[right]))
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def learn(self, fragments: set[bytes]) -> dict[bytes, bytes]:
        """Packed ids of fragments that are not among the newer remembered ones."""
        found = {f: ids for f in fragments if (ids := self.added.get(f) or self.older.get(f)) is not None}
        unknown = {f: WORDS.findall(f.decode()) for f in fragments - found.keys()}
        words = list({w.encode() for parts in unknown.values() for w in parts})
        short = [w for w in words if len(w) <= LONG_WORD]
        ids = dict(zip(short, self.merged(short), strict=True)) if short else {}
        ids |= {w: self.merged_long(w) for w in words if len(w) > LONG_WORD}
        found |= {f: b"".join([ids[w.encode()] for w in parts]) for f, parts in unknown.items()}
        if len(self.newer) >= REMEMBERED:
            self.older, self.newer = self.newer, {}
        self.newer |= {f: ids for f, ids in found.items() if len(f) <= REMEMBERED_BYTES and f not in self.added}
        return found

    def fragments(self, text: bytes) -> Iterator[list[bytes]]:
        """The text cut at its certain cuts and around added tokens, in lists of
        bounded length."""
        data = np.frombuffer(text, np.uint8)
        cut = np.zeros(len(text) + 1, bool)
        cut[1:-1] = self.cut_after[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        for token in self.added_pattern.finditer(text):
            cut[token.start() : token.end() + 1] = False
            cut[[token.start(), token.end()]] = True
        cut[[0, -1]] = True
        cuts = np.flatnonzero(cut)
        for i in range(0, len(cuts) - 1, FRAGMENTS):
            some = cuts[i : i + FRAGMENTS + 1].tolist()
            yield [text[a:b] for a, b in pairwise(some)]

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text, as 32-bit integers."""
        out: list[list[bytes]] = []
        waiting: list[tuple[list[bytes], list[bytes]]] = []

        def encode_waiting() -> None:
            ids = [list(map(self.newer.get, fragments)) for _, fragments in waiting]
            new = {f for (_, fragments), known in zip(waiting, ids, strict=True) if None in known for f, i in zip(fragments, known, strict=True) if i is None}
            learnt = self.learn(new) if new else {}
            for (to, fragments), known in zip(waiting, ids, strict=True):
                if None in known:
                    known = [learnt[f] if i is None else i for f, i in zip(fragments, known, strict=True)]
                to.append(b"".join(known))
            waiting.clear()

        size = 0
        for text in texts:
            out.append([])
            for fragments in self.fragments(text.encode()) if text else ():
                waiting.append((out[-1], fragments))
                size += len(fragments)
                if size >= FRAGMENTS:
                    encode_waiting()
                    size = 0
        encode_waiting()
        return [np.frombuffer(b"".join(parts), np.int32) for parts in out]

    def decode(self, ids) -> str:
        """The text of ids. Bytes that are no UTF-8 become U+FFFD, unknown ids nothing."""
        ids = np.asarray(ids, np.int64)
        known = np.where((ids >= 0) & (ids < len(self.tokens) - 1), ids, len(self.tokens) - 1)
        return joined(self.tokens, known).decode(errors="replace")

    def written(self, ids: np.ndarray) -> bytes:
        """Ids of the vocabulary as decimal numbers with commas between them."""
        return joined(self.numbers, ids)[:-1]


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def loaded(vocabulary: str) -> BytePairs:
    return BytePairs(json.loads(vocabulary))


def _tokenizer(spark: SparkSession, path: str) -> Callable[[], BytePairs]:
    """The tokenizer of a vocabulary file, sent to each executor once. Such a
    file has a few megabytes, whatever the size of the corpus."""
    with open(path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    return lambda: loaded(shared.value)


def encoded(text: Column, spark: SparkSession, path: str) -> Column:
    """The ids of a text column as an array; of a null text, none."""
    tokenizer = _tokenizer(spark, path)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = tokenizer()
        for texts in batches:
            for i in range(0, len(texts), TEXTS):
                ids = one.encode(t or "" for t in texts.slice(i, TEXTS).to_pylist())
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.ListArray.from_arrays(ends, np.concatenate(ids))

    return encode.asNondeterministic()(text)  # so that it runs once, however often its ids are used


def token_count(text: Column, spark: SparkSession, path: str) -> Column:
    """The number of tokens of a text column; of a null text, 0."""
    tokenizer = _tokenizer(spark, path)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(ids) for ids in tokenizer().encode(t or "" for t in texts)], dtype="int64")

    return count.asNondeterministic()(text)


def decoded(ids: Column, spark: SparkSession, path: str) -> Column:
    """The text of an array of ids; of a null array, the empty text."""
    tokenizer = _tokenizer(spark, path)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        one = tokenizer()
        return pd.Series([one.decode(() if i is None else i) for i in ids], dtype=object)

    return decode(ids)


def encode_documents(docs: DataFrame, text: str, path: str) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of the whole ``text``, which replaces
    any such column. Rows, their order and other columns stay as they are; a null
    or empty text has no ids."""
    return docs.withColumn("token_ids", encoded(F.col(text), docs.sparkSession, path))


def tokens_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the vocabulary ``byte_bpe_50k.json`` of the
    tokenizer folder and decode them again: the number of tokens, and digests of
    the ids and of the decoded text. Only these leave the Python worker, as the
    ids written out as text would fill the executors' heap."""
    tokenizer = _tokenizer(spark, vocabulary_path())

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def round_trip(texts: pd.Series) -> pd.DataFrame:
        one = tokenizer()
        rows = []
        for ids in one.encode(t or "" for t in texts):
            written, text = one.written(ids), one.decode(ids)
            rows.append((len(ids), sha256(written).hexdigest(), sha256(text.encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = corpus_table(spark, folder, "documents")
    return docs.select("doc_id", round_trip.asNondeterministic()("text").alias("found")).select("doc_id", "found.*")
