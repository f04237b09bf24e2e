"""Phrases whose words stand together more often than chance, for each language.

Counting follows the stripes pattern. Every prefix of words has a stripe, a counter
of the words that come next. Tasks count stripes of their own, which are merged by
adding them element by element. The merged stripes give all that scores need: how
often each extension occurs, how often each prefix does, and the most frequent
extension of a phrase on either side, which may make the phrase redundant.

No phrase occurs more often than its parts. So words are counted first, then pairs
of frequent words, then phrases of three words in which both pairs are frequent, and so
on. What is frequent is sent to the tasks as a bitmap of fixed size: two phrases may share a bit,
so it lets some rare phrases through, and never holds a frequent one back.

Scale: one pass over the texts for each number of words, with one shuffle of counts that are added up
before and after it. The words after a frequent prefix are spread over all tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.llm.tables import corpus_table, staged

#: Stands for the end of a piece of text; no character's UTF-8 has this byte.
END = b"\xff"
#: Ends of pieces are marked, capital letters of ASCII made small, tabs made spaces.
CHARACTERS = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else 32 if b == 9 else b for b in range(256))
#: Bytes of text counted at a time, and of those that are taken apart in one step.
CHUNK_BYTES, SPLIT_BYTES = 12 << 20, 1 << 20
#: Binary logarithm of the bits in the bitmap.
BITS = 26
SEED = 42  # of Spark's xxhash64


def pieces(data: bytes, size: int) -> Iterator[bytes]:
    """Parts of a text of at least so many bytes, cut where a piece ends."""
    start = 0
    while start < len(data):
        end = data.find(END, start + size) + 1 or len(data)
        yield data[start:end]
        start = end


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language, joined until they have some size. Long ones are cut
    between pieces."""
    waiting: defaultdict[str, bytearray] = defaultdict(bytearray)
    size = 0
    for batch in batches:
        for language, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for piece in pieces(text.encode().translate(CHARACTERS) + END, CHUNK_BYTES):
                waiting[language] += piece
                size += len(piece)
                if size >= CHUNK_BYTES:
                    largest = max(waiting, key=lambda k: len(waiting[k]))
                    size -= len(waiting[largest])
                    yield largest, bytes(waiting.pop(largest))
    yield from ((language, bytes(data)) for language, data in waiting.items())


def separate(data: bytes) -> pa.Array:
    """The words of a text, and the ends of its pieces."""
    characters = np.frombuffer(data, np.uint8)
    ends, kept = characters == END[0], characters != ord(" ")
    starts = kept.copy()
    starts[1:] &= ends[1:] | ends[:-1] | ~kept[:-1]
    offsets = np.append(np.flatnonzero(starts[kept]), kept.sum()).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(characters[kept])])


def numbered(data: bytes) -> tuple[np.ndarray, list[bytes]]:
    """The words of a text by number, and what the numbers stand for. Number 0 ends
    a piece."""
    parts = [pa.array([END], pa.binary()), *map(separate, pieces(data, SPLIT_BYTES))]  # the end takes the first number
    found = pa.chunked_array(parts).dictionary_encode().combine_chunks()
    return found.indices.to_numpy()[1:], found.dictionary.to_pylist()


def possible_starts(word: np.ndarray, words: list[bytes], language: str, size: int, frequent: np.ndarray | None) -> np.ndarray:
    """Whether a phrase of so many words that the bitmap has starts at each place of
    a text, and at its end. ``word`` numbers the words, and 0 ends a piece."""
    found = np.ones(max(0, len(word) - size + 1), bool)
    for j in range(size):
        found &= word[j : j + len(found)] != 0
    if frequent is not None:
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, SEED) for w in words), np.uint64, len(words))
        code = np.full(len(found), xxhash.xxh64_intdigest(language.encode(), SEED), np.uint64)
        for j in range(size):
            code = (code << np.uint64(1)) ^ hashes[word[j : j + len(found)]]
        place = code >> np.uint64(64 - BITS)
        found &= (frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return np.r_[found, np.zeros(len(word) + 1 - len(found), bool)]


def counted_stripes(length: int, frequent: Broadcast | None):
    """Count the phrases of so many words. Each row is a stripe: a prefix, and the
    words after it with their numbers. If there is a bitmap, only phrases count whose
    first and last words, all but one, are in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, data in chunks(batches):
            word, words = numbered(data)
            starts = possible_starts(word, words, language, max(1, length - 1), frequent and frequent.value)
            at = np.flatnonzero(starts[:-1] & starts[1:] if length > 1 else starts)
            if not len(at):
                continue
            prefix = word[at].astype(np.int64) if length > 1 else np.zeros(len(at), np.int64)
            for j in range(1, length - 1):
                prefix = np.unique(prefix * len(words) + word[at + j], return_inverse=True)[1]
            place = np.zeros(prefix.max() + 1, np.int64)
            place[prefix] = at  # any place where the prefix stands
            codes = np.sort(prefix * len(words) + word[at + length - 1])
            first = np.flatnonzero(np.diff(codes, prepend=-1))
            code, n = codes[first], np.diff(first, append=len(codes))
            stripes = np.flatnonzero(np.diff(code // len(words), prepend=-1))
            texts = [b" ".join([words[w] for w in word[i : i + length - 1]]).decode() for i in place[code[stripes] // len(words)].tolist()]
            ends = pa.array(np.r_[stripes, len(code)], pa.int32())
            names = pa.array([b"", *words[1:]], pa.binary()).cast(pa.string())
            columns = {
                "language": pa.array([language] * len(stripes), pa.string()),
                "prefix": pa.array(texts, pa.string()),
                "next": pa.ListArray.from_arrays(ends, names.take(pa.array(code % len(words)))),
                "n": pa.ListArray.from_arrays(ends, pa.array(n, pa.int64())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def merged_stripes(texts: DataFrame, length: int, frequent: Broadcast | None = None) -> DataFrame:
    """The entries of all stripes: ``language``, the ``phrase`` made of a prefix and
    a word after it, and how often that occurs."""
    stripes = texts.mapInArrow(counted_stripes(length, frequent), "language string, prefix string, next array<string>, n array<long>")
    entries = stripes.select("language", "prefix", F.explode(F.arrays_zip("next", "n")).alias("entry"))
    phrase = F.ltrim(F.concat("prefix", F.lit(" "), "entry.next"))
    return entries.groupBy("language", phrase.alias("phrase")).agg(F.sum("entry.n").alias("n"))


def bitmap(phrases: DataFrame) -> Broadcast:
    """A bit for every phrase, whatever their number, in as many bytes as ever."""
    code = F.aggregate(F.split("phrase", " "), F.xxhash64("language"), lambda h, w: F.shiftleft(h, 1).bitwiseXOR(F.xxhash64(w)))
    place = F.shiftrightunsigned(code, 64 - BITS) + 1
    buckets = phrases.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    whole = np.zeros(1 << (BITS - 3), np.uint8)
    for bucket, bits in buckets.collect():
        whole[(bucket - 1) * len(bits) :][: len(bits)] = np.frombuffer(bits, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(whole)


def part(first: Column | int, count: Column | int) -> Column:
    """So many words of a phrase from a place on."""
    return F.array_join(F.slice("words", first, count), " ")


def collocations(
    docs: DataFrame,
    text: str,
    language: str,
    *,
    max_words: int = 5,
    min_count: int = 100,
    redundant_percent: int = 100,
    top: int = 2000,
) -> DataFrame:
    """The best ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``.

    Words are separated by spaces and tabs, pieces of text by punctuation and line
    breaks; ASCII letters count as small ones. ``a`` is how often the phrase occurs
    inside pieces, ``l`` and ``r`` the same for its two parts, and ``n`` the number of
    words. The score is 1000 a n / (l r), rounded down, at the cut where this is
    least, the first of equal ones. Phrases of two words or more count from
    ``min_count`` on, unless a longer one holds them in so many percent of cases.
    Equal scores are ranked by ``a``, then by phrase.

    Null texts have no words, and a null language is ``und``. Repeated rows count
    each time; other columns are ignored."""
    texts = docs.where(F.col(text).isNotNull()).select(F.coalesce(F.col(language), F.lit("und")), text)
    words = staged(merged_stripes(texts, 1), "word-counts")
    totals = staged(words.groupBy("language").agg(F.sum("n").alias("all_words")), "word-totals")
    frequent = [words.where(F.col("n") >= min_count)]
    for length in range(2, max_words + 1):
        entries = merged_stripes(texts, length, bitmap(frequent[-1]))
        frequent.append(staged(entries.where(F.col("n") >= min_count), "phrase-counts"))
    words, *phrases = frequent
    phrases = reduce(DataFrame.unionByName, phrases)

    # A phrase is redundant if its most frequent extension, by a word on either side, is as frequent.
    shorter = F.array(F.regexp_replace("phrase", " [^ ]*$", ""), F.substr(F.col("phrase"), F.instr("phrase", " ") + 1))
    extensions = phrases.select("language", F.explode(shorter).alias("phrase"), "n").groupBy("language", "phrase").agg(F.max("n").alias("extended"))
    kept = phrases.join(extensions, ["language", "phrase"], "left").where(
        F.coalesce(F.lit(100) * F.col("extended") < F.col("n") * redundant_percent, F.lit(True))
    )
    cuts = kept.select("language", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = cuts.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("language", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right"))
    cuts = staged(cuts, "phrase-cuts")
    counts = words.unionByName(phrases)
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("language", F.col("phrase").alias(side), F.col("n").alias(name)), ["language", side])
    a, l, r, n = (F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r", "all_words"))
    cuts = cuts.join(totals, "language").withColumn("score", F.call_function("div", F.lit(1000).cast("decimal(4,0)") * a * n, l * r))
    least = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("language", "phrase", "a", "all_words").agg(least)
    order = Window.partitionBy("language").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.select(
        F.col("language").alias("lang"), F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", F.col("all_words").alias("n"), "cut.score"
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language in all documents."""
    return collocations(corpus_table(spark, folder, "documents"), "text", "lang")
