"""Languages of texts by string kernels.

The kernel of two pieces of text counts the character n-grams of one to three
characters that are present in both, over the geometric mean of how many each
has, as far as they occur in a few landmark pieces. Labelled pieces are compared
with these landmarks only (Nyström's method), and kernel ridge regression fits
one scorer per language against the rest on these similarities.

A scorer is linear in the n-grams that a piece has, so landmarks and weights
fold into one matrix of n-grams by languages. Texts are cut into pieces, and a
batch of pieces is scored by one matrix product.

Scale: the model is fitted on a bounded number of pieces, drawn at random from
all labelled documents, and has a few megabytes. Scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.llm.tables import corpus_table

#: Characters in a piece of text, and pieces scored at a time.
PIECE, BATCH = 400, 512
#: Labelled pieces per language that the model is fitted on, and how many of them are landmarks.
SAMPLE, LANDMARKS = 1000, 60
RIDGE = 1e-3
#: Most frequent letters that are told apart; others count by their Unicode block.
LETTERS = 120
UNKNOWN = "und"


def normalised(text: str) -> np.ndarray:
    """Code points of a text in lower case, with one space for every run of
    characters that are no letters, and a space at either end."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letters = is_letter()[np.minimum(codes, len(is_letter()) - 1)]
    return np.where(letters, codes, 32)[letters | np.r_[True, letters[:-1]]]


_LETTER_TABLE: list[np.ndarray] = []


def is_letter() -> np.ndarray:
    if not _LETTER_TABLE:
        _LETTER_TABLE.append(np.fromiter((chr(c).isalpha() for c in range(0x32000)), bool))
    return _LETTER_TABLE[0]


@dataclass
class LanguageModel:
    languages: list[str]
    letters: np.ndarray  # code point -> symbol; 0 is a space
    symbols: int
    column: np.ndarray  # n-gram code -> column of the presence matrix; the last one for n-grams of no landmark
    weights: np.ndarray  # columns x languages

    @classmethod
    def fit(cls, texts: list[str], languages: list[str]) -> LanguageModel:
        """Fit on pieces of text with their languages. Without any, the model
        knows no language."""
        if not texts:
            return cls([], np.zeros(0, np.int32), 0, np.zeros(0, np.int32), np.zeros((0, 0), np.float32))
        names = sorted(set(languages))
        codes = [normalised(t) for t in texts]
        frequent = pd.Series(np.concatenate(codes)).value_counts().drop(32, errors="ignore").index[:LETTERS].to_numpy()
        letters = np.arange(0x32000) >> 8
        blocks = np.unique(np.concatenate(codes) >> 8)
        letters = np.where(np.isin(letters, blocks), np.searchsorted(blocks, letters) + 1 + len(frequent), 0)
        letters[frequent] = np.arange(1, len(frequent) + 1)
        letters[32] = 0
        symbols = 1 + len(frequent) + len(blocks)
        model = cls(names, letters.astype(np.int32), symbols, np.zeros(0, np.int32), np.zeros((0, 0), np.float32))

        wanted = np.array([names.index(x) for x in languages])
        order = np.random.default_rng(0).permutation(len(texts))
        landmarks = np.concatenate([order[wanted[order] == k][:LANDMARKS] for k in range(len(names))])
        grams = np.unique(np.concatenate([np.concatenate(model.grams(codes[i])) for i in landmarks]))
        model.column = np.full(symbols + symbols**2 + symbols**3, len(grams), np.int32)
        model.column[grams] = np.arange(len(grams))

        present = np.concatenate([model.presence(codes[i : i + BATCH]) for i in range(0, len(codes), BATCH)])
        marks = present[landmarks]
        similar, between = present @ marks.T, marks @ marks.T
        targets = np.where(wanted[:, None] == np.arange(len(names)), 1.0, -1.0)
        # As many examples of either side of each scorer count the same.
        share = np.bincount(wanted, minlength=len(names)) / len(wanted)
        balance = np.sqrt(1 / share[wanted])[:, None]
        left = (similar * balance).T @ (similar * balance) + RIDGE * len(texts) * (between + 1e-6 * np.eye(len(marks)))
        model.weights = (marks.T @ np.linalg.solve(left, (similar * balance).T @ (targets * balance))).astype(np.float32)
        return model

    def grams(self, codes: np.ndarray) -> list[np.ndarray]:
        """Codes of the n-grams that start at each place, for each n."""
        n = self.symbols
        one = self.letters[np.minimum(codes, len(self.letters) - 1)]
        two = one[:-1] * n + one[1:]
        return [one, n + two, n + n * n + two[:-1] * n + one[2:]]

    def presence(self, pieces: list[np.ndarray]) -> np.ndarray:
        """Which n-grams of the landmarks each piece has, scaled to unit length."""
        out = np.zeros((len(pieces), self.column.max() + 1), np.float32)
        row = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        for n, grams in enumerate(self.grams(np.concatenate(pieces)), 1):
            inside = row[: len(grams)] == row[n - 1 :]
            out[row[: len(grams)][inside], self.column[grams[inside]]] = 1
        out = out[:, :-1]
        return out / np.sqrt(np.maximum(1, out.sum(axis=1, keepdims=True)))

    def scores(self, pieces: list[np.ndarray]) -> np.ndarray:
        return self.presence(pieces) @ self.weights

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each whole text and a score from 0 to 1."""
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        total = np.zeros((len(texts), len(self.languages)))
        size = np.zeros(len(texts))
        for owners, pieces in _batches(texts):
            lengths = np.array([len(p) for p in pieces], float)
            np.add.at(total, owners, self.scores(pieces) * lengths[:, None])
            np.add.at(size, owners, lengths)
        chances = np.exp(4 * total / np.maximum(1, size)[:, None])
        chances /= chances.sum(axis=1, keepdims=True)
        best = chances.argmax(axis=1)
        known = [t is not None and any(map(str.isalpha, t)) for t in texts]
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
        return names, np.where(known, chances.max(axis=1), 0.0).tolist()


def _batches(texts: list[str | None]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    owners, pieces = [], []
    for i, text in enumerate(texts):
        codes = normalised(text or "")
        count = max(1, round(len(codes) / PIECE))
        for piece in np.array_split(codes, count):
            owners.append(i)
            pieces.append(piece)
            if len(pieces) == BATCH:
                yield owners, pieces
                owners, pieces = [], []
    if pieces:
        yield owners, pieces


def labelled_pieces(docs: DataFrame, id: str, text: str, language: str, sample: int = SAMPLE) -> DataFrame:
    """A piece of text from each of at most ``sample`` documents per language,
    taken at random places of documents taken at random, whatever their size."""
    places = docs.where(F.col(language).isNotNull() & F.col(id).isNotNull()).select(id, language)
    # Of a frequent language, about twice the sample is left to be ranked. There
    # are as few rates as there are scorers in the model.
    rates = places.groupBy(language).agg(F.count(F.lit(1)).alias("in_language"))
    draw = F.xxhash64(F.lit("sample"), id)
    places = places.join(F.broadcast(rates), language).where(F.pmod(draw, "in_language") < 2 * sample)
    first = Window.partitionBy(language).orderBy(draw, id)
    chosen = places.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= sample).select(id, "rank")
    length = F.when(F.col("rank") % 4 == 0, 60).otherwise(PIECE)  # some short ones, as there are short texts
    start = 1 + F.pmod(F.xxhash64(F.lit("place"), id), F.greatest(F.lit(1), F.char_length(text) - length))
    return docs.join(chosen, id).select(F.substring(text, start.cast("int"), length.cast("int")).alias("text"), language)


def fit_languages(docs: DataFrame, id: str, text: str, language: str) -> LanguageModel:
    """Fit a model on a bounded sample of the documents with a language. If there
    are none with letters, the model knows no language, and finds ``und`` for every text."""
    rows = labelled_pieces(docs, id, text, language).where(F.col("text").rlike(r"\p{L}")).collect()
    return LanguageModel.fit([r[0] for r in rows], [r[1] for r in rows])


def predicted(model: LanguageModel, spark: SparkSession) -> Callable[[Column], Column]:
    """A function from a text column to a struct of ``lang_pred`` and ``score``.
    The language of a null text or one without letters is ``und``, with score 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return predict.asNondeterministic()  # so that a filter on it does not run it again


def held_out(id: str) -> Column:
    """Whether a document is kept from learning, to measure accuracy on."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learnt from two thirds of the labelled ones."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out("doc_id")), "doc_id", "text", "lang")
    return docs.select(
        "doc_id", held_out("doc_id").alias("held_out"), predicted(model, spark)(F.col("text")).alias("found")
    ).select("doc_id", "held_out", "found.*")
