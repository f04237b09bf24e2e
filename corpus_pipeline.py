"""From raw documents to token ids for training.

Each stage takes the documents that the one before it has kept, and returns
those that go on, with the same columns; the last returns their ids. Every
stage's result is written to the shared folder, so a lost executor costs at most
a part of the stage at work.

    run(spark, "/data/corpus").write.parquet("/data/training")

reads ``/data/corpus/documents.parquet`` with the columns ``doc_id``, ``text``,
``lang``, ``source`` and any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.byte_pairs import encode_documents, vocabulary_path
from filmlake.llm.exact_duplicates import exact_duplicate_groups
from filmlake.llm.languages import UNKNOWN, fit_languages, predicted
from filmlake.llm.near_duplicates import near_duplicate_groups
from filmlake.llm.source_mix import in_mix_order, mix_sources
from filmlake.llm.tables import corpus_table, staged


def with_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any text in a language: null texts and those with
    no letter. A missing ``lang`` is filled in with the one found. If no document
    has a language to learn from, all with letters stay as they are."""
    model = fit_languages(docs, "doc_id", "text", "lang")
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", predicted(model, spark)(F.col("text")))
    found = found.where(F.col("_found.lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "_found.lang_pred")).drop("_found")


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest id. Rows that
    repeat an id and its text are one document, and stay or go together."""
    content = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    groups = exact_duplicate_groups(docs, "doc_id", "text", content=content)
    dropped = staged(groups.where("NOT kept").select(F.col("doc_id").alias("dropped_id"), "content"), "exact-duplicates")
    same = docs["doc_id"].eqNullSafe(dropped["dropped_id"]) & (content == dropped["content"])
    return docs.join(dropped, same, "left_anti")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of nearly equal documents, keep the one with the smallest id.
    Other texts under a dropped id, or without one, stay."""
    content = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    groups = near_duplicate_groups(docs, "doc_id", "text", shingle=4, max_bits=4, content=content)
    dropped = groups.where("doc_id IS DISTINCT FROM component_id").select(F.col("doc_id").alias("dropped_id"), "content")
    dropped = staged(dropped, "near-duplicates")
    same = docs["doc_id"].eqNullSafe(dropped["dropped_id"]) & (content == dropped["content"])
    return docs.join(dropped, same, "left_anti")


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put all documents in an order that mixes their sources at target weights."""
    return in_mix_order(mix_sources(docs, "doc_id", "source", "text")).select(docs.columns)


def as_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document: its id, source, language and token ids, in order."""
    return encode_documents(docs, "text", vocabulary_path()).select("doc_id", "source", "lang", "token_ids")


STAGES = [
    ("language identification", with_known_language),
    ("exact duplicates", without_exact_duplicates),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_by_source),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
