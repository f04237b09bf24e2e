"""Token ids, token totals, languages and source mixing."""

from __future__ import annotations

import os
import random
from collections import Counter
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from filmlake.llm import byte_pairs, languages, source_mix, token_counts


def test_ids_equal_those_of_the_public_library():
    path = byte_pairs.vocabulary_path()
    with open(path, encoding="utf-8") as file:
        own = byte_pairs.loaded(file.read())
    library = Tokenizer.from_file(path)
    parts = ["'s", "'", " ", "  ", "\n", "\t", " ", "　", "a", "The", "don't", "12", "?!", "é", "日本", "😀", "<|endoftext|>", "\r\n", "\x1c", "qj", "_", "\x00", "'LL", "..."]
    source = random.Random(5)
    texts = ["".join(source.choices(parts, k=source.randrange(15))) for _ in range(3000)] + ["ab" * 5000, "x" * 300]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert own.decode(ids.tolist()) == text
    for ids in ([300, 120, 255, 188, 50256], [164, 165, 166], [99_999]):
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_ids_are_written_as_numbers_with_commas():
    with open(byte_pairs.vocabulary_path(), encoding="utf-8") as file:
        own = byte_pairs.loaded(file.read())
    for ids in own.encode(["", "a", "One, two; 33!"]):
        assert own.written(ids).decode() == ",".join(map(str, ids.tolist()))


def test_encoding_keeps_rows(documents):
    encoded = byte_pairs.encode_documents(documents, "text", byte_pairs.vocabulary_path())
    assert encoded.columns == [*documents.columns, "token_ids"]
    rows = encoded.withColumn("back", byte_pairs.decoded(F.col("token_ids"), documents.sparkSession, byte_pairs.vocabulary_path()))
    assert all(r.back == (r.text or "") for r in rows.collect())


def test_ledger_counts_each_batch_once(spark, documents, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    before = token_counts.counted(documents, "text", "v1", path)
    after = token_counts.counted(
        documents.where("doc_id != 13 OR doc_id IS NULL").withColumn("text", F.when(F.col("doc_id") == 3, "one two three").otherwise(F.col("text"))), "text", "v1", path
    )
    empty = before.where("false")
    assert token_counts.totals(spark, scratch_dir).isEmpty()
    assert token_counts.commit_batch(spark, scratch_dir, "first", token_counts.signed_changes(empty, before, "doc_id"))
    changes = token_counts.signed_changes(before, after, "doc_id")
    assert changes.count() == 3  # one row gone, one replaced
    assert token_counts.commit_batch(spark, scratch_dir, "second", changes)
    assert not token_counts.commit_batch(spark, scratch_dir, "second", changes)
    want = after.groupBy("source", "lang", "tokenizer").agg(F.count(F.lit(1)), F.sum("n_tokens"))
    assert sorted(map(tuple, token_counts.totals(spark, scratch_dir).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_languages_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = languages.document_languages(spark, sf001).join(docs, "doc_id").where("held_out AND lang IS NOT NULL")
    right, count = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1))).first()
    assert right > 0.98 * count


def test_language_of_odd_texts():
    texts = ["the old man and the sea was there", "der alte mann und das meer war nicht da"] * 20
    model = languages.LanguageModel.fit(texts, ["en", "de"] * 20)
    names, scores = model.predict([None, "", "12 !?", "und der mann", "the man was", "the " * 50_000, "日本"])
    assert names[:6] == ["und", "und", "und", "de", "en", "en"]
    assert names[6] in ("de", "en")
    assert all(0 <= s <= 1 for s in scores)


def test_languages_without_labels(spark, documents, scratch_dir):
    for name, docs in {"unlabelled": documents.withColumn("lang", F.lit(None).cast("string")), "none": documents.where("false")}.items():
        docs.write.parquet(f"{scratch_dir}/{name}/documents.parquet")
        found = languages.document_languages(spark, f"{scratch_dir}/{name}").collect()
        assert len(found) == docs.count()
        assert {(r.lang_pred, r.score) for r in found} <= {("und", 0.0)}


def test_kernel_of_an_explicit_matrix():
    """Scores equal ridge regression on a kernel matrix worked out pair by pair."""
    source = random.Random(1)
    texts = [" ".join(source.choices(words, k=12)) for words in (["the", "man", "sea", "was"], ["der", "mann", "meer", "war"]) for _ in range(12)]
    model = languages.LanguageModel.fit(texts, ["en"] * 12 + ["de"] * 12)

    def grams(text):
        text = f" {text} "
        return {text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)}

    sets = [grams(t) for t in texts]  # every text is a landmark
    kernel = np.array([[len(a & b) / (len(a) * len(b)) ** 0.5 for b in sets] for a in sets])
    targets = np.array([[-1.0, 1.0]] * 12 + [[1.0, -1.0]] * 12)
    left = kernel.T @ kernel * 2 + languages.RIDGE * 24 * (kernel + 1e-6 * np.eye(24))
    want = kernel @ np.linalg.solve(left, kernel.T @ targets * 2)
    assert np.allclose(model.scores([languages.normalised(t) for t in texts]), want, atol=1e-3)


def test_schedule_keeps_release_times_and_deadlines():
    for weights in ([1], [5, 3, 2], [0.7, *[0.01] * 30], [1] * 900, [199, *[1] * 199], [9.5, *[3] * 19]):
        shares = [Fraction(w) / sum(map(Fraction, weights)) for w in weights]
        blocks = [int(5000 * w) for w in shares]
        steps = list(source_mix.earliest_deadline_first(blocks, weights))
        assert sorted((i, k) for i, k, _ in steps) == [(i, k) for i, n in enumerate(blocks) for k in range(n)]
        assert len({slot for _, _, slot in steps}) == len(steps)
        for i, k, slot in steps:
            assert k / shares[i] - 1 < slot < (k + 1) / shares[i] + Fraction(1, 1000)


def test_every_source_has_its_own_weight(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "concat('s', id % 400) AS source", "repeat('x', 100) AS text")
    order = source_mix.in_mix_order(source_mix.mix_sources(docs, "doc_id", "source", "text", block_chars=100)).collect()
    for n in (400, 2000, 3600):  # equal sources advance alike
        counts = Counter(r.source for r in order[:n])
        assert len(counts) == 400
        assert max(counts.values()) - min(counts.values()) <= 1


def test_mix_meets_its_weights(spark):
    sizes = {"a": 3000, "b": 600, None: 50}
    rows = [(i, s, "x" * 100) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = source_mix.mix_sources(docs, "doc_id", "source", "text", weights={"a": 3, "b": 1}, block_chars=1000)
    order = [r.source for r in source_mix.in_mix_order(mixed).collect()]
    assert len(order) == len(rows)
    for n in (500, 1000, 2000):  # ten documents in a block, one slot for the rest
        assert abs(order[:n].count("a") - 0.75 * n) <= 30
    assert source_mix.mix_sources(docs.where("false"), "doc_id", "source", "text").isEmpty()


def test_mix_keeps_columns_of_any_name(spark):
    names = ["_g", "_r", "_before", "_slots", "_size", "_range", "_source", "_block", "c0", "mix_slot"]
    docs = spark.range(20).selectExpr("id AS doc_id", "'s' AS source", "'text' AS text", *(f"id + {i} AS {n}" for i, n in enumerate(names)))
    mixed = source_mix.mix_sources(docs, "doc_id", "source", "text")
    assert set(mixed.columns) == {*docs.columns, "mix_group", "mix_key"}
    assert mixed.drop("mix_slot", "mix_group", "mix_key").exceptAll(docs.drop("mix_slot")).isEmpty()
