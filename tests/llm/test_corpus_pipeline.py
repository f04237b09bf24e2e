"""All stages of the corpus pipeline over documents with odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline(spark, documents, scratch_dir):
    columns = ["doc_id", "text", "lang", "source"]
    documents.select(columns).write.parquet(f"{scratch_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, scratch_dir)
    assert result.columns == ["doc_id", "source", "lang", "token_ids"]
    kept = [r.doc_id for r in result.collect()]
    assert not {0, 1, 2} & set(kept)  # no letters
    assert len({4, 9, 10, 11, 12} & set(kept)) == 1
    assert {3, 7, 8, 13, 14, None} <= set(kept)


def test_stages_keep_columns(spark, documents):
    docs = documents.select("doc_id", "text", "lang", "source")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns
        assert stage(spark, docs.where("false"), "").isEmpty()


def test_near_duplicates_drop_only_their_own_text(spark, prose):
    copied, other, third = prose(80), prose(80), prose(80)
    rows = [(1, copied), (None, copied), (None, other), (2, copied), (2, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert {tuple(r) for r in kept} == {(1, copied), (None, other), (2, third)}
