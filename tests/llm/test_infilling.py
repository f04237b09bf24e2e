"""Fill-in-the-middle examples against SQL, and restored by themselves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from filmlake.llm import infilling
from sql_comparison import compare_with_sql, data_root, duck_for


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_examples_equal_the_statement(spark, scratch_dir, name):
    folder = str(data_root() / name)
    con = duck_for(folder)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    compare_with_sql(infilling.infilling_examples(spark, folder), con, infilling.FILL_IN_MIDDLE_SQL, scratch_dir)


def test_documents_are_restored(spark, documents):
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(["a<P>b", "é😀\n\r日本", "<", "<S", "S><", "x"] * 40)], "doc_id long, text string")
    for docs in (documents.withColumn("fim", F.lit(1)), odd):
        made = infilling.fill_in_middle(docs, "doc_id", "text", unit=r"\S+\s*|\s+", plain_percent=0, suffix_first_percent=50)
        assert set(made.columns) == {*docs.columns, "fim"}
        back = infilling.restored(F.col("fim.text"), F.col("fim.form"))
        rows = made.select("text", "fim.*", back.alias("back")).toDF("text", "output", "form", "n", "prefix", "middle", "back").collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert r.back == (r.text or "")
            assert (r.form == "plain") == (not r.text or "<P>" in r.text) == (r.prefix is None)
        assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(odd.where("false"), "doc_id", "text").isEmpty()


def test_cuts_fall_between_units(spark):
    docs = spark.range(200).selectExpr("id AS doc_id", "repeat('word ', 9) AS text")
    rows = infilling.fill_in_middle(docs, "doc_id", "text", unit="word ").select("fim.*").where("form != 'plain'").collect()
    assert {r.n for r in rows} == {9}
    assert {r.prefix_chars % 5 for r in rows} == {r.middle_chars % 5 for r in rows} == {0}
    assert len({r.prefix_chars for r in rows}) == 10
    with pytest.raises(ValueError, match="markers"):
        infilling.fill_in_middle(docs, "doc_id", "text", markers=("<<", "<a", "b"))
