"""Token totals by source, language and tokenizer version, kept by deltas.

A ledger is a folder of committed batches. A batch holds what it adds to the
totals of each group: documents and tokens inserted less those deleted, where a
revised count is a deletion of the old and an insertion of the new. Totals are
the sum over all batches, so no batch reads the documents of earlier ones.

A batch counts once, however often it is committed: it is a table of its own,
of which readers see one complete version, so a run that stopped halfway or was
repeated adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.byte_pairs import token_count, vocabulary_path
from filmlake.llm.tables import corpus_table
from filmlake.sources.fs import list_dirs, shared_dir
from filmlake.sources.tables import current_version, write_table

GROUP = ["source", "lang", "tokenizer"]
DELTA = "source string, lang string, tokenizer string, documents long, tokens long"


def counted(docs: DataFrame, text: str, tokenizer: str, path: str) -> DataFrame:
    """``docs`` with ``tokenizer``, the name of its version, and ``n_tokens``, the
    token count of the whole text; 0 for a null or empty one."""
    tokens = token_count(F.col(text), docs.sparkSession, path)
    return docs.withColumns({"tokenizer": F.lit(tokenizer), "n_tokens": tokens})


def signed_changes(before: DataFrame, after: DataFrame, id: str) -> DataFrame:
    """What turns the counted documents ``before`` into ``after``: rows of the
    group columns, ``n_tokens`` and ``sign``, -1 for each row that is gone or has
    another group or count, and 1 for each that is new or has changed.

    Rows are compared as they are, repeated ones by their number, so the result
    is right for repeated and null ids too."""
    columns = [id, *GROUP, "n_tokens"]
    both = before.select(*columns, F.lit(-1).alias("sign")).unionByName(after.select(*columns, F.lit(1).alias("sign")))
    net = both.groupBy(columns).agg(F.sum("sign").alias("sign"))
    return net.where("sign != 0").select(*GROUP, "n_tokens", "sign")


def commit_batch(spark: SparkSession, ledger: str, batch: str, changes: DataFrame) -> bool:
    """Add a batch of signed changes to the ledger, unless one of that name is
    committed already. Tells whether it was new.

    ``changes`` has the group columns, ``n_tokens`` and ``sign``; a null count is
    0, a null sign 1, and other columns are ignored. ``batch`` is a folder name."""
    if current_version(spark, ledger, batch):
        return False
    sign = F.coalesce("sign", F.lit(1)).cast("long")
    tokens = sign * F.coalesce("n_tokens", F.lit(0))
    delta = changes.groupBy(GROUP).agg(F.sum(sign).alias("documents"), F.sum(tokens).alias("tokens"))
    write_table(delta, ledger, batch)
    return True


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """``documents`` and ``tokens`` of every group over all committed batches.
    Groups that have come down to nothing are left out."""
    batches = [v for b in list_dirs(spark, ledger) if (v := current_version(spark, ledger, b))]
    deltas = spark.read.schema(DELTA).parquet(*batches) if batches else spark.createDataFrame([], DELTA)
    sums = deltas.groupBy(GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents != 0 OR tokens != 0")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents, committed as the first batch of a ledger."""
    docs = corpus_table(spark, folder, "documents").select("source", "lang", "text")
    ledger = f"{shared_dir(spark)}/token-ledger-{uuid.uuid4().hex}"
    new = counted(docs, "text", "byte_bpe_50k", vocabulary_path()).withColumn("sign", F.lit(1))
    commit_batch(spark, ledger, "documents", new)
    return totals(spark, ledger)
