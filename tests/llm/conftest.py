"""Small made-up documents for the corpus jobs."""

from __future__ import annotations

import random

import pytest

WORDS = "stone river lamp quiet seven harbour green paper window cloud bread north silver road tower glass".split()


@pytest.fixture
def prose():
    """A function that makes up a text of so many words."""
    source = random.Random(7)
    return lambda n: " ".join(source.choice(WORDS) + str(source.randrange(50)) for _ in range(n))


@pytest.fixture
def documents(spark, prose):
    """Made-up documents with odd rows: nulls, empty and long texts, copies,
    repeated rows, and extra columns whose names the jobs use themselves."""
    long = prose(30_000)
    shared = prose(60)
    texts = [None, "", "  \n", "one", prose(90), long, long + " end", f"{prose(20)} {shared} {prose(9)}", f"{shared}\n{prose(50)}"]
    texts += [texts[4]] * 3 + [texts[4].upper(), prose(200), prose(36)]
    rows = [(i, t, "en", f"src{i % 3}", "x", 1, 2) for i, t in enumerate(texts)]
    rows += [rows[4], (None, "no id", None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, block string, id long, hash long")
