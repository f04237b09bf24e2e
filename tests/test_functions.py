"""Column expressions on odd values."""

from __future__ import annotations

import pytest

from filmlake.functions import (
    NULL_TOKENS,
    decade_of,
    mask_outside,
    movie_label,
    null_if_token,
    parse_number,
    parse_whole_number,
    weighted_score,
)


def one_column(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


@pytest.mark.parametrize(
    "text, whole, number",
    [
        ("1999", 1999, 1999.0),
        ("1999.0", 1999, 1999.0),
        ("1999.5", None, 1999.5),
        ("20O5", None, None),
        ("19xx", None, None),
        ("TBA", None, None),
        ("\\N", None, None),
        ("NA", None, None),
        ("", None, None),
        ("-5", -5, -5.0),
        ("120.5", None, 120.5),
        ("90min", None, None),
        ("NaN min", None, None),
        ("NaN", None, None),
        (None, None, None),
    ],
)
def test_number_parsing(spark, text, whole, number):
    row = one_column(spark, [text]).select(
        parse_whole_number("x").alias("w"), parse_number("x").alias("n")
    ).first()
    assert (row["w"], row["n"]) == (whole, number)


def test_null_tokens_match_exactly(spark):
    values = list(NULL_TOKENS) + [" NA", "na", "Drama", "N/A "]
    got = [r[0] for r in one_column(spark, values).select(null_if_token("x")).collect()]
    assert got[: len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert got[len(NULL_TOKENS):] == [" NA", "na", "Drama", "N/A "]


def test_runtime_mask_decade_score_label(spark):
    df = spark.createDataFrame(
        [(99.0, 1999, 8.0, 99999, "Alpha"), (300.0, None, None, None, None), (301.0, 2000, 5.0, 0, "B")],
        "rt double, y bigint, r double, v bigint, t string",
    )
    rows = df.select(
        mask_outside("rt", 100, 300).alias("rt"),
        decade_of("y").alias("d"),
        weighted_score("r", "v").alias("s"),
        movie_label("t", "y").alias("label"),
    ).collect()
    assert [r["rt"] for r in rows] == [None, 300.0, None]
    assert [r["d"] for r in rows] == [1990, None, 2000]
    assert rows[0]["s"] == pytest.approx(40.0) and rows[1]["s"] is None and rows[2]["s"] == 0.0
    assert [r["label"] for r in rows] == ["Alpha (1999)", "Untitled (?)", "B (2000)"]


def test_only_decimal_numbers_parse(spark):
    texts = ["1999", " 12.5 ", "1e3", "-.5", "1999.0", "90d", "1999f", "0x1p4", "NAN", "Infinity", "", "\\N", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number("t")).collect()
    assert [r[0] for r in rows] == [1999.0, 12.5, 1000.0, -0.5, 1999.0] + [None] * 8
