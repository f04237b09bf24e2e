"""Documents turned into fill-in-the-middle examples.

A text is cut at two random places, and its prefix, middle and suffix are put in
an order in which the middle comes last. A model that reads from left to right
then learns to write what stands between two given parts.

The text is matched once as a repetition of one unit, by default a character. The
match remembers every repetition, so its ends give the number of units and the
places of both cuts.

Scale: one pass over the rows without a shuffle. Cuts depend on a document's id
alone, so a task that runs again gives the same result. A worker holds the ends of
one text at a time, some 110 bytes for each unit.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.tables import corpus_table

#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

#: The same result in DuckDB's dialect, for one character as unit.
FILL_IN_MIDDLE_SQL = """
WITH draws AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n,
           [('0x' || substr(sha256('1:' || doc_id), 8 * k + 1, 8))::BIGINT FOR k IN range(4)] AS h
    FROM documents
), cuts AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           CASE WHEN n = 0 OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM draws
), parts AS (
    SELECT *, substr(text, 1, a) AS prefix, substr(text, a + 1, b - a) AS middle, substr(text, b + 1) AS suffix
    FROM cuts
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN a END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN b - a END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text
                        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
"""


def cut_places(unit: str):
    """A function of a text and two numbers: the number of units, and the
    characters before either of the cuts that the numbers choose."""
    repeated = regex.compile(f"({unit})*", regex.DOTALL)

    @F.pandas_udf("n long, first int, second int")
    def places(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
        found = []
        for text, *draws in zip(texts, one, other, strict=True):
            match = repeated.fullmatch(text)
            if match is None:
                raise ValueError(f"a text is not made up of units {unit!r}")
            ends = [0, *match.ends(1)] if text else [0]
            found.append((len(ends) - 1, *sorted(ends[d % len(ends)] for d in draws)))
        return pd.DataFrame(found, columns=["n", "first", "second"])

    return places.asNondeterministic()  # so that it runs once, however often its result is used


def fill_in_middle(
    docs: DataFrame,
    id: str,
    text: str,
    *,
    unit: str = ".",
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    markers: tuple[str, str, str] = MARKERS,
) -> DataFrame:
    """``docs`` with ``fim``, which replaces any such column: ``text``, ``form``,
    the number ``n`` of units, and ``prefix_chars`` and ``middle_chars``.

    ``unit`` is a pattern of which every text must be a repetition. The form is
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) for some percent of
    these, or ``plain``: the text as it is, without lengths. Plain are some percent
    of all, empty texts, and those that contain a marker, as they could not be told
    apart. Null texts count as empty, and null ids as one id. Rows that repeat an id
    are drawn alike."""
    if any(m[:1] in other[1:] for m in markers for other in markers) or len({*markers, ""}) < 4:
        raise ValueError("markers must differ, and none may hold the first character of one further on")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))).cast("binary"), 256)
    one, other, plain, order = (F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4))
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = F.greatest(*(F.contains(whole, F.lit(m)) for m in markers))
    form = (
        F.when((whole == "") | marked | (plain % 100 >= 100 - plain_percent), PLAIN)
        .when(order % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    drawn = F.struct(cut_places(unit)(whole, one, other).alias("cut"), form.alias("form"), whole.alias("text"))
    drawn = docs.withColumn("fim", drawn)
    whole, form, first, second = (F.col(f"fim.{c}") for c in ("text", "form", "cut.first", "cut.second"))
    prefix, middle = F.substring(whole, F.lit(1), first), F.substring(whole, first + 1, second - first)
    suffix = F.substring(whole, second + 1, F.char_length(whole))
    before_prefix, before_suffix, before_middle = map(F.lit, markers)
    output = (
        F.when(form == PLAIN, whole)
        .when(form == PREFIX_FIRST, F.concat(before_prefix, prefix, before_suffix, suffix, before_middle, middle))
        .otherwise(F.concat(before_suffix, suffix, before_prefix, prefix, before_middle, middle))
    )
    chars = {"prefix_chars": first, "middle_chars": second - first}
    chars = [F.when(form != PLAIN, c.cast("long")).alias(name) for name, c in chars.items()]
    return drawn.withColumn("fim", F.struct(output.alias("text"), form.alias("form"), F.col("fim.cut.n").alias("n"), *chars))


def restored(text: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The document that an example was made from."""
    parts = F.split(text, "|".join(rf"\Q{m}\E" for m in markers), -1)
    return (
        F.when(form == PLAIN, text)
        .when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Form and lengths of the examples from all documents, and digests of their
    text and of the document restored from it."""
    docs = fill_in_middle(corpus_table(spark, folder, "documents").select("doc_id", "text"), "doc_id", "text")
    digests = {"output": F.col("fim.text"), "restored": restored(F.col("fim.text"), F.col("fim.form"))}
    return docs.select(
        "doc_id",
        *(f"fim.{c}" for c in ("n", "form", "prefix_chars", "middle_chars")),
        *(F.sha2(c.cast("binary"), 256).alias(f"{name}_sha256") for name, c in digests.items()),
    )
