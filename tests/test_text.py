"""Folding, tokens, slugs and query rewrites against plain-Python statements of the rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from litmill.functions import text

import reference_impl as ref

# Made-up strings covering accents, special letters, combining marks and non-Latin scripts.
SAMPLES = [
    "Ménière disease", "Sjögren syndrome", "Straße", "Ærø Øst", "læge", "naïve café", "Crème brûlée",
    "école", "Ångström", "Δέλτα", "İstanbul", "Kelvin K", "Ⅻ roman", "x²", "ﬁne ligature",
    "tab\tsep", "", "  spaced  ", "UPPER ÉTÉ", "日本語", "emoji 😀 x",
]


def test_fold_matches_unicode_decomposition(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "s string")
    got = [r[0] for r in df.select(text.tokens(text.fold(F.col("s")))).collect()]
    want = [ref.tokens(s) for s in SAMPLES]
    assert got == want


def test_fold_keeps_case_when_asked(spark):
    df = spark.createDataFrame([("Ménière Æsir",)], "s string")
    assert df.select(text.fold(F.col("s"), lower=False)).first()[0] == "Meniere AEsir"


@pytest.mark.parametrize(
    "name,query",
    [
        ("A and/or B disease", "(A or B) disease"),
        ("a or b or c", "(a or b) or c"),
        ("Ménière or Sjögren type", "(Ménière or Sjögren) type"),
        ("early-onset or late-onset ataxia", "(early-onset or late)-onset ataxia"),
        ("x or/and y", "(x or y)"),
    ],
)
def test_vocabulary_query(spark, name, query):
    df = spark.createDataFrame([(name,)], "name string")
    assert df.select(text.vocabulary_query(F.col("name"))).first()[0] == query


def test_slug_collides_on_punctuation(spark):
    qs = ["A/B", "A-B", "(a or b) c ", "Ménière's", "tab\there"]
    df = spark.createDataFrame([(q,) for q in qs], "q string")
    got = [r[0] for r in df.select(text.slug(F.col("q"))).collect()]
    assert got == ["A_B", "A_B", "_a or b_ c", "Ménière_s", "tab_here"]


@pytest.mark.parametrize(
    "query,expression,n",
    [
        ("ataxia with tremor", "ataxia AND tremor", 2),
        ("(a or b) c", "(a AND or AND b) AND c", 4),
        ("Ménière  disease ", "Meniere AND disease", 2),
        ("with", "with", 1),
    ],
)
def test_conjunctive_expression(spark, query, expression, n):
    df = spark.createDataFrame([(query,)], "query string")
    p = text.conjunctive_pieces(F.col("query"))
    row = df.select(F.array_join(p, " AND "), F.size(p)).first()
    assert (row[0], row[1]) == (expression, n)


def test_trim_ws(spark):
    df = spark.createDataFrame([(" 123\r",), ("\t\n",), ("1 2",)], "s string")
    assert [r[0] for r in df.select(text.trim_ws(F.col("s"))).collect()] == ["123", "", "1 2"]
