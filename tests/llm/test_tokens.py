"""Token counts and ids against the tokenizers' own libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from litmill.llm.byte_bpe import PATTERN, Vocabulary, decoded, encoded, merge_words
from litmill.llm.token_counts import token_counts

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(vocabulary):
    tiktoken = pytest.importorskip("tiktoken")
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def odd_texts():
    r = random.Random(2)
    made = ["".join(r.choice(" \n\tab'sé1.<|>") for _ in range(r.randint(0, 40))) for _ in range(300)]
    return [None, "", "a" * 3000, "it's  IT'S \r\n ok", "<|endoftext|>a<|startoftext|> ΑΣ İ é ², １", *made]


def test_merges_of_many_words(vocabulary, library):
    r = random.Random(1)
    words = ["".join(r.choice("aabbtheings er") for _ in range(r.randint(1, 60))).encode() for _ in range(2000)]
    got = [np.frombuffer(ids, np.int32).tolist() for ids in merge_words([*words, b"a" * 999], vocabulary)]
    assert got == [library._core_bpe.encode_single_piece(w) for w in [*words, b"a" * 999]]


def test_ids_and_round_trip(spark, vocabulary, library):
    rows = spark.createDataFrame(list(enumerate(odd_texts())), "ids long, text string").repartition(3)
    got = encoded(rows, vocabulary).withColumn("bytes", decoded(F.col("ids"), vocabulary)).collect()
    assert len(got) == rows.count()
    for row in got:
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["bytes"]).decode() == (row["text"] or "")


def test_ids_are_checked_by_the_task_that_encodes(spark, vocabulary):
    rows = spark.createDataFrame(list(enumerate(odd_texts())), "id long, text string").repartition(3)
    got = encoded(rows, vocabulary, check=True)
    # A step of its own would need a second Python process for each task.
    assert got._jdf.queryExecution().executedPlan().toString().count("Python") == 0
    assert [r["round_trip"] for r in got.collect()] == [True] * rows.count()
    assert got.drop("round_trip").exceptAll(encoded(rows, vocabulary)).count() == 0


def test_counts(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
    rows = spark.createDataFrame(list(enumerate(odd_texts())), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts(rows, path).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(odd_texts())}


def test_no_documents(nothing, vocabulary):
    assert encoded(nothing, vocabulary).count() == 0
    assert token_counts(nothing, os.path.join(FOLDER, "word_bpe_49k.json")).count() == 0
