"""Stages of the corpus pipeline, one after another."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, n_chars long"


def prose(seed: int, words: int = 120) -> str:
    """Invented words, made up for the tests."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abdeiklnorstu") for _ in range(r.randint(2, 8))) for _ in range(words))


def test_one_row_of_repeated_documents_keeps_its_text(spark):
    # Made up: loaded twice, a copy without id, copies without any id, one id for two texts, a near copy.
    made = [(1, prose(1)), (1, prose(1)), (None, prose(1)), (None, prose(2)), (None, prose(2)), (3, prose(3)), (3, prose(4)),
            (6, prose(5)), (5, prose(5) + " end")]
    docs = spark.createDataFrame([(i, t, "s", len(t)) for i, t in made], SCHEMA).repartition(4)
    distinct = corpus_pipeline.keep_distinct(spark, docs, "")
    cut = corpus_pipeline.cut_passages(spark, distinct, "")
    want = [(1, prose(1)), (None, prose(2)), (3, prose(3)), (3, prose(4)), (5, prose(5) + " end")]
    assert sorted(((r["doc_id"], r["text"]) for r in cut.collect()), key=str) == sorted(want, key=str)
    assert cut.columns == docs.columns


def test_tokens_keep_the_source_mix_when_files_are_read_in_another_order(spark, tmp_path):
    rows = [(i, f"text {i}", "large" if i % 5 else "small", 8) for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    # Sorted by id within each source, as if files had come in another order.
    ids = corpus_pipeline.to_tokens(spark, mixed.orderBy("source", "doc_id"), "")
    ids.write.parquet(str(tmp_path / "ids"))
    got = spark.read.parquet(str(tmp_path / "ids")).orderBy("position").collect()
    assert len(got) == len({r["position"] for r in got}) == 3000 and all(r["round_trip"] for r in got)
    # The weights are the roots of 2400 and 600, so a third is of the small source until that one runs out.
    small = 0
    for n, row in enumerate(got[:1700], 1):
        small += row["source"] == "small"
        assert abs(small - n / 3) < 16
    assert [r["doc_id"] for r in ids.collect()] == [r["doc_id"] for r in got]
