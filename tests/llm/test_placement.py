"""Shards, source mix, conversations and quality."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from litmill.llm import classifier, conversations, fingerprints, mixing, quality_rules
from litmill.llm.numbering import numbered
from litmill.llm.sharding import Tree, shard_of


def test_shards_move_only_where_weights_change(spark):
    tree = Tree.even(2, 2, 3)
    heavier = Tree((((1.0, 1.0, 1.0), (1.0, 1.0, 1.0)), ((1.0, 1.0, 1.0), (1.0, 1.0, 3.0))))
    key = F.col("id")
    rows = spark.range(20_000).select(*(shard_of(key, t).alias(n) for t, n in (
        (tree, "now"), (tree.grown(), "one"), (tree.grown().grown(), "two"), (heavier, "heavier")))).collect()
    sizes = Counter(r["now"] for r in rows)
    assert len(sizes) == 12 and max(sizes.values()) < 1.2 * min(sizes.values())
    assert all(r["one"] in (r["now"], 12) and r["two"] in (r["one"], 13) for r in rows)
    # Rows of the first region stay or leave it; within it none moves.
    assert all(r["heavier"] == r["now"] or r["heavier"] >= 6 for r in rows)
    assert sum(r["heavier"] == 11 for r in rows) > 2.5 * sum(r["now"] == 11 for r in rows) * 12 / 14


def test_numbers_have_no_gap(spark):
    rows = spark.range(5000).withColumn("of", F.when(F.col("id") % 3 > 0, "hot").otherwise((F.col("id") % 4).cast("string")))
    seen: dict[str, list[int]] = {}
    for row in numbered(rows, "of", [F.col("id")], "n").collect():
        seen.setdefault(row["of"], []).append(row["n"])
    assert all(sorted(v) == list(range(len(v))) for v in seen.values())


@pytest.mark.parametrize("weights", [
    {"a": 50, "b": 30.5, "c": 1, "d": 0.01, "e": 18},
    {"big": 9.5} | {f"s{i}": 1 + i / 977 for i in range(19)},
    {f"s{i}": 1 + i**0.5 for i in range(1200)},
])
def test_no_source_is_a_block_away_from_its_exact_weight(spark, weights):
    total, n = sum(weights.values()), 200_000
    names = sorted(weights)
    sizes = [int(n * weights[s] / total) + 20 for s in names]
    ends = np.cumsum(sizes)
    table = spark.createDataFrame(pa.table({"doc_id": np.arange(ends[-1]), "source": np.repeat(names, sizes)}))
    got = mixing.mixed(table, weights).select("source", "slot", "place").toArrow().to_pandas().sort_values(["slot", "place"])
    assert len(got) == ends[-1] and not got.duplicated(["slot", "place"]).any()
    for name in names[:40]:
        off = np.cumsum(got["source"].to_numpy() == name)[:n] - np.arange(1, n + 1) * weights[name] / total
        assert np.abs(off).max() < 16


def test_mix_keeps_every_row(documents, nothing):
    counts = mixing.source_counts(documents)
    rows = mixing.mixed(documents, counts, block_rows=2).collect()
    assert len(rows) == documents.count() == len({(r["slot"], r["place"]) for r in rows})
    assert mixing.source_counts(nothing) == {}


def test_longest_logs(spark):
    # Conversations made up for this test: 2 continues 1, 3 equals 2, 4 differs in its first role.
    made = {1: ["hi", "yes"], 2: ["hi", "yes", None], 3: ["hi", "yes", None], 4: ["hi"], 5: ["<|end|>"]}
    rows = [(c, i, "user" if c != 4 else "system", t) for c, texts in made.items() for i, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[0], (None, 0, "user", "hi")], "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r["text"] for r in conversations.rendered(conversations.longest_logs(table)).collect()}
    assert got == {
        2: "<|user|>\nhi\n<|end|>\n<|user|>\nyes\n<|end|>\n<|user|>\n\n<|end|>\n",
        4: "<|system|>\nhi\n<|end|>\n",
        5: "<|user|>\n< |end|>\n<|end|>\n",
    }


def test_null_roles_and_texts_are_values(spark):
    # Turns made up for this test.
    turns = [(None, "user"), ("user", None), (None, None), ("", ""), ("user", "")]
    table = spark.createDataFrame([(i, 0, *t) for i, t in enumerate(turns)], "conv_id long, turn int, role string, text string")
    assert sorted(r["conv_id"] for r in conversations.longest_logs(table).collect()) == list(range(len(turns)))


def test_repeated_words(spark):
    texts = ["a b c d e f g h i " * 2, "a " * 9, "a b c d e f g h", "", "q a b c d e f g h r a b c d e f g h s"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    got = rows.select(quality_rules.repeated_words(quality_rules.words_of(F.col("text")))).collect()
    assert [r[0] for r in got] == [18, 9, 0, 0, 16]


def noisy(spark):
    """Clean and noisy texts, made up for this test."""
    rows = [(i, " ".join(f"w{(i + k * k) % 89}rd{'###' if i % 4 == 0 else ''}" for k in range(1, 60)), int(i % 4 != 0)) for i in range(400)]
    return spark.createDataFrame([*rows, (400, None, None), (401, "", None)], "doc_id long, text string, quality int")


def test_rules_drop_noise(spark, nothing):
    table = noisy(spark)
    kept = quality_rules.judged(table.drop("quality"), table.filter("quality = 1").select("doc_id")).filter("quality.kept")
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(400) if i % 4}
    assert quality_rules.judged(nothing, nothing).count() == 0


@pytest.mark.parametrize("mark", ["***{}{}", "{}***{}"])
def test_noise_counts_anywhere_in_a_word(spark, mark):
    # Made up for this test: marks at the start or in the middle of every word of each fourth text.
    rows = [(i, " ".join((mark if i % 4 == 0 else "{}{}").format(f"w{(i + k * k) % 89}", "rd") for k in range(1, 60))) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = quality_rules.judged(table, table.filter("doc_id % 4 > 0").select("doc_id")).filter("quality.kept")
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(400) if i % 4}


def test_classifier_on_held_out_rows(spark, nothing):
    table = noisy(spark)
    model = classifier.train(classifier.training_rows(table, table.filter("doc_id % 3 != 1").select("doc_id", "quality"), "quality"))
    scores = {r["doc_id"]: r["score"] for r in classifier.scored(table, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 != 0) for i in range(1, 400, 3))
    assert 0 <= scores[400] == scores[401] <= 1
    weights, bias = classifier.train(nothing.selectExpr("text", "cast(1 as int) label"))
    assert not weights.any() and bias == 0


def test_fingerprints(documents, texts):
    frame = documents.select("doc_id", "text", fingerprints.fingerprint(F.col("text")).alias("own"),
                             fingerprints.fingerprint(F.concat(F.lit("moved by a few words "), "text")).alias("moved"))
    rows = frame.withColumn("like", fingerprints.likeness(F.col("own"), F.col("moved"))).collect()
    prints: dict[str, bytes] = {}
    for row in rows:
        assert prints.setdefault(row["text"] or "", row["own"]) == row["own"]
        if len(row["text"] or "") > 2000:
            assert row["like"] > 0.8
    near, other = (next(r for r in rows if r["doc_id"] == i) for i in (14, 45))
    assert fingerprints.likenesses_of(*(__import__("pyarrow").array([bytes(r["own"])]) for r in (near, other)))[0].as_py() < 0.3


@pytest.mark.parametrize("most", [quality_rules.BROADCAST_IDS, 0])
def test_every_trusted_document_counts(spark, monkeypatch, most):
    monkeypatch.setattr(quality_rules, "BROADCAST_IDS", most)
    trusted = spark.range(300_000).withColumnRenamed("id", "doc_id")
    documents = trusted.filter("doc_id % 1000 = 0").withColumn("text", F.lit("one two three"))
    # All of the corpus is trusted, so no n-gram tells the two apart.
    assert max(map(abs, quality_rules.log_ratios(documents, trusted))) < 1e-9
