"""Similarity join and repeated strings against brute force over all pairs and windows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from litmill.llm import ngram_join
from litmill.llm.ngram_join import bin_keys, similar_documents
from litmill.llm.repeats import cut_repeats, find_repeats, merged


def expected_groups(texts, width, percent):
    sets = []
    for _, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (doc_id, _), g in zip(texts, group):
        least[g] = min(doc_id, least.get(g, doc_id))
    return sorted((doc_id, len(s), least[g]) for (doc_id, _), s, g in zip(texts, sets, group))


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(documents, texts, width, percent):
    got = sorted(tuple(r) for r in similar_documents(documents, width, percent).collect())
    assert got == expected_groups(texts, width, percent)
    assert len({g for _, _, g in got}) < len(got) - 5


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_always_share_a_key(percent):
    random = np.random.default_rng(5)
    for size in [*range(5, 40), 200, 1000, 2500, 9000]:
        a = np.unique(random.integers(0, 2**63, size).astype(np.uint64))
        drop = (100 - percent) * len(a) // 100  # the most that leaves them similar enough
        b = np.sort(random.choice(a, len(a) - drop, replace=False))
        if drop:
            assert np.intersect1d(bin_keys(a, percent), bin_keys(b, percent)).size


@pytest.mark.parametrize("percent", [80, 85])
def test_sketches_part_unlike_sets_and_no_similar_ones(percent):
    random = np.random.default_rng(6)
    sets = []
    for size in [*range(1, 40), 190, 200, 760, 770, 1530, 1540, 6000]:
        a = random.integers(0, 2**64, size, dtype=np.uint64)
        sets += [a, a[: len(a) - (100 - percent) * len(a) // 100]]  # the least that is similar enough
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    label = ngram_join.alike_members(np.array([len(sets[i]) for i in order]), [ngram_join._sketch(sets[i]) for i in order], percent)
    group = dict(zip(order, label))
    assert all(group[i] == group[i + 1] for i in range(0, len(sets), 2))
    assert len({group[i] for i in order if len(sets[i]) > 150}) == 7


def test_no_documents(nothing):
    assert similar_documents(nothing).count() == 0
    assert find_repeats(nothing).count() == 0


def test_repeats_equal_those_of_all_windows(documents, texts):
    seen = Counter(t.encode()[i : i + 200] for _, t in texts for i in range(len(t.encode()) - 199))
    want = {}
    for doc_id, text in texts:
        data = text.encode()
        want[doc_id] = merged([{"start": i, "end": i + 200} for i in range(len(data) - 199) if seen[data[i : i + 200]] > 1])
    got = find_repeats(documents).select("doc_id", "repeats", "key").collect()
    assert len(got) == len(texts) and {r["key"] for r in got} == {"key"}
    assert {r["doc_id"]: merged(r["repeats"]) for r in got} == want
    assert sum(bool(v) for v in want.values()) > 8


def test_strings_shorter_than_the_threshold_are_no_repeats(spark):
    random = np.random.default_rng(8)
    prose = ["".join(map(chr, random.integers(97, 123, 450))) for _ in range(12)]
    rows = [(i, prose[i][:300] + prose[i // 2][300:] + prose[i][:300][::-1]) for i in range(12)]
    found = find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 12 and not any(r["repeats"] for r in found)


def test_cut_keeps_whole_characters_and_all_rows(documents, texts):
    cut = cut_repeats(documents)
    assert cut.columns == documents.columns
    rows = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert rows.keys() == {i for i, _ in texts}
    assert rows[9] == "" and rows[0] is None  # one repeated letter of two bytes; no text


def test_groups_of_many_parts_lose_no_link(spark, monkeypatch):
    """A chain of texts, each near the next only, and copies of one text, compared a few at a time."""
    monkeypatch.setattr(ngram_join, "PART_ROWS", 4)
    words = [f"w{i}" for i in range(400)]
    chain = [" ".join(words[4 * i : 4 * i + 100]) for i in range(40)]
    copies = [" ".join(["c"] * (i % 7) + [f"v{j}" for j in range(100)] + [f"x{i}"]) for i in range(30)]
    texts = chain + copies
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similar_documents(docs).collect()}
    assert got == {i: 0 if i < len(chain) else len(chain) for i in range(len(texts))}
