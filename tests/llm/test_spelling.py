"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import re
from collections import Counter

from litmill.llm.spelling import spelling_variants, variants


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    rows = {}
    for word, n in counts.items():
        found = sorted((-m, w) for w, m in counts.items() if near(word, w))
        form = found[0] if found and -found[0][0] >= 2 * n else None
        rows[word] = (form and form[1], n, len(found), form and -form[0])
    return rows


def check(got, counts):
    want = expected(counts)
    assert len(got) == len(want)
    for r in got:
        assert (r["form"], r["n"], r["n_near"], r["form_n"]) == want[r["word"]], r
        root = r["word"]
        while want[root][0]:
            root = want[root][0]
        assert r["root"] == root


def test_all_pairs_one_edit_apart_are_found(spark):
    # Made-up words: doubled letters, letters beyond ASCII, edits at both ends, chains and ties.
    counts = {"hello": 40, "helo": 9, "hellos": 4, "helllo": 3, "hallo": 40, "jello": 80, "ello": 2, "aaaa": 7, "aaaaa": 3, "aaa": 14,
              "étude": 5, "etude": 30, "études": 2, "abcd": 1, "bcda": 1, "bcd": 5, "abc": 5, "abxd": 3, "ab": 9, "a": 100, "b": 3, "straße": 1}
    check(variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)).collect(), counts)


def test_words_of_documents(documents, texts):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for _, t in texts]
    found = Counter(w for t in lower for w in re.findall("[a-zÀ-ÿ]+", t))
    counts = {w: n for w, n in found.items() if len(w) >= 3 and n >= 2}
    got = spelling_variants(documents, shortest=3, least=2).collect()
    check(got, counts)
    assert sum(r["n_near"] > 0 for r in got) > 20


def test_odd_rows(spark, nothing):
    assert spelling_variants(nothing).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert spelling_variants(nothing).isEmpty()
    rows = spark.createDataFrame([("word", 1, "x"), ("word", 1, "y"), (None, 5, "z"), ("ward", None, ""), ("wort", 4, "")], "word string, n long, root string")
    assert sorted(tuple(r) for r in variants(rows).collect()) == [("word", "wort", "wort", 2, 1, 4), ("wort", None, "wort", 4, 1, None)]
