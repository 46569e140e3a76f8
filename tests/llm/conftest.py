"""Small document tables made up for the tests, with odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row long"


def make_texts() -> list[str | None]:
    """Invented prose: copies, near copies, shared passages, blank, tiny and long texts."""
    r = random.Random(3)
    words = ["".join(r.choice("abdeiklnorstu") for _ in range(r.randint(2, 8))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(r.choice(words) for _ in range(n))

    passage, base = prose(60), prose(150).split(" ")
    texts: list[str | None] = [None, "", " \n\t ", "one", "One", "two words", "a b c d e f g", "a b c d e f g h", "x" * 700, "é" * 300]
    texts += [prose(40)] * 3
    for _ in range(12):
        near = list(base)
        for _ in range(r.randint(1, 3)):
            near[r.randrange(len(near))] = r.choice(words)
        texts.append(" ".join(near))
    texts += [f"{prose(r.randint(5, 60))} {passage}\n{prose(r.randint(5, 60))}" for _ in range(8)]
    texts += [prose(r.randint(1, 120)) for _ in range(25)] + [prose(9000), "Zürich\r\n" + "na " * 90]
    return texts


@pytest.fixture(scope="session")
def documents(spark):
    """Documents with a hot source, a row that is there twice, and columns that operators use names of."""
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3 if i % 2 else 0}", len(t or ""), "key", -i) for i, t in enumerate(make_texts())]
    return spark.createDataFrame([*rows, rows[12]], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def texts(documents):
    return [(r["doc_id"], r["text"] or "") for r in documents.select("doc_id", "text").collect()]
