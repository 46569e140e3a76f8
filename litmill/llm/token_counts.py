"""Token counts of documents, from the number of pieces of each distinct pre-token.

A tokenizer cuts each pre-token by itself, so its number of pieces is the same
wherever it stands.  Each distinct pre-token is cut once, and a document's count
is the sum over its pre-tokens of frequency times pieces; no ids are made.

Frequencies of common pre-tokens meet their piece counts in memory, in the task
that reads the text.  Only the rare rest is shuffled for the join.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmill.llm.arrays import slices
from litmill.llm.common_words import common_words
from litmill.session import stored

# Pre-tokens whose piece counts every task holds.
COMMON = 150_000
# Pre-tokens that are looked up at once.
BATCH_WORDS = 1000
# Chunks of text that a task remembers the pre-tokens of, about, and the longest of them.
MEMORY_CHUNKS = 100_000
MEMORY_LETTERS = 100


class PreTokenizer:
    """Cuts texts as the tokenizer in a file does before it looks up pieces."""

    def __init__(self, path: str, definition: str):
        self.path, self.definition = path, definition
        self._open()

    def _open(self) -> None:
        import json

        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(self.definition)
        settings = json.loads(self.definition)
        special = [t["content"] for t in settings["added_tokens"] if t["special"]]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        steps = settings["pre_tokenizer"].get("pretokenizers", [settings["pre_tokenizer"]])
        split = steps[0]
        if split["type"] != "Split" or split["behavior"] != "Removed" or not split["invert"]:
            raise ValueError("the tokenizer must take its pre-tokens from a pattern")
        self.words = regex.compile(split["pattern"]["Regex"])

    def __reduce__(self):
        return PreTokenizer, (self.path, self.definition)

    def normal(self, text: str) -> str:
        """The text as the tokenizer normalises it."""
        return text.lower() if text.isascii() else self.tokenizer.normalizer.normalize_str(text)

    def chunks(self, text: str) -> list[str]:
        """``text`` without special strings, cut at spaces and line ends, which no pre-token crosses."""
        return [c for part in self.special.split(text) for c in part.replace("\n", " ").split(" ")]

    def cut(self, text: str) -> list[str]:
        """All pre-tokens of ``text``; special strings are not among them."""
        return [w for part in self.special.split(text) for w in self.words.findall(self.normal(part))]

    def pieces(self, words: list[str]) -> list[int]:
        """The number of pieces of each pre-token."""
        parts = (words[at : at + BATCH_WORDS] for at in range(0, len(words), BATCH_WORDS))
        return [len(e.ids) for part in parts for e in self.tokenizer.encode_batch(part, add_special_tokens=False)]


def _pieces(words: DataFrame, cutter: PreTokenizer) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core; more threads would only hold more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.array(cutter.pieces(batch.column("word").to_pylist()), pa.int64())], names=["word", "pieces"]
            )

    return words.mapInArrow(count, "word string, pieces long")


def token_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for the tokenizer file at path ``tokenizer``.

    No begin or end tokens are counted.  A special string inside a text counts
    as its one token.  Null and empty texts have no tokens; every row, repeated
    ones too, gives one row.
    """
    with open(tokenizer, encoding="utf-8") as file:
        cutter = PreTokenizer(tokenizer, file.read())
    spark = documents.sparkSession
    common = _pieces(common_words(documents, cutter.cut, COMMON), cutter).toArrow()
    known = spark.sparkContext.broadcast(dict(zip(common.column("word").to_pylist(), common.column("pieces").to_pylist())))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        have = known.value
        # Pieces of the common pre-tokens in a chunk, and its other pre-tokens.
        cut: dict[str, tuple[int, list[str]]] = {}
        # In slices, so that what is held for the rare pre-tokens stays small too.
        for part in (p for batch in batches for p in slices(batch)):
            if len(cut) > MEMORY_CHUNKS:
                cut.clear()
            sizes, sums, words, times, lengths = [], [], [], [], []
            for text in part.column("text").to_pylist():
                text = text or ""
                total, rare = len(cutter.special.findall(text)), Counter()
                for chunk, n in Counter(cutter.chunks(text)).items():
                    known_chunk = cut.get(chunk)
                    if known_chunk is None:
                        found = cutter.cut(chunk)
                        known_chunk = (sum(have.get(w, 0) for w in found), [w for w in found if w not in have])
                        if len(chunk) <= MEMORY_LETTERS:
                            cut[chunk] = known_chunk
                    total += n * known_chunk[0]
                    for word in known_chunk[1]:
                        rare[word] += n
                sizes.append(len(text.encode()))
                sums.append(total)
                words.extend(rare.keys())
                times.extend(rare.values())
                lengths.append(len(rare))
            of = pa.StructArray.from_arrays([pa.array(words, pa.string()), pa.array(times, pa.int64())], names=["word", "n"])
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.ListArray.from_arrays(offsets, of)],
                names=["doc_id", "n_bytes", "common", "rare"],
            )

    counted = stored(
        documents.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(count, "doc_id long, n_bytes long, common long, rare array<struct<word:string,n:long>>")
        .withColumn("row", F.monotonically_increasing_id()),
        "token-counts",
    )
    frequencies = counted.select("row", F.explode("rare").alias("of")).select("row", "of.*")
    pieces = _pieces(frequencies.select("word").distinct(), cutter)
    sums = frequencies.join(pieces, "word").groupBy("row").agg(F.sum(F.col("n") * F.col("pieces")).alias("others"))
    return counted.join(sums, "row", "left").select(
        "doc_id", "n_bytes", (F.col("common") + F.coalesce("others", F.lit(0))).alias("n_tokens")
    )
