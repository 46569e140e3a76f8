"""A document classifier on learned embeddings of hashed words and character n-grams.

Every word and every run of three and of four bytes is hashed to a row of an
embedding table, and so is the number of words since the same word stood before,
which shows text that repeats itself.  A document is the mean of its rows, and a softmax layer turns
the mean into class probabilities.  Table and layer are trained together by
stochastic gradient descent in numpy.

The layer is linear, so once trained, each row's product with it is one number:
a score is then the mean of one number for each feature of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmill.llm.arrays import RollingHash, lists, mix, slices, text_buffer, word_hashes

ROWS = 1 << 16
DIMENSIONS = 8
EPOCHS = 5
RATE = 2.0
# Words that a repeated word is looked for in.
REPEAT_WORDS = 8
# Labelled documents used for training, at most; those with the smallest hash of their id.
TRAINING_DOCUMENTS = 3000
_BITS = np.uint64(64 - 16)


def _features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Kinds of features: the table row of each, and where each text's begin."""
    rolling = RollingHash(data)
    words, first = word_hashes(data, offsets, fold_case=False)
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    since = np.zeros(len(words), np.uint64)
    for back in range(REPEAT_WORDS, 0, -1):
        since[back:][(words[back:] == words[:-back]) & (text_of[back:] == text_of[:-back])] = back
    kinds = [((words >> _BITS).astype(np.int32), first), ((mix(since) >> _BITS).astype(np.int32), first)]
    for width in (3, 4):
        grams = (rolling.windows(width) >> _BITS).astype(np.int32)
        # A run of bytes counts for the text that it starts in; the last ones of a text reach into the next.
        kept = np.arange(len(grams)) + width <= np.repeat(offsets[1:], np.diff(offsets))[: len(grams)]
        kinds.append((grams[kept], np.concatenate([[0], np.cumsum(kept)])[np.minimum(offsets, len(grams))]))
    return kinds


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct table rows of each labelled text and the share of each, bounded by the table's size."""
    for batch in batches:
        for part in slices(batch):
            kinds = _features(*text_buffer(part.column("text")))
            rows, shares = [], []
            for i in range(part.num_rows):
                found, count = np.unique(np.concatenate([k[a[i] : a[i + 1]] for k, a in kinds]), return_counts=True)
                rows.append(found)
                shares.append((count / max(count.sum(), 1)).astype(np.float32))
            sizes = [len(r) for r in rows]
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), lists(np.concatenate(rows), sizes, pa.int32()),
                 lists(np.concatenate(shares), sizes, pa.float32())], names=["label", "rows", "shares"],
            )


def train(labelled: DataFrame, seed: int = 7) -> tuple[np.ndarray, float]:
    """``(weights, bias)``: the log-odds of label 1 that each table row adds, and what all texts start from.

    ``labelled`` holds ``text`` and ``label`` (0 or 1) and is collected as
    features, so its size must be bounded.  With one class or none, the
    weights are 0 and the bias follows the smoothed share of label 1.
    """
    table = labelled.mapInArrow(_examples, "label int, rows array<int>, shares array<float>").toArrow()
    labels = table.column("label").to_numpy()
    rows, shares = (table.column(c).combine_chunks() for c in ("rows", "shares"))
    ones = int(labels.sum())
    weights, bias = np.zeros(ROWS, np.float32), float(np.log((ones + 1) / (len(labels) - ones + 1)))
    if not 0 < ones < len(labels):
        return weights, bias
    at, rows, shares = rows.offsets.to_numpy(), rows.values.to_numpy(), shares.values.to_numpy()
    random = np.random.default_rng(seed)
    embedding = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (ROWS, DIMENSIONS)).astype(np.float32)
    layer, offset = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    # Both classes weigh the same in all, so that a rare one is learned too.
    weigh = len(labels) / (2 * np.array([len(labels) - ones, ones]))
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in random.permutation(len(labels)):
            row, share = rows[at[i] : at[i + 1]], shares[at[i] : at[i + 1]]
            mean = share @ embedding[row]
            power = np.exp(mean @ layer + offset - np.max(mean @ layer + offset))
            error = power / power.sum()
            error[labels[i]] -= 1
            error *= min(weigh[labels[i]], 4) * rate
            embedding[row] -= share[:, None] * (layer @ error)
            layer -= np.outer(mean, error)
            offset -= 0.1 * error
    return (embedding @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(offset[1] - offset[0])


def _scores(batches: Iterator[pa.RecordBatch], model: tuple[np.ndarray, float]) -> Iterator[pa.RecordBatch]:
    weights, bias = model
    for batch in batches:
        for part in slices(batch):
            total, count = np.zeros(part.num_rows), np.zeros(part.num_rows)
            for rows, first in _features(*text_buffer(part.column("text"))):
                sums = np.concatenate([[0.0], np.cumsum(weights[rows], dtype=np.float64)])
                total += sums[first[1:]] - sums[first[:-1]]
                count += np.diff(first)
            # Sums over a slice differ in their last digits by where a text stands; equal texts score the same.
            odds = np.round(total / np.maximum(count, 1) + bias, 6)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(1 / (1 + np.exp(-odds)))], names=["doc_id", "score"]
            )


def scored(documents: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``(doc_id, score)`` of every document: the probability of label 1.

    Nothing but the text counts.  Null and empty texts get the score of a text
    without features.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_scores, model=model), "doc_id long, score double")


def training_rows(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``(text, label)`` of at most ``TRAINING_DOCUMENTS`` labelled documents; null labels are left out."""
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
