"""Find every byte that lies in a string of a given length found twice or more in a corpus.

Windows of that length are compared by hash, in two passes:

* The anchor of a window is the block inside it with the smallest hash.  Equal
  windows have the same anchor at the same place, and neighbouring windows
  share theirs, so one row stands for about eighty windows.  Anchors that occur
  once end here.
* Windows whose anchor repeats are brought together, and those whose 64-bit
  hash occurs twice or more are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmill.llm.arrays import RollingHash, complete_groups, slices, text_buffer

# Bytes of an anchor; windows shorter than two anchors are not supported.
ANCHOR_BYTES = 40


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    left = np.minimum.accumulate(rows, axis=1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[: n - width + 1], left[width - 1 : n])


def _owners(data: np.ndarray, offsets: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window starts that lie within a row, the anchor position of each, and the hash at every position."""
    blocks = RollingHash(data).windows(ANCHOR_BYTES)
    span = threshold - ANCHOR_BYTES + 1
    if len(blocks) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), blocks
    ranked = (blocks & np.uint64(0xFFFFFFFF00000000)) + np.arange(len(blocks), dtype=np.uint64)
    owner = (_sliding_minimum(ranked, span) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(owner)) + threshold <= ends[: len(owner)])
    return starts, owner[starts], blocks


def _anchors(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """One row for each anchor of each text."""
    for batch in batches:
        for part in slices(batch):
            data, offsets = text_buffer(part.column("text"))
            at = np.unique(_owners(data, offsets, threshold)[1])
            row = np.searchsorted(offsets, at, side="right") - 1
            blocks = RollingHash(data).ranges(at, at + ANCHOR_BYTES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks.view(np.int64)), pa.array(part.column("key").to_numpy()[row]),
                 pa.array((at - offsets[row]).astype(np.int32))], names=["anchor", "key", "at"],
            )


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by anchor: keep those whose anchor has another row, some of them twice."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*held, batch]).combine_chunks()
        anchor = table.column("anchor").to_numpy()
        same = np.concatenate([[False], anchor[1:] == anchor[:-1], [False]])
        yield from table.filter(pa.array(same[1:] | same[:-1])).select(["key", "at"]).to_batches()
        held = table.slice(max(len(anchor) - 1, 0)).to_batches()


def _contexts(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """For each anchor that repeats, the bytes of all windows that it stands for.

    Of equal contexts in a task the first two are given; the others need no
    comparison and come as spans, without bytes.
    """
    seen: dict[int, int] = {}
    for batch in batches:
        batch = batch.append_column("text", batch.column("row").field("text"))
        for part in slices(batch):
            data, offsets = text_buffer(part.column("text"))
            starts, owner, _ = _owners(data, offsets, threshold)
            wanted = part.column("anchors")
            at = wanted.flatten().to_numpy() + np.repeat(offsets[:-1], np.diff(wanted.offsets.to_numpy()))
            at.sort()
            low = starts[np.searchsorted(owner, at)]
            high = starts[np.searchsorted(owner, at, side="right") - 1] + threshold
            row = np.searchsorted(offsets, at, side="right") - 1
            rolling = RollingHash(data)
            whole, anchors = rolling.ranges(low, high).tolist(), rolling.ranges(at, at + ANCHOR_BYTES)
            text, contexts = data.tobytes(), []
            for name, a, b in zip(whole, low.tolist(), high.tolist()):
                seen[name] = seen.get(name, 0) + 1
                contexts.append(text[a:b] if seen[name] < 3 else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors.view(np.int64)), pa.array(part.column("key").to_numpy()[row]),
                 pa.array((low - offsets[row]).astype(np.int32)), pa.array((high - offsets[row]).astype(np.int32)),
                 pa.array(contexts, pa.binary())], names=["anchor", "key", "low", "high", "context"],
            )


def _compare(table: pa.Table, threshold: int) -> pa.RecordBatch:
    """The part of each context that is covered by windows found twice or more in ``table``."""
    data, offsets = text_buffer(table.column("context").combine_chunks())
    hashes = RollingHash(data).windows(threshold)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(hashes)) + threshold <= ends[: len(hashes)])
    _, code, count = np.unique(hashes[starts], return_inverse=True, return_counts=True)
    starts = starts[count[code] > 1]
    row = np.searchsorted(offsets, starts, side="right") - 1
    rows, first = np.unique(row, return_index=True)
    last = np.append(first, len(row))[1:] - 1
    base = table.column("low").to_numpy()[rows] - offsets[rows]
    known = np.flatnonzero(table.column("context").is_null().to_numpy())
    key, low, high = (table.column(c).to_numpy() for c in ("key", "low", "high"))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([key[rows], key[known]])),
         pa.array(np.concatenate([base + starts[first], low[known]]).astype(np.int32)),
         pa.array(np.concatenate([base + starts[last] + threshold, high[known]]).astype(np.int32))],
        names=["key", "start", "end"],
    )


def _spans(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by anchor: compare those of complete anchors, many anchors at once."""
    for table in complete_groups(batches, "anchor"):
        yield _compare(table, threshold)


def find_repeats(documents: DataFrame, threshold: int = 200) -> DataFrame:
    """All columns of ``documents`` plus ``repeats``: spans of bytes that occur elsewhere too.

    A byte belongs to a span when it lies in a string of ``threshold`` UTF-8
    bytes that also starts at any other place, of the same or another row.
    ``repeats`` is an array of ``(start, end)`` that may overlap, null where
    there are none, as for null and short texts.  Equal rows repeat each
    other.  An existing column ``repeats`` is replaced.
    """
    if threshold < 2 * ANCHOR_BYTES:
        raise ValueError(f"threshold must be at least {2 * ANCHOR_BYTES} bytes")
    # One name for each text and id; rows equal in both get the same spans.
    texts = documents.select("text", F.xxhash64("doc_id", "text").alias("key"))
    anchors = (
        texts.mapInArrow(partial(_anchors, threshold=threshold), "anchor long, key long, at int")
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_repeated, "key long, at int")
        .groupBy("key").agg(F.collect_set("at").alias("anchors"))
    )
    # Both joins take the same rows by the same key, so the texts are shuffled once.
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    contexts = rows.join(anchors, "key").mapInArrow(
        partial(_contexts, threshold=threshold), "anchor long, key long, low int, high int, context binary"
    )
    spans = (
        contexts.repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(partial(_spans, threshold=threshold), "key long, start int, end int")
        .groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("repeats"))
    )
    return rows.join(spans, "key", "left").select("row.*", "repeats") if "repeats" not in documents.columns else (
        rows.join(spans, "key", "left").select(F.col("row").dropFields("repeats").alias("row"), "repeats").select("row.*", "repeats")
    )


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the bytes of the merged ``spans``."""
    edges = [0, *(at for span in spans for at in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("repeats").to_pylist()):
            if spans:
                data = text.encode()
                whole = []
                for start, end in merged(spans):
                    # A character that is only partly covered stays.
                    while start < end and data[start] & 0xC0 == 0x80:
                        start += 1
                    while end > start and end < len(data) and data[end] & 0xC0 == 0x80:
                        end -= 1
                    whole.append((start, end))
                text = without(data, whole).decode()
            texts.append(text)
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type)).drop_columns(["repeats"])


def cut_repeats(documents: DataFrame, threshold: int = 200) -> DataFrame:
    """``documents`` with the repeated strings of :func:`find_repeats` taken out of ``text``.

    Only whole characters are removed.  Every row stays, with an empty text
    if all of it repeats elsewhere.
    """
    found = find_repeats(documents, threshold)
    return found.mapInArrow(_cut, found.drop("repeats").schema)
