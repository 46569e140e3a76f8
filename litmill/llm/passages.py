"""Find passages that an earlier document holds, with automata of phrases that recur.

1. Every window of words picks one short phrase inside it, that with the smallest
   hash, so equal windows pick equal phrases wherever they stand.  Phrases picked in
   one document only end here.
2. Documents are dealt into shards.  The phrases that recur and stand in a shard are
   compiled into an Aho-Corasick automaton, and the shard's documents are streamed
   through it, which locates every occurrence.
3. Only windows around an occurrence are compared across shards, by 96 bits of hash.
   A shard sends each window once, however often its documents repeat it.
4. Each shard gets back those of its windows that stand in an earlier document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litmill.llm.arrays import RollingHash, lists, mix, slices, text_buffer, word_hashes

# Words of a phrase; windows shorter than two phrases are not supported.
PHRASE_WORDS = 8
# Bytes of text in a shard, about.  A shard is held by one task at a time.
SHARD_BYTES = 8 << 20
_LAST = (1 << 62) - 1


class _Words:
    """The words of some rows one after another, and the windows that lie within a row."""

    def __init__(self, part: pa.RecordBatch, width: int):
        data, offsets = text_buffer(part.column("text"))
        self.hashes, self.first = word_hashes(data, offsets, fold_case=False)
        self.names = (self.hashes >> np.uint64(48)).astype(np.uint16)
        self.row = np.repeat(np.arange(part.num_rows), np.diff(self.first))
        self.width = width
        n = max(len(self.row) - width + 1, 0)
        self.starts = np.flatnonzero(self.row[:n] == self.row[len(self.row) - n :])

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Two hashes of each window, also of those that cross rows."""
        other = RollingHash(mix(self.hashes ^ np.uint64(0x5851F42D4C957F2D))).windows(self.width)
        return RollingHash(self.hashes).windows(self.width).view(np.int64), (other >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - width + size], values[width - size :])


def _picked(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The phrases that the windows of each text pick."""
    for batch in batches:
        for part in slices(batch):
            words = _Words(part, width)
            if not len(words.starts):
                continue
            # Half of each hash, then the place: the first of equal phrases is picked.
            ranks = RollingHash(words.hashes).windows(PHRASE_WORDS) >> np.uint64(32) << np.uint64(32)
            ranks += np.arange(len(ranks), dtype=np.uint64)
            at = np.unique(_least(ranks, width - PHRASE_WORDS + 1)[words.starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            phrases = np.ascontiguousarray(sliding_window_view(words.names, PHRASE_WORDS)[at])
            column = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * PHRASE_WORDS), len(at), [None, pa.py_buffer(phrases)])
            row = pa.array(words.row[at])
            yield pa.RecordBatch.from_arrays(
                [column.cast(pa.binary()), part.column("shard").take(row), part.column("place").take(row)], names=["phrase", "shard", "place"])


def _parts(table: pa.Table) -> Iterator[pa.RecordBatch]:
    for batch in table.combine_chunks().to_batches():
        yield from slices(batch)


def _located(documents: pa.Table, phrases: pa.Table, width: int) -> pa.Table:
    """The windows of a shard that hold a phrase that recurs, with the first document of each and how much further the last is."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for phrase in phrases.column("phrase").to_pylist():
        automaton.add_word(tuple(np.frombuffer(phrase, np.uint16).tolist()))
    automaton.make_automaton()
    found = []
    for part in _parts(documents) if len(phrases) else ():
        words = _Words(part, width)
        last = np.array([end for end, _ in automaton.iter(tuple(words.names.tolist()))], np.int64)
        # A window holds the phrase if it starts at most ``width`` words before its end, and no later than it.
        change = np.zeros(len(words.names) + 1, np.int64)
        np.add.at(change, np.maximum(last - width + 1, 0), 1)
        np.add.at(change, last - PHRASE_WORDS + 2, -1)
        at = words.starts[np.cumsum(change)[words.starts] > 0]
        digest, check = words.digests()
        found.append(pa.table({"digest": digest[at], "check": check[at], "place": part.column("place").take(pa.array(words.row[at]))}))
    if not found:
        return pa.table({c: pa.array([], t) for c, t in (("digest", pa.int64()), ("check", pa.int32()), ("shard", pa.int32()), ("first", pa.int64()), ("further", pa.int64()))})
    windows = pa.concat_tables(found).group_by(["digest", "check"]).aggregate([("place", "min"), ("place", "max")])
    shard = pa.array(np.full(len(windows), documents.column("shard")[0].as_py(), np.int32))
    further = pc.subtract(windows["place_max"], windows["place_min"])
    return pa.table([windows["digest"], windows["check"], shard, windows["place_min"], further], names=["digest", "check", "shard", "first", "further"])


def _marked(documents: pa.Table, seen: pa.Table, width: int) -> pa.Table:
    """The documents of a shard with the runs of words that windows in ``seen`` cover."""
    seen = seen.sort_by("digest")
    digests, checks, first = (seen.column(c).to_numpy() for c in ("digest", "check", "first"))
    out = []
    for part in _parts(documents):
        words = _Words(part, width)
        digest, check = (h[words.starts] for h in words.digests())
        place = part.column("place").to_numpy()[words.row[words.starts]]
        found, at = np.zeros(len(digest), bool), np.searchsorted(digests, digest)
        open_ = np.flatnonzero(at < len(digests))
        while len(open_):  # more than once only where first hashes are equal
            open_ = open_[digests[at[open_]] == digest[open_]]
            found[open_] |= (checks[at[open_]] == check[open_]) & (first[at[open_]] < place[open_])
            at[open_] += 1
            open_ = open_[at[open_] < len(digests)]
        change = np.zeros(len(words.names) + 1, np.int64)
        np.add.at(change, words.starts[found], 1)
        np.add.at(change, words.starts[found] + width, -1)
        covered = np.cumsum(change[:-1]) > 0
        new_row = np.diff(words.row, prepend=-1) > 0
        begins = np.flatnonzero(covered & (new_row | ~np.concatenate([[False], covered[:-1]])))
        ends = np.flatnonzero(covered & np.concatenate([new_row[1:] | ~covered[1:], [True]])[: len(covered)]) + 1
        base = words.first[:-1][words.row[begins]]
        per_row = np.bincount(words.row[begins], minlength=part.num_rows)
        runs = [lists(side - base, per_row, pa.int32()) for side in (begins, ends)]
        out.append(pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("text"), pa.array(np.diff(words.first)), *runs], names=["doc_id", "text", "n_words", "starts", "ends"]))
    return pa.Table.from_batches(out)


def earlier_passages(documents: DataFrame, width: int = 50) -> DataFrame:
    """``doc_id, text, n_words, starts, ends``: the words of each text that an earlier document holds too.

    Words are parted by white space.  A run from ``starts[i]`` up to ``ends[i]`` is covered by windows of
    ``width`` words, each of which also stands in a document with a smaller ``doc_id``.
    Texts are taken as they came in, not as others leave them.

    Every row comes back, and other columns are ignored.  A null or empty text has no words, and texts are
    read whole.  A null ``doc_id`` comes after all others.  Rows of equal ``doc_id`` are not earlier than each other.
    """
    if width < 2 * PHRASE_WORDS:
        raise ValueError(f"width must be {2 * PHRASE_WORDS} or more")
    n_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_bytes // SHARD_BYTES + 1)).cast("int")
    rows = documents.select(
        F.col("doc_id").cast("long"), "text", shard.alias("shard"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("place"))
    picked = rows.select("text", "shard", "place").mapInArrow(partial(_picked, width=width), "phrase binary, shard int, place long")
    phrases = picked.groupBy("phrase").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.collect_set("shard").alias("shards")).filter("first < last").select("phrase", F.explode("shards").alias("shard"))
    by_shard = rows.groupBy("shard")
    windows = by_shard.cogroup(phrases.groupBy("shard")).applyInArrow(
        partial(_located, width=width), "digest long, check int, shard int, first long, further long")
    # At most one row of each shard in a group.
    earliest = F.min("first").over(Window.partitionBy("digest", "check"))
    seen = windows.withColumn("earliest", earliest).filter("earliest < first + further").select("shard", "digest", "check", F.col("earliest").alias("first"))
    return by_shard.cogroup(seen.groupBy("shard")).applyInArrow(
        partial(_marked, width=width), "doc_id long, text string, n_words long, starts array<int>, ends array<int>")
