"""Fingerprints from locally consistent parsing.

A text is parsed into phrases level by level.  At each level, runs of one name
are merged first, so that neighbours differ.  Deterministic coin tossing then
turns the names into a few small labels: each name keeps the position and value
of the lowest bit in which it differs from its left neighbour, until labels are
below six.  A phrase begins where a label is larger than both neighbours, and
its name is a hash of the names in it.

Where a phrase begins depends on a few names around it alone.  Equal substrings
are thus parsed into equal phrases away from their ends, whatever stands before
them.  The fingerprint keeps, for each of many hash functions, one byte of the
smallest phrase, so two fingerprints agree about as often as the phrases do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from litmill.llm.arrays import RollingHash, mix, slices, text_buffer

# Levels of phrases; one of the last is about thirty bytes long.
LEVELS = 3
# Bytes of a fingerprint.
SLOTS = 128
_FACTORS = mix(np.arange(1, SLOTS + 1, dtype=np.uint64)) | np.uint64(1)


def _tossed(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels below six for names that differ from their left neighbour; ``first`` marks where texts begin."""
    labels = names
    for _ in range(4):
        left = np.concatenate([[np.uint64(0)], labels[:-1]])
        left[first] = ~labels[first]
        differ = labels ^ left
        lowest = differ & (~differ + np.uint64(1))
        place = np.bitwise_count(lowest - np.uint64(1)).astype(np.uint64)
        labels = place * np.uint64(2) + ((labels & lowest) > 0)
    return labels


def parse(names: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The next level: names of the phrases in each text, and the new offsets between texts."""
    if not len(names):
        return names, offsets
    begins = np.zeros(len(names), bool)
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    # Merge runs of one name.
    run = np.flatnonzero(begins | np.concatenate([[True], names[1:] != names[:-1]]))
    length = np.diff(np.append(run, len(names))).astype(np.uint64)
    names, begins = mix(names[run] + (length << np.uint64(32))), begins[run]
    offsets = np.searchsorted(run, offsets)
    labels = _tossed(names, np.flatnonzero(begins)).astype(np.int8)
    peak = np.zeros(len(names), bool)
    peak[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    # The last name of a text ends a phrase, it does not begin one.
    peak[np.flatnonzero(begins)[1:] - 1] = False
    after = np.flatnonzero(begins)
    after = after[after + 1 < len(names)] + 1
    peak[after] &= begins[after]
    start = np.flatnonzero(peak | begins)
    return RollingHash(names).ranges(start, np.append(start[1:], len(names))), np.searchsorted(start, offsets)


def _sketch(phrases: np.ndarray) -> bytes:
    """One byte of the smallest phrase under each hash function."""
    if not len(phrases):
        return bytes(SLOTS)
    least = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(phrases), 4096):
        part = phrases[at : at + 4096, None] * _FACTORS
        np.minimum(least, (part ^ (part >> np.uint64(32))).min(axis=0), out=least)
    return (mix(least) >> np.uint64(56)).astype(np.uint8).tobytes()


def fingerprints_of(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text; null counts as empty."""
    out = []
    for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"])):
        data, offsets = text_buffer(part.column(0))
        names = mix(data.astype(np.uint64) + np.uint64(1))
        for _ in range(LEVELS):
            names, offsets = parse(names, offsets)
        out.extend(_sketch(names[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()))
    return pa.array(out, pa.binary())


def likenesses_of(a: pa.Array, b: pa.Array) -> pa.Array:
    """The estimated share of phrases that the texts of each pair have in common, 0 to 1; null for null."""
    known = pa.compute.and_(a.is_valid(), b.is_valid())
    left, right = (np.frombuffer(b"".join(x.filter(known).to_pylist()), np.uint8).reshape(-1, SLOTS) for x in (a, b))
    # Different phrases agree in one byte of 256.
    share = np.clip(((left == right).mean(axis=1) - 1 / 256) / (1 - 1 / 256), 0, 1)
    out = np.zeros(len(a))
    valid = known.to_numpy(zero_copy_only=False)
    out[valid] = share
    return pa.array(out, mask=~valid)


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text as binary; equal texts have equal fingerprints."""
    return F.arrow_udf(lambda texts: fingerprints_of(texts), "binary")(text)


def likeness(a: Column, b: Column) -> Column:
    """How alike two texts are by their fingerprints, from 0 to 1."""
    return F.arrow_udf(lambda x, y: likenesses_of(x, y), "double")(a, b)
