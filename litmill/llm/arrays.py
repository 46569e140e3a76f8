"""Arrow text columns as numpy arrays: byte buffers, word hashes and rolling hashes.

Operators that need every word or byte window of a text work on the UTF-8
buffer of an Arrow batch directly, so no Python string is made per word.
Hashes are 64-bit polynomials over bytes, which makes the hash of any byte
range a difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_GAP = np.zeros(256, dtype=bool)
_GAP[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _lower(b: np.ndarray) -> np.ndarray:
    return np.where((b >= 65) & (b <= 90), b + 32, b)


_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_VALUES_FOLDED = _VALUES[_lower(np.arange(256))]


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        _powers[base] = have if n <= 4 * SLICE_BYTES else _powers.get(base, have[:1])
    return have[:n]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``limit`` bytes of ``column``, one row at least."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(at, end - at)
        at = end


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, and the n+1 offsets between rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


class RollingHash:
    """Hashes of ranges of one buffer of bytes or of one array of 64-bit names."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        values = (_VALUES_FOLDED if fold_case else _VALUES)[data] if data.dtype == np.uint8 else data
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values * _power(_BASE, len(data)), out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes in each range; equal bytes give equal hashes wherever they stand."""
        raw = (self.sums[end] - self.sums[start]) * _power(_INVERSE, len(self.sums))[start]
        return mix(raw + (end - start).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """The hash of every window of ``width`` bytes, in order of its start."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        raw = (self.sums[width:] - self.sums[:n]) * _power(_INVERSE, n)
        return mix(raw + np.uint64(width))


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word (run of bytes other than space and \\t to \\r), and each row's first word, n+1 long."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    gap = _GAP[data]
    starts, ends = ~gap, ~gap
    starts[1:] &= gap[:-1]
    ends[:-1] &= gap[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    starts[inner] |= ~gap[inner]
    ends[inner - 1] |= ~gap[inner - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return RollingHash(data, fold_case).ranges(first, last), np.searchsorted(first, offsets)


def shingle_sets(words: np.ndarray, first: np.ndarray, width: int) -> list[np.ndarray]:
    """For each row the sorted distinct hashes of ``width`` words in a row.

    ``words`` and ``first`` are those of :func:`word_hashes`.  A row of fewer
    words counts as one shingle, a row without words has none.
    """
    def joined(at: np.ndarray, n: int) -> np.ndarray:
        out = at[: len(at) - n + 1].copy()
        for i in range(1, n):
            out *= np.uint64(_BASE)
            out += at[i : len(at) - n + 1 + i]
        return mix(out + np.uint64(n))

    every = joined(words, width) if len(words) >= width else words[:0]
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            row = np.sort(every[a : b - width + 1])
            out.append(row[np.concatenate([[True], row[1:] != row[:-1]])])
        else:
            out.append(joined(words[a:b], b - a) if b > a else words[:0])
    return out


def complete_groups(batches: Iterator[pa.RecordBatch], key: str, limit: int = 2 * SLICE_BYTES) -> Iterator[pa.Table]:
    """Rows that come sorted by ``key``, as tables of about ``limit`` bytes that never part equal keys."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size < limit:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        cut = int(np.searchsorted(table.column(key).to_numpy(), table.column(key)[-1].as_py()))
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
        size = sum(b.nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def lists(values: np.ndarray, lengths: np.ndarray | list[int], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from its flat values and the length of each row's list."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))
