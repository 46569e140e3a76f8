"""Exact Jaccard self-join of documents on word n-grams, through a token-group matrix.

1. Documents with equal shingle sets form a class; one of them stands for it.
2. Classes are partitioned into groups that no link can cross.  Two sets that
   are similar enough differ in at most ``d`` shingles.  Shingles are dealt to
   more than ``d`` bins by hash, so similar sets agree on a whole bin, and
   classes that share a bin's content may be similar.  If they are, counts of
   their shingles by hash differ by no more than ``d`` either; classes that
   pass both tests belong to one group.
   Long texts that share a passage can still pass, so each group is divided
   again by counts that are as fine as its texts are long.
3. Within a group, members are cut into small blocks.  The matrix holds each
   block's union of shingles; the overlap of a query with the union bounds its
   overlap with every member, and only blocks that could hold a partner are
   opened and compared exactly.

A passage that many documents share therefore does not bring them together.  Groups too large for one task are split into pairs of
parts; links are returned as a spanning forest, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmill.llm.arrays import complete_groups, mix, shingle_sets, slices, text_buffer, word_hashes
from litmill.operators.components import connected_components
from litmill.session import stored

# Shingles, and members, of a part of a group; one task compares two parts. A text is sent once for each part of its group.
PART_SHINGLES = 1 << 20
PART_ROWS = 2048
# Members whose shingles are united in one row of the matrix.
BLOCK_ROWS = 16
# Largest set size of each size class, as a multiple of the one before.
_SIZE_STEP = 1.6
# Counters of a set's shingles by hash.
COUNTERS = 64
_COUNTER_BITS = np.uint64(58)
# Shingles for each counter of a sketch, at most.  With so few, unlike sets of any size differ by more than similar ones may.
SKETCH_LOAD = 12


def _signature(shingles: np.ndarray) -> int:
    """A hash of a whole shingle set."""
    return int(mix(np.array([shingles.sum(dtype=np.uint64), len(shingles)], np.uint64)).view(np.int64).sum())


def _size_class(size: int) -> tuple[int, int]:
    """The number of the size class of ``size``, and its largest size."""
    at, top = 0, 8
    while size > top:
        at, top = at + 1, int(top * _SIZE_STEP)
    return at, top


def bin_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys such that two different sets with a Jaccard index of ``percent`` or more share one.

    For sets of sizes p and q the index implies a symmetric difference of at
    most (100 - percent)(p + q) / (100 + percent).  A set takes part in its
    own size class and in that of its largest possible partner.  Bins that are
    empty carry no key; a set with more empty bins than allowed for deals its
    shingles again, to more bins and with another seed, and keeps the keys of both.
    """
    size, out = len(shingles), []
    if (100 - percent) * (size + 100 * size // percent) < 100 + percent:
        return np.zeros(0, np.int64)  # too small to differ and still be similar enough
    for at in range(_size_class(size)[0], _size_class(100 * size // percent)[0] + 1):
        top = 8
        for _ in range(at):
            top = int(top * _SIZE_STEP)
        differ = (100 - percent) * 2 * top // (100 + percent)
        if not differ:
            continue
        spare, seed = differ // 8 + 1, 0
        while True:
            bins = differ + 1 + spare
            salt = mix(np.array([(at << 32) + seed], np.uint64))[0] | np.uint64(1)
            dealt = (((shingles * salt) >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
            sums = np.zeros(bins, np.uint64)
            np.add.at(sums, dealt, shingles)
            full = np.bincount(dealt, minlength=bins) > 0
            out.append(mix(sums + np.arange(bins, dtype=np.uint64) * salt)[full])
            if bins - full.sum() <= spare:
                break
            spare, seed = 2 * spare, seed + 1
    return np.concatenate(out).view(np.int64) if out else np.zeros(0, np.int64)


def _sketch(shingles: np.ndarray) -> bytes:
    """Counts of a set's shingles by hash; their number is a power of two that grows with the set."""
    bits = max(4, (-(-len(shingles) // SKETCH_LOAD) - 1).bit_length())
    return np.minimum(np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def _described(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Set size, class, shingle counts and sketch of each document."""
    for batch in batches:
        for part in slices(batch):
            words, first = word_hashes(*text_buffer(part.column("text")))
            sets = shingle_sets(words, first, width)
            counts = [np.minimum(np.bincount((s >> _COUNTER_BITS).astype(np.int64), minlength=COUNTERS), 255).astype(np.uint8).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_signature(s) if len(s) else None for s in sets], pa.int64()), pa.array(counts, pa.binary()),
                 pa.array([_sketch(s) for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "class", "counts", "sketch"],
            )


def _keyed(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The bin keys of each document; a task gives those of a class once."""
    seen: set[int] = set()
    for batch in batches:
        for part in slices(batch):
            names, keys = [], []
            for shingles in shingle_sets(*word_hashes(*text_buffer(part.column("text"))), width):
                name = _signature(shingles)
                if name not in seen:
                    seen.add(name)
                    keys.append(bin_keys(shingles, percent))
                    names.append(np.full(len(keys[-1]), name))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(names))], names=["key", "class"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by key and class: keep one of each whose key has more classes."""
    for table in complete_groups(batches, "key"):
        key, name = table.column("key").to_numpy(), table.column("class").to_numpy()
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (name[1:] != name[:-1])])
        key, name = key[new], name[new]
        same = np.concatenate([[False], key[1:] == key[:-1], [False]])
        keep = same[1:] | same[:-1]
        yield pa.RecordBatch.from_arrays([pa.array(key[keep]), pa.array(name[keep])], names=["key", "class"])


def _alike(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by key: connect classes with one key whose counts allow for a link."""
    for table in complete_groups(batches, "key"):
        key, name, size = (table.column(c).to_numpy() for c in ("key", "class", "n_shingles"))
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint8).reshape(-1, COUNTERS).astype(np.int16)
        label, pairs, back = np.arange(len(key)), [], 1
        low = np.flatnonzero(key[back:] == key[:-back])
        while len(low):
            for some in np.array_split(low, len(low) // 20_000 + 1):
                some = some[label[some] != label[some + back]]
                differ = np.abs(counts[some] - counts[some + back]).sum(axis=1)
                near = some[(100 + percent) * differ <= (100 - percent) * (size[some] + size[some + back])]
                pairs.append(np.stack([name[near], name[near + back]]))
                # Equal labels mean connected by pairs given so far.
                label[near + back] = label[near]
            back += 1
            low = low[low + back < len(key)]
            low = low[key[low + back] == key[low]]
        found = np.unique(np.concatenate(pairs, axis=1), axis=1) if pairs else np.zeros((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose ends are connected by pairs given before."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    for batch in batches:
        kept = []
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            if (x := top(a)) != (y := top(b)):
                above[max(x, y)] = min(x, y)
                kept.append((x, y))
        yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in kept], pa.int64()) for i in (0, 1)], names=["a", "b"])


def _member_sets(table: pa.Table, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Class and shingles of each member, for rows whose text is the one that stands for its class."""
    names, sets = [np.zeros(0, np.int64)], []
    for batch in table.to_batches():
        for part in slices(batch):
            found = shingle_sets(*word_hashes(*text_buffer(part.column("text"))), width)
            name = part.column("class").to_numpy()
            keep = [len(s) > 0 and _signature(s) == c for s, c in zip(found, name)]
            names.append(name[keep])
            sets.extend(s for s, k in zip(found, keep) if k)
    return np.concatenate(names), sets


def link_members(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first set it is connected to, by links of ``percent`` or more."""
    order = np.argsort([s.min() for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    label = np.arange(len(sets))
    held = np.zeros(codes.max() + 1, dtype=np.int64)
    for low in range(0, len(sets), BLOCK_ROWS):
        high = min(low + BLOCK_ROWS, len(sets))
        held[codes[starts[low] : starts[high]]] = 1
        # Later sets only: an earlier one has met this block as its own block's member.
        bound = np.add.reduceat(held[codes[starts[low] :]], starts[low:-1] - starts[low])
        held[:] = 0
        queries = low + np.flatnonzero(100 * bound >= percent * sizes[low:])
        for member in range(low, high):
            near = queries[(queries > member) & (label[queries] != label[member])]
            near = near[(100 * sizes[near] >= percent * sizes[member]) & (100 * sizes[member] >= percent * sizes[near])]
            if not len(near):
                continue
            held[codes[starts[member] : starts[member + 1]]] = 1
            shared = np.array([held[codes[starts[q] : starts[q + 1]]].sum() for q in near])
            held[codes[starts[member] : starts[member + 1]]] = 0
            linked = near[100 * shared >= percent * (sizes[near] + sizes[member] - shared)]
            if len(linked):
                joined = np.append(label[linked], label[member])
                label[np.isin(label, joined)] = joined.min()
    out = np.empty(len(sets), np.int64)
    out[order] = order[label]
    return out


def alike_members(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """For each set, given by ascending size, the first set it is connected to by sketches that allow for a link."""
    label = np.arange(len(sizes))
    lengths = np.array([len(s) for s in sketches])
    ends = np.searchsorted(sizes, 100 * sizes // percent, side="right")
    for length in np.unique(lengths):
        low, high = np.searchsorted(lengths, [length, length + 1])
        # Partners are larger by a quarter at most, so their sketches are of this length or twice as long.
        counts = np.empty((ends[high - 1] - low, length), np.uint8)
        for at in range(len(counts)):
            one = np.frombuffer(sketches[low + at], np.uint8).reshape(length, -1)
            counts[at] = np.minimum(one.sum(axis=1), 255)
        for member in range(low, high):
            later = np.arange(member + 1, ends[member])
            later = later[label[later] != label[member]]
            if not len(later):
                continue
            theirs, own = counts[later - low], counts[member - low]
            differ = (np.maximum(theirs, own) - np.minimum(theirs, own)).sum(axis=1, dtype=np.int64)
            near = later[(100 + percent) * differ <= (100 - percent) * (sizes[member] + sizes[later])]
            if len(near):
                joined = np.append(label[near], label[member])
                label[np.isin(label, joined)] = joined.min()
    return label


def _alike_links(table: pa.Table, percent: int) -> pa.Table:
    """Which members of two parts of a group may be similar, as a spanning forest."""
    table = table.sort_by("n_shingles")
    names = table.column("class").to_numpy()
    first = alike_members(table.column("n_shingles").to_numpy(), table.column("sketch").to_pylist(), percent)
    apart = first != np.arange(len(first))
    return pa.table({"a": names[apart], "b": names[first[apart]]})


def _links(table: pa.Table, width: int, percent: int) -> pa.Table:
    """The links among the members of two parts of a group, as a spanning forest."""
    names, sets = _member_sets(table, width)
    first = link_members(sets, percent) if sets else np.zeros(0, np.int64)
    apart = first != np.arange(len(first))
    return pa.table({"a": names[apart], "b": names[first[apart]]})


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: documents connected by near-equal texts.

    Words are runs of characters other than space and tab to carriage return,
    with A-Z lower-cased.  Two documents link when the Jaccard index of their
    sets of ``width``-word shingles is at least ``percent`` in a hundred (80 or
    more).  ``component_id`` is the smallest ``doc_id`` reachable by links.

    A shorter text counts as one shingle.  Null, empty and blank texts have no
    shingle and link with nothing.  Rows that repeat link with each other.  A
    row without ``doc_id`` keeps a null component unless it links with others.
    An empty table gives an empty result; other columns are ignored.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be between 80 and 100")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(
        texts.mapInArrow(partial(_described, width=width), "doc_id long, n_shingles long, class long, counts binary, sketch binary"), "shingle-classes"
    )
    classes = described.filter("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("counts").alias("counts"), F.first("sketch").alias("sketch")
    )
    keys = texts.mapInArrow(partial(_keyed, width=width, percent=percent), "key long, class long")
    shared = keys.repartition("key").sortWithinPartitions("key", "class").mapInArrow(_shared, "key long, class long")
    alike = (
        shared.join(classes.select("class", "n_shingles", "counts"), "class")
        .repartition("key").sortWithinPartitions("key").mapInArrow(lambda batches: _forest(_alike(batches, percent)), "a long, b long")
    )
    groups = connected_components(alike, "a", "b")
    fine = _compare(
        _in_parts(groups, classes.select("class", "n_shingles", "sketch"), F.ceil(F.count(F.lit(1)) / PART_ROWS)),
        ["class", "n_shingles", "sketch"], lambda table: _alike_links(table, percent),
    )
    # Texts are sent and shingled where they are compared: they take less room than the hashes of their shingles.
    parts = F.greatest(F.ceil(F.sum("n_shingles") / PART_SHINGLES), F.ceil(F.count(F.lit(1)) / PART_ROWS))
    members = _in_parts(connected_components(fine, "a", "b"), classes.select("class", "doc_id", "n_shingles"), parts)
    links = connected_components(
        _compare(texts.join(members, "doc_id"), ["class", "text"], lambda table: _links(table, width, percent)), "a", "b"
    )
    named = described.select("doc_id", "n_shingles", "class").join(
        links.select(F.col("node").alias("class"), "component"), "class", "left"
    ).select("doc_id", "n_shingles", F.coalesce("component", "class").alias("component"))
    least = named.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _in_parts(groups: DataFrame, classes: DataFrame, parts: Column) -> DataFrame:
    """``classes`` with their ``group``, and the number of ``parts`` that it is cut into."""
    named = groups.select(F.col("node").alias("class"), F.col("component").alias("group")).join(classes, "class")
    return named.join(named.groupBy("group").agg(parts.cast("int").alias("parts")), "group")


def _compare(members: DataFrame, columns: list[str], links: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """The links within each group, found for a pair of its parts at a time from ``columns`` of the members."""
    own = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    paired = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    # Comparing takes long for few bytes, so partitions are not to be merged by their size.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        paired.select("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), *columns)
        .repartition(tasks, "group", "low", "high")
        .groupBy("group", "low", "high").applyInArrow(links, "a long, b long")
    )
