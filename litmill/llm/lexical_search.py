"""Rank all documents for many queries by term weights, reading only as far as the best documents need.

Each task turns its share of the documents into impact lists: for each query term,
the documents that hold it, those it adds most to first.  The Best Position
Algorithm reads the lists of a query in step.  Every document met is looked up in
all of them at once, which gives its whole score and its places there.  No document
yet unmet can score more than the sum of what the lists hold just past their unbroken
run of met places.  Reading stops when that sum is below the lowest score kept, and
not before, so ties are complete.  The best of each task are then ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litmill.llm.arrays import lists
from litmill.session import stored

# Queries answered in one pass over the documents; more take further passes.
QUERIES_AT_ONCE = 5_000
# Entries of impact lists that a task holds at once, and those it reads of each list in the first step.
_HELD_ENTRIES = 8_000_000
_FIRST_STEP = 64

# Letters and digits of ASCII and all other characters stay, A-Z as a-z; the rest parts terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, in order and with repeats."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _postings(documents: DataFrame, terms: list[bytes]) -> DataFrame:
    """``doc_id, n_terms, terms, counts``: for each text its length and which of ``terms`` it holds how often."""
    number = {t: i for i, t in enumerate(terms)}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, times, lengths = [], [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                counts = Counter(filter(None.__ne__, map(number.get, words)))
                sizes.append(len(words))
                lengths.append(len(counts))
                found.extend(counts.keys())
                times.extend(counts.values())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), lists(found, lengths, pa.int32()), lists(times, lengths, pa.int32())],
                names=["doc_id", "n_terms", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class ImpactLists:
    """For each term the documents of one task that hold it, by falling impact and by row."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_rows: int, n_terms: int):
        self.n_rows = n_rows
        order = np.lexsort((rows, terms))
        self.rows, self.impacts = rows[order], impacts[order]
        self.cuts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        falling = np.lexsort((-self.impacts, terms[order]))
        # The place of each entry in its term's list by falling impact.
        self.places = np.empty(len(rows), np.int64)
        self.places[falling] = np.arange(len(rows))
        self.places -= self.cuts[terms[order]]
        self.falling = falling

    def best(self, query: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows with the ``k`` highest scores above 0, all that tie with the last of them, and the scores."""
        spans = [(self.cuts[t], self.cuts[t + 1]) for t in query if self.cuts[t] < self.cuts[t + 1]]
        by_row = [(self.rows[a:b], self.impacts[a:b], self.places[a:b]) for a, b in spans]
        by_impact = [self.falling[a:b] for a, b in spans]
        met_places = [np.zeros(b - a + 1, bool) for a, b in spans]
        met, rows, scores = np.zeros(self.n_rows, bool), np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, step, runs = 0, _FIRST_STEP, [0] * len(spans)
        while by_impact:
            new = np.unique(np.concatenate([self.rows[entries[at : at + step]] for entries in by_impact]))
            new = new[~met[new]]
            met[new] = True
            total = np.zeros(len(new), np.int64)
            for (held, impacts, places), seen in zip(by_row, met_places):
                i = np.minimum(np.searchsorted(held, new), len(held) - 1)
                hit = held[i] == new
                total[hit] += impacts[i[hit]]
                seen[places[i[hit]]] = True
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, total])
            # The last entry of ``seen`` is never met: an exhausted list has no more to add.
            runs = [run + int(np.argmin(seen[run:])) for run, seen in zip(runs, met_places)]
            unmet = sum(int(self.impacts[entries[run]]) for run, entries in zip(runs, by_impact) if run < len(entries))
            lowest = max(int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0, 1)
            keep = scores >= lowest
            rows, scores = rows[keep], scores[keep]
            if unmet < lowest:
                break
            at, step = at + step, 2 * step
        return rows, scores


def _search(postings: DataFrame, queries: list[tuple], terms: list[bytes], k: int, item_type: str) -> DataFrame:
    """``item, doc_id, score``: for each query and task, the documents that may be among the best ``k``."""
    number = {t: i for i, t in enumerate(terms)}
    numbered = [(item, sorted(number[t] for t in words)) for item, words in queries]
    n_docs, n_all = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(terms))], np.int64)
    kind = pa.int64() if item_type == "bigint" else pa.string()

    def find(held_batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held_batches).combine_chunks()
        ids, size = table.column("doc_id").combine_chunks(), table.column("n_terms").to_numpy()
        per_row = table.column("terms").combine_chunks().value_lengths().to_numpy()
        which = table.column("terms").combine_chunks().flatten().to_numpy()
        times = table.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
        rows = np.repeat(np.arange(len(ids)), per_row)
        length = 100 - 50 + (50 * size * n_docs) // max(n_all, 1)
        impacts = weights[which] * ((1_000_000_000 * times) // (1000 * times + 20 * length[rows]))
        impact_lists = ImpactLists(rows, which, impacts, len(ids), len(terms))
        for item, query in numbered:
            found, scores = impact_lists.best(query, k)
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(found), kind), ids.take(pa.array(found)), pa.array(scores)], names=["item", "doc_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_batches: list[pa.RecordBatch] = []
        entries = 0
        for batch in batches:
            held_batches.append(batch)
            entries += len(batch.column("terms").flatten())
            if entries > _HELD_ENTRIES:
                yield from find(held_batches)
                held_batches, entries = [], 0
        if held_batches:
            yield from find(held_batches)

    return postings.mapInArrow(search, f"item {item_type}, doc_id long, score long")


def best_documents(documents: DataFrame, queries: DataFrame, k: int = 50, item: str = "item_id") -> DataFrame:
    """``item, rank, doc_id, score``: the ``k`` highest-scoring documents of each row of ``queries``.

    A term weighs more the fewer documents hold it, and a document scores less for
    a term the longer it is.  A query's terms count once each.  Scores are whole
    numbers above 0; equal scores are ranked by ``doc_id``, null last.

    Texts are read whole.  A null or empty text has no terms; without documents or
    terms there are no rows.  Documents that repeat are ranked each by itself.  Texts of
    queries with the same ``item`` are searched as one.  Other columns are ignored.  Queries are taken in
    blocks that fit the driver, whatever their number.
    """
    queries = queries.select(item, "text")
    item_type = "bigint" if queries.schema[item].dataType.typeName() in ("long", "integer", "short", "byte") else "string"
    queries = queries.withColumn(item, F.col(item).cast(item_type))
    blocks = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    found = []
    for block in range(blocks):
        asked: dict[object, set[bytes]] = {}
        for name, text in queries.filter(F.pmod(F.xxhash64(item), F.lit(blocks)) == block).toLocalIterator():
            asked.setdefault(name, set()).update(terms_of(text))
        terms = sorted(set().union(*asked.values()))
        postings = stored(_postings(documents, terms), "postings")
        found.append(_search(postings, list(asked.items()), terms, k, item_type))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item), "rank", "doc_id", "score")
