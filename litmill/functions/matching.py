"""Which documents of a block satisfy which queries, by lists of the documents that hold each term."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa


def _in_all(lists: list[np.ndarray], seen: np.ndarray) -> np.ndarray:
    """Numbers that are in every list; ``seen`` is false for every number, before and after."""
    found, *others = sorted(lists, key=len)
    for other in others:
        if len(found) * 32 < len(other):
            found = found[other.take(other.searchsorted(found), mode="clip") == found]
        else:
            seen[other] = True
            found = found[seen[found]]
            seen[other] = False
    return found


def _in_any(lists: list[np.ndarray]) -> np.ndarray:
    return lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))


def match_block(documents: pa.Table, queries: pa.Table) -> pa.Table:
    """``(query, pmids)`` of the queries that match any of the documents.

    ``documents`` holds ``(pmid, term)`` and ``queries`` holds ``(query, clauses)``, the clauses as JSON.
    """
    ids = documents["pmid"].combine_chunks().dictionary_encode("encode")
    terms = documents["term"].combine_chunks().dictionary_encode()
    n = max(len(ids.dictionary), 1)
    held = np.unique(terms.indices.to_numpy().astype(np.int64) * n + ids.indices.to_numpy())
    holders = dict(zip(terms.dictionary.to_pylist(), np.split(held % n, held.searchsorted(np.arange(1, len(terms.dictionary)) * n))))
    none, seen = np.empty(0, np.int64), np.zeros(n, bool)
    matched, found = [], [none]
    for place, clauses in enumerate(queries["clauses"].to_pylist()):
        words = [[_in_all([holders.get(t, none) for t in word], seen) for word in clause] for clause in json.loads(clauses)]
        pmids = _in_all([_in_any(clause) for clause in words], seen)
        if len(pmids):
            matched.append(place)
            found.append(pmids)
    ends = pa.array(np.cumsum([len(f) for f in found]), pa.int32())
    return pa.table({
        "query": queries["query"].take(pa.array(matched, pa.int64())),
        "pmids": pa.ListArray.from_arrays(ends, ids.dictionary.take(pa.array(np.concatenate(found)))),
    })
