"""Plain-Python statements of the search and vocabulary rules, used as brute-force references."""

from __future__ import annotations

import re
import unicodedata

SPECIAL = {"ß": "ss", "æ": "ae", "ø": "o", "ẞ": "ss", "Æ": "ae", "Ø": "o"}


def fold(text: str, lower: bool = True) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    stripped = "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))
    for a, b in SPECIAL.items():
        stripped = stripped.replace(a, b)
    return stripped.lower() if lower else stripped


def tokens(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", fold(text))


def document(title, abstract) -> str:
    return (title or "") + " " + (abstract or "")


def all_words_terms(query: str) -> set[str]:
    return set(re.findall(r"[a-z0-9]+", fold(fold(query, lower=False).replace(" with ", " "))))


def any_of_clauses(query: str) -> list[list[set[str]]]:
    words = [w for w in re.sub(r"[()]", "", query).split() if w]
    clauses: list[list[set[str]]] = []
    prev_or = False
    current: list[set[str]] | None = None
    for w in words:
        if w == "or":
            prev_or = True
            continue
        if not prev_or or current is None:
            current = []
            clauses.append(current)
        prev_or = False
        terms = set(tokens(w))
        if terms:
            current.append(terms)
    return [c for c in clauses if c]


def matches_all(query: str, doc_terms: set[str]) -> bool:
    terms = all_words_terms(query)
    return bool(terms) and terms <= doc_terms


def matches_any_of(query: str, doc_terms: set[str]) -> bool:
    clauses = any_of_clauses(query)
    return bool(clauses) and all(any(w <= doc_terms for w in c) for c in clauses)
