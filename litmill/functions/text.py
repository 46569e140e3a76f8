"""Column expressions for query strings and document text.

Everything here returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage codegen on the executors.  The accent-folding table is
derived once, on the Python side, from the Unicode database and handed to
``translate`` as two literal strings.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters that do not decompose under NFD but still fold, as the search
# semantics require: sharp s, ash and slashed o.
SPECIAL_FOLDS = (("ß", "ss"), ("æ", "ae"), ("ø", "o"), ("ẞ", "SS"), ("Æ", "AE"), ("Ø", "O"))

# Tokens are maximal runs of these characters in folded, lower-cased text.
TOKEN_PATTERN = "[a-z0-9]+"

# Words that a conjunctive query drops: the lower-case connective ``with``
# between spaces.
WITH_CONNECTIVE = " with "

# Connectives that the vocabulary rewrite turns into a plain ``or``, in the
# order they are applied.
OR_CONNECTIVES = (" and/or ", " or/and ")

# An ``a or b`` pair to be parenthesised: the left word may carry hyphens,
# the right one may not.
ALTERNATIVE_PAIR = r"([\p{L}\p{N}_-]+ or [\p{L}\p{N}_]+)"

# Characters a file-name slug keeps; every other character becomes ``_``.
SLUG_DROP = r"[^\p{L}\p{N} ._]"

# ASCII white space, trimmed from both ends of raw lines.
WHITESPACE_EDGES = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


@lru_cache(maxsize=1)
def fold_table() -> tuple[str, str]:
    """Return ``(source, target)`` strings for ``translate``.

    Every BMP character whose canonical decomposition is one base character
    plus combining marks maps to that base character; combining marks on
    their own are deleted (they sit at the end of ``source`` with no
    counterpart in ``target``).
    """
    src, dst, marks = [], [], []
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if unicodedata.category(ch).startswith("M"):
            marks.append(ch)
            continue
        base = "".join(
            c for c in unicodedata.normalize("NFD", ch) if not unicodedata.category(c).startswith("M")
        )
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src) + "".join(marks), "".join(dst)


def fold(c: Column | str, lower: bool = True) -> Column:
    """Remove diacritics, expand the special letters, optionally lower-case."""
    col = F.col(c) if isinstance(c, str) else c
    src, dst = fold_table()
    out = F.translate(col, src, dst)
    for a, b in SPECIAL_FOLDS:
        out = F.replace(out, F.lit(a), F.lit(b))
    return F.lower(out) if lower else out


def tokens(folded_lower: Column) -> Column:
    """All tokens of an already folded, lower-cased text, in order."""
    return F.regexp_extract_all(folded_lower, F.lit(TOKEN_PATTERN), 0)


def document_text(title: str = "title", abstract: str = "abstract") -> Column:
    """Title and abstract joined by one space, null read as empty."""
    return F.concat_ws(" ", F.coalesce(F.col(title), F.lit("")), F.coalesce(F.col(abstract), F.lit("")))


def drop_with(c: Column) -> Column:
    """Replace each non-overlapping `` with `` by one space."""
    return F.replace(c, F.lit(WITH_CONNECTIVE), F.lit(" "))


def conjunctive_pieces(query: Column) -> Column:
    """Fold (case kept), drop `` with ``, split on white space, drop empties."""
    return F.array_remove(F.split(drop_with(fold(query, lower=False)), r"\s+"), "")


def conjunctive_terms(query: Column) -> Column:
    """Distinct search terms of an all-words query."""
    return F.array_distinct(tokens(F.lower(drop_with(fold(query, lower=False)))))


def normalize_connectives(name: Column) -> Column:
    """``and/or`` then ``or/and`` become ``or``, space-delimited, case-sensitive."""
    out = name
    for conn in OR_CONNECTIVES:
        out = F.replace(out, F.lit(conn), F.lit(" or "))
    return out


def group_alternatives(q: Column) -> Column:
    """Parenthesise each non-overlapping ``word or word``, left to right."""
    return F.regexp_replace(q, ALTERNATIVE_PAIR, "($1)")


def vocabulary_query(name: Column) -> Column:
    """The search string derived from a disorder name."""
    return group_alternatives(normalize_connectives(name))


def slug(query: Column) -> Column:
    """File-name slug: unsafe characters to ``_``, trailing spaces removed."""
    return F.regexp_replace(F.regexp_replace(query, SLUG_DROP, "_"), " +$", "")


def trim_ws(c: Column) -> Column:
    """Trim ASCII white space (space, tab, CR, LF, FF, VT) at both ends."""
    return F.regexp_replace(c, WHITESPACE_EDGES, "")


def contains_keyword(c: Column, keyword: str) -> Column:
    """Case-insensitive substring test."""
    return F.lower(c).contains(keyword.lower())
