"""XML well-formedness and record extraction, as small Arrow-batched helpers.

Spark's ``xpath`` functions fail the whole job on a malformed document and
try to load external DTDs, and ``from_xml`` accepts trailing text after the
root.  The archive's documents need an exact all-or-nothing check, so each
document is parsed once with the standard library's expat parser inside a
vectorised UDF or ``mapInPandas`` task.  No external entity or DTD is ever
fetched.  The helpers only report structure (status, offsets, keys, names);
grouping, deduplication and joins stay in Spark.
"""

from __future__ import annotations

import xml.etree.ElementTree as ElementTree
import xml.parsers.expat as expat
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def whole_number(text: str) -> int | None:
    """The value of a run of ASCII digits that fits a long, whatever its leading zeros."""
    digits = text.lstrip("0")
    if not text or not text.isascii() or not text.isdigit() or len(digits) > 19:
        return None
    value = int(digits or "0")
    return value if value < 1 << 63 else None


def _parser() -> expat.XMLParserType:
    # Documents come decoded, so the encoding that they declare no longer holds.
    p = expat.ParserCreate("utf-8")
    p.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_NEVER)
    return p


def root_name(doc: str | None) -> str | None:
    """Root element name of a well-formed document, else None.

    Well-formed means one document followed only by white space, comments or
    processing instructions; expat reports anything else as junk.
    """
    if doc is None:
        return None
    p = _parser()
    found: list[str] = []

    def start(name, attrs):
        if not found:
            found.append(name)

    p.StartElementHandler = start
    try:
        p.Parse(doc, True)
    except expat.ExpatError:
        return None
    return found[0] if found else None


def parse_article_set(doc: str | None) -> tuple[bool, list[tuple[int, int | None, str]]]:
    """Direct ``PubmedArticle`` children of the root: (position, pmid, text as written).

    Returns ``(False, [])`` for a malformed set.  pmid is the integer text of
    the first ``MedlineCitation/PMID`` inside the article, or None.
    """
    if doc is None:
        return False, []
    data = doc.encode("utf-8")
    p = _parser()
    depth = 0
    out: list[tuple[int, int | None, str]] = []
    state = {"start": -1, "in_mc": False, "in_pmid": False, "pmid_text": None, "buf": []}

    def start(name, attrs):
        nonlocal depth
        depth += 1
        if depth == 2 and name == "PubmedArticle":
            state.update(start=p.CurrentByteIndex, in_mc=False, in_pmid=False, pmid_text=None, buf=[])
        elif state["start"] >= 0 and depth == 3 and name == "MedlineCitation":
            state["in_mc"] = True
        elif state["in_mc"] and depth == 4 and name == "PMID" and state["pmid_text"] is None:
            state["in_pmid"] = True
            state["buf"] = []

    def end(name):
        nonlocal depth
        if state["in_pmid"] and depth == 4:
            state["in_pmid"] = False
            state["pmid_text"] = "".join(state["buf"])
        elif state["in_mc"] and depth == 3:
            state["in_mc"] = False
        elif depth == 2 and state["start"] >= 0:
            begin = state["start"]
            pos = p.CurrentByteIndex
            # An end tag starts at pos; for an empty-element tag pos is already past it.
            stop = data.index(b">", pos) + 1 if data.startswith(b"</", pos) else pos
            text = data[begin:stop].decode("utf-8")
            pmid = None
            raw = state["pmid_text"]
            if raw is not None:
                raw = raw.strip()
                if (n := whole_number(raw)) is not None:
                    pmid = n
            out.append((len(out) + 1, pmid, text))
            state["start"] = -1
        depth -= 1

    def chars(text):
        if state["in_pmid"]:
            state["buf"].append(text)

    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = chars
    try:
        p.Parse(data, True)
    except expat.ExpatError:
        return False, []
    return True, out


def citation_text(article: str | None) -> tuple[str, str]:
    """Title and abstract of a ``PubmedArticle`` element, entities decoded and inner tags removed.

    The parts of an abstract are joined by spaces.  What is missing is empty, and so is everything of an
    element that does not parse.
    """
    try:
        found = ElementTree.fromstring(article or "").find("MedlineCitation/Article")
    except ElementTree.ParseError:
        found = None
    if found is None:
        return "", ""
    title = found.find("ArticleTitle")
    parts = found.findall("Abstract/AbstractText")
    return "" if title is None else "".join(title.itertext()), " ".join("".join(p.itertext()) for p in parts)


_ARTICLE_ID = ["article", "front", "article-meta", "article-id"]


def article_pmid(doc: str | None) -> int | None:
    """The first positive whole number among the ``pmid`` ids in an article's metadata.

    None for a malformed document, another root element, or an article without such an id.
    """
    if doc is None:
        return None
    p = _parser()
    path: list[str] = []
    found: list[int] = []
    text: list[str] | None = None

    def start(name, attrs):
        nonlocal text
        path.append(name)
        if path == _ARTICLE_ID and attrs.get("pub-id-type") == "pmid":
            text = []

    def end(name):
        nonlocal text
        if text is not None and path == _ARTICLE_ID:
            if n := whole_number("".join(text).strip()):
                found.append(n)
            text = None
        path.pop()

    def chars(data):
        if text is not None:
            text.append(data)

    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = chars
    try:
        p.Parse(doc, True)
    except expat.ExpatError:
        return None
    return found[0] if found else None


def parse_disorders(doc: str | None) -> tuple[bool, list[tuple[int, str | None]]]:
    """Every ``Disorder`` element at any depth in document order: (ordinal, first Name text).

    The name is the character data of the disorder's first direct ``Name``
    child, entities decoded; None when the disorder has no such child.
    """
    if doc is None:
        return False, []
    p = _parser()
    stack: list[str] = []
    disorders: list[list] = []  # [ordinal, depth, name or None, seen_name]
    open_dis: list[int] = []
    name_buf: list[str] | None = None
    name_owner: int | None = None

    def start(name, attrs):
        nonlocal name_buf, name_owner
        stack.append(name)
        d = len(stack)
        if name == "Disorder":
            disorders.append([len(disorders) + 1, d, None, False])
            open_dis.append(len(disorders) - 1)
        elif name == "Name" and open_dis:
            idx = open_dis[-1]
            rec = disorders[idx]
            if rec[1] == d - 1 and not rec[3]:
                rec[3] = True
                name_buf = []
                name_owner = idx

    def end(name):
        nonlocal name_buf, name_owner
        d = len(stack)
        if name == "Name" and name_owner is not None and disorders[name_owner][1] == d - 1:
            disorders[name_owner][2] = "".join(name_buf or [])
            name_buf = None
            name_owner = None
        if name == "Disorder" and open_dis and disorders[open_dis[-1]][1] == d:
            open_dis.pop()
        stack.pop()

    def chars(text):
        if name_buf is not None and name_owner is not None and len(stack) == disorders[name_owner][1] + 1:
            name_buf.append(text)

    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = chars
    try:
        p.Parse(doc, True)
    except expat.ExpatError:
        return False, []
    return True, [(rec[0], rec[2]) for rec in disorders]


def parse_count(doc: str | None) -> tuple[str, int]:
    """Status and hit count of a search response.

    Status is tested in order: ``malformed``, ``missing_count`` (the root has
    no ``Count`` child), ``empty_count``, ``non_numeric``, else ``ok``.
    """
    if doc is None:
        return "malformed", 0
    p = _parser()
    depth = 0
    state = {"seen": False, "in": False, "buf": []}

    def start(name, attrs):
        nonlocal depth
        depth += 1
        if depth == 2 and name == "Count" and not state["seen"]:
            state["seen"] = True
            state["in"] = True

    def end(name):
        nonlocal depth
        if depth == 2 and state["in"]:
            state["in"] = False
        depth -= 1

    def chars(text):
        if state["in"] and depth == 2:
            state["buf"].append(text)

    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = chars
    try:
        p.Parse(doc, True)
    except expat.ExpatError:
        return "malformed", 0
    if not state["seen"]:
        return "missing_count", 0
    text = "".join(state["buf"]).strip()
    if not text:
        return "empty_count", 0
    n = whole_number(text)
    return ("non_numeric", 0) if n is None else ("ok", n)


def _is_record(kind: str | None, path: list[str]) -> bool:
    if kind == "response":
        return path[1:] == ["IdList", "Id"]
    if kind == "article_set":
        return path[1:] == ["PubmedArticle"]
    return kind == "vocabulary" and path[-1] == "Disorder"


def record_count(doc: str | None, kind: str | None) -> int | None:
    """Records of a work file: ids of a ``response``, articles of an ``article_set``, disorders of a ``vocabulary``.

    None for a malformed document, 0 for a well-formed one of another kind.
    """
    if doc is None:
        return None
    p = _parser()
    path: list[str] = []
    found = 0

    def start(name, attrs):
        nonlocal found
        path.append(name)
        found += _is_record(kind, path)

    p.StartElementHandler = start
    p.EndElementHandler = lambda name: path.pop()
    try:
        p.Parse(doc, True)
    except expat.ExpatError:
        return None
    return found


# --- Spark wrappers ---------------------------------------------------------


def _root_names(docs: pd.Series) -> pd.Series:
    return docs.map(root_name)


def _pmids(docs: pd.Series) -> pd.Series:
    return pd.Series([article_pmid(d) for d in docs], dtype="Int64")


def _record_counts(docs: pd.Series, kinds: pd.Series) -> pd.Series:
    return pd.Series([record_count(d, k) for d, k in zip(docs, kinds)], dtype="Int64")


def _counts(docs: pd.Series) -> pd.DataFrame:
    parsed = [parse_count(d) for d in docs]
    return pd.DataFrame({"status": [s for s, _ in parsed], "hit_count": [c for _, c in parsed]})


def _citations(articles: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([citation_text(a) for a in articles], columns=["title", "abstract"])


@lru_cache(maxsize=None)
def _udfs() -> dict:
    # Built on first use: creating a pandas UDF needs an active session.
    return {
        "root": F.pandas_udf(_root_names, T.StringType()),
        "pmid": F.pandas_udf(_pmids, T.LongType()),
        "records": F.pandas_udf(_record_counts, T.LongType()),
        "count": F.pandas_udf(_counts, "status string, hit_count long"),
        "citation": F.pandas_udf(_citations, "title string, abstract string"),
    }


def xml_root(doc: Column) -> Column:
    """Root element name of each well-formed document; null when malformed."""
    return _udfs()["root"](doc)


def well_formed(doc: Column) -> Column:
    """True when the document is one well-formed XML document."""
    return xml_root(doc).isNotNull()


def own_pmid(article: Column) -> Column:
    """The pmid that each full-text article gives for itself; null when it has none or is malformed."""
    return _udfs()["pmid"](article)


def records_in(doc: Column, kind: Column) -> Column:
    """The number of records of each work file, by its kind; null when malformed."""
    return _udfs()["records"](doc, kind)


def response_count(doc: Column) -> Column:
    """Struct of parse ``status`` and ``hit_count`` of each search response."""
    return _udfs()["count"](doc)


def citation(article: Column) -> Column:
    """Struct of ``title`` and ``abstract`` of each ``PubmedArticle`` element."""
    return _udfs()["citation"](article)


SET_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("set_name", T.StringType()),
        T.StructField("set_bytes", T.LongType()),
        T.StructField("well_formed", T.BooleanType()),
        T.StructField("position", T.LongType()),
        T.StructField("pmid", T.LongType()),
        T.StructField("article_xml", T.StringType()),
    ]
)


# Characters of article sets whose articles are sent to Spark together, about.
HELD_CHARACTERS = 4 << 20


def _set_entries(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=SET_ENTRY_SCHEMA.fieldNames())


def parse_article_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`explode_article_sets`; sets are parsed one by one, and the articles of a few are held at a time."""
    for batch in batches:
        rows, held = [], 0
        for entry in zip(*batch.columns):
            name, size, doc = (value.as_py() for value in entry)
            ok, arts = parse_article_set(doc)
            rows.append((name, size, ok, None, None, None))
            rows.extend((name, size, ok, *art) for art in arts)
            held += len(doc or "")
            if held > HELD_CHARACTERS:
                yield _set_entries(rows)
                rows, held = [], 0
        if rows:
            yield _set_entries(rows)


def explode_article_sets(sets: DataFrame) -> DataFrame:
    """One row per (set, direct ``PubmedArticle`` child), plus one status row per set.

    The status row has a null ``position``; article rows carry the article's
    text exactly as written.  Malformed sets yield only their status row.
    """

    return sets.select("set_name", "set_bytes", "xml").mapInArrow(parse_article_sets, SET_ENTRY_SCHEMA)


DISORDER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("well_formed", T.BooleanType()),
        T.StructField("ordinal", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)


def explode_disorders(files: DataFrame) -> DataFrame:
    """One row per ``Disorder`` element, plus one status row (null ordinal) per file."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for name, doc in zip(pdf["file_name"], pdf["xml"]):
                ok, items = parse_disorders(doc)
                rows.append((name, ok, None, None))
                for ordinal, text in items:
                    rows.append((name, ok, ordinal, text))
            yield pd.DataFrame(rows, columns=DISORDER_SCHEMA.fieldNames())

    return files.select("file_name", "xml").mapInPandas(run, DISORDER_SCHEMA)
