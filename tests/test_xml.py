"""Well-formedness and record extraction of the XML helpers."""

from __future__ import annotations

import pyarrow as pa

from litmill.functions import xml

HEAD = '<?xml version="1.0"?>\n<!DOCTYPE S PUBLIC "-//X//DTD//EN" "missing.dtd">\n'


def art(pmid: str, body: str = "t") -> str:
    return f'<PubmedArticle><MedlineCitation><PMID Version="1">{pmid}</PMID><T>{body}</T></MedlineCitation></PubmedArticle>'


def test_set_children_exact_text():
    a, b = art("11", "x &amp; y"), art(" 12 ")
    ok, rows = xml.parse_article_set(HEAD + f"<PubmedArticleSet>{a}\n{b}</PubmedArticleSet>\n<!-- end -->\n")
    assert ok
    assert rows == [(1, 11, a), (2, 12, b)]


def test_malformed_sets():
    good = f"<PubmedArticleSet>{art('1')}</PubmedArticleSet>"
    for bad in [good[:-5], good.replace("<T>t", "<T>a & b"), good + "trailing", "", good + "<x/>"]:
        assert xml.parse_article_set(bad) == (False, [])
        assert xml.root_name(bad) is None
    assert xml.parse_article_set("<PubmedArticleSet/>") == (True, [])


def test_non_ascii_offsets():
    a = art("5", "Ménière ß 😀")
    ok, rows = xml.parse_article_set(f"<PubmedArticleSet><PubmedArticle/>{a}</PubmedArticleSet>")
    assert ok and rows[1] == (2, 5, a) and rows[0] == (1, None, "<PubmedArticle/>")


def test_disorders_nested_and_first_name_only():
    doc = (
        "<R><Disorder><Name>Outer</Name><Name>Second</Name><ChildList>"
        "<Disorder><Name>Inner &amp; co</Name></Disorder></ChildList>"
        "<DisorderType><Name>Type</Name></DisorderType></Disorder>"
        "<Synonym><Name>Syn</Name></Synonym><Disorder><Code>1</Code></Disorder></R>"
    )
    assert xml.parse_disorders(doc) == (True, [(1, "Outer"), (2, "Inner & co"), (3, None)])
    assert xml.parse_disorders(doc[:-3]) == (False, [])


def test_count_statuses():
    assert xml.parse_count("<r><Count> 3 </Count><Count>9</Count></r>") == ("ok", 3)
    assert xml.parse_count("<r><Count></Count></r>") == ("empty_count", 0)
    assert xml.parse_count("<r><Other/></r>") == ("missing_count", 0)
    assert xml.parse_count("<r><Count>-4</Count></r>") == ("non_numeric", 0)
    assert xml.parse_count("<r><Count>3</Count>") == ("malformed", 0)
    assert xml.parse_count("") == ("malformed", 0)
    assert xml.parse_count("<r><x><Count>4</Count></x></r>") == ("missing_count", 0)


def test_articles_of_large_sets_leave_in_parts():
    article = "<PubmedArticle><MedlineCitation><PMID>1</PMID></MedlineCitation>" + "x" * 1000 + "</PubmedArticle>"
    sets = [f"<PubmedArticleSet>{article * 5000}</PubmedArticleSet>"] * 3 + ["<PubmedArticleSet>", None]
    batch = pa.RecordBatch.from_pydict({"set_name": list("abcde"), "set_bytes": [1, 2, 3, 4, None], "xml": pa.array(sets, pa.string())})
    parts = list(xml.parse_article_sets(iter([batch])))
    assert [p.num_rows for p in parts] == [5001, 5001, 5001, 2]
    assert parts[-1].to_pylist()[1] == {"set_name": "e", "set_bytes": None, "well_formed": False, "position": None, "pmid": None, "article_xml": None}
