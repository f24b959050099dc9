"""Tests that HTML text extraction matches handwritten layouts and preserves all visible words."""

import html as entities
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kithlex.llm import html, queries
from kithlex.llm.html.layout import render
from kithlex.llm.html.tree import parse
from tests.llm.corpus import documents, generate_text, read_sample_rows
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_data_dir

# Synthetic HTML, much of it intentionally malformed, mapped to the expected text.
PAGES = {
    "<h1>Title</h1><p>One\n  two<p>Th<b>r</b>ee<br>four": "Title\n\nOne two\n\nThree\nfour",
    "<div>a</div><div><div> b </div></div>c <i> d</i>": "a\nb\nc d",
    "<ul><li>a<li>b<ol start=9><li>c<li><p>d<br>e</ol><li></ul>f": (
        "- a\n- b\n  9. c\n  10. d\n      e\n\nf"
    ),
    "<ol><li value=5>a<li><ul><li>b</ul></ol>": "5. a\n6. - b",
    "<ol type=a start=26><li>x<li>y<ol type=I start=1994><li>z</ol></ol>": (
        "z. x\naa. y\n    MCMXCIV. z"
    ),
    "<ol reversed type=i><li>a<li hidden>no<li>b</ol><ol reversed start=1 type=A><li>c<li>d": (
        "ii. a\ni. b\n\nA. c\n0. d"
    ),
    "<table><td>total<td>1000<tr align=RIGHT><td style='text-align: center'>a<td>7</table>": (
        "total  1000\n  a       7"
    ),
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>": (
        "term\n  meaning\nnext\n\n  said"
    ),
    "<pre>\n a  b\n\n c</pre><span style='white-space: pre'>d  e</span>": " a  b\n\n c\n\nd  e",
    "<table><caption>Sizes<tr><th>name<th>n<tr><td>日本語<td>1<tr><td>a<br>b<td>22</table>": (
        "Sizes\nname    n\n日本語  1\na       22\nb"
    ),
    "<table><td rowspan=2>a<td>bb<td>c<tr><td>d<td>e<tr><td colspan=2>f<td>g</table>": (
        "a  bb  c\n   d   e\nf      g"
    ),
    "<table>stray<tr><td><table><td>a<td>b</table><td>c</table>": "stray\n\na  b  c",
    "<script>if (a<b) '</p>'</script><style>p{}</style><!-- <p>no -->yes<template><p>no": "yes",
    "<p hidden>no<p style='color:red; DISPLAY: none'>no<p>yes<dialog>no</dialog>": "yes",
    "<div style=visibility:hidden>no<b style='visibility: visible'>yes</b></div>": "yes",
    "<details><summary>yes</summary>no</details><details open>too</details>": "yes\ntoo",
    "<a title='a > b' href=x>1 < 2 &amp; &#x41;&nbsp;&copy</a><img alt=no><![if x]><?php ?>": (
        "1 < 2 & A\xa0©"
    ),
    "<b>a<p>b</b>c</p></div></p>d<svg><title>no</title><path/><text>e</text></svg><a href='": (
        "a\n\nbc\n\nde"
    ),
    "&#" + "9" * 5000 + ";": "\ufffd",
}

TAGS = "p div b a ul ol li table tr td th tbody caption pre h1 dl dd dt br select option".split()
TAG_SOUP = st.lists(
    st.sampled_from([*(f"<{s}{tag}>" for tag in TAGS for s in ("", "/")), *["@"] * 20])
)


@pytest.mark.parametrize("page", PAGES, ids=range(len(PAGES)))
def test_layout(page):
    assert render(parse(page)[1]) == PAGES[page]


@settings(max_examples=1000, deadline=None)
@given(TAG_SOUP)
def test_tag_soup_preserves_all_words(parts):
    page = "".join(f" w{n}x " if part == "@" else part for n, part in enumerate(parts))
    rendered = render(parse(page)[1])
    assert sorted(re.findall(r"w\d+x", rendered)) == sorted(re.findall(r"w\d+x", page))


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<table><tr><td>", "<ul><li>"])
def test_deep_nesting_preserves_all_words(opening):
    assert render(parse(f"{opening}word " * 3000)[1]).count("word") == 3000


@pytest.mark.parametrize("opening", ["<font>", "<span>", "<section>"])
@pytest.mark.parametrize("depth", [127, 3000])
def test_unclosed_tags_do_not_change_the_layout(opening, depth):
    for page, expected in PAGES.items():
        assert render(parse(opening * depth + page)[1]) == expected


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<table><tr><td>", "<blockquote>"])
def test_deep_nesting_omits_hidden_text_and_separates_cells(opening):
    page = (
        "<div hidden><p>no</p>no</div><table><tr><td>a<td>b<tr hidden><td>no</table>c"
    )
    assert render(parse(opening * 3000 + page)[1]).split() == ["a", "b", "c"]


def test_large_table_padding_is_bounded():
    page = "<table>" + "<td>word" * 3000 + "<br>word" * 3000
    rendered = render(parse(page)[1])
    assert rendered.count("word") == 6000 and len(rendered) < 100 * len(page)


def test_extract_handles_edge_case_rows(spark):
    long_text = generate_text(1, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"<p>{long_text}"),
        *[(None, "<title> A  &amp; b</title>text")] * 2,
    ]
    expected = [
        (1, None, ""),
        (2, None, ""),
        (3, None, long_text),
        *[(None, "A & b", "text")] * 2,
    ]
    page = html.extract(F.col("text"))
    assert_same_rows(
        documents(spark, rows).select("doc_id", page["title"], page["text"]), expected
    )
    assert collect_sorted_rows(documents(spark, []).select(page["text"])) == []


def test_query_extracts_all_body_words(spark):
    text_by_page_id = {
        row[0]: row[3]
        for row in collect_sorted_rows(
            queries.page_texts(spark, get_sample_data_dir("sf0.001"))
        )
    }
    for page_id, source in read_sample_rows("pages", "page_id", "html"):
        body = entities.unescape(re.sub("<[^>]*>", " ", source.partition("<body>")[2]))
        assert re.findall(r"\w+", text_by_page_id.pop(page_id)) == re.findall(
            r"\w+", body
        )
    assert not text_by_page_id
