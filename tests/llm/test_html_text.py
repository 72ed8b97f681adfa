"""Tests for visible text extraction from synthetic HTML pages."""

import random
import time

import pytest

from pricetrail.llm.html_text import extract_text, extract_visible_text
from tests.llm.corpus import LONG_TEXT, create_df, with_clashing_columns
from tests.support import row_multiset

RENDERING_CASES = {
    "inline tags": ("<p> A <b>bold</b>ly\n\t<i> put </i> word", "A boldly put word"),
    "blocks and margins": (
        "a<div>b</div><h1>c</h1><p>d</p><hr>e",
        "a\nb\n\nc\n\nd\n\ne",
    ),
    "line breaks": ("<br>a<br>b<br><br>c<br><p>d</br>e<br><br>", "a\nb\n\nc\n\nd\ne"),
    "implied paragraph ends": (
        "<p hidden><b>a<p>b<div>c</div>d</p>e",
        "b\n\nc\nd\n\ne",
    ),
    "references": (
        "&lt;a&gt; &amp;amp; &copy 1&nbsp;&nbsp;2 &#x8336;",
        "<a> &amp; © 1  2 茶",
    ),
    "stray brackets": ('1 < 2 <a title="x>y" href=z>3</a> > 0 <b', "1 < 2 3 > 0"),
    "head, scripts and comments": (
        '<!DOCTYPE html><head><title>t</title><script>x="</p>"</script>a<!-- <p>b -->c<style>p{}',
        "ac",
    ),
    "hiding": (
        '<i hidden>a</i><i style="color:red; DISPLAY : none">b</i><template><p>c</template>'
        "<dialog>d</dialog><input type=hidden value=e><i aria-hidden=true>f</i>",
        "f",
    ),
    "visibility is inherited and can be taken back": (
        '<div style="visibility:hidden">a<b style="visibility:visible">b</b>c</div>d',
        "b\nd",
    ),
    "details": (
        "<details><summary>a</summary>b</details><details open>c</details>",
        "a\nc",
    ),
    "display": (
        'a<b style="display:block">b</b><div style="display:inline">c</div>d',
        "a\nb\ncd",
    ),
    "preformatted": (
        "a<pre>\n  b  <i>c</i>\r\n\n d\n</pre>e",
        "a\n\n  b  c\n\n d\n\ne",
    ),
    "nested lists without end tags": (
        "<ul><li>a<ol start=9><li>b<br>c<li hidden>x<li>d</ol><li>e</ul>f",
        "* a\n  9. b\n     c\n  10. d\n* e\n\nf",
    ),
    "counting down": ("<ol reversed><li>a<li value=7>b<li>c</ol>", "3. a\n7. b\n6. c"),
    "quotes and definitions": (
        "<blockquote><p>a<p>b</blockquote><dl><dt>c<dd>d<dt>e</dl>",
        "    a\n\n    b\n\nc\n    d\ne",
    ),
    "table without end tags": (
        "<table><caption>Pots<th>Name<th>Price<tr><td>茶<td>5<tr hidden><td>x<tr><td><td>7</table>",
        "Pots\nName  Price\n茶    5\n      7",
    ),
    "spans and tall cells": (
        "<table><tr><td rowspan=2>a<td>b<br>bb<td>c<tr><td>d<td>e<tr><td colspan=2>wide cell<td>f",
        "a  b       c\n   bb\n   d       e\nwide cell  f",
    ),
    "nested table and stray text": (
        "<table>x<tr><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>",
        "x\na  b   c  f\n   dd  e",
    ),
    "misnested tags": ("<b>a<div>b</b>c</div></span>d<td>e", "a\nbc\nde"),
    "inline drawing": (
        "<svg><defs><path/></defs><title>a</title><text>b</text></svg> c",
        "b c",
    ),
}


@pytest.mark.parametrize("html, text", RENDERING_CASES.values(), ids=RENDERING_CASES)
def test_extracts_visible_text(html, text):
    assert extract_visible_text(html) == text


def test_preserves_visible_words_in_malformed_html():
    rng = random.Random(1)
    tags = "p b a br div ul ol li dl dd table caption tbody tr td th form pre h1 option".split()
    for _ in range(400):
        words = [f"[{i}]" for i in range(40)]
        fragments = (
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}>{word}" for word in words
        )
        text = extract_visible_text("".join(fragments))
        assert all(text.count(word) == 1 for word in words)


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<ul><li>", "<table><td>", "</b>", '<a b="', "<!", "<", "&#1"]
    + ["<td rowspan=9999>y<tr>"],
)
def test_parses_pathological_input_quickly_without_recursion_error(piece):
    start_time = time.process_time()
    assert "x" in extract_visible_text("x<table>" + piece * 20_000)
    assert time.process_time() - start_time < 5


def test_extracts_text_for_every_row(spark):
    rows = [(1, None), (2, ""), (None, "<p>a"), (None, "<p>a"), (3, f"<p>{LONG_TEXT}")]
    pages = with_clashing_columns(
        create_df(spark, rows, "page_id long, html string, text int")
    )
    assert row_multiset(extract_text(pages).select("page_id", "text")) == row_multiset(
        [(1, ""), (2, ""), (None, "a"), (None, "a"), (3, LONG_TEXT)]
    )
    assert extract_text(pages.limit(0)).isEmpty()
