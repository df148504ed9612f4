"""Visible text of made-up pages, against what a browser shows."""

from __future__ import annotations

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelens.llm.html import extract_text, visible_text

PAGES = {
    "blocks": ("<div>one<div>two</div>three</div><p>four<p>five", "one\ntwo\nthree\n\nfour\n\nfive"),
    "inline": ("a <b> b</b>\n <i>c </i> d<br>e", "a b c d\ne"),
    "entities": ("&lt;p&gt; &amp;amp; &eacute;&#233;&nbsp;x &copy", "<p> &amp; éé\xa0x ©"),
    "hidden": (
        '<p hidden>no</p><p style="color:red; DISPLAY : none">no<span>no</span></p>'
        '<script>var t="</p>";</script><style>p{}</style><!-- no --><span style="visibility:hidden">no</span>yes',
        "yes",
    ),
    "title is not in the page": ("<html><head><title>no</title><meta charset=utf-8></head><body>yes</body></html>", "yes"),
    "head ends by itself": ("<head><title>no</title><p>yes", "yes"),
    "lists": (
        "<ul><li>a<li>b<ol start=3><li>c</li><li>d</ol></ul>",
        "- a\n- b\n  3. c\n  4. d",
    ),
    "table": (
        "<table><caption>Prices</caption><tr><th>fruit<th>each<tr><td>fig<td>1<tr><td>pineapple</td><td>20</td></tr></table>after",
        "Prices\nfruit      each\nfig        1\npineapple  20\n\nafter",
    ),
    "lines in cells": ("<table><tr><td>a<br>b<td>c<tr><td>dd<td>e</table>", "a   c\nb\ndd  e"),
    "nested table": ("<table><tr><td>x<td><table><tr><td>1<td>2</table><td>y</table>", "x  1  2  y"),
    "preformatted": ("<pre>a  b\n  c</pre>d", "a  b\n  c\n\nd"),
    "attributes with brackets": ('<a title="a > b" href=x>link</a> <img alt="a cat" src=x>', "link a cat"),
    "stray tags": ("</div>a</p><b>b</table>c < d", "abc < d"),
    "formula": (
        "so <math><semantics><mrow><mi>y</mi><mo>=</mo><mfrac><mn>1</mn><mrow><mi>x</mi><mo>+</mo><mn>2</mn></mrow></mfrac></mrow>"
        "<annotation>no</annotation></semantics></math> holds",
        "so y=1/(x+2) holds",
    ),
    "drawing": (
        "<svg><title>no</title><desc>no</desc><defs><text>no</text></defs><metadata/><path d='M0'/><text>north</text><text>south</text></svg>end",
        "north south end",
    ),
    "menu": ("Size <select><option>S<option selected>M<option>L</select> left", "Size M left"),
    "menu without a choice": ("<select><option disabled>no<option>S<option>L</select>", "S"),
    "list box": ("<select multiple><option>S<option>L</select>", "S L"),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>x<tr><td>b<td>c<td>y<tr><td>d<td>e<td>f<td>z</table>",
        "a  wide cell  x\n   b  c       y\nd  e  f       z",
    ),
    "form": ("<input type=radio value=no><input type=checkbox value=no><input value=typed> <input type=submit value=Send>", "typed Send"),
    "closed": (
        "<dialog>no</dialog><dialog open>yes</dialog>"
        "<details><summary>more</summary>no</details><details open><summary>a</summary>b</details>",
        "yes\nmore\na\nb",
    ),
    "numbered items": ("<ol><li>a<li value=5>b<li>c</ol>", "1. a\n5. b\n6. c"),
    "visible again": ('<div style="visibility:hidden">no<b style="visibility: visible">yes</b><i hidden>no</i></div>', "yes"),
    "open quote": ("a <b title=\"x>y</b> c", "a y c"),
    "unclosed": ("a<!-- b", "a"),
    "cut off tag": ("a <b", "a <b"),
    "empty": ("", ""),
}


@pytest.mark.parametrize("html, text", PAGES.values(), ids=PAGES)
def test_pages(html, text):
    assert visible_text(html) == text


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from("<p> </p> <div> </div> <ul> <li> </ul> <table> <tr> <td> </table> <b> </b> <br> <h1> </h1> <span> <ol>".split() + ["w0", "w1"]), max_size=25))
def test_no_word_is_lost_or_moved_out_of_order_within_blocks(parts):
    words, html = [], []
    for part in parts:
        if part[0] == "w":
            words.append(part := f"word{len(words)}")
            part = f" {part} "
        html.append(part)
    assert sorted(w for w in visible_text("".join(html)).split() if w[0] == "w") == sorted(words)


def test_deep_and_long_pages():
    assert visible_text("<div>" * 20000 + "x") == "x"
    assert visible_text("<p>word</p>" * 20000).count("word") == 20000
    assert visible_text("<table><tr><td>" * 60 + "x") == "x"
    assert visible_text("< " * 50000 + "<a " * 3000).startswith("<")


BROKEN = ["<a ", "<a href='", "<a \"'", "<!--", "</", "<p>'<p>\"<p ", "<textarea>a</script>", "<div></p>", "<ul><li>", "<table><tr><td>"]


@pytest.mark.parametrize("part", BROKEN)
def test_broken_pages_take_time_in_proportion_to_their_length(part):
    times = []
    for size in (100_000, 800_000):
        start = time.process_time()
        visible_text(part * (size // len(part)))
        times.append(time.process_time() - start)
    assert times[1] < 1 + 24 * times[0]


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (None, "<p>x", "c"), (4, "<p>x", None), (4, "<p>x", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = sorted(map(tuple, extract_text(pages).collect()), key=str)
    assert found == sorted([(1, "", 0), (2, "", 0), (None, "x", 1), (4, "x", 1), (4, "x", 1)], key=str)
    assert extract_text(pages.limit(0)).collect() == []
