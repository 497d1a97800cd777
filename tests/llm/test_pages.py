"""Tests for extracting visible text from HTML. All pages here are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, regexp_extract, regexp_replace

from starshelf.llm.pages.job import extract_text, extract_visible_text
from starshelf.llm.queries import page_texts
from starshelf.llm.tables import load
from starshelf.sources.tables import create_local_df

CASES = {
    "spaces and entities": (
        "<p> a\n <b>b</b>c&nbsp;&amp;&#x41; 1 < 2 </p>",
        "a bc &A 1 < 2",
    ),
    "block spacing": (
        "<h1>T</h1><div>a</div><div>b<br>c<br><br>d</div><p>e",
        "T\n\na\nb\nc\n\nd\n\ne",
    ),
    "implied paragraph ends": (
        "<p hidden>x<div>a</div><p><b>b<p>c</p></p>d",
        "a\n\nb\n\nc\n\nd",
    ),
    "implied body": (
        "<!DOCTYPE html><head><title>x<p></title>a</body></html> b",
        "a b",
    ),
    "scripts and comments": (
        'a<script>if (x<y) "</p>"</script><!-- <p>x --><style>p{}</style>b<!-- x',
        "ab",
    ),
    "quoted brackets": ("<a title='1 > 0' href=x/>a</a>", "a"),
    "hidden elements": (
        'a<i hidden>x</i><i style="color: red; DISPLAY : none">x</i><template>x</template>b',
        "ab",
    ),
    "visibility is inherited": (
        '<p style="visibility:hidden">x<b style="visibility:visible">a</b>x',
        "a",
    ),
    "own style sheet": (
        "<style>.ad, #top {display: none} @media print {.main {display: none}}</style>"
        '<p class="big ad">x<p id=top>x<p class=main>a<p class=ad style="display:block">b',
        "a\n\nb",
    ),
    "the later rule wins": (
        "<style>.on {display: block} .off {display: none}</style><p class='off on'>x<p class='on off'>x<p class=on>a",
        "a",
    ),
    "the more specific rule wins": (
        "<style>.tab.open {display: block} P#top {display: none} .tab {display: none}</style>"
        "<p class=tab>x<p class='open tab'>a<p id=top class='open tab'>x<div id=top>b",
        "a\n\nb",
    ),
    "the important rule wins": (
        "<style>.ad {display: none !important} .ad, #a {display: block}</style>"
        "<p class=ad id=a style='display: block'>x<p class=ad style='display: block!important'>a"
        "<p style='/* display: none */'>b",
        "a\n\nb",
    ),
    "details": (
        "<details><summary>a</summary>x</details><details open><summary>b</summary>c</details>",
        "a\nb\nc",
    ),
    "icons": ("<svg><title/><desc>x</desc><path/></svg>a", "a"),
    "preformatted": (
        "a<pre>\nif x:\n\n    y  = 1\n</pre>b",
        "a\n\nif x:\n\n    y  = 1\n\nb",
    ),
    "nested lists": (
        "<ol start=9><li>a<ul><li>b<li hidden>x<li>c</ul><li>d<br>e<li value=20>f</ol>",
        "9. a\n   - b\n   - c\n10. d\n    e\n20. f",
    ),
    "definitions and quotes": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n  b\nc\n\n  d",
    ),
    "implied table tags": (
        "<table><caption>T<tfoot><td>sum<td>3<tbody><th>name<th>n<tr><td>中文字<td>1<br>2</table>",
        "T\nname    n\n中文字  1\n        2\nsum     3",
    ),
    "spanning cells": (
        "<table><tr><td rowspan=2>aa<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>y</table>",
        "aa  wide cell  z\n    b  c       y",
    ),
    "nested tables": (
        "<table><tr><td>a<td><table><tr><td>b<td>c<tr><td>d</table><td>e</table>",
        "a  b  c  e\n   d",
    ),
}
TAGS = "p div b a ul ol li dl dd table tbody tr td th caption pre h1 h2 br blockquote".split()
FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    "<td colspan=999 rowspan=3>",
    " ",
]


@pytest.mark.parametrize("name", CASES)
def test_layout(name):
    page, expected = CASES[name]
    assert extract_visible_text(page) == expected


@pytest.mark.parametrize("tag", ["font", "b", "span", "div"])
def test_layout_is_unaffected_by_deeply_nested_unclosed_tags(tag):
    for page, expected in CASES.values():
        assert extract_visible_text(f"<{tag}>" * 3000 + page) == expected


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.just("§"), max_size=60))
def test_preserves_text_in_malformed_html(fragments):
    assert extract_visible_text("".join(fragments)).count("§") == fragments.count("§")


@pytest.mark.parametrize(
    "fragment", ["<div>§", "<ul><li>§", "<table><td>§", "<td>§", "§&#" + "9" * 5000]
)
def test_deep_and_wide_pages_are_not_truncated(fragment):
    assert extract_visible_text("<table>" + fragment * 2000).count("§") == 2000


@pytest.mark.parametrize("fragment", ["<a b='", "<!--", "<![", '<a b="" '])
def test_discards_unterminated_markup_at_end_of_input(fragment):
    assert extract_visible_text("a" + fragment * 200_000) == "a"


def test_sample_pages_preserve_alphanumeric_body_text(spark, data_folders):
    body = regexp_replace(
        regexp_extract("html", "(?s)<body>(.*)", 1), "<[^>]*>|&[a-z]+;", ""
    )
    pages = page_texts(spark, data_folders["sf0.01"]).join(
        load(spark, data_folders["sf0.01"], "pages"), "page_id"
    )
    rows = pages.select(
        *[regexp_replace(text, r"[^\p{L}\p{N}]", "") for text in (col("text"), body)]
    ).collect()
    assert len(rows) == 250 and all(rendered == expected for rendered, expected in rows)


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    rows = [(None, 1), ("", 1), ("<p>a", 1), ("<p>a", 1), ("<p>word" * 100_000, 1)]
    pages = create_local_df(spark, rows, "html string, text int")
    assert [row.text for row in extract_text(pages).collect()] == [
        "",
        "",
        "a",
        "a",
        "\n\n".join(["word"] * 100_000),
    ]
    assert extract_text(pages.limit(0)).collect() == []
