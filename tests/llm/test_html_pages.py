"""Pages that no careful author would write: each must give its text and stop nothing. All are made up for the tests."""

import random
import time

import pytest

from mercato.llm import html_text

DIGITS = "9" * 5000
PAGES = {
    "a <![x b": "a <![x b",
    "a<![foo[b]]>c": "ac",
    "a <![CDATA[b]]> c": "a c",
    f"<table><tr><td colspan={DIGITS}>a</table>": "a",
    f"<ol start={DIGITS}><li>a</ol>": "1000000000. a",
    f"a&#{DIGITS};b": "a\ufffdb",
    f"a&#x{DIGITS};b": "a\ufffdb",
    f"&#{'0' * 5000}65;&#x00041;": "AA",
    "<table>" * 600 + "x": "x",
    "<table><tr><td>" * 3000 + "x": "x",
    "<select><option>" * 3000 + "x": "x",
    "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>": "a  b\n   c\nd  e",
    "<table><tr><td>a<td rowspan=0>b<td>x<tr><td>c<td>y<tr><td>d</table>": "a  b  x\nc     y\nd",
    "<table><tbody><tr><td rowspan=9>a<td>b<tbody><tr><td>c<td>d</table>": "a  b\nc  d",
    "<table><tr><td>a<td rowspan=2>b<tr><td>c</table>": "a  b\nc",
    "a<div style='visibility:hidden'>b<p style='visibility: visible'>c</p>d</div>": "a\n\nc",
    "<ul style='visibility:hidden'><li>a<li style='visibility:visible'>b</ul>": "- b",
    "<div style='display:none'>a<p style='visibility:visible'>b</div>c": "c",
    "<ul><li>a" * 30: "\n".join("  " * depth + "- a" for depth in range(30)),
}


@pytest.mark.parametrize("number", range(len(PAGES)))
def test_odd_pages(number):
    page, text = list(PAGES.items())[number]
    assert html_text.visible_text(page) == text


def test_random_tags_stop_nothing_and_keep_visible_words():
    rng = random.Random(6)
    tags = sorted(html_text.TIGHT | html_text.SPACED | {"td", "th", "b", "select", "a", "svg", "textarea", "br", "img"})
    odd = ["<!", "<![", "<!--", "-->", "]]>", "</", "<>", "&#", "&#x;", "&", "<?", "<a b='", "\0", "<td rowspan=3 colspan=2>",
           "<p style='visibility:hidden'>"]
    for _ in range(3000):
        html_text.visible_text("".join(rng.choice([f"<{rng.choice(tags)}>", f"</{rng.choice(tags)}>", "w ", rng.choice(odd)])
                                       for _ in range(rng.randint(1, 40))))
    shown = [tag for tag in tags if tag not in ("select", "optgroup", "option", "br", "img", "hr", "dialog", "details")]
    for _ in range(1000):
        parts = [rng.choice([f"<{rng.choice(shown)}>", f"</{rng.choice(shown)}>", f"w{k} "]) for k in range(40)]
        words = [part.strip() for part in parts if part.startswith("w")]
        assert sorted(word for word in html_text.visible_text("".join(parts)).replace("</", " ").split() if word[0] == "w") == sorted(words)


def test_long_pages_take_seconds():
    began = time.process_time()
    html_text.visible_text("<p>some words <b>here</b>" * 40_000 + "<table>" + "<tr><td rowspan=3>a<td>b" * 20_000)
    assert time.process_time() - began < 20


def test_extract_text_keeps_all_other_columns(spark):
    rows = [(1, "<p>a", "old", "x"), (2, None, "old", "y"), (3, "", None, None), (1, "<p>a", "old", "x"), (4, "a <![x b", "", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string, _html string")
    found = html_text.extract_text(pages)
    assert found.columns == ["page_id", "_html", "text"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        [(1, "x", "a"), (2, "y", ""), (3, None, ""), (1, "x", "a"), (4, "", "a <![x b")], key=repr)
    assert html_text.extract_text(pages.limit(0)).count() == 0
