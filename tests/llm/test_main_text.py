"""Main text extraction: held-out labelled pages, common layouts and broken markup."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from freightlens.llm import main_text
from freightlens.llm.labelled_pages import labelled_pages

# All pages here are made up for the test.
NEWS = """<html><head><title>T</title><style>p{}</style></head><body><div id="cookie-notice"><p>We use cookies. Read our policy.</p></div>
<header><div class="logo">Port News</div><nav><a href=/>Home</a> <a href=/x>World</a></nav></header><main><article><h1>Ship  arrives
late</h1><p>Nobody was hurt &amp; all is&nbsp;well.<br>So they say.<p>More, with a <a href="/a>b">link</a>.<script>var p = "</p>";</script>
<ul><li>One<li>Two</ul><table><tr><td>a &lt; b<td>c</table></article><section id="comments"><div class="comment"><p>I think this is a great
article, thank you.</p></div></section></main><aside><h3>Popular</h3><ul><li><a href=/>A</a></li></ul></aside>
<form><label>Subscribe to our newsletter</label></form><footer><p>&copy; 2024 Port News.</p></footer></body></html>"""
PLAIN = """<div><a href=/1>Home</a> <a href=/2>News</a></div><div><h1>A plain page</h1><p>This page has no names at all, but there is
a long text in it that goes on for a while.</p><p>Another paragraph follows here, as it should.</p></div><div>&copy; Somebody"""


def test_layouts_and_odd_pages(spark):
    pages = [NEWS, PLAIN, None, "", "<p>", "<nav>menu</nav>", "just text", "<article><p>cut off in a ta<b", NEWS]
    frame = spark.createDataFrame([(i, h, "x", "y") for i, h in enumerate(pages)], "page_id long, html string, text string, doc_id string")
    got = [r.text for r in main_text.main_texts(frame).orderBy("doc_id").collect()]
    assert got[0] == got[8] == (
        "Ship arrives late\nNobody was hurt & all is well. So they say.\nMore, with a link.\nOne\nTwo\na < b\nc"
    )
    assert got[1].split("\n")[0] == "A plain page" and len(got[1].split("\n")) == 3
    assert got[2:8] == ["", "", "", "", "just text", "cut off in a ta"]
    assert main_text.main_texts(frame.limit(0)).count() == 0


def test_long_page_is_read_whole():
    paragraphs = [f"Paragraph {i} of a very long page." for i in range(50_000)]
    html = "<nav>menu</nav><article>" + "".join(f"<p>{p}" for p in paragraphs) + "</article><footer>end</footer>"
    assert main_text.default_field().main_text(html).split("\n") == paragraphs
    assert main_text.default_field().main_text("<article><p>" + "<b" * 200_000) == ""


def test_held_out_pages():
    field, wrong, blocks = main_text.default_field(), 0, 0
    for html, text in labelled_pages(200, seed=123):
        found, main = main_text.page_blocks(html), set(text.split("\n"))
        wrong += sum((b.text in main) != label for b, label in zip(found, field.labels(found)))
        blocks += len(found)
    assert wrong / blocks < 0.01


@pytest.mark.parametrize("seed", range(5))
def test_labels_equal_trying_all(seed):
    draw = np.random.default_rng(seed)
    field = main_text.Field({str(i): s for i, s in enumerate(draw.normal(size=7).tolist())}, draw.normal(size=(2, 2)))
    blocks = [main_text.Block("", frozenset({str(i)})) for i in range(7)]

    def value(labels):
        return sum(field.weights[str(i)] for i, main in enumerate(labels) if main) + sum(field.pairs[a, b] for a, b in zip(labels, labels[1:]))

    assert field.labels(blocks) == [bool(x) for x in max(product((0, 1), repeat=7), key=value)]
