import html
import re
import time

import pytest

from pitwall.llm.page_text import Page, extract_main_text, host_layouts, main_text, path_of
from tests.llm.corpora import prose


def page(body, title="Site"):
    return f'<!DOCTYPE html><html lang="en"><head><title>{title}</title><script>var t="</p>";</script></head><body>{body}</body></html>'


# Made-up pages in common layouts, each with the text that a reader would call the article.
LAYOUTS = {
    "semantic": (
        '<nav><ul><li><a href="/">Home</a><li><a>News</a></ul></nav><!-- ad <p>1</p> --><div class="ad">Buy now</div><article><h1>Tea &amp; milk</h1>'
        "<p><b>First<br><p>Sec<i>ond</i> &#233;nd\n\n of it</p></article><footer>&copy; Site</footer>",
        "Tea & milk First Second énd of it"),
    "classes": (
        '<header>Site name</header><div id="page" class="has-sidebar"><div class="post-12"><h1>Title</h1><p>The text goes on for a while.<p>And on, <a>with a link</a>.'
        '<div class="share-buttons">Tweet</div></div><div class="sidebar">Other things that are long as well</div></div>'
        '<section id="comments"><p>Readers wrote a lot more than the author did, as they often do on such pages.</p></section><div class="cookie-notice">We use cookies</div>',
        "Title The text goes on for a while. And on, with a link."),
    "tables": ("<table><tr><td class=menu>News<td class='text'>Text in a cell,<p>with two parts</table>", "Text in a cell, with two parts"),
    "form around the page": ('<form action="/x"><main><header><h1>Head</h1></header>Words here<label>Mail</label><input value=">"></main></form>', "Head Words here"),
    "comments as articles": ('<article class="post"><p>Short text.</p><article class="comment">A long remark by a reader, longer than it.</article></article>', "Short text."),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(layout):
    body, expected = LAYOUTS[layout]
    assert main_text(page(body), []) == expected
    assert main_text(page(body)[: -len("</body></html>")], []) == expected


def test_odd_markup():
    assert main_text("", []) == "" and main_text("<p></p><br>", []) == ""
    assert main_text("no markup, 1 < 2 &lt;b&gt; &nbsp; x", []) == "no markup, 1 < 2 <b> x"
    assert main_text("<p title='a > b'>shown<p", []) == "shown"
    assert main_text("text<script>never closed <p>x", []) == "text"


@pytest.mark.parametrize("part", ["<", '<a "', "<!--", "<div>", "<b><div></div>", "<p><b>x", "&", "<li><ul>", '<div class="a b', "</div>x"])
def test_time_grows_with_the_page_only(part):
    start = time.time()
    main_text(part * 60_000, ["html/body/div"])
    assert time.time() - start < 20


def test_pages_follow_the_layout_of_their_host(spark):
    def layout(n, text, beside):
        return page(f'<div class="c{n}"><div class="left">{text}</div><div class="right">{beside}</div></div>')

    rows = [(i, f"https://user@Example.org:80/{i}", layout(i, prose("en", 60, i), "few words")) for i in range(9)]
    rows += [(9, "http://example.org", layout(9, "A short text.", prose("en", 60, 9))), (10, "http://other.org/", layout(10, "A short text.", prose("en", 60, 9)))]
    rows += [(11, None, layout(11, "Alone", "")), (12, "http://example.org/x", None), (13, "http://example.org/y", "<p>No layout</p>"), (13, "http://example.org/y", "<p>No layout</p>")]
    pages = spark.createDataFrame([(*row, "x", 1) for row in rows], "page_id int, url string, html string, host string, main_text int")
    assert {r.host: r.layouts for r in host_layouts(pages).collect()} == {"example.org": ["html/body/div.c#/div.left"], "other.org": ["html/body/div.c#/div.right"]}
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "html", "host", "main_text"] and found.count() == len(rows)
    texts = {r.page_id: r.main_text for r in found.collect()}
    assert texts == {i: prose("en", 60, i) for i in range(9)} | {9: "A short text.", 10: prose("en", 60, 9), 11: "Alone", 12: "", 13: "No layout"}
    assert extract_main_text(pages.limit(0)).count() == 0


def test_given_pages_equal_their_article(spark, small_folder):
    """The articles of these pages hold only headings, paragraphs, bold text and line breaks."""
    pages = spark.read.parquet(f"{small_folder}/pages.parquet").collect()
    assert pages
    for row in pages:
        article = re.search(r"<article>(.*?)(</article>|$)", row.html, re.DOTALL)[1]
        plain = re.sub(r"<[^>]*>", "", re.sub(r"</?(p|h1|br)>", " ", article))
        assert main_text(row.html, []) == " ".join(html.unescape(plain).split())
        assert path_of(Page(row.html).best()) == "html/body/article"
