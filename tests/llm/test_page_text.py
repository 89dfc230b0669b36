"""The pages are made up for the tests."""

import html
import os
import re
import time

import pytest

from pantry.llm import html_blocks, page_text

PAGE = """<!DOCTYPE html><html><head><title>T{n}</title><style>p{{x}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home {n}</a></li></ul></nav><div class="ad">Buy {n}</div>
<article><h1>Title&nbsp;{n}</h1><p>First <b>bold</b> &amp;
 more<br>text.<p>Second &lt;b&gt; {n}</p><div class="comments"><p>Me too</p></div></article>
<form><label>Mail</label></form><footer>&copy; host</footer></body></html>"""


def texts(spark, pages, host="a.example"):
    rows = [(n, f"http://{host}/{n}", page) for n, page in enumerate(pages)]
    out = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in sorted(out.collect(), key=lambda r: r.page_id)]


def test_article_of_each_page(spark):
    rows = [(n, f"http://a.example/{n}", PAGE.format(n=n), "x") for n in range(6)]
    rows += [(7, None, None, "x"), (8, "http://b.example", "", "x"), (8, "bad url", "<p>alone &eacute;", "x"), (9, "http://b.example", "<script>only", "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    out = page_text.extract_text(df)
    assert out.columns == ["page_id", "url", "html", "host", "text"]
    got = sorted((r.page_id, r.text) for r in out.collect())
    assert got == [(n, f"Title {n}\nFirst bold & more text.\nSecond <b> {n}") for n in range(6)] + [
        (7, ""), (8, ""), (8, "alone é"), (9, "")
    ]
    assert page_text.extract_text(df.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("inside", "expected"),
    [
        ("<figure><pre>x = 1</pre><figcaption>Code</figcaption></figure>", "x = 1\nCode"),
        ('<h2 id="search-and-sort">Search</h2><section id="related-work"><p>Others</p></section>', "Search\nOthers"),
        ('<h2 id="menu">The menu</h2>', "The menu"),
        ('<div class="entry-header"><h1>Title</h1></div>', "Title"),
        ('<header class="page-header"><h1>Title</h1></header>', "Title"),
        ('<p>One <span class="advert">Buy</span>two</p>', "One two"),
        ('<ul><li class="ad">Buy<li>Kept</ul>', "Kept"),
        ('<div class="related-posts">More</div><p>a < b <3</p>', "a < b <3"),
        ('<svg class="icon"/><p>After</p>', "After"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
    ],
)
def test_blocks_inside_an_article(inside, expected):
    page = f"<body><div>Elsewhere</div><article>{inside}</article></body>"
    assert page_text.main_text(page, set()) == expected


def test_text_that_recurs_without_any_marks(spark):
    menu = '<div class="c7"><a href="/">Home</a> <a href="/x">About</a></div>'
    pages = [f"<body>{menu}<div><p>Story number {n}</p></div><div class='c9'>Open daily</div></body>" for n in range(5)]
    assert texts(spark, pages) == [f"Story number {n}" for n in range(5)]


def test_two_layouts_of_one_host(spark):
    menu = "<div class=c7>Home About</div>"
    plain = [f"<body>{menu}<div><p>Plain {n}</p></div>" for n in range(20)]
    marked = [f"<body>{menu}<article><p>Marked {n}</p></article>" for n in range(20)]
    assert texts(spark, plain + marked) == [f"Plain {n}" for n in range(20)] + [f"Marked {n}" for n in range(20)]


def test_recurring_text_inside_articles(spark):
    advert = '<div class="c3"><p>Try our shop</p></div>'
    pages = [f"<article><h2>Summary</h2><p>A long enough story about {n}</p>{advert}</article>" for n in range(6)]
    assert texts(spark, pages) == [f"Summary\nA long enough story about {n}" for n in range(6)]
    copies = [f"<article><h1>Copied</h1><p>The same story everywhere</p><p>{n}</p></article>" for n in range(6)]
    assert texts(spark, copies) == [f"Copied\nThe same story everywhere\n{n}" for n in range(6)]
    assert texts(spark, ["<p>Same</p><p>text</p>"] * 6) == ["Same\ntext"] * 6


@pytest.mark.parametrize("piece", ["<div>", "<p><b>", "<a href='", '<i class="x>', "</b><i>", "<li><ul>", "<a \"'>", "<!-- ", "<"])
def test_time_grows_with_the_page(piece):
    page = "<p>text</p>" + piece * (1_000_000 // len(piece))
    start = time.process_time()
    assert next(html_blocks.blocks(page)).text == "text"
    assert sum(1 for _ in html_blocks.blocks(page)) >= 1
    assert time.process_time() - start < 20


def test_whole_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = {r.page_id: r for r in page_text.page_texts(spark, folder).collect()}
    for page in spark.read.parquet(f"{folder}/pages.parquet").collect():
        inner = re.search(r"<article>(.*)</article>", page.html, re.S)[1]
        parts = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>|<br>", " ", inner))
        expected = [" ".join(html.unescape(part).split()) for part in parts]
        assert found[page.page_id].text.replace(" ", "") == "\n".join(e for e in expected if e).replace(" ", "")
        assert found[page.page_id].n_chars == len(found[page.page_id].text)
