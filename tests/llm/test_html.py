"""Main-text extraction on small pages written for the test, and on the page table's own structure."""

import html
import re
import time

import pytest

from changelake.llm import html as html_module
from changelake.llm.html import extract_text, main_text

LONG = "A sentence of the article that goes on for long enough to look like prose, as articles do."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("no markup  at\n all", "no markup at all"),
        (f"<nav>Home</nav><article><h1>Title</h1><p>{LONG}<br>More &amp; more<p>Short.</article><footer>&copy; us</footer>",
         f"Title\n{LONG} More & more\nShort."),
        (f"<header>Site</header><div class='sidebar'>{LONG}</div><div class=content><p>{LONG}</p><p>End</p></div>", f"{LONG}\nEnd"),
        (f"<main><p>{LONG}</p><section id=comments><p>{LONG} I agree!</p></section></main>", LONG),
        (f"<div class='cookie-notice'>We use cookies</div><p>{LONG}</p><form><label>Name</label></form><script>x='<p>'</script>", LONG),
        (f"<article><p>{LONG}</p><p>cut &am", f"{LONG}\ncut &am"),
        (f"<![if x]><p>{LONG}</p><!-- open", LONG),
        ("<nav><a>One</a></nav><style>p{}</style>", ""),
        ("<div><div><a>Home</a></div><div><a>News</a></div><div><a>About</a></div><div><a>Contact</a></div></div>"
         f"<div><h1>Title</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>"
         "<div><p><a>Older</a></p><p><a>Newer</a></p><p><a>Top</a></p><p><a>Legal</a></p></div>", f"Title\n{LONG}\nShort.\n{LONG}"),
        (f"<div><p>{LONG}</p>{'<p>Item</p>' * 100}</div>", LONG + "\nItem" * 100),
        (f"<div>{LONG} {LONG}</div><div>{LONG}</div><div>Short.</div><div>{LONG} {LONG}</div>", f"{LONG} {LONG}\n{LONG}\nShort.\n{LONG} {LONG}"),
        (f"<article><p>{LONG * 9}</p></article><article><p>Short news.</p></article>", f"{LONG * 9}\nShort news."),
        (f"<main><h1>Title</h1><p>Lead.</p><article><p>{LONG * 9}</p></article></main>", f"Title\nLead.\n{LONG * 9}"),
        (f"<div class='layout has-sidebar'><article><p>{LONG}</p></article><div class='left-sidebar'>{LONG}</div></div>", LONG),
        (f"<main class='with-sidebar'><p>{LONG}</p></main>", LONG),
        (f"<article><h2 class='share-prices'>Shares</h2><p>{LONG}</p><h2 class='comments'>Comments</h2></article>", f"Shares\n{LONG}"),
    ],
)
def test_small_pages(page, text):
    assert main_text(page) == text


def test_density_decides_where_no_article_is_named(monkeypatch):
    links = "".join(f"<div><a>Link {n}</a></div>" for n in range(6))
    page = f"{links}<div><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></div>{links}"
    assert main_text(page) == f"Title\n{LONG}\n{LONG}"
    monkeypatch.setattr(html_module, "smooth", lambda ratios: ratios * 0 + 1)
    assert main_text(page) != f"Title\n{LONG}\n{LONG}"


def test_many_unmatched_tags_parse_in_linear_time():
    start = time.process_time()
    assert main_text(f"<p>{LONG}" + "<b>" * 100_000 + "</i>" * 100_000) == LONG
    assert time.process_time() - start < 20


def test_page_table(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    for r in pages.collect():
        inner = re.search(r"<article>(.*?)</article>", r.html, re.S).group(1)
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " " if "br" else "", b)).split()) for b in re.split(r"</?(?:p|h1)>", inner)]
        assert got[r.page_id] == "\n".join(b for b in blocks if b)


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "old"), (1, None, "old"), (2, "<p>x", None)], "page_id long, html string, text string")
    assert [(r.page_id, r.text) for r in extract_text(pages).collect()] == [(1, ""), (1, ""), (2, "x")]
    assert extract_text(pages.limit(0)).count() == 0
