"""Main text of pages made up for these tests."""

import time

import pytest

from martflow.llm.html_text import extract_text, main_text

FIRST = "The harbour froze over in the winter, and ships waited for weeks, their crews ashore."
SECOND = "Prices rose, bread was short, and the mayor opened the granary to everyone in need."
REMARK = "I remember that winter well, my uncle was there, and he told us about it, again and again, for years."

PAGE = f"""<!DOCTYPE html><html><head><title>News</title><style>p{{margin:0}}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><h2>Daily News</h2></header><nav><ul><li><a href=/>Home</a><li><a href=/a>Sport</a></ul></nav>
<div class="cookie-notice">We use cookies, as you know, and we like them, too.</div>
<div id=page>%s</div>
<div class="sidebar"><p>Other people read this, and that, and more of it every day.</p></div>
<section id="comments"><article><p>{REMARK}</p></article><p>{REMARK}</p></section>
<form><label>Mail</label><input></form><footer>&copy; Daily News</footer></body></html>"""

LAYOUTS = {
    "article": f"<article><h1>Cold   winter</h1><p>{FIRST}<p>{SECOND}</article>",
    "article with parts": f"<article><header><h1>Cold winter</h1></header><section><p>{FIRST}</p></section><div class=ad>Buy, buy, buy!</div>"
                          f"<section><p>{SECOND}</p></section></article>",
    "containers": f"<div class=title><h1>Cold winter</h1></div><div class=text><p>{FIRST}</p><p>{SECOND}</p></div>",
    "title outside": f"<h1>Cold winter</h1><div><p>{FIRST}</p><p>{SECOND}</p></div><ul><li><a href=1>More</a><li><a href=2>News</a></ul>",
    "main": f"<main><h1>Cold winter</h1><div>{FIRST}</div><div>{SECOND}</div></main>",
    "loose": f"<h1>Cold <b>winter</b></h1>{FIRST}<p>{SECOND}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_is_kept_and_the_rest_is_left_out(layout):
    text = main_text(PAGE % LAYOUTS[layout])
    assert text in (f"Cold winter\n\n{FIRST}\n\n{SECOND}", f"{FIRST}\n\n{SECOND}" if layout == "containers" else None)


def test_references_and_white_space():
    assert main_text("<p>a&amp;b &lt;i&gt;\n\n x&nbsp;<i>y</i>z<br>&eacute;<script>no</script>!") == "a&b <i> x yz é!"


def test_list_table_and_quote_stay_in_order():
    page = f"<article><p>{FIRST}</p><ul><li>one<li>two <a href=x>link</a></ul><table><tr><td>a<td>b<tr><td>c</table><blockquote>q</blockquote></article>"
    assert main_text(page).split("\n\n") == [FIRST, "one", "two link", "a b", "c", "q"]


def test_empty_and_broken_pages():
    for page in (None, "", "<", "<!-- open", "<script>x", "<nav><a href=x>Menu</a></nav>", "<div hidden>x</div>"):
        assert main_text(page) in ("", "<")
    assert main_text("<p class='open>a</p><p>b") == "a\n\nb"


@pytest.mark.parametrize("part", ["<div>", "<p><b>", "<a b=\"", "<!--", "<a ", "<td><i>", "</div>", "<li>x"])
def test_time_follows_length(part):
    began = time.time()
    main_text(part * 100_000)
    assert time.time() - began < 10


def test_rows_and_columns_stay(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (1, "<p>a", "old"), (None, None, None)], "page_id long, html string, text string")
    got = extract_text(pages)
    assert got.columns == ["page_id", "html", "text"]
    assert sorted(map(tuple, got.select("page_id", "text").collect()), key=str) == [(1, "a"), (1, "a"), (None, "")]
    assert extract_text(pages.limit(0)).count() == 0
