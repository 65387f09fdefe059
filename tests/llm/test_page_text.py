"""Main text of pages made up for the tests."""

import pytest
from pyspark.sql import functions as F

from platewise.llm.page_text import extract, main_text

WORDS = "The river rose over night and carried the old bridge away before anyone could warn the village below it. "


def _page(article: str, around: str = "") -> str:
    return f"""<!DOCTYPE html><html><head><title>A title</title><style>p{{margin:0}}</style><script>var t = "</p><p>no";</script></head>
<body class="has-sidebar"><header><h2>The Daily Flood</h2></header><nav><ul>{'<li><a href="/x">Section</a></li>' * 9}</ul></nav>
<div class="cookie-notice">We value your privacy {WORDS}</div>{around}{article}
<div id="sidebar-right"><p>{WORDS}</p></div><section class="comments"><h3>Readers say</h3><p>{WORDS * 9}</p></section>
<form><label>Your mail</label><input name="m"></form><footer>&copy; 2024 {WORDS}</footer></body></html>"""


def test_the_article_is_all_that_stays():
    inner = f"<h1>A &amp; B</h1><p>{WORDS}<p><b>Short.<br>Line</b></p>\n<ul><li>one</li><li>two</li></ul><p>{WORDS}</p><aside>More {WORDS}</aside>"
    want = ["A & B", WORDS.strip(), "Short. Line", "one", "two", WORDS.strip()]
    assert main_text(_page(f"<article>{inner}</article>")).split("\n\n") == want
    assert main_text(_page(f"<main><article><header><h1>A &amp; B</h1></header>{inner[18:]}</article></main>")).split("\n\n") == want


def test_a_page_without_article_element_is_parted_by_its_text_ratios():
    inner = f"<div><h1>Flood</h1><div><p>{WORDS * 2}</p><p>Yes.</p><p>{WORDS * 3}</p></div></div>"
    links = "<div>" + "<p><a href='/y'>See also this</a></p>" * 12 + "</div>"
    assert main_text(_page(inner, links)).split("\n\n") == ["Flood", (WORDS * 2).strip(), "Yes.", (WORDS * 3).strip()]


def test_short_articles_stay_beside_long_surroundings():
    assert main_text(_page("<article><h1>Be.</h1><p>No.</p></article>")) == "Be.\n\nNo."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("   \n", ""), ("only text &lt;&nbsp; here", "only text < here"), ("<p>cut off in a <a href='x", "cut off in a"),
    ("<![if x]>a<![endif]>", "a"), ("<nav>menu</nav>", ""), ("<a " * 20000, ""), ("</div></p>end", "end"), ("<p>a < b</p>", "a < b"),
])
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_deep_and_long_pages_are_read_whole():
    assert main_text("<div>" * 30000 + "deep" + "</b>" * 30000) == "deep"
    long = " ".join(f"word{i}" for i in range(200_000))
    assert main_text(f"<article><p>{long}</p></article>") == long


def test_other_columns_and_repeated_rows_stay(spark):
    rows = [(1, "<p>é 🙂</p>", "old", 9), (1, "<p>é 🙂</p>", "old", 9), (None, None, None, None)]
    got = extract(spark.createDataFrame(rows, "page_id long, body string, text string, n_chars int"), "body")
    assert got.columns == ["page_id", "body", "text", "n_chars"]
    assert sorted((r.text, r.n_chars) for r in got.collect()) == [("", 0), ("é 🙂", 3), ("é 🙂", 3)]
    assert extract(got.where(F.lit(False)), "body").count() == 0
