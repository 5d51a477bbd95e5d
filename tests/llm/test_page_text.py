"""Main text of made-up web pages."""

import html
import os
import re

import pytest

from tabfit.llm import jobs
from tabfit.llm.page_text import density, extract_main_text, main_text

LONG = "A paragraph with enough words in it to be taken for a part of the article, as it reads like one."
FRAME = """<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies.</div>{}<aside>More</aside><form>Mail <input></form>
<div id="comments"><article class="comment"><p>{}</p></article></div><footer>&copy; 2020</footer>"""


@pytest.mark.parametrize("inner, expected", [
    ("<article><h1>A</h1><p>b", "A b"),
    ("<article><h1>A &amp; B</h1><p><b>c<br>d\n  e<p>f</b>g</p>h</article>", "A & B c d e fg h"),
    ("<article><header><h1>A</h1></header><section><p>{0}</p></section><div class=ad>x</div>i<i>j</i></article>", "A {0} ij"),
    ("<div id=wrap><article><p>a</p><ul><li>1<li>2</ul><table><tr><td>3<td>4</table></article></div>", "a 1 2 3 4"),
    ("<div class=menu><a href=x>m</a></div><div id=text><h2>T</h2><p>{0}</p><p>{0}</p><p>s</p></div><div>imprint</div>",
     "T {0} {0} s"),
    ("<article></article>", ""),
])
def test_article_without_its_surroundings(inner, expected):
    assert main_text(FRAME.format(inner.format(LONG), "A reader's view. " * 3)) == expected.format(LONG)


def test_odd_pages_have_a_defined_text():
    assert [main_text(x) for x in (None, "", " ", "<p>", "<script>x", "a &amp b", "x<br", "<!-- x")] == ["", "", "", "", "", "a & b", "x", ""]
    assert main_text("<div>" * 50_000 + "deep") == "deep"
    assert main_text("<p>" + "w " * 200_000) == ("w " * 200_000).strip()


def test_links_lower_the_density():
    assert density(0, 0, 0, 0, 0) == 0
    assert density(100, 1, 0, 0, 0.1) > density(100, 1, 50, 1, 0.1) > density(100, 4, 100, 4, 0.1)


def test_every_page_of_a_table(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = {r.page_id: r for r in jobs.page_texts(spark, base).collect()}
    pages = spark.read.parquet(f"{base}/pages.parquet").collect()
    assert len(got) == len(pages)
    for p in pages:
        inner = re.search("<article>(.*)</article>", p.html or "<article></article>", re.S)[1]
        text = " ".join(html.unescape(re.sub("</?b>", "", re.sub("</?(p|h1|br)>", " ", inner))).split())
        assert (got[p.page_id].text, got[p.page_id].n_chars, got[p.page_id].url) == (text, len(text), p.url)


def test_clashing_columns_and_no_rows(spark):
    df = spark.createDataFrame([("<p>a", "old", 1)], "html string, text string, `a.b` int")
    assert extract_main_text(df).collect() == [(1, "a")]
    assert extract_main_text(df.limit(0)).count() == 0
