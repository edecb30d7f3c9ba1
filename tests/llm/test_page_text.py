"""Main texts of web pages. All pages here are made up for the test."""

from __future__ import annotations

import math

import pytest

from petstar.llm.page_text import main_texts, site_trees

SCHEMA = "page_id long, url string, html string, text string"


def texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    rows = [(i, url, html, "old") for i, (url, html) in enumerate(pages)]
    got = main_texts(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["page_id", "url", "text"]
    return [r.text for r in sorted(got.collect())]


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("plain &lt;b&gt; &amp;amp; &eacute;&#233;&nbsp;x", "plain <b> &amp; éé x"),
        ("<title>T</title><p>One<p>two<br>three<b>four</b> \n five<wbr>six", "One two threefour fivesix"),
        ("<head><title>T</title><style>p{}</style><body><script>var t='</p>';</script>Text", "Text"),
        ("<body><header>Site</header><main><header><h1>Title</h1></header><nav>Menu</nav>Text<footer>Tags</footer></main>Other</body>", "Title Text"),
        ("<article>A<div class='post-comments'><article>Reader</article></div></article><article>B</article>", "A B"),
        ("<body class='has-sidebar'><div id='left-sidebar'>L</div><div role='search'>S</div><form>F</form><table><tr><td>1<td>2</table></body>", "1 2"),
        ("<article></article><p>Outside", "Outside"),
        ("<article><p><b>A.<br><p>B.</b></p></div></section>C", "A. B. C"),
        ("<b>" * 20000 + "<div>" * 20000 + "deep", "deep"),
        ("<p>" + "long " * 200000, " ".join(["long"] * 200000)),
        ("<p attr='unclosed>text", ""),
    ],
)
def test_one_page(spark, html, text):
    assert texts(spark, [("http://a.example/1", html)]) == [text]


def page(notice: str, text: str, more: str = "") -> str:
    return f"<body><div class='x1'>{notice}</div><div class='y'>{text}<div>{more}</div></div></body>"


def test_branches_that_a_site_repeats_are_cut(spark):
    site = [("http://A.example/x", page("Welcome!", f"<p>Story {i}", "Share this")) for i in range(10)]
    copies = [("http://b.example/", page("Hello", "<p>Same")) for _ in range(10)]
    # One site's notices are another one's text.
    other = [("http://c.example/", page(f"Word {i}", "<p>Always")) for i in range(10)]
    odd = [(None, page("Null", "url")), ("no url", page("Odd", "one"))]
    got = texts(spark, site + copies + other + odd)
    assert got == [f"Story {i}" for i in range(10)] + ["Hello Same"] * 10 + [f"Word {i}" for i in range(10)] + ["Null url", "Odd one"]


def test_importance_is_the_entropy_of_layout_and_content(spark):
    pages = [("h", f"<div>{'<p>' if i < 5 else '<ul>'}{'same' if i < 9 else 'else'}</div><nav>{i}</nav><section>{i}</section>") for i in range(10)]
    trees = site_trees(spark.createDataFrame(pages, "host string, html string"))
    found = sorted((r.pages, round(r.importance, 3)) for r in trees.collect())

    def entropy(*shares: float) -> float:
        return -sum(p * math.log(p) for p in shares)

    layout, content = entropy(0.5, 0.5) / math.log(10), entropy(0.5, 0.4, 0.1) / math.log(10)
    div = 0.81 * content + 0.19 * layout
    ul = 0.9 * entropy(0.8, 0.2) / math.log(5)
    assert found == [(5, round(ul, 3)), (10, 0.0), (10, round(div, 3)), (10, 0.9)]


def test_no_pages(spark):
    assert main_texts(spark.createDataFrame([], SCHEMA)).count() == 0
