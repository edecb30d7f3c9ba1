"""The main text of web pages, told from the furniture that a site puts around it.

The element trees of all pages of a host are merged into one site tree. A branch of
it is a place in the page layout: the tags, classes and ids down to an element that
holds others. For each branch two entropies tell how much its pages differ there, in
layout (which elements it holds) and in content (its text). Both are 0 where all
pages are alike and 1 where no two are. Their weighted mean is the branch's
importance; it is 0 for elements that call themselves menus, adverts, comments and
the like. Branches of low importance are cut out of each page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64, xxh64_intdigest

from petstar.llm.stored import stored

#: Branches below this importance are cut.
LOW = 0.2
#: How much the content counts against the layout, for each different layout.
CONTENT = 0.9

#: Elements without an end, those that never show text of the article, those that
#: stand within a line, and those that hold one run of text.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SILENT = set("button canvas iframe math noscript object script select style svg template textarea title".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split())
TEXTS = set("address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th tr tbody thead tfoot".split())
MAIN = {"article", "main"}
#: Their names tell what else is on the page.
WHOLE = {"html", "body", *MAIN}
#: Elements and roles that are no part of an article, and the words for them in classes and ids.
FURNITURE = set("aside banner complementary contentinfo dialog footer form menu nav navigation search".split())
WORDS = (
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "menu modal nav navbar navigation newsletter notice popup promo related respond share sharing sidebar social sponsored subscribe"
).split()
NAMES = re.compile(rf"(?!has|no|with)(?:.*[-_])?(?:{'|'.join(WORDS)})(?:[-_].*)?", re.IGNORECASE)
#: Part of an article within it, furniture around it.
HEADER = "header"
#: An open element is ended by the start of these, up to the elements named last.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
ENDED_BY |= {x: ({"td", "th"}, {"table", "tr"}) for x in ("td", "th")} | {"tr": ({"tr"}, {"table"})}

BRANCHES = "page long, branch long, furniture boolean, layout long, content long"


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


class _Open:
    """An element that has not ended yet. ``branch``: its number in the site tree;
    0 for texts and parts of lines, which belong to the branch around them."""

    __slots__ = ("tag", "branch", "furniture", "main", "silent", "layout", "last", "content")

    def __init__(self, tag: str, branch: int, furniture: bool, main: bool, silent: bool) -> None:
        self.tag, self.branch, self.furniture, self.main, self.silent = tag, branch, furniture, main, silent
        self.last = None
        self.layout, self.content = (xxh64(), xxh64()) if branch else (None, None)


class _Page(HTMLParser):
    """Reads one page, cutting the branches in ``cut``. Afterwards ``branches`` has
    its part of the site tree, and ``text`` gives what is left."""

    def __init__(self, html: str, cut: frozenset[int] = frozenset()) -> None:
        super().__init__()
        self.cut, self.branches = cut, []
        self.all: list[str] = []
        self.mains: list[str] = []
        self.own = xxh64()
        self.tags: Counter[str] = Counter()  # how many are open
        self.open = [_Open("", 1, False, False, False)]
        self.at = [self.open[0]]  # the open branches
        self.feed(html)
        if self.rawdata.startswith("<"):
            self.rawdata = ""  # a tag or comment that never ends
        self.close()
        while self.open:
            self._end()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self._space()
            return
        if tag not in INLINE:
            self._space()
            self._end_implied(tag)
        around = self.at[-1]
        names = [x for key, value in attrs if key in ("class", "id", "role") and value for x in value.split()]
        main = around.main or tag in MAIN or "main" in names
        called = tag in FURNITURE or any(x == "comment" or tag not in WHOLE and (x in FURNITURE or NAMES.fullmatch(x)) for x in names)
        called = called or not main and (tag == HEADER or HEADER in names)
        branch = 0
        if called or not (tag in INLINE or tag in TEXTS):
            # Numbers in names are those of single pages.
            label = tag + " furniture" if called else " ".join([tag, *sorted({re.sub(r"\d+", "", x) for x in names})])
            branch = xxh64_intdigest(label, around.branch) or 1
        if tag not in INLINE and tag != around.last:
            around.layout.update(tag + " ")
            around.last = tag
        silent = self.open[-1].silent or tag in SILENT or _signed(branch) in self.cut
        element = _Open(tag, branch, called or around.furniture, main, silent)
        self.open.append(element)
        self.tags[tag] += 1
        if branch:
            self.at.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._space()
        if self.tags[tag]:
            while self._end() != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if element.silent:
            return
        words = " ".join(data.split())
        self.at[-1].content.update(words)
        if not self.at[-1].furniture:
            self.own.update(words)
        self.all.append(data)
        if self.at[-1].main:
            self.mains.append(data)

    def _space(self) -> None:
        self.all.append(" ")
        self.mains.append(" ")

    def _end_implied(self, tag: str) -> None:
        """A new block ends an open paragraph, an item the item before it."""
        ended, border = ENDED_BY.get(tag, ({"p", "head"}, set()))
        if not any(self.tags[x] for x in ended):
            return
        for element in reversed(self.open):
            if element.tag in ended:
                while self._end() != element.tag:
                    pass
                return
            if element.tag in border or element.branch and not border:
                return

    def _end(self) -> str:
        element = self.open.pop()
        self.tags[element.tag] -= 1
        if element.branch:
            self.at.pop()
            content = element.content.intdigest()
            # What stands in furniture goes with it.
            if self.at and not self.at[-1].furniture and not element.silent:
                self.branches.append((_signed(element.branch), element.furniture, _signed(element.layout.intdigest()), _signed(content)))
            if self.at:
                self.at[-1].content.update(content.to_bytes(8, "big"))
        return element.tag

    def text(self) -> str:
        """The text of the elements for main content, of all if there are none or
        nothing is in them."""
        return " ".join("".join(self.mains).split()) or " ".join("".join(self.all).split())


def _branches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        rows = []
        for host, html in zip(pages["host"], pages["html"]):
            page = _Page(html)
            own = _signed(page.own.intdigest())
            rows += {(host, own, *branch) for branch in page.branches}
        yield pd.DataFrame(rows, columns=["host", "page", "branch", "furniture", "layout", "content"])


def site_trees(pages: DataFrame) -> DataFrame:
    """The branches of each host's site tree (host, branch) with their importance,
    from pages (host, html) without nulls. Pages that differ in nothing but furniture
    count once, since copies say nothing about the layout."""
    rows = pages.select("host", "html").mapInPandas(_branches, f"host string, {BRANCHES}").distinct()
    kinds = F.explode(F.array(*(F.struct(F.lit(of == "content").alias("text"), F.col(of).alias("value")) for of in ("content", "layout"))))
    values = rows.select("host", "branch", "furniture", kinds.alias("kind"))
    counted = values.groupBy("host", "branch", "furniture", "kind").agg(F.count("*").alias("n"))
    text, n = F.col("kind.text"), F.col("n")

    def entropy(of) -> F.Column:
        """Against the highest that so many pages can have."""
        total = F.sum(F.when(of, n))
        return 1 - F.try_divide(F.sum(F.when(of, n * F.log(n))), total * F.log(total))

    found = counted.groupBy("host", "branch").agg(
        F.first("furniture").alias("furniture"),
        F.sum(F.when(text, n)).alias("pages"),
        F.pow(F.lit(CONTENT), F.count_if(~text)).alias("weight"),
        entropy(text).alias("content"),
        entropy(~text).alias("layout"),
    )
    weighted = F.col("weight") * F.col("content") + (1 - F.col("weight")) * F.col("layout")
    importance = F.when(F.col("furniture"), 0.0).when(F.col("pages") == 1, 1.0).otherwise(weighted)
    return found.select("host", "branch", "pages", importance.alias("importance"))


def _text(html: pd.Series, cut: pd.Series) -> pd.Series:
    return pd.Series([_Page(page, frozenset(() if branches is None else branches)).text() for page, branches in zip(html, cut)], dtype=object)


def main_texts(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and any other columns) with a column ``text`` in place of
    ``html``. Null or empty html gives an empty text; pages whose url is null or has
    no host are taken for one site. A ``text`` column that is there already is
    replaced."""
    host = F.lower(F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")))
    held = pages.drop("text").withColumns({"__host": host, "html": F.coalesce("html", F.lit(""))})
    trees = site_trees(held.select(F.col("__host").alias("host"), "html"))
    # One row for each site; what is cut there is part of its layout, not of single pages.
    low = trees.where(F.col("importance") < LOW).groupBy(F.col("host").alias("__host")).agg(F.collect_set("branch").alias("__cut"))
    joined = held.join(stored(low, "site-trees"), "__host", "left")
    kept = [F.col(c) for c in pages.columns if c not in ("html", "text")]
    return joined.select(*kept, F.pandas_udf(_text, "string")("html", "__cut").alias("text"))


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return main_texts(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
