"""The main text of web pages by composite text density.

A page becomes a tree of elements. Menus, page headers, footers, sidebars,
notices, adverts, forms, scripts and reader comments are taken out by element,
role or class name. Every remaining block gets its density: characters per tag,
lowered as more of them stand in links. The block whose parts have the greatest
sum of densities holds the article. The least density on its way up to the body
is the threshold: other blocks that reach it belong to the article too, and the
smallest subtree around all of them is its text. If that block lies in an
``article`` element, the text is that whole element.

Formatting tags (bold, italics, spans) mark text and not structure, so they
count neither as tags nor as parts.

Defined results: a null or empty page, or one without text, gives an empty
text; repeated rows are extracted each on their own; of blocks with equal sums
the outermost, then the first, wins; an empty table gives an empty table.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.llm.columns import quoted

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
             "strike strong sub sup time tt u var".split())
HIDDEN = set("head title script style noscript template iframe object svg canvas audio video button select textarea "
             "datalist nav aside footer form menu dialog header".split())
ROLES = set("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar".split())
# First or last words of class names and ids whose elements are not part of an article.
LABELS = set("nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead footer sidebar widget "
             "cookie cookies consent gdpr notice popup modal overlay newsletter subscribe signup login search "
             "ad ads advert adverts advertisement advertising sponsor sponsored promo banner "
             "comment comments disqus replies share sharing social related recommended".split())
# Names that only say what a page has, such as "has-sidebar".
ABOUT = {"has", "with", "no", "without", "is"}
# An element in a row of like ones ends the one before it.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "tbody": {"thead", "tbody", "tr", "td", "th"}}
LISTS = set("ul ol dl table select body".split())
# Elements nested deeper than this lie beside their parent, as in browsers.
DEPTH = 500
NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")


def _labelled(attributes: dict[str, str | None]) -> bool:
    """Whether role, class names or id set the element apart from an article."""
    if "hidden" in attributes or (attributes.get("role") or "").lower() in ROLES or attributes.get("aria-hidden") == "true":
        return True
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = [w.lower() for w in NAME_WORDS.findall(name)]
        if words and words[0] not in ABOUT and (words[0] in LABELS or words[-1] in LABELS) and words[-1] not in ("open", "closed"):
            return True
    return False


class Page(HTMLParser):
    """A page's elements in page order, and its text as runs of their own element."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.apart = ["body"], [0], [False]
        self.first_run, self.last_run = [0], [0]
        self.runs: list[str] = []
        self.owners: list[int] = []
        self.open = [0]
        self.feed(html)
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""  # a tag or comment that the page's end cuts off
        self.close()
        self._pop(1)
        self.last_run[0] = len(self.runs)

    def _break(self) -> None:
        self.runs.append(" ")
        self.owners.append(self.open[-1])

    def _pop(self, depth: int) -> None:
        """Close all elements from ``depth`` on."""
        for node in self.open[depth:]:
            self.last_run[node] = len(self.runs)
        del self.open[depth:]

    def _end(self, tags: set[str], stop: set[str]) -> None:
        """Close the nearest open element of ``tags``, unless one of ``stop`` is nearer."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                self._pop(depth)
                return
            if tag in stop:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        block = tag not in INLINE
        if block:
            if tag not in VOID:
                self._end({"p"}, LISTS | {"div", "article", "section", "td", "th", "li"})
            for _ in ENDS.get(tag, ()):
                self._end(ENDS[tag], LISTS)
            self._break()
        if tag in VOID or len(self.open) >= DEPTH:
            return
        attributes = dict(attrs)
        apart = tag in HIDDEN or (bool(attributes) and _labelled(attributes))
        if tag == "header" and any(self.tags[i] == "article" for i in self.open):
            apart = False  # holds the article's own title
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.parents.append(self.open[-2])
        self.apart.append(apart)
        self.first_run.append(len(self.runs))
        self.last_run.append(0)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("html", "body"):
            return
        if tag in INLINE:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[depth]] == tag:
                    self._pop(depth)
                elif self.tags[self.open[depth]] in INLINE:
                    continue
                return
        else:
            self._end({tag}, {"article"} - {tag} if tag in ("p", "li", "div", "section") else set())
            self._break()

    def handle_data(self, data: str) -> None:
        self.runs.append(data)
        self.owners.append(self.open[-1])

    def unknown_decl(self, data: str) -> None:
        """A CDATA section or a declaration of another kind holds no text."""


def density(chars: int, tags: int, link_chars: int, link_tags: int, body_share: float) -> float:
    """Characters per tag, adjusted for links. ``body_share`` is the share of
    the body's characters that stand in links."""
    if not chars:
        return 0.0
    tags, linked, plain = max(tags, 1), max(link_chars, 1), max(chars - link_chars, 1)
    base = math.log(chars / plain * linked + body_share * chars + math.e)
    return chars / tags * math.log(max(1.0, chars / linked * tags / max(link_tags, 1))) / math.log(base)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by single spaces."""
    if not html:
        return ""
    page = Page(html)
    tags, parents, size = page.tags, page.parents, len(page.tags)
    # Parents come before their children, so sums go up in one pass backwards.
    article = [t in ("article", "main") and not a for t, a in zip(tags, page.apart)]
    for i in range(size - 1, 0, -1):
        article[parents[i]] |= article[i]
    gone = [False] * size
    for i in range(1, size):
        # What encloses the article is a frame around the page.
        gone[i] = gone[parents[i]] or (page.apart[i] and not article[i])
    block, linked = list(range(size)), [False] * size
    for i in range(1, size):
        if tags[i] in INLINE:
            block[i] = block[parents[i]]
            linked[i] = linked[parents[i]] or tags[i] == "a"
    own, own_linked, own_links, below = [0] * size, [0] * size, [0] * size, [0] * size
    for run, i in zip(page.runs, page.owners):
        if not gone[i]:
            n = len(run) if " " not in run and "\n" not in run else len(" ".join(run.split()))
            own[block[i]] += n
            own_linked[block[i]] += n * linked[i]
    for i in range(1, size):
        if tags[i] == "a" and not gone[i]:
            own_links[block[i]] += 1
    chars, link_chars, link_tags = own[:], own_linked[:], own_links[:]
    for i in range(size - 1, 0, -1):
        if block[i] == i and not gone[i]:
            up = block[parents[i]]
            chars[up] += chars[i]
            link_chars[up] += link_chars[i]
            link_tags[up] += link_tags[i]
            below[up] += below[i] + 1
    if not chars[0]:
        return ""
    share = link_chars[0] / chars[0]
    blocks = [i for i in range(size) if block[i] == i and not gone[i]]
    dense, total = [0.0] * size, [0.0] * size
    for i in blocks:
        dense[i] = density(chars[i], below[i] + link_tags[i], link_chars[i], link_tags[i], share)
        # Text outside of inner blocks is one more part.
        total[i] += density(own[i], own_links[i], own_linked[i], own_links[i], share)
        if i:
            total[block[parents[i]]] += dense[i]
    best = {}  # the block with the greatest sum within each block
    for i in reversed(blocks):
        if i not in best or total[i] >= total[best[i]] - 1e-9:
            best[i] = i
        up = block[parents[i]]
        if i and (up not in best or total[best[i]] >= total[best[up]]):
            best[up] = best[i]

    top = best[0]
    path = [top]
    while path[-1]:
        path.append(block[parents[path[-1]]])
    inside = [i for i in path if tags[i] == "article"]
    if inside:
        top = inside[-1]
    else:
        threshold = min(dense[i] for i in path)
        parts = [best[i] for i in blocks if dense[i] >= threshold]
        first, last = min(page.first_run[i] for i in parts), max(page.last_run[i] for i in parts)
        while top and not (page.first_run[top] <= first and last <= page.last_run[top]):
            top = block[parents[top]]
    cut = slice(page.first_run[top], page.last_run[top])
    return " ".join("".join(r for r, i in zip(page.runs[cut], page.owners[cut]) if not gone[i]).split())


def extract_main_text(df: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """``df`` with the main text ``out`` in place of the page ``html``. A
    column that has the name ``out`` already is replaced."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    found = extract(F.coalesce(F.col(quoted(html)).cast("string"), F.lit("")))
    rest = [F.col(quoted(c)) for c in df.columns if c not in (html, out)]
    return df.select(*rest, found.alias(out))
