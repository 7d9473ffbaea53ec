"""The main text of web pages by composite text density.

A page is parsed into its elements.  Each element's density is its characters per tag,
lowered where they are mostly links.  The element whose children's densities add up highest
marks the article.  The least dense element on the way from the page's body to it sets the
threshold that text beside that way must reach.  Elements that are never part of an article
(menus, footers, adverts, comments and the like) are left out from the start.  A name that only
contains a word for these leaves an element out if most of its text is links.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrack.llm.columns import with_batch_columns

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without article text.
DROPPED = frozenset(
    "head title script style noscript template iframe object svg math canvas audio video nav aside footer form button "
    "select textarea input dialog menu".split())
# Whole names in class, id or role that mark the same, and those that only do so outside an article.
_REPLY_NAMES = frozenset(
    "comment comments commentlist comment-list comments-area comment-respond post-comments disqus disqus-thread respond "
    "replies".split())
_LIST_NAMES = _REPLY_NAMES | frozenset(
    "related related-posts related-articles related-stories recommended recommended-articles".split())
DROPPED_NAMES = _LIST_NAMES | frozenset(
    "ad ads adv advert adverts advertisement advertising adsbygoogle ad-slot ad-container ad-wrapper ad-banner sponsor "
    "sponsored promo promotion cookie cookies cookiebar cookie-bar cookie-banner cookie-notice cookie-consent consent gdpr "
    "popup modal newsletter newsletter-signup subscribe signup paywall menu nav navbar navigation breadcrumb breadcrumbs "
    "sidebar feedback share sharing share-buttons social social-share social-links pagination pager widget footer site-footer "
    "toolbar complementary contentinfo".split())
OUTER_NAMES = frozenset("header site-header masthead topbar banner notice notices alert".split())
_WORDS = frozenset(n for n in DROPPED_NAMES | OUTER_NAMES if "-" not in n)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A start tag of the first kind ends an open element of the second.
_BLOCKS_END_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr main menu nav ol p pre section table ul".split())
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
         "th": ("td", "th"), "option": ("option",)}
_SCOPES = frozenset("ul ol dl table select article section div body html".split())
_HOLDERS = frozenset(("html", "body", "article", "main"))
_NAME = re.compile(r"[a-z]+").findall
# Names that tell of what an element has beside it, such as has-sidebar, don't mark the element.
_LAYOUT = ("has-", "with-", "no-")
_HIDDEN = re.compile(r"display\s*:\s*none")


def _values(attrs: list[tuple[str, str | None]], key: str) -> set[str]:
    return {n for k, value in attrs if k == key and value for n in value.lower().replace("_", "-").split()}


def _marked(tag: str, attrs: list[tuple[str, str | None]], inside: bool) -> str:
    """What an element's names say of it: "list" for replies and related links, "other" for what else
    no article has, "perhaps" if a class only contains a word for these, else nothing."""
    if tag in _HOLDERS or tag in _HEADINGS or not attrs:
        return ""
    classes, ids = _values(attrs, "class"), _values(attrs, "id")
    # Sections and anchors of an article have ids made from its headings, whatever these are about.
    names = classes | _values(attrs, "role") | (ids & _REPLY_NAMES if inside or tag == "section" or tag in INLINE else ids)
    if not _LIST_NAMES.isdisjoint(names):
        return "list"
    if not DROPPED_NAMES.isdisjoint(names) or not inside and not OUTER_NAMES.isdisjoint(names):
        return "other"
    words = (n for name in classes if not name.startswith(_LAYOUT) for n in _NAME(name))
    return "perhaps" if tag not in INLINE and not _WORDS.isdisjoint(words) else ""


def _hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(key == "hidden" or key == "style" and value and _HIDDEN.search(value.lower()) for key, value in attrs)


class Page(HTMLParser):
    """Elements in page order (parents before children) and the text and block edges in them."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.dropped, self.inside = ["html"], [0], [False], [False]
        self.chars, self.linked, self.in_link = [0], [0], [False]
        self.marks, self.listed, self.mains, self.articles = [""], [False], [], []
        self.events: list[tuple[int, str | None]] = []
        self.open = [0]
        self.feed(html)
        self.close()
        self._drop_marked()

    def _drop_marked(self) -> None:
        """Drop elements for their names, unless they hold the page's main part or its longest article."""
        chars, linked = self.chars[:], self.linked[:]
        for i in range(len(self.tags) - 1, 0, -1):
            chars[self.parents[i]] += chars[i]
            linked[self.parents[i]] += linked[i]
        holders = {0}
        for i in [*self.mains, *sorted(self.articles, key=lambda i: -chars[i])[:1]]:
            while chars[i] and i not in holders:
                holders.add(i)
                i = self.parents[i]
        for i in range(1, len(self.tags)):
            mark = self.marks[i]
            self.dropped[i] = self.dropped[i] or self.dropped[self.parents[i]] or i not in holders and (
                2 * linked[i] > chars[i] if mark == "perhaps" else mark != "")

    def _end(self, tags: tuple[str, ...], scopes: frozenset[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                if not all(self.tags[i] in INLINE for i in self.open[depth:]):
                    self.events.append((self.open[depth], None))
                del self.open[depth:]
                return
            if tag in scopes:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS_END_P:
            self._end(("p",), _SCOPES)
        if tag == "body" or tag in _BLOCKS_END_P:  # the head may lack its end tag
            self._end(("head",), _SCOPES)
        if tag in _ENDS:
            self._end(_ENDS[tag], _SCOPES - {"div"})
        up = self.open[-1]
        role = _values(attrs, "role")
        main, article = tag == "main" or "main" in role, tag == "article" or "article" in role
        at = len(self.tags)
        self.tags.append(tag)
        self.parents.append(up)
        self.inside.append(self.inside[up] or main or article)
        self.dropped.append(self.dropped[up] or tag not in _HOLDERS and (
            tag in DROPPED or _hidden(attrs) or not self.inside[up] and tag == "header"))
        self.marks.append(_marked(tag, attrs, self.inside[up]))
        # Articles among replies or related links are items of these lists.
        self.listed.append(self.listed[up] or self.marks[at] == "list")
        if main:
            self.mains.append(at)
        elif article and not self.listed[at]:
            self.articles.append(at)
        self.in_link.append(self.in_link[up] or tag == "a")
        self.chars.append(0)
        self.linked.append(0)
        if tag not in INLINE:
            self.events.append((at, None))
        elif tag == "br":
            self.events.append((up, " "))
        if tag not in VOID:
            self.open.append(at)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._end((tag,), frozenset())

    def handle_data(self, data: str) -> None:
        at = self.open[-1]
        if not self.dropped[at]:
            self.events.append((at, data))
            n = len(data) - data.count(" ")
            self.chars[at] += n
            self.linked[at] += n * self.in_link[at]


def densities(page: Page) -> tuple[list[float], list[float]]:
    """Composite density of every element, and the sum of its children's."""
    n = len(page.tags)
    chars, linked, tags, links = page.chars[:], page.linked[:], [0] * n, [0] * n
    for i in range(n - 1, 0, -1):
        up = page.parents[i]
        if not page.dropped[i]:
            chars[up] += chars[i]
            linked[up] += linked[i]
            tags[up] += tags[i] + 1
            links[up] += links[i] + (page.tags[i] == "a")
    share = linked[0] / max(chars[0], 1)
    own, total = [0.0] * n, [0.0] * n
    for i in range(n - 1, -1, -1):
        if chars[i] and not page.dropped[i]:
            c, t, lc, lt = chars[i], max(tags[i], 1), max(linked[i], 1), max(links[i], 1)
            base = math.log(c / max(c - linked[i], 1) * linked[i] + share * c + math.e)
            own[i] = c / t * math.log(max(c / lc * t / lt, 1.0) + 1) / max(base, 1.0)
        if i:
            total[page.parents[i]] += own[i]
    return own, total


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, one per line; empty if there is none."""
    page = Page(html)
    own, total = densities(page)
    best = max(range(len(total)), key=lambda i: (total[i], own[i], -i))
    path = [best]
    while path[-1]:
        path.append(page.parents[path[-1]])
    threshold = min((own[i] for i in path if own[i]), default=0.0)
    # An article element around the densest part is the article as a whole.
    marked = next((i for i in path if page.tags[i] in ("article", "main")), None)
    keep, way = [False] * len(page.tags), set(path)
    for i, up in enumerate(page.parents):
        if marked is not None:
            good = i == marked or keep[up]
        elif i in way:
            good = True
        else:
            good = keep[up] and (up == best or up not in way or own[i] >= threshold)
        keep[i] = good and not page.dropped[i]
    blocks, block = [], []
    for at, text in [*page.events, (0, None)]:
        if text is None:
            if line := " ".join("".join(block).split()):
                blocks.append(line)
            block = []
        elif keep[at]:
            block.append(text)
    return "\n".join(blocks)


def extract(df: DataFrame, html: str = "html", keep_html: bool = True) -> DataFrame:
    """Add ``text``, the main text of each whole page (empty for NULL and pages without any).
    A ``text`` column of ``df`` is replaced."""

    def compute(pages: pa.Array) -> dict[str, pa.Array]:
        return {"text": pa.array([main_text(p) for p in pages.to_pylist()], pa.string())}

    return with_batch_columns(df, html, compute, "text string", keep_html)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract(pages, keep_html=False).withColumn("n_chars", F.length("text").cast("long"))
