"""Main text of web pages, found by the text that each tag path carries."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var"}
# Elements whose text is never part of an article.
DROPPED = {"head", "title", "script", "style", "noscript", "template", "nav", "footer", "aside", "button",
           "select", "textarea", "iframe", "object", "svg", "canvas", "audio", "video", "dialog", "menu"}
DROPPED_ROLES = {"navigation", "contentinfo", "complementary", "search", "dialog", "alert", "banner", "menu"}
# Words in a class or id that mark such elements, unless they turn out to be wrapped around the article.
DROPPED_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "nav",
                 "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "sidebar", "widget",
                 "footer", "cookie", "cookies", "consent", "gdpr", "notice", "popup", "modal", "overlay", "newsletter",
                 "subscribe", "signup", "login", "share", "sharing", "social", "related", "recommended", "comment",
                 "comments", "discussion", "disqus", "replies", "respond"}
# Headers introduce the whole site outside of an article, and the article inside.
HEADER_NAMES = {"header", "masthead"}
ARTICLE_NAMES = {"article", "post", "entry", "story"}
ARTICLE = {"article", "main"}
# A marked element with more than this share of the page's text outside of links is a wrapper. If the
# mark is the whole of a name ("comments", not "with-comments"), it takes nearly all of it.
WRAPPER_SHARE, NAMED_WRAPPER_SHARE = 0.5, 0.9
CONTAINERS = ARTICLE | {"html", "body", "section", "div", "table", "tbody", "tr", "td", "center"}
SECTIONS = ARTICLE | {"", "html", "body", "section", "div", "center", "form"}
LIST_ITEMS = {"li", "dt", "dd"}
# Characters of an average link from which a list of links names titles or sources and is no menu.
LONG_LINK = 30
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# The score of a plain paragraph: 100 characters with two marks of punctuation. It is content on any page.
PARAGRAPH_SCORE = 300
# An opening tag of the first kind ends an open element of the second, up to the nearest container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
PUNCTUATION = re.compile(r"[.,;:!?。，、]")
_NAME = re.compile(r"[a-z]+")


@dataclass
class _Element:
    tag: str
    # The number of the tag path from the root.
    path: int
    parent: int
    dropped: bool
    in_article: bool
    # The share of the page's text up to which the element is dropped for its name; None without such a name.
    marked: float | None = None
    in_link: bool = False


@dataclass
class _Block:
    element: int
    parts: list[str] = field(default_factory=list)
    text: str = ""
    # Characters outside of links.
    plain: int = 0


class _Page(HTMLParser):
    """The elements of a page and its blocks of text outside of dropped elements, in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("", 0, -1, False, False)]
        # Every path is the one above it and a tag, so deep pages need no more memory than flat ones.
        self.paths: dict[tuple[int, str], int] = {}
        self.open = [0]
        self.blocks: list[_Block] = []
        self.same_block = False

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data("\n")
        if tag in VOID:
            self.same_block &= tag != "hr"
            return
        if tag not in INLINE:
            self.same_block = False
            self._close_implied({"p"} if tag not in CLOSES else CLOSES[tag] | {"p"})
        parent = self.elements[self.open[-1]]
        path = parent.path if tag in INLINE else self.paths.setdefault((parent.path, tag), len(self.paths) + 1)
        in_article = parent.in_article or tag in ARTICLE
        attrs = dict(attrs)
        dropped = (parent.dropped or tag in DROPPED or "hidden" in attrs
                   or (attrs.get("role") or "").lower() in DROPPED_ROLES)
        self.elements.append(_Element(tag, path, self.open[-1], dropped, in_article, self._mark(tag, attrs, in_article),
                                      parent.in_link or tag == "a" and "href" in attrs))
        self.open.append(len(self.elements) - 1)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.same_block = False
        for at in range(len(self.open) - 1, 0, -1):
            name = self.elements[self.open[at]].tag
            if name == tag:
                del self.open[at:]
                return
            if name in CONTAINERS and tag not in CONTAINERS and tag not in DROPPED:
                return

    def handle_data(self, data):
        if self.elements[self.open[-1]].dropped:
            return
        if not self.same_block:
            at = self.open[-1]
            while self.elements[at].tag in INLINE:
                at = self.elements[at].parent
            self.blocks.append(_Block(at))
            self.same_block = True
        self.blocks[-1].parts.append(data)
        if not self.elements[self.open[-1]].in_link:
            self.blocks[-1].plain += len(data.strip())

    def _close_implied(self, tags):
        for at in range(len(self.open) - 1, 0, -1):
            name = self.elements[self.open[at]].tag
            if name in tags:
                del self.open[at:]
                return
            if name not in INLINE and name not in ("p", "dd", "dt"):
                return

    @staticmethod
    def _mark(tag, attrs, in_article):
        if tag in ("html", "body"):
            return None
        given = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower()
        names = set(_NAME.findall(given))
        header = (tag == "header" or names & HEADER_NAMES) and not in_article and not names & ARTICLE_NAMES
        if DROPPED_NAMES & set(given.split()):
            return NAMED_WRAPPER_SHARE
        return WRAPPER_SHARE if header or names & DROPPED_NAMES or "form" in (tag, attrs.get("role")) else None

    def drop_marked(self):
        """Drops marked elements and their blocks, except those around an article or most of the page's text."""
        chars, articles = [0] * len(self.elements), [False] * len(self.elements)
        for block in self.blocks:
            chars[block.element] += block.plain
        # Elements are numbered in page order, so children come after their parents.
        for at in range(len(self.elements) - 1, 0, -1):
            element = self.elements[at]
            chars[element.parent] += chars[at]
            # Each reader comment or teaser can be an article too; its own name tells.
            own = element.tag in ARTICLE and element.marked is None and chars[at] > 0
            articles[element.parent] |= articles[at] or own
        for at, element in enumerate(self.elements[1:], 1):
            wrapper = element.tag in ARTICLE or articles[at] or chars[at] > (element.marked or 0) * chars[0]
            element.dropped |= self.elements[element.parent].dropped or element.marked is not None and not wrapper
        self.blocks = [b for b in self.blocks if not self.elements[b.element].dropped]


def _content_paths(page: _Page) -> set[int]:
    """Tag paths that carry much text outside of links, and much punctuation, per node."""
    nodes, chars, marks = defaultdict(int), defaultdict(int), defaultdict(int)
    paths = [page.elements[b.element].path for b in page.blocks]
    for path, block in zip(paths, page.blocks):
        nodes[path] += 1
        chars[path] += block.plain
        marks[path] += len(PUNCTUATION.findall(block.text))
    scores = {p: chars[p] / n * (1 + marks[p] / n) for p, n in nodes.items()}
    threshold = min(sum(scores[p] for p in paths) / len(paths) / 2, PARAGRAPH_SCORE)
    return {p for p, score in scores.items() if score >= threshold}


def _linked_lists(page: _Page, kept: list[bool]) -> set[int]:
    """Blocks of links in lists that belong to the text: a sentence with a colon leads to them, or they are long.

    Menus consist of short links and follow anything.
    """
    found, i, blocks = set(), 0, page.blocks
    items = [page.elements[b.element] for b in blocks]
    while i < len(blocks):
        last = i
        while (last < len(blocks) and not kept[last] and items[last].tag in LIST_ITEMS
               and items[last].parent == items[i].parent):
            last += 1
        own = range(i, last)
        if i and own and (kept[i - 1] and blocks[i - 1].text.endswith((":", "："))
                          or sum(len(blocks[j].text) for j in own) >= LONG_LINK * len(own)):
            found.update(own)
        i = max(last, i + 1)
    return found


def _content_blocks(page: _Page) -> list[_Block]:
    """All blocks on content paths, and the short ones that belong to them, in page order."""
    # Elements are numbered in page order, so parents come before their children.
    section = []
    for at, element in enumerate(page.elements):
        section.append(at if element.tag in SECTIONS else section[element.parent])
    paths = _content_paths(page)
    kept = [page.elements[b.element].path in paths for b in page.blocks]
    first, last = kept.index(True), len(kept) - 1 - kept[::-1].index(True)
    sections = {section[b.element] for b, keep in zip(page.blocks, kept) if keep}
    listed = _linked_lists(page, kept)
    introduces = False
    for i in range(len(kept) - 1, -1, -1):
        block, tag = page.blocks[i], page.elements[page.blocks[i].element].tag
        if kept[i]:
            introduces = True
        elif 2 * block.plain < len(block.text):
            introduces = kept[i] = i in listed and section[block.element] in sections
        elif tag in HEADINGS:
            kept[i] = introduces
        elif tag not in SECTIONS:
            # A paragraph in a box of its own can be an advert; list items, table cells and code are none.
            kept[i] = section[block.element] in sections or tag != "p" and first < i < last
    return [b for b, keep in zip(page.blocks, kept) if keep]


def main_text(html: str | None) -> str:
    """The text of the article in ``html``, blocks joined by one blank; empty if there is none.

    Menus, site headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out by their tags, roles and names. A
    name or form around an article or most of the page's text is that of a
    wrapper and drops nothing.

    Of the rest, text length and punctuation are added up per root-to-leaf tag
    path and fused; every block on a path above a threshold is content, wherever
    on the page it stands. Shorter blocks join if they are no links and share a
    section with content, or are headings above it, or list items, table cells
    or the like amid it. Lists of links join if they share a section with content
    and a sentence leads to them or they are long; others are menus.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    for block in page.blocks:
        block.text = " ".join("".join(block.parts).split())
    page.blocks = [b for b in page.blocks if b.text]
    page.drop_marked()
    if not page.blocks:
        return ""
    return " ".join(b.text for b in _content_blocks(page))


@F.pandas_udf(StringType())
def extract(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None).astype("object")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col, url_col, text, n_chars`` for every row of ``pages``: the main text and its length.

    Null and empty pages, and pages without an article, have an empty text.
    Repeated rows stay, null ids and URLs stay null, other columns are ignored.
    """
    return (pages.select(F.col(id_col), F.col(url_col), extract(F.col(html_col)).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
