"""Main text of web pages by scoring their element tree.

A page becomes a tree. Elements that never hold an article (menus, page headers, footers, sidebars,
forms, scripts, adverts, notices, reader comments) are cut, by tag, role or class name. Each
remaining paragraph gives points for its length and commas to the element around it, half of them to the
next one, and so on. An element's points are discounted by the share of its text that lies in links. The best
element, widened to the article around it, is kept with those of its siblings that read like text.

Work and memory are linear in the length of the page, however deep its elements are nested.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, a tag with its attributes, or another declaration. What is never closed runs to the end.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"([a-zA-Z-]+)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>]++))")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_QUOTED = re.compile(r"\"[^\"]*+\"|'[^']*+'")

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is text up to their own end tag.
_RAW = {t: re.compile(rf"</{t}(?=[\s/>])", re.I) for t in ("script", "style", "title", "textarea", "iframe", "noframes", "xmp")}
_BLOCK = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre search section summary table tbody tfoot thead tr ul""".split())
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Blocks that hold a piece of text, not other blocks; their points go to the element around them.
_PARAGRAPHS = _HEADINGS | {"p", "pre", "li", "dd", "dt", "tr", "figcaption", "summary", "address"}
_CELLS = {"td", "th"}
#: An opening tag closes open elements of these kinds, as long as they are the innermost block.
_CLOSES = {t: {"p"} for t in _BLOCK} | {
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
_IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}

_CUT_TAGS = set("""aside button canvas datalist dialog footer form head iframe math menu nav noembed noframes noscript object
script search select style svg template textarea title xmp""".split())
_CUT_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation", "search"}
#: A class or id that begins or ends with one of these words, general ones aside, names a part beside the article.
_CUT_NAMES = set("""ad ads adsense adv advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs comment
comments consent cookie cookies disclaimer discussion disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter
notice notices notification outbrain overlay pager pagination popup promo promotion recommendations recommended related replies reply respond
search share sharing sidebar signup skip social sponsor sponsored subscribe subscription taboola teaser toolbar widget""".split())
_GENERAL = set("area bar block body box container content group inner item list main outer panel section wrap wrapper".split())
#: Names with these words only tell how a page is laid out ("with-sidebar", "no-comments").
_LAYOUT = {"with", "has", "no", "without", "is", "open", "closed", "fixed", "sticky", "count"}


def _beside(tag: str, attributes: str) -> bool:
    """Whether role, class, id or visibility set an element apart from the article."""
    if not attributes or tag in ("html", "body", "main"):
        return False
    if "hidden" in _QUOTED.sub("", attributes).lower().split():
        return True
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), next(filter(None, values), "")
        if name == "role" and value.lower().strip() in _CUT_ROLES or name == "aria-hidden" and value.lower() == "true":
            return True
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
            return True
        if name in ("class", "id"):
            for part in value.split():
                words = [w.lower() for w in _WORDS.findall(part)]
                words = [] if _LAYOUT & set(words) else [w for w in words if w not in _GENERAL]
                if words and {words[0], words[-1], "".join(words)} & _CUT_NAMES:
                    return True
    return False


class _Page:
    """Elements in page order, each with its parent, and the text between tags with the element it lies in."""

    def __init__(self, html: str):
        self.tags, self.parents, self.marked, self.links = ["html"], [0], [False], [False]
        self.flow: list[tuple[int, str | None]] = []  # None: a block begins or ends
        self._stack, self._blocks, self._open = [0], [0], defaultdict(list, html=[0])
        at = 0
        while found := _MARKUP.search(html, at):
            self._add(html[at : found.start()])
            at, name = found.end(), (found[2] or "").lower()
            if found[1]:
                self._close(name)
            elif name:
                self._start(name, found[3])
                if name in _RAW:
                    end = _RAW[name].search(html, at)
                    at = end.start() if end else len(html)
        self._add(html[at:])

    def _add(self, text: str) -> None:
        if text:
            if self.tags[self._stack[-1]] == "head" and text.strip():
                self._close("head")
            self.flow.append((self._stack[-1], unescape(text)))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "body") and self._open[tag]:
            return
        if self._open["head"] and tag not in _IN_HEAD:
            self._close("head")
        if tag == "a":
            self._close("a")
        inner = self.tags[self._blocks[-1]]
        while inner in _CLOSES.get(tag, ()):
            self._close(inner)
            if inner == tag:
                break
            inner = self.tags[self._blocks[-1]]
        if tag in _VOID:
            self.flow.append((self._stack[-1], None if tag == "hr" else " " if tag == "br" else ""))
            return
        node = len(self.tags)
        self.tags.append(tag)
        self.parents.append(self._stack[-1])
        self.marked.append(_beside(tag, attributes))
        self._stack.append(node)
        self._open[tag].append(node)
        self.links.append(tag == "a" and "href" in attributes.lower())
        if tag in _CLOSES:
            self._blocks.append(node)
            self.flow.append((node, " " if tag in _CELLS else None))

    def _close(self, tag: str) -> None:
        """Close the innermost open element of this kind and all within. Nothing happens if there is none,
        or if ``tag`` would leave the block around it."""
        if not self._open[tag] or tag == "html" or tag not in _CLOSES and self._open[tag][-1] < self._blocks[-1]:
            return
        while True:
            node = self._stack.pop()
            self._open[self.tags[node]].pop()
            if self._blocks[-1] == node:
                self._blocks.pop()
                self.flow.append((self._stack[-1], " " if self.tags[node] in _CELLS else None))
            if self.tags[node] == tag:
                return


def _cut(page: _Page) -> list[bool]:
    """Whether each element lies beside the article. A class name doesn't count on one that holds the title or ``main``."""
    holds, inside = [t in ("h1", "main") for t in page.tags], [t in ("article", "main") for t in page.tags]
    for i in range(len(page.tags) - 1, 0, -1):
        holds[page.parents[i]] |= holds[i]
    cut = [False] * len(page.tags)
    for i in range(1, len(page.tags)):
        above, tag = page.parents[i], page.tags[i]
        inside[i] |= inside[above]
        cut[i] = cut[above] or tag in _CUT_TAGS or tag == "header" and not inside[above] or page.marked[i] and not holds[i]
    return cut


def main_text(html: str | None) -> str:
    """The article of a page: blocks in page order, joined by an empty line; empty if there is none."""
    page = _Page(html or "")
    tags, parents, cut, n = page.tags, page.parents, _cut(page), len(page.tags)
    block, linked = list(range(n)), page.links
    for i in range(1, n):
        linked[i] |= linked[parents[i]]
        if tags[i] not in _BLOCK:
            block[i] = block[parents[i]]
    own, commas, size, links = [0] * n, [0] * n, [0] * n, [0] * n
    for i, text in page.flow:
        if text and not cut[i]:
            length = len("".join(text.split()))
            own[block[i]] += length
            commas[block[i]] += sum(map(text.count, ",،、，;"))
            size[i] += length
            links[i] += length * linked[i]
    points = [0.0] * n
    for i in range(n - 1, 0, -1):
        if not cut[i]:
            above = parents[i]
            size[above] += size[i]
            links[above] += links[i]
            if own[i]:
                to = block[above] if tags[i] in _PARAGRAPHS else i
                points[to] += 1 + commas[i] + min(own[i] / 80, 6)
            if tags[i] in _BLOCK:
                points[block[above]] += points[i] / 2
    if own[0]:
        points[0] += 1 + commas[0] + min(own[0] / 80, 6)
    if not size[0]:
        return ""

    def density(i: int) -> float:
        return links[i] / size[i] if size[i] else 0.0

    score = [0.0 if cut[i] or tags[i] in _PARAGRAPHS else points[i] * (1 - density(i)) for i in range(n)]
    best = max(range(n), key=score.__getitem__)
    top = best
    while top and tags[top] not in ("article", "main"):
        top = parents[top]
    whole, top = top > 0, top or best

    def reads(i: int) -> bool:
        """Whether a sibling of the best element belongs to the text: beside a whole article, only a title above it."""
        if tags[i] in _HEADINGS:
            return i < top or not whole
        return not whole and density(i) <= 0.3 and (size[i] >= 80 or links[i] == 0 and commas[i] > 0 or score[i] >= score[top] / 5 > 0)

    keep = [i == top for i in range(n)]
    for i in range(1, n):
        menu = i != top and tags[i] in ("ul", "ol", "div", "section", "table") and density(i) > 0.9
        beside = top > 0 and i != top and parents[i] == parents[top] and reads(i)
        keep[i] = not cut[i] and not menu and (keep[i] or beside or keep[parents[i]])
    blocks, open_block = [], []
    for i, text in [*page.flow, (0, None)]:
        if text is None:
            if joined := " ".join("".join(open_block).split()):
                blocks.append(joined)
            open_block = []
        elif keep[i]:
            open_block.append(text)
    return "\n\n".join(blocks)


def extract_text(pages: DataFrame, *, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in the column ``into``, which replaces one of that name.

    Null and empty pages give an empty text, as do pages of menus alone; repeated rows stay.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(h) for h in batch.to_pylist()], pa.string())

    return pages.withColumn(into, F.arrow_udf(extract, "string")(F.col(html)))
