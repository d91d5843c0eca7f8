"""The main text of web pages, found by scoring the page's element tree.

Every block of text passes points for its length and commas to the elements
around it: all to the nearest, half to the next, and so on. An element's points are
discounted by the share of its text that lies in links. The article is all text
of the ``article``, ``main`` or other wrapper around the best element, and those
siblings that read like it. Elements named like page furniture are left out
unless they hold the best element or most of the text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.columns import schema_with

#: Elements that never hold article text.
LEFT_OUT = {
    "script", "style", "noscript", "template", "head", "title", "nav", "header", "footer", "aside", "form", "button",
    "select", "textarea", "iframe", "object", "svg", "math", "canvas", "dialog", "menu",
}
#: Words in a class or id that mark page furniture and reader comments.
FURNITURE = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie", "cookies",
    "consent", "notice", "popup", "modal", "newsletter", "subscribe", "menu", "nav", "navbar", "navigation", "breadcrumb",
    "breadcrumbs", "sidebar", "footer", "header", "masthead", "related", "share", "sharing", "social", "comment", "comments",
    "disqus", "respond", "login", "search", "pagination", "widget", "toolbar",
}
#: Those that mark comments and advertisements, which may be longer than the article; they are kept only around a page's title.
_NOT_BY_LENGTH = {"comment", "comments", "disqus", "respond", "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "cookie", "cookies"}
#: Those that name ordinary sections too; these stay if they stand beside the article's text and are prose themselves.
_ALSO_SECTIONS = {"related", "search", "header", "social"}
#: A class that begins so tells a state of the page, such as ``has-comments``.
_STATES = {"has", "no", "with", "without", "is", "not"}
_ROLES = {"navigation", "banner", "complementary", "contentinfo", "search", "form", "dialog", "alert"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br",
}
#: An open element that a new one of these kinds ends, and the element that shields it.
_ENDED_BY = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE = {"p", *_HEADINGS}
_NAME_PARTS = re.compile(r"[a-z]+")


class _Element:
    """An element with what its blocks add up to: points, letters, and letters in links and in paragraphs or headings."""

    __slots__ = ("tag", "parent", "out", "named", "in_article", "aside", "titled", "points", "size", "linked", "prose", "names", "gone", "kept")

    def __init__(self, tag: str, parent: _Element | None, out: bool, named: set[str] = frozenset()):
        self.tag, self.parent, self.out, self.named = tag, parent, out, named
        self.in_article = tag == "article" or (parent is not None and parent.in_article)
        # Text in an inline element named like furniture counts only as part of a sentence.
        self.aside = tag in _INLINE and (bool(named) or parent.aside)
        self.titled = self.gone = self.kept = False
        self.names: frozenset[str] = frozenset()
        self.clear()

    def clear(self) -> None:
        self.points = self.size = self.linked = self.prose = 0.0

    def score(self) -> float:
        return self.points * (1 - self.linked / self.size) if self.size else 0.0

    def path(self) -> list[_Element]:
        """The element and all around it, from the inside out."""
        found, element = [], self
        while element is not None:
            found.append(element)
            element = element.parent
        return found


class _Page(HTMLParser):
    """Reads a page into blocks of text, each with the element that holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Element("", None, False)
        self.open, self.elements = [self.root], [self.root]
        self.count: Counter[str] = Counter()  # open elements by tag
        self.blocks: list[tuple[_Element, str, int]] = []
        self.parts: list[str] = []
        self.linked = self.own = 0

    def _close_from(self, at: int) -> None:
        self.count.subtract(e.tag for e in self.open[at:])
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in _VOID:
            if tag == "hr":
                self._end_block()
            return
        if tag not in _INLINE:
            self._end_block()
            ends, shields = _ENDED_BY.get(tag, ({"p"}, {"table", "button"}))
            for at in range(len(self.open) - 1, 0, -1) if any(self.count[e] for e in ends) else ():
                if self.open[at].tag in ends:
                    self._close_from(at)
                    break
                if self.open[at].tag in shields:
                    break
        around = self.open[-1]
        marked = bool(attrs) and tag not in ("html", "body", "article", "main")
        left_out = tag in LEFT_OUT and not (tag == "header" and around.in_article)
        out = around.out or left_out or (marked and _is_hidden(attrs))
        if out and tag in _INLINE and not around.out:
            self._end_block()
        self.open.append(_Element(tag, around, out, _furniture_names(attrs) if marked else frozenset()))
        self.elements.append(self.open[-1])
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1) if self.count[tag] else ():
            if self.open[at].tag == tag:
                if tag not in _INLINE or self.open[at].out:
                    self._end_block()
                self._close_from(at)
                return
        if tag not in _INLINE:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].out:
            self.parts.append(data)
            if self.count["a"]:
                self.linked += len(data)
            if not self.open[-1].aside:
                self.own += len(data.strip())

    def _end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text and self.own:
                holder = self.open[-1]
                while holder.tag in _INLINE:
                    holder = holder.parent
                self.blocks.append((holder, text, min(self.linked, len(text))))
            self.parts, self.linked, self.own = [], 0, 0

    def close(self) -> None:
        super().close()
        self._end_block()

    def add_up(self) -> None:
        """Sum the blocks up from the inside out.

        A paragraph's points go to the element around it, and half of them to
        itself; of an element's points, half go to the next one around it.
        """
        for element in self.elements:
            element.clear()
        in_prose = []
        for holder, text, linked in self.blocks:
            points = 1 + text.count(",") + len(text) / 100
            if holder.tag in _PROSE and holder.parent is not None:
                holder.prose += len(text)
                holder.parent.points += points
                in_prose.append((holder, points / 2))
            else:
                holder.points += points
            holder.size += len(text)
            holder.linked += linked
        for element in reversed(self.elements[1:]):
            element.parent.points += element.points / 2
            element.parent.size += element.size
            element.parent.linked += element.linked
            element.parent.prose += element.prose
        for holder, points in in_prose:
            holder.points += points


def _furniture_names(attrs: list) -> set[str]:
    found: set[str] = set()
    for name, value in attrs:
        for word in (value or "").lower().split() if name in ("class", "id") else ():
            parts = _NAME_PARTS.findall(word)
            if parts and parts[0] not in _STATES:
                found.update(part for part in parts if part in FURNITURE)
    return found


def _is_hidden(attrs: list) -> bool:
    return any((n == "role" and v in _ROLES) or n == "hidden" or (n == "aria-hidden" and v == "true") for n, v in attrs)


def _leave_out_furniture(page: _Page) -> None:
    """Keep the blocks outside elements named like furniture, and those inside that hold the best or most of the text."""
    for holder, _, _ in page.blocks:
        holder.titled |= holder.tag == "h1"
    for element in reversed(page.elements[1:]):
        element.parent.titled |= element.titled
    for element in page.elements[1:]:
        element.gone = element.parent.gone or bool(element.named & _NOT_BY_LENGTH and not element.titled)
    page.blocks = [b for b in page.blocks if not b[0].gone]
    page.add_up()
    most = (page.root.size - page.root.linked) / 2
    for element in page.elements[1:]:
        small = element.size - element.linked <= most
        element.names = element.parent.names | element.named if element.named and small else element.parent.names
    own: dict[int, float] = {}
    containers: dict[int, _Element] = {}
    for holder, text, linked in page.blocks:
        holder = holder.parent if holder.tag in _PROSE and holder.parent is not None else holder
        containers[id(holder)] = holder
        own[id(holder)] = own.get(id(holder), 0) + (len(text) - linked) / 5 ** len(holder.names)
    best = {id(e) for e in containers[max(own, key=own.get)].path()} if own else set()
    for element in page.elements[1:]:
        section = element.named <= _ALSO_SECTIONS and id(element.parent) in best and element.prose > 0.6 * element.size and element.linked < element.size / 4
        furniture = element.named and element.size - element.linked <= most and id(element) not in best and not section
        element.gone = element.parent.gone or bool(furniture)
    page.blocks = [b for b in page.blocks if not b[0].gone]
    page.add_up()


def _wrapper(best: _Element) -> _Element:
    """The article or main element around the best one, or the outermost wrapper whose other text is not mostly links."""
    for tag in ("article", "main"):
        for element in best.path():
            if element.tag == tag:
                return element
    while best.parent is not None and best.tag not in ("body", "html") and best.parent.tag not in ("", "body", "html"):
        if 2 * (best.parent.linked - best.linked) > best.parent.size - best.size:
            break
        best = best.parent
    return best


def main_text(html: str) -> str:
    """The article of a page, one line per block in page order; empty if there is none."""
    page = _Page()
    page.feed(html)
    page.close()
    _leave_out_furniture(page)
    if not page.blocks:
        return ""
    best = max((e for e in page.elements if e.size), key=_Element.score)
    enough, top = best.score() / 5, _wrapper(best)
    top.kept = True
    for element in page.elements[1:]:
        beside = element.parent is top.parent and (
            (element.tag in {"section", *_PROSE} and element.linked < element.size / 4) or element.score() >= enough
        )
        element.kept = element is top or element.parent.kept or beside
    return "\n".join(text for holder, text, _ in page.blocks if holder.kept)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` in place of the html; a map without a shuffle.

    Null and empty pages, and pages of furniture only, have an empty text. An
    input column named ``text`` is replaced; all others pass through.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                piece = batch.slice(at, 500)
                texts = [main_text(h) if h else "" for h in piece.column(piece.num_columns - 1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*piece.columns[:-1], pa.array(texts, pa.string())], names=[*piece.schema.names[:-1], "text"])

    source = pages.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{html_col}`").alias("_html"))
    return source.mapInArrow(run, schema_with(source, "text string", 1))
