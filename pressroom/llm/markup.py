"""Web pages as trees of text blocks, however broken their markup is.

A :class:`Part` is an element, a text block or a group of parts.  Inline elements such as
emphasis and links are no parts of their own: their text belongs to the block around them.
Scripts, styles and other content that no reader sees are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import xxhash

TEXT = "#text"
# Deeper elements count as part of the one at this depth.
_DEPTH = 200

# A comment, a tag with its attributes, or a declaration.  A ">" within a quoted value doesn't end a tag.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>=]*+(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*+)*+)>?|<[!?/][^>]*>?""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|style)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|\b(hidden)\b""", re.I)
_NAME = re.compile(r"[a-z]+")

_EMPTY = {"area", "base", "col", "embed", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Content that isn't markup, up to the closing tag.
_RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
_WIDGETS = {"button", "select", "svg", "object", "video", "audio", "canvas", "math", "meter", "progress"}
# A new element of a row closes an open one of the same row, within the nearest of the containers.
_ROWS = [({"li"}, {"ul", "ol", "menu"}), ({"dt", "dd"}, {"dl"}), ({"td", "th"}, {"tr", "table"}), ({"tr"}, {"table"}), ({"thead", "tbody", "tfoot"}, {"table"})]
_ROW_TAGS = set().union(*(row for row, _ in _ROWS))

_OTHER_TAGS = {"nav", "footer", "aside", "form", "head", "noscript", "template", "dialog", "menu"} | _WIDGETS
# Words in classes, ids and roles of elements around an article.
_OTHER_WORDS = {
    "ad", "ads", "advert", "advertisement", "advertising", "alert", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "hidden", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "pager", "pagination", "popup", "promo", "promotion", "recommended", "related", "replies", "search", "share", "sharing", "sidebar",
    "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
_HEADER_WORDS = {"header", "masthead", "banner"}
# Elements that hold an article, the surest sign first.
REGIONS = ("article", "main", "named")
_REGION_WORDS = {"articlebody", "article", "content", "entry", "post", "story"}


class Part(NamedTuple):
    label: str
    """Tag, classes, id and role of an element; TEXT for text; the labels in brackets for a group."""
    parts: list[Part]
    text: str | frozenset[tuple[int, int]] | None = None
    """Of a page, the text; in a wrapper, hashes and lengths of the texts that all pages have here."""
    chars: int = 0
    linked: int = 0
    pages: int = 1
    repeated: bool = False
    optional: bool = False
    varies: bool = False
    """Whether some pages have other texts here than others."""


class Traits(NamedTuple):
    is_other: bool
    is_header: bool
    is_heading: bool
    regions: int


@lru_cache(maxsize=10_000)
def traits(label: str) -> Traits:
    """What an element's label tells about its text; ``regions`` has a bit for each of REGIONS."""
    tag, _, names = label.partition(" ")
    words = set(names.split())
    regions = (tag == "article") | (tag == "main" or "main" in words) << 1 | bool(words & _REGION_WORDS) << 2
    if tag in ("html", "body", "main"):
        return Traits(False, False, False, regions & 2)
    if tag == "article":
        return Traits(bool(words & {"comment", "comments"}), False, False, regions)
    return Traits(tag in _OTHER_TAGS or bool(words & _OTHER_WORDS), tag == "header" or bool(words & _HEADER_WORDS), bool(re.fullmatch("h[1-6]", tag)), regions)


@lru_cache(maxsize=10_000)
def _label(tag: str, attributes: str) -> str:
    words = set()
    for name, value, hidden in _ATTRIBUTE.findall(attributes):
        if name.lower() == "style":
            hidden = re.search(r"display\s*:\s*none", value, re.I)
        else:
            words |= {*_NAME.findall(value.lower())}
        if hidden:
            words.add("hidden")
    return " ".join([tag, *sorted(words)])


class _Open:
    """An element whose end is still to come."""

    def __init__(self, tag: str, label: str, is_inline: bool = False):
        self.tag, self.is_inline = tag, is_inline
        self.part = Part(label, [])
        self.waiting, self.linked = [], 0

    def end_block(self) -> None:
        text = " ".join(unescape("".join(self.waiting)).split())
        if text:
            self.part.parts.append(Part(TEXT, [], text, len(text), min(self.linked, len(text))))
        self.waiting, self.linked = [], 0


def parse(html: str) -> Part:
    """The tree of a page.  White space in a text block is single, and character references are decoded."""
    stack, is_open = [_Open("html", "html")], Counter()
    at = deeper = 0
    in_link = False

    def close() -> None:
        done = stack.pop()
        is_open[done.tag] -= 1
        done.end_block()
        if done.part.parts:
            # An inline element with a part in this list stands within its parent's block, not between two.
            stack[-1].part.parts.append(done.part)

    def close_rows(tag: str) -> None:
        for row, containers in _ROWS:
            if tag in row:
                inner = next((o.tag for o in reversed(stack) if o.tag in row or o.tag in containers), None)
                while inner in row and stack[-1].tag != inner:
                    close()
                if inner in row:
                    close()

    def add(text: str) -> None:
        if text:
            stack[-1].waiting.append(text)
            if in_link:
                stack[-1].linked += len(text.strip())

    while token := _TOKEN.search(html, at):
        add(html[at : token.start()])
        at = token.end()
        closing, tag, attributes = token.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            if tag == "a":
                in_link = False
            if deeper and tag not in _INLINE:
                deeper -= 1
                stack[-1].end_block()
            elif is_open[tag] and tag not in ("html", "body"):
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        if tag in _RAW:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "br":
            add(" ")
        if tag in ("br", "html", "body") or tag in _EMPTY:
            continue
        is_inline = tag in _INLINE or tag in _WIDGETS
        if tag == "a":
            in_link = True
        if is_inline and tag not in _WIDGETS and not traits(_label(tag, attributes) if "=" in attributes and tag != "a" else tag).is_other:
            continue
        if not is_inline:
            if is_open["p"] and next(o.tag for o in reversed(stack) if not o.is_inline) == "p":
                while stack[-1].is_inline:
                    close()
                close()
            if tag in _ROW_TAGS:
                close_rows(tag)
            stack[-1].end_block()
            if tag == "hr":
                continue
        if len(stack) >= _DEPTH:
            deeper += not is_inline
            continue
        stack.append(_Open(tag, _label(tag, attributes), is_inline))
        is_open[tag] += 1
    add(html[at:])
    while len(stack) > 1:
        close()
    stack[0].end_block()
    return stack[0].part


class Found(NamedTuple):
    part: Part
    way: int
    """Hash of the elements that lead to the text."""
    regions: int
    is_heading: bool


def article_texts(part: Part, way: int = 0, regions: int = 0, is_heading: bool = False) -> Iterator[Found]:
    """Texts that may belong to the article: not in menus, footers, forms and the like."""
    for inner in part.parts:
        if inner.label == TEXT:
            yield Found(inner, way, regions, is_heading)
        elif inner.label.startswith("("):
            yield from article_texts(inner, way, regions, is_heading)
        else:
            found = traits(inner.label)
            # An article's own header holds its title.
            if not found.is_other and not (found.is_header and not regions):
                yield from article_texts(inner, xxhash.xxh64_intdigest(inner.label, way), regions | found.regions, found.is_heading)
