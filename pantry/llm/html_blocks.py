"""Cut a web page into its blocks of text.

The page is read once from start to end, and each tag costs the same however
deep it lies, so broken pages take no longer than sound ones of their size.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import xxhash

SKIPPED = (
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>"
    r"|<(script|style|noscript|template|svg|textarea|select|iframe)\b.*?(?:</\1\s*>|\Z)|<![^>]*>|<\?[^>]*>"
)
TEXT = r"|([^<]+|<(?!/?[a-zA-Z]))"
TAG = r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)"
TOKEN = re.compile(SKIPPED + TEXT + TAG + r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S | re.I)
# For the rest of a page with a quote that never ends.
BROKEN_TOKEN = re.compile(SKIPPED + TEXT + TAG + r"([^>]*+)(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

INLINE_TAGS = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s",
    "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var",
}
INLINE_VOID_TAGS = {"img", "wbr"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPH_ENDS = HEADINGS | {
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "header", "hr", "main",
    "nav", "ol", "p", "pre", "section", "table", "ul",
}
# Tags that end where the next of their kind begins.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
}

FURNITURE_TAGS = {"nav", "footer", "aside", "form", "button", "head", "title", "menu", "dialog"}
FURNITURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "login", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
    "promo", "related", "replies", "reply", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "widget",
}
# Words that may stand beside those above in the name of such a block.
GENERAL_WORDS = {
    "area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "form", "global", "inner", "left",
    "links", "list", "main", "outer", "page", "posts", "primary", "right", "secondary", "section", "site", "slot", "top",
    "unit", "wrap", "wrapper",
}
CONTENT_NAMES = re.compile(r"(?:article|main|post|entry|story)(?:[-_]?(?:body|content|text))?|content|main[-_]article", re.I)


class Block(NamedTuple):
    """Text outside furniture: ``place`` is a hash of the tags and names that enclose it."""

    place: int
    text: str
    content: bool
    heading: bool


class Element(NamedTuple):
    tag: str
    place: int
    furniture: bool
    content: bool
    heading: bool


def is_furniture(name: str) -> bool:
    words = set(re.split(r"[-_]+", name.lower())) - {""}
    return bool(words & FURNITURE_WORDS) and words <= FURNITURE_WORDS | GENERAL_WORDS


def opened(tag: str, attributes: str, outer: Element) -> Element:
    """The element that a start tag opens inside ``outer``."""
    found = [(kind.lower(), value.strip("\"'")) for kind, value in NAMES.findall(attributes)]
    # The id of a heading repeats its words.
    names = [n for kind, value in found if kind != "id" or tag not in HEADINGS for n in value.split()]
    content = outer.content or tag in ("article", "main")
    content = content or (tag not in ("html", "body") and any(CONTENT_NAMES.fullmatch(n) for n in names))
    # A header inside an article holds its headline.
    furniture = outer.furniture or tag in FURNITURE_TAGS or (tag == "header" and not outer.content)
    furniture = furniture or (tag not in ("html", "body") and any(map(is_furniture, names)))
    if tag in INLINE_TAGS:
        return Element(tag, outer.place, furniture, outer.content, outer.heading)
    # Numbers in names tell pages apart, not places.
    label = f"{outer.place:x}/{tag} {re.sub(r'\d+', '', ' '.join(names))}"
    return Element(tag, xxhash.xxh64_intdigest(label), furniture, content, outer.heading or tag in HEADINGS)


def tokens(html: str) -> Iterator[re.Match]:
    pattern, at = TOKEN, 0
    while at < len(html):
        match = pattern.match(html, at)
        if match:
            yield match
            at = match.end()
        else:
            pattern = BROKEN_TOKEN


def blocks(html: str) -> Iterator[Block]:
    """The page's blocks of text outside furniture, in page order.

    Character references are decoded, and white space inside a block is one space.
    """
    stack = [Element("", 0, False, False, False)]
    count: Counter[str] = Counter()
    text: list[str] = []

    def pop() -> str:
        tag = stack.pop().tag
        count[tag] -= 1
        return tag

    def close(tag: str) -> None:
        if tag in INLINE_TAGS:
            while count[tag] and stack[-1].tag in INLINE_TAGS and pop() != tag:
                pass
        elif count[tag]:
            while pop() != tag:
                pass

    def finished() -> Iterator[Block]:
        words = " ".join("".join(text).split())
        text.clear()
        if words:
            top = stack[-1]
            yield Block(top.place, words, top.content, top.heading)

    for match in tokens(html):
        _, words, ending, tag, attributes = match.groups()
        if words is not None and not stack[-1].furniture:
            text.append(unescape(words))
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            text.append(" ")
        elif tag not in INLINE_TAGS and tag not in INLINE_VOID_TAGS:
            yield from finished()
        if ending:
            close(tag)
            continue
        if tag in PARAGRAPH_ENDS:
            close("p")
        if tag in ENDED_BY:
            while stack[-1].tag in INLINE_TAGS or stack[-1].tag in ENDED_BY[tag]:
                pop()
        if tag not in VOID_TAGS:
            stack.append(opened(tag, attributes, stack[-1]))
            count[tag] += 1
    yield from finished()
