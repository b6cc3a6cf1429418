"""A forgiving reader of HTML pages: their elements, the text in them, and its division into blocks."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Elements that never have content, and those whose content is no text of the page: raw ones hold plain
# characters up to their end tag or the end of the page, hidden ones hold elements.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style title textarea".split())
HIDDEN = frozenset("template noscript iframe svg math object select".split())
# Elements that only mark up words inside a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that end an open element of the named kinds.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
        "th": ("td", "th"), "option": ("option",)}
SCOPES = HIDDEN | frozenset("ul ol dl table body article main section div".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>" + "|".join(sorted(RAW)) + r")(?:\s*/>|(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


@dataclass
class Element:
    tag: str
    names: frozenset[str]
    parent: int
    start: int
    end: int = -1


@dataclass
class Page:
    source: str
    elements: list[Element] = field(default_factory=list)
    #: (element, text) in page order; (element, None) where a block begins or ends.
    runs: list[tuple[int, str | None]] = field(default_factory=list)

    def digest(self, element: Element) -> int:
        """A hash of an element's subtree."""
        return text_hash(self.source[element.start:element.end])


def text_hash(text: str) -> int:
    """A signed 64-bit hash of a text, whatever its white space."""
    value = xxhash.xxh64_intdigest(" ".join(text.split()).encode())
    return value - (1 << 64) if value >> 63 else value


def read_page(html: str) -> Page:
    """Elements with their source ranges; inline elements are not kept, except links.

    Hidden elements are dropped with all they hold once their end tag is found.  One that is never
    closed hides nothing.
    """
    page = Page(html, [Element("html", frozenset(), -1, 0, len(html))])
    elements, runs, opened, at = page.elements, page.runs, [0], 0
    runs_before: dict[int, int] = {}  # of each hidden element

    def close(depth: int, end: int) -> None:
        for element in opened[depth:]:
            elements[element].end = end
        del opened[depth:]

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            runs.append((opened[-1], html[at:token.start()]))
        at = token.end()
        if not (tag := token["tag"]):
            continue
        tag = tag.lower()
        if tag == "br":
            runs.append((opened[-1], " "))
        if tag in VOID and tag != "hr" or tag in INLINE and tag != "a":
            continue
        if token["end"]:
            depth = next((d for d in range(len(opened) - 1, 0, -1) if elements[opened[d]].tag == tag), 0)
            if depth and tag in HIDDEN:
                first = opened[depth]
                del elements[first:], runs[runs_before[first]:], opened[depth:]
            elif depth:
                close(depth, token.end())
        elif token["attributes"].endswith("/") and (tag in HIDDEN or any(elements[i].tag in HIDDEN for i in opened)):
            continue
        elif tag in HIDDEN:
            elements.append(Element(tag, frozenset(), opened[-1], token.start()))
            opened.append(len(elements) - 1)
            runs_before[opened[-1]] = len(runs)
        elif tag != "hr":
            ended = ENDS.get(tag, () if tag in INLINE else ("p",))
            for depth in range(len(opened) - 1, 0, -1):
                if elements[opened[depth]].tag in ended:
                    close(depth, token.start())
                    break
                if elements[opened[depth]].tag in SCOPES:
                    break
            names = frozenset(" ".join(a or b or c for a, b, c in _NAMES.findall(token["attributes"])).lower().split()) \
                if "=" in token["attributes"] else frozenset()
            elements.append(Element(tag, names, opened[-1], token.start()))
            opened.append(len(elements) - 1)
        if tag not in INLINE and tag not in HIDDEN:
            runs.append((opened[-1], None))
    if at < len(html):
        runs.append((opened[-1], html[at:]))
    close(1, len(html))
    return page


def blocks(runs: list[tuple[int, str | None]], kept: list[bool]) -> list[str]:
    """The text of the kept elements, block by block, with single spaces."""
    found, block = [], []
    for element, text in [*runs, (0, None)]:
        if text is None:
            if block and (line := " ".join(unescape("".join(block)).split())):
                found.append(line)
            block = []
        elif kept[element]:
            block.append(text)
    return found
