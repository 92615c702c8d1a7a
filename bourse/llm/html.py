"""Block tree of an HTML page: a tolerant reader that keeps whole texts."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# Elements whose text belongs to the block around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style template noscript iframe svg textarea select title".split())
# A start tag of a key closes open elements of its values, up to the nearest container.
CLOSES = {
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
    "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"},
}
_HOLDS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass
class Node:
    """A block element: its tag, names from class, id and role, and its own pieces of text."""

    tag: str
    parent: int
    names: str = ""
    blocks: list[int] = field(default_factory=list)
    links: int = 0  # characters of text inside links


def read_page(html: str) -> tuple[list[Node], list[str], list[int]]:
    """The block elements of a page, its pieces of text in page order, and the element of each.

    White space inside a piece is one space and character references are
    decoded.  Comments, scripts, styles and other raw elements hold no text.
    """
    nodes, texts, owners = [Node("html", -1)], [], []
    stack = [0]
    run: list[str] = []
    in_link = False

    def close_text() -> None:
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            nodes[stack[-1]].blocks.append(len(texts))
            texts.append(text)
            owners.append(stack[-1])

    at = 0
    while True:
        m = _TAG.search(html, at)
        piece = html[at : m.start()] if m else html[at:]
        if piece:
            run.append(unescape(piece))
            if in_link:
                nodes[stack[-1]].links += len(piece)
        if not m:
            break
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            if tag == "a":
                in_link = False
            if tag in INLINE:
                continue
            close_text()
            open_tags = [nodes[i].tag for i in stack]
            if tag in open_tags[1:]:
                del stack[len(open_tags) - 1 - open_tags[::-1].index(tag) :]
            continue
        # Only a drawing may close itself; elsewhere the slash means nothing.
        if tag == "svg" and m[3].endswith("/"):
            continue
        if tag in RAW:
            close_text()
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in INLINE:
            in_link = in_link or tag == "a"
            if tag in ("br", "wbr", "img"):
                run.append(" " if tag == "br" else "")
            continue
        close_text()
        in_link = False
        if tag in VOID or tag in ("html", "body"):
            continue
        shut = CLOSES.get(tag, {"p"})
        while len(stack) > 1 and nodes[stack[-1]].tag in shut:
            stack.pop()
        if tag in _HOLDS:
            for depth in range(len(stack) - 1, 0, -1):
                if nodes[stack[depth]].tag in _HOLDS[tag]:
                    break
                if nodes[stack[depth]].tag in shut:
                    del stack[depth:]
                    break
        names = " ".join(x for found in _NAMES.findall(m[3]) for x in found if x).lower()
        nodes.append(Node(tag, stack[-1], names))
        stack.append(len(nodes) - 1)
    close_text()
    return nodes, texts, owners
