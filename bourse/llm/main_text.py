"""Main text of web pages by a tree-structured graphical model over the DOM.

Every block element is a binary variable: part of the main text or not.  Unary
potentials weigh its tag, its class and id words and its text, and a potential
on each edge ties it to its parent.  Sum-product messages, first upward and then
downward, give exact marginals.  The weights maximise the likelihood of
labelled pages.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.html import Node, read_page

TAGS = (
    "article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl table tr td th blockquote pre figure figcaption"
    " nav header footer aside form menu dialog button fieldset address details center hr"
).split()
# Words in class, id and role that hint at what a block is for.
HINTS = {
    "advert": r"\b(ads?|advert\w*|sponsor\w*|promo\w*|banner\w*)\b",
    "menu": r"nav|menu|breadcrumb|toolbar|pagination|pager",
    "comment": r"comment|respon|repl(y|ies)|discuss|disqus",
    "aside": r"sidebar|aside|widget|related|recommend|complementary|trending",
    "frame": r"header|footer|masthead|copyright|contentinfo|\bbanner\b|legal",
    "notice": r"cookie|consent|notice|alert|popup|modal|newsletter|subscri|gdpr|paywall",
    "share": r"share|social|follow|login|signup|search",
    "content": r"content|article|post|entry|\bmain\b|story|text|body",
}
_HINTS = [re.compile(h) for h in HINTS.values()]
_TAG_PLACE = {tag: i for i, tag in enumerate(TAGS)}
# Tags that set all that is in them apart from the main text, or make it part of it.
APART = frozenset("nav header footer aside form menu dialog button fieldset".split())
MAIN = frozenset("article main".split())
_N = len(TAGS) + 2 * len(HINTS) + 8
_APART = [i for i, tag in enumerate(TAGS) if tag in APART] + [len(TAGS) + i for i, hint in enumerate(HINTS) if hint != "content"]


def _features(nodes: list[Node], texts: list[str]) -> np.ndarray:
    out = np.zeros((len(nodes), _N), dtype=np.float32)
    own = slice(len(TAGS), len(TAGS) + len(HINTS))
    around = slice(own.stop, own.stop + len(HINTS) + 2)  # what holds of the element or one around it
    for row, node in zip(out, nodes):
        if node.tag in _TAG_PLACE:
            row[_TAG_PLACE[node.tag]] = 1
        if node.names:
            row[own] = [hint.search(node.names) is not None for hint in _HINTS]
        row[around] = *row[own], node.tag in APART, node.tag in MAIN
        if node.parent >= 0:
            np.maximum(row[around], out[node.parent, around], out=row[around])
        chars = sum(len(texts[b]) for b in node.blocks)
        row[-6:] = 1, node.parent < 0, chars > 0, chars > 80, chars > 300, chars > 0 and node.links > 0.5 * chars
    return out


@dataclass
class Forest:
    """The trees of several pages: features and parent of each node (-1 for roots), and nodes by depth."""

    features: np.ndarray
    parent: np.ndarray
    levels: list[np.ndarray]

    @property
    def kinds(self) -> np.ndarray:
        """The kind of edge above each node: 1 below a root, 2 above what its own tag or names set apart, else 0."""
        kinds = np.zeros(len(self.parent), dtype=np.int64)
        if len(self.levels) > 1:
            kinds[self.levels[1]] = 1
        kinds[self.features[:, _APART].any(axis=1)] = 2
        return kinds

    @classmethod
    def of(cls, pages: list[tuple[list[Node], list[str]]]) -> Forest:
        parent, depth, start = [], [], 0
        for nodes, _ in pages:
            for node in nodes:
                parent.append(node.parent + start if node.parent >= 0 else -1)
                depth.append(depth[parent[-1]] + 1 if node.parent >= 0 else 0)
            start += len(nodes)
        depths = np.array(depth, dtype=np.int64)
        order = np.argsort(depths, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(depths))[:-1]) if len(order) else []
        features = np.concatenate([_features(*page) for page in pages]) if pages else np.zeros((0, _N))
        return cls(features, np.array(parent, dtype=np.int64), levels)


@dataclass(frozen=True)
class PageModel:
    """Weights of the features, and edge potentials by (kind of edge, parent's state, child's state)."""

    weights: np.ndarray
    edges: np.ndarray

    def infer(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Marginals: the probability of main text of each node, and the joint one of each node and its parent."""
        n = len(forest.parent)
        up, message = np.zeros((n, 2)), np.zeros((n, 2))
        up[:, 1] = forest.features @ self.weights
        kind = forest.kinds
        for level in reversed(forest.levels[1:]):
            message[level] = np.logaddexp.reduce(up[level][:, None, :] + self.edges[kind[level]], axis=2)
            np.add.at(up, forest.parent[level], message[level])
        belief, joint = up.copy(), np.zeros((n, 2, 2))
        for level in forest.levels[1:]:
            outside = belief[forest.parent[level]] - message[level]
            both = outside[:, :, None] + self.edges[kind[level]] + up[level][:, None, :]
            belief[level] = np.logaddexp.reduce(both, axis=1)
            joint[level] = np.exp(both - np.logaddexp.reduce(both, axis=(1, 2))[:, None, None])
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), joint


def fit_pages(pages: list[tuple[str, list[str]]], steps: int = 300, rate: float = 0.1, decay: float = 1e-3) -> PageModel:
    """Fit the model to labelled pages: the html, and the texts of its main blocks in order."""
    read, labels = [], []
    for html, wanted in pages:
        nodes, texts, owners = read_page(html)
        main, left = np.zeros(len(nodes)), list(wanted)
        for text, owner in zip(texts, owners):
            if left and text == left[0]:
                main[owner] = 1
                left.pop(0)
        # A container is main text when something in it is.
        for i in range(len(nodes) - 1, 0, -1):
            if main[i] and not nodes[nodes[i].parent].blocks:
                main[nodes[i].parent] = 1
        read.append((nodes, texts))
        labels.append(main)
    forest, label = Forest.of(read), np.concatenate(labels).astype(np.int64)
    child = np.flatnonzero(forest.parent >= 0)
    kind = forest.kinds[child]
    seen = np.zeros((3, 2, 2))
    np.add.at(seen, (kind, label[forest.parent[child]], label[child]), 1)
    weights, edges = np.zeros(_N), np.zeros((3, 2, 2))
    moments = [np.zeros(_N), np.zeros(_N), np.zeros((3, 2, 2)), np.zeros((3, 2, 2))]
    for step in range(1, steps + 1):
        p, joint = PageModel(weights, edges).infer(forest)
        expected = np.zeros((3, 2, 2))
        np.add.at(expected, kind, joint[child])
        slopes = [forest.features.T @ (label - p) / len(p) - decay * weights, (seen - expected) / len(p) - decay * edges]
        for i, (at, slope) in enumerate(zip((weights, edges), slopes)):
            moments[2 * i] = 0.9 * moments[2 * i] + 0.1 * slope
            moments[2 * i + 1] = 0.99 * moments[2 * i + 1] + 0.01 * slope**2
            at += rate * (moments[2 * i] / (1 - 0.9**step)) / (np.sqrt(moments[2 * i + 1] / (1 - 0.99**step)) + 1e-8)
    return PageModel(weights, edges)


def labelled_pages(n: int = 200, seed: int = 3) -> list[tuple[str, list[str]]]:
    """Pages laid out at random from common page parts, with the texts of their main blocks."""
    draw = random.Random(seed)
    words = lambda low, high: " ".join(
        "".join(draw.choices("aeionrstl", k=draw.randint(2, 9))) for _ in range(draw.randint(low, high))
    )
    wrap = lambda tag, names, inner: f"<{tag}{draw.choice(names)}>{inner}</{tag}>"
    named = lambda *names: [f' class="{x}"' for x in names] + [f' id="{x}"' for x in names]
    links = lambda: "".join(f'<li><a href="/{i}">{words(1, 2)}</a></li>' for i in range(draw.randint(2, 8)))
    said = lambda: "".join(f"<p>{words(1, 40)}</p>" for _ in range(draw.randint(1, 3)))
    many = lambda most: round(most ** draw.random())  # few as often as many
    person = lambda: wrap("div", ["", *named("comment", "reply")], f"<b>{words(1, 2)}</b>" + said())
    noise = [
        lambda: wrap("div", named("ad", "advert", "sponsored", "promo-box"), draw.choice([words(2, 25), said()])),
        lambda: wrap("div", named("share-bar", "social"), f"<ul>{links()}</ul>"),
        lambda: wrap("form", ["", *named("newsletter", "search")], f"<label>{words(1, 5)}</label><button>{words(1, 2)}</button>"),
        lambda: wrap("aside", ["", *named("related")], said()),
        lambda: wrap("div", named("notice", "cookie-consent", "alert"), said()),
        lambda: wrap("section", named("comments", "responses"), f"<h3>{words(1, 3)}</h3>" + "".join(said() for _ in range(many(20)))),
        lambda: wrap("div", named("comment-list", "discussion", "comments"), "".join(person() for _ in range(many(20)))),
    ]
    frame = [
        lambda: wrap("nav", ["", *named("menu", "top-nav")], f"<ul>{links()}</ul>"),
        lambda: wrap("header", [""], f"<h2>{words(1, 4)}</h2>{words(1, 6)}"),
        lambda: wrap("div", named("header", "masthead"), words(1, 9)),
        lambda: wrap("div", named("sidebar", "widget"), f"<h3>{words(1, 3)}</h3><ul>{links()}</ul>" + said()),
        lambda: wrap("ul", named("menu", "breadcrumbs"), links()),
        *noise,
    ]
    pages = []
    for _ in range(n):
        main, body = [], []

        def block(tag: str) -> str:
            text = words(1, draw.choice([2, 15, 120]))
            main.append(text)
            return f"<{tag}>{text}</{tag}>"

        def cells(tag: str) -> str:
            return "<tr>" + "".join(block(tag) for _ in range(width)) + "</tr>"

        # Some pages have their paragraphs in plain blocks; some are a sentence or two long.
        paragraph = draw.choice(["p", "p", "p", "div", "section"])
        if draw.random() < 0.8:
            body.append(block(draw.choice(["h1", "h1", "h2"])))
        for _ in range(many(40)):
            kind = draw.random()
            if kind < 0.6:
                body.append(block(paragraph))
            elif kind < 0.66:
                body.append(block(draw.choice(["h2", "h3", "h4"])))
            elif kind < 0.72:
                body.append("<ul>" + "".join(block("li") for _ in range(draw.randint(2, 5))) + "</ul>")
            elif kind < 0.77:
                body.append(block(draw.choice(["blockquote", "pre"])))
            elif kind < 0.82:
                width = draw.randint(1, 4)
                body.append("<table>" + "".join(cells(draw.choice(["td", "th"])) for _ in range(draw.randint(1, 5))) + "</table>")
            elif kind < 0.86:
                body.append("<dl>" + "".join(block("dt") + block("dd") for _ in range(draw.randint(1, 4))) + "</dl>")
            elif kind < 0.9:
                body.append("<figure><img src=x>" + block("figcaption") + "</figure>")
            elif kind < 0.94:
                body.append(f"<div>{block(paragraph)}{block(paragraph)}</div>")
            else:
                body.append(draw.choice(noise)())
        if draw.random() < 0.2:
            body.append(draw.choice(noise[-2:])())
        inner = "".join(body)
        holder = draw.random()
        if holder < 0.5:
            inner = wrap("article", ["", *named("post")], inner)
        elif holder < 0.65:
            inner = wrap("main", [""], inner)
        elif holder < 0.9:
            inner = wrap("div", named("content", "article-body", "entry", "post-text"), inner)
        for _ in range(draw.choice([0, 0, 1, 2])):
            inner = wrap("div", ["", *named("page", "column")], inner)
        before = "".join(f() for f in draw.sample(frame, draw.randint(0, 4)))
        after = "".join(f() for f in draw.sample(frame, draw.randint(0, 3)))
        foot = wrap("footer", [""], words(1, 20)) if draw.random() < 0.8 else ""
        pages.append((f"<html><body>{before}{inner}{after}{foot}</body></html>", main))
    return pages


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = (),
    model: PageModel | None = None,
) -> DataFrame:
    """The main text of every page: its main blocks in page order, one per line.

    Character references are decoded and white space inside a block becomes one
    space.  Returns the id, the columns named in ``keep``, ``text``, ``n_chars``
    (code points) and ``n_blocks``.  A missing or empty page has an empty text.
    Repeated rows give equal results, and other columns are ignored.
    """
    model = model or fit_pages(labelled_pages())

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 100):
                part = batch.slice(low, 100)
                read = [read_page(html or "") for html in part.column("html").to_pylist()]
                chance, _ = model.infer(Forest.of([(nodes, texts) for nodes, texts, _ in read]))
                found, start = [], 0
                for nodes, texts, owners in read:
                    found.append([t for t, owner in zip(texts, owners) if chance[start + owner] >= 0.5])
                    start += len(nodes)
                out = ["\n".join(blocks) for blocks in found]
                columns = [pa.array(out, pa.string()), pa.array(map(len, out), pa.int64()), pa.array(map(len, found), pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [c for name, c in zip(part.schema.names, part.columns) if name != "html"] + columns,
                    names=[name for name in part.schema.names if name != "html"] + ["text", "n_chars", "n_blocks"],
                )

    kept = [F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)]
    rows = pages.select(F.col(id_col).alias("id"), *kept, F.col(html_col).alias("html"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "html")
    out = rows.mapInArrow(task, f"{schema}, text string, n_chars long, n_blocks long")
    return out.toDF(id_col, *keep, "text", "n_chars", "n_blocks")
