"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is cut into blocks of text.  A classifier says what it would cost to call
a block content or boilerplate; these costs are the capacities from a source and
to a sink.  Blocks that follow each other, or close each other inside the same
element, are joined by edges that are the stronger the nearer they lie in the
document tree.  The minimum cut is the cheapest labelling that also keeps
neighbours together.

The classifier is a logistic regression, trained on a bounded sample of the pages
themselves: elements whose name or class states their purpose (``article``,
``nav``, ``sidebar``) label the blocks inside them.  Half of these are shown
without their names, so that link density, length and punctuation decide where
markup says nothing.

A null or empty page has an empty text.  Markup that is never closed ends with
the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.DOTALL)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose text never shows in the page body.
_HIDDEN = {"script", "style", "template", "noscript", "title", "textarea", "svg", "iframe", "select", "option", "button"}
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html",
    "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Names of elements, classes and ids that state what a part of the page is for.
_CONTENT = {"article", "main", "content", "post", "entry", "story"}
_BOILERPLATE = {
    "nav", "navbar", "navigation", "menu", "menubar", "breadcrumb", "breadcrumbs", "footer", "header", "masthead", "aside", "sidebar",
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "sponsor", "sponsored", "promo", "cookie", "cookies", "consent",
    "notice", "alert", "popup", "modal", "newsletter", "subscribe", "share", "sharing", "social", "related", "recommended",
    "comment", "comments", "reply", "replies", "disqus", "widget", "login", "search", "form", "pagination", "pager", "copyright",
}
#: First words of names that say what lies beside an element, not what it is.
_BESIDE = {"has", "with", "no", "without", "hide", "show"}
#: Last words that leave a name's purpose to the words before them: a ``comment-list`` holds comments, a ``search-page`` more than a search.
_LAYOUT = {"area", "bar", "block", "box", "button", "buttons", "container", "inner", "item", "items", "left", "link", "links", "list", "right", "section", "wrap", "wrapper"}
_BINDING = 0.4

#: What an element says about the text in it.  Elements such as ``nav`` hold for all they contain.  Names are less
#: certain: a ``main`` element overrules them, and an ``article`` does if the page has no other content.
CONTENT, UNKNOWN, ARTICLE_IN_NAMED, NAMED, CERTAIN = 1, 0, -1, -2, -3


class Block(NamedTuple):
    text: str
    depth: int
    shared: int  # how many of the elements around it are also around the block before
    around: tuple[int, int]  # serial numbers of the two innermost elements
    linked: int
    role: int
    heading: bool


def _purpose(name: str) -> int:
    """What one class, id or role says as a whole; its last word counts most."""
    words = [w.lower() for w in _WORD.findall(name)]
    if not words or words[0] in _BESIDE:
        return UNKNOWN
    content, boilerplate = (any(w in known for w in words) for known in (_CONTENT, _BOILERPLATE))
    if words[-1] == "header" and words[0] in ("article", "entry", "post", "story"):
        return CONTENT  # the title
    if words[-1] in _BOILERPLATE or boilerplate and not content and words[-1] in _LAYOUT:
        return NAMED
    return CONTENT if content and not boilerplate else UNKNOWN


def _role(name: str, rest: str, above: int) -> int:
    """The role of an element inside one with the role ``above``."""
    if name in ("html", "body"):
        return UNKNOWN  # their names describe the page's layout
    if name == "main" and above > CERTAIN:
        return CONTENT
    own = [_purpose(x) for found in _NAMES.findall(rest) for x in "".join(found).split()]
    if name == "header" and above in (CONTENT, ARTICLE_IN_NAMED):
        pass  # an article's own header holds its title
    elif name in _BOILERPLATE:
        own.append(NAMED if name == "form" else CERTAIN)  # some pages are one form
    elif name in _CONTENT:
        own.append(CONTENT)
    if min(own, default=UNKNOWN) < 0:
        return min(above, *own)
    if above == NAMED and name == "article":
        return ARTICLE_IN_NAMED
    return above if above < 0 else max(above, *own, UNKNOWN)


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order, with their place in the tree."""
    found, texts, linked = [], [], 0
    stack: list[tuple[str, int, int]] = [("", 0, UNKNOWN)]  # name, serial number, role with all above it
    opened: Counter[str] = Counter()
    shared = 1  # the lowest height of the stack since the last block
    serial, links, heading, at, size = 0, 0, False, 0, len(page)

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            texts.append(text)
            if links:
                linked += len(text)

    def close() -> None:
        nonlocal texts, linked, shared
        text = " ".join("".join(texts).split())
        if text:
            found.append(Block(text, len(stack), shared, (stack[-1][1], stack[max(len(stack) - 2, 0)][1]), linked, stack[-1][2], heading))
            shared = len(stack)
        texts, linked = [], 0

    def leave() -> str:
        nonlocal shared
        name = stack.pop()[0]
        opened[name] -= 1
        shared = min(shared, len(stack))
        return name

    while at < size:
        mark = _MARKUP.search(page, at)
        if not mark:
            add(page[at:])
            break
        add(page[at : mark.start()])
        at = mark.end()
        name = (mark["name"] or "").lower()
        if not name:
            continue
        ends, rest = bool(mark["end"]), mark["rest"] or ""
        if name in _HIDDEN and not ends:
            if not rest.endswith("/"):
                finish = re.compile(rf"</{re.escape(name)}[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
                at = finish.end() if finish else size
        elif name == "a":
            links = 0 if ends else 1
        elif name == "br":
            add(" ")
        elif name in _BLOCKS:
            close()
            heading = not ends and name in ("h1", "h2", "h3", "h4", "h5", "h6")
            if ends:
                while opened[name] and leave() != name:
                    pass
            else:
                if stack[-1][0] == "p" or name in ("li", "dt", "dd", "tr", "td", "th") and stack[-1][0] == name:
                    leave()
                if name not in _EMPTY:
                    serial += 1
                    stack.append((name, serial, _role(name, rest, stack[-1][2])))
                    opened[name] += 1
    close()
    least = UNKNOWN if any(b.role == CONTENT for b in found) else ARTICLE_IN_NAMED
    return [b._replace(role=CONTENT if least <= b.role < UNKNOWN else max(b.role, -1)) for b in found]


def features(blocks: list[Block], named: bool = True) -> np.ndarray:
    """What the classifier sees of each block; without names, it sees only the text."""
    out = np.zeros((len(blocks), 9), np.float64)
    for i, b in enumerate(blocks):
        n = len(b.text)
        words = b.text.count(" ") + 1
        out[i] = (1, (b.role > 0) * named, (b.role < 0) * named, b.linked / n, min(np.log1p(words), 5) / 5,
                  min(sum(map(b.text.count, ".,;!?")) / words, 1), b.heading, b.text[-1] in ".!?\"'”", "©" in b.text)
    return out


def minimum_cut(content: np.ndarray, boilerplate: np.ndarray, edges: list[tuple[int, int, float]]) -> np.ndarray:
    """Whether each block is content in the cheapest labelling.

    ``content`` and ``boilerplate`` are the costs of the two labels; an edge costs
    its weight when it is cut.  A block that prefers one label by more than all of
    its edges has that label in every minimum cut and is settled first; flow is
    pushed through the rest.
    """
    n = len(content)
    near: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, w in edges:
        near[a][b] = near[a].get(b, 0) + w
        near[b][a] = near[b].get(a, 0) + w
    gain = [float(x) for x in boilerplate - content]  # from the source if positive, to the sink if negative
    label: list[bool | None] = [None] * n
    ready = list(range(n))
    while ready:
        i = ready.pop()
        if label[i] is None and abs(gain[i]) >= sum(near[i].values()):
            label[i] = gain[i] >= 0
            for j, w in near[i].items():
                gain[j] += w if label[i] else -w
                del near[j][i]
                ready.append(j)
            near[i] = {}
    left = [i for i in range(n) if label[i] is None]
    while left:  # shortest augmenting paths, until the source reaches no block with room to the sink
        before = {i: -1 for i in left if gain[i] > 1e-9}
        queue = list(before)
        for i in queue:
            if gain[i] < -1e-9:
                break
            for j, w in near[i].items():
                if w > 1e-9 and j not in before:
                    before[j] = i
                    queue.append(j)
        else:
            for i in left:
                label[i] = i in before
            break
        path = [i]
        while before[path[-1]] >= 0:
            path.append(before[path[-1]])
        flow = min(-gain[i], gain[path[-1]], *(near[b][a] for a, b in zip(path, path[1:])))
        gain[i] += flow
        gain[path[-1]] -= flow
        for a, b in zip(path, path[1:]):
            near[b][a] -= flow
            near[a][b] += flow
    return np.array(label, bool)


def neighbours(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Edges between blocks: each to the next one, and to the next one in the same element."""
    edges, last = [], {}
    for i, b in enumerate(blocks):
        if i:
            edges.append((i - 1, i, _BINDING / (1 + blocks[i - 1].depth + b.depth - 2 * b.shared)))
        for above in set(b.around):
            if above in last and last[above] < i - 1:
                edges.append((last[above], i, _BINDING / 2))
            last[above] = i
    return edges


def extract(page: str | None, weights: np.ndarray) -> str:
    """The content blocks of a page, joined by blank lines."""
    blocks = blocks_of(page or "")
    if not blocks:
        return ""
    score = np.clip(features(blocks) @ weights, -30, 30)
    kept = minimum_cut(np.log1p(np.exp(-score)), np.log1p(np.exp(score)), neighbours(blocks))
    return "\n\n".join(b.text for b, k in zip(blocks, kept) if k)


#: What the weights start from: they stand where the pages state no purposes to learn from.
_PRIOR = np.array([-0.5, 3.0, -5.0, -4.0, 2.0, 1.0, 0.5, 1.0, -2.0])


def fit(pages: DataFrame, sample: int = 300, blocks: int = 20_000) -> np.ndarray:
    """Train the block classifier on up to ``blocks`` labelled blocks of about ``sample`` pages, whatever their length."""
    pages = pages.filter(F.length("html") > 0).select("html")
    part = min(1.0, sample / max(pages.count(), 1))
    luck = F.pmod(F.xxhash64("html", F.lit("train")), F.lit(1_000_000)) / 1e6

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for page in rows["html"]:
                labelled = [b for b in blocks_of(page) if b.role]
                if labelled:
                    both = np.hstack([features(labelled), features(labelled, named=False)])
                    yield pd.DataFrame({"x": list(both), "y": [b.role > 0 for b in labelled]})

    found = pages.filter(luck < part).mapInPandas(examples, "x array<double>, y boolean")
    found = found.orderBy(F.xxhash64("x"), "x", "y").limit(blocks).toPandas()
    weights = _PRIOR.copy()
    if len(found):
        x = np.stack(found["x"]).reshape(len(found) * 2, -1)
        y = np.repeat(found["y"].to_numpy(float), 2)
        for _ in range(20):  # Newton steps, held near the prior
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (y - p) - 0.5 * (weights - _PRIOR)
            bend = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(weights))
            weights = weights + np.linalg.solve(bend, slope)
    return weights


def main_texts(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """``pages`` with ``text`` in place of ``html``."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in batches:
            yield pd.Series([extract(page, weights) for page in column], dtype=object)

    return pages.withColumn("text", text("html")).drop("html")
