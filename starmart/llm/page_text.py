"""The main text of web pages, by inference over the page's tree.

Every element and every block of text is a node that is either content or not. A node's
tag, names and text speak for one or the other, and a table of parent-child
potentials ties each node to its parent. Messages passed from the leaves to the root and
back (sum-product) give every block the exact probability of being content. The
weights are fitted to labelled pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from math import exp, log1p

import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.labelled_pages import LABELLED_PAGES

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>|<(?P<end2>/?)(?P<name2>[A-Za-z][^\s/>]*+)(?P<rest2>[^>]*+)>|<[!?/][^>]*+(?:>|\Z)|<[A-Za-z][^>]*+\Z""",
    re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"[ \t\n\r\f\v]+")
_MARK = re.compile(r"data-(main|rest)\b")

#: Elements whose content is no text, and those that begin a block.
_RAW = frozenset({"script", "style", "title", "textarea", "template", "iframe"})
_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html"
    " li main menu nav noscript object ol option p pre section select summary svg table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset({"hr", "br", "img", "input", "meta", "link", "wbr", "source", "embed", "area", "base", "col", "track", "param"})
#: A drawing without text, from behind its start tag on; it does not part the text around it.
_BLANK_SVG = re.compile(r"(?:\s++|<(?:title|desc|style)\b[^>]*+(?<!/)>[^<]*+</|<(?!/?svg\b)[^>]*+>|[^<>]*+(?<=</)(?:title|desc|style)\s*+>)*+</svg\s*+>", re.I)
#: An element ends those of its own kind, and any paragraph, that are still open.
_SIBLINGS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}

#: Words in class, id and role names, by what they hint at.
_HINTS = {
    "advert": "ad ads advert advertisement adverts banner promo promoted promotion sponsor sponsored",
    "comments": "comment comments discussion disqus reply replies respond",
    "notice": "alert consent cookie cookies gdpr modal newsletter notice notification paywall popup subscribe subscription",
    "menu": "breadcrumb breadcrumbs dropdown menu nav navbar navigation pagination pager toolbar tabs",
    "side": "aside complementary recommended related share sharing sidebar social tags widget",
    "edge": "bottom copyright footer head header legal masthead top",
    "main": "article body content entry main post story text",
}
_HINT_OF = {word: hint for hint, words in _HINTS.items() for word in words.split()}


@dataclass
class Tree:
    """Nodes in page order; a parent comes before its children."""

    parents: list[int] = field(default_factory=list)
    features: list[tuple[str, ...]] = field(default_factory=list)
    texts: list[str | None] = field(default_factory=list)
    labels: list[int] = field(default_factory=list)

    def add(self, parent: int, features: tuple[str, ...], text: str | None, label: int) -> int:
        self.parents.append(parent)
        self.features.append(features)
        self.texts.append(text)
        self.labels.append(label)
        return len(self.parents) - 1


def parse(source: str) -> Tree:
    """The tree of a page's elements and text blocks, whatever is left open or cut off."""
    tree = Tree()
    stack = [("", tree.add(-1, ("root",), None, 0))]
    parts: list[str] = []
    linked = anchors = 0
    at = 0

    def close_block() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", "".join(parts)).strip(" ")
        parts.clear()
        if text:
            parent = stack[-1][1]
            links = "links" if linked * 2 > len(text) else "plain"
            tree.add(parent, ("text", links, "long" if len(text) >= 80 else "short"), text, tree.labels[parent])
        linked = 0

    while at < len(source):
        token = _TOKEN.search(source, at)
        text = html.unescape(source[at : token.start() if token else len(source)])
        parts.append(text)
        linked += len(text) if anchors else 0
        if not token:
            break
        at = token.end()
        name = (token["name"] or token["name2"] or "").lower()
        ending = token["end"] or token["end2"]
        closed = (token["rest"] or token["rest2"] or "").endswith("/")
        if closed and (name == "svg" or stack[-1][0] == "svg"):
            continue
        blank = _BLANK_SVG.match(source, at) if name == "svg" and not ending else None
        if blank:
            at = blank.end()
        elif name in _RAW and not ending:
            close = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(source, at)
            at = close.end() if close else len(source)
        elif name == "a":
            anchors = 0 if ending else 1
        elif name == "br":
            parts.append(" ")
        elif name in _BLOCKS:
            close_block()
            if ending:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == name:
                        del stack[depth:]
                        break
                continue
            while stack[-1][0] in ("p", "svg") or (stack[-1][0] == "select" and name != "option") or stack[-1][0] in _SIBLINGS.get(name, ()):
                stack.pop()
            rest = token["rest"] or token["rest2"] or ""
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(rest)) if rest else ""
            hints = {_HINT_OF[w] for w in re.findall(r"[a-z]+", names.lower()) if w in _HINT_OF} if names else ()
            mark = _MARK.search(rest) if rest else None
            label = int(mark[1] == "main") if mark else tree.labels[stack[-1][1]]
            node = tree.add(stack[-1][1], (f"<{name}>", *(f"~{h}" for h in sorted(hints))), None, label)
            if name not in _VOID:
                stack.append((name, node))
    close_block()
    return tree


@dataclass
class Model:
    """Log-odds of content per feature, and log potentials by (parent, child) label."""

    weights: dict[str, float]
    pairs: list[list[float]]

    def beliefs(self, tree: Tree) -> tuple[list[float], list[float], list[float]]:
        """Each node's log-odds from itself and below, its message up, and from the whole tree."""
        weights, ((p00, p01), (p10, p11)) = self.weights, self.pairs
        below = [sum(weights.get(f, 0.0) for f in features) for features in tree.features]
        up = [0.0] * len(below)
        for i in range(len(below) - 1, 0, -1):
            up[i] = _log_sum(p10, p11 + below[i]) - _log_sum(p00, p01 + below[i])
            below[tree.parents[i]] += up[i]
        total = below[:]
        for i in range(1, len(below)):
            apart = total[tree.parents[i]] - up[i]
            total[i] = below[i] + _log_sum(p01, p11 + apart) - _log_sum(p00, p10 + apart)
        return below, up, total


def _log_sum(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + log1p(exp(low - high))


def _chance(odds: float) -> float:
    return 1 / (1 + exp(-odds)) if odds > -700 else 0.0


def train(pages: tuple[str, ...], rounds: int = 300, rate: float = 0.3, decay: float = 0.002) -> Model:
    """Fits a model to pages whose ``data-main`` and ``data-rest`` attributes label their parts."""
    trees = [parse(page) for page in pages]
    names = sorted({f for tree in trees for features in tree.features for f in features})
    model = Model(dict.fromkeys(names, 0.0), [[0.0, 0.0], [0.0, 0.0]])
    for _ in range(rounds):
        slope = dict.fromkeys(names, 0.0)
        pairs = [[0.0, 0.0], [0.0, 0.0]]
        for tree in trees:
            below, up, total = model.beliefs(tree)
            for i, features in enumerate(tree.features):
                for f in features:
                    slope[f] += tree.labels[i] - _chance(total[i])
                if i:
                    parent = tree.parents[i]
                    apart = total[parent] - up[i]
                    joint = [[exp(min(50.0, model.pairs[x][y] + x * apart + y * below[i])) for y in (0, 1)] for x in (0, 1)]
                    whole = sum(map(sum, joint))
                    for x in (0, 1):
                        for y in (0, 1):
                            pairs[x][y] += ((tree.labels[parent], tree.labels[i]) == (x, y)) - joint[x][y] / whole
        for f in names:
            model.weights[f] += rate * (slope[f] / len(trees) - decay * model.weights[f])
        for x in (0, 1):
            for y in (0, 1):
                model.pairs[x][y] += rate * (pairs[x][y] / len(trees) - decay * model.pairs[x][y])
    return model


def main_text(source: str | None, model: Model) -> str:
    """The page's content blocks in page order, with an empty line between them."""
    tree = parse(source or "")
    total = model.beliefs(tree)[2]
    return "\n\n".join(text for text, odds in zip(tree.texts, total) if text is not None and odds > 0)


@lru_cache(maxsize=1)
def default_model() -> Model:
    return train(LABELLED_PAGES)


def extracted(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    Null and empty pages, and pages without content, have an empty text. Repeated pages
    get a row each; other columns are ignored.
    """
    schema = "page_id long, url string, text string, n_chars long"
    return pages.select("page_id", "url", "html").mapInArrow(_extractor(model or default_model()), schema)


def _extractor(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), model) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return run
