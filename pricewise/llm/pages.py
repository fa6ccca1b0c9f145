"""Main text of web pages by a tree-structured graphical model over the page's elements.

Each block element of a page is a node with one of three states: ``FRAME``
(layout around the article), ``CONTENT`` (the article) or ``NOISE`` (menus,
notices, adverts, comments, ...). A node's state depends on its parent's state
and on what its tag and class names say; its own text adds evidence. One upward
and one downward sweep of sum-product messages give every node's exact marginals,
for all pages of a block at once. Text of nodes that are ``CONTENT`` is kept.

The potentials are counted on pages whose markup names the article
(``label_states``), at most ``MAX_LABELLED`` of them.
"""

from __future__ import annotations

import html as references
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import text_blocks

MAX_LABELLED = 5_000

FRAME, CONTENT, NOISE = range(3)
PLAIN, ON, OFF, ABOVE = range(4)  # what markup says; ABOVE: a marked article lies inside
UNMARKED = np.array([0.0, 2.0, 0.0])  # pages that mark no article are mostly article
MOST_EVIDENCE = 2.0  # of one piece of text, as a difference of log-probabilities

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section select summary "
    "table tbody td tfoot th thead tr ul".split()
)
EMPTY = frozenset(["hr"])
HIDDEN = ("script", "style", "textarea", "title", "template", "iframe", "noscript", "svg", "object")

ARTICLE_TAGS = frozenset(["article", "main"])
NOISE_TAGS = frozenset("aside button dialog footer form header menu nav search select".split())
ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())
NOISE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert announcement banner breadcrumb breadcrumbs combx comment comments complementary consent "
    "contentinfo cookie cookies disclaimer discussion disqus footer form gdpr header hidden login masthead menu modal nav navbar navigation "
    "newsletter notice notification pager pagination popup promo promoted promotion recommended related remark replies responses search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
# A name like 'no-comments' says something about a page; one like 'comment-list' is still a list of comments.
FLAGS = frozenset("can has hide is no non not show with without".split())
PARTS = frozenset(
    "area articles bar block body bottom box buttons column container content group icons inner item items left links list main message outer "
    "panel posts right row section slot stories text thread top unit wrap wrapper".split()
)
MOST_DEPTH = 512  # elements nested deeper belong to the last one above, or stand beside it if their markup says something

# The first of these start tags ends open elements named after it.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tr": {"td", "th", "tr"}, "tbody": {"td", "th", "tr", "thead", "tbody"}, "tfoot": {"td", "th", "tr", "tbody"},
}

_TAG = re.compile(r"<(?:!--|(/?)([a-zA-Z][^\s/<>]*)|[a-zA-Z/!?])")
# The rest of a tag. A quote only counts after an equals sign; text in it may hold '>'.
_REST = re.compile(r"""(?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+>""")
_END_OF = {name: re.compile(f"</{name}\\b[^>]*>", re.IGNORECASE) for name in HIDDEN}
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))|\b(hidden)(?=\s|$)""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Forest:
    """Elements of several pages, parents before their children, and the pieces of text they hold."""

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    mark: list[int] = field(default_factory=list)
    page: list[int] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    holder: list[int] = field(default_factory=list)
    kind: list[int] = field(default_factory=list)


def _mark(name: str, attributes: str, in_article: bool) -> int:
    """What a tag and its class names say. An article may have a header of its own."""
    if name in ("html", "body"):
        return PLAIN
    if name in NOISE_TAGS and not (name == "header" and in_article):
        return OFF
    mark = ON if name in ARTICLE_TAGS else PLAIN
    for found in _NAMES.finditer(attributes) if attributes else ():
        for value in (found[1] or found[2] or found[3] or found[4] or "").split():
            words = [word.lower() for word in _WORD.findall(value)] or [""]
            if words[0] in FLAGS or (in_article and words[-1] == "header"):
                continue
            if words[-1] in NOISE_WORDS or (words[0] in NOISE_WORDS and all(word in PARTS or word in NOISE_WORDS for word in words)):
                return OFF
            if not ARTICLE_WORDS.isdisjoint(words) or value.lower() in ARTICLE_WORDS:
                mark = ON
    return mark


def _kind(text: str, linked: int, name: str) -> int:
    """What a piece of text looks like: its length, share of links, end and element."""
    size = 0 if len(text) < 20 else 1 if len(text) < 80 else 2
    links = 0 if not linked else 1 if 2 * linked < len(text) else 2
    element = 0 if name in ("p", "h1", "h2", "h3", "blockquote", "pre") else 1 if name in ("li", "td", "th", "dd", "option") else 2
    return ((size * 3 + links) * 2 + (text[-1] in ".!?…。\"'»”)")) * 3 + element


KINDS = 3 * 3 * 2 * 3


def read_tags(html: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start, end, slash, name and attributes of every tag and comment, in one pass forward.

    A tag that is never closed is text. If quotes leave a tag without an end, it ends
    at its first '>', and so do all later ones of the page.
    """
    at, quotes = 0, True
    while found := _TAG.search(html, at):
        start, at = found.span()
        if found[0] == "<!--":
            end = html.find("-->", at)
            at = end + 3 if end >= 0 else len(html)
            yield start, at, "", "", ""
            continue
        end = html.find(">", at) + 1
        if not end:
            return
        rest = _REST.match(html, at) if quotes and "=" in html[at:end] else None
        quotes = quotes and (rest is not None or "=" not in html[at:end])
        end = rest.end() if rest else end
        name = (found[2] or "").lower()
        yield start, end, found[1] or "", name, html[at : end - 1]
        at = end
        if name in _END_OF and not found[1]:
            close = _END_OF[name].search(html, at)
            at = close.end() if close else len(html)
            yield end, at, "", "", ""


def read_page(html: str, page: int, forest: Forest) -> None:
    """Add one page to ``forest``. Unclosed, unopened and broken tags are allowed."""
    root = len(forest.parent)
    forest.parent.append(root)
    forest.depth.append(0)
    forest.mark.append(PLAIN)
    forest.page.append(page)
    stack = [(root, "", False)]
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0

    def read_text(piece: str) -> None:
        nonlocal linked
        if piece:
            pieces.append(references.unescape(piece))
            linked += len(piece) * in_link

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                forest.text.append(text)
                forest.holder.append(stack[-1][0])
                forest.kind.append(_kind(text, linked, stack[-1][1]))
            pieces.clear()
        linked = 0

    for start, end, closing, name, attributes in read_tags(html):
        read_text(html[at:start])
        at = end
        if name == "br":
            pieces.append(" ")
        elif name == "a":
            in_link = not closing
        elif name in BLOCKS:
            end_block()
            if closing:
                while opened[name] and opened[stack[-1][1]]:
                    last = stack.pop()[1]
                    opened[last] -= 1
                    if last == name:
                        break
                continue
            ends = ENDS.get(name, ())
            while stack[-1][1] == "p" or stack[-1][1] in ends:
                opened[stack.pop()[1]] -= 1
            if name in EMPTY:
                continue
            above, _, in_article = stack[-1]
            mark = _mark(name, attributes, in_article)
            if forest.depth[above] == MOST_DEPTH:
                if mark == PLAIN:
                    stack.append((above, name, in_article))
                    opened[name] += 1
                    continue
                above = forest.parent[above]
            node = len(forest.parent)
            forest.parent.append(above)
            forest.depth.append(forest.depth[above] + 1)
            forest.mark.append(mark)
            forest.page.append(page)
            stack.append((node, name, in_article or mark == ON))
            opened[name] += 1
            if name in ARTICLE_TAGS and mark == ON and not in_article:
                while above != root and forest.mark[above] == PLAIN:
                    forest.mark[above] = ABOVE
                    above = forest.parent[above]
                if forest.mark[root] == PLAIN:
                    forest.mark[root] = ABOVE
    read_text(html[at:])
    end_block()


def read_pages(pages: pa.Array) -> Forest:
    forest = Forest()
    for k, html in enumerate(pages.to_pylist()):
        if html:
            read_page(html, k, forest)
    return forest


def label_states(forest: Forest) -> np.ndarray:
    """The state of each node of pages that mark their article; -1 on other pages."""
    states = np.full(len(forest.parent), -1)
    for node, (parent, mark) in enumerate(zip(forest.parent, forest.mark)):
        if parent == node:
            states[node] = FRAME if mark == ABOVE else -1
        elif states[parent] >= 0:
            above = states[parent]
            if above == NOISE or mark == OFF:
                states[node] = NOISE
            elif above == CONTENT or mark == ON:
                states[node] = CONTENT
            else:
                states[node] = FRAME if mark == ABOVE else NOISE
    return states


@dataclass
class PageModel:
    """Log-potentials: ``moves[mark, parent's state, state]`` and ``looks[kind of text, state]``."""

    moves: np.ndarray
    looks: np.ndarray

    def content(self, forest: Forest) -> np.ndarray:
        """The marginal probability of ``CONTENT`` of every node, by sum-product on each page's tree."""
        parent, depth, mark = (np.array(x, np.int64) for x in (forest.parent, forest.depth, forest.mark))
        own = np.zeros((len(parent), 3))
        np.add.at(own, np.array(forest.holder, np.int64), self.looks[np.array(forest.kind, np.int64)])
        own[(depth == 0) & (mark == PLAIN)] += UNMARKED
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
        sent = np.zeros_like(own)
        for nodes in levels[:0:-1]:
            sent[nodes] = np.logaddexp.reduce(self.moves[mark[nodes]] + own[nodes][:, None, :], axis=2)
            np.add.at(own, parent[nodes], sent[nodes])
        belief = own.copy()
        for nodes in levels[1:]:
            rest = belief[parent[nodes]] - sent[nodes]
            rest -= rest.max(axis=1, keepdims=True)
            belief[nodes] += np.logaddexp.reduce(self.moves[mark[nodes]] + rest[:, :, None], axis=1)
        return np.exp(belief[:, CONTENT] - np.logaddexp.reduce(belief, axis=1))

    def texts(self, pages: pa.Array) -> list[str]:
        """The main text of each page, one line per block; empty if there is none."""
        lines: list[list[str]] = [[] for _ in range(len(pages))]
        forest = read_pages(pages)
        if forest.text:
            chosen = self.content(forest) > 0.5
            for text, holder in zip(forest.text, forest.holder):
                if chosen[holder]:
                    lines[forest.page[holder]].append(text)
        return ["\n".join(x) for x in lines]


def _model(counts: np.ndarray) -> PageModel:
    moves = counts[:36].reshape(4, 3, 3) + 0.1
    looks = counts[36:].reshape(KINDS, 3) + 1.0
    looks = np.log(looks / looks.sum(axis=0))
    middle = looks.mean(axis=1, keepdims=True)
    return PageModel(np.log(moves / moves.sum(axis=2, keepdims=True)), np.clip(looks - middle, -MOST_EVIDENCE / 2, MOST_EVIDENCE / 2))


def fit_pages(pages: DataFrame, max_labelled: int = MAX_LABELLED) -> PageModel:
    """Potentials counted on the pages (``page_id``, ``html``) that mark their article.

    At most ``max_labelled`` pages are read, those with the smallest hash of their
    id. Without marked pages the potentials say nothing beyond the smoothing, and
    a page's text is kept only where its markup says so.
    """
    chosen = pages.filter("page_id is not null").select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(max_labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(36 + 3 * KINDS)
        for block in text_blocks(batches, "html"):
            forest = read_pages(block.column(0))
            states, parent, mark = label_states(forest), np.array(forest.parent, np.int64), np.array(forest.mark, np.int64)
            known = (states >= 0) & (parent != np.arange(len(parent)))
            total[:36] += np.bincount((mark * 9 + states[parent] * 3 + states)[known], minlength=36)
            holder, kind = np.array(forest.holder, np.int64), np.array(forest.kind, np.int64)
            state = states[holder] if len(holder) else holder
            total[36:] += np.bincount((kind * 3 + state)[state >= 0], minlength=3 * KINDS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    sample = pages.join(F.broadcast(chosen), "page_id", "left_semi").select("html")
    counts = np.zeros(36 + 3 * KINDS)
    counts[[ON * 9 + FRAME * 3 + CONTENT, ON * 9 + CONTENT * 3 + CONTENT, PLAIN * 9 + CONTENT * 3 + CONTENT, PLAIN * 9 + FRAME * 3 + NOISE, ABOVE * 9 + FRAME * 3 + FRAME]] = 10
    counts[[mark * 9 + NOISE * 3 + NOISE for mark in range(4)] + [OFF * 9 + state * 3 + NOISE for state in range(3)]] = 10
    for row in sample.mapInArrow(run, "at bigint, n double").groupBy("at").agg(F.sum("n").alias("n")).collect():
        counts[row.at] += row.n
    return _model(counts)


def extract_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """``page_id``, ``url``, ``text``, ``n_chars`` of every page: its article, one line per block of text.

    Character references are decoded and white space inside a block becomes one
    space. A null or empty page has an empty text; repeated rows each keep theirs.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html"):
            texts = shared.value.texts(block.column("html"))
            yield pa.RecordBatch.from_arrays(
                [block.column("page_id"), block.column("url"), pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), "html").mapInArrow(
        run, "page_id bigint, url string, text string, n_chars bigint"
    )
