"""The main text of web pages: a linear-chain conditional random field over the blocks of a page.

A page is cut into leaf blocks (a paragraph, a heading, a list item).  What the
field sees of a block are the elements around it, words of their class and id
names, and the shape of its text; neighbouring blocks mostly share their label.
The field learns from labelled pages and marks a page's main blocks by Viterbi.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.llm.labelled_pages import labelled_pages
from freightlens.llm.texts import map_texts, text_table
from freightlens.sources.tables import read_table

# Elements whose text is never shown, or only as a control of a form.
_HIDDEN = "script|style|noscript|template|svg|iframe|object|title|select|textarea|button"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{_HIDDEN})\b(?:\"[^\"]*\"|'[^']*'|[^\"'>])*+>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^\"'>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.I | re.S,
)
_NAME = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = {"hr"}
# Elements that hold a part of a page; lists, tables and paragraphs belong to the part around them.
PARTS = {"body", "div", "section", "article", "main", "aside", "nav", "header", "footer", "form"}
# An element that ends the open one of the same group when it begins, unless one of the last group lies between.
_SIBLINGS = [({"li"}, {"ul", "ol", "menu"}), ({"dt", "dd"}, {"dl"}), ({"td", "th"}, {"tr", "table"}), ({"tr"}, {"table"})]
LANDMARKS = {"article", "main", "nav", "header", "footer", "aside", "form"}
# Words in class and id names that tell something about a block.
NAMES = set(
    "account ad ads advert advertisement alert archive article author banner blog body breadcrumb breadcrumbs byline comment comments "
    "complementary consent content contentinfo cookie cookies copyright discussion disqus entry feedback foot footer form gdpr head "
    "header legal links login logo main masthead menu meta modal more nav navbar navigation newsletter notice notification page pager "
    "pagination popular popup post privacy promo promotion read reader related replies reply reviews search share sharing side sidebar "
    "signup site social sponsor sponsored sponsors story subscribe tags text toolbar top topbar trending warning widget widgets".split()
)
EPOCHS = 200
PENALTY = 0.02


class Element(NamedTuple):
    tag: str
    features: frozenset[str]
    near: frozenset[str]


class Block(NamedTuple):
    text: str
    features: frozenset[str]


_PAGE = Element("", frozenset(), frozenset())


@lru_cache(20_000)
def _inside(around: Element, tag: str, attributes: str) -> Element:
    """An element within another one, with what both tell about their text."""
    named = " ".join("".join(m) for m in _NAME.findall(attributes)) if "=" in attributes else ""
    own = {w for w in map(str.lower, _WORD.findall(named)) if w in NAMES}
    own |= {f"<{tag}>"} if tag in LANDMARKS else set()
    own = frozenset(own)
    return Element(tag, around.features | own, frozenset(f"near {w}" for w in own) or around.near)


@lru_cache(50_000)
def _shape(tag: str, named: bool, words: int, links: int, last: str, own_sign: bool) -> frozenset[str]:
    """What the form of a text tells; less is to be read from it where names tell enough."""
    size = next(n for n in (1, 4, 9, 24, words) if words <= n or n == words)
    size = size if size in (1, 4, 9, 24) else "more"
    sentence = last in ".!?…:"
    seen = {f"size {size}", f"links {links}", f"sentence {sentence}", f"tag {tag}", f"size {size} links {links} sentence {sentence}"}
    seen |= {"sign"} if own_sign else set()
    return frozenset({"always", *(f"{'named' if named else 'bare'} {s}" for s in seen)})


@lru_cache(100)
def _share(quarters: int, largest: bool, headed: bool) -> frozenset[str]:
    """What the size of a part of the page tells about its blocks, where no name does."""
    return frozenset({f"part {quarters}", f"part largest {largest} headed {headed}"})


def _closed(stack: list[Element], places: list[int], tags: set[str], within: set[str]) -> None:
    """End the innermost open element of ``tags`` unless one of ``within`` was opened after it."""
    for at in range(len(stack) - 1, 0, -1):
        if stack[at].tag in tags:
            del stack[at:], places[at:]
            return
        if stack[at].tag in within:
            return


def page_blocks(html: str) -> list[Block]:
    """The leaf blocks of a page with their features. Broken and cut-off markup is read as browsers do."""
    blocks, stack, parts, linked, in_link = [], [_PAGE], [], 0, False
    # The part that each open element belongs to, and the words and main headings found in every part.
    places, sizes, headed = [0], [0], {0: False}

    def flush() -> None:
        nonlocal linked
        words = unescape("".join(parts)).split() if parts else []
        if words:
            text, top = " ".join(words), stack[-1]
            links = min(3, 4 * linked // max(1, sum(map(len, parts))))
            shape = _shape(top.tag, bool(top.features), min(len(words), 25), links, text[-1], "©" in text)
            blocks.append((Block(text, top.features | top.near | shape), bool(top.features), places[-1]))
            sizes[places[-1]] += len(words) if links < 2 else 0
            headed[places[-1]] |= top.tag == "h1"
        parts.clear()
        linked = 0

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at : token.start()])
            linked += in_link * len(parts[-1])
        at, tag = token.end(), (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["end"]
        elif tag in ("br", "img", "input"):
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        if token["end"]:
            if any(e.tag == tag for e in stack):
                _closed(stack, places, {tag}, set())
            continue
        _closed(stack, places, {"p"}, {"table", "td", "th", "caption"})
        for tags, within in _SIBLINGS:
            if tag in tags:
                _closed(stack, places, tags, within)
        if tag not in VOID:
            stack.append(_inside(stack[-1], tag, token["attributes"]))
            if tag in PARTS:
                headed[len(sizes)] = False
                sizes.append(0)
            places.append(len(sizes) - 1 if tag in PARTS else places[-1])
    parts.append(html[at:])
    flush()
    total, most = max(1, sum(sizes)), max(sizes)
    return [
        b if named else Block(b.text, b.features | _share(sizes[part] * 4 // total, sizes[part] == most, headed[part]))
        for b, named, part in blocks
    ]


class Field(NamedTuple):
    """Weights for "main" against "other" by feature, and how well two neighbouring labels go together."""

    weights: dict[str, float]
    pairs: np.ndarray

    def scores(self, blocks: list[Block]) -> list[float]:
        return [sum(self.weights.get(f, 0.0) for f in b.features) for b in blocks]

    def labels(self, blocks: list[Block]) -> list[bool]:
        """The most probable labels of a page's blocks (Viterbi)."""
        (oo, om), (mo, mm) = self.pairs.tolist()
        other, main, back = 0.0, 0.0, []
        for at, score in enumerate(self.scores(blocks)):
            if at == 0:
                main = score
                continue
            from_main = other + oo < main + mo, other + om < main + mm
            back.append(from_main)
            other, main = max(other + oo, main + mo), max(other + om, main + mm) + score
        found = [main > other] if blocks else []
        for step in reversed(back):
            found.append(step[found[-1]])
        return found[::-1]

    def main_text(self, html: str) -> str:
        blocks = page_blocks(html)
        return "\n".join(b.text for b, main in zip(blocks, self.labels(blocks)) if main)


def train(pages: Iterable[tuple[str, str]], epochs: int = EPOCHS, penalty: float = PENALTY) -> Field:
    """Fit the field to pages given as HTML and main text, a line for each block.

    All pages move through the forward-backward recursion together, so an epoch
    takes as many steps as the longest page has blocks.
    """
    known = [(blocks, set(text.split("\n"))) for html, text in pages if (blocks := page_blocks(html))]
    names = {f: i for i, f in enumerate(sorted({f for blocks, _ in known for b in blocks for f in b.features}))}
    length = max(len(blocks) for blocks, _ in known)
    there, labels = np.zeros((2, len(known), length))
    cells, columns = [], []
    for row, (blocks, main) in enumerate(known):
        there[row, : len(blocks)] = 1
        labels[row, : len(blocks)] = [b.text in main for b in blocks]
        for at, block in enumerate(blocks):
            cells += [row * length + at] * len(block.features)
            columns += map(names.__getitem__, block.features)
    cells, columns = np.array(cells), np.array(columns)
    both = there[:, 1:]
    coded = np.stack([1 - labels, labels], 2)
    seen = np.einsum("pt,pta,ptb->ab", both, coded[:, :-1], coded[:, 1:])
    weights, pairs = np.zeros(len(names)), np.zeros((2, 2))
    sums = [np.full(len(names), 1e-6), np.full((2, 2), 1e-6)]
    for _ in range(epochs):
        score = np.bincount(cells, weights[columns], there.size).reshape(there.shape)
        node = np.exp(np.stack([-score, score], 2) / 2)
        link = np.exp(pairs)
        before, after = np.ones((2, *node.shape))
        for t in range(1, length):
            step = (before[:, t - 1] * node[:, t - 1]) @ link
            before[:, t] = step / step.sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            step = (after[:, t + 1] * node[:, t + 1]) @ link.T
            after[:, t] = np.where(both[:, t, None] > 0, step / step.sum(1, keepdims=True), 1)
        chance = before * node * after
        chance = chance[:, :, 1] / chance.sum(2)
        joint = (before * node)[:, :-1, :, None] * link * (node * after)[:, 1:, None, :]
        joint = joint / joint.sum((2, 3), keepdims=True) * both[:, :, None, None]
        slope = np.bincount(columns, ((labels - chance) * there).ravel()[cells], len(names)) - penalty * weights
        slopes = slope, seen - joint.sum((0, 1)) - penalty * pairs
        for value, total, slope in zip((weights, pairs), sums, slopes):
            total += slope**2
            value += slope / np.sqrt(total)
    return Field(dict(zip(names, weights.tolist())), pairs)


@lru_cache(1)
def default_field() -> Field:
    """The field fitted to the labelled pages that come with the library."""
    return train(labelled_pages())


def main_texts(pages: DataFrame, field: Field | None = None, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``doc_id`` (the key) and the main ``text`` of every page, its blocks in order, one a line.

    A NULL or empty page, and one without an article, gives an empty text.
    Pages are read whole, whatever their length; repeated rows are treated like
    any other, an empty table gives an empty one, and other columns are ignored.
    """
    field = field or default_field()

    def start() -> Callable[[str | None], tuple]:
        return lambda html: (field.main_text(html or ""),)

    return map_texts(text_table(pages, id_col, html_col), [T.StructField("text", T.StringType())], start)


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without menus, notices, adverts, forms and comments around it."""
    pages = read_table(spark, data_dir, "pages").select(F.struct("page_id", "url").alias("page"), "html")
    found = main_texts(pages, id_col="page")
    return found.select("doc_id.page_id", "doc_id.url", "text", F.char_length("text").cast("long").alias("n_chars"))
