"""Main text of web pages by a linear-chain conditional random field over their leaf blocks.

A page is cut into its leaf blocks of text, in order. Each block has features from the tags, classes and ids of all
elements around it and from its text. The field labels the blocks of a page together, main text or not, by the best path
(Viterbi). It is trained at the start of a job on labelled pages that ``labelled_pages`` composes from fragments of the
markup that sites use for articles, menus, notices, adverts, comments and the like.

Defined results: a null or empty page has an empty text. White space inside a block becomes one space; blocks are joined
by a line break. Unclosed and misnested elements close as their parents do.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from firmscope.llm.common import text_of


def _token(attributes: str) -> re.Pattern:
    return re.compile(
        r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>"
        r"|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
        rf"|<(/?)([a-zA-Z][a-zA-Z0-9]*)({attributes})>|<[!?][^>]*>|([^<]+|<)", re.DOTALL | re.IGNORECASE)


#: A piece of a page: with quoted attributes, which may hold ``>``, and for pages in which a quote never ends.
TOKEN, LOOSE_TOKEN = _token(r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""), _token("[^>]*")
TAG_START = re.compile("</?[a-zA-Z]|<[!?]")
NAMES = re.compile(r"""(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+")
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start ends an open element of the same kind.
CLOSES_ITSELF = {"p": ("p",), "li": ("li",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
                 "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",)}


def page_tokens(page: str) -> Iterator[re.Match]:
    """The pieces of a page in order, in time linear in its length: a tag that never ends is left out, as browsers do."""
    closed = page.rfind(">") + 1
    if unfinished := TAG_START.search(page, closed):
        page = page[:unfinished.start()]
    token, at = TOKEN, 0
    while m := token.match(page, at):
        if token is TOKEN and m[5] == "<" and TAG_START.match(page, at):
            token = LOOSE_TOKEN  # a quote stays open to the end of the page: no later tag needs to look that far again
            continue
        yield m
        at = m.end()


def leaf_blocks(page: str) -> list[tuple[str, frozenset[str]]]:
    """The text of every leaf block with its features."""
    blocks: list[tuple[str, frozenset[str]]] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    held: list[str] = []
    linked = open_links = 0
    is_open: Counter[str] = Counter()

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            share = linked / max(1, sum(map(len, held)))
            own = {"links:many" if share > 0.6 else "links:few", f"length:{min(3, len(text) // 40)}", f"in:{stack[-1][0]}"}
            blocks.append((text, stack[-1][1] | own))
        held.clear()
        linked = 0

    def close(names: Sequence[str], within: Sequence[str] = ()) -> None:
        if not any(is_open[n] for n in names):
            return
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in names:
                is_open.subtract(n for n, _ in stack[k:])
                del stack[k:]
                return
            if stack[k][0] in within:
                return

    for m in page_tokens(page):
        raw, ending, name, attributes, text = m.groups()
        if text:
            held.append(text)
            linked += len(text) * bool(open_links)
        elif name:
            name = name.lower()
            if name in INLINE:
                open_links = max(0, open_links + (-1 if ending else 1)) if name == "a" else open_links
                if name == "br":
                    held.append(" ")
                continue
            end_block()
            open_links = 0
            if ending:
                close((name,))
                continue
            if name in CLOSES_ITSELF:
                close(CLOSES_ITSELF[name], ("ul", "ol", "table", "dl", "div", "section", "article"))
            elif name not in VOID:
                close(("p",), ("div", "section", "article", "td", "li"))
            if name not in VOID:
                around = {f"tag:{name}"}
                for key, a, b, c in NAMES.findall(attributes):
                    around |= {f"name:{w.lower().removesuffix('s')}" for w in WORD.findall(a or b or c)}
                stack.append((name, stack[-1][1] | around))
                is_open[name] += 1
        elif raw:
            held.append("")
    end_block()
    return blocks


ARTICLES = ("<article>|</article>", "<main>|</main>", "<main><article>|</article></main>", '<div class="content">|</div>',
            '<div id="main-content">|</div>', '<div class="post entry">|</div>', '<div role="main">|</div>',
            '<section class="article body">|</section>', '<div id="story"><div class="text">|</div></div>')
PARTS = ("<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}</b></p>", "<h2>{}</h2>", "<h3>{}</h3>", "<h3>{}</h3><p>{}</p>", "<h4>{}</h4>",
         "<h5>{}</h5>", "<h6>{}</h6>", "<blockquote>{}</blockquote>",
         "<ul><li>{}</li><li>{}</li></ul>", "<pre>{}</pre>", "<table><tr><td>{}</td><td>{}</td></tr></table>",
         "<header><h1>{}</h1></header>", "<h1>{}</h1>", '<p>{} <a href="/x">{}</a></p>', "<div>{}</div>")
OTHERS = (
    '<nav><ul><li><a href="/a">{}</a></li><li><a href="/b">{}</a></li></ul></nav>', "<footer>{}</footer>", "<aside>{}</aside>",
    "<footer><p>{}</p></footer>", "<aside><h3>{}</h3><p>{}</p></aside>", '<div class="ad">{}</div>', '<div class="adverts"><p>{}</p></div>',
    '<div class="advertisement sponsored">{}</div>', '<div id="sidebar"><h3>{}</h3><p>{}</p></div>', '<div class="sidebar widget">{}</div>',
    '<div class="cookie-notice"><p>{}</p></div>', '<div class="consent banner">{}</div>', '<div class="notice">{}</div>',
    '<section class="comments"><h2>{}</h2><div class="comment"><p>{}</p></div></section>', '<div id="comments"><p>{}</p><p>{}</p></div>',
    '<ol class="comment-list"><li><p>{}</p></li></ol>', "<form><p>{}</p><button>{}</button></form>", '<div class="newsletter subscribe">{}</div>',
    '<div class="menu"><a href="/c">{}</a></div>', '<ul class="breadcrumbs"><li><a href="/d">{}</a></li></ul>', '<div class="share social">{}</div>',
    '<div class="related promo"><a href="/e">{}</a></div>', '<div class="popup modal">{}</div>', "<button>{}</button>", '<div role="navigation">{}</div>',
    '<div role="complementary">{}</div>', '<div class="footer"><p>{}</p></div>', "<select><option>{}</option></select>")
TOPS = ('<header><a href="/">{}</a><p>{}</p></header>', '<div class="header"><p>{}</p></div>', '<div id="masthead">{}</div>',
        '<div role="banner">{}</div>')


def labelled_pages(n: int = 240, seed: int = 5) -> Iterator[list[tuple[frozenset[str], int]]]:
    """Composed pages as sequences of block features and labels (1: main text)."""
    r = random.Random(seed)

    def fill(fragment: str, mark: str) -> str:
        while "{}" in fragment:
            fragment = fragment.replace("{}", " ".join([mark] * r.choice((1, 1, 2, 5, 12, 40))), 1)
        return fragment

    for _ in range(n):
        start, end = r.choice(ARTICLES).split("|")
        page = [r.choice(("<html><head><title>other</title></head><body>",) * 2 + ("<html><body>", ""))]
        page += [fill(r.choice(TOPS), "other")] * r.randint(0, 1) + [fill(f, "other") for f in r.sample(OTHERS, r.randint(0, 3))]
        page.append(start)
        for _ in range(r.randint(1, 9)):
            page.append(fill(r.choice(PARTS), "main") if r.random() < 0.8 else fill(r.choice(OTHERS), "other"))
        page += [end, *[fill(f, "other") for f in r.sample(OTHERS, r.randint(0, 4))], "</body></html>"]
        yield [(features, int(text.startswith("main"))) for text, features in leaf_blocks("".join(page))]


@dataclass(frozen=True)
class BlockField:
    """Weights of a two-label chain: per feature, for the first block, and between neighbours."""

    weights: dict[str, tuple[float, float]]
    start: tuple[float, float]
    step: tuple[tuple[float, float], tuple[float, float]]

    def labels(self, blocks: Sequence[frozenset[str]]) -> list[int]:
        """The best path."""
        back, best = [], self.start
        for k, features in enumerate(blocks):
            own = [0.0, 0.0]
            for f in features:
                if w := self.weights.get(f):
                    own[0] += w[0]
                    own[1] += w[1]
            if k:
                came = [int(best[1] + self.step[1][y] > best[0] + self.step[0][y]) for y in (0, 1)]
                back.append(came)
                best = tuple(best[came[y]] + self.step[came[y]][y] + own[y] for y in (0, 1))
            else:
                best = (best[0] + own[0], best[1] + own[1])
        path = [int(best[1] > best[0])] if blocks else []
        for came in reversed(back):
            path.append(came[path[-1]])
        return path[::-1]

    def main_text(self, page: str) -> str:
        blocks = leaf_blocks(page)
        return "\n".join(t for (t, _), y in zip(blocks, self.labels([f for _, f in blocks])) if y)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def fit_block_field(pages: Sequence[Sequence[tuple[frozenset[str], int]]], epochs: int = 30, rate: float = 0.1,
                    decay: float = 1e-4) -> BlockField:
    """Maximise the conditional likelihood of the labels by adaptive gradient steps, one page at a time."""
    names = sorted({f for page in pages for features, _ in page for f in features})
    place = {f: i for i, f in enumerate(names)}
    data = []
    for page in pages:
        if page:
            x = np.zeros((len(page), len(names)))
            for k, (features, _) in enumerate(page):
                x[k, [place[f] for f in features]] = 1
            data.append((x, np.array([y for _, y in page])))
    w, first, step = np.zeros((len(names), 2)), np.zeros(2), np.zeros((2, 2))
    seen = [np.full_like(p, 1e-8) for p in (w, first, step)]
    for _ in range(epochs):
        for x, y in data:
            own, n = x @ w, len(y)
            ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
            ahead[0] = first + own[0]
            for k in range(1, n):
                ahead[k] = _log_sum(ahead[k - 1][:, None] + step, 0) + own[k]
            for k in range(n - 2, -1, -1):
                behind[k] = _log_sum(step + (own[k + 1] + behind[k + 1])[None, :], 1)
            total = _log_sum(ahead[-1], 0)
            off = np.eye(2)[y] - np.exp(ahead + behind - total)
            steps = np.zeros((2, 2))
            for k in range(1, n):
                steps[y[k - 1], y[k]] += 1
                steps -= np.exp(ahead[k - 1][:, None] + step + (own[k] + behind[k])[None, :] - total)
            for p, g, s in zip((w, first, step), (x.T @ off - decay * w, off[0], steps - decay * step), seen):
                s += g * g
                p += rate * g / np.sqrt(s)
    return BlockField({f: tuple(w[i]) for f, i in place.items()}, tuple(first), tuple(map(tuple, step)))


def extract_main_text(pages: DataFrame, field: BlockField, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of every whole page."""
    @F.pandas_udf(StringType())
    def extract(page: pd.Series) -> pd.Series:
        return page.map(field.main_text)

    return pages.withColumn(text_col, extract(text_of(html_col)))
