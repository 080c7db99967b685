"""The main text of web pages.

A page is read as a flat list of text blocks. Each block is described by its number of words and its
share of linked words, by the same of its two neighbours, and by what the elements around it are. A
decision tree, trained on a small table of labelled blocks, tells article text from menus, notices,
adverts, forms, comments and the like.

Names such as has-sidebar also stand on elements that wrap the whole page. They say nothing about the text
on html and body, nor on an element that holds most of the page's words and its main heading, or most of
the words of a page on which no article is found otherwise.

Text is kept whole: character references are decoded, white space inside a block becomes one space,
and blocks are joined in page order by a line feed. Scripts, styles and other content that browsers
don't show as text are never blocks.

Defined results: null, empty and text-free pages give an empty text. Unclosed and misnested tags are
read as far as they go.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reviewlake.llm.batches import add_columns

HIDDEN = "script|style|noscript|template|svg|math|title|textarea|select|button|iframe|object|video|audio|canvas"
# Unquoted parts of a tag end at the next one, so that unclosed tags are not read again and again.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)(?:\s[^<>]*)?/>|<(?P<hidden>" + HIDDEN + r")(?=[\s/>]).*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+|[^<>]*)>|<[!?/][^<>]*>", re.S | re.I)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements, and words in their class, id or role, that hold something other than the article.
ASIDE_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu"}
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "consent", "cookie", "cookies", "disqus", "footer", "login", "menu", "modal", "nav", "navbar",
               "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "replies", "respond",
               "search", "share", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Words that such names are combined with. With any other word, as in share-price, a name says nothing.
COMPANIONS = {"area", "article", "articles", "bar", "block", "bottom", "box", "button", "buttons", "categories", "container",
              "content", "desktop", "dialog", "entries", "entry", "form", "global", "group", "header", "inner", "item", "items",
              "left", "link", "links", "list", "main", "mobile", "news", "outer", "page", "panel", "policy", "post", "posts",
              "primary", "recent", "right", "secondary", "section", "site", "stories", "thread", "top", "unit", "user", "wrap",
              "wrapper"}
COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "respond"}

# Labelled blocks, invented after common page layouts. Columns: article text (1) or not (0); inside an
# article or main element; inside an element of another purpose; heading; then words and linked
# share of the block, of the one before it and of the one after it.
LABELLED_BLOCKS = """
1 1 0 1   6 0.0    3 1.0   48 0.0
1 1 0 1   1 0.0    0 0.0    2 0.0
1 1 0 0  52 0.0    6 0.0   61 0.1
1 1 0 0   1 0.0   40 0.0   35 0.0
1 1 0 0   3 1.0   22 0.0    4 1.0
1 1 0 0   2 0.0    1 0.0    1 0.0
1 1 0 0 140 0.1   90 0.0    2 0.0
1 1 0 0  12 0.6   30 0.0   45 0.1
0 1 1 0   4 1.0   60 0.0    5 1.0
0 1 1 0  35 0.0   80 0.0   20 0.0
0 1 1 1   2 0.0   75 0.0   31 0.0
0 1 1 0   9 0.0    6 0.0   52 0.0
0 0 1 0   1 1.0    1 1.0    1 1.0
0 0 1 0   8 0.0    1 1.0    7 0.0
0 0 1 0  64 0.0   10 0.2   12 0.0
0 0 1 1   5 0.0    2 1.0   40 0.0
0 0 1 0 120 0.0   95 0.0   70 0.0
0 0 1 0   6 0.3   58 0.0    0 0.0
1 0 0 0  45 0.0    7 0.0   60 0.0
1 0 0 0  70 0.1   45 0.0   38 0.0
1 0 0 0  28 0.2   50 0.0    3 1.0
1 0 0 0  25 0.0    2 1.0    2 1.0
1 0 0 0  42 0.0    2 0.0    2 1.0
1 0 0 0 110 0.0   30 0.0    1 1.0
1 0 0 0  85 0.0    0 0.0    0 0.0
1 0 0 0  33 0.1    5 0.0    3 0.0
1 0 0 0  58 0.0    4 1.0    6 0.2
1 0 0 0   9 0.0   41 0.0   55 0.0
1 0 0 0   4 0.0   66 0.1   30 0.0
1 0 0 0  75 0.0    2 1.0   64 0.0
1 0 0 0  48 0.1   52 0.0    2 1.0
1 0 0 1   7 0.0    2 1.0   45 0.0
1 0 0 1   3 0.0   50 0.0   62 0.0
1 0 0 1   5 0.0    0 0.0   24 0.0
0 0 0 1   2 0.0    1 1.0    3 1.0
0 0 0 1   3 1.0   20 0.0    4 1.0
0 0 0 0   2 1.0    1 1.0    2 1.0
0 0 0 0   5 1.0   33 0.0    4 1.0
0 0 0 0  30 0.9    8 1.0   12 0.8
0 0 0 0  22 0.7    3 0.0   50 0.0
0 0 0 0   3 0.0    2 1.0    4 0.0
0 0 0 0   6 0.0    0 0.0    1 1.0
0 0 0 0   8 0.1   40 0.0    0 0.0
0 0 0 0   4 0.0    5 0.0    3 0.0
"""


def grown_tree(rows: np.ndarray, labels: np.ndarray):
    """A decision tree by lowest Gini impurity: a label, or (column, limit, tree up to it, tree above it)."""
    if labels.min() == labels.max():
        return bool(labels[0])
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= limit
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, column, float(limit), low
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, column, limit, low = best
    return column, limit, grown_tree(rows[low], labels[low]), grown_tree(rows[~low], labels[~low])


@lru_cache(maxsize=1)
def block_tree():
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], float)
    return grown_tree(table[:, 1:], table[:, 0])


def is_article(features: tuple) -> bool:
    tree = block_tree()
    while not isinstance(tree, bool):
        column, limit, low, high = tree
        tree = low if features[column] <= limit else high
    return tree


@lru_cache(maxsize=4096)
def purpose(tag: str, rest: str) -> tuple[bool, bool, bool]:
    """Of an element: whether it holds the article, something else, or readers' comments."""
    names, article = set(), tag in ("article", "main")
    for name in " ".join(NAMES.findall(rest)).lower().split() if "=" in rest else ():
        words = set(re.findall("[a-z]+", name))
        article |= "main" in words
        if all(w in ASIDE_NAMES or w in COMPANIONS or len(w) < 3 and w != "no" for w in words):
            names |= words
    if tag in ("html", "body"):
        return article, False, False
    return (article, tag in ASIDE_TAGS or not names.isdisjoint(ASIDE_NAMES),
            not names.isdisjoint(COMMENT_NAMES))


def surroundings(path: list[tuple[str, tuple[bool, bool, bool]]]) -> tuple[int, int]:
    """Whether open elements put a block inside an article, and inside something else within it."""
    for depth in range(len(path) - 1, -1, -1):
        tag, (article, other, _) = path[depth]
        if other:
            return int(any(p[1][0] for p in path[:depth])), 1
        if article:  # what is around an article doesn't count, unless the article is a comment
            return 1, int(any(p[1][2] for p in path[:depth]))
    return 0, int(any(tag == "header" for tag, _ in path))


def blocks_of(page: str, wrappers: frozenset[int] = frozenset()) -> tuple[list[tuple[str, int, int, int, int, float]],
                                                                        dict[int, list[int]]]:
    """Text blocks: text, inside an article, inside something else, heading, words, linked share.

    Also, for each element named after something else, by the place of its tag: its words, and whether the
    main heading is in it. The names of ``wrappers`` are not counted.
    """
    blocks, parts, path = [], [], []
    named, inside = {}, []  # the elements in question, and which of them are open, with their depth
    linked = links = at = 0

    def close():
        nonlocal linked
        words = "".join(parts).split()
        if words:
            blocks.append((" ".join(words), *surroundings(path), int(any(re.fullmatch("h[1-6]", t) for t, _ in path)),
                           len(words), min(1.0, linked / len(words))))
            while inside and (inside[-1][0] >= len(path) or path[inside[-1][0]] is not inside[-1][1]):
                inside.pop()
            for _, _, place in inside:
                named[place][0] += len(words)
                named[place][1] |= any(t == "h1" for t, _ in path)
        parts.clear()
        linked = 0

    def add(text):
        nonlocal linked
        if text:
            text = html.unescape(text)
            parts.append(text)
            if links:
                linked += len(text.split())

    for match in MARKUP.finditer(page):
        add(page[at:match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag == "a":
            links = 0 if match["end"] else 1
        elif tag == "br":
            parts.append(" ")
        if tag in INLINE and not purpose(tag, match["rest"])[1] or tag in ("", "br", "img"):
            if tag == "span" and match["end"] and path and path[-1][0] == "span":
                close()
                path.pop()
            continue
        close()
        links = 0
        if match["end"]:
            if any(t == tag for t, _ in path):
                while path.pop()[0] != tag:
                    pass
        elif tag not in EMPTY and not match["rest"].endswith("/"):
            if path and (path[-1][0] == "p" or path[-1][0] == tag in ("li", "dt", "dd", "td", "th", "tr", "option")):
                path.pop()  # ended by what follows
            article, other, comments = purpose(tag, match["rest"])
            if match.start() in wrappers:
                other = comments = False
            path.append((tag, (article, other, comments)))
            if other and tag not in ASIDE_TAGS:
                while inside and (inside[-1][0] >= len(path) - 1 or path[inside[-1][0]] is not inside[-1][1]):
                    inside.pop()
                named[match.start()] = [0, False]
                inside.append((len(path) - 1, path[-1], match.start()))
    add(page[at:])
    close()
    return blocks, named


def article_of(blocks: list[tuple[str, int, int, int, int, float]]) -> str:
    around = [(0, 0.0), *(b[4:] for b in blocks), (0, 0.0)]
    return "\n".join(b[0] for i, b in enumerate(blocks) if is_article((*b[1:], *around[i], *around[i + 2])))


def main_text(page: str | None) -> str:
    """The article of one page."""
    if not page:
        return ""
    blocks, named = blocks_of(page)
    text, half = article_of(blocks), sum(b[4] for b in blocks) / 2
    wrappers = frozenset(place for place, (words, heading) in named.items() if words > half and (heading or not text))
    return article_of(blocks_of(page, wrappers)[0]) if wrappers else text


def extract_main_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """``pages`` with the column ``text``."""
    def start():
        return lambda texts: {"text": pa.array([main_text(x) for x in texts], pa.string())}

    return add_columns(pages, page, T.StructType([T.StructField("text", T.StringType())]), start)
