"""Main text of web pages from shallow block features.

A page is read as a flat list of text blocks. Each is described by its number of
words and its share of linked words, those of the blocks before and after it, and
whether its place in the page is marked as part of the article or as something
else. A decision tree, trained on a small labelled table of blocks, says which
blocks are main text.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Blocks labelled by hand; the figures are made up after common page layouts. Words and linked share of the
# block before, the block and the block after; place: 1 in an article, -1 in a menu, notice or the like; main text.
BLOCKS = """
words_before words words_after linked_before linked linked_after place main
0 4 5 0 1 1 -1 0
5 6 40 1 1 0 -1 0
60 12 0 0 0.1 0 -1 0
0 45 80 0 0 0 -1 0
90 30 60 0 0 0 -1 0
80 150 0 0 0.02 0 -1 0
0 1 120 0 0 0 -1 0
0 9 70 0 0 0 1 1
9 70 85 0 0.05 0 1 1
70 2 90 0 0 0 1 1
85 1 0 0 0 0 1 1
0 3 0 0 0 0 1 1
3 4 2 0 0.25 0 1 1
12 30 25 0 0.5 0 1 1
0 8 95 0 1 0 1 1
60 7 6 0 1 1 1 0
7 6 5 1 1 1 1 0
6 5 0 1 1 0 1 0
0 3 3 0 1 1 0 0
3 4 2 1 1 1 0 0
4 2 30 1 1 0.1 0 0
2 55 70 1 0.02 0 0 1
0 40 65 0 0 0.1 0 1
55 70 6 0 0 0 0 1
70 6 80 0 0 0 0 1
80 5 60 0 0 0.1 0 1
60 90 8 0.1 0 0.5 0 1
90 8 3 0 0.5 1 0 0
90 7 4 0 0 1 0 0
4 25 5 1 0.6 1 0 0
25 30 8 0.6 0.5 0 0 0
5 3 2 0 0 0 0 1
60 1 0 0 0 0 0 0
30 1 0 0 0 0 0 0
4 1 0 0 0 0 0 0
2 4 0 0 0 0 0 0
0 35 0 0 0 0 0 1
0 14 0 0 0 0 0 1
0 7 0 0 0 0 0 1
0 4 0 0 0 0 0 1
60 5 4 0 0 0 0 1
75 4 6 0 0 0 0 1
5 6 70 0 0 0 0 1
4 5 90 0 0 0 0 1
0 2 45 0 0 0 0 1
3 16 40 1 0 0 0 1
80 40 5 0 0 1 1 1
12 1 4 0 0 1 1 1
1 2 8 1 0 1 1 1
0 60 6 0 0.1 1 1 1
6 90 9 1 0.02 0.9 1 1
2 55 8 0 0 1 0 1
60 35 3 0.1 0 1 0 1
0 28 5 1 0 1 0 1
70 60 10 0 0.2 0.9 0 1
0 12 200 0 1 0 -1 0
3 6 150 1 1 0 -1 0
40 30 400 0 0.6 0 -1 0
0 2 60 0 1 0 0 0
2 3 250 1 1 0 0 0
5 6 90 1 1 0 0 0
0 12 150 0 1 0 1 1
150 90 200 0 0 0 1 1
400 12 350 0 0 0 1 1
250 3 1 0 0 0 1 1
1500 40 0 0 0.1 0 1 1
120 5 3 0.1 0.2 0.9 1 1
200 8 180 0 0.3 0 1 1
0 900 2 0 0 1 1 1
110 20 0 0 0 0 0 1
300 45 2 0 0 0 0 1
95 70 1 0 0.1 1 0 1
180 25 160 0 0.1 0 0 1
0 500 0 0 0 0 0 1
1 120 3 1 0 0.5 0 1
100 16 2 0 0.2 0 0 1
200 300 0 0 0 0 -1 0
0 100 300 0 0.1 0 -1 0
"""

SKIPPED = "script|style|noscript|template|title|svg|math|iframe|object|select|textarea|button|canvas|audio|video"
_DROP = re.compile(rf"<!--.*?(?:-->|\Z)|<({SKIPPED})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>", re.I | re.S)
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>")
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt s samp small "
                   "span strike strong sub sup time tt u var wbr nobr img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("article main nav header footer aside form div section ul ol dl table body menu dialog".split())
OUTSIDE = frozenset("nav footer aside menu dialog".split())
# Names in class, id and role that mark a part of the page as something other than its article.
MARKS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
                  "contentinfo cookie cookies copyright dialog disqus footer form header masthead menu modal nav navbar "
                  "navigation newsletter notice notices pager pagination popup promo recommended related replies search share "
                  "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Those of them that mark texts by others, which may be articles too.
OTHERS = frozenset("ad ads advert advertisement adverts comment comments disqus promo recommended related replies sponsor sponsored".split())
# Texts themselves: their names tell what they are about. A header within an article is the article's own.
TEXTS = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre li dt dd td th figcaption".split())
# A name that begins so ("has-sidebar") tells of an element's surroundings or content, not what it is.
ABOUT = frozenset("has no with without".split())
# An element that holds more of the page's unlinked words is the page's frame, whatever its marks; for texts by others, the second.
FRAME, FRAME_OF_OTHERS = 0.5, 0.9
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)


def held_shares(page: str) -> dict[int, float]:
    """The share of the page's unlinked words in each container, by where its tag starts.

    If the page has articles, containers without any hold nothing that matters: 0.
    """
    held, stack, total, articles, in_link, at = {}, [], 0, 0, False, 0
    for tag in _TAG.finditer(page):
        total += 0 if in_link else len(page[at:tag.start()].split())
        at, name = tag.end(), tag[2].lower()
        if name == "a":
            in_link = not tag[1]
        if name in CONTAINERS and tag[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), len(stack))
            held.update((start, (total - before, articles - earlier)) for _, start, before, earlier in stack[depth:])
            del stack[depth:]
        elif name in CONTAINERS and not tag[3].endswith("/"):
            stack.append((name, tag.start(), total, articles))
            articles += name in ("article", "main")
    total += 0 if in_link else len(page[at:].split())
    held.update((start, (total - before, articles - earlier)) for _, start, before, earlier in stack)
    return {start: words / max(total, 1) if inside or not articles else 0.0 for start, (words, inside) in held.items()}


def own_names(attributes: str) -> set[str]:
    """The words in an element's class, id and role."""
    found = set()
    for value in _NAMES.findall(attributes):
        for name in value.lower().strip("\"'").split():
            parts = re.split(r"[^a-z]+", name)
            if parts[0] not in ABOUT:
                found.update(parts)
    return found


def place_of(tag: str, attributes: str, around: int, held: float) -> int:
    """Whether an element belongs to an article (1), to something else (below 0) or to neither by its own marks (0).

    An article within a part marked -1 counts as one again, within -2 it doesn't.
    `held` is the element's share of the page's unlinked words.
    """
    if around == -2 or tag in OUTSIDE or attributes and _HIDDEN.search(attributes):
        return -2
    names = own_names(attributes) if attributes and tag not in TEXTS else set()
    if around == 1:
        names.discard("header")
    others = not OTHERS.isdisjoint(names)
    if tag in ("article", "main"):
        return around if around < 0 and others else 1
    if ((tag == "form" or tag == "header" and around < 1 or tag != "body" and not MARKS.isdisjoint(names))
            and held <= (FRAME_OF_OTHERS if others else FRAME)):
        return -2 if others else -1
    return around


def text_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """The page's blocks in order: text, words, linked words and place."""
    found, pieces, linked = [], [], 0
    stack, in_link, at = [("", 0)], False, 0
    page = _DROP.sub(" ", page)
    held = held_shares(page)

    def close():
        nonlocal pieces, linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found.append((text, text.count(" ") + 1, linked, max(stack[-1][1], -1)))
        pieces, linked = [], 0

    for tag in _TAG.finditer(page):
        if tag.start() > at:
            piece = page[at:tag.start()]
            pieces.append(piece)
            linked += len(piece.split()) if in_link else 0
        at = tag.end()
        end, name, attributes = tag[1], tag[2].lower(), tag[3]
        if name == "a":
            in_link = not end
        if name not in INLINE:
            close()
        if end:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                close()
                del stack[depth:]
        elif name not in VOID and not attributes.endswith("/"):
            if name in ("p", "li") and stack[-1][0] == name:
                del stack[-1]
            place = place_of(name, attributes, stack[-1][1], held.get(tag.start(), 0.0))
            if name in CONTAINERS or place != stack[-1][1]:
                close()
                stack.append((name, place))
    pieces.append(page[at:])
    close()
    return found


def features(blocks: list[tuple[str, int, int, int]]) -> np.ndarray:
    """A row of the labelled table's columns for each block, without the label."""
    table = np.zeros((len(blocks) + 2, 2))
    table[1:-1] = [(words, linked / words) for _, words, linked, _ in blocks]
    return np.column_stack([table[:-2, 0], table[1:-1, 0], table[2:, 0], table[:-2, 1], table[1:-1, 1], table[2:, 1],
                            [place for *_, place in blocks]])


def grow(x: np.ndarray, y: np.ndarray, least: int = 2):
    """A decision tree: a share of main text, or (column, value, tree up to it, tree above it)."""
    best = None
    for column in range(x.shape[1]) if 0 < y.mean() < 1 else ():
        values = np.unique(x[:, column])
        for value in (values[1:] + values[:-1]) / 2:
            low = x[:, column] <= value
            if min(low.sum(), (~low).sum()) >= least:
                impurity = sum(part.sum() * y[part].mean() * (1 - y[part].mean()) for part in (low, ~low))
                if best is None or impurity < best[0] - 1e-9:
                    best = impurity, column, value, low
    if best is None:
        return float(y.mean())
    _, column, value, low = best
    return column, value, grow(x[low], y[low], least), grow(x[~low], y[~low], least)


def share(tree, x: np.ndarray) -> np.ndarray:
    """What the tree says of each row."""
    if isinstance(tree, float):
        return np.full(len(x), tree)
    column, value, low, high = tree
    return np.where(x[:, column] <= value, share(low, x), share(high, x))


def trained_tree(table: str = BLOCKS):
    rows = np.array([line.split() for line in table.strip().splitlines()[1:]], float)
    return grow(rows[:, :-1], rows[:, -1])


def extract_text(pages: DataFrame, id_column: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """The main text of every page: id, url, text, n_chars (code points), n_blocks and n_main.

    Character references are decoded, white space within a block becomes one
    space, and the main blocks are joined by one space in page order. A page that
    is NULL, empty or has no main text gets an empty text. Rows are independent:
    a repeated row gives a repeated result.
    """
    tree = trained_tree()

    def extract(frames):
        for frame in frames:
            texts, counts, mains = [], [], []
            for source in frame["html"]:
                blocks = text_blocks(source) if source else []
                main = share(tree, features(blocks)) >= 0.5 if blocks else []
                texts.append(" ".join(block[0] for block, keep in zip(blocks, main) if keep))
                counts.append(len(blocks))
                mains.append(int(sum(main)))
            yield pd.DataFrame({"id": frame["id"], "url": frame["url"], "text": texts, "n_chars": [len(t) for t in texts],
                                "n_blocks": counts, "n_main": mains})

    kind = pages.schema[id_column].dataType.simpleString()
    return (pages.select(F.col(id_column).alias("id"), F.col(url).alias("url"), F.col(page).alias("html"))
            .mapInPandas(extract, f"id {kind}, url string, text string, n_chars long, n_blocks int, n_main int")
            .withColumnRenamed("id", id_column))
