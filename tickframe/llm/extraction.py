"""Main text of web pages by composite text density."""

from __future__ import annotations

import math
import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

TAG = re.compile(r"""<(?:(/?)([a-zA-Z][^\s/>]*+)([^'">]*+(?:(?:"[^"]*+"|'[^']*+')[^'">]*+)*+)>|!--(?:.*?-->|.*)|[!?/][^>]*+>?)""", re.S)
#: Elements whose content is text up to their own end tag.
RAW = {name: re.compile(rf"</{name}[\s/>]", re.I) for name in ("script", "style", "textarea", "title", "noscript", "template", "iframe", "noframes", "xmp")}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: A start tag of the first ends the open element of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table article section div main body td th blockquote".split())
DROPPED = frozenset("head nav footer aside button select menu dialog svg canvas audio video object".split()) | frozenset(RAW)
ARTICLES = frozenset(("article", "main"))
#: Elements that can hold a whole article, and others that names may mark as side
#: matter; paragraphs, headings, code and inline elements are always text.
HOLDERS = ARTICLES | frozenset("html body div section td center form".split())
CONTAINERS = HOLDERS | frozenset("ul ol dl table fieldset details figure header".split())
#: Words in a class, id or role that mark everything but the article, unless the
#: element wraps it: ``has-sidebar`` often names the whole page.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices paywall popup promo promotion related"
    " respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
HIDDEN = re.compile(rf"(?:^|\s)hidden(?:[\s=/]|$)|{NO_DISPLAY.pattern}", re.I)
ATTRIBUTE = re.compile(r"""([^\s"'=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
MARK_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    __slots__ = ("at", "chars", "children", "end", "link_chars", "link_tags", "mark", "name", "parent", "start", "sum", "tags")

    def __init__(self, name, parent, start):
        self.name, self.parent, self.start, self.end = name, parent, start, None
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.sum, self.children = 0.0, []
        self.at, self.mark = 0, 0.0


def _unwanted(name: str, attributes: str, in_article: bool) -> bool:
    if name in DROPPED or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body") or name in ARTICLES:
        return False
    # The first search is quick; the second tells names from quoted values.
    return bool(HIDDEN.search(attributes)) and any(
        name.lower() == "hidden" or name.lower() == "style" and NO_DISPLAY.search("".join(value)) for name, *value in ATTRIBUTE.findall(attributes)
    )


def _mark(name: str, attributes: str) -> float:
    """The share of the page's text above which an element is the page's wrapper
    in spite of its name; 0 for elements that nothing marks."""
    if name in ("html", "body") or name not in CONTAINERS:
        return 0.0
    mark = 0.5 if name == "form" else 0.0
    named = [(kind.lower(), "".join(value).split()) for kind, *value in NAMED.findall(attributes)]
    # The id of a section often repeats its heading, such as related-work.
    section = name == "section" or any(kind == "class" and "section" in labels for kind, labels in named)
    for kind, labels in named:
        for label in labels if not (section and kind == "id") else ():
            marked = [word.lower() in MARKS for word in MARK_WORD.findall(label)]
            if any(marked):
                mark = max(mark, 0.9 if all(marked) else 0.5)
    return mark


def _wrappers(root: Node) -> tuple[set[int], bool]:
    """Where the marked elements start that hold the article, and whether there
    are others. The largest article or main element is the article; without one,
    elements with most of the text outside links hold it."""
    order = [root]
    for node in order:
        order.extend(node.children)
    plain = lambda node: node.chars - node.link_chars
    marked = [node for node in order if node.mark and node.name not in ARTICLES]
    article = max((node for node in order if node.name in ARTICLES and not node.mark and node.chars), key=plain, default=None)
    if article is None:
        wrappers = {node.at for node in marked if plain(node) > node.mark * plain(root)}
    else:
        wrappers = set()
        while article is not root:
            article = article.parent
            if article.mark:
                wrappers.add(article.at)
    return wrappers, any(node.at not in wrappers for node in marked)


def _parse(html: str, wrappers: set[int] | None = None) -> tuple[Node, list[str | None]]:
    """The tree of wanted elements, and the page's text in pieces, where None
    ends a block. A node's text is ``pieces[start:end]``. Of marked elements only
    those that start at ``wrappers`` are wanted; all are if it is None."""
    root = Node("html", None, 0)
    node, pieces, at, dropping, articles = root, [], 0, 0, 0
    opened: Counter[str] = Counter()
    for tag in iter(lambda: TAG.search(html, at), None):
        if tag.start() > at and not dropping:
            _add(node, pieces, html[at : tag.start()])
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if not name:
            continue
        if name in BLOCKS and not dropping:
            pieces.append(None)
        if closing:
            found = node
            while found is not root and found.name != name:
                found = found.parent if opened[name] else root
            if found is not root:
                while True:
                    done, node = node, _close(node, pieces)
                    dropping -= done.end < 0
                    articles -= done.name in ARTICLES
                    opened[done.name] -= 1
                    if done is found:
                        break
            continue
        ends = ENDS.get(name) or ({"p"} if name in BLOCKS else ())
        found = node
        if not any(opened[end] for end in ends):
            found = root
        while found is not root and found.name not in ends and found.name not in SCOPES:
            found = found.parent
        while found is not root and found.name in ends:
            done, node = node, _close(node, pieces)
            dropping -= done.end < 0
            articles -= done.name in ARTICLES
            opened[done.name] -= 1
            if done is found:
                break
        if name in VOID:
            node.tags += not dropping
            if name == "br" and not dropping:
                pieces.append(" ")
            continue
        if name in RAW:
            end = RAW[name].search(html, at)
            at = end.start() if end else len(html)
        node = Node(name, node, len(pieces))
        opened[name] += 1
        articles += name in ARTICLES
        node.at, node.mark = tag.start(), _mark(name, tag[3])
        marked = node.mark and name not in ARTICLES and wrappers is not None and node.at not in wrappers
        if marked or _unwanted(name, tag[3], articles > 0):
            node.end = -1
            dropping += 1
    if at < len(html) and not dropping:
        _add(node, pieces, html[at:])
    while node is not root:
        node = _close(node, pieces)
    root.end = len(pieces)
    return root, pieces


def _add(node, pieces, text):
    text = unescape(text) if "&" in text else text
    pieces.append(text)
    node.chars += len(text) - text.count(" ")


def _close(node: Node, pieces: list) -> Node:
    """Add a finished element to its parent, which is returned."""
    parent = node.parent
    if node.end is None:
        node.end = len(pieces)
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        parent.children.append(node)
        parent.chars += node.chars
        parent.tags += node.tags + 1
        parent.link_chars += node.link_chars
        parent.link_tags += node.link_tags
    return parent


def density(node: Node, body: Node) -> float:
    """Characters per tag; many link characters and link tags lower it."""
    if not node.chars:
        return 0.0
    tags, links, link_tags = max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
    plain = max(1, node.chars - node.link_chars)
    base = math.log(node.chars * node.link_chars / plain + body.link_chars * node.chars / max(1, body.chars) + math.e)
    return node.chars / tags * max(0.0, math.log(node.chars / links * tags / link_tags + 1)) / max(1.0, math.log(base + math.e))


def _content(body: Node) -> Node:
    """The subtree that holds the article: the holder of the node with the largest
    sum of its children's densities, or the closest ancestor that leaves out
    nothing as dense as the path from that node to the body."""
    order, best = [body], body
    for node in order:
        order.extend(node.children)
    for node in reversed(order):
        own = density(node, body)
        if node.parent is not None:
            node.parent.sum += own
        node.tags = own  # from here on the node's density
    for node in order:
        if node.sum > best.sum:
            best = node
    path = [best]
    while path[-1] is not body:
        path.append(path[-1].parent)
    threshold = min(node.tags for node in path)
    reach = 0
    for at, (node, above) in enumerate(zip(path, path[1:]), 1):
        if any(other is not node and other.tags >= threshold for other in above.children):
            reach = at
    return next(node for node in path[reach:] if node.name in HOLDERS)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one per line, with white
    space inside a block as one space. Empty for NULL, empty and textless pages."""
    if not html:
        return ""
    body, pieces = _parse(html)
    wrappers, others = _wrappers(body)
    if others:
        body, pieces = _parse(html, wrappers)
    node = _content(body)
    blocks, block = [], []
    for piece in [*pieces[node.start : node.end], None]:
        if piece is not None:
            block.append(piece)
        elif block:
            blocks.append(" ".join("".join(block).split()))
            block = []
    return "\n".join(b for b in blocks if b)


def extract_text(html: Column) -> Column:
    """``main_text`` of every page."""

    @pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)

    return extract(html)
