"""Main text of web pages by composite text density."""

from __future__ import annotations

import html
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame

# Comments and declarations, tags with raw content, other tags, and tags with unpaired quotes.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(script|style|textarea|title|noscript|template|iframe)\b(?:[^<>\"']++|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z][^<>]*>",
    re.I | re.S,
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that hold no article text.
_ASIDE = frozenset("nav footer aside form head button select svg audio video canvas object dialog menu".split())
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
# Words in class names and ids of menus, adverts, notices and reader comments, and words that go with any block.
# A name marks such a block if it has no other words: "share-buttons" does, "share-price" does not.
_ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices"
    " notification alert popup modal overlay comment comments commentlist disqus respond replies sidebar related recommended share sharing social"
    " newsletter subscribe signup breadcrumb breadcrumbs nav navbar navigation menu footer topbar pagination pager widget".split())
# Within an article these name a part of it.
_OUTSIDE_WORDS = frozenset("discussion header masthead".split())
_PLAIN_WORDS = frozenset(
    "area bar block box button buttons column container content form group holder icons inner item items left links list main module outer panel"
    " primary right secondary section site slot top bottom unit wrap wrapper".split())
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_WORD_ENDS = re.compile(r"[-_\d]+|(?<=[a-z])(?=[A-Z])")
# Elements that are a menu if most of their text is links.
_GROUPS = frozenset("ul ol div section table".split())
# An opening tag ends these open elements, up to the nearest of the elements after them.
_BLOCKS = "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul"
_PARAGRAPH = ({"p"}, {"article", "div", "section", "main", "td", "th", "li", "blockquote", "body", "aside"})
_CELL, _TERM = ({"td", "th"}, {"tr", "table"}), ({"dt", "dd"}, {"dl"})
_ENDS = dict.fromkeys(_BLOCKS.split(), _PARAGRAPH) | {
    "li": ({"li"}, {"ul", "ol", "menu"}), "tr": ({"tr"}, {"table"}), "td": _CELL, "th": _CELL, "dt": _TERM, "dd": _TERM, "option": ({"option"}, {"select"})}


_RULES = list({id(rule): rule for rule in _ENDS.values()}.values())
_RULE_OF = {tag: next(i for i, rule in enumerate(_RULES) if rule is own) for tag, own in _ENDS.items()}
_RULES_WITH = {tag: [i for i, (closes, until) in enumerate(_RULES) if tag in closes or tag in until]
               for closes, until in _RULES for tag in closes | until}


class _Node:
    __slots__ = ("tag", "parent", "parts", "aside", "article", "ends", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: _Node | None, aside: bool):
        self.tag, self.parent, self.aside = tag, parent, aside
        self.article = tag == "article" or parent is not None and parent.article
        self.parts: list[_Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0
        # For each rule, the nearest element that it closes or does not look beyond.
        self.ends = parent.ends if parent else (None,) * len(_RULES)
        if tag in _RULES_WITH:
            own = _RULES_WITH[tag]
            self.ends = tuple(self if i in own else node for i, node in enumerate(self.ends))


def _names_aside(name: str, in_article: bool) -> bool:
    words = {w.lower() for w in _WORD_ENDS.split(name) if w}
    marks = _ASIDE_WORDS if in_article else _ASIDE_WORDS | _OUTSIDE_WORDS
    return not marks.isdisjoint(words) and words <= marks | _PLAIN_WORDS


def _is_aside(tag: str, attributes: str, parent: _Node) -> bool:
    if tag in _ASIDE or tag == "header" and parent.tag not in ("article", "main"):
        return True
    if tag in ("html", "body", "article", "main") or not attributes:
        return False
    for name, a, b, c in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), a or b or c
        if name == "hidden" or name == "role" and value.lower() in _ASIDE_ROLES:
            return True
        if name in ("class", "id") and tag not in _INLINE and any(_names_aside(n, parent.article) for n in value.split()):
            return True
    return False


def _tree(page: str) -> list[_Node]:
    """All nodes of a page, parents before children; the first is the body."""
    top = _Node("body", None, False)
    nodes, here, at = [top], top, 0
    # How many elements of each tag are open, so that a stray end tag is not looked for.
    opened: dict[str, int] = {}

    def closed(node: _Node) -> _Node:
        """Close an element and all that are open within it."""
        inner = here
        while inner is not node.parent:
            opened[inner.tag] -= 1
            inner = inner.parent
        return inner

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            here.parts.append(html.unescape(page[at : m.start()]))
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if m[2]:
            if opened.get(tag):
                node = here
                while node.tag != tag:
                    node = node.parent
                here = closed(node)
            continue
        if tag in _RULE_OF:
            rule = _RULE_OF[tag]
            end = here.ends[rule]
            if end is not None and end.tag in _RULES[rule][0]:
                here = closed(end)
        node = _Node(tag, here, here.aside or _is_aside(tag, m[4], here))
        here.parts.append(node)
        nodes.append(node)
        if tag not in _VOID and not m[4].endswith("/"):
            here = node
            opened[tag] = opened.get(tag, 0) + 1
    if at < len(page):
        here.parts.append(html.unescape(page[at:]))
    return nodes


def _measure(nodes: list[_Node]) -> None:
    """Characters and tags below every node, and its composite density."""
    for node in reversed(nodes):
        if node.aside:
            continue
        node.chars += sum(len(p) - p.count(" ") for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    body = nodes[0]
    share = body.link_chars / max(1, body.chars)
    for node in nodes:
        c, t, lc, lt = node.chars, max(1, node.tags), node.link_chars, max(1, node.link_tags)
        if c and not node.aside:
            base = math.log(c * lc / max(1, c - lc) + share * c + math.e)
            node.density = c / t * math.log(max(1.0, c / max(1, lc) * t / lt) + 1e-9) / max(1e-9, math.log(base + 1))


def _below(nodes: list[_Node], tops: list[_Node]) -> set[int]:
    """The ids of some nodes and of all nodes below them."""
    out = {id(node) for node in tops}
    for node in nodes:
        if id(node.parent) in out:
            out.add(id(node))
    return out


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by single spaces; empty if there is none."""
    if not page:
        return ""
    nodes = _tree(page)
    _measure(nodes)
    body = nodes[0]
    sums: dict[int, float] = {}
    for node in nodes[1:]:
        sums[id(node.parent)] = sums.get(id(node.parent), 0.0) + node.density
    open_nodes = [n for n in nodes if not n.aside and n.chars]
    if not open_nodes:
        return ""
    best = max(open_nodes, key=lambda n: sums.get(id(n), 0.0))
    # The article is the highest node on the path from the body that is at least as dense as the body.
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    root = next((n for n in reversed(path[:-1]) if n.density >= body.density), body)
    # Lists of links are menus around an article, but sources or names within it.
    articles = _below(nodes, [n for n in nodes if n.tag == "article" and not n.aside])
    mixed = root is body or id(root) not in articles and not articles.isdisjoint(_below(nodes, [root]))
    out, stack = [], [root]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            out.append(part)
        elif part.aside or mixed and part is not root and id(part) not in articles and part.tag in _GROUPS and 2 * part.link_chars > part.chars:
            out.append(" ")
        else:
            edge = [] if part.tag in _INLINE else [" "]
            stack += edge + part.parts[::-1] + edge
    return " ".join("".join(out).split())


def extract_main_text(pages: DataFrame, *, keys: tuple[str, ...] = ("page_id", "url"), html_column: str = "html") -> DataFrame:
    """Extract the main text of every page.

    For every node of a page's tree the density is its characters per tag,
    adjusted for the share of link text.  The node whose children's densities
    have the largest sum lies in the article; the article is the highest
    node above it that is at least as dense as the whole body.  Blocks that
    are mostly links are left out around an article, but kept within it.

    Pages are independent, so nothing is shuffled.  A NULL or empty page has
    an empty text.  Repeated pages and NULL keys are kept; other columns are
    left out.

    Returns:
        The keys, ``text`` and ``n_chars`` (its code points).
    """

    def extract(batches):
        for batch in batches:
            texts = [main_text(p.as_py()) for p in batch.column(len(keys))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keys)], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*(f"k{i}" for i in range(len(keys))), "text", "n_chars"])

    rows = pages.select(*(pages[k].alias(f"k{i}") for i, k in enumerate(keys)), pages[html_column].cast("string").alias("html"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(extract, f"{schema}, text string, n_chars long").withColumnsRenamed({f"k{i}": k for i, k in enumerate(keys)})
