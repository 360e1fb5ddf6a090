"""Extract the main text of web pages by composite text density.

A page is parsed into a tree. Parts that never hold article text (scripts,
navigation, forms, adverts, comments and the like, by element, role or class
name) are cut off, unless a name belongs to a wrapper around the article. For every other node the text density is its characters per
tag, lowered by the share of its text that sits in links. A node's density sum
adds up its child blocks; the subtree with the largest sum is the article's
core. If the page marks an article around it, that is the article. If not,
other parts of the page belong to it, each as a whole, if they reach the
threshold (the lowest density on the path from the core up to the body) or hold
a paragraph of prose. Density grows with the size of a part, a paragraph's
length doesn't, so small sections of an article are found as well. Where several
parts of one element hold prose, the text between and after them belongs to it too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(?P<raw>script|style|template|noscript|textarea|title|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Characters outside links from which a block counts as a paragraph of prose.
PROSE_CHARS = 80
BOILERPLATE = frozenset("head nav footer aside form button select dialog menu".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|popup|modal|newsletter|subscribe"
    r"|comments?|disqus|respond|replies|sidebar\w*|nav\w*|menus?|breadcrumbs?|pagination|pager|footer|masthead|share|sharing|social|related"
    r"|recommended|widget|toolbar|login|signup|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Boilerplate names that are also topics. Beside a word of its own kind ("social-policy") such
#: a name may head a section of the article; beside a word of layout ("social-links") it doesn't.
TOPICS = frozenset("social share sharing search menu menus navigation banner promotion promotions advertising notice notices".split())
LAYOUT = frozenset(
    "area bar block bottom box btn button buttons center col column container content footer group head header holder icon icons inner item items"
    " left link links list main media module outer page panel post right row section site slot small strip tools top unit wrap wrapper".split()
)
#: Names of parts that hold texts of their own, often longer than the article; "has-comments" names a wrapper.
OTHER_TEXTS = re.compile(r"(?:^|[\s_-])(?<!\bhas-)(?<!\bno-)(?<!\bwith-)(?:comments?|disqus|respond|replies|related|recommended)(?:$|[\s_-])", re.IGNORECASE)
#: An article element with this name is a reader's comment.
ONE_COMMENT = re.compile(r"(?:^|[\s_-])comment(?:$|[\s_-])", re.IGNORECASE)
#: Open elements that a new one of these closes first.
CLOSED_BY = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
    "option": ("option",),
}
SCOPES = frozenset("ul ol dl table td th body html article section div main".split())


class Node:
    """An element with its own text pieces and children, in page order."""

    __slots__ = ("tag", "parts", "parent", "cut", "names", "chars", "tags", "link_chars", "link_tags", "density", "total", "run", "longest")

    def __init__(self, tag: str, parent: Node | None = None, cut: bool = False, names: str = ""):
        self.tag, self.parent, self.cut, self.names, self.parts = tag, parent, cut, names, []


def _is_boilerplate(tag: str, attrs: list[tuple[str, str]], inside_article: bool) -> bool:
    """Whether an element holds no article text by its kind, role or being hidden."""
    if tag in BOILERPLATE or tag == "header" and not inside_article:
        return True
    return tag not in ("article", "main") and any(
        name == "role" and value in BOILERPLATE_ROLES or name == "hidden" or name == "aria-hidden" and value == "true"
        for name, value in attrs
    )


def _is_topic(names: str) -> bool:
    """Whether every boilerplate word in an element's names may just as well be a topic."""
    for name in names.split():
        words = re.split(r"[_-]+", name)
        own = [w for w in words if BOILERPLATE_NAMES.search(w)]
        if own and not (TOPICS.issuperset(own) and any(w.isalpha() and w not in LAYOUT and w not in own for w in words)):
            return False
    return True


def parse(html: str) -> Node:
    """The tree of a page; unclosed and stray tags are put right as browsers do for common cases."""
    root = Node("html")
    path, at = [root], 0

    def close(tags: tuple[str, ...], scopes: frozenset[str]) -> None:
        for i in range(len(path) - 1, 0, -1):
            if path[i].tag in tags:
                del path[i:]
                return
            if path[i].tag in scopes:
                return

    for m in TOKEN.finditer(html):
        if m.start() > at:
            path[-1].parts.append(html[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if m["close"]:
            close((tag,), frozenset() if tag in BLOCKS else SCOPES)
        elif tag in VOID:
            path[-1].parts.append(Node(tag, path[-1]))
        elif tag not in ("html", "body"):
            if tag in BLOCKS:
                close(("p",), SCOPES)
            if tag in CLOSED_BY:
                close(CLOSED_BY[tag], SCOPES - set(CLOSED_BY[tag]))
            inside = tag == "header" and any(n.tag in ("article", "main") for n in path)
            attrs = [(name.lower(), "".join(values).lower()) for name, *values in ATTRIBUTE.findall(m["attrs"])] if m["attrs"] else []
            names = " ".join(value for name, value in attrs if name in ("class", "id"))
            node = Node(tag, path[-1], _is_boilerplate(tag, attrs, inside), names)
            path[-1].parts.append(node)
            if not m["attrs"].endswith("/") or tag in BLOCKS:
                path.append(node)
    if at < len(html):
        path[-1].parts.append(html[at:])
    return root


def _in_order(root: Node) -> list[Node]:
    """All nodes that are not cut off, parents first."""
    order, open_ = [], [root]
    while open_:
        node = open_.pop()
        order.append(node)
        open_ += [p for p in node.parts if isinstance(p, Node) and not p.cut]
    return order


def _cut_by_name(root: Node) -> None:
    """Cut off the parts with a boilerplate name, but not what is wrapped around the article.

    A wrapper can be named after what it has beside the text ("no-sidebar").
    Two of three signs spare a part: it holds all articles the page marks, it
    holds most of the text outside links, its name is not one of other texts.
    So does text under a name that may be its topic.
    """
    for node in _in_order(root):
        node.cut = node.tag == "article" and bool(ONE_COMMENT.search(node.names))
    order = _in_order(root)
    named = [n for n in order if n.names and n.tag not in ("article", "main") and BOILERPLATE_NAMES.search(n.names)]
    if not named:
        return
    text, marked = {}, {}
    for node in reversed(order):
        inner = [id(p) for p in node.parts if isinstance(p, Node) and not p.cut]
        own = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        text[id(node)] = 0 if node.tag == "a" else own + sum(text[i] for i in inner)
        marked[id(node)] = (node.tag in ("article", "main")) + sum(marked[i] for i in inner)
    for node in named:
        has_articles = 0 < marked[id(node)] == marked[id(root)]
        has_most = 2 * text[id(node)] > text[id(root)]
        if text[id(node)] < PROSE_CHARS or not _is_topic(node.names):
            node.cut = has_articles + has_most + (not OTHER_TEXTS.search(node.names)) < 2


def _measure(root: Node) -> list[Node]:
    """Set every node's density and density sum."""
    order = _in_order(root)
    for node in reversed(order):
        inner = [p for p in node.parts if isinstance(p, Node) and not p.cut]
        node.chars = sum(len(p.strip()) for p in node.parts if isinstance(p, str)) + sum(p.chars for p in inner)
        node.tags = len(inner) + sum(p.tags for p in inner)
        link = node.tag == "a"
        node.link_chars = node.chars if link else sum(p.link_chars for p in inner)
        node.link_tags = link + sum(p.link_tags for p in inner)
        own = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        node.run = 0 if link else own + sum(p.run for p in inner if p.tag not in BLOCKS)
        node.longest = max([node.run, *(p.longest for p in inner)])
    body = root.link_chars / max(root.chars, 1)
    for node in reversed(order):
        chars, links = node.chars, node.link_chars
        if not chars:
            node.density = 0.0
        else:
            # Text in links weighs a page down in proportion to how rare links are on it.
            base = log(chars * links / max(chars - links, 1) + body * chars + e)
            ratio = chars * max(node.tags, 1) / (max(links, 1) * max(node.link_tags, 1))
            node.density = chars / max(node.tags, 1) * max(log(max(ratio, 1.0)), 0.0) / base
        node.total = sum(p.density for p in node.parts if isinstance(p, Node) and not p.cut and p.tag in BLOCKS)
    return order


def _is_text(node: Node) -> bool:
    """Whether at least half of a part's text is outside links."""
    return node.chars > 0 and 2 * node.link_chars <= node.chars


def _is_prose(node: Node) -> bool:
    return node.longest >= PROSE_CHARS and _is_text(node)


def _article(root: Node) -> tuple[list[Node], list[Node], float]:
    """The nodes to read from, the path from there down to the part kept whole, and the threshold.

    The subtree with the largest density sum is kept whole, or the article or
    main element around it. An article may be marked in several elements side
    by side; all with text are read. The threshold for other parts is the
    lowest density from there up to the body.
    """
    path = [max(_measure(root), key=lambda node: node.total)]
    while path[-1].parent:
        path.append(path[-1].parent)
    marked = next((n for n in path if n.tag in ("article", "main")), None)
    if marked and marked.tag == "main":
        return [marked], [marked], 0.0
    around = marked.parent or marked if marked else path[0]
    articles = [n for n in _outermost_articles(around) if n is marked or _is_text(n) and not OTHER_TEXTS.search(n.names)]
    if marked or 2 * sum(n.chars for n in articles) > around.chars:
        return articles, articles[:1], 0.0
    return [root], path[::-1], min(n.density for n in path)


def _outermost_articles(around: Node) -> list[Node]:
    """The article elements in a part that lie in no other one, in page order."""
    found, open_ = [], [around]
    while open_:
        node = open_.pop()
        if node.tag == "article" and node is not around:
            found.append(node)
        else:
            open_ += [p for p in reversed(node.parts) if isinstance(p, Node) and not p.cut]
    return found


def main_text(html: str) -> str:
    """The article of a page, one line per block; empty if there is none."""
    root = parse(html)
    _cut_by_name(root)
    tops, path, threshold = _article(root)
    on_path = set(map(id, path))
    # Elements on the path with several parts of prose: the article is spread over them.
    spread = {id(n) for n in path[:-1] if sum(isinstance(p, Node) and not p.cut and _is_prose(p) for p in n.parts) > 1}
    blocks, line = [], []

    def end_block() -> None:
        if text := " ".join(unescape("".join(line)).split()):
            blocks.append(text)
        line.clear()

    # Parts still to read, last first; None ends a block. The flag says that all of a part is kept.
    todo: list = [(top, top is not root) for top in reversed(tops)]
    while todo:
        part, kept = todo.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif not part.cut:
            block = part.tag in BLOCKS
            kept = kept or part is path[-1]
            if block and not kept and id(part) not in on_path:
                kept = part.density >= threshold or part.tag in HEADINGS or _is_prose(part) or id(part.parent) in spread and _is_text(part)
                if not kept:
                    continue
            if block:
                end_block()
                todo.append((None, kept))
            todo += [(p, kept) for p in reversed(part.parts)]
    end_block()
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of the whole ``html``, to every page.

    Character references are decoded, white space inside a block becomes one
    space and blocks are joined by a line break. NULL, empty and text-free
    pages give an empty text. Returns the columns of ``pages`` without
    ``html``; a column named ``text`` is replaced.
    """
    keep = [c for c in pages.columns if c not in ("html", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(len(keep))]
            yield pa.record_batch([*(batch.column(i) for i in range(len(keep))), pa.array(texts, pa.string())], [*keep, "text"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "text string"])
    return pages.select(*keep, "html").mapInArrow(run, schema)
